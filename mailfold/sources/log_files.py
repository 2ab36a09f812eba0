"""Signup-bot log files as numbered lines: JSON-lines files, also inside ZIP archives.

The log parser (``attempt_logs.parse_attempt_logs``) takes rows of
``source_file``, ``line_no`` and ``line``.  Plain files are read whole, one
task per file, and Spark splits them into numbered lines; archives are
opened inside ``mapInPandas`` tasks with the standard ``zipfile`` module, one
archive per row, so no file passes through the driver.  Blank lines are not
records and are dropped; the numbers of the other lines are kept.
"""

from __future__ import annotations

import fnmatch
import io
import sys
import zipfile
from typing import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINE_SCHEMA = "source_file string, line_no long, line string"


def read_log_files(spark: SparkSession, path: str, pattern: str = "*.jsonl") -> DataFrame:
    """Every line of the files under ``path`` (searched recursively) whose name matches ``pattern``."""
    # ``text`` sets its own wholetext default, so the flag must be passed to it, not as an option.
    files = (spark.read.text(path, wholetext=True, recursiveFileLookup=True, pathGlobFilter=pattern)
             .select(F.col("_metadata.file_path").alias("source_file"), "value")
             .filter(F.col("value") != ""))
    lines = F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n")
    return (files.select("source_file", F.posexplode(lines).alias("_i", "line"))
            .filter(F.trim("line") != "")
            .select("source_file", (F.col("_i") + 1).cast("long").alias("line_no"), "line"))


def _archive_lines(pattern: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for archive, content in zip(batch["path"], batch["content"]):
                try:
                    with zipfile.ZipFile(io.BytesIO(content)) as z:
                        for name in z.namelist():
                            if name.endswith("/") or not fnmatch.fnmatch(name.rsplit("/", 1)[-1], pattern):
                                continue
                            text = z.read(name).decode("utf-8", errors="replace")
                            for number, line in enumerate(text.split("\n"), 1):
                                line = line[:-1] if line.endswith("\r") else line
                                if line.strip():
                                    out.append((f"{archive}!/{name}", number, line))
                except (zipfile.BadZipFile, OSError):
                    # An unreadable archive becomes one line that no parser accepts, so it is quarantined.
                    out.append((archive, 0, None))
            yield pd.DataFrame(out, columns=["source_file", "line_no", "line"])
    return run


def read_zipped_log_files(spark: SparkSession, path: str, pattern: str = "*.jsonl") -> DataFrame:
    """Every line of the members matching ``pattern`` of the ZIP archives under ``path``.

    ``source_file`` is ``<archive>!/<member>``, so the outcome still comes
    from the member's file name.
    """
    archives = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
                .option("pathGlobFilter", "*.zip").load(path).select("path", "content"))
    return archives.mapInPandas(_archive_lines(pattern), LINE_SCHEMA)
