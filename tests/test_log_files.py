"""Bot-log files and ZIP archives read back into the rows of the stored log table."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from mailfold.sources import attempt_logs, log_files
from mailfold.sources.tables import read_table


def _write_tree(rows, root):
    """One file per source file; lines at their numbers, gaps as blank lines."""
    by_file = {}
    for r in rows:
        by_file.setdefault(r.source_file, {})[r.line_no] = r.line
    for name, lines in by_file.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines.get(i, "") for i in range(1, max(lines) + 1)) + "\n")
    return by_file


def _stored(spark, sf001):
    logs = read_table(spark, sf001, "attempt_logs").dropDuplicates(["source_file", "line_no"])
    rows = logs.filter(F.trim("line") != "").collect()
    return logs, rows


def test_log_files_round_trip(spark, sf001):
    logs, rows = _stored(spark, sf001)
    root = tempfile.mkdtemp(prefix="mailfold-logs-")
    _write_tree(rows, root)
    got = log_files.read_log_files(spark, root).collect()
    prefix = "file:" + root + "/"
    assert sorted((r.source_file[len(prefix):], r.line_no, r.line) for r in got) == sorted(
        (r.source_file, r.line_no, r.line) for r in rows)
    # The parser sees the same attempts from files as from the table.
    from_files = attempt_logs.parse_attempt_logs(log_files.read_log_files(spark, root))
    from_table = attempt_logs.parse_attempt_logs(logs)
    cols = ["domain", "success", "email_used", "signup_timestamp", "error_message", "batch_id"]
    assert sorted(map(tuple, from_files.select(*cols).collect()), key=repr) == sorted(
        map(tuple, from_table.select(*cols).collect()), key=repr)


def test_zipped_log_files_round_trip(spark, sf001):
    _, rows = _stored(spark, sf001)
    root = tempfile.mkdtemp(prefix="mailfold-logs-")
    by_file = _write_tree(rows, os.path.join(root, "tree"))
    archive = os.path.join(root, "zips", "run.zip")
    os.makedirs(os.path.dirname(archive))
    with zipfile.ZipFile(archive, "w") as z:
        for name in by_file:
            z.write(os.path.join(root, "tree", name), name)
    # A file that is not an archive, made up for the test.
    with open(os.path.join(root, "zips", "broken.zip"), "wb") as fh:
        fh.write(b"not a zip")
    got = log_files.read_zipped_log_files(spark, os.path.join(root, "zips")).collect()
    good = sorted((r.source_file.split("!/", 1)[1], r.line_no, r.line) for r in got if "!/" in r.source_file)
    assert good == sorted((r.source_file, r.line_no, r.line) for r in rows)
    bad = [r for r in got if "!/" not in r.source_file]
    assert len(bad) == 1 and bad[0].line is None and bad[0].source_file.endswith("broken.zip")
