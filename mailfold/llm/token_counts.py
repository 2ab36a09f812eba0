"""Token counts through a cache of content digests.

Texts are identified by the digest of their normalised content, counts by
that digest and the digest of the tokenizer file.  A run joins its documents
to the stored counts, encodes every distinct text that has none once, and
appends the new counts.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..sources.sinks import filesystem
from .batches import text_bytes
from .tokens import Encoder, read_tokenizer, worker_encoder, version_digest

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def _content(by_word: bool):
    """The text as the tokenizer sees it: runs of white space are one space where it drops them."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ") if by_word else text


def _encode(texts: DataFrame, spec) -> DataFrame:
    def run(stream):
        encoder = worker_encoder(spec)
        for batch in stream:
            counts = [encoder.count(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], names=["digest", "n_tokens"])

    return texts.mapInArrow(run, "digest binary, n_tokens long")


def count_tokens(docs: DataFrame, tokenizer_path: str, cache: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every document row.

    ``cache`` is a folder of stored counts in the shared storage; it is made
    when missing and only ever appended to.  A run that is repeated after a
    failure may append a count again, with the same value.  NULL texts count
    as empty; repeated rows each get a row; rows without doc_id are counted
    like any other.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    spec = read_tokenizer(tokenizer_path)
    version, by_word = version_digest(spec), Encoder(spec).by_word
    keyed = docs.select("doc_id", F.octet_length(text_bytes()).cast("long").alias("n_bytes"),
                        F.unhex(F.sha2(_content(by_word).cast("binary"), 256)).alias("digest"),
                        _content(by_word).cast("binary").alias("content"))
    ids = keyed.drop("content").checkpoint()
    fs, path = filesystem(spark, cache)
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache) if fs.exists(path) else spark.createDataFrame([], CACHE_SCHEMA)
    known = stored.filter(F.col("tokenizer") == version).select("digest").distinct()
    misses = (keyed.select("digest", "content").join(known, "digest", "left_anti")
              .groupBy("digest").agg(F.first("content").alias("content")))
    (_encode(misses, spec).select(F.lit(version).alias("tokenizer"), "digest", "n_tokens")
     .write.mode("append").parquet(cache))
    counts = (spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("tokenizer") == version)
              .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))
    return ids.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
