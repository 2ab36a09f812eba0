"""From raw documents to packed training windows.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame.  ``run``
writes every stage's result to the shared working folder and reads it back, so
that a lost executor costs one stage at most and no plan spans two stages.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailfold.llm import jobs, mixing, packing, pseudonyms, quality, simhash
from mailfold.session import fresh_dir
from mailfold.sources.tables import read_table


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the strict quality policy."""
    return quality.keep_passing(docs, quality.STRICT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal numbers, dates and addresses."""
    return pseudonyms.pseudonymise(docs, jobs.pseudonym_key())


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix_documents(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training windows: the token ids of every piece and its place."""
    return packing.pack_documents(docs, jobs.tokenizer_path())


STAGES = [
    ("quality rules", reject_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed windows of the documents in ``sf_dir``."""
    folder = fresh_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
