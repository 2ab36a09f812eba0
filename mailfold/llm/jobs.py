"""The corpus operators with production settings, over the tables of a dataset folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..sources.tables import read_table
from . import (alignment, embeddings, lexical, licences, maxent, mixing, packing, pseudonyms, quality, repeats, simhash,
               token_counts)

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
LONG_DOCUMENT = 2048  # tokens
PSEUDONYM_KEY = "CORPUS_PSEUDONYM_KEY"  # environment variable that holds the secret key


def tokenizer_path(name: str = WORD_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key() -> str:
    """The key of this deployment; without one, pseudonyms can be recomputed by anybody."""
    return os.environ.get(PSEUDONYM_KEY, "unset")


def pack_corpus(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into training windows, one row per piece with the checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, base, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "window", "step_group")


def simhash_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints as hexadecimal text."""
    groups = simhash.near_duplicates(read_table(spark, base, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """The rule ledger of all documents and the strict policy's verdicts."""
    ledger = quality.apply_policy(quality.build_ledger(read_table(spark, base, "documents")), quality.STRICT)
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "failures")


def mix_plan(spark: SparkSession, base: str) -> DataFrame:
    """How often the mix takes each document, and its source's target."""
    return (mixing.mix_report(read_table(spark, base, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "source", "copies"))


def pseudonymised_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced by pseudonyms."""
    return pseudonyms.pseudonym_report(read_table(spark, base, "documents"), pseudonym_key())


def token_lengths(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document, and whether it is longer than a short context.

    The counts are cached in a new folder of the shared storage, so that the
    result rests on the table alone; pipelines pass a lasting folder instead.
    """
    counts = token_counts.count_tokens(read_table(spark, base, "documents"), tokenizer_path(),
                                       fresh_dir(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LONG_DOCUMENT)


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Links, components and representatives of all embeddings."""
    return embeddings.near_duplicate_vectors(read_table(spark, base, "embeddings"))


def licence_notices(spark: SparkSession, base: str) -> DataFrame:
    """The licences named in all documents."""
    return licences.scan_licences(read_table(spark, base, "documents"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones, as sizes and a checksum."""
    return repeats.remove_repeats(read_table(spark, base, "documents")).drop("kept")


def text_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Log probabilities of all documents under the class model and under word frequencies."""
    return maxent.score_documents(read_table(spark, base, "documents"))


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents closest in wording to each benchmark item, to find test data in the corpus."""
    return lexical.search(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def tokenizer_alignment(spark: SparkSession, base: str) -> DataFrame:
    """How the byte-level and the word-piece vocabulary cut all documents, for moving a model between them."""
    return alignment.align_tokens(read_table(spark, base, "documents"), tokenizer_path(BYTE_TOKENIZER),
                                  tokenizer_path(PIECE_TOKENIZER))
