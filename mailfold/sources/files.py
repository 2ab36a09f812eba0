"""File sources and exports: JSON records, saved result documents, CSV lists.

Spreadsheets, saved bot results and catalogue dumps arrive as files rather
than tables.  Each reader is Spark's own reader (JSON, CSV or text) followed
by column expressions, so large inputs are split across tasks: JSON lines
and CSV files split by size, JSON documents and arrays one file per task.
Malformed lines are dropped by the reader's ``DROPMALFORMED`` mode instead
of failing the job.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ..functions.domains import domain_site
from ..functions.text import strip
from .sinks import filesystem

# Header names a store-domain list may use for its domain column, in order of preference.
DOMAIN_COLUMNS = ("domain", "Domain", "url", "URL")

# Header names a mailbox roster may use for its address column; the first carries a UTF-8 byte-order mark.
ROSTER_COLUMNS = ("﻿Email", "Email", "email")


def _first_character(spark: SparkSession, path: str) -> str:
    """First non-blank character of the input, '' for empty input (reads one line)."""
    line = (spark.read.text(path).select(F.ltrim(F.col("value")).alias("v"))
            .filter(F.col("v") != "").limit(1).collect())
    return line[0].v[:1] if line else ""


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headered spreadsheet export (RFC 4180: doubled quotes, quoted line breaks), every column text."""
    return (spark.read.option("header", True).option("inferSchema", False).option("multiLine", True)
            .option("escape", '"').csv(path))


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of a JSON array file, else of a JSON-lines file with bad lines skipped.

    Adds ``source_file``.  A JSON array is one document, so each such file
    is read by one task; JSON lines are split across tasks.
    """
    if _first_character(spark, path) == "[":
        df = spark.read.option("multiLine", True).option("mode", "DROPMALFORMED").json(path)
    else:
        df = spark.read.option("mode", "DROPMALFORMED").json(path)
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def record_kind(records: DataFrame) -> str:
    """``attempts``, ``stores`` or ``unknown``, from the fields of the first record.

    Attempt records carry ``email_used`` and ``signup_timestamp``; store
    catalogue records carry ``platform_domain`` or ``merchant_name``.
    """
    fields = set(records.columns)
    first = records.limit(1).collect()
    if not first:
        return "unknown"
    row = first[0].asDict()

    def present(name: str) -> bool:
        return name in fields and row.get(name) is not None

    if present("email_used") and present("signup_timestamp"):
        return "attempts"
    if present("platform_domain") or present("merchant_name"):
        return "stores"
    return "unknown"


def read_envelopes(spark: SparkSession, path: str, field: str) -> DataFrame:
    """One row per element of the ``field`` array (``emails`` or ``signups``) of saved result documents.

    A document that is itself an array contributes its elements.  Columns:
    ``source_file``, ``position`` (0-based within the document) and the
    element's own fields.
    """
    docs = spark.read.option("multiLine", True).option("mode", "DROPMALFORMED").json(path)
    source = F.col("_metadata.file_path").alias("source_file")
    if field in docs.columns:
        items = docs.select(source, F.posexplode(F.col(field)).alias("position", "_item"))
    else:
        # A top-level array is read as one row per element, in file order, by one task per file.
        in_file = Window.partitionBy("source_file").orderBy("_order")
        items = (docs.select(source, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_item"),
                             F.monotonically_increasing_id().alias("_order"))
                 .withColumn("position", F.row_number().over(in_file) - 1))
    return items.select("source_file", "position", "_item.*")


def read_envelope_items(spark: SparkSession, path: str, field: str) -> DataFrame:
    """As ``read_envelopes``, but each element as its exact JSON text (column ``item``).

    Schema inference across documents cannot tell a missing key from a null
    one; the text keeps that difference for loaders whose defaults depend on
    it.  Each file is read whole, by one task.
    """
    docs = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("source_file"), "value")
    items = F.when(F.ltrim(F.col("value")).startswith("["), F.from_json("value", "array<string>")).otherwise(
        F.from_json("value", f"struct<`{field}`: array<string>>")[field])
    return docs.select("source_file", F.posexplode(items).alias("position", "item"))


def read_signup_list(spark: SparkSession, path: str) -> DataFrame:
    """A headered signup spreadsheet (CSV): brand, domain and address stripped; rows without brand or domain dropped.

    All columns are strings, as typed by hand: ``brand_name``, ``domain``,
    ``signup_email``, ``signup_date``, ``category``, ``notes`` (missing
    columns read as empty text).
    """
    sheet = read_csv(spark, path)

    def text(name: str) -> Column:
        return F.coalesce(F.col(f"`{name}`"), F.lit("")) if name in sheet.columns else F.lit("")

    rows = sheet.select(
        F.coalesce(strip(text("brand_name")), F.lit("")).alias("brand_name"),
        F.coalesce(strip(text("domain")), F.lit("")).alias("domain"),
        F.coalesce(strip(text("signup_email")), F.lit("")).alias("signup_email"),
        text("signup_date").alias("signup_date"),
        text("category").alias("category"),
        text("notes").alias("notes"))
    return rows.filter((F.col("brand_name") != "") & (F.col("domain") != ""))


def clean_site(value: Column) -> Column:
    """A listed domain as a site URL (``https://`` + host), NULL unless it holds a dot."""
    site = domain_site(value)
    return F.when(F.instr(site, ".") > 0, site)


def read_domain_list(spark: SparkSession, path: str, text_list: bool = False) -> DataFrame:
    """Store domains to visit, as ``site`` URLs, from a headered CSV or a one-per-line text list.

    The CSV value is the first non-empty of the ``domain``, ``Domain``,
    ``url`` and ``URL`` columns present.  Values are cleaned to
    ``https://host`` and kept only when they hold a dot.  Order and
    repeats are kept, as in the list.
    """
    if text_list:
        raw = spark.read.text(path).select(F.col("value").alias("_raw"))
    else:
        sheet = read_csv(spark, path)
        present = [c for c in DOMAIN_COLUMNS if c in sheet.columns]
        if not present:
            return spark.createDataFrame([], "site string")
        raw = sheet.select(F.coalesce(*[F.nullif(strip(F.col(f"`{c}`")), F.lit("")) for c in present])
                           .alias("_raw"))
    return (raw.filter(F.col("_raw").isNotNull() & (strip(F.col("_raw")) != ""))
            .select(clean_site(F.col("_raw")).alias("site"))
            .filter(F.col("site").isNotNull()))


def read_mailbox_roster(spark: SparkSession, path: str) -> DataFrame:
    """Mailbox addresses from a headered CSV roster: only the address column is read.

    The column is ``Email`` (also with a byte-order mark before it) or
    ``email``; addresses must hold ``@`` and ``.``.  Other columns, such
    as passwords, are never selected.
    """
    sheet = read_csv(spark, path)
    present = [c for c in ROSTER_COLUMNS if c in sheet.columns]
    if not present:
        return spark.createDataFrame([], "mailbox_email string")
    address = F.coalesce(*[F.nullif(F.col(f"`{c}`"), F.lit("")) for c in present])
    return (sheet.select(address.alias("mailbox_email"))
            .filter(F.col("mailbox_email").contains("@") & F.col("mailbox_email").contains(".")))


# --- exports ------------------------------------------------------------------

_SCHEMA_TYPES = {
    T.StringType: "STRING", T.LongType: "INTEGER", T.IntegerType: "INTEGER", T.ShortType: "INTEGER",
    T.DoubleType: "FLOAT", T.FloatType: "FLOAT", T.BooleanType: "BOOLEAN", T.TimestampType: "TIMESTAMP",
    T.TimestampNTZType: "DATETIME", T.DateType: "DATE", T.BinaryType: "BYTES", T.DecimalType: "NUMERIC",
}


def schema_fields(schema: T.StructType) -> list[dict]:
    """name / type / mode of each column, in warehouse terms (arrays are REPEATED, structs RECORD)."""
    out = []
    for field in schema.fields:
        dtype, mode = field.dataType, "NULLABLE" if field.nullable else "REQUIRED"
        if isinstance(dtype, T.ArrayType):
            dtype, mode = dtype.elementType, "REPEATED"
        entry = {"name": field.name, "type": _SCHEMA_TYPES.get(type(dtype), "RECORD"), "mode": mode}
        if isinstance(dtype, T.StructType):
            entry["fields"] = schema_fields(dtype)
        out.append(entry)
    return out


def _flat_for_csv(df: DataFrame, separator: str) -> DataFrame:
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.ArrayType) and isinstance(field.dataType.elementType, T.StringType):
            c = F.array_join(c, separator)
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.to_json(c)
        elif isinstance(field.dataType, T.BinaryType):
            c = F.base64(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def export_table(df: DataFrame, path: str, fmt: str = "json", separator: str = "; ") -> None:
    """Write ``df`` as JSON lines or headered CSV under ``path``, with ``path/_schema.json`` beside the parts.

    CSV cannot hold nested values: string arrays are joined on
    ``separator`` and other nested columns become JSON text.  The schema
    file lists the columns as name / type / mode records.
    """
    if fmt == "json":
        df.write.mode("errorifexists").option("ignoreNullFields", False).json(path)
    elif fmt == "csv":
        _flat_for_csv(df, separator).write.mode("errorifexists").option("header", True).csv(path)
    else:
        raise ValueError(f"unknown export format: {fmt}")
    _write_text(df.sparkSession, f"{path.rstrip('/')}/_schema.json",
                json.dumps(schema_fields(df.schema), indent=2))


def read_schema_file(spark: SparkSession, path: str) -> list[dict]:
    """The name / type / mode records written by ``export_table``."""
    fs, jpath = filesystem(spark, f"{path.rstrip('/')}/_schema.json")
    stream = fs.open(jpath)
    try:
        data = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return json.loads(bytes(data).decode("utf-8"))


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, jpath = filesystem(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(text.encode("utf-8"))
    finally:
        out.close()
