"""Headered CSV feeds and CSV state tables.

Files use ``"`` both to quote and to escape, as exports double their inner
quotes. Writers keep outer white space (tabs and spaces in project names
matter) and write empty text as ``""`` and null as an empty field, so the two
survive a round trip. Readers parse quoted line breaks (``multiLine``), so a
file is one task; parallelism comes from the number of files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costshare.functions.versions import rule_version
from costshare.schemas import (
    RULE_COLUMNS,
    RULE_FILE_HEADER,
    RULE_FILE_SCHEMA,
    SOURCE_FILE,
    VERSION,
)

# A quoted empty field reads as empty text and an unquoted empty field as
# null: the null marker is set to a character that never fills a whole field,
# so Spark does not fold empty text into null.
NULL_MARKER = "\u0000"

READ_OPTIONS = {
    "header": "true",
    "nullValue": NULL_MARKER,
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "dateFormat": "yyyy-MM-dd",
}

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType,
    check_header: bool = True,
    mode: str = "PERMISSIVE",
    multi_line: bool = True,
) -> DataFrame:
    """Scan headered CSV with a declared schema, columns bound by position.

    With ``check_header`` a file whose header names differ from the schema
    fails instead of being silently misread. In ``PERMISSIVE`` mode a field
    that does not parse becomes null; ``FAILFAST`` raises instead. Exports
    known to hold no quoted line breaks can pass ``multi_line=False``, which
    lets Spark split a large file across tasks.
    """
    reader = (
        spark.read.schema(schema)
        .options(**READ_OPTIONS)
        .option("multiLine", "true" if multi_line else "false")
        .option("enforceSchema", "false" if check_header else "true")
        .option("mode", mode)
    )
    paths = [path] if isinstance(path, str) else list(path)
    return reader.csv(paths)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Scan headered CSV and infer column types from the values (one extra pass)."""
    return spark.read.options(**READ_OPTIONS).option("inferSchema", "true").csv(path)


def read_or_empty(
    spark: SparkSession, path: str, schema: T.StructType, reader=None
) -> DataFrame:
    """Open a stored table; a path that does not exist yet is an empty table.

    Only a missing path is forgiven. Any other failure (an unreadable or
    corrupt file, a wrong header) raises when the table is read.
    """
    read = reader or (lambda s, p, sch: read_csv(s, p, sch, check_header=True, mode="FAILFAST"))
    try:
        return read(spark, path, schema)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """Write headered CSV with a save mode, optionally one folder per key."""
    writer = df.write.mode(mode).options(**WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def source_file_name() -> Column:
    """Logical name of the file a row came from.

    A plain feed file is named after its content (``...-Project-Allocation.csv``).
    Files landed by Spark sit under a ``file_name=<name>`` folder with a
    generated part name; then that folder carries the logical name.
    """
    path = F.col("_metadata.file_path")
    folder = F.regexp_extract(path, r"/file_name=([^/]+)/", 1)
    return F.when(folder != F.lit(""), F.url_decode(F.url_decode(folder))).otherwise(
        F.col("_metadata.file_name")
    )


def rule_rows(df: DataFrame) -> DataFrame:
    """Rename rule file columns to the job names and keep the file name."""
    renamed = [F.col(f"`{src}`").alias(dst) for src, dst in zip(RULE_FILE_HEADER, RULE_COLUMNS)]
    return df.select(*renamed, source_file_name().alias(SOURCE_FILE))


def read_rule_files(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Rule CSV files as six text columns, the file name and its version."""
    raw = read_csv(spark, path, RULE_FILE_SCHEMA, check_header=True)
    rows = rule_rows(raw)
    return rows.withColumn(VERSION, rule_version(SOURCE_FILE))


def read_billing_files(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Billing report CSV files: 65 typed columns plus the logical file name."""
    from costshare.schemas import BILLING_REPORT_SCHEMA

    raw = read_csv(spark, path, BILLING_REPORT_SCHEMA, check_header=True)
    return raw.select("*", source_file_name().alias(SOURCE_FILE))
