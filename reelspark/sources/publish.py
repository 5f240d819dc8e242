"""Publishing the prepared tables to a folder or object-store prefix.

Each table is written with Spark's Parquet writer under ``<prefix>/<table>/`` (any
Hadoop-compatible URI) and confirmed by reading it back. Publishing changed data
adds a version that replaces the earlier one for readers (``read_published``);
nothing is deleted, and publishing the same rows again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from reelspark.sources.storage import current_version, fingerprint, read_current, write_current

PUBLISHED_TABLES = ["ratings", "movies", "users"]
MIB = 1048576.0


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], prefix: str) -> DataFrame:
    """Write each table under ``prefix`` and report ``(table, rows, ok)`` from
    a read-back; a table that cannot be written or verified reports ``ok``
    false and null rows, without stopping the others."""
    report = []
    for name, df in tables.items():
        try:
            report.append((name.lower(), write_current(df, f"{prefix.rstrip('/')}/{name.lower()}").count(), True))
        except Exception:
            report.append((name.lower(), None, False))
    return spark.createDataFrame(report, "table string, rows bigint, ok boolean")


def read_published(spark: SparkSession, prefix: str, table: str, schema) -> DataFrame | None:
    """The rows last published of a table, or None when there are none."""
    return read_current(spark, f"{prefix.rstrip('/')}/{table.lower()}", schema)


def list_published(spark: SparkSession, prefix: str, expected: list[str] = PUBLISHED_TABLES) -> DataFrame:
    """Per expected table: present, data file count and size in MiB under
    ``<prefix>/<table>/``, of the version that readers see. Only file metadata is
    read, never file contents; names starting with ``_`` or ``.`` are skipped by Spark's file listing."""
    base = prefix.rstrip("/")
    names = spark.createDataFrame([(t,) for t in expected], "table string")
    try:
        files = (
            spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
            .select("path", "length")
        )
        # path is a URI; the table is the first path component below the prefix
        versions = {t: current_version(spark, f"{base}/{t}") for t in expected}
        files = files.where(F.regexp_extract("path", "/version=([0-9a-f]+)/", 1).isin([v for v in versions.values() if v]))
        relative = F.regexp_extract(F.col("path"), r"^.*?" + _escape(base.split("://")[-1]) + r"/([^/]+)/", 1)
        per_table = files.select(relative.alias("table"), "length").groupBy("table").agg(
            F.count("*").alias("files"), F.sum("length").alias("bytes"))
    except AnalysisException:
        per_table = spark.createDataFrame([], "table string, files bigint, bytes bigint")
    joined = names.join(per_table, "table", "left")
    return joined.select(
        "table", (F.coalesce(F.col("files"), F.lit(0)) > 0).alias("present"),
        F.coalesce(F.col("files"), F.lit(0)).cast("bigint").alias("files"),
        (F.coalesce(F.col("bytes"), F.lit(0)).cast("double") / F.lit(MIB)).alias("size_mib"),
    )


def _escape(text: str) -> str:
    import re

    return re.escape(text)
