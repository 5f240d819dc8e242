"""Writing tables without ever deleting data.

A table that may be written again lives in versions: every write of different rows
adds a folder ``version=<id>`` and then names it in ``_current``, and readers take
the version named last. A rerun with the same rows keeps the version that is there.
Comparisons use an order-independent fingerprint of whole rows - the row count and
two independent sums of 64-bit row hashes, each column paired with its null flag so
nulls in different columns never cancel - computed in one pass per side without a
shuffle.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _sums(columns: list[str]) -> list[Column]:
    parts = []
    for c in columns:
        parts += [F.col(c), F.col(c).isNull()]
    hashes = [F.xxhash64(F.lit(seed), *parts).cast("decimal(38,0)") for seed in (1, 2)]
    return [F.count("*").alias("n"), *[F.sum(h).alias(f"s{i}") for i, h in enumerate(hashes, 1)]]


def fingerprint(df: DataFrame) -> tuple:
    """(rows, hash sum, second hash sum) of a table as a multiset of rows."""
    return tuple(df.agg(*_sums(df.columns)).first())


def fingerprints(df: DataFrame, columns: list[str], by: list[Column]) -> dict[tuple, tuple]:
    """The fingerprint of ``columns`` for the rows of each value of ``by``."""
    keys = [key.alias(f"k{i}") for i, key in enumerate(by)]
    return {tuple(r)[: len(by)]: tuple(r)[len(by) :] for r in df.groupBy(*keys).agg(*_sums(columns)).collect()}


def united(parts: list[tuple]) -> tuple:
    """The fingerprint of the rows of several tables together."""
    return tuple(sum(x) for x in zip(*parts)) if parts else (0, None, None)


def current_version(spark: SparkSession, path: str) -> str | None:
    """Name of the version of the table at ``path`` that readers see."""
    try:
        named = spark.read.schema("version STRING, place BIGINT").parquet(f"{path}/_current").orderBy(F.desc("place"), "version").first()
    except AnalysisException:
        return None
    return named and named["version"]


def read_current(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The current rows of the table at ``path``, or None when it was never written."""
    version = current_version(spark, path)
    return version and spark.read.schema(schema).parquet(f"{path}/version={version}")


def write_current(df: DataFrame, path: str, source: tuple | None = None) -> DataFrame:
    """Make the rows of ``df`` the current ones at ``path`` and read them back; fails
    if they came back different. An interrupted write is never seen. ``source`` is the
    fingerprint of ``df``, if it is known already."""
    spark = df.sparkSession
    source = source or fingerprint(df)
    existing = read_current(spark, path, df.schema)
    if existing is not None and fingerprint(existing) == source:
        return existing
    version = uuid.uuid4().hex
    df.write.mode("error").parquet(f"{path}/version={version}")
    written = spark.read.schema(df.schema).parquet(f"{path}/version={version}")
    if fingerprint(written) != source:
        raise OSError(f"{path}/version={version} differs from what was written")
    spark.createDataFrame([(version, time.time_ns())], "version STRING, place BIGINT").coalesce(1).write.mode("append").parquet(f"{path}/_current")
    return written
