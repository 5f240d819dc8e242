"""Helpers on DataFrames shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Stands for a null id, so that null ids compare and join; sorts before all others.
NULL_ID = -(2**63)

KEY = ["id", "crc"]


def work_folder(spark: SparkSession, name: str) -> str:
    """A new path below the folder that the cluster shares for checkpoints."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, and
    readable after the executors that computed it are lost."""
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns record, id, crc and text.

    ``id`` and ``crc`` (a checksum of the text) name a document: rows that share
    both are one document repeated, and rows that share only the id are told
    apart. A null id becomes NULL_ID and a null text the empty text.
    """
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    return docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("record"),
        F.coalesce(docs[id_col].cast("long"), F.lit(NULL_ID)).alias("id"),
        F.crc32(text.cast("binary")).alias("crc"),
        text.alias("text"),
    )


def covered(spans: Column) -> Column:
    """Number of positions inside at least one (start, end) struct of an array."""
    return F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["upto"], s["start"]))).alias("n"),
            F.greatest(a["upto"], s["end"]).alias("upto"),
        ),
        lambda a: a["n"],
    )


def held_out(id_col: Column) -> Column:
    """True for the fifth of all documents that no model learns from; a null id is in it."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 5 == 0, F.lit(True))
