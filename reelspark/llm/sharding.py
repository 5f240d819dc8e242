"""Deal records to weighted shards by rendezvous hashing.

Every shard draws a number from the record's key and the shard's own number, and
the highest bid wins. A record's shard depends on nothing else, so a new shard
takes records only into itself, and a removed shard's records spread over the
others. Draws are scaled so that a shard wins in proportion to its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelspark.llm.frames import saved

#: Groups into which the records of each shard are dealt to number them in parallel.
GROUPS = 4096


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard of a key, from 0; ``weights`` has the weight of each shard."""

    def bid(shard: int, weight: float) -> Column:
        # A uniform draw from (0, 1) of 52 bits; -weight / ln(draw) is largest with a chance in proportion to the weight.
        draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12) + F.lit(0.5)) / F.lit(float(2**52))
        return F.struct((F.lit(-float(weight)) / F.ln(draw)).alias("bid"), F.lit(shard).alias("shard"))

    bids = [bid(shard, weight) for shard, weight in enumerate(weights) if weight > 0]
    return (F.greatest(*bids) if len(bids) > 1 else bids[0])["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: record, size (bytes of the text, and one), text_crc32,
    shard, slot (its number within the shard, from 0 without gaps), grown_shard
    (its shard if one more shard of mean weight were added).

    A null text is empty. All rows with a null id, and rows with equal ids, share
    a shard and get slots of their own.
    """
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    key = docs[id_col]
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("record"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        rendezvous_shard(key, weights).alias("shard"),
        rendezvous_shard(key, [*weights, sum(weights) / len(weights)]).alias("grown_shard"),
        F.xxhash64(F.coalesce(key.cast("string"), F.lit("")), F.crc32(text.cast("binary"))).alias("order"),
    ).withColumn("part", F.pmod("order", F.lit(GROUPS)).cast("int"))
    counts = saved(rows.groupBy("shard", "part").count(), "shard-counts")
    # At most GROUPS rows for each shard, whatever the number of records.
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("shard", "part", F.coalesce(before, F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("order"))
    return (
        rows.withColumn("place", place).join(F.broadcast(offsets), ["shard", "part"])
        .select("record", "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot"), "grown_shard")
    )
