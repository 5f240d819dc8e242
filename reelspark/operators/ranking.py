"""Exact ranks over distributed data, safe under skew.

Splits need exact positions (the r-th row in some order), and Spark's
``row_number`` over a global or a per-label window runs in one task, while a
window per user puts the heaviest user in one task. Instead:

1. the keys are made distinct, so that ranges balance even if a third of the data
   are copies: rows are either reduced to *distinct rows with a weight* (partial
   aggregation), or copies are told apart by where they stand in the input;
2. the rows are range-partitioned and sorted by the order key, and the sorted
   table is written to the shared folder with the number of each row's range,
   which cuts lineage;
3. on the way there one pass over each sorted partition computes the running
   weight inside it (Arrow batches, a vectorised cumulative sum);
   a small aggregate then gives each partition's total, and their prefix sums -
   one row per partition - are broadcast back as offsets.

A rank within groups (a user's ratings, say) comes from the same pass: groups are
contiguous in the order, so a row's rank in its group is its rank less that of the
group's first row, and only a group that continues from an earlier partition has
to look that up among the partition totals. No group ever meets in one task.

Each distinct row then knows the rank of its first copy (``_lo``) and its
number of copies (``_w``). :func:`expand_copies` turns such rows back into one
row per copy with a copy index, splitting very large copy groups into chunks
that are spread over tasks before they are exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelspark.config import new_work_folder

WEIGHT = "_w"
FIRST_RANK = "_lo"
COPY_INDEX = "_k"
COPY_CHUNK = 100_000


def weighted_distinct(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct values of ``columns`` with their number of copies in ``_w``."""
    return df.groupBy(*columns).agg(F.count("*").alias(WEIGHT))


def _running_weight(weight: str | None, within: str | None):
    """Per-partition exclusive running sum of ``weight`` (``_before``) and its
    value at the first row of the current ``within`` group (``_group_before``).
    Without ``weight`` every row weighs 1.

    Defined as a closure so that it is shipped by value to the Python workers.
    """

    def run(batches):
        import numpy as np
        import pyarrow as pa

        carried, group_before, previous = 0, 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            w = batch.column(weight).to_numpy(zero_copy_only=False).astype(np.int64) if weight else np.ones(batch.num_rows, np.int64)
            before = carried + np.cumsum(w) - w
            carried += int(w.sum())
            starts = np.zeros(len(w), np.int64)
            if within:
                group = batch.column(within)
                known = group.is_valid().to_numpy(zero_copy_only=False)
                value = group.fill_null(0).to_numpy(zero_copy_only=False)
                new = np.empty(len(w), bool)
                new[0] = previous != (known[0], value[0])
                new[1:] = (value[1:] != value[:-1]) | (known[1:] != known[:-1])
                starts = np.maximum.accumulate(np.where(new, before, group_before))
                group_before, previous = int(starts[-1]), (known[-1], value[-1])
            yield batch.append_column("_before", pa.array(before)).append_column("_group_before", pa.array(starts))

    return run


def exact_rank(df: DataFrame, order: list[Column], weight: str | None = WEIGHT, rank: str = FIRST_RANK,
               total: str = "_n", within: str | None = None) -> DataFrame:
    """Add ``rank`` (rank of the first copy, from 1) and ``total`` (all weight).

    ``df`` must be distinct in the order key and carry a positive integer
    ``weight`` column; every other column passes through unchanged. With
    ``within``, the integer column that leads the order (nulls first), ``rank``
    restarts at 1 in each of its values.

    With ``weight`` None every row counts 1 and rows may be equal, if they are so in
    all columns; ``df`` must then be read from files, where rows keep their places.
    """
    spark = df.sparkSession
    if weight is None:
        df, order = df.withColumn("_place", F.monotonically_increasing_id()), [*order, F.col("_place")]
    # Ranges are numbered in key order, and so are the tasks that sort them.
    numbered = df.orderBy(*order).drop("_place").withColumn("_pid", F.spark_partition_id())
    schema = T.StructType(numbered.schema.fields + [
        T.StructField("_before", T.LongType(), False), T.StructField("_group_before", T.LongType(), False)])
    path = new_work_folder(spark, "ranked")
    numbered.mapInArrow(_running_weight(weight, within), schema).write.parquet(path)
    ranked = spark.read.schema(schema).parquet(path)

    group = F.struct(F.col(within) if within else F.lit(0))
    totals = ranked.groupBy("_pid").agg(
        F.sum(weight or F.lit(1)).alias("_pw"), F.min(group).alias("_first"),
        F.max(F.struct(group.alias("group"), "_group_before")).alias("_last"))
    by_range = Window.orderBy("_pid")
    earlier = by_range.rowsBetween(Window.unboundedPreceding, -1)
    everything = by_range.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        "_pid", "_first", "_last",
        F.coalesce(F.sum("_pw").over(earlier), F.lit(0)).alias("_off"),
        F.sum("_pw").over(everything).alias(total),
        F.coalesce(F.lag("_last.group").over(by_range) == F.col("_first"), F.lit(False)).alias("_continues"),
    )
    # Where the last group of a range began; null when it fills the whole range
    # and began in an earlier one.
    began = F.when(~F.col("_continues") | (F.col("_last.group") != F.col("_first")),
                   F.col("_off") + F.col("_last._group_before"))
    offsets = offsets.withColumn("_began", began).select(
        "_pid", "_off", total,
        F.when(F.col("_continues"), F.last("_began", ignorenulls=True).over(earlier))
        .otherwise(F.col("_off")).alias("_first_before"),
    )
    group_before = F.when(F.col("_group_before") == 0, F.col("_first_before")).otherwise(
        F.col("_off") + F.col("_group_before"))
    start = group_before if within else F.lit(0)
    # One offsets row per range: its size is bounded by
    # the partition count, never by the data.
    return (
        ranked.join(F.broadcast(offsets), "_pid", "inner")
        .withColumn(rank, (F.col("_off") + F.col("_before") + 1 - start).cast("bigint"))
        .drop("_pid", "_before", "_group_before", "_off", "_first_before")
    )


def expand_copies(df: DataFrame, weight: str = WEIGHT, index: str = COPY_INDEX,
                  chunk: int = COPY_CHUNK) -> DataFrame:
    """One output row per copy (``weight`` of them), numbered 0.. in ``index``.

    Groups of at most ``chunk`` copies explode in place; larger groups are
    first cut into chunks that are redistributed round-robin, so no task has to
    emit a whole hot group.
    """
    w = F.col(weight)
    small = df.where(w <= chunk).withColumn(index, F.explode(F.sequence(F.lit(0).cast("bigint"), w - 1)))
    chunks = (
        df.where(w > chunk)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(w / chunk).cast("bigint") - 1)))
        .repartition("_chunk")
    )
    big = chunks.withColumn(
        index,
        F.explode(F.sequence(F.col("_chunk") * chunk, F.least(w, (F.col("_chunk") + 1) * chunk) - 1)),
    ).drop("_chunk")
    return small.unionByName(big)
