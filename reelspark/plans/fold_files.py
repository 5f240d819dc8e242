"""The standard evaluation split files of a ratings table.

Five time-ordered folds give ``u1.base``/``u1.test`` .. ``u5.base``/``u5.test``
and two per-user holdouts (each user's 1st-10th and 11th-20th ratings) give
``ua`` and ``ub``. Each rating gets its rank among the user's ratings and its fold
once, and one table with both is sorted by user, then movie, and checkpointed;
every output is a filter of it, so its part files follow that order without
another sort. A rerun
into the same folder finds identical splits and keeps them, so the content is
the same after every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.operators import splits
from reelspark.operators.prepare import RATING_COLUMNS
from reelspark.sources.storage import fingerprints, united, write_current


def sorted_once(df: DataFrame) -> DataFrame:
    """``df`` range-partitioned and sorted by user, movie, ts, rating, and
    checkpointed: any filter of it keeps that order partition by partition,
    so the outputs that share it need no sort of their own."""
    return df.select(*RATING_COLUMNS, *[c for c in df.columns if c not in RATING_COLUMNS]) \
        .orderBy(*[F.col(c).asc_nulls_first() for c in ("user_id", "movie_id", "ts", "rating")]).checkpoint(eager=True)


def make_fold_files(ratings: DataFrame, output: str, k: int = 5) -> DataFrame:
    """Write the fourteen split folders under ``output``; return ``(name, rows)``.

    One pass over the sorted table takes the fingerprints of all outputs, from those
    of the rows that share their fold and holdout.
    """
    spark = ratings.sparkSession
    rank = F.col("user_rank")
    held = F.lit("")
    for name, (start, stop) in splits.HOLDOUTS.items():
        held = F.when(rank.between(start, stop), name).otherwise(held)
    ranked = splits.user_ranks(ratings).select(*RATING_COLUMNS, held.alias("held"))
    ordered = sorted_once(splits.kfold_assign(ranked, ["ts", "user_id", "movie_id", "rating"], k))
    parts = fingerprints(ordered, RATING_COLUMNS, [F.col("fold"), F.col("held")])
    tests = [(f"u{i}", "fold", i) for i in range(1, k + 1)] + [(name, "held", name) for name in splits.HOLDOUTS]
    report = []
    for name, column, value in tests:
        for side in ("base", "test"):
            inside = F.col(column) == value
            own = united([part for key, part in parts.items() if (key[column == "held"] == value) == (side == "test")])
            rows = ordered.where(inside if side == "test" else ~inside).select(*RATING_COLUMNS)
            write_current(rows, f"{output}/{name}.{side}", own)
            report.append((f"{name}.{side}", own[0]))
    return spark.createDataFrame(report, "name string, rows bigint")
