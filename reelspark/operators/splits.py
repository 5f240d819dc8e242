"""Reproducible train/test, fold and per-user holdout splits.

Every split depends only on row contents and parameters, never on partitioning
or arrival order. Identical rows are interchangeable, so they are handled as
one distinct row with a copy count wherever an exact position matters.

The exact stratified split never ranks the whole table: a keyed hash orders
rows within each class, small histograms of the hash's bits (4,096 buckets
per class and level, whatever the data size) locate the one bucket per class
where the test quota ends, every other row gets its side in a map-only pass,
and only the rows of those boundary buckets are ranked exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelspark.config import SEED, TEST_SHARE
from reelspark.operators.prepare import RATING_COLUMNS
from reelspark.operators.ranking import (
    COPY_INDEX, FIRST_RANK, WEIGHT, exact_rank, expand_copies, weighted_distinct,
)

LEVEL_BITS = 12
BOUNDARY_BUCKETS = 1 << 12
LEVELS = 5
EXACT_LIMIT = 1_000_000

# The standard per-user holdouts: first and last rating of each user to test on.
HOLDOUTS = {"ua": (1, 10), "ub": (11, 20)}


def row_hash(columns: list[str], seed: int) -> Column:
    """64-bit hash of the seed and the whole row: equal rows, equal hash."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])


def uniform(h: Column) -> Column:
    """Map a 64-bit hash to a double uniform in [0, 1)."""
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2 ** 53))


# ---------------------------------------------------------------- stratified

def class_quotas(counts: dict[int, int], test_share: float) -> dict[int, int]:
    """Exact test rows per class: ``floor(t * n_c / n)`` with ``t = ceil(share * n)``,
    leftover units to the largest fractional parts, the lower label on a tie."""
    n = sum(counts.values())
    if n == 0:
        return {}
    t = math.ceil(test_share * n)
    quotas = {c: (t * k) // n for c, k in counts.items()}
    left = t - sum(quotas.values())
    by_fraction = sorted(counts, key=lambda c: (-((t * counts[c]) % n), c))
    for c in by_fraction[:left]:
        quotas[c] += 1
    return quotas


def _bucket(h: Column, level: int) -> Column:
    """The ``level``-th group of ``LEVEL_BITS`` bits of ``h``, from the top."""
    shift = 64 - LEVEL_BITS * (level + 1)
    return F.shiftrightunsigned(h, shift).bitwiseAND(F.lit((1 << LEVEL_BITS) - 1))


def stratified_split(df: DataFrame, label: str = "engagement", test_share: float = TEST_SHARE,
                     seed: int = SEED) -> DataFrame:
    """``df`` plus ``side`` ("test"/"train"): exactly the class quota of each
    class is test, chosen by a seeded hash of the row.

    Rows of a class are ordered by the hash (then by content). Histograms of
    successive 12-bit groups of the hash - one small aggregate per level,
    each restricted to the bucket where the quota ends - narrow that bucket
    until it holds at most ``EXACT_LIMIT`` rows; all other rows get their side
    in one map-only pass, and the rows of the final bucket, reduced to
    distinct rows with copy counts, are ranked exactly.
    """
    columns = df.columns
    keyed = df.withColumn("_h", row_hash(columns, seed))
    lab, h = F.col(label), F.col("_h")

    first = keyed.groupBy(label, _bucket(h, 0).alias("_b")).agg(F.count("*").alias("_c")).collect()
    counts: dict[int, int] = {}
    for r in first:
        counts[r[label]] = counts.get(r[label], 0) + r["_c"]
    small = {c: k for c, k in counts.items() if k < 2}
    if small:
        raise ValueError(f"cannot stratify: classes with fewer than 2 rows: {small}")
    quotas = class_quotas(counts, test_share)

    # Per class still being narrowed: the chosen bucket per level and the
    # test rows still owed inside the current bucket.
    prefix: dict[int, list[int]] = {c: [] for c, q in quotas.items() if 0 < q < counts[c]}
    owed = {c: quotas[c] for c in prefix}
    histogram = first
    level = 0
    while prefix:
        narrowing = {}
        for c in prefix:
            buckets = sorted((r["_b"], r["_c"]) for r in histogram if r[label] == c)
            before = 0
            for b, k in buckets:
                if before + k >= owed[c]:
                    prefix[c].append(b)
                    owed[c] -= before
                    if k > EXACT_LIMIT and level + 1 < LEVELS:
                        narrowing[c] = True
                    break
                before += k
        if not narrowing:
            break
        level += 1
        inside = F.lit(False)
        for c in narrowing:
            cond = lab == F.lit(c)
            for lv, b in enumerate(prefix[c]):
                cond = cond & (_bucket(h, lv) == F.lit(b))
            inside = inside | cond
        histogram = (keyed.where(inside).groupBy(label, _bucket(h, level).alias("_b"))
                     .agg(F.count("*").alias("_c")).collect())
        for c in list(prefix):
            if c not in narrowing:
                histogram = [r for r in histogram if r[label] != c]

    side = F.lit(None).cast("string")
    for c, q in quotas.items():
        if q == 0:
            decided = F.lit("train")
        elif q == counts[c]:
            decided = F.lit("test")
        else:
            decided = F.lit(None).cast("string")
            for lv in reversed(range(len(prefix[c]))):
                b = F.lit(prefix[c][lv])
                decided = F.when(_bucket(h, lv) < b, "test").when(_bucket(h, lv) > b, "train").otherwise(decided)
        side = F.when(lab == F.lit(c), decided).otherwise(side)
    sided = keyed.withColumn("side", side)
    settled = sided.where(F.col("side").isNotNull()).select(*columns, "side")
    if not prefix:
        return settled

    # The last buckets: distinct rows with copy counts, ranked by hash and
    # content inside each class (at most EXACT_LIMIT rows per class).
    boundary = weighted_distinct(sided.where(F.col("side").isNull()).drop("side"), columns + ["_h"])
    order = Window.partitionBy(label).orderBy(h.asc(), *[F.col(c).asc_nulls_first() for c in columns])
    earlier = F.coalesce(F.sum(WEIGHT).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    test_copies = F.lit(0).cast("bigint")
    for c, rem in owed.items():
        test_copies = F.when(lab == F.lit(c), F.greatest(F.lit(0), F.least(F.col(WEIGHT), F.lit(rem) - earlier))).otherwise(test_copies)
    ranked = boundary.withColumn("_test", test_copies)
    exact = expand_copies(ranked).select(
        *columns, F.when(F.col(COPY_INDEX) < F.col("_test"), "test").otherwise("train").alias("side")
    )
    return settled.unionByName(exact)


def approx_stratified_split(df: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """``df`` plus ``side``: each row is test with probability ``test_share``,
    decided by a seeded hash of the row alone (map-only, no shuffle)."""
    u = uniform(row_hash(df.columns, seed))
    return df.withColumn("side", F.when(u < F.lit(test_share), "test").otherwise("train"))


def split_summary(split: DataFrame, label: str = "engagement") -> DataFrame:
    """Rows per side and class, all four combinations, from one aggregate."""
    cells = []
    for side in ("train", "test"):
        for c in (0, 1):
            hit = (F.col("side") == side) & (F.col(label) == c)
            cells.append(F.coalesce(F.sum(F.when(hit, 1).otherwise(0)), F.lit(0)).alias(f"{side}{c}"))
    counts = split.agg(*cells)
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(side).alias("side"), F.lit(c).cast("bigint").alias(label),
                 F.col(f"{side}{c}").cast("bigint").alias("rows"))
        for side in ("train", "test") for c in (0, 1)
    ])).alias("s")).select("s.*")


# ---------------------------------------------------------------- folds

def _rating_order(first: list[str]) -> list[Column]:
    rest = [c for c in RATING_COLUMNS if c not in first]
    return [F.col(c).asc_nulls_first() for c in first + rest]


def _fold_of(rank: Column, n: int, k: int) -> Column:
    return (F.floor((rank - 1) * k / F.lit(n)) + 1).cast("bigint")


def kfold_assign(df: DataFrame, order_columns: list[str], k: int = 5) -> DataFrame:
    """``df`` plus ``fold`` 1..k: contiguous blocks in order of
    ``order_columns`` (ascending, nulls first; remaining columns break ties
    between rows that differ elsewhere), sizes floor or ceiling of n/k.

    Only the k-1 fold boundaries need exact ranks. A histogram of the first
    order column in at most 4,096 equal-width buckets (one aggregate) gives
    every bucket its rank range; a bucket inside one fold gets that fold in a
    map-only pass, and only the rows of the (at most k-1) buckets that hold a
    boundary are ranked exactly.
    """
    columns = df.columns
    first = F.col(order_columns[0])
    stats = df.agg(F.min(first).alias("lo"), F.max(first).alias("hi"), F.count("*").alias("n")).first()
    n = stats["n"]
    if n == 0:
        return df.withColumn("fold", F.lit(None).cast("bigint"))
    lo, hi = stats["lo"], stats["hi"]
    if lo is None:
        bucket = F.lit(-1).cast("bigint")
    else:
        width = max(1, -(-(hi - lo + 1) // BOUNDARY_BUCKETS))
        bucket = F.when(first.isNull(), F.lit(-1)).otherwise(F.floor((first - F.lit(lo)) / F.lit(width))).cast("bigint")
    keyed = df.withColumn("_bucket", bucket)
    histogram = sorted((r["_bucket"], r["count"]) for r in keyed.groupBy("_bucket").count().collect())

    def fold_of(rank: int) -> int:
        return (rank - 1) * k // n + 1

    # Folds grow with the bucket, so between two boundary buckets every
    # bucket has the same fold: a short CASE over the boundaries decides
    # every row that is not in a boundary bucket.
    boundary, start, boundary_rows = {}, 1, 0
    current = fold_of(1)
    branches = []  # (bucket, fold of every bucket below it, whether it is a boundary bucket)
    for b, c in histogram:
        end = start + c - 1
        if fold_of(start) != fold_of(end):
            branches.append((b, current, True))
            boundary[b] = (start, boundary_rows)
            boundary_rows += c
            current = fold_of(min(end + 1, n))
        elif fold_of(start) != current:
            branches.append((b, current, False))
            current = fold_of(start)
        start = end + 1
    bucket_col = F.col("_bucket")
    fold_expr = F.lit(current).cast("bigint")
    for b, below, is_boundary in reversed(branches):
        inner = F.when(bucket_col < b, F.lit(below).cast("bigint"))
        if is_boundary:
            inner = inner.when(bucket_col == b, F.lit(None).cast("bigint"))
        fold_expr = inner.otherwise(fold_expr)
    decided = keyed.withColumn("fold", fold_expr)
    settled = decided.where(F.col("fold").isNotNull()).select(*columns, "fold")
    if not boundary:
        return settled
    in_boundary = decided.where(F.col("fold").isNull()).drop("fold")
    rest = [c for c in columns if c not in order_columns]
    grouped = weighted_distinct(in_boundary, columns + ["_bucket"])
    order = [F.col("_bucket").asc()] + [F.col(c).asc_nulls_first() for c in order_columns + rest]
    ranked = exact_rank(grouped, order)
    shift = F.lit(0).cast("bigint")
    for b, (bucket_start, rows_before) in boundary.items():
        shift = F.when(bucket_col == b, F.lit(bucket_start - 1 - rows_before)).otherwise(shift)
    rows = expand_copies(ranked.withColumn("_shift", shift))
    rank = F.col(FIRST_RANK) + F.col(COPY_INDEX) + F.col("_shift")
    return settled.unionByName(rows.select(*columns, _fold_of(rank, n, k).alias("fold")))


def kfold_split(ratings: DataFrame, k: int = 5) -> DataFrame:
    """Each rating with its fold 1..k in order of ts, user, movie and rating."""
    return kfold_assign(ratings.select(*RATING_COLUMNS), ["ts", "user_id", "movie_id", "rating"], k)


def fold_complement(folds: DataFrame, i: int) -> DataFrame:
    """Every rating outside fold ``i``, repeats kept."""
    return folds.where(F.col("fold") != i)


def user_ranks(ratings: DataFrame) -> DataFrame:
    """Each rating, read from files, with its ``user_rank``: its place among the
    user's ratings by ts, movie and rating, nulls first."""
    order = _rating_order(["user_id", "ts", "movie_id", "rating"])
    ranked = exact_rank(ratings.select(*RATING_COLUMNS), order, weight=None, rank="user_rank", within="user_id")
    return ranked.select(*RATING_COLUMNS, "user_rank")


def per_user_holdout(ratings: DataFrame, start: int = 1, stop: int = 10, max_test: int = 0) -> DataFrame:
    """Each rating with ``user_rank`` (per user, by ts, movie, rating, nulls
    first) and ``side``: ranks start..stop are test, capped overall at the
    first ``max_test`` candidates by ts, user, movie, rating when positive."""
    ranked = user_ranks(ratings)
    candidate = F.col("user_rank").between(start, stop)
    if max_test <= 0:
        return ranked.withColumn("side", F.when(candidate, "test").otherwise("train"))
    order = [*_rating_order(["ts", "user_id", "movie_id", "rating"]), F.col("user_rank")]
    capped = exact_rank(ranked.where(candidate).withColumn(WEIGHT, F.lit(1)), order)
    tested = capped.select(*ranked.columns, F.when(F.col(FIRST_RANK) <= max_test, "test").otherwise("train").alias("side"))
    return tested.unionByName(ranked.where(~candidate).withColumn("side", F.lit("train")))


def holdout_summary(ratings: DataFrame) -> DataFrame:
    """Per user: rating rows and how many of them each standard per-user holdout
    (1st to 10th and 11th to 20th rating) tests on, counted in the holdouts."""
    tested = [F.count_if(F.col("user_rank").between(*ranks)).alias(f"{name}_test_rows") for name, ranks in HOLDOUTS.items()]
    return user_ranks(ratings).groupBy("user_id").agg(F.count("*").alias("rows"), *tested)


def sort_split(split: DataFrame) -> DataFrame:
    """``position`` 1..m in order of user, movie (nulls first), ts, rating."""
    grouped = weighted_distinct(split.select(*RATING_COLUMNS), RATING_COLUMNS)
    ranked = exact_rank(grouped, _rating_order(["user_id", "movie_id", "ts", "rating"]))
    rows = expand_copies(ranked)
    return rows.select((F.col(FIRST_RANK) + F.col(COPY_INDEX)).cast("bigint").alias("position"), *RATING_COLUMNS)


SPLIT_SUMMARY_SQL = """
WITH l AS (SELECT CASE WHEN rating >= 4 THEN 1 ELSE 0 END AS c FROM ratings),
n AS (SELECT count(*) AS n, ceil(0.2 * count(*)) AS t FROM l),
k AS (SELECT c, count(*) AS nc FROM l GROUP BY c),
q AS (SELECT k.c, k.nc, (n.t * k.nc) // n.n AS fl, (n.t * k.nc) % n.n AS rem, n.t, n.n FROM k, n),
extra AS (SELECT c, row_number() OVER (ORDER BY rem DESC, c ASC) AS pos,
                 t - sum(fl) OVER () AS leftover FROM q),
quota AS (SELECT q.c, q.nc, q.fl + CASE WHEN e.pos <= e.leftover THEN 1 ELSE 0 END AS qc
          FROM q JOIN extra e ON q.c = e.c),
cls AS (SELECT * FROM (VALUES (0), (1)) v(c)),
sides AS (SELECT * FROM (VALUES ('train'), ('test')) s(side))
SELECT s.side, CAST(cls.c AS BIGINT) AS engagement,
       CAST(coalesce(CASE WHEN s.side = 'test' THEN quota.qc ELSE quota.nc - quota.qc END, 0) AS BIGINT) AS rows
FROM sides s CROSS JOIN cls LEFT JOIN quota ON quota.c = cls.c
"""

KFOLD_SPLIT_SQL = """
WITH r AS (
  SELECT user_id, movie_id, rating, ts,
         row_number() OVER (ORDER BY ts NULLS FIRST, user_id NULLS FIRST, movie_id NULLS FIRST,
                                     rating NULLS FIRST) AS rk,
         count(*) OVER () AS n
  FROM ratings)
SELECT user_id, movie_id, rating, ts, CAST(floor((rk - 1) * 5 / n) + 1 AS BIGINT) AS fold FROM r
"""

FOLD_COMPLEMENT_SQL = f"SELECT * FROM ({KFOLD_SPLIT_SQL}) WHERE fold <> 1"

PER_USER_HOLDOUT_SQL = """
WITH r AS (
  SELECT user_id, movie_id, rating, ts,
         row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST, movie_id NULLS FIRST,
                                                        rating NULLS FIRST) AS user_rank
  FROM ratings)
SELECT user_id, movie_id, rating, ts, CAST(user_rank AS BIGINT) AS user_rank,
       CASE WHEN user_rank BETWEEN 1 AND 10 THEN 'test' ELSE 'train' END AS side
FROM r
"""

HOLDOUT_SUMMARY_SQL = """
SELECT user_id, count(*) AS rows, least(count(*), 10) AS ua_test_rows, least(greatest(count(*) - 10, 0), 10) AS ub_test_rows
FROM ratings GROUP BY user_id
"""

SORT_SPLIT_SQL = f"""
WITH f AS ({KFOLD_SPLIT_SQL})
SELECT CAST(row_number() OVER (ORDER BY user_id, movie_id NULLS FIRST, ts, rating NULLS FIRST) AS BIGINT)
         AS position, user_id, movie_id, rating, ts
FROM f WHERE fold = 1
"""
