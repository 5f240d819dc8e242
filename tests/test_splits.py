"""Splits against brute-force versions on small rows with copies and nulls,
and their independence from partitioning."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelspark.operators import ranking, splits
from reelspark.plans import fold_files
from reelspark.sources.tables import RATINGS_SCHEMA


def made_up_ratings(n=300, seed=7):
    """Made-up ratings: a hot group of identical rows, repeated rows, null
    movie ids and ratings, and a heavy user."""
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        user = 1 if rnd.random() < 0.3 else rnd.randint(2, 20)
        movie = None if rnd.random() < 0.03 else rnd.randint(1, 15)
        rating = None if rnd.random() < 0.03 else rnd.randint(1, 5)
        rows.append((user, movie, rating, rnd.randint(0, 40)))
    rows += [(3, 17, 4, 5)] * (n // 3)
    rows += rows[:25]
    rnd.shuffle(rows)
    return rows


def key(v):
    return (v is not None, v if v is not None else 0)


def brute_kfold(rows, k=5):
    ordered = sorted(rows, key=lambda r: (key(r[3]), key(r[0]), key(r[1]), key(r[2])))
    n = len(ordered)
    return Counter((r, (i * k) // n + 1) for i, r in enumerate(ordered))


def test_kfold_matches_brute_force(spark):
    rows = made_up_ratings()
    df = spark.createDataFrame(rows, RATINGS_SCHEMA)
    got = Counter(((r.user_id, r.movie_id, r.rating, r.ts), r.fold) for r in splits.kfold_split(df).collect())
    assert got == brute_kfold(rows)
    again = Counter(((r.user_id, r.movie_id, r.rating, r.ts), r.fold)
                    for r in splits.kfold_split(df.repartition(5, "ts")).collect())
    assert again == got


def brute_holdout(rows, start, stop, cap):
    by_user = {}
    for r in sorted(rows, key=lambda r: (r[0], key(r[3]), key(r[1]), key(r[2]))):
        by_user.setdefault(r[0], []).append(r)
    ranked = [(r, i + 1) for user_rows in by_user.values() for i, r in enumerate(user_rows)]
    candidates = [(r, rk) for r, rk in ranked if start <= rk <= stop]
    if cap > 0:
        candidates.sort(key=lambda x: (key(x[0][3]), x[0][0], key(x[0][1]), key(x[0][2])))
        test_rows = Counter(r for r, _ in candidates[:cap])
    else:
        test_rows = Counter(r for r, _ in candidates)
    return ranked, test_rows


@pytest.mark.parametrize("start,stop,cap", [(1, 10, 0), (2, 4, 7), (11, 20, 0)])
def test_per_user_holdout_matches_brute_force(spark, start, stop, cap):
    rows = made_up_ratings()
    df = spark.createDataFrame(rows, RATINGS_SCHEMA)
    out = splits.per_user_holdout(df, start, stop, cap).collect()
    ranked, test_rows = brute_holdout(rows, start, stop, cap)
    assert Counter((r.user_id, r.movie_id, r.rating, r.ts, r.user_rank) for r in out) == Counter(
        (*r, rk) for r, rk in ranked)
    got_test = Counter((r.user_id, r.movie_id, r.rating, r.ts) for r in out if r.side == "test")
    assert got_test == test_rows
    for r in out:
        if r.side == "test":
            assert start <= r.user_rank <= stop


def test_ranks_of_users_that_span_partitions(spark):
    rows = [(u, m, 3, m) for u, n in ((None, 40), (1, 300), (2, 1), (3, 1), (4, 200), (9, 2)) for m in range(n)]
    df = spark.createDataFrame(rows, RATINGS_SCHEMA)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = splits.per_user_holdout(df, 1, 10).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert Counter((r.user_id, r.movie_id, r.user_rank, r.side) for r in out) == Counter(
        (u, m, m + 1, "test" if m < 10 else "train") for u, m, _, _ in rows)


def test_sort_split_positions(spark):
    rows = made_up_ratings()
    df = spark.createDataFrame(rows, RATINGS_SCHEMA)
    out = sorted(splits.sort_split(df).collect(), key=lambda r: r.position)
    assert [r.position for r in out] == list(range(1, len(rows) + 1))
    expected = sorted(rows, key=lambda r: (r[0], key(r[1]), key(r[3]), key(r[2])))
    assert [(r.user_id, r.movie_id, r.rating, r.ts) for r in out] == expected


def test_expand_copies_splits_large_groups(spark):
    df = spark.createDataFrame([(1, 7), (2, 1), (3, 25)], "id long, _w long")
    out = ranking.expand_copies(df, chunk=4).collect()
    got = Counter(r.id for r in out)
    assert got == {1: 7, 2: 1, 3: 25}
    assert sorted(r._k for r in out if r.id == 3) == list(range(25))


@pytest.mark.parametrize("limit", [1_000_000, 5])
def test_stratified_split_quotas_and_partition_independence(spark, limit, monkeypatch):
    monkeypatch.setattr(splits, "EXACT_LIMIT", limit)
    rows = made_up_ratings(400)
    df = spark.createDataFrame(rows, RATINGS_SCHEMA).withColumn(
        "engagement", F.when(F.col("rating") >= 4, 1).otherwise(0).cast("bigint"))
    counts = Counter(1 if (r[2] or 0) >= 4 else 0 for r in rows)
    quotas = splits.class_quotas(dict(counts), 0.2)
    a = splits.stratified_split(df).collect()
    got = Counter((r.engagement, r.side) for r in a)
    for c, q in quotas.items():
        assert got[(c, "test")] == q and got[(c, "train")] == counts[c] - q
    assert sum(quotas.values()) == math.ceil(0.2 * len(rows))
    b = splits.stratified_split(df.repartition(3, "user_id").orderBy("ts")).collect()
    assert Counter(tuple(r) for r in a) == Counter(tuple(r) for r in b)


def test_approx_split_is_content_keyed(spark):
    rows = made_up_ratings(2000)
    df = spark.createDataFrame(rows, RATINGS_SCHEMA).withColumn("engagement", F.lit(1).cast("bigint"))
    out = splits.approx_stratified_split(df).collect()
    sides = {}
    for r in out:
        sides.setdefault((r.user_id, r.movie_id, r.rating, r.ts), set()).add(r.side)
    assert all(len(s) == 1 for s in sides.values())
    distinct_test = sum(1 for s in sides.values() if "test" in s)
    n = len(sides)
    assert abs(distinct_test - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 1


def test_kfold_boundaries_between_buckets(spark):
    rows = [(1, 1, 3, t) for t in range(10)]
    df = spark.createDataFrame(rows, RATINGS_SCHEMA)
    got = sorted((r.ts, r.fold) for r in splits.kfold_split(df).collect())
    assert got == [(t, t // 2 + 1) for t in range(10)]


def test_fold_files_rank_each_users_ratings_once(spark, scratch, monkeypatch):
    ranked, exact_rank = [], splits.exact_rank
    monkeypatch.setattr(splits, "exact_rank", lambda *a, **k: ranked.append(k.get("within")) or exact_rank(*a, **k))
    rows = [(u, m, m % 5 + 1, 100 * m + u) for u in range(3) for m in range(25)] + [(1, 3, 4, 301)] * 4
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating bigint, ts bigint")
    sizes = {r.name: r.rows for r in fold_files.make_fold_files(df, f"{scratch}/splits").collect()}
    assert ranked.count("user_id") == 1
    assert sizes["ua.test"] == sizes["ub.test"] == 30 and sizes["ua.base"] == len(rows) - 30
    assert all(sizes[f"{n}.base"] + sizes[f"{n}.test"] == len(rows) for n in ("u1", "u2", "u3", "u4", "u5", "ua", "ub"))


def test_holdouts_rank_ratings_without_counting_copies_first(spark, monkeypatch):
    monkeypatch.setattr(splits, "weighted_distinct", None)
    df = spark.createDataFrame([(1, 2, 3, 4)] * 12 + [(1, 2, 3, 5), (2, 2, 3, 4)], "user_id bigint, movie_id bigint, rating bigint, ts bigint")
    out = splits.per_user_holdout(df).collect()
    assert sorted(r.user_rank for r in out if r.user_id == 1) == list(range(1, 14))
    assert sum(r.side == "test" for r in out) == 11
