"""Table checks, recommendations, monitoring, drift, A/B tests and promotion against
plain re-implementations, on small tables made up for the tests."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelspark.config import GENRE_FLAG_COLUMNS
from reelspark.operators import evaluation, runs, table_checks
from reelspark.plans import training
from reelspark.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA, USERS_SCHEMA

UTC = dt.timezone.utc


def movie(i, date="4-Feb-1971", flags=()):
    return (i, f"film {i}", date, None, None, *[int(c in flags) for c in GENRE_FLAG_COLUMNS])


@pytest.fixture(scope="module")
def service(spark):
    """Ratings, movies and users with repeats, orphans and nulls."""
    rng = random.Random(11)
    movies = [movie(i, rng.choice([None, "", "1-Jan-1990", "02-Mar-1995", "3-Apr-2001"]), rng.sample(GENRE_FLAG_COLUMNS, 2)) for i in range(1, 31)]
    users = [(i, rng.choice([20, 30, None]), rng.choice("MF"), rng.choice(["cook", "none"]), "0") for i in range(1, 25)]
    start = int(dt.datetime(2021, 6, 1, tzinfo=UTC).timestamp())
    ratings = [(rng.randint(1, 26), rng.choice([*range(1, 33), None, 3, 3, 3]), rng.choice([1, 2, 3, 4, 5, None]), start + rng.randint(0, 400) * 86400) for _ in range(900)]
    ratings += [(1, i, 4, start) for i in range(1, 31)] + [(2, i, 4, start) for i in range(1, 26)] + ratings[:30]
    return (spark.createDataFrame(ratings, RATINGS_SCHEMA), spark.createDataFrame(movies + movies[:3], MOVIES_SCHEMA),
            spark.createDataFrame(users + users[:2] + [(5, 41, "M", "cook", "0")], USERS_SCHEMA))


def test_failing_rows_are_written_with_all_reasons(spark, scratch):
    ratings = spark.createDataFrame([(1, 10, 4, 0)] * 3 + [(1, None, 9, 0)] * 2 + [(7, 99, None, 0), (1, 10, 4, 1)], RATINGS_SCHEMA)
    movies = spark.createDataFrame([movie(10, "31-Feb-2000"), movie(10, "31-Feb-2000"), movie(11, ""), movie(12, "1971-02-04"), movie(13)], MOVIES_SCHEMA)
    users = spark.createDataFrame([(1, 20, "M", "cook", "0"), (1, 21, "M", None, "0"), (2, None, "F", "cook", "0")], USERS_SCHEMA)
    report = {(r.table, r.rule): (r.rows, r.failed) for r in table_checks.check_tables(ratings, movies, users, scratch).collect()}
    assert report == {
        ("ratings", "missing_movie"): (7, 2), ("ratings", "unknown_movie"): (7, 1), ("ratings", "unknown_user"): (7, 1),
        ("ratings", "invalid_rating"): (7, 3), ("ratings", "repeated_row"): (7, 3), ("movies", "missing_date"): (5, 1),
        ("movies", "invalid_date"): (5, 3), ("movies", "repeated_id"): (5, 1), ("users", "missing_attribute"): (3, 2), ("users", "repeated_id"): (3, 1),
    }
    failed = lambda table, key: Counter((r[key], tuple(r.rules)) for r in spark.read.parquet(f"{scratch}/{table}/failed").collect())
    assert failed("ratings", "movie_id") == {
        (10, ("repeated_row",)): 2, (None, ("invalid_rating", "missing_movie")): 1, (None, ("invalid_rating", "missing_movie", "repeated_row")): 1,
        (99, ("invalid_rating", "unknown_movie", "unknown_user")): 1}
    assert failed("movies", "movie_id") == {(10, ("invalid_date",)): 1, (10, ("invalid_date", "repeated_id")): 1, (11, ("missing_date",)): 1, (12, ("invalid_date",)): 1}


def test_empty_tables_break_no_rule(spark, scratch):
    none = [spark.createDataFrame([], s) for s in (RATINGS_SCHEMA, MOVIES_SCHEMA, USERS_SCHEMA)]
    rows = table_checks.check_tables(*none, scratch).collect()
    assert len(rows) == 10 and all((r.rows, r.failed) == (0, 0) for r in rows)


@pytest.mark.parametrize("rows", [
    [(0.1, 0), (0.4, 1), (0.4, 0), (0.4, 0), (0.9, 1), (None, 1), (None, 0), (0.2, 1)], [(0.5, 1)] * 3 + [(0.5, 0)], [(0.1, 1), (0.2, 1)], []])
def test_auc_counts_pairs_and_halves_ties(spark, rows):
    value = lambda s: -1.0 if s is None else s
    pairs = [(value(a), value(b)) for a, la in rows if la for b, lb in rows if not lb]
    row = evaluation.roc_auc(spark.createDataFrame(rows, "score double, label int")).first()
    assert row.auc == (pytest.approx(sum((a > b) + (a == b) / 2 for a, b in pairs) / len(pairs)) if pairs else None)
    assert (row.engaged_rows, row.other_rows) == (sum(l for _, l in rows), sum(1 - l for _, l in rows))


def at(*moment):
    return dt.datetime(*moment, tzinfo=UTC)


def scored(spark, rows):
    return spark.createDataFrame(rows, "request_id long, received_at timestamp, user_id long, movie_id long, engagement_prediction long")


def features_with_bits(df):
    from reelspark.functions.genres import genre_bits_from_tags

    return df.withColumn("genre_bits", genre_bits_from_tags(F.col("genres")))


def test_equal_candidates_are_chosen_by_rule():
    best = lambda *tried: training.best_candidate(dict.fromkeys(tried, 0.5), (15, 5))
    assert best((5, 5), (5, 50), (15, 5)) == (15, 5)
    assert best((10, 50), (5, 5), (5, 50)) == (5, 50)
    assert training.best_candidate({(15, 5): 0.5, (10, 5): 0.6}, (15, 5)) == (10, 5)
