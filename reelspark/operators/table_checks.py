"""Data-quality rules of the ratings, movies and users tables.

Each table is judged in one pass. Equal rows are first merged into one row with a
count, so a row repeated any number of times stays cheap. Only failing rows are
written, and the report is counted from those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelspark.functions.dates import is_bad_date
from reelspark.operators.prepare import RATING_COLUMNS
from reelspark.operators.ranking import COPY_INDEX, WEIGHT, expand_copies, weighted_distinct

#: True in the merged row that holds the first of the rows that count as repeats of one another.
FIRST = "_first"


def judged_ratings(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> tuple[DataFrame, dict[str, Column], str]:
    """(distinct ratings with their copies, rule conditions, name of the repeat rule)."""
    known = lambda df, key: df.select(key).distinct().withColumn(f"_known_{key}", F.lit(True))
    rows = (
        weighted_distinct(ratings, RATING_COLUMNS)
        .join(known(movies, "movie_id"), "movie_id", "left").join(known(users, "user_id"), "user_id", "left")
        .select(*RATING_COLUMNS, WEIGHT, F.lit(True).alias(FIRST), "_known_movie_id", "_known_user_id")
    )
    return rows, {
        "missing_movie": F.col("movie_id").isNull(),
        "unknown_movie": F.col("movie_id").isNotNull() & F.col("_known_movie_id").isNull(),
        "unknown_user": F.col("_known_user_id").isNull(),
        "invalid_rating": F.col("rating").isNull() | ~F.col("rating").between(1, 5),
    }, "repeated_row"


def first_of_id(df: DataFrame, key: str) -> DataFrame:
    """Distinct rows with their copies; the smallest row of each ``key`` is the first."""
    merged = weighted_distinct(df, df.columns)
    row = F.struct(*df.columns)
    smallest = merged.groupBy(F.col(key).alias("_key")).agg(F.min(row).alias("_smallest"))
    return merged.join(smallest, F.col(key).eqNullSafe(F.col("_key"))).select(
        *df.columns, WEIGHT, row.eqNullSafe(F.col("_smallest")).alias(FIRST),
    )


def judged_movies(movies: DataFrame) -> tuple[DataFrame, dict[str, Column], str]:
    date = F.col("release_date")
    return first_of_id(movies, "movie_id"), {"missing_date": date.isNull() | (date == ""), "invalid_date": is_bad_date(date)}, "repeated_id"


def judged_users(users: DataFrame) -> tuple[DataFrame, dict[str, Column], str]:
    missing = F.col("age").isNull() | F.col("gender").isNull() | F.col("occupation").isNull()
    return first_of_id(users, "user_id"), {"missing_attribute": missing}, "repeated_id"


def set_aside(rows: DataFrame, rules: dict[str, Column], repeat_rule: str, columns: list[str], path: str) -> dict[str, int]:
    """Write every failing row to ``path``/failed with the names of all rules it
    breaks, and return how many rows break each rule."""
    broken = F.array_compact(F.array(*[F.when(condition, F.lit(rule)) for rule, condition in rules.items()]))
    copies, repeats = F.col(WEIGHT), F.col(WEIGHT) - F.col(FIRST).cast("long")
    rows.select(*columns, WEIGHT, FIRST, broken.alias("rules")).where((F.size("rules") > 0) | (repeats > 0)).write.parquet(f"{path}/merged")
    merged = rows.sparkSession.read.parquet(f"{path}/merged")
    is_repeat = ~F.col(FIRST) | (F.col(COPY_INDEX) > 0)
    names = F.when(is_repeat, F.concat("rules", F.array(F.lit(repeat_rule)))).otherwise(F.col("rules"))
    failed = expand_copies(merged).select(*columns, F.array_sort(names).alias("rules"))
    failed.where(F.size("rules") > 0).write.parquet(f"{path}/failed")
    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    return merged.agg(*[total(F.when(F.array_contains("rules", rule), copies)).alias(rule) for rule in rules], total(repeats).alias(repeat_rule)).first().asDict()


def check_tables(ratings: DataFrame, movies: DataFrame, users: DataFrame, output: str) -> DataFrame:
    """One row per table and rule: table, rule, rows (of the table), failed (those
    that break the rule). The failing rows are written to ``output``/<table>/failed,
    each with the names of all rules it breaks. Bad dates are reported like any
    other fault and never stop the check."""
    report = []
    for table, df, (rows, rules, repeat_rule) in (
        ("ratings", ratings.select(*RATING_COLUMNS), judged_ratings(ratings, movies, users)),
        ("movies", movies, judged_movies(movies)),
        ("users", users, judged_users(users)),
    ):
        n = df.count()
        report += [(table, rule, n, failed) for rule, failed in set_aside(rows, rules, repeat_rule, df.columns, f"{output}/{table}").items()]
    return ratings.sparkSession.createDataFrame(report, "table string, rule string, rows bigint, failed bigint")


CHECK_TABLES_SQL = """
WITH r AS (
  SELECT r.*, row_number() OVER (PARTITION BY user_id, movie_id, rating, ts) AS copy FROM ratings r),
m AS (SELECT movie_id, release_date, row_number() OVER (PARTITION BY movie_id) AS copy FROM movies),
u AS (SELECT *, row_number() OVER (PARTITION BY user_id) AS copy FROM users),
found AS (
  SELECT 'ratings' AS "table", 'missing_movie' AS rule, count(*) AS rows, count(*) FILTER (movie_id IS NULL) AS failed FROM r
  UNION ALL SELECT 'ratings', 'unknown_movie', count(*),
    count(*) FILTER (movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies)) FROM r
  UNION ALL SELECT 'ratings', 'unknown_user', count(*), count(*) FILTER (user_id NOT IN (SELECT user_id FROM users)) FROM r
  UNION ALL SELECT 'ratings', 'invalid_rating', count(*), count(*) FILTER (rating IS NULL OR rating NOT BETWEEN 1 AND 5) FROM r
  UNION ALL SELECT 'ratings', 'repeated_row', count(*), count(*) FILTER (copy > 1) FROM r
  UNION ALL SELECT 'movies', 'repeated_id', count(*), count(*) FILTER (copy > 1) FROM m
  UNION ALL SELECT 'movies', 'missing_date', count(*), count(*) FILTER (release_date IS NULL OR release_date = '') FROM m
  UNION ALL SELECT 'movies', 'invalid_date', count(*), count(*) FILTER (
    release_date <> '' AND (try_strptime(release_date, '%d-%b-%Y') IS NULL
                            OR NOT regexp_full_match(release_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}'))) FROM m
  UNION ALL SELECT 'users', 'repeated_id', count(*), count(*) FILTER (copy > 1) FROM u
  UNION ALL SELECT 'users', 'missing_attribute', count(*),
    count(*) FILTER (age IS NULL OR gender IS NULL OR occupation IS NULL) FROM u)
SELECT * FROM found
"""
