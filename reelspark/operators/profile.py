"""Row and distinct-key counts per stage of training-data preparation.

The joined and training stages come from one aggregate over the join of three
short columns. Movies and users are joined as they are, not counted per key first:
Spark can split a hot movie or user only when no aggregate stands between the
shuffle and the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.operators.prepare import joined_rows


def _distinct(column: str, approx: bool, lg_k: int):
    """Exact distinct count, or a DataSketches HLL estimate with 2^lg_k
    buckets (relative standard error about 1.04 / 2^(lg_k/2); small
    cardinalities are kept as exact coupon lists inside the sketch). The
    sketch is one binary aggregation buffer, merged once per task."""
    c = F.col(column)
    if approx:
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))
    return F.count_distinct(c)


def dataset_profile(ratings: DataFrame, movies: DataFrame, users: DataFrame,
                    approx: bool = False, lg_k: int = 14) -> DataFrame:
    """``(stage, rows, distinct_users, distinct_movies)`` for ratings, movies,
    users, joined and training; ``approx`` swaps exact distinct counts for
    HLL sketches of 2^lg_k buckets (about 0.8% relative error at 14)."""
    null = F.lit(None).cast("bigint")

    def stage(name: str, df: DataFrame, has_users: bool, has_movies: bool) -> DataFrame:
        return df.agg(
            F.lit(name).alias("stage"), F.count("*").cast("bigint").alias("rows"),
            (_distinct("user_id", approx, lg_k).cast("bigint") if has_users else null).alias("distinct_users"),
            (_distinct("movie_id", approx, lg_k).cast("bigint") if has_movies else null).alias("distinct_movies"),
        )

    joined = joined_rows(ratings, movies, users).agg(
        F.lit("joined").alias("stage"),
        F.count("*").cast("bigint").alias("rows"),
        _distinct("user_id", approx, lg_k).cast("bigint").alias("distinct_users"),
        _distinct("movie_id", approx, lg_k).cast("bigint").alias("distinct_movies"),
        F.count("release_year").alias("_with_year"),
    )
    # Training keeps every joined row unless no joined row has a year (then
    # the fill value is null and every row drops).
    keeps = F.col("_with_year") > 0
    training = joined.select(
        F.lit("training").alias("stage"),
        F.when(keeps, F.col("rows")).otherwise(F.lit(0)).cast("bigint").alias("rows"),
        F.when(keeps, F.col("distinct_users")).otherwise(F.lit(0)).cast("bigint").alias("distinct_users"),
        F.when(keeps, F.col("distinct_movies")).otherwise(F.lit(0)).cast("bigint").alias("distinct_movies"),
    )
    return (
        stage("ratings", ratings, True, True)
        .unionByName(stage("movies", movies, False, True))
        .unionByName(stage("users", users, True, False))
        .unionByName(joined.drop("_with_year"))
        .unionByName(training)
    )


DATASET_PROFILE_SQL = """
WITH y AS (
  SELECT movie_id, CASE WHEN release_date IS NULL OR release_date = '' THEN NULL
                        ELSE year(strptime(release_date, '%d-%b-%Y')) END AS release_year FROM movies),
j AS (SELECT r.user_id, r.movie_id, y.release_year FROM ratings r
      JOIN y ON r.movie_id = y.movie_id JOIN users u ON r.user_id = u.user_id),
t AS (SELECT * FROM j WHERE (SELECT count(release_year) FROM j) > 0)
SELECT 'ratings' AS stage, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_users,
       CAST(count(DISTINCT movie_id) AS BIGINT) AS distinct_movies FROM ratings
UNION ALL SELECT 'movies', count(*), NULL, count(DISTINCT movie_id) FROM movies
UNION ALL SELECT 'users', count(*), count(DISTINCT user_id), NULL FROM users
UNION ALL SELECT 'joined', count(*), count(DISTINCT user_id), count(DISTINCT movie_id) FROM j
UNION ALL SELECT 'training', count(*), count(DISTINCT user_id), count(DISTINCT movie_id) FROM t
"""
