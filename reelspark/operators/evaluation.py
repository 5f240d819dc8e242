"""Confusion counts and the four reported metrics over labelled predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.functions.metrics import confusion_counts, evaluate
from reelspark.operators.prepare import engagement
from reelspark.operators.ranking import FIRST_RANK, WEIGHT, exact_rank


def parity_predictions(ratings: DataFrame) -> DataFrame:
    """A rule-based predictor over ratings whose metrics SQL can recompute:
    label is engagement, prediction is 1 for an odd movie id (null gives 0)."""
    odd = F.when((F.col("movie_id") % 2) != 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    return ratings.select(engagement().alias("label"), odd.alias("prediction"))


def confusion_matrix(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Four rows ``(label, prediction, rows)``, zero counts included."""
    counts = confusion_counts(predictions, label, prediction)
    cells = [
        F.struct(F.lit(a).cast("bigint").alias("label"), F.lit(p).cast("bigint").alias("prediction"),
                 F.col(f"n{a}{p}").alias("rows"))
        for a in (0, 1) for p in (0, 1)
    ]
    return counts.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def evaluation_metrics(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return evaluate(predictions, label, prediction)


def movie_rate_scores(ratings: DataFrame) -> DataFrame:
    """``(score, label, rows)``: ratings scored by the share of engaged ratings of
    their movie (0 without a movie), merged by movie and label."""
    counts = ratings.groupBy("movie_id").agg(F.sum(engagement()).alias("engaged"), F.count("*").alias("all"))
    score = F.when(F.col("movie_id").isNull(), 0.0).otherwise(F.col("engaged") / F.col("all"))
    labels = F.array(F.struct(F.lit(1).alias("label"), F.col("engaged").alias("rows")),
                     F.struct(F.lit(0).alias("label"), (F.col("all") - F.col("engaged")).alias("rows")))
    return counts.select(score.alias("score"), F.inline(labels))


def roc_auc(scores: DataFrame, score: str = "score", label: str = "label", rows: str | None = None) -> DataFrame:
    """One row ``engaged_rows, other_rows, auc``: the exact area under the ROC
    curve, null when either label has no rows.

    Equal scores merge into one row first, which then gets its rank among all
    rows, however many distinct scores there are; the area follows from the sum of
    the ranks of label 1, where ties share their mean rank. ``rows`` names a column
    that says how many rows one row stands for. Null scores rank lowest.
    """
    n = F.col(rows) if rows else F.lit(1)
    by_score = scores.groupBy(F.col(score).alias("_score")).agg(
        F.coalesce(F.sum(F.when(F.col(label) == 1, n)), F.lit(0)).cast("bigint").alias("_engaged"), F.sum(n).cast("bigint").alias(WEIGHT),
    ).where(F.col(WEIGHT) > 0)
    ranked = exact_rank(by_score, [F.col("_score").asc_nulls_first()])
    # Twice the mean rank of a tie is a whole number, so the sum is exact.
    whole = lambda c: c.cast("decimal(19,0)")
    twice = whole(F.col("_engaged")) * whole(2 * F.col(FIRST_RANK) + F.col(WEIGHT) - 1)
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    sums = ranked.agg(count("_engaged").alias("engaged_rows"), count(F.col(WEIGHT) - F.col("_engaged")).alias("other_rows"), F.sum(twice).alias("_twice"))
    p, q = whole(F.col("engaged_rows")), whole(F.col("other_rows"))
    above = (F.col("_twice") - p * (p + 1)).cast("double")
    return sums.select("engaged_rows", "other_rows", F.when((p > 0) & (q > 0), above / (2 * p.cast("double") * q.cast("double"))).alias("auc"))


_PARITY = """
  SELECT CASE WHEN rating >= 4 THEN 1 ELSE 0 END AS label,
         CASE WHEN movie_id % 2 <> 0 THEN 1 ELSE 0 END AS prediction
  FROM ratings
"""

CONFUSION_MATRIX_SQL = f"""
WITH p AS ({_PARITY}),
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(label, prediction))
SELECT CAST(c.label AS BIGINT) AS label, CAST(c.prediction AS BIGINT) AS prediction,
       CAST(count(p.label) AS BIGINT) AS rows
FROM cells c LEFT JOIN p ON p.label = c.label AND p.prediction = c.prediction
GROUP BY c.label, c.prediction
"""

_METRICS = f"""
WITH p AS ({_PARITY}),
k AS (SELECT
  CAST(sum(CASE WHEN label = 0 AND prediction = 0 THEN 1 ELSE 0 END) AS DOUBLE) AS n00,
  CAST(sum(CASE WHEN label = 0 AND prediction = 1 THEN 1 ELSE 0 END) AS DOUBLE) AS n01,
  CAST(sum(CASE WHEN label = 1 AND prediction = 0 THEN 1 ELSE 0 END) AS DOUBLE) AS n10,
  CAST(sum(CASE WHEN label = 1 AND prediction = 1 THEN 1 ELSE 0 END) AS DOUBLE) AS n11 FROM p),
m AS (SELECT n00 + n01 + n10 + n11 AS n,
  CASE WHEN n00 + n01 + n10 + n11 = 0 THEN 0 ELSE (n00 + n01) / (n00 + n01 + n10 + n11) END AS w0,
  CASE WHEN n00 + n01 + n10 + n11 = 0 THEN 0 ELSE (n10 + n11) / (n00 + n01 + n10 + n11) END AS w1,
  CASE WHEN n00 + n10 = 0 THEN 0 ELSE n00 / (n00 + n10) END AS p0,
  CASE WHEN n11 + n01 = 0 THEN 0 ELSE n11 / (n11 + n01) END AS p1,
  CASE WHEN n00 + n01 = 0 THEN 0 ELSE n00 / (n00 + n01) END AS r0,
  CASE WHEN n11 + n10 = 0 THEN 0 ELSE n11 / (n11 + n10) END AS r1,
  CASE WHEN 2 * n00 + n10 + n01 = 0 THEN 0 ELSE 2 * n00 / (2 * n00 + n10 + n01) END AS f0,
  CASE WHEN 2 * n11 + n01 + n10 = 0 THEN 0 ELSE 2 * n11 / (2 * n11 + n01 + n10) END AS f1,
  CASE WHEN n00 + n01 + n10 + n11 = 0 THEN 0 ELSE (n00 + n11) / (n00 + n01 + n10 + n11) END AS acc
  FROM k)
"""

ACCURACY_SQL = _METRICS + "SELECT acc AS accuracy FROM m"
WEIGHTED_PRECISION_SQL = _METRICS + "SELECT w0 * p0 + w1 * p1 AS precision FROM m"
WEIGHTED_RECALL_SQL = _METRICS + "SELECT w0 * r0 + w1 * r1 AS recall_score FROM m"
WEIGHTED_F1_SQL = _METRICS + "SELECT w0 * f0 + w1 * f1 AS f1_score FROM m"
EVALUATE_MODEL_SQL = _METRICS + """
SELECT acc AS accuracy, w0 * f0 + w1 * f1 AS f1_score, w0 * p0 + w1 * p1 AS precision,
       w0 * r0 + w1 * r1 AS recall_score FROM m"""


def movie_engagement_rates(ratings: DataFrame) -> DataFrame:
    """Per rated movie: rating rows, engaged rows, their share, and distinct
    raters - the catalogue report read before choosing movie features.

    One grouped aggregate: partial counts per task and a distinct count that
    Spark plans as a (movie, user) pre-aggregation, so the hot movie's rows
    are spread over tasks before they are counted.
    """
    labelled = ratings.where(F.col("movie_id").isNotNull()).select("movie_id", "user_id", engagement().alias("e"))
    return labelled.groupBy("movie_id").agg(
        F.count("*").alias("ratings"),
        F.sum("e").cast("bigint").alias("engaged"),
        (F.sum("e") / F.count("*")).alias("engagement_rate"),
        F.count_distinct("user_id").alias("raters"),
    )


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per rater: rating rows, distinct movies, engagement share and the span
    of activity (first and last rating time) - used to size per-user
    holdouts and to spot heavy raters before splitting."""
    labelled = ratings.select("user_id", "movie_id", "ts", engagement().alias("e"))
    return labelled.groupBy("user_id").agg(
        F.count("*").alias("ratings"),
        F.count_distinct("movie_id").alias("movies"),
        (F.sum("e") / F.count("*")).alias("engagement_rate"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


MOVIE_ENGAGEMENT_RATES_SQL = """
SELECT movie_id, count(*) AS ratings,
       CAST(sum(CASE WHEN rating >= 4 THEN 1 ELSE 0 END) AS BIGINT) AS engaged,
       sum(CASE WHEN rating >= 4 THEN 1 ELSE 0 END) / count(*) AS engagement_rate,
       count(DISTINCT user_id) AS raters
FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
"""

USER_ACTIVITY_SQL = """
SELECT user_id, count(*) AS ratings, count(DISTINCT movie_id) AS movies,
       sum(CASE WHEN rating >= 4 THEN 1 ELSE 0 END) / count(*) AS engagement_rate,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings GROUP BY user_id
"""

ROC_AUC_SQL = """
WITH m AS (SELECT movie_id, avg(CASE WHEN rating >= 4 THEN 1.0 ELSE 0.0 END) AS share FROM ratings GROUP BY movie_id),
s AS (SELECT CASE WHEN r.rating >= 4 THEN 1 ELSE 0 END AS label, coalesce(m.share, 0) AS score
      FROM ratings r LEFT JOIN m ON r.movie_id = m.movie_id),
g AS (SELECT score, sum(label) AS p, sum(1 - label) AS q FROM s GROUP BY score),
c AS (SELECT p, q, coalesce(sum(q) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT CAST(coalesce(sum(p), 0) AS BIGINT) AS engaged_rows, CAST(coalesce(sum(q), 0) AS BIGINT) AS other_rows,
       CASE WHEN sum(p) > 0 AND sum(q) > 0
            THEN sum(CAST(p AS DOUBLE) * (below + q / 2)) / (CAST(sum(p) AS DOUBLE) * CAST(sum(q) AS DOUBLE)) END AS auc
FROM c
"""
