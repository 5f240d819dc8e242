"""What holds for every trained and served model."""

from collections import Counter

from pyspark.sql import functions as F

from reelspark.config import LOGISTIC_REGRESSION, MODEL_NAME, RANDOM_FOREST
from reelspark.operators import runs
from reelspark.plans import jobs, training
from reelspark.sources import tables


def test_a_forest_depends_on_rows_not_partitions(spark, sf001, scratch):
    prepared = training.prepare_split(tables.ratings(spark, sf001), tables.movies(spark, sf001), tables.users(spark, sf001), scratch)
    found = []
    for partitions in (3, 11):
        dealt = training.PreparedSplit(prepared.table.repartition(partitions), prepared.state, prepared.encoders)
        fitted = training.fit_and_evaluate(dealt, RANDOM_FOREST, {"n_estimators": 8, "max_depth": 6})
        scores = training.predictions(fitted.model, prepared.test, prepared.encoders)
        found.append(scores.agg(F.sum("prediction"), F.sum(F.round("probability", 12))).first())
        share = prepared.test.agg(F.avg("engagement")).first()[0]
        assert fitted.metrics["accuracy"] > max(share, 1 - share)
        assert fitted.n_test == prepared.test.count()
    assert found[0][0] == found[1][0] and abs(found[0][1] - found[1][1]) < 1e-6


def test_a_loaded_model_scores_as_before_saving(spark, sf0001):
    row = jobs.load_model(spark, sf0001).first()
    assert row.rows > 0 and row.mismatches == 0


def test_the_winner_continues_the_version_numbers(spark, sf0001):
    earlier = runs.model_versions(tables.runs(spark, sf0001)).where(F.col("model_name") == MODEL_NAME).count()
    versions = {int(r.model_version) for r in jobs.score_with_winner(spark, sf0001).select("model_version").distinct().collect()}
    assert len(versions) == 1 and versions < {earlier + 1, earlier + 2}


def test_regression_is_fitted_on_distinct_rows(spark, sf0001, scratch, monkeypatch):
    seen, make = [], training.make_estimator

    class Watched:
        def __init__(self, estimator):
            self.estimator = estimator

        def fit(self, rows):
            seen.append((rows.count(), rows.agg({training.ROWS: "sum"}).first()[0]))
            return self.estimator.fit(rows)

    monkeypatch.setattr(training, "make_estimator", lambda *a: Watched(make(*a)))
    ratings = tables.ratings(spark, sf0001)
    copies = ratings.unionByName(ratings).unionByName(ratings)
    prepared = training.prepare_split(copies, tables.movies(spark, sf0001), tables.users(spark, sf0001), f"{scratch}/data")
    trained = training.fit_and_evaluate(prepared, LOGISTIC_REGRESSION)
    (distinct, rows), = seen
    assert rows == trained.n_train == prepared.train.count()
    assert distinct == prepared.train.select(*training.FEATURES, training.LABEL).distinct().count() < rows / 2
    assert trained.n_test == prepared.test.count()


def test_equal_test_rows_are_predicted_once(spark, sf0001, scratch, monkeypatch):
    seen, predict = [], training.predictions

    def watched(model, rows, encoders):
        seen.append(rows.count())
        return predict(model, rows, encoders)

    ratings = tables.ratings(spark, sf0001)
    copies = ratings.unionByName(ratings).unionByName(ratings)
    prepared = training.prepare_split(copies, tables.movies(spark, sf0001), tables.users(spark, sf0001), f"{scratch}/data")
    monkeypatch.setattr(training, "predictions", watched)
    trained = training.fit_and_evaluate(prepared, LOGISTIC_REGRESSION)
    assert seen == [prepared.test.select(*training.FEATURES, training.LABEL).distinct().count()]
    assert trained.n_test == prepared.test.count() > seen[0]


def test_more_rows_are_counted_by_more_tasks(spark, monkeypatch):
    """A task's share of the distinct rows stays small, however few files they are read from."""
    monkeypatch.setattr(training, "ROWS_PER_PARTITION", 100)
    rows = spark.range(0, 4000, 1, 1).selectExpr(
        "id % 2000 AS release_year", *[f"id % 2 AS {c}" for c in ("genre_bits", "gender", "age", "occupation", "engagement")])
    counted = training.counted(rows, 4000).withColumn("task", F.spark_partition_id()).collect()
    assert len(counted) == 2000 and {r.rows for r in counted} == {2}
    assert max(Counter(r.task for r in counted).values()) <= 100
