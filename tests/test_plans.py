"""Plans stay in the JVM: no Python evaluation in the row-level jobs, filters
and column pruning reach the Parquet scans."""

import contextlib
import io
import re

import pytest

from reelspark.operators import features, profile
from reelspark.plans import jobs
from reelspark.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", [
    "join_movies", "join_users", "build_training_table", "validate_requests", "featurize_requests",
    "dataset_profile", "impute_median", "confusion_matrix", "scan_ratings", "approx_stratified_split",
])
def test_no_python_in_row_level_plans(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = plan_of(jobs.join_movies(spark, sf001))
    assert "PushedFilters: [IsNotNull(movie_id)]" in plan
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:bigint,ts:bigint>" in plan
    profile_plan = plan_of(jobs.dataset_profile(spark, sf001))
    assert "struct<user_id:bigint,movie_id:bigint>" in profile_plan


@pytest.mark.parametrize("step", [profile.dataset_profile, features.impute_median])
def test_hot_movies_and_heavy_users_are_split(spark, sf001, step):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1b",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "0.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1b",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        ratings = tables.ratings(spark, sf001).repartition(16)  # a split needs several map outputs
        df = step(ratings, tables.movies(spark, sf001), tables.users(spark, sf001))
        df.collect()
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in settings:
            spark.conf.unset(key)


@pytest.mark.parametrize("name", ["build_training_table", "input_example"])
def test_catalogues_are_sent_without_feature_arrays(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    sent = [set(re.findall(r"(\w+)#", columns)) for columns in re.findall(r"Exchange\nInput[^:]*: (.*)", plan)]
    assert {"movie_id", "release_year", "genre_bits"} in sent and {"user_id", "_gender", "_age", "_occupation"} in sent


@pytest.mark.parametrize("name", ["join_movies", "join_users", "join_release_year", "build_training_table"])
def test_ratings_are_joined_without_sorting_them_or_sending_whole_catalogues(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan and "Broadcast" not in plan


def test_feature_arrays_are_built_only_for_the_first_ratings(spark, sf001):
    assert re.search(r"PushedFilters: .*EqualNullSafe\(ts,", plan_of(jobs.input_example(spark, sf001)))


def test_the_input_example_puts_nulls_first_and_then_compares_features(spark):
    rows = spark.createDataFrame(
        [(1, 1, 4, 5, [0.0]), (2, 1, None, None, [3.0, 0.0]), (2, 1, None, None, [1.0, 9.0]), (2, 1, 3, None, [0.0])],
        "user_id bigint, movie_id bigint, rating bigint, ts bigint, features array<double>")
    found = features.input_example(rows).collect()
    assert [tuple(r) for r in found] == [(2, 1, None, [1.0, 9.0], 2)]
    assert features.input_example(rows.where("user_id = 3")).collect() == []
