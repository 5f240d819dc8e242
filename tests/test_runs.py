"""Run-table laws on made-up run records."""

import datetime as dt

from reelspark.operators import runs

SCHEMA = ("run_id string, experiment_id string, run_name string, model_name string, model_type string, "
          "status string, start_time timestamp, end_time timestamp, params string, accuracy double, "
          "f1_score double, precision double, recall_score double, feature_count bigint, n_train bigint, "
          "n_test bigint, random_state bigint, model_uri string")


def run(run_id, end_hour, status="FINISHED", name="engagement_classifier", model="LogisticRegression",
        params='{"C": 1.0, "max_iter": 1000, "solver": "liblinear", "n_jobs": -1, "note": null}'):
    """A made-up run record."""
    t = dt.datetime(2022, 1, 1)
    end = None if status == "RUNNING" else t + dt.timedelta(hours=end_hour)
    return (run_id, "7", None, name if status == "FINISHED" else None, model, status, t, end, params,
            0.6, 0.6, 0.6, 0.6, 104, 80, 20, 42, f"store://m/{run_id}")


def test_versions_are_stable_when_later_runs_finish(spark):
    early = [run("b", 2), run("a", 2), run("c", 1), run("d", 3, status="FAILED"), run("e", 0, status="RUNNING")]
    v1 = {r.run_id: r.version for r in runs.model_versions(spark.createDataFrame(early, SCHEMA)).collect()}
    assert v1 == {"c": 1, "a": 2, "b": 3}
    later = early + [run("z", 5), run("y", 4, name="engagement_classifier_exp")]
    v2 = {r.run_id: r.version for r in runs.model_versions(spark.createDataFrame(later, SCHEMA)).collect()}
    assert {k: v2[k] for k in v1} == v1 and v2["z"] == 4 and v2["y"] == 1
    current = runs.current_model(spark.createDataFrame(later, SCHEMA)).collect()
    assert [(r.run_id, r.version) for r in current] == [("z", 4)]
    assert runs.current_model(spark.createDataFrame(later, SCHEMA), "missing").count() == 0


def test_params_keep_their_written_text(spark):
    df = spark.createDataFrame([run("a", 1), run("b", 1, params=None)], SCHEMA)
    got = {(r.run_id, r.param): r.value for r in runs.run_params(df).collect()}
    assert got == {("a", "C"): "1.0", ("a", "max_iter"): "1000", ("a", "solver"): "liblinear",
                   ("a", "n_jobs"): "-1", ("a", "note"): None}
