"""Training, the run table, saved models, and batch and streaming scoring."""

import datetime as dt
import os

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from reelspark.config import GENRE_VOCABULARY
from reelspark.operators import runs
from reelspark.plans import jobs, model_store, training
from reelspark.sources import tables
from reelspark.sources.tables import REQUESTS_SCHEMA
from reelspark.streaming import scoring as streaming


@pytest.fixture(scope="module")
def trained(spark, data_root):
    import tempfile

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    data_dir = os.path.join(data_root, "sf0.01")
    r, m, u = tables.ratings(spark, data_dir), tables.movies(spark, data_dir), tables.users(spark, data_dir)
    record = training.train_and_evaluate(r, m, u, work)
    return {"work": work, "record": record, "data_dir": data_dir}


def test_logistic_regression_beats_majority(spark, trained):
    rec = trained["record"]
    split = spark.read.parquet(os.path.join(trained["work"], "data", "split")).where("side = 'test'")
    positives = split.where("engagement = 1").count()
    majority = max(positives, rec["n_test"] - positives) / rec["n_test"]
    assert rec["accuracy"] > majority
    assert rec["recall_score"] == pytest.approx(rec["accuracy"], abs=1e-12)


def test_split_is_prepared_without_caching_rows(spark, trained, scratch, monkeypatch):
    """A cached part of the ratings is held by one task as a whole."""
    ratings, movies, users = (getattr(tables, t)(spark, trained["data_dir"]) for t in ("ratings", "movies", "users"))
    monkeypatch.setattr(type(ratings), "persist", lambda *_: pytest.fail("rows were cached"))
    prepared = training.prepare_split(ratings, movies, users, scratch)
    assert prepared.table.count() == spark.read.parquet(os.path.join(trained["work"], "data", "split")).count()


def test_run_table_records_the_run(spark, trained):
    table = runs.read_run_table(spark, os.path.join(trained["work"], "runs")).collect()
    assert len(table) == 1
    row = table[0]
    assert row.run_id == trained["record"]["run_id"] and row.status == "FINISHED"
    assert row.params["C"] == "1.0" and row.params["max_iter"] == "1000"
    assert row.random_state == 42 and row.model_uri.endswith(row.run_id)
    again = runs.append_runs(spark.createDataFrame([tuple(row)], runs.RUN_TABLE_SCHEMA),
                             os.path.join(trained["work"], "runs"))
    assert again.count() == 1


def test_model_folder_keeps_example_and_signature(spark, trained):
    uri = trained["record"]["model_uri"]
    example = spark.read.parquet(os.path.join(uri, "input_example")).collect()
    assert len(example) == 1
    first = spark.read.parquet(os.path.join(trained["work"], "data", "split")).where("side = 'train'") \
        .agg(F.min("ts")).first()[0]
    assert example[0].ts == first
    assert "genres ARRAY<STRING>" in spark.read.json(os.path.join(uri, "signature")).first().signature


def test_loaded_model_carries_its_fitted_state(spark, trained):
    state = model_store.encoder_state(model_store.load_model(trained["record"]["model_uri"]))
    assert state.feature_count() == trained["record"]["feature_count"]
    assert state.scale > 0 and state.genders and state.ages == sorted(a for a in state.ages if a is not None) + (
        [None] if None in state.ages else [])


def test_unknown_model_type_fails_before_fitting(spark, trained):
    with pytest.raises(ValueError, match="unknown model_type"):
        training.train_and_evaluate(None, None, None, "/nonexistent", model_type="Perceptron")


def test_saved_model_scores_like_training_encoding(spark, trained):
    """A request carrying a training row's attributes encodes to the same
    vector as the training row itself."""
    model = model_store.load_model(trained["record"]["model_uri"])
    split = spark.read.parquet(os.path.join(trained["work"], "data", "split")).limit(50)
    encoders = model.stages[1:-1]
    from_rows = training.model_input(split, encoders).select(
        "user_id", "movie_id", "ts", vector_to_array(model_store.MODEL_FEATURES).alias("a"))
    genres = F.filter(F.array(*[F.when(F.col("genre_bits").bitwiseAND(1 << i) != 0, F.lit(g))
                                for i, g in enumerate(GENRE_VOCABULARY)]), lambda x: x.isNotNull())
    as_requests = split.select("user_id", "movie_id", "ts", F.col("release_year").cast("bigint").alias("release_year"),
                               genres.alias("genres"), "gender", "age", "occupation")
    from_requests = model.stages[0].transform(as_requests)
    from_requests = training.model_input(from_requests.withColumn("engagement", F.lit(0)), encoders).select(
        "user_id", "movie_id", "ts", vector_to_array(model_store.MODEL_FEATURES).alias("b"))
    joined = from_rows.join(from_requests, ["user_id", "movie_id", "ts"]).collect()
    assert joined and all(r.a == r.b for r in joined)


def made_up_requests(spark, start, count):
    """Made-up request bodies: mostly valid, every fifth one broken."""
    t0 = dt.datetime(2021, 1, 1)
    rows = []
    for i in range(start, start + count):
        if i % 5 == 0:
            body = '{"user_id": "x%d"' % i
        else:
            body = ('{"user_id": %d, "movie_id": %d, "age": %d, "gender": "%s", "occupation": "student", '
                    '"genres": ["Drama"], "release_year": %d}') % (i, i % 50, 20 + i % 40, "MF"[i % 2], 1950 + i % 60)
        rows.append((i, t0 + dt.timedelta(minutes=i), t0 + dt.timedelta(minutes=i, seconds=1), body))
    return spark.createDataFrame(rows, REQUESTS_SCHEMA)


@pytest.mark.parametrize("job", ["score_stream", "score_stream_refresh"])
def test_stream_jobs_read_requests_kept_in_several_files(spark, data_root, scratch, job):
    for name in ("ratings", "movies", "users", "runs"):
        os.symlink(os.path.join(data_root, "sf0.001", f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"))
    made_up_requests(spark, 0, 20).repartition(2).write.parquet(os.path.join(scratch, "requests.parquet"))
    assert getattr(jobs, job)(spark, scratch).count() == 16


def test_refresh_switches_version_between_batches(spark, trained, scratch):
    run_table = os.path.join(trained["work"], "runs")
    source = os.path.join(scratch, "incoming")
    made_up_requests(spark, 0, 20).coalesce(1).write.mode("append").parquet(source)
    out, rej, ck = (os.path.join(scratch, x) for x in ("scores", "rejects", "ck"))
    streaming.score_stream_refresh(spark, source, run_table, out, rej, ck)
    v1 = {r.model_version for r in streaming.read_refreshed_scores(spark, out).collect()}
    # register a newer version of the same model, then more requests arrive
    rec = runs.read_run_table(spark, run_table).first().asDict()
    rec.update(run_id="f" * 32, end_time=rec["end_time"] + dt.timedelta(hours=1))
    runs.append_runs(spark.createDataFrame([tuple(rec[c] for c in runs.RUN_COLUMNS)], runs.RUN_TABLE_SCHEMA), run_table)
    made_up_requests(spark, 20, 20).coalesce(1).write.mode("append").parquet(source)
    streaming.score_stream_refresh(spark, source, run_table, out, rej, ck)
    scores = streaming.read_refreshed_scores(spark, out)
    per_batch = {r.batch_id: r.versions for r in scores.groupBy("batch_id").agg(
        F.collect_set("model_version").alias("versions")).collect()}
    assert all(len(v) == 1 for v in per_batch.values())
    ordered = [int(per_batch[b][0]) for b in sorted(per_batch)]
    assert ordered == sorted(ordered) and ordered[-1] > min(int(v) for v in v1)
    assert scores.count() == 32 and scores.select("request_id").distinct().count() == 32


def test_seed_zero_is_honoured(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    r, m, u = tables.ratings(spark, data_dir), tables.movies(spark, data_dir), tables.users(spark, data_dir)
    record = training.train_and_evaluate(r, m, u, scratch, seed=0)
    assert record["random_state"] == 0 and record["params"]["random_state"] == "0"
    logged = runs.read_run_table(spark, os.path.join(scratch, "runs")).first()
    assert logged.random_state == 0 and logged.n_test == record["n_test"]


def test_cross_validation_laws(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    r, m, u = tables.ratings(spark, data_dir), tables.movies(spark, data_dir), tables.users(spark, data_dir)
    folds = training.cross_validate(r, m, u, scratch).collect()
    from reelspark.operators import features

    n = features.build_training_table(r, m, u)[0].count()
    assert sorted(f.fold for f in folds) == [1, 2, 3, 4, 5]
    for f in folds:
        assert f.n_train + f.n_test == n and f.n_test in (n // 5, -(-n // 5))
        assert f.recall_score == pytest.approx(f.accuracy, abs=1e-12)


def test_train_and_compare_laws(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    r, m, u = tables.ratings(spark, data_dir), tables.movies(spark, data_dir), tables.users(spark, data_dir)
    best = training.train_and_compare(r, m, u, scratch).collect()
    logged = runs.read_run_table(spark, os.path.join(scratch, "runs")).collect()
    assert len(best) == 1 and len(logged) == 2
    assert {x.n_train for x in logged} == {logged[0].n_train} and {x.n_test for x in logged} == {logged[0].n_test}
    top = max(x.f1_score for x in logged)
    assert best[0].best_f1_score == top
    winners = [x for x in logged if x.f1_score == top]
    expected = next((x for x in winners if x.model_type == "RandomForestClassifier"), winners[0])
    assert best[0].best_run_id == expected.run_id and best[0].best_model == expected.model_type
