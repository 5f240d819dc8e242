"""Hand-built rows for the places where a naive Spark call gives another answer."""

import pytest
from pyspark.sql import functions as F

from reelspark.config import GENRE_FLAG_COLUMNS, GENRE_VOCABULARY
from reelspark.functions.metrics import confusion_counts, metric_columns
from reelspark.operators import features, prepare, runs, splits
from reelspark.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA, REQUESTS_SCHEMA, USERS_SCHEMA


def movie(spark, movie_id, release_date, flags=(), title="T"):
    values = {c: 0 for c in GENRE_FLAG_COLUMNS}
    values.update({c: 1 for c in flags})
    return (movie_id, title, release_date, None, None, *[values[c] for c in GENRE_FLAG_COLUMNS])


def test_label_threshold_and_nulls(spark):
    df = spark.createDataFrame([(1, 1, r, 0) for r in (3, 4, 5, None, 0, 6)], RATINGS_SCHEMA)
    got = [r.engagement for r in prepare.label_engagement(df).orderBy(F.col("rating").asc_nulls_first()).collect()]
    # ratings ordered: null, 0, 3, 4, 5, 6
    assert got == [0, 0, 0, 1, 1, 1]


def test_release_year_formats(spark):
    rows = [movie(spark, i, d) for i, d in enumerate(["01-Jan-1995", "4-Feb-1971", "04-feb-1971", "", None])]
    df = spark.createDataFrame(rows, MOVIES_SCHEMA)
    got = {r.movie_id: r.release_year for r in prepare.movie_years(df).collect()}
    assert got == {0: 1995, 1: 1971, 2: 1971, 3: None, 4: None}


@pytest.mark.parametrize("bad", ["junk", "31-Feb-2000", "4-Feb-19711"])
def test_release_year_rejects_malformed(spark, bad):
    df = spark.createDataFrame([movie(spark, 1, bad)], MOVIES_SCHEMA)
    with pytest.raises(Exception, match="unparsable release_date"):
        prepare.movie_years(df).collect()


def test_median_interpolates_and_weights_by_ratings(spark):
    users = spark.createDataFrame([(1, 20, "M", "x", "0")], USERS_SCHEMA)
    movies = spark.createDataFrame(
        [movie(spark, i, f"1-Jan-{y}") for i, y in enumerate([1, 2, 3, 4], start=1)]
        + [movie(spark, 5, None)], MOVIES_SCHEMA)
    # made-up years 1..4 written as four-digit years
    movies = movies.withColumn("release_date", F.when(F.col("movie_id") < 5, F.format_string("1-Jan-%04d", "movie_id")))
    ratings = spark.createDataFrame([(1, m, 4, 0) for m in (1, 2, 3, 4, 5)], RATINGS_SCHEMA)
    row = features.impute_median(ratings, movies, users).first()
    assert row.median_year == 2.5 and row.filled_rows == 1 and row.rows == 5

    movies2 = spark.createDataFrame([movie(spark, 1, "1-Jan-1990"), movie(spark, 2, "1-Jan-2000")], MOVIES_SCHEMA)
    ratings2 = spark.createDataFrame([(1, 1, 4, t) for t in range(3)] + [(1, 2, 4, 9)], RATINGS_SCHEMA)
    assert features.impute_median(ratings2, movies2, users).first().median_year == 1990.0


def test_scaler_population_deviation_and_constant(spark):
    df = spark.createDataFrame([(float(y),) for y in (1, 2, 3, 4)], "release_year double")
    mean, scale = features.scaler_values(df)
    assert mean == 2.5 and abs(scale - 1.118033988749895) < 1e-12
    const = spark.createDataFrame([(7.0,), (7.0,)], "release_year double")
    assert features.scaler_values(const) == (7.0, 1.0)


def test_vocabulary_order_and_unseen_values(spark):
    users = spark.createDataFrame(
        [(1, 25, "M", "none", "01234"), (2, 7, "F", "Student", "A1B2C"), (3, 10, " F", None, None),
         (4, None, "f", "student", "x")], USERS_SCHEMA)
    vocab = features.collect_vocabularies(users)
    assert vocab["age"] == [7, 10, 25, None]
    assert vocab["gender"] == [" F", "F", "M", "f"]
    assert vocab["occupation"] == ["Student", "none", "student", None]
    state = features.FeatureState(genders=vocab["gender"], ages=vocab["age"], occupations=vocab["occupation"])
    names = state.feature_names()
    assert names[20:24] == ["Gender_ F", "Gender_F", "Gender_M", "Gender_f"]
    assert names[24:28] == ["Age_7", "Age_10", "Age_25", "Age_None"]
    unseen = spark.createDataFrame([(9, 99, "X", "chef", "1")], USERS_SCHEMA)
    assert sum(features.one_hot(unseen, state).first().user_vector) == 0.0
    blocks = features.one_hot(users, state).collect()
    for r in blocks:
        assert sum(r.user_vector) == 3.0


def test_genre_tags_and_multi_hot(spark):
    df = spark.createDataFrame(
        [movie(spark, 1, None, ()), movie(spark, 2, None, ("unknown", "action", "sci_fi"))], MOVIES_SCHEMA)
    tags = {r.movie_id: r.genres for r in prepare.flags_to_tags(df).collect()}
    assert tags == {1: "", 2: "Action|Sci-Fi|unknown"}
    split = {r.movie_id: r.tags for r in prepare.split_tags_table(df).collect()}
    assert split[1] == [""]
    from reelspark.functions.genres import genre_indicators

    lists = spark.createDataFrame([(["Action", "Action", "Cooking", ""],), (None,)], "tags array<string>")
    vectors = [r.v for r in lists.select(genre_indicators(F.col("tags"), as_double=False).alias("v")).collect()]
    assert vectors[0] == [1] + [0] * 18
    assert vectors[1] == [0] * 19
    assert GENRE_VOCABULARY[-1] == "unknown" and GENRE_VOCABULARY[3] == "Children's"


def test_stratified_split_quota(spark):
    df = spark.createDataFrame([(i, 1) for i in range(7)] + [(100 + i, 0) for i in range(4)], "k long, engagement long")
    out = splits.stratified_split(df).groupBy("side", "engagement").count().collect()
    counts = {(r.side, r.engagement): r["count"] for r in out}
    assert counts[("test", 1)] == 2 and counts[("test", 0)] == 1
    assert splits.class_quotas({0: 4, 1: 7}, 0.2) == {0: 1, 1: 2}


def test_stratified_split_rejects_single_row_class(spark):
    df = spark.createDataFrame([(1, 1), (2, 1), (3, 0)], "k long, engagement long")
    with pytest.raises(ValueError):
        splits.stratified_split(df)


REQUEST_BODIES = {
    # made-up request bodies for the test
    1: '{"release_year": 1988, "genres": ["War", "Musical"], "user_id": "7041", "movie_id": 62, '
       '"occupation": "baker", "gender": "M", "age": 52}',
    2: '{"user_id": 8.25, "movie_id": 31, "age": 47, "gender": "F", "occupation": "farmer", '
       '"genres": ["Western"], "release_year": 1961}',
    3: '{"age": 19, "occupation": "diver", "gender": "F", "movie_id": 803, "release_year": 2004, "genres": []}',
    4: '{"gender": 7, "user_id": 62, "movie_id": 9, "occupation": "nurse", "age": 38, '
       '"release_year": 1979, "genres": ["Crime", "War"]}',
    5: '{"user_id": 1, "movie_id": 456.0, "age": 25, "gender": "F", "occupation": "x", '
       '"genres": ["Drama"], "release_year": 1995, "extra": "ignored"}',
    6: '{"user_id": 1, "movie_id": 2, "age": 25, "gender": "F", "occupation": "x", '
       '"genres": "Action|Comedy", "release_year": 1995}',
    7: '{"release_year": 1950, "genres": ["Mus',
    8: '[1, 2]',
    9: '{"user_id": null, "movie_id": 2, "age": true, "gender": "F", "occupation": "x", '
       '"genres": ["A", null], "release_year": "19x5"}',
}


def request_rows(spark):
    import datetime as dt

    t = dt.datetime(2020, 1, 1)
    return spark.createDataFrame([(i, t, t, b) for i, b in REQUEST_BODIES.items()], REQUESTS_SCHEMA)


def test_joins_drop_orphans_and_nulls_and_multiply_duplicates(spark):
    ratings = spark.createDataFrame([(1, 10, 4, 0), (1, 99, 4, 0), (1, None, 4, 0), (2, 10, 3, 0)], RATINGS_SCHEMA)
    movies = spark.createDataFrame([movie(spark, 10, None), movie(spark, 10, None)], MOVIES_SCHEMA)
    assert prepare.join_movies(ratings, movies).count() == 4
    users = spark.createDataFrame([(1, 20, "M", "x", "0"), (1, 30, "M", "x", "0")], USERS_SCHEMA)
    assert prepare.join_users(ratings, users).count() == 6
    assert prepare.join_release_year(ratings, movies).count() == 6


def test_per_user_holdout_cap(spark):
    # users a, b, a, a, b as 1, 2, 1, 1, 2 in time order
    rows = [(1, 1, 3, 1), (2, 2, 3, 2), (1, 3, 3, 3), (1, 4, 3, 4), (2, 5, 3, 5)]
    df = spark.createDataFrame(rows, RATINGS_SCHEMA)
    out = {r.ts: r.side for r in splits.per_user_holdout(df, 2, 3, 2).collect()}
    assert out == {1: "train", 2: "train", 3: "test", 4: "test", 5: "train"}


def test_weighted_precision_always_positive(spark):
    df = spark.createDataFrame([(1 if i < 5 else 0, 1) for i in range(8)], "label long, prediction long")
    row = confusion_counts(df).select(*metric_columns()).first()
    assert abs(row.precision - 0.390625) < 1e-12
    assert row.recall_score == row.accuracy


@pytest.mark.parametrize("counts,expected", [
    ((4224, 4701, 2965, 8110), (0.6167, 0.6099819296232838, 0.6127518682786678)),
    ((4251, 4674, 2479, 8596), (0.64235, 0.6334000690659967, 0.6405799948996217)),
])
def test_metrics_reproduce_logged_runs(spark, counts, expected):
    df = spark.createDataFrame([counts], "n00 long, n01 long, n10 long, n11 long")
    row = df.select(*metric_columns()).first()
    assert abs(row.accuracy - expected[0]) < 1e-12
    assert abs(row.f1_score - expected[1]) < 1e-12
    assert abs(row.precision - expected[2]) < 1e-12
    assert row.recall_score == pytest.approx(row.accuracy, abs=1e-15)


def test_best_model_tie_goes_to_forest(spark):
    schema = "run_id string, experiment_id string, model_type string, status string, f1_score double"
    df = spark.createDataFrame([
        ("a", "1", "LogisticRegression", "FINISHED", 0.6),
        ("b", "1", "RandomForestClassifier", "FINISHED", 0.6),
        ("c", "1", "RandomForestClassifier", "FAILED", None),
        ("d", "2", "LogisticRegression", "FINISHED", 0.5),
    ], schema)
    best = {r.experiment_id: r.best_run_id for r in runs.select_best_model(df).collect()}
    assert best == {"1": "b", "2": "d"}


def test_check_training_table_failures(spark):
    empty = spark.createDataFrame([], "features array<double>, engagement long")
    with pytest.raises(Exception, match="training table is empty"):
        features.check_training_table(empty, 3).collect()
    wrong = spark.createDataFrame([([1.0], 1.0)], "features array<double>, engagement double")
    with pytest.raises(TypeError):
        features.check_training_table(wrong, 1)


def test_parameters_stay_as_written(spark):
    text = r'{"a": 0.0001, "b": 1e3, "c": 1.50, "d": -1, "e": "x: 2, \"3\"", "f": null, "g": true, "h": [1, 2.0], "i": ":5"}'
    row = spark.createDataFrame([(text,), (None,)], "p string").select(runs.parse_params(F.col("p")).alias("p")).collect()
    assert row[0].p == {"a": "0.0001", "b": "1e3", "c": "1.50", "d": "-1", "e": 'x: 2, "3"', "f": None, "g": "true", "h": "[1,2.0]", "i": ":5"}
    assert row[1].p is None


def test_many_categories_are_encoded(spark):
    n = 12_000
    users = spark.range(n).selectExpr("id AS user_id", "30L AS age", "'M' AS gender", "concat('job ', id) AS occupation", "'0' AS zip")
    vocab = features.collect_vocabularies(users)
    state = features.FeatureState(genders=vocab["gender"], ages=vocab["age"], occupations=vocab["occupation"])
    some = users.where("user_id % 1000 = 0")
    for r in features.one_hot(some, state).collect():
        ones = [i for i, v in enumerate(r.user_vector) if v]
        assert len(r.user_vector) == n + 2 and ones == [0, 1, 2 + vocab["occupation"].index(f"job {r.user_id}")]


def test_saved_state_encodes_alike(spark, scratch):
    state = features.FeatureState(genders=["F", None], ages=[7], occupations=["é"], median_year=1990.5, mean=1.0, scale=2.0)
    features.save_state(spark, state, f"{scratch}/state")
    assert features.load_state(spark, f"{scratch}/state") == state
