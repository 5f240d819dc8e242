"""Training, evaluation, run logging and model comparison.

The training table is built once, split once (exact stratified split) and
written to the shared folder, so each fit reads a fixed table and a lost
executor recomputes nothing upstream. The year feature is standardized with
the mean and population deviation of the train side; fitting is MLlib's
distributed L-BFGS (logistic regression) or tree induction (random forest);
evaluation is one aggregate of confusion counts. A regression learns the same
from equal rows as from one row with their number as its weight, so it is fitted
on the distinct rows of features and label: all features are categories or years,
and the more ratings there are, the more of them are alike. Only fitted state and metric
rows reach the driver.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.config import (
    DEFAULT_PARAMS, LOGISTIC_REGRESSION, MODEL_NAME, MODEL_TYPES, RANDOM_FOREST, SEED, TEST_SHARE,
)
from reelspark.functions.metrics import confusion_counts, metric_columns
from reelspark.operators import features as feat
from reelspark.operators import runs as run_ops
from reelspark.operators import splits
from reelspark.plans import model_store

LABEL = "engagement"

# What the encoders read of a training row.
FEATURES = ["release_year", "genre_bits", "gender", "age", "occupation"]

# How many equal training rows a row stands for, in tables that count them.
ROWS = "rows"

# Partitions of the rows that a model is fitted on, and of rows that are counted.
MIN_PARTITIONS = 8
ROWS_PER_PARTITION = 250_000


@dataclass
class PreparedSplit:
    """A written train/test split of the compact training rows, the fitted
    state, and the encoder stages built from it."""

    table: DataFrame  # compact training rows with ``side``
    state: feat.FeatureState  # median and vocabularies; mean/scale of the train side
    encoders: list  # feature stages of the servable model

    @property
    def train(self) -> DataFrame:
        return self.table.where(F.col("side") == "train")

    @property
    def test(self) -> DataFrame:
        return self.table.where(F.col("side") == "test")


@dataclass
class TrainedModel:
    model_type: str
    params: dict
    model: object  # the fitted pyspark.ml classifier
    state: feat.FeatureState
    encoders: list
    metrics: dict
    n_train: int
    n_test: int


def resolve_params(model_type: str, params: dict | None) -> dict:
    """The hyper-parameters a run uses: the type's defaults overridden by
    ``params``; an unknown model type fails before anything is fitted."""
    if model_type not in MODEL_TYPES:
        raise ValueError(f"unknown model_type {model_type!r}; expected one of {MODEL_TYPES}")
    resolved = dict(DEFAULT_PARAMS[model_type])
    resolved.update(params or {})
    return resolved


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (a new folder) and read it back:
    the durable way to reuse an intermediate table and cut its lineage."""
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.parquet(path)


def rows_of(df: DataFrame) -> Column:
    """How many training rows a row of ``df`` stands for."""
    return F.col(ROWS) if ROWS in df.columns else F.lit(1)


def partitions_of(rows: int) -> int:
    """Into how many partitions ``rows`` training rows are dealt, so that a task's share
    doesn't grow with them."""
    return max(MIN_PARTITIONS, -(-rows // ROWS_PER_PARTITION))


def counted(df: DataFrame, rows: int, *by: str) -> DataFrame:
    """The distinct features and labels (and ``by``) of the ``rows`` training rows in
    ``df``, with the number of their rows.

    Equal rows are dealt to one task before they are counted, since a task that counts
    what it happens to read keeps the distinct rows of a whole file split in memory.
    """
    keys = [*by, *FEATURES, LABEL]
    return df.repartition(partitions_of(rows), *keys).groupBy(*keys).agg(F.sum(rows_of(df)).alias(ROWS))


def with_scaler(state: feat.FeatureState, train: DataFrame) -> feat.FeatureState:
    """A copy of ``state`` with the year mean and scale of ``train``."""
    fitted = feat.FeatureState(**dict(state.__dict__))
    fitted.mean, fitted.scale = feat.scaler_values(train, "release_year")
    return fitted


def prepare_split(ratings: DataFrame, movies: DataFrame, users: DataFrame, work: str,
                  test_share: float = TEST_SHARE, seed: int = SEED) -> PreparedSplit:
    """Build the compact training rows, split them exactly by class, write
    the split once, and fit the train-side scaler and the encoders."""
    spark = ratings.sparkSession
    state = feat.fit_state(ratings, movies, users)
    # The split reads the joined rows twice (class histogram, then sides). They are
    # written for that, so a task never holds all rows of its part of the ratings.
    rows = write_table(feat.training_rows(ratings, movies, users, state), f"{work}/rows")
    split = write_table(splits.stratified_split(rows, LABEL, test_share, seed), f"{work}/split")
    state = with_scaler(state, split.where(F.col("side") == "train"))
    return PreparedSplit(split, state, model_store.feature_stages(spark, state))


def model_input(df: DataFrame, encoders: list) -> DataFrame:
    """Rows with the sparse feature vector and a double label."""
    encoded = PipelineModel(stages=list(encoders)).transform(df)
    return encoded.withColumn("label", F.col(LABEL).cast("double"))


def make_estimator(model_type: str, params: dict, n_train: int):
    if model_type == LOGISTIC_REGRESSION:
        c = float(params.get("C", 1.0))
        return LogisticRegression(
            featuresCol=model_store.MODEL_FEATURES, labelCol="label", weightCol=ROWS, family="binomial",
            maxIter=int(params.get("max_iter", 1000)), regParam=1.0 / (c * max(n_train, 1)),
            elasticNetParam=0.0, standardization=False, fitIntercept=True,
        )
    return RandomForestClassifier(
        featuresCol=model_store.MODEL_FEATURES, labelCol="label",
        numTrees=int(params.get("n_estimators", 200)), maxDepth=int(params.get("max_depth", 15)),
        minInstancesPerNode=int(params.get("min_samples_leaf", 5)), featureSubsetStrategy="sqrt",
        impurity="gini", bootstrap=True, subsamplingRate=1.0, maxBins=128,
        seed=int(params.get("random_state", SEED)), cacheNodeIds=True, checkpointInterval=10,
        maxMemoryInMB=1024,
    )


def predictions(model, df: DataFrame, encoders: list) -> DataFrame:
    """Label, class-1 probability and predicted class (probability > 0.5), and how many
    rows each one stands for."""
    scored = model.transform(model_input(df, encoders))
    p1 = vector_to_array(F.col("probability"))[1]
    return scored.select(
        F.col(LABEL).alias("label"), p1.alias("probability"),
        F.when(p1 > 0.5, 1).otherwise(0).cast("bigint").alias("prediction"), rows_of(df).alias(ROWS),
    )


def fit_and_evaluate(prepared: PreparedSplit, model_type: str, params: dict | None = None,
                     seed: int = SEED) -> TrainedModel:
    """Fit one model on the train side and evaluate it on the test side. The
    model's random state is ``seed`` unless ``params`` names one."""
    resolved = resolve_params(model_type, params)
    if "random_state" not in (params or {}):
        resolved["random_state"] = seed
    # MLlib draws its bootstrap samples by partition and place. Rows are dealt by
    # their content and sorted, into partitions that depend on their number alone,
    # so a rerun fits the same model whatever the cluster or the files.
    sides = dict(prepared.table.groupBy("side").agg(F.sum(rows_of(prepared.table))).collect())
    n_train = sides.get("train", 0)
    if model_type == LOGISTIC_REGRESSION:
        # The regression keeps blocks of its own in memory.
        dealt, level = counted(prepared.train, n_train).sortWithinPartitions(*FEATURES, LABEL), StorageLevel.DISK_ONLY
    else:
        columns, level = [c for c in prepared.table.columns if c != "side"], StorageLevel.MEMORY_AND_DISK
        dealt = prepared.train.repartition(partitions_of(n_train), F.xxhash64(*columns)).sortWithinPartitions(*columns)
    train = model_input(dealt, prepared.encoders)
    train = train.select(*[c for c in (model_store.MODEL_FEATURES, "label", ROWS) if c in train.columns]).persist(level)
    try:
        model = make_estimator(model_type, resolved, n_train).fit(train)
    finally:
        train.unpersist()
    # Equal rows get equal predictions.
    scored = predictions(model, counted(prepared.test, sides.get("test", 0)), prepared.encoders)
    counts = confusion_counts(scored, rows=ROWS)
    scored_row = counts.select(F.expr("n00 + n01 + n10 + n11").alias("n"), *metric_columns()).first().asDict()
    scored_rows, metrics_row = scored_row.pop("n"), scored_row
    n_test = scored_rows
    return TrainedModel(model_type, resolved, model, prepared.state, prepared.encoders,
                        metrics_row, n_train, n_test)


def metrics_table(spark: SparkSession, trained: TrainedModel) -> DataFrame:
    m = trained.metrics
    return spark.createDataFrame(
        [(trained.model_type, trained.n_train, trained.n_test, m["accuracy"], m["f1_score"],
          m["precision"], m["recall_score"])],
        "model_type string, n_train bigint, n_test bigint, accuracy double, f1_score double, "
        "precision double, recall_score double",
    )


def input_example(train: DataFrame) -> DataFrame:
    """The first training row (by ts, user, movie, rating, then the rest),
    kept with the model as an example of its input: a per-task top-1."""
    order = [F.col(c).asc_nulls_first() for c in ["ts", "user_id", "movie_id", "rating"]]
    rest = [F.col(c).asc_nulls_first() for c in train.columns if c not in ("ts", "user_id", "movie_id", "rating")]
    return train.orderBy(*order, *rest).limit(1)


def log_trained(spark: SparkSession, trained: TrainedModel, run_table: str, experiment_id: str, started: dt.datetime,
                seed: int, run_id: str, path: str | None = None, registered: bool = False) -> dict:
    """Append the run record of a trained model, saved at ``path`` if at all."""
    ended = dt.datetime.now(dt.timezone.utc)
    m = trained.metrics
    record = {
        "run_id": run_id, "experiment_id": experiment_id,
        "run_name": f"{trained.model_type.lower()}_{started.strftime('%Y%m%d')}",
        "model_name": MODEL_NAME if registered else None, "model_type": trained.model_type, "status": "FINISHED",
        "start_time": started, "end_time": ended,
        "params": {k: _param_text(v) for k, v in trained.params.items()},
        "accuracy": m["accuracy"], "f1_score": m["f1_score"], "precision": m["precision"],
        "recall_score": m["recall_score"], "feature_count": trained.state.feature_count(),
        "n_train": trained.n_train, "n_test": trained.n_test, "random_state": seed, "model_uri": path,
    }
    rows = spark.createDataFrame([tuple(record[c] for c in run_ops.RUN_COLUMNS)], run_ops.RUN_TABLE_SCHEMA)
    run_ops.append_runs(rows, run_table)
    return record


def log_and_save(spark: SparkSession, trained: TrainedModel, store: str, run_table: str,
                 experiment_id: str, started: dt.datetime, seed: int,
                 example: DataFrame | None = None, registered: bool = True) -> dict:
    """Save the model in a new folder, with its input example and the schema
    of the requests it scores, then append its run record (the record is
    what registers the model, so it is written last). A model that isn't
    ``registered`` gets no version number and is never served by name."""
    run_id = uuid.uuid4().hex
    path = model_store.model_folder(store, trained.model_type, run_id, started.date())
    model_store.save_model(model_store.bundle(trained.encoders, trained.model), path)
    if example is not None:
        example.write.mode("error").parquet(f"{path}/input_example")
    spark.createDataFrame([(model_store.REQUEST_SIGNATURE,)], "signature string") \
        .write.mode("error").json(f"{path}/signature")
    return log_trained(spark, trained, run_table, experiment_id, started, seed, run_id, path, registered)


def _param_text(value) -> str:
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


def train_and_evaluate(ratings: DataFrame, movies: DataFrame, users: DataFrame, work: str,
                       model_type: str = LOGISTIC_REGRESSION, params: dict | None = None,
                       test_share: float = TEST_SHARE, seed: int = SEED,
                       experiment_id: str = "0", store: str | None = None,
                       run_table: str | None = None, prepared: PreparedSplit | None = None) -> dict:
    """One run: features, split, scaler, fit, evaluate, save, log.

    Returns the run record (run id, metrics, split sizes, model URI).
    """
    resolve_params(model_type, params)
    started = dt.datetime.now(dt.timezone.utc)
    spark = ratings.sparkSession
    prepared = prepared or prepare_split(ratings, movies, users, f"{work}/data", test_share, seed)
    trained = fit_and_evaluate(prepared, model_type, params, seed)
    return log_and_save(spark, trained, store or f"{work}/models", run_table or f"{work}/runs",
                        experiment_id, started, seed, input_example(prepared.train.drop("side")))


def run_result(spark: SparkSession, record: dict) -> DataFrame:
    cols = ["run_id", "model_type", "n_train", "n_test", "accuracy", "f1_score", "precision",
            "recall_score", "model_uri"]
    return spark.createDataFrame(
        [tuple(record[c] for c in cols)],
        "run_id string, model_type string, n_train bigint, n_test bigint, accuracy double, "
        "f1_score double, precision double, recall_score double, model_uri string",
    )


def train_and_compare(ratings: DataFrame, movies: DataFrame, users: DataFrame, work: str,
                      params: dict | None = None, test_share: float = TEST_SHARE, seed: int = SEED,
                      experiment_id: str = "0") -> DataFrame:
    """Both model types on one shared split; the winner by weighted F1, the
    forest on a tie. ``params`` maps a model type to its overrides."""
    params = params or {}
    prepared = prepare_split(ratings, movies, users, f"{work}/data", test_share, seed)
    store, table = f"{work}/models", f"{work}/runs"
    own = [
        train_and_evaluate(ratings, movies, users, work, model_type, params.get(model_type),
                           test_share, seed, experiment_id, store, table, prepared)["run_id"]
        for model_type in (LOGISTIC_REGRESSION, RANDOM_FOREST)
    ]
    spark = ratings.sparkSession
    logged = run_ops.read_run_table(spark, table).where(F.col("run_id").isin(own))
    return run_ops.select_best_model(logged).select("best_model", "best_run_id", "best_f1_score")


def time_folds(ratings: DataFrame, movies: DataFrame, users: DataFrame, work: str,
               k: int = 5) -> tuple[DataFrame, feat.FeatureState]:
    """The training rows in ``k`` time-ordered folds, written once, and the state
    that they are encoded with."""
    state = feat.fit_state(ratings, movies, users)
    rows = write_table(feat.training_rows(ratings, movies, users, state), f"{work}/rows")
    return write_table(splits.kfold_assign(rows, ["ts", "user_id", "movie_id", "rating"], k), f"{work}/folds"), state


def fold_split(folds: DataFrame, state: feat.FeatureState, train: list[int], test: int,
               distinct: DataFrame | None = None) -> PreparedSplit:
    """Train on some folds and test on another; the year is standardized on the
    training rows. ``distinct`` are the counted rows of each fold, for models that
    learn the same from them."""
    fitted = with_scaler(state, folds.where(F.col("fold").isin(train)))
    sides = (distinct or folds).where(F.col("fold").isin([*train, test])).withColumn("side", F.when(F.col("fold") == test, "test").otherwise("train"))
    return PreparedSplit(sides, fitted, model_store.feature_stages(folds.sparkSession, fitted))


def cross_validate(ratings: DataFrame, movies: DataFrame, users: DataFrame, work: str,
                   k: int = 5, params: dict | None = None) -> DataFrame:
    """k time-ordered folds of the training table; per fold, logistic
    regression trained outside the fold (year standardized there) and
    evaluated on it."""
    spark = ratings.sparkSession
    folds, state = time_folds(ratings, movies, users, work, k)
    distinct = write_table(counted(folds, folds.count(), "fold"), f"{work}/distinct")
    resolved = resolve_params(LOGISTIC_REGRESSION, params)
    results = []
    for i in range(1, k + 1):
        split = fold_split(folds, state, [j for j in range(1, k + 1) if j != i], i, distinct)
        trained = fit_and_evaluate(split, LOGISTIC_REGRESSION, resolved)
        m = trained.metrics
        results.append((i, trained.n_train, trained.n_test, m["accuracy"], m["f1_score"], m["precision"],
                        m["recall_score"]))
    return spark.createDataFrame(
        results, "fold bigint, n_train bigint, n_test bigint, accuracy double, f1_score double, "
                 "precision double, recall_score double",
    )


def promote_model(ratings: DataFrame, movies: DataFrame, users: DataFrame, work: str,
                  run_table: str | None = None, params: dict | None = None) -> DataFrame:
    """Retrain the served model with newer ratings, and promote the new one only if
    it predicts the newest ratings better.

    The served model knows the first three of five time-ordered folds, the
    candidate the first four; both are judged on the fifth. Both runs are logged and
    both models saved, but the candidate is registered only when its weighted F1 is
    the higher one, so scoring jobs started afterwards serve the better model.
    """
    spark = ratings.sparkSession
    folds, state = time_folds(ratings, movies, users, f"{work}/data")
    distinct = write_table(counted(folds, folds.count(), "fold"), f"{work}/data/distinct")
    fitted: list[TrainedModel] = []
    for last in (3, 4):
        started = dt.datetime.now(dt.timezone.utc)
        split = fold_split(folds, state, list(range(1, last + 1)), 5, distinct)
        trained = fit_and_evaluate(split, LOGISTIC_REGRESSION, params)
        promoted = not fitted or trained.metrics["f1_score"] > fitted[0].metrics["f1_score"]
        log_and_save(spark, trained, f"{work}/models", run_table or f"{work}/runs", "0", started, trained.params["random_state"],
                     input_example(folds.where(F.col("fold") <= last).drop("fold")), promoted)
        fitted.append(trained)
    served, candidate = fitted
    return spark.createDataFrame(
        [(served.n_train, candidate.n_train, candidate.n_test, served.metrics["f1_score"], candidate.metrics["f1_score"], promoted)],
        "served_train_rows bigint, candidate_train_rows bigint, test_rows bigint, served_f1_score double, "
        "candidate_f1_score double, promoted boolean",
    )


def tune_forest(ratings: DataFrame, movies: DataFrame, users: DataFrame, work: str, params: dict | None = None,
                depths: tuple[int, ...] = (5, 10, 15), leaves: tuple[int, ...] = (5, 50), experiment_id: str = "0") -> DataFrame:
    """Search for the tree depth and leaf size that predict newer ratings best.

    Of five time-ordered folds, every candidate learns from the first three and is
    judged on the fourth. The best by weighted F1 and the default are then trained on
    the first four and judged on the fifth, which has no part in the choice. On equal
    scores the default wins, then the smaller depth, then the larger leaf.

    Every candidate is logged, in an experiment of its own since its metrics are those
    of another fold. The chosen model is saved and registered. ``params`` override other
    parameters of the forest.
    """
    spark = ratings.sparkSession
    folds, state = time_folds(ratings, movies, users, f"{work}/data")
    default = tuple(DEFAULT_PARAMS[RANDOM_FOREST][p] for p in ("max_depth", "min_samples_leaf"))

    def fit(split: PreparedSplit, candidate: tuple[int, int]) -> TrainedModel:
        return fit_and_evaluate(split, RANDOM_FOREST, {**(params or {}), "max_depth": candidate[0], "min_samples_leaf": candidate[1]})

    validation, found = fold_split(folds, state, [1, 2, 3], 4), {}
    for candidate in [(depth, leaf) for depth in depths for leaf in leaves]:
        started = dt.datetime.now(dt.timezone.utc)
        trained = fit(validation, candidate)
        log_trained(spark, trained, f"{work}/runs", f"{experiment_id}-candidates", started, trained.params["random_state"], uuid.uuid4().hex)
        found[candidate] = trained.metrics["f1_score"]
    chosen = best_candidate(found, default)

    newest, tested = fold_split(folds, state, [1, 2, 3, 4], 5), {}
    for candidate in {chosen, default} & set(found):
        started = dt.datetime.now(dt.timezone.utc)
        trained = fit(newest, candidate)
        tested[candidate] = trained.metrics["f1_score"]
        if candidate == chosen:
            log_and_save(spark, trained, f"{work}/models", f"{work}/runs", experiment_id, started, trained.params["random_state"],
                         input_example(newest.train.drop("side", "fold")))
    return spark.createDataFrame(
        [(*c, score, c == chosen, tested.get(c)) for c, score in found.items()],
        "max_depth bigint, min_samples_leaf bigint, validation_f1_score double, chosen boolean, test_f1_score double",
    )


def best_candidate(scores: dict[tuple[int, int], float], default: tuple[int, int]) -> tuple[int, int]:
    """The (depth, leaf size) with the highest score; on equality the default, then
    the smaller depth, then the larger leaf."""
    return max(scores, key=lambda c: (scores[c], c == default, -c[0], c[1]))
