"""Ready-to-run jobs over a folder of the service's Parquet tables.

Each job takes a SparkSession and the folder holding ``ratings.parquet``,
``movies.parquet``, ``users.parquet``, ``requests.parquet``, ``runs.parquet``
and ``archive_lines.parquet`` and returns a DataFrame; nothing is collected
except fitted state (a median, a scaler, vocabularies, split quotas).
Jobs that write (model stores, run tables, split files, streams) write under a
fresh folder inside the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.config import MODEL_NAME
from reelspark.operators import evaluation, features, prepare, profile, requests, runs, similar, splits, table_checks
from reelspark.sources import tables


def _rmu(spark: SparkSession, data_dir: str):
    return tables.ratings(spark, data_dir), tables.movies(spark, data_dir), tables.users(spark, data_dir)


# ------------------------------------------------------------ preparation

def label_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.label_engagement(tables.ratings(spark, data_dir))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.project_columns(tables.movies(spark, data_dir))


def join_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.join_movies(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))


def join_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.join_users(tables.ratings(spark, data_dir), tables.users(spark, data_dir))


def join_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.join_release_year(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))


def extract_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.movie_years(tables.movies(spark, data_dir))


def flags_to_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.flags_to_tags(tables.movies(spark, data_dir))


def split_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.split_tags_table(tables.movies(spark, data_dir))


def multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.multi_hot(tables.movies(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.label_distribution(tables.ratings(spark, data_dir))


# ------------------------------------------------------------ features

def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.impute_median(*_rmu(spark, data_dir))


def approx_median_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.approx_median_year(*_rmu(spark, data_dir))


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.fit_vocabulary(tables.users(spark, data_dir))


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    users = tables.users(spark, data_dir)
    vocab = features.collect_vocabularies(users)
    state = features.FeatureState(genders=vocab["gender"], ages=vocab["age"], occupations=vocab["occupation"])
    return features.one_hot(users, state)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.assemble_features(tables.users(spark, data_dir))


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled feature table; the median and vocabularies it was encoded
    with are saved as JSON in the shared folder, for scoring."""
    from reelspark.config import new_work_folder

    table, state = features.build_training_table(*_rmu(spark, data_dir))
    features.save_state(spark, state, new_work_folder(spark, "training-state"))
    return table


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.drop_incomplete(*_rmu(spark, data_dir))


def check_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    table, state = features.build_training_table(*_rmu(spark, data_dir))
    return features.check_training_table(table, state.feature_count())


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.fit_scaler(*_rmu(spark, data_dir))


def fitted_state(spark: SparkSession, data_dir: str) -> features.FeatureState:
    """Median, vocabularies, and the scaler over the whole training table."""
    r, m, u = _rmu(spark, data_dir)
    state = features.fit_state(r, m, u)
    scaler = features.fit_scaler(r, m, u, state).first()
    state.mean, state.scale = float(scaler["mean"] or 0.0), float(scaler["scale"])
    return state


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    r, m, u = _rmu(spark, data_dir)
    state = features.fit_median(r, m, u)
    scaler = features.fit_scaler(r, m, u, state).first()
    state.mean, state.scale = float(scaler["mean"] or 0.0), float(scaler["scale"])
    return features.standardize(m, state)


def check_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that break each data-quality rule; the rows themselves are written with
    their reasons to the shared folder."""
    from reelspark.config import new_work_folder

    return table_checks.check_tables(*_rmu(spark, data_dir), new_work_folder(spark, "table-checks"))


def input_example(spark: SparkSession, data_dir: str) -> DataFrame:
    table, _ = features.build_training_table(*_rmu(spark, data_dir))
    return features.input_example(table)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.dataset_profile(*_rmu(spark, data_dir))


def approx_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.dataset_profile(*_rmu(spark, data_dir), approx=True).select(
        "stage", "rows", F.col("distinct_users").alias("approx_users"),
        F.col("distinct_movies").alias("approx_movies"),
    )


# ------------------------------------------------------------ evaluation

def _parity(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.parity_predictions(tables.ratings(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the share of engaged ratings of a movie ranks its ratings."""
    return evaluation.roc_auc(evaluation.movie_rate_scores(tables.ratings(spark, data_dir)), rows="rows")


def movie_engagement_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.movie_engagement_rates(tables.ratings(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.user_activity(tables.ratings(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(_parity(spark, data_dir))


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.evaluation_metrics(_parity(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate_model(spark, data_dir).select("accuracy")


def weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate_model(spark, data_dir).select("precision")


def weighted_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate_model(spark, data_dir).select("recall_score")


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate_model(spark, data_dir).select("f1_score")


# ------------------------------------------------------------ splits

def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.stratified_split(prepare.label_engagement(tables.ratings(spark, data_dir)))


def approx_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.approx_stratified_split(prepare.label_engagement(tables.ratings(spark, data_dir)))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.split_summary(stratified_split(spark, data_dir))


def kfold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.kfold_split(tables.ratings(spark, data_dir))


def fold_complement(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.fold_complement(kfold_split(spark, data_dir), 1)


def per_user_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.per_user_holdout(tables.ratings(spark, data_dir), 1, 10, 0)


def holdout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.holdout_summary(tables.ratings(spark, data_dir))


def sort_split(spark: SparkSession, data_dir: str) -> DataFrame:
    fold1 = kfold_split(spark, data_dir).where(F.col("fold") == 1)
    return splits.sort_split(fold1)


# ------------------------------------------------------------ runs

def log_run(spark: SparkSession, data_dir: str) -> DataFrame:
    from reelspark.config import new_work_folder

    return runs.append_runs(tables.runs(spark, data_dir), new_work_folder(spark, "run-log"))


def run_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_params(tables.runs(spark, data_dir))


def model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.model_versions(tables.runs(spark, data_dir))


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.select_best_model(tables.runs(spark, data_dir))


def current_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.current_model(tables.runs(spark, data_dir), MODEL_NAME)


# ------------------------------------------------------------ requests

def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid requests; the others are written with the names of their faulty
    fields to a rejects table in the shared folder."""
    from reelspark.config import new_work_folder

    return requests.write_checked(tables.requests(spark, data_dir), new_work_folder(spark, "checked-requests"))[0]


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.rejected_requests(tables.requests(spark, data_dir))


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    users = tables.users(spark, data_dir)
    vocab = features.collect_vocabularies(users)
    state = features.FeatureState(genders=vocab["gender"], ages=vocab["age"], occupations=vocab["occupation"])
    return requests.align_features(requests.validate_requests(tables.requests(spark, data_dir)), state)


def featurize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    state = fitted_state(spark, data_dir)
    valid = requests.validate_requests(tables.requests(spark, data_dir))
    return requests.featurize_requests(valid, state)


# ------------------------------------------------------------ training and scoring

def _training(spark: SparkSession, data_dir: str, model_type: str) -> DataFrame:
    from reelspark.config import new_work_folder
    from reelspark.plans import training

    work = new_work_folder(spark, "train")
    prepared = training.prepare_split(*_rmu(spark, data_dir), f"{work}/data")
    trained = training.fit_and_evaluate(prepared, model_type)
    return training.metrics_table(spark, trained)


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    from reelspark.config import LOGISTIC_REGRESSION

    return _training(spark, data_dir, LOGISTIC_REGRESSION)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    from reelspark.config import RANDOM_FOREST

    return _training(spark, data_dir, RANDOM_FOREST)


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    from reelspark.config import new_work_folder
    from reelspark.plans import training

    work = new_work_folder(spark, "train-and-evaluate")
    record = training.train_and_evaluate(*_rmu(spark, data_dir), work)
    return training.run_result(spark, record)


def train_and_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    from reelspark.config import new_work_folder
    from reelspark.plans import training

    return training.train_and_compare(*_rmu(spark, data_dir), new_work_folder(spark, "train-and-compare"))


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    from reelspark.config import new_work_folder
    from reelspark.plans import training

    return training.cross_validate(*_rmu(spark, data_dir), new_work_folder(spark, "cross-validate"))


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the default model and store it with its encoders; report where."""
    from reelspark.config import new_work_folder
    from reelspark.plans import model_store, training

    work = new_work_folder(spark, "save-model")
    record = training.train_and_evaluate(*_rmu(spark, data_dir), work)
    model = model_store.load_model(record["model_uri"])
    return spark.createDataFrame(
        [(record["run_id"], record["model_type"], record["model_uri"], record["feature_count"],
          [type(s).__name__ for s in model.stages])],
        "run_id string, model_type string, model_uri string, feature_count bigint, stages array<string>",
    )


def load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the default model, then score every valid
    request with both copies: the scores must be identical."""
    from reelspark.config import LOGISTIC_REGRESSION, new_work_folder
    from reelspark.plans import model_store, training

    work = new_work_folder(spark, "load-model")
    r, m, u = _rmu(spark, data_dir)
    prepared = training.prepare_split(r, m, u, f"{work}/data")
    trained = training.fit_and_evaluate(prepared, LOGISTIC_REGRESSION)
    in_memory = model_store.bundle(trained.encoders, trained.model)
    path = model_store.save_model(in_memory, model_store.model_folder(f"{work}/models", LOGISTIC_REGRESSION, "reload-check"))
    loaded = model_store.load_model(path)
    valid = requests.validate_requests(tables.requests(spark, data_dir))
    scored = in_memory.transform(valid).select(
        *valid.columns, vector_to_array("probability")[1].alias("p_saved"))
    scored = loaded.transform(scored).select(
        "p_saved", vector_to_array("probability")[1].alias("p_loaded"))
    diff = F.abs(F.col("p_saved") - F.col("p_loaded"))
    return scored.agg(
        F.lit(path).alias("model_uri"), F.count("*").alias("rows"),
        F.coalesce(F.max(diff), F.lit(0.0)).alias("max_abs_difference"),
        F.coalesce(F.sum(F.when(diff != 0, 1).otherwise(0)), F.lit(0)).cast("bigint").alias("mismatches"),
    )


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register the default model, then score every request with
    the latest registered version; rejects are written beside the scores."""
    from reelspark.config import new_work_folder
    from reelspark.plans import scoring, training

    work = new_work_folder(spark, "score-batch")
    training.train_and_evaluate(*_rmu(spark, data_dir), work)
    model, version = scoring.load_serving_model(spark, f"{work}/runs")
    return scoring.score_batch(tables.requests(spark, data_dir), model, version, f"{work}/rejects")


def score_with_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both model types, log them after the earlier runs, then score every
    request with the winner under its version number."""
    from reelspark.config import new_work_folder
    from reelspark.plans import scoring, training

    work = new_work_folder(spark, "score-with-winner")
    runs.append_runs(tables.runs(spark, data_dir), f"{work}/runs")
    best = training.train_and_compare(*_rmu(spark, data_dir), work).first()
    if best is None:
        raise RuntimeError("the experiment has no finished run to serve")
    model, version = scoring.load_serving_model(spark, f"{work}/runs", run_id=best["best_run_id"])
    return scoring.score_batch(tables.requests(spark, data_dir), model, version, f"{work}/rejects")


def promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with newer ratings and register the new model only if it is better."""
    from reelspark.config import new_work_folder
    from reelspark.plans import training

    return training.promote_model(*_rmu(spark, data_dir), new_work_folder(spark, "promote-model"))


def tune_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try forest parameters on time-ordered ratings and keep the best model."""
    from reelspark.config import new_work_folder
    from reelspark.plans import training

    return training.tune_forest(*_rmu(spark, data_dir), new_work_folder(spark, "tune-model"))


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten movies liked most by the users who like a movie, for every movie."""
    return similar.similar_movies(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))


def recommend_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register a forest, then recommend ten unrated movies to every user."""
    from reelspark.config import RANDOM_FOREST, new_work_folder
    from reelspark.plans import recommendations, scoring, training

    work = new_work_folder(spark, "recommend-movies")
    training.train_and_evaluate(*_rmu(spark, data_dir), work, RANDOM_FOREST)
    model, _ = scoring.load_serving_model(spark, f"{work}/runs")
    return recommendations.recommend_movies(*_rmu(spark, data_dir), model)


def backtest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend from the ratings before the cutoff and count later hits."""
    from reelspark.config import RANDOM_FOREST, new_work_folder
    from reelspark.plans import monitoring, recommendations, scoring, training

    work = new_work_folder(spark, "backtest")
    r, m, u = _rmu(spark, data_dir)
    training.train_and_evaluate(monitoring.before(r, monitoring.DEPLOYED_AT), m, u, work, RANDOM_FOREST)
    model, _ = scoring.load_serving_model(spark, f"{work}/runs")
    return recommendations.backtest(r, m, u, model, int(monitoring.DEPLOYED_AT.timestamp()))


def monitor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the ratings before the deployment, score all requests, and report
    per month how the served ones turned out."""
    from reelspark.config import new_work_folder
    from reelspark.plans import monitoring, scoring, training

    work = new_work_folder(spark, "monitor-model")
    r, m, u = _rmu(spark, data_dir)
    training.train_and_evaluate(monitoring.before(r, monitoring.DEPLOYED_AT), m, u, work)
    model, version = scoring.load_serving_model(spark, f"{work}/runs")
    scores = scoring.score_batch(tables.requests(spark, data_dir), model, version, f"{work}/rejects")
    return monitoring.monthly_report(monitoring.with_outcomes(monitoring.served(scores, monitoring.DEPLOYED_AT), r))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's served requests with the rows the deployed model learned from."""
    from reelspark.plans import monitoring

    r, m, u = _rmu(spark, data_dir)
    early = monitoring.before(r, monitoring.DEPLOYED_AT)
    valid = requests.validate_requests(tables.requests(spark, data_dir))
    return monitoring.feature_drift(monitoring.served(valid, monitoring.DEPLOYED_AT), features.training_rows(early, m, u, features.fit_median(early, m, u)))


def ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each user one of two models and compare how they did; every request that
    counts is written with its variant, prediction and outcome to the shared folder."""
    from reelspark.config import new_work_folder
    from reelspark.plans import model_store, monitoring, scoring, training

    work = new_work_folder(spark, "ab-test")
    r, m, u = _rmu(spark, data_dir)
    early = monitoring.before(r, monitoring.DEPLOYED_AT)
    prepared = training.prepare_split(early, m, u, f"{work}/data")
    valid = monitoring.served(requests.validate_requests(tables.requests(spark, data_dir)), monitoring.DEPLOYED_AT)
    scored = None
    for variant, model_type in monitoring.VARIANTS.items():
        run = training.train_and_evaluate(early, m, u, work, model_type, prepared=prepared)
        own = valid.where(monitoring.variant(F.col("user_id")) == variant)
        scores = scoring.score_valid(own, model_store.load_model(run["model_uri"]), variant)
        scored = scores if scored is None else scored.unionByName(scores)
    matched = monitoring.with_outcomes(scored, r).where(F.col("outcome").isNotNull()).select(
        "request_id", "user_id", F.col("model_version").alias("variant"), F.col("engagement_prediction").alias("prediction"), monitoring.engaged().alias("engagement"))
    return monitoring.compare_variants(training.write_table(matched, f"{work}/counted"))


# ------------------------------------------------------------ ingest and publishing

def scan_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dataset folder of every archive; those without one are also written
    to a failure list in the shared folder."""
    from reelspark.config import new_work_folder
    from reelspark.sources import archive

    found = archive.scan_archive(tables.archive_lines(spark, data_dir))
    found.where(~F.col("found")).select("archive").write.parquet(new_work_folder(spark, "archive-failures"))
    return found


def _scan(spark: SparkSession, data_dir: str, member: str) -> DataFrame:
    """The rows of a member of every archive; they and the malformed lines are
    written to the shared folder."""
    from reelspark.config import new_work_folder
    from reelspark.sources import archive

    return archive.scan_member(tables.archive_lines(spark, data_dir), member, new_work_folder(spark, "archive-lines"))[0]


def scan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scan(spark, data_dir, "u.data")


def scan_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scan(spark, data_dir, "u.item")


def scan_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scan(spark, data_dir, "u.user")


def load_dataset(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Load every archive's dataset into typed tables below ``output``. A run that
    names the folder of an earlier one loads only the archives still missing
    there; without a name the tables go to a new folder."""
    from reelspark.config import new_work_folder
    from reelspark.sources import archive

    return archive.load_dataset(tables.archive_lines(spark, data_dir), output or new_work_folder(spark, "dataset"))


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    from reelspark.config import new_work_folder
    from reelspark.sources import publish

    r, m, u = _rmu(spark, data_dir)
    return publish.publish_tables(spark, {"ratings": r, "movies": m, "users": u},
                                  new_work_folder(spark, "published"))


def list_published(spark: SparkSession, data_dir: str) -> DataFrame:
    from reelspark.config import new_work_folder
    from reelspark.sources import publish

    prefix = new_work_folder(spark, "published")
    r, m, u = _rmu(spark, data_dir)
    publish.publish_tables(spark, {"ratings": r, "movies": m, "users": u}, prefix)
    return publish.list_published(spark, prefix)


# ------------------------------------------------------------ streaming

def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a model, then score ``requests.parquet`` as a stream with it."""
    from reelspark.config import new_work_folder
    from reelspark.plans import scoring, training
    from reelspark.streaming import scoring as streaming

    work = new_work_folder(spark, "score-stream")
    training.train_and_evaluate(*_rmu(spark, data_dir), work)
    model, version = scoring.load_serving_model(spark, f"{work}/runs")
    streaming.score_stream(spark, tables.table_pattern(data_dir, "requests"), model, version, f"{work}/scores",
                           f"{work}/rejects", f"{work}/checkpoint")
    return streaming.read_scores(spark, f"{work}/scores")


def score_stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a model, then score ``requests.parquet`` as a stream that
    looks up the latest registered version before every micro-batch."""
    from reelspark.config import new_work_folder
    from reelspark.plans import training
    from reelspark.streaming import scoring as streaming

    work = new_work_folder(spark, "score-stream-refresh")
    runs.append_runs(tables.runs(spark, data_dir), f"{work}/runs")
    training.train_and_evaluate(*_rmu(spark, data_dir), work)
    streaming.score_stream_refresh(spark, tables.table_pattern(data_dir, "requests"), f"{work}/runs",
                                   f"{work}/scores", f"{work}/rejects", f"{work}/checkpoint")
    return streaming.read_refreshed_scores(spark, f"{work}/scores").select(*streaming.scoring.SCORE_COLUMNS)


def make_fold_files(spark: SparkSession, data_dir: str) -> DataFrame:
    from reelspark.config import new_work_folder
    from reelspark.plans import fold_files

    work = new_work_folder(spark, "fold-files")
    return fold_files.make_fold_files(tables.ratings(spark, data_dir), f"{work}/splits")
