"""The append-only table of training runs and what is derived from it:
hyper-parameter reports, model version numbers, the best run and the model a
scoring job serves.

The run table is small (one row per training run), so its windows partition
by model name or experiment without any concern for skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from reelspark.config import MODEL_NAME, RANDOM_FOREST

RUN_COLUMNS = [
    "run_id", "experiment_id", "run_name", "model_name", "model_type", "status", "start_time",
    "end_time", "params", "accuracy", "f1_score", "precision", "recall_score", "feature_count",
    "n_train", "n_test", "random_state", "model_uri",
]

RUN_TABLE_SCHEMA = (
    "run_id STRING, experiment_id STRING, run_name STRING, model_name STRING, model_type STRING, "
    "status STRING, start_time TIMESTAMP, end_time TIMESTAMP, params MAP<STRING, STRING>, "
    "accuracy DOUBLE, f1_score DOUBLE, precision DOUBLE, recall_score DOUBLE, feature_count BIGINT, "
    "n_train BIGINT, n_test BIGINT, random_state BIGINT, model_uri STRING"
)


# The next number outside strings: whatever stands before it, whole strings
# included, then the number.
_NUMBER = r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][-+.0-9eE]*+)'


def parse_params(params):
    """A params JSON object as a map from each top-level key to its value as
    text: strings unquoted, numbers and booleans as written, null as null.

    A JSON reader would render 0.0001 as 1.0E-4, so numbers are quoted first.
    Lists and objects keep the text that the reader gives them.
    """
    quoted = F.regexp_replace(params, _NUMBER, '$1"$2"')
    plain = F.from_json(params, "map<string,string>")
    return F.map_zip_with(
        plain, F.from_json(quoted, "map<string,string>"), lambda k, read, written: F.when(read.rlike(r"^[\[{]"), read).otherwise(written)
    )


def as_run_records(runs: DataFrame) -> DataFrame:
    """Runs with ``params`` parsed into a map, in run-table column order."""
    if dict(runs.dtypes).get("params", "").startswith("map"):
        return runs.select(*RUN_COLUMNS)
    return runs.withColumn("params", parse_params(F.col("params"))).select(*RUN_COLUMNS)


def read_run_table(spark: SparkSession, path: str) -> DataFrame:
    """The run table at ``path``; an empty table when nothing was logged yet."""
    try:
        return spark.read.schema(RUN_TABLE_SCHEMA).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], RUN_TABLE_SCHEMA)


def append_runs(records: DataFrame, path: str) -> DataFrame:
    """Append run records to the run table at ``path``, skipping run ids that
    are already there (so a retried append adds nothing), and return the table.

    Appends are new Parquet files: earlier rows are never rewritten.
    """
    spark = records.sparkSession
    incoming = as_run_records(records).dropDuplicates(["run_id"])
    existing = read_run_table(spark, path)
    fresh = incoming.join(existing.select("run_id"), "run_id", "left_anti").select(*RUN_COLUMNS)
    fresh.write.mode("append").parquet(path)
    return read_run_table(spark, path)


def run_params(runs: DataFrame) -> DataFrame:
    """One row per run and logged hyper-parameter."""
    records = as_run_records(runs)
    return records.select(
        "run_id", "model_type", F.explode("params").alias("param", "value")
    )


def model_versions(runs: DataFrame) -> DataFrame:
    """Versions 1, 2, ... of each registered model name, in order of the run's
    end time (ties by run id); only finished runs with a model name count."""
    registered = runs.where((F.col("status") == "FINISHED") & F.col("model_name").isNotNull())
    order = Window.partitionBy("model_name").orderBy(F.col("end_time").asc_nulls_last(), F.col("run_id").asc())
    return registered.select(
        "model_name", F.row_number().over(order).cast("bigint").alias("version"), "run_id",
        "model_type", "feature_count", F.col("end_time").alias("updated_at"),
    )


def current_model(runs: DataFrame, model_name: str = MODEL_NAME) -> DataFrame:
    """The latest registered version of ``model_name`` (no row when none)."""
    versions = model_versions(runs.where(F.col("model_name") == model_name))
    return versions.orderBy(F.desc("version")).limit(1)


def select_best_model(runs: DataFrame) -> DataFrame:
    """Per experiment, the finished run with the highest weighted F1; on equal
    F1 the random forest wins, then the smaller run id."""
    candidates = runs.where((F.col("status") == "FINISHED") & F.col("f1_score").isNotNull())
    forest_first = F.when(F.col("model_type") == RANDOM_FOREST, 0).otherwise(1)
    order = Window.partitionBy("experiment_id").orderBy(
        F.desc("f1_score"), forest_first.asc(), F.asc("run_id")
    )
    return (
        candidates.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1)
        .select("experiment_id", F.col("model_type").alias("best_model"),
                F.col("run_id").alias("best_run_id"), F.col("f1_score").alias("best_f1_score"))
    )


MODEL_VERSIONS_SQL = """
SELECT model_name,
       CAST(row_number() OVER (PARTITION BY model_name ORDER BY end_time NULLS LAST, run_id) AS BIGINT) AS version,
       run_id, model_type, feature_count, end_time AS updated_at
FROM runs WHERE status = 'FINISHED' AND model_name IS NOT NULL
"""

CURRENT_MODEL_SQL = f"""
SELECT * FROM ({MODEL_VERSIONS_SQL}) v
WHERE model_name = 'engagement_classifier'
ORDER BY version DESC LIMIT 1
"""

SELECT_BEST_MODEL_SQL = """
SELECT experiment_id, model_type AS best_model, run_id AS best_run_id, f1_score AS best_f1_score
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY experiment_id
      ORDER BY f1_score DESC, CASE WHEN model_type = 'RandomForestClassifier' THEN 0 ELSE 1 END, run_id) AS rk
  FROM runs WHERE status = 'FINISHED' AND f1_score IS NOT NULL)
WHERE rk = 1
"""

_PARAM_VALUE_SQL = """
CASE WHEN json_type(params, '$."' || k || '"') = 'VARCHAR' THEN json_extract_string(params, '$."' || k || '"')
     WHEN json_type(params, '$."' || k || '"') = 'NULL' THEN NULL
     ELSE CAST(json_extract(params, '$."' || k || '"') AS VARCHAR) END"""

RUN_PARAMS_SQL = f"""
SELECT run_id, model_type, k AS param, {_PARAM_VALUE_SQL} AS value
FROM (SELECT run_id, model_type, params, unnest(json_keys(params)) AS k FROM runs WHERE params IS NOT NULL)
"""

LOG_RUN_SQL = f"""
WITH kv AS (
  SELECT run_id, k, {_PARAM_VALUE_SQL} AS v
  FROM (SELECT run_id, params, unnest(json_keys(params)) AS k FROM runs WHERE params IS NOT NULL)),
m AS (SELECT run_id, map(list(k), list(v)) AS params FROM kv GROUP BY run_id)
SELECT r.run_id, r.experiment_id, r.run_name, r.model_name, r.model_type, r.status, r.start_time, r.end_time,
       CASE WHEN r.params IS NULL THEN NULL ELSE coalesce(m.params, MAP {{}}) END AS params,
       r.accuracy, r.f1_score, r.precision, r.recall_score, r.feature_count, r.n_train, r.n_test,
       r.random_state, r.model_uri
FROM runs r LEFT JOIN m ON r.run_id = m.run_id
"""
