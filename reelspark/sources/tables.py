"""Readers for the service's Parquet tables, each with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelspark.config import GENRE_FLAG_COLUMNS

RATINGS_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating BIGINT, ts BIGINT"

MOVIES_SCHEMA = (
    "movie_id BIGINT, title STRING, release_date STRING, video_release_date STRING, url STRING, "
    + ", ".join(f"{c} BIGINT" for c in GENRE_FLAG_COLUMNS)
)

USERS_SCHEMA = "user_id BIGINT, age BIGINT, gender STRING, occupation STRING, zip STRING"

REQUESTS_SCHEMA = "request_id BIGINT, sent_at TIMESTAMP, received_at TIMESTAMP, body STRING"

RUNS_SCHEMA = (
    "run_id STRING, experiment_id STRING, run_name STRING, model_name STRING, model_type STRING, "
    "status STRING, start_time TIMESTAMP, end_time TIMESTAMP, params STRING, accuracy DOUBLE, "
    "f1_score DOUBLE, precision DOUBLE, recall_score DOUBLE, feature_count BIGINT, n_train BIGINT, "
    "n_test BIGINT, random_state BIGINT, model_uri STRING"
)

ARCHIVE_LINES_SCHEMA = "archive STRING, member STRING, line_no BIGINT, line BINARY"

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "users": USERS_SCHEMA,
    "requests": REQUESTS_SCHEMA,
    "runs": RUNS_SCHEMA,
    "archive_lines": ARCHIVE_LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_pattern(data_dir: str, name: str) -> str:
    """The path of table ``name`` as a pattern: streams read no single file by its
    path, and a table may be one file or a folder of files."""
    return f"{data_dir.rstrip('/')}/{{{name}}}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    Columns are pruned and filters pushed into the Parquet scan by Catalyst,
    so callers select only what they use.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "users")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "requests")


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "runs")


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_lines")
