"""Structured Streaming scoring of requests as they arrive.

Requests are read from a folder of Parquet files with a file source (arrival
is a new file); each micro-batch is validated, encoded and scored exactly as a
batch would be. There is no window, watermark or state: a prediction depends
on its own request only, and late rows are scored like any other.

* :func:`score_stream` loads one model when the query starts and writes scores
  and rejects with the file sink, whose checkpointed commit log makes output
  exactly-once across stops and restarts.
* :func:`score_stream_refresh` looks up the latest registered version in the
  run table before every micro-batch and swaps model and encoders together
  when a newer one appears; each micro-batch writes a new attempt folder and
  commits it in a small commit table, so a batch replayed after a failure
  never adds to its output.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from reelspark.config import MODEL_NAME
from reelspark.operators import requests as req
from reelspark.plans import model_store, scoring
from reelspark.sources.tables import REQUESTS_SCHEMA


def request_stream(spark: SparkSession, source: str, file_pattern: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests arriving as Parquet files in ``source`` matching ``file_pattern``.

    A micro-batch takes every file that is waiting, or at most
    ``max_files_per_trigger`` of them when given."""
    reader = spark.readStream.schema(REQUESTS_SCHEMA).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def score_stream(spark: SparkSession, source: str, model: PipelineModel, version: str,
                 output: str, rejects: str, checkpoint: str, file_pattern: str = "*.parquet",
                 max_files_per_trigger: int | None = None, until_caught_up: bool = True):
    """Score the request stream with one model loaded at start.

    With ``until_caught_up`` the queries process everything available and
    stop (``availableNow``); otherwise they run until stopped. Returns the
    two streaming queries (scores, rejects).
    """
    stream = request_stream(spark, source, file_pattern, max_files_per_trigger)
    valid, bad = req.split_requests(stream)
    scored = scoring.score_valid(valid, model, version)
    queries = []
    for df, path, name in ((scored, output, "scores"), (bad, rejects, "rejects")):
        writer = (df.writeStream.format("parquet").option("path", path)
                  .option("checkpointLocation", f"{checkpoint}/{name}").outputMode("append"))
        writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="10 seconds")
        queries.append(writer.start())
    if until_caught_up:
        for q in queries:
            q.awaitTermination()
    return queries


@dataclass
class _Serving:
    version: int = 0
    model: PipelineModel | None = None


COMMITS_SCHEMA = "batch_id BIGINT, attempt STRING, model_version STRING"


def _commits(spark: SparkSession, output: str) -> DataFrame:
    try:
        return spark.read.schema(COMMITS_SCHEMA).parquet(f"{output}/_commits")
    except AnalysisException:
        return spark.createDataFrame([], COMMITS_SCHEMA)


def score_stream_refresh(spark: SparkSession, source: str, run_table: str, output: str,
                         rejects: str, checkpoint: str, model_name: str = MODEL_NAME,
                         file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None,
                         until_caught_up: bool = True):
    """Score the request stream, switching to a newer registered version of
    ``model_name`` between micro-batches without a restart.

    Each micro-batch writes into a new ``batch_id=<n>/attempt=<id>`` folder
    and then records the attempt in ``<output>/_commits``; a micro-batch
    replayed after a failure finds its commit and writes nothing, or, when the
    earlier attempt never committed, writes a new attempt that replaces it for
    readers (:func:`read_refreshed_scores`). Nothing is ever deleted.
    """
    serving = _Serving()

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        if _commits(spark, output).where(F.col("batch_id") == batch_id).limit(1).count():
            return
        found = scoring.serving_version(spark, run_table, model_name)
        if serving.model is None or found["version"] > serving.version:
            serving.model = model_store.load_model(found["model_uri"])
            serving.version = found["version"]
        attempt = uuid.uuid4().hex
        batch = batch.persist()
        try:
            valid, bad = req.split_requests(batch)
            scored = scoring.score_valid(valid, serving.model, str(serving.version))
            scored.write.mode("error").parquet(f"{output}/batch_id={batch_id}/attempt={attempt}")
            bad.write.mode("error").parquet(f"{rejects}/batch_id={batch_id}/attempt={attempt}")
        finally:
            batch.unpersist()
        spark.createDataFrame([(batch_id, attempt, str(serving.version))], COMMITS_SCHEMA) \
            .write.mode("append").parquet(f"{output}/_commits")

    stream = request_stream(spark, source, file_pattern, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(score_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if until_caught_up:
        query.awaitTermination()
    return query


def read_refreshed_scores(spark: SparkSession, output: str) -> DataFrame:
    """The committed scores of :func:`score_stream_refresh`, with ``batch_id``."""
    schema = ("request_id BIGINT, received_at TIMESTAMP, user_id BIGINT, movie_id BIGINT, "
              "engagement_probability DOUBLE, engagement_prediction BIGINT, model_version STRING, "
              "prediction_timestamp TIMESTAMP, batch_id BIGINT, attempt STRING")
    try:
        rows = spark.read.schema(schema).parquet(output)
    except AnalysisException:
        rows = spark.createDataFrame([], schema)
    committed = _commits(spark, output).select("batch_id", "attempt")
    return rows.join(committed, ["batch_id", "attempt"], "left_semi").drop("attempt")


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    """The scores written so far, without the batch folder column."""
    df = spark.read.parquet(output)
    return df.select(*scoring.SCORE_COLUMNS)
