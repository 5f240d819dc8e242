"""Find exact copies among documents as their files arrive.

A stream reads new files and keeps one entry for each digest of a text, for good:
how many documents have it, the largest id among them, and where that document's
text lies (its file and its row in the file). The entries live in RocksDB on the
executors' disks and are saved to the shared folder with every batch, so they may
outgrow memory, and a lost executor's part is read back.

Each batch first counts copies within its tasks, so a text that a third of all
documents share reaches its entry once for each task.

A digest only suggests that texts are equal. The texts themselves are compared
too, and texts that differ under one digest are told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.frames import saved

#: Entries on disk, in stores that don't reserve space: most are small, and there is one for each partition.
STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def entries(rows: DataFrame, id_col: str, text_col: str, digest_bytes: int) -> DataFrame:
    """Columns digest, sha256, text and place of documents; the place is the id, the
    file and the row in it. Works on a stream and on a table alike."""
    text = F.coalesce(rows[text_col].cast("string"), F.lit(""))
    place = F.struct(
        rows[id_col].cast("long").alias("id"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"),
    )
    hashed = rows.select(F.sha2(text.cast("binary"), 256).alias("sha256"), text.alias("text"), place.alias("place"))
    return hashed.withColumn("digest", F.substring(F.unhex("sha256"), 1, digest_bytes))


def group() -> list[Column]:
    """What is kept of equal texts: the place of the one that stays, and their number."""
    return [F.max("place").alias("last"), F.count("*").alias("size")]


def follow(spark: SparkSession, source: str, state: str, id_col: str, text_col: str, digest_bytes: int, files_per_batch: int | None) -> None:
    """Take all files of ``source`` that are new since the last call into ``state``."""
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A pattern may name a single file as well as a folder of them.
    arriving = entries(reader.parquet(f"{source[:-1]}[{source[-1]}]"), id_col, text_col, digest_bytes)
    before = {key: spark.conf.get(key, None) for key in STORE}
    for key, value in STORE.items():
        spark.conf.set(key, value)
    try:
        # The entries are the result, so what a batch changed goes nowhere else.
        query = (
            arriving.groupBy("digest").agg(*group()).writeStream.format("noop").outputMode("update")
            .option("checkpointLocation", state).trigger(availableNow=True).start()
        )
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    query.awaitTermination()


def find_copies(
    spark: SparkSession, source: str, state: str, id_col: str = "doc_id", text_col: str = "text", digest_bytes: int = 32,
    files_per_batch: int | None = None,
) -> DataFrame:
    """One row per document of the Parquet file or folder ``source``: id, file and
    row (where it lies), text_sha256, keep_id (id of the document that stays of those
    with its text), size (their number), kept (whether it is the one that stays).

    The largest id stays, and of rows that repeat an id one stays. Null texts count
    as empty, and a null id comes before all others. ``state`` is a folder that all
    executors share. Calling again with the same one reads only files that have
    arrived since; files never change. Fewer ``digest_bytes`` make its entries
    smaller and give the same result.
    """
    source = source.rstrip("/")
    follow(spark, source, state, id_col, text_col, digest_bytes, files_per_batch)
    rows = entries(spark.read.parquet(source), id_col, text_col, digest_bytes)
    known = spark.read.format("statestore").load(state).select("key.digest", F.col("value.max").alias("last"), F.col("value.count").alias("size"))
    result = lambda found: found.select(
        "place.*", F.col("sha256").alias("text_sha256"), F.col("last.id").alias("keep_id"), "size", (F.struct("place.file", "place.row") == F.struct("last.file", "last.row")).alias("kept"),
    )
    # Equal texts merge within tasks here too; one row is left of each text.
    texts = rows.select("digest", "text").distinct()
    mixed = saved(texts.groupBy("digest").count().where("count > 1").select("digest"), "mixed-digests")
    if mixed.isEmpty():
        return result(rows.drop("text").join(known, "digest"))
    apart = rows.join(mixed, "digest", "left_semi")
    told = apart.groupBy("digest", "text").agg(*group())
    return result(rows.drop("text").join(mixed, "digest", "left_anti").join(known, "digest")).unionByName(result(apart.join(told, ["digest", "text"])))
