"""Prepare a corpus for training: from raw documents to token ids.

STAGES are applied in order. Each takes (spark, docs, data_dir) and all documents
that the stage before it kept. Every stage but the last returns documents with
the columns it was given. ``run`` writes each result to the shared checkpoint
folder and reads it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm import decontamination, frames, jobs, languages, near_copies, passages, pieces


def with_text(kept: DataFrame, columns: list[str]) -> DataFrame:
    """The documents behind ``record`` with the texts in ``text``."""
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*[changed.get(c, F.col(f"record.`{c}`")).alias(c) for c in columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any text in a language."""
    model = languages.learn_languages(docs.where(~frames.held_out(F.col("doc_id"))))
    return languages.identify_languages(docs, model).where("lang_pred != 'und'").select("record.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    grouped = near_copies.group_near_copies(docs)
    return grouped.where("representative").dropDuplicates(["group"]).select("record.*")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier document, and drop documents of which nothing is left."""
    left = passages.remove_repeated_passages(docs)
    return with_text(left.where("n_removed < n_words or n_words = 0"), docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold too much of a benchmark."""
    found = decontamination.find_contamination(docs, jobs.table(spark, data_dir, "benchmark"))
    return found.where(~decontamination.is_contaminated(F.col("n_words"), F.col("n_hit"))).select("record.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    model = jobs.tokenizer("piece_bpe_32k.model")
    return pieces.encode_pieces(docs, model, verify=True).select("record.doc_id", "ids", "decoded")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-copy removal", keep_one_of_near_copies),
    ("repeated-passage removal", remove_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = frames.saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
