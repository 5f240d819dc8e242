"""Jobs over a data folder with ``documents``, ``labels`` and ``benchmark`` tables.

Each job applies one operator to all documents. Tokenizer files are looked for in
the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm import (
    alignment, decontamination, frames, infilling, languages, near_copies, passages, pieces, quality, sharding, stream_copies, token_counts,
    token_files, toxicity,
)

SHARDS = 16


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold benchmark passages, and of which items."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, table(spark, data_dir, "benchmark"), columns=["doc_id"])
    return found.select(
        "record.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"),
    )


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into token files, read them back and sum up each document."""
    folder = frames.work_folder(spark, "tokens")
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    token_files.write_token_files(docs, folder, tokenizer("word_bpe_49k.json"))
    read = token_files.read_token_files(spark, folder)
    return read.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like those labelled as good."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    good = table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    judged = quality.judge_quality(docs, trusted_ids=good)
    return judged.select(
        "record.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that stand earlier in the corpus."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    words = F.btrim(F.regexp_replace("text", quality.SPACES, " "))
    return passages.remove_repeated_passages(docs).select(
        "record.doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"),
    )


def stable_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document, now and with one more shard."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return sharding.assign_shards(docs, [1.0] * SHARDS).select(
        "record.doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard",
    )


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of each document, learned from four fifths of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = languages.learn_languages(docs.where(~frames.held_out(F.col("doc_id"))))
    found = languages.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("record.doc_id", frames.held_out(F.col("record.doc_id")).alias("held_out"), "lang_pred", "score", "n_langs", "langs")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from four fifths of those labelled."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").where(~frames.held_out(F.col("doc_id")))
    found = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels))
    return found.select("record.doc_id", frames.held_out(F.col("record.doc_id")).alias("held_out"), "score", "predicted")


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document as SentencePiece ids, and whether decoding gives its text back."""
    model = tokenizer("piece_bpe_32k.model")
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = pieces.encode_pieces(docs, model, verify=True)
    return encoded.select("record.doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "decoded")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and its group of near copies."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return near_copies.group_near_copies(docs).select("record.doc_id", "fingerprint", "component_id")


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document and of each of its lines."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer("byte_bpe_50k.tiktoken"))
    return counted.select("record.doc_id", "n_tokens", "section_tokens", "n_crossing")


def arriving_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of those with the same text, found as their files arrive."""
    found = stream_copies.find_copies(spark, f"{data_dir.rstrip('/')}/documents.parquet", frames.work_folder(spark, "copies"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", F.col("size").alias("group_size"), "kept", "text_sha256")


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in each document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    digest = lambda groups: F.sha2(groups.cast("binary"), 256)
    found = alignment.align_tokenizers(docs, tokenizer("byte_bpe_50k.tiktoken"), tokenizer("piece_bpe_32k.model"), summary=digest)
    return found.select("record.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document rearranged to learn filling in its middle, and what restoring gives."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return infilling.make_infilling(docs).select(
        "record.doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
        digest(infilling.restore(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
