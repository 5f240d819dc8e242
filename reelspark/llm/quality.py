"""Keep documents that read like trusted text, with DataFrame functions only.

Two multinomials over hashed word n-grams are counted: one over trusted texts,
one over the whole corpus. A document's score is the mean log-likelihood ratio of
its n-grams between the two, so length doesn't matter, and every document is held
against the same threshold. Plain rules on length and repetition come first.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelspark.llm.frames import covered, saved

SPACES = r"[\x20\x09-\x0D]+"

#: Count added to the trusted and the expected count of every bucket.
PRIOR = 5.0


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once for each row, however often
    and in whatever lambda it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Words delimited by ASCII white space."""
    return F.filter(F.split(text, SPACES), lambda w: w != "")


def joined_runs(runs: Column, apart: int) -> Column:
    """Hashes of longer runs, each of two runs of an array that start ``apart`` from each other."""
    later = F.slice(runs, 1 + apart, F.greatest(F.size(runs) - apart, F.lit(0)))
    return F.transform(later, lambda h, i: F.xxhash64(F.get(runs, i), h))


def with_grams(words: Column, use: Callable[[Column, Column], Column]) -> Column:
    """``use(hashes of words, hashes of pairs of adjacent words)``."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return bind(hashes, lambda hs: bind(joined_runs(hs, 1), lambda pairs: use(hs, pairs)))


def gram_codes(words: Column, buckets: int) -> Column:
    """The bucket of each word and pair of adjacent words, as a signed number of two
    bytes; ``buckets`` is a power of two from 2 to 65,536."""
    code = lambda h: F.shiftright(h, 65 - buckets.bit_length()).cast("smallint")
    return with_grams(words, lambda hs, pairs: F.concat(F.transform(hs, code), F.transform(pairs, code)))


def repeated_words(pairs: Column, window: int) -> Column:
    """Number of words inside windows of words that occur twice or more, from the
    hashes of a text's pairs of adjacent words; ``window`` is 2 or more."""
    repeats = lambda placed: F.filter(
        placed,
        lambda x, i: F.coalesce(x["h"] == F.get(placed, i - 1)["h"], F.lit(False)) | F.coalesce(x["h"] == F.get(placed, i + 1)["h"], F.lit(False)),
    )
    spans = lambda hs: F.transform(
        bind(F.sort_array(F.transform(hs, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), repeats),
        lambda x: F.struct(x["i"].alias("start"), (x["i"] + window).alias("end")),
    )

    def count(runs: Column, length: int) -> Column:
        apart = min(length, window - length)
        found = bind(joined_runs(runs, apart), lambda longer: count(longer, length + apart)) if apart else covered(spans(runs))
        if 2 * length < window:
            return found
        # Windows can only repeat where the runs of half their length do.
        return F.when(F.size(F.array_distinct(runs)) < F.size(runs), found).otherwise(F.lit(0).cast("long"))

    return F.when(F.size(pairs) >= window, count(pairs, 2)).otherwise(F.lit(0).cast("long"))


def mark_trusted(coded: DataFrame, ids: DataFrame) -> DataFrame:
    """``coded`` with ``trusted`` true where its id is in the first column of ``ids``.

    Both sides grow with the corpus, so this is a sort-merge join at every size.
    """
    listed = ids.select(ids[ids.columns[0]].alias("id"), F.lit(True).alias("trusted")).dropna().distinct()
    return coded.join(listed.hint("merge"), "id", "left")


def log_ratios(coded: DataFrame, buckets: int) -> DataFrame:
    """One row, one column ``ratios``: for each bucket, the log of its count among
    the n-grams of the trusted texts over the count that its share among those of
    all texts would give. ``coded`` has the codes of each text's n-grams and whether
    it is trusted.

    ``PRIOR`` is added to both counts, so rare n-grams say little. With no trusted
    texts all ratios are zero.
    """
    # A plain explode adds a filter on the codes, which would compute them twice.
    counted = coded.select("trusted", F.explode_outer("codes").alias("code")).groupBy("code").agg(
        F.count("*").alias("raw"), F.count_if("trusted").alias("target"),
    ).select(F.pmod(F.col("code").cast("int"), F.lit(buckets)).alias("bucket"), "raw", "target")
    every = coded.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    counts = every.join(counted, "bucket", "left").fillna(0)
    table = F.array_sort(F.collect_list(F.struct("bucket", "raw", "target")))
    sums = counts.agg(table.alias("table"), F.sum("raw").alias("raws"), F.sum("target").alias("targets"))
    expected = lambda x: x["raw"] * F.col("targets") / F.greatest("raws", F.lit(1))
    ratio = lambda x: F.ln((x["target"] + PRIOR) / (expected(x) + PRIOR))
    return saved(sums.select(F.transform("table", ratio).alias("ratios")), "ratios")


def judge_quality(
    docs: DataFrame, trusted_col: str = "trusted", text_col: str = "text", buckets: int = 1 << 16, threshold: float = -0.15,
    min_words: int = 20, window: int = 8, max_repeated: float = 0.3, trusted_ids: DataFrame | None = None, id_col: str = "doc_id",
) -> DataFrame:
    """One row per document: record, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, score (mean log ratio of its n-grams), kept.

    The texts to imitate are those whose ``id_col`` is in the first column of
    ``trusted_ids`` or, without that table, whose ``trusted_col`` is true. Texts stay
    where they are read: only two bytes for each n-gram meet the ids. A document is kept if it has ``min_words`` words, at most ``max_repeated`` of them inside
    repeated windows, and a score of at least ``threshold``. Null and empty texts
    have no words, score zero and are not kept. Repeated rows are judged alike.
    """
    # As a constant of fixed size, the ratios are never copied into a row.
    codes = gram_codes(words_of(docs[text_col].cast("string")), buckets).alias("codes")
    if trusted_ids is None:
        coded = docs.select(docs[trusted_col].alias("trusted"), codes)
    else:
        coded = mark_trusted(docs.select(docs[id_col].alias("id"), codes), trusted_ids)
    found = log_ratios(coded, buckets).first()["ratios"]
    ratios = F.from_json(F.lit(json.dumps(found)), "array<double>")
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    total = lambda hashes, start: F.aggregate(hashes, start, lambda s, h: s + F.get(ratios, F.shiftrightunsigned(h, 65 - buckets.bit_length()).cast("int")))
    mean = lambda hs, pairs: F.when(F.size(hs) > 0, total(pairs, total(hs, F.lit(0.0))) / (F.size(hs) + F.size(pairs))).otherwise(0.0)
    measured = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("record"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        bind(words_of(text), lambda ws: with_grams(ws, lambda hs, pairs: F.struct(
            F.size(ws).cast("long").alias("n_words"), F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
            repeated_words(pairs, window).alias("n_repeat_words"), mean(hs, pairs).alias("score"),
        ))).alias("w"),
    )
    failed = (F.col("w.n_words") < min_words) | (F.col("w.n_repeat_words") > max_repeated * F.col("w.n_words"))
    return measured.select(
        "record", "w.n_words", "w.word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words",
        failed.alias("base_failed"), "w.score", (~failed & (F.col("w.score") >= threshold)).alias("kept"),
    )
