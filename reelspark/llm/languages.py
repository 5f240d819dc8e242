"""Tell the languages of a text, also of a text that mixes several.

Each language is a multinomial over hashed byte trigrams of letters, counted over
all labelled texts. A text's words are taken as drawn from a mixture: expectation
maximisation estimates the proportion of each language from the likelihoods of
the words' trigrams. The number of languages is chosen by likelihood less a
penalty for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.llm.scan import ALNUM, LOWER, Words, per_text, slices

BUCKETS = 1 << 15

LETTERS = ALNUM.copy()
LETTERS[48:58] = False


def trigrams(data: np.ndarray) -> np.ndarray:
    """Bucket of the three bytes around each byte; whatever isn't a letter counts as a space."""
    x = np.where(LETTERS[data], LOWER[data], 32).astype(np.uint32)
    x = np.concatenate([[32], x, [32]]).astype(np.uint32)
    return ((x[:-2] * 961748927 + x[1:-1] * 2654435761 + x[2:] * 40503001) * np.uint32(2246822519) >> np.uint32(17)).astype(np.int64)


@dataclass
class LanguageModel:
    """Languages and, for each bucket, the log-probability under each of them."""

    names: list[str]
    logs: np.ndarray


def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        names = np.array(batch["lang"].to_pylist(), object)
        for row, end, data, offsets in slices(batch["text"]):
            letters = LETTERS[data]
            grams, text = trigrams(data), np.repeat(np.arange(end - row), np.diff(offsets))
            for name in set(names[row:end]):
                own = letters & (names[row:end] == name)[text]
                counts[name] = counts.get(name, 0) + np.bincount(grams[own], minlength=BUCKETS)
    for name, n in counts.items():
        seen = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(n[seen])], ["lang", "bucket", "n"])


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the trigrams of every text that has a language. The driver gets at
    most one number for each language and bucket."""
    rows = docs.select(docs[text_col].cast("string").alias("text"), docs[lang_col].cast("string").alias("lang")).dropna()
    table = rows.mapInArrow(count_trigrams, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(table["lang"].to_pylist()))
    counts = np.full((BUCKETS, len(names)), 0.5)
    place = {name: i for i, name in enumerate(names)}
    counts[table["bucket"].to_numpy(), [place[x] for x in table["lang"].to_pylist()]] += table["n"].to_numpy()
    return LanguageModel(names, np.log(counts / counts.sum(0)).astype(np.float32))


def mixtures(words: np.ndarray, first: np.ndarray, allowed: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """(proportions, log-likelihood) of the allowed languages for each text, by
    expectation maximisation over the likelihoods of its words."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    share = allowed / np.maximum(allowed.sum(1, keepdims=True), 1)
    n = np.maximum(np.diff(first), 1)[:, None]
    for step in range(rounds + 1):
        joint = words * share[text].astype(np.float32)
        total = joint.sum(1) + np.float32(1e-30)
        if step == rounds:
            return share, per_text(np.log(total), first)
        share = per_text(joint / total[:, None], first) / n


def word_logs(model: LanguageModel, data: np.ndarray, words: Words, step: int = 1 << 14) -> np.ndarray:
    """Log-likelihood of each word under each language, found for ``step`` words
    at a time: a long text takes no more memory for its trigrams than a short one."""
    grams = trigrams(data)
    logs = np.empty((len(words.starts), len(model.names)), np.float32)
    for i in range(0, len(logs), step):
        starts, ends = words.starts[i : i + step], words.ends[i : i + step]
        sums = np.zeros((ends[-1] - starts[0] + 1, len(model.names)))
        np.cumsum(model.logs[grams[starts[0] : ends[-1]]], 0, np.float64, sums[1:])
        logs[i : i + step] = sums[ends - starts[0]] - sums[starts - starts[0]]
    return logs


def detect(model: LanguageModel, texts: pa.Array, penalty: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text: the proportion of each language among those chosen, the
    proportion of its main language among all, number of languages chosen."""
    chosen = np.zeros((len(texts), len(model.names)))
    score, number = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
    for row, end, data, offsets in slices(texts):
        words = Words(data, offsets, LETTERS)
        if not len(words.starts):
            continue
        logs = word_logs(model, data, words)
        likely = np.exp(np.maximum(logs - logs.max(1, keepdims=True), -60))
        free, _ = mixtures(likely, words.first, np.ones((end - row, len(model.names))), 6)
        rank = np.argsort(np.argsort(-free, 1, kind="stable"), 1)
        top, sizes = np.full(end - row, -np.inf), np.diff(words.first)
        price = penalty * np.log(np.maximum(sizes, 2))
        for k in range(1, len(model.names) + 1):
            # No likelihood is above 1, so where the penalty alone outweighs the best fit, larger sets can't win.
            still = top < -price * k
            left = np.flatnonzero(still)
            if not len(left):
                break
            own = likely[np.repeat(still, sizes)]
            share, fit = mixtures(own, np.append(0, np.cumsum(sizes[left])), np.where(rank < k, free + 1e-9, 0)[left], 3 if k > 1 else 0)
            fit = fit - price[left] * k
            better = fit > top[left]
            at = left[better]
            top[at], chosen[row + at], number[row + at] = fit[better], share[better], k
        score[row:end] = np.take_along_axis(free, chosen[row:end].argmax(1)[:, None], 1)[:, 0]
    return chosen, np.clip(score, 0, 1), number


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", penalty: float = 2.0) -> DataFrame:
    """One row per document: record, lang_pred (its main language), score (the
    proportion of its words in that language), n_langs (languages it mixes), langs
    (these languages and their proportions when no others are allowed, largest first).

    A text that is null or has no letter is ``und`` with score 0 and no langs, and so is every
    text if the model learned no language.
    """

    kind = "array<struct<lang:string,share:double>>"

    @F.arrow_udf(f"lang_pred string, score double, n_langs long, langs {kind}")
    def guess(texts: pa.Array) -> pa.Array:
        chosen, score, number = detect(model, texts, penalty)
        order = np.argsort(-chosen, 1, kind="stable")
        held = np.arange(len(model.names)) < number[:, None]
        names = pa.array(model.names, pa.string())
        each = pa.StructArray.from_arrays([names.take(pa.array(order[held])), pa.array(np.take_along_axis(chosen, order, 1)[held])], ["lang", "share"])
        langs = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(number)), pa.int32()), each)
        return pa.StructArray.from_arrays([names.take(pa.array(order[:, 0])), pa.array(score), pa.array(number), langs], ["lang_pred", "score", "n_langs", "langs"])

    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    record = F.struct(*[docs[c] for c in docs.columns]).alias("record")
    if not model.names:
        return docs.select(record, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("n_langs"), F.array().cast(kind).alias("langs"))
    rows = docs.select(record, text.rlike(r"\p{L}").alias("known"), guess(text).alias("guess"))
    return rows.select(
        "record",
        F.when(F.col("known"), F.col("guess.lang_pred")).otherwise("und").alias("lang_pred"),
        F.when(F.col("known"), F.col("guess.score")).otherwise(0.0).alias("score"),
        F.when(F.col("known"), F.col("guess.n_langs")).otherwise(0).alias("n_langs"),
        F.when(F.col("known"), F.col("guess.langs")).otherwise(F.array().cast(kind)).alias("langs"),
    )
