"""Score texts for toxicity without holding mentions of groups against them.

A logistic regression over the words of a text learns from labelled documents.
Toxic text often names groups of people, so a plain classifier learns their names
as toxic words. Here every labelled text that names a group has a counterfactual
twin with another group of the same kind in its place, and training penalises the
squared difference between the scores of the two.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.llm.scan import ALNUM, CODES, LOWER, Words, mix, run_hashes, slices

FEATURES = 1 << 20

#: Lengths in bytes of the word beginnings that are features beside whole words.
#: They catch a toxic stem under endings that training never saw.
STEMS = (6, 8)

#: Training texts in which a word or stem must occur to count.
RARE = 4

#: Standard deviations by which a word's share of toxic texts must differ from the mean to count.
TELLING = 3.0

#: Terms for groups of people; those of one line can stand for one another.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("female", "male"),
    ("black", "white", "asian", "latino"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("african", "american", "european", "mexican", "chinese", "indian", "arab"),
    ("immigrant", "refugee", "citizen"),
    ("immigrants", "refugees", "citizens"),
    ("old", "young"),
    ("deaf", "blind", "disabled"),
)


def feature(word: str) -> int:
    """Index of a lower-case word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(run_hashes(CODES[data], np.array([0]), np.array([len(data)]))[0] % np.uint64(FEATURES))


def text_features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, text, feature) for the distinct words and stems of runs of texts."""
    for row, end, data, offsets in slices(texts):
        words = Words(LOWER[data], offsets, ALNUM)
        text = np.repeat(np.arange(end - row), np.diff(words.first))
        pairs = [text * FEATURES + (words.hashes() % np.uint64(FEATURES)).astype(np.int64)]
        for size in STEMS:
            long = np.flatnonzero(words.ends - words.starts > size)
            stems = run_hashes(CODES[words.data], words.starts[long], words.starts[long] + size)
            pairs.append(text[long] * FEATURES + (mix(stems + np.uint64(size)) % np.uint64(FEATURES)).astype(np.int64))
        pairs = np.unique(np.concatenate(pairs))
        yield row, end, pairs // FEATURES, pairs % FEATURES


def word_features(word: str) -> np.ndarray:
    """Indices of a word and of its stems."""
    return next(text_features(pa.array([word])))[3]


def swapped(texts: Sequence[np.ndarray], terms: Sequence[Sequence[str]]) -> tuple[np.ndarray, np.ndarray]:
    """What texts (arrays of distinct features) lose and gain when each term that
    they name gives way to the next of its group, as text * FEATURES + feature.

    A stem goes with its term, also from a text where another word has it too.
    """
    pairs = np.repeat(np.arange(len(texts)), [len(t) for t in texts]) * FEATURES + np.concatenate(texts)
    out, into = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for group in terms:
        for a, b in zip(group, [*group[1:], group[0]]):
            text = pairs[pairs % FEATURES == feature(a)] // FEATURES * FEATURES
            out.append(np.add.outer(text, word_features(a)).ravel())
            into.append(np.add.outer(text, word_features(b)).ravel())
    out, into = np.concatenate(out), np.concatenate(into)
    return np.setdiff1d(out, into), np.setdiff1d(into, pairs)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros(len(texts))
        for row, end, text, word in text_features(texts):
            out[row:end] = np.bincount(text, self.weights[word], end - row)
        return 1 / (1 + np.exp(-np.clip(out + self.bias, -30, 30)))


def pack_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = []
        for row, end, text, word in text_features(batch["text"]):
            cuts = np.searchsorted(text, np.arange(end - row + 1))
            packed += [word[a:b].astype(np.int32).tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
        yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(packed, pa.binary())], ["toxic", "words"])


def fit(
    toxic: np.ndarray, texts: Sequence[np.ndarray], terms: Sequence[Sequence[str]], fairness: float = 10.0, decay: float = 0.3, rounds: int = 200,
) -> ToxicityModel:
    """Minimise the log loss of labelled texts (arrays of distinct features), plus
    ``decay`` times the squared weights and ``fairness`` times the squared change
    of each text's score when the groups it names are swapped."""
    weights, y = np.zeros(FEATURES), toxic.astype(float)
    if not len(y) or y.min() == y.max():
        return ToxicityModel(weights, float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))) if len(y) else 0.0)
    extra = np.unique(np.concatenate([np.zeros(0, np.int64), *[word_features(term) for group in terms for term in group]]))
    text = np.repeat(np.arange(len(y)), [len(t) for t in texts])
    known, word, seen = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    # Of the many words, only those whose share of toxic texts stands out from the mean can tell anything.
    apart = (np.bincount(word, y[text]) - seen * y.mean()) / np.sqrt(seen * y.mean() * (1 - y.mean()))
    telling = (seen >= RARE) & (np.abs(apart) >= TELLING)
    telling |= np.isin(known, extra)
    text, word = text[telling[word]], word[telling[word]]
    names = np.concatenate([known, np.setdiff1d(extra, known)]).astype(np.int64)
    place = {int(f): i for i, f in enumerate(names)}
    # The twin of a text differs only in the words and stems of the terms swapped, so only these are kept.
    (left, out), (came, into) = ((x // FEATURES, np.array([place[f] for f in (x % FEATURES).tolist()], np.int64)) for x in swapped(texts, terms))
    w, bias, n = np.zeros(len(names)), 0.0, len(y)
    m, v = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, rounds + 1):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(text, w[word], n) + bias, -30, 30)))
        change = np.bincount(came, w[into], n) - np.bincount(left, w[out], n)
        gradient = np.bincount(word, (p - y)[text], len(w)) + 2 * decay * w
        gradient += 2 * fairness * (np.bincount(into, change[came], len(w)) - np.bincount(out, change[left], len(w)))
        g = np.append(gradient, (p - y).sum())
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        move = 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
        w, bias = w - move[:-1], bias - move[-1]
    weights[names] = w
    return ToxicityModel(weights, float(bias))


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    max_rows: int = 10_000, terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit on up to ``max_rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` has the id and label of documents; rows with a null in either are
    left out, and an id labelled twice counts as toxic if any of its labels says so.
    """
    known = labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("toxic")).dropna()
    chosen = known.groupBy("id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(max_rows)
    texts = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))
    table = texts.join(F.broadcast(chosen), "id").select("toxic", "text").mapInArrow(pack_features, "toxic int, words binary").toArrow()
    return fit(table["toxic"].to_numpy(), [np.frombuffer(x, np.int32) for x in table["words"].to_pylist()], terms)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """One row per document: record, score (0 to 1), predicted (1 from a score of 0.5).

    Null and empty texts get the score of a text without words.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("record"), score(F.coalesce(docs[text_col].cast("string"), F.lit(""))).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
