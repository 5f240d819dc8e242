"""Align the tokens of two tokenizers over a corpus.

Tokens of the two link where they share bytes, and the offsets at which tokens of
both end cut them into groups. How often two ids link in the whole corpus tells
which id of one vocabulary usually stands for which of the other.

Documents are shuffled by their full text, so each distinct text is tokenised and
aligned once, and its links count as often as it occurs. The links are saved in
chunks, each with a list of its distinct pairs of ids. Only those lists are joined
with the corpus-wide counts; the answers go back to the chunk as one row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelspark.llm.frames import saved
from reelspark.llm.token_counts import load_encoding

#: Bytes of text aligned together.
CHUNK = 1 << 20

#: Place of the first id in a pair of ids.
HIGH = 32

TEXT = "key binary, n_a long, n_b long, n_groups long, n_links long, groups string"
CHUNKS = f"chunk long, pairs array<long>, weights array<long>, links binary, texts array<struct<{TEXT.replace(' ', ':').replace(',:', ',')}>>"
MEASURES = "key binary, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long"


class Tokenizers:
    """A byte-level encoding from a rank file, and a SentencePiece model."""

    def __init__(self, ranks: str, model: str):
        from sentencepiece import SentencePieceProcessor

        self.first, lengths = load_encoding(ranks)
        self.second = SentencePieceProcessor(model_file=model)
        size = self.second.get_piece_size()
        known = set(self.first.token_byte_values())
        self.surfaces = [b""] * len(lengths), [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.second.id_to_piece, range(size)))
        ]
        for token in known:
            self.surfaces[0][self.first.encode_single_token(token)] = token
        self.sizes = tuple(np.array([len(s) for s in table], np.int64) for table in self.surfaces)
        # Ids as they stand in a description: followed by another of the same side,
        # by the other side, by the next group, or by nothing.
        self.written = [f"{i}{mark}" for i in range(len(lengths)) for mark in ",|"] + [f"{i}{mark}" for i in range(size) for mark in (",", ";", "")]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both sides, or None where their bytes aren't the text's."""
        ids = self.first.encode_ordinary(" " + text), self.second.encode(text)
        whole = (" " + text).encode()
        if any(b"".join(map(table.__getitem__, side)) != whole for table, side in zip(self.surfaces, ids)):
            return None
        return np.array(ids[0], np.int64), np.array(ids[1], np.int64)

    def describe(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Places in ``written`` of all tokens, group by group and the first side
        first. ``ends_`` tells which tokens end a group, ``last`` which tokens of
        the second side end a text."""
        group_a, group_b = (np.cumsum(ends) - ends for ends in (ends_a, ends_b))
        before = np.append(0, np.flatnonzero(ends_b) + 1)
        upto = np.flatnonzero(ends_a) + 1
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + before[group_a]] = 2 * a + ends_a
        mark = ends_b.astype(np.int64)
        mark[last] = 2
        codes[np.arange(len(b)) + upto[group_b]] = 2 * len(self.surfaces[0]) + 3 * b + mark
        return codes


@lru_cache(maxsize=1)
def loaded(ranks: str, model: str) -> Tokenizers:
    return Tokenizers(ranks, model)


def pack(numbers: np.ndarray) -> bytes:
    """Small numbers, mostly, compressed one byte plane after another."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1).T).view("<u4")[:, 0]


def align(tokenizers: Tokenizers, encoded: list[tuple], chunk: int) -> dict:
    """One chunk: its links as places in its list of pairs, and each text's counts.
    ``encoded`` holds (key, copies, first ids, second ids) of texts."""
    keys, copies, firsts, seconds = zip(*encoded)
    a, b = np.concatenate(firsts), np.concatenate(seconds)
    n_a, n_b = (np.array([len(x) for x in side]) for side in (firsts, seconds))
    ends = [np.cumsum(size[ids]) for size, ids in zip(tokenizers.sizes, (a, b))]
    ending = np.zeros(ends[0][-1], np.uint8)
    ending[ends[0] - 1] = 1
    ending[ends[1] - 1] += 2
    # Between two neighbouring ends of either side lies the overlap of one pair.
    kind = ending[ending > 0]
    place = lambda bit: np.cumsum(kind & bit > 0) - (kind & bit > 0)
    link = a[place(1)] << HIGH | b[place(2)]
    common = kind == 3
    upto = np.flatnonzero(kind & 2)[np.cumsum(n_b) - 1] + 1  # links up to the end of each text
    n_links = np.diff(upto, prepend=0)
    n_groups = np.diff(np.cumsum(common)[upto - 1], prepend=0)
    pairs, where = np.unique(link, return_inverse=True)
    weights = np.bincount(where, np.repeat(np.array(copies, np.int64), n_links)).astype(np.int64)
    by = np.argsort(-weights, kind="stable")  # frequent pairs get small numbers
    rank = np.empty(len(by), np.int64)
    rank[by] = np.arange(len(by))
    codes = tokenizers.describe(a, b, common[kind & 1 > 0], common[kind & 2 > 0], np.cumsum(n_b) - 1)
    cuts = np.append(0, np.cumsum(n_a + n_b)).tolist()
    texts = [
        {"key": key, "n_a": x, "n_b": y, "n_groups": g, "n_links": n, "groups": "".join(map(tokenizers.written.__getitem__, codes[i:j].tolist()))}
        for key, x, y, g, n, i, j in zip(keys, n_a.tolist(), n_b.tolist(), n_groups.tolist(), n_links.tolist(), cuts[:-1], cuts[1:])
    ]
    return {"chunk": chunk, "pairs": pairs[by], "weights": weights[by], "links": pack(rank[where]), "texts": texts}


def aligner(ranks: str, model: str, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = loaded(ranks, model)
        encoded, size, chunk = [], 0, TaskContext.get().partitionId() << HIGH
        for batch in batches:
            for key, copies, text in zip(*(batch[c] for c in ("key", "copies", "text"))):
                if ids := tokenizers.encode(text.as_py()):
                    encoded.append((key.as_py(), copies.as_py(), *ids))
                    size += len(text.as_buffer())
                if size >= CHUNK:
                    yield pa.RecordBatch.from_pylist([align(tokenizers, encoded, chunk)], schema)
                    encoded, size, chunk = [], 0, chunk + 1
        if encoded:
            yield pa.RecordBatch.from_pylist([align(tokenizers, encoded, chunk)], schema)

    return run


def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the answers over the links of each text."""
    for batch in batches:
        for i in range(batch.num_rows):
            answers, texts = (batch[c].slice(i, 1).flatten() for c in ("answers", "texts"))
            links = unpack(batch["links"][i].as_py())
            upto = np.cumsum(texts.field("n_links").to_numpy())
            total = lambda values: pa.array(np.diff(np.cumsum(values[links], dtype=np.int64)[upto - 1], prepend=0))
            sums = [total(answers.field(c).to_numpy(zero_copy_only=False)) for c in ("best", "count")]
            names = [f.name for f in texts.type]
            yield pa.RecordBatch.from_arrays([*map(texts.field, names), *sums], [*names, "n_best", "count_sum"])


def align_tokenizers(docs: DataFrame, ranks: str, model: str, text_col: str = "text", summary: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """One row per document: record (its columns but for the text), n_a and n_b
    (tokens of each side), n_groups, n_links, n_best (links to the id that the
    second id links with most often in the corpus, ties included), count_sum (sum
    over links of how often their ids link in the corpus), groups.

    ``groups`` writes the ids of each group, as in "5,6|7;8|9,10". It is longer than
    the text, so ``summary`` may shorten it, by a hash say, before it is stored.
    ``ranks`` is the path of a byte-level rank file, ``model`` of a SentencePiece
    model that puts a space before a text; the other side reads one there too.
    Null and empty texts, and those whose tokens don't spell them, have no tokens:
    their numbers are zero and ``groups`` is empty. Repeated rows get equal results.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    text = docs[text_col].cast("string")
    digest = lambda text: F.when(text != "", F.unhex(F.sha2(text.cast("binary"), 256))).alias("key")
    spark = docs.sparkSession
    schema = to_arrow_schema(spark.createDataFrame([], CHUNKS).schema)
    distinct = docs.select(text.alias("text")).where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    chunks = distinct.select(digest(F.col("text")), "copies", "text").mapInArrow(aligner(ranks, model, schema), CHUNKS)
    chunks = saved(chunks.withColumn("texts", F.transform("texts", lambda t: t.withField("groups", summary(t["groups"])))), "alignments")

    listed = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "weights")).alias("place", "x")).select("chunk", "place", "x.pairs", "x.weights")
    # A second id has at most as many partners as the first vocabulary has ids.
    partners = Window.partitionBy(F.col("pairs").bitwiseAND(F.lit((1 << HIGH) - 1)))
    counts = listed.groupBy("pairs").agg(F.sum("weights").alias("count"))
    counts = counts.withColumn("best", (F.col("count") == F.max("count").over(partners)).cast("int"))
    answers = listed.join(counts, "pairs").groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("place", "count", "best"))).alias("answers"))
    measured = chunks.select("chunk", "links", "texts").join(answers, "chunk").mapInArrow(measure, MEASURES)

    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    record = F.struct(*[docs[c] for c in docs.columns if c != text_col]).alias("record")
    return docs.select(record, digest(text)).join(measured, "key", "left").select(
        "record", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in names], F.coalesce("groups", F.lit("")).alias("groups"),
    )
