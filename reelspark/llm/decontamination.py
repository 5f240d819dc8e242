"""Find benchmark passages inside documents.

A window is a run of ``window`` consecutive words of a benchmark item; an item
with fewer words is one window. Documents and windows meet in a prefix-filtered
set join: the shingles of a window are ordered by how often they occur in the
corpus, and only its rarest one is joined, since a document that lacks it cannot
hold the window. The shingle's place bounds where the window can start and end;
what is left is compared word for word.

Items are read in blocks with a bounded number of words. Only one block is held
in memory at a time, and all documents are scanned for each block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.llm.frames import KEY, covered, keyed, saved
from reelspark.llm.scan import ALNUM, LOWER, Words, mix, run_hashes, slices

WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
HIT_SCHEMA = "id long, crc long, spans array<struct<start:int,end:int>>, items array<string>"


class Shingles:
    """Distinct shingle hashes that can be looked up by value."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self.bits = np.uint64(64 - max(16, int(len(self.keys)).bit_length() + 6))
        self.maybe = np.zeros(1 << (64 - int(self.bits)), bool)
        self.maybe[self.keys >> self.bits] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(places in ``hashes``, index of the key found there)."""
        if not len(self.keys):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.flatnonzero(self.maybe[hashes >> self.bits])
        key = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        same = self.keys[key] == hashes[at]
        return at[same], key[same]


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words, the size being part of the hash."""
    at = np.arange(max(0, len(words) - size + 1))
    return mix(run_hashes(words, at, at + size) + np.uint64(size))


class Block:
    """Windows of some benchmark items, with the shingle by which each is sought."""

    def __init__(self, items: list[tuple[str, str]], window: int, shingle: int):
        self.items: dict[bytes, set[str]] = defaultdict(set)
        for item, text in items:
            words = text.encode().translate(bytes(np.where(ALNUM, LOWER, 32).astype(np.uint8))).split()
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if words else 0):
                self.items[b" ".join(words[i : i + size])].add(item)
        self.texts = list(self.items)
        self.rows = []
        for text in self.texts:
            data = np.frombuffer(text, np.uint8)
            words = Words(data, np.array([0, len(data)]), ALNUM).hashes()
            size = min(shingle, len(words))
            self.rows.append((len(words), size, shingle_hashes(words, size), run_hashes(words, [0], [len(words)])[0]))
        self.sizes = sorted({size for _, size, _, _ in self.rows})
        self.shingles = Shingles(np.concatenate([h for _, _, h, _ in self.rows] or [np.zeros(0, np.uint64)]))

    def order(self, counts: np.ndarray) -> None:
        """Choose the rarest shingle of each window, by its count in the corpus."""
        chosen = []
        for w, (length, _, hashes, whole) in enumerate(self.rows):
            at = np.searchsorted(self.shingles.keys, hashes)
            place = int(np.argmin(counts[at]))
            chosen.append((at[place], place, length, w, whole))
        chosen.sort()
        key, place, length, window, whole = zip(*chosen)
        self.place, self.length, self.window = (np.array(x, np.int64) for x in (place, length, window))
        self.whole = np.array(whole, np.uint64)
        kept, first = np.unique(key, return_index=True)
        self.first = np.append(first, len(key))
        self.shingles = Shingles(self.shingles.keys[kept])
        self.rows = []


def counter(block: Block):
    """Count each of the block's shingles over all texts of a task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(block.shingles.keys), np.int64)
        for batch in batches:
            for _, _, data, offsets in slices(batch["text"]):
                words = Words(LOWER[data], offsets, ALNUM).hashes()
                for size in block.sizes:
                    total += np.bincount(block.shingles.find(shingle_hashes(words, size))[1], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["shingle", "n"])

    return count


def finder(block: Block):
    """Emit the documents that hold a window of the block."""

    def search(data: np.ndarray, offsets: np.ndarray) -> dict[int, tuple[set, set]]:
        words = Words(LOWER[data], offsets, ALNUM)
        hashes = words.hashes()
        found: dict[int, tuple[set, set]] = defaultdict(lambda: (set(), set()))
        for size in block.sizes:
            at, key = block.shingles.find(shingle_hashes(hashes, size))
            many = block.first[key + 1] - block.first[key]
            entry = np.repeat(block.first[key] + many - np.cumsum(many), many) + np.arange(many.sum())
            start = np.repeat(at, many) - block.place[entry]
            end = start + block.length[entry]
            text = np.searchsorted(words.first, np.repeat(at, many), "right") - 1
            fits = (start >= words.first[text]) & (end <= words.first[text + 1])
            start, end, text, entry = start[fits], end[fits], text[fits], entry[fits]
            same = run_hashes(hashes, start, end) == block.whole[entry]
            for s, e, t, w in zip(*(x[same].tolist() for x in (start, end, text, block.window[entry]))):
                held = b" ".join(words.data[words.starts[i] : words.ends[i]].tobytes() for i in range(s, e))
                if held == block.texts[w]:
                    base = int(words.first[t])
                    found[t][0].add((s - base, e - base))
                    found[t][1].update(block.items[held])
        return found

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, _, data, offsets in slices(batch["text"]):
                for t, (spans, items) in search(data, offsets).items():
                    spans = [{"start": s, "end": e} for s, e in sorted(spans)]
                    rows.append((batch["id"][row + t].as_py(), batch["crc"][row + t].as_py(), spans, sorted(items)))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])), pa.list_(pa.string())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["id", "crc", "spans", "items"]
                )

    return find


def blocks(items: DataFrame, item_id: str, item_text: str, block_chars: int) -> Iterator[list[tuple[str, str]]]:
    """Items in lists of about ``block_chars`` characters, read one partition at a time."""
    block, size = [], 0
    text = items[item_text].cast("string")
    for row in items.select(items[item_id].cast("string"), text).where(text.isNotNull()).toLocalIterator():
        block.append((row[0] or "", row[1]))
        size += len(row[1])
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_contamination(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id",
    item_text: str = "text", window: int = 13, shingle: int = 3, block_chars: int = 4_000_000, columns: list[str] | None = None,
) -> DataFrame:
    """One row per document: record (all its columns, or ``columns``), n_words, n_hit (words inside any occurrence
    of a window), items (ids of the items with a window in the document, as
    sorted strings).

    Null and empty texts have no words and hold no window; a null item id is the
    empty string. Repeated items count once; repeated documents get equal rows.
    """
    rows = keyed(docs, id_col, text_col)
    hits = None
    for texts in blocks(items, item_id, item_text, block_chars):
        block = Block(texts, window, shingle)
        if not block.texts:
            continue
        counts = np.zeros(len(block.shingles.keys), np.int64)
        counted = rows.select("text").mapInArrow(counter(block), "shingle long, n long")
        for row in counted.groupBy("shingle").agg(F.sum("n").alias("n")).collect():
            counts[row["shingle"]] = row["n"]
        block.order(counts)
        found = saved(rows.select(*KEY, "text").mapInArrow(finder(block), HIT_SCHEMA), "windows")
        hits = found if hits is None else hits.unionByName(found)
    record = F.col("record") if columns is None else F.struct(*[F.col(f"record.`{c}`") for c in columns]).alias("record")
    rows = rows.select(record, *KEY, F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("n_words"))
    if hits is None:
        return rows.select("record", "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    merged = hits.groupBy(*KEY).agg(
        F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return rows.join(merged, KEY, "left").select(
        "record", "n_words",
        F.coalesce(covered(F.col("spans")), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def is_contaminated(n_words, n_hit):
    """A document is contaminated when a twentieth of its words or more are hit."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
