"""Remove passages that repeat across a corpus.

Every run of ``window`` consecutive words gets a Rabin-Karp hash. Spark gathers
equal hashes in buckets, where the first occurrence of each window, in order of
document id and place, is told from all later ones. Later occurrences merge into
maximal intervals of words, which are cut from the texts.

Hashes travel packed, many to a row. Each task first settles the windows that
repeat among its own documents and sends one occurrence of each on, so a passage
found in a third of all documents costs its bucket one entry for each task. Two
different windows are taken for equal with a chance of 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.llm.frames import KEY, keyed
from reelspark.llm.scan import VISIBLE, Words, mix, run_hashes, slices

#: Windows that a task settles together.
FLUSH = 500_000

PACKED = ["bucket", "ids", "crcs", "counts", "gaps", "hashes"]
PACKED_SCHEMA = "bucket int, ids binary, crcs binary, counts binary, gaps binary, hashes binary"


def pack_places(doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, bytes]:
    """(documents, windows of each, gaps) of windows sorted by document and start.

    Gaps between starts are stored one byte plane after another: the upper planes
    are zeros, which compress to nothing.
    """
    first = np.flatnonzero(np.diff(doc, prepend=-1))
    gaps = np.diff(start, prepend=0)
    gaps[first] = start[first]
    return doc[first], np.diff(first, append=len(doc)).astype(np.int32), gaps.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def pack_rows(to: np.ndarray, doc: np.ndarray, start: np.ndarray, ids: np.ndarray, crcs: np.ndarray, hashes: np.ndarray | None = None) -> list[tuple]:
    """Windows packed into one row for each bucket in ``to``; ``ids`` and ``crcs``
    name the documents that ``doc`` counts."""
    by = np.lexsort((start, doc, to))
    edges = np.append(np.flatnonzero(np.diff(to[by], prepend=-1)), len(by))
    rows = []
    for a, b in zip(edges[:-1], edges[1:]):
        part = by[a:b]
        docs, counts, gaps = pack_places(doc[part], start[part])
        rows.append((int(to[part[0]]), ids[docs].tobytes(), crcs[docs].tobytes(), counts.tobytes(), gaps, b"" if hashes is None else hashes[part].tobytes()))
    return rows


def buffers(group: pa.Table) -> Iterator[tuple]:
    """(ids, crcs, counts, gaps, hashes) of each packed row, as views of the table's memory."""
    return zip(*((value.as_buffer() for value in group[c]) for c in PACKED[1:]))


def unpack_rows(group: pa.Table) -> list[tuple]:
    """(ids, crcs, starts, hashes or None) of the windows of each packed row."""
    found = []
    for ids, crcs, counts, gaps, hashes in buffers(group):
        counts = np.frombuffer(counts, np.int32)
        places = [np.repeat(np.frombuffer(x, np.int64), counts) for x in (ids, crcs)]
        found.append((*places, unpack_places(counts, gaps), np.frombuffer(hashes, np.uint64) if len(hashes) else None))
    return found


def packed(rows: list[tuple]) -> list[pa.Array]:
    return [pa.array([r[i] for r in rows], pa.int32() if i == 0 else pa.binary()) for i in range(6)]


def unpack_places(counts: np.ndarray, gaps: bytes) -> np.ndarray:
    """Starts of the windows behind pack_places."""
    sums = np.cumsum(np.ascontiguousarray(np.frombuffer(gaps, np.uint8).reshape(4, -1).T).view("<u4")[:, 0], dtype=np.int64)
    first = np.cumsum(counts) - counts
    return sums - np.repeat(np.where(first > 0, sums[first - 1], 0), counts)


def later(hashes: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, is later) for occurrences: sorted by hash and place, which ones
    stand at a later place than the first of their hash."""
    order = np.lexsort((place, hashes))
    sorted_hashes, sorted_place = hashes[order], place[order]
    new = np.ones(len(order), bool)
    new[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    return order, sorted_place != sorted_place[np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else new


def spread(task: int, flushed: int, buckets: int) -> int:
    """A bucket for what a task settles in one go. Tasks start a golden section of
    all buckets apart and go on one by one, so few or many of both fill the buckets
    evenly; a task that runs again chooses the same ones."""
    return (int(task * 0.6180339887498949 % 1 * buckets) + flushed) % buckets


def window_packer(window: int, buckets: int):
    def flush(parts: list[tuple], flushed: int) -> Iterator[pa.RecordBatch]:
        ids, crcs, rows, starts, hashes = (np.concatenate(x) for x in zip(*parts))
        parts.clear()
        if not len(hashes):
            return
        known, doc = np.unique(np.rec.fromarrays([ids, crcs]), return_inverse=True)
        doc = doc.ravel()[rows]
        order, repeated = later(hashes, doc << np.int64(32) | starts)
        first = np.ones(len(order), bool)
        first[1:] = hashes[order][1:] != hashes[order][:-1]
        first, repeated = order[first], order[repeated]
        rows = pack_rows((hashes[first] % np.uint64(buckets)).astype(np.int64), doc[first], starts[first], known["f0"], known["f1"], hashes[first])
        rows += pack_rows(np.full(len(repeated), spread(TaskContext.get().partitionId(), flushed, buckets)), doc[repeated], starts[repeated], known["f0"], known["f1"])
        yield pa.RecordBatch.from_arrays(packed(rows), PACKED)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, docs, flushed = [], 0, 0, 0
        for batch in batches:
            ids, crcs = (batch[c].to_numpy(zero_copy_only=False) for c in KEY)
            for row, end, data, offsets in slices(batch["text"]):
                words = Words(data, offsets, VISIBLE)
                at = words.windows(window)
                text = np.searchsorted(words.first, at, "right") - 1
                parts.append((ids[row:end], crcs[row:end], docs + text, at - words.first[text], run_hashes(words.hashes(), at, at + window)))
                size, docs = size + len(at), docs + end - row
                if size >= FLUSH:
                    yield from flush(parts, flushed)
                    parts, size, docs, flushed = [], 0, 0, flushed + 1
        if parts:
            yield from flush(parts, flushed)

    return pack


def repeated_windows(rows: list[tuple]) -> Iterator[tuple]:
    """(ids, crcs, starts, hashes) of the windows, of packed rows that carry hashes,
    whose hash occurs twice or more.

    Hashes alone are sorted first, in place, and places unpacked only of what repeats:
    most windows don't, and their places would take several times the room.
    """
    hashes = np.concatenate([np.frombuffer(row[4], np.uint64) for row in rows])
    hashes.sort()
    many = np.unique(hashes[1:][hashes[1:] == hashes[:-1]])
    del hashes
    if not len(many):
        return
    for ids, crcs, counts, gaps, own in rows:
        own = np.frombuffer(own, np.uint64)
        at = np.flatnonzero(many[np.minimum(np.searchsorted(many, own), len(many) - 1)] == own)
        if len(at):
            counts = np.frombuffer(counts, np.int32)
            doc = np.searchsorted(np.cumsum(counts), at, "right")
            yield np.frombuffer(ids, np.int64)[doc], np.frombuffer(crcs, np.int64)[doc], unpack_places(counts, gaps)[at], own[at]


def bucket_settler(buckets: int):
    def settle(group: pa.Table) -> pa.Table:
        """For the windows of one bucket: all occurrences but the first, packed by
        buckets of documents."""
        settled = [found[:3] for found in unpack_rows(group.filter(pc.equal(pc.binary_length(group["hashes"]), 0)))]
        met = [row for row in buffers(group) if len(row[4])]
        if many := list(repeated_windows(met)) if met else []:
            ids, crcs, starts, hashes = (np.concatenate(x) for x in zip(*many))
            order, repeated = later(hashes, number(ids, crcs, starts))
            out = order[repeated]
            settled.append((ids[out], crcs[out], starts[out]))
        if not settled:
            return pa.table(packed([]), PACKED)
        ids, crcs, starts = (np.concatenate(x) for x in zip(*settled))
        to = (mix(ids.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
        doc = number(ids, crcs)
        first = np.unique(doc, return_index=True)[1]
        return pa.table(packed(pack_rows(to, doc, starts, ids[first], crcs[first])), PACKED)

    return settle


def number(*columns: np.ndarray) -> np.ndarray:
    """The rank of each row among the distinct rows of some columns."""
    by = np.lexsort(columns[::-1])
    change = np.zeros(len(by), bool)
    for x in columns:
        change[1:] |= x[by][1:] != x[by][:-1]
    rank = np.empty(len(by), np.int64)
    rank[by] = np.cumsum(change)
    return rank


def gather_starts(group: pa.Table) -> pa.Table:
    """One row for each document of a bucket: the starts of its repeated windows."""
    ids, crcs, starts = (np.concatenate(x) for x in list(zip(*unpack_rows(group)))[:3])
    by = np.lexsort((starts, crcs, ids))
    first = np.unique(number(ids, crcs)[by], return_index=True)[1]
    lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(by)), pa.int32()), pa.array(starts[by], pa.int32()))
    return pa.table({"id": ids[by][first], "crc": crcs[by][first], "starts": lists})


def cut(texts: pa.Array, starts: pa.Array, window: int) -> pa.Array:
    """Texts without the words of the given windows, and their word counts.

    A removed word goes with the white space after it.
    """
    pieces, sizes, n_words, n_removed = [], [], [], []
    starts = starts.combine_chunks() if isinstance(starts, pa.ChunkedArray) else starts
    for row, end, data, offsets in slices(texts):
        words = Words(data, offsets, VISIBLE)
        part = starts.slice(row, end - row)
        counts = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        at = part.flatten().to_numpy(zero_copy_only=False) + np.repeat(words.first[:-1], counts)
        change = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(change, at, 1)
        np.add.at(change, at + window, -1)
        gone = np.cumsum(change)[:-1] > 0
        total = np.concatenate([[0], np.cumsum(gone)])[words.first]
        n_words.append(np.diff(words.first))
        n_removed.append(np.diff(total))
        # Bytes from each word to the next, or to the end of its text, share its fate.
        bounds = np.concatenate([words.starts, offsets[:-1]])
        fate = np.concatenate([~gone, np.ones(len(offsets) - 1, bool)])
        by = np.lexsort((np.repeat([1, 0], [len(words.starts), len(offsets) - 1]), bounds))
        keep = np.repeat(fate[by], np.diff(bounds[by], append=len(data)))
        pieces.append(data[keep])
        sizes.append(np.diff(np.concatenate([[0], np.cumsum(keep)])[offsets]))
    join = lambda x: np.concatenate(x) if x else np.zeros(0, np.int64)
    offsets = np.concatenate([[0], np.cumsum(join(sizes))]).astype(np.int32)
    text = pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(np.concatenate(pieces) if pieces else b"")])
    return pa.StructArray.from_arrays([text, pa.array(join(n_words), pa.int64()), pa.array(join(n_removed), pa.int64())], ["text", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """One row per document: record, text (what is left), n_words, n_removed.

    A word goes if a window over it has the same words as a window that starts
    earlier: in a document with a smaller id, or earlier in the same document.
    Windows are judged on the texts as given. Null and empty texts come back
    empty, and texts shorter than a window unchanged. A null id sorts first; rows
    with equal id and text are one document, so they keep the same words.
    """
    rows = keyed(docs, id_col, text_col)
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    removed = (
        rows.select(*KEY, "text").mapInArrow(window_packer(window, buckets), PACKED_SCHEMA)
        .groupBy("bucket").applyInArrow(bucket_settler(buckets), PACKED_SCHEMA)
        .groupBy("bucket").applyInArrow(gather_starts, "id long, crc long, starts array<int>")
    )

    @F.arrow_udf("text string, n_words long, n_removed long")
    def rest(text: pa.Array, starts: pa.Array) -> pa.Array:
        return cut(text, starts, window)

    # A filter on what is left would otherwise run the function a second time, in Python workers of its own.
    rest = rest.asNondeterministic()
    return rows.join(removed, KEY, "left").select("record", rest("text", "starts").alias("rest")).select("record", "rest.*")
