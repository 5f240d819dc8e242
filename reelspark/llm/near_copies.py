"""Group documents whose SimHash fingerprints differ in a few bits.

Fingerprints are embedded as the bit counts of their two-bit segments. The
Manhattan distance of two such vectors never exceeds the Hamming distance of the
fingerprints, so near fingerprints are near in this grid. The segments are dealt
into parts, enough that near fingerprints differ by at most one in some part;
they meet in the grid cell of that part when one of them is also placed in the
adjoining cells. Whatever meets is compared bit by bit.

Equal fingerprints are one node, so exact copies cost nothing here, and a cell
crowded with near copies yields the links of a spanning forest, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.llm.frames import KEY, NULL_ID, keyed, saved
from reelspark.llm.scan import LOWER, column, mix

#: Fingerprints in one cell up to which all pairs are compared at once.
SMALL_CELL = 16

LOW_BITS = np.uint64(0x5555555555555555)


def fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """SimHash of each text: a bit is 1 if it is set in over half of the XXH64
    hashes (seed 42) of the text's word shingles, repeats included."""
    data, offsets = column(texts)
    data = LOWER[data].tobytes()
    out = np.zeros(len(texts), np.uint64)
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        words = data[a:b].split()
        if not words:
            continue
        runs = zip(*(words[k:] for k in range(shingle))) if len(words) > shingle else [words]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42)), np.uint64)
        counts = np.zeros(64, np.int64)
        for k in range(0, len(hashes), 1 << 16):
            counts += np.unpackbits(hashes[k : k + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
        out[i] = np.packbits(2 * counts > len(hashes)).view(">u8")[0]
    return out


def cells(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(cell, index of the fingerprint, whether it is the fingerprint's own cell)."""
    counts = prints - ((prints >> np.uint64(1)) & LOW_BITS)  # bits set in each two-bit segment
    index = np.arange(len(prints))
    found = []
    for part, segments in enumerate(np.array_split(np.arange(32, dtype=np.uint64), distance // 2 + 1)):
        mask = np.bitwise_or.reduce(np.uint64(3) << (segments * np.uint64(2)))
        salt = mix(np.array([part + 1], np.uint64))
        found.append((mix((counts & mask) ^ salt), index, np.ones(len(prints), bool)))
        for segment in segments * np.uint64(2):
            up = np.flatnonzero((counts >> segment) & np.uint64(3) < 2)
            found.append((mix(((counts[up] + (np.uint64(1) << segment)) & mask) ^ salt), up, np.zeros(len(up), bool)))
    return tuple(np.concatenate(x) for x in zip(*found))


def cell_packer(distance: int, buckets: int):
    """Deal fingerprints to buckets of cells, packed by task and bucket."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch["fingerprint"].to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            cell, index, own = cells(prints, distance)
            bucket = (cell % np.uint64(buckets)).astype(np.int64)
            by = np.argsort(bucket, kind="stable")
            edges = np.append(np.flatnonzero(np.diff(bucket[by], prepend=-1)), len(by))
            rows = [(int(bucket[by[a]]), cell[by[a:b]].tobytes(), prints[index[by[a:b]]].tobytes(), own[by[a:b]].tobytes()) for a, b in zip(edges[:-1], edges[1:])]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int32() if i == 0 else pa.binary()) for i, c in enumerate(zip(*rows))],
                    ["bucket", "cells", "prints", "own"],
                )

    return pack


def near(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= distance


def forest(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all near fingerprints of a crowded cell: each fingerprint
    is reached once, by the first one found near it."""
    rest = prints
    while len(rest):
        reached, rest = [rest[:1]], rest[1:]
        while reached and len(rest):
            for at in reached.pop():
                close = near(rest, at, distance)
                if close.any():
                    reached.append(rest[close])
                    yield np.full(close.sum(), at), rest[close]
                    rest = rest[~close]


def cell_linker(distance: int):
    def link(group: pa.Table) -> pa.Table:
        join = lambda name, kind: np.frombuffer(b"".join(group[name].to_pylist()), kind)
        cell, prints, own = join("cells", np.uint64), join("prints", np.uint64), join("own", bool)
        by = np.argsort(cell, kind="stable")
        cell, prints, own = cell[by], prints[by], own[by]
        first = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
        sizes = np.diff(first, append=len(cell))
        links = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
        small = np.repeat(sizes <= SMALL_CELL, sizes)
        for step in range(1, SMALL_CELL):
            a = np.flatnonzero(small[:-step] & (cell[:-step] == cell[step:]) & (own[:-step] | own[step:]))
            a = a[near(prints[a], prints[a + step], distance)]
            links.append((prints[a], prints[a + step]))
        for k in np.flatnonzero(sizes > SMALL_CELL):
            links += forest(np.unique(prints[first[k] : first[k] + sizes[k]]), distance)
        a, b = (np.concatenate(x) for x in zip(*links))
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1)[a != b], axis=0)
        return pa.table({"a": pairs[:, 0].view(np.int64), "b": pairs[:, 1].view(np.int64)})

    return link


def components(links: DataFrame) -> DataFrame:
    """(node, label) for each node of the links (a, b): the smallest node reachable.

    Each round, a node takes the smallest label among its neighbours and the label
    of its own label, so long chains close in few rounds. Each round is saved.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("label")), "labels")
    total = None
    while True:
        now = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels
        total = now
        parent = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        offered = both.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "label")
        jumped = labels.join(parent, "label").select("node", F.col("next").alias("label"))
        labels = saved(offered.union(jumped).groupBy("node").agg(F.min("label").alias("label")), "labels")


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row per document: record, fingerprint (16 hex digits), component_id
    (smallest id among the documents reachable over links of at most ``distance``
    bits), group (names the component, also where ids are null), representative
    (true for the document that stands for its group).

    Null, empty and blank texts have fingerprint zero and are linked like any
    other. A null id sorts first, so a group with one has a null component_id.
    Rows with equal id and text are one document and share all values.
    """
    rows = keyed(docs, id_col, text_col)
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    @F.arrow_udf("long")
    def simhash(text: pa.Array) -> pa.Array:
        return pa.array(fingerprints(text, shingle).view(np.int64))

    prints = saved(rows.select(*KEY, simhash("text").alias("fingerprint")), "fingerprints")
    nodes = saved(prints.groupBy("fingerprint").agg(F.min(F.struct(*KEY)).alias("least")), "nodes")
    links = (
        nodes.select("fingerprint").mapInArrow(cell_packer(distance, buckets), "bucket int, cells binary, prints binary, own binary")
        .groupBy("bucket").applyInArrow(cell_linker(distance), "a long, b long")
    )
    labels = components(links).withColumnRenamed("node", "fingerprint")
    grouped = nodes.join(labels, "fingerprint", "left").withColumn("group", F.coalesce("label", "fingerprint")).drop("label")
    least = grouped.groupBy("group").agg(F.min("least").alias("least"))
    members = saved(grouped.drop("least").join(least, "group"), "groups")
    found = prints.distinct().join(members, "fingerprint")
    return rows.drop("text").join(found, KEY).select(
        "record",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.nullif(F.col("least.id"), F.lit(NULL_ID)).alias("component_id"),
        "group",
        (F.struct(*KEY) == F.col("least")).alias("representative"),
    )
