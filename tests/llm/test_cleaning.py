"""Decontamination, repeated passages, near copies and quality rules against brute force."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from reelspark.llm import decontamination, jobs, near_copies, passages, quality
from tests.llm.rows import no_documents, odd_documents, odd_texts, words

FIRST = -(2**63)


def key(row):
    return FIRST if row.record.doc_id is None else row.record.doc_id


@pytest.fixture(scope="module")
def docs(spark):
    return odd_documents(spark).cache()


def test_contamination_equals_brute_force(spark, docs):
    alnum = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    texts = odd_texts()
    items = [(1, " ".join(words(texts[10])[5:30])), (2, "two; WORDS"), (3, None), (4, "--"), (5, "SAME same same"), (1, "one"), (6, " ".join(words(texts[13])[-13:]))]
    windows = {}
    for item, text in items:
        w = alnum(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i : i + 13]), set()).add(str(item))
    for block in (4_000_000, 30):
        found = decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"), block_chars=block).collect()
        assert len(found) == docs.count()
        for row in found:
            w, hit, held = alnum(row.record.text), set(), set()
            for window, ids in windows.items():
                for i in range(len(w) - len(window) + 1):
                    if tuple(w[i : i + len(window)]) == window:
                        hit.update(range(i, i + len(window)))
                        held |= ids
            assert (row.n_words, row.n_hit, row["items"]) == (len(w), len(hit), sorted(held))
    assert any(r.n_hit for r in found)


def test_repeated_passages_equal_brute_force(docs):
    found = passages.remove_repeated_passages(docs).collect()
    assert len(found) == docs.count()
    checksum = lambda r: __import__("zlib").crc32((r.record.text or "").encode())
    seen, expected = set(), {}
    for row in sorted({(key(r), checksum(r), r.record.text or "") for r in found}):
        w, gone = words(row[2]), set()
        for i in range(len(w) - 19):
            window = tuple(w[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        expected[row] = (len(w), len(gone), [x for i, x in enumerate(w) if i not in gone])
    for r in found:
        assert (r.n_words, r.n_removed, words(r.text)) == expected[key(r), checksum(r), r.record.text or ""]
        if not r.n_removed:
            assert r.text == (r.record.text or "")
    assert any(0 < r.n_removed < r.n_words for r in found)


def test_fingerprints_and_groups_equal_brute_force(docs):
    found = near_copies.group_near_copies(docs).collect()
    assert len(found) == docs.count()
    prints = {}
    for r in found:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), r.record.text or ""))
        runs = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), seed=42) for x in runs]
        value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert r.fingerprint == f"{value:016x}"
        prints.setdefault(value, []).append(key(r))
    for r in found:
        reached, todo = set(), [int(r.fingerprint, 16)]
        while todo:
            at = todo.pop()
            reached.add(at)
            todo += [p for p in prints if p not in reached and (p ^ at).bit_count() <= 3]
        least = min(min(prints[p]) for p in reached)
        assert r.component_id == (None if least == FIRST else least)
    kept = [r for r in found if r.representative]
    assert {r.group for r in kept} == {r.group for r in found}


@pytest.mark.parametrize("distance", [1, 3, 5])
def test_near_fingerprints_are_linked(spark, distance):
    rng = np.random.default_rng(distance)
    seeds = rng.integers(0, 2**63, 40, np.uint64)
    prints = [seeds]
    for _ in range(60):  # chains and crowds of fingerprints that differ in a few bits
        flips = np.bitwise_xor.reduce(np.uint64(1) << rng.integers(0, 64, (40, distance), np.uint64), 1)
        prints.append(prints[rng.integers(len(prints))] ^ flips)
    prints = np.unique(np.concatenate(prints))
    frame = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long").repartition(3)
    links = (
        frame.mapInArrow(near_copies.cell_packer(distance, 5), "bucket int, cells binary, prints binary, own binary")
        .groupBy("bucket").applyInArrow(near_copies.cell_linker(distance), "a long, b long")
    )
    labels = {r.node: r.label for r in near_copies.components(links).collect()}
    parent = np.arange(len(prints))
    for i, p in enumerate(prints):
        for j in np.flatnonzero(np.bitwise_count(prints ^ p) <= distance):
            parent[parent == parent[j]] = parent[i]
    signed = prints.view(np.int64)
    for group in np.unique(parent):
        members = signed[parent == group]
        assert {labels.get(int(m), int(m)) for m in members} == {int(members.min())}


def test_quality_rules(docs):
    found = quality.judge_quality(docs.withColumn("trusted", F.col("doc_id").isin(7, 8, 9, 13))).collect()
    assert len(found) == docs.count()
    for r in found:
        text = r.record.text or ""
        w = words(text)
        runs = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        repeated = {k for i in range(len(w) - 7) if runs[tuple(w[i : i + 8])] > 1 for k in range(i, i + 8)}
        lines = [line for line in text.split("\n") if words(line)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert r.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w))
        assert r.kept == (not r.base_failed and r.score >= -0.15)


def test_quality_tells_junk_from_trusted_prose(spark):
    prose = odd_texts()[13].split()
    good = [" ".join(prose[i : i + 40]) for i in range(0, 4000, 40)]
    junk = [" ".join(f"{w}###" for w in prose[i : i + 40]) for i in range(0, 2000, 40)]
    rows = [(t, i % 2 == 0) for i, t in enumerate(good)] + [(t, False) for t in junk]
    found = quality.judge_quality(spark.createDataFrame(rows, "text string, trusted boolean")).collect()
    assert all(r.kept == ("###" not in r.record.text) for r in found)


def test_all_good_documents_are_trusted(spark, scratch):
    # Where all documents are good, trusted texts and corpus are the same, so no word tells them apart.
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("word"), F.col("id") % 97).alias("text"))
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality")).write.parquet(f"{scratch}/labels.parquet")
    assert jobs.quality_rules(spark, scratch).where("score = 0").count() == 60_000


def test_no_documents(spark):
    none = no_documents(spark)
    items = spark.createDataFrame([(1, "an item")], "item_id long, text string")
    assert decontamination.find_contamination(none, items).collect() == []
    assert passages.remove_repeated_passages(none).collect() == []
    assert near_copies.group_near_copies(none).collect() == []
    assert quality.judge_quality(none.withColumn("trusted", F.lit(True))).collect() == []
    assert [r.n_hit for r in decontamination.find_contamination(odd_documents(spark), items.limit(0)).collect()] == [0] * 24


def test_texts_are_cut_once_when_the_result_is_filtered(docs):
    left = passages.remove_repeated_passages(docs).where("n_removed < n_words").select("record", "text")
    assert left._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_repeats_within_tasks_meet_in_many_buckets(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = spark.range(0, 64, 1, 8).select("id", F.col("id").alias("crc"), F.lit(text).alias("text"))
    packed = rows.mapInArrow(passages.window_packer(20, 8), passages.PACKED_SCHEMA).where("length(hashes) = 0")
    assert packed.count() == 8 and packed.select("bucket").distinct().count() >= 6


@pytest.mark.parametrize("tasks, flushes", [(1000, 1), (1000, 20), (20, 20), (6, 300)])
def test_buckets_of_repeats_fill_evenly(tasks, flushes):
    filled = Counter(passages.spread(t, f, 200) for t in range(tasks) for f in range(flushes))
    assert max(filled.values()) <= 2 + 1.5 * tasks * flushes / 200


def test_settling_a_bucket_takes_little_memory():
    n = 400_000
    hashes = np.random.default_rng(1).permutation(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(2**40))
    hashes[-1] = hashes[0]
    doc, start = np.divmod(np.arange(n), 100)
    ids = np.arange(n // 100)
    rows = [row for part in np.split(np.arange(n), 40) for row in passages.pack_rows(np.zeros(len(part), np.int64), doc[part], start[part], ids, ids, hashes[part])]
    group = pa.table(passages.packed(rows), passages.PACKED)
    settle = passages.bucket_settler(1)
    before = pa.total_allocated_bytes()
    tracemalloc.start()
    found = settle(group)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [tuple(map(list, row[:3])) for row in passages.unpack_rows(found)] == [([n // 100 - 1], [n // 100 - 1], [99])]
    assert peak / n < 16
    assert pa.total_allocated_bytes() - before < n


def test_cut_keeps_the_white_space_of_what_stays():
    texts = pa.array([" a b\n c  d ", "", "x y"])
    starts = pa.array([[1], None, [0]], pa.list_(pa.int32()))
    assert [r["text"] for r in passages.cut(texts, starts, 2).to_pylist()] == [" a d ", "", ""]


def test_trusted_ids_do_as_a_trusted_column(spark, docs):
    ids = spark.createDataFrame([(7,), (8,), (None,), (13,), (13,)], "chosen long")
    listed = quality.judge_quality(docs, trusted_ids=ids)
    marked = quality.judge_quality(docs.withColumn("trusted", F.col("doc_id").isin(7, 8, 13)))
    scores = lambda found: sorted((key(r), r.record.text or "", round(r.score, 12), r.kept) for r in found.collect())
    assert scores(listed) == scores(marked) and any(r[2] for r in scores(listed))
