"""Streaming copies, infilling and tokenizer alignment against plain re-implementations."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelspark.llm import alignment, infilling, jobs, stream_copies
from tests.llm.rows import no_documents, odd_documents, odd_texts


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def copies(rows) -> list[tuple]:
    """(id, keep_id, size) expected of each (id, text) row."""
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    top = lambda ids: max((i for i in ids if i is not None), default=None)
    return sorted(((i, top(ids), len(ids)) for ids in groups.values() for i in ids), key=str)


@pytest.mark.parametrize("digest_bytes", [32, 1, 0])
def test_one_of_equal_texts_stays_even_where_digests_collide(spark, scratch, digest_bytes):
    odd_documents(spark).write.parquet(f"{scratch}/docs")
    rows = [(r.doc_id, r.text) for r in odd_documents(spark).collect()]
    found = stream_copies.find_copies(spark, f"{scratch}/docs", f"{scratch}/state", digest_bytes=digest_bytes).collect()
    assert sorted(((r.id, r.keep_id, r.size) for r in found), key=str) == copies(rows)
    assert sorted(r.text_sha256 for r in found if r.kept) == sorted({sha256(text or "") for _, text in rows})
    assert all(r.id == r.keep_id for r in found if r.kept)


def test_later_files_join_the_copies_already_known(spark, scratch):
    first = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "doc_id long, text string")
    first.coalesce(1).write.parquet(f"{scratch}/docs")
    find = lambda: sorted((r.id, r.keep_id, r.size, r.kept) for r in stream_copies.find_copies(spark, f"{scratch}/docs", f"{scratch}/state", files_per_batch=1).collect())
    assert find() == [(1, 3, 2, False), (2, 2, 1, True), (3, 3, 2, True)]
    spark.createDataFrame([(9, "b"), (0, "c")], "doc_id long, text string").write.mode("append").parquet(f"{scratch}/docs")
    assert find() == [(0, 0, 1, True), (1, 3, 2, False), (2, 9, 2, False), (3, 3, 2, True), (9, 9, 2, True)]
    assert len(find()) == 5


def infilled(i, text: str | None, by_line: bool, share: int = 100) -> tuple:
    text = text or ""
    parts = re.findall(r"[^\n]*\n|[^\n]+", text) if by_line else list(text)
    digest = sha256(f"7:{'' if i is None else i}")
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted(x % (len(parts) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (parts[:a], parts[a:b], parts[b:]))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= share:
        return len(parts), "plain", None, None, text, text
    form, output = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < 50 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return len(parts), form, len(prefix), len(middle), output, text


@pytest.mark.parametrize("unit, share", [("line", 100), ("character", 100), ("line", 40)])
def test_infilling_cuts_whole_units_and_restores_the_text(spark, unit, share):
    more = [(100, "\n\n\n"), (101, "é\nß😀\r\nx"), (102, "a <M> b\nc"), (103, "<P\nS>\n<"), (104, "\n" * 9 + "日本\n" * 9)]
    docs = odd_documents(spark).select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    found = infilling.make_infilling(docs, unit=unit, share=share).withColumn("back", infilling.restore(F.col("output"), F.col("form"))).collect()
    assert len(found) == docs.count()
    for r in found:
        own = r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.back
        assert own == infilled(r.record.doc_id, r.record.text, unit == "line", share)


def test_places_convert_between_characters_and_bytes():
    text = "aé日😀b"
    index = infilling.CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    places = np.array([len(text[:i].encode()) for i in range(len(text) + 1)])
    assert index.to_bytes(np.arange(len(text) + 1)).tolist() == places.tolist()
    assert index.to_characters(places).tolist() == list(range(len(text) + 1))
    assert len(index.bytes) == 3


@pytest.mark.parametrize("marks", [("<P>", "<P>", "<M>"), ("ab", "bc", "x"), ("aa", "b", "c"), ("", "b", "c"), ("b", "abc", "d")])
def test_marks_that_could_be_mistaken_are_refused(spark, marks):
    with pytest.raises(ValueError):
        infilling.make_infilling(no_documents(spark), marks=marks)


def aligned(texts: list[str | None], folder: str) -> list[tuple]:
    """The alignment of each text token by token, with the tokenizers' own libraries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    assert decoders.ByteLevel().decode(["Ġa"]) == " a"
    surface = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()

    def spans(tokens: list[tuple[int, bytes]]) -> list[tuple[int, int, int]]:
        found, at = [], 0
        for i, own in tokens:
            found.append((i, at, at + len(own)))
            at += len(own)
        return found

    found, counts = [], Counter()
    for text in texts:
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, surface(i)) for i in second.encode(text)] if text else []
        if not text or any(b"".join(own for _, own in side) != (" " + text).encode() for side in (a, b)):
            found.append(None)
            continue
        a, b = spans(a), spans(b)
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for *_, e in a} & {e for *_, e in b}):
            inside = lambda side: ",".join(str(i) for i, s, e in side if start <= s and e <= end)
            groups.append(f"{inside(a)}|{inside(b)}")
            start = end
        counts.update(links)
        found.append((len(a), len(b), groups, links))
    best = defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [
        (0, 0, 0, 0, 0, 0, "") if x is None else
        (x[0], x[1], len(x[2]), len(x[3]), sum(counts[p] == best[p[1]] for p in x[3]), sum(counts[p] for p in x[3]), ";".join(x[2])) for x in found
    ]


def test_alignment_equals_links_found_token_by_token(spark, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK", 500)
    folder = os.environ["TOKENIZER_DIR"]
    texts = [t for t in odd_texts() if len(t or "") < 2000] + ["one", "a ▁ b", "<|endoftext|> <s>", "unbelievably 12345 naïveté", "x" * 50]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(3)
    found = alignment.align_tokenizers(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")).collect()
    own = {r.record.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in found}
    assert [own[i] for i in range(len(texts))] == aligned(texts, folder)


def test_jobs_give_the_digests_of_what_the_operators_return(spark, data_root):
    folder = os.path.join(data_root, "odd")
    texts = {r.doc_id: r.text for r in jobs.table(spark, folder, "documents").select("doc_id", "text").collect()}
    for r in jobs.infilling_texts(spark, folder).collect():
        n, form, prefix, middle, output, text = infilled(r.doc_id, texts[r.doc_id], True)
        assert tuple(r) == (r.doc_id, n, form, prefix, middle, sha256(output), sha256(text))
    found = jobs.arriving_copies(spark, folder).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in found), key=str) == copies(texts.items())
    assert all(r.text_sha256 == sha256(texts[r.doc_id] or "") and r.kept == (r.doc_id == r.keep_id) for r in found)


def test_no_documents(spark, scratch):
    none, folder = no_documents(spark), os.environ["TOKENIZER_DIR"]
    none.write.parquet(f"{scratch}/none")
    assert stream_copies.find_copies(spark, f"{scratch}/none", f"{scratch}/state").collect() == []
    assert infilling.make_infilling(none).collect() == []
    assert alignment.align_tokenizers(none, os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")).collect() == []
