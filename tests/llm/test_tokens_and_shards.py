"""Token files, token counts, pieces and shards: round trips and equality with the libraries."""

from __future__ import annotations

import glob
import io
import os
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from reelspark.llm import pieces, sharding, token_counts, token_files
from tests.llm.rows import no_documents, odd_documents, odd_texts


@pytest.fixture(scope="module")
def tokenizers_folder():
    return os.environ["TOKENIZER_DIR"]


def test_token_files_hold_what_the_tokenizer_gives(spark, scratch, tokenizers_folder):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_folder, "word_bpe_49k.json")
    docs = odd_documents(spark)
    manifest = token_files.write_token_files(docs, f"{scratch}/tokens", path).collect()
    found = token_files.read_token_files(spark, f"{scratch}/tokens").orderBy("start").collect()
    rows = sorted((r.doc_id if r.doc_id is not None else -(2**63), r.text or "", r.doc_id) for r in docs.collect())
    assert [r.id for r in found] == [r[2] for r in rows]
    start = 0
    for r, (_, text, _) in zip(found, rows):
        ids = np.array(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids + [1], "<u4")
        assert (r.start, r.n_tokens, bytes(r.ids)) == (start, len(ids), ids.tobytes())
        start += len(ids)
    assert sum(m.ids for m in manifest) == start
    # Any zstandard reader gets the ids of a whole file.
    parts = sorted(glob.glob(f"{scratch}/tokens/part-*"))
    whole = b"".join(zstandard.ZstdDecompressor().stream_reader(open(p, "rb"), read_across_frames=True).read() for p in parts)
    assert whole == b"".join(bytes(r.ids) for r in found)


def test_a_changed_frame_is_found_and_others_still_read():
    out = io.BytesIO()
    writer = token_files.TokenFileWriter(out)
    for i in range(3):
        writer.add(i, struct.pack("<3I", i, 7, 9))
    writer.finish()
    data = bytearray(out.getvalue())
    file = token_files.TokenFile(pa.BufferReader(bytes(data)))
    data[int(file.offsets[1]) + 9] ^= 1
    file = token_files.TokenFile(pa.BufferReader(bytes(data)))
    assert file.read(2) == struct.pack("<3I", 2, 7, 9)
    with pytest.raises((ValueError, zstandard.ZstdError)):
        file.read(1)


def test_pieces_equal_the_library_and_decode_to_the_text(spark, tokenizers_folder):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(tokenizers_folder, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    found = pieces.encode_pieces(odd_documents(spark), path, verify=True)
    assert found.where("not decoded or decoded is null").count() == 0
    for r in found.select("record", "ids", pieces.decode_pieces(found["ids"], path).alias("back")).collect():
        assert r.ids == library.encode(r.record.text or "")
        assert r.back == (r.record.text or "")
    texts = ["a  b", " x", "\n\n y\n", "<s> </s>", "aaaaaaa", "▁ ▁▁", "x" * 3000]
    assert [i.tolist() for i in pieces.Pieces(path).encode(texts)] == library.encode(texts)


def unigram_model(scores: dict[str, float]) -> bytes:
    """A minimal unigram model file made up for the test: pieces, kind, and no normalising."""
    field = lambda n, value: bytes([n << 3 | 2, len(value)]) + value
    piece = lambda text, score, kind: field(1, field(1, text.encode()) + b"\x15" + struct.pack("<f", score) + bytes([0x18, kind]))
    special = piece("<unk>", 0, 2) + piece("<s>", 0, 3) + piece("</s>", 0, 3)
    normalizer = field(1, b"identity") + b"\x18\x01\x20\x00\x28\x01"
    return special + b"".join(piece(t, s, 1) for t, s in scores.items()) + field(2, b"\x18\x01") + field(3, normalizer)


def test_viterbi_equals_the_library_for_a_unigram_model():
    from sentencepiece import SentencePieceProcessor

    scores = {"▁": -2.5, "a": -3.1, "b": -3.3, "c": -4.2, "ab": -4.9, "▁a": -4.1, "abc": -7.7, "bc": -6.0, "▁ab": -6.6, "cab": -7.05, "ca": -6.1, "é": -5.3, "①": -6.2, "A": -6.3}
    proto = unigram_model(scores)
    library, own = SentencePieceProcessor(model_proto=proto), pieces.Pieces(proto=proto)
    assert not own.merges
    rng = np.random.default_rng(3)
    texts = ["".join(rng.choice(list("abc aé"), rng.integers(1, 25))) for _ in range(300)]
    assert [i.tolist() for i in own.encode(texts)] == library.encode(texts)


def test_token_counts_of_sections(spark, tokenizers_folder):
    path = os.path.join(tokenizers_folder, "byte_bpe_50k.tiktoken")
    encoding, _ = token_counts.load_encoding(path)
    for r in token_counts.count_tokens(odd_documents(spark), path).collect():
        text = r.record.text or ""
        ids = encoding.encode_ordinary(text)
        spans, at = [], 0
        for i in ids:
            size = len(encoding.decode_single_token_bytes(i))
            spans.append((at, at + size))
            at += size
        ends = np.cumsum([len(line.encode()) for line in text.splitlines(True) if line] or [0]) if "\x1c" not in text and "\x00" not in text else None
        assert r.n_tokens == len(ids) == sum(r.section_tokens)
        if ends is not None and "\t" not in text:
            expected = Counter()
            for a, b in spans:
                shares = [max(0, min(b, e) - max(a, s)) for s, e in zip([0, *ends[:-1]], ends)]
                expected[int(np.argmax(shares))] += 1
            assert r.section_tokens == [expected[i] for i in range(len(ends))]


def test_crossing_tokens_go_to_the_section_with_most_bytes():
    counts, crossing = token_counts.attribute(np.array([3, 4, 2]), np.array([0, 4, 8]))
    assert (counts.tolist(), crossing) == ([1, 2, 0], 2)  # the last token ties and goes to the earlier section
    assert token_counts.section_bounds("aé\nb".encode(), None).tolist() == [0, 4]
    assert token_counts.section_bounds("aéb".encode(), [2, 0, None, 2]).tolist() == [0, 3]


def test_shards_are_stable_weighted_and_numbered(spark):
    docs = spark.range(8000).selectExpr("id AS doc_id", "IF(id % 9 = 0, NULL, concat('t', id)) AS text", "'x' AS shard")
    weights = [1.0, 1.0, 2.0, 0.0]
    rows = sharding.assign_shards(docs, weights).collect()
    sizes = Counter(r.shard for r in rows)
    assert sizes[3] == 0 and abs(sizes[2] - 4000) < 250 and abs(sizes[0] - 2000) < 200
    for shard, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    assert all(r.grown_shard in (r.shard, 4) for r in rows)
    again = sharding.assign_shards(docs.repartition(5), [*weights, 1.0]).collect()
    assert {r.record.doc_id: r.shard for r in again} == {r.record.doc_id: r.grown_shard for r in rows}


def test_odd_and_no_documents(spark, scratch, tokenizers_folder):
    rows = sharding.assign_shards(odd_documents(spark), [1.0] * 3).collect()
    assert len(rows) == 24 and len({r.shard for r in rows if r.record.doc_id is None}) == 1
    none = no_documents(spark)
    assert sharding.assign_shards(none, [1.0]).collect() == []
    assert pieces.encode_pieces(none, os.path.join(tokenizers_folder, "piece_bpe_32k.model")).collect() == []
    assert token_counts.count_tokens(none, os.path.join(tokenizers_folder, "byte_bpe_50k.tiktoken")).collect() == []
    token_files.write_token_files(none, f"{scratch}/none", os.path.join(tokenizers_folder, "word_bpe_49k.json"))
    assert token_files.read_token_files(spark, f"{scratch}/none").collect() == []
