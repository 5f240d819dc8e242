"""Count the tokens of each section of a document.

A document is encoded once and whole, since a section encoded alone can split
differently at its ends. The byte lengths of the tokens give each token's span in
the text, and spans are matched with sections by search in their sorted bounds. A
token that reaches over a bound belongs to the section with most of its bytes, to
the earlier one if they have as many.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How byte-level byte-pair encodings of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def load_encoding(path: str):
    """The tokenizer of a rank file, and the byte length of each of its tokens."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


def attribute(lengths: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, int]:
    """(tokens of each section, tokens that cross a bound) for tokens of the given
    byte lengths and sections that start at the sorted ``bounds``, the first at 0."""
    ends = np.cumsum(lengths)
    starts = ends - lengths
    first, last = (np.searchsorted(bounds, at, "right") - 1 for at in (starts, ends - 1))
    owner = first.copy()
    crossing = np.flatnonzero(last > first)
    for i in crossing.tolist():
        inner = np.clip(bounds[first[i] : last[i] + 2], starts[i], ends[i])
        inner = np.append(inner, ends[i]) if last[i] + 1 == len(bounds) else inner
        owner[i] += int(np.argmax(np.diff(inner)))
    return np.bincount(owner, minlength=len(bounds)), len(crossing)


def section_bounds(text: bytes, starts: list[int] | None) -> np.ndarray:
    """Byte offsets at which the sections of a text start: at the given characters,
    or else at every line."""
    data = np.frombuffer(text, np.uint8)
    if starts is None:
        found = np.flatnonzero(data[:-1] == 10) + 1 if len(data) else np.zeros(0, np.int64)
    else:
        chars = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        found = chars[np.clip(np.array(sorted(set(s for s in starts if s)), np.int64), 0, len(chars) - 1)]
    return np.concatenate([[0], found[found > 0]]).astype(np.int64)


def count_tokens(docs: DataFrame, ranks: str, text_col: str = "text", starts: Column | None = None) -> DataFrame:
    """One row per document: record, n_tokens, section_tokens (tokens of each
    section, in order), n_crossing (tokens that cross a bound of sections).

    ``ranks`` is the path of a rank file. ``starts`` has the characters at which
    sections start, as an array of integers; the first section starts at 0 anyway.
    Without it, or where it is null, every line is a section with its line break.
    Null and empty texts have one section without tokens.
    """

    @F.arrow_udf("n_tokens long, section_tokens array<int>, n_crossing long")
    def count(texts: pa.Array, starts: pa.Array) -> pa.Array:
        encoding, sizes = load_encoding(ranks)
        total, sections, crossing = [], [], []
        for text, at in zip(texts.to_pylist(), starts.to_pylist()):
            lengths = sizes[encoding.encode_ordinary(text)] if text else np.zeros(0, np.int64)
            counts, crossed = attribute(lengths, section_bounds((text or "").encode(), at))
            total.append(len(lengths))
            sections.append(counts.astype(np.int32))
            crossing.append(crossed)
        return pa.StructArray.from_arrays([pa.array(total, pa.int64()), pa.array(sections, pa.list_(pa.int32())), pa.array(crossing, pa.int64())], ["n_tokens", "section_tokens", "n_crossing"])

    starts = F.lit(None).cast("array<int>") if starts is None else starts.cast("array<int>")
    record = F.struct(*[docs[c] for c in docs.columns]).alias("record")
    return docs.select(record, count(docs[text_col].cast("string"), starts).alias("counts")).select("record", "counts.*")
