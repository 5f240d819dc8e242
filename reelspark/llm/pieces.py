"""Encode texts with a SentencePiece vocabulary, and decode them again.

Words are segmented in numpy, many at a time, and each distinct word once. The
vocabulary's kind decides how:

* unigram: Viterbi. Words of equal length advance together; the hashes of all
  substrings ending at a place probe the sorted hashes of the pieces, and the best
  score and its backpointer are kept for every word.
* byte-pair encoding: a best-scoring path is not what such a vocabulary defines.
  All words merge their best pair of adjacent pieces together, round by round,
  with pairs looked up in a sorted table.

Either way the ids equal those of the sentencepiece library.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelspark.llm.scan import mix

#: Words segmented together, and words that a Python worker remembers.
TOGETHER, REMEMBERED = 20_000, 200_000

#: Texts whose new words are looked for together.
TEXTS = 500

CHARS = 0x110000


class Pieces:
    """A SentencePiece model: its pieces, scores and special symbols."""

    def __init__(self, path: str | None = None, proto: bytes | None = None):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path) if path else SentencePieceProcessor(model_proto=proto)
        if model.encode("A  é① ", out_type=str) and model.decode(model.encode("A  é① ")) != "A  é① ":
            raise ValueError("the model rewrites texts; only models that keep them as they are can be read")
        self.size = model.get_piece_size()
        self.texts = [model.id_to_piece(i).replace("▁", " ") for i in range(self.size)]
        self.scores = np.array([model.get_score(i) for i in range(self.size)], np.float64)
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(self.size)]
        self.bytes = {int(t[3:5], 16): i for i, t in enumerate(self.texts) if model.is_byte(i)}
        self.unknown = model.unk_id()
        self.normal = {t: i for i, t in enumerate(self.texts) if not special[i] and not model.is_byte(i)}
        ranks = self.scores[[i for t, i in self.normal.items() if len(t) > 1]]
        self.merges = len(ranks) > 1 and bool(np.median(np.diff(ranks)) == -1)  # byte-pair encodings score longer pieces by their rank
        self.surface = [b"" if special[i] else t.encode() for i, t in enumerate(self.texts)]
        for byte, i in self.bytes.items():
            self.surface[i] = bytes([byte])
        self.known: dict[str, bytes] = {"": b""}
        self.lines = not any("\n" in t for t in self.normal)
        if any(re.search("[^ ] ", t) for t in self.normal):
            raise ValueError("the model has pieces that reach across words")

    @cached_property
    def char_ids(self) -> np.ndarray:
        """Piece of each character, or less than 0: the character, negated."""
        ids = -np.arange(CHARS, dtype=np.int64) - 1
        for text, i in self.normal.items():
            if len(text) == 1:
                ids[ord(text)] = i
        return ids

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted keys of the pairs of pieces that merge, and the pieces they make."""
        found = {}
        for text, i in self.normal.items():
            for k in range(1, len(text)):
                if text[:k] in self.normal and text[k:] in self.normal:
                    found[self.normal[text[:k]] * self.size + self.normal[text[k:]]] = i
        keys = np.array(sorted(found), np.int64)
        return keys, np.array([found[k] for k in keys.tolist()], np.int64)

    @cached_property
    def hashed(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Sorted hashes of the pieces, their ids, and the length of the longest."""
        texts = list(self.normal)
        keys = np.array([substring_hashes(np.array([[ord(c) for c in t]], np.uint64))[-1][0, 0] for t in texts], np.uint64)
        by = np.argsort(keys)
        return keys[by], np.array(list(self.normal.values()))[by], max(map(len, texts))

    def merge(self, words: Sequence[str]) -> list[np.ndarray]:
        """Segment words by merging their best pairs."""
        keys, made = self.pairs
        symbols = self.char_ids[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done = []
        while len(symbols):
            left, right = symbols[:-1], symbols[1:]
            key = np.where((word[:-1] == word[1:]) & (left >= 0) & (right >= 0), left * self.size + right, -1)
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            piece = np.append(np.where(keys[at] == key, made[at], -1), -1)
            score = np.where(piece >= 0, self.scores[piece], -np.inf)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(first, append=len(word))
            best = np.maximum.reduceat(score, first)
            chosen = (score == np.repeat(best, sizes)) & (piece >= 0)
            # Of pairs that overlap, the leftmost merges: every other one of a run.
            start = np.flatnonzero(chosen & ~np.append(False, chosen[:-1]))
            place = np.flatnonzero(chosen)
            run = start[np.searchsorted(start, place, "right") - 1]
            place = place[(place - run) % 2 == 0]
            symbols = symbols.copy()
            symbols[place] = piece[place]
            keep = np.ones(len(symbols), bool)
            keep[place + 1] = False
            over = np.repeat(best == -np.inf, sizes)
            done.append((word[over], symbols[over]))
            keep &= ~over
            symbols, word = symbols[keep], word[keep]
        return self.split(done, len(words))

    def viterbi(self, words: Sequence[str]) -> list[np.ndarray]:
        """Segment words into the pieces with the largest sum of scores."""
        keys, ids, longest = self.hashed
        sizes = np.array([len(w) for w in words])
        lost = self.scores[list(self.normal.values())].min() - 10
        done = []
        for size in np.unique(sizes[sizes > 0]):
            same = np.flatnonzero(sizes == size)
            chars = np.frombuffer("".join(words[i] for i in same).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, size)
            hashes = substring_hashes(chars.astype(np.uint64), longest)
            best = np.full((len(same), size + 1), -np.inf)
            best[:, 0] = 0
            back, piece = np.zeros((2, len(same), size + 1), np.int64)
            for end in range(1, size + 1):
                for length in range(1, min(longest, end) + 1):
                    own = hashes[length - 1][:, end - length]
                    at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
                    found = keys[at] == own
                    if length == 1:
                        score = np.where(found, self.scores[ids[at]], lost)
                        symbol = np.where(found, ids[at], -chars[:, end - 1].astype(np.int64) - 1)
                    else:
                        score, symbol = np.where(found, self.scores[ids[at]], -np.inf), ids[at]
                    score = best[:, end - length] + score
                    better = score > best[:, end]
                    best[better, end], back[better, end], piece[better, end] = score[better], end - length, symbol[better]
            at, row, path = np.full(len(same), size), np.arange(len(same)), []
            while len(row):
                path.append((same[row], piece[row, at]))
                at = back[row, at]
                row, at = row[at > 0], at[at > 0]
            done += path[::-1]
        return self.split(done, len(words))

    def split(self, found: Iterable[tuple[np.ndarray, np.ndarray]], n: int) -> list[np.ndarray]:
        """Ids of each of ``n`` words from runs of (word, symbol); characters that
        aren't pieces become their bytes, or else the unknown symbol."""
        found = list(found)
        word, symbol = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
        by = np.argsort(word, kind="stable")
        word, symbol = word[by], symbol[by]
        parts = np.split(symbol.astype(np.int32), np.searchsorted(word, np.arange(1, n)))
        for i in np.unique(word[symbol < 0]).tolist():
            ids = []
            for s in parts[i].tolist():
                ids += [s] if s >= 0 else [self.bytes.get(b, self.unknown) for b in chr(-s - 1).encode("utf-8", "surrogatepass")] if self.bytes else [self.unknown]
            parts[i] = np.array(ids, np.int32)
        return parts

    def words(self, text: str) -> Iterator[str]:
        """Parts of a text that no piece reaches across: words with the spaces before them, and line breaks."""
        for n, line in enumerate((" " + text).replace("▁", " ").split("\n") if self.lines else [" " + text.replace("▁", " ")]):
            if n:
                yield "\n"
            yield from re.findall(" *[^ ]+| +", line) if "  " in line or not self.lines else line.replace(" ", "\n ").split("\n")

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text."""
        segment = self.merge if self.merges else self.viterbi
        texts = iter(texts)
        while some := list(islice(texts, TEXTS)):
            split = [list(self.words(text)) if text else [] for text in some]
            new = [w for w in set().union(*split) if w not in self.known]
            fresh = {}
            for k in range(0, len(new), TOGETHER):
                fresh.update(zip(new[k : k + TOGETHER], (ids.tobytes() for ids in segment(new[k : k + TOGETHER]))))
            # Frequent words come early, so the first ones are those worth keeping.
            if len(self.known) < REMEMBERED:
                self.known |= fresh
                fresh = {}
            for words in split:
                yield np.frombuffer(b"".join([fresh[w] if w in fresh else self.known[w] for w in words]), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """Text of some ids, without the space that encoding puts first."""
        return b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def substring_hashes(chars: np.ndarray, longest: int | None = None) -> list[np.ndarray]:
    """For each length from 1: hashes of the substrings at each place of each row."""
    out, last = [], np.zeros_like(chars)
    for length in range(1, min(longest or chars.shape[1], chars.shape[1]) + 1):
        last = mix(last[:, : chars.shape[1] - length + 1] * np.uint64(1099511628211) + chars[:, length - 1 :] + np.uint64(1))
        out.append(last)
    return out


def encode_pieces(docs: DataFrame, model: str, text_col: str = "text", verify: bool = False) -> DataFrame:
    """One row per document: record, ids (of the SentencePiece model at path ``model``).

    Null and empty texts have no ids. With ``verify`` the ids are decoded again where
    they are made, and ``decoded`` says whether that gives the text back.
    """

    @F.arrow_udf("ids array<int>, decoded boolean")
    def encode(texts: pa.Array) -> pa.Array:
        pieces, ids, decoded = loaded(model), [], []
        for k in range(0, len(texts), TEXTS):
            some = [text or "" for text in texts[k : k + TEXTS].to_pylist()]
            for text, own in zip(some, pieces.encode(some)):
                ids.append(own)
                decoded.append(pieces.decode(own.tolist()) == text.replace("▁", " ") if verify else None)
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        flat = pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets), flat), pa.array(decoded, pa.bool_())], ["ids", "decoded"])

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("record"), encode(docs[text_col].cast("string")).alias("found"))
    return rows.select("record", "found.ids", *(["found.decoded"] if verify else []))


def decode_pieces(ids: Column, model: str) -> Column:
    """Text of an array of ids. Encoding and decoding keeps every text as it is,
    but that the character U+2581, which stands for a space in pieces, becomes one."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        pieces, flat, offsets = loaded(model), ids.flatten().to_numpy(), [0, *np.cumsum(ids.value_lengths().fill_null(0))]
        return pa.array([pieces.decode(flat[a:b].tolist()) for a, b in zip(offsets[:-1], offsets[1:])], pa.string())

    return decode(ids)


@lru_cache(maxsize=1)
def loaded(path: str) -> Pieces:
    """The model, kept by each Python worker between batches."""
    return Pieces(path)
