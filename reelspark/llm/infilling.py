"""Rearrange texts so that a model learns to fill in their middle.

A text is cut in two places into prefix, middle and suffix, which are written in
another order behind marks: the model then reads what surrounds the middle before
the middle itself. Cuts fall between lines or between characters.

Places are counted in characters or in bytes, which differ only where a text
leaves ASCII. ``CharacterIndex`` therefore records multibyte characters alone: a
place is converted by a search among them, and by plain arithmetic between them.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelspark.llm.scan import slices

#: Marks before prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")


class CharacterIndex:
    """Where the multibyte characters of some UTF-8 bytes stand, and how many
    bytes they take beyond one each."""

    def __init__(self, data: np.ndarray):
        self.bytes = np.flatnonzero(data >= 0xC0)
        lead = data[self.bytes]
        #: Excess bytes of all multibyte characters before each, and of all.
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0), dtype=np.int64)])
        self.characters = self.bytes - self.excess[:-1]

    def to_bytes(self, characters: np.ndarray) -> np.ndarray:
        """Byte offsets of places counted in characters."""
        return characters + self.excess[np.searchsorted(self.characters, characters)]

    def to_characters(self, offsets: np.ndarray) -> np.ndarray:
        """Places counted in characters of byte offsets at which characters start."""
        return offsets - self.excess[np.searchsorted(self.bytes, offsets)]


def cut_places(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray, by_line: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(units of each text, byte offsets of its two cuts, the same in characters)
    for consecutive texts; ``draws`` has two numbers for each text, which choose
    the cuts among the bounds of its units."""
    index = CharacterIndex(data)
    starts, ends = offsets[:-1], offsets[1:]
    if by_line:
        bounds = np.flatnonzero(data == 10) + 1
        first = np.searchsorted(bounds, starts, "right")
        whole = np.searchsorted(bounds, ends, "right") - first
        # What follows the last line break is a line too.
        n = whole + (np.where(whole > 0, np.append(bounds, 0)[first + whole - 1], starts) < ends)
        units = np.sort(draws % (n + 1)[:, None], axis=1)
        inner = np.append(bounds, 0)[np.minimum(first[:, None] + units - 1, len(bounds))]
        places = np.where(units == 0, starts[:, None], np.where(units > whole[:, None], ends[:, None], inner))
    else:
        first = index.to_characters(starts)
        n = index.to_characters(ends) - first
        places = index.to_bytes(first[:, None] + np.sort(draws % (n + 1)[:, None], axis=1))
    return n, places, index.to_characters(places)


def rearrange(texts: pa.Array, forms: pa.Array, draws: np.ndarray, by_line: bool, marks: tuple[str, str, str]) -> pa.Array:
    """Struct of n, prefix_chars, middle_chars and output for each text."""
    before_prefix, before_suffix, before_middle = (m.encode() for m in marks)
    n, prefix, middle, output = [], [], [], []
    for row, end, data, offsets in slices(texts):
        units, places, characters = cut_places(data, offsets, draws[row:end], by_line)
        starts = CharacterIndex(data).to_characters(offsets[:-1])
        n.append(units)
        prefix.append(characters[:, 0] - starts)
        middle.append(characters[:, 1] - characters[:, 0])
        whole = data.tobytes()
        for form, a, b, (cut, again) in zip(forms[row:end].to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist(), places.tolist()):
            if form == "plain":
                output.append(whole[a:b])
            elif form == "psm":
                output.append(b"".join((before_prefix, whole[a:cut], before_suffix, whole[again:b], before_middle, whole[cut:again])))
            else:
                output.append(b"".join((before_suffix, whole[again:b], before_prefix, whole[a:cut], before_middle, whole[cut:again])))
    plain = np.array([form == "plain" for form in forms.to_pylist()], bool)
    join = lambda x: np.concatenate(x) if x else np.zeros(0, np.int64)
    return pa.StructArray.from_arrays(
        [pa.array(join(n), pa.int64()), pa.array(join(prefix), pa.int64(), mask=plain), pa.array(join(middle), pa.int64(), mask=plain), pa.array(output, pa.binary()).cast(pa.string())],
        ["n", "prefix_chars", "middle_chars", "output"],
    )


def check_marks(marks: tuple[str, str, str]) -> None:
    """Fail unless marks can be told apart wherever they stand next to any text
    that holds none of them."""
    for a in marks:
        for b in marks:
            if a != b and a in b or not a or any(a.endswith(b[:k]) for k in range(1, min(len(a), len(b)))):
                raise ValueError(f"the marks {a!r} and {b!r} overlap")
    if len(set(marks)) < 3:
        raise ValueError("three different marks are needed")


def make_infilling(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = "line", share: int = 100, suffix_first: int = 50,
    seed: int = 7, marks: tuple[str, str, str] = MARKS,
) -> DataFrame:
    """One row per document: record, n (lines or characters of its text), form,
    prefix_chars, middle_chars (length in characters), output.

    ``form`` is "psm" (prefix, suffix, middle), "spm" (suffix, prefix, middle) or
    "plain": the text as it is. Of each hundred documents about ``share`` are
    rearranged, and about ``suffix_first`` in a hundred of those begin with the
    suffix. All choices follow from the seed and the id, so reruns agree and
    repeated rows come out alike; rows with a null id share one draw.

    Null and empty texts, and texts that hold a mark, are plain. ``restore`` gives
    the text back.
    """
    if unit not in ("line", "character"):
        raise ValueError(f"unit must be 'line' or 'character', not {unit!r}")
    check_marks(marks)
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs[id_col].cast("string"), F.lit(""))).cast("binary"), 256)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("record"), text.alias("text"), digest.alias("digest"))
    draw = [F.conv(F.substring("digest", 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    marked = F.contains("text", F.lit(marks[0])) | F.contains("text", F.lit(marks[1])) | F.contains("text", F.lit(marks[2]))
    form = (
        F.when((F.col("text") == "") | marked | (draw[2] % 100 >= share), "plain")
        .when(draw[3] % 100 < suffix_first, "spm").otherwise("psm")
    )

    @F.arrow_udf("n long, prefix_chars long, middle_chars long, output string")
    def cut(texts: pa.Array, forms: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        draws = np.stack([x.to_numpy(zero_copy_only=False) for x in (first, second)], axis=1)
        return rearrange(texts, forms, draws, unit == "line", marks)

    rows = rows.select("record", "text", form.alias("form"), draw[0].alias("first"), draw[1].alias("second"))
    found = rows.select("record", "form", cut("text", "form", "first", "second").alias("cut"))
    return found.select("record", "cut.n", "form", "cut.prefix_chars", "cut.middle_chars", "cut.output")


def restore(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text behind an output of ``make_infilling`` and its form."""
    parts = F.split(output, "|".join(map(re.escape, marks)), -1)
    part = lambda i: F.get(parts, F.lit(i))
    return F.when(form == "psm", F.concat(part(1), part(3), part(2))).when(form == "spm", F.concat(part(2), part(3), part(1))).otherwise(output)
