"""Genre expressions: flags to a tag string, tag string to a list, list to indicators.

All of them are native Spark expressions, so they run inside whole-stage
codegen and are best applied to the movie catalogue before it is joined to
the (much larger) ratings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelspark.config import GENRE_COLUMN_OF, GENRE_TAG_ORDER, GENRE_VOCABULARY


def tags_string(prefix: str = "") -> Column:
    """Pipe-joined names of the genre flags equal to 1, in configured tag order.

    A flag of any other value contributes nothing; a movie without flags gets
    the empty string (``array_join`` skips the nulls of unset flags).
    """
    names = [
        F.when(F.col(prefix + GENRE_COLUMN_OF[name]) == 1, F.lit(name))
        for name in GENRE_TAG_ORDER
    ]
    return F.array_join(F.array(*names), "|")


def split_tags(tags: Column) -> Column:
    """Split a tag string at every literal ``|``, keeping empty pieces."""
    return F.split(tags, r"\|", -1)


def genre_indicators(tags: Column, as_double: bool = True) -> Column:
    """One entry per vocabulary genre: 1 when ``tags`` holds that exact name.

    Repeats count once, unknown names are ignored and a null list gives zeros
    (``array_contains`` yields null, which falls to the zero branch).
    """
    one, zero = (F.lit(1.0), F.lit(0.0)) if as_double else (F.lit(1).cast("bigint"), F.lit(0).cast("bigint"))
    return F.array(*[
        F.when(F.array_contains(tags, name), one).otherwise(zero) for name in GENRE_VOCABULARY
    ])


def genre_bits_from_flags(prefix: str = "") -> Column:
    """The genre flags equal to 1 packed into one BIGINT, bit i standing for
    vocabulary genre i: a compact, hashable form of the 19 indicators."""
    bits = F.lit(0).cast("bigint")
    for i, name in enumerate(GENRE_VOCABULARY):
        bits = bits + F.when(F.col(prefix + GENRE_COLUMN_OF[name]) == 1, F.lit(1 << i)).otherwise(F.lit(0))
    return bits.cast("bigint")


def genre_bits_from_tags(tags: Column) -> Column:
    """Vocabulary genres present in ``tags`` packed into one BIGINT (repeats
    count once, unknown names and a null list contribute nothing)."""
    bits = F.lit(0).cast("bigint")
    for i, name in enumerate(GENRE_VOCABULARY):
        bits = bits + F.when(F.array_contains(tags, name), F.lit(1 << i)).otherwise(F.lit(0))
    return bits.cast("bigint")


def genre_bits_to_indicators(bits: Column) -> Column:
    """The 19 0.0/1.0 genre indicators of a packed BIGINT."""
    return F.array(*[
        F.shiftright(bits, i).bitwiseAND(F.lit(1)).cast("double") for i in range(len(GENRE_VOCABULARY))
    ])
