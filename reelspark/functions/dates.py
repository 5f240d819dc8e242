"""Strict day-month-year release dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day of one or two digits, an English three-letter month and a four-digit year.
RELEASE_DATE_SHAPE = r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$"
RELEASE_DATE_FORMAT = "d-MMM-yyyy"


def is_release_date(text: Column) -> Column:
    """True for a date of that shape that exists, null for null text."""
    return text.rlike(RELEASE_DATE_SHAPE) & F.try_to_date(text, RELEASE_DATE_FORMAT).isNotNull()


def is_bad_date(text: Column) -> Column:
    """True for text on which :func:`release_year` would fail."""
    return F.coalesce((text != "") & ~is_release_date(text), F.lit(False))


def release_year(release_date: Column) -> Column:
    """Year of a ``d-MMM-yyyy`` date such as ``4-Feb-1971`` or ``04-feb-1971``.

    Null and empty text give null. Any other text that is not such a date,
    including impossible dates like ``31-Feb-2000``, fails the job with an
    error naming the value instead of being silently nulled.
    """
    parsed = F.try_to_date(release_date, RELEASE_DATE_FORMAT)
    failure = F.raise_error(F.concat(F.lit("unparsable release_date: '"), release_date, F.lit("'")))
    return (
        F.when(release_date.isNull() | (release_date == ""), F.lit(None).cast("bigint"))
        .when(is_release_date(release_date), F.year(parsed).cast("bigint"))
        .otherwise(failure.cast("bigint"))
    )
