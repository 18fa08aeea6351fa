"""Dates held as text.

The order tables deliver dates as strings that are normally ``YYYY-MM-DD`` but can carry
surrounding blanks, a time part, only a month, or nothing.  These expressions give every
job the same reading of them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters removed from both ends of a date text.
WHITE_SPACE = " \t\r\n"

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """The text with surrounding white space removed."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def _strict_day(text: Column) -> Column:
    return F.when(text.rlike(_ISO_DAY), text.try_cast("date"))


def day_of(c) -> Column:
    """Calendar day of a date text: the first 10 characters after trimming, when they
    form a valid ``YYYY-MM-DD`` date; otherwise null."""
    return _strict_day(F.substring(trimmed(c), 1, 10))


def month_of(c) -> Column:
    """``YYYY-MM`` month of a date text by its length alone: the first 7 characters of the
    trimmed text when it has at least 7, else ``0000-00`` (also for null)."""
    t = trimmed(c)
    return F.when(F.length(t) >= 7, F.substring(t, 1, 7)).otherwise(F.lit("0000-00"))


def date_kind(c) -> Column:
    """Classify a date text: null, date, padded, timed, month or other."""
    raw = _col(c)
    t = trimmed(raw)
    return (
        F.when(raw.isNull(), "null")
        .when(_strict_day(raw).isNotNull(), "date")
        .when(_strict_day(t).isNotNull(), "padded")
        .when((F.length(t) > 10) & _strict_day(F.substring(t, 1, 10)).isNotNull(), "timed")
        .when(t.rlike(r"^[0-9]{4}-[0-9]{2}$"), "month")
        .otherwise("other")
    )
