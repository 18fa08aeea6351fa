"""Line-item feed files: TPC-H ``.tbl`` text lines with a trailing separator.

A feed line is valid when, after removing one trailing carriage return, it has exactly
16 ``|``-separated fields followed by a trailing ``|``; fields 1-4 are integers, fields
5-8 decimal numbers and fields 11-13 ``YYYY-MM-DD`` calendar dates.  The other fields are
taken as text, unchanged.  Each invalid non-empty line gets one reason, checked in this
order: ``fields``, ``number``, ``date``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.sources.tables import ORDER_LINE_COLUMNS, SCHEMAS

FEED_COLUMNS = ORDER_LINE_COLUMNS[:16]
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_INTS = range(0, 4)
_NUMS = range(4, 8)
_DATES = range(10, 13)


def _types():
    return {f.name: f.dataType for f in SCHEMAS["order_lines"].fields}


def _field(i: int) -> Column:
    return F.get(F.col("_f"), i)


def _all_of(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def parse_feed(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """``lines`` with ``_reason`` (null when valid, else fields/number/date), ``_empty`` and
    the 16 typed order-line columns (null unless the line is valid)."""
    types = _types()
    body = F.regexp_replace(F.col(line), "\r$", "")
    t = lines.withColumn("_f", F.split(body, r"\|", -1)).withColumn("_empty", body == "")
    shape = (F.size("_f") == 17) & (_field(16) == "")
    ints = [_field(i).rlike(_INTEGER) & _field(i).try_cast(types[FEED_COLUMNS[i]]).isNotNull() for i in _INTS]
    nums = [_field(i).rlike(_DECIMAL) & _field(i).try_cast("double").isNotNull() for i in _NUMS]
    days = [_field(i).rlike(_DAY) & F.try_to_date(_field(i), "yyyy-MM-dd").isNotNull() for i in _DATES]
    reason = (
        F.when(~shape, F.lit("fields"))
        .when(~_all_of(ints + nums), F.lit("number"))
        .when(~_all_of(days), F.lit("date"))
    )
    t = t.withColumn("_reason", reason)
    typed = []
    for i, name in enumerate(FEED_COLUMNS):
        v = _field(i)
        if i in _INTS or i in _NUMS:
            v = v.try_cast(types[name])
        typed.append(F.when(F.col("_reason").isNull(), v).alias(name))
    return t.select(*(keep or []), F.col(line), "_empty", "_reason", *typed)


def feed_rows(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Typed rows of the valid lines (repeats kept), plus ``keep`` columns."""
    p = parse_feed(lines, line, keep)
    return p.where(~F.col("_empty") & F.col("_reason").isNull()).select(*FEED_COLUMNS, *(keep or []))


def feed_rejects(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Non-empty invalid lines as stored, with ``reason``, plus ``keep`` columns."""
    p = parse_feed(lines, line, keep)
    return p.where(~F.col("_empty") & F.col("_reason").isNotNull()).select(
        *(keep or []), F.col(line), F.col("_reason").alias("reason")
    )


def feed_day(feed_file: Column) -> Column:
    """Midnight of the arrival day named in ``feed/YYYY-MM-DD.tbl``."""
    day = F.regexp_extract(feed_file, r"([0-9]{4}-[0-9]{2}-[0-9]{2})\.tbl$", 1)
    return F.try_to_timestamp(F.when(day != "", day), F.lit("yyyy-MM-dd")).cast("timestamp_ntz")
