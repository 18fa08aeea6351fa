"""Sums over moving time frames, with the days of a busy key spread over several tasks.

A window function puts all rows of a key into one task.  Here the calendar is cut into spans
and each row also goes to the following span if a frame there can reach back to it, so a task
holds one span of a key and what overlaps it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days of a span; frames should be shorter, so that few rows are copied.
SPAN_DAYS = 360


def moving_sums(days: DataFrame, key: str, day: str, amount: str, frames: dict[str, tuple[int, int]],
                span_days: int = SPAN_DAYS) -> DataFrame:
    """``days`` (columns ``key``, ``day``, ``amount``) with a column for each frame.

    ``frames`` names the first and last day of a frame, counted back from the row's own day:
    ``(29, 0)`` is the day itself and the 29 before it.  Frames without rows sum to null.
    """
    reach = max(first for first, _ in frames.values())
    number = F.unix_date(day)
    spans = F.sequence(F.floor(number / span_days), F.floor((number + reach) / span_days))
    copied = days.withColumn("_day", number).withColumn("_span", F.explode(spans))
    order = Window.partitionBy(key, "_span").orderBy("_day")
    sums = copied.select("*", *[F.sum(amount).over(order.rangeBetween(-a, -b)).alias(name) for name, (a, b) in frames.items()])
    return sums.where(F.col("_span") == F.floor(F.col("_day") / span_days)).drop("_day", "_span")
