"""As-of join: each row with the latest earlier row of another table.

Both tables are merged into one, sorted by key and time, and cut into ranges of about equal
size, so the rows of a very active key fill as many tasks as they need.  Within a range the
latest value is carried forward by a window; the value that is current at the end of each range
is carried into the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.ordering import sorted_once


def latest_before(left: DataFrame, right: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """``left`` with column ``value`` of the latest ``right`` row of the same key whose time is
    strictly smaller; null without one, or where the key or time of ``left`` is null.

    ``value`` must not be null; of several at the same time the greatest counts.
    """
    sides = left.select(
        F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(0).alias("_side"), F.struct(*left.columns).alias("_row")
    ).unionByName(
        right.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
            F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(1).alias("_side"), F.col(value).alias("_value")
        ),
        allowMissingColumns=True,
    )
    # at the same time, rows of the left side come first and so miss the right side's
    merged = sorted_once(sides, [F.col(c) for c in ("_key", "_time", "_side", "_value")])

    def latest(part: Column | str, order: str) -> Column:
        return F.last("_value", ignorenulls=True).over(
            Window.partitionBy(part, "_key").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        )

    # one row for each range: its first and last key, and the last key's latest value
    last_key = F.max(F.struct("_rid", "_key"))["_key"]
    ends = merged.groupBy("_part").agg(F.min(F.struct("_rid", "_key"))["_key"].alias("_first"), last_key.alias("_key"))
    tails = merged.where("_side = 1").groupBy("_part", "_key").agg(F.max_by("_value", "_rid").alias("_value"))
    ends = ends.join(tails, ["_part", "_key"], "left").withColumn("_value", latest(F.lit(0), "_part"))
    before = Window.orderBy("_part")
    carried = ends.select(
        "_part", F.col("_first").alias("_key"),
        F.when(F.lag("_key").over(before) == F.col("_first"), F.lag("_value").over(before)).alias("_carried"),
    ).where("_carried is not null")

    found = merged.withColumn("_value", latest("_part", "_rid")).where("_side = 0")
    found = found.join(F.broadcast(carried), ["_part", "_key"], "left")
    known = F.col("_key").isNotNull() & F.col("_time").isNotNull()
    return found.select("_row.*", F.when(known, F.coalesce("_value", "_carried")).alias(value))
