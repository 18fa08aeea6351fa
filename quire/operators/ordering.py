"""Global positions and seeded orders without funnelling rows through one task.

``with_positions`` numbers the rows of a globally sorted DataFrame 1..n: a row's position is
the number of rows in earlier partitions plus its index in its own.  The sorted rows are
written once to the checkpoint folder and both numbers come from what was written, because a
sort that is planned twice may cut its ranges differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import scratch_path

_LOCAL_BITS = 33


def sorted_once(df: DataFrame, order: list[Column]) -> DataFrame:
    """The written rows of ``df`` in ``order``, with ``_rid`` (ascending) and ``_part``."""
    path = scratch_path(df.sparkSession, "sorted")
    df.sort(*order).withColumn("_rid", F.monotonically_increasing_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path).withColumn("_part", F.shiftright("_rid", _LOCAL_BITS))


def with_positions(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Add a 1-based ``name`` column giving each row's rank in ``order``.

    Rows equal on every sort key get consecutive positions in unspecified order; every
    position from 1 to the row count occurs exactly once.
    """
    tagged = sorted_once(df, order)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # one row per partition: a bounded table, safe to number in a single window
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"),
    )
    local = F.col("_rid") - F.shiftleft(F.col("_part"), _LOCAL_BITS)
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.coalesce(F.col("_before"), F.lit(0)) + local + 1).cast("long")
    )
    return out.drop("_rid", "_part", "_before")


def seeded_order_key(seed: int, key) -> Column:
    """Lower-case hex MD5 of ``"<seed>:<key>"``: a reproducible random order."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{int(seed)}:"), k))


def running_sums(df: DataFrame, order: list[Column], cols: list[str]) -> DataFrame:
    """Add ``_cum_<c>``: the sum of ``c`` over all rows up to and including this one in
    ``order``.

    Partition totals are added as offsets, and the running sum inside a partition is a
    window over that partition alone, so no step gathers all rows in one task.
    """
    tagged = sorted_once(df, order)
    totals = tagged.groupBy("_part").agg(*[F.sum(c).alias(c) for c in cols])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *[F.sum(c).over(before).alias(f"_off_{c}") for c in cols])
    inside = Window.partitionBy("_part").orderBy("_rid").rowsBetween(Window.unboundedPreceding, 0)
    out = tagged.join(F.broadcast(offsets), "_part").select(
        *df.columns,
        *[(F.coalesce(F.col(f"_off_{c}"), F.lit(0)) + F.sum(c).over(inside)).alias(f"_cum_{c}") for c in cols],
    )
    return out
