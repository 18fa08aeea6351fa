"""Joins whose strategy follows the measured size of a side.

A dimension is broadcast only after a count shows it is below a bound; otherwise the
planner (with adaptive execution) picks a shuffled join and splits skewed partitions.
Tables of a promised fixed size (such as the 25 countries) are still counted, so a
larger input than promised degrades to a shuffle instead of failing executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest row count broadcast by :func:`sized_broadcast` unless the caller says otherwise.
DEFAULT_BROADCAST_ROWS = 2_000_000


def sized_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows, else unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lookup_or_default(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                      value: str, default) -> DataFrame:
    """Left join ``dim.value`` onto ``fact``; rows without a matching key get ``default``.

    A matching row whose value is null keeps the null.  ``dim_key`` must be unique.
    """
    d = dim.select(F.col(dim_key).alias("_lk"), F.col(value).alias("_lv"))
    joined = fact.join(d, fact[fact_key] == d["_lk"], "left")
    return joined.withColumn(
        value, F.when(F.col("_lk").isNull(), F.lit(default)).otherwise(F.col("_lv"))
    ).drop("_lk", "_lv")


def hot_keys(counts: DataFrame, key: str, n: str) -> DataFrame:
    """``(key, parts)`` for the keys that hold more rows than an average shuffle partition.

    ``counts`` has one row per key with its number of rows in ``n``.  With P shuffle
    partitions fewer than P keys can be that large, so the result is always small; ``parts``
    is the number of partitions that a key's rows would fill.
    """
    partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = (counts.agg(F.sum(n)).first()[0] or 0) / partitions
    return counts.where(F.col(n) > F.lit(share)).select(
        key, F.ceil(F.col(n) / F.lit(max(share, 1e-9))).cast("int").alias("parts")
    )


def split_join(rows: DataFrame, lookup: DataFrame, key: str, spread: str, hot: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``lookup``, which has one row per ``key``, without a task that gets
    all rows of a hot key: those are dealt over ``parts`` tasks by a hash of column
    ``spread``, and the key's lookup row is copied to each of them."""
    few = F.broadcast(hot.select(F.col(key).alias("_hot"), "parts"))
    parts = F.coalesce("parts", F.lit(1))

    def dealt(df: DataFrame, part: Column) -> DataFrame:
        return df.join(few, df[key] == F.col("_hot"), "left").withColumn("_part", part).drop("_hot", "parts")

    left = dealt(rows, F.pmod(F.xxhash64(spread), parts).cast("int"))
    right = dealt(lookup, F.explode(F.sequence(F.lit(0), parts - 1)))
    return left.join(right, [key, "_part"], how).drop("_part")
