"""How many intervals are open at each moment, by a sweep over their ends.

An interval adds one where it starts and takes one away where it ends.  Changes at the same
moment are added up first; the running sum over the sorted moments is the number open, with the
totals of earlier ranges carried into later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.ordering import running_sums


def open_counts(intervals: DataFrame, start: str, end: str, also_at: DataFrame | None = None) -> DataFrame:
    """``(at, open)`` for every moment at which an interval starts or ends.

    Intervals hold their start but not their end; those with a null end or without length never
    open.  ``also_at`` lists further moments (column ``at``) to report.
    """
    real = intervals.where(F.col(start) < F.col(end))
    changes = real.select(F.col(start).alias("at"), F.lit(1).alias("change")).unionByName(
        real.select(F.col(end).alias("at"), F.lit(-1).alias("change"))
    )
    if also_at is not None:
        changes = changes.unionByName(also_at.select("at", F.lit(0).alias("change")))
    moments = changes.groupBy("at").agg(F.sum("change").alias("change"))
    return running_sums(moments, [F.col("at")], ["change"]).select("at", F.col("_cum_change").alias("open"))
