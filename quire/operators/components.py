"""Connected components of a link table by randomised contraction.

Each round every node picks, among itself and its neighbours, the one with the smallest hash
under that round's seed, and the links are rewritten to those picks.  Links inside a pick
vanish and repeats are merged, so the table shrinks by a constant factor a round whatever
the shape of the graph (long chains included).  The picks of all rounds, followed from the
last to the first, give each node its component.  Every round is written to the checkpoint
folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.joins import hot_keys, split_join
from quire.session import scratch_path


def _ranked(node: str, k: int) -> Column:
    return F.struct(F.xxhash64(F.lit(k), node).alias("hash"), F.col(node).alias("id"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``.

    Links have no direction; a link with a null end is ignored and a node linked only to
    itself is its own component.  ``component`` is the smallest node of the component.
    """
    spark = links.sparkSession
    state = scratch_path(spark, "components")
    ends = links.select(F.col("a").alias("v"), F.col("b").alias("w")).where("v is not null and w is not null")
    both = ends.unionByName(ends.select(F.col("w").alias("v"), F.col("v").alias("w"))).distinct()
    both.write.parquet(f"{state}/links-0")
    current, picks, k = spark.read.parquet(f"{state}/links-0"), [], 0
    while not current.isEmpty():
        best = current.groupBy("v").agg(F.min(_ranked("w", k)).alias("near"), F.count(F.lit(1)).alias("n"))
        best.select("v", F.least(_ranked("v", k), "near")["id"].alias("pick"), "n").write.parquet(f"{state}/picks-{k}")
        pick = spark.read.parquet(f"{state}/picks-{k}")
        picks.append(pick.select("v", "pick"))
        hot = hot_keys(pick, "v", "n")
        half = split_join(current, pick.select("v", "pick"), "v", "w", hot).select(
            F.col("pick").alias("a"), F.col("w").alias("v")
        )
        moved = split_join(half, pick.select("v", "pick"), "v", "a", hot).select(
            F.col("a").alias("v"), F.col("pick").alias("w")
        )
        k += 1
        moved.where("v <> w").distinct().write.parquet(f"{state}/links-{k}")
        current = spark.read.parquet(f"{state}/links-{k}")
    if not picks:
        return current.select(F.col("v").alias("node"), F.col("w").alias("component"))
    label = picks[-1]
    for earlier in reversed(picks[:-1]):
        later = label.select(F.col("v").alias("pick"), F.col("pick").alias("last"))
        label = earlier.join(later, "pick", "left").select("v", F.coalesce("last", "pick").alias("pick"))
    label.write.parquet(f"{state}/labels")
    label = spark.read.parquet(f"{state}/labels")
    least = label.groupBy("pick").agg(F.min("v").alias("component"), F.count(F.lit(1)).alias("n"))
    return split_join(label, least.select("pick", "component"), "pick", "v", hot_keys(least, "pick", "n")).select(
        F.col("v").alias("node"), "component"
    )
