"""Fewest links from sets of sources to every node that they reach.

The search goes one link further each round, for all sets at once.  A round joins only the
nodes that the last one found to their links, and keeps those that their set had not reached
before.  Every round is written to the checkpoint folder, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import scratch_path


def link_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """``(set_id, node, hops)`` along ``edges(src, dst)`` from ``sources(set_id, node)``, whose
    nodes have 0 hops.  There are as many rounds as the longest distance."""
    spark = edges.sparkSession
    state = scratch_path(spark, "distances")
    edges.where("src <> dst").select("src", "dst").distinct().write.parquet(f"{state}/links")
    links = spark.read.parquet(f"{state}/links")
    found, rounds = sources.select("set_id", "node").distinct(), []
    while True:
        rounds.append(f"{state}/hops-{len(rounds)}")
        found.withColumn("hops", F.lit(len(rounds) - 1)).write.parquet(rounds[-1])
        last = spark.read.parquet(rounds[-1])
        reached = spark.read.parquet(*rounds)
        if last.isEmpty():
            return reached
        onward = last.join(links, F.col("node") == F.col("src")).select("set_id", F.col("dst").alias("node")).distinct()
        found = onward.join(reached, ["set_id", "node"], "left_anti")
