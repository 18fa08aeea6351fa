"""Monte Carlo PageRank: simulated random walks as DataFrame steps.

``walkers`` walks start on every vertex.  At each step a walk continues with probability
``d``; from a vertex with out-links it follows one of them uniformly at random, from a
dead end it jumps to a uniformly random vertex, and a walk that reaches a node outside
the vertex set ends (that rank is lost, as in the exact rounds).  With W walks in all,

    rank(v) ~= (1 - d) * visits(v) / W

is an unbiased estimate of the fixed point of the exact update, because the expected
number of visits to v of a walk started uniformly is sum_k (d B)^k (1/N) at v.

Walks that stand on the same vertex are alike, so a step keeps one row per vertex with their
number.  They are dealt over the vertex's links in turn, from a random first link on: each walk
follows every link with the same chance, and walks that leave together spread evenly, which
makes the estimate steadier than separate choices.  Every random choice is a hash of (seed, node,
step), so a recomputed partition makes the same choices.  Each step's numbers are written to the
state folder, and the visits are summed once over all of them at the end.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from quire.operators.ordering import with_positions
from quire.operators.ranking import Edges
from quire.session import scratch_path

_UNIT = float(2**53)
_STATE = "node long, dead_end boolean, walks long, on long"


def _uniform(seed: int, node: str, step: int, salt: int) -> Column:
    """A reproducible uniform number in [0, 1) per (seed, node, step, salt)."""
    h = F.xxhash64(F.lit(seed), F.col(node), F.lit(step), F.lit(salt))
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(_UNIT)


def _dealt(walks: str, place: str, places: str, first: str) -> Column:
    """How many of ``walks`` fall to ``place`` (from 0) of ``places`` when dealt from ``first`` on."""
    upto = lambda p: f"(({p}) * ({walks} % {places}) + {first}) div {places}"
    return F.expr(f"{walks} div {places} + {upto(f'{place} + 1')} - {upto(place)}")


def random_walk_ranks(edges: DataFrame, vertices: DataFrame, walkers: int = 128,
                      damping: float = 0.85, seed: int = 0, state_dir: str | None = None,
                      max_steps: int = 10_000) -> DataFrame:
    """``(node, rank)`` estimates for every vertex of ``vertices(node, deg)``."""
    spark = edges.sparkSession
    state_dir = state_dir or scratch_path(spark, "walks")
    # places in hashed order: neighbours in it have nothing in common
    scattered = lambda node: [F.xxhash64(F.lit(seed), F.col(node)), F.col(node)]
    with_positions(vertices.select("node", "deg"), scattered("node"), "_pos").write.parquet(f"{state_dir}/vertices")
    verts = spark.read.parquet(f"{state_dir}/vertices")
    n = verts.count()
    if n == 0:
        raise ValueError("the graph has no vertices")
    # a link that leaves the vertex set keeps its place among the links but leads nowhere
    edges.select(
        "src", "dst", (F.row_number().over(Window.partitionBy("src").orderBy(*scattered("dst"))) - 1).cast("long").alias("place")
    ).join(verts.select(F.col("node").alias("src"), "deg"), "src").join(
        verts.select(F.col("node").alias("dst"), (F.col("deg") == 0).alias("dead_end")), "dst"
    ).write.parquet(f"{state_dir}/out_links")
    d = float(damping)

    def write(at: DataFrame, step: int) -> tuple[int, int]:
        """Writes the walks on each vertex and how many go on; returns the sum of these, and of those at dead ends."""
        seen = Observation(f"walks-{step}")
        on = F.floor(F.col("walks") * F.lit(d) + _uniform(seed, "node", step, 1)).cast("long")
        at.withColumn("on", on).observe(
            seen, F.sum("on").alias("on"), F.sum(F.when(F.col("dead_end"), F.col("on"))).alias("jumps")
        ).write.parquet(f"{state_dir}/walks-{step:05d}")
        return seen.get.get("on") or 0, seen.get.get("jumps") or 0

    going, jumps = write(verts.select("node", (F.col("deg") == 0).alias("dead_end"), F.lit(walkers).cast("long").alias("walks")), 0)
    links = Edges(spark.read.parquet(f"{state_dir}/out_links"))
    step = 0
    try:
        while going:
            step += 1
            if step > max_steps:
                raise RuntimeError(f"walks still go on after {max_steps} steps; the damping is too close to 1")
            here = spark.read.schema(_STATE).parquet(f"{state_dir}/walks-{step - 1:05d}").where("on > 0 and not dead_end")
            leaving = here.select(F.col("node").alias("src"), "on")
            arrived = links.df.join(links.salted(leaving), links.keys).withColumn(
                "first", F.floor(_uniform(seed, "src", step, 2) * F.col("deg")).cast("long")
            ).select(F.col("dst").alias("node"), "dead_end", _dealt("on", "place", "deg", "first").alias("walks"))
            if jumps:
                first = random.Random(f"{seed}-{step}").randrange(n)
                arrived = arrived.unionByName(verts.select(
                    "node", (F.col("deg") == 0).alias("dead_end"), _dealt(f"{jumps}L", "(_pos - 1)", f"{n}L", f"{first}L").alias("walks")
                ))
            at = arrived.where("walks > 0").groupBy("node", "dead_end").agg(F.sum("walks").alias("walks"))
            going, jumps = write(at, step)
    finally:
        links.unpersist()
    visits = spark.read.schema(_STATE).parquet(*[f"{state_dir}/walks-{k:05d}" for k in range(step + 1)]).groupBy("node").agg(
        F.sum("walks").alias("visits")
    )
    return verts.select("node").join(visits, "node", "left").select(
        "node", (F.lit(1.0 - d) * F.coalesce(F.col("visits"), F.lit(0)) / F.lit(float(n * walkers))).alias("rank")
    )
