"""Iterative link ranking (PageRank and personalized PageRank) as DataFrame rounds.

One loop serves every variant.  The state table has one row per ranked (set, node)::

    set_id, node, deg, t, rank

``deg`` is the out-degree, ``t`` the teleport share of the node in its set (1/N for plain
PageRank, 1/m on the m sources of a personalized set).  A round computes, per set,

    in(v)  = sum over edges u->v of rank(u) / deg(u)
    dang   = sum of rank(u) over nodes with deg(u) = 0
    rank'(v) = d * in(v) + ((1 - d) + d * dang) * t(v)

Rank sent to a node that is no vertex is lost.  The state of plain PageRank holds every vertex.
With edges that carry the out-degree of their target (:func:`edges_with_degrees`) it needs only the
vertices that hold rank and grows as they reach others.  Each round is written to a state folder
in the checkpoint root (or the caller's ``state_dir``), which cuts the lineage and lets a
stopped run resume from its last completed round.  The edge table is hash-partitioned by
source (salted for hot sources, see :class:`Edges`) once and persisted, so a round
shuffles only per-node rows, never the edges.  A state that holds every vertex is written in
buckets by node that match the edges, so that only the rank that is sent moves.
"""

from __future__ import annotations

import hashlib
import uuid
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quire.operators.joins import DEFAULT_BROADCAST_ROWS, sized_broadcast
from quire.session import finished_step, scratch_path, setting, write_step

DAMPING = 0.85

#: Target number of edges held by one partition of the persisted edge table.
EDGES_PER_PARTITION = 4_000_000


def materialize_graph(edges: DataFrame, vertices: DataFrame, state_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write ``edges(src, dst)`` and ``vertices(node, deg)`` once under ``state_dir`` (kept
    for a resumed run) and read them back, so later steps never re-derive the graph.

    Raises ``ValueError`` if the folder holds another graph.
    """
    spark = edges.sparkSession
    read = []
    for name, df, cols in (("edges", edges, ["src", "dst"]), ("vertices", vertices, ["node", "deg"])):
        written = finished_step(spark, f"{state_dir}/{name}")
        if written is None:
            written = write_step(df.select(*cols), f"{state_dir}/{name}")
        elif _fingerprint(df, cols) != _fingerprint(spark.read.parquet(written), cols):
            raise ValueError(f"{state_dir} holds the ranks of another graph; use a new state folder")
        read.append(spark.read.parquet(written))
    return read[0], read[1]


def _fingerprint(df: DataFrame, cols: list[str]) -> tuple:
    """Row count and order-free checksum of the given columns."""
    return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*cols).cast("decimal(38,0)"))).first())


def keep_settings(spark: SparkSession, state_dir: str, settings: str) -> None:
    """Note the settings of a run in its state folder; refuse a folder with other settings."""
    written = finished_step(spark, f"{state_dir}/settings")
    if written is None:
        write_step(spark.createDataFrame([(settings,)], "settings string"), f"{state_dir}/settings")
    elif (before := spark.read.parquet(written).first()[0]) != settings:
        raise ValueError(f"{state_dir} holds a run with {before}, not {settings}; use a new state folder")


#: Columns of a written round.
STATE_DDL = "set_id int, node bigint, deg bigint, t double, rank double"


def _read_round(spark: SparkSession, state_dir: str, k: int) -> DataFrame:
    return spark.read.schema(STATE_DDL).parquet(finished_step(spark, _round_path(state_dir, k)))


def _round_path(state_dir: str, k: int) -> str:
    return f"{state_dir}/round-{k:05d}"


def _bucketed_round(spark: SparkSession, path: str, buckets: int) -> str:
    """A table over the files of a round in ``path``, which knows them to be dealt by node.

    Dropping the table leaves the files.
    """
    name = f"quire_round_{uuid.uuid4().hex}"
    place = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"create table {name} ({STATE_DDL}) using parquet clustered by (node) into {buckets} buckets location '{place}'")
    return name


def last_completed_round(spark: SparkSession, state_dir: str, limit: int) -> int | None:
    """Highest round ``<= limit`` whose state was completely written, if any."""
    for k in range(limit, -1, -1):
        if finished_step(spark, _round_path(state_dir, k)):
            return k
    return None


class Edges:
    """Edges (``src``, ``dst`` and any further columns) hash-partitioned by (source, salt) and kept for the rounds.

    A source with more out-links than an average partition holds (E / P) is hot: its
    edges are spread over ``ceil(deg / (E / P))`` salts by a hash of the target, and its
    share is sent to every salt, so no single task holds a hot node's links.  There are
    at most P hot nodes, so their salt counts are a small table.
    """

    def __init__(self, edges: DataFrame, partitions: int | None = None):
        spark = edges.sparkSession
        e = edges
        total = e.count()
        # about EDGES_PER_PARTITION edges per partition, at least one partition per core
        n = partitions or max(spark.sparkContext.defaultParallelism, -(-total // EDGES_PER_PARTITION))
        per_task = max(1, -(-total // n))
        # at most n nodes can exceed the per-task share of all edges
        hot = e.groupBy("src").agg(F.count(F.lit(1)).alias("deg")).where(F.col("deg") > per_task).collect()
        self.salts = {int(r["src"]): int(-(-r["deg"] // per_task)) for r in hot}
        if self.salts:
            m = F.create_map(*[x for k, v in self.salts.items() for x in (F.lit(k), F.lit(v))])
            count = F.coalesce(F.element_at(m, F.col("src")), F.lit(1))
            e = e.withColumn("_salt", F.pmod(F.xxhash64("dst"), count).cast("int"))
            self._salt_count = count
        # a constant salt would be dropped from the join's keys and the edges dealt again each round
        self.keys = ["src", "_salt"] if self.salts else ["src"]
        self.partitions = n
        # sorted once here, or every round's join would sort the edges again
        self.df = e.repartition(n, *self.keys).sortWithinPartitions(*self.keys).persist(StorageLevel.MEMORY_AND_DISK)
        # how the edges are dealt is known to the planner only once they are there
        self.df.count()

    def salted(self, shares: DataFrame) -> DataFrame:
        """``shares(src, ...)`` with one row per salt of its source."""
        if not self.salts:
            return shares
        return shares.withColumn("_salt", F.explode(F.sequence(F.lit(0), self._salt_count - 1)))

    def unpersist(self) -> None:
        self.df.unpersist()


def rank_round(edges: Edges, state: DataFrame, damping: float, dang: float | DataFrame) -> DataFrame:
    """One round over ``state``; returns the next state with ``prev`` holding the old rank.

    ``dang`` is the dead-end rank of the only set, or a table ``(set_id, dead)``.  Contributions and the state
    rows meet in one aggregation (a union grouped by set and node) instead of an
    aggregation followed by a join, so a round has a single shuffle of per-node rows.
    """
    shares = state.where(F.col("deg") > 0).select(
        "set_id", F.col("node").alias("src"), (F.col("rank") / F.col("deg")).alias("share")
    )
    none_l, none_d = F.lit(None).cast("long"), F.lit(None).cast("double")
    reached = F.col("dst_deg") if "dst_deg" in edges.df.columns else none_l
    sent = edges.df.join(edges.salted(shares), edges.keys).select(
        "set_id", F.col("dst").alias("node"), F.col("share").alias("c"),
        reached.alias("deg"), none_d.alias("t"), none_d.alias("prev"),
    )
    own = state.select("set_id", "node", F.lit(0.0).alias("c"), "deg", "t", F.col("rank").alias("prev"))
    met = own.unionByName(sent).groupBy("set_id", "node").agg(
        F.sum("c").alias("inflow"), F.max("deg").alias("deg"),
        F.coalesce(F.max("t"), F.lit(0.0)).alias("t"), F.coalesce(F.max("prev"), F.lit(0.0)).alias("prev"),
    ).where(F.col("deg").isNotNull())
    d = float(damping)
    if isinstance(dang, DataFrame):
        met, dead = met.join(dang, "set_id"), F.col("dead")
    else:
        dead = F.lit(float(dang))
    rank = F.lit(d) * F.col("inflow") + (F.lit(1.0 - d) + F.lit(d) * dead) * F.col("t")
    return met.select("set_id", "node", "deg", "t", "prev", rank.alias("rank"))


def full_round(edges: Edges, state: DataFrame, damping: float, dang: float) -> DataFrame:
    """One round over the ``state`` of a single set that holds every vertex; the result is as that of
    :func:`rank_round`.

    The state stays where it is: only the sums sent to each node are shuffled.
    """
    shares = state.where(F.col("deg") > 0).select(F.col("node").alias("src"), (F.col("rank") / F.col("deg")).alias("share"))
    inflow = edges.df.join(edges.salted(shares), edges.keys).groupBy(F.col("dst").alias("node")).agg(
        F.sum("share").alias("inflow")
    )
    d = float(damping)
    rank = F.lit(d) * F.coalesce("inflow", F.lit(0.0)) + F.lit((1.0 - d) + d * float(dang)) * F.col("t")
    return state.withColumnRenamed("rank", "prev").join(inflow, "node", "left").select(
        "set_id", "node", "deg", "t", "prev", rank.alias("rank")
    )


def dead_end_rank(state: DataFrame) -> DataFrame:
    """``(set_id, dead)``: the rank that each set's dead ends hold."""
    return state.groupBy("set_id").agg(
        F.sum(F.when(F.col("deg") == 0, F.col("rank")).otherwise(F.lit(0.0))).alias("dead")
    )


def run_rounds(
    edges: DataFrame,
    start: DataFrame,
    rounds: int,
    damping: float = DAMPING,
    set_ids: list[int] | None = None,
    state_dir: str | None = None,
    until: float | None = None,
    on_round: Callable[[int, DataFrame], None] | None = None,
    partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """Run up to ``rounds`` rounds from ``start``; returns the final state and rounds run.

    ``set_ids`` lists the sets of the state (default: the single set 0).  With ``until``
    set, stops after the first round whose total change (sum of ``|rank' - rank|`` over
    all rows) is below it.  The change and, with a single set, its dead-end rank are observed
    while the round is written, so a round is one Spark job.  ``on_round(k, state)`` sees the state
    after each round, and ``on_round(0, start)`` the start.
    """
    spark = start.sparkSession
    set_ids = sorted(set_ids or [0])
    state_dir = state_dir or scratch_path(spark, "ranks")
    sets = hashlib.sha256(",".join(map(str, set_ids)).encode()).hexdigest()[:12]
    keep_settings(spark, state_dir, f"damping {float(damping)} and source sets {sets}")
    cols = ["set_id", "node", "deg", "t", "rank"]
    done = last_completed_round(spark, state_dir, rounds)
    if done is None:
        typed = start.select(
            F.col("set_id").cast("int"), F.col("node").cast("long"), F.col("deg").cast("long"),
            F.col("t").cast("double"), F.col("rank").cast("double"),
        )
        write_step(typed, _round_path(state_dir, 0))
        done = 0
    state = _read_round(spark, state_dir, done)
    if on_round is not None and done == 0:
        on_round(0, state)
    single = len(set_ids) == 1
    few = len(set_ids) <= DEFAULT_BROADCAST_ROWS
    held = dead_end_rank(state).first()["dead"] if single else None
    e = Edges(edges, partitions)
    full = single and "dst_deg" not in e.df.columns
    table = None
    k = done
    try:
        while k < rounds:
            if full:
                nxt = full_round(e, state.select(*cols), damping, held)
            else:
                dead = dead_end_rank(state)
                nxt = rank_round(e, state.select(*cols), damping, held if single else F.broadcast(dead) if few else dead)
            k += 1
            seen = Observation(f"round-{k}")
            nxt = nxt.observe(
                seen,
                F.sum(F.when(F.col("deg") == 0, F.col("rank")).otherwise(F.lit(0.0))).alias("dead"),
                F.sum(F.abs(F.col("rank") - F.col("prev"))).alias("change"),
            )
            if full:
                before, table = table, _bucketed_round(spark, f"{_round_path(state_dir, k)}/{uuid.uuid4().hex[:12]}", e.partitions)
                # the sums arrive in as many parts as the edges and the state have
                with setting(spark, "spark.sql.shuffle.partitions", str(e.partitions)):
                    nxt.select(*cols).write.insertInto(table)
                state = spark.table(table)
                _drop(spark, before)
            else:
                write_step(nxt.select(*cols), _round_path(state_dir, k))
                state = _read_round(spark, state_dir, k)
            got = seen.get
            held = got.get("dead") or 0.0
            if on_round is not None:
                on_round(k, state)
            change = got.get("change")
            if until is not None and change is not None and change < until:
                break
    finally:
        e.unpersist()
        _drop(spark, table)
    return _read_round(spark, state_dir, k).select(*cols), k


def _drop(spark: SparkSession, table: str | None) -> None:
    if table is not None:
        spark.sql(f"drop table if exists {table}")


def uniform_start(vertices: DataFrame) -> DataFrame:
    """Start state of plain PageRank: every vertex has ``t = rank = 1/N``."""
    n = vertices.count()
    if n == 0:
        raise ValueError("the graph has no vertices")
    share = 1.0 / n
    return vertices.select(
        F.lit(0).alias("set_id"), "node", "deg", F.lit(share).alias("t"), F.lit(share).alias("rank")
    )


def edges_with_degrees(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """``edges`` between vertices, with the out-degree of the target as ``dst_deg``."""
    targets = vertices.select(F.col("node").alias("dst"), F.col("deg").alias("dst_deg"))
    return edges.join(targets, "dst").select("src", "dst", "dst_deg")


def personalized_start(vertices: DataFrame, sources: DataFrame) -> tuple[DataFrame, list[int]]:
    """Start state for personalized ranking of every set in ``sources(set_id, node)``.

    A set is accepted when all of its distinct sources are vertices; its m sources get
    ``t = rank = 1/m``; every other vertex has rank 0 and no row until rank reaches it.
    Returns the state (one row per accepted set and source) and the accepted set ids.
    """
    src = sources.select("set_id", "node").distinct()
    known = src.join(vertices.select("node", F.lit(True).alias("_known")), "node", "left")
    per_set = known.groupBy("set_id").agg(
        F.count(F.lit(1)).alias("m"), F.count("_known").alias("k")
    )
    # one row per source set: a small table
    accepted = [(r["set_id"], r["m"]) for r in per_set.where(F.col("m") == F.col("k")).collect()]
    ids = sorted(s for s, _ in accepted)
    if not ids:
        return None, []
    share = F.create_map(*[x for s, m in accepted for x in (F.lit(s), F.lit(1.0 / m))])
    teleport = sized_broadcast(
        src.where(F.col("set_id").isin(ids)).select(
            "set_id", "node", F.element_at(share, F.col("set_id")).alias("t0")
        )
    )
    state = vertices.select("node", "deg").join(teleport, "node").select(
        "set_id", "node", "deg", F.col("t0").alias("t"), F.col("t0").alias("rank")
    )
    return state, ids


def run_drop_unreached(
    edges: DataFrame,
    vertices: DataFrame,
    teleport: DataFrame,
    rounds: int,
    damping: float = DAMPING,
    state_dir: str | None = None,
) -> DataFrame:
    """Personalized ranking where only nodes that receive a contribution stay ranked.

    ``teleport(node, t)`` lists the sources.  The state holds ``(node, rank)`` for the
    nodes still ranked, starting with the sources at ``t``.  A round sends rank from
    ranked nodes with out-links to their targets (heads or not, zero amounts included);
    the new state has one row per node that received anything, so a node that receives
    nothing, a source included, drops out.
    """
    spark = edges.sparkSession
    state_dir = state_dir or scratch_path(spark, "ranks-unreached")
    done = last_completed_round(spark, state_dir, rounds)
    if done is None:
        write_step(teleport.select("node", F.col("t").alias("rank")), _round_path(state_dir, 0))
        done = 0
    state = spark.read.parquet(finished_step(spark, _round_path(state_dir, done)))
    e = Edges(edges)
    deg = vertices.select("node", "deg")
    tele = sized_broadcast(teleport.select("node", "t"))
    d = float(damping)
    try:
        for k in range(done + 1, rounds + 1):
            ranked = state.join(deg, "node")
            shares = ranked.where(F.col("deg") > 0).select(
                F.col("node").alias("src"), (F.col("rank") / F.col("deg")).alias("share")
            )
            # a single number per round
            dang = ranked.where(F.col("deg") == 0).agg(F.sum("rank")).first()[0] or 0.0
            inflow = e.df.join(e.salted(shares), e.keys).groupBy(F.col("dst").alias("node")).agg(
                F.sum("share").alias("inflow")
            )
            nxt = inflow.join(tele, "node", "left").select(
                "node",
                (F.lit(d) * F.col("inflow")
                 + F.lit((1.0 - d) + d * dang) * F.coalesce(F.col("t"), F.lit(0.0))).alias("rank"),
            )
            state = spark.read.parquet(write_step(nxt, _round_path(state_dir, k)))
    finally:
        e.unpersist()
    return state
