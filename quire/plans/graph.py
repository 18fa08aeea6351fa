"""Link-ranking jobs over adjacency-list text (``link_lines``) and source sets.

The graph: every well-formed line is a record ``(node, targets)``; identical records count
once; a head's different records merge into one vertex whose out-degree counts all their
targets (parallel edges and self-links included).  Heads are the vertices; rank sent to a
target that heads no line is lost.  See :mod:`quire.operators.ranking` for the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.operators import ranking
from quire.operators.components import connected_components
from quire.operators.distances import link_distances
from quire.operators.joins import hot_keys, split_join
from quire.session import scratch_path
from quire.sources import links
from quire.sources.tables import read_parquet_table
from quire.sources.writers import REPLACE, tuple_line, write_lines

ROUNDS = 10
TOP = 20


def link_graph(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``edges(src, dst)`` and ``vertices(node, deg)`` from adjacency lines."""
    return links.graph_from_records(links.distinct_records(lines))


def _graph(spark: SparkSession, root: str):
    return link_graph(read_parquet_table(spark, root, "link_lines"))


def pagerank_ranks(edges: DataFrame, vertices: DataFrame, rounds: int = ROUNDS,
                   damping: float = ranking.DAMPING, state_dir: str | None = None,
                   on_round=None, until: float | None = None,
                   partitions: int | None = None) -> tuple[DataFrame, int]:
    """``(node, rank)`` after PageRank rounds with uniform teleport over ``vertices``."""
    state_dir = state_dir or scratch_path(edges.sparkSession, "pagerank")
    edges, vertices = ranking.materialize_graph(edges, vertices, state_dir)
    state, k = ranking.run_rounds(
        edges, ranking.uniform_start(vertices), rounds, damping,
        state_dir=state_dir, until=until, on_round=on_round, partitions=partitions,
    )
    return state.select("node", "rank"), k


def personalized_ranks(edges: DataFrame, vertices: DataFrame, sources: DataFrame,
                       rounds: int = ROUNDS, damping: float = ranking.DAMPING,
                       state_dir: str | None = None) -> tuple[DataFrame, list[int]]:
    """``(set_id, node, rank)`` for every accepted set of ``sources(set_id, node)``."""
    state_dir = state_dir or scratch_path(edges.sparkSession, "personalized")
    edges, vertices = ranking.materialize_graph(edges, vertices, state_dir)
    start, ids = ranking.personalized_start(vertices, sources)
    if not ids:
        return None, []
    linked = ranking.edges_with_degrees(edges, vertices)
    state, _ = ranking.run_rounds(linked, start, rounds, damping, set_ids=ids, state_dir=state_dir)
    # vertices that no rank has reached are part of the result, with rank 0
    every = vertices.select(F.explode(F.array(*[F.lit(s).cast("int") for s in ids])).alias("set_id"), "node")
    ranks = every.join(state.select("set_id", "node", "rank"), ["set_id", "node"], "left")
    return ranks.select("set_id", "node", F.coalesce("rank", F.lit(0.0)).alias("rank")), ids


def source_teleport(sources: DataFrame, vertices: DataFrame) -> DataFrame:
    """``(node, t)``: the distinct ``sources(node)`` sharing teleport mass 1/m.

    Raises ``ValueError`` for an empty source list or a source that is not a vertex.
    """
    src = sources.select("node").distinct()
    m = src.count()
    if m == 0:
        raise ValueError("the source set is empty")
    if src.join(vertices, "node", "left_anti").limit(1).count():
        raise ValueError("a source is not a vertex of the graph")
    return src.select("node", F.lit(1.0 / m).alias("t"))


def personalized_from_sources(edges: DataFrame, vertices: DataFrame, sources: DataFrame,
                              rounds: int = ROUNDS, damping: float = ranking.DAMPING) -> DataFrame:
    """``(node, rank)`` of personalized PageRank for one source list (rejected when invalid)."""
    tele = source_teleport(sources, vertices)
    ranks, _ = personalized_ranks(edges, vertices, tele.select(F.lit(0).alias("set_id"), "node"),
                                  rounds, damping)
    return ranks.select("node", "rank")


def _one_set(spark: SparkSession, root: str, set_id: int, vertices: DataFrame) -> DataFrame:
    seeds = read_parquet_table(spark, root, "seed_nodes").where(F.col("set_id") == set_id)
    return source_teleport(seeds, vertices)


# ---------------------------------------------------------------------------------------
# graph tables


def parse_link_lines(spark: SparkSession, root: str, output: str | None = None,
                     mode: str = "errorifexists") -> DataFrame:
    """Edge table of the adjacency lines; with ``output``, also write vertices and rejects."""
    lines = read_parquet_table(spark, root, "link_lines")
    edges, vertices = link_graph(lines)
    if output is not None:
        edges.write.mode(mode).parquet(f"{output}/edges")
        vertices.select("node").write.mode(mode).parquet(f"{output}/vertices")
        links.link_line_rejects(lines).write.mode(mode).parquet(f"{output}/rejects")
    return edges


def distinct_link_records(spark: SparkSession, root: str) -> DataFrame:
    """Adjacency records with exact repeats removed."""
    return links.distinct_records(read_parquet_table(spark, root, "link_lines"))


def link_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Adjacency lines that cannot be parsed, as stored."""
    return links.link_line_rejects(read_parquet_table(spark, root, "link_lines"))


def node_out_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Out-degree of every head."""
    _, vertices = _graph(spark, root)
    return vertices.select("node", F.col("deg").alias("out_degree"))


def node_in_degrees(spark: SparkSession, root: str) -> DataFrame:
    """In-degree of every linked-to node, and whether it heads a line."""
    edges, vertices = _graph(spark, root)
    indeg = edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_degree"))
    heads = vertices.select("node", F.lit(True).alias("_head"))
    return indeg.join(heads, "node", "left").select(
        "node", "in_degree", F.coalesce(F.col("_head"), F.lit(False)).alias("declared")
    )


def rank_contributions_first_round(spark: SparkSession, root: str) -> DataFrame:
    """Rank each node receives from its in-links in the first round, from 1/N everywhere."""
    edges, vertices = _graph(spark, root)
    n = vertices.count()
    shares = vertices.where(F.col("deg") > 0).select(
        F.col("node").alias("src"), (F.lit(1.0 / n) / F.col("deg")).alias("share")
    )
    return edges.join(shares, "src").groupBy(F.col("dst").alias("node")).agg(
        F.sum("share").alias("contribution")
    )


def link_components(spark: SparkSession, root: str) -> DataFrame:
    """The island of every node, named by its smallest node, and the island's size.

    Links count in both directions; targets that head no line are nodes too.
    """
    edges, vertices = _graph(spark, root)
    alone = vertices.select(F.col("node").alias("a"), F.col("node").alias("b"))
    path = scratch_path(spark, "islands")
    connected_components(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).unionByName(alone)).write.parquet(path)
    nodes = spark.read.parquet(path)
    sizes = nodes.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return split_join(nodes, sizes, "component", "node", hot_keys(sizes, "component", "size")).select(
        "node", "component", "size"
    )


# ---------------------------------------------------------------------------------------
# ranking


def pagerank(spark: SparkSession, root: str, rounds: int = ROUNDS, damping: float = ranking.DAMPING,
             state_dir: str | None = None, output: str | None = None,
             mode: str = REPLACE, partitions: int | None = None) -> DataFrame:
    """PageRank of every head after ``rounds`` rounds.

    ``partitions`` is the number of parts that the links are kept in (default: by their
    number).
    ``state_dir`` keeps each round; rerunning with the same folder resumes after the last
    completed round.  With ``output``, all ``(node,rank)`` lines are written there and the
    highest ranks to ``top`` below it.
    """
    edges, vertices = _graph(spark, root)
    ranks, _ = pagerank_ranks(edges, vertices, rounds, damping, state_dir, partitions=partitions)
    if output is not None:
        _write_ranks(ranks, output, mode)
    return ranks


def _write_ranks(ranks: DataFrame, output: str, mode: str) -> None:
    write_lines(ranks.select(tuple_line(F.col("node"), F.col("rank"))), output, mode)
    write_lines(top_ranked(ranks).select(tuple_line(F.col("node"), F.col("rank"))), f"{output}/top", mode)


def top_ranked(ranks: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` highest ranks, ties by node."""
    return ranks.orderBy(F.desc("rank"), F.asc("node")).limit(k)


def top_ranked_nodes(spark: SparkSession, root: str, k: int = TOP, rounds: int = ROUNDS) -> DataFrame:
    """The ``k`` highest-ranked heads after PageRank."""
    return top_ranked(pagerank(spark, root, rounds), k)


def export_rank_lines(spark: SparkSession, root: str, rounds: int = ROUNDS,
                      output: str | None = None, mode: str = REPLACE) -> DataFrame:
    """PageRank results as ``(node,rank)`` text lines (written to ``output`` when given)."""
    ranks = pagerank(spark, root, rounds)
    lines = ranks.select(tuple_line(F.col("node"), F.col("rank")).alias("line"))
    if output is not None:
        write_lines(lines, output, mode)
    return lines


def dangling_mass_by_round(spark: SparkSession, root: str, rounds: int = ROUNDS) -> DataFrame:
    """Rank held by dead ends, and total rank, after each round (round 0 is the start)."""
    edges, vertices = _graph(spark, root)
    seen: list[tuple[int, float, float]] = []

    def record(k, state):
        row = state.agg(
            F.sum(F.when(F.col("deg") == 0, F.col("rank")).otherwise(F.lit(0.0))), F.sum("rank")
        ).first()
        seen.append((k, float(row[0] or 0.0), float(row[1] or 0.0)))

    pagerank_ranks(edges, vertices, rounds, on_round=record)
    return spark.createDataFrame(seen, "round_no int, dangling double, total double")


def pagerank_until_converged(spark: SparkSession, root: str, eps: float = 1e-10,
                             limit: int = 200) -> DataFrame:
    """PageRank until the summed change of a round is below ``eps`` (at most ``limit``)."""
    edges, vertices = _graph(spark, root)
    ranks, k = pagerank_ranks(edges, vertices, limit, until=eps)
    return ranks.select("node", "rank", F.lit(k).cast("int").alias("rounds"))


def personalized_pagerank(spark: SparkSession, root: str, set_id: int = 1, rounds: int = ROUNDS,
                          damping: float = ranking.DAMPING, output: str | None = None,
                          mode: str = REPLACE) -> DataFrame:
    """Personalized PageRank for one source set of ``seed_nodes``.

    The job is rejected (``ValueError``, nothing written) when the set is empty or names a
    node that heads no line.
    """
    edges, vertices = _graph(spark, root)
    seeds = read_parquet_table(spark, root, "seed_nodes").where(F.col("set_id") == set_id)
    ranks = personalized_from_sources(edges, vertices, seeds, rounds, damping)
    if output is not None:
        _write_ranks(ranks, output, mode)
    return ranks


def personalized_pagerank_drop_unreached(spark: SparkSession, root: str, set_id: int = 1,
                                         rounds: int = ROUNDS,
                                         damping: float = ranking.DAMPING) -> DataFrame:
    """Personalized ranking with the update where unreached nodes drop out."""
    edges, vertices = _graph(spark, root)
    state_dir = scratch_path(spark, "unreached")
    edges, vertices = ranking.materialize_graph(edges, vertices, state_dir)
    tele = _one_set(spark, root, set_id, vertices)
    return ranking.run_drop_unreached(edges, vertices, tele, rounds, damping, state_dir=state_dir)


def personalized_pagerank_all_sets(spark: SparkSession, root: str, rounds: int = ROUNDS,
                                   damping: float = ranking.DAMPING) -> DataFrame:
    """One personalized ranking per accepted source set, all sets in the same rounds."""
    edges, vertices = _graph(spark, root)
    seeds = read_parquet_table(spark, root, "seed_nodes")
    ranks, ids = personalized_ranks(edges, vertices, seeds, rounds, damping)
    if not ids:
        return spark.createDataFrame([], "set_id int, node bigint, rank double")
    return ranks.select(F.col("set_id").cast("int").alias("set_id"), "node", "rank")


def link_suggestions_by_set(spark: SparkSession, root: str, k: int = TOP, rounds: int = ROUNDS,
                            damping: float = ranking.DAMPING) -> DataFrame:
    """Per accepted source set, the ``k`` closest heads that none of its sources links to.

    Closeness is the personalized rank, compared after rounding to 12 decimals.
    """
    edges, _ = _graph(spark, root)
    seeds = read_parquet_table(spark, root, "seed_nodes").select("set_id", "node").distinct()
    linked = edges.join(seeds.withColumnRenamed("node", "src"), "src").select("set_id", F.col("dst").alias("node"))
    known = seeds.unionByName(linked).distinct()
    ranks = personalized_pagerank_all_sets(spark, root, rounds, damping).where(F.col("rank") > 0)
    best = Window.partitionBy("set_id").orderBy(F.desc(F.round("rank", 12)), F.asc("node"))
    return ranks.join(known, ["set_id", "node"], "left_anti").withColumn("pos", F.row_number().over(best)).where(
        F.col("pos") <= k
    ).select("set_id", "pos", "node", "rank")


def link_distance_by_set(spark: SparkSession, root: str) -> DataFrame:
    """Per source set, every node that can be reached from it and the fewest links to it.

    Sources that are neither head nor target of a line are ignored.
    """
    edges, vertices = _graph(spark, root)
    nodes = vertices.select("node").unionByName(edges.select(F.col("dst").alias("node")))
    seeds = read_parquet_table(spark, root, "seed_nodes").select(F.col("set_id").cast("int").alias("set_id"), "node")
    return link_distances(edges, seeds.join(nodes, "node", "left_semi"))


def pagerank_random_walk_estimate(spark: SparkSession, root: str, walkers: int = 128,
                                  damping: float = ranking.DAMPING, seed: int = 0) -> DataFrame:
    """PageRank estimated from ``walkers`` simulated random walks per head.

    The expected summed absolute error over all heads is about ``sqrt((1 - d) / walkers)``
    (0.03 for the default), and a head of rank at least 10/N gets thousands of visits.
    """
    from quire.operators.walks import random_walk_ranks

    edges, vertices = _graph(spark, root)
    return random_walk_ranks(edges, vertices, walkers, damping, seed)
