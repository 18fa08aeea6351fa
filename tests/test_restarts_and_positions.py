"""Positions over many partitions, restarts after a stop inside a write, and join plans."""

import os

import pytest
from pyspark.sql import functions as F

from quire.operators import ranking
from quire.operators.components import connected_components
from quire.operators.ordering import running_sums, with_positions
from quire.plans import graph
from quire.streaming.sink import CommittedBatches


@pytest.fixture()
def coarse_ranges(spark):
    """Range borders from very few sampled rows, so that two plans of a sort would differ."""
    name = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    spark.conf.set(name, "2")
    yield
    spark.conf.unset(name)


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_positions_and_running_sums_have_no_gaps(spark, coarse_ranges, coalesce):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        df = spark.range(0, 50_000, 1, 7).select(F.xxhash64("id").alias("k"), F.lit(1).alias("one"), F.lit("x").alias("p"))
        pos = with_positions(df, [F.col("k")])
        row = pos.agg(F.count("*"), F.countDistinct("pos"), F.min("pos"), F.max("pos")).first()
        assert tuple(row) == (50_000, 50_000, 1, 50_000)
        sums = running_sums(df, [F.col("k")], ["one"])
        assert sums.agg(F.countDistinct("_cum_one"), F.max("_cum_one")).first() == (50_000, 50_000)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def ring(spark, n=40):
    edges = spark.range(n).select(F.col("id").alias("src"), ((F.col("id") * 7 + 1) % n).alias("dst"))
    return edges, spark.range(n).select(F.col("id").alias("node"), F.lit(1).cast("long").alias("deg"))


def forget_success(folder):
    """Make a finished write look as if the run had stopped inside it."""
    for path, _, names in os.walk(folder):
        if "_SUCCESS" in names:
            os.rename(f"{path}/_SUCCESS", f"{path}/_stopped")


@pytest.mark.parametrize("step", ["edges", "vertices", "round-00000", "round-00003"])
def test_pagerank_resumes_after_a_stop_inside_a_write(spark, workdir, step):
    edges, vertices = ring(spark)
    expected = {r["node"]: r["rank"] for r in graph.pagerank_ranks(edges, vertices, 5)[0].collect()}
    graph.pagerank_ranks(edges, vertices, 3, state_dir=f"{workdir}/state")
    forget_success(f"{workdir}/state/{step}")
    ranks, _ = graph.pagerank_ranks(edges, vertices, 5, state_dir=f"{workdir}/state")
    assert {r["node"]: r["rank"] for r in ranks.collect()} == pytest.approx(expected)


def test_a_state_folder_of_another_run_is_refused(spark, workdir):
    edges, vertices = ring(spark)
    graph.pagerank_ranks(edges, vertices, 2, state_dir=f"{workdir}/state")
    with pytest.raises(ValueError):
        graph.pagerank_ranks(edges, vertices, 2, damping=0.5, state_dir=f"{workdir}/state")
    with pytest.raises(ValueError):
        graph.pagerank_ranks(edges.limit(5), vertices, 2, state_dir=f"{workdir}/state")


def test_a_batch_is_replayed_after_a_stop_inside_its_commit(spark, workdir):
    sink, rows = CommittedBatches(f"{workdir}/out"), spark.range(3)
    sink.write(0, {"rows": rows})
    forget_success(f"{workdir}/out/_commits")
    assert sink.read(spark, "rows", rows.schema).count() == 0
    sink.write(0, {"rows": rows})
    sink.write(0, {"rows": rows})
    assert sink.read(spark, "rows", rows.schema).count() == 3


@pytest.mark.parametrize("hub", [0, 300])
def test_ranking_rounds_do_not_shuffle_the_edges(spark, hub):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    edges, vertices = ring(spark)
    edges = edges.unionByName(spark.range(hub).select(F.lit(3).cast("long").alias("src"), F.col("id").alias("dst")))
    kept = ranking.Edges(edges, partitions=8)
    try:
        assert bool(kept.salts) == bool(hub)
        nxt = ranking.rank_round(kept, ranking.uniform_start(vertices), 0.85, 0.0)
        lines = nxt._jdf.queryExecution().executedPlan().toString().splitlines()
        depth = [len(x) - len(x.lstrip(" :+-")) for x in lines]
        scan = next(i for i, x in enumerate(lines) if "InMemoryTableScan" in x)
        above, least = [], depth[scan]
        for i in range(scan - 1, -1, -1):
            if depth[i] < least:
                least = depth[i]
                above.append(lines[i])
        below_join = above[: next(i for i, x in enumerate(above) if "Join" in x)]
        assert not [x for x in below_join if "Exchange" in x]
    finally:
        kept.unpersist()
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_components_of_a_long_chain_a_star_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 200)]
    star = [(500, i) for i in range(501, 560)]
    links = spark.createDataFrame([*chain, *star, *star, (7, 7), (None, 3), (9, 8)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    expected = {i: 100 for i in range(100, 201)} | {i: 500 for i in range(500, 560)} | {7: 7, 8: 8, 9: 8}
    assert found == expected
    assert connected_components(links.limit(0)).count() == 0
