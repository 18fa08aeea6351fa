"""Link ranking on graphs small enough to check by hand."""

import pytest
from pyspark.sql import functions as F

from quire.operators import ranking
from quire.plans import graph
from quire.sources import links


def lines(spark, *rows):
    return spark.createDataFrame([(r,) for r in rows], "line string")


def ranks(df):
    return {r["node"]: round(r["rank"], 6) for r in df.collect()}


def test_one_round_with_a_dead_end(spark):
    edges, vertices = graph.link_graph(lines(spark, "1\t2\t3", "2\t3", "3"))
    r, _ = graph.pagerank_ranks(edges, vertices, 1)
    assert ranks(r) == {1: 0.144444, 2: 0.286111, 3: 0.569444}


def test_repeated_line_collapses_but_repeated_edge_counts(spark):
    edges, vertices = graph.link_graph(lines(spark, "1\t2\t2\t1", "2\t1", "2\t1"))
    r, _ = graph.pagerank_ranks(edges, vertices, 1)
    assert ranks(r) == {1: 0.641667, 2: 0.358333}


def test_rank_to_undeclared_nodes_is_lost(spark):
    edges, vertices = graph.link_graph(lines(spark, "1\t2\t9", "2\t1"))
    r, _ = graph.pagerank_ranks(edges, vertices, 1)
    assert ranks(r) == {1: 0.5, 2: 0.2875}


def test_all_endpoints_as_vertices_keep_the_mass(spark):
    edges, _ = graph.link_graph(lines(spark, "1\t2\t9", "2\t1"))
    r, _ = graph.pagerank_ranks(edges, links.vertices_of_edges(edges), 1)
    assert ranks(r) == {1: 0.427778, 2: 0.286111, 9: 0.286111}


def test_personalized_two_rounds(spark):
    edges, vertices = graph.link_graph(lines(spark, "1\t2", "2\t1"))
    src = spark.createDataFrame([(1,)], "node bigint")
    assert ranks(graph.personalized_from_sources(edges, vertices, src, 2)) == {1: 0.8725, 2: 0.1275}


def test_personalized_with_dead_end_and_dropping_unreached(spark):
    edges, vertices = graph.link_graph(lines(spark, "1\t2\t3", "2\t3", "3"))
    src = spark.createDataFrame([(1,)], "node bigint")
    assert ranks(graph.personalized_from_sources(edges, vertices, src, 2)) == {1: 0.51125, 2: 0.06375, 3: 0.425}
    tele = graph.source_teleport(src, vertices)
    assert ranks(ranking.run_drop_unreached(edges, vertices, tele, 2)) == {3: 0.36125}
    assert ranking.run_drop_unreached(edges, vertices, tele, 3).count() == 0


def test_unknown_or_empty_sources_are_rejected(spark):
    edges, vertices = graph.link_graph(lines(spark, "1\t2", "2\t1"))
    with pytest.raises(ValueError):
        graph.source_teleport(spark.createDataFrame([(7,)], "node bigint"), vertices)
    with pytest.raises(ValueError):
        graph.source_teleport(spark.createDataFrame([], "node bigint"), vertices)


def test_parsing_rules(spark):
    raw = lines(spark, "1\t2\t\t3\r", "1\t2\t\t3\r", "4\t", "", "5\tx7", "6\t99999999999999999999")
    recs = sorted((r["node"], tuple(r["targets"])) for r in links.distinct_records(raw).collect())
    assert recs == [(1, (2, 3)), (4, ())]
    rej = sorted(r["line"] for r in links.link_line_rejects(raw).collect())
    assert rej == ["5\tx7", "6\t99999999999999999999"]


def test_personalized_with_every_vertex_as_source_equals_pagerank(spark, sf):
    edges, vertices = graph._graph(spark, sf)
    every = vertices.select("node")
    a = ranks(graph.personalized_from_sources(edges, vertices, every, 5))
    b = ranks(graph.pagerank_ranks(edges, vertices, 5)[0])
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-6 for k in a)


def test_stopped_run_resumes_from_its_last_round(spark, sf, workdir):
    edges, vertices = graph._graph(spark, sf)
    state = f"{workdir}/state"
    graph.pagerank_ranks(edges, vertices, 4, state_dir=state)
    resumed, k = graph.pagerank_ranks(edges, vertices, 10, state_dir=state)
    straight, _ = graph.pagerank_ranks(edges, vertices, 10)
    a, b = ranks(resumed), ranks(straight)
    assert k == 10 and a == b


def test_closed_graph_keeps_total_rank(spark, data_dir):
    sf = f"{data_dir}/sf0.001"
    edges, _ = graph._graph(spark, sf)
    r, _ = graph.pagerank_ranks(edges, links.vertices_of_edges(edges), 10)
    assert abs(r.agg(F.sum("rank")).first()[0] - 1.0) < 1e-9


def test_until_converged_reaches_the_fixed_point(spark, data_dir):
    import numpy as np

    sf = f"{data_dir}/sf0.001"
    edges, vertices = graph._graph(spark, sf)
    got = graph.pagerank_until_converged(spark, sf).collect()
    nodes = sorted(r["node"] for r in vertices.collect())
    idx = {n: i for i, n in enumerate(nodes)}
    deg = {r["node"]: r["deg"] for r in vertices.collect()}
    n = len(nodes)
    r = np.full(n, 1.0 / n)
    e = [(idx[a["src"]], idx.get(a["dst"])) for a in edges.collect()]
    for _ in range(500):
        inflow = np.zeros(n)
        for s, d in e:
            if d is not None:
                inflow[d] += r[s] / deg[nodes[s]]
        dang = sum(r[i] for i, v in enumerate(nodes) if deg[v] == 0)
        r = 0.85 * inflow + (0.15 + 0.85 * dang) / n
    rounds = {row["rounds"] for row in got}
    assert len(rounds) == 1 and rounds.pop() < 200
    assert all(abs(row["rank"] - r[idx[row["node"]]]) < 1e-9 for row in got)


def test_a_hot_source_is_spread_over_salts(spark):
    # made-up star: node 1 links to 400 targets, everything else is small
    rows = ["1\t" + "\t".join(str(t) for t in range(2, 402))] + [f"{t}\t1" for t in range(2, 402)]
    edges, vertices = graph.link_graph(lines(spark, *rows))
    e = ranking.Edges(edges, partitions=8)
    try:
        assert e.salts.get(1, 0) >= 4
        per_task = e.df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        assert per_task < 400
    finally:
        e.unpersist()
    r, _ = graph.pagerank_ranks(edges, vertices, 3)
    assert abs(r.agg(F.sum("rank")).first()[0] - 1.0) < 1e-12


def test_random_walk_estimate_meets_its_bounds(spark, data_dir):
    sf = f"{data_dir}/sf0.001"
    exact = {r["node"]: r["rank"] for r in graph.pagerank_until_converged(spark, sf).collect()}
    est = {r["node"]: r["rank"] for r in graph.pagerank_random_walk_estimate(spark, sf).collect()}
    n = len(exact)
    assert est.keys() == exact.keys()
    assert sum(abs(est[k] - exact[k]) for k in exact) <= 0.05
    big = [k for k in exact if exact[k] >= 10 / n]
    assert all(abs(est[k] - exact[k]) <= 0.1 * exact[k] for k in big)


def test_personalized_rounds_hold_reached_nodes_only(spark, workdir):
    # two chains without a link between them; 9 heads no line, so rank sent to it is lost
    lines = [("1\t2",), ("2\t3\t9",), ("3",), ("5\t6",), ("6\t5",)]
    edges, vertices = graph.link_graph(spark.createDataFrame(lines, "line string"))
    sources = spark.createDataFrame([(4, 1), (7, 9)], "set_id int, node long")
    ranks, ids = graph.personalized_ranks(edges, vertices, sources, 2, 0.5, state_dir=workdir)
    assert ids == [4]
    assert {r["node"]: r["rank"] for r in ranks.collect()} == {1: 0.5, 2: 0.25, 3: 0.125, 5: 0.0, 6: 0.0}
    held = [spark.read.parquet(ranking.finished_step(spark, f"{workdir}/round-{k:05d}")).count() for k in range(3)]
    assert held == [1, 2, 3]


def test_ranks_stay_with_the_links_of_their_nodes(spark):
    edges = spark.range(60).selectExpr("id % 20 src", "(id * 7) % 20 dst")
    vertices = edges.groupBy("src").count().toDF("node", "deg")
    links = ranking.Edges(edges, 3)
    plans = []

    def look(k, state):
        if k:
            sent = state.hint("merge").join(links.df, F.col("node") == F.col("src"))
            plans.append(sent._jdf.queryExecution().executedPlan().toString())

    ranking.run_rounds(edges, ranking.uniform_start(vertices), 2, on_round=look, partitions=3)
    links.unpersist()
    # the links themselves were dealt once, before they were kept
    assert len(plans) == 2 and all("Exchange" not in p.split("InMemoryRelation")[0] for p in plans), plans
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("quire_round")]
