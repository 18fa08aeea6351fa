"""Outputs take the place of earlier ones; fine rates and weights count in full."""

import os

import pytest
from pyspark.sql import functions as F
from quire.operators.walks import random_walk_ranks
from quire.plans import classify, graph
from quire.sources.writers import latest_version


def lines(spark, path):
    return sorted(r["value"] for r in spark.read.text(latest_version(spark, path)).collect())


def test_ranks_replace_earlier_ones(spark, sf, workdir):
    out = f"{workdir}/ranks"
    for rounds in (1, 2):
        ranks = graph.pagerank(spark, sf, rounds=rounds, output=out)
        assert lines(spark, out) == sorted(f"({r['node']},{r['rank']})" for r in ranks.select("node", F.col("rank").cast("string").alias("rank")).collect())
        assert lines(spark, f"{out}/top") == sorted(f"({r['node']},{r['rank']})" for r in graph.top_ranked(ranks).select("node", F.col("rank").cast("string").alias("rank")).collect())


def test_predictions_replace_earlier_ones(spark, sf, workdir):
    out = f"{workdir}/predictions"
    for model in (0, 1):
        predicted = classify.apply_spam_model(spark, sf, model, output=out)
        text = predicted.select(*[F.col(c).cast("string") for c in predicted.columns]).collect()
        assert lines(spark, out) == sorted("(" + ",".join(r) + ")" for r in text)


def test_a_stopped_write_leaves_the_old_output(spark, sf, workdir):
    out = f"{workdir}/model"
    classify.write_models(spark.createDataFrame([(0, 1, 0.5)], "model_id int, feature long, weight double"), out)
    before = latest_version(spark, out)
    # made-up leftover of a write that never finished: a newer version without its success mark
    spark.createDataFrame([("(1,9.0)",)], "value string").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").text(f"{out}/version-{9 * 10**19}-x")
    assert latest_version(spark, out) == before
    assert [tuple(r) for r in classify.read_model_folder(spark, out).collect()] == [(0, 1, 0.5)]


def test_endless_walks_are_an_error(spark):
    edges = spark.createDataFrame([(1, 2), (2, 1)], "src long, dst long")
    vertices = spark.createDataFrame([(1, 1), (2, 1)], "node long, deg long")
    with pytest.raises(RuntimeError):
        random_walk_ranks(edges, vertices, walkers=4, damping=1.0, max_steps=3)


def test_walks_on_one_node_share_a_row(spark, workdir):
    edges = spark.createDataFrame([(1, 2), (1, 3), (2, 1), (2, 9), (3, 1)], "src long, dst long")
    vertices = spark.createDataFrame([(1, 2), (2, 2), (3, 1), (4, 0)], "node long, deg long")
    ranks = random_walk_ranks(edges, vertices, walkers=2000, damping=0.5, state_dir=f"{workdir}/state")
    written = [p for p in os.listdir(f"{workdir}/state") if p.startswith("walk")]
    assert max(spark.read.parquet(f"{workdir}/state/{p}").count() for p in written) <= 4
    exact = {n: 0.25 for n in (1, 2, 3, 4)}
    for _ in range(60):
        back = 0.125 + 0.5 * exact[4] / 4
        exact = {1: back + 0.5 * (exact[2] / 2 + exact[3]), 2: back + 0.25 * exact[1], 3: back + 0.25 * exact[1], 4: back}
    assert {r["node"]: r["rank"] for r in ranks.collect()} == pytest.approx(exact, rel=0.02)
