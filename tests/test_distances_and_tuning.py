"""Link distances and filter tuning against plain Python."""

import math
from collections import defaultdict

import pytest

from quire.plans import graph, tuning
from quire.sources.tables import read_parquet_table


def plain_distances(edges, seeds):
    onward = defaultdict(set)
    for a, b in edges:
        onward[a].add(b)
    nodes = {x for e in edges for x in e if x is not None}
    found = set()
    for s in {s for s, _ in seeds}:
        level, seen, hops = {n for t, n in seeds if t == s and n in nodes}, set(), 0
        while level:
            found |= {(s, n, hops) for n in level}
            seen |= level
            level, hops = {b for a in level for b in onward[a] if b is not None} - seen, hops + 1
    return found


def test_link_distances_equal_a_plain_search(spark, sf):
    edges, vertices = graph.link_graph(read_parquet_table(spark, sf, "link_lines"))
    pairs = [(r["src"], r["dst"]) for r in edges.collect()] + [(r["node"], None) for r in vertices.collect()]
    seeds = {(r["set_id"], r["node"]) for r in read_parquet_table(spark, sf, "seed_nodes").collect()}
    got = [tuple(r) for r in graph.link_distance_by_set(spark, sf).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_distances(pairs, seeds)


def test_link_distances_on_a_chain_with_a_loop(spark, workdir):
    lines = ["1\t2", "2\t3\t3\t2", "3\t4", "4\t1", "1\t2", "9", "bad\t1", ""]
    spark.createDataFrame([(x,) for x in lines], "line string").write.parquet(f"{workdir}/link_lines.parquet")
    spark.createDataFrame([(1, 3), (1, 3), (1, 77), (2, 9), (3, 77)], "set_id int, node long").write.parquet(
        f"{workdir}/seed_nodes.parquet"
    )
    got = {tuple(r) for r in graph.link_distance_by_set(spark, workdir).collect()}
    assert got == {(1, 3, 0), (1, 4, 1), (1, 1, 2), (1, 2, 3), (2, 9, 0)}


def plain_model(rows, rate):
    """Weights of the sharded one-pass trainer."""
    shards, total = defaultdict(list), defaultdict(float)
    for doc, label, features in rows:
        shards[int(doc[1:]) % 8].append((doc, label, features))
    for held in shards.values():
        w = defaultdict(float)
        for _, label, features in sorted(held, key=lambda r: (r[0], " ".join([r[0], r[1], *map(str, r[2])]))):
            step = rate * ((label == "spam") - 1 / (1 + math.exp(-sum(w[f] for f in features))))
            for f in features:
                w[f] += step
        for f, x in w.items():
            total[f] += x
    return {f: x / len(shards) for f, x in total.items()}


def test_tuning_equals_plain_cross_validation(spark, workdir):
    # made-up mail: features 1 to 5 lean to spam, 6 to 10 to good mail
    rows = [(f"d{i}", "spam" if i % 3 == 0 else "ham", [1 + (i * 7 + k * 3 + 5 * (i % 3 > 0)) % 10 for k in range(i % 4)])
            for i in range(240)]
    text = [" ".join([d, y, *map(str, f)]) for d, y, f in rows]
    spark.createDataFrame([(x,) for x in [*text, "", "d5"]], "line string").write.parquet(f"{workdir}/example_lines.parquet")
    got = {r["rate"]: r for r in tuning.spam_filter_tuning(spark, workdir, output=f"{workdir}/tuned").collect()}
    want = {}
    for rate in tuning.RATES:
        scores = []
        for fold in range(5):
            w = plain_model([r for r in rows if int(r[0][1:]) % 5 != fold], rate)
            scores += [(round(sum(w.get(f, 0.0) for f in fs), 9), y == "spam") for d, y, fs in rows if int(d[1:]) % 5 == fold]
        good, spam = ([s for s, y in scores if y == kind] for kind in (False, True))
        least = min(t for t, _ in scores if 100 * sum(s > t for s in good) <= len(good))
        want[rate] = (least, sum(s > least for s in spam) / len(spam), sum(s > least for s in good) / len(good))
    assert set(got) == set(want)
    for rate, values in want.items():
        assert [got[rate][c] for c in ("threshold", "caught", "lost")] == pytest.approx(values, abs=2e-9)
    chosen = min(want, key=lambda r: (-want[r][1], r))
    assert [r for r in got if got[r]["chosen"]] == [chosen]
    stored = {}
    for r in spark.read.text(f"{workdir}/tuned/model").collect():
        feature, weight = r["value"].strip("()").split(",")
        stored[int(feature)] = float(weight)
    assert stored == pytest.approx(plain_model(rows, chosen), abs=1e-9)
    assert float(spark.read.text(f"{workdir}/tuned/threshold").first()[0]) == got[chosen]["threshold"]


def test_tuning_needs_both_kinds(spark, workdir):
    spark.createDataFrame([("d1 ham 3",)], "line string").write.parquet(f"{workdir}/example_lines.parquet")
    with pytest.raises(ValueError):
        tuning.spam_filter_tuning(spark, workdir)
