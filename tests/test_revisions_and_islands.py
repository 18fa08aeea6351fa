"""Report refresh, report runs over stock tables, naive Bayes and link islands, against plain recomputation."""

import math
from collections import Counter

from pyspark.sql import functions as F

from quire.functions.money import REVENUE_SCALE
from quire.plans import bayes, feed, graph, orders, report_run, revisions
from quire.sources.tables import SCHEMAS, STOCK_NAMES, read_parquet_table, write_text_table


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_refresh_equals_report_over_merged_table(spark, sf, workdir):
    table, output = f"{workdir}/merged", f"{workdir}/report"
    changed = revisions.monthly_report_refresh(spark, sf, output=output)
    feed.merge_line_feed(spark, sf, table)
    lookups = [read_parquet_table(spark, sf, t) for t in ("order_heads", "customers", "countries")]
    after = orders.monthly_units_by_nation(spark.read.parquet(table), *lookups)
    want = {(r["n_nationkey"], r["month"]): (r["lines"], float(r["_units"]) / 10**REVENUE_SCALE) for r in after.collect()}
    assert {(r["n_nationkey"], r["month"]): (r["lines"], r["revenue"])
            for r in spark.read.parquet(output).collect()} == want
    got = changed.collect()
    assert got and all(r["lines_after"] > r["lines_before"] for r in got)
    assert all((r["lines_after"], r["revenue_after"]) == want[r["n_nationkey"], r["month"]] for r in got)
    assert revisions.monthly_report_refresh(spark, sf, table=table).count() == 0


def test_report_run_is_the_same_from_stock_files(spark, data_dir, workdir):
    root = f"{data_dir}/sf0.001"
    stock = f"{workdir}/stock"
    for name, file in STOCK_NAMES.items():
        kept = [f.name for f in SCHEMAS[name].fields if f.name != "l_loaded_at"]
        df = read_parquet_table(spark, root, name).select(*kept)
        df.write.parquet(f"{stock}/{file}.parquet")
        write_text_table(df, f"{stock}/{file}.tbl")
    want = rows(report_run.report_run(spark, root, "parquet"))
    assert {r[0] for r in want} == {report.__name__ for report in report_run.REPORTS}
    assert rows(report_run.report_run(spark, stock, "stock-text", output=f"{workdir}/lines")) == want
    assert rows(report_run.report_run(spark, stock, "stock-parquet")) == want
    assert spark.read.text(f"{workdir}/lines/shipment_count").first()[0].startswith("(")


def test_naive_bayes_matches_plain_counts(spark, workdir):
    # made-up examples: document number, label and feature ids
    lines = ["d1 spam 1 1 2", "d2 ham 2 3", "d3 spam 1", "d4 ham 3 3 4", "d5 spam 1 9", "d10 ham 3", "d15 ham", "bad"]
    spark.createDataFrame([(x,) for x in lines], "line string").write.parquet(f"{workdir}/example_lines.parquet")
    spam, ham = Counter([1, 1, 2, 1]), Counter([2, 3, 3, 3, 4])
    v = len(spam | ham)

    def weight(f):
        if f not in spam | ham:
            return 0.0
        return math.log((spam[f] + 1) / (spam.total() + v)) - math.log((ham[f] + 1) / (ham.total() + v))

    got = {r["doc_id"]: r for r in bayes.naive_bayes_spam_filter(spark, workdir, f"{workdir}/m", f"{workdir}/o").collect()}
    assert set(got) == {"d5", "d10", "d15"}
    for doc, features in {"d5": [1, 9], "d10": [3], "d15": []}.items():
        score = sum(map(weight, features))
        assert math.isclose(got[doc]["score"], score, abs_tol=1e-9)
        assert got[doc]["prediction"] == ("spam" if score > 0 else "ham")
    assert spark.read.text(f"{workdir}/m/weights").count() == v and spark.read.text(f"{workdir}/o").count() == 3


def test_islands_and_suggestions_match_plain_search(spark, sf):
    edges, vertices = (x.collect() for x in graph.link_graph(read_parquet_table(spark, sf, "link_lines")))
    parent = {r["node"]: r["node"] for r in vertices} | {r["dst"]: r["dst"] for r in edges}

    def root(x):
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for r in edges:
        a, b = root(r["src"]), root(r["dst"])
        parent[max(a, b)] = min(a, b)
    sizes = Counter(map(root, parent))
    assert rows(graph.link_components(spark, sf)) == sorted(((n, root(n), sizes[root(n)]) for n in parent), key=repr)

    sources, linked = {}, {}
    for r in read_parquet_table(spark, sf, "seed_nodes").collect():
        sources.setdefault(r["set_id"], set()).add(r["node"])
    for r in edges:
        linked.setdefault(r["src"], set()).add(r["dst"])
    ranked = {}
    for r in graph.personalized_pagerank_all_sets(spark, sf).where(F.col("rank") > 0).collect():
        known = sources[r["set_id"]].union(*(linked.get(s, set()) for s in sources[r["set_id"]]))
        if r["node"] not in known:
            ranked.setdefault(r["set_id"], []).append((-round(r["rank"], 12), r["node"]))
    want = {(s, i + 1, node) for s, found in ranked.items() for i, (_, node) in enumerate(sorted(found)[:20])}
    assert {(r["set_id"], r["pos"], r["node"]) for r in graph.link_suggestions_by_set(spark, sf).collect()} == want
