"""Reports on a handful of rows where every answer is known, in Parquet and in text."""

import pytest

from quire.plans import orders
from quire.sources.tables import export_tables_as_text

from .tables import small_orders

DAY = "1996-01-01"


@pytest.fixture(scope="module")
def roots(spark, tmp_path_factory):
    parquet = str(tmp_path_factory.mktemp("parquet"))
    small_orders(spark, parquet)
    text = str(tmp_path_factory.mktemp("text"))
    export_tables_as_text(spark, parquet, text)
    return {"parquet": parquet, "text": text}


@pytest.fixture(params=["parquet", "text"])
def fmt(request):
    return request.param


def collect(df):
    return [tuple(r) for r in df.collect()]


def test_shipment_count_counts_lines_and_trims(spark, roots, fmt):
    assert collect(orders.shipment_count(spark, roots[fmt], DAY, fmt=fmt)) == [(3,)]


def test_orders_shipped_on_lists_each_order_once(spark, roots, fmt):
    assert collect(orders.orders_shipped_on(spark, roots[fmt], DAY, fmt=fmt)) == [("K1", 10), ("K3", 30)]


def test_shipped_parts_keeps_repeats_and_drops_unknown_parts(spark, roots, fmt):
    assert collect(orders.shipped_parts(spark, roots[fmt], DAY, fmt=fmt)) == [(10, "bolt", "S1")] * 2


def test_shipments_by_nation_drops_unknown_customers(spark, roots, fmt):
    assert collect(orders.shipments_by_nation(spark, roots[fmt], DAY, fmt=fmt)) == [(3, "CANADA", 2)]


def test_monthly_shipments_uses_length_rule(spark, roots, fmt):
    got = collect(orders.monthly_shipments(spark, roots[fmt], fmt=fmt))
    assert got == [(3, "CANADA", "1996-01", 2), (24, "UNITED STATES", "1996-02", 1)]


def test_pricing_summary_all_measures(spark, roots, fmt):
    got = sorted(collect(orders.pricing_summary(spark, roots[fmt], DAY, fmt=fmt)), key=str)
    assert got == [("N", "O", 6.0, 300.0, 290.0, 294.5, 3.0, 150.0, 0.05, 2),
                   ("R", "F", 1.0, 50.0, 50.0, 55.0, 1.0, 50.0, 0.0, 1)]


def test_top_unshipped_orders_strict_bounds_and_unknown_customer(spark, roots, fmt):
    got = collect(orders.top_unshipped_orders(spark, roots[fmt], DAY, fmt=fmt))
    assert got == [("NA", 30, 300.0, "1995-12-20", 1), ("C2", 20, 270.0, "1995-12-15", 0)]


def test_text_tables_hold_the_same_rows(spark, roots):
    from quire.sources.tables import SCHEMAS, read_table
    for name in SCHEMAS:
        a = read_table(spark, roots["parquet"], name)
        b = read_table(spark, roots["text"], name, "text")
        assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_ship_date_kinds(spark, roots):
    got = dict(collect(orders.ship_date_quality(spark, roots["parquet"])))
    assert got == {"date": 4, "padded": 1, "timed": 1, "month": 1, "null": 1}


def test_lines_sorted_positions_are_a_permutation(spark, sf):
    df = orders.lines_sorted(spark, sf)
    pos = [r[0] for r in df.select("pos").collect()]
    assert sorted(pos) == list(range(1, len(pos) + 1))
    ordered = [tuple(r) for r in df.orderBy("pos").select("l_orderkey", "l_linenumber").collect()]
    assert ordered == sorted(ordered)


def test_output_folder_holds_the_result(spark, roots, tmp_path):
    out = str(tmp_path / "report")
    orders.shipments_by_nation(spark, roots["parquet"], DAY, output=out)
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [(3, "CANADA", 2)]


def test_approximate_reports_meet_their_bounds(spark, sf):
    from pyspark.sql import functions as F

    link = orders.lines_with_customer_nation(spark, sf)
    exact = {r[0]: r[1] for r in link.groupBy("n_nationkey").agg(F.countDistinct("o_custkey")).collect()}
    approx = {r[0]: r[2] for r in orders.approx_distinct_customers_by_nation(spark, sf).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    top = orders.approx_top_suppliers(spark, sf).collect()
    assert top[0][0] == 1 and len(top) == 10


def test_price_quantiles_are_values_near_the_exact_rank(spark, sf):
    import math

    got = {(r[0], r[1]): r[2:] for r in orders.approx_price_quantiles(spark, sf).collect()}
    groups = {}
    for r in spark.read.parquet(f"{sf}/order_lines.parquet").select(
            "l_returnflag", "l_linestatus", "l_extendedprice").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.25, 0.5, 0.75, 0.99), got[key]):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - exact) for r in ranks) <= max(1, 0.01 * n)
