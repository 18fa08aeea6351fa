"""The physical plans have the shape the jobs are written for."""

import re

from quire.plans import classify, orders

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(df) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^>]*>)", df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))


def test_top_k_without_full_sort(spark, sf):
    assert "TakeOrderedAndProject" in plan(orders.orders_shipped_on(spark, sf))
    assert "TakeOrderedAndProject" in plan(orders.first_orders_by_key(spark, sf))


def test_scans_read_only_needed_columns(spark, sf):
    schemas = read_schemas(orders.lines_with_customer_nation(spark, sf))
    assert "struct<l_orderkey:bigint,l_linenumber:int>" in schemas
    assert all("comment" not in s for s in schemas)


def test_countries_are_broadcast_after_the_size_check(spark, sf):
    assert "BroadcastExchange" in plan(orders.shipments_by_nation(spark, sf))


def test_scoring_stays_in_the_jvm(spark, sf):
    p = plan(classify.apply_ensemble_vote(spark, sf))
    assert not any(n in p for n in PYTHON_NODES)


def test_top_features_limit_rows_before_the_shuffle(spark, sf):
    assert "WindowGroupLimit" in plan(classify.top_spam_features(spark, sf))


def test_money_sums_are_exact_integers(spark, sf):
    p = plan(orders.pricing_summary_all_dates(spark, sf))
    assert "decimal(38,0)" in p and "partial_sum" in p
