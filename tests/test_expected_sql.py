"""Every job with expected-result SQL returns the rows DuckDB computes from the same tables."""

from importlib import resources

import pytest

from quire.plans import buying, classify, events, feed, graph, orders, revisions, trends

from .helpers import assert_same, duck

SQL = {p.name[:-4]: p.read_text() for p in resources.files("quire.plans.sql").iterdir()
       if p.name.endswith(".sql")}
MODULES = [orders, graph, classify, feed, revisions, events, trends, buying]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


ORDERED = {"shipments_by_nation", "monthly_shipments", "top_unshipped_orders", "top_customers_by_revenue"}


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_expected_sql(spark, sf, name):
    assert_same(job(name)(spark, sf), duck(sf, SQL[name]), ordered=name in ORDERED)


ODD = ["current_order_lines", "pricing_summary_all_dates", "ship_date_quality", "order_line_orphans",
       "top_unshipped_orders", "monthly_shipments", "distinct_link_records", "link_line_rejects",
       "parse_example_lines", "parse_model_lines", "apply_ensemble_vote", "ingest_line_feed",
       "line_feed_rejects", "supplier_line_share", "orders_with_customer_name", "supplier_skew_profile",
       "suppliers_delaying_orders", "monthly_revenue_restatement", "purchases_after_errors",
       "supplier_revenue_trend", "order_backlog_by_month", "part_substitutes", "revenue_subtotals",
       "event_props_profile", "customer_cohort_retention", "parts_bought_together"]
