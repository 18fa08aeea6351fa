"""The shared order tables exported as pipe-delimited text give the same rows and reports."""

import pytest

from quire.plans import orders
from quire.sources.tables import SCHEMAS, export_tables_as_text, read_table

REPORTS = [orders.shipment_count, orders.orders_shipped_on, orders.shipped_parts, orders.shipments_by_nation,
           orders.monthly_shipments, orders.pricing_summary, orders.top_unshipped_orders]


@pytest.fixture(scope="module")
def text_root(spark, sf, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tbl"))
    export_tables_as_text(spark, sf, root)
    return root


def test_every_table_round_trips(spark, sf, text_root):
    for name in SCHEMAS:
        a = read_table(spark, sf, name).select(*[f.name for f in SCHEMAS[name].fields])
        b = read_table(spark, text_root, name, "text")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


@pytest.mark.parametrize("job", REPORTS, ids=lambda j: j.__name__)
def test_reports_agree_across_formats(spark, sf, text_root, job):
    a = [tuple(r) for r in job(spark, sf).collect()]
    b = [tuple(r) for r in job(spark, text_root, fmt="text").collect()]
    assert sorted(a, key=repr) == sorted(b, key=repr)
