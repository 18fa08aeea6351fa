"""All order reports in one run, with every result in one long table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.plans import orders
from quire.session import scratch_path
from quire.sources.tables import SCHEMAS, read_table
from quire.sources.writers import write_result

#: Each report and the SQL order of its rows.
REPORTS = {
    orders.shipment_count: "answer",
    orders.orders_shipped_on: "o_orderkey, o_clerk",
    orders.shipped_parts: "l_orderkey, p_name, s_name",
    orders.shipments_by_nation: "n_nationkey",
    orders.monthly_shipments: "month, n_nationkey",
    orders.pricing_summary: "l_returnflag, l_linestatus",
    orders.top_unshipped_orders: "revenue desc, o_orderkey",
}


def cells(report: str, rows: DataFrame, order: str) -> DataFrame:
    """``(report, pos, field, text, number)`` for every value of a small result.

    Doubles are in ``number``, all other values in ``text``.
    """
    # every report is a short list, so one task can number its rows
    pos = F.expr(f"row_number() over (order by {order})").alias("pos")
    values = F.array(*[
        F.struct(
            F.lit(c).alias("field"),
            (F.lit(None) if kind == "double" else F.col(c)).cast("string").alias("text"),
            (F.col(c) if kind == "double" else F.lit(None)).cast("double").alias("number"),
        )
        for c, kind in rows.dtypes
    ])
    return rows.select(pos, values.alias("_cells")).select(F.lit(report).alias("report"), "pos", F.inline("_cells"))


def report_run(spark: SparkSession, root: str, fmt: str = "stock-text", output: str | None = None) -> DataFrame:
    """All order reports over the tables under ``root``, one row per result cell.

    ``fmt`` is a format of :func:`quire.sources.tables.read_table`.  With ``output``, each
    report is also written to a folder of its name there, as ``(3,CANADA,12)`` lines.
    """
    if fmt.endswith("text"):
        # seven reports read the same tables; the text is parsed once
        parsed = scratch_path(spark, "report-tables")
        for name in SCHEMAS:
            read_table(spark, root, name, fmt).write.parquet(f"{parsed}/{name}.parquet")
        root, fmt = parsed, "parquet"
    results = []
    for report, order in REPORTS.items():
        rows = report(spark, root, fmt=fmt)
        if output is not None:
            write_result(rows, f"{output}/{report.__name__}", fmt="text")
        results.append(cells(report.__name__, rows, order))
    return reduce(DataFrame.unionByName, results)
