"""Reports on how revenue figures change as late and corrected order lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.dates import trimmed
from quire.functions.money import REVENUE_SCALE, disc_price_units, exact_sum, units_to_double
from quire.plans.feed import new_feed_rows
from quire.plans.orders import monthly_units_by_nation
from quire.session import scratch_path
from quire.sources.tables import ORDER_LINE_COLUMNS, read_parquet_table, read_table

_MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def monthly_revenue_restatement(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Each ship month's lines and revenue as known at its close, and as known today.

    A month closes at midnight on the first day of the next one.  A version of a line holds
    from its arrival until the next version arrives, so looking one version ahead tells
    whether it was current at the close, and whether it is today.
    """
    lines = read_table(spark, root, "order_lines", fmt)
    key = ["l_orderkey", "l_linenumber"]
    order = ["l_loaded_at", "l_extendedprice", "l_quantity"]
    order += [c for c in ORDER_LINE_COLUMNS if c not in order + key]
    versions = Window.partitionBy(*key).orderBy(*order)
    month = F.substring(trimmed("l_shipdate"), 1, 7)
    seen = lines.select(
        F.when(month.rlike(_MONTH), month).alias("month"),
        disc_price_units().alias("_units"),
        "l_loaded_at",
        F.lead("l_loaded_at").over(versions).alias("_next"),
        F.lead(F.lit(True)).over(versions).isNull().alias("_today"),
    ).where(F.col("month").isNotNull())
    close = F.add_months(F.try_to_date(F.concat("month", F.lit("-01")), "yyyy-MM-dd"), 1).cast("timestamp_ntz")
    at_close = (F.col("l_loaded_at") < close) & (F.col("_today") | (F.col("_next") >= close))
    seen = seen.withColumn("_closed", F.coalesce(at_close, F.lit(False))).where("_closed or _today")

    def figures(flag: str, lines: str, revenue: str) -> list:
        units = F.when(F.col(flag), F.col("_units")).otherwise(F.lit(0))
        return [F.count_if(F.col(flag)).alias(lines), units_to_double(exact_sum(units), REVENUE_SCALE).alias(revenue)]

    return seen.groupBy("month").agg(
        *figures("_closed", "closed_lines", "closed_revenue"), *figures("_today", "lines", "revenue")
    )


def monthly_report_refresh(spark: SparkSession, root: str, table: str | None = None,
                           output: str | None = None) -> DataFrame:
    """Nations and months whose revenue report changes with the line feed, before and after.

    Only the new feed lines are joined to their nations; their sums are added to the old
    report.  ``table`` is the order-line table that the feed is merged into (default:
    ``order_lines``); once it holds the feed, nothing changes any more.  With ``output``,
    the whole refreshed report is written there.
    """
    base = read_parquet_table(spark, root, "order_lines") if table is None else spark.read.parquet(table)
    lookups = [read_parquet_table(spark, root, name) for name in ("order_heads", "customers", "countries")]
    added = new_feed_rows(base, read_parquet_table(spark, root, "line_feed"))
    before = monthly_units_by_nation(base, *lookups)
    gained = monthly_units_by_nation(added, *lookups)
    # one row per nation and month
    path = scratch_path(spark, "refreshed-report")
    before.withColumnsRenamed({"lines": "_l", "_units": "_u"}).join(
        gained.withColumnsRenamed({"lines": "_more_l", "_units": "_more_u"}), ["n_nationkey", "n_name", "month"], "full"
    ).write.parquet(path)
    both = spark.read.parquet(path)
    none = F.lit(0)
    lines_before, units_before = F.coalesce("_l", none), F.coalesce("_u", none)
    lines_after = lines_before + F.coalesce("_more_l", none)
    revenue_after = units_to_double(units_before + F.coalesce("_more_u", none), REVENUE_SCALE)
    group = ["n_nationkey", "n_name", "month"]
    if output is not None:
        both.select(*group, lines_after.alias("lines"), revenue_after.alias("revenue")).write.parquet(output)
    return both.where(F.col("_more_l").isNotNull()).select(
        *group, lines_before.alias("lines_before"), lines_after.alias("lines_after"),
        units_to_double(units_before, REVENUE_SCALE).alias("revenue_before"), revenue_after.alias("revenue_after"),
    )
