"""Order and shipping reports over the order tables.

Every job takes the session and an input ``root`` holding the tables (``fmt="parquet"``
or ``fmt="text"`` for pipe-delimited ``.tbl`` files, same rows either way) and returns a
lazy DataFrame.  Jobs that produce a report also accept ``output`` to write the rows.

Plan shape, for large inputs:

* date and name filters are applied before any join;
* counts and revenue per nation are summed per order, then per customer, before customers
  are looked up, so neither the line table nor a customer with many orders meets that join;
* measures are aggregated per order before a join wherever the result is per order or
  coarser, so a join sees one row per order instead of one per line;
* only the countries table is hinted for broadcast (after a size check); other
  dimensions grow with the data and are left to adaptive execution;
* money is summed exactly as integer units (see :mod:`quire.functions.money`).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.dates import date_kind, day_of, month_of
from quire.functions.money import (
    CHARGE_SCALE,
    RATE_SCALE,
    REVENUE_SCALE,
    charge_units,
    disc_price_units,
    exact_sum,
    price_cents,
    rate_points,
    units_to_double,
)
from quire.operators.joins import lookup_or_default, sized_broadcast
from quire.operators.ordering import with_positions
from quire.sources.tables import ORDER_LINE_COLUMNS, read_table
from quire.sources.writers import write_result

#: Default day for the single-day reports.
SHIP_DAY = "1996-01-10"
#: Default cut-off day for the placed-before / shipped-after reports.
CUTOFF_DAY = "1995-03-15"
#: Default nations for the nation-filtered reports.
NATIONS = ("CANADA", "UNITED STATES")

#: Countries are a fixed-size table; broadcast them below this many rows.
COUNTRY_ROWS = 10_000


def _day(d) -> F.Column:
    return F.lit(date.fromisoformat(str(d)))


def _tables(spark: SparkSession, root: str, fmt: str):
    return lambda name: read_table(spark, root, name, fmt)


def _finish(df: DataFrame, output: str | None, mode: str) -> DataFrame:
    if output is not None:
        write_result(df, output, mode)
    return df


def lines_on_day(lines: DataFrame, day) -> DataFrame:
    """Lines whose ship day is ``day``."""
    d = str(day)
    # the cheap substring test runs first and skips date parsing for most rows
    return lines.where(F.col("l_shipdate").contains(d) & (day_of("l_shipdate") == _day(d)))


def revenue_units(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Exact discounted revenue (units of 1e-6) and line count per key."""
    return lines.groupBy(*keys).agg(
        exact_sum(disc_price_units()).alias("_units"), F.count(F.lit(1)).alias("_lines")
    )


def customer_nations(customers: DataFrame, countries: DataFrame) -> DataFrame:
    """``(c_custkey, c_name, n_nationkey, n_name)`` for customers whose nation exists."""
    nations = sized_broadcast(countries.select("n_nationkey", "n_name"), COUNTRY_ROWS)
    return customers.select("c_custkey", "c_name", "c_nationkey").join(
        nations, F.col("c_nationkey") == F.col("n_nationkey")
    ).drop("c_nationkey")


def link_lines_to_nation(lines: DataFrame, heads: DataFrame, customers: DataFrame,
                         countries: DataFrame) -> DataFrame:
    """Lines joined to order, customer and nation; lines missing any link are dropped."""
    order_nation = heads.select("o_orderkey", "o_custkey").join(
        customer_nations(customers, countries), F.col("o_custkey") == F.col("c_custkey")
    ).drop("c_custkey")
    return lines.join(order_nation, F.col("l_orderkey") == F.col("o_orderkey")).drop("o_orderkey")


def sums_by_nation(per_order: DataFrame, heads: DataFrame, customers: DataFrame, countries: DataFrame,
                   sums: list[str], also: tuple[str, ...] = ()) -> DataFrame:
    """Columns ``sums`` of ``per_order(l_orderkey, ...)`` added up per customer nation and the
    columns ``also``; orders missing any link are dropped."""
    added = [F.sum(c).alias(c) for c in sums]
    per_customer = per_order.join(
        heads.select("o_orderkey", "o_custkey"), F.col("l_orderkey") == F.col("o_orderkey")
    ).groupBy("o_custkey", *also).agg(*added)
    nations = customer_nations(customers, countries)
    return per_customer.join(nations, F.col("o_custkey") == F.col("c_custkey")).groupBy(
        "n_nationkey", "n_name", *also
    ).agg(*added)


def _pricing_aggregate(lines: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    agg = lines.groupBy("l_returnflag", "l_linestatus").agg(
        F.sum("l_quantity").alias("sum_qty"),
        exact_sum(price_cents("l_extendedprice")).alias("_cents"),
        exact_sum(disc_price_units()).alias("_disc"),
        exact_sum(charge_units()).alias("_charge"),
        exact_sum(rate_points("l_discount")).alias("_points"),
        n.alias("count_order"),
    )
    base = units_to_double(F.col("_cents"), 2)
    return agg.select(
        "l_returnflag",
        "l_linestatus",
        F.col("sum_qty").cast("double").alias("sum_qty"),
        base.alias("sum_base_price"),
        units_to_double(F.col("_disc"), REVENUE_SCALE).alias("sum_disc_price"),
        units_to_double(F.col("_charge"), CHARGE_SCALE).alias("sum_charge"),
        (F.col("sum_qty") / F.col("count_order")).alias("avg_qty"),
        (base / F.col("count_order")).alias("avg_price"),
        (units_to_double(F.col("_points"), RATE_SCALE) / F.col("count_order")).alias("avg_disc"),
        "count_order",
    )


# ---------------------------------------------------------------------------------------
# whole-table summaries


def line_count_total(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Number of order-line rows (repeats and corrections included)."""
    lines = _tables(spark, root, fmt)("order_lines")
    return lines.agg(F.count(F.lit(1)).alias("answer"))


def line_count_by_flag_status(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Order lines per (return flag, line status) as stored; null is its own group."""
    lines = _tables(spark, root, fmt)("order_lines")
    return lines.groupBy("l_returnflag", "l_linestatus").agg(F.count(F.lit(1)).alias("count"))


def revenue_by_order(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Discounted revenue per order key over all of its lines."""
    lines = _tables(spark, root, fmt)("order_lines")
    return revenue_units(lines, ["l_orderkey"]).select(
        "l_orderkey", units_to_double(F.col("_units"), REVENUE_SCALE).alias("revenue")
    )


def total_revenue(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Discounted revenue over all lines; 0 on an empty table."""
    lines = _tables(spark, root, fmt)("order_lines")
    total = F.coalesce(exact_sum(disc_price_units()), F.lit(0).cast("decimal(38,0)"))
    return lines.agg(units_to_double(total, REVENUE_SCALE).alias("total"))


def pricing_summary_all_dates(spark: SparkSession, root: str, fmt: str = "parquet",
                              output: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Pricing totals and means per return flag and line status over every line."""
    lines = _tables(spark, root, fmt)("order_lines")
    return _finish(_pricing_aggregate(lines), output, mode)


def pricing_summary(spark: SparkSession, root: str, day=SHIP_DAY, fmt: str = "parquet",
                    output: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Pricing totals and means per return flag and line status for one ship day."""
    lines = _tables(spark, root, fmt)("order_lines")
    return _finish(_pricing_aggregate(lines_on_day(lines, day)), output, mode)


def ship_date_quality(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Order lines counted by the kind of ship date text they carry."""
    lines = _tables(spark, root, fmt)("order_lines")
    return lines.groupBy(date_kind("l_shipdate").alias("kind")).agg(F.count(F.lit(1)).alias("count"))


def supplier_line_share(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Lines, revenue and share of all lines per supplier key."""
    t = _tables(spark, root, fmt)
    lines = t("order_lines")
    per = revenue_units(lines, ["l_suppkey"])
    # the row count comes from the files' footers and reaches the plan as a literal
    total = lines.count()
    names = t("suppliers").select("s_suppkey", "s_name")
    out = per.join(names, F.col("l_suppkey") == F.col("s_suppkey"), "left")
    return out.select(
        "l_suppkey",
        "s_name",
        F.col("_lines").alias("lines"),
        units_to_double(F.col("_units"), REVENUE_SCALE).alias("revenue"),
        (F.col("_lines") / F.lit(float(total) if total else float("nan"))).alias("share"),
    )


def supplier_skew_profile(spark: SparkSession, root: str, tops=(1, 10, 100), fmt: str = "parquet") -> DataFrame:
    """Rows, and share of all rows, that the suppliers with the most order lines hold together.

    Shows whether a join on the supplier key needs its hot keys split.  Lines without a
    supplier key count as one more supplier; the share is null on an empty table.
    """
    lines = _tables(spark, root, fmt)("order_lines")
    counts = lines.groupBy("l_suppkey").agg(F.count(F.lit(1)).alias("n"))
    # only the largest groups reach the one-partition window
    largest = counts.orderBy(F.desc("n")).limit(max(tops)).select(
        "n", F.row_number().over(Window.orderBy(F.desc("n"))).alias("place")
    )
    held = largest.agg(*[F.sum(F.when(F.col("place") <= k, F.col("n"))).alias(f"_{k}") for k in tops])
    rows = F.array(*[
        F.struct(F.lit(k).alias("top"), F.coalesce(F.col(f"_{k}"), F.lit(0)).alias("lines")) for k in tops
    ])
    total = lines.count() or None
    return held.select(F.inline(rows)).withColumn("share", F.col("lines") / F.lit(total).cast("double"))


def suppliers_delaying_orders(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Suppliers that were the only late one in orders shared with other suppliers.

    A line is late when it was received after the day it was committed for.  The smallest
    and largest supplier key of an order, over all and over late lines, tell whether there
    is more than one, so one aggregation per order is enough.
    """
    t = _tables(spark, root, fmt)
    late = F.when(day_of("l_receiptdate") > day_of("l_commitdate"), F.col("l_suppkey"))
    per_order = t("order_lines").groupBy("l_orderkey").agg(
        F.min("l_suppkey").alias("_first"), F.max("l_suppkey").alias("_last"),
        F.min(late).alias("l_suppkey"), F.max(late).alias("_late"),
    )
    alone = per_order.where((F.col("_first") < F.col("_last")) & (F.col("l_suppkey") == F.col("_late")))
    counts = alone.groupBy("l_suppkey").agg(F.count(F.lit(1)).alias("orders"))
    names = t("suppliers").select("s_suppkey", "s_name")
    return counts.join(names, F.col("l_suppkey") == F.col("s_suppkey"), "left").select("l_suppkey", "s_name", "orders")


def current_order_lines(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """One row per (order key, line number): the latest arrival; ties by price, quantity.

    A single aggregation keeps the greatest ``(l_loaded_at, l_extendedprice, l_quantity,
    ...)`` struct per key.  Rows that tie on all three are told apart by their remaining
    columns in stored order (greater first, a null below any value), so the choice is
    deterministic.  Rows are dealt by their key first: nearly every key has one row, so
    aggregating before the shuffle would sort all rows once more and merge next to none.
    """
    lines = _tables(spark, root, fmt)("order_lines")
    rank_first = ["l_loaded_at", "l_extendedprice", "l_quantity"]
    rest = [c for c in ORDER_LINE_COLUMNS if c not in rank_first + ["l_orderkey", "l_linenumber"]]
    best = lines.repartition("l_orderkey", "l_linenumber").groupBy("l_orderkey", "l_linenumber").agg(
        F.max(F.struct(*rank_first, *rest)).alias("_best")
    )
    return best.select(
        *[F.col(c) if c in ("l_orderkey", "l_linenumber") else F.col(f"_best.{c}").alias(c)
          for c in ORDER_LINE_COLUMNS]
    )


def order_line_orphans(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Lines whose order, part or supplier does not exist, with which lookups fail.

    The keys that do not exist are found among the distinct keys.  They are few in a sound
    table, so that the lines themselves need no shuffle to meet them.
    """
    t = _tables(spark, root, fmt)
    lines = t("order_lines").select("l_orderkey", "l_linenumber", "l_partkey", "l_suppkey")
    lookups = [("l_orderkey", "order_heads", "o_orderkey", "missing_order"),
               ("l_partkey", "parts", "p_partkey", "missing_part"),
               ("l_suppkey", "suppliers", "s_suppkey", "missing_supplier")]
    j = lines
    for key, table, own, flag in lookups:
        used = lines.select(F.col(key).alias(own)).where(F.col(own).isNotNull()).distinct()
        absent = used.join(t(table).select(own), own, "left_anti")
        j = j.join(absent, F.col(key) == F.col(own), "left").withColumn(
            flag, F.col(key).isNull() | F.col(own).isNotNull()
        ).drop(own)
    out = j.select("l_orderkey", "l_linenumber", *[flag for *_, flag in lookups])
    return out.where(F.col("missing_order") | F.col("missing_part") | F.col("missing_supplier"))


def lines_sorted(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Every line with its 1-based position in (order key, line number) order."""
    lines = _tables(spark, root, fmt)("order_lines").select(
        "l_orderkey", "l_linenumber", "l_loaded_at"
    )
    out = with_positions(lines, [F.col("l_orderkey"), F.col("l_linenumber"), F.col("l_loaded_at")])
    return out.select("pos", "l_orderkey", "l_linenumber", "l_loaded_at")


# ---------------------------------------------------------------------------------------
# row-level views


def lines_shipped_on(spark: SparkSession, root: str, day=SHIP_DAY, fmt: str = "parquet") -> DataFrame:
    """All lines shipped on ``day``, all columns unchanged."""
    return lines_on_day(_tables(spark, root, fmt)("order_lines"), day).select(*ORDER_LINE_COLUMNS)


def orders_placed_before(spark: SparkSession, root: str, day=CUTOFF_DAY, fmt: str = "parquet") -> DataFrame:
    """Orders whose order day is strictly before ``day``."""
    heads = _tables(spark, root, fmt)("order_heads")
    return heads.where(day_of("o_orderdate") < _day(day)).select("o_orderkey", "o_custkey", "o_orderdate")


def customers_in_nations(spark: SparkSession, root: str, names=NATIONS, fmt: str = "parquet") -> DataFrame:
    """Customers whose nation name is in ``names`` (exact, case-sensitive)."""
    t = _tables(spark, root, fmt)
    nations = t("countries").where(F.col("n_name").isin(list(names)))
    return customer_nations(t("customers"), nations).select("c_custkey", "c_name", "n_nationkey", "n_name")


def line_ship_months(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Ship month of every line by the length rule (``0000-00`` when too short or null)."""
    lines = _tables(spark, root, fmt)("order_lines")
    return lines.select("l_orderkey", "l_linenumber", month_of("l_shipdate").alias("month"))


def line_pricing(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Discounted price and charge of every line."""
    lines = _tables(spark, root, fmt)("order_lines")
    return lines.select(
        "l_orderkey",
        "l_linenumber",
        units_to_double(disc_price_units(), REVENUE_SCALE).alias("disc_price"),
        units_to_double(charge_units(), CHARGE_SCALE).alias("charge"),
    )


def orders_with_line_on(spark: SparkSession, root: str, day=SHIP_DAY, fmt: str = "parquet") -> DataFrame:
    """Each order with at least one line shipped on ``day``, once."""
    t = _tables(spark, root, fmt)
    shipped = lines_on_day(t("order_lines"), day).select("l_orderkey")
    heads = t("order_heads").select("o_orderkey", "o_custkey", "o_orderdate")
    return heads.join(shipped, F.col("o_orderkey") == F.col("l_orderkey"), "left_semi")


def lines_with_part_supplier(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Lines with part and supplier names; lines missing either are dropped."""
    t = _tables(spark, root, fmt)
    lines = t("order_lines").select("l_orderkey", "l_linenumber", "l_partkey", "l_suppkey")
    return _with_part_supplier(lines, t).select(
        "l_orderkey", "l_linenumber", "l_partkey", "p_name", "l_suppkey", "s_name"
    )


def _with_part_supplier(lines: DataFrame, t) -> DataFrame:
    parts = t("parts").select("p_partkey", "p_name")
    sups = t("suppliers").select("s_suppkey", "s_name")
    return lines.join(parts, F.col("l_partkey") == F.col("p_partkey")).join(
        sups, F.col("l_suppkey") == F.col("s_suppkey")
    )


def lines_with_customer_nation(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Lines with the ordering customer and that customer's nation."""
    t = _tables(spark, root, fmt)
    lines = t("order_lines").select("l_orderkey", "l_linenumber")
    j = link_lines_to_nation(lines, t("order_heads"), t("customers"), t("countries"))
    return j.select("l_orderkey", "l_linenumber", "o_custkey", "c_name", "n_nationkey", "n_name")


def orders_with_customer_name(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Every order with its customer's name, ``NA`` when the customer does not exist."""
    t = _tables(spark, root, fmt)
    heads = t("order_heads").select("o_orderkey", "o_custkey")
    return lookup_or_default(heads, t("customers"), "o_custkey", "c_custkey", "c_name", "NA")


# ---------------------------------------------------------------------------------------
# joined reports


def order_revenue_after(spark: SparkSession, root: str, day=CUTOFF_DAY, fmt: str = "parquet") -> DataFrame:
    """Per order placed before ``day``: revenue and count of its lines shipped after it."""
    t = _tables(spark, root, fmt)
    return _revenue_after(t, day).select(
        "o_orderkey", units_to_double(F.col("_units"), REVENUE_SCALE).alias("revenue"),
        F.col("_lines").alias("line_count"),
    )


def _revenue_after(t, day) -> DataFrame:
    d = _day(day)
    late = t("order_lines").where(day_of("l_shipdate") > d)
    per_order = revenue_units(late, ["l_orderkey"])
    placed = t("order_heads").where(day_of("o_orderdate") < d)
    return placed.join(per_order, F.col("o_orderkey") == F.col("l_orderkey"))


def top_unshipped_orders(spark: SparkSession, root: str, day=CUTOFF_DAY, k: int = 5,
                         fmt: str = "parquet", output: str | None = None,
                         mode: str = "errorifexists") -> DataFrame:
    """The ``k`` orders placed before ``day`` with most revenue from lines shipped after it.

    Revenue is summed per order before the join; the customer name is looked up for the
    ``k`` winners only.
    """
    t = _tables(spark, root, fmt)
    top = (
        _revenue_after(t, day)
        .select(
            "o_orderkey", "o_custkey", "o_orderdate", "o_shippriority",
            units_to_double(F.col("_units"), REVENUE_SCALE).alias("revenue"),
        )
        .orderBy(F.desc("revenue"), F.asc("o_orderkey"))
        .limit(k)
    )
    named = lookup_or_default(top, t("customers"), "o_custkey", "c_custkey", "c_name", "NA")
    out = named.select("c_name", "o_orderkey", "revenue", "o_orderdate", "o_shippriority")
    return _finish(out.orderBy(F.desc("revenue"), F.asc("o_orderkey")), output, mode)


def shipment_count(spark: SparkSession, root: str, day=SHIP_DAY, fmt: str = "parquet",
                   output: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Number of lines shipped on ``day``."""
    lines = _tables(spark, root, fmt)("order_lines")
    out = lines_on_day(lines.select("l_shipdate"), day).agg(F.count(F.lit(1)).alias("answer"))
    return _finish(out, output, mode)


def orders_shipped_on(spark: SparkSession, root: str, day=SHIP_DAY, k: int = 20,
                      fmt: str = "parquet", output: str | None = None,
                      mode: str = "errorifexists") -> DataFrame:
    """Clerk and key of the ``k`` lowest-keyed orders with a line shipped on ``day``."""
    t = _tables(spark, root, fmt)
    shipped = lines_on_day(t("order_lines"), day).select("l_orderkey")
    heads = t("order_heads").select("o_clerk", "o_orderkey")
    out = heads.join(shipped, F.col("o_orderkey") == F.col("l_orderkey"), "left_semi")
    return _finish(out.orderBy("o_orderkey").limit(k), output, mode)


def shipped_parts(spark: SparkSession, root: str, day=SHIP_DAY, k: int = 20, fmt: str = "parquet",
                  output: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Part and supplier names of the ``k`` lowest-keyed lines shipped on ``day``."""
    t = _tables(spark, root, fmt)
    lines = lines_on_day(t("order_lines"), day).select("l_orderkey", "l_partkey", "l_suppkey")
    out = _with_part_supplier(lines, t).select("l_orderkey", "p_name", "s_name")
    out = out.orderBy(F.asc_nulls_first("l_orderkey"), F.asc_nulls_first("p_name"),
                      F.asc_nulls_first("s_name")).limit(k)
    return _finish(out, output, mode)


def _count_by_nation(lines: DataFrame, t) -> DataFrame:
    per_order = lines.groupBy("l_orderkey").agg(F.count(F.lit(1)).alias("count"))
    out = sums_by_nation(per_order, t("order_heads"), t("customers"), t("countries"), ["count"])
    return out.orderBy("n_nationkey")


def shipments_by_nation(spark: SparkSession, root: str, day=SHIP_DAY, fmt: str = "parquet",
                        output: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Lines shipped on ``day`` counted by the ordering customer's nation."""
    t = _tables(spark, root, fmt)
    return _finish(_count_by_nation(lines_on_day(t("order_lines"), day), t), output, mode)


def shipments_by_nation_all_dates(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Lines counted by the ordering customer's nation over all dates."""
    t = _tables(spark, root, fmt)
    return _count_by_nation(t("order_lines"), t)


def monthly_shipments(spark: SparkSession, root: str, names=NATIONS, fmt: str = "parquet",
                      output: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Monthly line counts for customers of the named nations, sorted by month, nation."""
    t = _tables(spark, root, fmt)
    nations = t("countries").where(F.col("n_name").isin(list(names)))
    # the orders of the named nations first: only their lines are grouped
    orders = t("order_heads").select("o_orderkey", "o_custkey").join(
        customer_nations(t("customers"), nations), F.col("o_custkey") == F.col("c_custkey")
    ).select("o_orderkey", "n_nationkey", "n_name")
    lines = t("order_lines").select("l_orderkey", month_of("l_shipdate").alias("month"))
    out = lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey")).groupBy("n_nationkey", "n_name", "month").agg(
        F.count(F.lit(1)).alias("count")
    )
    return _finish(out.orderBy("month", "n_nationkey"), output, mode)


def monthly_revenue_by_nation(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Line count and discounted revenue per customer nation and ship month."""
    t = _tables(spark, root, fmt)
    out = monthly_units_by_nation(t("order_lines"), t("order_heads"), t("customers"), t("countries"))
    return out.select("n_nationkey", "n_name", "month", "lines", units_to_double(F.col("_units"), REVENUE_SCALE).alias("revenue"))


def monthly_units_by_nation(lines: DataFrame, heads: DataFrame, customers: DataFrame, countries: DataFrame) -> DataFrame:
    """``lines`` and exact revenue (``_units`` of 1e-6) per customer nation and ship month."""
    per_order = lines.groupBy("l_orderkey", month_of("l_shipdate").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), exact_sum(disc_price_units()).alias("_units")
    )
    return sums_by_nation(per_order, heads, customers, countries, ["lines", "_units"], ("month",))


def top_customers_by_revenue(spark: SparkSession, root: str, k: int = 20, fmt: str = "parquet") -> DataFrame:
    """The ``k`` customers with the most revenue over their orders' lines.

    Lines are reduced to one row per order before meeting the (skewed) customer key.
    """
    t = _tables(spark, root, fmt)
    per_order = revenue_units(t("order_lines"), ["l_orderkey"])
    heads = t("order_heads").select("o_orderkey", "o_custkey")
    per_cust = per_order.join(heads, F.col("l_orderkey") == F.col("o_orderkey")).groupBy("o_custkey").agg(
        F.sum("_units").alias("_units"), F.count(F.lit(1)).alias("orders")
    )
    top = per_cust.select(
        "o_custkey", units_to_double(F.col("_units"), REVENUE_SCALE).alias("revenue"), "orders"
    ).orderBy(F.desc("revenue"), F.asc("o_custkey")).limit(k)
    named = lookup_or_default(top, t("customers"), "o_custkey", "c_custkey", "c_name", "NA")
    return named.select("o_custkey", "c_name", "revenue", "orders").orderBy(
        F.desc("revenue"), F.asc("o_custkey")
    )


def first_orders_by_key(spark: SparkSession, root: str, k: int = 20, fmt: str = "parquet") -> DataFrame:
    """The ``k`` orders with the smallest keys."""
    heads = _tables(spark, root, fmt)("order_heads")
    return heads.select("o_orderkey", "o_custkey", "o_orderdate").orderBy("o_orderkey").limit(k)


def top_orders_by_revenue(spark: SparkSession, root: str, k: int = 5, fmt: str = "parquet") -> DataFrame:
    """The ``k`` order keys with the highest line revenue, ties by key."""
    return revenue_by_order(spark, root, fmt).orderBy(F.desc("revenue"), F.asc("l_orderkey")).limit(k)


# ---------------------------------------------------------------------------------------
# approximate reports


def approx_distinct_customers_by_nation(spark: SparkSession, root: str, rsd: float = 0.01,
                                        fmt: str = "parquet") -> DataFrame:
    """Estimated distinct ordering customers per nation (HyperLogLog++, ``rsd`` error)."""
    t = _tables(spark, root, fmt)
    with_lines = t("order_heads").select("o_orderkey", "o_custkey").join(
        t("order_lines").select("l_orderkey"), F.col("o_orderkey") == F.col("l_orderkey"), "left_semi"
    )
    j = with_lines.join(customer_nations(t("customers"), t("countries")),
                        F.col("o_custkey") == F.col("c_custkey"))
    return j.groupBy("n_nationkey", "n_name").agg(
        F.approx_count_distinct("o_custkey", rsd).alias("customers")
    )


def approx_price_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000,
                           fmt: str = "parquet") -> DataFrame:
    """Approximate 25/50/75/99th percentiles of line price per flag and status."""
    lines = _tables(spark, root, fmt)("order_lines")
    q = F.percentile_approx("l_extendedprice", [0.25, 0.5, 0.75, 0.99], accuracy)
    agg = lines.groupBy("l_returnflag", "l_linestatus").agg(q.alias("_q"))
    return agg.select(
        "l_returnflag", "l_linestatus",
        *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])]
    )


def approx_top_suppliers(spark: SparkSession, root: str, k: int = 10, fmt: str = "parquet") -> DataFrame:
    """The ``k`` suppliers with the most lines.

    Counting is a partial (map-side) aggregate, so each task holds one counter per
    supplier it sees and the shuffle carries one row per supplier and task; the counts
    are exact, which meets any error bound.
    """
    lines = _tables(spark, root, fmt)("order_lines")
    counts = lines.groupBy("l_suppkey").agg(F.count(F.lit(1)).alias("lines"))
    return counts.orderBy(F.desc("lines"), F.asc("l_suppkey")).limit(k)


def arrival_lag_profile(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Lines by how many days after their ship day they arrived (``l_loaded_at``).

    Buckets: ``no ship day``, ``early`` (arrived before the ship day), ``0-3``, ``4-30``,
    ``31-400`` and ``over 400`` days; with the line count and the largest lag of each.
    This sizes the lateness a streaming job must accept.
    """
    lines = _tables(spark, root, fmt)("order_lines")
    lag = F.datediff(F.to_date("l_loaded_at"), day_of("l_shipdate"))
    bucket = (
        F.when(lag.isNull(), "no ship day").when(lag < 0, "early").when(lag <= 3, "0-3")
        .when(lag <= 30, "4-30").when(lag <= 400, "31-400").otherwise("over 400")
    )
    return lines.select(bucket.alias("bucket"), lag.alias("_lag")).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("lines"), F.max("_lag").alias("max_lag")
    )
