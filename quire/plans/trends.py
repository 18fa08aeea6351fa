"""Order reports over time: supplier trends, backlog, subtotals, substitutes and periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.dates import day_of, month_of
from quire.functions.money import REVENUE_SCALE, price_cents, units_to_double
from quire.operators.frames import moving_sums
from quire.operators.intervals import open_counts
from quire.operators.joins import sized_broadcast
from quire.plans.orders import revenue_units
from quire.session import finished_attempts, scratch_path, write_step
from quire.sources.tables import read_table

#: Relative size of the customer sketches: a standard error of about 0.8%.
_CUSTOMER_BITS = 14
#: Size of the price sketches: ranks are off by about 0.3%.
_PRICE_ITEMS = 1000


def supplier_revenue_trend(spark: SparkSession, root: str, days: int = 30, fmt: str = "parquet") -> DataFrame:
    """Revenue of each supplier on each of its ship days, over the last ``days`` days and over the
    ``days`` before those.  Lines are summed to one row a day before they meet in a window."""
    lines = read_table(spark, root, "order_lines", fmt).withColumn("ship_day", day_of("l_shipdate"))
    daily = revenue_units(lines.where("ship_day is not null"), ["l_suppkey", "ship_day"])
    frames = {"_last": (days - 1, 0), "_before": (2 * days - 1, days)}
    sums = moving_sums(daily.drop("_lines"), "l_suppkey", "ship_day", "_units", frames)
    return sums.select(
        "l_suppkey", "ship_day", units_to_double(F.col("_units"), REVENUE_SCALE).alias("revenue"),
        units_to_double(F.col("_last"), REVENUE_SCALE).alias("last_30"),
        F.coalesce(units_to_double(F.col("_before"), REVENUE_SCALE), F.lit(0.0)).alias("before_30"),
    )


def order_backlog_by_month(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The day of each month with the most orders in process, from the order to the last receipt
    of its lines; the earliest of several."""
    lines, heads = (read_table(spark, root, t, fmt) for t in ("order_lines", "order_heads"))
    ends = lines.groupBy("l_orderkey").agg(F.max(day_of("l_receiptdate")).alias("end"))
    orders = heads.select("o_orderkey", day_of("o_orderdate").alias("start")).join(
        ends, F.col("o_orderkey") == F.col("l_orderkey")
    ).select("start", "end")
    path = scratch_path(spark, "open-orders")
    orders.where(F.col("start") < F.col("end")).write.parquet(path)
    orders = spark.read.schema("start date, end date").parquet(path)
    # what is open when a month begins counts on its first day
    months = orders.agg(F.trunc(F.min("start"), "month").alias("a"), F.trunc(F.max("end"), "month").alias("b")).where(
        "a is not null"
    ).select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("at"))
    best = F.max(F.struct("open", -F.unix_date("at")))
    peaks = open_counts(orders, "start", "end", months).groupBy(F.date_format("at", "yyyy-MM").alias("month")).agg(best.alias("best"))
    return peaks.where("best.open > 0").select(
        "month", F.col("best.open").alias("peak"), F.date_from_unix_date(-F.col("best")["col2"]).alias("peak_day")
    )


def part_substitutes(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """For each part the closest-priced other part of the same type, ties to the smaller key.

    Only the distinct prices of a type are sorted: the nearest price below, the nearest above and
    a second part at the same price are all that can win.
    """
    parts = read_table(spark, root, "parts", fmt).select("p_partkey", "p_type", price_cents("p_retailprice").alias("cents"))
    same = Window.partitionBy("p_type", "cents").orderBy("p_partkey")
    two = parts.distinct().withColumn("n", F.row_number().over(same)).where("n <= 2")
    prices = two.groupBy("p_type", "cents").agg(
        F.min("p_partkey").alias("first"), F.max(F.when(F.col("n") == 2, F.col("p_partkey"))).alias("second")
    )
    order = Window.partitionBy("p_type").orderBy("cents")
    here = F.struct("cents", "first")
    prices = prices.withColumn("below", F.lag(here).over(order)).withColumn("above", F.lead(here).over(order))

    def offer(cents: Column, key: Column) -> Column:
        gap = cents - F.col("cents")
        return F.when(key.isNotNull(), F.struct(F.abs(gap).alias("distance"), key.alias("key"), gap.alias("gap")))

    own = F.when(F.col("p_partkey") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    best = F.array_min(F.array_compact(F.array(
        offer(F.col("cents"), own), offer(F.col("below.cents"), F.col("below.first")), offer(F.col("above.cents"), F.col("above.first"))
    )))
    return parts.join(prices, ["p_type", "cents"], "left").withColumn("best", best).select(
        "p_partkey", F.col("best.key").alias("substitute"), (F.col("best.gap") / 100.0).alias("price_gap")
    )


def revenue_subtotals(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Revenue, lines and customers for everything, each region and each nation, over all months
    and for each month; a column that a level sums over is null.

    The lines are read once and summed to one row for each customer and month.  Counting those
    rows counts the customers, so no level needs a distinct count.
    """
    lines, heads, customers, countries = (
        read_table(spark, root, t, fmt) for t in ("order_lines", "order_heads", "customers", "countries")
    )
    per_order = revenue_units(lines.withColumn("month", month_of("l_shipdate")), ["l_orderkey", "month"])
    nations = sized_broadcast(countries.select("n_regionkey", "n_nationkey"))
    homes = customers.select("c_custkey", "c_nationkey").join(nations, F.col("c_nationkey") == F.col("n_nationkey"))
    sums = [F.sum(c).alias(c) for c in ("_units", "_lines")]
    monthly = per_order.join(heads.select("o_orderkey", "o_custkey"), F.col("l_orderkey") == F.col("o_orderkey")).groupBy(
        "o_custkey", "month"
    ).agg(*sums).join(homes, F.col("o_custkey") == F.col("c_custkey")).select(
        "o_custkey", "month", "n_regionkey", "n_nationkey", "_units", "_lines"
    )
    path = scratch_path(spark, "customer-months")
    monthly.write.parquet(path)
    monthly = spark.read.parquet(path)
    always = monthly.groupBy("o_custkey", "n_regionkey", "n_nationkey").agg(*sums)
    both = monthly.unionByName(always, allowMissingColumns=True)
    return both.groupingSets(
        [["month"], ["month", "n_regionkey"], ["month", "n_regionkey", "n_nationkey"]], "month", "n_regionkey", "n_nationkey"
    ).agg(
        F.sum("_lines").alias("lines"), F.sum("_units").alias("units"), F.count(F.lit(1)).alias("customers")
    ).select("n_regionkey", "n_nationkey", "month", "lines", units_to_double(F.col("units"), REVENUE_SCALE).alias("revenue"), "customers")


# ---------------------------------------------------------------------------------------
# summaries that can be merged


def write_daily_summaries(spark: SparkSession, root: str, store: str, days: tuple[str, str] | None = None,
                          fmt: str = "parquet") -> None:
    """Adds a small summary of each ship day to ``store``: lines, a sketch of the customers and a
    sketch of the prices.

    ``days`` limits the run to a first and last day, so that new days are added without reading
    the others again; a day that is written again replaces its earlier summary.
    """
    lines = read_table(spark, root, "order_lines", fmt).withColumn("day", day_of("l_shipdate")).where("day is not null")
    if days:
        lines = lines.where(F.col("day").between(*(F.lit(d).cast("date") for d in days)))
    heads = read_table(spark, root, "order_heads", fmt).select("o_orderkey", "o_custkey")
    # one row for each order and day meets the orders
    customers = lines.select("day", "l_orderkey").distinct().join(heads, F.col("l_orderkey") == F.col("o_orderkey"))
    customers = customers.groupBy("day").agg(F.hll_sketch_agg("o_custkey", _CUSTOMER_BITS).alias("customers"))
    prices = lines.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"), F.kll_sketch_agg_double("l_extendedprice", _PRICE_ITEMS).alias("prices")
    )
    summaries = prices.join(customers, "day", "left").withColumn("written_at", F.current_timestamp())
    write_step(summaries, store)


def summaries_by_period(spark: SparkSession, store: str) -> DataFrame:
    """Lines, customers, median and 99th percentile of the price for every month, quarter and year
    and for all days, from the stored daily summaries alone."""
    stored = spark.read.parquet(*finished_attempts(spark, f"{store}/*"))
    latest = stored.groupBy("day").agg(F.max_by(F.struct("lines", "customers", "prices"), "written_at").alias("s")).select("day", "s.*")
    year = F.date_format("day", "yyyy")
    periods = F.array(F.date_format("day", "yyyy-MM"), F.concat(year, F.lit("-Q"), F.quarter("day")), year, F.lit("all"))
    merged = latest.withColumn("period", F.explode(periods)).groupBy("period").agg(
        F.sum("lines").alias("lines"), F.hll_union_agg("customers").alias("customers"), F.kll_merge_agg_double("prices").alias("prices")
    )
    quantile = lambda q: F.kll_sketch_get_quantile_double("prices", F.lit(q))
    return merged.select(
        "period", "lines", F.coalesce(F.hll_sketch_estimate("customers"), F.lit(0).cast("long")).alias("customers"),
        quantile(0.5).alias("p50"), quantile(0.99).alias("p99"),
    )


def customers_and_prices_by_period(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Customers and price quantiles of every period, through daily summaries."""
    store = scratch_path(spark, "daily-summaries")
    write_daily_summaries(spark, root, store, fmt=fmt)
    return summaries_by_period(spark, store)
