"""Buying habits: customers who come back, and parts bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.dates import day_of
from quire.sources.tables import read_table


def customer_cohort_retention(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """By month of the first order, how many customers order again in each later month.

    The orders are shuffled once, as one set of months for each customer; months without orders
    give no row, and orders without a valid day or a customer are left out.
    """
    heads = read_table(spark, root, "order_heads", fmt).select("o_custkey", day_of("o_orderdate").alias("day"))
    month = F.year("day") * 12 + F.month("day") - 1
    customers = heads.where("day is not null and o_custkey is not null").groupBy("o_custkey").agg(
        F.collect_set(month).alias("months")
    )
    active = customers.withColumn("first", F.array_min("months")).select("first", F.explode("months").alias("month"))
    counts = active.groupBy("first", (F.col("month") - F.col("first")).alias("months_after")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    # every customer of a cohort is there in month 0
    everyone = F.max(F.when(F.col("months_after") == 0, F.col("customers"))).over(Window.partitionBy("first"))
    return counts.select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort"),
        F.col("months_after").cast("int").alias("months_after"), "customers",
        (F.col("customers") / everyone).alias("share"),
    )


def parts_bought_together(spark: SparkSession, root: str, k: int = 5, fmt: str = "parquet") -> DataFrame:
    """For each part the ``k`` parts found with it in the most orders, ties to the smaller key.

    Each pair of an order is made once and counted before it moves, and both of its parts get the
    count.  The work grows with the square of the parts in an order, so it suits orders of up to
    some thousand parts.
    """
    lines = read_table(spark, root, "order_lines", fmt).select("l_orderkey", "l_partkey")
    # dealt by order, so that dropping repeats and both sides of the join share one shuffle
    bought = lines.where("l_orderkey is not null and l_partkey is not null").repartition("l_orderkey").distinct()
    other = bought.select(F.col("l_orderkey").alias("o"), F.col("l_partkey").alias("other_part"))
    pairs = bought.join(other, (F.col("l_orderkey") == F.col("o")) & (F.col("l_partkey") < F.col("other_part")))
    counts = pairs.groupBy("l_partkey", "other_part").agg(F.count(F.lit(1)).alias("orders"))
    ends = F.array(F.struct("l_partkey", "other_part"), F.struct(F.col("other_part").alias("l_partkey"), F.col("l_partkey").alias("other_part")))
    both = counts.select(F.explode(ends).alias("p"), "orders").select("p.*", "orders")
    # only the first k rows of a part leave the task that made them
    best = Window.partitionBy("l_partkey").orderBy(F.desc("orders"), "other_part")
    return both.withColumn("pos", F.row_number().over(best)).where(F.col("pos") <= k).select(
        "l_partkey", "pos", "other_part", "orders"
    )
