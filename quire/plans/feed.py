"""Line-item feed jobs: ingest feed text into typed rows, list rejects, merge into orders.

The feed arrives as ``(feed_file, line)`` rows, one per text line of a ``feed/YYYY-MM-DD.tbl``
file.  Bad lines never fail a job: they go to a quarantine with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.joins import sized_broadcast
from quire.session import path_exists, scratch_path
from quire.sources.feed import FEED_COLUMNS, feed_day, feed_rejects, feed_rows
from quire.sources.tables import ORDER_LINE_COLUMNS, read_parquet_table


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet_table(spark, root, "line_feed")


def ingest_feed(feed: DataFrame, output: str | None = None, quarantine: str | None = None,
                mode: str = "errorifexists") -> DataFrame:
    """Typed rows (16 order-line columns and ``feed_file``) of the valid feed lines.

    With ``output`` and ``quarantine``, writes the rows as a typed table and the rejected
    non-empty lines with their file name and reason.
    """
    rows = feed_rows(feed, keep=["feed_file"])
    if output is not None:
        rows.write.mode(mode).parquet(output)
    if quarantine is not None:
        feed_rejects(feed, keep=["feed_file"]).write.mode(mode).parquet(quarantine)
    return rows


def ingest_line_feed(spark: SparkSession, root: str, output: str | None = None,
                     quarantine: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Valid feed lines as typed order-line rows with their feed file."""
    return ingest_feed(_feed(spark, root), output, quarantine, mode)


def line_feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty feed lines that fail parsing: ``feed_file, line, reason``."""
    return feed_rejects(_feed(spark, root), keep=["feed_file"]).select("feed_file", "line", "reason")


def new_feed_rows(base: DataFrame, feed: DataFrame) -> DataFrame:
    """Distinct valid feed rows (as order lines, loaded at midnight of the file's day)
    that ``base`` does not already hold in all columns but ``l_loaded_at``.

    Only the base rows of lines named in the feed take part in the comparison, so the
    large table is filtered before any shuffle.
    """
    rows = feed_rows(feed, keep=["feed_file"]).withColumn("l_loaded_at", feed_day(F.col("feed_file")))
    rows = rows.groupBy(*FEED_COLUMNS).agg(F.min("l_loaded_at").alias("l_loaded_at"))
    staged = scratch_path(feed.sparkSession, "feed-rows")
    rows.write.parquet(staged)
    rows = feed.sparkSession.read.parquet(staged)
    line = ["l_orderkey", "l_linenumber"]
    present = base.select(*FEED_COLUMNS).join(sized_broadcast(rows.select(*line).distinct()), line, "left_semi")
    cond = [rows[c].eqNullSafe(present[c]) for c in FEED_COLUMNS]
    return rows.join(present, cond, "left_anti").select(*ORDER_LINE_COLUMNS)


def merge_line_feed(spark: SparkSession, root: str, table: str | None = None,
                    quarantine: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Order lines plus the valid feed lines they do not already hold.

    Without ``table`` the result is ``order_lines`` with the new rows added.  With
    ``table`` (a Parquet order-line table; created from ``order_lines`` on the first run)
    the new rows are appended to it and the table is returned, so a rerun over the same
    feed files adds nothing.  Rejected lines go to ``quarantine`` when given (written
    with ``mode``).
    """
    feed = _feed(spark, root)
    if quarantine is not None:
        feed_rejects(feed, keep=["feed_file"]).write.mode(mode).parquet(quarantine)
    if table is None:
        base = read_parquet_table(spark, root, "order_lines").select(*ORDER_LINE_COLUMNS)
        return base.unionByName(new_feed_rows(base, feed))
    if not path_exists(spark, f"{table}/_SUCCESS"):
        read_parquet_table(spark, root, "order_lines").select(*ORDER_LINE_COLUMNS).write.parquet(table)
    base = spark.read.parquet(table)
    staged = scratch_path(spark, "feed-merge")
    new_feed_rows(base, feed).write.parquet(staged)
    spark.read.parquet(staged).write.mode("append").parquet(table)
    return spark.read.parquet(table)


def feed_file_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per feed file: all lines, empty lines, valid lines and rejects by reason."""
    from quire.sources.feed import parse_feed

    p = parse_feed(_feed(spark, root), keep=["feed_file"])
    reason = F.col("_reason")

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return p.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("lines"),
        n(F.col("_empty")).alias("empty"),
        n(~F.col("_empty") & reason.isNull()).alias("valid"),
        n(~F.col("_empty") & (reason == "fields")).alias("bad_fields"),
        n(~F.col("_empty") & (reason == "number")).alias("bad_number"),
        n(~F.col("_empty") & (reason == "date")).alias("bad_date"),
    )
