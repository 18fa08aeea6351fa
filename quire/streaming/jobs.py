"""Streaming jobs: running counts, feed ingest and scoring as data arrives.

Each job takes a streaming DataFrame (from any file, table or message source), an output
folder and a checkpoint folder.  Progress lives in the checkpoint, outputs in a
:class:`~quire.streaming.sink.CommittedBatches` folder, so a stopped job restarts
without losing or repeating rows.  ``run`` processes what is available and returns; a
caller that wants a long-running job passes its own trigger.

Aggregations run in update mode: each micro-batch emits the new totals of the keys it
touched, and the current result is the latest total per key.  The state is one row per
key (ship day, or nation and month), bounded by the calendar, so no watermark is needed
and late rows still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from quire.functions.dates import day_of, month_of
from quire.operators.scoring import model_scores, label_of, with_row_ids
from quire.plans.orders import customer_nations
from quire.session import scratch_path
from quire.sources.examples import parse_examples
from quire.sources.feed import feed_rejects, feed_rows
from quire.streaming.sink import CommittedBatches, latest_per_key


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


COUNTS = _schema(("ship_day", DateType()), ("count", LongType()))
MONTHLY = _schema(("n_nationkey", IntegerType()), ("n_name", StringType()), ("month", StringType()),
                  ("count", LongType()))
PREDICTIONS = _schema(("doc_id", StringType()), ("label", StringType()), ("score", DoubleType()),
                      ("prediction", StringType()))


def _start(df: DataFrame, fn, checkpoint: str, mode: str, trigger: dict | None) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


def _run(q: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        q.awaitTermination()
    return q


def shipment_counts(lines: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                    wait: bool = True) -> StreamingQuery:
    """Running count of order lines per ship day (null for lines without one)."""
    sink = CommittedBatches(output)
    counts = lines.groupBy(day_of("l_shipdate").alias("ship_day")).agg(F.count(F.lit(1)).alias("count"))
    return _run(_start(counts, lambda df, b: sink.write(b, {"changes": df}), checkpoint, "update", trigger), wait)


def current_shipment_counts(spark: SparkSession, output: str) -> DataFrame:
    """``(ship_day, count)`` as of the last committed batch."""
    changes = CommittedBatches(output).read(spark, "changes", COUNTS)
    return latest_per_key(changes, ["ship_day"], ["count"])


def monthly_shipments(lines: DataFrame, heads: DataFrame, customers: DataFrame, countries: DataFrame,
                      names, output: str, checkpoint: str, trigger: dict | None = None,
                      wait: bool = True) -> StreamingQuery:
    """Running monthly line counts for customers of the named nations.

    The nation of every order of the named nations is worked out and written once; each
    micro-batch of lines is joined to that table on the order key.
    """
    sink = CommittedBatches(output)
    nations = countries.where(F.col("n_name").isin(list(names)))
    orders = heads.select("o_orderkey", "o_custkey").join(
        customer_nations(customers, nations), F.col("o_custkey") == F.col("c_custkey")
    ).select("o_orderkey", "n_nationkey", "n_name")
    path = scratch_path(heads.sparkSession, "order-nations")
    orders.write.parquet(path)
    orders = heads.sparkSession.read.parquet(path)
    j = lines.select("l_orderkey", month_of("l_shipdate").alias("month")).join(
        orders, F.col("l_orderkey") == F.col("o_orderkey")
    )
    counts = j.groupBy("n_nationkey", "n_name", "month").agg(F.count(F.lit(1)).alias("count"))
    return _run(_start(counts, lambda df, b: sink.write(b, {"changes": df}), checkpoint, "update", trigger), wait)


def current_monthly_shipments(spark: SparkSession, output: str) -> DataFrame:
    changes = CommittedBatches(output).read(spark, "changes", MONTHLY)
    return latest_per_key(changes, ["n_nationkey", "month"], ["n_name", "count"]).select(
        "n_nationkey", "n_name", "month", "count"
    )


def ingest_feed(feed: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                wait: bool = True) -> StreamingQuery:
    """Append valid feed lines (typed) to ``rows`` and bad lines to ``quarantine``."""
    sink = CommittedBatches(output)

    def batch(df, b):
        sink.write(b, {"rows": feed_rows(df, keep=["feed_file"]),
                       "quarantine": feed_rejects(df, keep=["feed_file"])})

    return _run(_start(feed, batch, checkpoint, "append", trigger), wait)


def ingested_rows(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    return CommittedBatches(output).read(spark, "rows", schema).drop("_batch")


def score_examples(lines: DataFrame, model: DataFrame, output: str, checkpoint: str,
                   trigger: dict | None = None, wait: bool = True) -> StreamingQuery:
    """Append ``(doc_id, label, score, prediction)`` of each arriving example line.

    ``model`` is a static ``(feature, weight)`` table.
    """
    sink = CommittedBatches(output)
    m = model.select(F.lit(0).alias("model_id"), "feature", "weight")

    def batch(df, b):
        s = model_scores(with_row_ids(parse_examples(df)), m, [0], ["doc_id", "label"])
        sink.write(b, {"predictions": s.select("doc_id", "label", F.col("s_0").alias("score"),
                                               label_of("s_0").alias("prediction"))})

    return _run(_start(lines, batch, checkpoint, "append", trigger), wait)


def scored_predictions(spark: SparkSession, output: str) -> DataFrame:
    return CommittedBatches(output).read(spark, "predictions", PREDICTIONS).drop("_batch")
