"""Streaming jobs that wait for time to pass: sessions, bookings and orders without shipment.

Each job keeps what is still open in its state and writes a result once, when the event time of
the stream (its watermark) has passed the moment at which nothing can change it any more.  Rows
may arrive up to ``lateness`` out of order.  Results go to a
:class:`~quire.streaming.sink.CommittedBatches` folder and progress lives in the checkpoint, so a
stopped job continues where it was, with open sessions and sums intact.

The last results of a stream wait for a later event.  To close a stream, send a row of which only
the time is set, to :data:`END` or a day as late: it moves the clock and belongs to nothing.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from quire.functions.dates import day_of
from quire.functions.money import REVENUE_SCALE, disc_price_units, units_to_double
from quire.session import setting
from quire.streaming.sink import CommittedBatches

#: A time after all events.
END = datetime.datetime(2999, 12, 31)

SESSIONS = "user_id long, session_start timestamp_ntz, session_end timestamp_ntz, events long, purchases long"
POSTINGS = "ship_day date, posted_on date, late boolean, lines long, units decimal(38,0)"
MEETINGS = "o_orderkey long, order_day date, l_linenumber int, ship_day date"

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Off, a query may have a second watermark, but only one step that keeps state.
_CHAINED = "spark.sql.streaming.statefulOperator.allowMultiple"
_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def _micros(time: str) -> Column:
    """Microseconds of a wall-clock time, whatever the session's time zone."""
    return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, cast({time} as timestamp_ntz))")


def _known_after(time: str, key: str) -> Column:
    """The key, read together with the time: a filter on it then runs after the time has moved the
    clock, also for rows without a key."""
    return F.when(F.col(time).isNotNull(), F.col(key))


def _run(rows: DataFrame, name: str, output: str, checkpoint: str, trigger: dict | None, wait: bool) -> StreamingQuery:
    sink = CommittedBatches(output)
    query = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint).trigger(
        **(trigger or {"availableNow": True})
    ).foreachBatch(lambda df, batch: sink.write(batch, {name: df})).start()
    if wait:
        query.awaitTermination()
    return query


class _Sessions(StatefulProcessor):
    """Events of a user that may still belong to an open session."""

    def __init__(self, idle_micros: int):
        self.idle = idle_micros

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getListState("open", "us long, event_id long, purchase boolean")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        last = None
        for part in rows:
            self.open.appendList(list(zip(part.us.tolist(), part.event_id.tolist(), part.purchase.tolist())))
            last = max(part.us.max(), last or part.us.max())
        if last is not None:
            self.handle.registerTimer(-(-(int(last) + self.idle) // 1000))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now = expiredTimerInfo.getExpiryTimeInMs() * 1000
        events = sorted(tuple(e) for e in self.open.get())
        sessions: list[list[tuple]] = []
        for event in events:
            if not sessions or event[0] - sessions[-1][-1][0] >= self.idle:
                sessions.append([])
            sessions[-1].append(event)
        closed = [s for s in sessions if s[-1][0] + self.idle <= now]
        if not closed:
            return
        rest = [e for s in sessions[len(closed):] for e in s]
        if rest:
            self.open.put(rest)
        else:
            self.open.clear()
        yield pd.DataFrame({
            "user_id": key[0], "start_us": [s[0][0] for s in closed], "end_us": [s[-1][0] for s in closed],
            "events": [len({e[1] for e in s}) for s in closed], "purchases": [len({e[1] for e in s if e[2]}) for s in closed],
        })

    def close(self) -> None:
        pass


def user_sessions(events: DataFrame, output: str, checkpoint: str, idle_minutes: int = 30, lateness: str = "1 minute",
                  trigger: dict | None = None, wait: bool = True) -> StreamingQuery:
    """Writes each user's sessions once they have closed: an event ``idle_minutes`` or more after
    the one before it starts a new session.  An event that is delivered twice counts once."""
    timed = events.select(
        "user_id", "event_id", F.coalesce(F.col("event_type") == "purchase", F.lit(False)).alias("purchase"), _micros("ts").alias("us")
    ).where("us is not null").withColumn("at", F.timestamp_micros("us")).withWatermark("at", lateness)
    users = timed.where(_known_after("at", "user_id").isNotNull())
    # keyed state with timers needs RocksDB
    with setting(events.sparkSession, _PROVIDER, _ROCKSDB):
        found = users.groupBy("user_id").transformWithStateInPandas(
            _Sessions(idle_minutes * 60_000_000), "user_id long, start_us long, end_us long, events long, purchases long",
            "Append", "EventTime",
        )
        time = lambda us: F.expr(f"timestampadd(MICROSECOND, {us}, {_EPOCH})")
        sessions = found.select("user_id", time("start_us").alias("session_start"), time("end_us").alias("session_end"), "events", "purchases")
        return _run(sessions, "sessions", output, checkpoint, trigger, wait)


def closed_sessions(spark: SparkSession, output: str) -> DataFrame:
    return CommittedBatches(output).read(spark, "sessions", _schema(spark, SESSIONS)).drop("_batch")


def revenue_postings(lines: DataFrame, output: str, checkpoint: str, days: int = 7, lateness: str = "1 minute",
                     trigger: dict | None = None, wait: bool = True) -> StreamingQuery:
    """Books the revenue of each ship day ``days`` days later, and lines that arrive after that as
    postings of their own on the day they arrive.  A posting never changes."""
    timed = lines.select(
        day_of("l_shipdate").alias("ship_day"),
        F.expr("cast(cast(l_loaded_at as timestamp_ntz) as date)").alias("arrived"),
        disc_price_units().cast("decimal(38,0)").alias("units"), _micros("l_loaded_at").alias("us"),
    ).withColumn("at", F.timestamp_micros("us")).withWatermark("at", lateness)
    due = F.date_add("ship_day", days)
    booked = timed.withColumn("late", F.col("arrived") > due).withColumn("posted_on", F.greatest("arrived", due))
    # a posting is complete when the clock, which is the earlier of both watermarks, passes the end of
    # its day; that lies after the arrival of each of its lines, so the arrivals alone move the clock
    over = F.when(F.col("ship_day").isNull(), F.col("at")).otherwise(
        F.timestamp_seconds((F.unix_date("posted_on").cast("long") + 1) * 86_400))
    dated = booked.withColumn("over", over).withWatermark("over", "0 seconds")
    sums = dated.where(_known_after("over", "ship_day").isNotNull()).groupBy("over", "ship_day", "posted_on", "late").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("units").alias("units"))
    with setting(lines.sparkSession, _CHAINED, "false"):
        return _run(sums.drop("over"), "postings", output, checkpoint, trigger, wait)


def made_postings(spark: SparkSession, output: str) -> DataFrame:
    made = CommittedBatches(output).read(spark, "postings", _schema(spark, POSTINGS))
    return made.select("ship_day", "posted_on", "late", "lines", units_to_double(F.col("units"), REVENUE_SCALE).alias("revenue"))


def order_shipments(heads: DataFrame, lines: DataFrame, output: str, checkpoint: str, days: int = 30,
                    lateness: str = "1 day", trigger: dict | None = None, wait: bool = True) -> StreamingQuery:
    """Writes the lines that each order ships within ``days`` days as they arrive, and once the time
    is over a row without a line for each order that has shipped nothing."""
    midnight = lambda day: F.timestamp_seconds(F.unix_date(day).cast("long") * 86_400)
    orders = heads.select("o_orderkey", day_of("o_orderdate").alias("order_day")).where("order_day is not null").withColumn(
        "ordered_at", midnight("order_day")).withWatermark("ordered_at", lateness)
    shipped = lines.select("l_orderkey", "l_linenumber", day_of("l_shipdate").alias("ship_day")).where("ship_day is not null").withColumn(
        "shipped_at", midnight("ship_day")).withWatermark("shipped_at", lateness).withColumn(
        "of_order", _known_after("shipped_at", "l_orderkey"))
    in_time = F.expr(f"shipped_at >= ordered_at and shipped_at <= ordered_at + interval {int(days)} days")
    met = orders.join(shipped, (F.col("o_orderkey") == F.col("of_order")) & in_time, "left_outer")
    return _run(met.select("o_orderkey", "order_day", "l_linenumber", "ship_day"), "meetings", output, checkpoint, trigger, wait)


def orders_with_shipments(spark: SparkSession, output: str) -> DataFrame:
    """One row per order so far: the number of its lines shipped in time (0: none) and the first day."""
    met = CommittedBatches(output).read(spark, "meetings", _schema(spark, MEETINGS))
    return met.groupBy("o_orderkey", "order_day").agg(
        F.countDistinct("l_linenumber").alias("lines"), F.min("ship_day").alias("first_ship_day")
    )


def _schema(spark: SparkSession, text: str):
    return spark.createDataFrame([], text).schema
