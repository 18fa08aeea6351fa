"""Feed ingest and merge, and streaming jobs that stop and restart."""

import datetime

import pytest
from pyspark.sql import functions as F

from quire.plans import classify, feed, orders
from quire.sources.examples import parse_models
from quire.sources.feed import feed_rejects, feed_rows
from quire.sources.tables import ORDER_LINE_COLUMNS
from quire.streaming import jobs

# made-up feed lines: one good (with a carriage return), one repeated, and bad ones
GOOD = "7|1|1|8|2.00|100.00|0.05|0.01|N|O|1996-01-02|1996-01-05|1996-01-09|NONE|AIR|ok|"
FEED = [
    ("feed/1996-01-03.tbl", GOOD + "\r"),
    ("feed/1996-01-03.tbl", GOOD),
    ("feed/1996-01-03.tbl", ""),
    ("feed/1996-01-04.tbl", "7|1|1|9|2.00|100.00|0.05|0.01|N|O|1996-01-02|1996-01-05|1996-01-09|NONE|AIR|"),
    ("feed/1996-01-04.tbl", "7|1|1|9|2.0O|100.00|0.05|0.01|N|O|1996-01-02|1996-01-05|1996-01-09|NONE|AIR|x|"),
    ("feed/1996-01-04.tbl", "7|1|1|9|2.00|100.00|0.05|0.01|N|O|1996-02-30|1996-01-05|1996-01-09|NONE|AIR|x|"),
]


@pytest.fixture()
def feed_df(spark):
    return spark.createDataFrame(FEED, "feed_file string, line string")


def test_valid_lines_and_reasons(spark, feed_df):
    rows = feed_rows(feed_df, keep=["feed_file"]).collect()
    assert len(rows) == 2 and {r["l_linenumber"] for r in rows} == {8}
    assert rows[0]["l_quantity"] == 2.0 and rows[0]["l_shipdate"] == "1996-01-02"
    reasons = sorted(r["reason"] for r in feed_rejects(feed_df, keep=["feed_file"]).collect())
    assert reasons == ["date", "fields", "number"]


def test_merge_adds_each_new_line_once_and_rerun_adds_nothing(spark, tmp_path, data_dir):
    root = str(tmp_path / "in")
    base = spark.read.parquet(f"{data_dir}/sf0.001/order_lines.parquet")
    base.write.parquet(f"{root}/order_lines.parquet")
    spark.createDataFrame(FEED, "feed_file string, line string").write.parquet(f"{root}/line_feed.parquet")
    table = str(tmp_path / "merged")
    first = feed.merge_line_feed(spark, root, table=table, quarantine=str(tmp_path / "q1")).count()
    again = feed.merge_line_feed(spark, root, table=table, quarantine=str(tmp_path / "q2")).count()
    assert first == base.count() + 1 and again == first
    added = spark.read.parquet(table).where(F.col("l_linenumber") == 8).collect()
    assert added[0]["l_loaded_at"] == datetime.datetime(1996, 1, 3)


def _stream_dir(spark, df, folder, files):
    df.repartition(files).write.parquet(folder)
    return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_shipment_counts_restart_without_loss_or_double_counting(spark, sf, tmp_path):
    lines = spark.read.parquet(f"{sf}/order_lines.parquet").select(*ORDER_LINE_COLUMNS)
    a, b = lines.randomSplit([0.5, 0.5], seed=3)
    src = str(tmp_path / "src")
    a.repartition(2).write.parquet(f"{src}/part=a")
    schema = lines.schema
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def stream():
        reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
        return reader.option("recursiveFileLookup", "true").parquet(src)

    jobs.shipment_counts(stream(), out, ck)
    b.repartition(3).write.parquet(f"{src}/part=b")
    jobs.shipment_counts(stream(), out, ck)
    jobs.shipment_counts(stream(), out, ck)
    got = {r["ship_day"]: r["count"] for r in jobs.current_shipment_counts(spark, out).collect()}
    from quire.functions.dates import day_of
    want = {r[0]: r[1] for r in lines.groupBy(day_of("l_shipdate")).count().collect()}
    assert got == want


def test_streamed_monthly_counts_equal_the_batch_report(spark, sf, tmp_path):
    t = {n: spark.read.parquet(f"{sf}/{n}.parquet") for n in ("order_lines", "order_heads", "customers", "countries")}
    stream = _stream_dir(spark, t["order_lines"], str(tmp_path / "in"), 4)
    jobs.monthly_shipments(stream, t["order_heads"], t["customers"], t["countries"], orders.NATIONS,
                           str(tmp_path / "out"), str(tmp_path / "ck"))
    got = sorted(map(tuple, jobs.current_monthly_shipments(spark, str(tmp_path / "out")).collect()))
    want = sorted(map(tuple, orders.monthly_shipments(spark, sf).collect()))
    assert got == want


def test_streamed_feed_and_scores_equal_the_batch_jobs(spark, sf, tmp_path):
    fd = spark.read.parquet(f"{sf}/line_feed.parquet")
    jobs.ingest_feed(_stream_dir(spark, fd, str(tmp_path / "fin"), 4), str(tmp_path / "fout"), str(tmp_path / "fck"))
    schema = feed_rows(fd, keep=["feed_file"]).schema
    got = sorted(map(str, jobs.ingested_rows(spark, str(tmp_path / "fout"), schema).collect()))
    assert got == sorted(map(str, feed.ingest_line_feed(spark, sf).collect()))

    ex = spark.read.parquet(f"{sf}/example_lines.parquet")
    model = parse_models(spark.read.parquet(f"{sf}/model_lines.parquet")).where("model_id = 0")
    jobs.score_examples(_stream_dir(spark, ex, str(tmp_path / "ein"), 4), model.select("feature", "weight"),
                        str(tmp_path / "eout"), str(tmp_path / "eck"))
    got = sorted(map(tuple, jobs.scored_predictions(spark, str(tmp_path / "eout")).collect()))
    assert got == sorted(map(tuple, classify.apply_spam_model(spark, sf).collect()))


def test_a_replayed_batch_writes_nothing(spark, tmp_path):
    from quire.streaming.sink import CommittedBatches

    sink = CommittedBatches(str(tmp_path / "sink"))
    rows = spark.createDataFrame([(1,), (2,)], "x int")
    sink.write(0, {"out": rows})
    sink.write(0, {"out": rows})
    sink.write(1, {"out": rows.limit(1)})
    got = sink.read(spark, "out", rows.schema)
    assert sorted(r["x"] for r in got.collect()) == [1, 1, 2]
