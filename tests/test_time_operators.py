"""As-of joins, moving frames, open intervals, JSON fields and stored summaries against plain versions."""

import datetime
import json
import random

import pytest
from pyspark.sql import functions as F

from quire.operators.asof import latest_before
from quire.operators.frames import moving_sums
from quire.operators.intervals import open_counts
from quire.plans import events, trends

from .helpers import duck


@pytest.mark.parametrize("seed", range(3))
def test_latest_before_with_one_busy_key(spark, seed):
    r = random.Random(seed)
    rows = [(r.choice([1, 1, 1, 1, 1, 1, 2, 3, None]), r.choice([None, *range(400)]), i) for i in range(1500)]
    few = [row for row in rows[:1200]], [row for row in rows[1200:]]
    left, right = (spark.createDataFrame(part, "k int, t int, id int") for part in few)
    got = latest_before(left, right.select("k", "t", F.struct("id", "t").alias("v")), "k", "t", "v")
    expected = {}
    for k, t, i in few[0]:
        earlier = [] if None in (k, t) else [(t2, i2) for k2, t2, i2 in few[1] if k2 == k and t2 is not None and t2 < t]
        expected[i] = max(earlier)[1] if earlier else None
    assert {row["id"]: row["v"] and row["v"]["id"] for row in got.collect()} == expected
    assert got.columns == ["k", "t", "id", "v"]


def test_latest_before_without_rows(spark):
    none = spark.createDataFrame([], "k int, t int, v int")
    some = spark.createDataFrame([(1, 1)], "k int, t int")
    assert [tuple(r) for r in latest_before(some, none, "k", "t", "v").collect()] == [(1, 1, None)]
    assert latest_before(some.limit(0), none, "k", "t", "v").collect() == []


def test_frames_reach_across_spans(spark):
    start, r = datetime.date(1995, 12, 20), random.Random(1)
    rows = [(k, start + datetime.timedelta(d), r.randrange(100)) for k in (1, 2) for d in range(200) if r.random() < 0.6]
    df = spark.createDataFrame(rows, "k int, day date, amount long")
    frames = {"near": (9, 0), "far": (19, 10)}
    for span in (20, 33, 1000):
        for row in moving_sums(df, "k", "day", "amount", frames, span).collect():
            for name, (a, b) in frames.items():
                inside = [v for k, d, v in rows if k == row["k"] and b <= (row["day"] - d).days <= a]
                assert row[name] == (sum(inside) if inside else None)
        assert moving_sums(df, "k", "day", "amount", frames, span).count() == len(rows)


def test_open_intervals_against_a_count(spark):
    r = random.Random(2)
    rows = [(a, r.choice([None, a, a - 1, a + r.randrange(30)])) for a in (r.randrange(100) for _ in range(300))]
    got = open_counts(spark.createDataFrame(rows, "a int, b int"), "a", "b").collect()
    assert len(got) > 50
    for at, n in got:
        assert n == sum(b is not None and a <= at < b for a, b in rows)


def test_fields_of_json_properties(spark, workdir):
    # made-up properties, some of them broken on purpose
    props = ['{"n": 1, "d": 1.0, "s": "5", "b": true, "z": null, "o": {"a": 1}, "l": [1], "N": -3, "mixed": 1, "x.y z": 2}',
             '{"n": 12345678901234567890123, "d": 1e3, "mixed": "one"}', ' { } ', None, "", "[1]", "5", "null", "{bad",
             '{"n": 1} {"n": 2}', '{"n": 1}, {"n": 2}', '{"n": 1} ]']
    rows = [(i, datetime.datetime(2024, 1, 1 + i), p) for i, p in enumerate(props)]
    spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, props string").write.parquet(f"{workdir}/in/events.parquet")
    got = {(r["field"], r["type"]): r["events"] for r in events.event_props_profile(spark, f"{workdir}/in").collect()}
    assert got == {("n", "integer"): 2, ("d", "decimal"): 2, ("s", "text"): 1, ("b", "boolean"): 1, ("z", "null"): 1,
                   ("o", "object"): 1, ("l", "array"): 1, ("N", "integer"): 1, ("mixed", "integer"): 1, ("mixed", "text"): 1,
                   ("x.y z", "integer"): 1}
    typed, invalid = events.write_typed_events(spark, f"{workdir}/in", f"{workdir}/out")
    first, second, *_ = typed.orderBy("event_id").collect()
    assert (first["props_d"], second["props_d"], first["props_b"], first["props_mixed"], second["props_mixed"]) == (1.0, 1000.0, True, "1", "one")
    assert int(second["props_n_2"]) == 12345678901234567890123 and json.loads(first["props_o"]) == {"a": 1}
    assert typed.count() == 4 and invalid.count() == 8


def test_periods_from_daily_summaries(spark, sf, workdir):
    got = {r["period"]: r for r in trends.customers_and_prices_by_period(spark, sf).collect()}
    lines = duck(sf, """SELECT try_cast(left(trim(l_shipdate), 10) AS DATE) AS day, l_extendedprice AS price, o_custkey
                        FROM order_lines LEFT JOIN order_heads ON l_orderkey = o_orderkey
                        WHERE length(trim(l_shipdate)) >= 10 AND day IS NOT NULL""")
    year, month = lines.day.dt.year, lines.day.dt.month
    names = [year.map("{:04d}".format) + month.map("-{:02d}".format), year.astype(str) + "-Q" + ((month + 2) // 3).astype(str),
             year.astype(str), year.map(lambda _: "all")]
    periods = {name: part for column in names for name, part in lines.groupby(column)}
    assert got.keys() == periods.keys()
    for name, part in periods.items():
        row, exact = got[name], part.o_custkey.nunique()
        assert row["lines"] == len(part) and abs(row["customers"] - exact) <= 0.05 * exact
        for q, value in ((0.5, row["p50"]), (0.99, row["p99"])):
            assert value in set(part.price) and (part.price < value).mean() <= q + 0.01 and (part.price <= value).mean() >= q - 0.01


def test_new_days_are_added_to_the_summaries(spark, sf, workdir):
    trends.write_daily_summaries(spark, sf, workdir, ("1990-01-01", "1996-06-30"))
    before = {r["period"]: r["lines"] for r in trends.summaries_by_period(spark, workdir).collect()}
    trends.write_daily_summaries(spark, sf, workdir, ("1996-06-30", "2010-01-01"))
    after = {r["period"]: r["lines"] for r in trends.summaries_by_period(spark, workdir).collect()}
    whole = {r["period"]: r["lines"] for r in trends.customers_and_prices_by_period(spark, sf).collect()}
    assert after == whole and before["1995"] == whole["1995"] and "1997" not in before
