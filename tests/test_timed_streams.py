"""Streams that wait for time to pass, stopped and restarted between any two files."""

import datetime
import random
from collections import defaultdict

import pytest

from quire.streaming import timed

START = datetime.datetime(2024, 1, 1)


def arriving(spark, rows, schema, folder, files):
    """Appends one file after the other to ``folder`` and runs ``job`` after each."""
    size = -(-len(rows) // files)
    for k in range(files):
        part = rows[k * size : (k + 1) * size]
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(folder)
        yield spark.readStream.schema(schema).parquet(folder)


@pytest.mark.parametrize("files", [1, 4])
def test_sessions_survive_restarts(spark, workdir, files):
    r, minute = random.Random(files), datetime.timedelta(minutes=1)
    rows = [(i, START + minute * r.randrange(600), r.choice([1, 2, 3, None]), r.choice(["purchase", "view", None])) for i in range(150)]
    rows = sorted(rows + rows[:20], key=lambda e: e[1])
    schema = "event_id long, ts timestamp_ntz, user_id long, event_type string"
    for stream in arriving(spark, [*rows, (None, timed.END, None, None)], schema, f"{workdir}/in", files):
        timed.user_sessions(stream, f"{workdir}/out", f"{workdir}/checkpoint")
    expected, last = defaultdict(list), {}
    for i, ts, user, kind in rows:
        if user is not None:
            if user not in last or ts - last[user] >= 30 * minute:
                expected[user].append([])
            expected[user][-1].append((ts, i, kind))
            last[user] = ts
    got = {tuple(x) for x in timed.closed_sessions(spark, f"{workdir}/out").collect()}
    assert got == {(user, s[0][0], s[-1][0], len({e[1] for e in s}), len({e[1] for e in s if e[2] == "purchase"}))
                   for user, sessions in expected.items() for s in sessions}


def test_postings_are_made_once(spark, workdir):
    r, day = random.Random(5), datetime.timedelta(days=1)
    rows = []
    for _ in range(200):
        shipped = START + day * r.randrange(20)
        arrived = shipped + day * r.choice([0, 1, 3, 7, 8, 12]) + datetime.timedelta(hours=r.randrange(24))
        rows.append((r.choice([str(shipped.date()), None, "2024-01"]) if r.random() < 0.2 else str(shipped.date()),
                     float(r.randrange(1, 90)), r.choice([0.0, 0.05]), arrived))
    rows.sort(key=lambda line: line[3])
    schema = "l_shipdate string, l_extendedprice double, l_discount double, l_loaded_at timestamp_ntz"
    for stream in arriving(spark, [*rows, (None, None, None, timed.END)], schema, f"{workdir}/in", 3):
        timed.revenue_postings(stream, f"{workdir}/out", f"{workdir}/checkpoint")
    expected = defaultdict(lambda: [0, 0.0])
    for shipped, price, discount, arrived in rows:
        if shipped and len(shipped) == 10:
            shipped = datetime.date.fromisoformat(shipped)
            late = arrived.date() > shipped + 7 * day
            sums = expected[shipped, arrived.date() if late else shipped + 7 * day, late]
            sums[0], sums[1] = sums[0] + 1, sums[1] + price * (1 - discount)
    got = timed.made_postings(spark, f"{workdir}/out").collect()
    assert len(got) == len(expected) and any(k[2] for k in expected)
    for row in got:
        assert [row["lines"], round(row["revenue"], 6)] == [expected[tuple(row)[:3]][0], round(expected[tuple(row)[:3]][1], 6)]


def test_orders_meet_their_lines_in_time(spark, workdir):
    r, day = random.Random(7), datetime.timedelta(days=1)
    heads = sorted(((k, str((START + day * r.randrange(90)).date())) for k in range(60)), key=lambda h: h[1])
    lines = sorted(((k, n, str((datetime.datetime.fromisoformat(d) + day * r.choice([-1, 0, 5, 30, 31])).date()))
                    for k, d in heads for n in range(r.randrange(4))), key=lambda line: line[2])
    lines = sorted(lines + lines[:10], key=lambda line: line[2])
    head_schema, line_schema = "o_orderkey long, o_orderdate string", "l_orderkey long, l_linenumber int, l_shipdate string"
    end = str(timed.END.date())
    for orders, shipped in zip(arriving(spark, [*heads, (None, end)], head_schema, f"{workdir}/heads", 3),
                               arriving(spark, [*lines, (None, None, end)], line_schema, f"{workdir}/lines", 3)):
        timed.order_shipments(orders, shipped, f"{workdir}/out", f"{workdir}/checkpoint")
    got = {r["o_orderkey"]: (r["lines"], r["first_ship_day"]) for r in timed.orders_with_shipments(spark, f"{workdir}/out").collect()}
    for key, ordered in heads:
        days = [(n, datetime.date.fromisoformat(d)) for k, n, d in lines if k == key]
        met = [(n, d) for n, d in days if 0 <= (d - datetime.date.fromisoformat(ordered)).days <= 30]
        assert got.pop(key) == (len({n for n, _ in met}), min((d for _, d in met), default=None))
    assert not got


def test_postings_are_summed_without_python(spark, workdir):
    rows = [("2024-01-01", 10.0, 0.1, START), (None, None, None, timed.END)]
    schema = "l_shipdate string, l_extendedprice double, l_discount double, l_loaded_at timestamp_ntz"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{workdir}/in")
    stream = spark.readStream.schema(schema).parquet(f"{workdir}/in")
    query = timed.revenue_postings(stream, f"{workdir}/out", f"{workdir}/checkpoint")
    # one call of Python for each posting takes longer than all sums together
    assert [s["operatorName"] for s in query.lastProgress["stateOperators"]] == ["stateStoreSave"]
    assert [tuple(r) for r in timed.made_postings(spark, f"{workdir}/out").collect()] == [
        (START.date(), START.date() + datetime.timedelta(days=7), False, 1, 9.0)]
