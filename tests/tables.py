"""Small order tables built by the tests (all names and values made up for the tests)."""

from __future__ import annotations

from pyspark.sql import SparkSession

from quire.sources.tables import SCHEMAS


def write(spark: SparkSession, root: str, name: str, rows: list[dict]) -> None:
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(data, schema).write.parquet(f"{root}/{name}.parquet")


def line(orderkey, partkey, suppkey, qty, price, disc, tax, flag, status, shipdate, linenumber=1, **kw):
    row = dict(l_orderkey=orderkey, l_partkey=partkey, l_suppkey=suppkey, l_linenumber=linenumber,
               l_quantity=float(qty), l_extendedprice=float(price), l_discount=disc, l_tax=tax,
               l_returnflag=flag, l_linestatus=status, l_shipdate=shipdate, l_commitdate="1996-01-01",
               l_receiptdate="1996-01-01", l_shipinstruct="NONE", l_shipmode="AIR")
    row.update(kw)
    return row


def small_orders(spark: SparkSession, root: str) -> None:
    """Three nations, three customers, one part and supplier, four orders (one naming a
    customer that does not exist) and six lines (one naming a part that does not exist)."""
    write(spark, root, "countries", [
        dict(n_nationkey=3, n_name="CANADA", n_regionkey=1, n_comment="c"),
        dict(n_nationkey=24, n_name="UNITED STATES", n_regionkey=1, n_comment="c"),
        dict(n_nationkey=7, n_name="GERMANY", n_regionkey=3, n_comment="c"),
    ])
    write(spark, root, "customers", [
        dict(c_custkey=1, c_name="C1", c_address="a", c_nationkey=3, c_acctbal=1.0),
        dict(c_custkey=2, c_name="C2", c_address="a", c_nationkey=24, c_acctbal=1.0),
        dict(c_custkey=3, c_name="C3", c_address="a", c_nationkey=7, c_acctbal=1.0),
    ])
    write(spark, root, "parts", [dict(p_partkey=1, p_name="bolt", p_mfgr="m", p_brand="b", p_type="t",
                                      p_size=1, p_container="c", p_retailprice=1.0)])
    write(spark, root, "suppliers", [dict(s_suppkey=1, s_name="S1", s_address="a", s_nationkey=3,
                                          s_phone="p", s_acctbal=1.0)])
    write(spark, root, "order_heads", [
        dict(o_orderkey=10, o_custkey=1, o_orderstatus="O", o_totalprice=1.0, o_orderdate="1995-12-01", o_clerk="K1", o_shippriority=0),
        dict(o_orderkey=20, o_custkey=2, o_orderstatus="O", o_totalprice=1.0, o_orderdate="1995-12-15", o_clerk="K2", o_shippriority=0),
        dict(o_orderkey=30, o_custkey=99, o_orderstatus="O", o_totalprice=1.0, o_orderdate="1995-12-20", o_clerk="K3", o_shippriority=1),
        dict(o_orderkey=40, o_custkey=3, o_orderstatus="O", o_totalprice=1.0, o_orderdate="1996-01-01", o_clerk="K4", o_shippriority=0),
    ])
    import datetime
    at = datetime.datetime(1996, 3, 1)
    write(spark, root, "order_lines", [
        line(10, 1, 1, 2, 100, 0.10, 0.05, "N", "O", "1996-01-01", 1, l_loaded_at=at, l_comment="has | pipe"),
        line(10, 1, 1, 4, 200, 0.0, 0.0, "N", "O", "1996-01-01", 2, l_loaded_at=at),
        line(30, 9, 1, 1, 50, 0.0, 0.10, "R", "F", " 1996-01-01", 1, l_loaded_at=at),
        line(20, 1, 1, 1, 300, 0.10, 0.0, "N", "O", "1996-02-01T00:00:00", 1, l_loaded_at=at),
        line(30, 1, 1, 1, 400, 0.25, 0.0, "N", "O", "1996-02-02", 2, l_loaded_at=at),
        line(40, 1, 1, 1, 999, 0.0, 0.0, "N", "O", "1996-03-01", 1, l_loaded_at=at),
        line(40, 1, 1, 1, 5, 0.0, 0.0, "N", "O", "1996-01", 2, l_loaded_at=at),
        line(40, 1, 1, 1, 5, 0.0, 0.0, "N", "O", None, 3, l_loaded_at=at),
    ])
