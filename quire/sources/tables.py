"""Order tables in Parquet or in pipe-delimited text, with the same rows either way.

Text tables follow the TPC-H ``.tbl`` layout: one record per line, fields separated by
``|``, a trailing ``|``, no header and no quoting.  An empty field is a null.  Each table
has at most one free-text column (its comment), which may itself hold ``|``; on reading,
every field between the fixed fields before and after it is joined back into it, so a
pipe inside a comment never shifts the other columns.

Stock TPC-H tables can be read as they are (``stock-text`` and ``stock-parquet``): they have
their own names, and their order lines lack ``l_loaded_at``, which is null then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.errors import AnalysisException


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, I, D, TS = StringType(), LongType(), IntegerType(), DoubleType(), TimestampNTZType()

#: Column layout of the order tables, in stored order.
SCHEMAS: dict[str, StructType] = {
    "countries": _schema(("n_nationkey", I), ("n_name", S), ("n_regionkey", I), ("n_comment", S)),
    "customers": _schema(
        ("c_custkey", L), ("c_name", S), ("c_address", S), ("c_nationkey", I),
        ("c_phone", S), ("c_acctbal", D), ("c_mktsegment", S), ("c_comment", S),
    ),
    "parts": _schema(
        ("p_partkey", L), ("p_name", S), ("p_mfgr", S), ("p_brand", S), ("p_type", S),
        ("p_size", I), ("p_container", S), ("p_retailprice", D), ("p_comment", S),
    ),
    "suppliers": _schema(
        ("s_suppkey", L), ("s_name", S), ("s_address", S), ("s_nationkey", I),
        ("s_phone", S), ("s_acctbal", D), ("s_comment", S),
    ),
    "order_heads": _schema(
        ("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", D),
        ("o_orderdate", S), ("o_orderpriority", S), ("o_clerk", S), ("o_shippriority", I),
        ("o_comment", S),
    ),
    "order_lines": _schema(
        ("l_orderkey", L), ("l_partkey", L), ("l_suppkey", L), ("l_linenumber", I),
        ("l_quantity", D), ("l_extendedprice", D), ("l_discount", D), ("l_tax", D),
        ("l_returnflag", S), ("l_linestatus", S), ("l_shipdate", S), ("l_commitdate", S),
        ("l_receiptdate", S), ("l_shipinstruct", S), ("l_shipmode", S), ("l_comment", S),
        ("l_loaded_at", TS),
    ),
}

#: The one column per table that may contain the field separator.
FREE_TEXT = {
    "countries": "n_comment",
    "customers": "c_comment",
    "parts": "p_comment",
    "suppliers": "s_comment",
    "order_heads": "o_comment",
    "order_lines": "l_comment",
}

#: Names of the order tables in stock TPC-H data.
STOCK_NAMES = {
    "countries": "nation",
    "customers": "customer",
    "parts": "part",
    "suppliers": "supplier",
    "order_heads": "orders",
    "order_lines": "lineitem",
}

ORDER_LINE_COLUMNS = [f.name for f in SCHEMAS["order_lines"].fields]


def read_parquet_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet`` (file or folder), else the folder ``<root>/<name>``."""
    try:
        return spark.read.parquet(f"{root}/{name}.parquet")
    except AnalysisException:
        return spark.read.parquet(f"{root}/{name}")


def _text_field(fields: Column, index: int) -> Column:
    value = F.get(fields, index)
    return F.when(value != "", value)


def read_text_table(spark: SparkSession, root: str, name: str, file: str | None = None,
                    schema: StructType | None = None) -> DataFrame:
    """Parse ``<root>/<name>.tbl`` (file or folder of files) into typed columns.

    ``file`` and ``schema`` stand in for another file name and field layout.
    """
    schema = schema or SCHEMAS[name]
    names = [f.name for f in schema.fields]
    free = FREE_TEXT.get(name)
    lines = spark.read.text(f"{root}/{file or name}.tbl").where(F.col("value") != "")
    parts = F.split(F.col("value"), r"\|", -1)
    n = F.size(parts)
    free_at = names.index(free) if free else len(names)
    after = len(names) - free_at - 1
    cols = []
    for i, field in enumerate(schema.fields):
        if i < free_at:
            raw = _text_field(parts, i)
        elif i == free_at:
            # everything between the fixed fields; the last element is the empty
            # string after the trailing separator
            joined = F.array_join(F.slice(parts, free_at + 1, n - free_at - after - 1), "|")
            raw = F.when(joined != "", joined)
        else:
            raw = _text_field(parts, n - 1 - (len(names) - i))
        cols.append(raw.cast(field.dataType).alias(field.name))
    return lines.select(*cols)


def read_stock_table(spark: SparkSession, root: str, name: str, fmt: str = "text") -> DataFrame:
    """Read one order table from stock TPC-H files, with the columns of ``SCHEMAS[name]``."""
    fields = SCHEMAS[name].fields
    stock = StructType([f for f in fields if f.name != "l_loaded_at"])
    if fmt == "text":
        df = read_text_table(spark, root, name, STOCK_NAMES[name], stock)
    else:
        df = read_parquet_table(spark, root, STOCK_NAMES[name])
    return df.select(*[
        (F.col(f.name) if f in stock.fields else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields
    ])


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one order table from ``root`` in ``fmt``: "parquet", "text", "stock-parquet" or "stock-text"."""
    if fmt == "parquet":
        return read_parquet_table(spark, root, name)
    if fmt == "text":
        return read_text_table(spark, root, name)
    if fmt in ("stock-parquet", "stock-text"):
        return read_stock_table(spark, root, name, fmt.removeprefix("stock-"))
    raise ValueError(f"unknown table format {fmt!r}; use 'parquet', 'text', 'stock-parquet' or 'stock-text'")


def to_text_lines(df: DataFrame) -> DataFrame:
    """One ``value`` line per row in the ``.tbl`` layout (nulls as empty fields)."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    return df.select(F.concat(F.concat_ws("|", *fields), F.lit("|")).alias("value"))


def write_text_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a ``.tbl`` folder at ``path``."""
    to_text_lines(df).write.mode(mode).text(path)


def export_tables_as_text(
    spark: SparkSession, source_root: str, target_root: str, names=None, mode="errorifexists"
) -> None:
    """Copy Parquet order tables under ``source_root`` to ``.tbl`` folders under ``target_root``."""
    for name in names or SCHEMAS:
        df = read_parquet_table(spark, source_root, name).select(
            *[f.name for f in SCHEMAS[name].fields]
        )
        write_text_table(df, f"{target_root}/{name}.tbl", mode)
