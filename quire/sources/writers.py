"""Sinks: result tables and tuple-formatted text lines."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.session import finished_attempts

#: Write mode in which new lines take the place of the earlier ones.
REPLACE = "replace"


def new_version(path: str) -> str:
    """A new folder below ``path`` that :func:`latest_version` finds once it is fully written."""
    return f"{path}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, path: str) -> str:
    """Where the current lines of an output are: its newest complete version, or ``path`` itself
    for an output without versions."""
    return (finished_attempts(spark, f"{path}/version-*") or [path])[-1]


def tuple_line(*cols: Column) -> Column:
    """``(a,b,...)`` with each value in its plain text form and no blanks; null is ``null``."""
    texts = [F.coalesce(c.cast("string"), F.lit("null")) for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *texts), F.lit(")"))


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists", files: int | None = None) -> None:
    """Write a one-column DataFrame of text lines as a text folder.

    ``files`` fixes the number of part files (for example one file per model); by default
    each partition writes its own file.  With mode :data:`REPLACE` the lines become the new
    version of the output: a reader of :func:`latest_version` sees the old lines until all new
    ones are written, and nothing is deleted.  Other modes are passed to the writer.
    """
    out = lines.select(F.col(lines.columns[0]).alias("value"))
    if files is not None:
        out = out.repartition(files)
    if mode == REPLACE:
        path, mode = new_version(path), "errorifexists"
    out.write.mode(mode).text(path)


def write_result(df: DataFrame, path: str, mode: str = "errorifexists", fmt: str = "parquet") -> None:
    """Write job output: Parquet (typed) or text lines of tuples."""
    if fmt == "parquet":
        df.write.mode(mode).parquet(path)
    elif fmt == "text":
        write_lines(df.select(tuple_line(*[F.col(c) for c in df.columns]).alias("value")), path, mode)
    else:
        raise ValueError(f"unknown output format {fmt!r}")
