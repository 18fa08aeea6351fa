"""Adjacency-list text: one line per node, the node id then the ids it links to.

Lines are split on runs of tabs after a trailing carriage return is removed; empty tokens
are dropped and a line without tokens is skipped.  A line with a token that is not a
64-bit decimal integer is malformed: it is kept out of the graph and listed by
:func:`link_line_rejects`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?[0-9]+$"


def _tokens(line: Column) -> Column:
    stripped = F.regexp_replace(line, "\r$", "")
    return F.filter(F.split(stripped, "\t+"), lambda t: t != "")


def _all_integers(tokens: Column) -> Column:
    return F.forall(tokens, lambda t: t.rlike(_INTEGER) & t.try_cast("long").isNotNull())


def link_records(lines: DataFrame, column: str = "line") -> DataFrame:
    """``(node, targets)`` for every well-formed line, repeats kept."""
    tok = lines.select(_tokens(F.col(column)).alias("_t"))
    ok = tok.where((F.size("_t") > 0) & _all_integers(F.col("_t")))
    # try_cast: the filter has already proven every token an integer, and the optimizer
    # is free to evaluate the projection before it
    return ok.select(
        F.get("_t", 0).try_cast("long").alias("node"),
        F.transform(F.slice("_t", 2, F.size("_t")), lambda t: t.try_cast("long")).alias("targets"),
    )


def link_line_rejects(lines: DataFrame, column: str = "line") -> DataFrame:
    """Lines with at least one token where some token is not an integer, as stored."""
    t = _tokens(F.col(column))
    return lines.where((F.size(t) > 0) & ~_all_integers(t)).select(F.col(column).alias("line"))


def distinct_records(lines: DataFrame, column: str = "line") -> DataFrame:
    """Well-formed records with exact repeats removed (target order matters)."""
    return link_records(lines, column).distinct()


def graph_from_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``edges(src, dst)`` (one row per target occurrence) and ``vertices(node, deg)``.

    A head with several different records is one vertex whose targets are all of them.
    """
    edges = records.select(F.col("node").alias("src"), F.explode("targets").alias("dst"))
    vertices = records.groupBy("node").agg(F.sum(F.size("targets")).cast("long").alias("deg"))
    return edges, vertices


def vertices_of_edges(edges: DataFrame) -> DataFrame:
    """``vertices(node, deg)`` for every endpoint of ``edges(src, dst)``; no rank is lost
    when every endpoint is a vertex.  Edges with a null endpoint are ignored."""
    edges = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    ends = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node")))
    deg = edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("deg"))
    return ends.distinct().join(deg, "node", "left").select(
        "node", F.coalesce(F.col("deg"), F.lit(0)).cast("long").alias("deg")
    )
