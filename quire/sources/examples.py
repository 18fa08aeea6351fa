"""Labelled example lines and model weight lines.

Example line: ``<doc_id> <label> <feature> <feature> ...`` separated by runs of blanks or
tabs, with surrounding white space ignored.  Features are 64-bit integer ids and may
repeat.  A line with fewer than two tokens is not an example; a line with a feature token
that is not an integer is rejected.

Model line: ``(<feature>,<weight>)`` with optional surrounding white space, the weight a
decimal number possibly in exponent form (``-2.3329E-8``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WS = " \t\r\n"
_INTEGER = r"^[+-]?[0-9]+$"
_MODEL_LINE = r"^\(([+-]?[0-9]+),([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\)$"


def trimmed_line(line="line") -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return F.trim(c, F.lit(_WS))


def _tokens(line: Column) -> Column:
    return F.split(trimmed_line(line), "[ \t\r\n]+")


def _features_ok(tokens: Column) -> Column:
    rest = F.slice(tokens, 3, F.greatest(F.size(tokens) - 2, F.lit(0)))
    return F.forall(rest, lambda t: t.rlike(_INTEGER) & t.try_cast("long").isNotNull())


def tokenized(lines: DataFrame, column: str = "line") -> DataFrame:
    """``lines`` plus ``_tok`` (the tokens) and ``_ok`` (whether the line is an example)."""
    tok = _tokens(F.col(column))
    return lines.withColumn("_tok", tok).withColumn(
        "_ok", (F.size("_tok") >= 2) & (F.get("_tok", 0) != "") & _features_ok(F.col("_tok"))
    )


def parse_examples(lines: DataFrame, column: str = "line", keep: list[str] | None = None) -> DataFrame:
    """``(doc_id, label, features)`` for every example line, repeats kept.

    ``keep`` names extra input columns to carry along (for example the line itself).
    """
    t = tokenized(lines, column).where(F.col("_ok"))
    return t.select(
        F.get("_tok", 0).alias("doc_id"),
        F.get("_tok", 1).alias("label"),
        F.transform(F.slice("_tok", 3, F.greatest(F.size("_tok") - 2, F.lit(0))),
                    lambda x: x.try_cast("long")).alias("features"),
        *(keep or []),
    )


def example_rejects(lines: DataFrame, column: str = "line") -> DataFrame:
    """Lines with at least two tokens and a feature that is not an integer."""
    t = tokenized(lines, column)
    return t.where((F.size("_tok") >= 2) & (F.get("_tok", 0) != "") & ~F.col("_ok")).select(column)


def doc_number_modulo(divisor: int, doc_id="doc_id") -> Column:
    """The integer formed by all decimal digits of the id, in order (0 when none), modulo
    ``divisor`` (below 10**9).  The digits are taken in groups, so there may be any number."""
    c = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    groups = F.regexp_extract_all(F.regexp_replace(c, "[^0-9]", ""), F.lit("([0-9]{1,9})"), 1)
    rest = F.aggregate(
        groups, F.lit(0).cast("long"),
        lambda r, g: (r * F.pow(F.lit(10.0), F.length(g)).cast("long") + g.cast("long")) % F.lit(divisor),
    )
    return F.coalesce(rest, F.lit(0).cast("long"))


def parse_models(lines: DataFrame, column: str = "line", model_col: str = "model_id") -> DataFrame:
    """``(model_id, feature, weight)`` for every well-formed model line."""
    t = trimmed_line(F.col(column))
    ok = lines.where(t.rlike(_MODEL_LINE))
    t = trimmed_line(F.col(column))
    return ok.select(
        F.col(model_col).cast("int").alias("model_id"),
        F.regexp_extract(t, _MODEL_LINE, 1).try_cast("long").alias("feature"),
        F.regexp_extract(t, _MODEL_LINE, 2).try_cast("double").alias("weight"),
    )


def model_rejects(lines: DataFrame, column: str = "line") -> DataFrame:
    """Model lines that are not of the form ``(feature,weight)``."""
    return lines.where(~trimmed_line(F.col(column)).rlike(_MODEL_LINE))
