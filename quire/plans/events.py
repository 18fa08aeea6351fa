"""Reports on user events: what errors do to purchases, and what the JSON properties hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.asof import latest_before
from quire.sources.tables import read_parquet_table

#: Most fields that :func:`write_typed_events` makes columns for.
MAX_FIELDS = 2_000

_MARK = "end of properties"


def purchases_after_errors(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase with the last error that its user saw before it.

    An error at the very moment of the purchase does not count.  Of several errors at the same
    moment the one with the greatest id is named.  A purchase without an earlier error, a user
    or a time keeps nulls.
    """
    events = read_parquet_table(spark, root, "events")
    purchases = events.where("event_type = 'purchase'").select("event_id", "user_id", "ts", "value")
    errors = events.where("event_type = 'error'").select(
        "user_id", "ts", F.struct(F.col("event_id").alias("error_id"), F.col("ts").alias("error_ts")).alias("error")
    )
    return latest_before(purchases, errors, "user_id", "ts", "error").select(
        "event_id", "user_id", "ts", "value", "error.error_id", "error.error_ts"
    )


def with_fields(events: DataFrame) -> DataFrame:
    """``events`` with ``fields``: name, type and text of every top-level field of the JSON object
    in ``props``.  It is null where ``props`` is null or no JSON object.

    Types are integer (a number without fraction or exponent), decimal, text, boolean, null,
    object and array.
    """
    # the parser ignores what follows a value; in an array before a mark, only the object may stand
    listed = F.try_parse_json(F.concat(F.lit("["), "props", F.lit(f', "{_MARK}"]')))
    alone = F.try_variant_get(listed, "$[1]", "string") == _MARK
    types = F.schema_of_variant(F.try_variant_get(listed, "$[0]", "variant"))
    values = F.try_variant_get(listed, "$[0]", "map<string,variant>")
    texts = F.from_json("props", "map<string,string>")

    def field(name: Column, value: Column) -> Column:
        of, text = F.schema_of_variant(value), F.element_at(texts, name)
        kind = (
            F.when(of == "STRING", "text").when(of == "BOOLEAN", "boolean").when(of == "VOID", "null")
            .when(of.startswith("OBJECT"), "object").when(of.startswith("ARRAY"), "array")
            .when(text.rlike("^-?[0-9]+$"), "integer").otherwise("decimal")
        )
        return F.struct(name.alias("field"), kind.alias("type"), text.alias("text"))

    each = F.transform(F.map_entries(values), lambda e: field(e["key"], e["value"]))
    return events.withColumn("fields", F.when(types.startswith("OBJECT") & alone, each))


def event_props_profile(spark: SparkSession, root: str) -> DataFrame:
    """Fields and types found in the events' JSON properties, with the number of events that have
    them and the first and last time."""
    fields = with_fields(read_parquet_table(spark, root, "events")).select("ts", F.explode("fields").alias("f"))
    return fields.groupBy("f.field", "f.type").agg(
        F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def write_typed_events(spark: SparkSession, root: str, output: str) -> tuple[DataFrame, DataFrame]:
    """Writes the events to ``<output>/events`` with one typed column ``props_<field>`` for each
    field, and those with invalid properties to ``<output>/invalid``; returns both.

    A field's column is a whole number, a double, a boolean or text, whichever holds all of its
    values.  Names that differ in case only get a number at the end.
    """
    profile = event_props_profile(spark, root).where("type <> 'null'").groupBy("field").agg(F.collect_set("type").alias("types"))
    found = sorted(profile.limit(MAX_FIELDS + 1).collect(), key=lambda r: r["field"])
    if len(found) > MAX_FIELDS:
        raise ValueError(f"the properties have over {MAX_FIELDS} fields; they look like keys of data, not like columns")
    events = with_fields(read_parquet_table(spark, root, "events"))
    texts = F.map_from_entries(F.transform("fields", lambda f: F.struct(f["field"], f["text"])))
    columns, used = [], {c.lower() for c in events.columns}
    for field, types in found:
        kinds = set(types)
        kind = ("decimal(38,0)" if kinds == {"integer"} else "double" if kinds <= {"integer", "decimal"}
                else "boolean" if kinds == {"boolean"} else "string")
        name, k = f"props_{field}", 2
        while name.lower() in used:
            name, k = f"props_{field}_{k}", k + 1
        used.add(name.lower())
        columns.append(F.try_element_at("_texts", F.lit(field)).try_cast(kind).alias(name))
    valid = F.col("fields").isNotNull() | F.col("props").isNull()
    own = [c for c in events.columns if c != "fields"]
    events.where(valid).withColumn("_texts", texts).select(*own, *columns).write.parquet(f"{output}/events")
    events.where(~valid).select(own).write.parquet(f"{output}/invalid")
    return spark.read.parquet(f"{output}/events"), spark.read.parquet(f"{output}/invalid")
