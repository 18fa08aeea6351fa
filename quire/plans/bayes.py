"""Naive Bayes spam filter over labelled example lines."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.scoring import label_of, model_scores, with_row_ids
from quire.session import scratch_path
from quire.sources.examples import doc_number_modulo, parse_examples
from quire.sources.tables import read_parquet_table
from quire.sources.writers import tuple_line, write_lines


def train(examples: DataFrame) -> tuple[DataFrame, float]:
    """``(feature, weight)`` and the prior log odds of spam, from ``(label, features)``.

    A weight is the difference of the feature's log shares among the features of spam and
    of ham, each count raised by one.  Raises ``ValueError`` if a class has no examples.
    """
    spark = examples.sparkSession
    spam = F.col("label").eqNullSafe(F.lit("spam"))
    n = examples.agg(F.count_if(spam).alias("spam"), F.count_if(~spam).alias("ham")).first()
    if not n["spam"] or not n["ham"]:
        raise ValueError("training needs examples of both spam and ham")
    path = scratch_path(spark, "feature-counts")
    examples.select(spam.alias("_spam"), F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count_if("_spam").alias("spam"), F.count_if(~F.col("_spam")).alias("ham")
    ).write.parquet(path)
    counts = spark.read.parquet(path)
    total = counts.agg(F.sum("spam").alias("spam"), F.sum("ham").alias("ham"), F.count(F.lit(1)).alias("v")).first()

    def log_share(label: str):
        return F.log((F.col(label) + 1) / F.lit(float((total[label] or 0) + total["v"])))

    return counts.select("feature", (log_share("spam") - log_share("ham")).alias("weight")), math.log(n["spam"] / n["ham"])


def naive_bayes_spam_filter(spark: SparkSession, root: str, model_output: str | None = None,
                            output: str | None = None) -> DataFrame:
    """Train on the examples whose document number 5 does not divide; label the others.

    With ``model_output``, the ``(feature,weight)`` lines go to ``weights`` and the prior log
    odds to ``prior`` there; with ``output``, the labelled rows are written as lines.
    """
    examples = parse_examples(read_parquet_table(spark, root, "example_lines"))
    held = doc_number_modulo(5) == 0
    model, prior = train(examples.where(~held))
    if model_output is not None:
        write_lines(model.select(tuple_line(F.col("feature"), F.col("weight"))), f"{model_output}/weights")
        write_lines(spark.createDataFrame([(str(prior),)], "value string"), f"{model_output}/prior")
    scores = model_scores(with_row_ids(examples.where(held)), model.select(F.lit(0).alias("model_id"), "*"), [0],
                          ["doc_id", "label"])
    score = F.col("s_0") + F.lit(prior)
    out = scores.select("doc_id", "label", score.alias("score"), label_of(score).alias("prediction"))
    if output is not None:
        write_lines(out.select(tuple_line(*[F.col(c) for c in out.columns])), output)
    return out
