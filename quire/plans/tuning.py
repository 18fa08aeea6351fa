"""Choice of the spam trainer's learning rate and of the score above which mail is refused."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import sgd
from quire.operators.ordering import running_sums
from quire.operators.scoring import model_scores, with_row_ids
from quire.plans.classify import SHARDS, train_sharded
from quire.session import scratch_path
from quire.sources.examples import doc_number_modulo, parse_examples, trimmed_line
from quire.sources.tables import read_parquet_table
from quire.sources.writers import tuple_line, write_lines

RATES = (0.0005, 0.002, 0.008)
FOLDS = 5
#: One good mail in this many may be lost.
GOOD_PER_LOSS = 100


def fold_models(examples: DataFrame, rates: tuple[float, ...]) -> DataFrame:
    """``(model_id, fold, feature, weight)``: for each rate (by its place in ``rates``) and fold the
    sharded model of all other folds' examples.

    All of them are trained in one pass over the examples.
    """
    models = [(i, rate, fold) for i, rate in enumerate(rates) for fold in range(FOLDS)]
    weights = sgd.train_models(
        examples, [F.col("doc_id"), F.col("_line")], [(rate, fold) for _, rate, fold in models], F.col("shard"), F.col("fold")
    )
    # at most one row per fold and shard
    held = examples.select("fold", "shard").distinct().collect()
    shards = [len({r["shard"] for r in held if r["fold"] != fold}) for fold in range(FOLDS)]
    sums = weights.groupBy("feature").agg(*[F.sum(f"w{m}").alias(f"w{m}") for m in range(len(models))])
    each = F.array(*[
        F.struct(F.lit(i).alias("model_id"), F.lit(fold).alias("fold"), (F.col(f"w{m}") / max(shards[fold], 1)).alias("weight"))
        for m, (i, _, fold) in enumerate(models)
    ])
    return sums.select("feature", F.explode(each).alias("m")).select("m.model_id", "m.fold", "feature", "m.weight")


def held_out_scores(examples: DataFrame, rates: tuple[float, ...]) -> DataFrame:
    """``(model, spam, score)``: every example under each rate's model that has not seen it;
    ``model`` is the rate's place in ``rates``."""
    models = fold_models(examples, rates).select("model_id", F.struct("fold", "feature").alias("feature"), "weight")
    # a feature is looked up together with its example's fold
    own = F.transform("features", lambda f: F.struct(F.col("fold"), f.alias("feature")))
    ids = list(range(len(rates)))
    scores = model_scores(with_row_ids(examples.withColumn("features", own)), models, ids, ["spam"])
    each = F.array(*[F.struct(F.lit(i).alias("model"), F.round(f"s_{i}", 9).alias("score")) for i in ids])
    return scores.select("spam", F.explode(each).alias("s")).select("s.model", "spam", "s.score")


def spam_filter_tuning(spark: SparkSession, root: str, rates: tuple[float, ...] = RATES,
                       output: str | None = None) -> DataFrame:
    """For each learning rate the lowest threshold that loses at most 1% of good mail, and the
    share of spam that it catches, from scores of examples that their model has not seen.

    The model of all examples at the best rate is written as lines to ``model`` in ``output`` (a
    new folder among the checkpoints if not given), with its threshold in ``threshold``.  Raises
    ``ValueError`` without examples of both spam and good mail.
    """
    parsed = parse_examples(read_parquet_table(spark, root, "example_lines"), keep=[trimmed_line("line").alias("_line")])
    examples = parsed.withColumns({
        "fold": doc_number_modulo(FOLDS).cast("int"), "shard": doc_number_modulo(SHARDS).cast("int"),
        "spam": F.col("label").eqNullSafe(F.lit("spam")),
    })
    total = examples.agg(F.count_if("spam").alias("spam"), F.count_if(~F.col("spam")).alias("good")).first()
    if not total["spam"] or not total["good"]:
        raise ValueError("tuning needs examples of both spam and good mail")
    path = scratch_path(spark, "held-out-scores")
    held_out_scores(examples, rates).groupBy("model", "score").agg(
        F.count_if("spam").alias("spam"), F.count_if(~F.col("spam")).alias("good")
    ).write.parquet(path)
    counts = spark.read.parquet(path)
    # every model scores all good mail, so a model's own running count starts at model * good;
    # the threshold is the score of the first good mail that may no longer be lost
    ranked = running_sums(counts, [F.col("model"), F.desc("score")], ["good"])
    own = F.col("_cum_good") - F.col("model") * total["good"]
    thresholds = ranked.where(own > total["good"] // GOOD_PER_LOSS).groupBy("model").agg(F.max("score").alias("threshold"))
    above = lambda c: F.coalesce(F.sum(F.when(F.col("score") > F.col("threshold"), F.col(c))), F.lit(0)) / F.lit(total[c])
    # one row for each rate
    found = counts.join(F.broadcast(thresholds), "model").groupBy("model", "threshold").agg(
        above("spam").alias("caught"), above("good").alias("lost")
    ).collect()
    best = min(found, key=lambda r: (-r["caught"], rates[r["model"]]))
    rate, output = rates[best["model"]], output or scratch_path(spark, "tuned-filter")
    model = train_sharded(examples, [F.col("doc_id"), F.col("_line")], F.col("shard"), rate=rate)
    write_lines(model.select(tuple_line(F.col("feature"), F.col("weight"))), f"{output}/model")
    write_lines(spark.createDataFrame([(str(best["threshold"]),)], "value string"), f"{output}/threshold")
    rows = [(rates[r["model"]], r["threshold"], r["caught"], r["lost"], r is best) for r in found]
    return spark.createDataFrame(rows, "rate double, threshold double, caught double, lost double, chosen boolean")
