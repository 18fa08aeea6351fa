"""Linear spam classification over labelled example lines.

Training is logistic regression by one pass of stochastic gradient steps (rate 0.002, no
intercept, no regularization; y = 1 exactly when the label is ``spam``), in a defined
order: by doc id then line text, by a seeded hash, or by arrival.  Scoring sums a model's
weights over an example's features (repeats count, unknown features add 0) and calls a
score above 0 spam.  Ensembles average the model scores or let every model vote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.operators import scoring, sgd
from quire.operators.ordering import running_sums, seeded_order_key, with_positions
from quire.sources.examples import (
    doc_number_modulo,
    example_rejects,
    model_rejects,
    parse_examples,
    parse_models,
    trimmed_line,
)
from quire.sources.tables import read_parquet_table
from quire.sources.writers import REPLACE, latest_version, new_version, tuple_line, write_lines

TOP_FEATURES = 20
SHARDS = 8


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet_table(spark, root, "example_lines")


def _examples(spark: SparkSession, root: str) -> DataFrame:
    return parse_examples(_lines(spark, root), keep=[trimmed_line("line").alias("_line")])


def _models(spark: SparkSession, root: str) -> tuple[DataFrame, list[int]]:
    raw = read_parquet_table(spark, root, "model_lines")
    # the model ids: a handful of values
    ids = sorted(r[0] for r in raw.select(F.col("model_id").cast("int")).distinct().collect())
    return parse_models(raw), ids


# ---------------------------------------------------------------------------------------
# parsing


def parse_example_lines(spark: SparkSession, root: str, output: str | None = None,
                        mode: str = "errorifexists") -> DataFrame:
    """Typed ``(doc_id, label, features)`` rows; with ``output``, also a quarantine of rejects."""
    lines = _lines(spark, root)
    ex = parse_examples(lines)
    if output is not None:
        ex.write.mode(mode).parquet(f"{output}/examples")
        example_rejects(lines).write.mode(mode).parquet(f"{output}/rejects")
    return ex


def parse_model_lines(spark: SparkSession, root: str, output: str | None = None,
                      mode: str = "errorifexists") -> DataFrame:
    """Typed ``(model_id, feature, weight)`` rows; with ``output``, also the rejected lines."""
    raw = read_parquet_table(spark, root, "model_lines")
    models = parse_models(raw)
    if output is not None:
        models.write.mode(mode).parquet(f"{output}/weights")
        model_rejects(raw).write.mode(mode).parquet(f"{output}/rejects")
    return models


def read_model_folder(spark: SparkSession, path: str) -> DataFrame:
    """Models written by :func:`write_models` (one ``model_id=<m>`` folder per model) or a
    single model's ``(feature,weight)`` lines (read as model 0): ``(model_id, feature, weight)``."""
    lines = spark.read.text(latest_version(spark, path)).withColumnRenamed("value", "line")
    if "model_id" not in lines.columns:
        lines = lines.withColumn("model_id", F.lit(0))
    return parse_models(lines)


def write_models(weights: DataFrame, path: str, mode: str = REPLACE) -> None:
    """Write ``(model_id, feature, weight)`` as ``(feature,weight)`` lines, one file per model
    under ``model_id=<m>`` (a model is bounded by its feature space)."""
    lines = weights.select("model_id", tuple_line(F.col("feature"), F.col("weight")).alias("line"))
    target, mode = (new_version(path), "errorifexists") if mode == REPLACE else (path, mode)
    lines.repartition("model_id").write.mode(mode).partitionBy("model_id").text(target)


# ---------------------------------------------------------------------------------------
# scoring


def scored_rows(examples: DataFrame, models: DataFrame, ids: list[int],
                weight_scale: int = scoring.WEIGHT_SCALE) -> DataFrame:
    """Every example row with ``s_<m>`` for each model id."""
    return scoring.model_scores(scoring.with_row_ids(examples), models, ids, ["doc_id", "label"], weight_scale)


def apply_spam_model(spark: SparkSession, root: str, model_id: int = 0, output: str | None = None,
                     mode: str = REPLACE, weight_scale: int = scoring.WEIGHT_SCALE) -> DataFrame:
    """``(doc_id, label, score, prediction)`` for every example row under one model, whose weights
    count to ``weight_scale`` decimals."""
    models, _ = _models(spark, root)
    s = scored_rows(_examples(spark, root), models.where(F.col("model_id") == model_id), [model_id], weight_scale)
    out = s.select("doc_id", "label", F.col(f"s_{model_id}").alias("score"),
                   scoring.label_of(f"s_{model_id}").alias("prediction"))
    return _write_predictions(out, output, mode)


def _write_predictions(out: DataFrame, output: str | None, mode: str) -> DataFrame:
    if output is not None:
        write_lines(out.select(tuple_line(*[F.col(c) for c in out.columns])), output, mode)
    return out


def _ensemble(spark: SparkSession, root: str, how) -> DataFrame:
    models, ids = _models(spark, root)
    s = scored_rows(_examples(spark, root), models, ids)
    score = how(ids)
    return s.select("doc_id", "label", score.alias("score"), scoring.label_of(score).alias("prediction"))


def apply_ensemble_average(spark: SparkSession, root: str, output: str | None = None,
                           mode: str = REPLACE) -> DataFrame:
    """Label every example by the mean score of all models."""
    return _write_predictions(_ensemble(spark, root, scoring.average_score), output, mode)


def apply_ensemble_vote(spark: SparkSession, root: str, output: str | None = None,
                        mode: str = REPLACE) -> DataFrame:
    """Label every example by majority vote of all models (a tie is ham)."""
    return _write_predictions(_ensemble(spark, root, scoring.vote_score), output, mode)


def example_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score of every distinct parsed example under every model."""
    models, ids = _models(spark, root)
    ex = parse_examples(_lines(spark, root)).distinct()
    # the size is kept, not the array, which would otherwise be copied to each of its features
    sized = scoring.with_row_ids(ex).withColumn("n_features", F.size("features").cast("int"))
    s = scoring.model_scores(sized, models, ids, ["doc_id", "label", "n_features"])
    stacked = s.select(
        "doc_id", "label", "n_features",
        F.explode(F.array(*[F.struct(F.lit(i).alias("model_id"), F.col(f"s_{i}").alias("score")) for i in ids]))
        .alias("_m"),
    )
    return stacked.select("doc_id", "label", "n_features", "_m.model_id", "_m.score")


def spam_model_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and accuracy of each model and of both ensembles."""
    models, ids = _models(spark, root)
    s = scored_rows(_examples(spark, root), models, ids)
    methods = [(f"model_{i}", F.col(f"s_{i}")) for i in ids]
    methods += [("average", scoring.average_score(ids)), ("vote", scoring.vote_score(ids))]
    stacked = s.select(
        (F.col("label") == "spam").alias("_truth"),
        F.explode(F.array(*[F.struct(F.lit(n).alias("method"), (c > 0).alias("spam")) for n, c in methods]))
        .alias("_m"),
    ).select("_truth", "_m.method", "_m.spam")
    t, p = F.col("_truth"), F.col("spam")
    agg = stacked.groupBy("method").agg(
        _count(p & t).alias("tp"), _count(p & ~t).alias("fp"),
        _count(~p & ~t).alias("tn"), _count(~p & t).alias("fn"),
    )
    return agg.withColumn(
        "accuracy", (F.col("tp") + F.col("tn")) / (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn"))
    )


def _count(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def top_spam_features(spark: SparkSession, root: str, k: int = TOP_FEATURES) -> DataFrame:
    """Per model, the ``k`` highest-weight (spam) and ``k`` lowest-weight (ham) features."""
    models = parse_models(read_parquet_table(spark, root, "model_lines"))
    out = None
    for direction, w in (("spam", F.desc("weight")), ("ham", F.asc("weight"))):
        win = Window.partitionBy("model_id").orderBy(w, F.asc("feature"))
        # the optimizer keeps only the first k rows per model before the shuffle
        part = models.withColumn("pos", F.row_number().over(win)).where(F.col("pos") <= k).select(
            "model_id", F.lit(direction).alias("direction"), F.col("pos").cast("int").alias("pos"),
            "feature", "weight",
        )
        out = part if out is None else out.unionByName(part)
    return out


def example_feature_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per label: lines, min/max/mean features per line, and lines without features."""
    ex = parse_examples(_lines(spark, root))
    n = F.size("features")
    return ex.groupBy("label").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(n).cast("int").alias("min_features"),
        F.max(n).cast("int").alias("max_features"),
        F.avg(n).alias("avg_features"),
        F.sum(F.when(n == 0, 1).otherwise(0)).cast("long").alias("empty"),
    )


def shuffled_examples(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Every example line at its position in a seeded random order."""
    lines = _lines(spark, root)
    tok = F.split(trimmed_line("line"), "[ \t\r\n]+")
    t = lines.select(F.get(tok, 0).alias("doc_id"), "line", trimmed_line("line").alias("_line"))
    out = with_positions(t, [seeded_order_key(seed, "doc_id"), F.col("doc_id"), F.col("_line")])
    return out.select("pos", "doc_id", "line")


# ---------------------------------------------------------------------------------------
# training


def _train(examples: DataFrame, order: list[Column], shard: Column | None = None,
           block_rows: int = sgd.BLOCK_ROWS) -> DataFrame:
    return sgd.train_one_pass(examples, order, shard, block_rows=block_rows)


def _by_id(ex: DataFrame) -> list[Column]:
    return [F.col("doc_id"), F.col("_line")]


def _finish_model(weights: DataFrame, output: str | None, mode: str) -> DataFrame:
    model = weights.select("feature", "weight")
    if output is not None:
        write_lines(model.select(tuple_line(F.col("feature"), F.col("weight"))), output, mode, files=1)
    return model


def train_spam_model(spark: SparkSession, root: str, output: str | None = None,
                     mode: str = REPLACE, block_rows: int = sgd.BLOCK_ROWS) -> DataFrame:
    """One ordered pass (doc id, then line text) over every example row; ``(feature, weight)``."""
    ex = _examples(spark, root)
    return _finish_model(_train(ex, _by_id(ex), block_rows=block_rows), output, mode)


def train_spam_model_shuffled(spark: SparkSession, root: str, seed: int = 0,
                              output: str | None = None, mode: str = REPLACE) -> DataFrame:
    """The one-pass trainer in a seeded random order (MD5 of ``seed:doc_id``, doc id, line)."""
    ex = _examples(spark, root)
    order = [seeded_order_key(seed, "doc_id"), F.col("doc_id"), F.col("_line")]
    return _finish_model(_train(ex, order), output, mode)


def train_spam_model_arrival_order(spark: SparkSession, root: str, output: str | None = None,
                                   mode: str = REPLACE) -> DataFrame:
    """The one-pass trainer over examples in stored order (file, then row within the file)."""
    lines = _lines(spark, root).select(
        "line", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    ex = parse_examples(lines, keep=["_file", "_row"])
    return _finish_model(_train(ex, [F.col("_file"), F.col("_row")]), output, mode)


def train_spam_model_sharded(spark: SparkSession, root: str, shards: int = SHARDS,
                             output: str | None = None, mode: str = REPLACE) -> DataFrame:
    """Independent one-pass chains per shard (doc number mod ``shards``), weights averaged
    over the non-empty shards."""
    ex = _examples(spark, root)
    shard = doc_number_modulo(shards)
    return _finish_model(train_sharded(ex, _by_id(ex), shard), output, mode)


def train_spam_ensemble(spark: SparkSession, root: str, models: int = 3,
                        output: str | None = None, mode: str = REPLACE) -> DataFrame:
    """Model g trained on the rows with doc number mod ``models`` = g; each written to its own file."""
    ex = _examples(spark, root)
    shard = doc_number_modulo(models)
    weights = _train(ex, _by_id(ex), shard).select(
        F.col("shard").cast("int").alias("model_id"), "feature", "weight"
    )
    if output is not None:
        write_models(weights, output, mode)
    return weights


def export_model_lines(spark: SparkSession, root: str, output: str | None = None,
                       mode: str = REPLACE) -> DataFrame:
    """The trained model as ``(feature,weight)`` lines; written as one file when ``output``."""
    model = train_spam_model(spark, root)
    lines = model.select(tuple_line(F.col("feature"), F.col("weight")).alias("line"))
    if output is not None:
        write_lines(lines, output, mode, files=1)
    return lines


# ---------------------------------------------------------------------------------------
# held-out quality


def holdout_metrics(pred: DataFrame) -> DataFrame:
    """``(n, accuracy, auc)`` of predictions with ``score``, ``prediction`` and ``label``.

    AUC is the chance that a random positive outscores a random negative, ties counting
    half, computed from per-score counts and running sums in descending score order.
    """
    spark = pred.sparkSession
    t = pred.select("score", (F.col("label") == "spam").alias("_t"), (F.col("prediction") == "spam").alias("_p"))
    per = t.groupBy("score").agg(
        F.sum(F.col("_t").cast("long")).alias("pos"), F.sum((~F.col("_t")).cast("long")).alias("neg")
    )
    cum = running_sums(per, [F.desc("score")], ["pos"])
    tot = cum.agg(
        F.sum(F.col("neg") * (F.col("_cum_pos") - F.col("pos") + F.col("pos") * 0.5)).alias("_w"),
        F.sum("pos").alias("_P"), F.sum("neg").alias("_N"),
    ).first()
    head = t.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("_t") == F.col("_p")).cast("double")).alias("accuracy")).first()
    pp, nn = (tot["_P"] or 0), (tot["_N"] or 0)
    area = float(tot["_w"]) / (pp * nn) if pp and nn else None
    return spark.createDataFrame([(int(head["n"]), head["accuracy"], area)], "n bigint, accuracy double, auc double")


def spam_holdout_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Train on doc numbers not divisible by 5, score the rest, report n, accuracy and AUC."""
    ex = _examples(spark, root)
    held = doc_number_modulo(5) == 0
    weights = _train(ex.where(~held), _by_id(ex))
    model = weights.select(F.lit(0).alias("model_id"), "feature", "weight")
    s = scored_rows(ex.where(held), model, [0])
    pred = s.select("label", F.col("s_0").alias("score"), scoring.label_of("s_0").alias("prediction"))
    return holdout_metrics(pred)


def predict(examples: DataFrame, model: DataFrame) -> DataFrame:
    """``(doc_id, label, score, prediction)`` of ``examples`` under ``model(feature, weight)``."""
    m = model.select(F.lit(0).alias("model_id"), "feature", "weight")
    s = scored_rows(examples, m, [0])
    return s.select("doc_id", "label", F.col("s_0").alias("score"), scoring.label_of("s_0").alias("prediction"))


def train_sharded(examples: DataFrame, order: list[Column], shard: Column,
                  block_rows: int = sgd.BLOCK_ROWS, rate: float = sgd.RATE) -> DataFrame:
    """``(feature, weight)``: one-pass chains per ``shard`` value in ``order``, averaged
    over the non-empty shards."""
    weights = sgd.train_one_pass(examples, order, shard, rate, block_rows=block_rows)
    used = examples.select(shard.alias("_s")).distinct().count()
    return sgd.shard_average(weights, max(used, 1))


def ensemble_report(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Per example row: the first model's score, the mean and the vote, with their labels."""
    ids = sorted(r[0] for r in models.select("model_id").distinct().collect())
    s = scoring.model_scores(scoring.with_row_ids(examples), models, ids, ["doc_id"])
    avg, vote = scoring.average_score(ids), scoring.vote_score(ids)
    first = F.col(f"s_{ids[0]}")
    return s.select(
        "doc_id", first.alias("score0"), avg.alias("average"), vote.alias("vote"),
        scoring.label_of(first).alias("pred0"), scoring.label_of(avg).alias("pred_average"),
        scoring.label_of(vote).alias("pred_vote"),
    )
