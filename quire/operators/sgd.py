"""One-pass logistic SGD over ordered examples, run as a chain of bounded blocks.

The update is inherently sequential: each example's score reads weights that every
earlier example may have changed.  To keep every task bounded, the examples are range
partitioned in (shard, training order), numbered and written once, in blocks that are bounded
in examples and in feature values.  Round r then fits, for every shard at the same time, that
shard's r-th block: one ``cogroup`` per shard brings the block's examples together with the
current weights of just the features the block uses, a small NumPy loop applies the updates in
order, and the changed weights replace the old ones in a weight table that is written
to the state folder after each round.  No task ever sees more than one block and no
weights pass through the driver.

With a single shard this is exactly the sequential recurrence; with several shards the
shards are independent chains (data-parallel training).  Models that differ only in their rate or
in the fold that they leave out are fitted in the same pass, so the examples move once for all.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.session import finished_step, scratch_path, write_step

RATE = 0.002
BLOCK_ROWS = 500_000
#: Feature values that a block holds on average at most; a task keeps them in memory.
BLOCK_VALUES = 8_000_000

_LOCAL_BITS = 33


def _block_fitter(models: list[tuple[float, int | None]]):
    """The per-(shard, block) update, nested so workers need no import of this package."""

    def fit(key, examples, weights):
        import numpy as np
        import pyarrow as pa

        feats = weights["feature"].to_numpy()
        sort = np.argsort(feats, kind="stable")
        feats, n = feats[sort], len(feats)
        # the models' weights one after the other: model m has feature i at m * n + i
        w = np.concatenate([weights[f"w{m}"].to_numpy()[sort] for m in range(len(models))])
        features = pa.concat_arrays(examples["features"].chunks)
        ends, at = features.offsets.to_numpy(), np.searchsorted(feats, features.values.to_numpy())
        truth, folds = examples["_y"].to_numpy(), examples["_fold"].to_numpy()
        learning = {}
        for fold in np.unique(folds).tolist():
            taught = [m for m, (_, left_out) in enumerate(models) if left_out != fold]
            learning[fold] = np.array(taught, dtype="int64")[:, None] * n, [models[m][0] for m in taught]
        for i in np.argsort(examples["_at"].to_numpy()):
            own = at[ends[i] : ends[i + 1]]
            first, rates = learning[int(folds[i])]
            if not len(own) or not rates:
                continue
            places = first + own
            y = float(truth[i])
            steps = []
            for s, rate in zip(w[places].sum(axis=1).tolist(), rates):
                p = 0.0 if -s > 709.0 else 1.0 / (1.0 + math.exp(-s))
                steps.append(rate * (y - p))
            np.add.at(w, places.ravel(), np.repeat(steps, len(own)))
        shard = np.full(n, key[0].as_py(), dtype="int64")
        return pa.table({"shard": shard, "feature": feats} | {f"w{m}": w[m * n : (m + 1) * n] for m in range(len(models))})

    return fit


def train_one_pass(
    examples: DataFrame,
    order: list[Column],
    shard: Column | None = None,
    rate: float = RATE,
    positive: str = "spam",
    block_rows: int = BLOCK_ROWS,
    state_dir: str | None = None,
) -> DataFrame:
    """Weights ``(shard, feature, weight)`` after one ordered pass per shard.

    ``examples`` has ``label`` and ``features``; ``order`` gives the training order
    within a shard (compared in Spark's ordering, which for strings is code-point order);
    ``shard`` (default: all in shard 0) assigns each example to an independent chain.
    ``y`` is 1 exactly when ``label == positive``.  Every feature seen in a shard gets a
    row, also when its weight stayed 0.  Rerunning with the same ``state_dir`` reuses the
    written blocks and resumes after the last completed round.
    """
    weights = train_models(examples, order, [(rate, None)], shard, None, positive, block_rows, state_dir)
    return weights.select("shard", "feature", F.col("w0").alias("weight"))


def train_models(
    examples: DataFrame,
    order: list[Column],
    models: list[tuple[float, int | None]],
    shard: Column | None = None,
    fold: Column | None = None,
    positive: str = "spam",
    block_rows: int = BLOCK_ROWS,
    state_dir: str | None = None,
) -> DataFrame:
    """``(shard, feature, w0, w1, ...)``: the weights of several models after the same pass.

    A model is ``(rate, left_out)``: it learns at that rate from all examples but those whose
    ``fold`` (0 or more) is ``left_out``.  The rest is as in :func:`train_one_pass`.
    """
    spark = examples.sparkSession
    state_dir = state_dir or scratch_path(spark, "sgd")
    columns = [f"w{m}" for m in range(len(models))]
    schema = ", ".join(["shard long", "feature long", *[f"{c} double" for c in columns]])
    order_names = [f"_o{i}" for i in range(len(order))]
    ex = examples.select(
        (shard if shard is not None else F.lit(0)).cast("long").alias("_shard"),
        *[c.alias(n) for c, n in zip(order, order_names)],
        F.coalesce((F.col("label") == F.lit(positive)).cast("int"), F.lit(0)).alias("_y"),
        (fold if fold is not None else F.lit(-1)).cast("int").alias("_fold"),
        F.coalesce(F.col("features"), F.array().cast("array<bigint>")).alias("features"),
    )
    blocks_path = finished_step(spark, f"{state_dir}/blocks")
    if blocks_path is None:
        n, values = ex.agg(F.count(F.lit(1)), F.sum(F.size("features"))).first()
        if n == 0:
            return spark.createDataFrame([], schema)
        parts = max(math.ceil(n / block_rows), math.ceil(values / BLOCK_VALUES))
        most = math.ceil(n / parts)
        # the order is kept as a number; rows with equal keys share a range, which is cut by that number
        sorted_rows = ex.repartitionByRange(parts, "_shard", *order_names).sortWithinPartitions("_shard", *order_names)
        numbered = sorted_rows.select("_shard", F.monotonically_increasing_id().alias("_at"), "_y", "_fold", "features")
        place = F.col("_at").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
        cut = F.format_string("b%08d-%08d", F.shiftright("_at", _LOCAL_BITS), F.floor(place / F.lit(2 * most)))
        blocks_path = write_step(numbered.withColumn("_block", cut), f"{state_dir}/blocks", ["_block"])
    blocks = spark.read.parquet(blocks_path)
    # one row per shard and block
    chains: dict[int, list[str]] = {}
    for r in blocks.select("_shard", "_block").distinct().orderBy("_shard", "_block").collect():
        chains.setdefault(r["_shard"], []).append(r["_block"])
    rounds = max(map(len, chains.values()))
    fit = _block_fitter(models)
    weights = spark.createDataFrame([], schema)
    first = 0
    for r in range(rounds - 1, -1, -1):
        if written := finished_step(spark, f"{state_dir}/weights-{r:06d}"):
            weights, first = spark.read.parquet(written), r + 1
            break
    for r in range(first, rounds):
        pairs = [(s, chain[r]) for s, chain in chains.items() if r < len(chain)]
        todo = spark.createDataFrame(pairs, "_shard long, _block string")
        part = blocks.where(F.col("_block").isin(sorted({b for _, b in pairs}))).join(
            F.broadcast(todo), ["_shard", "_block"], "left_semi"
        )
        used = part.select(F.col("_shard").alias("shard"), F.explode("features").alias("feature")).distinct()
        current = used.join(weights, ["shard", "feature"], "left").select(
            "shard", "feature", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in columns]
        )
        fitted = (
            part.select("_shard", "_at", "_y", "_fold", "features")
            .groupBy("_shard")
            .cogroup(current.withColumnRenamed("shard", "_shard").groupBy("_shard"))
            .applyInArrow(fit, schema)
        )
        # the fitted rows are exactly the block's features, so the old weights of those
        # features are dropped by key and the Python fit runs once
        merged = weights.join(used, ["shard", "feature"], "left_anti").unionByName(fitted)
        weights = spark.read.parquet(write_step(merged, f"{state_dir}/weights-{r:06d}"))
    return weights


def shard_average(weights: DataFrame, shards: int) -> DataFrame:
    """``(feature, weight)``: each feature's weights summed over shards, divided by ``shards``
    (the number of non-empty shards; a shard without the feature counts as 0)."""
    return weights.groupBy("feature").agg((F.sum("weight") / F.lit(float(shards))).alias("weight"))

