"""Toxicity scores from a linear model on character n-grams with naive Bayes scaling.

A text's features are the character n-grams (4 to 6 letters, words joined by single blanks)
that it contains at least once, hashed into buckets.  Each feature is scaled by its naive
Bayes log-count ratio between toxic and other labelled texts, and a logistic regression is
fitted on the scaled features.  All n-grams that occur in at least ``LEAST_TEXTS`` labelled
texts count, so a rare word weighs as well as a common one; regularisation keeps a long text
from collecting weight from its many ordinary n-grams.

With more features than texts the fit is surer of its own texts than of new ones.  A first fit
therefore leaves a fifth of the texts out, and its scores of these give the line that turns
sums of weights into log odds; the final fit uses all texts.

The model is fitted on a bounded sample of the labelled texts (``SAMPLE_ROWS``); every text
is scored whole.  Null and empty texts have no features and get the model's base score.
Labels that are null are ignored, and a document labelled more than once counts as toxic if
any of its labels says so.  Without labels of both kinds every score is the share of toxic
labels (0 if there are none).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.text import utf8
from quire.session import scratch_path

SAMPLE_ROWS = 20_000
LEAST_TEXTS = 3
SHORTEST, LONGEST = 4, 6
THRESHOLD = 0.3
PENALTY = 1e-3

_BITS = 20
_PARTS = 16
#: Blocks of features whose gradients are summed side by side.
_BLOCKS = 8
#: Letters stay and are lower-cased where ASCII; all other characters become blanks.
_LETTERS = bytes(
    b + 32 if chr(b).isupper() and b < 0x80 else b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)
)


def ngram_buckets(data: bytes | None) -> np.ndarray:
    """Bucket of every character n-gram of a text, repeats included."""
    joined = b" " + b" ".join((data or b"").translate(_LETTERS).split()) + b" "
    chars = np.frombuffer(joined, dtype=np.uint8).astype(np.uint64)
    found, code = [np.zeros(0, dtype=np.int64)], np.zeros(len(chars), dtype=np.uint64)
    for n in range(1, min(LONGEST, len(chars)) + 1):
        code = code[: len(chars) - n + 1] * np.uint64(257) + chars[n - 1 :]
        if n >= SHORTEST:
            found.append((code * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _BITS)).astype(np.int64))
    return np.concatenate(found)


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that hold a bucket, over one partition: clean and toxic ones, then those left out
    of the first fit."""
    counts = np.zeros((4, 1 << _BITS), dtype=np.int64)
    for batch in batches:
        for data, toxic, spare in zip(*(c.to_pylist() for c in batch.columns)):
            counts[toxic + 2 * spare, np.unique(ngram_buckets(data))] += 1
    used = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c[used]) for c in counts)],
                                     names=["bucket", "clean", "toxic", "spare_clean", "spare_toxic"])


def minimise(at: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray, rounds: int = 40) -> np.ndarray:
    """Where a smooth convex function is least, by L-BFGS; ``at`` gives its value and gradient."""
    value, slope = at(point)
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(rounds):
        direction, factors = slope.copy(), []
        for step, change in reversed(steps):
            factors.append(step @ direction / (step @ change))
            direction -= factors[-1] * change
        step, change = steps[-1] if steps else (slope, slope * max(np.linalg.norm(slope), 1e-9))
        direction *= step @ change / max(change @ change, 1e-30)
        for (step, change), factor in zip(steps, reversed(factors)):
            direction += (factor - change @ direction / (step @ change)) * step
        length = 1.0
        while True:
            there = point - length * direction
            new_value, new_slope = at(there)
            if new_value <= value - 1e-4 * length * (slope @ direction) or length < 1e-3:
                break
            length /= 4
        if new_value >= value:
            break
        step, change, gain = there - point, new_slope - slope, value - new_value
        if step @ change > 0:
            steps = [*steps[-7:], (step, change)]
        point, value, slope = there, new_value, new_slope
        if gain < 1e-3 * value:
            break
    return point


def _pack(features: np.ndarray) -> bytes:
    """Sorted features as their gaps, low bytes first, so that they compress to about a byte each."""
    return np.diff(features, prepend=0).astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(held: bytes) -> np.ndarray:
    return np.frombuffer(held, dtype=np.uint8).reshape(4, -1).T.copy().view("<i4").ravel().cumsum()


def _sums(held: list[bytes], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Summed weight of each text, with the features of all texts and their number in each."""
    sizes = np.array([len(h) // 4 for h in held])
    features = np.concatenate([_unpack(h) for h in held])
    return np.add.reduceat(weights[features], np.cumsum(sizes) - sizes), features, sizes


def fit_logistic(rows: DataFrame, scale: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Weights for ``rows(held, toxic)``, where ``held`` lists the features of a text and each
    has value ``scale[feature]``.  The last feature, which every text has, is the intercept.
    The texts stay in Spark; each step sums the gradients of their partitions by blocks of
    features, so that one gradient reaches the driver."""
    n = rows.count()

    def at(weights: np.ndarray) -> tuple[float, np.ndarray]:
        sent = rows.sparkSession.sparkContext.broadcast((scale * weights).astype("<f4"))

        def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            loss, slope = 0.0, np.zeros(len(sent.value))
            for batch in batches:
                for first in range(0, len(batch), 256):
                    held, toxic = (c.to_pylist() for c in batch.slice(first, 256).columns)
                    sums, features, sizes = _sums(held, sent.value)
                    error = 1 / (1 + np.exp(-np.clip(sums, -500, 500))) - toxic
                    loss += float((np.logaddexp(0, sums) - toxic * sums).sum())
                    slope += np.bincount(features, np.repeat(error, sizes), len(slope))
            blocks = [b.astype("<f4").tobytes() for b in np.array_split(slope, _BLOCKS)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(_BLOCKS), pa.int32()), pa.array([loss] + [0.0] * (_BLOCKS - 1)), pa.array(blocks, pa.binary())],
                names=["block", "loss", "slope"],
            )

        def add(block: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(s, dtype="<f4").astype(np.float64) for s in block["slope"].to_pylist())
            return pa.table({"block": block["block"][:1], "loss": [sum(block["loss"].to_pylist())],
                             "slope": pa.array([total.astype("<f4").tobytes()], pa.binary())})

        schema = "block: int, loss: double, slope: binary"
        parts = rows.select("held", "toxic").mapInArrow(partition, schema).groupBy("block").applyInArrow(add, schema)
        found = sorted(parts.collect(), key=lambda r: r["block"])
        loss, slope = sum(r["loss"] for r in found), np.concatenate([np.frombuffer(r["slope"], dtype="<f4") for r in found])
        sent.destroy()
        inner = np.append(weights[:-1], 0.0)
        return loss / n + PENALTY / 2 * (inner @ inner), scale * slope / n + PENALTY * inner

    return minimise(at, start)


def calibrate(sums: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn sums of unseen texts into log odds (Platt scaling)."""
    n = toxic.sum()
    if n in (0, len(toxic)):
        return 1.0, 0.0
    wanted = np.where(toxic == 1, (n + 1) / (n + 2), 1 / (len(toxic) - n + 2))

    def at(line: np.ndarray) -> tuple[float, np.ndarray]:
        odds = line[0] * sums + line[1]
        error = 1 / (1 + np.exp(-np.clip(odds, -500, 500))) - wanted
        return float((np.logaddexp(0, odds) - wanted * odds).mean()), np.array([(error * sums).mean(), error.mean()])

    slope, base = minimise(at, np.array([1.0, 0.0]))
    return (float(slope), float(base)) if slope > 0 else (1.0, 0.0)


def fit(labelled: DataFrame) -> tuple[np.ndarray, float]:
    """The model for texts ``labelled(text, toxic)``: weight of each bucket, and intercept.

    ``labelled`` is the bounded sample; its texts stay in Spark, and only the features' counts
    and gradients reach the driver.
    """
    rows = labelled.select(utf8("text").alias("text"), "toxic").withColumn(
        "spare", F.coalesce(F.crc32("text") % 5 == 0, F.lit(False)).cast("int")
    )
    totals = np.zeros(4)
    for r in rows.groupBy("toxic", "spare").count().collect():
        totals[r["toxic"] + 2 * r["spare"]] = r["count"]
    clean, toxic = totals[:2] + totals[2:]
    nothing = np.zeros(1 << _BITS)
    if not clean or not toxic:
        return nothing, 30.0 if toxic else -30.0
    found = rows.mapInArrow(
        _feature_counts, "bucket: long, clean: long, toxic: long, spare_clean: long, spare_toxic: long"
    ).groupBy("bucket").agg(*(F.sum(c).alias(c) for c in ("clean", "toxic", "spare_clean", "spare_toxic"))).where(
        F.col("clean") + F.col("toxic") + F.col("spare_clean") + F.col("spare_toxic") >= LEAST_TEXTS
    ).toArrow()
    buckets, *counts = (c.to_numpy() for c in found.columns)
    order = np.lexsort((buckets, -sum(counts)))  # common features first: small gaps
    buckets, counts = buckets[order], np.array(counts)[:, order]
    place = np.full(1 << _BITS, -1, dtype=np.int32)
    place[buckets] = np.arange(len(buckets))

    @F.arrow_udf("binary")
    def held(texts: pa.Array) -> pa.Array:
        of = (np.sort(place[np.unique(ngram_buckets(t))]) for t in texts.to_pylist())
        return pa.array([_pack(np.append(x[x >= 0], len(buckets))) for x in of], pa.binary())

    path = scratch_path(labelled.sparkSession, "toxicity-features")
    rows.repartition(_PARTS).select(held("text").alias("held"), "toxic", "spare").write.parquet(path, compression="zstd")
    sample = labelled.sparkSession.read.parquet(path)

    def scale(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        clean, toxic = np.log((counts + 1) / (totals[:, None] + 2))
        return np.append(toxic - clean, 1.0)

    weights, line = np.append(np.zeros(len(buckets)), np.log(toxic / clean)), (1.0, 0.0)
    if totals.all():
        part = scale(counts[:2], totals[:2])
        weights = fit_logistic(sample.where("spare = 0"), part, weights)
        scaled = part * weights

        @F.arrow_udf("double")
        def summed(texts: pa.Array) -> pa.Array:
            return pa.array([float(_sums([t], scaled)[0][0]) for t in texts.to_pylist()], pa.float64())

        # a fifth of the bounded sample, one number a text
        unseen = sample.where("spare = 1").select(summed("held").alias("sum"), "toxic").collect()
        line = calibrate(np.array([r["sum"] for r in unseen]), np.array([r["toxic"] for r in unseen]))
    whole = scale(counts[:2] + counts[2:], totals[:2] + totals[2:])
    scaled = line[0] * whole * fit_logistic(sample, whole, weights)
    nothing[buckets] = scaled[:-1]
    return nothing, float(scaled[-1] + line[1])


def toxicity(model: tuple[np.ndarray, float], text: str | Column = "text") -> Column:
    """Score of a text column between 0 and 1."""
    weights, base = model

    @F.arrow_udf("double")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, last = weights != 0, np.zeros(len(weights), dtype=np.int32)
        for texts in batches:
            sums = []
            for data in texts.to_pylist():
                buckets = ngram_buckets(data)
                buckets = buckets[known[buckets]]
                # each bucket counts once, at its last place in the text
                places = np.arange(len(buckets), dtype=np.int32)
                last[buckets] = places
                sums.append(weights[buckets[last[buckets] == places]].sum() + base)
            yield pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, dtype=np.float64), -30, 30))))

    return of(utf8(text))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Texts of up to ``rows`` labelled documents, chosen by a hash of their id; written to
    the checkpoint folder as ``(text, toxic)``."""
    spark = docs.sparkSession
    chosen = (
        labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    path = scratch_path(spark, "toxicity-sample")
    docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").write.parquet(path)
    return spark.read.parquet(path)


def is_held_out(key: str = "doc_id") -> Column:
    """A quarter of all documents, by a checksum of their id, kept out of the fit."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that has seen no held-out label."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~is_held_out())
    model = fit(labelled_sample(docs, labels))
    scored = docs.select("doc_id", is_held_out().alias("held_out"), toxicity(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
