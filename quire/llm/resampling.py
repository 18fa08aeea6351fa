"""Quality selection by importance resampling towards labelled good text.

Two generative models of hashed word n-grams (single words and pairs) are counted: one over
the labelled good documents, the target, and one over all documents, the raw text.  A
document's importance weight is the ratio of its likelihoods under the two, taken for a text
of ``LENGTH`` n-grams with the document's mean log ratio: summed over all n-grams, the small
errors of the models would grow with the text and put every long document last.  Adding Gumbel
noise to the log weights and taking the k largest draws k documents without replacement with
chances in proportion to their weights.  The noise comes from a hash of the document id, so
a draw can be repeated.

``k`` is by default the share of good labels among the labelled documents, times the number
of documents.  The raw model covers every document; the target model a bounded sample of the
good ones (``TARGET_ROWS``).

Null and empty texts have no n-grams and log weight 0.  Rows tied with the k-th document
(repeated rows) all stay.  Without good labels every weight is 0, and without any label all
documents stay.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.text import utf8
from quire.session import scratch_path

BUCKETS = 1 << 14
TARGET_ROWS = 20_000
LENGTH = 500
SEED = 7

_TOKENS = re.compile(rb"[0-9a-z\x80-\xff]+|[^\s0-9a-z\x80-\xff]+")
_CELLS = 1 << 10


def ngram_buckets(data: bytes | None) -> np.ndarray:
    """Bucket of every word or run of marks, and of every two in a row."""
    tokens = _TOKENS.findall((data or b"").lower())
    single = np.fromiter(map(zlib.crc32, tokens), dtype=np.uint64, count=len(tokens))
    pairs = (single[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[1:]) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(32)
    return (np.concatenate((single, pairs)) % np.uint64(BUCKETS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams by bucket over one partition: of all texts and of target texts."""
    counts = np.zeros((2, BUCKETS), dtype=np.int64)
    for batch in batches:
        for data, target in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            own = np.bincount(ngram_buckets(data), minlength=BUCKETS)
            counts[0] += own
            if target:
                counts[1] += own
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])],
                                     names=["bucket", "raw", "target"])


def log_ratios(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """Log of target over raw probability for each bucket; ``good`` lists target ids."""
    few = F.broadcast(good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_ROWS).withColumn("target", F.lit(True)))
    marked = docs.select("doc_id", utf8("text").alias("text")).join(few, "doc_id", "left")
    counts = marked.select("text", "target").mapInArrow(_count, "bucket: long, raw: long, target: long")
    sums = np.zeros((2, BUCKETS))
    # one row per bucket
    for r in counts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).collect():
        sums[:, r["bucket"]] = r["raw"], r["target"]
    if not sums[1].sum():
        return np.zeros(BUCKETS)
    raw, target = np.log((sums + 1) / (sums.sum(axis=1, keepdims=True) + BUCKETS))
    return target - raw


def log_weight(ratios: np.ndarray, text: str | Column = "text") -> Column:
    """Log importance weight of a text column, whatever the length of its texts."""

    def weight(data: bytes | None) -> float:
        buckets = ngram_buckets(data)
        return LENGTH * float(ratios[buckets].mean()) if len(buckets) else 0.0

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([weight(t) for t in texts.to_pylist()], pa.float64())

    return of(utf8(text))


def gumbel(key: str, seed: int = SEED) -> Column:
    """Standard Gumbel noise that depends on the key alone."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest value of a written table, exactly, without sorting it.

    The range of values is cut into cells and the cell that holds the k-th value is cut
    again, until it holds a single value or few enough rows to look at.
    """
    low, high = values.agg(F.min(column), F.max(column)).first()
    inside = values.select(column)
    while low < high:
        width = (high - low) / _CELLS
        cell = F.least(F.floor((F.col(column) - F.lit(low)) / F.lit(width)), F.lit(_CELLS - 1)).alias("cell")
        cells = inside.groupBy(cell).agg(F.count(F.lit(1)).alias("n"), F.min(column), F.max(column)).collect()
        for _, n, own_low, own_high in sorted(cells, reverse=True):
            if k <= n:
                break
            k -= n
        low, high = own_low, own_high
        inside = inside.where(F.col(column).between(low, high))
        if n <= _CELLS:
            return sorted((r[0] for r in inside.collect()), reverse=True)[k - 1]
    return low


class Resampling:
    """A draw from ``docs``: its models, its size ``k`` and the smallest key drawn."""

    def __init__(self, docs: DataFrame, labels: DataFrame, k: int | None = None):
        spark = docs.sparkSession
        known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
        present = known.join(docs.select("doc_id"), "doc_id", "left_semi")
        self.ratios = log_ratios(docs, present.where("quality = 1").select("doc_id"))
        path = scratch_path(spark, "importance")
        docs.select("doc_id", log_weight(self.ratios).alias("log_weight")).withColumn(
            "key", F.col("log_weight") + gumbel("doc_id")
        ).write.parquet(path)
        self.weights = spark.read.parquet(path)
        rows = self.weights.count()
        share = present.agg(F.avg("quality")).first()[0]
        self.k = k if k is not None else round(rows * (1.0 if share is None else share))
        self.least = kth_largest(self.weights, "key", self.k) if 0 < self.k < rows else float("inf" if not self.k else "-inf")

    def drawn(self) -> Column:
        """Condition on the documents themselves: whether a row is in the draw."""
        return log_weight(self.ratios) + gumbel("doc_id") >= F.lit(self.least)


def importance_sample(spark: SparkSession, root: str) -> DataFrame:
    """Importance weight of every document and whether the draw keeps it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    draw = Resampling(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return draw.weights.withColumn("kept", F.col("key") >= F.lit(draw.least))


def keep_sampled_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents drawn by importance resampling towards the labelled good ones."""
    return docs.where(Resampling(docs, spark.read.parquet(f"{root}/labels.parquet")).drawn())
