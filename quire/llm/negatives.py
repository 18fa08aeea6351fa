"""Hard negatives for embedding training, mined with the threshold algorithm.

A positive of an anchor is one of its best-scoring rows of the same label.  Its negatives are
the best-scoring rows of other labels whose score lies in a window below the positive's own:
close enough to be hard, far enough not to be a positive in disguise.  Scores are inner
products of integer vectors, so ties are real ties and go to the smaller id.

Each task holds a shard of the rows with one sorted list per dimension.  For an anchor it
reads every list from the end that the anchor's sign favours, scores each new row in full and
stops once the threshold (the best score that an unread row could still have) falls strictly
below the last wanted score of every window.  The best rows of all shards are then merged.

Anchors are taken in blocks of bounded size; a block's anchors go to every task, and its
result is written before the next block begins.

Rows without an id, a label or a usable vector take no part.  A repeated id counts once, with
its smallest label and vector.  Shorter vectors count as if they ended in zeros.  A score that
does not fit 63 bits is an error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.vectors import exact, gathered, peak, quantized, to_matrix, usable
from quire.session import scratch_path

POSITIVES = 5
NEGATIVES = 10
#: A negative scores from 30% to 90% of its positive.
LOW_PERCENT, HIGH_PERCENT = 30, 90

#: Components of anchors that go to every task at once, and of the rows in a shard.
BLOCK_NUMBERS = 2_000_000
SHARD_NUMBERS = 1_000_000

#: Rows read from each list at first; each further read is three times as long as all before.
_FIRST_READ = 32


class SortedLists:
    """Rows of a shard with, for each dimension, their order by that component."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.order = np.ascontiguousarray(np.argsort(vectors, axis=0).T)
        self.values = np.take_along_axis(vectors.T, self.order, axis=1)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int | None, int | None]], k: int):
        """For each window of scores (bounds included, None: open) the ``k`` best ``allowed``
        rows, as arrays of row numbers and scores."""
        n = len(self.ids)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        seen, scored, scores = np.zeros(n, dtype=bool), np.zeros(0, dtype=np.int64), anchor[:0]
        done, depth = 0, _FIRST_READ if len(up) + len(down) else n
        while True:
            depth = min(depth, n)
            before = seen.copy()
            if depth == n:
                seen[:] = True
            else:
                seen[self.order[up, n - depth : n - done]] = True
                seen[self.order[down, done:depth]] = True
            fresh = np.flatnonzero(seen & ~before & allowed)
            scored = np.append(scored, fresh)
            scores = np.append(scores, self.vectors[fresh] @ anchor)
            threshold = None
            if depth < n:
                threshold = anchor[up] @ self.values[up, n - depth] + anchor[down] @ self.values[down, depth - 1]
            found = []
            for low, high in windows:
                inside = np.ones(len(scores), dtype=bool)
                if low is not None:
                    inside &= scores >= low
                if high is not None:
                    inside &= scores <= high
                at = np.flatnonzero(inside)
                if len(at) > k:
                    last = np.partition(scores[at], len(at) - k)[len(at) - k]
                    at = at[scores[at] >= last]
                elif threshold is not None and (low is None or threshold >= low) and len(at) < k:
                    break
                if threshold is not None and len(at) >= k and threshold >= scores[at].min():
                    break
                top = at[np.lexsort((self.ids[scored[at]], -scores[at]))][:k]
                found.append((scored[top], scores[top]))
            else:
                return found
            done, depth = depth, 4 * depth


def _best_of_all(found: DataFrame, group: list[str], other: str, score: str, k: int) -> DataFrame:
    """The ``k`` best rows of each group, with their ``rank``."""
    order = Window.partitionBy(*group).orderBy(F.col(score).desc(), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, anchors: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding",
    positives: int = POSITIVES, negatives: int = NEGATIVES, block_numbers: int = BLOCK_NUMBERS,
    shard_numbers: int = SHARD_NUMBERS,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the
    rows of ``rows`` that meet the condition ``anchors``."""
    spark = rows.sparkSession
    state = scratch_path(spark, "negatives")
    some = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & usable(vector))
    some = some.select(
        F.col(key).cast("long").alias("id"),
        F.struct(F.col(label).alias("label"), quantized(vector).alias("vector"), anchors.alias("anchor")).alias("row"),
    )
    some.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*").write.parquet(f"{state}/rows")
    table = spark.read.parquet(f"{state}/rows")
    n, width = table.where("anchor").agg(F.count("*")).first()[0], table.agg(F.max(F.size("vector"))).first()[0] or 1
    blocks = -(-n * width // block_numbers)
    results = []
    for k in range(blocks):
        # a block has about ``block_numbers`` numbers, whatever the number of anchors
        chosen = table.where("anchor").where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == k).drop("anchor").toArrow()
        if not chosen.num_rows:
            continue
        pairs = _positives(table, chosen.combine_chunks(), width, positives, shard_numbers)
        found = _negatives(table, chosen.combine_chunks(), pairs, width, negatives, shard_numbers)
        found.write.parquet(f"{state}/block-{k}")
        results.append(f"{state}/block-{k}")
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return spark.read.schema(schema).parquet(*results) if results else spark.createDataFrame([], schema)


def _shards(batches: Iterator[pa.RecordBatch], width: int, numbers: int):
    for shard in gathered(batches, max(1, numbers // width)):
        ids, labels = (np.asarray(shard.column(c).combine_chunks()) for c in ("id", "label"))
        yield ids, labels, to_matrix(shard.column("vector").combine_chunks(), width)


def _anchors(chosen: pa.Table, width: int):
    column = lambda name: chosen.column(name).combine_chunks()
    return np.asarray(column("id")), np.asarray(column("label")), to_matrix(column("vector"), width)


def _positives(table: DataFrame, chosen: pa.Table, width: int, k: int, numbers: int) -> pa.Table:
    """The best rows of the same label for each anchor of a block: at most ``k`` for each."""
    shared = table.sparkSession.sparkContext.broadcast(_anchors(chosen, width))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, own_labels, wanted = shared.value
        for ids, labels, vectors in _shards(batches, width, numbers):
            largest = peak(vectors) * peak(wanted) * width
            vectors, anchors = exact(vectors, largest), exact(wanted, largest)
            for name in np.intersect1d(labels, own_labels):
                rows = np.flatnonzero(labels == name)
                lists = SortedLists(ids[rows], labels[rows], vectors[rows])
                out: list[tuple[int, np.ndarray, np.ndarray]] = []
                for a in np.flatnonzero(own_labels == name):
                    ((top, scores),) = lists.best(anchors[a], lists.ids != own[a], [(None, None)], k)
                    out.append((own[a], lists.ids[top], scores))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([o[0] for o in out], [len(o[1]) for o in out]), pa.int64()),
                     pa.array(np.concatenate([o[1] for o in out]), pa.int64()),
                     pa.array([int(s) for o in out for s in o[2]], pa.int64())],
                    names=["anchor_id", "positive_id", "positive_score"],
                )

    found = table.select("id", "label", "vector").mapInArrow(search, "anchor_id long, positive_id long, positive_score long")
    return _best_of_all(found, ["anchor_id"], "positive_id", "positive_score", k).drop("rank").toArrow()


def _negatives(table: DataFrame, chosen: pa.Table, pairs: pa.Table, width: int, k: int, numbers: int) -> DataFrame:
    """The best rows of other labels in the window of each anchor and positive."""
    windows: dict[int, list[tuple[int, int]]] = {}
    for row in pairs.to_pylist():
        windows.setdefault(row["anchor_id"], []).append((row["positive_id"], row["positive_score"]))
    shared = table.sparkSession.sparkContext.broadcast((*_anchors(chosen, width), windows))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, own_labels, wanted, all_windows = shared.value
        for ids, labels, vectors in _shards(batches, width, numbers):
            largest = peak(vectors) * peak(wanted) * width
            lists, anchors = SortedLists(ids, labels, exact(vectors, largest)), exact(wanted, largest)
            columns: list[list[int]] = [[] for _ in range(5)]
            for a, anchor_id in enumerate(own.tolist()):
                mine = all_windows.get(anchor_id, [])
                bounds = [(-(-LOW_PERCENT * s // 100), HIGH_PERCENT * s // 100) for _, s in mine]
                for (positive, score), (top, scores) in zip(mine, lists.best(anchors[a], labels != own_labels[a], bounds, k)):
                    for column, value in zip(columns, (anchor_id, positive, score)):
                        column += [value] * len(top)
                    columns[3] += ids[top].tolist()
                    columns[4] += map(int, scores)
            names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = table.select("id", "label", "vector").mapInArrow(search, schema)
    best = _best_of_all(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", k)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
