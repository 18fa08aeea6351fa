"""Packing of documents into as few fixed-length training sequences as possible.

Only the lengths matter for packing, and there are at most ``capacity`` of them, so the plan
is made from the number of pieces of each length: a table of bounded size at any corpus
size.  Pieces above a third of the capacity can share a sequence with at most one other such
piece; they are matched greedily, the longest with the longest that still fits.  Shorter
pieces then go, longest first, into the smallest gap that holds them.  The plan says which
sequences take how many pieces of a length, and each piece finds its place by its rank
among the pieces of its length.

A document longer than the capacity is cut into full pieces and a rest.  Null and empty
texts consist of the end token alone.  Rows are packed one by one, repeated ids included.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.tokens import encoder, tokenizer_path
from quire.session import scratch_path

CAPACITY = 4096
TOKENIZER = "word_bpe_49k.json"
END_ID = 1

_COLUMNS = ["doc_id", "piece", "start", "length", "ids", "ids_crc32"]


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length.

    One row per run of places: length, first rank, first sequence, pieces per sequence and
    offset of the first of them.  Rows are sorted by length and rank.
    """
    rows: list[tuple[int, int, int, int, int]] = []
    ranks = dict.fromkeys(counts, 0)
    gaps: dict[int, list[tuple[int, int]]] = {}
    open_gaps: list[int] = []
    used = 0

    def place(length: int, first: int, sequences: int, each: int, offset: int) -> None:
        rows.append((length, ranks[length], first, each, offset))
        ranks[length] += sequences * each

    def leave(gap: int, first: int, end: int) -> None:
        if gap and first < end:
            if not gaps.get(gap):
                gaps[gap] = []
                insort(open_gaps, gap)
            gaps[gap].append((first, end))

    left = dict(counts)
    large = sorted(n for n in counts if 3 * n > capacity and counts[n])
    while large:
        length = large[-1]
        k = bisect_right(large, capacity - length) - 1
        partner = large[k] if k >= 0 else None
        if partner == length and left[length] == 1:
            partner = large[k - 1] if k else None
        if partner is None:
            sequences = left[length]
        elif partner == length:
            sequences = left[length] // 2
        else:
            sequences = min(left[length], left[partner])
        if partner == length:
            place(length, used, sequences, 2, 0)
            left[length] -= sequences
        else:
            place(length, used, sequences, 1, 0)
            if partner is not None:
                place(partner, used, sequences, 1, length)
                left[partner] -= sequences
        left[length] -= sequences
        leave(capacity - length - (partner or 0), used, used + sequences)
        used += sequences
        large = [n for n in large if left[n]]

    for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        while left[length]:
            k = bisect_left(open_gaps, length)
            if k == len(open_gaps):
                fresh = -(-left[length] // (capacity // length))
                leave(capacity, used, used + fresh)
                used += fresh
                continue
            gap = open_gaps[k]
            first, end = gaps[gap].pop()
            if not gaps[gap]:
                open_gaps.pop(k)
            each = min(gap // length, left[length])
            sequences = min(left[length] // each, end - first)
            place(length, first, sequences, each, capacity - gap)
            left[length] -= sequences * each
            leave(gap - each * length, first, first + sequences)
            leave(gap, first + sequences, end)
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of every document, cut into pieces of at most ``capacity``.

    ``ids`` holds little-endian unsigned integers of 16 bits, or of 32 for vocabularies that
    need them; ``ids_crc32`` is the checksum of the same ids in 32 bits.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, own = np.array([end_id], dtype="<u4").tobytes(), encoder(tokenizer)
        for batch in batches:
            columns: list[list] = [[] for _ in range(6)]
            for doc, ids in zip(batch.column(0).to_pylist(), own.encode(batch.column(1).to_pylist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    narrow = np.frombuffer(part, dtype="<u4").astype(f"<u{own.width}").tobytes()
                    for column, value in zip(columns, (doc, piece, at // 4, len(part) // 4, narrow, zlib.crc32(part))):
                        column.append(value)
            kinds = [batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=_COLUMNS)

    kind = docs.schema[key].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids binary, ids_crc32 bigint"
    return docs.select(key, text).mapInArrow(pieces, schema)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (a written table with ``doc_id``, ``piece`` and ``length``) with the
    ``sequence_id`` and ``offset`` of each."""
    spark = pieces.sparkSession
    # ranks are counted in shares of a length, so that a frequent length fills no single task
    share = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    shared = pieces.withColumn("_share", share)
    sizes = shared.groupBy("length", "_share").agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(
        F.sum("n").over(Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    path = scratch_path(spark, "piece-counts")
    sizes.withColumn("_before", before).write.parquet(path)
    sizes = spark.read.parquet(path)
    # one row per length, and there are at most ``capacity`` lengths
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.sparkContext.broadcast(plan_sequences(counts, capacity))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = np.asarray(lengths), np.asarray(ranks)
        runs = plan.value
        # lengths are small: both sort keys fit one integer
        run = runs[np.searchsorted((runs[:, 0] << 48) + runs[:, 1], (length << 48) + rank, "right") - 1]
        past = rank - run[:, 1]
        return pa.StructArray.from_arrays(
            [pa.array(run[:, 2] + past // run[:, 3]), pa.array(run[:, 4] + past % run[:, 3] * length)],
            names=["sequence_id", "offset"],
        )

    own = F.row_number().over(Window.partitionBy("length", "_share").orderBy("doc_id", "piece"))
    ranked = shared.withColumn("_own", own).join(sizes.drop("n"), ["length", "_share"])
    placed = ranked.withColumn("_at", place("length", F.col("_own") - 1 + F.col("_before")))
    return placed.select(*pieces.columns, "_at.sequence_id", "_at.offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Every piece of every document with its ids and its place in the packed sequences."""
    path = scratch_path(docs.sparkSession, "pieces")
    token_pieces(docs, tokenizer, capacity, end_id).write.parquet(path)
    return pack(docs.sparkSession.read.parquet(path), capacity)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place and checksum of every piece of the packed corpus."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return pack_documents(docs, tokenizer_path(TOKENIZER)).drop("ids")


def pack_corpus(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The packed corpus with its token ids; ordering by ``sequence_id`` and ``offset`` gives
    the training sequences."""
    return pack_documents(docs, tokenizer_path(TOKENIZER))
