"""Binary token-id shards with constant-time access by document key.

Documents are encoded in ascending key order and written as shards.  A shard is one binary
file that holds the ids of its documents in a row, where each document starts, and a minimal
perfect hash of its keys: every key has a slot of its own, no slot is unused, and the slot
stores the document's place and a fingerprint of the key, so that a lookup costs a few array
reads and a key that is not in the shard is refused.  A small table of the shards' key ranges
says which shard to open.

The hash keeps one bit array per level: a key is placed at the first level where no other
key shares its position, and its slot is the number of bits set before it.

Files are written and read through Spark, so they can lie in any store that Spark reaches.

Null and empty texts consist of the end token alone.  Rows that repeat a key are stored one
after another and a lookup returns the first.  Rows without a key come first and can be
listed but not looked up.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.tokens import encoder, tokenizer_path
from quire.session import scratch_path

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2

#: Ids after which a shard is closed.
SHARD_IDS = 4_000_000

_MAGIC = int.from_bytes(b"tokens01", "little")
#: Header fields, each an unsigned 64-bit integer.
_HEADER = ("magic", "partition", "number", "documents", "keys", "width", "levels")
_LEVEL_BITS_PER_KEY = 2


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """64 well-mixed bits for each key."""
    x = keys.view("<u8") + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (_mix(keys, 1 << 20) >> np.uint64(32)).astype("<u4")


class PerfectHash:
    """Numbers distinct 64-bit keys from 0 without gaps; ``levels`` are its bit arrays."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = np.cumsum([0, *(int(bits.sum()) for bits in levels)])
        self.ranks = [np.cumsum(bits, dtype=np.int64) - 1 for bits in levels]

    @classmethod
    def over(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(keys):
            at = (_mix(keys, len(levels)) % np.uint64(_LEVEL_BITS_PER_KEY * len(keys))).astype(np.int64)
            alone = np.bincount(at, minlength=_LEVEL_BITS_PER_KEY * len(keys)) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; any slot or -1 for a key that the hash was not built over."""
        slots = np.full(len(keys), -1, dtype=np.int64)
        for level, bits in enumerate(self.levels):
            open_keys = np.flatnonzero(slots < 0)
            at = (_mix(keys[open_keys], level) % np.uint64(len(bits))).astype(np.int64)
            placed = bits[at]
            slots[open_keys[placed]] = self.before[level] + self.ranks[level][at[placed]]
        return slots


def build_shard(partition: int, number: int, keys: list[int | None], ids: list[bytes], width: int) -> bytes:
    """One shard; ``ids`` are 32-bit little-endian ids, stored in ``width`` bytes each."""
    known = np.array([k is not None for k in keys], dtype=np.uint8)
    values = np.array([k or 0 for k in keys], dtype="<i8")
    starts = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype("<u8")
    distinct, first = np.unique(values[known == 1], return_index=True)
    places = np.flatnonzero(known)[first]
    index = PerfectHash.over(distinct)
    slots = index.slots(distinct)
    where, prints = np.zeros(len(distinct), "<u4"), np.zeros(len(distinct), "<u4")
    where[slots], prints[slots] = places, _fingerprint(distinct)
    header = [_MAGIC, partition, number, len(keys), len(distinct), width, len(index.levels)]
    parts = [np.array(header, "<u8"), np.array([len(b) for b in index.levels], "<u8"), starts, values, known, where, prints]
    payload = np.frombuffer(b"".join(ids), "<u4").astype(f"<u{width}")
    return b"".join(p.tobytes() for p in (*parts, *(np.packbits(b) for b in index.levels), payload))


class Shard:
    """Reads a shard from its bytes (or a memory map of its file)."""

    def __init__(self, data: bytes):
        self.data, self.at = data, 0
        header = dict(zip(_HEADER, self._take("<u8", len(_HEADER)).tolist()))
        if header["magic"] != _MAGIC:
            raise ValueError("not a token shard")
        self.partition, self.number = header["partition"], header["number"]
        sizes = self._take("<u8", header["levels"]).tolist()
        n = header["documents"]
        self.starts = self._take("<u8", n + 1).astype(np.int64)
        self.keys, self.known = self._take("<i8", n), self._take("u1", n) == 1
        self.where, self.prints = self._take("<u4", header["keys"]), self._take("<u4", header["keys"])
        self.index = PerfectHash([np.unpackbits(self._take("u1", -(-s // 8)), count=s) == 1 for s in sizes])
        self.ids = self._take(f"<u{header['width']}", int(self.starts[-1]))

    def _take(self, kind: str, n: int) -> np.ndarray:
        found = np.frombuffer(self.data, kind, n, self.at)
        self.at += found.nbytes
        return found

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of the first document with each key; -1 for keys that are not here."""
        if not len(self.where):
            return np.full(len(keys), -1, dtype=np.int64)
        slots = self.index.slots(keys)
        here = (slots >= 0) & (self.prints[slots] == _fingerprint(keys))
        return np.where(here, self.where[slots].astype(np.int64), -1)

    def document(self, place: int) -> np.ndarray:
        return self.ids[self.starts[place] : self.starts[place + 1]]


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID,
                       key: str = "doc_id", text: str = "text", shard_ids: int = SHARD_IDS) -> None:
    """Write the token ids of ``docs`` in ascending order of the integer column ``key``."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, end = encoder(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        partition, number = TaskContext.get().partitionId(), 0
        keys: list[int | None] = []
        ids: list[bytes] = []
        size = 0

        def closed() -> pa.RecordBatch:
            shard = build_shard(partition, number, keys, ids, own.width)
            return pa.RecordBatch.from_arrays([pa.array([shard], pa.binary())], names=["shard"])

        for batch in batches:
            for k, of in zip(batch.column(0).to_pylist(), own.encode(batch.column(1).to_pylist())):
                keys.append(k)
                ids.append(of + end)
                size += len(ids[-1]) // 4
                if size >= shard_ids:
                    yield closed()
                    number, keys, ids, size = number + 1, [], [], 0
        if keys:
            yield closed()

    ordered = docs.select(F.col(key).cast("long"), text).repartitionByRange(key).sortWithinPartitions(key)
    # a string column may hold any bytes: one row is one file, and the line end after it is ignored
    ordered.mapInArrow(shards, "shard: binary").select(F.col("shard").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the shards at ``path``, found through the index: its shard, place,
    key, first id within the shard, number of ids, their checksum, and the ids' bytes."""
    schema = "partition: long, number: long, place: long, key: long, start: long, n_tokens: long, ids_crc32: long"
    names = [f.split(":")[0] for f in schema.split(", ")]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                shard = Shard(content.as_py())
                n = len(shard.keys)
                # repeats of a key follow its first document
                new = np.ones(n, dtype=bool)
                new[1:] = (shard.keys[1:] != shard.keys[:-1]) | ~shard.known[:-1] | ~shard.known[1:]
                first = np.flatnonzero(new)
                found = shard.find(shard.keys[first])
                found = np.where(shard.known[first], found, first)
                places = np.repeat(found, np.diff([*first, n])) + np.arange(n) - np.repeat(first, np.diff([*first, n]))
                sums = [zlib.crc32(shard.document(p).astype("<u4").tobytes()) for p in places]
                starts = shard.starts[places]
                columns = [np.full(n, shard.partition), np.full(n, shard.number), places, shard.keys, starts,
                           shard.starts[places + 1] - starts, np.array(sums, dtype=np.int64)]
                arrays = [pa.array(c, pa.int64(), mask=~shard.known if i == 3 else None) for i, c in enumerate(columns)]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(documents, schema)


def shard_key_ranges(spark: SparkSession, path: str) -> DataFrame:
    """``(file, partition, number, first_key, last_key)`` of the shards at ``path``: a small table
    to keep beside them.  Shards without keys are left out."""
    schema = "file: string, partition: long, number: long, first_key: long, last_key: long"
    names = [f.split(":")[0] for f in schema.split(", ")]

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(*batch.columns):
                shard = Shard(content.as_py())
                keys = shard.keys[shard.known]
                if len(keys):
                    row = (file.as_py(), shard.partition, shard.number, int(keys[0]), int(keys[-1]))
                    yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], names=names)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(ranges, schema)


def find_document(spark: SparkSession, ranges: DataFrame, key: int) -> list[int] | None:
    """Token ids of the first document with ``key``, or None if there is none.

    ``ranges`` is the table of :func:`shard_key_ranges`.  As the shards are in key order, only the
    first one whose range holds the key is opened.
    """
    shard = ranges.where(F.lit(key).between(F.col("first_key"), F.col("last_key"))).orderBy("partition", "number").first()
    if shard is None:
        return None

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                opened = Shard(content.as_py())
                place = opened.find(np.array([key], dtype="<i8"))[0]
                if place >= 0:
                    ids = pa.array([opened.document(place).tolist()], pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([ids], names=["ids"])

    found = spark.read.format("binaryFile").load(shard["file"]).select("content").mapInArrow(look, "ids: array<long>").first()
    return found and found["ids"]


def with_corpus_starts(documents: DataFrame) -> DataFrame:
    """Shard rows with ``start`` counted over the whole corpus instead of the shard."""
    sizes = documents.groupBy("partition", "number").agg(F.sum("n_tokens").alias("n"))
    # one small row per shard file
    order = Window.orderBy("partition", "number").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("partition", "number", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("_before"))
    return documents.join(before, ["partition", "number"]).withColumn("start", F.col("start") + F.col("_before")).drop("_before")


def indexed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Writes the corpus as token shards and reads every document back through the index."""
    path = scratch_path(spark, "token-shards")
    write_token_shards(spark.read.parquet(f"{root}/documents.parquet"), path, tokenizer_path(TOKENIZER))
    listed = scratch_path(spark, "token-documents")
    read_token_shards(spark, path).write.parquet(listed)
    return with_corpus_starts(spark.read.parquet(listed)).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", "ids_crc32"
    )
