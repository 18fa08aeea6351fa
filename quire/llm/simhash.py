"""Near duplicates by SimHash fingerprints, linked with BK-trees.

A document's fingerprint has one bit for each of the 64 bits of its shingle hashes, set
where more than half of the hashes have it set.  Documents whose fingerprints differ in at
most ``radius`` bits are linked, and linked documents form components.

Only distinct fingerprints are compared, so a group of exact copies costs one fingerprint.
The fingerprint is cut into ``radius + 2`` blocks; two fingerprints within the radius agree
on at least two of them.  Each pair of blocks therefore names a shard, every fingerprint
goes to one shard per pair, and a shard's BK-tree finds its links: children are keyed by
their Hamming distance to the parent, and a search follows only edges within the radius.
Components are found by contraction (``quire.operators.components``).

Null and empty texts have fingerprint zero and are linked like any other.  Rows that repeat
a ``doc_id`` are judged row by row.  A row without an id takes part in its component but
never names it.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.text import blank_separated, utf8, whole_groups
from quire.operators.components import connected_components
from quire.operators.joins import hot_keys, split_join
from quire.session import scratch_path

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42

_UNSIGNED = (1 << 64) - 1

#: Shingles whose bits are counted at once.
_CHUNK = 1 << 16
#: A shard above this many fingerprints is cut again by blocks of its remaining bits.
_LARGE_SHARD = 2_000


def shingle_hashes(data: bytes | None, size: int = SHINGLE_WORDS) -> list[int]:
    """Unsigned XXH64 of every run of ``size`` words, repeats included."""
    words = blank_separated((data or b"").lower())
    if not words:
        return []
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0] + [e + 1 for e in ends[:-1]]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[s:e], SEED) for s, e in zip(starts, ends[min(size, len(words)) - 1 :])]


def fingerprint(data: bytes | None, size: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as a signed 64-bit integer; zero without words."""
    hashes = np.array(shingle_hashes(data, size), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _CHUNK):
        part = hashes[at : at + _CHUNK]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    packed = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(packed.view("<i8")[0])


def fingerprints(text: str | Column, size: int = SHINGLE_WORDS) -> Column:
    """Column of fingerprints of a text column."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, size) for t in texts.to_pylist()], pa.int64())

    return of(utf8(text))


class BKTree:
    """Integers under Hamming distance; a node is ``[value, {distance to child: child}]``."""

    def __init__(self) -> None:
        self.root: list | None = None

    def within(self, value: int, radius: int) -> list[int]:
        """Stored values that differ from ``value`` in at most ``radius`` bits."""
        found, open_nodes = [], [self.root] if self.root else []
        while open_nodes:
            own, children = open_nodes.pop()
            d = (own ^ value).bit_count()
            if d <= radius:
                found.append(own)
            if len(children) > 2 * radius + 1:
                open_nodes += [children[k] for k in range(d - radius, d + radius + 1) if k in children]
            else:
                open_nodes += [c for k, c in children.items() if abs(k - d) <= radius]
        return found

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = [value, {}]
            return
        node = self.root
        while d := (node[0] ^ value).bit_count():
            child = node[1].get(d)
            if child is None:
                node[1][d] = [value, {}]
                return
            node = child


def _blocks(bits: list[int], radius: int) -> list[int]:
    """One mask for each way to keep two of ``radius + 2`` blocks of ``bits``."""
    parts = [sum(1 << int(b) for b in p) for p in np.array_split(bits, radius + 2)]
    return [a | b for a, b in combinations(parts, 2)]


def shard_links(values: list[int], radius: int, bits: list[int]) -> set[tuple[int, int]]:
    """Pairs that connect all distinct ``values`` (unsigned) within the radius of each other.

    Values already connected get no further pair, so there are fewer pairs than values and
    cut.  ``bits`` are the positions in which the values can differ.
    """
    links: set[tuple[int, int]] = set()
    if len(values) > _LARGE_SHARD and len(bits) >= 2 * (radius + 2):
        for mask in _blocks(bits, radius):
            groups: dict[int, list[int]] = {}
            for v in values:
                groups.setdefault(v & mask, []).append(v)
            rest = [b for b in bits if not mask >> b & 1]
            for group in groups.values():
                if len(group) > 1:
                    links |= shard_links(group, radius, rest)
        return links
    tree, parent = BKTree(), {v: v for v in values}

    def top(v: int) -> int:
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for v in values:
        for near in tree.within(v, radius):
            a, b = top(v), top(near)
            if a != b:
                parent[a] = b
                links.add((v, near))
        tree.add(v)
    return links


def fingerprint_links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``(a, b)`` between the distinct values of column ``fp`` that connect every two
    values within ``radius`` bits of each other."""
    masks = _blocks(list(range(64)), radius)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = distinct.select(
        "fp", F.explode(F.array(*[F.struct(F.lit(i).cast("long").alias("cut"), F.col("fp").bitwiseAND(F.lit(m)).alias("part"))
                                  for i, m in enumerate(signed)])).alias("s")
    ).select("s.cut", "s.part", "fp")

    def search(batches):
        for rows in whole_groups(batches, 2):
            edges = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
            bounds = np.concatenate(([0], edges, [len(rows)]))
            found: set[tuple[int, int]] = set()
            for g in np.flatnonzero(np.diff(bounds) > 1):
                shard = rows[bounds[g] : bounds[g + 1]]
                free = [b for b in range(64) if not masks[int(shard[0, 0])] >> b & 1]
                found |= shard_links([v & _UNSIGNED for v in shard[:, 2].tolist()], radius, free)
            pairs = np.array(list(found), dtype="<u8").reshape(-1, 2).view("<i8")
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    ordered = shards.repartition("cut", "part").sortWithinPartitions("cut", "part")
    return ordered.mapInArrow(search, "a long, b long")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """One row per document: ``key``, ``fp`` (signed fingerprint) and ``component`` (the
    smallest key that it is linked to through any chain of links, itself included)."""
    spark = docs.sparkSession
    state = scratch_path(spark, "simhash")
    docs.select(F.col(key).alias("key"), fingerprints(text, size).alias("fp")).write.parquet(f"{state}/documents")
    prints = spark.read.parquet(f"{state}/documents")
    prints.groupBy("fp").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n")).write.parquet(
        f"{state}/distinct"
    )
    distinct = spark.read.parquet(f"{state}/distinct")
    fingerprint_links(distinct, radius).write.parquet(f"{state}/links")
    groups = connected_components(spark.read.parquet(f"{state}/links").select("a", "b"))
    named = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "group", F.coalesce("component", "fp")
    )
    names = named.groupBy("group").agg(F.min("first").alias("component"))
    lookup = named.select("fp", "group").join(names, "group").select("fp", "component")
    hot = hot_keys(distinct, "fp", "n")
    return split_join(prints, lookup, "fp", "key", hot).select(F.col("key").alias(key), "fp", "component")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return near_duplicates(docs).select(
        "doc_id",
        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def keep_first_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the near duplicates of another one: of each component the document
    with the smallest id stays.  Rows without an id can't be told apart and stay; rows with
    the same id count as one document."""
    dropped = near_duplicates(docs).where(F.col("component") < F.col("doc_id")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
