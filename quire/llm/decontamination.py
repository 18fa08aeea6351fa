"""Benchmark passages in training documents, found with suffix arrays.

The benchmark items are collected in blocks of bounded size and sent to every task.  A task
turns a batch of documents into one array of word numbers (numbers of the benchmark's words;
zero for any other word and between documents) and sorts the positions at which a benchmark
window could start: the batch's suffix array, to the depth of a window.  Every suffix of
every item is then looked up by binary search.  Each range found is extended word by word to
the longest verbatim match, so the result has whole matched passages with their places.

A window is ``window`` consecutive words of an item; a shorter item is one window.  Null and
empty texts have no words: such a document is clean and such an item matches nothing.  Items
that repeat an ``item_id`` count once, and documents are judged row by row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.text import alphanumeric, utf8

WINDOW = 10

#: Benchmark text (bytes) held by a task at a time; larger benchmarks take several passes.
BLOCK_BYTES = 64 << 20

#: Words of documents whose suffixes are sorted together.
BATCH_WORDS = 4_000_000

_MATCHES = "array<struct<start: long, length: long, item_id: string>>"
_GRAM_BITS = 22


class Items:
    """The words of a block of benchmark items as one array of numbers."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.window = window
        self.ids: list[str] = []
        self.numbers: dict[bytes, int] = {}
        texts = []
        for item_id, text in items:
            words = alphanumeric(text)
            if words:
                self.ids.append(item_id)
                texts.append([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words])
        # -1 ends an item and never equals a document's word
        self.words = np.array([n for t in texts for n in [*t, -1]] + [-1] * window, dtype=np.int32)
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        starts = np.cumsum(lengths + 1) - lengths - 1
        #: window length -> (places of its windows, their item)
        self.windows: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        sizes = np.minimum(lengths, window)
        for size in np.unique(sizes):
            of = np.flatnonzero(sizes == size)
            places = [np.arange(starts[i], starts[i] + lengths[i] - size + 1) for i in of]
            self.windows[int(size)] = np.concatenate(places), np.repeat(of, [len(p) for p in places])
        self.grams = {size: self._table(places, min(size, 4)) for size, (places, _) in self.windows.items()}

    def _table(self, places: np.ndarray, n: int) -> np.ndarray:
        table = np.zeros(1 << _GRAM_BITS, dtype=bool)
        table[_grams(self.words, n)[places]] = True
        return table

    def search(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Maximal matches in an array of document words: starts, lengths and the item."""
        known = np.concatenate(([0], np.cumsum(words == 0)))
        for size, (places, items) in self.windows.items():
            if len(words) < size:
                continue
            n = min(size, 4)
            possible = self.grams[size][_grams(words, n)[: len(words) - size + 1]]
            possible &= known[size:] == known[:-size]
            suffixes = np.flatnonzero(possible)
            keys = _keys(words, suffixes, size)
            order = np.argsort(keys, kind="stable")
            suffixes, keys = suffixes[order], keys[order]
            wanted = _keys(self.words, places, size)
            low, high = np.searchsorted(keys, wanted, "left"), np.searchsorted(keys, wanted, "right")
            for k in np.flatnonzero(high > low):
                place, at = places[k], suffixes[low[k] : high[k]]
                if place and self.words[place - 1] > 0:
                    # a match that also holds the word before was found from there
                    at = at[(at == 0) | (words[at - 1] != self.words[place - 1])]
                if len(at):
                    yield at, self._extend(words, at, place, size), int(items[k])

    def _extend(self, words: np.ndarray, at: np.ndarray, place: int, size: int) -> np.ndarray:
        lengths = np.full(len(at), size, dtype=np.int64)
        growing = np.arange(len(at))
        while len(growing):
            ends = at[growing] + size
            growing = growing[ends < len(words)]
            growing = growing[words[at[growing] + size] == self.words[place + size]]
            size += 1
            lengths[growing] = size
        return lengths


def _grams(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` words from each position on (past the end: zeros)."""
    padded = np.concatenate((words, np.zeros(n, dtype=words.dtype))).astype(np.uint64)
    total = np.zeros(len(words), dtype=np.uint64)
    for i in range(n):
        total = (total + padded[i : i + len(words)]) * np.uint64(0x9E3779B97F4A7C15)
    return (total >> np.uint64(64 - _GRAM_BITS)).astype(np.int64)


def _keys(words: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` words from each place on as byte strings that sort like the words."""
    if not len(places):
        return np.zeros(0, dtype=f"S{4 * size}")
    rows = words[places[:, None] + np.arange(size)].astype(">u4")
    return np.ascontiguousarray(rows).view(f"S{4 * size}").ravel()


def scan(texts: list[bytes | None], items: Items) -> tuple[list[int], list[list[tuple[int, int, str]]]]:
    """Number of words and maximal matches ``(start, length, item_id)`` of each text."""
    counts: list[int] = []
    found: list[list[tuple[int, int, str]]] = []
    held: list[np.ndarray] = []
    first, n = 0, 0

    def flush() -> None:
        nonlocal first, n, held
        starts = np.cumsum([0, *(len(w) for w in held)])
        found.extend([] for _ in held)
        if held:
            words = np.concatenate(held)
            for at, lengths, item in items.search(words):
                docs = np.searchsorted(starts, at, "right") - 1
                for d, s, length in zip(docs.tolist(), (at - starts[docs]).tolist(), lengths.tolist()):
                    found[first + d].append((s, length, items.ids[item]))
        first, n, held = len(found), 0, []

    number = items.numbers.get
    for text in texts:
        words = alphanumeric(text)
        counts.append(len(words))
        held.append(np.fromiter(map(number, words, repeat(0)), dtype=np.int32, count=len(words)))
        held[-1] = np.append(held[-1], np.int32(0))
        n += len(words)
        if n >= BATCH_WORDS:
            flush()
    flush()
    return counts, found


def _covered(matches: list[tuple[int, int, str]]) -> int:
    total, end = 0, 0
    for start, length, _ in sorted(matches):
        total += max(0, start + length - max(start, end))
        end = max(end, start + length)
    return total


def benchmark_blocks(benchmark: DataFrame, item_key: str, text: str, block_bytes: int) -> Iterator[list[tuple[str, bytes]]]:
    """The items in lists of about ``block_bytes`` of text, dealt by a hash of their id."""
    items = benchmark.select(F.col(item_key).cast("string").alias("id"), utf8(text).alias("text")).where(
        "text is not null"
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes)
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == k).distinct().collect()
        yield [(r["id"], bytes(r["text"])) for r in rows]


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_key: str = "item_id",
    window: int = WINDOW, block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Column for ``docs``: struct of ``n_words``, ``n_hit`` (words inside a benchmark
    window), ``items`` (ids of the items found, distinct and sorted) and ``matches``
    (maximal verbatim matches with their first word, length and item)."""
    spark = docs.sparkSession
    blocks = [
        spark.sparkContext.broadcast(rows) for rows in benchmark_blocks(benchmark, item_key, "text", block_bytes)
    ]
    schema = f"struct<n_words: long, n_hit: long, items: array<string>, matches: {_MATCHES}>"
    match_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("item_id", pa.string())]))

    @F.arrow_udf(schema)
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        indexed = Items(blocks[0].value, window) if len(blocks) == 1 else None
        for batch in batches:
            texts = batch.to_pylist()
            counts = [len(alphanumeric(t)) for t in texts] if not blocks else []
            found: list[list[tuple[int, int, str]]] = [[] for _ in texts]
            for block in blocks:
                counts, more = scan(texts, indexed or Items(block.value, window))
                found = [a + b for a, b in zip(found, more)]
            yield pa.StructArray.from_arrays(
                [
                    pa.array(counts, pa.int64()),
                    pa.array([_covered(m) for m in found], pa.int64()),
                    pa.array([sorted({i for _, _, i in m if i is not None}) for m in found], pa.list_(pa.string())),
                    pa.array([[dict(start=s, length=n, item_id=i) for s, n, i in sorted(m, key=lambda x: x[:2])]
                              for m in found], match_type),
                ],
                names=["n_words", "n_hit", "items", "matches"],
            )

    return of(utf8(text))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """For every document: how many of its words lie in benchmark passages, and of which items."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    found = docs.select("doc_id", benchmark_matches(docs, benchmark).alias("m"))
    return found.select(
        "doc_id", "m.n_words", "m.n_hit",
        F.size("m.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("m.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("m.n_hit") > 0).alias("contaminated"),
        F.array_max(F.transform("m.matches", lambda m: m["length"])).alias("longest_match"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that share no window with the benchmark."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    hit = benchmark_matches(docs, benchmark)["n_hit"]
    return docs.where(hit == 0)
