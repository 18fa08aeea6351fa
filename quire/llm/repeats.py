"""Long passages that occur more than once in a corpus, found by recompression.

Recompression names a text bottom-up.  A round first names every run of equal symbols, then
every pair of neighbours whose coins fall heads-tails.  A name is a fingerprint of what it
stands for, so all tasks give equal content the same name without exchanging tables.  Inside
equal passages the symbols are equal too, except near the ends, where the words around a
passage can have a say.  Each symbol therefore carries the stretch of words that settled it.

Every window of ``window`` words is represented by one of the symbols whose stretch lies
inside it, so equal windows have equal representatives.  The search takes three steps:

1. count the representatives; one that occurs once belongs to no repeated window;
2. count the windows whose representative occurs again: those found twice or more repeat;
3. remove the words that these windows cover.

Between the steps only fingerprints travel, each at most once for a part of the corpus
(a bounded share of the texts), so a passage in a third of all documents stays small.
Fingerprints have 64 bits: among n windows with shared representatives, two different ones
agree with a chance of about n * n / 2**65.

Null and empty texts have no words.  Texts shorter than a window keep all words.  Rows that
repeat, with or without the same key, count like any other text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.text import blank_separated, utf8
from quire.session import scratch_path

WINDOW = 35

#: Text (bytes) of a part, whose fingerprints one task holds.
PART_BYTES = 16 << 20

#: Text (bytes) whose words are worked on together.
_CHUNK = 3 << 20
#: Longer words are hashed on their own.
_LONG_WORD = 64

_BASE = 0x9E3779B97F4A7C15 - 2  # odd, and 3 modulo 8: its powers take long to repeat
_BYTE = np.random.default_rng(35).integers(0, 1 << 64, 256, dtype=np.uint64)
_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``size`` of the base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size + 1, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def _mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Stretches:
    """Fingerprints of any stretch of a sequence of 64-bit numbers."""

    def __init__(self, values: np.ndarray):
        size = 1 << max(20, len(values).bit_length())
        powers, self.inverse = _powers(size)
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers[: len(values)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def word_fingerprints(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the words of all texts in a row, and where each text starts (with the
    end of the last one)."""
    data = b"\n".join([b"", *(t or b"" for t in texts), b""])
    raw = np.frombuffer(data, dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_BLANK[raw]))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    words = Stretches(_BYTE[raw]).of(starts, ends)
    for k in np.flatnonzero(ends - starts > _LONG_WORD):
        words[k] = xxhash.xxh64_intdigest(data[starts[k] : ends[k]])
    bounds = np.cumsum([1, *(len(t or b"") + 1 for t in texts)])
    return words, np.searchsorted(starts, bounds)


def symbols(words: np.ndarray, texts: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the symbols after ``rounds`` rounds, with the first word and the end of the
    stretch that settled each.  ``texts`` has the starts of the texts and the end.

    A symbol next to an end of its text depends on there being nothing more: its stretch
    reaches one word beyond, so that it represents no window.
    """
    names = words
    low = np.arange(len(words))
    high = low + 1
    edges = np.unique(texts)
    first = np.zeros(len(words) + 1, dtype=bool)
    first[edges] = True
    last, first = first[1:], first[:-1]

    def left(k: np.ndarray) -> np.ndarray:
        """Where the stretch begins if the symbol before has a say."""
        out = low[k - 1]
        out[first[k]] = edges[:-1] - 1
        return out

    def right(k: np.ndarray) -> np.ndarray:
        out = high[(k + 1) % len(high)]
        out[last[k]] = edges[1:] + 1
        return out

    for k in range(rounds):
        if not len(names):
            break
        heads = np.flatnonzero(first | np.append(True, names[1:] != names[:-1]))
        tails = np.append(heads[1:], len(names)) - 1
        runs = (tails - heads + 1).astype(np.uint64)
        low, high = left(heads), right(tails)
        names = np.where(runs > 1, _mixed(names[heads] + runs * np.uint64(_BASE)), names[heads])
        first, last = first[heads], last[tails]

        coin = _mixed(names ^ np.uint64(k + 1)) >> np.uint64(63) == 1
        joined = np.append(~coin[:-1] & coin[1:] & ~last[:-1], False)
        second = np.append(False, joined[:-1])
        at = np.arange(len(names))
        low, high = np.where(coin & ~second, left(at), low), np.where(~coin & ~joined, right(at), high)
        keep = np.flatnonzero(~second)
        end = keep + joined[keep]
        names = np.where(joined[keep], _mixed(names[keep] * np.uint64(3) + _mixed(names[end])), names[keep])
        low, high, first, last = low[keep], high[end], first[keep], last[end]
    return names, low, high


def rounds_for(window: int) -> int:
    """Rounds after which most stretches still fit a window."""
    return max(0, int(np.log(max(window, 1) / 12) / np.log(4 / 3)))


class Windows:
    """All windows of a list of texts: first word, fingerprint and representative."""

    def __init__(self, texts: list[bytes | None], window: int):
        self.window = window
        self.words, self.texts = word_fingerprints(texts)
        self.stretches = Stretches(_mixed(self.words))
        whole = np.zeros(len(self.words) + 1, dtype=np.int64)
        lengths = np.diff(self.texts)
        some = lengths >= window
        np.add.at(whole, self.texts[:-1][some], 1)
        np.add.at(whole, self.texts[1:][some] - window + 1, -1)
        self.starts = np.flatnonzero(np.cumsum(whole[:-1]))

    def fingerprints(self, starts: np.ndarray | None = None) -> np.ndarray:
        starts = self.starts if starts is None else starts
        return self.stretches.of(starts, starts + self.window)

    def representatives(self) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of the representatives, and for each window which one it has (-1: none).

        Of the symbols that fit, the one with the smallest scrambled name is taken, the first
        of several."""
        names, low, high = symbols(self.words, self.texts, rounds_for(self.window))
        n = len(self.words) + self.window + 3
        # stretches begin and end in the order of their symbols, so those that fit are neighbours
        begin = np.cumsum(np.bincount(low + 1, minlength=n))[self.starts]
        end = np.cumsum(np.bincount(high, minlength=n))[self.starts + self.window]
        some = np.flatnonzero(end > begin)
        begin, count = begin[some], (end - begin)[some]
        bits = np.uint64(len(names).bit_length())
        best = (_mixed(names) >> bits << bits) | np.arange(len(names), dtype=np.uint64)
        chosen = np.zeros(len(some), dtype=np.uint64)
        size = 1
        while len(some) and size <= count.max():
            now = np.flatnonzero((count >= size) & (count < 2 * size))
            chosen[now] = np.minimum(best[begin[now]], best[begin[now] + count[now] - size])
            best = np.append(np.minimum(best[:-size], best[size:]), best[-size:])
            size *= 2
        chosen = (chosen & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        used, which = np.unique(chosen, return_inverse=True)
        of = np.full(len(self.starts), -1)
        of[some] = which
        return self.stretches.of(low[used], high[used]), of

    def covered(self, repeated: np.ndarray) -> np.ndarray:
        """Which words lie in the windows marked in ``repeated``."""
        change = np.zeros(len(self.words) + 1, dtype=np.int64)
        starts = self.starts[repeated]
        change[starts] += 1
        change[starts + self.window] -= 1
        return np.cumsum(change[:-1]) > 0


def _found(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    at = np.searchsorted(known, values)
    return known[np.minimum(at, len(known) - 1)] == values


def _chunks(texts: list[bytes | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``_CHUNK`` bytes."""
    first, size = 0, 0
    for k, text in enumerate(texts):
        size += len(text or b"")
        if size >= _CHUNK:
            yield first, k + 1
            first, size = k + 1, 0
    if first < len(texts):
        yield first, len(texts)


def _counted(parts: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
    """Rows of part, fingerprint and number of times, one for each part and fingerprint."""
    order = np.lexsort((prints, parts))
    parts, prints = parts[order], prints[order]
    new = np.flatnonzero(np.append(True, (prints[1:] != prints[:-1]) | (parts[1:] != parts[:-1]))[: len(prints)])
    times = np.diff(np.append(new, len(prints)))
    return pa.RecordBatch.from_arrays(
        [pa.array(parts[new], pa.int64()), pa.array(prints[new].view(np.int64)), pa.array(np.minimum(times, 2), pa.int32())],
        names=["part", "print", "times"],
    )


_PRINTS = "part long, print long, times int"


def _repeated(prints: DataFrame) -> DataFrame:
    """``(part, print)`` for the fingerprints found twice or more in the whole corpus."""
    path = scratch_path(prints.sparkSession, "repeats")
    everywhere = F.sum("times").over(Window.partitionBy("print"))
    counted = prints.repartition("print").withColumn("_all", everywhere)
    counted.where("_all > 1").select("part", "print").write.parquet(path)
    return prints.sparkSession.read.parquet(path)


def _beside(texts: DataFrame, prints: DataFrame) -> DataFrame:
    """The texts of each part, preceded by the fingerprints of that part."""
    rows = prints.distinct().unionByName(texts, allowMissingColumns=True)
    return rows.repartition("part").sortWithinPartitions("part", F.col("print").asc_nulls_last())


def _with_prints(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of texts of one part with the part's sorted fingerprints."""
    part, held = None, []
    for batch in batches:
        parts = np.asarray(batch.column("part"))
        cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1), len(parts)]
        for low, high in zip(cuts, cuts[1:]):
            if low == high:
                continue
            if parts[low] != part:
                part, held = parts[low], []
            piece = batch.slice(low, high - low)
            some = piece.num_rows - piece.column("print").null_count
            if some:
                held.append(np.asarray(piece.column("print").slice(0, some)).view(np.uint64))
            if some < piece.num_rows:
                known = np.sort(np.concatenate(held)) if held else np.zeros(0, dtype=np.uint64)
                held = [known]
                yield piece.slice(some), known


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW,
                   part_bytes: int = PART_BYTES) -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``n_removed`` and ``kept``, the words that no
    repeated window covers, joined by blanks."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    part = F.pmod(F.xxhash64(key, text), F.lit(-(-size // part_bytes) or 1))
    texts = docs.select(part.alias("part"), F.col(key).alias("key"), utf8(text).alias("text"))

    def representatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, own = np.asarray(batch.column(0)), batch.column(1).to_pylist()
            for low, high in _chunks(own):
                windows = Windows(own[low:high], window)
                prints, of = windows.representatives()
                at = np.zeros(len(prints), dtype=np.int64)
                at[of[of >= 0]] = windows.starts[of >= 0]
                yield _counted(parts[low:high][np.searchsorted(windows.texts, at, "right") - 1], prints)

    def windows_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, known in _with_prints(batches):
            own = batch.column("text").to_pylist()
            for low, high in _chunks(own):
                windows = Windows(own[low:high], window)
                prints, of = windows.representatives()
                possible = np.append(_found(prints, known), True)[of]
                found = windows.fingerprints(windows.starts[possible])
                yield _counted(np.full(len(found), batch.column("part")[0].as_py()), found)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, known in _with_prints(batches):
            own = batch.column("text").to_pylist()
            for low, high in _chunks(own):
                windows = Windows(own[low:high], window)
                covered = windows.covered(_found(windows.fingerprints(), known))
                removed = np.diff(np.append(0, np.cumsum(covered))[windows.texts])
                rest = []
                for k, data in enumerate(own[low:high]):
                    words = blank_separated(data)
                    if removed[k]:
                        stay = ~covered[windows.texts[k] : windows.texts[k + 1]]
                        words = [words[i] for i in np.flatnonzero(stay).tolist()]
                    rest.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(low, high - low), pa.array(np.diff(windows.texts)), pa.array(removed),
                     pa.array(rest, pa.binary())],
                    names=[key, "n_words", "n_removed", "kept"],
                )

    shared = _repeated(texts.select("part", "text").mapInArrow(representatives, _PRINTS))
    again = _repeated(_beside(texts.drop("key"), shared).mapInArrow(windows_again, _PRINTS))
    kind = docs.schema[key].dataType.simpleString()
    out = _beside(texts, again).mapInArrow(kept, f"`{key}` {kind}, n_words long, n_removed long, kept binary")
    return out.withColumn("kept", F.col("kept").cast("string"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie in repeated passages, and a checksum of the rest."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )
