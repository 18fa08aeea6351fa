"""Allow and block rules on hosts and paths, applied by a sorted sweep.

A host's labels in reverse order (``net.example.www.``) turn "this host and all its
subdomains" into a prefix, and so into an interval of the sorted hosts.  Rules and urls are
sorted together; the sweep keeps the rules whose interval it is inside on a stack, at most
one level for each label of a host, and picks the longest rule whose path fits.

Urls are dealt into ranges of equal size, by host and then by a hash of the row's id, so a
host with very many pages fills several ranges; a rule is copied to each range that it
reaches into.  The range borders come from a sample of the urls and decide only where a url
is judged, never how.

A null url, or one without ``://``, has an empty host and path and fits no rule.  Of two
equal rules the blocking one counts.  Repeated rows are judged each on its own.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules of the crawl: verdict, host and path prefix.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

#: Verdict on urls that no rule fits.
DEFAULT = "allow"

_SAMPLED_PER_RANGE = 60
_AFTER_ALL = "\U0010ffff"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: str) -> Column:
    """From the end of the host to the next ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: str) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


class ActiveRules:
    """The rules around the sweep's place: a stack of hosts, each with its rules by path."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, dict[str, tuple[str, str]], set[int]]] = []

    def leave(self, key: str) -> None:
        """Drop the hosts that ``key`` is not under."""
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()

    def enter(self, key: str, path: str, rule: str, verdict: str) -> None:
        self.leave(key)
        if not self.stack or self.stack[-1][0] != key:
            self.stack.append((key, {}, set()))
        _, by_path, lengths = self.stack[-1]
        if verdict == "block" or path not in by_path:
            by_path[path] = rule, verdict
        lengths.add(len(path))

    def longest(self, path: str) -> tuple[str | None, str | None]:
        best: tuple[str | None, str | None] = (None, None)
        for _, by_path, lengths in self.stack:
            fitting = [n for n in lengths if n <= len(path) and path[:n] in by_path]
            if fitting:
                found = by_path[path[: max(fitting)]]
                if best[0] is None or len(found[0]) >= len(best[0]):
                    best = found
        return best


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    active = ActiveRules()
    for batch in batches:
        out: list[tuple] = []
        for key, row, host, path, rule, verdict in zip(*(c.to_pylist() for c in batch.columns)):
            if rule is not None:
                active.enter(key, path, rule, verdict)
            else:
                active.leave(key)
                out.append((row, host, path, *active.longest(path)))
        columns = list(zip(*out)) or [()] * 5
        kinds = [batch.schema.field(1).type] + [pa.string()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                         names=["id", "host", "path", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url") -> DataFrame:
    """``key``, ``host``, ``path``, the ``rule`` that decides and its ``verdict`` (null if
    none fits) for every row; ``rules`` has ``verdict``, ``host`` and ``path``."""
    spark = pages.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    urls = pages.select(F.col(key).alias("id"), url_host(url).alias("host"), url_path(url).alias("path")).withColumn(
        "key", F.concat(reversed_host("host"), F.lit("\x01"), F.hex(F.xxhash64("id")))
    )
    share = min(1.0, ranges * _SAMPLED_PER_RANGE / max(1, pages.count()))
    sample = sorted(r["key"] for r in urls.select("key").sample(share, seed=1).collect())
    borders = sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)}) if sample else []

    @F.arrow_udf("int")
    def range_of(keys: pa.Array) -> pa.Array:
        return pa.array([bisect_right(borders, k) for k in keys.to_pylist()], pa.int32())

    @F.arrow_udf("array<int>")
    def ranges_of(keys: pa.Array) -> pa.Array:
        spans = [range(bisect_right(borders, k), bisect_left(borders, k + _AFTER_ALL) + 1) for k in keys.to_pylist()]
        return pa.array([list(s) for s in spans], pa.list_(pa.int32()))

    starts = rules.where("verdict is not null and host is not null and path is not null").withColumn(
        "key", reversed_host("host")
    )
    events = urls.select(
        range_of("key").alias("range"), "key", "id", "host", "path",
        F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"),
    ).unionByName(
        starts.select(
            F.explode(ranges_of("key")).alias("range"), "key", F.lit(None).cast(urls.schema["id"].dataType).alias("id"),
            "host", "path", F.concat("host", "path").alias("rule"), "verdict",
        )
    )
    kind = urls.schema["id"].dataType.simpleString()
    swept = events.repartitionById(ranges, F.col("range")).sortWithinPartitions("key").drop("range").mapInArrow(
        _sweep, f"id: {kind}, host: string, path: string, rule: string, verdict: string"
    )
    return swept.withColumnRenamed("id", key)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    rules = spark.createDataFrame(RULES, "verdict: string, host: string, path: string")
    judged = judge_urls(spark.read.parquet(f"{root}/pages.parquet"), rules)
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(DEFAULT)))
