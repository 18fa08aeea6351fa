"""WARC archives: a writer with payload deduplication and a PySpark data source.

The writer makes one record per page.  Of pages with equal payloads the one with the largest
id is stored in full; the others become revisit records that refer to it and carry its
digest and length, but no payload.  Records go through Spark's file writer, so archives can
be written to any store that Spark reaches.

The reader plans one partition per archive file.  It parses a record's headers first, and a
filter on the record type or on a header column is decided there: a record that fails it, or
any record when the option ``payload`` is ``false``, has its payload skipped, not decoded.

Null payloads count as empty, and empty payloads are equal to each other.  Pages that share
the largest id of their payload, and pages without an id, are stored in full.
"""

from __future__ import annotations

import base64
import io
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull

from quire.llm.text import utf8
from quire.operators.joins import hot_keys, sized_broadcast, split_join
from quire.session import scratch_path

#: Payloads shorter than this are always stored in full.
SHORTEST_REVISIT = 0

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:page:"
#: Column of the data source -> WARC header.
_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_BATCH_BYTES = 16 << 20


def record(page: int | None, url: str | None, payload: bytes, sha1: str, original: int | None, date: str) -> bytes:
    """A response record, or a revisit of page ``original``, without its last line end."""
    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if original is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if original is None else 'revisit'}",
        f"WARC-Record-ID: <{_PAGE}{'' if page is None else page}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if original is not None:
        lines += [f"WARC-Refers-To: <{_PAGE}{original}>", f"WARC-Profile: {_REVISIT}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n"


def revisits(pages: DataFrame) -> DataFrame:
    """``(id, sha1, original)`` for the rows of ``pages(id, sha1, size)`` whose payload is
    stored with another page."""
    groups = pages.where(F.col("size") >= SHORTEST_REVISIT).groupBy("sha1").agg(
        F.max("id").alias("original"), F.count(F.lit(1)).alias("n")
    )
    path = scratch_path(pages.sparkSession, "warc-payloads")
    groups.where("n > 1").write.parquet(path)
    repeated = pages.sparkSession.read.parquet(path)
    joined = split_join(pages.select("id", "sha1"), repeated.drop("n"), "sha1", "id", hot_keys(repeated, "sha1", "n"))
    return joined.where("id < original").select("id", "sha1", "original").distinct()


def write_warc(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one record for each page to the folder ``path``."""
    payload = F.coalesce(utf8(html), F.lit(b""))
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    known = revisits(rows.select("id", "sha1", F.octet_length("payload").alias("size")))
    # few pages are revisits, and only their ids travel; beyond the bound the join is shuffled
    marked = rows.join(sized_broadcast(known), ["id", "sha1"], "left")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    @F.arrow_udf("binary")
    def records(*columns: pa.Array) -> pa.Array:
        return pa.array([record(*row, date) for row in zip(*(c.to_pylist() for c in columns))], pa.binary())

    lines = marked.select(records("id", "url", "payload", "sha1", "original").cast("string").alias("record"))
    lines.write.option("lineSep", "\r\n").text(path)


def parse_headers(stream: io.BufferedReader) -> dict[str, str]:
    """Header lines up to the empty one, names lower-cased."""
    headers = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers


class WarcFile(InputPartition):
    def __init__(self, path: str):
        self.path = path


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload = path, payload
        self.wanted: list[tuple[str, frozenset | None]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Takes equality, membership and not-null filters on header columns."""
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In, IsNotNull)) and len(f.attribute) == 1 else None
            if column not in _HEADERS:
                yield f
            elif isinstance(f, IsNotNull):
                self.wanted.append((column, None))
            else:
                self.wanted.append((column, frozenset([f.value] if isinstance(f, EqualTo) else f.value)))

    def partitions(self) -> list[WarcFile]:
        store, path = fs.FileSystem.from_uri(self.path)
        files = [f for f in store.get_file_info(fs.FileSelector(path, recursive=True)) if f.is_file]
        return [WarcFile(f.path) for f in files if f.size and not f.base_name.startswith(("_", "."))]

    def _fits(self, row: dict) -> bool:
        return all(row[c] is not None if values is None else row[c] in values for c, values in self.wanted)

    def read(self, partition: WarcFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # no files
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        rows: list[dict] = []
        held = 0
        with store.open_input_file(partition.path) as file:
            stream = io.BufferedReader(file, 1 << 20)
            while line := stream.readline():
                if not line.startswith(b"WARC/"):
                    continue
                headers = parse_headers(stream)
                length = int(headers["content-length"])
                end = stream.tell() + length
                row = {c: headers.get(h) for c, h in _HEADERS.items()}
                for c in ("record_id", "refers_to"):
                    row[c] = row[c] and row[c].strip("<>")
                if self._fits(row):
                    row |= {"payload_bytes": length, "payload": None}
                    if headers.get("content-type", "").startswith("application/http"):
                        stream.readline()
                        http = parse_headers(stream)
                        row["payload_bytes"] = int(http.get("content-length", end - stream.tell()))
                    if self.payload and row["record_type"] != "revisit":
                        row["payload"] = stream.read(end - stream.tell())
                        held += len(row["payload"])
                    rows.append(row)
                stream.seek(end)
                if held > _BATCH_BYTES or len(rows) >= 10_000:
                    yield pa.RecordBatch.from_pylist(rows, _ARROW)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ARROW)


_ARROW = pa.schema([*((c, pa.string()) for c in _HEADERS), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


class WarcSource(DataSource):
    """``spark.read.format("warc").load(path)``: one row per record of uncompressed archives."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{c} string" for c in _HEADERS) + ", payload_bytes long, payload binary"

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records under ``path``; turns on filter pushdown for Python data sources in the
    session, which the reader needs."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archives every page and lists the archive's records by page."""
    path = scratch_path(spark, "warc")
    write_warc(spark.read.parquet(f"{root}/pages.parquet"), path)

    def page(column: str) -> Column:
        return F.regexp_extract(column, r"(\d+)$", 1).try_cast("long")

    return read_warc(spark, path).select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"),
    )
