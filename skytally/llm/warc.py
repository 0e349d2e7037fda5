"""Web archives: pages written as WARC records, archives brought to one gzip member per record, records read by index.

Spark writes each archive as a single gzip stream, as many crawlers do. No record in it can be read without all
those before it. `normalise` inflates such a stream once and gives every record a member of its own.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm.frames import settle
from skytally.sources.tables import new_scratch_dir

_BREAK = "\r\n"
#: Ends a record's head, and the record.
_END = b"\r\n\r\n"
#: Bytes read from an archive at once, and bytes of payload handed on at once.
CHUNK = 1 << 20
BATCH_BYTES = 8 << 20
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Values of the 5-bit digits as SQL's conv() and as RFC 4648 write them.
_CONV, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

INDEX = "archive string, offset long, length long, type string, record_id string, uri string, payload_digest string, refers_to string"


def payload_digest(payload: Column) -> Column:
    """Base32 of the SHA-1 of some bytes, as WARC headers hold it."""
    digits = F.upper(F.sha1(payload))
    parts = (F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5))
    return F.translate(F.concat(*parts), _CONV, _BASE32)


def record_id(own_id: Column) -> Column:
    return F.concat(F.lit("urn:page:"), F.coalesce(own_id.cast("string"), F.lit("")))


def id_of(record: Column) -> Column:
    """The id in a record's name."""
    return F.regexp_extract(record, r"^urn:page:(-?\d+)$", 1).try_cast("long")


def _head(first: str, fields: list[tuple[str, Column]]) -> Column:
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(_BREAK)) for name, value in fields]
    return F.concat(F.lit(first + _BREAK), *lines, F.lit(_BREAK))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", *, least_bytes: int = 0) -> None:
    """Write a record per page into gzipped archives, equal payloads once.

    Of pages with equal payloads of `least_bytes` or more, the one with the largest id is a response and
    the others revisit it, without a payload; all other pages are responses. A null payload is empty, a
    null id is less than all others, and a repeated id is written as often as it occurs. Spaces and
    control characters in an address are escaped. Only ids and digests are grouped, so a payload that
    a third of all pages share gathers nowhere.
    """
    text = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), text.alias("text"))
    whole = F.sha2("text", 256)
    keys = rows.filter(F.octet_length("text") >= least_bytes).select("id", whole.alias("whole"))
    shared = keys.groupBy("whole").agg(F.max("id").alias("kept"), F.count(F.lit(1)).alias("n")).filter("n > 1 and kept is not null")
    again = keys.join(shared, "whole").filter("id is null or id < kept").select(F.col("id").alias("_id"), F.col("whole").alias("_whole"), "kept").distinct()
    # Written first, so that Spark knows its size: where few pages repeat, the payloads need no shuffle.
    path = new_scratch_dir(pages.sparkSession, "revisits")
    again.write.parquet(path)
    again = pages.sparkSession.read.schema(again.schema).parquet(path)
    found = rows.withColumn("whole", whole).join(again, F.col("id").eqNullSafe(F.col("_id")) & (F.col("whole") == F.col("_whole")), "left")

    size = F.octet_length("text")
    http = _head("HTTP/1.1 200 OK", [("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", size)])
    named = [
        ("WARC-Record-ID", F.concat(F.lit("<"), record_id(F.col("id")), F.lit(">"))),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7f]", "%20")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), payload_digest(F.col("text").cast("binary")))),
    ]
    response = F.concat(
        _head("WARC/1.1", [("WARC-Type", F.lit("response")), *named, ("Content-Type", F.lit("application/http;msgtype=response")), ("Content-Length", F.octet_length(http) + size)]),
        http, "text",
    )
    refers = ("WARC-Refers-To", F.concat(F.lit("<"), record_id(F.col("kept")), F.lit(">")))
    revisit = _head("WARC/1.1", [("WARC-Type", F.lit("revisit")), *named, ("WARC-Profile", F.lit(_SAME_PAYLOAD)), refers, ("Content-Length", F.lit(0))])
    records = found.select(F.when(F.col("kept").isNull(), response).otherwise(revisit).alias("value"))
    records.write.option("compression", "gzip").option("lineSep", _END.decode()).text(folder)


class Stream:
    """The inflated bytes of a gzip file of one or more members, read once from start to end."""

    def __init__(self, file, name: str):
        self.file, self.name, self.held = file, name, bytearray()
        self.member = zlib.decompressobj(31)
        self.begun = False

    def _more(self) -> bool:
        if self.member.eof:
            raw, self.member, self.begun = self.member.unused_data, zlib.decompressobj(31), False
        else:
            raw = b""
        raw = self.member.unconsumed_tail or raw or self.file.read(CHUNK)
        if not raw:
            if self.begun:
                raise ValueError(f"{self.name} ends within a gzip member")
            return False
        self.begun = True
        self.held += self.member.decompress(raw, 4 * CHUNK)
        return True

    def head(self) -> bytes | None:
        """Up to and with the next empty line; None at the end."""
        start = 0
        while (at := self.held.find(_END, start)) < 0:
            start = max(0, len(self.held) - 3)
            if not self._more():
                if self.held.strip():
                    raise ValueError(f"{self.name} ends within a record")
                return None
        return self._take(at + 4)

    def _take(self, size: int) -> bytes:
        part = bytes(self.held[:size])
        del self.held[:size]
        return part

    def body(self, size: int) -> Iterator[bytes]:
        """The next bytes, in parts."""
        while size:
            if not self.held and not self._more():
                raise ValueError(f"{self.name} ends within a record")
            part = self._take(min(size, len(self.held)))
            size -= len(part)
            yield part


def header_fields(head: bytes) -> dict[str, str]:
    """Fields of a head by lower-case name."""
    lines = head.decode("utf-8", "replace").split(_BREAK)[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}


def members(source, target, name: str, level: int) -> Iterator[dict]:
    """Copy each record of an archive as a gzip member of its own; yields its entry in the index."""
    stream = Stream(source, name)
    while (head := stream.head()) is not None:
        fields = header_fields(head := head.lstrip(b"\r\n"))
        if not head.startswith(b"WARC/") or not fields.get("content-length", "").isdigit():
            raise ValueError(f"{name} holds something else than WARC records")
        offset, member = target.tell(), zlib.compressobj(level, zlib.DEFLATED, 31)
        target.write(member.compress(head))
        for part in stream.body(int(fields["content-length"])):
            target.write(member.compress(part))
        target.write(member.compress(b"".join(stream.body(len(_END)))) + member.flush())
        yield {
            "archive": name, "offset": offset, "length": target.tell() - offset, "type": fields.get("warc-type"),
            "record_id": fields.get("warc-record-id", "").strip("<>"), "uri": fields.get("warc-target-uri"),
            "payload_digest": fields.get("warc-payload-digest"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        }


def _rewritten(target: str, level: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both files of an archive get their names when complete, so a task that is run again replaces equal files."""
    store, folder = FileSystem.from_uri(target)
    for path in (p for batch in batches for p in batch.column("path").to_pylist()):
        name = path.rpartition("/")[2].removesuffix(".gz").removesuffix(".txt").removesuffix(".warc") + ".warc.gz"
        archive, index = (f"{folder}/_{uuid.uuid4().hex}" for _ in range(2))
        source_store, source = FileSystem.from_uri(path)
        count = 0
        with source_store.open_input_stream(source, compression=None) as read, store.open_output_stream(archive, compression=None) as write:
            with store.open_output_stream(index, compression=None) as entries:
                for entry in members(read, write, name, level):
                    entries.write(json.dumps(entry).encode() + b"\n")
                    count += 1
        store.move(archive, f"{folder}/{name}")
        store.move(index, f"{folder}/{name}.index.json")
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([count])], names=["archive", "records"])


def normalise(spark: SparkSession, source: str, target: str, *, level: int = 6) -> DataFrame:
    """Give every record of the gzipped archives in `source` its own member; returns the index of the new ones.

    Each archive is inflated once, as a stream, and written to `target` under its name with `.index.json`
    beside it, the place of each record in JSON lines. Archives that have such members already stay as
    they are in content. One that is cut off or holds anything else stops the job. Tasks open both
    folders themselves, so they must be shared and of a kind that Arrow reads (local, HDFS, S3 and others).
    """
    store, folder = FileSystem.from_uri(target)
    store.create_dir(folder)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    settle(files.mapInArrow(partial(_rewritten, target, level), "archive string, records long"))
    return read_index(spark, target)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each record of the archives in a folder lies, and what its head says."""
    return spark.read.schema(INDEX).option("pathGlobFilter", "*.index.json").json(folder)


def _payload(record: bytes) -> bytes | None:
    head, _, rest = record.partition(_END)
    fields = header_fields(head)
    if fields.get("warc-type") == "revisit":
        return None
    block = rest[: int(fields["content-length"])]
    return block.partition(_END)[2] if fields.get("content-type", "").startswith("application/http") else block


def _read(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    store, root = FileSystem.from_uri(folder)
    for batch in batches:
        for archive, rows in groupby(range(batch.num_rows), key=batch.column("archive").to_pylist().__getitem__):
            with store.open_input_file(f"{root}/{archive}") as file:
                taken, found, held = [], [], 0
                for row in rows:
                    member = file.read_at(batch.column("length")[row].as_py(), batch.column("offset")[row].as_py())
                    found.append(_payload(zlib.decompress(member, 31)))
                    taken.append(row)
                    held += len(found[-1] or b"")
                    if held > BATCH_BYTES:
                        yield _with_payloads(batch, taken, found)
                        taken, found, held = [], [], 0
                if taken:
                    yield _with_payloads(batch, taken, found)


def _with_payloads(batch: pa.RecordBatch, rows: list[int], payloads: list[bytes | None]) -> pa.RecordBatch:
    kept = batch.take(pa.array(rows))
    return pa.RecordBatch.from_arrays([*kept.columns, pa.array(payloads, pa.binary())], names=[*batch.schema.names, "payload"])


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records of an index with their `payload` bytes, null for revisits. Each is read by its place alone."""
    return index.mapInArrow(partial(_read, folder), f"{INDEX}, payload binary")
