"""Exact deduplication of texts by grace hashing, comparing complete content."""

from __future__ import annotations

import hashlib
import struct
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import ExitStack

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of distinct content that one hash table may hold before its bucket is split again.
TABLE_BYTES = 64 << 20
#: Spill files per split.
FANOUT = 16

Record = tuple[bytes, int | None, int]
_HEAD = struct.Struct("<q?qq")


def _digest(content: bytes) -> bytes:
    return hashlib.sha256(content).digest()


def _add(table: dict[bytes, list], content: bytes, row_id: int | None, count: int) -> int:
    """Merge a record into the table; returns the bytes by which its distinct content grew."""
    found = table.get(content)
    if found is None:
        table[content] = [row_id, count]
        return len(content) + 200
    if row_id is not None and (found[0] is None or row_id > found[0]):
        found[0] = row_id
    found[1] += count
    return 0


def _read(file) -> Iterator[Record]:
    file.seek(0)
    while head := file.read(_HEAD.size):
        row_id, known, count, size = _HEAD.unpack(head)
        yield file.read(size), row_id if known else None, count


def grace_groups(records: Iterable[Record], table_bytes: int = TABLE_BYTES, depth: int = 0) -> Iterator[Record]:
    """One (content, largest id, count) per distinct content of `records`.

    Records go into an open-addressing table (a dict, which compares complete keys). When its
    content outgrows `table_bytes`, the table and the rest of the records are dealt by a hash
    seeded with the depth into spill files, and each file is solved alike. A single content always
    fits, however often it repeats, so the recursion ends.
    """
    table: dict[bytes, list] = {}
    held = 0
    records = iter(records)
    for record in records:
        held += _add(table, *record)
        if held > table_bytes and len(table) > 1:
            break
    else:
        yield from ((content, row_id, count) for content, (row_id, count) in table.items())
        return
    seed = struct.pack("<q", depth)
    with ExitStack() as stack:
        files = [stack.enter_context(tempfile.TemporaryFile()) for _ in range(FANOUT)]

        def spill(content: bytes, row_id: int | None, count: int) -> None:
            file = files[hashlib.blake2b(content, digest_size=2, key=seed).digest()[0] % FANOUT]
            file.write(_HEAD.pack(row_id or 0, row_id is not None, count, len(content)))
            file.write(content)

        while table:
            content, (row_id, count) = table.popitem()
            spill(content, row_id, count)
        for record in records:
            spill(*record)
        for file in files:
            yield from grace_groups(_read(file), table_bytes, depth + 1)
            file.truncate(0)


def _normalised(batch: pa.RecordBatch) -> pa.Array:
    """Content as bytes, with A-Z lower-cased and null as empty."""
    return pc.fill_null(pc.ascii_lower(batch.column("text")), "").cast(pa.binary())


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Group rows whose texts are equal after lower-casing A-Z; the row with the largest id stays.

    Returns one row per input row: `<id_col>`, `keep_id` (id that stays), `group_size` (rows with
    that text), `kept` and `text_sha256` (hex digest of the normalised text). Null texts count as
    empty and form one group. Rows repeated with the same id are all kept or all dropped. A row
    without an id never beats one that has one.

    Each scan task first merges the repeats that it sees, so a text held by a third of all rows
    reaches the shuffle once per task. Every distinct content then meets its equals in one task,
    which groups by grace hashing. Rows learn their group by the digest; should two contents ever
    share one, the job stops instead of merging them.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_digest(x.as_buffer()) for x in _normalised(batch)]
            yield pa.record_batch([batch.column("id"), pa.array(found, pa.binary())], ["id", "digest"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[bytes, list] = {}
        held = 0
        for batch in batches:
            for content, row_id in zip(_normalised(batch).to_pylist(), batch.column("id").to_pylist(), strict=True):
                held += _add(table, content, row_id, 1)
                if held > table_bytes // 4:
                    yield _records(table)
                    table, held = {}, 0
        if table:
            yield _records(table)

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (
            record
            for batch in batches
            for record in zip(*(batch.column(c).to_pylist() for c in ("content", "id", "n")), strict=True)
        )
        found: list[tuple] = []
        for content, row_id, count in grace_groups(stream, table_bytes):
            found.append((_digest(content), row_id, count))
            if len(found) == 50_000:
                yield _groups(found)
                found = []
        if found:
            yield _groups(found)

    groups = (
        rows.mapInArrow(merged, "bucket long, content binary, id long, n long")
        .repartition("bucket")
        .mapInArrow(solved, "digest binary, keep_id long, group_size long")
        .groupBy("digest")
        .agg(F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"), F.count(F.lit(1)).alias("contents"))
        .withColumn(
            "group_size",
            F.when(F.col("contents") == 1, F.col("group_size")).otherwise(
                F.raise_error(F.lit("two different texts share a SHA-256 digest")).cast("long")
            ),
        )
    )
    return (
        rows.mapInArrow(digests, "id long, digest binary")
        .join(groups, "digest", "left")
        .select(
            F.col("id").alias(id_col),
            "keep_id",
            "group_size",
            F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def _records(table: dict[bytes, list]) -> pa.RecordBatch:
    buckets = [int.from_bytes(hashlib.blake2b(x, digest_size=8).digest(), "little", signed=True) for x in table]
    ids, counts = zip(*table.values(), strict=True)
    return pa.record_batch(
        [pa.array(buckets, pa.int64()), pa.array(table, pa.binary()), pa.array(ids, pa.int64()), pa.array(counts, pa.int64())],
        ["bucket", "content", "id", "n"],
    )


def _groups(found: list[tuple]) -> pa.RecordBatch:
    digests, ids, counts = zip(*found, strict=True)
    return pa.record_batch(
        [pa.array(digests, pa.binary()), pa.array(ids, pa.int64()), pa.array(counts, pa.int64())],
        ["digest", "keep_id", "group_size"],
    )
