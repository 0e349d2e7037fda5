"""Table sinks and scans: append, whole-table replace, partition replace and the Silver merge.

Tables are directories in a Spark file format (Parquet by default; pass `fmt="delta"`
where Delta Lake is installed). Plain Parquet has no transaction log, so replacing a
table or a partition is done by writing the new data under a staging path first and
then switching directories with file-system renames: readers see the old data or
the new, never a half-written table. A writer stopped between two renames loses nothing:
`read_table` finds the old copy, and the next write first completes the switch
(`finish_replacement`). The replaced directory is kept beside the table
(`<path>.__replaced-<id>`) for rollback; pruning old copies is left to the operator
of the store. On object stores without atomic rename, use a transactional format.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import expressions as X
from ..functions import presets

# Directory name Spark gives the partition of null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Between a table's path and the tag of a replacement: its new data, and the data it replaced.
_STAGING, _REPLACED = ".__staging-", ".__replaced-"
# Begins the tag of a replacement of single partitions.
_PARTS = "parts-"

# ---------------------------------------------------------------- scratch space


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables: the session's checkpoint directory.

    On a local master with none configured, a fresh temporary folder is set as the
    checkpoint directory; on a cluster the setting is required.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for intermediate tables")
        found = tempfile.mkdtemp(prefix="skytally-")
        spark.sparkContext.setCheckpointDir(found)
    return str(found).rstrip("/")


def new_scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the scratch root for one run of one job."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


# ---------------------------------------------------------------- file system


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file or folder within one file system (creates the target's parent)."""
    _rename(spark, src, dst)


def set_modified(spark: SparkSession, path: str, millis: int) -> None:
    """Set a file's modification time, which file streams order by."""
    fs, p = _fs(spark, path)
    fs.setTimes(p, millis, millis)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the data files directly in a folder (no `_` or `.` files)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [
        str(st.getPath().toString())
        for st in fs.listStatus(p)
        if st.isFile() and not st.getPath().getName().startswith(("_", "."))
    ]


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def count_data_files(spark: SparkSession, path: str) -> int:
    fs, p = _fs(spark, path)
    it = fs.listFiles(p, True)
    n = 0
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            n += 1
    return n


# ---------------------------------------------------------------- writes and scans


def _writer(df: DataFrame, fmt: str, partition_by: Sequence[str] | None):
    """A writer for `df`, partitioned by `partition_by`.

    Partitioned writes are rebalanced on the partition columns first: rows of one
    partition meet in few tasks (few files per partition), and adaptive execution
    splits a partition too large for one task and merges small ones.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
        return df.write.format(fmt).partitionBy(*partition_by)
    return df.write.format(fmt)


def _open_replacements(spark: SparkSession, base: str) -> list[str]:
    """Tags of a table's replacements that have not ended: their staged and their replaced folder both exist."""
    above, _, name = base.rpartition("/")
    beside = list_dirs(spark, above or ("/" if base.startswith("/") else "."))
    replaced, staged = ({s.removeprefix(name + mark) for s in beside if s.startswith(name + mark)} for mark in (_REPLACED, _STAGING))
    return sorted(replaced & staged)


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Complete a replacement that stopped after old data moved aside and before the new took its place.

    Every write does this first. Staged data is always complete before anything moves.
    """
    base = path.rstrip("/")
    for tag in _open_replacements(spark, base):
        staging, kept = base + _STAGING + tag, base + _REPLACED + tag
        if tag.startswith(_PARTS):
            missing = set(list_dirs(spark, kept)) & set(list_dirs(spark, staging)) - set(list_dirs(spark, base))
            for name in sorted(missing):
                _rename(spark, f"{staging}/{name}", f"{base}/{name}")
        elif not path_exists(spark, base):
            _rename(spark, staging, base)


def stored_at(spark: SparkSession, path: str) -> str | None:
    """Folder to read a table from: its own or, while it is being replaced, the old copy; None if never written."""
    base = path.rstrip("/")
    if path_exists(spark, base):
        return base
    whole = [tag for tag in _open_replacements(spark, base) if not tag.startswith(_PARTS)]
    if whole:
        return base + _REPLACED + whole[-1]
    return base if path_exists(spark, base) else None


def table_append(df: DataFrame, path: str, *, fmt: str = "parquet", partition_by: Sequence[str] | None = None) -> None:
    """Append rows to a table, optionally partitioned; no key check."""
    finish_replacement(df.sparkSession, path)
    _writer(df, fmt, partition_by).mode("append").save(path)


def table_overwrite(
    df: DataFrame, path: str, *, fmt: str = "parquet", partition_by: Sequence[str] | None = None
) -> str | None:
    """Replace a whole table. Returns where the replaced copy was kept, if any.

    The new content is written completely under a staging path before anything
    moves, so a failed write leaves the old table untouched.
    """
    spark = df.sparkSession
    if fmt == "delta":
        _writer(df, fmt, partition_by).mode("overwrite").option("overwriteSchema", "true").save(path)
        return None
    finish_replacement(spark, path)
    tag = uuid.uuid4().hex[:12]
    staging = path.rstrip("/") + _STAGING + tag
    _writer(df, fmt, partition_by).mode("errorifexists").save(staging)
    kept = None
    if path_exists(spark, path):
        kept = path.rstrip("/") + _REPLACED + tag
        _rename(spark, path, kept)
    _rename(spark, staging, path)
    return kept


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_col: str,
    values: Sequence,
    *,
    fmt: str = "parquet",
    placed: bool = False,
) -> None:
    """Replace exactly the given partitions of a table with the rows of `df` for them.

    Partitions outside `values` are untouched; a listed partition without new rows
    ends up empty. Rows of `df` outside `values` are rejected (checked on the staged
    folders, so no extra pass over the data). `placed` rows are written by the tasks
    that hold them; others are first brought together by partition.
    """
    spark = df.sparkSession
    wanted = {str(v) for v in values if v is not None}
    names = {f"{partition_col}={v}" for v in wanted}
    if any(v is None for v in values):
        names.add(f"{partition_col}={NULL_PARTITION}")
    finish_replacement(spark, path)
    tag = _PARTS + uuid.uuid4().hex[:12]
    base = path.rstrip("/")
    staging = base + _STAGING + tag
    writer = df.write.format(fmt).partitionBy(partition_col) if placed else _writer(df, fmt, [partition_col])
    writer.mode("errorifexists").save(staging)
    staged = set(list_dirs(spark, staging))
    stray = sorted(staged - names)
    if stray:
        raise ValueError(f"rows outside the partitions being replaced: {stray[:5]}")
    current = set(list_dirs(spark, base))
    kept = base + _REPLACED + tag
    for name in sorted(names):
        if name in current:
            _rename(spark, f"{base}/{name}", f"{kept}/{name}")
        if name in staged:
            _rename(spark, f"{staging}/{name}", f"{base}/{name}")
    fs, emptied = _fs(spark, staging)
    fs.delete(emptied, True)


def on_days(days: Sequence, column: str = presets.SILVER_PARTITION) -> Column:
    """Rows of the given partitions, None being the one of null values."""
    dated = [d for d in days if d is not None]
    found = F.coalesce(F.col(column).isin(*dated), F.lit(False)) if dated else F.lit(False)
    return found | F.col(column).isNull() if None in days else found


def read_table(spark: SparkSession, path: str, schema: T.StructType, *, fmt: str = "parquet") -> DataFrame:
    """Read a table with its declared schema; a table not written yet reads as empty."""
    cols = [f.name for f in schema.fields]
    found = stored_at(spark, path)
    if found is None:
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).schema(schema).load(found).select(*cols)


def read_silver(spark: SparkSession, path: str, *, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, presets.SILVER_SCHEMA, fmt=fmt)


def read_gold(spark: SparkSession, path: str, *, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, presets.GOLD_SCHEMA, fmt=fmt)


def write_silver(df: DataFrame, path: str, *, fmt: str = "parquet", mode: str = "append") -> None:
    """Write Silver rows partitioned by ingestion_date (append, or replace the whole table)."""
    rows = df.select(*presets.SILVER_COLUMNS)
    if mode == "append":
        table_append(rows, path, fmt=fmt, partition_by=[presets.SILVER_PARTITION])
    elif mode == "overwrite":
        table_overwrite(rows, path, fmt=fmt, partition_by=[presets.SILVER_PARTITION])
    else:
        raise ValueError(mode)


def write_gold(df: DataFrame, path: str, *, fmt: str = "parquet") -> None:
    """Replace the Gold table (partitioned by ingestion_date) as a whole."""
    table_overwrite(df.select(*presets.GOLD_COLUMNS), path, fmt=fmt, partition_by=["ingestion_date"])


# ---------------------------------------------------------------- merge


def partition_values(rows: DataFrame, column: str = presets.SILVER_PARTITION) -> list:
    """The distinct values of a partition column, in order, None last. One value per partition is collected."""
    found = [r[0] for r in rows.select(column).distinct().collect()]
    return sorted(found, key=lambda v: (v is None, v))


def taken_near(batch: DataFrame) -> Column:
    """Marks the stored rows that can share a reading key with the batch.

    Equal keys have equal times, so only stored rows taken on the batch's UTC days need
    reading, whatever partition they are filed under; Parquet statistics skip the rest. Rows
    without a time count only if the batch has some. One value per day is collected.
    """
    days = {r[0] for r in batch.select(X.utc_date("ingested_at").alias("d")).distinct().collect()}
    near = F.col("ingested_at").isNull() if None in days else F.lit(False)
    day_micros = 86_400_000_000
    starts = sorted((d - _dt.date(1970, 1, 1)).days for d in days if d is not None)
    for start in [d for d in starts if d - 1 not in starts]:
        end = start
        while end in starts:
            end += 1
        low, high = (F.timestamp_micros(F.lit(d * day_micros)) for d in (start, end))
        near = near | ((F.col("ingested_at") >= low) & (F.col("ingested_at") < high))
    return near


def new_readings(
    batch: DataFrame,
    target: DataFrame | None,
    keys: Sequence[str] = presets.READING_KEY,
    *,
    prune: bool = True,
) -> DataFrame:
    """Batch rows whose key (null-safe, text exact, time as an instant) the target lacks."""
    if target is None:
        return batch
    existing = (target.where(taken_near(batch)) if prune else target).select(*keys)
    # Stored copies of one key collapse map-side, so a heavily repeated key costs one row.
    existing = existing.distinct()
    cond = X.null_safe_join_condition(batch, existing, keys)
    return batch.join(existing, cond, "left_anti")


def silver_merge(
    batch: DataFrame,
    silver_path: str,
    *,
    fmt: str = "parquet",
    keys: Sequence[str] = presets.READING_KEY,
    prune: bool = True,
    materialized: bool = False,
) -> DataFrame:
    """Insert-only merge of a batch of Silver rows into the Silver table on the reading key.

    Stored rows are never changed or removed; where the table holds a key its values
    win. Merging the same batch again inserts nothing. Works when the table does not
    exist yet. Assumes one writer at a time. Returns the inserted rows (materialized in
    the checkpoint directory, so later use does not re-read the grown table).
    """
    spark = batch.sparkSession
    scratch_root(spark)
    finish_replacement(spark, silver_path)
    # The batch is read twice (its days, then the anti-join): materialize it once,
    # unless the caller already did (`materialized`).
    rows = batch.select(*presets.SILVER_COLUMNS)
    if not materialized:
        rows = rows.checkpoint(eager=True)
    target = read_silver(spark, silver_path, fmt=fmt) if path_exists(spark, silver_path) else None
    inserted = new_readings(rows, target, keys, prune=prune).checkpoint(eager=True)
    write_silver(inserted, silver_path, fmt=fmt, mode="append")
    return inserted
