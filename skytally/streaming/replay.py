"""Replaying a landing table as files that arrive over time, so that a stream reads it in landing order."""

from __future__ import annotations

import math
import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..functions import presets
from ..sources import tables as TB

#: Days of landing time per slice; a file never spans two slices.
SLICE_DAYS = 14
#: Lines that a task and a file hold, about.
LINES_PER_FILE = 20_000
#: Slices start at this instant.
ANCHOR = "2025-11-15T00:00:00Z"
#: Keeps the numbers of slices before the anchor positive in file names and times.
_SHIFT = 10_000


def slice_number() -> Column:
    """Number of the slice in which a line landed; the first one after the anchor is 0."""
    width = F.lit(SLICE_DAYS * X.MICROS_PER_DAY)
    return F.floor((F.unix_micros("landed_at") - F.unix_micros(X.instant_literal(ANCHOR))) / width)


def lay_out_landing(spark: SparkSession, lines: DataFrame, zone: str, *, upto: int | None = None, after: int | None = None) -> list[int]:
    """Land the slices in (after, upto] as files, oldest first; returns the slices written.

    One Spark job writes every wanted slice, as one file per range of landing time; the files are
    then moved into the zone with increasing modification times, the order in which streams read them.
    """
    sliced = lines.select(*(f.name for f in presets.LANDING_LINES_SCHEMA.fields), slice_number().alias("_slice"))
    if after is not None:
        sliced = sliced.where(F.col("_slice") > after)
    if upto is not None:
        sliced = sliced.where(F.col("_slice") <= upto)
    order = ("_slice", "landed_at", "line_id")
    staged = f"{zone}.tmp-{uuid.uuid4().hex[:8]}"
    files = max(1, math.ceil(sliced.count() / LINES_PER_FILE))
    sliced.repartitionByRange(files, *order).sortWithinPartitions(*order).write.partitionBy("_slice").parquet(staged)
    written = sorted(int(d.split("=", 1)[1]) for d in TB.list_dirs(spark, staged) if d.startswith("_slice="))
    for number in written:
        parts = sorted(f for f in TB.list_files(spark, f"{staged}/_slice={number}") if f.rpartition("/")[2].startswith("part-"))
        for i, part in enumerate(parts):
            target = f"{zone}/slice-{number + _SHIFT:06d}-{i:03d}.parquet"
            TB.move(spark, part, target)
            TB.set_modified(spark, target, (1_700_000_000 + (number + _SHIFT) * 10) * 1000 + i)
    return written


def files_per_slice(spark: SparkSession, zone: str, slices: Collection[int]) -> int:
    """Files that these slices of a zone have on average, rounded up: what a stream should take at once.

    So the number of batches follows the time replayed and not the number of lines, and the files of a
    batch are parsed side by side.
    """
    names = tuple(f"slice-{number + _SHIFT:06d}-" for number in slices)
    files = sum(f.rpartition("/")[2].startswith(names) for f in TB.list_files(spark, zone))
    return max(1, math.ceil(files / max(1, len(slices))))
