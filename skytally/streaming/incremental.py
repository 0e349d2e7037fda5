"""The hourly refresh as a stream over newly landed lines.

The source is the landing zone read with its fixed schema; each micro-batch goes
through `foreachBatch`:

1. the batch's lines become Silver rows (flatten, clean, earliest copy per key);
2. rows whose key Silver lacks are appended (insert-only, null-safe anti-join);
3. the Gold groups the batch touches are recomputed and their days rewritten;
4. optionally the quality report over all of Silver is stored under the batch id.

Every step is idempotent, so a batch that was interrupted before its commit and
is run again from the checkpoint inserts nothing twice. No streaming state is kept
beyond the checkpoint's offset and commit logs: deduplicating with a watermark would
drop late readings, and the batch job must give the same Silver. Survivors are the
earliest landed copies as long as files are processed in landing order, which the
file source does (oldest modification time first).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import expressions as X
from ..functions import presets
from ..operators import diagnostics as D
from ..operators import quality as Q
from ..operators import refine as R
from ..operators import summarize as S
from ..plans import batch as B
from ..sources import tables as TB
from . import day_totals

BatchFunction = Callable[[DataFrame, int], None]


def landing_stream(spark: SparkSession, landing_dir: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landing-lines files of a folder with the fixed landing schema, oldest first."""
    reader = spark.readStream.schema(presets.LANDING_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


@dataclass
class IncrementalRefresh:
    """Per-batch merge of landed lines into Silver, with Gold and quality reports kept current.

    Reports judge freshness at `as_of` or, without it, when the batch is processed.
    """

    silver_path: str
    gold_path: str
    fmt: str = "parquet"
    rules: Q.RuleSet | None = None
    reports_path: str | None = None
    as_of: str | None = None
    refresh_gold: bool = True

    def start_tables(self, spark: SparkSession, stored_silver: DataFrame | None = None) -> None:
        """Start Silver from stored rows (if given) and Gold from that Silver."""
        if stored_silver is not None:
            B.seed_silver(stored_silver, self.silver_path, fmt=self.fmt)
        if self.refresh_gold:
            TB.write_gold(S.gold_daily(TB.read_silver(spark, self.silver_path, fmt=self.fmt)), self.gold_path, fmt=self.fmt)

    def merge(self, batch: DataFrame) -> DataFrame:
        """Steps 1 and 2: the batch's Silver rows, and the ones inserted."""
        rows = R.silver_rows(batch).checkpoint(eager=True)
        TB.silver_merge(rows, self.silver_path, fmt=self.fmt, materialized=True)
        return rows

    def refresh(self, rows: DataFrame) -> None:
        """Step 3: recompute the Gold groups of all the batch's rows.

        Using the batch's rows, not only the inserted ones, keeps a redone batch
        correct: its inserts may have happened in the interrupted attempt.
        """
        if self.refresh_gold:
            B.refresh_gold_days(rows.sparkSession, rows, self.silver_path, self.gold_path, fmt=self.fmt)

    def report(self, spark: SparkSession, batch_id: int) -> None:
        """Step 4: the report over all of Silver, stored under the batch id (replaced on redo).

        Only the days changed since the last report are read; the totals of the others lie beside the reports.
        """
        if self.rules is None or self.reports_path is None:
            return
        TB.finish_replacement(spark, self.reports_path)
        silver = TB.read_silver(spark, self.silver_path, fmt=self.fmt)
        totals = self.reports_path.rstrip("/") + "-day-totals"
        rep = day_totals.quality_report(silver, self.rules, self.as_of or _now(), totals, fmt=self.fmt)
        rows = rep.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "*")
        TB.replace_partitions(rows, self.reports_path, "batch_id", [batch_id], fmt=self.fmt)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        TB.scratch_root(spark)
        rows = self.merge(batch)
        self.refresh(rows)
        self.report(spark, batch_id)

    def start(
        self,
        stream: DataFrame,
        checkpoint_dir: str,
        *,
        available_now: bool = True,
        processing_time: str | None = None,
    ) -> StreamingQuery:
        """Start the query; `available_now` drains what has landed, else runs every `processing_time`."""
        writer = stream.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", checkpoint_dir
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()


def run_available(
    spark: SparkSession,
    process_batch: BatchFunction,
    landing_dir: str,
    checkpoint_dir: str,
    *,
    max_files_per_trigger: int | None = 1,
) -> None:
    """Process everything landed since the checkpoint, batch by batch, and stop."""
    stream = landing_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger)
    q = stream.writeStream.foreachBatch(process_batch).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def latest_report(spark: SparkSession, reports_path: str, *, fmt: str = "parquet") -> DataFrame:
    """The report stored for the highest batch id."""
    reps = spark.read.format(fmt).load(reports_path)
    last = reps.agg(F.max("batch_id")).first()[0]
    return reps.where(F.col("batch_id") == last).select(*(f.name for f in Q.REPORT_SCHEMA.fields))


# ---------------------------------------------------------------- gaps as a stream


@dataclass
class StreamingGaps:
    """Reading gaps kept current from a stream: per-hour first/last reading times per city.

    The bucket table is the only state. Each batch combines its buckets with the stored
    ones by min/max and rewrites just the days it touched; min and max are idempotent,
    so redoing a batch changes nothing. Late lines fill or split gaps as they arrive.
    """

    buckets_path: str
    fmt: str = "parquet"
    bucket_minutes: int = 60

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        TB.scratch_root(spark)
        # Days left half replaced by a stopped batch must be whole again before their buckets are read.
        TB.finish_replacement(spark, self.buckets_path)
        readings = R.silver_clean(R.silver_flatten(batch))
        new = D.reading_buckets(readings, self.bucket_minutes).withColumn("day", X.utc_date("first_at")).checkpoint(
            eager=True
        )
        days = sorted({r[0] for r in new.select("day").distinct().collect()})
        if not days:
            return
        schema = "city string, bucket bigint, first_at timestamp, last_at timestamp, day date"
        old = (
            spark.read.format(self.fmt).schema(schema).load(self.buckets_path).where(F.col("day").isin(*days))
            if TB.path_exists(spark, self.buckets_path)
            else spark.createDataFrame([], schema)
        )
        combined = (
            old.unionByName(new)
            .groupBy("city", "bucket", "day")
            .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        )
        TB.replace_partitions(combined, self.buckets_path, "day", days, fmt=self.fmt)

    def gaps(self, spark: SparkSession, limit_minutes: float = presets.FRESHNESS_LIMIT_MINUTES) -> DataFrame:
        buckets = spark.read.format(self.fmt).schema(
            "city string, bucket bigint, first_at timestamp, last_at timestamp, day date"
        ).load(self.buckets_path)
        return D.gaps_from_buckets(buckets, limit_minutes)
