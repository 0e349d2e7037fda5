"""One runnable job per streaming query: `job(spark, tables_dir)` replays the landing table as a stream."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from ..functions import presets
from ..operators import quality as Q
from ..plans import batch as B
from ..plans import jobs as J
from ..sources import tables as TB
from . import incremental as INC
from .live import LiveConditions
from .replay import files_per_slice, lay_out_landing


def _replay(spark: SparkSession, lines: DataFrame, process_batch: INC.BatchFunction, zone: str, checkpoint: str) -> None:
    """Land all lines as files and stream them, about one slice of landing time a batch."""
    slices = lay_out_landing(spark, lines, zone)
    INC.run_available(spark, process_batch, zone, checkpoint, max_files_per_trigger=files_per_slice(spark, zone, slices))


def _setup(spark: SparkSession, tables_dir: str, **settings) -> tuple[B.TablePaths, INC.IncrementalRefresh, DataFrame, str]:
    paths = B.TablePaths.fresh(spark)
    refresh = INC.IncrementalRefresh(paths.silver, paths.gold, **settings)
    refresh.start_tables(spark, J.table(spark, tables_dir, "silver_history").select(*presets.SILVER_COLUMNS))
    return paths, refresh, J.table(spark, tables_dir, "bronze_lines"), f"{paths.landing}/_checkpoint"


def incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold after the landed lines were merged batch by batch."""
    paths, refresh, lines, checkpoint = _setup(spark, tables_dir)
    _replay(spark, lines, refresh.process_batch, paths.landing + "/zone", checkpoint)
    return TB.read_gold(spark, paths.gold)


_STOPPED = "stopped on purpose inside batch"


def run_with_restarts(spark: SparkSession, tables_dir: str) -> tuple[B.TablePaths, INC.IncrementalRefresh]:
    """Stop once what landed up to the anchor is committed, fail inside a later batch, and restart twice."""
    paths, refresh, lines, checkpoint = _setup(spark, tables_dir)
    zone = paths.landing + "/zone"
    first = lay_out_landing(spark, lines, zone, upto=-1)
    INC.run_available(spark, refresh.process_batch, zone, checkpoint, max_files_per_trigger=files_per_slice(spark, zone, first))
    second = lay_out_landing(spark, lines, zone, after=max(first), upto=max(first) + 3)
    begun = []

    def failing(batch: DataFrame, batch_id: int) -> None:
        begun.append(batch_id)
        if len(begun) == 2:
            refresh.merge(batch)
            raise RuntimeError(f"{_STOPPED} {batch_id}")
        refresh.process_batch(batch, batch_id)

    try:
        INC.run_available(spark, failing, zone, checkpoint, max_files_per_trigger=files_per_slice(spark, zone, second))
    except StreamingQueryException as stop:
        if _STOPPED not in str(stop):
            raise
    rest = second + lay_out_landing(spark, lines, zone, after=max(first + second))
    INC.run_available(spark, refresh.process_batch, zone, checkpoint, max_files_per_trigger=files_per_slice(spark, zone, rest))
    return paths, refresh


def incremental_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold after a refresh that was stopped and restarted from its checkpoint."""
    paths, _ = run_with_restarts(spark, tables_dir)
    return TB.read_gold(spark, paths.gold)


def streaming_silver_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver after the landed lines were merged batch by batch."""
    paths, refresh, lines, checkpoint = _setup(spark, tables_dir, refresh_gold=False)
    _replay(spark, lines, refresh.process_batch, paths.landing + "/zone", checkpoint)
    return TB.read_silver(spark, paths.silver)


def streaming_quality_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last of the quality reports stored after each batch."""
    rules = Q.RuleSet.from_table(J.table(spark, tables_dir, "check_rules"), "silver_default")
    paths, refresh, lines, checkpoint = _setup(spark, tables_dir, refresh_gold=False, rules=rules, as_of=J.RUN_CLOCK)
    refresh.reports_path = paths.reports
    _replay(spark, lines, refresh.process_batch, paths.landing + "/zone", checkpoint)
    return INC.latest_report(spark, paths.reports)


def reading_gaps_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading gaps maintained from a stream of landed lines, read back at the end."""
    root = TB.new_scratch_dir(spark, "gaps")
    gaps = INC.StreamingGaps(f"{root}/buckets")
    _replay(spark, J.table(spark, tables_dir, "bronze_lines"), gaps.process_batch, f"{root}/zone", f"{root}/_checkpoint")
    return gaps.gaps(spark)


def live_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's latest reading, served from a stream of landed lines."""
    root = TB.new_scratch_dir(spark, "live")
    live = LiveConditions(f"{root}/served")
    _replay(spark, J.table(spark, tables_dir, "bronze_lines"), live.process_batch, f"{root}/zone", f"{root}/_checkpoint")
    return live.conditions(spark)
