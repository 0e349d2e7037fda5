"""One runnable job per named query: `job(spark, tables_dir) -> DataFrame`.

`tables_dir` is a folder holding the input tables as `<name>.parquet`: the landing
lines (`bronze_lines`), the stored Silver (`silver_history`), recorded HTTP exchanges
(`api_responses`), the location list (`locations`), offline recordings (`recordings`)
and the rule table (`check_rules`). Jobs that write tables do so under a fresh folder
in the session's checkpoint directory and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import presets
from ..operators import diagnostics as D
from ..operators import episodes, over_time
from ..operators import quality as Q
from ..operators import refine as R
from ..operators import summarize as S
from ..sources import api as A
from ..sources import landing as L
from ..sources import locations as LOC
from ..sources import recordings as REC
from ..sources import tables as TB
from . import batch as B
from . import conforming, corrections, publishing, vetted

# The clock used where a run's time must be fixed.
RUN_CLOCK = "2026-01-01T00:00:00Z"
RUN_CLOCK_TEXT = "2026-01-01T00:00:00+00:00"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _landing(tables_dir: str) -> str:
    """Location of the landing-lines table."""
    return f"{tables_dir.rstrip('/')}/bronze_lines.parquet"


def _lines(spark, d):
    return table(spark, d, "bronze_lines").select(*(f.name for f in presets.LANDING_LINES_SCHEMA.fields))


def _silver(spark, d):
    return table(spark, d, "silver_history").select(*presets.SILVER_COLUMNS)


def _rules(spark, d) -> list[Q.Rule]:
    return [r for rs in Q.RuleSet.all_from_table(table(spark, d, "check_rules")) for r in rs.rules]


def _rule_set(spark, d, name: str) -> Q.RuleSet:
    return Q.RuleSet.from_table(table(spark, d, "check_rules"), name)


# ---------------------------------------------------------------- Gold


def gold_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily Gold per location from the stored Silver."""
    return S.gold_daily(_silver(spark, tables_dir))


def aqi_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.reading_aqi_category(_silver(spark, tables_dir))


def extreme_weather_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.reading_extreme_flag(_silver(spark, tables_dir))


def gold_band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.gold_band_summary(S.gold_daily(_silver(spark, tables_dir)))


def gold_silver_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = _silver(spark, tables_dir)
    return S.gold_silver_reconcile(silver, S.gold_daily(silver))


def conditions_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.conditions_summary(_silver(spark, tables_dir))


def csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = TB.new_scratch_dir(spark, "conditions-csv")
    B.export_csv(S.conditions_summary(_silver(spark, tables_dir)), out)
    return B.read_conditions_csv(spark, out)


def table_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold first holds the days before October 2025, then is replaced by the full recompute."""
    silver = _silver(spark, tables_dir)
    gold_path = TB.new_scratch_dir(spark, "gold")
    TB.write_gold(S.gold_daily(silver.where(F.col("ingestion_date") < F.lit("2025-10-01").cast("date"))), gold_path)
    TB.write_gold(S.gold_daily(silver), gold_path)
    return TB.read_gold(spark, gold_path)


# ---------------------------------------------------------------- Silver


def silver_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.silver_flatten(_lines(spark, tables_dir))


def silver_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.silver_clean(R.silver_flatten(_lines(spark, tables_dir)))


def silver_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.silver_transform(_lines(spark, tables_dir))


def dedup_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.dedup_readings(_silver(spark, tables_dir))


def bronze_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.bronze_scan(_lines(spark, tables_dir))


def bronze_scan_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.bronze_scan_strict(_lines(spark, tables_dir))


def bronze_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined lines written to a side table and read back."""
    side = TB.new_scratch_dir(spark, "quarantine")
    L.split_quarantine(_lines(spark, tables_dir), side)
    return spark.read.schema(
        "line_id bigint, file_path string, landed_at timestamp, reason string, line string"
    ).parquet(side)


def bronze_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.bronze_drift_report(_lines(spark, tables_dir))


def bronze_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = TB.new_scratch_dir(spark, "landing")
    L.bronze_write(_lines(spark, tables_dir), out)
    return L.read_landed_json_lines(spark, out).groupBy("run_date").agg(F.count(F.lit(1)).alias("records"))


def bronze_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = TB.new_scratch_dir(spark, "landing-compacted")
    lines = _lines(spark, tables_dir)
    # Every day begins with more files, and smaller ones, than compaction leaves.
    plan = L.compaction_plan(lines, 32 << 20).withColumn("files_after", F.col("files_after") + 1)
    L.store_by_day(L.deal_to_files(lines, plan, 32 << 20), out)
    L.bronze_compaction(lines, out)
    return L.read_compacted(spark, out)


def table_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The new Silver rows appended to a copy of the stored table without a key check."""
    path = B.seed_silver(_silver(spark, tables_dir), TB.new_scratch_dir(spark, "silver"))
    TB.write_silver(R.silver_rows(_lines(spark, tables_dir)), path, mode="append")
    return TB.read_silver(spark, path)


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = B.seed_silver(_silver(spark, tables_dir), TB.new_scratch_dir(spark, "silver"))
    return TB.read_silver(spark, path)


def silver_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = B.seed_silver(_silver(spark, tables_dir), TB.new_scratch_dir(spark, "silver"))
    TB.silver_merge(R.silver_rows(_lines(spark, tables_dir)), path)
    return TB.read_silver(spark, path)


def merge_idempotence(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = B.seed_silver(_silver(spark, tables_dir), TB.new_scratch_dir(spark, "silver"))
    return B.merge_twice(R.silver_rows(_lines(spark, tables_dir)), path)


def silver_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = B.seed_silver(_silver(spark, tables_dir), TB.new_scratch_dir(spark, "silver"))
    B.silver_rebuild(spark, path, R.silver_rows(_lines(spark, tables_dir)))
    return TB.read_silver(spark, path)


def silver_backfill_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = B.seed_silver(_silver(spark, tables_dir), TB.new_scratch_dir(spark, "silver"))
    B.silver_backfill(R.silver_rows(_lines(spark, tables_dir)), path, "2025-10-01", "2025-10-14")
    return TB.read_silver(spark, path)


def silver_partition_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.silver_partition_audit(_silver(spark, tables_dir))


def stored_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.stored_repeats(_silver(spark, tables_dir))


# ---------------------------------------------------------------- batch pipelines


def transform_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines -> Silver merged into a copy of the stored Silver -> Gold from all of Silver."""
    run = B.TablePaths.fresh(spark)
    B.seed_silver(_silver(spark, tables_dir), run.silver)
    B.transform_run(spark, _landing(tables_dir), run.silver, run.gold)
    return TB.read_gold(spark, run.gold)


def gated_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge, gate all of Silver with the default rules, publish Gold only when nothing blocks.

    Returns the report. Gold holds the summary of the earlier Silver before the run; when the gate
    blocks, it stays so and the job ends with a `QualityGateError` that carries the report.
    """
    run = B.TablePaths.fresh(spark)
    B.seed_silver(_silver(spark, tables_dir), run.silver)
    TB.write_gold(S.gold_daily(_silver(spark, tables_dir)), run.gold)
    rules = _rule_set(spark, tables_dir, "silver_default")
    return B.gated_refresh(spark, _landing(tables_dir), run.silver, run.gold, rules, as_of=RUN_CLOCK)


def gold_incremental_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = B.TablePaths.fresh(spark)
    silver = _silver(spark, tables_dir)
    B.seed_silver(silver, run.silver)
    TB.write_gold(S.gold_daily(TB.read_silver(spark, run.silver)), run.gold)
    inserted = TB.silver_merge(R.silver_rows(_lines(spark, tables_dir)), run.silver)
    B.refresh_gold_days(spark, inserted, run.silver, run.gold)
    return TB.read_gold(spark, run.gold)


def quarantined_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set bad rows aside, merge and gate the rest, and publish Gold, which is returned."""
    run = B.TablePaths.fresh(spark)
    B.seed_silver(_silver(spark, tables_dir), run.silver)
    rules = _rule_set(spark, tables_dir, "silver_default")
    vetted.quarantined_refresh(spark, _lines(spark, tables_dir), run.silver, run.gold, run.quarantine, rules, as_of=RUN_CLOCK)
    return TB.read_gold(spark, run.gold)


def silver_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver after every landed line has corrected its reading, with the number of revisions."""
    run = B.TablePaths.fresh(spark)
    corrections.start_corrected(_silver(spark, tables_dir), run.silver)
    corrections.correct_silver(_lines(spark, tables_dir), run.silver, f"{run.silver}-history")
    return corrections.read_corrected(spark, run.silver).select(*presets.SILVER_COLUMNS, "revisions")


def bronze_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver after importing the recordings as existing landing files."""
    run = B.TablePaths.fresh(spark)
    B.seed_silver(_silver(spark, tables_dir), run.silver)
    B.import_files(table(spark, tables_dir, "recordings"), run.landing, run.silver)
    return TB.read_silver(spark, run.silver)


def _rebuilt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.rebuilt_readings(_silver(spark, tables_dir), R.silver_rows(_lines(spark, tables_dir)))


def vetted_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per reading key among the stored and landed rows that break no default rule."""
    clean = R.silver_clean(R.silver_flatten(_lines(spark, tables_dir)))
    return vetted.vetted_readings(clean, _silver(spark, tables_dir), _rule_set(spark, tables_dir, "silver_default").rules)


def extreme_weather_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of extreme readings per city, among the readings that pass the default rules."""
    return episodes.extreme_episodes(vetted_readings(spark, tables_dir))


def conformed_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily Gold per tracked location; readings of other places go to a side table."""
    TB.scratch_root(spark)
    accepted = LOC.location_table(table(spark, tables_dir, "locations"))
    placed = conforming.placed_readings(_rebuilt(spark, tables_dir), accepted).checkpoint(eager=True)
    TB.write_silver(conforming.untracked_readings(placed), TB.new_scratch_dir(spark, "untracked"))
    return S.gold_daily(conforming.tracked_readings(placed))


def gold_day_refresh_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, insertions and rewritten Gold days and groups of each hourly refresh."""
    return publishing.refresh_plan(_lines(spark, tables_dir), _silver(spark, tables_dir))


def gold_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published version of each location-day, written as a table and read back."""
    path = TB.new_scratch_dir(spark, "gold-history")
    TB.table_append(publishing.gold_history(_lines(spark, tables_dir), _silver(spark, tables_dir)), path)
    return spark.read.parquet(path)


def gold_publish_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a Gold rebuilt from stored and landed readings would change in the published one."""
    return publishing.gold_diff(S.gold_daily(_silver(spark, tables_dir)), S.gold_daily(_rebuilt(spark, tables_dir)))


def reading_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of each landed line on its way into Silver."""
    return publishing.reading_trace(_lines(spark, tables_dir), _silver(spark, tables_dir))


def silver_add_weather_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged Silver table replaced by one that also holds the weather code."""
    path = B.seed_silver(_silver(spark, tables_dir), TB.new_scratch_dir(spark, "silver"))
    widened = publishing.with_weather_code(_lines(spark, tables_dir), TB.read_silver(spark, path))
    TB.table_overwrite(widened, path, partition_by=[presets.SILVER_PARTITION])
    return TB.read_table(spark, path, T.StructType([*presets.SILVER_SCHEMA.fields, T.StructField("weather_code", T.DoubleType())]))


def dashboard_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly figures per location, country and overall, from the Gold of the quarantined refresh."""
    return S.monthly_rollup(quarantined_refresh(spark, tables_dir))


def hourly_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every location's conditions at each full hour."""
    return over_time.hourly_snapshot(_rebuilt(spark, tables_dir))


def reading_plausibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vetted temperature against its location's past week."""
    return over_time.reading_plausibility(vetted_readings(spark, tables_dir))


# ---------------------------------------------------------------- quality


def check_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_completeness(_silver(spark, tables_dir), _rules(spark, tables_dir))


def check_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_schema(table(spark, tables_dir, "silver_history"), _rules(spark, tables_dir))


def check_value_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_value_ranges(_silver(spark, tables_dir), _rules(spark, tables_dir))


def check_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_freshness(_silver(spark, tables_dir), _rules(spark, tables_dir), RUN_CLOCK)


def check_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_row_count(_silver(spark, tables_dir), _rules(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.quality_report(_silver(spark, tables_dir), _rule_set(spark, tables_dir, "silver_default"), RUN_CLOCK)


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default report of the stored Silver; raises `QualityGateError` when it blocks."""
    report = Q.quality_report(_silver(spark, tables_dir), _rule_set(spark, tables_dir, "silver_default"), RUN_CLOCK)
    return Q.quality_gate(report)


def range_violation_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules = _rule_set(spark, tables_dir, "silver_default").rules
    return Q.range_violation_examples(_silver(spark, tables_dir), rules)


def rule_table_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    sets = Q.RuleSet.all_from_table(table(spark, tables_dir, "check_rules"))
    return Q.rule_table_report(_silver(spark, tables_dir), sets, RUN_CLOCK)


def gold_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    gold = S.gold_daily(_silver(spark, tables_dir))
    return Q.quality_report(gold, _rule_set(spark, tables_dir, "gold_daily"), RUN_CLOCK)


# ---------------------------------------------------------------- landing diagnostics


def relanding_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.relanding_stats(_lines(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.late_arrivals(R.silver_flatten(_lines(spark, tables_dir)))


def landing_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.landing_latency_quantiles(R.silver_flatten(_lines(spark, tables_dir)))


def offset_date_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.offset_date_mismatch(_lines(spark, tables_dir))


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.approx_distinct_keys(R.silver_clean(R.silver_flatten(_lines(spark, tables_dir))))


def approx_measure_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.approx_measure_quantiles(_silver(spark, tables_dir))


def reading_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.reading_conflicts(_lines(spark, tables_dir))


def city_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.city_freshness(R.reading_keys(_lines(spark, tables_dir)), RUN_CLOCK)


def hourly_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.hourly_coverage(R.reading_keys(_lines(spark, tables_dir)))


def reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.reading_gaps(R.reading_keys(_lines(spark, tables_dir)))


def city_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.city_name_variants(R.reading_keys(_lines(spark, tables_dir)))


# ---------------------------------------------------------------- locations and recordings


def location_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LOC.location_table(table(spark, tables_dir, "locations"))


def location_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LOC.location_validation(table(spark, tables_dir, "locations"))


def slug_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LOC.slug_collisions(table(spark, tables_dir, "locations"))


def locations_with_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    accepted = LOC.location_table(table(spark, tables_dir, "locations"))
    return REC.locations_with_recordings(accepted, table(spark, tables_dir, "recordings"))


def replay_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    accepted = LOC.location_table(table(spark, tables_dir, "locations"))
    return REC.replay_recordings(accepted, table(spark, tables_dir, "recordings"), RUN_CLOCK_TEXT)


def recording_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    accepted = LOC.location_table(table(spark, tables_dir, "locations"))
    return REC.recording_mismatch(accepted, table(spark, tables_dir, "recordings"))


def offline_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    accepted = LOC.location_table(table(spark, tables_dir, "locations"))
    out = TB.new_scratch_dir(spark, "landing-offline")
    REC.offline_ingest(accepted, table(spark, tables_dir, "recordings"), out, RUN_CLOCK_TEXT)
    return REC.read_offline_landing(spark, out)


def local_demo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline demo; when the gate blocks, no CSV is written and the job ends with the report."""
    accepted = LOC.location_table(table(spark, tables_dir, "locations"))
    out = TB.new_scratch_dir(spark, "demo")
    rules = _rule_set(spark, tables_dir, "silver_default")
    return B.local_demo(spark, accepted, table(spark, tables_dir, "recordings"), rules, out, RUN_CLOCK_TEXT)


# ---------------------------------------------------------------- ingestion from recorded exchanges


def fetch_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.judged_calls(table(spark, tables_dir, "api_responses"), presets.FORECAST_ENDPOINT)


def fetch_air_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.judged_calls(table(spark, tables_dir, "api_responses"), presets.AIR_QUALITY_ENDPOINT)


def ingest_isolated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.ingest_outcomes(table(spark, tables_dir, "api_responses")).select(
        "run_id", "location_name", "outcome", "ok"
    )


def ingest_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.ingest_failures(A.ingest_outcomes(table(spark, tables_dir, "api_responses")))


def ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.ingest_summary(A.ingest_outcomes(table(spark, tables_dir, "api_responses")))


def ingest_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.ingest_health(table(spark, tables_dir, "api_responses"))


def bronze_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    accepted = LOC.location_table(table(spark, tables_dir, "locations"))
    return A.bronze_envelopes(accepted, A.ingest_outcomes(table(spark, tables_dir, "api_responses")))


def ingest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    accepted = LOC.location_table(table(spark, tables_dir, "locations"))
    out = TB.new_scratch_dir(spark, "landing-ingest")
    B.ingest_run(accepted, table(spark, tables_dir, "api_responses"), out)
    return A.read_envelopes(spark, out)


def hourly_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every location from the recorded exchanges, land, transform all landed lines, then gate.

    Returns the gate's report; Gold is published only when no blocking check fails.
    """
    run = B.TablePaths.fresh(spark)
    accepted = LOC.location_table(table(spark, tables_dir, "locations"))
    B.seed_silver(_silver(spark, tables_dir), run.silver)
    rules = _rule_set(spark, tables_dir, "silver_default")
    exchanges = table(spark, tables_dir, "api_responses")
    return B.hourly_cycle(spark, accepted, exchanges, _lines(spark, tables_dir), run, rules, RUN_CLOCK)
