"""Batch jobs: the transform run, the gated refresh, Gold refresh by day, rebuild, backfill,
ingestion runs, the offline demo and the hourly cycle.

Each job takes table locations and a format. Actions happen only in sinks, the gate
and the small bookkeeping counts the jobs report.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import expressions as X
from ..functions import presets
from ..operators import quality as Q
from ..operators import refine as R
from ..operators import summarize as S
from ..sources import api as A
from ..sources import calls as C
from ..sources import landing as L
from ..sources import recordings as REC
from ..sources import tables as TB


@dataclass(frozen=True)
class TablePaths:
    landing: str
    silver: str
    gold: str
    reports: str
    quarantine: str

    @staticmethod
    def under(root: str) -> "TablePaths":
        root = root.rstrip("/")
        return TablePaths(f"{root}/landing", f"{root}/silver", f"{root}/gold", f"{root}/reports", f"{root}/quarantine")

    @staticmethod
    def fresh(spark: SparkSession) -> "TablePaths":
        return TablePaths.under(TB.new_scratch_dir(spark, "run"))


def seed_silver(stored: DataFrame, path: str, *, fmt: str = "parquet") -> str:
    """Start a Silver table from stored rows, as they are (repeats kept)."""
    TB.write_silver(stored, path, fmt=fmt, mode="append")
    return path


# ---------------------------------------------------------------- transform


def merge_landing(spark: SparkSession, landing_path: str, silver_path: str, *, fmt: str = "parquet") -> DataFrame:
    """Landing lines -> Silver rows -> insert-only merge. Returns the inserted rows."""
    lines = L.read_landing_table(spark, landing_path)
    return TB.silver_merge(R.silver_rows(lines), silver_path, fmt=fmt)


def transform_run(
    spark: SparkSession, landing_path: str, silver_path: str, gold_path: str, *, fmt: str = "parquet"
) -> DataFrame:
    """The transform job: merge the landing zone into Silver, then recompute Gold from all of Silver.

    Running it again on its own output inserts nothing and gives the same Gold.
    Returns the inserted Silver rows.
    """
    inserted = merge_landing(spark, landing_path, silver_path, fmt=fmt)
    TB.write_gold(S.gold_daily(TB.read_silver(spark, silver_path, fmt=fmt)), gold_path, fmt=fmt)
    return inserted


def gated_refresh(
    spark: SparkSession,
    landing_path: str,
    silver_path: str,
    gold_path: str,
    rules: Q.RuleSet,
    *,
    as_of: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Merge new readings, check all of Silver, and publish Gold only if nothing blocks.

    A blocking failure raises `QualityGateError` before any Gold write, so the
    previous Gold stays as it was. Warnings (stale data) do not block. Returns the report.
    """
    merge_landing(spark, landing_path, silver_path, fmt=fmt)
    silver = TB.read_silver(spark, silver_path, fmt=fmt)
    report = Q.quality_gate(Q.quality_report(silver, rules, as_of))
    TB.write_gold(S.gold_daily(silver), gold_path, fmt=fmt)
    return report


def refresh_gold_days(
    spark: SparkSession, inserted: DataFrame, silver_path: str, gold_path: str, *, fmt: str = "parquet"
) -> list:
    """Recompute only the Gold groups that gained readings, and rewrite only their days.

    Touched groups are recomputed from all of Silver (reading just those days'
    partitions); other rows of those days are carried over unchanged; other days are
    not touched. Returns the days rewritten. The list of days is one value per day,
    so collecting it is cheap.
    """
    # A day left half replaced by a stopped run must be whole again before its other rows are carried over.
    TB.finish_replacement(spark, gold_path)
    keys = list(presets.GOLD_KEYS)
    touched = inserted.select(*keys).distinct()
    days = TB.partition_values(touched)
    if not days:
        return []
    day_filter = TB.on_days(days)
    silver = TB.read_silver(spark, silver_path, fmt=fmt).where(day_filter)
    cond_s = X.null_safe_join_condition(silver, touched, keys)
    recomputed = S.gold_daily(silver.join(touched, cond_s, "left_semi"))
    old = TB.read_gold(spark, gold_path, fmt=fmt).where(day_filter)
    cond_o = X.null_safe_join_condition(old, touched, keys)
    kept = old.join(touched, cond_o, "left_anti")
    TB.replace_partitions(kept.unionByName(recomputed), gold_path, "ingestion_date", days, fmt=fmt)
    return days


def rebuilt_readings(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """One row per reading key: deduplicated stored rows first, then those of `batch` whose keys they lack."""
    kept = R.dedup_readings(stored)
    return kept.unionByName(TB.new_readings(batch.select(*presets.SILVER_COLUMNS), kept, prune=False))


def silver_rebuild(spark: SparkSession, silver_path: str, batch: DataFrame, *, fmt: str = "parquet") -> None:
    """Replace Silver with one row per reading key: stored rows first, then new keys from `batch`."""
    rows = rebuilt_readings(TB.read_silver(spark, silver_path, fmt=fmt), batch)
    TB.write_silver(rows, silver_path, fmt=fmt, mode="overwrite")


def date_range(start: str, end: str) -> list[dt.date]:
    a, b = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def silver_backfill(batch: DataFrame, silver_path: str, start: str, end: str, *, fmt: str = "parquet") -> None:
    """Reprocess a date range: replace exactly the Silver partitions from `start` to `end`.

    Stored rows inside the range go, even for keys the batch lacks; partitions outside
    the range are untouched.
    """
    days = date_range(start, end)
    inside = batch.where(F.col("ingestion_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    TB.replace_partitions(inside.select(*presets.SILVER_COLUMNS), silver_path, "ingestion_date", days, fmt=fmt)


def merge_twice(batch: DataFrame, silver_path: str, *, fmt: str = "parquet") -> DataFrame:
    """Merge the same batch twice; one row per attempt with the row counts around it."""
    spark = batch.sparkSession
    TB.scratch_root(spark)
    # Both attempts merge the very same rows: materialize them once.
    same = batch.select(*presets.SILVER_COLUMNS).checkpoint(eager=True)
    rows = []
    for attempt in (1, 2):
        before = TB.read_silver(spark, silver_path, fmt=fmt).count()
        inserted = TB.silver_merge(same, silver_path, fmt=fmt, materialized=True).count()
        rows.append((attempt, before, inserted, before + inserted))
    return spark.createDataFrame(rows, "attempt int, rows_before bigint, rows_inserted bigint, rows_after bigint")


def import_files(files: DataFrame, landing_path: str, silver_path: str, *, fmt: str = "parquet") -> DataFrame:
    """Land existing files of one JSON object each and merge their readings into Silver, with their own times.

    Of several copies of a reading, the one in the file changed first counts, then the one whose file name
    comes first. Importing the same files again inserts nothing. Returns the names of rejected files.
    """
    TB.scratch_root(files.sparkSession)
    lines, rejected = L.import_objects(files, landing_path, fmt=fmt)
    clean = R.silver_clean(R.silver_flatten(lines, keep=("line_id", "landed_at", "file_path")))
    TB.silver_merge(R.earliest_landed(clean, tie="file_path"), silver_path, fmt=fmt)
    return rejected


# ---------------------------------------------------------------- CSV


CONDITIONS_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("temperature_c", T.DoubleType()),
        T.StructField("humidity_pct", T.DoubleType()),
        T.StructField("wind_speed_kmh", T.DoubleType()),
        T.StructField("precipitation_mm", T.DoubleType()),
        T.StructField("us_aqi", T.DoubleType()),
        T.StructField("aqi_category", T.StringType()),
        T.StructField("extreme_weather_flag", T.BooleanType()),
    ]
)
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(summary: DataFrame, path: str, *, single_file: bool = False) -> None:
    """Write rows as CSV with a header and no index column; nulls are empty fields.

    Text holding a comma, quote or line break is quoted, quotes doubled. A sorted
    input keeps its order across the part files; `single_file` writes one file.
    """
    out = summary.coalesce(1) if single_file else summary
    out.write.options(**_CSV_OPTIONS).mode("errorifexists").csv(path)


# Read-side stand-in for a quoted empty field, so that it reads back as '' and not as null.
_EMPTY_MARK = "\u0000"


def read_conditions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV written by `export_csv`: empty fields are null, quoted empty fields are ''."""
    raw = spark.read.schema(CONDITIONS_SCHEMA).options(multiLine="true", emptyValue=_EMPTY_MARK, **_CSV_OPTIONS).csv(path)
    return raw.select(
        *(
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in CONDITIONS_SCHEMA.fields
        )
    )


# ---------------------------------------------------------------- offline demo


def _landed_as_lines(spark: SparkSession, landing_path: str, landed_at: str) -> DataFrame:
    lines = L.read_landed_json_lines(spark, landing_path)
    return lines.select(
        F.xxhash64("line").alias("line_id"),
        F.lit(None).cast("string").alias("file_path"),
        X.instant_literal(landed_at).alias("landed_at"),
        "line",
    )


def local_demo(
    spark: SparkSession,
    accepted: DataFrame,
    recordings: DataFrame,
    rules: Q.RuleSet,
    out_dir: str,
    as_of_text: str,
) -> DataFrame:
    """Replay recordings, flatten, gate, and export the hottest-first conditions summary.

    Raises `QualityGateError` (and writes no CSV) when a blocking check fails.
    Returns the summary.
    """
    landing = f"{out_dir.rstrip('/')}/landing"
    REC.offline_ingest(accepted, recordings, landing, as_of_text)
    readings = R.silver_flatten(_landed_as_lines(spark, landing, as_of_text)).select(*presets.SILVER_COLUMNS)
    Q.quality_gate(Q.quality_report(readings, rules, as_of_text))
    summary = S.conditions_summary(readings)
    export_csv(summary, f"{out_dir.rstrip('/')}/conditions_csv", single_file=True)
    return summary


# ---------------------------------------------------------------- ingestion


def ingest_run(
    accepted: DataFrame, exchanges: DataFrame, landing_path: str, addresses: Mapping[str, str] = presets.ENDPOINT_BASE_URLS
) -> tuple[DataFrame, DataFrame]:
    """Land one envelope per successful (run, accepted location); return failures and counts.

    The judged exchanges are materialized once in the checkpoint directory, so the
    landing, the failure rows and the counts all see the same calls.
    """
    TB.scratch_root(accepted.sparkSession)
    outcomes = A.ingest_outcomes(exchanges).checkpoint(eager=True)
    L.land_json_lines(A.envelope_lines(A.bronze_envelopes(accepted, outcomes, addresses)), landing_path)
    return A.ingest_failures(outcomes), A.ingest_summary(outcomes)


def live_ingest(
    accepted: DataFrame,
    landing_path: str,
    run_id: int,
    *,
    transport: C.Transport | None = None,
    addresses: Mapping[str, str] = presets.ENDPOINT_BASE_URLS,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Call both endpoints for every accepted location, over HTTP unless told otherwise, and land the successes.

    Returns the exchanges, the failed locations and the written/requested counts.
    """
    exchanges = C.call_endpoints(accepted, run_id, transport or C.over_http(), addresses)
    return exchanges, *ingest_run(accepted, exchanges, landing_path, addresses)


def hourly_cycle(
    spark: SparkSession,
    accepted: DataFrame,
    exchanges: DataFrame,
    landed: DataFrame,
    paths: TablePaths,
    rules: Q.RuleSet,
    as_of: str,
    *,
    fmt: str = "parquet",
) -> DataFrame:
    """Ingest every location, land Bronze, merge into Silver, gate, then publish Gold.

    `landed` holds the lines landed earlier; they are merged together with the new envelopes, so
    that readings which no earlier cycle took over reach Silver, too.
    Returns the report; a blocked run leaves Gold as it was.
    """
    envelopes = f"{paths.landing}/envelopes"
    ingest_run(accepted, exchanges, envelopes)
    new = L.read_landing_text(spark, envelopes)
    lines = landed.select(new.columns).unionByName(new)
    TB.silver_merge(R.silver_rows(lines), paths.silver, fmt=fmt)
    silver = TB.read_silver(spark, paths.silver, fmt=fmt)
    report = Q.quality_report(silver, rules, as_of)
    try:
        Q.quality_gate(report)
    except Q.QualityGateError as blocked:
        return spark.createDataFrame(blocked.rows, Q.REPORT_SCHEMA)
    TB.write_gold(S.gold_daily(silver), paths.gold, fmt=fmt)
    return report
