"""Diagnostics over the landing zone and the stored Silver.

Each is a plain aggregation, or a window over a pre-aggregated table whose size is
bounded by time span rather than by data volume, so a location holding a large
share of the readings never lands in one task with all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..functions import presets
from ..sources.landing import landed_fields
from .refine import silver_clean, silver_flatten


def _first_order():
    return F.struct(F.col("landed_at").alias("landed_at"), F.col("line_id").alias("line_id"))


def relanding_stats(lines: DataFrame) -> DataFrame:
    """Per landing day: lines, exact repeats of earlier text, and repeats of an earlier key.

    'Earlier' follows (landed_at, line_id). Text equality is tested on the SHA-256
    digest of the line bytes, which keeps the shuffle to 32 bytes per line. Counting
    works from first occurrences only: a day's exact repeats are its lines minus the
    texts first seen that day, and its key repeats are the texts first seen that day
    that carry a key minus the keys first seen that day. Everything is an aggregation
    with a map-side combine; nothing is compared pairwise.
    """
    digest = F.sha2(F.col("line"), 256).alias("_h")
    rec = landed_fields(lines, ["line_id", "landed_at", digest], ["city", "ingested_at"])
    keyed = rec.select("line_id", "landed_at", "_h", "city", X.parse_instant("ingested_at").alias("instant"))
    texts = keyed.groupBy("_h").agg(
        F.min(_first_order()).alias("first"),
        F.first("city").alias("city"),
        F.first("instant").alias("instant"),
    )
    texts = texts.select(
        X.utc_date("first.landed_at").alias("landed_date"), "first", "city", "instant"
    )
    keys = (
        texts.where(F.col("city").isNotNull() & F.col("instant").isNotNull())
        .groupBy("city", "instant")
        .agg(F.min("first").alias("first"))
        .select(X.utc_date("first.landed_at").alias("landed_date"))
    )
    per_day = lines.groupBy(X.utc_date("landed_at").alias("landed_date")).agg(F.count(F.lit(1)).alias("lines"))
    first_texts = texts.groupBy("landed_date").agg(
        F.count(F.lit(1)).alias("first_texts"),
        F.count_if(F.col("city").isNotNull() & F.col("instant").isNotNull()).alias("keyed_texts"),
    )
    first_keys = keys.groupBy("landed_date").agg(F.count(F.lit(1)).alias("first_keys"))
    zero = F.lit(0)
    return (
        per_day.join(first_texts, "landed_date", "left")
        .join(first_keys, "landed_date", "left")
        .select(
            "landed_date",
            "lines",
            (F.col("lines") - F.coalesce("first_texts", zero)).cast("bigint").alias("exact_repeats"),
            (F.coalesce("keyed_texts", zero) - F.coalesce("first_keys", zero)).cast("bigint").alias("key_repeats"),
        )
    )


def late_arrivals(flat: DataFrame, limit_minutes: float = presets.FRESHNESS_LIMIT_MINUTES) -> DataFrame:
    """Flattened lines that landed more than `limit_minutes` after their reading."""
    delay = X.minutes_between("landed_at", "ingested_at")
    return flat.where(F.col("ingested_at").isNotNull() & (delay > F.lit(float(limit_minutes)))).select(
        "line_id", "city", "ingested_at", "landed_at", delay.alias("delay_minutes")
    )


def landing_latency_quantiles(flat: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per landing day: lines with a reading time, and approximate p50/p95/p99 of the delay.

    `percentile_approx` returns values of the data with a rank error of about
    1/`accuracy` of the day's count.
    """
    timed = flat.where(F.col("ingested_at").isNotNull()).select(
        X.utc_date("landed_at").alias("landed_date"), X.seconds_between("landed_at", "ingested_at").alias("delay")
    )
    q = F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy)
    return (
        timed.groupBy("landed_date")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select(
            "landed_date",
            "lines",
            F.col("_q")[0].alias("p50_seconds"),
            F.col("_q")[1].alias("p95_seconds"),
            F.col("_q")[2].alias("p99_seconds"),
        )
    )


def offset_date_mismatch(lines: DataFrame) -> DataFrame:
    """Lines whose stamp text names another calendar day than the instant's UTC date."""
    rec = landed_fields(lines, ["line_id"], ["ingested_at"])
    text = F.col("ingested_at")
    instant = X.parse_instant(text)
    dated = X.behind_generate(
        rec.select(
            "line_id",
            text.alias("ingested_at_text"),
            X.written_date(text, instant).alias("text_date"),
            X.utc_date(instant).alias("utc_date"),
        )
    )
    return dated.where(F.col("utc_date").isNotNull() & (F.col("text_date") != F.col("utc_date")))


def approx_distinct_keys(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per landing day: lines, and an approximate count of distinct reading keys (HyperLogLog++)."""
    return clean.groupBy(X.utc_date("landed_at").alias("landed_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct(F.struct("city", "ingested_at"), rsd).alias("distinct_keys"),
    )


def approx_measure_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per country: readings, and approximate p50/p95 of temperature and AQI (NaN and null skipped)."""
    t = X.nan_to_null("temperature_c")
    a = X.nan_to_null("us_aqi")
    return (
        silver.groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.percentile_approx(t, [0.5, 0.95], accuracy).alias("_t"),
            F.percentile_approx(a, [0.5, 0.95], accuracy).alias("_a"),
        )
        .select(
            "country",
            "readings",
            F.col("_t")[0].alias("temp_p50"),
            F.col("_t")[1].alias("temp_p95"),
            F.col("_a")[0].alias("aqi_p50"),
            F.col("_a")[1].alias("aqi_p95"),
        )
    )


def reading_conflicts(lines: DataFrame) -> DataFrame:
    """Reading keys landed more than once with disagreeing values, and the copy Silver keeps.

    Versions are distinct tuples of the 11 non-key values (Spark grouping treats NaN
    as equal to NaN and null as equal to null). Two aggregations, both combined
    map-side.
    """
    clean = silver_clean(silver_flatten(lines)).where(F.col("city").isNotNull() & F.col("ingested_at").isNotNull())
    values = [c for c in presets.SILVER_COLUMNS if c not in presets.READING_KEY]
    versions = clean.groupBy(*presets.READING_KEY, *values).agg(
        F.count(F.lit(1)).alias("n"), F.min(_first_order()).alias("first")
    )
    per_key = versions.groupBy(*presets.READING_KEY).agg(
        F.sum("n").alias("lines"), F.count(F.lit(1)).alias("versions"), F.min("first").alias("first")
    )
    return per_key.where(F.col("versions") >= 2).select(
        "city", "ingested_at", "lines", "versions", F.col("first.line_id").alias("survivor_line_id")
    )


def city_freshness(readings: DataFrame, as_of: str, limit_minutes: float = presets.FRESHNESS_LIMIT_MINUTES) -> DataFrame:
    """Per city (exact text): newest reading, its age at `as_of`, and whether it is stale."""
    now = X.instant_literal(as_of)
    per_city = readings.where(F.col("city").isNotNull()).groupBy("city").agg(F.max("ingested_at").alias("newest"))
    age = X.minutes_between(now, F.col("newest"))
    return per_city.select(
        "city",
        "newest",
        age.alias("age_minutes"),
        F.coalesce(age > F.lit(float(limit_minutes)), F.lit(True)).alias("stale"),
    )


def hourly_coverage(readings: DataFrame) -> DataFrame:
    """Per city and UTC day: readings, hours holding at least one, and hours missing."""
    timed = readings.where(F.col("city").isNotNull() & F.col("ingested_at").isNotNull())
    per_hour = timed.groupBy(
        "city", X.utc_date("ingested_at").alias("utc_date"), X.utc_hour("ingested_at").alias("_hour")
    ).agg(F.count(F.lit(1)).alias("_n"))
    return per_hour.groupBy("city", "utc_date").agg(
        F.sum("_n").alias("readings"),
        F.count(F.lit(1)).cast("int").alias("hours_covered"),
        (F.lit(24) - F.count(F.lit(1))).cast("int").alias("missing_hours"),
    )


def reading_buckets(readings: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Per city and time bucket: first and last reading time. Small: one row per non-empty bucket."""
    bucket_us = bucket_minutes * X.MICROS_PER_MINUTE
    timed = readings.where(F.col("city").isNotNull() & F.col("ingested_at").isNotNull())
    return timed.groupBy("city", F.floor(F.unix_micros("ingested_at") / F.lit(bucket_us)).alias("bucket")).agg(
        F.min("ingested_at").alias("first_at"), F.max("ingested_at").alias("last_at")
    )


def gaps_from_buckets(buckets: DataFrame, limit_minutes: float = presets.FRESHNESS_LIMIT_MINUTES) -> DataFrame:
    """Gaps longer than the limit between consecutive non-empty buckets of a city."""
    w = Window.partitionBy("city").orderBy("bucket")
    paired = buckets.select("city", "first_at", F.lag("last_at").over(w).alias("prev_at"))
    gap = X.minutes_between("first_at", "prev_at")
    return paired.where(F.col("prev_at").isNotNull() & (gap > F.lit(float(limit_minutes)))).select(
        "city", F.col("prev_at").alias("gap_start"), F.col("first_at").alias("gap_end"), gap.alias("gap_minutes")
    )


def reading_gaps(
    readings: DataFrame, limit_minutes: float = presets.FRESHNESS_LIMIT_MINUTES, bucket_minutes: int = 60
) -> DataFrame:
    """Gaps longer than `limit_minutes` between consecutive readings of each city.

    Readings are first reduced to per-hour buckets (first and last time). Two readings
    in one bucket are less than `bucket_minutes` apart, so with buckets no longer than
    the limit every long gap runs from one bucket's last reading to the next non-empty
    bucket's first. The window then sees one row per non-empty hour of a city, however
    many readings the city has.
    """
    if bucket_minutes > limit_minutes:
        raise ValueError("bucket_minutes must not exceed limit_minutes")
    return gaps_from_buckets(reading_buckets(readings, bucket_minutes), limit_minutes)


def city_name_variants(readings: DataFrame) -> DataFrame:
    """Spellings of one name that differ only in case or surrounding spaces."""
    per_spelling = readings.where(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("_n"))
    norm = F.lower(F.trim(F.col("city")))
    grouped = per_spelling.groupBy(norm.alias("normalized")).agg(
        F.sort_array(F.collect_list("city")).alias("variants"),
        F.sum("_n").alias("readings"),
        F.count(F.lit(1)).alias("_spellings"),
    )
    return grouped.where(F.col("_spellings") >= 2).select("normalized", "variants", "readings")


def stored_repeats(silver: DataFrame) -> DataFrame:
    """Per stored Silver day: rows, distinct keys, surplus exact copies and keys with conflicting rows."""
    whole = silver.groupBy(*presets.SILVER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_key = whole.groupBy("ingestion_date", *presets.READING_KEY).agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_versions")
    )
    return per_key.groupBy("ingestion_date").agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        (F.sum("_rows") - F.sum("_versions")).alias("exact_surplus"),
        F.count_if(F.col("_versions") >= 2).alias("conflicting_keys"),
    )


def silver_partition_audit(silver: DataFrame) -> DataFrame:
    """Per stored Silver day: rows, rows without a time, and rows whose day is more than one day
    from the UTC date of their time.

    The merge reads only partitions within a day of a batch's UTC dates; a row filed
    further away would be missed by it, so this count should be zero.
    """
    gap = F.abs(F.datediff(F.col("ingestion_date"), X.utc_date("ingested_at")))
    return silver.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("ingested_at").isNull()).alias("untimed_rows"),
        F.count_if(gap > 1).alias("misfiled_rows"),
    )
