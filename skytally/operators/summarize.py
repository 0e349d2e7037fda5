"""Gold: daily roll-up per location, air-quality bands, extreme-weather flags and summaries.

Measures are aggregated as six-place decimals so that rounding is exact: a mean
lands on a .x5 tie often, and binary floating point would pick the side by noise.
Means use integer arithmetic on the scaled sum, rounded half away from zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..functions import presets


def _measure_aggs(measures: Sequence[tuple[str, str, str, int]]):
    aggs = []
    for out, how, col, _ in measures:
        v = X.as_decimal6(col)
        if how == "avg":
            aggs += [F.sum(v).alias(f"_s_{out}"), F.count(v).alias(f"_n_{out}")]
        elif how == "sum":
            aggs.append(F.sum(v).alias(f"_s_{out}"))
        elif how == "max":
            aggs.append(F.max(v).alias(f"_s_{out}"))
        elif how == "min":
            aggs.append(F.min(v).alias(f"_s_{out}"))
        else:
            raise ValueError(f"unknown aggregate {how!r} for {out}")
    return aggs


def _rounded(out: str, how: str, decimals: int):
    s = f"_s_{out}"
    if how != "avg":
        return F.round(F.col(s), decimals).cast("double").alias(out)
    # mean = S / n rounded half away from zero, with S the sum scaled to an integer.
    unit = 10 ** (6 - decimals)
    scaled = f"cast({s} * 1000000 as decimal(38,0))"
    n = f"_n_{out}"
    q = f"((2 * abs({scaled}) + {n} * {unit}) div (2 * {n} * {unit}))"
    signed = f"case when {scaled} < 0 then -{q} else {q} end"
    return F.expr(f"case when {n} > 0 then cast({signed} as double) / {10 ** decimals}.0 end").alias(out)


def gold_daily(
    silver: DataFrame,
    keys: Sequence[str] = presets.GOLD_KEYS,
    measures: Sequence[tuple[str, str, str, int]] = presets.GOLD_MEASURES,
) -> DataFrame:
    """One row per (city, country, ingestion_date) with rounded measures, band and flag.

    Repeated rows count each time; nulls form their own groups. The band reads the
    rounded mean AQI and the flag the rounded high, low and mean wind.
    """
    return _gold_rows(_totals(silver, keys, measures), keys, measures)


def _totals(silver: DataFrame, keys: Sequence[str], measures: Sequence[tuple[str, str, str, int]]) -> DataFrame:
    """Sums, counts and extremes per group, before any rounding."""
    return silver.groupBy(*keys).agg(*_measure_aggs(measures), F.count(F.lit(1)).alias("reading_count"))


def _gold_rows(totals: DataFrame, keys: Sequence[str], measures: Sequence[tuple[str, str, str, int]], *also: str) -> DataFrame:
    """Gold rows from unrounded totals, and the columns `also`."""
    rounded = totals.select(*keys, *(_rounded(out, how, d) for out, how, _, d in measures), "reading_count", *also)
    return rounded.select(
        *(c for c in rounded.columns if c not in also),
        X.aqi_category("avg_us_aqi").alias("aqi_category"),
        X.extreme_weather("max_temp_c", "min_temp_c", "avg_wind_speed_kmh").alias("extreme_weather_flag"),
        *also,
    )


def gold_versions(
    silver: DataFrame, refresh: str, keys: Sequence[str] = presets.GOLD_KEYS, measures: Sequence[tuple[str, str, str, int]] = presets.GOLD_MEASURES
) -> DataFrame:
    """Every version of each Gold row that successive refreshes published.

    `refresh` holds the time of the refresh that added a reading, null for those before the first one. A
    refresh that adds a reading to a group starts a new version, valid from `valid_from` to `valid_to`
    (null for the current one). Readings are first summed per group and refresh; the totals then run on
    over a group's refreshes, so no reading is summed twice.
    """
    order = Window.partitionBy(*keys).orderBy(F.col(refresh).asc_nulls_first())
    running = {"avg": F.sum, "sum": F.sum, "max": F.max, "min": F.min}
    parts = _totals(silver, [*keys, refresh], measures)
    so_far = {"reading_count": F.sum("reading_count").over(order)}
    for out, how, _, _ in measures:
        so_far[f"_s_{out}"] = running[how](f"_s_{out}").over(order)
        if how == "avg":
            so_far[f"_n_{out}"] = F.sum(f"_n_{out}").over(order)
    times = {"valid_from": F.col(refresh), "valid_to": F.lead(refresh).over(order)}
    return _gold_rows(parts.withColumns(so_far | times), keys, measures, "valid_from", "valid_to")


#: Monthly measures over Gold rows.
_MONTHLY = (
    ("avg_temp_c", "avg", "avg_temp_c", 1),
    ("max_temp_c", "max", "max_temp_c", 1),
    ("min_temp_c", "min", "min_temp_c", 1),
    ("avg_us_aqi", "avg", "avg_us_aqi", 0),
)


def monthly_rollup(gold: DataFrame) -> DataFrame:
    """Monthly figures per location, per country and overall, each Gold row counting once.

    Columns that a level does not group by are null; `level` tells such groups from those of null names.
    """
    unnamed = F.lit(None).cast("string")
    levels = F.array(
        F.struct(F.lit("location").alias("level"), "country", "city"),
        F.struct(F.lit("country").alias("level"), "country", unnamed.alias("city")),
        F.struct(F.lit("all").alias("level"), unnamed.alias("country"), unnamed.alias("city")),
    )
    keys = ("level", "month", "country", "city")
    rows = gold.select(F.trunc("ingestion_date", "month").alias("month"), F.explode(levels).alias("_l"), *(c for c, *_ in _MONTHLY), "extreme_weather_flag")
    named = rows.select("_l.level", "month", "_l.country", "_l.city", *(c for c, *_ in _MONTHLY), "extreme_weather_flag")
    totals = named.groupBy(*keys).agg(*_measure_aggs(_MONTHLY), F.count(F.lit(1)).alias("location_days"), F.count_if("extreme_weather_flag").alias("extreme_days"))
    months = totals.select(*keys, "location_days", *(_rounded(out, how, d) for out, how, _, d in _MONTHLY), "extreme_days")
    return months.select(*months.columns[:-1], X.aqi_category("avg_us_aqi").alias("aqi_category"), "extreme_days")


def reading_aqi_category(silver: DataFrame) -> DataFrame:
    """Band each reading's raw AQI; null and NaN are the top band."""
    return silver.select("city", "ingested_at", "us_aqi", X.aqi_category("us_aqi").alias("aqi_category"))


def reading_extreme_flag(silver: DataFrame) -> DataFrame:
    """Flag each reading taken in extreme heat, cold or wind (three-valued, NaN unknown)."""
    return silver.select(
        "city",
        "ingested_at",
        "temperature_c",
        "wind_speed_kmh",
        X.extreme_weather("temperature_c", "temperature_c", "wind_speed_kmh").alias("extreme_weather_flag"),
    )


def conditions_summary(readings: DataFrame) -> DataFrame:
    """Per-reading conditions with band and flag, hottest first, nulls last, then by city.

    No aggregation, deduplication or filtering. NaN shows as null; the flag counts
    unknown parts as false, so it is never null.
    """
    return shown_conditions(readings, "city", "country").orderBy(F.col("temperature_c").desc_nulls_last(), F.col("city").asc_nulls_last())


def shown_conditions(readings: DataFrame, *keep: str) -> DataFrame:
    """The columns `keep` of each reading, its measures with NaN as null, its air-quality band and its extreme flag."""
    shown = readings.select(
        *keep,
        *(X.nan_to_null(c).alias(c) for c in ("temperature_c", "humidity_pct", "wind_speed_kmh", "precipitation_mm", "us_aqi")),
    )
    return shown.select(
        *shown.columns,
        X.aqi_category("us_aqi").alias("aqi_category"),
        X.extreme_weather("temperature_c", "temperature_c", "wind_speed_kmh", null_as_false=True).alias(
            "extreme_weather_flag"
        ),
    )


def gold_band_summary(gold: DataFrame) -> DataFrame:
    """Location-days per (band, flag) pair; the null flag is its own value."""
    return gold.groupBy("aqi_category", "extreme_weather_flag").agg(
        F.count(F.lit(1)).alias("city_days"),
        F.count_if(F.col("avg_us_aqi").isNull()).alias("null_aqi_days"),
    )


def gold_silver_reconcile(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Per Silver date: rows, Gold rows and the sum of their reading counts, and whether they match."""
    s = silver.groupBy("ingestion_date").agg(F.count(F.lit(1)).alias("silver_rows"))
    g = gold.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("gold_rows"), F.sum("reading_count").alias("gold_readings")
    )
    joined = s.join(g, s["ingestion_date"].eqNullSafe(g["ingestion_date"]), "left")
    return joined.select(
        s["ingestion_date"],
        "silver_rows",
        F.coalesce(F.col("gold_rows"), F.lit(0)).cast("bigint").alias("gold_rows"),
        F.coalesce(F.col("gold_readings"), F.lit(0)).cast("bigint").alias("gold_readings"),
        (F.col("silver_rows") == F.coalesce(F.col("gold_readings"), F.lit(0))).alias("matches"),
    )
