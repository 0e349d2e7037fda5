"""What publishing Gold does over time: the cost of each refresh, its versions, and the changes before a release."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..functions import presets
from ..operators import refine as R
from ..operators import summarize as S
from ..sources import tables as TB


def landing_hour(landed_at: str = "landed_at") -> Column:
    """Start of the UTC hour in which a line landed: the refresh that takes it over."""
    return F.timestamp_micros(F.floor(F.unix_micros(landed_at) / F.lit(X.MICROS_PER_HOUR)) * F.lit(X.MICROS_PER_HOUR))


def first_arrivals(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """The Silver rows that hourly refreshes insert, each with its `refresh_hour`.

    A reading is inserted once, by the refresh of its first copy with a temperature, whatever lands
    later. So all refreshes are worked out in one pass, without running them one after another.
    """
    rows = R.earliest_landed(R.silver_clean(R.silver_flatten(lines)), also=("landed_at",))
    return TB.new_readings(rows, stored, prune=False).select(*presets.SILVER_COLUMNS, landing_hour().alias("refresh_hour"))


def refresh_plan(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Per hour with landed lines: lines, readings inserted, Gold days rewritten and Gold groups recomputed."""
    hours = lines.groupBy(landing_hour().alias("refresh_hour")).agg(F.count(F.lit(1)).alias("lines"))
    groups = first_arrivals(lines, stored).groupBy("refresh_hour", *presets.GOLD_KEYS).agg(F.count(F.lit(1)).alias("_rows"))
    undated = F.coalesce(F.max(F.col("ingestion_date").isNull().cast("bigint")), F.lit(0))
    touched = groups.groupBy("refresh_hour").agg(
        F.sum("_rows").alias("inserted"),
        (F.count_distinct("ingestion_date") + undated).alias("days_rewritten"),
        F.count(F.lit(1)).alias("groups_recomputed"),
    )
    counts = (F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in touched.columns[1:])
    return hours.join(touched, "refresh_hour", "left").select("refresh_hour", "lines", *counts)


def gold_history(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Every version of each location-day that hourly refreshes published, starting from the stored Silver."""
    before = stored.select(*presets.SILVER_COLUMNS, F.lit(None).cast("timestamp").alias("refresh_hour"))
    return S.gold_versions(before.unionByName(first_arrivals(lines, stored)), "refresh_hour")


def reading_trace(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """What became of each landed line: unreadable, no_temperature, repeat, stored or inserted.

    `kept_line_id` is the line that stands for the same reading, null where there is none.
    """
    whole = lines.withColumn("_whole", X.is_json_object("line"))
    flat = R.silver_flatten(whole, keep=("line_id", "landed_at", "_whole"))
    first = F.min(F.struct("landed_at", "line_id")).alias("_first")
    kept = R.silver_clean(flat).groupBy(F.col("city").alias("_city"), F.col("ingested_at").alias("_at")).agg(first)
    held = stored.select(F.col("city").alias("_s_city"), F.col("ingested_at").alias("_s_at")).distinct().withColumn("_held", F.lit(True))
    known = F.col("_city").eqNullSafe(F.col("_s_city")) & F.col("_at").eqNullSafe(F.col("_s_at"))
    fates = kept.join(held, known, "left").select("_city", "_at", F.col("_first.line_id").alias("_kept"), "_held")
    same = F.col("temperature_c").isNotNull() & F.col("city").eqNullSafe(F.col("_city")) & F.col("ingested_at").eqNullSafe(F.col("_at"))
    fate = (
        F.when(~F.col("_whole"), "unreadable")
        .when(F.col("temperature_c").isNull(), "no_temperature")
        .when(F.col("_kept") != F.col("line_id"), "repeat")
        .when(F.col("_held"), "stored")
        .otherwise("inserted")
    )
    return flat.join(fates, same, "left").select("line_id", "city", "ingested_at", fate.alias("fate"), F.col("_kept").alias("kept_line_id"))


def with_weather_code(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored Silver and the readings that a merge inserts, each with the weather code of its landed line.

    A stored reading takes the code of the line that the transform keeps for its city and time, whatever
    that line's other values; without such a line, or without a city or time, it has none.
    """
    paths = (*presets.MEASURE_PATHS, ("weather_code", "weather_raw.current.weather_code"))
    kept = R.earliest_landed(R.silver_clean(R.silver_flatten(lines, paths)), also=("weather_code",)).drop("line_id")
    codes = kept.select(*presets.READING_KEY, "weather_code")
    known = stored.select(*presets.SILVER_COLUMNS).join(codes, list(presets.READING_KEY), "left")
    return known.select(*presets.SILVER_COLUMNS, "weather_code").unionByName(TB.new_readings(kept, stored, prune=False))


def gold_diff(published: DataFrame, candidate: DataFrame, keys: Sequence[str] = presets.GOLD_KEYS) -> DataFrame:
    """Rows that a candidate table adds, removes or changes, with the names of the changed columns.

    Rows are matched on `keys`, null equal to null; both tables hold one row per key. Null differs from
    every value. Equal rows are left out.
    """
    values = [c for c in published.columns if c not in keys]
    old = published.select(*(F.col(c).alias(f"_o_{c}") for c in published.columns), F.lit(True).alias("_old"))
    new = candidate.select(*(F.col(c).alias(f"_n_{c}") for c in published.columns), F.lit(True).alias("_new"))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(f"_o_{k}").eqNullSafe(F.col(f"_n_{k}"))
    both = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    differing = F.array_compact(F.array(*(F.when(~F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}")), F.lit(c)) for c in values)))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    rows = old.join(new, same, "full_outer").select(
        *(F.when(F.col("_new").isNull(), F.col(f"_o_{k}")).otherwise(F.col(f"_n_{k}")).alias(k) for k in keys),
        change.alias("change"),
        F.when(both, differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.col("_o_reading_count").alias("readings_before"),
        F.col("_n_reading_count").alias("readings_after"),
    )
    return rows.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
