"""Episodes of extreme weather: unbroken runs of extreme readings of one city."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import expressions as X


def _measures() -> list:
    t, w = X.nan_to_null("temperature_c"), X.nan_to_null("wind_speed_kmh")
    return [
        F.min("ingested_at").alias("episode_start"),
        F.max("ingested_at").alias("episode_end"),
        F.count(F.lit(1)).alias("readings"),
        F.max(t).alias("max_temp_c"),
        F.min(t).alias("min_temp_c"),
        F.max(w).alias("max_wind_kmh"),
    ]


def _joined() -> list:
    return [
        F.min("episode_start").alias("episode_start"),
        F.max("episode_end").alias("episode_end"),
        F.sum("readings").alias("readings"),
        F.max("max_temp_c").alias("max_temp_c"),
        F.min("min_temp_c").alias("min_temp_c"),
        F.max("max_wind_kmh").alias("max_wind_kmh"),
    ]


def extreme_episodes(readings: DataFrame) -> DataFrame:
    """When each unbroken run of extreme readings of a city began and ended, and its peak values.

    Expects one row per `(city, ingested_at)`; rows without either are ignored. A reading that is not
    extreme ends an episode, a gap in time does not.

    Runs are found per city and UTC day. Only those at the edge of a day can go on in the next, so only
    they, and one row for each day's other readings, are ordered per city: at most three rows a day,
    however many readings a city has.
    """
    extreme = X.extreme_weather("temperature_c", "temperature_c", "wind_speed_kmh", null_as_false=True)
    timed = readings.where(F.col("city").isNotNull() & F.col("ingested_at").isNotNull()).select(
        "city", "ingested_at", "temperature_c", "wind_speed_kmh", X.utc_date("ingested_at").alias("_day"), extreme.alias("_extreme")
    )
    day = Window.partitionBy("city", "_day")
    calm = F.count_if(~F.col("_extreme"))
    placed = timed.withColumns({"_before": calm.over(day.orderBy("ingested_at")), "_calm": calm.over(day)})
    # Extreme readings with as many calm ones before them form a run; the calm ones of a day form one row.
    run = F.when(F.col("_extreme"), F.col("_before"))
    runs = placed.groupBy("city", "_day", "_calm", run.alias("_run")).agg(*_measures())

    inner = F.col("_run").isNotNull() & (F.col("_run") > 0) & (F.col("_run") < F.col("_calm"))
    whole = runs.where(inner)
    edges = runs.where(~inner).withColumn("_breaks", F.col("_run").isNull().cast("int"))
    number = F.sum("_breaks").over(Window.partitionBy("city").orderBy("episode_start"))
    across = edges.withColumn("_number", number).where(F.col("_breaks") == 0).groupBy("city", "_number").agg(*_joined())
    return across.drop("_number").unionByName(whole.drop("_day", "_calm", "_run"))
