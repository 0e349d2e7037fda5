"""Readings compared over time: conditions at each full hour, and each temperature against the week before.

Both expect one row per `(city, ingested_at)` and ignore rows without either. Work is split by city and
time, so a city with a large share of all readings is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..functions import presets

_SHOWN = ("ingested_at", "country", *presets.MEASURES)


def _timed(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("city").isNotNull() & F.col("ingested_at").isNotNull())


def hourly_snapshot(readings: DataFrame, limit_minutes: int = presets.FRESHNESS_LIMIT_MINUTES) -> DataFrame:
    """Per city and full UTC hour, the latest reading taken by then, if it is at most `limit_minutes` old.

    Nulls in it are not filled from older readings, and nothing is interpolated. Only the last reading
    before each full hour can be shown, so readings are first reduced to those; each then stands for
    the few hours that it can serve, and the latest wins.
    """
    hour, age = X.MICROS_PER_HOUR, limit_minutes * X.MICROS_PER_MINUTE
    taken = F.unix_micros("ingested_at")
    first = (taken + F.pmod(-taken, F.lit(hour))) / hour
    last = _timed(readings).groupBy("city", first.cast("bigint").alias("_hour")).agg(F.max_by(F.struct(*_SHOWN), "ingested_at").alias("_r"))
    served = last.select("city", "_r", F.explode(F.sequence(F.col("_hour"), F.col("_hour") + limit_minutes // 60)).alias("_hour"))
    fresh = served.where(F.col("_hour") * hour - F.unix_micros("_r.ingested_at") <= age)
    shown = fresh.groupBy("city", "_hour").agg(F.max_by("_r", "_r.ingested_at").alias("_r"))
    return shown.select("city", F.timestamp_micros(F.col("_hour") * hour).alias("hour"), "_r.*")


def reading_plausibility(readings: DataFrame, days: int = 7) -> DataFrame:
    """Each temperature against those that the same city reported in the `days` before it.

    Returns `past_readings`; `past_mean_c`, their exact mean to one decimal; and `deviation`, the distance
    from that mean in sample standard deviations, null with fewer than two past readings or if all are
    equal. Readings without a finite temperature are left out.

    A city's readings are cut into blocks of `days`. Each block also sees the one before it, which is all
    that its windows can reach. Sums are differences of two running sums, exact in decimals.
    """
    span = days * X.MICROS_PER_DAY
    finite = F.col("temperature_c").isNotNull() & ~F.isnan("temperature_c") & (F.abs("temperature_c") < F.lit(float("inf")))
    rows = _timed(readings).where(finite).select("city", "ingested_at", "temperature_c", F.unix_micros("ingested_at").alias("_at"))
    scaled = (X.as_decimal6("temperature_c") * F.lit(1_000_000)).cast("decimal(19,0)")
    block = F.floor(F.col("_at") / F.lit(span))
    rows = rows.select("*", scaled.alias("_t"), F.explode(F.array(block, block + 1)).alias("_block"), block.alias("_own"))

    city = Window.partitionBy("city", "_block").orderBy("_at")
    before, outside = city.rangeBetween(Window.unboundedPreceding, -1), city.rangeBetween(Window.unboundedPreceding, -span - 1)

    def within(what: Column) -> Column:
        zero = F.lit(0)
        return F.coalesce(what.over(before), zero) - F.coalesce(what.over(outside), zero)

    square = (F.col("_t") * F.col("_t")).cast("decimal(38,0)")
    sums = rows.withColumns({"_n": within(F.count("_t")), "_s": within(F.sum("_t")).cast("decimal(38,0)"), "_q": within(F.sum(square)).cast("decimal(38,0)")})
    own = sums.where(F.col("_block") == F.col("_own"))
    # Mean to one decimal, half away from zero: sums hold millionths, so a tenth is 100,000 of them.
    tenths = F.expr("sign(_s) * ((2 * abs(_s) + _n * 100000) div (2 * _n * 100000))")
    spread = F.expr("cast(_n * _q - _s * _s as decimal(38,0))")
    n = F.col("_n").cast("double")
    deviation = (n * F.col("_t").cast("double") - F.col("_s").cast("double")) / n / F.sqrt(spread.cast("double") / (n * (n - 1)))
    return own.select(
        "city",
        "ingested_at",
        "temperature_c",
        F.col("_n").cast("bigint").alias("past_readings"),
        F.when(F.col("_n") > 0, tenths.cast("double") / 10).alias("past_mean_c"),
        F.when((F.col("_n") > 1) & (spread > 0), F.round(deviation, 4)).alias("deviation"),
    )
