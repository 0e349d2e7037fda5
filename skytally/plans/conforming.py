"""Gold per tracked location: readings under any spelling of a location's name count for it, and once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import presets
from ..operators import refine as R


def name_form(name: str) -> Column:
    """A name without surrounding spaces and in lower case, the form in which spellings are compared."""
    return F.lower(F.trim(F.col(name)))


def placed_readings(readings: DataFrame, accepted: DataFrame) -> DataFrame:
    """Each reading with `_place`, the accepted location of its name, or null.

    A form that several accepted locations share stands for none of them.
    """
    place = F.struct("name", "country", "latitude", "longitude")
    forms = accepted.groupBy(name_form("name").alias("_form")).agg(F.first(place).alias("_place"), F.count(F.lit(1)).alias("_n"))
    forms = forms.where(F.col("_n") == 1).drop("_n")
    return readings.withColumn("_form", name_form("city")).join(forms, "_form", "left").drop("_form")


def tracked_readings(placed: DataFrame) -> DataFrame:
    """Readings of known places under the location's own name and position, one per reading key."""
    own = {"city": "name", "country": "country", "latitude": "latitude", "longitude": "longitude"}
    named = placed.where(F.col("_place").isNotNull()).withColumns({c: F.col(f"_place.{f}") for c, f in own.items()})
    return R.dedup_readings(named.select(*presets.SILVER_COLUMNS))


def untracked_readings(placed: DataFrame) -> DataFrame:
    """Readings without a tracked location, unchanged."""
    return placed.where(F.col("_place").isNull()).select(*presets.SILVER_COLUMNS)
