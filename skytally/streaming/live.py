"""The latest reading of each location, kept current from a stream of landed lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import presets
from ..operators import refine as R
from ..operators import summarize as S
from ..sources import tables as TB

_FIELDS = ("temperature_c", "humidity_pct", "wind_speed_kmh", "precipitation_mm", "us_aqi")
LATEST_SCHEMA = T.StructType([f for f in presets.SILVER_SCHEMA.fields if f.name in ("city", "country", "ingested_at", *_FIELDS)])


def latest_readings(readings: DataFrame) -> DataFrame:
    """One row per city: its reading with the latest time. Expects one row per city and time."""
    rows = readings.where(F.col("city").isNotNull() & F.col("ingested_at").isNotNull())
    latest = rows.groupBy("city").agg(F.max_by(F.struct(*LATEST_SCHEMA.names), "ingested_at").alias("_r"))
    return latest.select("_r.*")


@dataclass
class LiveConditions:
    """A served table with one row per city. It is replaced after each batch and is the only state.

    A served reading stays unless a later one lands, so late lines and repeated batches change nothing,
    and of two copies of one instant the one landed first is shown. Readers see the table before or
    after a batch, never in between.
    """

    path: str
    fmt: str = "parquet"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        TB.finish_replacement(spark, self.path)
        served = TB.read_table(spark, self.path, LATEST_SCHEMA, fmt=self.fmt)
        new = latest_readings(R.silver_transform(batch))
        shown = served.select("city", F.col("ingested_at").alias("_shown"))
        later = new.join(shown, "city", "left").where(F.col("_shown").isNull() | (F.col("ingested_at") > F.col("_shown"))).drop("_shown")
        later = later.checkpoint(eager=True)
        kept = served.join(later.select("city"), "city", "left_anti").select(*LATEST_SCHEMA.names)
        TB.table_overwrite(kept.unionByName(later), self.path, fmt=self.fmt)

    def conditions(self, spark: SparkSession) -> DataFrame:
        """The served readings with air-quality band and extreme flag, as the conditions summary shows them."""
        return S.shown_conditions(TB.read_table(spark, self.path, LATEST_SCHEMA, fmt=self.fmt), "city", "country", "ingested_at")
