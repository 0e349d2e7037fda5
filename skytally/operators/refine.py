"""Silver: flatten landed records, drop readings without temperature, one row per reading key.

The reading key is `(city, ingested_at)`: the city as written and the instant of the
stamp, so two spellings of one instant are one key. Grouping is null-safe, so a
null city or time is one key value.

Deduplication is an aggregation (`min` of a struct), not a window, so Spark
combines repeats map-side before the shuffle and a hot location costs no more than
its distinct readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..functions import presets
from ..sources.landing import landed_fields


def silver_flatten(
    lines: DataFrame, measure_paths: Sequence[tuple[str, str]] = presets.MEASURE_PATHS, *, keep: Sequence[str] = ("line_id", "landed_at")
) -> DataFrame:
    """One typed Silver-shaped row per landing line, after the columns `keep` of the line."""
    rec = landed_fields(lines, list(keep))
    stamp = F.col("ingested_at")
    instant = X.parse_instant(stamp)
    flat = rec.select(
        *keep,
        "city",
        "country",
        "latitude",
        "longitude",
        instant.alias("ingested_at"),
        X.written_date(stamp, instant).alias("ingestion_date"),
        *(F.col(f"`{path}`").alias(name) for name, path in measure_paths),
    )
    return X.behind_generate(flat)


def silver_clean(flat: DataFrame, required: str = "temperature_c") -> DataFrame:
    """Drop readings without a temperature. NaN is a value and stays; other nulls stay."""
    return flat.where(F.col(required).isNotNull())


def _pick_min(df: DataFrame, keys: Sequence[str], order: Sequence[Column], carry: Sequence[str], out: Sequence[str]):
    """One row per key: the one with the smallest `order` tuple, carrying `carry` columns."""
    picked = df.groupBy(*keys).agg(F.min(F.struct(*order, *(F.col(c).alias(f"_c_{c}") for c in carry))).alias("_m"))
    return picked.select(*keys, *(F.col(f"_m._c_{c}").alias(c) for c in carry)).select(*out)


def earliest_landed(
    clean: DataFrame, keys: Sequence[str] = presets.READING_KEY, *, tie: str = "line_id", also: Sequence[str] = ()
) -> DataFrame:
    """One row per reading key: the copy landed first, then the one with the smallest `tie`.

    Output: the 13 Silver columns, `line_id` and the columns `also`.
    """
    out = (*presets.SILVER_COLUMNS, "line_id", *also)
    order = [F.col("landed_at").alias("_o_landed_at"), F.col(tie).alias("_o_tie")]
    return _pick_min(clean, keys, order, [c for c in out if c not in keys], out)


def silver_transform(lines: DataFrame) -> DataFrame:
    """The whole Silver transform of landing lines: flatten, clean, keep the earliest copy.

    Filtering comes first, so a copy without temperature never wins. Output: the 13
    Silver columns and the surviving `line_id`.
    """
    return earliest_landed(silver_clean(silver_flatten(lines)))


def reading_keys(lines: DataFrame) -> DataFrame:
    """The distinct reading keys `(city, ingested_at)` of the Silver transform.

    `silver_transform` keeps exactly one row per key of the cleaned lines, so questions
    about which readings exist (not their values) need only this narrow distinct,
    which skips carrying every column through the survivor choice.
    """
    return silver_clean(silver_flatten(lines)).select(*presets.READING_KEY).distinct()


def silver_rows(lines: DataFrame) -> DataFrame:
    """`silver_transform` restricted to the 13 Silver columns."""
    return silver_transform(lines).select(*presets.SILVER_COLUMNS)


def dedup_readings(silver: DataFrame, keys: Sequence[str] = presets.READING_KEY) -> DataFrame:
    """One row per reading key of stored Silver, repeatable survivor.

    The survivor has the smallest non-key values, compared in column order,
    ascending with nulls last (NaN sorts above every number). Exact repeats collapse.
    """
    rest = [c for c in presets.SILVER_COLUMNS if c not in keys]
    order: list[Column] = []
    for c in rest:
        order += [F.col(c).isNull().alias(f"_n_{c}"), F.col(c).alias(f"_v_{c}")]
    picked = silver.groupBy(*keys).agg(F.min(F.struct(*order)).alias("_m"))
    return picked.select(*keys, *(F.col(f"_m._v_{c}").alias(c) for c in rest)).select(*presets.SILVER_COLUMNS)
