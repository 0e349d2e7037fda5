"""Refreshes that set aside the rows which break a quality rule, so that one bad row blocks nothing.

Completeness and range rules can be judged row by row. Rows that break one go to a quarantine table
with the name of the rule; what is left is merged, gated as a whole and published.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import presets
from ..operators import quality as Q
from ..operators import refine as R
from ..operators import summarize as S
from ..sources import tables as TB
from . import batch as B

QUARANTINE_COLUMNS = (*presets.SILVER_COLUMNS, "line_id", "landed_at", "broken_rule")


def judged(rows: DataFrame, rules: Sequence[Q.Rule]) -> DataFrame:
    """The rows with `broken_rule`, the first rule that each one breaks, or null."""
    return rows.withColumn("broken_rule", Q.broken_rule(rows.schema, rules))


def _good(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("broken_rule").isNull())


def vetted_readings(clean: DataFrame, stored: DataFrame, rules: Sequence[Q.Rule]) -> DataFrame:
    """One row per reading key among the rows that break no rule: stored ones first, then landed ones.

    Bad rows go first, so a good copy of a reading wins over a bad one.
    """
    return B.rebuilt_readings(_good(judged(stored, rules)), R.earliest_landed(_good(judged(clean, rules))))


def quarantined_refresh(
    spark: SparkSession,
    lines: DataFrame,
    silver_path: str,
    gold_path: str,
    quarantine_path: str,
    rules: Q.RuleSet,
    *,
    as_of: str,
    fmt: str = "parquet",
) -> None:
    """Move bad rows to quarantine, merge the good landed ones, gate all of Silver, publish Silver and Gold.

    Nothing is written before the gate, so a blocked run (`QualityGateError`) leaves every table as it
    was. Only the days that lose or gain rows are rewritten in Silver; Gold is recomputed from all of it.
    Running again changes neither: landed rows in quarantine are known by their line, and good ones by
    their key. A run that stops after the quarantine was written sets the same stored rows aside once
    more when it is repeated, so quarantine may hold those twice but never lacks one.
    """
    TB.scratch_root(spark)
    TB.finish_replacement(spark, silver_path)
    stored = judged(TB.read_silver(spark, silver_path, fmt=fmt), rules.rules)
    landed = judged(R.silver_clean(R.silver_flatten(lines)), rules.rules).checkpoint(eager=True)
    good = _good(stored).select(*presets.SILVER_COLUMNS)
    batch = R.earliest_landed(_good(landed)).select(*presets.SILVER_COLUMNS).checkpoint(eager=True)
    inserted = TB.new_readings(batch, good).checkpoint(eager=True)
    silver = good.unionByName(inserted)
    Q.quality_gate(Q.quality_report(silver, rules, as_of))

    bad_stored = stored.where(F.col("broken_rule").isNotNull()).select(
        *presets.SILVER_COLUMNS, F.lit(None).cast("bigint").alias("line_id"), F.lit(None).cast("timestamp").alias("landed_at"), "broken_rule"
    )
    bad_landed = landed.where(F.col("broken_rule").isNotNull()).select(*QUARANTINE_COLUMNS)
    if TB.path_exists(spark, quarantine_path):
        known = read_quarantine(spark, quarantine_path, fmt=fmt).select("line_id").where(F.col("line_id").isNotNull())
        bad_landed = bad_landed.join(known, "line_id", "left_anti").select(*QUARANTINE_COLUMNS)
    days = TB.partition_values(bad_stored.select(presets.SILVER_PARTITION).unionByName(inserted.select(presets.SILVER_PARTITION)))
    TB.table_append(bad_stored.unionByName(bad_landed), quarantine_path, fmt=fmt)
    if days:
        TB.replace_partitions(silver.where(TB.on_days(days)), silver_path, presets.SILVER_PARTITION, days, fmt=fmt)
    TB.write_gold(S.gold_daily(TB.read_silver(spark, silver_path, fmt=fmt)), gold_path, fmt=fmt)


def read_quarantine(spark: SparkSession, path: str, *, fmt: str = "parquet") -> DataFrame:
    """The rows set aside: Silver columns, the landed line if there was one, and the broken rule."""
    return spark.read.format(fmt).load(path).select(*QUARANTINE_COLUMNS)
