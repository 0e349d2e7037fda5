"""Silver kept by change data: a reading landed again with other values corrects the stored one.

The table holds the last version of each reading with the number of its revisions and the line that
it was last checked against. Every version that was replaced goes to a history table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import expressions as X
from ..functions import presets
from ..operators import refine as R
from ..sources import tables as TB

_VALUES = tuple(c for c in presets.SILVER_COLUMNS if c not in presets.READING_KEY)
CORRECTED_SCHEMA = T.StructType(
    [
        *presets.SILVER_SCHEMA.fields,
        T.StructField("revisions", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line_id", T.LongType()),
    ]
)
HISTORY_SCHEMA = T.StructType(
    [
        *presets.SILVER_SCHEMA.fields,
        T.StructField("replaced_at", T.TimestampType()),
        T.StructField("replaced_by", T.LongType()),
    ]
)


def start_corrected(stored: DataFrame, path: str, *, fmt: str = "parquet") -> None:
    """Begin a corrected Silver table from stored rows, one per reading key."""
    rows = R.dedup_readings(stored).withColumns({"revisions": F.lit(0).cast("bigint"), "landed_at": F.lit(None).cast("timestamp"), "line_id": F.lit(None).cast("bigint")})
    TB.table_append(rows, path, fmt=fmt, partition_by=[presets.SILVER_PARTITION])


def read_corrected(spark: SparkSession, path: str, *, fmt: str = "parquet") -> DataFrame:
    return TB.read_table(spark, path, CORRECTED_SCHEMA, fmt=fmt)


def read_history(spark: SparkSession, path: str, *, fmt: str = "parquet") -> DataFrame:
    """Replaced versions with the landing time and the id of the line that replaced them."""
    return TB.read_table(spark, path, HISTORY_SCHEMA, fmt=fmt)


def versions(held: DataFrame, changes: DataFrame) -> DataFrame:
    """Held rows and later changes in order, each with its predecessor and whether it differs from it.

    Values are compared as a whole: null equals null and NaN equals NaN. Changes landed no later than
    the held row was are known already and left out. Keys are compared null-safe.
    """
    columns = [*presets.SILVER_COLUMNS, "landed_at", "line_id"]
    rows = held.select(*columns, "revisions", F.lit(True).alias("_held")).unionByName(
        changes.select(*columns, F.lit(0).cast("bigint").alias("revisions"), F.lit(False).alias("_held"))
    )
    key = Window.partitionBy(*presets.READING_KEY)
    # A held row and the line that it came from are equal in both; the held row goes first.
    order = key.orderBy(F.col("landed_at").asc_nulls_first(), F.col("line_id").asc_nulls_first(), F.col("_held").desc())
    since = F.max("_held").over(order) | ~F.max("_held").over(key)
    later = rows.withColumn("_since", since).where("_since").drop("_since")
    before = F.lag(F.struct(*_VALUES)).over(order)
    judged = later.withColumns({"_before": before, "_last": F.lead(F.lit(1)).over(order).isNull()})
    differs = F.col("_before").isNotNull() & ~F.col("_before").eqNullSafe(F.struct(*_VALUES))
    judged = judged.withColumn("_differs", differs)
    return judged.withColumn("revisions", F.sum(F.col("revisions") + F.col("_differs").cast("bigint")).over(order))


def correct_silver(lines: DataFrame, silver_path: str, history_path: str, *, fmt: str = "parquet") -> None:
    """Apply newly landed lines to a corrected Silver table, in landing order.

    Unknown readings are inserted. A known one is replaced as a whole by each line that differs from it
    in any other column, nulls included; lines without a temperature never correct anything. How lines
    are split into runs does not matter as long as they come in landing order, and a run that is
    repeated changes nothing.

    Only stored rows on the batch's UTC days are compared, and only days that hold a touched reading
    before or after are rewritten. The versions of one reading are sorted in one task.
    """
    spark = lines.sparkSession
    TB.scratch_root(spark)
    TB.finish_replacement(spark, silver_path)
    changes = R.silver_clean(R.silver_flatten(lines)).select(*presets.SILVER_COLUMNS, "landed_at", "line_id").checkpoint(eager=True)
    silver = read_corrected(spark, silver_path, fmt=fmt)
    near = silver.where(TB.taken_near(changes))
    keys = changes.select(*presets.READING_KEY).distinct()
    held = near.join(keys, X.null_safe_join_condition(near, keys, presets.READING_KEY), "left_semi")
    judged = versions(held, changes).checkpoint(eager=True)

    replaced = judged.where("_differs").select(
        *(c if c in presets.READING_KEY else F.col(f"_before.{c}").alias(c) for c in presets.SILVER_COLUMNS),
        F.col("landed_at").alias("replaced_at"),
        F.col("line_id").alias("replaced_by"),
    )
    if TB.path_exists(spark, history_path):
        known = read_history(spark, history_path, fmt=fmt).select("replaced_by")
        replaced = replaced.join(known, "replaced_by", "left_anti").select(*(f.name for f in HISTORY_SCHEMA.fields))
    TB.table_append(replaced, history_path, fmt=fmt)

    current = judged.where("_last").select(*(f.name for f in CORRECTED_SCHEMA.fields))
    days = TB.partition_values(judged.select(presets.SILVER_PARTITION))
    if not days:
        return
    stored = silver.where(TB.on_days(days))
    others = stored.join(keys, X.null_safe_join_condition(stored, keys, presets.READING_KEY), "left_anti")
    TB.replace_partitions(others.unionByName(current), silver_path, presets.SILVER_PARTITION, days, fmt=fmt)
