"""Weighted rendezvous hashing: stable keys to shards, with few moves when a shard is added."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

#: Seed of the hash that spreads a shard's rows over numbering buckets.
BUCKET_SEED = 7919


def rendezvous_scores(key: Column, weights: Sequence[float]) -> Column:
    """Array of (cost, shard), one per shard; the shard of least cost wins the key.

    Each (key, shard) pair hashes to a uniform number u in (0, 1), and -ln(u) / weight is the
    arrival time of a process of that rate: the first arrival picks a shard in proportion to its
    weight. A pair's cost depends on no other shard, so adding a shard moves keys only into it.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    rates = F.array(*[F.lit(float(w)) for w in weights])
    shards = F.sequence(F.lit(0), F.lit(len(weights) - 1))

    def cost(shard: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + F.lit(0.5)) * F.lit(2.0**-53)
        return F.struct((-F.log(uniform) / F.get(rates, shard)).alias("cost"), shard.alias("shard"))

    return F.transform(shards, cost)


def assign_shards(
    df: DataFrame,
    key: str,
    weights: Sequence[float],
    *,
    new_weight: float = 1.0,
    rows_per_bucket: int = 20_000,
    bytes_per_bucket: int = 8 << 20,
) -> DataFrame:
    """Add `shard`, `slot` and `grown_shard` to every row of `df`.

    `shard` is the key's rendezvous winner among shards 0 to n-1. `grown_shard` is the winner once
    a shard n of weight `new_weight` joins: the same shard, or n. `slot` numbers a shard's rows
    from 0 without gaps, in an order that depends on the rows alone. Rows with equal keys share a
    shard and get slots of their own; a null key hashes like any other value.

    Columns of `df` with one of these three names are replaced; the key may not be one of them.

    Slots are numbered in buckets of about `rows_per_bucket` rows or `bytes_per_bucket` bytes of text,
    whichever is less, and shifted by the sizes of the buckets before. Whole rows decide the bucket, so
    no task holds a whole shard or all rows of a frequent key.
    """
    df = df.drop("shard", "slot", "grown_shard")
    n = len(weights)
    scored = (
        df.withColumn("_costs", rendezvous_scores(F.col(key), [*weights, new_weight]))
        .withColumn("shard", F.array_min(F.slice("_costs", 1, n))["shard"])
        .withColumn("grown_shard", F.array_min("_costs")["shard"])
        .drop("_costs")
    )
    long = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if isinstance(f.dataType, (StringType, BinaryType))]
    rows, size = df.agg(F.count(F.lit(1)), F.sum(sum(long, F.lit(0).cast("long")))).first()
    buckets = max(1, math.ceil(rows / (n * rows_per_bucket)), math.ceil((size or 0) / (n * bytes_per_bucket)))
    placed = scored.withColumn("_bucket", F.pmod(F.xxhash64(*df.columns, F.lit(BUCKET_SEED)), F.lit(buckets)))
    starts = (
        placed.groupBy("shard", "_bucket")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(
            "shard",
            "_bucket",
            (F.sum("_rows").over(Window.partitionBy("shard").orderBy("_bucket")) - F.col("_rows")).alias("_start"),
        )
    )
    others = [c for c in df.columns if c != key]
    within = Window.partitionBy("shard", "_bucket").orderBy(key, *others)
    return (
        placed.withColumn("_place", F.row_number().over(within) - F.lit(1))
        .join(starts, ["shard", "_bucket"])
        .withColumn("slot", (F.col("_start") + F.col("_place")).cast("long"))
        .select(*df.columns, "shard", "slot", "grown_shard")
    )
