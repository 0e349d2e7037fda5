"""Approximate queries against exact answers, and landed records against their sources."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from skytally.functions import expressions as X
from skytally.operators import refine as R
from skytally.plans import jobs


def _rank_ok(values: list[float], got: float, q: float, tol: float = 0.01) -> bool:
    """`got` is a value of the group whose rank lies within `tol` of the count from q * count."""
    n = len(values)
    if got not in values:
        return False
    lo = sum(v < got for v in values)
    hi = sum(v <= got for v in values)
    return lo - tol * n <= q * n <= hi + tol * n


def test_approx_distinct_keys_within_five_percent(spark, sf001):
    got = {r["landed_date"]: r for r in jobs.approx_distinct_keys(spark, sf001).collect()}
    clean = R.silver_clean(R.silver_flatten(jobs.table(spark, sf001, "bronze_lines")))
    exact = (
        clean.groupBy(X.utc_date("landed_at").alias("d"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.struct("city", "ingested_at")).alias("k"))
        .collect()
    )
    assert len(exact) == len(got)
    for r in exact:
        g = got[r["d"]]
        assert g["lines"] == r["n"]
        assert abs(g["distinct_keys"] - r["k"]) <= 0.05 * r["k"]


def test_measure_quantiles_are_values_at_the_right_rank(spark, sf001):
    got = {r["country"]: r for r in jobs.approx_measure_quantiles(spark, sf001).collect()}
    silver = jobs.table(spark, sf001, "silver_history")
    groups: dict = {}
    for r in silver.select("country", "temperature_c", "us_aqi").collect():
        g = groups.setdefault(r["country"], {"n": 0, "t": [], "a": []})
        g["n"] += 1
        for key, v in (("t", r["temperature_c"]), ("a", r["us_aqi"])):
            if v is not None and v == v:
                g[key].append(v)
    assert set(groups) == set(got)
    for country, g in groups.items():
        row = got[country]
        assert row["readings"] == g["n"]
        for key, col in (("t", "temp"), ("a", "aqi")):
            for q, suffix in ((0.5, "p50"), (0.95, "p95")):
                value = row[f"{col}_{suffix}"]
                if g[key]:
                    assert _rank_ok(g[key], value, q), (country, col, suffix)
                else:
                    assert value is None


def test_landing_latency_quantiles_are_values_at_the_right_rank(spark, sf001):
    got = {r["landed_date"]: r for r in jobs.landing_latency_quantiles(spark, sf001).collect()}
    flat = R.silver_flatten(jobs.table(spark, sf001, "bronze_lines")).where(F.col("ingested_at").isNotNull())
    delays: dict = {}
    for r in flat.select(X.utc_date("landed_at").alias("d"), X.seconds_between("landed_at", "ingested_at").alias("s")).collect():
        delays.setdefault(r["d"], []).append(r["s"])
    assert set(delays) == set(got)
    for d, values in delays.items():
        row = got[d]
        assert row["lines"] == len(values)
        for q, name in ((0.5, "p50_seconds"), (0.95, "p95_seconds"), (0.99, "p99_seconds")):
            assert _rank_ok(values, row[name], q), (d, name)


def test_landed_envelopes_carry_the_bodies_unchanged(spark, sf001):
    landed = {(r["run_id"], r["city"]): r for r in jobs.ingest_run(spark, sf001).collect()}
    built = {(r["run_id"], r["city"]): r for r in jobs.bronze_envelope(spark, sf001).collect()}
    assert set(landed) == set(built)
    for key, b in built.items():
        a = landed[key]
        assert json.loads(a["weather_raw"]) == json.loads(b["weather_raw"])
        assert json.loads(a["air_quality_raw"]) == json.loads(b["air_quality_raw"])
        assert (a["country"], a["latitude"], a["longitude"]) == (b["country"], b["latitude"], b["longitude"])
        assert a["ingested_at"] == b["ingested_at"] and a["run_date"].isoformat() == a["ingested_at"][:10]


def test_offline_records_are_the_replayed_recordings(spark, sf001):
    landed = {r["slug"]: r for r in jobs.offline_ingest(spark, sf001).collect()}
    replay = {r["slug"]: r for r in jobs.replay_recordings(spark, sf001).collect() if r["decodes"]}
    assert set(landed) == set(replay)
    for slug, r in replay.items():
        a = landed[slug]
        assert (a["city"], a["country"], a["latitude"], a["longitude"]) == (r["city"], r["country"], r["latitude"], r["longitude"])
        assert a["ingested_at"] == "2026-01-01T00:00:00+00:00" and a["run_date"].isoformat() == "2026-01-01"
        if a["weather_raw"] is not None:
            t = json.loads(a["weather_raw"]).get("current", {}).get("temperature_2m")
            assert t == r["temperature_c"] or (r["temperature_c"] is None and not isinstance(t, (int, float)))
