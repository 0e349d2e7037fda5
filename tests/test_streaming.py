"""Streams end where their batch counterparts do, whatever the batches, stops and restarts. All readings are made up."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skytally.functions import presets
from skytally.operators import diagnostics as D
from skytally.operators import quality as Q
from skytally.operators import refine as R
from skytally.plans import jobs
from skytally.sources import tables as TB
from skytally.streaming import day_totals
from skytally.streaming import incremental as INC
from skytally.streaming import jobs as SJ
from skytally.streaming import replay
from skytally.streaming.live import LiveConditions

from .test_edge_cases import T0, landed, record


def rows(df):
    return Counter(tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in df.collect())


def test_restarted_stream_equals_uninterrupted_one(spark, sf0001):
    paths, _ = SJ.run_with_restarts(spark, sf0001)
    assert rows(TB.read_gold(spark, paths.gold)) == rows(jobs.transform_run(spark, sf0001))
    assert rows(TB.read_silver(spark, paths.silver)) == rows(jobs.silver_merge(spark, sf0001))


def test_streaming_monitor_last_report_equals_report_over_final_silver(spark, sf0001):
    last = SJ.streaming_quality_monitor(spark, sf0001)
    rules = Q.RuleSet.from_table(jobs.table(spark, sf0001, "check_rules"), "silver_default")
    assert rows(last) == rows(Q.quality_report(jobs.silver_merge(spark, sf0001), rules, jobs.RUN_CLOCK))


def test_landed_files_are_bounded_and_in_landing_order(spark, sf001, monkeypatch):
    monkeypatch.setattr(replay, "LINES_PER_FILE", 1000)
    lines = jobs.table(spark, sf001, "bronze_lines")
    zone = TB.new_scratch_dir(spark, "zone-test")
    replay.lay_out_landing(spark, lines, zone)
    files = spark.read.parquet(zone).groupBy(F.col("_metadata.file_modification_time").alias("at")).agg(F.count("*"), F.min("landed_at"), F.max("landed_at"))
    found = sorted(tuple(r) for r in files.collect())
    assert sum(n for _, n, _, _ in found) == lines.count() and max(n for _, n, _, _ in found) < 2000
    assert all(a[3] <= b[2] for a, b in zip(found, found[1:]))


def _line(number, city, hour, minute=0, **fields):
    at = T0.replace(hour=hour, minute=minute)
    return number, T0 + dt.timedelta(hours=number), record(city=city, ts=at.isoformat(), **fields)


@pytest.mark.parametrize("stop", [1, 2, 3, 4])
def test_gap_buckets_survive_a_stop_between_renames(spark, monkeypatch, stop):
    """Two cities share a day. A batch for one of them stops while its day is replaced, and is run again."""
    gaps = INC.StreamingGaps(TB.new_scratch_dir(spark, "buckets"))
    first = landed(spark, [_line(1, "A", 1), _line(2, "B", 1), _line(3, "B", 9)])
    second = landed(spark, [_line(4, "A", 8)])
    gaps.process_batch(first, 0)
    rename, count = TB._rename, []

    def stopping(*args):
        count.append(args)
        if len(count) == stop:
            raise OSError("made-up stop")
        rename(*args)

    monkeypatch.setattr(TB, "_rename", stopping)
    try:
        gaps.process_batch(second, 1)
    except OSError:
        pass
    monkeypatch.setattr(TB, "_rename", rename)
    gaps.process_batch(second, 1)
    expected = D.reading_gaps(R.reading_keys(first.union(second)))
    assert rows(gaps.gaps(spark)) == rows(expected) and len(rows(expected)) == 2


def test_served_conditions_ignore_late_and_repeated_lines(spark):
    batches = [
        [_line(1, "A", 5, temp=1.0), _line(2, "B", 5, temp=2.0), _line(3, "A", 4, temp=9.0)],
        [_line(4, "A", 3, temp=9.0), _line(5, "A", 5, temp=9.0), _line(6, "B", 6, temp=None), _line(7, None, 7)],
        [_line(8, "B", 7, temp=41.0, aqi=None), _line(9, "B", 7, temp=9.0), _line(10, "C", 1, temp=3.0)],
    ]
    expected = [{"A": 1.0, "B": 2.0}, {"A": 1.0, "B": 2.0}, {"A": 1.0, "B": 41.0, "C": 3.0}]
    live = LiveConditions(TB.new_scratch_dir(spark, "served"))
    for number, (batch, shown) in enumerate(zip(batches, expected, strict=True)):
        for _ in range(2):  # a batch that is run again after a stop changes nothing
            live.process_batch(landed(spark, batch), number)
            found = live.conditions(spark).collect()
            assert {r["city"]: r["temperature_c"] for r in found} == shown and len(found) == len(shown)
    hot = {r["city"]: (r["aqi_category"], r["extreme_weather_flag"]) for r in found}["B"]
    assert hot == ("Very Unhealthy", True)


def test_reports_from_day_totals_read_changed_days_only(spark, monkeypatch):
    """Days are appended to, replaced and left alone, and the rules change; each report equals a full one."""
    path, totals = TB.new_scratch_dir(spark, "silver"), TB.new_scratch_dir(spark, "totals")
    days = [T0.date() + dt.timedelta(days=n) for n in range(3)] + [None]
    counted, count = [], Q.partial_totals

    def watched(df, *args):
        counted.append({r[0] for r in df.select("ingestion_date").distinct().collect()})
        return count(df, *args)

    monkeypatch.setattr(Q, "partial_totals", watched)

    def silver(day, **fields):
        row = {"city": "A", "country": "NO", "ingested_at": T0, "temperature_c": 1.0, "ingestion_date": day} | fields
        return spark.createDataFrame([tuple(row.get(f.name) for f in presets.SILVER_SCHEMA)], presets.SILVER_SCHEMA)

    def check(read, rules=Q.SILVER_DEFAULT):
        counted.clear()
        stored = TB.read_silver(spark, path)
        found = day_totals.quality_report(stored, rules, jobs.RUN_CLOCK, totals)
        assert rows(found) == rows(Q.quality_report(stored, rules, jobs.RUN_CLOCK))
        assert set().union(*counted) == read

    check(set())
    for n, day in enumerate(days):
        TB.write_silver(silver(day, temperature_c=99.0 if n == 1 else 1.0, country=None if n == 2 else "NO"), path)
        check({day})
    check(set())
    TB.write_silver(silver(days[0], ingested_at=T0 + dt.timedelta(days=9)), path)
    check({days[0]})
    TB.replace_partitions(silver(days[1]), path, "ingestion_date", [days[1]])
    check({days[1]})
    TB.replace_partitions(silver(days[2]).limit(0), path, "ingestion_date", [days[2]])
    check(set())
    check({days[0], days[1], None}, Q.RuleSet("short", Q.SILVER_DEFAULT.rules[:6]))


@pytest.mark.parametrize("job", ["live_conditions", "reading_gaps_stream", "streaming_silver_merge", "incremental_refresh", "streaming_quality_monitor", "incremental_restart"])
def test_streams_take_no_more_batches_for_more_files(spark, sf0001, monkeypatch, job):
    """Stops each job where its stream would start, and looks at what the stream would take at once."""
    monkeypatch.setattr(replay, "LINES_PER_FILE", 50)
    slices = jobs.table(spark, sf0001, "bronze_lines").select(replay.slice_number().alias("n")).distinct().count()

    def stopped(spark, process_batch, zone, checkpoint, *, max_files_per_trigger=1):
        files = len(TB.list_files(spark, zone))
        assert files > max_files_per_trigger and math.ceil(files / max_files_per_trigger) <= slices
        raise InterruptedError

    monkeypatch.setattr(INC, "run_available", stopped)
    with pytest.raises(InterruptedError):
        getattr(SJ, job)(spark, sf0001)
