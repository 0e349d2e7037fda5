"""Tables, merges, locations and ingestion on small rows built here.

Location names, coordinates, HTTP bodies and errors are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from skytally.functions import presets
from skytally.operators import quality as Q
from skytally.operators import refine as R
from skytally.operators import summarize as S
from skytally.plans import batch as B
from skytally.plans import jobs as J
from skytally.sources import landing as L
from skytally.sources import tables as TB

from .test_edge_cases import T0, landed, record, silver_rows

UTC = dt.timezone.utc


def test_merge_twice_with_null_key_inserts_nothing_the_second_time(spark):
    path = TB.new_scratch_dir(spark, "silver-test")
    batch = silver_rows(
        spark,
        [
            {"city": "A", "ingested_at": T0, "ingestion_date": dt.date(2025, 10, 1), "temperature_c": 1.0},
            {"city": None, "ingested_at": None, "temperature_c": 2.0},
            {"city": "A", "ingested_at": None, "temperature_c": 3.0},
        ],
    )
    first = TB.silver_merge(batch, path).count()
    second = TB.silver_merge(batch, path).count()
    assert (first, second) == (3, 0)
    assert TB.read_silver(spark, path).count() == 3


def _stop_at_move(monkeypatch, number: int) -> None:
    """Let the job stop right before its n-th move of a folder."""
    moves, move = [], TB._rename

    def counted(*args):
        moves.append(args)
        if len(moves) == number:
            raise InterruptedError("stopped for the test")
        move(*args)

    monkeypatch.setattr(TB, "_rename", counted)


@pytest.mark.parametrize("number", [1, 2])
def test_a_table_survives_a_stop_while_it_is_replaced(spark, monkeypatch, number):
    path = TB.new_scratch_dir(spark, "silver-test")
    day = dt.date(2025, 10, 1)
    old, new, later = (
        silver_rows(spark, [{"city": c, "ingested_at": T0, "ingestion_date": day, "temperature_c": 1.0} for c in cities]) for cities in ("AB", "ABC", "D")
    )
    TB.write_silver(old, path)
    with monkeypatch.context() as patch:
        _stop_at_move(patch, number)
        with pytest.raises(InterruptedError):
            TB.write_silver(new, path, mode="overwrite")
    assert {r["city"] for r in TB.read_silver(spark, path).collect()} == {"A", "B"}
    TB.silver_merge(later, path)
    stored = sorted(r["city"] for r in TB.read_silver(spark, path).collect())
    assert stored == (["A", "B", "D"] if number == 1 else ["A", "B", "C", "D"])


@pytest.mark.parametrize("number", [1, 2])
def test_a_gold_day_keeps_its_other_cities_after_a_stop_and_a_second_run(spark, monkeypatch, number):
    run = B.TablePaths.fresh(spark)
    day = dt.date(2025, 10, 1)
    TB.write_silver(silver_rows(spark, [{"city": c, "ingested_at": T0, "ingestion_date": day, "temperature_c": 1.0} for c in "AB"]), run.silver)
    TB.write_gold(S.gold_daily(TB.read_silver(spark, run.silver)), run.gold)
    added = silver_rows(spark, [{"city": "A", "ingested_at": T0 + dt.timedelta(hours=1), "ingestion_date": day, "temperature_c": 3.0}])
    TB.silver_merge(added, run.silver)
    with monkeypatch.context() as patch:
        _stop_at_move(patch, number)
        with pytest.raises(InterruptedError):
            B.refresh_gold_days(spark, added, run.silver, run.gold)
    B.refresh_gold_days(spark, added, run.silver, run.gold)
    whole = S.gold_daily(TB.read_silver(spark, run.silver))
    assert sorted(map(str, TB.read_gold(spark, run.gold).collect())) == sorted(map(str, whole.select(*presets.GOLD_COLUMNS).collect()))


def test_stored_values_win_over_the_batch(spark):
    path = TB.new_scratch_dir(spark, "silver-test")
    B.seed_silver(silver_rows(spark, [{"city": "A", "ingested_at": T0, "ingestion_date": dt.date(2025, 10, 1), "temperature_c": 1.0}]), path)
    batch = silver_rows(spark, [{"city": "A", "ingested_at": T0, "ingestion_date": dt.date(2025, 10, 1), "temperature_c": 5.0}])
    assert TB.silver_merge(batch, path).count() == 0
    assert [r["temperature_c"] for r in TB.read_silver(spark, path).collect()] == [1.0]


def test_merge_finds_stored_keys_written_with_another_offset(spark):
    path = TB.new_scratch_dir(spark, "silver-test")
    # stored under the written (local) date, one day after the UTC date
    B.seed_silver(silver_rows(spark, [{"city": "A", "ingested_at": T0, "ingestion_date": dt.date(2025, 10, 2), "temperature_c": 1.0}]), path)
    batch = silver_rows(spark, [{"city": "A", "ingested_at": T0, "ingestion_date": dt.date(2025, 10, 1), "temperature_c": 1.0}])
    assert TB.silver_merge(batch, path).count() == 0


def test_merge_finds_a_stored_key_filed_under_a_far_day(spark):
    path = TB.new_scratch_dir(spark, "silver-test")
    B.seed_silver(silver_rows(spark, [{"city": "A", "ingested_at": T0, "ingestion_date": dt.date(2025, 9, 20), "temperature_c": 1.0}]), path)
    batch = silver_rows(spark, [{"city": "A", "ingested_at": T0, "ingestion_date": dt.date(2025, 10, 1), "temperature_c": 1.0}])
    assert TB.silver_merge(batch, path).count() == 0


def test_overwrite_leaves_nothing_of_the_old_table(spark):
    path = TB.new_scratch_dir(spark, "gold-test")
    old = S.gold_daily(silver_rows(spark, [{"city": "Old", "ingestion_date": dt.date(2025, 1, 1), "temperature_c": 1.0}]))
    new = S.gold_daily(silver_rows(spark, [{"city": "New", "ingestion_date": dt.date(2025, 1, 2), "temperature_c": 2.0}]))
    TB.write_gold(old, path)
    kept = TB.table_overwrite(new.select(*presets.GOLD_COLUMNS), path, partition_by=["ingestion_date"])
    assert [r["city"] for r in TB.read_gold(spark, path).collect()] == ["New"]
    assert kept is not None and TB.path_exists(spark, kept)


def test_replace_partitions_touches_only_the_listed_days(spark):
    path = TB.new_scratch_dir(spark, "silver-test")
    days = [dt.date(2025, 10, d) for d in (1, 2, 3)]
    B.seed_silver(silver_rows(spark, [{"city": f"S{d.day}", "ingestion_date": d, "temperature_c": 1.0} for d in days] + [{"city": "N", "temperature_c": 1.0}]), path)
    new = silver_rows(spark, [{"city": "R2", "ingestion_date": days[1], "temperature_c": 2.0}])
    TB.replace_partitions(new, path, "ingestion_date", [days[1], days[2]])
    got = sorted((r["city"], r["ingestion_date"]) for r in TB.read_silver(spark, path).collect())
    assert got == sorted([("S1", days[0]), ("R2", days[1]), ("N", None)], key=str)
    with pytest.raises(ValueError):
        TB.replace_partitions(new, path, "ingestion_date", [days[0]])


def test_blocked_refresh_leaves_gold_unchanged(spark):
    root = TB.new_scratch_dir(spark, "gated-test")
    paths = B.TablePaths.under(root)
    lines = landed(spark, [(1, T0, record(temp=999.0))])
    lines.write.parquet(paths.landing)
    TB.write_gold(S.gold_daily(silver_rows(spark, [{"city": "Kept", "ingestion_date": dt.date(2025, 1, 1), "temperature_c": 1.0}])), paths.gold)
    with pytest.raises(Q.QualityGateError):
        B.gated_refresh(spark, paths.landing, paths.silver, paths.gold, Q.SILVER_DEFAULT, as_of="2025-10-01T11:00:00Z")
    assert [r["city"] for r in TB.read_gold(spark, paths.gold).collect()] == ["Kept"]


def test_transform_run_is_idempotent(spark):
    root = TB.new_scratch_dir(spark, "transform-test")
    paths = B.TablePaths.under(root)
    t1 = dt.datetime(2025, 10, 1, 10, 5, tzinfo=UTC)
    landed(spark, [(1, t1, record()), (2, t1, record()), (3, t1, record(city="Other"))]).write.parquet(paths.landing)
    first = B.transform_run(spark, paths.landing, paths.silver, paths.gold).count()
    gold1 = sorted(TB.read_gold(spark, paths.gold).collect())
    second = B.transform_run(spark, paths.landing, paths.silver, paths.gold).count()
    assert (first, second) == (2, 0)
    assert sorted(TB.read_gold(spark, paths.gold).collect()) == gold1


def test_csv_round_trip_keeps_commas_quotes_and_line_breaks(spark):
    rows = silver_rows(
        spark,
        [
            {"city": 'Comma, "Quoted"', "country": "X\nY", "temperature_c": 1.5},
            {"city": "", "country": None, "temperature_c": None},
            {"city": "  Blanks around ", "country": " Z", "temperature_c": 2.0},
        ],
    )
    summary = S.conditions_summary(rows)
    out = TB.new_scratch_dir(spark, "csv-test")
    B.export_csv(summary, out)
    back = B.read_conditions_csv(spark, out)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, summary.collect()), key=str)
    header = spark.read.text(out).first()["value"]
    assert header == ",".join(presets.CONDITIONS_COLUMNS)


def test_no_python_between_landing_and_gold(spark):
    lines = landed(spark, [(1, T0, record())])
    plan = S.gold_daily(B.R.silver_rows(lines))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_gold_scan_reads_only_needed_columns(spark, sf001):
    df = S.gold_daily(spark.read.parquet(f"{sf001}/silver_history.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<city:string,country:string,ingestion_date:date,temperature_c:double" in plan
    assert "latitude" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_landing_is_append_only_and_keeps_null_and_unknown_fields(spark):
    from skytally.sources import landing as L

    out = TB.new_scratch_dir(spark, "landing-test")
    t1 = dt.datetime(2025, 10, 1, 23, 59, tzinfo=UTC)
    t2 = dt.datetime(2025, 10, 2, 0, 1, tzinfo=UTC)
    lines = landed(spark, [(1, t1, record(country=None, collector={"host": "made-up"})), (2, t2, record()), (3, t2, "<html>")])
    L.bronze_write(lines, out)
    first_files = TB.count_data_files(spark, out)
    L.bronze_write(lines, out)
    assert TB.count_data_files(spark, out) == 2 * first_files
    back = L.read_landed_json_lines(spark, out)
    per_day = sorted((r["run_date"], r["n"]) for r in back.groupBy("run_date").agg(F.count(F.lit(1)).alias("n")).collect())
    assert per_day == [(dt.date(2025, 10, 1), 2), (dt.date(2025, 10, 2), 2)]
    texts = [json.loads(r["line"]) for r in back.collect()]
    assert any("country" in t and t["country"] is None and t.get("collector") == {"host": "made-up"} for t in texts)


def test_landed_lines_take_less_room_than_their_text(spark, tmp_path):
    from skytally.sources import landing as L

    day = dt.datetime(2025, 10, 1, 8, tzinfo=UTC)
    lines = landed(spark, [(i, day, record(city=f"Made-up {i}")) for i in range(200)]).coalesce(1)
    L.bronze_write(lines, str(tmp_path / "zone"))
    stored = sum(f.stat().st_size for f in (tmp_path / "zone").rglob("part-*"))
    texts = [r["line"] for r in lines.collect()]
    assert stored * 4 < sum(map(len, texts))
    assert sorted(r["line"] for r in L.read_landed_json_lines(spark, str(tmp_path / "zone")).collect()) == sorted(texts)


def test_compaction_keeps_every_line_in_fewer_files_per_day(spark):
    from skytally.sources import landing as L

    t = dt.datetime(2025, 10, 1, 8, tzinfo=UTC)
    rows = [(i, f"landing/2025-10-01/f{i % 5}.json", t, record(city=f"C{i}")) for i in range(40)]
    lines = spark.createDataFrame(rows, presets.LANDING_LINES_SCHEMA)
    out = TB.new_scratch_dir(spark, "compact-test")
    other = spark.createDataFrame([(99, "landing/2025-10-02/f.json", t + dt.timedelta(days=1), record(city="Next day"))], lines.schema)
    L.store_by_day(lines.repartition(8).unionByName(other), out)
    assert TB.count_data_files(spark, f"{out}/landed_date=2025-10-01") > 4
    L.bronze_compaction(lines, out)
    rows += other.collect()
    back = L.read_compacted(spark, out)
    assert sorted((r["line_id"], r["line"]) for r in back.collect()) == sorted((r[0], r[3]) for r in rows)
    assert TB.count_data_files(spark, f"{out}/landed_date=2025-10-01") < 5


def test_compaction_gives_each_file_of_a_large_day_its_own_task(spark):
    t = dt.datetime(2025, 10, 1, 8, tzinfo=UTC)
    rows = [(i, f"landing/f{i}.json", t + dt.timedelta(days=i % 20 // 19), f"{i:01000d}") for i in range(2000)]
    lines = spark.createDataFrame(rows, presets.LANDING_LINES_SCHEMA)
    dealt = L.deal_to_files(lines, L.compaction_plan(lines, 100_000), 50_000)
    assert sorted(dealt.collect()) == sorted(lines.collect())
    held = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert len(held) == 20 and max(held) < 150
    out = TB.new_scratch_dir(spark, "compact-large")
    L.store_by_day(lines, out)
    L.bronze_compaction(lines, out, 100_000)
    assert [TB.count_data_files(spark, f"{out}/landed_date=2025-10-0{d}") for d in (1, 2)] == [19, 1]
    assert L.read_compacted(spark, out).count() == 2000


def test_hourly_cycle_takes_over_lines_landed_earlier(spark, sf0001, monkeypatch):
    paths = B.TablePaths.fresh(spark)
    monkeypatch.setattr(B.TablePaths, "fresh", staticmethod(lambda spark: paths))
    assert J.hourly_cycle(spark, sf0001).count() > 0
    silver = TB.read_silver(spark, paths.silver)
    for readings in (J.silver_transform(spark, sf0001), R.silver_rows(L.read_landing_text(spark, f"{paths.landing}/envelopes"))):
        keys = readings.select(*presets.READING_KEY)
        assert keys.count() > 0 and keys.subtract(silver.select(*presets.READING_KEY)).count() == 0
