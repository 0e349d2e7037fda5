"""Quarantine, corrections, imports, conformed names, episodes and live calls on small rows. All readings are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from skytally.operators import episodes, over_time
from skytally.operators import quality as Q
from skytally.operators import refine as R
from skytally.operators import summarize as S
from skytally.plans import batch as B
from skytally.plans import corrections, vetted
from skytally.sources import calls
from skytally.sources import landing as L
from skytally.sources import tables as TB

from .test_edge_cases import D0, T0, UTC, landed, record, silver_rows

AS_OF = "2025-10-01T12:00:00Z"


def _stored(spark, *rows):
    base = {"country": "AA", "ingested_at": T0, "ingestion_date": D0, "temperature_c": 10.0, "humidity_pct": 50.0}
    return silver_rows(spark, [{**base, **r} for r in rows])


def _content(df):
    return sorted(map(repr, df.collect()))


def test_fields_keep_their_json_type_and_nothing_may_follow_an_object(spark):
    lines = landed(
        spark,
        [
            (1, T0, record(city=123)),
            (2, T0, record(temp="NaN", aqi="Infinity")),
            (3, T0, record(temp=float("nan"))),
            (4, T0, record() + " trailing"),
            (5, T0, record() + "}"),
            (6, T0, record() + "]"),
            (7, T0, record() + ',{"a":1}'),
            (8, T0, f" \t{record()}\r\n"),
        ],
    )
    got = {r["line_id"]: r for r in L.bronze_scan(lines).collect()}
    assert got[1]["city"] is None and got[1]["temperature_2m"] == 12.5
    assert got[2]["temperature_2m"] is None and got[2]["us_aqi"] is None and got[2]["city"] == "Testville"
    assert got[3]["temperature_2m"] != got[3]["temperature_2m"]
    assert all(got[i]["city"] is None and got[i]["latitude"] is None for i in (4, 5, 6, 7)) and got[8]["city"] == "Testville"
    assert {r["line_id"]: r["reason"] for r in L.bronze_quarantine(lines).collect()} == {
        1: "missing_city", 2: "bad_temperature", 4: "not_json", 5: "not_json", 6: "not_json", 7: "not_json"
    }
    with pytest.raises(L.SchemaDriftError, match="landing line 4 .* not one JSON object"):
        L.bronze_scan_strict(lines.where("line_id = 4 or line_id = 8"))


def test_large_finite_measures_do_not_vanish(spark):
    gold = S.gold_daily(_stored(spark, {"city": "A", "wind_speed_kmh": 3e15}, {"city": "A", "wind_speed_kmh": 1e15})).first()
    assert gold["avg_wind_speed_kmh"] == 2e15
    with pytest.raises(Exception, match="too large to aggregate"):
        S.gold_daily(_stored(spark, {"city": "A", "wind_speed_kmh": 1e30})).collect()


def test_two_range_rules_on_one_column_count_apart_and_dates_have_no_range(spark):
    silver = _stored(spark, {"city": "A", "temperature_c": 70.0}, {"city": "B", "temperature_c": -95.0}, {"city": "C", "temperature_c": 65.0})
    rules = [Q.Rule("value_ranges", "temperature_c", high=60.0), Q.Rule("value_ranges", "temperature_c", low=-90.0), Q.Rule("value_ranges", "ingestion_date", low=0.0)]
    assert sorted(map(tuple, Q.range_violation_examples(silver, rules).collect())) == [("temperature_c", 1, ["B"]), ("temperature_c", 2, ["A", "C"])]
    assert [r["violations"] for r in Q.check_value_ranges(silver, rules).collect()] == [2, 1, 0]


def test_dedup_keeps_the_smallest_values_and_conditions_are_ordered(spark):
    rows = [{"city": "A", "humidity_pct": None}, {"city": "A", "humidity_pct": 40.0}, {"city": "A", "humidity_pct": 60.0}, {"city": "B", "temperature_c": 30.0}]
    assert sorted((r["city"], r["humidity_pct"]) for r in R.dedup_readings(_stored(spark, *rows)).collect()) == [("A", 40.0), ("B", 50.0)]
    shown = S.conditions_summary(_stored(spark, {"city": "B"}, {"city": "A"}, {"city": "C", "temperature_c": 30.0}, {"city": "D", "temperature_c": float("nan")}))
    assert [r["city"] for r in shown.collect()] == ["C", "A", "B", "D"]


def test_bad_rows_are_set_aside_and_a_second_run_changes_nothing(spark):
    paths = B.TablePaths.fresh(spark)
    B.seed_silver(_stored(spark, {"city": "A", "temperature_c": 250.0}, {"city": "B"}, {"city": "B"}), paths.silver)
    lines = landed(spark, [(1, T0, record(city="A", temp=500)), (2, T0, record(city="A", temp=11)), (3, T0, record(city="C", country=None)), (4, T0, record(city="D"))])
    run = lambda: vetted.quarantined_refresh(spark, lines, paths.silver, paths.gold, paths.quarantine, Q.SILVER_DEFAULT, as_of=AS_OF)
    run()
    silver, gold = _content(TB.read_silver(spark, paths.silver)), _content(TB.read_gold(spark, paths.gold))
    aside = sorted((r["city"], r["line_id"] or 0, r["broken_rule"]) for r in vetted.read_quarantine(spark, paths.quarantine).collect())
    assert aside == [("A", 0, "value_ranges: temperature_c"), ("A", 1, "value_ranges: temperature_c"), ("C", 3, "completeness: country")]
    assert sorted((r["city"], r["temperature_c"]) for r in TB.read_silver(spark, paths.silver).collect()) == [("A", 11.0), ("B", 10.0), ("B", 10.0), ("D", 12.5)]
    run()
    assert _content(TB.read_silver(spark, paths.silver)) == silver and _content(TB.read_gold(spark, paths.gold)) == gold
    assert vetted.read_quarantine(spark, paths.quarantine).count() == 3


def test_a_blocked_refresh_changes_neither_table(spark):
    paths = B.TablePaths.fresh(spark)
    B.seed_silver(_stored(spark, {"city": "A"}, {"city": "B", "temperature_c": 99.0}), paths.silver)
    TB.write_gold(S.gold_daily(TB.read_silver(spark, paths.silver)), paths.gold)
    before = _content(TB.read_silver(spark, paths.silver)), _content(TB.read_gold(spark, paths.gold))
    rules = Q.RuleSet("strict", (*Q.SILVER_DEFAULT.rules, Q.Rule("row_count", min_rows=100)))
    with pytest.raises(Q.QualityGateError):
        vetted.quarantined_refresh(spark, landed(spark, [(1, T0, record())]), paths.silver, paths.gold, paths.quarantine, rules, as_of=AS_OF)
    assert (_content(TB.read_silver(spark, paths.silver)), _content(TB.read_gold(spark, paths.gold))) == before
    assert not TB.path_exists(spark, paths.quarantine)


@pytest.mark.parametrize("cuts", [[7], [1, 2, 3, 4, 5, 6, 7], [3, 7]])
def test_corrections_do_not_depend_on_runs(spark, cuts):
    """Reading A changes, changes back and moves to another day; a run that is repeated changes nothing."""
    root = TB.new_scratch_dir(spark, "corrections")
    stored = {"latitude": 1.0, "longitude": 2.0, "temperature_c": 1.0, "humidity_pct": 50.0, "wind_speed_kmh": 5.0, "precipitation_mm": 0.0, "pm2_5": 1.0, "pm10": 2.0, "us_aqi": 40.0}
    corrections.start_corrected(_stored(spark, {"city": "A", **stored}, {"city": "A", **stored}, {"city": "Old", **stored}), f"{root}/silver")
    made = [{"temp": 1.0}, {"temp": 2.0}, {"temp": None}, {"temp": 1.0}, {"temp": float("nan")}, {"temp": float("nan")}, {"temp": 3.0, "ts": "2025-09-30T23:00:00-11:00"}]
    lines = [(i, T0 + dt.timedelta(hours=i), record(city="A", country="AA", **fields)) for i, fields in enumerate(made, 1)] + [(8, T0, record(city="New", temp=5.0))]
    start = 0
    for end in cuts:
        part = landed(spark, [line for line in lines if start < line[0] <= end or (line[0] == 8 and start == 0)])
        for _ in range(2 if end == 3 else 1):
            corrections.correct_silver(part, f"{root}/silver", f"{root}/history")
        start = end
    silver = corrections.read_corrected(spark, f"{root}/silver")
    assert sorted((r["city"], r["temperature_c"], str(r["ingestion_date"]), r["revisions"]) for r in silver.collect()) == [
        ("A", 3.0, "2025-09-30", 4), ("New", 5.0, "2025-10-01", 0), ("Old", 1.0, "2025-10-01", 0)
    ]
    history = corrections.read_history(spark, f"{root}/history").orderBy("replaced_at").collect()
    assert [(str(r["temperature_c"]), r["replaced_by"]) for r in history] == [("1.0", 2), ("2.0", 4), ("1.0", 5), ("nan", 7)]


def test_imported_files_keep_their_times_and_bad_ones_are_named(spark):
    indented = json.dumps(json.loads(record(city="A")), indent=2).replace("\n", "\r\n")
    files = [("b.json", T0, "\ufeff" + indented), ("a.json", T0, record(city="A", temp=7.0)), ("cut.json", T0, indented[:-3]), ("two.json", T0, record() + record()), ("list.json", T0, "[1]")]
    table = spark.createDataFrame(files, "file_name string, modified_at timestamp, body string")
    paths = B.TablePaths.fresh(spark)
    for count in (1, 1):
        rejected = B.import_files(table, paths.landing, paths.silver)
        assert sorted(r["file_name"] for r in rejected.collect()) == ["cut.json", "list.json", "two.json"]
        assert [(r["city"], r["temperature_c"]) for r in TB.read_silver(spark, paths.silver).collect()] == [("A", 7.0)] * count
    lines = {json.dumps(json.loads(r["line"]), sort_keys=True) for r in L.read_landing_table(spark, paths.landing).collect()}
    assert json.dumps(json.loads(record(city="A")), sort_keys=True) in lines


def test_episodes_go_on_over_midnight_and_gaps_but_not_over_calm_readings(spark):
    start = dt.datetime(2025, 10, 1, 22, tzinfo=UTC)
    #: Hours after the start, and temperatures.
    made = [(0, 10.0), (1, 41.0), (3, 45.0), (60, 40.0), (80, 20.0), (81, 50.0), (82, 20.0), (83, -30.0), (100, None), (101, 42.0)]
    rows = [{"city": c, "ingested_at": start + dt.timedelta(hours=h), "temperature_c": t} for c in ("A", "B") for h, t in made] + [{"city": None, "temperature_c": 50.0}]
    found = episodes.extreme_episodes(_stored(spark, *rows)).where("city = 'A'").orderBy("episode_start").collect()
    hours = [((r["episode_start"].astimezone(UTC) - start).total_seconds() / 3600, (r["episode_end"].astimezone(UTC) - start).total_seconds() / 3600) for r in found]
    assert hours == [(1, 60), (81, 81), (83, 83), (101, 101)]
    assert [(r["readings"], r["max_temp_c"], r["min_temp_c"]) for r in found] == [(3, 45.0, 40.0), (1, 50.0, 50.0), (1, -30.0, -30.0), (1, 42.0, 42.0)]


def test_hours_show_the_latest_fresh_reading(spark):
    at = lambda h, m=0, s=0: T0.replace(hour=h, minute=m, second=s)
    rows = [{"city": "A", "ingested_at": at(10), "temperature_c": 1.0}, {"city": "A", "ingested_at": at(14, 0, 1), "temperature_c": 2.0}, {"city": "A", "ingested_at": at(14, 30), "temperature_c": 3.0}]
    shown = over_time.hourly_snapshot(_stored(spark, *rows)).orderBy("hour").collect()
    assert [(r["hour"].astimezone(UTC).hour, r["temperature_c"]) for r in shown] == [(10, 1.0), (11, 1.0), (12, 1.0), (13, 1.0), (15, 3.0), (16, 3.0), (17, 3.0)]
