"""Edge cases of the Silver and Gold rules, on small rows built here.

All cities, stamps and measures below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from skytally.functions import expressions as X
from skytally.functions import presets
from skytally.operators import quality as Q
from skytally.operators import refine as R
from skytally.operators import summarize as S
from skytally.sources import landing as L

UTC = dt.timezone.utc


def landed(spark, records):
    """Landing lines from (line_id, landed_at, text) triples."""
    return spark.createDataFrame(
        [(i, f"landing/{i}.json", t, text) for i, t, text in records], presets.LANDING_LINES_SCHEMA
    )


def record(city="Testville", country="TV", ts="2025-10-01T10:00:00+00:00", temp=12.5, wind=5.0, aqi=40, **extra):
    rec = {
        "city": city,
        "country": country,
        "latitude": 1.0,
        "longitude": 2.0,
        "ingested_at": ts,
        "weather_raw": {"current": {"temperature_2m": temp, "relative_humidity_2m": 50, "wind_speed_10m": wind, "precipitation": 0.0, "weather_code": 1}},
        "air_quality_raw": {"current": {"pm2_5": 1.0, "pm10": 2.0, "us_aqi": aqi}},
    }
    rec.update(extra)
    return json.dumps(rec)


def silver_rows(spark, rows):
    """Silver rows from dicts; missing columns are null."""
    base = {c: None for c in presets.SILVER_COLUMNS}
    full = [{**base, **r} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in presets.SILVER_COLUMNS) for r in full], presets.SILVER_SCHEMA)


T0 = dt.datetime(2025, 10, 1, 10, 0, tzinfo=UTC)
D0 = dt.date(2025, 10, 1)


def day_rows(spark, values, column):
    return silver_rows(
        spark,
        [
            {"city": "A", "country": "AA", "ingested_at": T0 + dt.timedelta(minutes=i), "ingestion_date": D0, "temperature_c": 10.0, column: v}
            for i, v in enumerate(values)
        ],
    )


@pytest.mark.parametrize(
    "values,expected",
    [
        ([50.0], "Good"),
        ([50.0, 50.8], "Good"),  # mean 50.4
        ([50.0, 51.0], "Moderate"),  # mean 50.5 rounds up
        ([100.0], "Moderate"),
        ([150.0], "Unhealthy for Sensitive Groups"),
        ([200.0], "Unhealthy"),
        ([201.0], "Very Unhealthy"),
        ([None], "Very Unhealthy"),
    ],
)
def test_gold_band_reads_the_rounded_mean(spark, values, expected):
    g = S.gold_daily(day_rows(spark, values, "us_aqi")).first()
    assert g["aqi_category"] == expected


@pytest.mark.parametrize(
    "column,values,expected",
    [
        ("temperature_c", [39.94], False),
        ("temperature_c", [39.95], True),
        ("temperature_c", [-19.95], True),
        ("wind_speed_kmh", [59.9, 60.0], True),  # mean 59.95 rounds to 60.0
    ],
)
def test_gold_flag_reads_rounded_values(spark, column, values, expected):
    rows = day_rows(spark, values, column)
    if column != "wind_speed_kmh":
        rows = rows.withColumn("wind_speed_kmh", F.lit(1.0))
    assert S.gold_daily(rows).first()["extreme_weather_flag"] is expected


def test_unknown_wind_makes_gold_flag_null_but_summary_false(spark):
    rows = day_rows(spark, [20.0], "temperature_c")
    assert S.gold_daily(rows).first()["extreme_weather_flag"] is None
    assert S.conditions_summary(rows).first()["extreme_weather_flag"] is False


def test_rounding_is_exact_at_ties(spark):
    # as decimals the mean of these is exactly 0.25, a tie that rounds up; in binary it need not be
    rows = day_rows(spark, [0.1, 0.2, 0.3, 0.4], "humidity_pct")
    assert S.gold_daily(rows).first()["avg_humidity_pct"] == 0.3
    neg = day_rows(spark, [-0.04, -0.06], "humidity_pct")
    assert S.gold_daily(neg).first()["avg_humidity_pct"] == -0.1
    zero = day_rows(spark, [-0.04], "humidity_pct")
    assert str(S.gold_daily(zero).first()["avg_humidity_pct"]) == "0.0"


def test_nan_and_infinity_count_as_null_in_gold(spark):
    rows = day_rows(spark, [float("nan"), float("inf"), 4.0], "humidity_pct")
    assert S.gold_daily(rows).first()["avg_humidity_pct"] == 4.0


def test_copy_without_temperature_never_wins(spark):
    t1 = dt.datetime(2025, 10, 1, 11, tzinfo=UTC)
    t2 = dt.datetime(2025, 10, 1, 12, tzinfo=UTC)
    lines = landed(spark, [(1, t1, record(temp=None)), (2, t2, record(temp=7.5))])
    out = R.silver_transform(lines).collect()
    assert [(r["line_id"], r["temperature_c"]) for r in out] == [(2, 7.5)]


def test_one_instant_written_with_two_offsets_is_one_reading(spark):
    t1 = dt.datetime(2025, 10, 2, tzinfo=UTC)
    lines = landed(
        spark,
        [(1, t1, record(ts="2025-10-01T22:00:00+00:00")), (2, t1, record(ts="2025-10-02T01:00:00+03:00"))],
    )
    out = R.silver_transform(lines).collect()
    assert len(out) == 1 and out[0]["line_id"] == 1


def test_bad_stamp_gives_null_time_and_completeness_blocks(spark):
    lines = landed(spark, [(1, T0, record(ts="nope")), (2, T0, record(ts="2025-02-30T00:00:00Z"))])
    flat = R.silver_flatten(lines)
    assert [r["ingested_at"] for r in flat.collect()] == [None, None]
    report = Q.quality_report(flat, Q.SILVER_DEFAULT, "2025-10-01T12:00:00Z").collect()
    assert report[0]["name"] == "completeness" and report[0]["status"] == "FAIL (blocking)"


def test_stamp_without_offset_is_utc_and_date_is_the_written_one(spark):
    lines = landed(spark, [(1, T0, record(ts="2025-10-01T23:30:00")), (2, T0, record(ts="2025-10-01T23:30:00-05:00"))])
    out = {r["line_id"]: r for r in R.silver_flatten(lines).collect()}
    assert out[1]["ingested_at"].replace(tzinfo=None) == dt.datetime(2025, 10, 1, 23, 30)
    assert out[2]["ingestion_date"] == dt.date(2025, 10, 1)


def test_malformed_lines_give_nulls_and_odd_values_stay_field_local(spark):
    truncated = record()[:-40]
    nan_line = record().replace('"us_aqi": 40', '"us_aqi": NaN')
    lines = landed(
        spark,
        [
            (1, T0, truncated),
            (2, T0, "<html>502</html>"),
            (3, T0, ""),
            (4, T0, record(temp="8.3")),
            (5, T0, nan_line),
            (6, T0, record(collector={"host": "made-up"})),
        ],
    )
    out = {r["line_id"]: r for r in R.silver_flatten(lines).collect()}
    assert all(out[i]["city"] is None for i in (1, 2, 3))
    assert out[4]["temperature_c"] is None and out[4]["city"] == "Testville"
    assert out[5]["us_aqi"] != out[5]["us_aqi"]  # NaN stays NaN
    assert out[6]["temperature_c"] == 12.5


def test_strict_scan_names_the_first_drifting_line(spark):
    good = landed(spark, [(5, T0, record())])
    assert L.bronze_scan_strict(good).count() == 1
    renamed = record().replace("temperature_2m", "temperature2m")
    drifting = landed(spark, [(9, T0, record(temp="8.3")), (7, T0, renamed), (8, T0, record())])
    with pytest.raises(L.SchemaDriftError) as err:
        L.bronze_scan_strict(drifting)
    assert err.value.line_id == 7
    assert L.bronze_scan(drifting).count() == 3


def test_quarantine_reasons_in_order(spark):
    lines = landed(
        spark,
        [
            (1, T0, "not json"),
            (2, T0, record(city="  ")),
            (3, T0, record(country=None)),
            (4, T0, record(ts="nope")),
            (5, T0, record(temp="8.3")),
            (6, T0, record()),
        ],
    )
    got = {r["line_id"]: r["reason"] for r in L.bronze_quarantine(lines).collect()}
    assert got == {1: "not_json", 2: "missing_city", 3: "missing_country", 4: "bad_time", 5: "bad_temperature"}


def test_json_lines_and_indented_files_read_under_the_stated_layout(spark, tmp_path):
    jl = tmp_path / "jsonlines"
    jl.mkdir()
    (jl / "a.json").write_text(record(city="One") + "\n" + record(city="Two") + "\n")
    ind = tmp_path / "indented"
    ind.mkdir()
    (ind / "b.json").write_text(json.dumps(json.loads(record(city="Three")), indent=2))
    a = R.silver_flatten(L.read_landing_text(spark, str(jl))).select("city").collect()
    b = R.silver_flatten(L.read_landing_text(spark, str(ind), multi_line=True)).select("city").collect()
    assert sorted(r["city"] for r in a) == ["One", "Two"]
    assert [r["city"] for r in b] == ["Three"]


def test_value_ranges_bounds_pass_and_null_nan_fail_completeness(spark):
    rows = silver_rows(
        spark,
        [
            {"city": "A", "country": "AA", "ingested_at": T0, "temperature_c": v}
            for v in (-90.0, 60.0, 60.1, None, float("nan"))
        ],
    )
    rules = Q.SILVER_DEFAULT.rules
    ranges = {r["column_name"]: r["violations"] for r in Q.check_value_ranges(rows, rules).collect()}
    assert ranges["temperature_c"] == 1
    nulls = {r["column_name"]: r["null_count"] for r in Q.check_completeness(rows, rules).collect()}
    assert nulls["temperature_c"] == 2


def test_examples_are_the_five_smallest_labels_with_repeats(spark):
    cities = ["G", "B", "F", "B", "E", "D", "C"]
    rows = silver_rows(spark, [{"city": c, "temperature_c": 99.0} for c in cities] + [{"city": None, "temperature_c": 99.0}])
    out = Q.range_violation_examples(rows, Q.SILVER_DEFAULT.rules).collect()
    assert len(out) == 1
    assert out[0]["violations"] == 8 and out[0]["examples"] == ["B", "B", "C", "D", "E"]


@pytest.mark.parametrize(
    "age,passed",
    [(dt.timedelta(minutes=180), True), (dt.timedelta(minutes=180, seconds=1), False), (dt.timedelta(minutes=-5), True)],
)
def test_freshness_limit_is_inclusive_and_only_warns(spark, age, passed):
    now = dt.datetime(2026, 1, 1, tzinfo=UTC)
    rows = silver_rows(spark, [{"city": "A", "ingested_at": now - age, "temperature_c": 1.0}])
    r = Q.check_freshness(rows, Q.SILVER_DEFAULT.rules, "2026-01-01T00:00:00Z").first()
    assert r["passed"] is passed and r["blocking"] is False


def test_empty_table_blocks_freshness_and_row_count(spark):
    rows = silver_rows(spark, [])
    report = {r["name"]: r for r in Q.quality_report(rows, Q.SILVER_DEFAULT, "2026-01-01T00:00:00Z").collect()}
    assert report["freshness"]["status"] == "FAIL (blocking)"
    assert report["row_count"]["status"] == "FAIL (blocking)"


def test_absent_columns_block_except_ranges(spark):
    rows = silver_rows(spark, [{"city": "A", "temperature_c": 1.0}]).drop("ingested_at", "us_aqi")
    rules = Q.SILVER_DEFAULT.rules
    comp = {r["column_name"]: r["passed"] for r in Q.check_completeness(rows, rules).collect()}
    assert comp["ingested_at"] is False
    rng = {r["column_name"]: (r["present"], r["passed"]) for r in Q.check_value_ranges(rows, rules).collect()}
    assert rng["us_aqi"] == (False, True)
    fresh = Q.check_freshness(rows, rules, "2026-01-01T00:00:00Z").first()
    assert fresh["passed"] is False and fresh["blocking"] is True


def test_text_temperature_fails_schema_without_breaking_ranges(spark):
    rows = spark.createDataFrame([("A", "12.5"), ("B", "hot")], "city string, temperature_c string")
    rules = Q.SILVER_DEFAULT.rules
    schema = {r["column_name"]: r["passed"] for r in Q.check_schema(rows, rules).collect()}
    assert schema["temperature_c"] is False
    rng = {r["column_name"]: r["violations"] for r in Q.check_value_ranges(rows, rules).collect()}
    assert rng["temperature_c"] == 0


def test_gate_raises_with_report_text(spark):
    rows = silver_rows(spark, [{"city": "A", "country": "AA", "ingested_at": T0, "temperature_c": 999.0}])
    with pytest.raises(Q.QualityGateError) as err:
        Q.quality_gate(Q.quality_report(rows, Q.SILVER_DEFAULT, "2025-10-01T11:00:00Z"))
    assert "FAIL (blocking)" in err.value.text and "value_ranges" in err.value.text


def test_warnings_pass_the_gate(spark):
    rows = silver_rows(spark, [{"city": "A", "country": "AA", "ingested_at": T0, "temperature_c": 9.0}])
    report = Q.quality_gate(Q.quality_report(rows, Q.SILVER_DEFAULT, "2026-01-01T00:00:00Z")).collect()
    assert [r["status"] for r in report] == ["PASS", "PASS", "PASS", "WARN", "PASS"]


def test_gold_does_not_depend_on_partitioning(spark):
    rows = day_rows(spark, [1.0, 2.0, 3.5, 4.25, None, 7.0], "us_aqi")
    a = sorted(S.gold_daily(rows.repartition(1)).collect())
    b = sorted(S.gold_daily(rows.repartition(5)).collect())
    assert a == b
    assert sum(r["reading_count"] for r in a) == rows.count()


def test_results_do_not_depend_on_the_session_time_zone(spark):
    lines = landed(
        spark,
        [
            (1, T0, record(ts="2025-10-01T23:30:00")),
            (2, T0, record(ts="2025-10-01T23:30:00-05:00")),
            (3, T0, record(ts="2025-10-02T00:30:00Z")),
        ],
    )

    def snapshot():
        flat = R.silver_flatten(lines).select(
            "line_id", F.unix_micros("ingested_at").alias("us"), "ingestion_date", X.utc_date("ingested_at").alias("d"),
            X.utc_hour("ingested_at").alias("h"), X.iso_utc_text("ingested_at").alias("text"),
        )
        return sorted(map(tuple, flat.collect()))

    before = snapshot()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert before[0][4] == 23 and before[1][3] == dt.date(2025, 10, 2)
