"""Data-quality checks, the report and the gate.

All rules of a run are fused into one aggregation, so a report scans the data once
on the executors whatever the number of rules; only the few result rows reach the
driver (for the gate). Rules are configuration: a rule table is small and is read
to the driver to build the expressions.

Checks, in report order: completeness, schema, value_ranges, freshness, row_count.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import expressions as X
from ..functions import presets

CHECK_ORDER = ("completeness", "schema", "value_ranges", "freshness", "row_count")
ALWAYS_BLOCKING = frozenset({"completeness", "schema", "value_ranges", "row_count"})

# Expected kind -> Spark types that satisfy it (declared types, not inferred values).
KIND_TYPES: dict[str, tuple[type, ...]] = {
    "floating": (T.FloatType, T.DoubleType),
    "float": (T.FloatType, T.DoubleType),
    "integer": (T.ByteType, T.ShortType, T.IntegerType, T.LongType),
    "string": (T.StringType,),
    "boolean": (T.BooleanType,),
    "decimal": (T.DecimalType,),
    "date": (T.DateType,),
    "datetime": (T.TimestampType, T.TimestampNTZType),
}

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("blocking", T.BooleanType()),
        T.StructField("status", T.StringType()),
        T.StructField("details", T.StringType()),
    ]
)


class QualityGateError(RuntimeError):
    """A blocking check failed; carries the report rows and text."""

    def __init__(self, text: str, rows: list):
        super().__init__(text)
        self.text = text
        self.rows = rows


@dataclass(frozen=True)
class Rule:
    check: str
    column: str | None = None
    expected_kind: str | None = None
    low: float | None = None
    high: float | None = None
    max_age_minutes: int | None = None
    min_rows: int | None = None
    blocking: bool = True
    position: int = 0
    rule_set: str = ""


@dataclass(frozen=True)
class RuleSet:
    name: str
    rules: tuple[Rule, ...]

    @staticmethod
    def all_from_table(rules: DataFrame) -> list["RuleSet"]:
        """Every rule set of a rule table (`rule_set, position, check_name, column_name, ...`)."""
        by_set: dict[str, list[Rule]] = {}
        for r in rules.orderBy("rule_set", "position").collect():
            by_set.setdefault(r["rule_set"], []).append(
                Rule(
                    check=r["check_name"],
                    column=r["column_name"],
                    expected_kind=r["expected_kind"],
                    low=r["low"],
                    high=r["high"],
                    max_age_minutes=r["max_age_minutes"],
                    min_rows=r["min_rows"],
                    blocking=bool(r["blocking"]),
                    position=r["position"],
                    rule_set=r["rule_set"],
                )
            )
        return [RuleSet(name, tuple(rs)) for name, rs in by_set.items()]

    @staticmethod
    def from_table(rules: DataFrame, name: str) -> "RuleSet":
        found = [s for s in RuleSet.all_from_table(rules.where(F.col("rule_set") == name)) if s.name == name]
        return found[0] if found else RuleSet(name, ())


def _silver_default() -> RuleSet:
    rs = "silver_default"
    rules = [
        *(Rule("completeness", c) for c in ("city", "country", "ingested_at", "temperature_c")),
        Rule("schema", "temperature_c", "floating"),
        Rule("schema", "humidity_pct", "floating"),
        Rule("schema", "city", "string"),
        Rule("value_ranges", "temperature_c", low=-90.0, high=60.0),
        Rule("value_ranges", "humidity_pct", low=0.0, high=100.0),
        Rule("value_ranges", "us_aqi", low=0.0, high=500.0),
        Rule("freshness", "ingested_at", max_age_minutes=presets.FRESHNESS_LIMIT_MINUTES, blocking=False),
        Rule("row_count", min_rows=1),
    ]
    return RuleSet(
        rs,
        tuple(
            Rule(r.check, r.column, r.expected_kind, r.low, r.high, r.max_age_minutes, r.min_rows, r.blocking, i, rs)
            for i, r in enumerate(rules, start=1)
        ),
    )


# Default Silver rules: required columns, float types, ranges, 180-minute freshness, one row.
SILVER_DEFAULT = _silver_default()


def kind_matches(kind: str | None, dtype: T.DataType) -> bool:
    if kind is None:
        return False
    wanted = KIND_TYPES.get(kind.lower())
    if wanted is None:
        return dtype.simpleString() == kind.lower()
    return isinstance(dtype, wanted)


def _as_instant(name: str, dtype: T.DataType) -> Column:
    """The column as an instant: timestamps as they are, wall-clock times as UTC, text parsed."""
    if isinstance(dtype, T.TimestampType):
        return F.col(name)
    if isinstance(dtype, T.TimestampNTZType):
        return F.expr(f"timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{name}`))")
    return X.parse_instant(F.col(name).cast("string"))


def _missing(name: str, dtype: T.DataType) -> Column:
    """True where a required column holds no value; NaN is none."""
    c = F.col(name)
    return c.isNull() | F.isnan(c) if isinstance(dtype, (T.FloatType, T.DoubleType)) else c.isNull()


def _outside(rule: Rule, dtype: T.DataType) -> Column:
    """True where a number breaks the bounds of a range rule. Nulls, NaN and values that are no numbers do not."""
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.lit(False)
    v = F.col(rule.column).try_cast("double")
    below = F.lit(False) if rule.low is None else v < F.lit(rule.low)
    above = F.lit(False) if rule.high is None else v > F.lit(rule.high)
    return F.coalesce(~F.isnan(v) & (below | above), F.lit(False))


def broken_rule(schema: T.StructType, rules: Iterable[Rule]) -> Column:
    """Name of the first completeness or range rule that a row breaks, or null.

    The other checks judge a table as a whole, and rules on absent columns mark no row.
    """
    types = {f.name: f.dataType for f in schema.fields}
    found = []
    for r in rules:
        if r.column in types and r.check in ("completeness", "value_ranges"):
            breaks = _missing(r.column, types[r.column]) if r.check == "completeness" else _outside(r, types[r.column])
            found.append(F.when(breaks, F.lit(f"{r.check}: {r.column}")))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _fmt_num(c: Column) -> Column:
    return F.regexp_replace(F.format_number(c, 6), r"\.?0+$", "")


class _Evaluation:
    """One fused aggregation over the data plus the per-rule result expressions."""

    def __init__(self, df: DataFrame, rules: Sequence[Rule], as_of: str):
        fields = {f.name: f.dataType for f in df.schema.fields}
        now = X.instant_literal(as_of)
        aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
        self.results: list[tuple[Rule, dict[str, Column]]] = []
        rows = F.col("_rows")
        for i, r in enumerate(rules):
            present = r.column in fields if r.column is not None else None
            dtype = fields.get(r.column) if present else None
            res: dict[str, Column] = {"present": F.lit(present).cast("boolean")}
            if r.check == "completeness":
                if present:
                    aggs.append(F.count_if(_missing(r.column, dtype)).alias(f"_c{i}"))
                    res["null_count"] = F.col(f"_c{i}")
                    res["passed"] = F.col(f"_c{i}") == 0
                    res["details"] = F.concat(F.lit(f"{r.column}: "), F.col(f"_c{i}").cast("string"), F.lit(" null"))
                else:
                    res["passed"] = F.lit(False)
                    res["details"] = F.lit(f"{r.column}: absent")
                res["blocking"] = F.lit(True)
            elif r.check == "schema":
                actual = dtype.simpleString() if dtype is not None else None
                ok = bool(present) and kind_matches(r.expected_kind, dtype)
                res["actual_type"] = F.lit(actual).cast("string")
                res["passed"] = F.lit(ok)
                res["details"] = F.lit(
                    f"{r.column}: {'absent' if actual is None else actual}, expected {r.expected_kind}"
                )
                res["blocking"] = F.lit(True)
            elif r.check == "value_ranges":
                if present:
                    aggs.append(F.count_if(_outside(r, dtype)).alias(f"_r{i}"))
                    res["violations"] = F.col(f"_r{i}")
                    res["passed"] = F.col(f"_r{i}") == 0
                    res["details"] = F.concat(
                        F.lit(f"{r.column}: "),
                        F.col(f"_r{i}").cast("string"),
                        F.lit(f" outside [{r.low}, {r.high}]"),
                    )
                else:
                    res["passed"] = F.lit(True)
                    res["details"] = F.lit(f"{r.column}: absent, skipped")
                res["blocking"] = F.lit(True)
            elif r.check == "freshness":
                if present:
                    aggs.append(F.max(_as_instant(r.column, dtype)).alias(f"_f{i}"))
                    newest = F.col(f"_f{i}")
                    age = X.minutes_between(now, newest)
                    res["newest"] = newest
                    res["age_minutes"] = age
                    res["passed"] = (rows > 0) & F.coalesce(age <= F.lit(float(r.max_age_minutes)), F.lit(False))
                    res["blocking"] = rows == 0
                    res["details"] = F.when(rows == 0, F.lit(f"{r.column}: no rows")).otherwise(
                        F.coalesce(
                            F.concat(
                                F.lit(f"{r.column}: newest "),
                                X.iso_utc_text(newest),
                                F.lit(", "),
                                _fmt_num(age),
                                F.lit(f" min old, limit {r.max_age_minutes}"),
                            ),
                            F.lit(f"{r.column}: no values"),
                        )
                    )
                else:
                    res["passed"] = F.lit(False)
                    res["blocking"] = F.lit(True)
                    res["details"] = F.lit(f"{r.column}: absent")
            elif r.check == "row_count":
                res["row_count"] = rows
                res["passed"] = rows >= F.lit(r.min_rows)
                res["blocking"] = F.lit(True)
                res["details"] = F.concat(rows.cast("string"), F.lit(f" rows, minimum {r.min_rows}"))
            else:
                raise ValueError(f"unknown check {r.check!r}")
            self.results.append((r, res))
        self.aggregates = aggs
        self.totals = df.agg(*aggs)

    def rule_rows(self, check: str) -> DataFrame:
        """One row per rule of `check`, with every field a check query reports."""
        structs = []
        for r, res in self.results:
            if r.check != check:
                continue
            structs.append(
                F.struct(
                    F.lit(r.rule_set).cast("string").alias("rule_set"),
                    F.lit(r.position).cast("int").alias("position"),
                    F.lit(r.column).cast("string").alias("column_name"),
                    F.lit(r.expected_kind).cast("string").alias("expected_kind"),
                    F.lit(r.min_rows).cast("bigint").alias("min_rows"),
                    res["present"].alias("present"),
                    res.get("null_count", F.lit(None)).cast("bigint").alias("null_count"),
                    res.get("violations", F.lit(None)).cast("bigint").alias("violations"),
                    res.get("actual_type", F.lit(None)).cast("string").alias("actual_type"),
                    res.get("newest", F.lit(None)).cast("timestamp").alias("newest"),
                    res.get("age_minutes", F.lit(None)).cast("double").alias("age_minutes"),
                    res.get("row_count", F.lit(None)).cast("bigint").alias("row_count"),
                    res["passed"].cast("boolean").alias("passed"),
                    res["blocking"].cast("boolean").alias("blocking"),
                )
            )
        if not structs:
            empty = "rule_set string, position int, column_name string, expected_kind string, min_rows bigint, present boolean, null_count bigint, violations bigint, actual_type string, newest timestamp, age_minutes double, row_count bigint, passed boolean, blocking boolean"
            return self.totals.sparkSession.createDataFrame([], empty)
        return self.totals.select(F.inline(F.array(*structs)))

    def report_structs(self, rule_set: str | None) -> list[Column]:
        structs = []
        for pos, check in enumerate(CHECK_ORDER, start=1):
            mine = [(r, res) for r, res in self.results if r.check == check]
            passed = F.lit(True)
            for _, res in mine:
                passed = passed & F.coalesce(res["passed"], F.lit(False))
            if check in ALWAYS_BLOCKING:
                blocking = F.lit(True)
            else:
                blocking = F.lit(False)
                for _, res in mine:
                    blocking = blocking | F.coalesce(res["blocking"], F.lit(False))
            failed = [F.when(~F.coalesce(res["passed"], F.lit(False)), res["details"]) for _, res in mine]
            details = F.concat_ws("; ", *failed) if failed else F.lit("")
            details = F.when(passed, F.lit("all rules passed" if mine else "no rules")).otherwise(details)
            status = F.when(passed, F.lit("PASS")).when(blocking, F.lit("FAIL (blocking)")).otherwise(F.lit("WARN"))
            fields = [
                F.lit(pos).cast("int").alias("position"),
                F.lit(check).alias("name"),
                passed.alias("passed"),
                blocking.alias("blocking"),
                status.alias("status"),
                details.alias("details"),
            ]
            if rule_set is not None:
                fields.insert(0, F.lit(rule_set).alias("rule_set"))
            structs.append(F.struct(*fields))
        return structs


def evaluate(df: DataFrame, rules: Iterable[Rule], as_of: str) -> _Evaluation:
    return _Evaluation(df, list(rules), as_of)


def check_completeness(df: DataFrame, rules: Iterable[Rule], as_of: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Each required column must exist and hold no null (or NaN, for floating columns)."""
    ev = evaluate(df, [r for r in rules if r.check == "completeness"], as_of)
    return ev.rule_rows("completeness").select("rule_set", "position", "column_name", "present", "null_count", "passed")


def check_schema(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Each listed column must exist with a declared type of the expected kind; no scan."""
    rows = []
    fields = {f.name: f.dataType for f in df.schema.fields}
    for r in rules:
        if r.check != "schema":
            continue
        dtype = fields.get(r.column)
        rows.append(
            (
                r.rule_set,
                r.position,
                r.column,
                r.expected_kind,
                dtype.simpleString() if dtype is not None else None,
                dtype is not None and kind_matches(r.expected_kind, dtype),
            )
        )
    return df.sparkSession.createDataFrame(
        rows,
        "rule_set string, position int, column_name string, expected_kind string, actual_type string, passed boolean",
    )


def check_value_ranges(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Count values outside inclusive bounds per rule; nulls, NaN and non-numbers pass."""
    ev = evaluate(df, [r for r in rules if r.check == "value_ranges"], "1970-01-01T00:00:00Z")
    return ev.rule_rows("value_ranges").select("rule_set", "position", "column_name", "present", "violations", "passed")


def check_freshness(df: DataFrame, rules: Iterable[Rule], as_of: str) -> DataFrame:
    """Newest timestamp at most the allowed age at `as_of`; staleness only warns."""
    ev = evaluate(df, [r for r in rules if r.check == "freshness"], as_of)
    return ev.rule_rows("freshness").select(
        "rule_set", "position", "column_name", "newest", "age_minutes", "passed", "blocking"
    )


def check_row_count(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """The data must hold at least the minimum number of rows."""
    ev = evaluate(df, [r for r in rules if r.check == "row_count"], "1970-01-01T00:00:00Z")
    return ev.rule_rows("row_count").select("rule_set", "position", "min_rows", "row_count", "passed")


def quality_report(df: DataFrame, rule_set: RuleSet, as_of: str) -> DataFrame:
    """Five rows, one per check in order, without short-circuit; one scan of the data."""
    ev = evaluate(df, rule_set.rules, as_of)
    return ev.totals.select(F.inline(F.array(*ev.report_structs(None))))


def partial_totals(df: DataFrame, rule_set: RuleSet, by: str) -> DataFrame:
    """What a report needs of each part of a table: one row per value of the column `by`."""
    return df.groupBy(by).agg(*evaluate(df, rule_set.rules, "1970-01-01T00:00:00Z").aggregates)


def report_from_totals(parts: DataFrame, df: DataFrame, rule_set: RuleSet, as_of: str) -> DataFrame:
    """The report over a table whose parts were summed up by `partial_totals`; of `df`, only the schema is used."""
    ev = evaluate(df, rule_set.rules, as_of)
    merged = [F.max(c) if c.startswith("_f") else F.coalesce(F.sum(c), F.lit(0).cast("bigint")) for c in ev.totals.columns]
    ev.totals = parts.agg(*(m.alias(c) for m, c in zip(merged, ev.totals.columns, strict=True)))
    return ev.totals.select(F.inline(F.array(*ev.report_structs(None))))


def rule_table_report(df: DataFrame, rule_sets: Sequence[RuleSet], as_of: str) -> DataFrame:
    """The five-row report of every rule set, all evaluated in one scan of the data."""
    all_rules = [r for rs in rule_sets for r in rs.rules]
    ev = evaluate(df, all_rules, as_of)
    structs = []
    for rs in rule_sets:
        mine = [(r, res) for r, res in ev.results if r.rule_set == rs.name]
        sub = _Evaluation.__new__(_Evaluation)
        sub.results = mine
        sub.totals = ev.totals
        structs += sub.report_structs(rs.name)
    return ev.totals.select(F.inline(F.array(*structs)))


def report_text(rows: Sequence) -> str:
    verdict = all(r["passed"] for r in rows)
    blocked = [r for r in rows if not r["passed"] and r["blocking"]]
    head = "Data quality report: PASSED" if verdict else f"Data quality report: FAILED ({len(blocked)} blocking)"
    lines = [head]
    for r in sorted(rows, key=lambda r: r["position"]):
        lines.append(f"  [{r['status']}] {r['name']}: {r['details']}")
    return "\n".join(lines)


def quality_gate(report: DataFrame) -> DataFrame:
    """Raise `QualityGateError` with the report text if a blocking check failed.

    Otherwise return the report (warnings included). The report is five rows, so
    collecting it is cheap; call this before any write that depends on the gate.
    """
    rows = report.orderBy("position").collect()
    if any(not r["passed"] and r["blocking"] for r in rows):
        raise QualityGateError(report_text(rows), rows)
    return report.sparkSession.createDataFrame(rows, REPORT_SCHEMA)


def blocked(rows: Sequence) -> bool:
    return any(not r["passed"] and r["blocking"] for r in rows)


def range_violation_examples(
    df: DataFrame, rules: Iterable[Rule], label: str = "city", examples: int = 5
) -> DataFrame:
    """Per violated range rule: the violation count and the smallest labels of offending rows.

    Labels exclude nulls and keep repeats. Two rules on one column give a row each. The top-k runs as a row_number window, which
    Spark limits per partition before the shuffle, so each task sends at most
    `examples` rows per rule.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    ranges = [r for r in rules if r.check == "value_ranges" and r.column in fields]
    spark = df.sparkSession
    schema = "column_name string, violations bigint, examples array<string>"
    if not ranges:
        return spark.createDataFrame([], schema)
    tags = [F.when(_outside(r, fields[r.column]), F.lit(i)) for i, r in enumerate(ranges)]
    lab = F.col(label).cast("string") if label in fields else F.lit(None).cast("string")
    hits = df.select(lab.alias("_label"), F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull())).alias("_rule"))
    counts = hits.groupBy("_rule").agg(F.count(F.lit(1)).alias("violations"))
    w = Window.partitionBy("_rule").orderBy(F.col("_label"))
    top = (
        hits.where(F.col("_label").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= examples)
        .groupBy("_rule")
        .agg(F.sort_array(F.collect_list("_label")).alias("examples"))
    )
    return counts.join(top, "_rule", "left").select(
        F.get(F.array(*(F.lit(r.column) for r in ranges)), F.col("_rule")).alias("column_name"),
        "violations",
        F.coalesce(F.col("examples"), F.array().cast("array<string>")).alias("examples"),
    )


def empty_report(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], REPORT_SCHEMA)
