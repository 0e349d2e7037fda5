"""The landing zone (Bronze): reading, validating, writing and compacting raw JSON lines.

A landing zone is a table of lines, `line_id, file_path, landed_at, line`, each line
meant to be one JSON object. Readers apply the fixed landing schema; they never
infer one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import expressions as X
from ..functions import presets
from . import tables as TB


class SchemaDriftError(ValueError):
    """A landed line does not match the landing schema."""

    def __init__(self, line_id: int, problem: str):
        super().__init__(f"landing line {line_id} drifts from the landing schema: {problem}")
        self.line_id = line_id
        self.problem = problem


def read_landing_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a landing-lines table (Parquet) with its fixed schema."""
    return spark.read.schema(presets.LANDING_LINES_SCHEMA).parquet(path)


def read_landing_text(spark: SparkSession, path: str, *, multi_line: bool = False) -> DataFrame:
    """Read raw landed JSON files as lines.

    `multi_line=False` reads JSON-lines files (one record per line); `multi_line=True`
    reads one indented object per file. The layout must be stated: reading a JSON-lines
    file as one object keeps only its first record.
    """
    if multi_line:
        raw = spark.read.text(path, wholetext=True)
    else:
        raw = spark.read.text(path)
    return raw.select(
        F.xxhash64(F.col("_metadata.file_path"), F.col("value")).alias("line_id"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("line"),
    )


def _ddl(paths: Sequence[str], leaf: str = "variant") -> str:
    """The fields that hold these paths, as nested structs with the given leaves."""
    below: dict[str, list[str]] = {}
    for path in paths:
        first, _, rest = path.partition(".")
        below.setdefault(first, []).extend([rest] if rest else [])
    return ",".join(f"{first}:struct<{_ddl(rest, leaf)}>" if rest else f"{first}:{leaf}" for first, rest in below.items())


def landed_fields(lines: DataFrame, keep: Sequence[Column | str], paths: Sequence[str] | None = None) -> DataFrame:
    """The columns `keep` of landing lines and their fields, each named after its path and typed by the landing schema.

    Permissive: a line that is not one complete JSON object gives nulls; a value of another JSON
    type gives null in that field only; NaN literals stay NaN. Each line is parsed once.
    """
    wanted = [(p, kind) for p, kind in presets.LANDING_PATHS if paths is None or p in paths]
    record = X.whole_object("line", _ddl([p for p, _ in wanted])).alias("_record")
    read = {"text": X.json_text, "number": X.json_number}
    parsed = lines.select(*keep, record)
    return parsed.select(*parsed.columns[:-1], *(read[kind](F.col(f"_record.{p}")).alias(p) for p, kind in wanted))


def bronze_scan(lines: DataFrame) -> DataFrame:
    """Landing lines read with the landing schema, fields under their raw names."""
    fields = landed_fields(lines, ["line_id"])
    return fields.select("line_id", *(F.col(f"`{p}`").alias(p.rpartition(".")[2]) for p, _ in presets.LANDING_PATHS))


def kind_column(path: str) -> str:
    return f"kind:{path}"


def path_kinds(lines: DataFrame, *, containers: bool = False) -> DataFrame:
    """Per line: whether it is one JSON object, and the kind found at each landing path.

    Each kind is its own column, so later expressions that test one kind several
    times reuse it instead of re-deriving it from the parsed line. With `containers`,
    the kinds of the objects on the way to the leaves are added too.
    """
    v = lines.select("*", X.json_variant("line").alias("_v"))
    objects = list(presets.LANDING_CONTAINERS) if containers else []
    return v.select(
        *lines.columns,
        "_v",
        X.variant_is_object("_v", "line").alias("is_object"),
        *(X.json_kind("_v", p).alias(kind_column(p)) for p, _ in presets.LANDING_PATHS),
        *(X.json_container_kind("_v", p).alias(kind_column(p)) for p in objects),
    )


def _kind(p: str) -> Column:
    return F.col(f"`{kind_column(p)}`")


_ANY_KIND = ("text", "number", "boolean", "object", "array")


def _drift_checks() -> list[tuple[str, tuple[str, ...], str]]:
    """(path, kinds allowed there, message prefix), in the order problems are reported."""
    checks = []
    for p in presets.REQUIRED_LANDING_PATHS:
        checks.append((p, _ANY_KIND, f"required path {p} is "))
    for p in presets.LANDING_CONTAINERS:
        checks.append((p, ("absent", "null", "object"), f"{p} holds "))
    for p, want in presets.LANDING_PATHS:
        checks.append((p, ("absent", "null", want), f"{p} holds "))
    return checks


def _drift_problem() -> Column:
    """First drift problem of a JSON-object line, or null.

    A plain boolean test decides whether a line drifts at all; only drifting lines
    walk the check array (a higher-order function) to name their first problem.
    """
    checks = _drift_checks()
    drifts = F.lit(False)
    for p, allowed, _ in checks:
        drifts = drifts | ~_kind(p).isin(*allowed)
    arr = F.array(
        *(
            F.struct(
                _kind(p).alias("kind"),
                F.array(*(F.lit(a) for a in allowed)).alias("allowed"),
                F.lit(prefix).alias("prefix"),
            )
            for p, allowed, prefix in checks
        )
    )
    messages = F.transform(
        arr, lambda c: F.when(~F.array_contains(c["allowed"], c["kind"]), F.concat(c["prefix"], c["kind"]))
    )
    return F.when(drifts, F.get(F.filter(messages, lambda m: m.isNotNull()), 0))


def _problem() -> Column:
    return F.when(~F.col("is_object"), F.lit("not one JSON object")).otherwise(_drift_problem())


def drift_findings(lines: DataFrame) -> DataFrame:
    """Lines that break the landing schema, with the first problem of each.

    A filter on the computed problem would be pushed below the projection and
    evaluate it twice; exploding a compacted one-element array keeps it to once.
    """
    k = path_kinds(lines, containers=True)
    return k.select("line_id", F.explode(F.array_compact(F.array(_problem()))).alias("problem"))


def bronze_scan_strict(lines: DataFrame) -> DataFrame:
    """Like `bronze_scan`, but schema drift raises `SchemaDriftError` naming the first line.

    The check is one distributed aggregation (the smallest offending line_id and its
    problem); the scan itself is returned lazily once no line offends.
    """
    judged = path_kinds(lines, containers=True).select("line_id", _problem().alias("problem"))
    first = judged.agg(
        F.min_by(F.struct("line_id", "problem"), F.when(F.col("problem").isNotNull(), F.col("line_id"))).alias("f")
    ).first()
    if first is not None and first["f"] is not None:
        raise SchemaDriftError(first["f"]["line_id"], first["f"]["problem"])
    return bronze_scan(lines)


def bronze_drift_report(lines: DataFrame) -> DataFrame:
    """Per landing-schema path: lines lacking it, holding null, or holding another kind."""
    k = path_kinds(lines).where("is_object")
    aggs = [F.count(F.lit(1)).alias("json_lines")]
    for i, (p, want) in enumerate(presets.LANDING_PATHS):
        kind = _kind(p)
        aggs += [
            F.count_if(kind == "absent").alias(f"a{i}"),
            F.count_if(kind == "null").alias(f"n{i}"),
            F.count_if(~kind.isin("absent", "null", want)).alias(f"w{i}"),
        ]
    totals = k.agg(*aggs)
    rows = F.array(
        *(
            F.struct(
                F.lit(p).alias("path"),
                F.col("json_lines"),
                F.col(f"a{i}").alias("absent"),
                F.col(f"n{i}").alias("null_value"),
                F.col(f"w{i}").alias("wrong_type"),
            )
            for i, (p, _) in enumerate(presets.LANDING_PATHS)
        )
    )
    return totals.select(F.inline(rows))


QUARANTINE_REASONS = ("not_json", "missing_city", "missing_country", "bad_time", "bad_temperature")


def quarantine_reason() -> Column:
    """On `path_kinds` output: the first reason a line cannot become a Silver reading, or null.

    Texts are read from the parsed variant only where their kind is text, so one
    parse of the line serves every test.
    """
    city = F.variant_get(F.col("_v"), "$.city", "string")
    country = F.variant_get(F.col("_v"), "$.country", "string")
    stamp = F.variant_get(F.col("_v"), "$.ingested_at", "string")
    return (
        F.when(~F.col("is_object"), F.lit("not_json"))
        .when((_kind("city") != "text") | X.is_blank(city), F.lit("missing_city"))
        .when((_kind("country") != "text") | X.is_blank(country), F.lit("missing_country"))
        .when((_kind("ingested_at") != "text") | X.parse_instant(stamp).isNull(), F.lit("bad_time"))
        .when(_kind("weather_raw.current.temperature_2m") != "number", F.lit("bad_temperature"))
    )


def bronze_quarantine(lines: DataFrame) -> DataFrame:
    """Landing lines that cannot become a Silver reading, with the first failing test."""
    reason = F.explode(F.array_compact(F.array(quarantine_reason())))
    return path_kinds(lines).select("line_id", "file_path", "landed_at", reason.alias("reason"), "line")


def split_quarantine(lines: DataFrame, quarantine_path: str, fmt: str = "parquet") -> DataFrame:
    """Append quarantined lines to a side table; return the lines that continue."""
    bronze_quarantine(lines).write.format(fmt).mode("append").save(quarantine_path)
    return path_kinds(lines).where(quarantine_reason().isNull()).select(*lines.columns)


# ---------------------------------------------------------------- writing


def land_json_lines(records: DataFrame, path: str, *, line_col: str = "line", date_col: str = "run_date") -> None:
    """Append records as JSON-lines text under one folder per run date.

    Append-only: each call adds new files and never replaces earlier ones. The
    line text is written unchanged, so every field, nulls and unknown ones included,
    survives. Files are compressed with gzip, which Spark's text reader undoes by their names.
    """
    (
        records.select(F.col(line_col).alias("value"), F.col(date_col).alias("run_date"))
        .write.mode("append")
        .partitionBy("run_date")
        .text(path, compression="gzip")
    )


def import_objects(files: DataFrame, landing_path: str, *, fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """Land existing files, each holding one JSON object over any number of lines, as one line each.

    `files` has `file_name, modified_at, body`. A leading byte-order mark is dropped; line breaks can only
    stand between the parts of an object, so a blank in their place leaves its value equal. A line keeps
    its file's name and time. Lines are appended to the landing table, whose earlier files stay.
    Returns the landed lines, and the names of the files that hold anything else than one object.
    """
    bodies = files.select("file_name", "modified_at", X.strip_bom("body").alias("body"))
    judged = bodies.withColumn("_ok", X.is_json_object("body")).checkpoint(eager=True)
    lines = judged.where("_ok").select(
        F.xxhash64("file_name", "modified_at").alias("line_id"),
        F.col("file_name").alias("file_path"),
        F.col("modified_at").alias("landed_at"),
        F.regexp_replace("body", r"[\r\n]+", " ").alias("line"),
    )
    lines.write.format(fmt).mode("append").save(landing_path)
    return lines, judged.where(~F.col("_ok")).select("file_name")


def read_landed_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read back JSON-lines landed by `land_json_lines`.

    The layout is stated, not guessed: one record per line (`wholetext=False`).
    """
    return (
        spark.read.option("basePath", path)
        .text(path, wholetext=False)
        .select(F.col("value").alias("line"), F.col("run_date").cast("date").alias("run_date"))
    )


def bronze_write(lines: DataFrame, path: str) -> None:
    """Land each line that is one JSON object under the UTC date it landed."""
    records = lines.where(X.is_json_object("line")).select("line", X.utc_date("landed_at").alias("run_date"))
    land_json_lines(records, path)


def compaction_plan(lines: DataFrame, target_file_bytes: int = 128 << 20) -> DataFrame:
    """Files per landing day after compaction: enough for `target_file_bytes` each,
    always fewer than the day had (unless it had one)."""
    return (
        lines.groupBy(X.utc_date("landed_at").alias("landed_date"))
        .agg(
            F.count_distinct("file_path").alias("files_before"),
            F.sum(F.octet_length("line")).alias("bytes"),
        )
        .select(
            "landed_date",
            "files_before",
            F.coalesce("bytes", F.lit(0)).alias("bytes"),
            F.greatest(
                F.lit(1),
                F.least(
                    F.col("files_before") - 1,
                    F.ceil(F.col("bytes") / F.lit(target_file_bytes)).cast("int"),
                ),
            ).alias("files_after"),
        )
    )


def deal_to_files(lines: DataFrame, plan: DataFrame, task_bytes: int) -> DataFrame:
    """Spread the lines of each landing day over the `files_after` files of its plan, each written by one task.

    A task gets the files that begin within one stretch of `task_bytes`. So it sorts and writes no more than
    that and one file, however large the zone is, and small days share a task.
    """
    earlier = Window.orderBy("landed_date").rowsBetween(Window.unboundedPreceding, -1)  # one row per landing day
    starts = plan.select("landed_date", "files_after", "bytes", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("start"))
    tasks = (plan.agg(F.sum("bytes")).first()[0] or 0) // task_bytes + 1
    file = F.pmod(F.xxhash64("line_id"), F.col("files_after"))
    task = F.floor((F.col("start") + file * F.col("bytes") / F.col("files_after")) / task_bytes).cast("int")
    # Small enough to broadcast however large the zone is.
    dated = lines.withColumn("landed_date", X.utc_date("landed_at")).join(F.broadcast(starts), "landed_date")
    return dated.repartitionById(tasks, task).select(*lines.columns)


def store_by_day(lines: DataFrame, path: str) -> None:
    """Add lines to a zone with one folder per landing day, in as many files as the tasks that write them."""
    dated = lines.select("line_id", "line", X.utc_date("landed_at").alias("landed_date"))
    dated.write.mode("append").partitionBy("landed_date").parquet(path)


def bronze_compaction(lines: DataFrame, path: str, target_file_bytes: int = 128 << 20) -> None:
    """Replace the files of each landing day in the zone at `path` by fewer, larger ones.

    Lines keep their id and exact text. Each day is spread over `files_after`
    files by a hash of the line id, so one huge day is written by many tasks and no
    file mixes days. All new files are staged first and then take the place of their
    day's old ones by renames, so readers never see old and new files of a day
    together. `lines` must hold every line of its landing days; other days stay as they are.
    """
    plan = compaction_plan(lines, target_file_bytes).persist()
    days = [row[0] for row in plan.select("landed_date").collect()]
    dealt = deal_to_files(lines, plan, target_file_bytes // 2)
    dated = dealt.select("line_id", "line", X.utc_date("landed_at").alias("landed_date"))
    TB.replace_partitions(dated, path, "landed_date", days, placed=True)
    plan.unpersist()


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema("line_id bigint, line string, landed_date date")
        .parquet(path)
        .select("line_id", "landed_date", "line")
    )
