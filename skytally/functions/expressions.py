"""Column builders shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation. Time helpers work on epoch microseconds, which makes them independent
of the session time zone: a UTC date is the same wherever the job runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import presets

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# ISO-8601 instant: date, 'T', time, optional fraction, optional offset (Z or +hh:mm / -hh:mm).
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
_HAS_OFFSET_PATTERN = r"(Z|[+-]\d{2}:\d{2})$"

_OBJECT_START = r"^[ \t\r\n]*\{"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- names


def slug(name: Column | str) -> Column:
    """Lower-case the name and turn each space into '_'; everything else stays."""
    return F.replace(F.lower(col_of(name)), F.lit(" "), F.lit("_"))


def is_blank(text: Column | str) -> Column:
    """True for null or text made only of (Unicode) blanks."""
    c = col_of(text)
    return c.isNull() | c.rlike(r"(?U)^\s*$")


# ---------------------------------------------------------------- numbers


def nan_to_null(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def as_decimal6(c: Column | str) -> Column:
    """The value as a six-place decimal; NaN and infinities become null.

    A finite value that does not fit (from 1e22 up) stops the job instead of vanishing.
    """
    value = col_of(c)
    found = value.try_cast("decimal(28,6)")
    lost = found.isNull() & (F.abs(value) < F.lit(float("inf")))
    return F.when(lost, F.raise_error(F.lit("a measure is too large to aggregate")).cast("decimal(28,6)")).otherwise(found)


# ---------------------------------------------------------------- bands and flags


def aqi_category(
    aqi: Column | str,
    bands: Sequence[tuple[float, str]] = presets.AQI_BANDS,
    fallback: str = presets.AQI_FALLBACK,
    null_label: str | None = None,
) -> Column:
    """Band an AQI value: the first band whose inclusive bound holds wins.

    Null and NaN fall through to `fallback` unless `null_label` is given.
    """
    c = col_of(aqi)
    expr = None
    if null_label is not None:
        expr = F.when(c.isNull() | F.isnan(c), F.lit(null_label))
    for bound, label in bands:
        cond = (c <= F.lit(bound)) & ~F.isnan(c)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(fallback))


def extreme_weather(
    high: Column | str,
    low: Column | str,
    wind: Column | str,
    *,
    null_as_false: bool = False,
    heat: float = presets.EXTREME_HEAT_C,
    cold: float = presets.EXTREME_COLD_C,
    windy: float = presets.EXTREME_WIND_KMH,
) -> Column:
    """Heat at or above `heat`, cold at or below `cold`, or wind at or above `windy`.

    Three-valued by default (null when nothing is true and a part is unknown);
    NaN counts as unknown. With `null_as_false` unknown parts count as false.
    """
    parts = [
        nan_to_null(high) >= F.lit(heat),
        nan_to_null(low) <= F.lit(cold),
        nan_to_null(wind) >= F.lit(windy),
    ]
    if null_as_false:
        parts = [F.coalesce(p, F.lit(False)) for p in parts]
    return parts[0] | parts[1] | parts[2]


# ---------------------------------------------------------------- time


def parse_instant(text: Column | str) -> Column:
    """Instant of ISO-8601 text; text without an offset is UTC. Anything else gives null."""
    t = col_of(text)
    with_zone = F.when(t.rlike(_HAS_OFFSET_PATTERN), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(with_zone))


def written_date(text: Column | str, instant: Column | str) -> Column:
    """The calendar date written in the first ten characters, when the instant parsed."""
    return F.when(col_of(instant).isNotNull(), F.to_date(F.substring(col_of(text), 1, 10)))


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    return F.floor(F.pmod(F.unix_micros(col_of(ts)), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def minutes_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference in minutes, as a double, microsecond precision."""
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))).cast("double") / F.lit(
        float(MICROS_PER_MINUTE)
    )


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))).cast("double") / F.lit(1e6)


def iso_utc_text(ts: Column | str) -> Column:
    """UTC ISO-8601 text with microseconds and a '+00:00' offset, whatever the session zone."""
    us = F.unix_micros(col_of(ts))
    day_us = F.pmod(us, F.lit(MICROS_PER_DAY))

    def two(v: Column) -> Column:
        return F.lpad(v.cast("string"), 2, "0")

    return F.when(
        us.isNotNull(),
        F.concat(
            F.date_format(utc_date(ts), "yyyy-MM-dd"),
            F.lit("T"),
            two(F.floor(day_us / F.lit(MICROS_PER_HOUR))),
            F.lit(":"),
            two(F.floor(F.pmod(day_us, F.lit(MICROS_PER_HOUR)) / F.lit(MICROS_PER_MINUTE))),
            F.lit(":"),
            two(F.floor(F.pmod(day_us, F.lit(MICROS_PER_MINUTE)) / F.lit(1_000_000))),
            F.lit("."),
            F.lpad(F.pmod(day_us, F.lit(1_000_000)).cast("string"), 6, "0"),
            F.lit("+00:00"),
        ),
    )


def instant_literal(text: str) -> Column:
    """A timestamp literal from ISO text such as '2026-01-01T00:00:00Z'."""
    return parse_instant(F.lit(text))


# ---------------------------------------------------------------- JSON


def whole_object(text: Column | str, fields: str = "") -> Column:
    """The text read as one JSON object with the given fields (DDL), or null for anything else.

    JSON readers stop after the first value and ignore what follows it. Here the text is read as the first
    element of an array whose second one is the text's length: cut-off text and text after the object
    break that array. Bare NaN and Infinity numbers are accepted.
    """
    t = col_of(text)
    size = F.octet_length(t)
    array = F.concat(F.lit("["), t, F.lit(',{"_length":'), size.cast("string"), F.lit("}]"))
    found = F.from_json(array, f"array<struct<_length:bigint{',' if fields else ''}{fields}>>")
    return F.when((F.size(found) == 2) & (F.get(found, 1).getField("_length") == size), F.get(found, 0))


def json_variant(text: Column | str) -> Column:
    """The text read as one JSON value into a variant, as strictly as `whole_object`; else null."""
    t = col_of(text)
    size = F.octet_length(t)
    found = F.from_json(F.concat(F.lit("["), t, F.lit(","), size.cast("string"), F.lit("]")), "array<variant>")
    whole = (F.size(found) == 2) & (F.try_variant_get(F.get(found, 1), "$", "bigint") == size)
    return F.when(whole, F.get(found, 0))


def is_json_object(text: Column | str) -> Column:
    """True when the text is one complete JSON object and nothing else."""
    return whole_object(text).isNotNull()


def json_text(variant: Column) -> Column:
    """The value if it is a JSON text, else null."""
    return F.when(F.schema_of_variant(variant) == "STRING", F.try_variant_get(variant, "$", "string"))


def json_number(variant: Column) -> Column:
    """The value as a double if it is a JSON number (bare NaN and Infinity included), else null."""
    kind = F.schema_of_variant(variant)
    return F.when(kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL"), F.try_variant_get(variant, "$", "double"))


def variant_is_object(variant: Column | str, text: Column | str) -> Column:
    """True when `variant` (from `json_variant(text)`) parsed and the text is an object."""
    return F.coalesce(col_of(variant).isNotNull() & col_of(text).rlike(_OBJECT_START), F.lit(False))


def strip_bom(text: Column | str) -> Column:
    return F.regexp_replace(col_of(text), "^\ufeff", "")


# Leading word of `schema_of_variant` -> JSON kind. A variant null has schema VOID.
_SCHEMA_KINDS = (
    ("STRING", "text"),
    ("VOID", "null"),
    ("BOOLEAN", "boolean"),
    ("BIGINT", "number"),
    ("INT", "number"),
    ("SMALLINT", "number"),
    ("TINYINT", "number"),
    ("DOUBLE", "number"),
    ("FLOAT", "number"),
    ("DECIMAL", "number"),
    ("OBJECT", "object"),
    ("ARRAY", "array"),
)


def json_kind(variant: Column | str, path: str) -> Column:
    """Kind of the value at `path`: absent, null, text, number, boolean, object or array.

    A path below a value that is not an object is absent. One variant lookup and one
    schema probe per path keep the generated code small when many paths are asked.
    """
    schema = F.schema_of_variant(F.variant_get(col_of(variant), f"$.{path}", "variant"))
    word = F.coalesce(F.regexp_extract(schema, r"^[A-Z]+", 0), F.lit("ABSENT"))
    return F.element_at(_kind_map(), word)


def json_container_kind(variant: Column | str, path: str) -> Column:
    """Like `json_kind`, but cheap for objects: a one-field struct probe instead of a schema walk."""
    probe = F.try_variant_get(col_of(variant), f"$.{path}", "struct<_probe: variant>")
    return F.when(probe.isNotNull(), F.lit("object")).otherwise(json_kind(variant, path))


def _kind_map() -> Column:
    return F.create_map(*(F.lit(x) for pair in (*_SCHEMA_KINDS, ("ABSENT", "absent")) for x in pair))


def behind_generate(df):
    """The same rows, produced by a generator so that later filters stay above it.

    Spark pushes a filter below a projection by inlining the projected expressions;
    for an expensive projection (a JSON parse) that evaluates it twice. A filter on a
    generator's output is not pushed, so the projection runs once per row.
    """
    return df.select(F.inline(F.array(F.struct(*(F.col(f"`{c}`") for c in df.columns)))))


def null_safe_join_condition(left, right, keys: Iterable[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond
