"""Schemas, field mappings, bands, thresholds and default rules.

Everything the weather pipeline treats as configuration lives here, so that the
operators stay generic: they take these values as arguments and default to them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Landing zone: one row per line of a landed file.
LANDING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# Fixed nested schema of one landed record. `source` is written but never read.
WEATHER_CURRENT_FIELDS = (
    "temperature_2m",
    "relative_humidity_2m",
    "wind_speed_10m",
    "precipitation",
    "weather_code",
)
AIR_QUALITY_CURRENT_FIELDS = ("pm2_5", "pm10", "us_aqi")

LANDING_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("ingested_at", T.StringType()),
        T.StructField(
            "weather_raw",
            T.StructType(
                [
                    T.StructField(
                        "current",
                        T.StructType([T.StructField(f, T.DoubleType()) for f in WEATHER_CURRENT_FIELDS]),
                    )
                ]
            ),
        ),
        T.StructField(
            "air_quality_raw",
            T.StructType(
                [
                    T.StructField(
                        "current",
                        T.StructType([T.StructField(f, T.DoubleType()) for f in AIR_QUALITY_CURRENT_FIELDS]),
                    )
                ]
            ),
        ),
    ]
)

# Leaf paths of the landing schema with the JSON kind each must hold.
LANDING_PATHS = (
    ("city", "text"),
    ("country", "text"),
    ("latitude", "number"),
    ("longitude", "number"),
    ("ingested_at", "text"),
    *((f"weather_raw.current.{f}", "number") for f in WEATHER_CURRENT_FIELDS),
    *((f"air_quality_raw.current.{f}", "number") for f in AIR_QUALITY_CURRENT_FIELDS),
)
# Containers on the way to the leaves; each must be an object when present.
LANDING_CONTAINERS = ("weather_raw", "weather_raw.current", "air_quality_raw", "air_quality_raw.current")
# Paths a strict read requires to be present and non-null.
REQUIRED_LANDING_PATHS = ("city", "country", "latitude", "longitude", "ingested_at", "weather_raw.current.temperature_2m")

# Silver measure name -> path inside the landed record.
MEASURE_PATHS = (
    ("temperature_c", "weather_raw.current.temperature_2m"),
    ("humidity_pct", "weather_raw.current.relative_humidity_2m"),
    ("wind_speed_kmh", "weather_raw.current.wind_speed_10m"),
    ("precipitation_mm", "weather_raw.current.precipitation"),
    ("pm2_5", "air_quality_raw.current.pm2_5"),
    ("pm10", "air_quality_raw.current.pm10"),
    ("us_aqi", "air_quality_raw.current.us_aqi"),
)
MEASURES = tuple(name for name, _ in MEASURE_PATHS)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("ingestion_date", T.DateType()),
        *(T.StructField(m, T.DoubleType()) for m in MEASURES),
    ]
)
SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA.fields)
SILVER_PARTITION = "ingestion_date"
READING_KEY = ("city", "ingested_at")

GOLD_KEYS = ("city", "country", "ingestion_date")
GOLD_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("ingestion_date", T.DateType()),
        T.StructField("avg_temp_c", T.DoubleType()),
        T.StructField("max_temp_c", T.DoubleType()),
        T.StructField("min_temp_c", T.DoubleType()),
        T.StructField("avg_humidity_pct", T.DoubleType()),
        T.StructField("avg_wind_speed_kmh", T.DoubleType()),
        T.StructField("total_precipitation_mm", T.DoubleType()),
        T.StructField("avg_us_aqi", T.DoubleType()),
        T.StructField("reading_count", T.LongType()),
        T.StructField("aqi_category", T.StringType()),
        T.StructField("extreme_weather_flag", T.BooleanType()),
    ]
)
GOLD_COLUMNS = tuple(f.name for f in GOLD_SCHEMA.fields)

# Daily measures of Gold: (output, aggregate, input column, decimals).
GOLD_MEASURES = (
    ("avg_temp_c", "avg", "temperature_c", 1),
    ("max_temp_c", "max", "temperature_c", 1),
    ("min_temp_c", "min", "temperature_c", 1),
    ("avg_humidity_pct", "avg", "humidity_pct", 1),
    ("avg_wind_speed_kmh", "avg", "wind_speed_kmh", 1),
    ("total_precipitation_mm", "sum", "precipitation_mm", 1),
    ("avg_us_aqi", "avg", "us_aqi", 0),
)

# US AQI bands: inclusive upper bound and label, first match wins.
AQI_BANDS = (
    (50.0, "Good"),
    (100.0, "Moderate"),
    (150.0, "Unhealthy for Sensitive Groups"),
    (200.0, "Unhealthy"),
)
# Label for anything above the last band, null and NaN included.
AQI_FALLBACK = "Very Unhealthy"

# Extreme-weather thresholds: heat at or above, cold at or below, wind at or above.
EXTREME_HEAT_C = 40.0
EXTREME_COLD_C = -20.0
EXTREME_WIND_KMH = 60.0

CONDITIONS_COLUMNS = (
    "city",
    "country",
    "temperature_c",
    "humidity_pct",
    "wind_speed_kmh",
    "precipitation_mm",
    "us_aqi",
    "aqi_category",
    "extreme_weather_flag",
)

FRESHNESS_LIMIT_MINUTES = 180

# HTTP endpoints polled per location: base URL and the `current` variables asked for.
FORECAST_ENDPOINT = "forecast"
AIR_QUALITY_ENDPOINT = "air_quality"
ENDPOINT_BASE_URLS = {
    FORECAST_ENDPOINT: "https://forecast.example.invalid/v1/forecast",
    AIR_QUALITY_ENDPOINT: "https://air.example.invalid/v1/air-quality",
}
ENDPOINT_VARIABLES = {
    FORECAST_ENDPOINT: WEATHER_CURRENT_FIELDS,
    AIR_QUALITY_ENDPOINT: AIR_QUALITY_CURRENT_FIELDS,
}
HTTP_TIMEOUT_MS = 15_000
