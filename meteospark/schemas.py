"""Declared schemas and the measure table that drives every daily summary.

Nothing in the library infers a schema: each landed table and each decoded
payload is read against the types declared here, and the summary's column
names, conversions and aggregates are all generated from ``MEASURES``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The eighteen hourly variables a forecast request asks for, in request order.
HOURLY_VARIABLES = [
    "temperature_2m", "relative_humidity_2m", "dew_point_2m", "apparent_temperature",
    "temperature_80m", "temperature_120m", "wind_speed_10m", "wind_speed_80m",
    "wind_direction_10m", "wind_direction_80m", "visibility", "evapotranspiration",
    "weather_code", "soil_temperature_0cm", "soil_temperature_6cm", "rain", "showers",
    "snowfall",
]

# The fourteen hourly variables the summary uses; a request or payload lacking one is unusable.
USED_HOURLY_VARIABLES = [
    "temperature_2m", "relative_humidity_2m", "dew_point_2m", "apparent_temperature",
    "temperature_80m", "temperature_120m", "wind_speed_10m", "wind_speed_80m",
    "visibility", "soil_temperature_0cm", "soil_temperature_6cm", "rain", "showers",
    "snowfall",
]

# The daily variables the summary uses.
DAILY_VARIABLES = ["sunrise", "sunset", "daylight_duration"]

# Units a request must ask for, because the conversions below assume them.
REQUIRED_UNITS = {
    "temperature_unit": "fahrenheit",
    "wind_speed_unit": "kn",
    "precipitation_unit": "inch",
}
REQUIRED_TIMEFORMAT = "unixtime"


@dataclass(frozen=True)
class Measure:
    """One hourly variable and how the summary treats it.

    ``unit`` names the conversion (``F``, ``kn``, ``inch``, ``ft`` or ``None``),
    ``metric`` the converted column, ``aggregate`` whether the day gets an
    ``avg`` or a ``total`` of it (or neither), and ``last`` whether the day's
    latest non-null converted value is reported under the metric name.
    """

    source: str
    unit: str | None
    metric: str
    aggregate: str | None
    last: bool


# Converted column names, aggregate kinds and last-value outputs of the daily summary.
MEASURES = [
    Measure("temperature_2m", "F", "temperature_2m_celsius", "avg", True),
    Measure("relative_humidity_2m", None, "relative_humidity_2m", "avg", False),
    Measure("dew_point_2m", "F", "dew_point_2m", "avg", False),
    Measure("apparent_temperature", "F", "apparent_temperature_celsius", "avg", True),
    Measure("temperature_80m", "F", "temperature_80m_celsius", "avg", True),
    Measure("temperature_120m", "F", "temperature_120m_celsius", "avg", True),
    Measure("wind_speed_10m", "kn", "wind_speed_10m_m_per_s", "avg", True),
    Measure("wind_speed_80m", "kn", "wind_speed_80m_m_per_s", "avg", True),
    Measure("visibility", "ft", "visibility", "avg", False),
    Measure("rain", "inch", "rain_mm", "total", True),
    Measure("showers", "inch", "showers_mm", "total", True),
    Measure("snowfall", "inch", "snowfall_mm", "total", True),
    Measure("soil_temperature_0cm", "F", "soil_temperature_0cm_celsius", None, True),
    Measure("soil_temperature_6cm", "F", "soil_temperature_6cm_celsius", None, True),
]

# Order of the converted columns in the enriched hourly table.
METRIC_COLUMNS = [
    "temperature_2m_celsius", "relative_humidity_2m", "dew_point_2m",
    "apparent_temperature_celsius", "temperature_80m_celsius", "temperature_120m_celsius",
    "soil_temperature_0cm_celsius", "soil_temperature_6cm_celsius",
    "wind_speed_10m_m_per_s", "wind_speed_80m_m_per_s", "visibility", "rain_mm",
    "showers_mm", "snowfall_mm",
]

# The eleven last-reading outputs, in summary order.
LAST_VALUE_COLUMNS = [
    "temperature_2m_celsius", "apparent_temperature_celsius", "temperature_80m_celsius",
    "temperature_120m_celsius", "soil_temperature_0cm_celsius",
    "soil_temperature_6cm_celsius", "rain_mm", "showers_mm", "snowfall_mm",
    "wind_speed_10m_m_per_s", "wind_speed_80m_m_per_s",
]

WINDOWS = ("24h", "daylight")


def aggregate_name(measure: Measure, window: str) -> str:
    return f"{measure.aggregate}_{measure.source}_{window}"


def aggregate_columns(window: str) -> list[str]:
    """The twelve aggregate outputs of one window: nine means, then three totals."""
    means = [aggregate_name(m, window) for m in MEASURES if m.aggregate == "avg"]
    totals = [aggregate_name(m, window) for m in MEASURES if m.aggregate == "total"]
    return means + totals


# The 38 value columns after ``date``: 12 whole-day aggregates, 12 daylight ones,
# 11 last readings, daylight length and the two sun times.
SUMMARY_VALUE_COLUMNS = (
    aggregate_columns("24h") + aggregate_columns("daylight") + LAST_VALUE_COLUMNS
    + ["daylight_hours", "sunrise_iso", "sunset_iso"]
)
SUMMARY_DOUBLE_COLUMNS = SUMMARY_VALUE_COLUMNS[:-2]
SUN_TIME_COLUMNS = ["sunrise_iso", "sunset_iso"]


def summary_fields(sun_type: T.DataType) -> list[T.StructField]:
    return (
        [T.StructField("date", T.DateType())]
        + [T.StructField(c, T.DoubleType()) for c in SUMMARY_DOUBLE_COLUMNS]
        + [T.StructField(c, sun_type) for c in SUN_TIME_COLUMNS]
    )


# Stored daily table: key (station_id, date), sun times as instants.
STORE_SCHEMA = T.StructType(
    [T.StructField("station_id", T.LongType())] + summary_fields(T.TimestampType())
)

# ---------------------------------------------------------------- landed tables

STATIONS_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("station_code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("elevation_m", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("utc_offset_seconds", T.IntegerType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("commissioned_on", T.DateType()),
    T.StructField("active", T.BooleanType()),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("utc_offset_seconds", T.IntegerType()),
    T.StructField("daily_vars", T.StringType()),
    T.StructField("hourly_vars", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("timeformat", T.StringType()),
    T.StructField("wind_speed_unit", T.StringType()),
    T.StructField("temperature_unit", T.StringType()),
    T.StructField("precipitation_unit", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
])

PAYLOADS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

HOURLY_ROW_FIELDS = (
    [T.StructField("request_id", T.LongType()), T.StructField("station_id", T.LongType()),
     T.StructField("time", T.LongType())]
    + [T.StructField(v, T.DoubleType()) for v in HOURLY_VARIABLES]
)

HOURLY_READINGS_SCHEMA = T.StructType(
    HOURLY_ROW_FIELDS + [T.StructField("landed_at", T.TimestampType())]
)

DAILY_ROW_FIELDS = [
    T.StructField("request_id", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("time", T.LongType()),
    T.StructField("sunrise", T.LongType()),
    T.StructField("sunset", T.LongType()),
    T.StructField("daylight_duration", T.DoubleType()),
]

DAILY_SUN_SCHEMA = T.StructType(DAILY_ROW_FIELDS + [T.StructField("landed_at", T.TimestampType())])

SUMMARY_BATCHES_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("station_id", T.LongType())]
    + summary_fields(T.StringType())
    + [T.StructField("exported_at", T.TimestampType())]
)

# The parameters of one call of the forecast service, in the order they are sent.
CALL_PARAMETERS = ["latitude", "longitude", "daily", "hourly", "timezone", "start_date", "end_date",
                   "temperature_unit", "wind_speed_unit", "precipitation_unit", "timeformat"]

RECORDED_RESPONSES_SCHEMA = T.StructType(
    [T.StructField("recording_id", T.LongType())]
    + [T.StructField(p, T.DoubleType() if p in ("latitude", "longitude") else T.StringType())
       for p in CALL_PARAMETERS]
    + [T.StructField("recorded_at", T.TimestampType()), T.StructField("http_status", T.IntegerType()),
       T.StructField("body", T.StringType())])

TABLE_SCHEMAS = {
    "stations": STATIONS_SCHEMA,
    "requests": REQUESTS_SCHEMA,
    "payloads": PAYLOADS_SCHEMA,
    "hourly_readings": HOURLY_READINGS_SCHEMA,
    "daily_sun": DAILY_SUN_SCHEMA,
    "weather_store": STORE_SCHEMA,
    "summary_batches": SUMMARY_BATCHES_SCHEMA,
    "recorded_responses": RECORDED_RESPONSES_SCHEMA,
}
