"""Small hand-made tables for unit tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from meteospark.schemas import DAILY_SUN_SCHEMA, HOURLY_READINGS_SCHEMA, HOURLY_VARIABLES, REQUESTS_SCHEMA

ALL_HOURLY = '["' + '", "'.join(HOURLY_VARIABLES) + '"]'
LANDED = dt.datetime(2025, 7, 10, tzinfo=dt.timezone.utc)


def request_row(request_id=1, station_id=0, start="2025-07-02", end="2025-07-05", offset=0,
                hourly_vars=ALL_HOURLY, daily_vars="sunrise,sunset,daylight_duration",
                timeformat="unixtime", temperature_unit="fahrenheit", wind="kn",
                precipitation="inch", submitted=None, latitude=55.0344, longitude=82.9434):
    return (request_id, station_id, latitude, longitude, offset, daily_vars, hourly_vars, "auto",
            timeformat, wind, temperature_unit, precipitation, start, end,
            submitted or dt.datetime(2025, 7, 6, tzinfo=dt.timezone.utc))


def requests_df(spark: SparkSession, rows):
    return spark.createDataFrame(rows, REQUESTS_SCHEMA)


def hourly_df(spark: SparkSession, rows):
    """Rows of (request_id, station_id, time, {variable: value}) in request units."""
    full = []
    for request_id, station_id, time, values in rows:
        full.append((request_id, station_id, time,
                     *[values.get(v) for v in HOURLY_VARIABLES], LANDED))
    return spark.createDataFrame(full, HOURLY_READINGS_SCHEMA)


def daily_df(spark: SparkSession, rows):
    """Rows of (request_id, station_id, time, sunrise, sunset, daylight_duration)."""
    return spark.createDataFrame([(*r, LANDED) for r in rows], DAILY_SUN_SCHEMA)
