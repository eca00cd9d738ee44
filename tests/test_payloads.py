"""Payload decoding: JSON round trip of landed rows and classification of defects."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from meteospark.schemas import HOURLY_VARIABLES, PAYLOADS_SCHEMA, USED_HOURLY_VARIABLES
from meteospark.sources import payloads as pl

FETCHED = dt.datetime(2025, 7, 6, tzinfo=dt.timezone.utc)


def _body(n=3, drop=(), short=None, repeat_day=False, hourly=True, daily=True):
    """A made-up forecast response with ``n`` hours and two days."""
    h = {"time": [1751328000 + 3600 * i for i in range(n)]}
    for k, v in enumerate(HOURLY_VARIABLES):
        h[v] = [float(k + i) if (k + i) % 4 else None for i in range(n)]
    for v in drop:
        h.pop(v)
    if short:
        h[short] = h[short][:-1]
    d = {"time": [1751328000, 1751328000 if repeat_day else 1751414400],
         "sunrise": [1751349600, None], "sunset": [1751392800, 1751479200],
         "daylight_duration": [43200.0, 43100.5]}
    doc = {"latitude": 1.0, "longitude": 2.0, "utc_offset_seconds": 0, "timezone": "GMT"}
    if hourly:
        doc["hourly"] = h
    if daily:
        doc["daily"] = d
    return json.dumps(doc), h, d


def _payloads(spark, bodies, request_id=None):
    return spark.createDataFrame(
        [(request_id if request_id is not None else i, 0, FETCHED, status, body)
         for i, (status, body) in enumerate(bodies)], PAYLOADS_SCHEMA)


@pytest.mark.parametrize("status,body,expected", [
    (200, _body()[0], "ok"),
    (500, _body()[0], "http_error"),
    (200, _body()[0][:-20], "bad_json"),
    (200, _body()[0] + " trailing", "bad_json"),
    (200, _body()[0] + "]", "bad_json"),
    (200, _body()[0] + "] x", "bad_json"),
    (200, _body()[0] + ",0]", "bad_json"),
    (200, _body()[0] + ",0] x", "bad_json"),
    (200, _body()[0] + "[]", "bad_json"),
    (200, " \n" + _body()[0] + "\n ", "ok"),
    (200, "[1, 2]", "bad_json"),
    (200, _body(hourly=False)[0], "no_hourly"),
    (200, _body(daily=False)[0], "no_daily"),
    (200, _body(drop=("rain",))[0], "missing_array"),
    (200, _body(drop=("weather_code", "evapotranspiration"))[0], "ok"),
    (200, _body(short="showers")[0], "unequal_length"),
    (200, _body(short="weather_code")[0], "unequal_length"),
    (200, _body(repeat_day=True)[0], "repeated_day"),
])
def test_status(spark, status, body, expected):
    row = pl.parse_payloads(_payloads(spark, [(status, body)])).first()
    assert row["status"] == expected
    if expected == "ok":
        assert (row["n_hours"], row["n_days"]) == (3, 2)
    else:
        assert row["n_hours"] is None


def test_round_trip_rows(spark):
    body, h, d = _body(n=5, drop=("weather_code",))
    # The same body landed twice for one request is used once.
    usable = pl.usable_payloads(_payloads(spark, [(200, body), (200, body)], request_id=7))
    hours = sorted(pl.hourly_rows(usable).collect(), key=lambda r: r["time"])
    assert [r["time"] for r in hours] == h["time"]
    for i, r in enumerate(hours):
        for v in HOURLY_VARIABLES:
            assert r[v] == (h[v][i] if v in h else None)
    days = sorted(pl.daily_rows(usable).collect(), key=lambda r: r["time"])
    assert [(r["time"], r["sunrise"], r["sunset"], r["daylight_duration"]) for r in days] == \
        list(zip(d["time"], d["sunrise"], d["sunset"], d["daylight_duration"]))


def test_each_body_is_parsed_once_after_repeated_ones_are_gone(spark):
    usable = pl.usable_payloads(_payloads(spark, [(200, _body()[0])]))
    plan = usable._jdf.queryExecution().optimizedPlan().toString().splitlines()
    parses = [i for i, line in enumerate(plan) if "from_json(" in line]
    assert len(parses) == 1 and plan[parses[0]].count("from_json(") == 1
    assert parses[0] < next(i for i, line in enumerate(plan) if "Window [" in line)


def test_attempts_count_usable_bodies_and_keep_the_last_status(spark):
    at = [FETCHED + dt.timedelta(hours=h) for h in range(3)]
    landed = spark.createDataFrame(
        [(1, 0, at[0], 200, _body()[0]), (1, 0, at[2], 503, "busy"), (1, 0, at[1], 200, "{"),
         (2, 0, at[1], 200, _body()[0])], PAYLOADS_SCHEMA)
    got = sorted(tuple(r) for r in pl.payload_attempts(landed).select(
        "request_id", "n_attempts", "n_ok", "last_status",
        F.timestamp_diff("hour", "first_fetched_at", "last_fetched_at")).collect())
    assert got == [(1, 3, 1, "http_error", 2), (2, 1, 1, "ok", 0)]


def test_inventory_lists_missing_arrays(spark):
    body = _body(n=4, drop=("rain", "weather_code"), short="showers")[0]
    row = pl.variable_inventory(_payloads(spark, [(200, body)])).first()
    assert row["missing"] == ["rain", "weather_code"]
    assert (row["min_length"], row["max_length"]) == (3, 4)
    assert set(USED_HOURLY_VARIABLES) - set(HOURLY_VARIABLES) == set()
