"""Request validation and query parameters on made-up fetch orders."""

import pytest

from meteospark.operators import requests as rq
from tests.fixtures import request_row, requests_df

CASES = [
    (dict(start="2025-07-02", end="2025-07-02"), None),
    (dict(start="2025-7-2", end="2025-10-01"), None),
    (dict(start="2025-07-05", end="2025-07-02"), "date_order"),
    (dict(start="2025-02-30", end="2025-03-02"), "bad_date"),
    (dict(start="2025-07-02x", end="2025-07-03"), "bad_date"),
    (dict(start=" 2025-07-02", end="2025-07-03"), "bad_date"),
    (dict(start="2025/07/02", end="2025-07-03"), "bad_date"),
    (dict(start="2025-007-02", end="2025-07-03"), "bad_date"),
    (dict(start=None, end="2025-07-03"), "bad_date"),
    (dict(temperature_unit="celsius"), "unit"),
    (dict(wind="kmh"), "unit"),
    (dict(precipitation="mm"), "unit"),
    (dict(timeformat="iso8601"), "timeformat"),
    (dict(timeformat=None), None),
    (dict(hourly_vars="temperature_2m, rain"), "variables"),
    (dict(daily_vars='["sunrise", "sunset"]'), "variables"),
    (dict(start="2025-02-30", temperature_unit="celsius"), "bad_date"),
]


@pytest.mark.parametrize("overrides,reason", CASES)
def test_validation_reason(spark, overrides, reason):
    df = requests_df(spark, [request_row(**overrides)])
    row = rq.request_validation_report(df).first()
    assert row["reason"] == reason
    assert row["is_valid"] is (reason is None)


def test_params_pad_period_and_join_lists(spark):
    df = requests_df(spark, [request_row(start="2025-7-2", end="2025-07-05", timeformat=None,
                                         hourly_vars='[" temperature_2m", "relative_humidity_2m", '
                                         '"dew_point_2m", "apparent_temperature", '
                                         '"temperature_80m", "temperature_120m", '
                                         '"wind_speed_10m", "wind_speed_80m", "visibility", '
                                         '"soil_temperature_0cm", "soil_temperature_6cm", '
                                         '"rain", "showers", "snowfall", "rain"]')])
    row = rq.build_request_params(df).first()
    assert (row["fetch_start"], row["fetch_end"]) == ("2025-07-01", "2025-07-06")
    assert row["hourly"].startswith("temperature_2m,relative_humidity_2m")
    assert row["hourly"].endswith("snowfall,rain")
    assert row["daily"] == "sunrise,sunset,daylight_duration"
    params = row["params"]
    assert len(params) == 11
    assert params["timeformat"] == "unixtime"
    assert params["latitude"] == "55.0344"
    assert params["start_date"] == "2025-07-01"


def test_invalid_requests_get_no_params(spark):
    df = requests_df(spark, [request_row(request_id=1), request_row(request_id=2, wind="kmh")])
    assert [r["request_id"] for r in rq.build_request_params(df).collect()] == [1]
