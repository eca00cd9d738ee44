"""Daily summary semantics on hand-computed cases."""

import math

import pytest
from pyspark.sql import functions as F

from meteospark.operators import requests as rq
from meteospark.operators import summary as sm
from tests.fixtures import daily_df, hourly_df, request_row, requests_df

# Station at UTC+0, period 2025-07-02 to 2025-07-05; daily rows for July 1, 2, 3 and 5.
DAY = 86400
JUL1 = 1751328000
HOURS = [
    (1751410800, {"temperature_2m": 32.0, "rain": 1.0, "wind_speed_10m": 1.0}),
    (1751432400, {"temperature_2m": 32.0, "rain": 0.5, "wind_speed_10m": 10.0}),
    (1751436000, {"temperature_2m": 50.0, "rain": None, "wind_speed_10m": 20.0}),
    (1751479200, {"temperature_2m": 68.0, "rain": None, "wind_speed_10m": None}),
    (1751497200, {"temperature_2m": None, "rain": 0.25, "wind_speed_10m": None}),
    (1751508000, {"temperature_2m": 212.0, "rain": None, "wind_speed_10m": 0.0}),
    (1751630400, {"temperature_2m": 41.0, "rain": 1.0, "wind_speed_10m": 5.0}),
]


def _daily(spark, days=(0, 1, 2, 4), request_id=1):
    rows = []
    for k in days:
        t = JUL1 + k * DAY
        rows.append((request_id, 0, t, t + 6 * 3600, t + 18 * 3600, 43200.0))
    return daily_df(spark, rows)


def _summary(spark, hours=HOURS, daily=None, basis="utc", reqs=None):
    hourly = hourly_df(spark, [(1, 0, t, v) for t, v in hours])
    requests = reqs if reqs is not None else requests_df(spark, [request_row()])
    return sm.daily_summary(hourly, daily if daily is not None else _daily(spark),
                            rq.valid_requests(requests), basis)


def _by_date(df):
    return {str(r["date"]): r for r in df.collect()}


def test_missing_values_and_boundaries(spark):
    rows = _by_date(_summary(spark))
    assert sorted(rows) == ["2025-07-02", "2025-07-03"]
    a, b = rows["2025-07-02"], rows["2025-07-03"]
    assert a["avg_temperature_2m_24h"] == pytest.approx(10.0)
    assert a["avg_temperature_2m_daylight"] == pytest.approx(15.0)
    assert a["temperature_2m_celsius"] == pytest.approx(20.0)
    assert a["total_rain_24h"] == pytest.approx(19.05)
    assert a["total_rain_daylight"] == 0.0
    assert a["rain_mm"] == pytest.approx(6.35)
    assert a["avg_wind_speed_10m_24h"] == pytest.approx(7.71666, rel=1e-5)
    assert a["avg_wind_speed_10m_daylight"] == pytest.approx(10.28888, rel=1e-5)
    assert a["wind_speed_10m_m_per_s"] == pytest.approx(10.28888, rel=1e-5)
    assert a["daylight_hours"] == 12.0
    assert a["sunrise_iso"] == "2025-07-02T06:00:00Z"
    assert a["sunset_iso"] == "2025-07-02T18:00:00Z"
    assert b["avg_temperature_2m_24h"] == pytest.approx(100.0)
    assert b["avg_temperature_2m_daylight"] is None
    assert b["total_rain_24h"] == 0.0
    assert b["total_rain_daylight"] is None
    assert b["rain_mm"] is None
    assert b["wind_speed_10m_m_per_s"] == 0.0
    assert b["sunrise_iso"] == "2025-07-03T06:00:00Z"


def test_nan_is_missing(spark):
    nan_hours = [(t, {k: (math.nan if v is None else v) for k, v in vals.items()})
                 for t, vals in HOURS]
    plain = _by_date(_summary(spark))
    with_nan = _by_date(_summary(spark, hours=nan_hours))
    for date, row in plain.items():
        for name, value in row.asDict().items():
            other = with_nan[date][name]
            if isinstance(value, float):
                assert other == pytest.approx(value), name
            else:
                assert other == value, name


def test_nan_daylight_duration_is_missing(spark):
    noon = JUL1 + DAY + 43200
    for duration, hours in ((math.nan, None), (None, None), (36000.0, 10.0)):
        daily = daily_df(spark, [(1, 0, JUL1 + DAY, noon - 3600, noon + 3600, duration)])
        row = _summary(spark, hours=[(noon, {"rain": 1.0})], daily=daily).first()
        assert row["daylight_hours"] == hours and row["total_rain_daylight"] == pytest.approx(25.4)


def test_visibility_is_in_metres_and_humidity_unchanged(spark):
    hours = [(JUL1 + DAY + 3600 * h, {"visibility": v, "relative_humidity_2m": p})
             for h, v, p in ((5, 1000.0, 40.0), (6, 2000.0, 60.0), (7, None, 80.0), (8, math.nan, None))]
    row = _summary(spark, hours=hours).first()
    assert row["avg_visibility_24h"] == pytest.approx(457.2)
    assert row["avg_visibility_daylight"] == pytest.approx(609.6)
    assert row["avg_relative_humidity_2m_24h"] == pytest.approx(60.0)


def test_repeated_daily_date_rejects_request(spark):
    daily = _daily(spark).unionByName(_daily(spark, days=(2,)))
    assert _summary(spark, daily=daily).count() == 0


def test_repeated_hours_each_count(spark):
    doubled = HOURS + [HOURS[2]]
    rows = _by_date(_summary(spark, hours=doubled))
    assert rows["2025-07-02"]["avg_temperature_2m_24h"] == pytest.approx((0 + 10 + 10 + 20) / 4)


@pytest.mark.parametrize("offset,sunrise,sunset,basis,n_daylight,total,iso", [
    (0, (6, 0), (18, 0), "utc", 13, 330.2, "2025-07-02T06:00:00Z"),
    (0, (6, 0), (18, 0), "local", 13, 330.2, "2025-07-02T06:00:00Z"),
    (25200, (4, 55), (22, 10), "utc", 2, 50.8, "2025-07-02T21:55:00Z"),
    (25200, (4, 55), (22, 10), "local", 18, 457.2, "2025-07-01T21:55:00Z"),
    (25200, (9, 50), (16, 5), "utc", 0, None, "2025-07-03T02:50:00Z"),
    (25200, (9, 50), (16, 5), "local", 7, 177.8, "2025-07-02T02:50:00Z"),
    (-18000, (5, 30), (20, 30), "utc", 13, 330.2, "2025-07-02T10:30:00Z"),
    (-18000, (5, 30), (20, 30), "local", 15, 381.0, "2025-07-02T10:30:00Z"),
])
def test_day_boundaries(spark, offset, sunrise, sunset, basis, n_daylight, total, iso):
    midnight = JUL1 - offset  # local midnight of July 1
    hours = [(midnight + 3600 * k, {"rain": 1.0}) for k in range(72)]
    daily = daily_df(spark, [
        (1, 0, midnight + DAY * k, midnight + DAY * k + sunrise[0] * 3600 + sunrise[1] * 60,
         midnight + DAY * k + sunset[0] * 3600 + sunset[1] * 60, 40000.0) for k in range(3)])
    reqs = requests_df(spark, [request_row(start="2025-07-02", end="2025-07-02", offset=offset)])
    rows = _summary(spark, hours=hours, daily=daily, basis=basis, reqs=reqs).collect()
    assert len(rows) == 1
    row = rows[0]
    assert row["total_rain_24h"] == pytest.approx(24 * 25.4)
    if total is None:
        assert row["total_rain_daylight"] is None
    else:
        assert row["total_rain_daylight"] == pytest.approx(total)
    assert row["sunrise_iso"] == iso


def test_result_ignores_session_time_zone(spark, sf_dir):
    from meteospark.plans import summaries
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        a = sorted(map(tuple, summaries.daily_summary_local_days(spark, sf_dir).collect()))
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        b = sorted(map(tuple, summaries.daily_summary_local_days(spark, sf_dir).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert a == b


def test_latest_request_wins_whole_row(spark):
    import datetime as dt
    early = request_row(request_id=1, submitted=dt.datetime(2025, 7, 6, tzinfo=dt.timezone.utc))
    late = request_row(request_id=2, submitted=dt.datetime(2025, 7, 7, tzinfo=dt.timezone.utc))
    hourly = hourly_df(spark, [(1, 0, t, v) for t, v in HOURS]
                       + [(2, 0, 1751436000, {"temperature_2m": 212.0})])
    daily = _daily(spark).unionByName(_daily(spark, request_id=2))
    out = sm.station_daily_summary(hourly, daily, rq.valid_requests(
        requests_df(spark, [early, late])))
    rows = {str(r["date"]): r for r in out.collect()}
    assert rows["2025-07-02"]["request_id"] == 2
    assert rows["2025-07-02"]["avg_temperature_2m_24h"] == pytest.approx(100.0)
    assert rows["2025-07-02"]["rain_mm"] is None
    assert rows["2025-07-03"]["request_id"] == 1


def test_plan_scans_hourly_once_and_runs_no_python(spark, sf_dir):
    from meteospark.plans import summaries
    plan = summaries.daily_summary(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("hourly_readings.parquet") == 1
