"""Reports on readings, sun rows and requests, and the models, by hand-made cases. All rows are made up."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from meteospark.operators import models as md
from meteospark.operators import readings as rd
from meteospark.operators import requests as rq
from meteospark.operators import sun
from tests.fixtures import daily_df, hourly_df, request_row, requests_df

MIDNIGHT, HOUR, DAY = 1751414400, 3600, 86400  # 2025-07-02T00:00:00Z
T = "temperature_2m"
LATER = dt.datetime(2025, 7, 7, tzinfo=dt.timezone.utc)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _one_day(request_id, **values):
    return request_row(request_id, start="2025-07-02", end="2025-07-02", **values)


def test_the_latest_request_gives_the_reading_of_an_hour(spark):
    requests = requests_df(spark, [request_row(5), request_row(2, submitted=LATER), request_row(3, submitted=LATER)])
    hourly = hourly_df(spark, [
        (5, 0, 0, {T: 5.0}), (2, 0, 0, {T: 2.0}), (3, 0, 0, {T: math.nan}), (9, 0, 0, {T: 9.0}),
        (5, 0, 1, {T: 5.0}), (9, 0, 1, {T: 9.0}), (8, 0, 2, {T: 8.0}), (9, 0, 2, {T: 9.0}), (9, 0, 2, {T: 9.0})])
    again = hourly_df(spark, [(5, 0, 1, {T: 6.0})]).withColumn("landed_at", F.expr("landed_at + INTERVAL 1 HOUR"))
    got = rd.dedupe_hourly(hourly.unionByName(again), requests).select("time", "request_id", F.col(T).cast("string"))
    assert _rows(got) == [(0, 3, "NaN"), (1, 5, "6.0"), (2, 9, "9.0")]


def test_revisions_count_distinct_readings(spark):
    hourly = hourly_df(spark, [
        (1, 0, 0, {T: 50.0}), (2, 0, 0, {T: 50.0}),
        (1, 0, 1, {T: 50.0}), (1, 0, 1, {T: math.nan}), (2, 0, 1, {T: math.nan}), (2, 0, 1, {T: 41.0}),
        (1, 0, 2, {T: None}), (1, 0, 2, {T: math.nan})])
    assert _rows(rd.revision_report(hourly)) == [(0, 1, 2, 3, 9.0), (0, 2, 1, 2, None)]


def test_gaps_lie_in_the_padded_local_window(spark):
    requests = requests_df(spark, [_one_day(1, offset=HOUR), _one_day(2), request_row(3, start="2025-07-09")])
    start = MIDNIGHT - DAY - HOUR
    hourly = hourly_df(spark, [(1, 0, start + t, {}) for t in (0, HOUR, HOUR, 1800, 5 * HOUR, 71 * HOUR, 72 * HOUR)])
    assert _rows(rd.gap_runs(hourly, requests)) == [
        (1, 0, start + 2 * HOUR, 3), (1, 0, start + 6 * HOUR, 65), (2, 0, MIDNIGHT - DAY, 72)]


def test_metric_readings_with_the_sun_of_their_day(spark):
    rise, fall = MIDNIGHT + 4 * HOUR, MIDNIGHT + 20 * HOUR
    daily = daily_df(spark, [(1, 0, MIDNIGHT, rise, fall, 0.0)] + [(1, 0, MIDNIGHT + DAY, 0, 2 * fall, 0.0)] * 2)
    hourly = hourly_df(spark, [
        (1, 0, rise, {T: 50.0, "visibility": 10.0}), (1, 0, fall, {"rain": 1.0}), (1, 0, fall + 1, {"rain": math.nan}),
        (1, 0, MIDNIGHT + DAY, {}), (3, 0, rise, {T: 1.0})])
    requests = requests_df(spark, [request_row(1), request_row(3, start="2025-07-09")])
    got = rd.metric_readings(hourly, daily, requests).select(
        "time", F.col("date").cast("string"), "temperature_2m_celsius", F.round("visibility", 6), "rain_mm", "sunrise",
        "is_daylight")
    assert _rows(got) == [
        (rise, "2025-07-02", 10.0, 3.048, None, rise, True), (fall, "2025-07-02", None, None, 25.4, rise, True),
        (fall + 1, "2025-07-02", None, None, None, rise, False), (MIDNIGHT + DAY, "2025-07-03", None, None, None, None, False)]


def test_sun_issues(spark):
    daily = daily_df(spark, [
        (1, 0, MIDNIGHT - DAY, None, None, 0.0), (1, 0, MIDNIGHT - DAY, 0, 900, 1800.0),
        (1, 0, MIDNIGHT, 0, 36000, 36901.0), (1, 0, MIDNIGHT + 5 * DAY, 0, None, None), (3, 0, 0, None, None, None)])
    requests = requests_df(spark, [_one_day(1), request_row(3, start="2025-07-09")])
    assert _rows(sun.sun_issues(daily, requests)) == [
        (1, 0, MIDNIGHT - DAY, "repeated_day"), (1, 0, MIDNIGHT, "duration_mismatch"),
        (1, 0, MIDNIGHT + DAY, "missing_day"), (1, 0, MIDNIGHT + 5 * DAY, "no_sun_time")]


def test_sun_times_on_the_local_clock(spark):
    offset = 7 * HOUR
    start = MIDNIGHT - offset
    daily = daily_df(spark, [
        (1, 0, start, start, start, 0.0), (2, 0, start, start + 5 * HOUR - 1, None, 9.0),
        (1, 0, start + DAY, start + DAY + 4 * HOUR, start + DAY + 20 * HOUR + 60, 57600.0)])
    requests = requests_df(spark, [request_row(1, offset=offset), request_row(2, offset=offset, submitted=LATER)])
    assert _rows(sun.local_sun_times(daily, requests)) == [
        (0, start, dt.date(2025, 7, 2), "04:59", None, None), (0, start + DAY, dt.date(2025, 7, 3), "04:00", "20:01", -60.0)]


def test_daylight_hours_by_utc_and_local_days(spark):
    """Twelve hours east, the row of a local day has the UTC date of the day before."""
    noon = MIDNIGHT - 12 * HOUR
    daily = daily_df(spark, [(1, 0, noon + d * DAY, noon + d * DAY + 6 * HOUR, noon + d * DAY + 18 * HOUR, 43200.0)
                             for d in (0, 1)])
    hourly = hourly_df(spark, [(r, 0, noon + h * HOUR, {}) for r in (1, 2) for h in range(48)])
    requests = requests_df(spark, [_one_day(r, offset=12 * HOUR) for r in (1, 2)])
    assert _rows(sun.day_basis_gap(hourly, daily, requests)) == [(1, 0, dt.date(2025, 7, 2), 6, 13)]


def test_requests_of_unknown_stations(spark):
    requests = requests_df(spark, [request_row(1), request_row(2, station_id=7, latitude=1.5, longitude=-2.0,
                                                               start="not a date")])
    assert _rows(rq.orphan_requests(requests, spark.createDataFrame([(0,)], "station_id long"))) == [(2, 7, 1.5, -2.0)]


def test_rain_model_finds_the_rule_of_held_out_hours(spark):
    """It rains after every humid hour."""
    rng = random.Random(1)
    humid = [rng.choice([20.0, 90.0]) for _ in range(600)]
    hourly = hourly_df(spark, [(1, 0, h * HOUR, {"relative_humidity_2m": humid[h], "rain": float(humid[h - 1] > 50)})
                               for h in range(600)])
    got = md.rain_next_hour_model(hourly).collect()
    assert 60 < len(got) < 180 and len({r.time for r in got}) == len(got)
    for r in got:
        assert r.actual_rain == r.predicted_rain == (r.rain_probability > 0.5) == (humid[r.time // HOUR] > 50)


def test_stations_of_one_climate_are_one_cluster(spark):
    rows = [(s, dt.date(2024, m, 1), 20.0 * (s % 2) + m + s / 10, 0.0, None, 0.0, 12.0) for s in range(6) for m in range(1, 12)]
    summary = spark.createDataFrame(rows, """station_id long, date date, avg_temperature_2m_24h double,
        total_rain_24h double, total_showers_24h double, total_snowfall_24h double, daylight_hours double""")
    clusters = {r.station_id: r.cluster for r in md.climate_clusters(summary, k=2).collect()}
    assert len(clusters) == 6 and clusters[0] != clusters[1]
    assert all(clusters[s] == clusters[s % 2] for s in clusters)
