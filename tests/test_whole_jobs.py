"""Jobs from their landed input to the store, by hand-made values. All rows are made up."""

import datetime as dt
import glob
import json
import random

import pytest

from meteospark.operators import store as st
from meteospark.plans import store_jobs
from meteospark.schemas import (
    DAILY_VARIABLES, HOURLY_VARIABLES, PAYLOADS_SCHEMA, RECORDED_RESPONSES_SCHEMA, STORE_SCHEMA,
    SUMMARY_BATCHES_SCHEMA, SUMMARY_VALUE_COLUMNS,
)
from meteospark.sources import csv as csv_sink
from tests.fixtures import daily_df, hourly_df, request_row, requests_df

UTC, DAY = dt.timezone.utc, 86400
JULY_2 = 1751414400  # 2025-07-02T00:00:00Z
AT = [dt.datetime(2025, 7, 7, h, tzinfo=UTC) for h in range(6)]


def _body(temperatures, rain=0.0):
    """One reading at noon of each day from 2 July on, with the sun up from 6 to 18."""
    days = [JULY_2 + DAY * i for i in range(len(temperatures))]
    hourly = {v: [None] * len(days) for v in HOURLY_VARIABLES}
    hourly |= {"time": [d + 43200 for d in days], "temperature_2m": temperatures, "rain": [rain] * len(days)}
    daily = {"time": days, "sunrise": [d + 21600 for d in days], "sunset": [d + 64800 for d in days],
             "daylight_duration": [43200.0] * len(days)}
    return json.dumps({"hourly": hourly, "daily": daily})


def _stored(station, day, **values):
    names = STORE_SCHEMA.fieldNames()
    return tuple((dict.fromkeys(names) | {"station_id": station, "date": dt.date(2025, 7, day)} | values).values())


def _land(spark, folder, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _state(df, *names):
    return sorted((r.station_id, r.date.day, *(r[n] for n in names)) for r in df.collect())


def _quarantine(spark, run, name):
    return sorted(map(tuple, spark.read.parquet(f"{run}/quarantine/{name}").select(
        "request_id", "status" if name == "payloads" else "reason").collect()))


@pytest.fixture
def orders(spark):
    # Requests 1 and 2 overlap on station 0, and 2 was submitted later; 4 has no such date.
    later = dt.datetime(2025, 7, 8, tzinfo=UTC)
    shape = {"daily_vars": ",".join(DAILY_VARIABLES)}
    return requests_df(spark, [
        request_row(1, 0, start="2025-07-02", end="2025-07-04", latitude=1.0, **shape),
        request_row(2, 0, start="2025-07-03", end="2025-07-03", latitude=2.0, submitted=later, **shape),
        request_row(3, 5, start="2025-07-02", end="2025-07-02", latitude=3.0, **shape),
        request_row(4, 5, start="2025-02-30", **shape)])


# 50 F are 10 degrees, 68 F are 20, 86 F are 30 and 212 F are 100.
EXPECTED = [(0, 2, 10.0, 25.4), (0, 3, 100.0, 0.0), (0, 4, 30.0, 25.4), (9, 2, -1.0, None)]
NAMES = ("avg_temperature_2m_daylight", "total_rain_24h")


def _first_store(spark):
    return spark.createDataFrame(
        [_stored(0, 4, avg_temperature_2m_daylight=5.0), _stored(9, 2, avg_temperature_2m_daylight=-1.0)],
        STORE_SCHEMA)


def test_bodies_to_the_store(spark, orders, tmp_path):
    payloads = spark.createDataFrame([
        (1, 0, AT[0], 503, "busy"), (1, 0, AT[1], 200, _body([14.0] * 3)),
        (1, 0, AT[3], 200, _body([50.0, 68.0, 86.0], 1.0)), (1, 0, AT[4], 200, _body([14.0] * 3) + "]"),
        (2, 0, AT[1], 200, _body([32.0, 212.0, 32.0])), (3, 5, AT[1], 200, _body([50.0])[:-9]),
        (4, 5, AT[1], 200, _body([50.0]))], PAYLOADS_SCHEMA)
    folder = _land(spark, tmp_path, requests=orders, payloads=payloads, weather_store=_first_store(spark))
    run = f"{folder}/run"
    store = store_jobs.payload_daily_job(spark, folder, run_dir=run)
    assert _state(store, *NAMES) == [pytest.approx(r) for r in EXPECTED]
    row = store.filter("station_id = 0 AND date = '2025-07-03'").selectExpr(
        "unix_seconds(sunrise_iso)", "unix_seconds(sunset_iso)", "daylight_hours").first()
    assert tuple(row) == (JULY_2 + DAY + 21600, JULY_2 + DAY + 64800, 12.0)
    assert _quarantine(spark, run, "payloads") == [(1, "bad_json"), (1, "http_error"), (3, "bad_json")]
    assert _quarantine(spark, run, "requests") == [(4, "bad_date")]
    exported = csv_sink.read_csv(spark, f"{run}/csv", store_jobs.EXPORT_SCHEMA)
    assert _state(exported, "sunrise_iso")[0] == (0, 2, "2025-07-02T06:00:00Z")


def test_fetch_orders_to_the_store(spark, orders, tmp_path):
    bodies = {1.0: _body([50.0, 68.0, 86.0], 1.0), 2.0: _body([32.0, 212.0, 32.0])}

    def recording(i, latitude, start, end, status=200):
        return (i, latitude, 82.9434, ",".join(DAILY_VARIABLES), ",".join(HOURLY_VARIABLES), "auto", start, end,
                "fahrenheit", "kn", "inch", "unixtime", AT[i], status, bodies.get(latitude, "busy"))

    recordings = spark.createDataFrame([
        recording(1, 1.0, "2025-07-01", "2025-07-05"), recording(2, 2.0, "2025-07-02", "2025-07-04"),
        recording(3, 3.0, "2025-07-01", "2025-07-03", 503)], RECORDED_RESPONSES_SCHEMA)
    folder = _land(spark, tmp_path, requests=orders, recorded_responses=recordings,
                   weather_store=_first_store(spark))
    run = f"{folder}/run"
    assert _state(store_jobs.requests_daily_job(spark, folder, run_dir=run), *NAMES) == [
        pytest.approx(r) for r in EXPECTED]
    assert _quarantine(spark, run, "payloads") == [(3, "http_error")]

    def service(params):
        return 200, bodies.get(float(params["latitude"]), "{")

    live = store_jobs.requests_daily_job(spark, folder, run_dir=f"{folder}/live", transport=service)
    assert _state(live, *NAMES) == [pytest.approx(r) for r in EXPECTED]
    assert _quarantine(spark, f"{folder}/live", "payloads") == [(3, "bad_json")]


@pytest.fixture
def readings(spark, tmp_path):
    """Station 0 has 10, 20 and 30 degrees on 2 to 4 July, station 5 has 0 on 3 July."""
    hours = [(1, 0, JULY_2 + DAY * i, {"temperature_2m": t}) for i, t in enumerate((50.0, 68.0, 86.0))]
    hours.append((3, 5, JULY_2 + DAY, {"temperature_2m": 32.0}))
    sun = [(r, s, JULY_2 + DAY * i, None, None, 0.0) for r, s in ((1, 0), (3, 5)) for i in range(3)]
    same = dict.fromkeys(["total_rain_24h", "total_showers_24h", "total_snowfall_24h", "daylight_hours"], 0.0)
    stored = [
        _stored(0, 2, avg_temperature_2m_24h=10.0 + 1e-12, temperature_2m_celsius=10.0, **same),
        _stored(0, 3, avg_temperature_2m_24h=21.0, temperature_2m_celsius=None, **same), _stored(9, 2)]
    return _land(spark, tmp_path, requests=requests_df(spark, [request_row(1), request_row(3, 5)]),
                 hourly_readings=hourly_df(spark, hours), daily_sun=daily_df(spark, sun),
                 weather_store=spark.createDataFrame(stored, STORE_SCHEMA))


def test_backfill_touches_only_the_period_and_stations(spark, readings):
    def temperatures(*args, **kwargs):
        return _state(store_jobs.backfill_period_job(spark, readings, *args, **kwargs), "avg_temperature_2m_24h")

    third = dt.date(2025, 7, 3)
    rest = [pytest.approx((0, 2, 10.0)), (9, 2, None)]
    assert temperatures(third, third) == [rest[0], pytest.approx((0, 3, 20.0)), pytest.approx((5, 3, 0.0)), rest[1]]
    assert temperatures(third, dt.date(2025, 7, 9), [0]) == [
        rest[0], pytest.approx((0, 3, 20.0)), pytest.approx((0, 4, 30.0)), rest[1]]
    with pytest.raises(ValueError, match="is after"):
        store_jobs.backfill_period_job(spark, readings, dt.date(2025, 7, 4), third)


def test_reconciliation_lists_missing_and_differing_days(spark, readings):
    got = _state(store_jobs.store_reconciliation(spark, readings), "status", "n_diff_columns")
    assert got == [(0, 3, "different", 2), (0, 4, "only_recomputed", None), (5, 3, "only_recomputed", None),
                   (9, 2, "only_store", None)]


def test_batches_are_previewed_and_applied_in_order(spark, tmp_path):
    exported = dt.datetime(2025, 7, 9, tzinfo=UTC)

    def row(batch, station, day, value, sunrise=None):
        values = dict.fromkeys(SUMMARY_VALUE_COLUMNS) | {"avg_temperature_2m_24h": value, "sunrise_iso": sunrise}
        return (batch, station, day and dt.date(2025, 7, day), *values.values(), exported)

    batches = spark.createDataFrame([
        row(3, 0, 2, 3.0), row(1, 0, 2, 1.0), row(1, 0, 3, 7.0, "2025-07-03T06:00:00Z"), row(2, 0, 3, 8.0),
        row(2, 0, 3, 9.0), row(4, None, 3, 9.0), row(5, 0, 2, 3.0), row(6, 8, None, 3.0)], SUMMARY_BATCHES_SCHEMA)
    folder = _land(spark, tmp_path, summary_batches=batches, weather_store=spark.createDataFrame(
        [_stored(0, 2, avg_temperature_2m_24h=1.0), _stored(9, 2)], STORE_SCHEMA))
    preview = sorted(map(tuple, store_jobs.upsert_preview(spark, folder).select(
        "batch_id", "date", "action", "n_changed").collect()))
    second, third = dt.date(2025, 7, 2), dt.date(2025, 7, 3)
    assert preview == [(1, second, "unchanged", 0), (1, third, "insert", 0), (3, second, "update", 1),
                       (5, second, "unchanged", 0)]
    store = store_jobs.upsert_summary_batches(spark, folder)
    assert _state(store, "avg_temperature_2m_24h") == [(0, 2, 3.0), (0, 3, 7.0), (9, 2, None)]
    assert store.filter("station_id = 0").selectExpr("max(unix_seconds(sunrise_iso))").first()[0] == 1751522400
    status = sorted((r.batch_id, r.n_rows, r.status) for r in st.batch_status(batches).collect())
    assert status == [(1, 2, "ok"), (2, 2, "repeated_key"), (3, 1, "ok"), (4, 1, "null_key"), (5, 1, "ok"),
                      (6, 1, "null_key")]


def test_csv_files_in_name_order_are_sorted(spark, tmp_path):
    keys = [(s, dt.date(2025, 7, d)) for s in range(40) for d in range(1, 31)]
    random.Random(1).shuffle(keys)
    df = spark.createDataFrame(keys, "station_id long, date date").repartition(6)
    csv_sink.write_csv(df, f"{tmp_path}/csv", ["station_id", "date"])
    lines = []
    for name in sorted(glob.glob(f"{tmp_path}/csv/*.csv")):
        with open(name) as f:
            header, *rows = f.read().splitlines()
        assert header == "station_id,date"
        lines += rows
    assert lines == [f"{s},{d}" for s, d in sorted(keys)]
