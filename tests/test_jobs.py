"""Whole jobs over small landed tables. All readings, bodies and recordings are made up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from meteospark.operators import requests as rq
from meteospark.operators import store as st
from meteospark.operators import summary as sm
from meteospark.plans import store_jobs
from meteospark.schemas import (
    DAILY_VARIABLES, HOURLY_VARIABLES, PAYLOADS_SCHEMA, RECORDED_RESPONSES_SCHEMA, STORE_SCHEMA,
    SUMMARY_BATCHES_SCHEMA,
)
from meteospark.sources import fetch
from meteospark.sources import payloads as pl
from tests.fixtures import daily_df, hourly_df, request_row, requests_df

DAY = 86400
JULY_2 = 1751414400  # 2025-07-02T00:00:00Z
UTC = dt.timezone.utc


def _store_rows(spark, items):
    """(station_id, date, avg_temperature_2m_24h) widened to a stored row."""
    rows = [(s, d, v, *[None] * (len(STORE_SCHEMA) - 3)) for s, d, v in items]
    return spark.createDataFrame(rows, STORE_SCHEMA)


def _state(df):
    return sorted((r["station_id"], str(r["date"]), r["avg_temperature_2m_24h"])
                  for r in df.collect())


@pytest.fixture
def landed(spark, tmp_path):
    """Station 0: 50 F on 2 July, 68 F on 3 July. The store knows 2 July and a day of station 9."""
    tables = {
        "requests": requests_df(spark, [request_row()]),
        "hourly_readings": hourly_df(spark, [(1, 0, JULY_2, {"temperature_2m": 50.0}),
                                             (1, 0, JULY_2 + DAY, {"temperature_2m": 68.0})]),
        "daily_sun": daily_df(spark, [(1, 0, JULY_2 + i * DAY, None, None, 0.0) for i in (0, 1)]),
        "weather_store": _store_rows(spark, [(0, dt.date(2025, 7, 2), -1.0),
                                             (9, dt.date(2025, 7, 2), 9.0)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


BEFORE = [(0, "2025-07-02", -1.0), (9, "2025-07-02", 9.0)]
AFTER = [(0, "2025-07-02", 10.0), (0, "2025-07-03", 20.0), (9, "2025-07-02", 9.0)]


def test_job_fills_the_chosen_sinks_and_may_run_again(spark, landed):
    root = f"{landed}/store"
    run = lambda name, sinks: _state(store_jobs.readings_daily_job(
        spark, landed, root, f"{landed}/{name}", sinks))
    assert run("csv_only", ("csv",)) == BEFORE
    text = "".join(r.value + "\n" for r in spark.read.text(f"{landed}/csv_only/csv").collect())
    assert text.count("station_id,date,avg_temperature_2m_24h") >= 1
    assert "0,2025-07-02,10.0,,," in text
    assert run("both", ("csv", "store")) == AFTER
    assert run("again", ("store",)) == AFTER
    with pytest.raises(ValueError, match="unknown sinks"):
        run("mail", ("mail",))


def test_failed_csv_export_leaves_the_store_alone(spark, landed, monkeypatch):
    def fail(*args):
        raise OSError("disk full")

    monkeypatch.setattr(store_jobs.csv_sink, "write_csv", fail)
    with pytest.raises(OSError):
        store_jobs.readings_daily_job(spark, landed, f"{landed}/store")
    assert _state(store_jobs.store_from_table(spark, landed, f"{landed}/store").read()) == BEFORE


def test_refresh_resumes_from_its_record(spark, landed):
    store = store_jobs.store_from_table(spark, landed, f"{landed}/store")
    hourly = spark.read.parquet(f"{landed}/hourly_readings.parquet")
    daily = spark.read.parquet(f"{landed}/daily_sun.parquet")
    valid = rq.valid_requests(spark.read.parquet(f"{landed}/requests.parquet"))
    first = hourly.filter(F.col("time") == JULY_2)
    later = hourly.filter(F.col("time") > JULY_2).withColumn(
        "landed_at", F.col("landed_at") + F.expr("interval 1 microsecond"))
    store_jobs.refresh_store(spark, store, first, daily, valid)
    assert _state(store.read()) == [AFTER[0], AFTER[2]]
    store_jobs.refresh_store(spark, store, first.unionByName(later), daily, valid)
    assert _state(store.read()) == AFTER
    version = store.current_version()
    store_jobs.refresh_store(spark, store, first.unionByName(later), daily, valid)
    assert store.current_version() == version


def test_skipped_days_have_their_reason(spark):
    requests = requests_df(spark, [
        request_row(1), request_row(2, start="2025-02-30"), request_row(3)])
    hourly = hourly_df(spark, [(1, 0, JULY_2 + i * DAY, {}) for i in (-1, 0, 1)]
                       + [(3, 0, JULY_2, {}), (8, 0, JULY_2, {})])
    # Request 3 repeats a date outside its period.
    daily = daily_df(spark, [(1, 0, JULY_2 + i * DAY, None, None, 0.0) for i in (0, 2)]
                     + [(3, 0, JULY_2 + i * DAY, None, None, 0.0) for i in (0, 9, 9)])
    got = {(r.request_id, str(r.date), r.reason)
           for r in sm.skipped_days(requests, hourly, daily).collect()}
    assert got == {(2, "None", "bad_date"), (1, "2025-07-03", "no_daily_row"),
                   (1, "2025-07-04", "no_hourly_row"), (3, "2025-07-02", "repeated_day")}


def test_refetch_lists_requests_without_a_usable_answer(spark):
    requests = requests_df(spark, [request_row(i) for i in (1, 2, 3, 4)])
    attempts = spark.createDataFrame(
        [(1, 2, 1, "http_error"), (2, 3, 0, "bad_json"), (4, 1, 0, "http_error")],
        "request_id long, n_attempts long, n_ok long, last_status string")
    hourly = hourly_df(spark, [(i, 0, JULY_2, {}) for i in (2, 4)])
    daily = daily_df(spark, [(4, 0, JULY_2, None, None, 0.0)])
    got = sorted(map(tuple, rq.requests_to_refetch(requests, attempts, hourly, daily).collect()))
    assert got == [(2, 0, 3, "bad_json"), (3, 0, 0, None)]


def test_version_history_skips_equal_rows(spark):
    day, nan = dt.date(2025, 7, 2), float("nan")
    fill = [None] * (len(SUMMARY_BATCHES_SCHEMA) - 5)
    batches = spark.createDataFrame(
        [(b, 0, day, v, *fill, dt.datetime(2025, 7, 9, tzinfo=UTC))
         for b, v in ((1, nan), (2, nan), (3, None), (4, 5.0))]
        + [(5, None, day, 1.0, *fill, dt.datetime(2025, 7, 9, tzinfo=UTC))],
        SUMMARY_BATCHES_SCHEMA)
    rows = st.version_history(_store_rows(spark, [(0, day, nan), (9, day, 9.0)]), batches).collect()
    got = sorted((r.station_id, r.version, r.from_batch_id, r.to_batch_id,
                  str(r.avg_temperature_2m_24h)) for r in rows)
    assert got == [(0, 1, None, 3, "nan"), (0, 2, 3, 4, "None"), (0, 3, 4, None, "5.0"),
                   (9, 1, None, None, "9.0")]


def _recording(recording_id, hour, status, body, **changes):
    call = {"latitude": 55.0344, "longitude": 82.9434, "daily": ",".join(DAILY_VARIABLES),
            "hourly": ",".join(HOURLY_VARIABLES), "timezone": "auto", "start_date": "2025-07-01",
            "end_date": "2025-07-06", "temperature_unit": "fahrenheit", "wind_speed_unit": "kn",
            "precipitation_unit": "inch", "timeformat": "unixtime"} | changes
    at = dt.datetime(2025, 7, 7, hour, tzinfo=UTC)
    return (recording_id, *call.values(), at, status, body)


def test_replay_answers_with_the_latest_recording_of_the_same_call(spark):
    requests = requests_df(spark, [
        request_row(1, daily_vars=",".join(DAILY_VARIABLES)),
        request_row(2, daily_vars=",".join(DAILY_VARIABLES), timeformat=None),
        request_row(3, daily_vars=",".join(DAILY_VARIABLES), latitude=1.5)])
    recordings = spark.createDataFrame([
        _recording(1, 1, 503, "busy"), _recording(2, 5, 200, "{}"), _recording(3, 4, 200, "old"),
        _recording(4, 9, 200, "other", end_date="2025-07-07")], RECORDED_RESPONSES_SCHEMA)
    got = fetch.replay_payloads(rq.build_request_params(requests), recordings)
    assert sorted((r.request_id, r.http_status, r.body) for r in got.collect()) == [
        (1, 200, "{}"), (2, 200, "{}")]


def test_stored_parse_gives_the_latest_usable_body(spark):
    def body(temperature):
        return json.dumps({
            "hourly": {"time": [JULY_2]} | {v: [temperature] for v in HOURLY_VARIABLES},
            "daily": {"time": [JULY_2]} | {v: [0] for v in DAILY_VARIABLES}})

    at = [dt.datetime(2025, 7, 7, h, tzinfo=UTC) for h in range(4)]
    landed = spark.createDataFrame(
        [(1, 0, at[0], 200, body(1.5)), (1, 0, at[1], 200, body(2.5)), (1, 0, at[2], 200, body(1.5)),
         (1, 0, at[3], 200, body(3.5) + "}")], PAYLOADS_SCHEMA)
    rows = pl.hourly_rows(pl.latest_usable(pl.parsed_rows(landed))).collect()
    assert [r.temperature_2m for r in rows] == [1.5]
