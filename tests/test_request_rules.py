"""Rules that hold per request: repeated dates, defective bodies and late landings, by hand."""

import datetime as dt
import json

from meteospark.operators import readings as rd
from meteospark.operators import requests as rq
from meteospark.operators import summary as sm
from meteospark.schemas import PAYLOADS_SCHEMA, USED_HOURLY_VARIABLES
from meteospark.sources import payloads as pl
from tests.fixtures import daily_df, hourly_df, request_row, requests_df

DAY = 1751414400  # 2025-07-02 00:00 UTC
T0 = dt.datetime(2025, 7, 10, tzinfo=dt.timezone.utc)

# Made up for the test: the smallest usable body.
BODY = json.dumps({"hourly": {"time": [DAY]} | {v: [1.0] for v in USED_HOURLY_VARIABLES},
                   "daily": {"time": [DAY], "sunrise": [DAY], "sunset": [DAY + 9],
                             "daylight_duration": [9.0]}})


def _dates(spark, daily, stations=(7, 7)):
    valid = rq.valid_requests(requests_df(spark, [request_row(1, 7)]))
    hourly = hourly_df(spark, [(1, s, DAY + i * 86400, {"rain": 1.0})
                               for i, s in enumerate(stations)])
    out = sm.daily_summary(hourly, daily_df(spark, daily), valid)
    return sorted((r.station_id, r.date.day) for r in out.collect())


def test_repeated_date_rejects_the_request_whatever_the_station(spark):
    sound = [(1, 7, DAY, None, None, 1.0), (1, 7, DAY + 86400, None, None, 1.0)]
    assert _dates(spark, sound) == [(7, 2), (7, 3)]
    assert _dates(spark, [*sound, (1, 8, DAY + 86400, None, None, 1.0)]) == []


def test_hours_pair_with_days_by_request(spark):
    daily = [(1, 7, DAY, None, None, 1.0), (1, 7, DAY + 86400, None, None, 1.0)]
    assert _dates(spark, daily, stations=(7, 9)) == [(7, 2), (9, 3)]


def test_only_one_whole_json_object_is_usable(spark):
    bodies = [BODY, BODY + BODY, BODY + "}", "x " + BODY, BODY[:-1], BODY + " ",
              BODY[:-1] + ', "utc_offset_seconds": 0.0}']
    rows = [(i, 7, T0, 200, b) for i, b in enumerate(bodies)]
    got = pl.parse_payloads(spark.createDataFrame(rows, PAYLOADS_SCHEMA)).collect()
    assert [r.status for r in sorted(got)] == \
        ["ok", "bad_json", "bad_json", "bad_json", "bad_json", "ok", "ok"]


def test_the_latest_landing_of_a_repeated_body_counts(spark):
    other = BODY + "\n"
    rows = [(1, 7, T0 + dt.timedelta(hours=i), 200, b) for i, b in enumerate((BODY, other, BODY))]
    got = pl.latest_usable_payload(spark.createDataFrame(rows, PAYLOADS_SCHEMA)).collect()
    assert [(r.body, r.fetched_at.timestamp()) for r in got] == [(BODY, T0.timestamp() + 7200)]


def test_delays_are_compared_below_the_second(spark):
    rows = hourly_df(spark, [(1, 7, DAY + i, {}) for i in range(3)]).toPandas()
    rows["landed_at"] = [T0, T0 + dt.timedelta(seconds=86400), T0 + dt.timedelta(seconds=86400.5)]
    out = rd.late_landed(spark.createDataFrame(rows[["request_id", "station_id", "time", "landed_at"]]))
    assert [(r.time, r.delay_seconds) for r in out.collect()] == [(DAY + 2, 86400)]
