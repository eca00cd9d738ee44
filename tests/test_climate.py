"""Climate reports by hand-computed values. All rows are made up."""

import datetime as dt
import math

import pytest

from meteospark.operators import climate as cl
from meteospark.schemas import HOURLY_VARIABLES

MIDNIGHT = 1704067200  # 2024-01-01T00:00:00Z
NAMES = ["avg_temperature_2m_24h", "avg_temperature_2m_daylight", "total_rain_24h", "total_showers_24h",
         "total_snowfall_24h", "daylight_hours"]


def _day(month, day):
    return dt.date(2024, month, day)


@pytest.fixture(scope="module")
def summary(spark):
    rows = [  # Station 1 has a gap on 3 January and a day without any value; station 2 has one day.
        (1, _day(1, 1), 10.0, 12.0, 0.0, 0.0, 0.0, 8.0), (1, _day(1, 2), 20.0, None, 0.0, None, 5.0, None),
        (1, _day(1, 4), None, 9.0, None, None, None, None), (1, _day(1, 5), 18.0, 19.0, 3.0, 2.0, 0.0, 9.0),
        (1, _day(2, 1), 0.0, 1.0, 0.0, 0.0, 0.0, 10.0), (2, _day(1, 1), 10.0, 10.0, 5.0, 0.0, 0.0, 8.0)]
    return spark.createDataFrame(rows, "station_id long, date date, " + ", ".join(f"{n} double" for n in NAMES)).cache()


@pytest.fixture(scope="module")
def hours(spark):
    def row(station, hour, **values):
        return (station, MIDNIGHT + 3600 * hour, *[values.get(v) for v in HOURLY_VARIABLES])

    f = "temperature_2m"
    rows = [row(1, 0, **{f: 50.0}), row(1, 1, **{f: 32.0}), row(1, 2, **{f: 32.0}), row(1, 3, **{f: math.nan}),
            row(1, 4, **{f: 50.0}), row(1, 9, **{f: None}), row(1, 10, **{f: 41.0}), row(1, 24, **{f: None}),
            row(2, 0, wind_direction_10m=350.0, wind_speed_10m=2.0, weather_code=3.0),
            row(2, 1, wind_direction_10m=11.0, wind_speed_10m=2.0, weather_code=3.0),
            row(2, 2, wind_direction_10m=11.25, wind_speed_10m=20.0, weather_code=math.nan),
            row(2, 3, wind_direction_10m=None, wind_speed_10m=2.0, weather_code=61.0)]
    return spark.createDataFrame(rows, "station_id long, time long, " + ", ".join(
        f"{v} double" for v in HOURLY_VARIABLES)).cache()


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _close(df, want):
    got = _rows(df)
    assert len(got) == len(want)
    for a, b in zip(got, sorted(want, key=str)):
        assert a == tuple(pytest.approx(x) if isinstance(x, float) else x for x in b)


def test_monthly_climate_and_warmest_stations(summary):
    monthly = cl.monthly_climate(summary)
    _close(monthly, [(1, _day(1, 1), 4, 16.0, 3.0, 5.0, 8.5), (1, _day(2, 1), 1, 0.0, 0.0, 0.0, 10.0),
                     (2, _day(1, 1), 1, 10.0, 5.0, 0.0, 8.0)])
    _close(cl.warmest_stations(monthly, 1), [(_day(1, 1), 1, 1, 16.0), (_day(2, 1), 1, 1, 0.0)])


def test_precipitation_rollup(summary):
    _close(cl.precipitation_rollup(summary), [
        ("station_month", 1, 2024, 1, 10.0, 4), ("station_month", 1, 2024, 2, 0.0, 1),
        ("station_month", 2, 2024, 1, 5.0, 1), ("station_year", 1, 2024, None, 10.0, 5),
        ("station_year", 2, 2024, None, 5.0, 1), ("year", None, 2024, None, 15.0, 6)])


def test_degree_days_and_contrast(summary):
    _close(cl.degree_days(summary), [(1, _day(1, 1), 8.0, 2.0, 3), (1, _day(2, 1), 18.0, 0.0, 1),
                                     (2, _day(1, 1), 8.0, 0.0, 1)])
    _close(cl.daylight_contrast(summary), [(1, _day(1, 1), 1.5, 2), (1, _day(2, 1), 1.0, 1), (2, _day(1, 1), 0.0, 1)])


def test_wettest_days_prefer_the_earlier_of_equal_ones(summary):
    _close(cl.top_wettest_days(summary, 2), [(1, 1, _day(1, 2), 5.0), (1, 2, _day(1, 5), 5.0), (2, 1, _day(1, 1), 5.0)])


def test_dry_spells_and_rolling_rain(summary):
    # Snow does not end a dry spell, a missing day does.
    assert _rows(cl.longest_dry_spell(summary)) == [(1, _day(1, 1), 2), (2, None, 0)]
    rolled = cl.rolling_precipitation(summary.filter("station_id = 1"), 4)
    _close(rolled, [(1, _day(1, 1), 0.0, 1), (1, _day(1, 2), 0.0, 2), (1, _day(1, 4), 0.0, 3),
                    (1, _day(1, 5), 3.0, 3), (1, _day(2, 1), 0.0, 1)])


def test_anomalies(summary):
    # Mean 12, sample deviation the root of (4 + 64 + 36 + 144) / 3.
    s = math.sqrt(248 / 3)
    _close(cl.temperature_anomaly(summary), [
        (1, _day(1, 1), -2.0, -2 / s), (1, _day(1, 2), 8.0, 8 / s), (1, _day(1, 5), 6.0, 6 / s),
        (1, _day(2, 1), -12.0, -12 / s), (2, _day(1, 1), 0.0, None)])


def test_extremes_name_the_earliest_hour(hours, summary):
    extremes = cl.temperature_extremes(hours.filter("station_id = 1"))
    _close(extremes, [(1, _day(1, 1), 0.0, MIDNIGHT + 3600, 10.0, MIDNIGHT, 5), (1, _day(1, 2), None, None, None, None, 0)])
    _close(cl.frost_and_snow_days(extremes, summary), [(1, _day(1, 1), 0, 1), (1, _day(2, 1), 0, 0), (2, _day(1, 1), 0, 0)])


def test_heat_waves(spark):
    rows = [(1, _day(7, d), t) for d, t in ((1, 30.0), (2, 35.0), (3, 31.0), (4, None), (5, 33.0), (6, 29.9), (8, 30.0))]
    days = spark.createDataFrame(rows, "station_id long, date date, max_temperature_c double")
    assert _rows(cl.heat_waves(days)) == [(1, _day(7, 1), 3, 35.0)]


def test_wind_rose_and_weather_codes(hours):
    _close(cl.wind_rose(hours), [(2, 0, 1, 2, 2 / 3), (2, 1, 5, 1, 1 / 3)])
    assert _rows(cl.weather_code_frequency(hours)) == [(2, _day(1, 1), 3, 2), (2, _day(1, 1), 61, 1)]


def test_short_gaps_are_interpolated(hours):
    filled = {(r.time - MIDNIGHT) // 3600: (r.temperature_f, r.filled)
              for r in cl.interpolate_gaps(hours.filter("station_id = 1")).collect()}
    # Hour 3 lies between 32 at hour 2 and 50 at hour 4; hour 9 between hours 4 and 10 is too far from both.
    assert filled[3] == (pytest.approx(41.0), True) and filled[9] == (None, False) and filled[24] == (None, False)
    assert filled[10] == (41.0, False)


def test_profile_and_quantiles(spark, hours):
    stations = spark.createDataFrame([(1, 19800)], "station_id long, utc_offset_seconds int")
    _close(cl.diurnal_profile(hours, stations), [(1, 5, 10.0, 1), (1, 6, 0.0, 1), (1, 7, 0.0, 1), (1, 9, 10.0, 1),
                                                 (1, 15, 5.0, 1)])
    _close(cl.approx_quantiles(hours), [(1, 5, 0.0, 5.0, 10.0)])
    _close(cl.approx_active_stations(hours), [(_day(1, 1), 12, 2)])
