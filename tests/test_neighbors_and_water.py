"""Neighbour, rain and soil reports and the screening of readings against plain loops. All rows are made up."""

import datetime as dt
import math
import random
import statistics
from collections import defaultdict

import pytest

from meteospark.functions.geo import EARTH_RADIUS_KM
from meteospark.operators import neighbors, screening, stations, water
from meteospark.schemas import HOURLY_VARIABLES, STORE_SCHEMA
from tests.fixtures import hourly_df, request_row, requests_df

DAY0, MIDNIGHT = dt.date(2024, 1, 1), 1704067200


def _km(a, b):
    (la, oa), (lb, ob) = ((math.radians(x) for x in p) for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, h)))


def _catalog(spark, n=40):
    # Most stations lie together; some share a place, and some are far away.
    rnd = random.Random(n)
    places = [(50 + rnd.uniform(-1, 1), 10 + rnd.uniform(-1, 1)) for _ in range(n - 6)]
    places += [places[0]] * 3 + [(-80.0, 170.0), (0.0, -179.9), (0.0, 179.9)]
    rnd.shuffle(places)
    return dict(enumerate(places)), spark.createDataFrame(
        [(i, *p) for i, p in enumerate(places)], "station_id long, latitude double, longitude double")


def _others(places, i):
    return sorted((round(_km(places[i], p), 6), j) for j, p in places.items() if j != i)


@pytest.mark.parametrize("k", [1, 5, 60])
def test_neighbors(spark, k):
    places, catalog = _catalog(spark)
    got = defaultdict(list)
    for r in neighbors.neighbors(catalog, k).collect():
        got[r.station_id].append((round(r.km, 6), r.neighbor_id))
    assert {i: sorted(x) for i, x in got.items()} == {i: _others(places, i)[:k] for i in places}


def test_nearest_without_stations(spark):
    _, catalog = _catalog(spark)
    assert stations.nearest_stations(catalog, catalog.limit(0), 3).count() == 0
    assert stations.nearest_stations(catalog.limit(0), catalog, 3).count() == 0


def test_breakpoints(spark):
    places, catalog = _catalog(spark)
    rnd = random.Random(2)
    anomalies = {(i, d): rnd.gauss(0, 1) + 3 * (i % 3 == 0 and d >= 30) for i in [*places, 77] for d in range(60)
                 if rnd.random() < 0.8 and not (i == 5 and d != 4)}
    table = spark.createDataFrame([(i, DAY0 + dt.timedelta(d), a) for (i, d), a in anomalies.items()],
                                  "station_id long, date date, anomaly_c double")
    got = {r.station_id: r for r in neighbors.breakpoints(neighbors.neighbor_differences(table, catalog)).collect()}
    want = {}
    for i in places:
        near = [j for _, j in _others(places, i)[:5]]
        series = [(d, anomalies[i, d] - statistics.fmean(known)) for d in range(60) if (i, d) in anomalies
                  and (known := [anomalies[j, d] for j in near if (j, d) in anomalies])]
        if len(series) < 2:
            continue
        days, values = zip(*series)
        spread, mean, n = statistics.stdev(values), statistics.fmean(values), len(values)
        z = [(v - mean) / spread for v in values]
        t, k = max((k * statistics.fmean(z[:k]) ** 2 + (n - k) * statistics.fmean(z[k:]) ** 2, k) for k in range(1, n))
        want[i] = (DAY0 + dt.timedelta(days[k]), n, t, statistics.fmean(values[k:]) - statistics.fmean(values[:k]))
    assert got.keys() == want.keys() and 5 not in got and 77 not in got
    for i, (date, n, t, shift) in want.items():
        assert (got[i].break_date, got[i].n_days) == (date, n)
        assert (got[i].statistic, got[i].shift_c) == (pytest.approx(t), pytest.approx(shift))


def test_constant_differences_have_no_breakpoint(spark):
    rows = [(i, DAY0 + dt.timedelta(d), 0.5) for i in range(2) for d in range(5)]
    table = spark.createDataFrame(rows, "station_id long, date date, difference double")
    assert neighbors.breakpoints(table).count() == 0


def test_gap_estimates(spark):
    places, catalog = _catalog(spark)
    rnd = random.Random(3)
    stored = {(i, d): (rnd.choice([None, math.nan, rnd.gauss(10, 5)]), rnd.choice([None, 0.0, rnd.uniform(0, 9)]))
              for i in [*places, 99] for d in range(6) if rnd.random() < 0.5}
    stored |= {(i, 7): (None, None) for i in places}  # No station knows day 7.
    names = STORE_SCHEMA.fieldNames()
    store = spark.createDataFrame([
        tuple((dict.fromkeys(names) | {"station_id": i, "date": DAY0 + dt.timedelta(d), "avg_temperature_2m_24h": t,
                                       "total_rain_24h": r}).values()) for (i, d), (t, r) in stored.items()], STORE_SCHEMA)
    gaps = spark.createDataFrame([(i, DAY0 + dt.timedelta(d), n) for i, d, n in [(i, 1, 3) for i in places] +
                                  [(0, 7, 1), (99, 1, 2)]], "station_id long, gap_start date, gap_days int")
    got = {(r.station_id, (r.date - DAY0).days): tuple(r)[2:]
           for r in neighbors.gap_estimates(gaps, store, catalog, asked=3).collect()}
    assert got.keys() == {(i, d) for i in places for d in (1, 2, 3)} | {(0, 7)}

    def estimate(i, d, measure):
        known = [(km, stored[j, d][measure]) for km, j in sorted((_km(places[i], p), j) for j, p in places.items())
                 if j != i and (j, d) in stored and stored[j, d][measure] not in (None,)
                 and not math.isnan(stored[j, d][measure])][:4]
        if not known:
            return None, None
        here = [v for km, v in known if km == 0]
        weights = [(1, v) for v in here] or [(km ** -2, v) for km, v in known]
        return (pytest.approx(sum(w * v for w, v in weights) / sum(w for w, _ in weights)),
                pytest.approx(known[0][0], abs=1e-6))

    for (i, d), values in got.items():
        assert values == (*estimate(i, d, 0), *estimate(i, d, 1)), (i, d)


def test_return_levels(spark):
    rnd = random.Random(4)
    daily = [(1, d, rnd.choice([None, rnd.expovariate(0.2)]), rnd.uniform(0, 3)) for d in range(300)]
    daily += [(2, d, 4.0, 1.0) for d in range(0, 200, 7)] + [(3, 5, None, None)]
    rows = [(s, DAY0 + dt.timedelta(d), a, b) for s, d, a, b in daily]
    got = {r.station_id: tuple(r)[1:] for r in water.return_levels(spark.createDataFrame(
        rows, "station_id long, date date, total_rain_24h double, total_showers_24h double")).collect()}
    months = defaultdict(float)
    for s, date, a, b in rows:
        months[s, date.month] = max(months[s, date.month], (a or 0) + (b or 0))
    x = sorted(v for (s, _), v in months.items() if s == 1)
    n, l1 = len(x), statistics.fmean(x)
    scale = (2 * sum(i * v for i, v in enumerate(x)) / (n * (n - 1)) - l1) / math.log(2)
    levels = [l1 - 0.5772156649 * scale - scale * math.log(-math.log(1 - 1 / t)) for t in (12, 120)]
    assert got[1] == (n, x[-1], *map(pytest.approx, levels))
    assert got[2] == (7, 5.0, pytest.approx(5.0), pytest.approx(5.0)) and got[2][3] >= got[2][2]
    assert got[3] == (1, 0.0, None, None)


def test_soil_water_is_carried_forward(spark):
    def at(day, hour=0):
        return MIDNIGHT + 86400 * day + 3600 * hour

    hour = hourly_df(spark, [
        (1, 0, at(0), {"evapotranspiration": 1.0}), (1, 0, at(0, 5), {"rain": math.nan, "showers": 0.5}),
        (1, 0, at(3), {"evapotranspiration": 2.0}), (1, 0, at(4), {"rain": 4.0}),
        # Request 2 was submitted later and replaces the hour of request 1. Its two rows are equally good.
        (2, 0, at(3), {"evapotranspiration": 1.5, "rain": None}), (2, 0, at(3), {"evapotranspiration": None, "rain": 0.0}),
        (1, 7, at(1), {"rain": 1.0})])
    orders = requests_df(spark, [request_row(1), request_row(2, submitted=dt.datetime(2025, 8, 1))])
    got = sorted(tuple(r) for r in water.soil_balance(water.daily_water(hour, orders)).collect())
    want = [(0, 0, 12.7, 25.4, 37.3, 0, 0, 0), (0, 3, 0, 38.1, 0, 0, 0.8, 2), (0, 4, 101.6, 0, 50, 51.6, 0, 0),
            (7, 1, 25.4, 0, 50, 25.4, 0, 0)]
    assert [(r[0], (r[1] - DAY0).days, *r[2:]) for r in got] == [pytest.approx(w, abs=1e-9) for w in want]


def _bad_values(rows):
    """Reasons by a plain reading of the rules, over distinct rows of (request, station, time, values)."""
    out = []
    for request, station, time, values in rows:
        near = [v["temperature_2m"] for r, s, t, v in rows if (r, s) == (request, station) and abs(t - time) <= 10800
                and v.get("temperature_2m") is not None and not math.isnan(v["temperature_2m"])]
        for measure, x in values.items():
            reason = None
            if x is None:
                continue
            if math.isnan(x):
                reason = "not_a_number"
            elif measure == "relative_humidity_2m" and not 0 <= x <= 100 or \
                    measure.startswith("wind_direction") and not 0 <= x < 360 or \
                    measure in ("wind_speed_10m", "wind_speed_80m", "rain", "showers", "snowfall") and x < 0:
                reason = "out_of_range"
            elif measure == "temperature_2m" and len(near) >= 5:
                middle = statistics.median(near)
                spread = statistics.median(abs(t - middle) for t in near)
                if abs(x - middle) > 5 and abs(x - middle) > 4.4478 * spread:
                    reason = "spike"
            if reason:
                out.append((request, station, time, measure, str(x), reason))
    return sorted(out)


def test_screening(spark):
    rnd = random.Random(6)
    rows = []
    for request in (1, 2):
        for h in range(80):
            if rnd.random() < 0.15:
                continue
            t = rnd.choice([None, math.nan]) if rnd.random() < 0.1 else 50 + h / 4 + 30 * (rnd.random() < 0.1)
            rows.append((request, 3, MIDNIGHT + 3600 * h, {
                "temperature_2m": t, "relative_humidity_2m": rnd.choice([-0.1, 0.0, 100.0, 100.1, None]),
                "wind_direction_10m": rnd.choice([0.0, 359.9, 360.0, -1.0, math.nan]), "rain": rnd.choice([0.0, -0.01]),
                "wind_speed_80m": rnd.choice([3.0, -3.0]), "dew_point_2m": rnd.choice([-40.0, math.nan])}))
    rows.append((1, 3, rows[20][2], {"temperature_2m": 90.0}))  # A revised version of an hour.
    table = hourly_df(spark, rows + rows[:30])
    screened = screening.screen(table).cache()
    got = sorted((*r[:4], str(r[4]), r[5]) for r in screening.rejected_values(screened).collect())
    assert got == _bad_values(rows) and {r[5] for r in got} == {"not_a_number", "out_of_range", "spike"}
    clean = screening.clean_readings(screened)
    assert clean.columns == table.columns and clean.count() == len(rows)
    bad = {r[:5] for r in got}
    want = sorted(str((*r[:3], *(None if (*r[:3], v, str(r[3].get(v))) in bad else r[3].get(v)
                                 for v in HOURLY_VARIABLES))) for r in rows)
    assert sorted(str(tuple(r)[:-1]) for r in clean.collect()) == want
