"""Grid-based station geometry against brute force on made-up catalogs."""

import math
import random

import pytest

from meteospark.functions.geo import EARTH_RADIUS_KM
from meteospark.operators import stations as geo


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


def _catalog(seed=3):
    rnd = random.Random(seed)
    pts = []
    # Clusters near a pole, across the date line and on the equator, plus scattered points.
    for lat0, lon0 in [(89.5, 0.0), (10.0, 179.8), (0.0, 0.0), (-45.0, -100.0)]:
        for _ in range(12):
            pts.append((lat0 + rnd.uniform(-0.6, 0.6),
                        ((lon0 + rnd.uniform(-0.9, 0.9) + 180) % 360) - 180))
    pts += [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(30)]
    pts.append((-89.99, 45.0))
    return [(1000 + i, lat, lon) for i, (lat, lon) in enumerate(pts)]


def _stations_df(spark, rows):
    return spark.createDataFrame(rows, "station_id bigint, latitude double, longitude double")


def test_neighbor_pairs_match_brute_force(spark):
    rows = _catalog()
    got = {(r["station_a"], r["station_b"]): r["distance_km"]
           for r in geo.neighbor_pairs(_stations_df(spark, rows), 100.0).collect()}
    want = {}
    for a in rows:
        for b in rows:
            if a[0] < b[0]:
                d = _hav(a[1:], b[1:])
                if d <= 100.0:
                    want[(a[0], b[0])] = d
    assert set(got) == set(want)
    for k, d in want.items():
        assert got[k] == pytest.approx(d, rel=1e-9)


def test_nearest_station_matches_brute_force(spark):
    rows = _catalog()
    rnd = random.Random(11)
    reqs = [(i, rows[i % len(rows)][0], rnd.uniform(-90, 90), rnd.uniform(-180, 180))
            for i in range(60)]
    # A request exactly on a station, and one equidistant from two stations.
    reqs.append((100, rows[0][0], rows[0][1], rows[0][2]))
    station_rows = rows + [(5000, 0.0, 50.0), (4999, 0.0, 52.0)]
    reqs.append((101, 5000, 0.0, 51.0))
    rdf = spark.createDataFrame(reqs, "request_id bigint, station_id bigint, "
                                      "latitude double, longitude double")
    got = {r["request_id"]: r for r in geo.nearest_station(rdf, _stations_df(spark, station_rows))
           .collect()}
    assert len(got) == len(reqs)
    for rid, sid, lat, lon in reqs:
        best = min(station_rows, key=lambda s: (_hav((lat, lon), s[1:]), s[0]))
        assert got[rid]["nearest_station_id"] == best[0]
        assert got[rid]["distance_km"] == pytest.approx(_hav((lat, lon), best[1:]), abs=1e-6)
        assert got[rid]["same_station"] == (best[0] == sid)


def test_clusters_match_union_find(spark):
    rows = _catalog()
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in rows:
        for b in rows:
            if a[0] < b[0] and _hav(a[1:], b[1:]) <= 100.0:
                ra, rb = find(a[0]), find(b[0])
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for r in rows:
        members.setdefault(find(r[0]), []).append(r[0])
    want = {m: (min(ms), len(ms)) for ms in members.values() for m in ms}
    got = {r["station_id"]: (r["cluster_id"], r["cluster_size"])
           for r in geo.distance_clusters(_stations_df(spark, rows)).collect()}
    assert got == want
