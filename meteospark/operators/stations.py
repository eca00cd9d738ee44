"""Station geometry: nearest station, neighbour pairs and distance clusters.

Points are placed on the unit sphere in 3-D and bucketed into cubic cells of
side ``s``. Two points whose chord distance is below ``s`` lie in the same or
adjacent cells (27 in all), so candidate pairs come from an equi-join on the
cell id instead of a cross join, at every latitude and across the date line.
Distances reported are haversine kilometres.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteospark.functions.geo import EARTH_RADIUS_KM, haversine_km
from meteospark.operators.components import connected_components
from meteospark.session import fresh_folder, store_once

_OFFSETS = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]


def chord_for_km(km: float) -> float:
    """Chord length on the unit sphere of a great-circle distance in km."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)


def _unit_vector(lat: Column, lon: Column) -> list[Column]:
    phi, lam = F.radians(lat), F.radians(lon)
    return [F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)]


def _cell(lat: Column, lon: Column, side: float) -> list[Column]:
    return [F.floor(c / F.lit(side)).cast("long") for c in _unit_vector(lat, lon)]


def home_cells(points: DataFrame, lat: str, lon: str, side: float) -> DataFrame:
    cx, cy, cz = _cell(F.col(lat), F.col(lon), side)
    return points.withColumns({"cx": cx, "cy": cy, "cz": cz})


def probe_cells(points: DataFrame, lat: str, lon: str, side: float) -> DataFrame:
    """Each point repeated into the 27 cells around its own."""
    cx, cy, cz = _cell(F.col(lat), F.col(lon), side)
    offsets = F.explode(F.array(*[F.array(F.lit(i), F.lit(j), F.lit(k))
                                  for i, j, k in _OFFSETS]))
    return (points.withColumn("_o", offsets)
            .withColumns({"cx": cx + F.col("_o")[0], "cy": cy + F.col("_o")[1],
                          "cz": cz + F.col("_o")[2]})
            .drop("_o"))


def neighbor_pairs(stations: DataFrame, max_km: float = 100.0) -> DataFrame:
    """All station pairs (a < b) within ``max_km`` of each other."""
    side = chord_for_km(max_km) * 1.001
    pts = stations.select("station_id", "latitude", "longitude")
    a = home_cells(pts, "latitude", "longitude", side).select(
        F.col("station_id").alias("station_a"), F.col("latitude").alias("lat_a"),
        F.col("longitude").alias("lon_a"), "cx", "cy", "cz")
    b = probe_cells(pts, "latitude", "longitude", side).select(
        F.col("station_id").alias("station_b"), F.col("latitude").alias("lat_b"),
        F.col("longitude").alias("lon_b"), "cx", "cy", "cz")
    d = haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    return (a.join(b, ["cx", "cy", "cz"]).filter(F.col("station_a") < F.col("station_b"))
            .withColumn("distance_km", d).filter(F.col("distance_km") <= max_km)
            .select("station_a", "station_b", "distance_km"))


def nearest_stations(places: DataFrame, stations: DataFrame, k: int) -> DataFrame:
    """The ``k`` stations closest to each distinct place: latitude, longitude and near.

    ``near`` lists km and station_id, nearest first, ties to the smaller id. Each
    round looks in the 27 cells around a place. A place is done once its k-th
    station is closer than the cells' side, because every station closer than that
    lies in them; the others move on to cells three times as wide, until they cover
    the sphere. The first side suits stations that are spread evenly. What a round
    leaves over is stored, so plans don't grow.
    """
    spark = stations.sparkSession
    folder = fresh_folder(spark, "nearest")
    place = ["latitude", "longitude"]
    homes = stations.select("station_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    n, found = homes.count(), []
    side = math.sqrt(8 * math.pi * k / (9 * max(n, 1)))
    pending = store_once(spark, places.select(*place).distinct(), f"{folder}/0")
    order = Window.partitionBy(*place).orderBy("km", "station_id")
    while True:
        everywhere = side > 1 or n <= k
        side = 1.01 if everywhere else side
        best = (probe_cells(pending, *place, side).join(home_cells(homes, "lat", "lon", side), ["cx", "cy", "cz"])
                .withColumn("km", haversine_km(*map(F.col, [*place, "lat", "lon"])))
                .withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= k)
                .groupBy(*place).agg(F.array_sort(F.collect_list(F.struct("km", "station_id"))).alias("near")))
        if not everywhere:
            # A little less than the side, for rounding.
            reach = EARTH_RADIUS_KM * 2 * math.asin(side / 2) * 0.999
            best = best.filter((F.size("near") == k) & (F.element_at("near", -1)["km"] < reach))
        found.append(store_once(spark, best, f"{folder}/found-{len(found)}"))
        if everywhere:
            return reduce(DataFrame.unionByName, found)
        pending = store_once(spark, pending.join(found[-1], place, "left_anti"), f"{folder}/{len(found)}")
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, found)
        side *= 3


def nearest_station(requests: DataFrame, stations: DataFrame) -> DataFrame:
    """For every request, the closest catalog station (ties to the smaller id)."""
    best = nearest_stations(requests, stations, 1).withColumn("best", F.col("near")[0])
    return requests.join(best, ["latitude", "longitude"]).select(
        "request_id", F.col("best.station_id").alias("nearest_station_id"),
        F.col("best.km").alias("distance_km"),
        (F.col("best.station_id") == F.col("station_id")).alias("same_station"))


def neighbors(stations: DataFrame, k: int) -> DataFrame:
    """The ``k`` other stations nearest to each one: station_id, neighbor_id and km."""
    near = nearest_stations(stations, stations, k + 1)
    others = F.slice(F.filter("near", lambda s: s["station_id"] != F.col("station_id")), 1, k)
    return stations.join(near, ["latitude", "longitude"]).select("station_id", F.inline(others)).toDF(
        "station_id", "km", "neighbor_id")


def distance_clusters(stations: DataFrame, max_km: float = 100.0) -> DataFrame:
    """Stations grouped by chains of neighbours within ``max_km``; size of each cluster."""
    pairs = neighbor_pairs(stations, max_km)
    edges = pairs.select(F.col("station_a").alias("u"), F.col("station_b").alias("v"))
    nodes = stations.select(F.col("station_id").alias("node"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("station_id"), F.col("component").alias("cluster_id"), "cluster_size")
