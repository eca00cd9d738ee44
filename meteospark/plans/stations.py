"""Jobs over the station catalog: nearest stations, neighbours, clusters, and what neighbours tell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteospark.operators import climate, neighbors
from meteospark.operators import stations as geo
from meteospark.operators.store import coverage_gaps
from meteospark.plans.summaries import station_day_rows
from meteospark.sources.tables import Tables


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog station nearest to every request's coordinates."""
    t = Tables(spark, data_dir)
    return geo.nearest_station(t.requests, t.stations)


def station_neighbor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station pairs within 100 km."""
    return geo.neighbor_pairs(Tables(spark, data_dir).stations, 100.0)


def station_distance_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of stations linked by chains of neighbours within 100 km."""
    return geo.distance_clusters(Tables(spark, data_dir).stations, 100.0)


def station_breakpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date when each station's temperature shifts most clearly against its neighbours."""
    anomalies = climate.temperature_anomaly(station_day_rows(spark, data_dir))
    return neighbors.breakpoints(neighbors.neighbor_differences(anomalies, Tables(spark, data_dir).stations))


def store_gap_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature and rain for the days that the store lacks, from the nearest stations."""
    t = Tables(spark, data_dir)
    return neighbors.gap_estimates(coverage_gaps(t.weather_store), t.weather_store, t.stations)
