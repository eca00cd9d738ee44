"""Model jobs: temperature regression, next-hour rain classifier, climate clusters, late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteospark.operators import models as md
from meteospark.operators import readings as rd
from meteospark.plans.summaries import station_day_rows
from meteospark.sources.tables import Tables


def temperature_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of daily mean temperature on latitude, elevation and season."""
    obs = md.regression_features(station_day_rows(spark, data_dir),
                                 Tables(spark, data_dir).stations)
    return md.least_squares(spark, obs)


def rain_next_hour_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out station-hours scored by a next-hour rain model trained on the rest."""
    t = Tables(spark, data_dir)
    return md.rain_next_hour_model(rd.dedupe_hourly(t.hourly_readings, t.requests))


def station_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations clustered by monthly temperature, precipitation and daylight."""
    return md.climate_clusters(station_day_rows(spark, data_dir), k=4)


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows landing too late for a two-day per-station event-time watermark."""
    return md.late_rows(Tables(spark, data_dir).hourly_readings)
