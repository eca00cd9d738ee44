"""Request validation and the daily summaries, as jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteospark.operators import requests as rq
from meteospark.operators import summary as sm
from meteospark.sources.tables import Tables


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetch order with parsed dates, validity and its first failing check."""
    return rq.request_validation_report(Tables(spark, data_dir).requests)


def build_request_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query parameters for each valid fetch order, period padded by a day each side."""
    return rq.build_request_params(Tables(spark, data_dir).requests)


def _summary(spark: SparkSession, data_dir: str, day_basis: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sm.daily_summary(t.hourly_readings, t.daily_sun, rq.valid_requests(t.requests),
                            day_basis)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 39-column metric summary per valid request and UTC day of its period."""
    return _summary(spark, data_dir, "utc")


def daily_summary_local_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary with days on each request's local clock."""
    return _summary(spark, data_dir, "local")


def station_day_rows(spark: SparkSession, data_dir: str, day_basis: str = "utc") -> DataFrame:
    """One summary row per station and day, the latest submitted request winning."""
    t = Tables(spark, data_dir)
    return sm.station_daily_summary(t.hourly_readings, t.daily_sun,
                                    rq.valid_requests(t.requests), day_basis)


def station_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station daily summary on UTC days."""
    return station_day_rows(spark, data_dir, "utc")


def station_daily_summary_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station daily summary on local days."""
    return station_day_rows(spark, data_dir, "local")


def clean_station_name(name):
    """Trim white space at both ends and collapse inner runs to one space (Unicode-aware)."""
    from pyspark.sql import functions as F
    return F.regexp_replace(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")


def summary_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station daily summary with the catalog's cleaned name, country and time zone."""
    from pyspark.sql import functions as F
    stations = Tables(spark, data_dir).stations.select(
        "station_id", clean_station_name(F.col("name")).alias("station_name"),
        "country_code", "timezone")
    return station_day_rows(spark, data_dir).join(stations, "station_id", "left")
