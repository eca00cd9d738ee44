"""Data-quality jobs over landed readings, sun rows and requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteospark.operators import readings as rd
from meteospark.operators import requests as rq
from meteospark.operators import screening, sun
from meteospark.session import fresh_folder, store_once
from meteospark.sources.tables import Tables


def dedupe_hourly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One authoritative reading per station and hour."""
    t = Tables(spark, data_dir)
    return rd.dedupe_hourly(t.hourly_readings, t.requests)


def hourly_metric_readings(spark: SparkSession, data_dir: str,
                           out_path: str | None = None) -> DataFrame:
    """Enriched hourly readings, written as a table partitioned by date and read back."""
    t = Tables(spark, data_dir)
    df = rd.metric_readings(t.hourly_readings, t.daily_sun, t.requests)
    path = out_path or fresh_folder(spark, "hourly_metric_readings")
    # Range partitioning on (date, station) keeps each task's dates contiguous, so files
    # per date stay few, while a large date still spreads over several tasks.
    (df.repartitionByRange("date", "station_id")
     .write.mode("overwrite").partitionBy("date").parquet(path))
    back = spark.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


def hourly_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-hours whose readings differ between rows."""
    return rd.revision_report(Tables(spark, data_dir).hourly_readings)


def hourly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrived, distinct and missing hours per valid request and local day."""
    t = Tables(spark, data_dir)
    return rd.completeness(t.hourly_readings, t.requests)


def hourly_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing hours inside each valid request's fetch window."""
    t = Tables(spark, data_dir)
    return rd.gap_runs(t.hourly_readings, t.requests)


def late_landed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows landed more than a day after their request's first row."""
    return rd.late_landed(Tables(spark, data_dir).hourly_readings)


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking physical bounds with their first issue."""
    return rd.implausible(Tables(spark, data_dir).hourly_readings)


def daily_sun_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, repeated, sunless or inconsistent daily sun rows."""
    t = Tables(spark, data_dir)
    return sun.sun_issues(t.daily_sun, t.requests)


def sun_times_local_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sun times on each station's local clock with the supplied-duration gap."""
    t = Tables(spark, data_dir)
    return sun.local_sun_times(t.daily_sun, t.requests)


def day_basis_daylight_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daylight hours per request-day under UTC against local days."""
    t = Tables(spark, data_dir)
    return sun.day_basis_gap(t.hourly_readings, t.daily_sun, t.requests)


def request_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested against distinct covered days per station."""
    return rq.request_redundancy(Tables(spark, data_dir).requests)


def station_coverage_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covered station-days, how often and by which request last."""
    return rq.station_coverage_calendar(Tables(spark, data_dir).requests)


def orphan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests naming a station missing from the catalog."""
    t = Tables(spark, data_dir)
    return rq.orphan_requests(t.requests, t.stations)


def hourly_quality_job(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Screen all readings: write clean ones and a quarantine of bad values, and return the latter.

    Readings are judged once and stored, so that both tables agree.
    """
    run_dir = run_dir or fresh_folder(spark, "hourly_quality_job")
    screened = store_once(spark, screening.screen(Tables(spark, data_dir).hourly_readings),
                          f"{run_dir}/screened")
    store_once(spark, screening.clean_readings(screened), f"{run_dir}/readings")
    return store_once(spark, screening.rejected_values(screened), f"{run_dir}/quarantine")
