"""Whole jobs that export summaries and upsert the daily store, and store maintenance.

A job stores its batch once as Parquet in the run's own new folder (under the
shared checkpoint folder) and feeds every sink from that copy: the sinks see
identical rows, and a lost executor only recomputes what it had not written. A
stopped run leaves the store as it was; a new run takes a new folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteospark.functions import times
from meteospark.operators import requests as rq
from meteospark.operators import store as st
from meteospark.operators import summary as sm
from meteospark.plans.payloads import chosen_payload_summary, fetch_forecast_payloads
from meteospark.schemas import SUMMARY_VALUE_COLUMNS, summary_fields
from meteospark.session import fresh_folder, store_once
from meteospark.sources import csv as csv_sink
from meteospark.sources import payloads as pl
from meteospark.sources.fetch import Transport
from meteospark.sources.store import MonthlyStore
from meteospark.sources.tables import Tables

SINKS = ("csv", "store")

# Columns of the CSV export: station, date and the 38 summary values, sun times as text.
EXPORT_SCHEMA = T.StructType([T.StructField("station_id", T.LongType())]
                             + summary_fields(T.StringType()))


def export_rows(station_summary: DataFrame) -> DataFrame:
    """Per-station summary without ``request_id``, as exported to CSV."""
    return station_summary.select("station_id", "date", *SUMMARY_VALUE_COLUMNS)


def store_from_table(spark: SparkSession, data_dir: str, root: str) -> MonthlyStore:
    """A store under ``root``, created from the landed ``weather_store`` table if absent."""
    store = MonthlyStore(spark, root)
    store.create_if_absent(Tables(spark, data_dir).weather_store)
    return store


def run_sinks(spark: SparkSession, batch: DataFrame, run_dir: str, store: MonthlyStore | None,
              sinks: tuple[str, ...] = SINKS) -> None:
    """Write the staged batch to the chosen sinks: CSV first, then the store.

    An error in the CSV export propagates before the store is touched.
    """
    unknown = set(sinks) - set(SINKS)
    if unknown:
        raise ValueError(f"unknown sinks {sorted(unknown)}; choose from {SINKS}")
    staged = store_once(spark, batch, f"{run_dir}/batch")
    if "csv" in sinks:
        csv_sink.write_csv(staged, f"{run_dir}/csv", ["station_id", "date"])
    if "store" in sinks:
        if store is None:
            raise ValueError("the store sink needs a store")
        store.create_if_absent()
        store.upsert(st.summary_to_store_rows(staged))


def readings_daily_job(spark: SparkSession, data_dir: str, store_root: str | None = None,
                       run_dir: str | None = None,
                       sinks: tuple[str, ...] = SINKS) -> DataFrame:
    """Landed readings to the store: validate, summarise per station-day, export, upsert.

    Lands what the summary skips in ``quarantine/days``. Returns the store after the run.
    """
    run_dir = run_dir or fresh_folder(spark, "readings_daily_job")
    store = store_from_table(spark, data_dir, store_root or f"{run_dir}/store")
    t = Tables(spark, data_dir)
    store_once(spark, sm.skipped_days(t.requests, t.hourly_readings, t.daily_sun),
               f"{run_dir}/quarantine/days")
    batch = export_rows(sm.station_daily_summary(
        t.hourly_readings, t.daily_sun, rq.valid_requests(t.requests)))
    run_sinks(spark, batch, run_dir, store, sinks)
    return store.read()


def _payloads_to_store(spark: SparkSession, data_dir: str, payloads: DataFrame, run_dir: str,
                       store_root: str | None, sinks: tuple[str, ...]) -> DataFrame:
    """Decode ``payloads`` once, set the defective ones and invalid requests aside, fill the sinks."""
    store = store_from_table(spark, data_dir, store_root or f"{run_dir}/store")
    requests = Tables(spark, data_dir).requests
    store_once(spark, rq.quarantined_requests(requests), f"{run_dir}/quarantine/requests")
    parsed = store_once(spark, pl.parsed_rows(payloads), f"{run_dir}/parsed_payloads")
    store_once(spark, parsed.filter(F.col("status") != "ok").drop("doc", "body_sha"),
               f"{run_dir}/quarantine/payloads")
    batch = export_rows(sm.latest_request_wins(
        chosen_payload_summary(requests, pl.latest_usable(parsed))))
    run_sinks(spark, batch, run_dir, store, sinks)
    return store.read()


def payload_daily_job(spark: SparkSession, data_dir: str, store_root: str | None = None,
                      run_dir: str | None = None,
                      sinks: tuple[str, ...] = SINKS) -> DataFrame:
    """Raw response bodies to the store: validate, decode, summarise, export, upsert."""
    return _payloads_to_store(spark, data_dir, Tables(spark, data_dir).payloads,
                              run_dir or fresh_folder(spark, "payload_daily_job"), store_root, sinks)


def requests_daily_job(spark: SparkSession, data_dir: str, store_root: str | None = None,
                       run_dir: str | None = None, sinks: tuple[str, ...] = SINKS,
                       transport: Transport | None = None) -> DataFrame:
    """Fetch orders to the store: validate, fetch and land, decode, summarise, export, upsert.

    ``transport`` calls the forecast service; without one, recorded responses answer.
    """
    return _payloads_to_store(spark, data_dir, fetch_forecast_payloads(spark, data_dir, transport),
                              run_dir or fresh_folder(spark, "requests_daily_job"), store_root, sinks)


def station_daily_summary_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid requests and rejected request-days with their reasons, written as a table."""
    t = Tables(spark, data_dir)
    return store_once(spark, sm.skipped_days(t.requests, t.hourly_readings, t.daily_sun),
                      fresh_folder(spark, "summary_quarantine"))


def write_summary_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Export the per-station summary as CSV sorted by station and date; return it read back."""
    t = Tables(spark, data_dir)
    rows = export_rows(sm.station_daily_summary(
        t.hourly_readings, t.daily_sun, rq.valid_requests(t.requests)))
    path = path or fresh_folder(spark, "summary_csv")
    csv_sink.write_csv(rows, path, ["station_id", "date"])
    return csv_sink.read_csv(spark, path, EXPORT_SCHEMA)


def validate_summary_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every exported summary batch."""
    return st.batch_status(Tables(spark, data_dir).summary_batches)


def upsert_summary_batches(spark: SparkSession, data_dir: str,
                           store_root: str | None = None) -> DataFrame:
    """Apply accepted batches in batch order to the store in one commit; return the store.

    Rejected batches are landed with their status in the run's quarantine
    folder and change nothing.
    """
    run_dir = fresh_folder(spark, "upsert_summary_batches")
    store = store_from_table(spark, data_dir, store_root or f"{run_dir}/store")
    batches = Tables(spark, data_dir).summary_batches
    rejected = st.batch_status(batches).filter(F.col("status") != "ok")
    store_once(spark, batches.join(rejected.select("batch_id", "status"), "batch_id"),
               f"{run_dir}/quarantine/batches")
    winners = st.latest_batch_rows(st.accepted_batch_rows(batches))
    store.upsert(store_once(spark, winners, f"{run_dir}/batch"))
    return store.read()


def store_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions that the stored station-days have while the summary batches are applied."""
    t = Tables(spark, data_dir)
    return st.version_history(t.weather_store, t.summary_batches)


def upsert_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run of the batch upsert: insert, update or unchanged per batch row."""
    t = Tables(spark, data_dir)
    return st.upsert_preview(t.weather_store, t.summary_batches)


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days where the store and a recomputation from readings disagree."""
    t = Tables(spark, data_dir)
    recomputed = st.summary_to_store_rows(sm.station_daily_summary(
        t.hourly_readings, t.daily_sun, rq.valid_requests(t.requests)))
    return st.reconcile(t.weather_store, recomputed)


def store_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-date runs inside each station's stored range."""
    return st.coverage_gaps(Tables(spark, data_dir).weather_store)


# Default instant for the registered incremental refresh: rows landed after mid-2024.
DEFAULT_SINCE = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


# The note that says up to which landing time (microseconds) a store has taken up its readings.
LANDED_NOTE = "landed_at_reached"


def refresh_store(spark: SparkSession, store: MonthlyStore, hourly: DataFrame, daily: DataFrame,
                  valid: DataFrame, since: dt.datetime | None = None) -> None:
    """Recompute and upsert only the station-days touched by rows landed since the last run.

    The point reached is noted in the same commit as the rows, and the next run
    starts there; ``since`` overrides it. It is fixed before any row is read, so
    rows that land meanwhile are left whole to the next run. A first run takes
    up everything. Without new rows nothing is written.
    """
    landed = hourly.select("landed_at").unionByName(daily.select("landed_at"))
    reached = landed.agg(F.max(F.unix_micros("landed_at"))).first()[0]
    start = (store.notes().get(LANDED_NOTE) if since is None
             else round(since.timestamp() * 1_000_000))
    if reached is None or (start is not None and reached <= start):
        return
    upto = F.timestamp_micros(F.lit(reached))
    hourly, daily = (df.filter(F.col("landed_at") <= upto) for df in (hourly, daily))
    new = hourly.select("station_id", "time", "landed_at").unionByName(
        daily.select("station_id", "time", "landed_at"))
    if start is not None:
        new = new.filter(F.col("landed_at") > F.timestamp_micros(F.lit(start)))
    run_dir = fresh_folder(spark, "store_refresh")
    touched = store_once(spark, new.select("station_id", times.utc_date("time").alias("date"))
                         .distinct(), f"{run_dir}/touched")
    # The hours of a UTC day: bounding the scan lets Parquet skip all other row groups.
    lo, hi = touched.agg(F.min(F.unix_date("date")), F.max(F.unix_date("date"))).first()
    hourly = hourly.filter(F.col("time").between(lo * 86400, hi * 86400 + 86399))
    batch = store_once(spark, sm.station_daily_summary(hourly, daily, valid, only_days=touched),
                       f"{run_dir}/batch")
    store.upsert(st.summary_to_store_rows(batch), notes={LANDED_NOTE: reached})


def incremental_store_refresh(spark: SparkSession, data_dir: str,
                              since: dt.datetime | None = DEFAULT_SINCE,
                              store_root: str | None = None) -> DataFrame:
    """Refresh the station-days touched by rows landed after ``since``; None resumes."""
    store = store_from_table(spark, data_dir, store_root or fresh_folder(spark, "weather_store"))
    t = Tables(spark, data_dir)
    refresh_store(spark, store, t.hourly_readings, t.daily_sun, rq.valid_requests(t.requests), since)
    return store.read()


# Default range for the registered backfill: March 2024, all stations.
DEFAULT_BACKFILL = (dt.date(2024, 3, 1), dt.date(2024, 3, 31))


def backfill_period_job(spark: SparkSession, data_dir: str,
                        from_date: dt.date = DEFAULT_BACKFILL[0],
                        to_date: dt.date = DEFAULT_BACKFILL[1],
                        stations: list[int] | None = None,
                        store_root: str | None = None) -> DataFrame:
    """Recompute and upsert the store for a date range and station list (empty: all)."""
    if from_date > to_date:
        raise ValueError(f"from_date {from_date} is after to_date {to_date}")
    run_dir = fresh_folder(spark, "backfill")
    store = store_from_table(spark, data_dir, store_root or f"{run_dir}/store")
    t = Tables(spark, data_dir)
    # A UTC day's hours lie within two days of it: bound the scan by time so Parquet skips row
    # groups outside the range. The far smaller daily rows are all read, because a repeated date
    # anywhere in a request rejects the whole request.
    lo = (from_date - dt.date(1970, 1, 1)).days * 86400 - 2 * 86400
    hi = (to_date - dt.date(1970, 1, 1)).days * 86400 + 3 * 86400
    hourly = t.hourly_readings.filter(F.col("time").between(lo, hi))
    if stations:
        hourly = hourly.filter(F.col("station_id").isin(stations))
    summary = sm.station_daily_summary(hourly, t.daily_sun, rq.valid_requests(t.requests))
    batch = export_rows(summary.filter(F.col("date").between(F.lit(from_date), F.lit(to_date))))
    staged = store_once(spark, batch, f"{run_dir}/batch")
    store.upsert(st.summary_to_store_rows(staged))
    return store.read()
