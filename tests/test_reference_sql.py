"""Spark plans against the independent DuckDB formulations, on the sample tables."""

import pytest

from meteospark.oracle import reference_sql
from meteospark.plans import payloads, quality, store_jobs, summaries
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

JOBS = {
    "validate_requests": (summaries.validate_requests, ["request_id"]),
    "daily_summary": (summaries.daily_summary, ["request_id", "station_id", "date"]),
    "daily_summary_local_days": (summaries.daily_summary_local_days,
                                 ["request_id", "station_id", "date"]),
    "station_daily_summary": (summaries.station_daily_summary, ["station_id", "date"]),
    "station_daily_summary_local": (summaries.station_daily_summary_local,
                                    ["station_id", "date"]),
    "parse_payloads": (payloads.parse_payloads, ["request_id", "fetched_at", "status"]),
    "payload_hourly_rows": (payloads.payload_hourly_rows,
                            ["request_id", "time", "temperature_2m", "rain"]),
    "late_landed_hours": (quality.late_landed_hours,
                          ["request_id", "time", "landed_at", "delay_seconds"]),
    "implausible_readings": (quality.implausible_readings,
                             ["request_id", "station_id", "time", "issue"]),
    "hourly_completeness": (quality.hourly_completeness, ["request_id", "date"]),
    "station_coverage_calendar": (quality.station_coverage_calendar, ["station_id", "date"]),
    "request_redundancy": (quality.request_redundancy, ["station_id"]),
    "store_coverage_gaps": (store_jobs.store_coverage_gaps, ["station_id", "gap_start"]),
    "validate_summary_batches": (store_jobs.validate_summary_batches, ["batch_id"]),
}


def test_every_reference_has_a_job():
    assert set(reference_sql()) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference(spark, data_root, folder, name):
    job, key = JOBS[name]
    data_dir = f"{data_root}/{folder}"
    actual = spark_rows(job(spark, data_dir))
    expected = duckdb_rows(reference_sql()[name], data_dir)
    assert_same_rows(actual, expected, key)
