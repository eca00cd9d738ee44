"""Reference SQL per job name, for checking the Spark plans against DuckDB."""

from __future__ import annotations

from meteospark.plans import reference_sql as ref


def reference_sql() -> dict[str, str]:
    """Job name to DuckDB SQL over the landed tables registered under their own names."""
    return {
        "validate_requests": ref.VALIDATE_REQUESTS_SQL,
        "daily_summary": ref.DAILY_SUMMARY_SQL,
        "daily_summary_local_days": ref.DAILY_SUMMARY_LOCAL_DAYS_SQL,
        "station_daily_summary": ref.STATION_DAILY_SUMMARY_SQL,
        "station_daily_summary_local": ref.STATION_DAILY_SUMMARY_LOCAL_SQL,
        "parse_payloads": ref.PARSE_PAYLOADS_SQL,
        "payload_hourly_rows": ref.PAYLOAD_HOURLY_ROWS_SQL,
        "late_landed_hours": ref.LATE_LANDED_HOURS_SQL,
        "implausible_readings": ref.IMPLAUSIBLE_READINGS_SQL,
        "hourly_completeness": ref.HOURLY_COMPLETENESS_SQL,
        "station_coverage_calendar": ref.STATION_COVERAGE_CALENDAR_SQL,
        "request_redundancy": ref.REQUEST_REDUNDANCY_SQL,
        "store_coverage_gaps": ref.STORE_COVERAGE_GAPS_SQL,
        "validate_summary_batches": ref.VALIDATE_SUMMARY_BATCHES_SQL,
    }
