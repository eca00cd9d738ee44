"""Fetch orders: validation, query parameters and coverage of the requested periods.

A request names a station, a period of local calendar dates and the units and
variables to fetch. Only requests that pass ``validate_requests`` feed any
summary; the others are kept with the first reason they fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteospark.schemas import (
    DAILY_VARIABLES, REQUIRED_TIMEFORMAT, REQUIRED_UNITS, USED_HOURLY_VARIABLES,
)

# A request date: year, then month and day of one or two digits, '-' separated, nothing else.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

# Reasons a request is rejected, in the order they are checked.
REASONS = ("bad_date", "date_order", "unit", "timeformat", "variables")


def parse_request_date(c: Column) -> Column:
    """A real calendar date written as year-month-day; anything else is NULL."""
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-M-d"))


def variable_list(c: Column) -> Column:
    """Variable names from JSON array text or a comma-separated list, trimmed, order kept."""
    text = F.trim(c)
    parsed = F.when(text.startswith("["), F.from_json(text, "array<string>")).otherwise(
        F.split(c, ",")
    )
    return F.transform(parsed, lambda x: F.trim(x))


def _includes_all(names: Column, required: list[str]) -> Column:
    needed = F.array(*[F.lit(v) for v in required])
    return F.coalesce(F.size(F.array_except(needed, names)) == 0, F.lit(False))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Tag every request with parsed dates, ``is_valid`` and the first failing ``reason``.

    Adds ``period_start`` and ``period_end`` (DATE, NULL when unparseable),
    ``hourly_list`` and ``daily_list`` (trimmed variable names), ``is_valid``
    and ``reason``. Every input row is kept.
    """
    start = parse_request_date(F.col("start_date"))
    end = parse_request_date(F.col("end_date"))
    units_ok = None
    for column, unit in REQUIRED_UNITS.items():
        ok = F.coalesce(F.col(column) == F.lit(unit), F.lit(False))
        units_ok = ok if units_ok is None else units_ok & ok
    timeformat_ok = F.col("timeformat").isNull() | (F.col("timeformat") == REQUIRED_TIMEFORMAT)
    tagged = (
        requests
        .withColumn("period_start", start)
        .withColumn("period_end", end)
        .withColumn("hourly_list", variable_list(F.col("hourly_vars")))
        .withColumn("daily_list", variable_list(F.col("daily_vars")))
    )
    variables_ok = (_includes_all(F.col("hourly_list"), USED_HOURLY_VARIABLES)
                    & _includes_all(F.col("daily_list"), DAILY_VARIABLES))
    reason = (
        F.when(F.col("period_start").isNull() | F.col("period_end").isNull(), F.lit("bad_date"))
        .when(F.col("period_end") < F.col("period_start"), F.lit("date_order"))
        .when(~units_ok, F.lit("unit"))
        .when(~timeformat_ok, F.lit("timeformat"))
        .when(~variables_ok, F.lit("variables"))
    )
    return tagged.withColumn("reason", reason).withColumn("is_valid", F.col("reason").isNull())


def request_validation_report(requests: DataFrame) -> DataFrame:
    """One row per request: its parsed dates, validity and first failing reason."""
    return validate_requests(requests).select(
        "request_id", "station_id",
        F.col("period_start").alias("start_date"), F.col("period_end").alias("end_date"),
        "is_valid", "reason",
    )


def valid_requests(requests: DataFrame) -> DataFrame:
    """Valid requests with the columns later stages need."""
    return (
        validate_requests(requests)
        .filter("is_valid")
        .select("request_id", "station_id", "period_start", "period_end",
                "utc_offset_seconds", "submitted_at")
    )


def quarantined_requests(requests: DataFrame) -> DataFrame:
    """Invalid requests with their reason, to land beside a job's output."""
    return validate_requests(requests).filter(~F.col("is_valid")).drop(
        "hourly_list", "daily_list", "is_valid")


def decimal_text(c: Column) -> Column:
    """A double as plain decimal text (no exponent)."""
    text = c.cast("string")
    plain = F.regexp_replace(
        F.regexp_replace(c.cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", ".0")
    return F.when(text.contains("E"), plain).otherwise(text)


def build_request_params(requests: DataFrame) -> DataFrame:
    """Query parameters for every valid request, its period padded by a day each side.

    The forecast service is asked for the day before and the day after the
    period so that every UTC day of the period is complete whatever the
    station's offset; the padding is trimmed again by the summary.
    """
    v = validate_requests(requests).filter("is_valid")
    fetch_start = F.date_sub("period_start", 1).cast("string")
    fetch_end = F.date_add("period_end", 1).cast("string")
    hourly = F.array_join("hourly_list", ",")
    daily = F.array_join("daily_list", ",")
    params = F.create_map(
        F.lit("latitude"), decimal_text(F.col("latitude")),
        F.lit("longitude"), decimal_text(F.col("longitude")),
        F.lit("daily"), daily,
        F.lit("hourly"), hourly,
        F.lit("timezone"), F.col("timezone"),
        F.lit("start_date"), fetch_start,
        F.lit("end_date"), fetch_end,
        F.lit("temperature_unit"), F.col("temperature_unit"),
        F.lit("wind_speed_unit"), F.col("wind_speed_unit"),
        F.lit("precipitation_unit"), F.col("precipitation_unit"),
        F.lit("timeformat"), F.coalesce(F.col("timeformat"), F.lit(REQUIRED_TIMEFORMAT)),
    )
    return v.select(
        "request_id", "station_id",
        fetch_start.alias("fetch_start"), fetch_end.alias("fetch_end"),
        hourly.alias("hourly"), daily.alias("daily"), params.alias("params"),
    )


def _requested_days(valid: DataFrame) -> DataFrame:
    """One row per valid request and calendar date of its period."""
    return valid.select(
        "request_id", "station_id", "submitted_at",
        F.explode(F.sequence("period_start", "period_end")).alias("date"),
    )


def request_redundancy(requests: DataFrame) -> DataFrame:
    """Per station: requests, requested days, distinct days covered and their ratio."""
    valid = valid_requests(requests)
    per_station = valid.groupBy("station_id").agg(
        F.count("*").alias("n_requests"),
        F.sum(F.datediff("period_end", "period_start") + 1).cast("long").alias("requested_days"),
    )
    distinct_days = (
        _requested_days(valid).select("station_id", "date").distinct()
        .groupBy("station_id").agg(F.count("*").alias("distinct_days"))
    )
    return per_station.join(distinct_days, "station_id").select(
        "station_id", "n_requests", "requested_days", "distinct_days",
        (F.col("requested_days") / F.col("distinct_days")).cast("double").alias("redundancy"),
    )


def station_coverage_calendar(requests: DataFrame) -> DataFrame:
    """Per station and covered date: how many valid requests cover it and the latest one."""
    days = _requested_days(valid_requests(requests))
    return days.groupBy("station_id", "date").agg(
        F.count("*").alias("n_requests"),
        F.max_by("request_id", F.struct("submitted_at", "request_id")).alias("latest_request_id"),
    )


def orphan_requests(requests: DataFrame, stations: DataFrame) -> DataFrame:
    """Requests whose station is not in the catalog, valid or not."""
    return requests.join(stations.select("station_id"), "station_id", "left_anti").select(
        "request_id", "station_id", "latitude", "longitude")


def requests_to_refetch(requests: DataFrame, attempts: DataFrame, hourly: DataFrame,
                        daily: DataFrame) -> DataFrame:
    """Valid requests for which nothing usable has landed, with their attempts so far.

    A request is served by one usable body, or by hourly and daily rows both.
    ``attempts`` holds ``n_attempts``, ``n_ok`` and ``last_status`` per request.
    """
    def landed(rows: DataFrame, flag: str) -> DataFrame:
        return rows.select("request_id").distinct().withColumn(flag, F.lit(True))

    return (
        valid_requests(requests).select("request_id", "station_id")
        .join(attempts, "request_id", "left")
        .filter(F.coalesce("n_ok", F.lit(0)) == 0)
        .join(landed(hourly, "has_hours"), "request_id", "left")
        .join(landed(daily, "has_days"), "request_id", "left")
        .filter(F.col("has_hours").isNull() | F.col("has_days").isNull())
        .select("request_id", "station_id", F.coalesce("n_attempts", F.lit(0)).alias("n_attempts"),
                "last_status")
    )
