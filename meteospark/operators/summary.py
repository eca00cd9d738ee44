"""The daily summary: hourly readings and daily sun times reduced to one metric row per day.

Plan (one shuffle of the hourly table):

* daily sun rows are tagged with their day under the chosen basis (UTC or the
  request's local clock), checked for repeated days, trimmed to the request's
  period and given the UTC days their span overlaps;
* hourly rows join those day rows on ``(request_id, utc_day)``,
  keep the row whose day really contains them, convert to metric and flag
  daylight;
* one aggregate per ``(request_id, station_id, date)`` computes all whole-day
  and daylight means and totals and the last readings together.

Joining the hourly rows straight to the day rows needs no separate join with
the requests table, so the large table is shuffled once whatever the basis.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteospark.functions import times
from meteospark.functions.units import metric_columns, nan_to_null
from meteospark.operators import requests as rq
from meteospark.schemas import (
    LAST_VALUE_COLUMNS, MEASURES, SUMMARY_VALUE_COLUMNS, aggregate_name,
)

SERIES_KEYS = ["request_id", "station_id"]
DAY_BASES = ("utc", "local")


def basis_date(epoch: Column | str, offset: Column | str, day_basis: str) -> Column:
    """The calendar date of an epoch second under a day basis."""
    if day_basis == "utc":
        return times.utc_date(epoch)
    if day_basis == "local":
        return times.local_date(epoch, offset)
    raise ValueError(f"day_basis must be one of {DAY_BASES}, got {day_basis!r}")


def sun_days(daily: DataFrame, valid: DataFrame, day_basis: str = "utc") -> DataFrame:
    """One row per request day eligible for a summary.

    ``valid`` holds valid requests (``request_id``, ``period_start``,
    ``period_end``, ``utc_offset_seconds``, ``submitted_at``). A request with
    two daily rows on one date under the basis is dropped entirely; the
    remaining days are trimmed to the request's period.
    """
    req = valid.select("request_id", "period_start", "period_end", "utc_offset_seconds",
                       "submitted_at")
    days = (
        daily.join(req, "request_id")
        .withColumn("date", basis_date("time", "utc_offset_seconds", day_basis))
        .groupBy("request_id", "date")
        .agg(
            F.count("*").alias("n_daily"),
            F.max("sunrise").alias("sunrise"),
            F.max("sunset").alias("sunset"),
            F.max(nan_to_null(F.col("daylight_duration"))).alias("daylight_duration"),
            F.max("period_start").alias("period_start"),
            F.max("period_end").alias("period_end"),
            F.max("utc_offset_seconds").alias("utc_offset_seconds"),
            F.max("submitted_at").alias("submitted_at"),
        )
    )
    repeated = days.filter("n_daily > 1").select("request_id").distinct()
    return (
        days.join(repeated, "request_id", "left_anti")
        .filter(F.col("date").between(F.col("period_start"), F.col("period_end")))
        .drop("n_daily", "period_start", "period_end")
    )


def _day_span_keys(day_basis: str) -> Column:
    """UTC day numbers overlapped by a basis day (one for UTC days, up to two for local)."""
    if day_basis == "utc":
        return F.array(F.unix_date("date"))
    start = times.local_midnight("date", "utc_offset_seconds")
    return F.array_distinct(F.array(times.epoch_day(start), times.epoch_day(start + 86399)))


def hours_with_days(hourly: DataFrame, days: DataFrame, day_basis: str = "utc") -> DataFrame:
    """Hourly rows paired with their basis day's sun times; hours without a day drop out.

    Adds ``date``, the fourteen metric columns and ``is_daylight`` (sunrise <=
    time <= sunset, false when a sun time is missing). Repeated hourly rows
    are all kept.
    """
    keyed_days = days.withColumn("utc_day", F.explode(_day_span_keys(day_basis)))
    used = ["time"] + [m.source for m in MEASURES]
    h = hourly.select(*SERIES_KEYS, *used).withColumn("utc_day", times.epoch_day("time"))
    joined = h.join(keyed_days, ["request_id", "utc_day"])
    if day_basis == "local":
        joined = joined.filter(
            basis_date("time", "utc_offset_seconds", day_basis) == F.col("date"))
    daylight = F.coalesce(F.col("time").between(F.col("sunrise"), F.col("sunset")), F.lit(False))
    return joined.withColumns(metric_columns()).withColumn("is_daylight", daylight)


def _aggregates() -> list[Column]:
    day = F.col("is_daylight")
    aggs: list[Column] = []
    for window in ("24h", "daylight"):
        for kind in ("avg", "total"):
            for m in MEASURES:
                if m.aggregate != kind:
                    continue
                value = F.col(m.metric) if window == "24h" else F.when(day, F.col(m.metric))
                if kind == "avg":
                    agg = F.avg(value)
                else:
                    agg = F.coalesce(F.sum(value), F.lit(0.0))
                    if window == "daylight":
                        agg = F.when(F.count_if(day) > 0, agg)
                aggs.append(agg.alias(aggregate_name(m, window)))
    for name in LAST_VALUE_COLUMNS:
        c = F.col(name)
        aggs.append(F.max_by(c, F.when(c.isNotNull(), F.col("time"))).alias(name))
    aggs += [
        (F.max("daylight_duration") / 3600).alias("daylight_hours"),
        times.iso_utc(F.max("sunrise")).alias("sunrise_iso"),
        times.iso_utc(F.max("sunset")).alias("sunset_iso"),
        F.max("submitted_at").alias("submitted_at"),
    ]
    return aggs


def summarize_days(hours: DataFrame) -> DataFrame:
    """One row per (request_id, station_id, date) from ``hours_with_days`` output."""
    return hours.groupBy(*SERIES_KEYS, "date").agg(*_aggregates())


def request_day_summary(hourly: DataFrame, daily: DataFrame, valid: DataFrame,
                        day_basis: str = "utc", only_days: DataFrame | None = None) -> DataFrame:
    """Summary rows per request and day, with the request's ``submitted_at`` kept for merging.

    ``only_days`` (station_id, date) restricts the work to those station-days.
    A day row belongs to a request and not to a station, so the days are cut by
    date before the hourly join and by station after it.
    """
    days = sun_days(daily, valid, day_basis)
    if only_days is None:
        return summarize_days(hours_with_days(hourly, days, day_basis))
    days = days.join(only_days.select("date").distinct(), "date", "left_semi")
    hours = hours_with_days(hourly, days, day_basis)
    return summarize_days(hours.join(only_days.select("station_id", "date").distinct(),
                                     ["station_id", "date"], "left_semi"))


def daily_summary(hourly: DataFrame, daily: DataFrame, valid: DataFrame,
                  day_basis: str = "utc") -> DataFrame:
    """The 39-column summary per request and day of its period."""
    return request_day_summary(hourly, daily, valid, day_basis).select(
        *SERIES_KEYS, "date", *SUMMARY_VALUE_COLUMNS)


def latest_request_wins(summary: DataFrame) -> DataFrame:
    """Per (station_id, date) keep the whole row of the latest submitted request.

    Ties on ``submitted_at`` go to the higher ``request_id``. The filter on
    ``row_number`` lets Spark cut each group to one row before the shuffle.
    """
    order = Window.partitionBy("station_id", "date").orderBy(
        F.col("submitted_at").desc(), F.col("request_id").desc())
    return (
        summary.withColumn("_rank", F.row_number().over(order))
        .filter("_rank = 1")
        .select("station_id", "date", *SUMMARY_VALUE_COLUMNS, "request_id")
    )


def station_daily_summary(hourly: DataFrame, daily: DataFrame, valid: DataFrame,
                          day_basis: str = "utc", only_days: DataFrame | None = None) -> DataFrame:
    """One summary row per station and day; overlapping requests resolved to the latest."""
    return latest_request_wins(request_day_summary(hourly, daily, valid, day_basis, only_days))


def skipped_days(requests: DataFrame, hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """What a daily summary leaves out, with the reason: (request_id, station_id, date, reason).

    An invalid request is one row without a date. A valid one has a row for each
    UTC date of its period that has hourly or daily rows but no summary:
    ``repeated_day`` if any date of the request, also outside its period, has
    two daily rows, else ``no_daily_row`` or ``no_hourly_row``.
    """
    checked = rq.validate_requests(requests)
    invalid = checked.filter(~F.col("is_valid")).select(
        "request_id", "station_id", F.lit(None).cast("date").alias("date"), "reason")
    present = hourly.select("request_id", "time", F.lit(0).alias("daily")).unionByName(
        daily.select("request_id", "time", F.lit(1).alias("daily")))
    days = present.groupBy("request_id", times.utc_date("time").alias("date")).agg(
        F.sum("daily").alias("n_daily"), F.count_if(F.col("daily") == 0).alias("n_hourly"))
    most = F.max("n_daily").over(Window.partitionBy("request_id"))
    reason = (F.when(F.col("most_daily") > 1, F.lit("repeated_day"))
              .when(F.col("n_daily") == 0, F.lit("no_daily_row"))
              .when(F.col("n_hourly") == 0, F.lit("no_hourly_row")))
    skipped = (
        days.withColumn("most_daily", most)
        .join(checked.filter("is_valid").select("request_id", "station_id", "period_start",
                                                "period_end"), "request_id")
        .filter(F.col("date").between(F.col("period_start"), F.col("period_end")))
        .select("request_id", "station_id", "date", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )
    return invalid.unionByName(skipped)
