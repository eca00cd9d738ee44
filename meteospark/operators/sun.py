"""Daily sun rows: quality issues, local clock times and the day-pairing error."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteospark.functions import times
from meteospark.operators.requests import valid_requests
from meteospark.operators.summary import basis_date


def sun_issues(daily: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, time, issue) for missing, repeated, sunless or inconsistent daily rows.

    Expected days are the local midnights of the request's padded fetch
    window. A day may carry several issues, each once.
    """
    valid = valid_requests(requests)
    expected = valid.select(
        "request_id", "station_id", "utc_offset_seconds",
        F.explode(F.sequence(F.date_sub("period_start", 1), F.date_add("period_end", 1)))
        .alias("day"),
    ).select("request_id", "station_id",
             times.local_midnight("day", "utc_offset_seconds").alias("time"))
    rows = daily.join(valid.select("request_id", F.col("station_id").alias("req_station")),
                      "request_id")
    per_day = rows.groupBy("request_id", "req_station", "time").agg(
        F.count("*").alias("n"),
        F.count_if(
            (F.col("sunrise").isNull() | F.col("sunset").isNull())
            & (F.col("daylight_duration").isNull()
               | ((F.col("daylight_duration") > 0) & (F.col("daylight_duration") < 86400)))
        ).alias("n_no_sun"),
        F.count_if(
            F.col("sunrise").isNotNull() & F.col("sunset").isNotNull()
            & (F.abs(F.col("daylight_duration") - (F.col("sunset") - F.col("sunrise"))) > 900)
        ).alias("n_mismatch"),
    ).withColumnRenamed("req_station", "station_id")
    issues = per_day.select(
        "request_id", "station_id", "time",
        F.explode(F.filter(F.array(
            F.when(F.col("n") > 1, F.lit("repeated_day")),
            F.when(F.col("n_no_sun") > 0, F.lit("no_sun_time")),
            F.when(F.col("n_mismatch") > 0, F.lit("duration_mismatch")),
        ), lambda x: x.isNotNull())).alias("issue"))
    missing = (expected.join(per_day.select("request_id", "time"), ["request_id", "time"],
                             "left_anti")
               .withColumn("issue", F.lit("missing_day")))
    return issues.unionByName(missing)


def local_sun_times(daily: DataFrame, requests: DataFrame) -> DataFrame:
    """Per (station_id, time): sunrise/sunset on the local clock and the duration gap.

    Among rows of several valid requests the latest submitted request wins.
    """
    valid = valid_requests(requests).select("request_id", "utc_offset_seconds", "submitted_at")
    order = Window.partitionBy("station_id", "time").orderBy(
        F.col("submitted_at").desc(), F.col("request_id").desc())
    chosen = (daily.join(valid, "request_id")
              .withColumn("_rank", F.row_number().over(order)).filter("_rank = 1"))
    off = F.col("utc_offset_seconds")
    return chosen.select(
        "station_id", "time",
        times.local_date("time", off).alias("local_date"),
        times.clock_hhmm(F.col("sunrise") + off).alias("sunrise_local"),
        times.clock_hhmm(F.col("sunset") + off).alias("sunset_local"),
        (F.col("daylight_duration") - (F.col("sunset") - F.col("sunrise"))).alias("gap_seconds"),
    )


def _daylight_counts(hourly: DataFrame, daily: DataFrame, valid: DataFrame,
                     day_basis: str) -> DataFrame:
    days = (
        daily.join(valid, "request_id")
        .withColumn("date", basis_date("time", "utc_offset_seconds", day_basis))
        .filter(F.col("date").between(F.col("period_start"), F.col("period_end")))
        .groupBy("request_id", "date")
        .agg(F.count("*").alias("n_daily"), F.max("sunrise").alias("sunrise"),
             F.max("sunset").alias("sunset"),
             F.max("utc_offset_seconds").alias("utc_offset_seconds"))
        .filter("n_daily = 1")
    )
    start = F.unix_date("date").cast("long") * 86400
    if day_basis == "local":
        start = start - F.col("utc_offset_seconds")
    keyed = days.withColumn("utc_day", F.explode(F.array_distinct(
        F.array(times.epoch_day(start), times.epoch_day(start + 86399)))))
    h = hourly.select("request_id", "time").withColumn("utc_day", times.epoch_day("time"))
    joined = (h.join(keyed, ["request_id", "utc_day"])
              .filter(basis_date("time", "utc_offset_seconds", day_basis) == F.col("date")))
    daylight = F.coalesce(F.col("time").between(F.col("sunrise"), F.col("sunset")), F.lit(False))
    return joined.groupBy("request_id", "date").agg(
        F.count_if(daylight).alias(f"n_daylight_{day_basis}"))


def day_basis_gap(hourly: DataFrame, daily: DataFrame, requests: DataFrame) -> DataFrame:
    """Daylight hour counts per request-day under UTC days and under local days."""
    valid = valid_requests(requests)
    v = valid.select("request_id", "period_start", "period_end", "utc_offset_seconds")
    utc = _daylight_counts(hourly, daily, v, "utc")
    local = _daylight_counts(hourly, daily, v, "local")
    both = utc.join(local, ["request_id", "date"], "full")
    return both.join(valid.select("request_id", "station_id"), "request_id").select(
        "request_id", "station_id", "date", "n_daylight_utc", "n_daylight_local")
