"""Hourly readings: de-duplication, enrichment and data-quality reports.

Grouping keys are fine-grained (station and hour, or request and day), so no
single hot station concentrates a group. Per-request series (gap runs) are
bounded by the request's period length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteospark.functions import times
from meteospark.functions.units import (
    fahrenheit_to_celsius, inches_to_mm, knots_to_m_per_s, metric_columns, nan_to_null,
)
from meteospark.schemas import HOURLY_VARIABLES, METRIC_COLUMNS
from meteospark.operators.requests import valid_requests


def _is_nan(c: Column) -> Column:
    return F.coalesce(F.isnan(c), F.lit(False))


def _missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def latest_first() -> list[Column]:
    """The order in which readings of one hour are preferred."""
    return [F.col("submitted_at").isNull().asc(), F.col("submitted_at").desc(),
            F.col("request_id").desc(), F.col("landed_at").desc()]


def dedupe_hourly(hourly: DataFrame, requests: DataFrame) -> DataFrame:
    """One authoritative reading per (station_id, time).

    The row comes from the request submitted last (ties: higher request_id;
    requests missing from the table rank below all, by request_id), and within
    it from the latest landing. ``row_number() = 1`` lets Spark keep only the
    best row per key in each partition before shuffling.
    """
    submitted = requests.select("request_id", "submitted_at")
    ranked = hourly.join(submitted, "request_id", "left")
    order = Window.partitionBy("station_id", "time").orderBy(*latest_first())
    return (
        ranked.withColumn("_rank", F.row_number().over(order)).filter("_rank = 1")
        .select("station_id", "time", "request_id", *HOURLY_VARIABLES, "landed_at")
    )


def metric_readings(hourly: DataFrame, daily: DataFrame, requests: DataFrame) -> DataFrame:
    """Every hourly row of a valid request in metric units with its UTC day's sun times.

    Sun times are NULL when the request has no daily row, or more than one,
    on that UTC date; ``is_daylight`` is never NULL.
    """
    valid = valid_requests(requests).select("request_id")
    sun = (
        daily.withColumn("date", times.utc_date("time"))
        .groupBy("request_id", "date")
        .agg(F.count("*").alias("_n"), F.max("sunrise").alias("sunrise"),
             F.max("sunset").alias("sunset"))
        .select("request_id", "date",
                F.when(F.col("_n") == 1, F.col("sunrise")).alias("sunrise"),
                F.when(F.col("_n") == 1, F.col("sunset")).alias("sunset"))
    )
    rows = (
        hourly.join(valid, "request_id", "left_semi")
        .withColumn("date", times.utc_date("time"))
        .join(sun, ["request_id", "date"], "left")
        .withColumns(metric_columns())
    )
    daylight = F.coalesce(F.col("time").between(F.col("sunrise"), F.col("sunset")), F.lit(False))
    return rows.select("request_id", "station_id", "time", "date", *METRIC_COLUMNS,
                       "sunrise", "sunset", daylight.alias("is_daylight"))


def revision_report(hourly: DataFrame) -> DataFrame:
    """Station-hours carrying two or more distinct measure tuples across their rows."""
    tuple_ = F.struct(*[F.col(v) for v in HOURLY_VARIABLES])
    temp = nan_to_null(F.col("temperature_2m"))
    return (
        hourly.groupBy("station_id", "time")
        .agg(F.count_distinct("request_id").alias("n_requests"),
             F.count_distinct(tuple_).alias("n_versions"),
             (F.max(temp) - F.min(temp)).alias("temperature_spread"))
        .filter("n_versions >= 2")
    )


def request_local_days(requests: DataFrame) -> DataFrame:
    """One row per valid request and local date of its period, with the request's offset."""
    return valid_requests(requests).select(
        "request_id", "station_id", "utc_offset_seconds", "submitted_at",
        F.explode(F.sequence("period_start", "period_end")).alias("date"))


def attach_local_day(hourly: DataFrame, days: DataFrame) -> DataFrame:
    """Hourly rows joined to the request day containing them on the request's local clock.

    ``days`` holds (request_id, date, utc_offset_seconds, ...). Each local day
    overlaps at most two UTC days, so the join key is (request_id, utc_day)
    followed by an exact check: no separate join with the requests table.
    """
    start = times.local_midnight("date", "utc_offset_seconds")
    keyed = days.withColumn("utc_day", F.explode(F.array_distinct(
        F.array(times.epoch_day(start), times.epoch_day(start + 86399)))))
    h = hourly.withColumn("utc_day", times.epoch_day("time"))
    return (h.join(keyed, ["request_id", "utc_day"])
            .filter(times.local_date("time", "utc_offset_seconds") == F.col("date"))
            .drop("utc_day"))


def completeness(hourly: DataFrame, requests: DataFrame) -> DataFrame:
    """Per valid request and local day: rows, distinct hours, missing hours and null counts."""
    days = request_local_days(requests)
    h = hourly.select("request_id", "time", "temperature_2m", "rain")
    stats = (
        attach_local_day(h, days.select("request_id", "date", "utc_offset_seconds"))
        .groupBy("request_id", "date")
        .agg(F.count("*").alias("n_rows"),
             F.count_distinct("time").alias("n_hours"),
             F.count_if(_missing(F.col("temperature_2m"))).alias("null_temperature"),
             F.count_if(_missing(F.col("rain"))).alias("null_rain"))
    )
    zero = F.lit(0).cast("long")
    out = days.join(stats, ["request_id", "date"], "left")
    n_hours = F.coalesce(F.col("n_hours"), zero)
    return out.select(
        "request_id", "station_id", "date",
        F.coalesce(F.col("n_rows"), zero).alias("n_rows"),
        n_hours.alias("n_hours"),
        F.greatest(F.lit(24) - n_hours, zero).cast("long").alias("missing_hours"),
        F.coalesce(F.col("null_temperature"), zero).alias("null_temperature"),
        F.coalesce(F.col("null_rain"), zero).alias("null_rain"),
    )


def gap_runs(hourly: DataFrame, requests: DataFrame) -> DataFrame:
    """Maximal runs of expected hours with no reading, per valid request's fetch window.

    Works from the distinct present hours: the gap before each present hour
    (and after the last one) is a run, so no per-hour grid is materialised.
    """
    windows = valid_requests(requests).select(
        "request_id", "station_id",
        times.local_midnight(F.date_sub("period_start", 1), "utc_offset_seconds").alias("w0"),
        (F.datediff("period_end", "period_start") + 3).alias("n_days"),
    ).withColumn("w1", F.col("w0") + F.col("n_days") * 86400)
    present = (
        hourly.select("request_id", "time").distinct()
        .join(windows.select("request_id", "w0", "w1"), "request_id")
        .filter((F.col("time") >= F.col("w0")) & (F.col("time") < F.col("w1"))
                & (F.pmod(F.col("time") - F.col("w0"), F.lit(3600)) == 0))
        .select("request_id", "time")
    )
    # Sentinels just outside the window close the first and last runs.
    bounds = windows.select("request_id", (F.col("w0") - 3600).alias("time")).unionByName(
        windows.select("request_id", F.col("w1").alias("time")))
    marks = present.unionByName(bounds)
    order = Window.partitionBy("request_id").orderBy("time")
    runs = (
        marks.withColumn("prev", F.lag("time").over(order))
        .filter(F.col("time") - F.col("prev") > 3600)
        .select("request_id", (F.col("prev") + 3600).alias("gap_start"),
                ((F.col("time") - F.col("prev")) / 3600 - 1).cast("long").alias("n_missing"))
    )
    return runs.join(windows.select("request_id", "station_id"), "request_id").select(
        "request_id", "station_id", "gap_start", "n_missing")


def late_landed(hourly: DataFrame) -> DataFrame:
    """Rows landed more than a day after their request's first landed row."""
    first = hourly.groupBy("request_id").agg(F.min("landed_at").alias("_first"))
    delay = F.unix_micros("landed_at") - F.unix_micros("_first")
    return (hourly.join(first, "request_id")
            .filter(delay > 86_400_000_000)
            .withColumn("delay_seconds", F.floor(delay / 1_000_000))
            .select("request_id", "station_id", "time", "landed_at", "delay_seconds"))


def implausible(hourly: DataFrame) -> DataFrame:
    """Rows breaking a physical bound, tagged with the first issue found.

    Comparisons treat NaN like NULL (it never breaks a bound); a NaN in any
    measure is reported as 'nan_value' when no earlier issue applies.
    """
    v = {c: nan_to_null(F.col(c)) for c in HOURLY_VARIABLES}

    def any_of(conds):
        out = F.lit(False)
        for c in conds:
            out = out | F.coalesce(c, F.lit(False))
        return out

    issue = (
        F.when(any_of([(v["relative_humidity_2m"] < 0) | (v["relative_humidity_2m"] > 100)]),
               F.lit("humidity_range"))
        .when(any_of([v[c] < 0 for c in ("rain", "showers", "snowfall")]),
              F.lit("negative_precipitation"))
        .when(any_of([v[c] < 0 for c in ("wind_speed_10m", "wind_speed_80m")]),
              F.lit("negative_wind"))
        .when(any_of([(v[c] < 0) | (v[c] >= 360)
                      for c in ("wind_direction_10m", "wind_direction_80m")]),
              F.lit("direction_range"))
        .when(any_of([v["dew_point_2m"] > v["temperature_2m"] + 0.5]), F.lit("dew_above_air"))
        .when(any_of([_is_nan(F.col(c)) for c in HOURLY_VARIABLES]), F.lit("nan_value"))
    )
    return (hourly.withColumn("issue", issue).filter(F.col("issue").isNotNull())
            .select("request_id", "station_id", "time", "issue"))


CONDITIONS = ["temperature_c", "wind_speed_m_per_s", "rain_mm", "relative_humidity"]


def conditions() -> list[Column]:
    """The measures ``CONDITIONS`` of a reading in metric units, NaN as NULL."""
    known = [nan_to_null(F.col(c)) for c in ("temperature_2m", "wind_speed_10m", "rain", "relative_humidity_2m")]
    metric = [fahrenheit_to_celsius(known[0]), knots_to_m_per_s(known[1]), inches_to_mm(known[2]), known[3]]
    return [c.alias(name) for c, name in zip(metric, CONDITIONS)]


def latest_conditions(hours: DataFrame) -> DataFrame:
    """Per station its latest hour and, per measure, the last known value with its hour.

    ``hours`` has station_id, time and the measures ``CONDITIONS``.
    """
    known_at = {n: F.when(F.col(n).isNotNull(), F.col("time")) for n in CONDITIONS}
    return hours.groupBy("station_id").agg(
        F.max("time").alias("latest_time"),
        *[F.max_by(n, at).alias(n) for n, at in known_at.items()],
        *[F.max(at).alias(f"{n}_time") for n, at in known_at.items()])


def heavy_rain_hours(hourly: DataFrame, threshold_inch: float = 0.3) -> DataFrame:
    """Per station-hour with a heavy reading: the largest rain in mm and first landing."""
    rain = nan_to_null(F.col("rain"))
    return (hourly.filter(rain >= threshold_inch)
            .groupBy("station_id", "time")
            .agg(F.max(rain * 25.4).alias("max_rain_mm"),
                 F.min("landed_at").alias("first_landed_at")))


def wet_hours(hourly: DataFrame) -> DataFrame:
    """Station-hours with rain: the greatest among their readings, in mm."""
    rain = F.max(nan_to_null(F.col("rain")))
    return (hourly.groupBy("station_id", "time").agg((rain * 25.4).alias("rain_mm"))
            .filter(F.col("rain_mm") > 0))


def rain_events(wet: DataFrame, gap_seconds: int) -> DataFrame:
    """Runs of wet hours at most ``gap_seconds`` apart, per station.

    The first hour of each event is found and carried forward to its others.
    """
    order = Window.partitionBy("station_id").orderBy("time")
    pause = F.col("time") - F.lag("time").over(order)
    opens = F.when(pause.isNull() | (pause > gap_seconds), F.col("time"))
    return (wet.withColumn("opens", opens)
            .withColumn("event_start", F.max("opens").over(order))
            .groupBy("station_id", "event_start").agg(
                F.max("time").alias("event_end"), F.count("*").cast("int").alias("wet_hours"),
                F.sum("rain_mm").alias("total_mm"), F.max("rain_mm").alias("peak_mm")))
