"""Screening of landed hourly readings: which single values are not to be trusted, and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteospark.functions.units import nan_to_null
from meteospark.schemas import HOURLY_VARIABLES

# Lowest value and bound of each measure with a range, and whether the bound itself is allowed.
RANGES = {
    "relative_humidity_2m": (0, 100, True),
    **{m: (0, 360, False) for m in ("wind_direction_10m", "wind_direction_80m")},
    **{m: (0, None, True) for m in ("wind_speed_10m", "wind_speed_80m", "rain", "showers", "snowfall")},
}
SPIKE_HOURS, SPIKE_VALUES = 3, 5
# A spike is this far from the median, in degrees F and in median distances (three standard
# deviations of normally distributed values).
SPIKE_DEGREES, SPIKE_SPREADS = 5.0, 4.4478


def _out_of_range(measure: str) -> Column:
    low, high, included = RANGES[measure]
    value = F.col(measure)
    above = F.lit(False) if high is None else value > high if included else value >= high
    return (value < low) | above


def _median(ordered: Column) -> Column:
    """Median of a sorted array."""
    n = F.size(ordered)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def _with_spikes(rows: DataFrame) -> DataFrame:
    """Add ``spike``: whether the air temperature is far from those around it in time."""
    around = Window.partitionBy("request_id", "station_id").orderBy("time").rangeBetween(
        -3600 * SPIKE_HOURS, 3600 * SPIKE_HOURS)
    known = F.collect_list(nan_to_null(F.col("temperature_2m"))).over(around)
    distance = F.abs(F.col("temperature_2m") - F.col("middle"))
    return (
        rows.withColumn("known", known)
        .withColumn("middle", _median(F.array_sort("known")))
        .withColumn("distances", F.array_sort(F.transform("known", lambda t: F.abs(t - F.col("middle")))))
        .withColumn("spike", (F.size("known") >= SPIKE_VALUES) & (distance > SPIKE_DEGREES)
                    & (distance > SPIKE_SPREADS * _median(F.col("distances"))))
    )


def screen(hourly: DataFrame) -> DataFrame:
    """Each distinct reading once, with ``rejected``: measure, value and reason of its bad values.

    Readings that differ only in when they landed are one; it keeps the latest
    landing. The reason is the first that applies: ``not_a_number``,
    ``out_of_range``, or ``spike`` for an air temperature that differs from the
    known ones of its request up to three hours before and after. Only the series
    of one request is put in order, and a request's period is bounded.
    """
    rows = hourly.groupBy("request_id", "station_id", "time", *HOURLY_VARIABLES).agg(
        F.max("landed_at").alias("landed_at"))

    def reason(measure: str) -> Column:
        found = F.when(F.isnan(measure), F.lit("not_a_number"))
        if measure in RANGES:
            found = found.when(_out_of_range(measure), F.lit("out_of_range"))
        if measure == "temperature_2m":
            found = found.when(F.col("spike"), F.lit("spike"))
        return found

    verdicts = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"), reason(m).alias("reason"))
                         for m in HOURLY_VARIABLES])
    return _with_spikes(rows).select(*hourly.columns, F.filter(verdicts, lambda v: v["reason"].isNotNull()).alias("rejected"))


def clean_readings(screened: DataFrame) -> DataFrame:
    """The readings of ``screen`` with rejected values NULL."""
    bad = F.transform("rejected", lambda v: v["measure"])
    return screened.select(*[
        F.when(~F.array_contains(bad, c), F.col(c)).alias(c) if c in HOURLY_VARIABLES else F.col(c)
        for c in screened.columns if c != "rejected"])


def rejected_values(screened: DataFrame) -> DataFrame:
    """One row per rejected value: request_id, station_id, time, measure, value and reason."""
    return screened.select("request_id", "station_id", "time", F.inline("rejected"))
