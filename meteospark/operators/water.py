"""Water from the sky and in the soil: return levels of daily rain and the soil's daily balance."""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteospark.functions import times
from meteospark.functions.units import inches_to_mm, nan_to_null
from meteospark.operators.readings import latest_first

EULER_GAMMA = 0.5772156649


def return_levels(summary: DataFrame) -> DataFrame:
    """The daily rain that a station must expect once in a year and once in ten years.

    Fits a Gumbel distribution to the greatest daily rain of each month by
    L-moments: the means of the ordered values, weighted by their rank. Both levels
    are NULL for a station with a single month.
    """
    rain = F.coalesce("total_rain_24h", F.lit(0.0)) + F.coalesce("total_showers_24h", F.lit(0.0))
    months = summary.groupBy("station_id", times.month_start("date").alias("month")).agg(F.max(rain).alias("x"))
    rank = F.row_number().over(Window.partitionBy("station_id").orderBy("x")) - 1
    stats = months.withColumn("rank", rank).groupBy("station_id").agg(
        F.count("*").alias("n"), F.max("x").alias("greatest_mm"), F.avg("x").alias("l1"),
        F.sum(F.col("rank") * F.col("x")).alias("ranked"))
    l2 = 2 * F.col("ranked") / (F.col("n") * (F.col("n") - 1)) - F.col("l1")
    # Rounding must not turn equal values into a negative scale.
    fitted = stats.withColumn("scale", F.when(F.col("n") > 1, F.greatest(l2, F.lit(0.0)) / math.log(2)))

    def level(n_months: int) -> Column:
        return (F.col("l1") - EULER_GAMMA * F.col("scale")
                - F.col("scale") * math.log(-math.log(1 - 1 / n_months)))

    return fitted.select("station_id", F.col("n").cast("int").alias("n_months"), "greatest_mm",
                         level(12).alias("level_1y_mm"), level(120).alias("level_10y_mm"))


SOIL_HOLDS_MM = 50.0


def daily_water(hourly: DataFrame, requests: DataFrame) -> DataFrame:
    """Rain and evaporation in mm per station and UTC date, missing values as 0.

    Hours count once, by the reading that the de-duplicated table would keep. If
    several are equally good, each measure takes its greatest value among them.
    """
    measures = ["rain", "showers", "evapotranspiration"]
    rank = F.rank().over(Window.partitionBy("station_id", "time").orderBy(*latest_first()))
    hours = (hourly.select("request_id", "station_id", "time", "landed_at", *measures)
             .join(requests.select("request_id", "submitted_at"), "request_id", "left")
             .withColumn("place", rank).filter("place = 1").groupBy("station_id", "time")
             .agg(*[F.coalesce(F.max(nan_to_null(F.col(m))), F.lit(0.0)).alias(m) for m in measures]))
    return hours.groupBy("station_id", times.utc_date("time").alias("date")).agg(
        F.sum(inches_to_mm(F.col("rain") + F.col("showers"))).alias("rain_mm"),
        F.sum(inches_to_mm(F.col("evapotranspiration"))).alias("evaporation_mm"))


def _carry(days: pa.Table) -> pa.Table:
    """One station's water from day to day."""
    days = days.sort_by("date")
    gained = days["rain_mm"].to_numpy() - days["evaporation_mm"].to_numpy()
    water = np.fromiter(accumulate(
        gained.tolist(), lambda w, g: min(max(w + g, 0.0), SOIL_HOLDS_MM), initial=SOIL_HOLDS_MM), float)
    wanted = water[:-1] + gained
    since = np.diff(days["date"].cast(pa.int32()).to_numpy(), prepend=0) - 1
    since[:1] = 0
    return days.append_column("water_mm", pa.array(water[1:])).append_column(
        "runoff_mm", pa.array(np.maximum(wanted - SOIL_HOLDS_MM, 0.0))).append_column(
        "shortage_mm", pa.array(np.maximum(-wanted, 0.0))).append_column(
        "missing_days", pa.array(since, pa.int32()))


def soil_balance(water: DataFrame) -> DataFrame:
    """Soil water per station and day, from daily rain and evaporation.

    The soil is full before a station's first date and holds at most
    ``SOIL_HOLDS_MM``; what goes beyond runs off, and evaporation that finds no
    water is the shortage. Days without a row change nothing. Each day depends on
    the one before, so a station is one group; it has one row a day.
    """
    return water.groupBy("station_id").applyInArrow(
        _carry, "station_id long, date date, rain_mm double, evaporation_mm double, water_mm double, "
                "runoff_mm double, shortage_mm double, missing_days int")
