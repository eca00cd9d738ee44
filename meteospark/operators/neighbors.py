"""Stations against their neighbours: shifts in temperature, and estimates for missing days."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteospark.functions.units import nan_to_null
from meteospark.operators.stations import neighbors
from meteospark.session import fresh_folder, store_once


def neighbor_differences(anomalies: DataFrame, stations: DataFrame, k: int = 5) -> DataFrame:
    """Per station and date, its anomaly minus the mean of its ``k`` nearest stations' anomalies.

    Dates without any neighbour's anomaly are left out.
    """
    near = neighbors(stations, k).select("station_id", F.col("neighbor_id").alias("from_id"))
    sources = near.withColumn("own", F.lit(False)).unionByName(
        stations.select("station_id", F.col("station_id").alias("from_id"), F.lit(True).alias("own")))
    values = anomalies.select(F.col("station_id").alias("from_id"), "date", "anomaly_c")
    own = F.max(F.when(F.col("own"), F.col("anomaly_c")))
    others = F.avg(F.when(~F.col("own"), F.col("anomaly_c")))
    return (values.join(sources, "from_id").groupBy("station_id", "date")
            .agg((own - others).alias("difference")).filter("difference IS NOT NULL"))


def breakpoints(differences: DataFrame) -> DataFrame:
    """Per station, the date from which its differences are shifted most clearly.

    Compares the means before and after each possible split (standard normal
    homogeneity test). Running sums over the dates give all of them in one pass; a
    station has one row a day, however many readings it sends. Stations with fewer
    than two dates or without any change have no row, and of equal splits the
    first one counts.
    """
    station = Window.partitionBy("station_id")
    by_date = station.orderBy("date")
    d, n, k = F.col("difference"), F.col("n"), F.col("k")
    series = differences.select(
        "station_id", "date", d, F.count("*").over(station).alias("n"), F.avg(d).over(station).alias("mean"),
        F.stddev_samp(d).over(station).alias("spread"), F.row_number().over(by_date).alias("k"),
        F.lead("date").over(by_date).alias("break_date"))
    z = (d - F.col("mean")) / F.col("spread")
    before = F.sum(z).over(by_date) / k
    after = F.sum(z).over(by_date.rowsBetween(1, Window.unboundedFollowing)) / (n - k)
    splits = series.filter("spread > 0").select(
        "*", before.alias("before"), F.when(k < n, after).alias("after")).filter(k < n)
    rated = splits.withColumn("statistic", k * F.pow("before", F.lit(2)) + (n - k) * F.pow("after", F.lit(2)))
    first = F.row_number().over(station.orderBy(F.desc("statistic"), "date"))
    return rated.withColumn("place", first).filter("place = 1").select(
        "station_id", "break_date", ((F.col("after") - F.col("before")) * F.col("spread")).alias("shift_c"),
        "statistic", n.cast("int").alias("n_days"))


USED = 4
# Column of the stored table, estimate and distance of each measure that is estimated.
ESTIMATES = {"avg_temperature_2m_24h": ("temperature_c", "temperature_km"),
             "total_rain_24h": ("rain_mm", "rain_km")}


def _weighted_mean(used: Column) -> Column:
    """Mean of (km, value) by inverse squared distance; values at distance 0 count alone."""
    here = F.filter(used, lambda u: u["km"] == 0)
    counted = F.when(F.size(here) > 0, here).otherwise(used)

    def total(term) -> Column:
        weighted = F.transform(counted, lambda u: term(u) / F.when(u["km"] == 0, 1.0).otherwise(u["km"] * u["km"]))
        return F.aggregate(weighted, F.lit(0.0), lambda a, b: a + b)

    values = F.transform(counted, lambda u: u["value"])
    mean = total(lambda u: u["value"]) / total(lambda u: F.lit(1.0))
    return F.greatest(F.array_min(values), F.least(F.array_max(values), mean))


def gap_estimates(gaps: DataFrame, store: DataFrame, stations: DataFrame, asked: int = 16) -> DataFrame:
    """Temperature and rain for the days in ``gaps`` from the nearest stations that have them.

    ``gaps`` has gap_start and gap_days per station. Each day first asks its
    ``asked`` nearest stations. Days that find fewer than four with the measure ask
    eight times as many, until all stations were asked. Days of stations that the
    catalog lacks are left out.
    """
    spark = stations.sparkSession
    folder = fresh_folder(spark, "gap_estimates")
    days = F.sequence("gap_start", F.date_add("gap_start", F.col("gap_days") - 1))
    missing = store_once(spark, gaps.join(stations, "station_id", "left_semi").select(
        "station_id", F.explode(days).alias("date")), f"{folder}/days")
    values = store.select(
        F.col("station_id").alias("neighbor_id"), "date",
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), nan_to_null(F.col(m)).alias("value"))
                           for m in ESTIMATES]))).filter("value IS NOT NULL")
    key = ["station_id", "date", "measure"]
    pending = missing.select("station_id", "date", F.explode(F.array(*map(F.lit, ESTIMATES))).alias("measure"))
    nearest = Window.partitionBy(*key).orderBy("km", "neighbor_id")
    n, found = stations.count(), []
    while True:
        used = (pending.join(neighbors(stations, min(asked, n)), "station_id")
                .join(values, ["neighbor_id", "date", "measure"])
                .withColumn("nth", F.row_number().over(nearest)).filter(F.col("nth") <= USED)
                .groupBy(*key).agg(F.collect_list(F.struct("km", "value")).alias("used")))
        if asked < n - 1:
            used = used.filter(F.size("used") == USED)
        found.append(store_once(spark, used, f"{folder}/found-{len(found)}"))
        if asked >= n - 1:
            break
        pending = store_once(spark, pending.join(found[-1], key, "left_anti"), f"{folder}/{len(found)}")
        if pending.isEmpty():
            break
        asked *= 8
    estimated = reduce(DataFrame.unionByName, found).select(
        *key, _weighted_mean(F.col("used")).alias("value"),
        F.array_min(F.transform("used", lambda u: u["km"])).alias("km"))
    columns = [F.max(F.when(F.col("measure") == m, F.col(c))).alias(name)
               for m, names in ESTIMATES.items() for c, name in zip(("value", "km"), names)]
    return missing.join(estimated.groupBy("station_id", "date").agg(*columns), ["station_id", "date"], "left")
