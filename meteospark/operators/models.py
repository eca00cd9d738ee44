"""Models over the summaries: least-squares temperature fit, next-hour rain, climate clusters.

The regression is exact: Spark aggregates the normal equations (X'X and X'y,
a few dozen sums) across all rows, and only that small matrix is solved on the
driver. The classifier and the clustering use Spark ML estimators, which
train on the executors.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteospark.functions import times
from meteospark.functions.units import nan_to_null
from meteospark.session import fresh_folder, store_once

REGRESSION_TERMS = ["intercept", "abs_latitude", "elevation_km", "cos_doy", "sin_doy"]


def regression_features(summary: DataFrame, stations: DataFrame) -> DataFrame:
    """Observations (y and the five terms) from station-days with a mean temperature."""
    angle = F.lit(2 * math.pi) * F.dayofyear("date") / F.lit(365.25)
    return (summary.filter(F.col("avg_temperature_2m_24h").isNotNull())
            .join(stations.filter(F.col("elevation_m").isNotNull())
                  .select("station_id", "latitude", "elevation_m"), "station_id")
            .select(F.col("avg_temperature_2m_24h").alias("y"),
                    F.lit(1.0).alias("intercept"),
                    F.abs("latitude").alias("abs_latitude"),
                    (F.col("elevation_m") / 1000).alias("elevation_km"),
                    F.cos(angle).alias("cos_doy"), F.sin(angle).alias("sin_doy")))


def least_squares(spark: SparkSession, obs: DataFrame, terms=REGRESSION_TERMS) -> DataFrame:
    """Ordinary least squares of ``y`` on ``terms``: one row per term with its coefficient."""
    sums = [F.sum(F.col(a) * F.col(b)).alias(f"xx_{i}_{j}")
            for i, a in enumerate(terms) for j, b in enumerate(terms) if j >= i]
    sums += [F.sum(F.col(a) * F.col("y")).alias(f"xy_{i}") for i, a in enumerate(terms)]
    row = obs.agg(F.count("*").alias("n"), *sums).first()
    k = len(terms)
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
    xty = np.array([row[f"xy_{i}"] or 0.0 for i in range(k)])
    coef = np.linalg.lstsq(xtx, xty, rcond=None)[0] if row["n"] else [None] * k
    return spark.createDataFrame(
        [(t, float(c) if c is not None else None, int(row["n"])) for t, c in zip(terms, coef)],
        "term string, coefficient double, n_obs bigint")


# Inputs of the next-hour rain model: the current hour's readings.
RAIN_FEATURES = ["temperature_2m", "relative_humidity_2m", "dew_point_2m", "wind_speed_10m",
                 "visibility", "rain", "showers", "weather_code"]


def rain_next_hour_examples(deduped: DataFrame) -> DataFrame:
    """Per station-hour: current readings (missing as 0 plus indicator) and whether the
    next hour (time + 3600) has rain > 0. The next hour is found by an equi-join on
    time, so no per-station window is needed."""
    cur = deduped.select("station_id", "time",
                         *[nan_to_null(F.col(c)).alias(c) for c in RAIN_FEATURES])
    nxt = deduped.select("station_id", (F.col("time") - 3600).alias("time"),
                         nan_to_null(F.col("rain")).alias("next_rain"))
    rows = cur.join(nxt, ["station_id", "time"]).filter(F.col("next_rain").isNotNull())
    feats = {f"f_{c}": F.coalesce(F.col(c), F.lit(0.0)) for c in RAIN_FEATURES}
    feats.update({f"m_{c}": F.col(c).isNull().cast("double") for c in RAIN_FEATURES})
    return rows.withColumns(feats).withColumn(
        "label", (F.col("next_rain") > 0).cast("double"))


def rain_next_hour_model(deduped: DataFrame, seed: int = 7) -> DataFrame:
    """Train logistic regression on 80% of station-hours (hashed split) and score the rest.

    Returns held-out rows with the predicted probability, the prediction and the label.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    ex = rain_next_hour_examples(deduped)
    cols = [c for c in ex.columns if c.startswith(("f_", "m_"))]
    split = F.pmod(F.xxhash64("station_id", "time", F.lit(seed)), F.lit(10))
    # Written once: the scaler, the model and the scores all read the examples.
    ex = store_once(ex.sparkSession, ex.withColumn("held_out", split < 2),
                    fresh_folder(ex.sparkSession, "rain_examples"))
    assembled = VectorAssembler(inputCols=cols, outputCol="raw").transform(ex)
    train = assembled.filter(~F.col("held_out"))
    scaler = StandardScaler(inputCol="raw", outputCol="features").fit(train)
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(scaler.transform(train))
    scored = model.transform(scaler.transform(assembled.filter("held_out")))
    from pyspark.ml.functions import vector_to_array
    return scored.select("station_id", "time",
                         vector_to_array("probability")[1].alias("rain_probability"),
                         F.col("prediction").cast("int").alias("predicted_rain"),
                         F.col("label").cast("int").alias("actual_rain"))


def climate_profiles(summary: DataFrame) -> DataFrame:
    """Per station: mean temperature, daily precipitation and daylight for each calendar
    month (36 features; months without data take the station's overall mean)."""
    precip = (F.coalesce("total_rain_24h", F.lit(0.0)) + F.coalesce("total_showers_24h", F.lit(0.0))
              + F.coalesce("total_snowfall_24h", F.lit(0.0)))
    monthly = (summary.select("station_id", F.month("date").alias("m"),
                              F.col("avg_temperature_2m_24h").alias("t"), precip.alias("p"),
                              F.col("daylight_hours").alias("d"))
               .groupBy("station_id").pivot("m", list(range(1, 13)))
               .agg(F.avg("t").alias("t"), F.avg("p").alias("p"), F.avg("d").alias("d")))
    overall = summary.groupBy("station_id").agg(
        F.avg("avg_temperature_2m_24h").alias("t_all"), F.avg(precip).alias("p_all"),
        F.avg("daylight_hours").alias("d_all"))
    prof = monthly.join(overall, "station_id")
    filled = {f"{m}_{k}": F.coalesce(F.col(f"{m}_{k}"), F.col(f"{k}_all"), F.lit(0.0))
              for m in range(1, 13) for k in ("t", "p", "d")}
    return prof.withColumns(filled).drop("t_all", "p_all", "d_all")


def climate_clusters(summary: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means of stations on their standardised monthly climate profiles."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    prof = store_once(summary.sparkSession, climate_profiles(summary),
                      fresh_folder(summary.sparkSession, "climate_profiles"))
    cols = [c for c in prof.columns if c != "station_id"]
    vec = VectorAssembler(inputCols=cols, outputCol="raw").transform(prof)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(vec) \
        .transform(vec)
    n = prof.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features").fit(scaled)
    return model.transform(scaled).select(
        "station_id", F.col("prediction").alias("cluster"),
        *[F.col(f"{m}_t").alias(f"mean_temperature_c_m{m:02d}") for m in range(1, 13)])


def late_rows(hourly: DataFrame, allowed_lag_seconds: int = 2 * 86400) -> DataFrame:
    """Rows whose time trails the station's greatest time among strictly earlier landings
    by more than ``allowed_lag_seconds``.

    Two levels keep a hot station from landing in one task: the running
    maximum is computed per station and landing hour inside the hour, and the
    maximum of all earlier landing hours comes from a small table of them.
    """
    rows = hourly.select("request_id", "station_id", "time", "landed_at",
                         F.unix_micros("landed_at").alias("lm"),
                         F.floor(F.unix_seconds("landed_at") / 3600).alias("lhour"))
    per_hour = rows.groupBy("station_id", "lhour").agg(F.max("time").alias("hour_max"))
    before = Window.partitionBy("station_id").orderBy("lhour").rowsBetween(
        Window.unboundedPreceding, -1)
    prior = per_hour.withColumn("prior_max", F.max("hour_max").over(before)).drop("hour_max")
    inside = Window.partitionBy("station_id", "lhour").orderBy("lm").rangeBetween(
        Window.unboundedPreceding, -1)
    m = F.greatest(F.col("prior_max"), F.max("time").over(inside))
    return (rows.join(prior, ["station_id", "lhour"]).withColumn("m", m)
            .filter(F.col("m").isNotNull() & (F.col("time") < F.col("m") - allowed_lag_seconds))
            .select("request_id", "station_id", "time", "landed_at",
                    (F.col("m") - F.col("time")).alias("lag_seconds")))
