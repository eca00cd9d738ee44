"""Climate rollups over the per-station daily summary and the de-duplicated readings.

Daily-grain windows (spells, rolling sums) partition by station: a station's
daily series is bounded by the calendar (one row per day), not by the volume
of landed readings. Hourly-grain work partitions by (station, month) or
finer, so a hot station spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteospark.functions import times
from meteospark.functions.units import fahrenheit_to_celsius, knots_to_m_per_s, nan_to_null


def _zero_if_null(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0.0))


def precipitation(summary: DataFrame) -> Column:
    """A day's rain + showers + snowfall, missing totals as 0."""
    return _zero_if_null("total_rain_24h") + _zero_if_null("total_showers_24h") + \
        _zero_if_null("total_snowfall_24h")


def monthly_climate(summary: DataFrame) -> DataFrame:
    """Per station and month: days, mean temperature, rain and snow, mean daylight."""
    return (
        summary.withColumn("month", times.month_start("date"))
        .groupBy("station_id", "month")
        .agg(F.count("*").alias("n_days"),
             F.avg("avg_temperature_2m_24h").alias("mean_temperature_c"),
             F.coalesce(F.sum("total_rain_24h"), F.lit(0.0)).alias("rain_mm"),
             F.coalesce(F.sum("total_snowfall_24h"), F.lit(0.0)).alias("snowfall_mm"),
             F.avg("daylight_hours").alias("mean_daylight_hours"))
    )


def precipitation_rollup(summary: DataFrame) -> DataFrame:
    """Precipitation at station-month, station-year and year level in one result."""
    base = summary.select("station_id", F.year("date").alias("year"),
                          F.month("date").alias("month"), precipitation(summary).alias("p"))
    rolled = (
        base.rollup("year", "station_id", "month")
        .agg(F.sum("p").alias("precipitation_mm"), F.count("*").alias("n_days"),
             F.grouping_id().alias("_gid"))
    )
    level = (F.when(F.col("_gid") == 0, F.lit("station_month"))
             .when(F.col("_gid") == 1, F.lit("station_year"))
             .when(F.col("_gid") == 3, F.lit("year")))
    return (rolled.withColumn("level", level).filter(F.col("level").isNotNull())
            .select("level", "station_id", "year", "month", "precipitation_mm", "n_days"))


def temperature_extremes(deduped: DataFrame) -> DataFrame:
    """Daily min and max air temperature per station with the earliest hour reaching each.

    Each temperature's earliest hour is found first, so no tie is left to break. Both
    steps run on one shuffle by station and day.
    """
    c = fahrenheit_to_celsius(nan_to_null(F.col("temperature_2m")))
    rows = deduped.select("station_id", times.utc_date("time").alias("date"), "time",
                          c.alias("t"))
    earliest = rows.repartition("station_id", "date").groupBy("station_id", "date", "t").agg(
        F.min("time").alias("time"), F.count("t").alias("n"))
    return earliest.groupBy("station_id", "date").agg(
        F.min("t").alias("min_temperature_c"), F.min_by("time", "t").alias("min_time"),
        F.max("t").alias("max_temperature_c"), F.max_by("time", "t").alias("max_time"),
        F.sum("n").alias("n_values"),
    )


def degree_days(summary: DataFrame, base_c: float = 18.0) -> DataFrame:
    """Heating and cooling degree days per station and month from daily means."""
    t = F.col("avg_temperature_2m_24h")
    return (
        summary.filter(t.isNotNull())
        .withColumn("month", times.month_start("date"))
        .groupBy("station_id", "month")
        .agg(F.sum(F.greatest(F.lit(0.0), F.lit(base_c) - t)).alias("heating_degree_days"),
             F.sum(F.greatest(F.lit(0.0), t - F.lit(base_c))).alias("cooling_degree_days"),
             F.count("*").alias("n_days"))
    )


def top_wettest_days(summary: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` wettest days of each station; ties go to the earlier date."""
    order = Window.partitionBy("station_id").orderBy(F.col("precipitation_mm").desc(),
                                                     F.col("date").asc())
    return (
        summary.select("station_id", "date", precipitation(summary).alias("precipitation_mm"))
        .withColumn("day_rank", F.row_number().over(order))
        .filter(F.col("day_rank") <= k)
        .select("station_id", "day_rank", "date", "precipitation_mm")
    )


def longest_dry_spell(summary: DataFrame) -> DataFrame:
    """Each station's longest run of consecutive dry days (earliest on ties).

    Wet days count as runs of no dry day, so a station without dry days keeps its row.
    """
    dry = (_zero_if_null("total_rain_24h") + _zero_if_null("total_showers_24h")) == 0
    station = Window.partitionBy("station_id")
    dry_before = F.count_if("dry").over(station.orderBy("date"))
    runs = (summary.select("station_id", "date", dry.alias("dry"))
            .withColumn("island", F.when(F.col("dry"), F.date_sub("date", dry_before.cast("int"))))
            .groupBy("station_id", "island")
            .agg(F.min(F.when(F.col("dry"), F.col("date"))).alias("spell_start"),
                 F.count_if("dry").cast("int").alias("spell_days")))
    best = F.row_number().over(station.orderBy(F.desc("spell_days"), "spell_start"))
    return runs.withColumn("nth", best).filter("nth = 1").select(
        "station_id", "spell_start", "spell_days")


def rolling_precipitation(summary: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day rain totals per station and day, by calendar date."""
    order = (Window.partitionBy("station_id").orderBy(F.unix_date("date"))
             .rangeBetween(-(days - 1), 0))
    rain = _zero_if_null("total_rain_24h")
    return summary.select(
        "station_id", "date",
        F.sum(rain).over(order).alias(f"rain_{days}d_mm"),
        F.count("*").over(order).cast("int").alias("n_days_present"),
    )


def temperature_anomaly(summary: DataFrame) -> DataFrame:
    """Each station-day's mean temperature against the station's mean, and its z-score."""
    t = F.col("avg_temperature_2m_24h")
    rows = summary.filter(t.isNotNull()).select("station_id", "date", t.alias("t"))
    stats = rows.groupBy("station_id").agg(F.avg("t").alias("m"),
                                           F.stddev_samp("t").alias("s"),
                                           F.count("*").alias("n"))
    anomaly = F.col("t") - F.col("m")
    z = F.when((F.col("n") >= 2) & (F.col("s") != 0), anomaly / F.col("s"))
    return rows.join(stats, "station_id").select(
        "station_id", "date", anomaly.alias("anomaly_c"), z.alias("z_score"))


def frost_and_snow_days(extremes: DataFrame, summary: DataFrame) -> DataFrame:
    """Frost days (daily minimum below 0 °C) and snow days per station and month."""
    frost = (extremes.withColumn("month", times.month_start("date"))
             .groupBy("station_id", "month")
             .agg(F.count_if(F.col("min_temperature_c") < 0).alias("frost_days")))
    snow = (summary.withColumn("month", times.month_start("date"))
            .groupBy("station_id", "month")
            .agg(F.count_if(F.col("total_snowfall_24h") > 0).alias("snow_days")))
    zero = F.lit(0).cast("long")
    return frost.join(snow, ["station_id", "month"], "full").select(
        "station_id", "month",
        F.coalesce("frost_days", zero).alias("frost_days"),
        F.coalesce("snow_days", zero).alias("snow_days"))


def warmest_stations(monthly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` warmest stations of each month; ties go to the smaller station_id."""
    order = Window.partitionBy("month").orderBy(F.col("mean_temperature_c").desc(),
                                                F.col("station_id").asc())
    return (monthly.filter(F.col("mean_temperature_c").isNotNull())
            .withColumn("station_rank", F.row_number().over(order))
            .filter(F.col("station_rank") <= k)
            .select("month", "station_rank", "station_id", "mean_temperature_c"))


def diurnal_profile(deduped: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean air temperature by local hour of day per catalog station.

    Readings are summed by their UTC time of day first, so only a few rows per station
    meet the catalog.
    """
    t = nan_to_null(F.col("temperature_2m"))
    sums = (deduped.filter(t.isNotNull())
            .groupBy("station_id", F.pmod("time", F.lit(86400)).alias("of_day"))
            .agg(F.sum(fahrenheit_to_celsius(t)).alias("c"), F.count("*").alias("n")))
    hour = F.floor(F.pmod(F.col("of_day") + F.col("utc_offset_seconds"), F.lit(86400)) / 3600)
    return (sums.join(stations.select("station_id", "utc_offset_seconds"), "station_id")
            .groupBy("station_id", hour.cast("int").alias("local_hour"))
            .agg((F.sum("c") / F.sum("n")).alias("mean_temperature_c"), F.sum("n").alias("n_values")))


def heat_waves(extremes: DataFrame, threshold_c: float = 30.0, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days reaching ``threshold_c``."""
    days = extremes.select("station_id", "date", "max_temperature_c",
                           F.coalesce(F.col("max_temperature_c") >= threshold_c,
                                      F.lit(False)).alias("hot"))
    order = Window.partitionBy("station_id").orderBy("date")
    marked = days.filter("hot").withColumn(
        "_island", F.date_sub("date", F.row_number().over(order)))
    return (marked.groupBy("station_id", "_island")
            .agg(F.min("date").alias("spell_start"),
                 F.count("*").cast("int").alias("spell_days"),
                 F.max("max_temperature_c").alias("peak_c"))
            .filter(F.col("spell_days") >= min_days)
            .select("station_id", "spell_start", "spell_days", "peak_c"))


# Upper bounds (m/s) of the wind-rose speed classes 0 to 4; class 5 is everything faster.
SPEED_CLASS_BOUNDS = [0.5, 2.0, 4.0, 6.0, 8.0]


def wind_rose(deduped: DataFrame) -> DataFrame:
    """Share of each station's hours by 22.5° direction sector and speed class at 10 m."""
    d, s = nan_to_null(F.col("wind_direction_10m")), nan_to_null(F.col("wind_speed_10m"))
    speed = knots_to_m_per_s(s)
    cls = F.lit(len(SPEED_CLASS_BOUNDS))
    for i, bound in reversed(list(enumerate(SPEED_CLASS_BOUNDS))):
        cls = F.when(speed < bound, F.lit(i)).otherwise(cls)
    sector = F.floor(F.pmod(d + 11.25, F.lit(360.0)) / 22.5).cast("int")
    counts = (deduped.filter(d.isNotNull() & s.isNotNull())
              .select("station_id", sector.alias("sector"), cls.cast("int").alias("speed_class"))
              .groupBy("station_id", "sector", "speed_class").agg(F.count("*").alias("hours")))
    total = counts.groupBy("station_id").agg(F.sum("hours").alias("_total"))
    return counts.join(total, "station_id").select(
        "station_id", "sector", "speed_class", "hours",
        (F.col("hours") / F.col("_total")).alias("share"))


def weather_code_frequency(deduped: DataFrame) -> DataFrame:
    """Hours per weather code, station and UTC month."""
    code = nan_to_null(F.col("weather_code"))
    return (deduped.filter(code.isNotNull())
            .select("station_id", times.month_start(times.utc_date("time")).alias("month"),
                    code.cast("int").alias("code"))
            .groupBy("station_id", "month", "code").agg(F.count("*").alias("hours")))


def daylight_contrast(summary: DataFrame) -> DataFrame:
    """Mean of daylight minus whole-day mean temperature per station and month."""
    a, b = F.col("avg_temperature_2m_daylight"), F.col("avg_temperature_2m_24h")
    return (summary.filter(a.isNotNull() & b.isNotNull())
            .withColumn("month", times.month_start("date"))
            .groupBy("station_id", "month")
            .agg(F.avg(a - b).alias("mean_contrast_c"), F.count("*").alias("n_days")))


def approx_quantiles(deduped: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of °C per station, exact count.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error
    1/accuracy), so a hot station costs no more memory than any other.
    """
    c = fahrenheit_to_celsius(nan_to_null(F.col("temperature_2m")))
    rows = deduped.select("station_id", c.alias("c")).filter(F.col("c").isNotNull())
    q = F.percentile_approx("c", [0.05, 0.5, 0.95], accuracy)
    return rows.groupBy("station_id").agg(F.count("*").alias("n_values"), q.alias("q")).select(
        "station_id", "n_values", F.col("q")[0].alias("p05_c"), F.col("q")[1].alias("p50_c"),
        F.col("q")[2].alias("p95_c"))


def approx_active_stations(hourly: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC month: exact row count and a HyperLogLog++ estimate of distinct stations."""
    return (hourly.select(times.month_start(times.utc_date("time")).alias("month"), "station_id")
            .groupBy("month")
            .agg(F.count("*").alias("n_rows"),
                 F.approx_count_distinct("station_id", rsd).alias("active_stations")))


def interpolate_gaps(deduped: DataFrame, max_gap_seconds: int = 4 * 3600) -> DataFrame:
    """Fill unknown hourly air temperatures linearly between known hours at most
    ``max_gap_seconds`` apart.

    The window runs per (station, UTC day) rather than per station, so a hot
    station's history spreads over many tasks. Known hours within
    ``max_gap_seconds`` of a day boundary are copied into the neighbouring
    day, which is all the context a bounded gap can need.
    """
    v, second = nan_to_null(F.col("temperature_2m")), F.pmod("time", F.lit(86400))
    shifts = F.array(F.lit(0), F.when(v.isNotNull() & (second < max_gap_seconds), -1),
                     F.when(v.isNotNull() & (86400 - second <= max_gap_seconds), 1))
    rows = deduped.select("station_id", "time", v.alias("v"), F.explode(F.array_compact(shifts)).alias("shift")
                          ).withColumn("bucket", times.epoch_day("time") + F.col("shift"))
    w = Window.partitionBy("station_id", "bucket").orderBy("time")
    point = F.when(F.col("v").isNotNull(), F.struct(F.col("time").alias("t"), F.col("v")))
    prev = F.last(point, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    nxt = F.first(point, ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing))
    joined = rows.withColumn("p", prev).withColumn("n", nxt).filter("shift = 0")
    t0, v0, t1, v1 = F.col("p.t"), F.col("p.v"), F.col("n.t"), F.col("n.v")
    fillable = F.col("v").isNull() & t0.isNotNull() & t1.isNotNull() & \
        (t1 - t0 <= max_gap_seconds)
    filled_value = v0 + (v1 - v0) * (F.col("time") - t0) / (t1 - t0)
    return joined.select(
        "station_id", "time",
        F.when(F.col("v").isNotNull(), F.col("v")).when(fillable, filled_value)
        .alias("temperature_f"),
        F.coalesce(fillable, F.lit(False)).alias("filled"),
    )
