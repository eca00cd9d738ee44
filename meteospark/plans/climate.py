"""Climate reports over the per-station daily summary and de-duplicated readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteospark.operators import climate as cl
from meteospark.operators import readings as rd
from meteospark.operators import water
from meteospark.plans.summaries import station_day_rows
from meteospark.sources.tables import Tables


def _deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rd.dedupe_hourly(t.hourly_readings, t.requests)


def station_monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly days covered, mean temperature, rain, snow and daylight per station."""
    return cl.monthly_climate(station_day_rows(spark, data_dir))


def precipitation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precipitation per station-month, station-year and year."""
    return cl.precipitation_rollup(station_day_rows(spark, data_dir))


def daily_temperature_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily min and max air temperature per station with their hours."""
    return cl.temperature_extremes(_deduped(spark, data_dir))


def degree_days_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heating and cooling degree days per station and month, base 18 °C."""
    return cl.degree_days(station_day_rows(spark, data_dir))


def top_wettest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five wettest days per station."""
    return cl.top_wettest_days(station_day_rows(spark, data_dir))


def longest_dry_spell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's longest run of consecutive dry days."""
    return cl.longest_dry_spell(station_day_rows(spark, data_dir))


def rolling_7day_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-day rain per station and day."""
    return cl.rolling_precipitation(station_day_rows(spark, data_dir), 7)


def temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean temperature against the station mean, with z-score."""
    return cl.temperature_anomaly(station_day_rows(spark, data_dir))


def frost_and_snow_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frost and snow days per station and month."""
    return cl.frost_and_snow_days(cl.temperature_extremes(_deduped(spark, data_dir)),
                                  station_day_rows(spark, data_dir))


def warmest_stations_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten warmest stations per month."""
    return cl.warmest_stations(cl.monthly_climate(station_day_rows(spark, data_dir)), 10)


def diurnal_temperature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature by local hour per station."""
    return cl.diurnal_profile(_deduped(spark, data_dir), Tables(spark, data_dir).stations)


def heat_wave_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of three or more days reaching 30 °C."""
    return cl.heat_waves(cl.temperature_extremes(_deduped(spark, data_dir)))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of hours by direction sector and speed class per station."""
    return cl.wind_rose(_deduped(spark, data_dir))


def weather_code_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per weather code, station and month."""
    return cl.weather_code_frequency(_deduped(spark, data_dir))


def daylight_contrast_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daylight minus whole-day mean temperature per station and month."""
    return cl.daylight_contrast(station_day_rows(spark, data_dir))


def interpolate_temperature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly air temperature with short gaps filled linearly."""
    return cl.interpolate_gaps(_deduped(spark, data_dir))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate temperature percentiles per station."""
    return cl.approx_quantiles(_deduped(spark, data_dir))


def approx_active_stations_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting stations per month with exact row counts."""
    return cl.approx_active_stations(Tables(spark, data_dir).hourly_readings)


def rainfall_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rain to expect once in a year and once in ten years, per station."""
    return water.return_levels(station_day_rows(spark, data_dir))


def soil_water_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soil water, runoff and shortage per station and day."""
    t = Tables(spark, data_dir)
    return water.soil_balance(water.daily_water(t.hourly_readings, t.requests))
