"""Jobs over landed response bodies: classification, flattening and the payload summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteospark.operators import requests as rq
from meteospark.operators import summary as sm
from meteospark.schemas import SUMMARY_VALUE_COLUMNS
from meteospark.session import fresh_folder, store_once
from meteospark.sources import fetch
from meteospark.sources import payloads as pl
from meteospark.sources.tables import Tables


def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed body classified as usable or by its first defect."""
    return pl.parse_payloads(Tables(spark, data_dir).payloads)


def payload_hourly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rows of every usable body, each distinct body once."""
    return pl.hourly_rows(pl.usable_payloads(Tables(spark, data_dir).payloads))


def payload_daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sun rows of every usable body, each distinct body once."""
    return pl.daily_rows(pl.usable_payloads(Tables(spark, data_dir).payloads))


def payload_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch attempts per request and how the last one ended."""
    return pl.payload_attempts(Tables(spark, data_dir).payloads)


def payload_variable_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absent hourly arrays and array length range of every decodable body."""
    return pl.variable_inventory(Tables(spark, data_dir).payloads)


def chosen_payload_summary(requests: DataFrame, chosen: DataFrame) -> DataFrame:
    """Summary rows per request and UTC day from one decoded body a request.

    Keeps ``submitted_at`` so the rows can be merged per station.
    """
    return sm.request_day_summary(pl.hourly_rows(chosen), pl.daily_rows(chosen),
                                  rq.valid_requests(requests), "utc")


def payload_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 39-column daily summary computed straight from decoded bodies."""
    t = Tables(spark, data_dir)
    return chosen_payload_summary(t.requests, pl.latest_usable_payload(t.payloads)).select(
        *sm.SERIES_KEYS, "date", *SUMMARY_VALUE_COLUMNS)


def requests_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid fetch orders that still wait for a usable answer: the input of the next fetch."""
    t = Tables(spark, data_dir)
    return rq.requests_to_refetch(t.requests, pl.payload_attempts(t.payloads), t.hourly_readings,
                                  t.daily_sun)


def fetch_forecast_payloads(spark: SparkSession, data_dir: str,
                            transport: fetch.Transport | None = None) -> DataFrame:
    """Land one raw response per valid fetch order and return the landed rows.

    With a ``transport`` the executors call the service; without one the answers
    come from the ``recorded_responses`` table.
    """
    t = Tables(spark, data_dir)
    params = rq.build_request_params(t.requests)
    answers = (fetch.fetch_payloads(params, transport) if transport
               else fetch.replay_payloads(params, t.recorded_responses))
    return store_once(spark, answers, fresh_folder(spark, "fetched_payloads"))
