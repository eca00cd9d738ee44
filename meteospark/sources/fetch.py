"""Fetching forecasts on the cluster: one call per valid request, bodies landed as rows.

``fetch_payloads`` runs the calls inside ``mapInPandas`` on the executors; the
number of partitions caps how many calls run at once. The transport is an
argument, so the same job runs against the live service, a proxy or a test
double. Task retries may repeat a call, which is why the bodies are landed
once and every later job reads the landed table, never the service.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.operators.requests import decimal_text
from meteospark.schemas import CALL_PARAMETERS, PAYLOADS_SCHEMA

# The forecast endpoint the parameters are built for.
FORECAST_URL = "https://api.open-meteo.com/v1/forecast"

Transport = Callable[[dict[str, str]], tuple[int, str]]


def http_transport(url: str = FORECAST_URL, timeout: float = 30.0, retries: int = 3,
                   backoff: float = 2.0) -> Transport:
    """A GET transport with a timeout and bounded retries on 429 and 5xx answers."""

    def call(params: dict[str, str]) -> tuple[int, str]:
        query = urllib.parse.urlencode(params)
        status, body = 0, ""
        for attempt in range(retries):
            try:
                with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as resp:
                    return resp.status, resp.read().decode("utf-8")
            except urllib.error.HTTPError as err:
                status, body = err.code, err.read().decode("utf-8", "replace")
                if status != 429 and status < 500:
                    return status, body
            except (urllib.error.URLError, TimeoutError) as err:
                status, body = 599, str(err)
            time.sleep(backoff * (attempt + 1))
        return status, body

    return call


def fetch_payloads(params: DataFrame, transport: Transport, parallelism: int = 8) -> DataFrame:
    """Call the service once per row of ``build_request_params`` output.

    Returns rows shaped like the landed ``payloads`` table (request_id,
    station_id, fetched_at, http_status, body). Land them with a write before
    use: re-reading the DataFrame would call the service again.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rid, sid, p in zip(pdf["request_id"], pdf["station_id"], pdf["params"]):
                status, body = transport(dict(p))
                out.append((rid, sid, dt.datetime.now(dt.timezone.utc), status, body))
            yield pd.DataFrame(out, columns=PAYLOADS_SCHEMA.fieldNames())

    return (params.select("request_id", "station_id", "params")
            .repartition(parallelism, "request_id")
            .mapInPandas(run, PAYLOADS_SCHEMA))


def replay_payloads(params: DataFrame, recordings: DataFrame) -> DataFrame:
    """Answer the calls of ``build_request_params`` output from recorded responses.

    A call gets the latest recording made with the same parameters (ties: the
    greater ``recording_id``); one that was never recorded gets no row. Bodies
    are joined last, by recording, so only those asked for are shuffled.
    """
    call = [decimal_text(F.col(p)).alias(p) if p in ("latitude", "longitude") else F.col(p)
            for p in CALL_PARAMETERS]
    latest = recordings.select(*call, "recorded_at", "recording_id").groupBy(*CALL_PARAMETERS).agg(
        F.max(F.struct("recorded_at", "recording_id"))["recording_id"].alias("recording_id"))
    asked = params.select("request_id", "station_id",
                          *[F.col("params")[p].alias(p) for p in CALL_PARAMETERS])
    return (asked.join(latest, CALL_PARAMETERS).select("request_id", "station_id", "recording_id")
            .join(recordings.select("recording_id", F.col("recorded_at").alias("fetched_at"),
                                    "http_status", "body"), "recording_id")
            .select(*PAYLOADS_SCHEMA.fieldNames()))
