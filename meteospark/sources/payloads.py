"""Response bodies: decode with a declared schema, classify, and flatten to rows.

Bodies are decoded once with ``from_json`` against ``BODY_SCHEMA``; nothing is
inferred. A body that is not one complete JSON object lands in the corrupt
record column and is classified ``bad_json``. The flattening zips
each block's arrays and inlines them; an absent unused array is replaced by
NULLs first, so it never drops the body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteospark.schemas import DAILY_VARIABLES, HOURLY_VARIABLES, USED_HOURLY_VARIABLES

CORRUPT = "_corrupt_record"

HOURLY_BLOCK = T.StructType(
    [T.StructField("time", T.ArrayType(T.LongType()))]
    + [T.StructField(v, T.ArrayType(T.DoubleType())) for v in HOURLY_VARIABLES]
)
DAILY_BLOCK = T.StructType([
    T.StructField("time", T.ArrayType(T.LongType())),
    T.StructField("sunrise", T.ArrayType(T.LongType())),
    T.StructField("sunset", T.ArrayType(T.LongType())),
    T.StructField("daylight_duration", T.ArrayType(T.DoubleType())),
])
# The members of a response body the jobs read; other members are ignored.
BODY_SCHEMA = T.StructType([
    T.StructField("hourly", HOURLY_BLOCK),
    T.StructField("daily", DAILY_BLOCK),
    T.StructField(CORRUPT, T.StringType()),
])

# Payload statuses, in the order they are checked.
STATUSES = ("http_error", "bad_json", "no_hourly", "no_daily", "missing_array",
            "unequal_length", "repeated_day", "ok")

HOURLY_ARRAYS = ["time"] + HOURLY_VARIABLES
DAILY_ARRAYS = ["time"] + DAILY_VARIABLES


def decode(payloads: DataFrame) -> DataFrame:
    """Add ``doc``: the body decoded against ``BODY_SCHEMA`` (corrupt text kept aside)."""
    return payloads.withColumn(
        "doc", F.from_json("body", BODY_SCHEMA, {"columnNameOfCorruptRecord": CORRUPT}))


def _sizes(block: str, names: list[str]) -> list[Column]:
    return [F.size(F.col(f"doc.{block}.{n}")) for n in names]


def _all_present(block: str, names: list[str]) -> Column:
    present = [F.col(f"doc.{block}.{n}").isNotNull() for n in names]
    out = present[0]
    for p in present[1:]:
        out = out & p
    return out


def _length_range(block: str, names: list[str]) -> tuple[Column, Column]:
    """Least and greatest length among the arrays present (absent ones are ignored)."""
    lengths = [F.when(F.col(f"doc.{block}.{n}").isNotNull(), F.size(F.col(f"doc.{block}.{n}")))
               for n in names]
    return F.least(*lengths), F.greatest(*lengths)


def _one_value() -> Column:
    """Whether the body is one complete JSON value: from_json ignores what follows the first.

    As the only member of an array the body must count as one, and with another
    member after it as one of two; a stray ``]`` in it would end the array early.
    """
    alone, first = (F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit(end)))
                    for end in ("]", ",0]"))
    return F.coalesce((alone == 1) & (first == 2), F.lit(False))


def classify(decoded: DataFrame) -> DataFrame:
    """Add ``status`` (first defect or 'ok'), ``n_hours`` and ``n_days`` to decoded payloads."""
    bad_json = (F.col("doc").isNull() | F.col(f"doc.{CORRUPT}").isNotNull()
                | ~_one_value())
    h_min, h_max = _length_range("hourly", HOURLY_ARRAYS)
    d_min, d_max = _length_range("daily", DAILY_ARRAYS)
    d_time = F.col("doc.daily.time")
    status = (
        F.when(F.col("http_status") != 200, F.lit("http_error"))
        .when(bad_json, F.lit("bad_json"))
        .when(F.col("doc.hourly").isNull(), F.lit("no_hourly"))
        .when(F.col("doc.daily").isNull(), F.lit("no_daily"))
        .when(~(_all_present("hourly", ["time"] + USED_HOURLY_VARIABLES)
                & _all_present("daily", DAILY_ARRAYS)), F.lit("missing_array"))
        .when((h_min != h_max) | (d_min != d_max), F.lit("unequal_length"))
        .when(F.size(F.array_distinct(d_time)) < F.size(d_time), F.lit("repeated_day"))
        .otherwise(F.lit("ok"))
    )
    ok = F.col("status") == "ok"
    return (
        decoded.withColumn("status", status)
        .withColumn("n_hours", F.when(ok, F.size("doc.hourly.time")))
        .withColumn("n_days", F.when(ok, F.size("doc.daily.time")))
    )


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """One row per landed body with its status and, when usable, its hour and day counts."""
    return classify(decode(payloads)).select(
        "request_id", "station_id", "fetched_at", "status", "n_hours", "n_days")


def variable_inventory(payloads: DataFrame) -> DataFrame:
    """Which hourly arrays each decodable body lacks, and its array length range."""
    d = decode(payloads).filter(
        F.col("doc").isNotNull() & F.col(f"doc.{CORRUPT}").isNull()
        & _one_value() & F.col("doc.hourly").isNotNull())
    names = sorted(HOURLY_ARRAYS)
    missing = F.filter(
        F.array(*[F.when(F.col(f"doc.hourly.{n}").isNull(), F.lit(n)) for n in names]),
        lambda x: x.isNotNull())
    lo, hi = _length_range("hourly", HOURLY_ARRAYS)
    return d.select("request_id", "fetched_at", missing.alias("missing"),
                    lo.alias("min_length"), hi.alias("max_length"))


def usable_payloads(payloads: DataFrame) -> DataFrame:
    """Decoded bodies with status 'ok', one per distinct (request_id, body): its latest landing.

    Bodies are compared by their SHA-256. Repeated ones go before anything is
    decoded, and all of a request stay together, so choosing among them later
    needs no other shuffle.
    """
    latest = Window.partitionBy("request_id", "body_sha").orderBy(F.col("fetched_at").desc())
    distinct = (payloads.filter(F.col("http_status") == 200)
                .withColumn("body_sha", F.sha2("body", 256)).repartition("request_id")
                .withColumn("_landing", F.row_number().over(latest))
                .filter("_landing = 1").drop("_landing"))
    checked = classify(decode(distinct))
    # The filter must not be pushed below explode: it would parse each body once per test.
    return (checked.select(*distinct.columns, F.explode(F.array(F.struct(
        "doc", "status", "n_hours", "n_days"))).alias("_parsed"))
            .select(*distinct.columns, "_parsed.*").filter(F.col("status") == "ok"))


def latest_usable(parsed: DataFrame) -> DataFrame:
    """Per request, the usable body with the latest ``fetched_at``, from rows with a status."""
    w = Window.partitionBy("request_id").orderBy(F.col("fetched_at").desc(),
                                                  F.col("body_sha").desc())
    return (parsed.filter(F.col("status") == "ok").withColumn("_rank", F.row_number().over(w))
            .filter("_rank = 1").drop("_rank"))


def latest_usable_payload(payloads: DataFrame) -> DataFrame:
    """``latest_usable`` straight from landed bodies."""
    return latest_usable(usable_payloads(payloads))


def parsed_rows(payloads: DataFrame) -> DataFrame:
    """Every landing with its status, decoded if usable and with its raw body if not.

    Meant to be stored once, so that summaries and quarantine share one decoding.
    """
    ok = F.col("status") == "ok"
    return classify(decode(payloads)).select(
        "request_id", "station_id", "fetched_at", "http_status", "status",
        F.sha2("body", 256).alias("body_sha"), F.when(~ok, F.col("body")).alias("body"),
        F.when(ok, F.struct("doc.hourly", "doc.daily")).alias("doc"))


def _zip_rows(usable: DataFrame, block: str, names: list[str], types: dict) -> DataFrame:
    """One row per position of ``{block}.time``: the block's arrays zipped and inlined.

    An absent array becomes a same-length array of NULLs first, because
    ``arrays_zip`` would otherwise return NULL and drop the whole body.
    ``inline`` emits each position once without copying the arrays per row.
    """
    n = F.size(F.col(f"doc.{block}.time"))
    arrays = [F.coalesce(F.col(f"doc.{block}.{v}"),
                         F.array_repeat(F.lit(None).cast(types[v]), n)).alias(v)
              for v in ["time"] + names]
    return usable.select("request_id", "station_id", F.inline(F.arrays_zip(*arrays)))


def hourly_rows(usable: DataFrame) -> DataFrame:
    """One row per position of ``hourly.time`` with the eighteen variables, units unchanged."""
    types = {"time": "bigint", **{v: "double" for v in HOURLY_VARIABLES}}
    return _zip_rows(usable, "hourly", HOURLY_VARIABLES, types)


def daily_rows(usable: DataFrame) -> DataFrame:
    """One row per position of ``daily.time`` with sun times and daylight duration."""
    types = {"time": "bigint", "sunrise": "bigint", "sunset": "bigint",
             "daylight_duration": "double"}
    return _zip_rows(usable, "daily", DAILY_VARIABLES, types)


def payload_attempts(payloads: DataFrame) -> DataFrame:
    """Per request: attempts, usable attempts, first and last fetch and the last status."""
    parsed = parse_payloads(payloads)
    last = F.min(F.struct((-F.unix_micros("fetched_at")).alias("k"), F.col("status")))
    return parsed.groupBy("request_id").agg(
        F.count("*").alias("n_attempts"),
        F.count_if(F.col("status") == "ok").alias("n_ok"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        last["status"].alias("last_status"),
    )
