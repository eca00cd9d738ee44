"""Streaming jobs: keep the daily store, latest conditions, rain alerts and rain events current,
and ingest response bodies as they land."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteospark.functions import times
from meteospark.operators import readings as rd
from meteospark.operators import requests as rq
from meteospark.operators import store as st
from meteospark.operators import summary as sm
from meteospark.schemas import DAILY_SUN_SCHEMA, HOURLY_READINGS_SCHEMA, PAYLOADS_SCHEMA
from meteospark.session import fresh_folder, store_once
from meteospark.sources import payloads as pl
from meteospark.sources.store import MonthlyStore


def _stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def _run(query_builder, checkpoint: str, available_now: bool):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def readings_to_store(spark: SparkSession, hourly_landing: str, daily_landing: str,
                      requests: DataFrame, store: MonthlyStore, checkpoint: str,
                      initial: DataFrame | None = None, files_per_batch: int = 1,
                      available_now: bool = True):
    """Keep the daily store current while hourly and daily rows land.

    A micro-batch touches the station-days of its hourly rows, and all days in
    the periods of the requests its daily rows belong to: a repeated date rejects
    a whole request. Without daily rows, only the hours of touched days are read.
    Those days are recomputed from everything landed so far and replaced in one commit. A day without a summary gets its row of ``initial``
    (what the store held before the stream) back, or goes. Late rows simply
    touch their days again, so none is dropped.
    """
    valid = rq.valid_requests(requests)
    landed = [_stream(spark, path, schema, files_per_batch).select(
        "request_id", "station_id", "time", F.lit(kind).alias("kind"))
        for path, schema, kind in ((hourly_landing, HOURLY_READINGS_SCHEMA, "hour"),
                                   (daily_landing, DAILY_SUN_SCHEMA, "day"))]
    station_day = ["station_id", times.utc_date("time").alias("date")]

    def apply(batch: DataFrame, batch_id: int) -> None:
        run_dir = fresh_folder(spark, "readings_to_store")
        hourly = spark.read.schema(HOURLY_READINGS_SCHEMA).parquet(hourly_landing)
        # All daily rows: a repeated date anywhere in a request rejects the whole request.
        daily = spark.read.schema(DAILY_SUN_SCHEMA).parquet(daily_landing)
        resent = valid.join(batch.filter("kind = 'day'").select("request_id").distinct(), "request_id",
                            "left_semi")
        first, last = resent.agg(F.min(F.unix_date("period_start")), F.max(F.unix_date("period_end"))).first()
        touched = batch.filter("kind = 'hour'").select(*station_day)
        if first is not None:
            near = hourly.filter(F.col("time").between(first * 86400, last * 86400 + 86399))
            touched = touched.unionByName(near.join(resent, "request_id", "left_semi").select(*station_day))
        days = store_once(spark, touched.distinct(), f"{run_dir}/days")
        lo, hi = days.agg(F.min(F.unix_date("date")), F.max(F.unix_date("date"))).first()
        if lo is None:
            return
        hourly = hourly.filter(F.col("time").between(lo * 86400, hi * 86400 + 86399))
        rows = store_once(spark, st.summary_to_store_rows(
            sm.station_daily_summary(hourly, daily, valid, only_days=days)), f"{run_dir}/rows")
        store.create_if_absent(initial)
        if initial is not None:
            bare = days.join(rows, st.STORE_KEYS, "left_anti")
            rows = rows.unionByName(initial.join(bare, st.STORE_KEYS, "left_semi"))
        store.upsert(rows, remove=days)

    return _run(landed[0].unionByName(landed[1]).writeStream.foreachBatch(apply), checkpoint,
                available_now)


# What a user of the latest conditions reads; the view also holds the hour of each measure.
LATEST_COLUMNS = ["station_id", "latest_time", *rd.CONDITIONS]

LATEST_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()), T.StructField("latest_time", T.LongType()),
    *[T.StructField(n, T.DoubleType()) for n in rd.CONDITIONS],
    *[T.StructField(f"{n}_time", T.LongType()) for n in rd.CONDITIONS],
])


def _held_hours(view: DataFrame) -> DataFrame:
    """The rows of a view as hours: one for the latest hour, and one for each known measure."""
    def hour(time: str, measure: str | None) -> Column:
        return F.struct(F.col(time).alias("time"), *[
            (F.col(n) if n == measure else F.lit(None).cast("double")).alias(n) for n in rd.CONDITIONS])

    hours = F.array(hour("latest_time", None), *[hour(f"{n}_time", n) for n in rd.CONDITIONS])
    return view.select("station_id", F.explode(hours).alias("hour")).select(
        "station_id", "hour.*").filter("time IS NOT NULL")


def latest_conditions(spark: SparkSession, hourly_landing: str, requests: DataFrame,
                      view: MonthlyStore, checkpoint: str, files_per_batch: int = 1,
                      available_now: bool = True):
    """Maintain each station's latest known conditions as readings land.

    Streaming state keeps the authoritative reading of every station-hour, as a
    revision may be of any age; on a cluster, use the RocksDB state store. A micro-batch
    merges the hours it revised with the view. Landed history is read only for stations where a revision took
    away the value that the view held, so that an older one counts again.
    """
    best = F.max(F.struct("submitted_at", "request_id", "landed_at", *rd.conditions())).alias("best")
    hours = (_stream(spark, hourly_landing, HOURLY_READINGS_SCHEMA, files_per_batch)
             .join(requests.select("request_id", "submitted_at"), "request_id", "left")
             .groupBy("station_id", "time").agg(best)
             .select("station_id", "time", *[f"best.{n}" for n in rd.CONDITIONS]))

    def apply(batch: DataFrame, batch_id: int) -> None:
        run_dir = fresh_folder(spark, "latest_conditions")
        view.create_if_absent()
        revised = store_once(spark, batch, f"{run_dir}/revised")
        held = view.read().join(revised.select("station_id").distinct(), "station_id", "left_semi")
        kept = _held_hours(held).join(revised, ["station_id", "time"], "left_anti")
        before = held.select("station_id", *[F.col(f"{n}_time").alias(f"{n}_before") for n in rd.CONDITIONS])
        went_back = " OR ".join(f"{n}_before > coalesce({n}_time, {n}_before - 1)" for n in rd.CONDITIONS)
        merged = rd.latest_conditions(kept.unionByName(revised))
        checked = store_once(spark, merged.join(before, "station_id", "left").select(
            *merged.columns, F.coalesce(F.expr(went_back), F.lit(False)).alias("went_back")), f"{run_dir}/latest")
        latest = checked.filter("NOT went_back").drop("went_back")
        lost = checked.filter("went_back").select("station_id")
        if not lost.isEmpty():
            landed = spark.read.schema(HOURLY_READINGS_SCHEMA).parquet(hourly_landing).join(
                lost, "station_id", "left_semi")
            again = rd.latest_conditions(rd.dedupe_hourly(landed, requests).select(
                "station_id", "time", *rd.conditions()))
            latest = store_once(spark, latest.unionByName(again), f"{run_dir}/again")
        view.upsert(latest)

    return _run(hours.writeStream.outputMode("update").foreachBatch(apply), checkpoint, available_now)


# The date of an alert, for a store of alerts by month.
ALERT_DATE = "date_from_unix_date(cast(floor(time / 86400) as int))"

ALERT_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()), T.StructField("time", T.LongType()),
    T.StructField("max_rain_mm", T.DoubleType()),
    T.StructField("first_landed_at", T.TimestampType()),
])


def heavy_rain_alerts(spark: SparkSession, hourly_landing: str, alerts: MonthlyStore,
                      checkpoint: str, threshold_inch: float = 0.3, files_per_batch: int = 1,
                      available_now: bool = True):
    """Raise one alert per station-hour with heavy rain as soon as such a row lands.

    Later rows of an alerted hour only update its maximum and first landing
    (max and min, so a replayed batch changes nothing); the key is never
    alerted twice.
    """
    stream = _stream(spark, hourly_landing, HOURLY_READINGS_SCHEMA, files_per_batch)

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = rd.heavy_rain_hours(batch, threshold_inch)
        alerts.create_if_absent()
        known = alerts.read().join(fresh.select("station_id", "time"), ["station_id", "time"],
                                   "left_semi")
        merged = known.unionByName(fresh).groupBy("station_id", "time").agg(
            F.max("max_rain_mm").alias("max_rain_mm"),
            F.min("first_landed_at").alias("first_landed_at"))
        alerts.upsert(store_once(spark, merged, fresh_folder(spark, "rain_alerts")))

    return _run(stream.writeStream.foreachBatch(apply), checkpoint, available_now)


# Wet hours of one event are at most this far apart.
EVENT_GAP = 6 * 3600

WET_HOUR_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()), T.StructField("time", T.LongType()),
    T.StructField("rain_mm", T.DoubleType()),
])

EVENT_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()), T.StructField("event_start", T.LongType()),
    T.StructField("event_end", T.LongType()), T.StructField("wet_hours", T.IntegerType()),
    T.StructField("total_mm", T.DoubleType()), T.StructField("peak_mm", T.DoubleType()),
])
EVENT_DATE = "date_from_unix_date(cast(floor(event_start / 86400) as int))"


def rain_event_stores(spark: SparkSession, root: str) -> tuple[MonthlyStore, MonthlyStore]:
    """The stores of wet hours and of rain events under ``root``."""
    return (MonthlyStore(spark, f"{root}/wet_hours", WET_HOUR_SCHEMA, ["station_id", "time"], ALERT_DATE),
            MonthlyStore(spark, f"{root}/events", EVENT_SCHEMA, ["station_id", "event_start"], EVENT_DATE))


def rain_events(spark: SparkSession, hourly_landing: str, wet_hours: MonthlyStore, events: MonthlyStore,
                checkpoint: str, files_per_batch: int = 1, available_now: bool = True):
    """Join each station's wet hours into rain events while readings land.

    An hour's rain is the greatest among its readings. A micro-batch takes the
    events that its wet hours touch apart and puts them together again with the new
    hours: late ones may lengthen an event or join two. Only the months of these
    events are read. Hours are stored before events, and both steps end alike when
    they are repeated, so a restart neither loses nor doubles an event.
    """
    stream = _stream(spark, hourly_landing, HOURLY_READINGS_SCHEMA, files_per_batch)
    hour = ["station_id", "time"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        run_dir = fresh_folder(spark, "rain_events")
        wet_hours.create_if_absent()
        events.create_if_absent()
        fresh = store_once(spark, rd.wet_hours(batch), f"{run_dir}/fresh")
        if fresh.isEmpty():
            return
        near = F.col("time").between(F.col("event_start") - EVENT_GAP, F.col("event_end") + EVENT_GAP)
        touched = store_once(spark, events.read().join(fresh.select(*hour), "station_id").filter(near)
                             .select("station_id", "event_start", "event_end").distinct(), f"{run_dir}/touched")
        # Steps shorter than any month reach all months of an event.
        spans = touched.select(F.explode(F.concat(F.sequence("event_start", "event_end", F.lit(20 * 86400)),
                                                  F.array("event_end"))).alias("time"))
        months = {r[0] for r in fresh.select("time").unionByName(spans).select(
            F.expr(wet_hours.month)).distinct().collect()}
        known = wet_hours.read(months)
        merged = store_once(spark, known.join(fresh, hour, "left_semi").unionByName(fresh).groupBy(*hour).agg(
            F.max("rain_mm").alias("rain_mm")), f"{run_dir}/merged")
        inside = F.col("time").between(F.col("event_start"), F.col("event_end"))
        others = (known.join(touched, "station_id").filter(inside).select(*WET_HOUR_SCHEMA.fieldNames())
                  .join(merged, hour, "left_anti"))
        rebuilt = store_once(spark, rd.rain_events(merged.unionByName(others), EVENT_GAP), f"{run_dir}/events")
        wet_hours.upsert(merged)
        events.upsert(rebuilt, remove=touched)

    return _run(stream.writeStream.foreachBatch(apply), checkpoint, available_now)


def payload_ingest(spark: SparkSession, payload_landing: str, out_root: str, checkpoint: str,
                   files_per_batch: int = 1, available_now: bool = True):
    """Decode bodies as they land: hourly rows of usable bodies are appended to
    ``{out_root}/readings``, defective bodies to ``{out_root}/quarantine`` with status.

    A body landed again for the same request is dropped by streaming state;
    landings with and without status 200 count apart, so a failure hides no answer.
    A micro-batch is decoded once and stored. It writes its own ``batch_id=`` folder
    with overwrite, so a replay after a restart neither loses nor repeats rows.
    """
    landed = (_stream(spark, payload_landing, PAYLOADS_SCHEMA, files_per_batch)
              .withColumn("body_sha", F.sha2("body", 256))
              .withColumn("answered", F.col("http_status") == 200)
              .dropDuplicates(["request_id", "body_sha", "answered"]))
    classified = pl.classify(pl.decode(landed))

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = store_once(spark, batch, fresh_folder(spark, "payload_ingest"))
        usable = batch.filter(F.col("status") == "ok")
        pl.hourly_rows(usable).write.mode("overwrite").parquet(
            f"{out_root}/readings/batch_id={batch_id}")
        (batch.filter(F.col("status") != "ok")
         .select("request_id", "station_id", "fetched_at", "http_status", "status", "body")
         .write.mode("overwrite").parquet(f"{out_root}/quarantine/batch_id={batch_id}"))

    return _run(classified.writeStream.foreachBatch(apply), checkpoint, available_now)
