"""Operations on daily summaries bound for the store: batch checks, previews and reconciliation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteospark.functions import times
from meteospark.schemas import SUMMARY_DOUBLE_COLUMNS, SUMMARY_VALUE_COLUMNS, SUN_TIME_COLUMNS
from meteospark.sources.store import STORE_KEYS


def summary_to_store_rows(summary: DataFrame) -> DataFrame:
    """Summary rows as store rows: key, 36 doubles and sun times as UTC instants."""
    return summary.select(
        *STORE_KEYS, *SUMMARY_DOUBLE_COLUMNS,
        *[times.parse_iso_utc(F.col(c)).alias(c) for c in SUN_TIME_COLUMNS])


def batch_status(batches: DataFrame) -> DataFrame:
    """Per batch: row count, 'null_key' / 'repeated_key' / 'ok', latest export time."""
    per_key = batches.groupBy("batch_id", *STORE_KEYS).agg(
        F.count("*").alias("n"), F.max("exported_at").alias("exported_at"))
    null_key = F.col("station_id").isNull() | F.col("date").isNull()
    agg = per_key.groupBy("batch_id").agg(
        F.sum("n").alias("n_rows"),
        F.count_if(null_key).alias("_nulls"),
        F.count_if(~null_key & (F.col("n") > 1)).alias("_repeats"),
        F.max("exported_at").alias("exported_at"))
    status = (F.when(F.col("_nulls") > 0, F.lit("null_key"))
              .when(F.col("_repeats") > 0, F.lit("repeated_key")).otherwise(F.lit("ok")))
    return agg.select("batch_id", "n_rows", status.alias("status"), "exported_at")


def accepted_batch_rows(batches: DataFrame) -> DataFrame:
    """Rows of batches with status 'ok', sun times parsed to instants, ``batch_id`` kept."""
    ok = batch_status(batches).filter(F.col("status") == "ok").select("batch_id")
    return batches.join(ok, "batch_id", "left_semi").select(
        "batch_id", *STORE_KEYS, *SUMMARY_DOUBLE_COLUMNS,
        *[times.parse_iso_utc(F.col(c)).alias(c) for c in SUN_TIME_COLUMNS])


def latest_batch_rows(accepted: DataFrame) -> DataFrame:
    """Applying batches in ascending ``batch_id`` leaves, per key, the last batch's row."""
    order = Window.partitionBy(*STORE_KEYS).orderBy(F.col("batch_id").desc())
    return (accepted.withColumn("_rank", F.row_number().over(order)).filter("_rank = 1")
            .drop("_rank", "batch_id"))


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def _double_differs(a: Column, b: Column, rel: float) -> Column:
    scale = F.greatest(F.abs(a), F.abs(b))
    both = a.isNotNull() & b.isNotNull()
    return (F.when(both, F.abs(a - b) > F.lit(rel) * scale)
            .otherwise(a.isNull() != b.isNull()))


def _count_different(a: str, b: str, columns: list[str], differs: Callable[[Column, Column], Column]) -> Column:
    """In how many of ``columns``, all of one type, the rows ``a`` and ``b`` (prefixes) differ."""
    sides = [F.array(*[F.col(f"{side}{c}") for c in columns]) for side in (a, b)]
    return F.size(F.filter(F.zip_with(*sides, differs), lambda different: different))


def upsert_preview(store: DataFrame, batches: DataFrame) -> DataFrame:
    """For each accepted batch row: 'insert', 'update' or 'unchanged' against the state
    left by the store and the earlier batches, with the number of changed columns."""
    accepted = accepted_batch_rows(batches)
    touched = accepted.select(*STORE_KEYS).distinct()
    stored = store.join(touched, STORE_KEYS, "left_semi").select(F.lit(None).cast("long").alias("batch_id"), *STORE_KEYS,
                          *SUMMARY_VALUE_COLUMNS)
    both = stored.unionByName(accepted.select("batch_id", *STORE_KEYS, *SUMMARY_VALUE_COLUMNS))
    order = Window.partitionBy(*STORE_KEYS).orderBy(F.col("batch_id").asc_nulls_first())
    prev = F.lag(F.struct(F.lit(True).alias("_present"),
                          *[F.col(c) for c in SUMMARY_VALUE_COLUMNS])).over(order)
    rows = both.withColumn("_prev", prev).filter(F.col("batch_id").isNotNull())
    n_changed = sum(_count_different("", "_prev.", columns, _differs)
                    for columns in (SUMMARY_DOUBLE_COLUMNS, SUN_TIME_COLUMNS))
    present = F.col("_prev._present").isNotNull()
    return rows.select(
        "batch_id", *STORE_KEYS,
        F.when(~present, F.lit("insert")).when(n_changed == 0, F.lit("unchanged"))
        .otherwise(F.lit("update")).alias("action"),
        F.when(present, n_changed).otherwise(F.lit(0)).cast("int").alias("n_changed"))


def version_history(store: DataFrame, batches: DataFrame) -> DataFrame:
    """Every version of each station-day while the accepted batches are applied in order.

    A row that equals the version before it (NULL equals NULL, NaN equals NaN)
    starts none. ``from_batch_id`` is NULL for a stored row and ``to_batch_id``
    for the version still in force.
    """
    columns = [*STORE_KEYS, *SUMMARY_VALUE_COLUMNS]
    rows = store.select(F.lit(None).cast("long").alias("from_batch_id"), *columns).unionByName(
        accepted_batch_rows(batches).select(F.col("batch_id").alias("from_batch_id"), *columns))
    order = Window.partitionBy(*STORE_KEYS).orderBy(F.col("from_batch_id").asc_nulls_first())
    values = F.struct(*SUMMARY_VALUE_COLUMNS)
    return (
        rows.withColumn("_same", values.eqNullSafe(F.lag(values).over(order)))
        .filter(~F.col("_same"))
        .select(*STORE_KEYS, F.row_number().over(order).alias("version"), "from_batch_id",
                F.lead("from_batch_id").over(order).alias("to_batch_id"), *SUMMARY_VALUE_COLUMNS)
    )


def reconcile(store: DataFrame, recomputed: DataFrame, rel: float = 1e-9) -> DataFrame:
    """Keys only in the store, only recomputed, or present in both with differing columns."""
    s = store.select(*STORE_KEYS, F.lit(True).alias("_s"),
                     *[F.col(c).alias(f"s_{c}") for c in SUMMARY_VALUE_COLUMNS])
    r = recomputed.select(*STORE_KEYS, F.lit(True).alias("_r"),
                          *[F.col(c).alias(f"r_{c}") for c in SUMMARY_VALUE_COLUMNS])
    j = s.join(r, STORE_KEYS, "full")
    n = (_count_different("s_", "r_", SUMMARY_DOUBLE_COLUMNS, lambda a, b: _double_differs(a, b, rel))
         + _count_different("s_", "r_", SUN_TIME_COLUMNS, _differs))
    status = (F.when(F.col("_r").isNull(), F.lit("only_store"))
              .when(F.col("_s").isNull(), F.lit("only_recomputed"))
              .when(n > 0, F.lit("different")))
    return (j.withColumn("status", status).filter(F.col("status").isNotNull())
            .select(*STORE_KEYS, "status",
                    F.when(F.col("status") == "different", n).cast("int").alias("n_diff_columns")))


def coverage_gaps(store: DataFrame) -> DataFrame:
    """Runs of dates missing between each station's first and last stored day."""
    order = Window.partitionBy("station_id").orderBy("date")
    days = store.select("station_id", "date").distinct()
    return (days.withColumn("_prev", F.lag("date").over(order))
            .filter(F.datediff("date", "_prev") > 1)
            .select("station_id", F.date_add("_prev", 1).alias("gap_start"),
                    (F.datediff("date", "_prev") - 1).cast("int").alias("gap_days")))
