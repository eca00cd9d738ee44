"""Store upserts: whole-row replacement, refusal of bad batches, restart safety."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from meteospark.schemas import STORE_SCHEMA
from meteospark.sources.store import DuplicateKeyError, MonthlyStore


def _rows(spark, items):
    """(station_id, date, avg_temperature_2m_24h) rows widened to the store schema."""
    base = spark.createDataFrame(items, "station_id bigint, date date, v double")
    cols = [F.col("station_id"), F.col("date")]
    for f in STORE_SCHEMA.fields[2:]:
        value = F.col("v") if f.name == "avg_temperature_2m_24h" else F.lit(None)
        cols.append(value.cast(f.dataType).alias(f.name))
    return base.select(*cols)


def _state(store):
    return sorted((r["station_id"], str(r["date"]), r["avg_temperature_2m_24h"])
                  for r in store.read().collect())


D = dt.date


@pytest.fixture
def store(spark):
    root = tempfile.mkdtemp(prefix="store-test-")
    s = MonthlyStore(spark, f"{root}/weather")
    s.create_if_absent(_rows(spark, [(0, D(2025, 7, 1), 1.0), (0, D(2025, 7, 2), 2.0),
                                     (1, D(2025, 7, 2), 4.0)]))
    return s


def test_upsert_replaces_whole_rows_and_keeps_others(spark, store):
    store.upsert(_rows(spark, [(0, D(2025, 7, 2), None), (0, D(2025, 7, 3), 3.0)]))
    expected = [(0, "2025-07-01", 1.0), (0, "2025-07-02", None), (0, "2025-07-03", 3.0),
                (1, "2025-07-02", 4.0)]
    assert _state(store) == expected
    store.upsert(_rows(spark, [(0, D(2025, 7, 2), None), (0, D(2025, 7, 3), 3.0)]))
    assert _state(store) == expected


@pytest.mark.parametrize("bad", [
    [(0, D(2025, 7, 3), 3.0), (0, D(2025, 7, 3), 5.0)],
    [(0, None, 3.0)],
    [(None, D(2025, 7, 3), 3.0)],
])
def test_bad_batch_is_refused_and_store_unchanged(spark, store, bad):
    before = _state(store)
    with pytest.raises(DuplicateKeyError):
        store.upsert(_rows(spark, bad))
    assert _state(store) == before


def test_stopped_upsert_changes_nothing(spark, store, monkeypatch):
    before, version = _state(store), store.current_version()
    with monkeypatch.context() as m:
        m.setattr(store, "_put_commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.upsert(_rows(spark, [(2, D(2025, 7, 9), 7.0)]))
    assert (_state(store), store.current_version()) == (before, version)
    store.upsert(_rows(spark, [(2, D(2025, 7, 9), 7.0)]))
    assert _state(store) == sorted(before + [(2, "2025-07-09", 7.0)])


def test_upsert_writes_only_the_touched_months(spark, store):
    store.upsert(_rows(spark, [(0, D(2025, 8, 1), 8.0)]), notes={"seen": 1})
    july = store._commit()["months"]["2025-07"]
    store.upsert(_rows(spark, [(1, D(2025, 8, 2), 9.0)]),
                 remove=_rows(spark, [(0, D(2025, 8, 1), None), (7, D(2025, 9, 1), None)]))
    assert store._commit()["months"]["2025-07"] == july
    assert sorted(store._commit()["months"]) == ["2025-07", "2025-08"]
    assert _state(store)[-1] == (1, "2025-08-02", 9.0) and len(_state(store)) == 4
    assert store.notes() == {"seen": 1}


def test_create_if_absent_keeps_existing(spark, store):
    before = _state(store)
    store.create_if_absent(_rows(spark, [(5, D(2025, 1, 1), 1.0)]))
    assert _state(store) == before
