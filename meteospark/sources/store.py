"""The daily store: a Parquet table whose upserts rewrite only the months they touch.

Rows lie in data folders, each with one sub-folder a month. A version of the
table is a small commit file that names the data folder of every month. An
upsert writes the touched months to a new data folder and then renames one new
commit file into place: that rename is the commit. Readers follow the newest
commit file, so a run that fails or is stopped changes nothing that they see,
and running it again ends with the same store. Earlier versions stay readable
until the cluster's own clean-up takes them.

A commit also carries notes, such as how far a run has read its input, so that
rows and notes are always of the same run. One writer at a time is assumed. On a
cluster with a transactional table format the same upsert is a ``MERGE``.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteospark.schemas import STORE_SCHEMA

STORE_KEYS = ["station_id", "date"]
_MONTH = "month"


class DuplicateKeyError(ValueError):
    """A batch holds a NULL or repeated key and may not be applied."""


class MonthlyStore:
    """A table under ``root`` with one row per ``keys``.

    ``date`` is a SQL expression over the keys for the date by whose month rows
    are stored. Without it all rows are one part, which suits small tables only.
    """

    def __init__(self, spark: SparkSession, root: str, schema=STORE_SCHEMA,
                 keys: list[str] | None = None, date: str | None = "date"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = keys or STORE_KEYS
        self.month = f"date_format({date}, 'yyyy-MM')" if date else "'all'"

    # -- commit files -----------------------------------------------------------------
    def _path(self, name: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        return ([s.getPath().getName() for s in self._fs().listStatus(path)]
                if self._fs().exists(path) else [])

    def _fs(self):
        return self._path("commits").getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration())

    def current_version(self) -> int | None:
        return max((int(n[:-5]) for n in self._names("commits") if n.endswith(".json")),
                   default=None)

    def _commit(self) -> dict:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        stream = self._fs().open(self._path(f"commits/{version:06d}.json"))
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(
                stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text)

    def _put_commit(self, folders: dict[str, str], notes: dict) -> int:
        version = (self.current_version() or 0) + 1
        draft = self._path(f"drafts/{uuid.uuid4().hex}")
        stream = self._fs().create(draft, False)
        stream.write(bytearray(json.dumps({"months": folders, "notes": notes}), "utf-8"))
        stream.close()
        self._fs().mkdirs(self._path("commits"))
        final = self._path(f"commits/{version:06d}.json")
        if self._fs().exists(final) or not self._fs().rename(draft, final):
            raise RuntimeError(f"another writer committed version {version} of {self.root}")
        return version

    # -- table operations -----------------------------------------------------------
    def exists(self) -> bool:
        return self.current_version() is not None

    def notes(self) -> dict:
        """What the runs so far have noted beside their rows."""
        return self._commit()["notes"]

    def _read(self, folders: dict[str, str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.root}/{folder}/{_MONTH}={month}" for month, folder in folders.items()]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self, months: set[str] | None = None) -> DataFrame:
        """All rows, or those of some months (``yyyy-MM``)."""
        folders = self._commit()["months"]
        return self._read({m: f for m, f in folders.items() if months is None or m in months})

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write ``rows`` to a new data folder; the folder of each month that has rows."""
        folder = f"data-{uuid.uuid4().hex}"
        (rows.select(*self.schema.fieldNames(), F.expr(self.month).alias(_MONTH))
         .repartitionByRange(_MONTH, *self.keys)
         .write.partitionBy(_MONTH).parquet(f"{self.root}/{folder}"))
        return {name.split("=", 1)[1]: folder for name in self._names(folder)
                if name.startswith(f"{_MONTH}=")}

    def create_if_absent(self, initial: DataFrame | None = None) -> None:
        """Create the store, empty or holding ``initial``, unless it already exists."""
        if not self.exists():
            self._put_commit({} if initial is None else self._write(initial), {})

    def upsert(self, batch: DataFrame, remove: DataFrame | None = None,
               notes: dict | None = None) -> int:
        """Insert new keys and replace existing rows whole; one commit.

        Keys in ``remove`` go unless the batch has them. ``notes`` are added to
        those of the commit before. A batch with a NULL or repeated key is
        refused before anything is written. Applying a batch twice equals once.
        Both frames are read more than once: hand over stored ones.
        """
        keys = batch.select(*self.keys)
        touched = set(check_batch_keys(batch, self.keys, self.month))
        if remove is not None:
            touched |= {r[0] for r in remove.select(F.expr(self.month)).distinct().collect()}
            keys = keys.unionByName(remove.select(*self.keys))
        commit = self._commit()
        kept = {m: f for m, f in commit["months"].items() if m not in touched}
        old = {m: f for m, f in commit["months"].items() if m in touched}
        new = {}
        if touched:
            new = self._write(self._read(old).join(keys, self.keys, "left_anti").unionByName(
                batch.select(*self.schema.fieldNames())))
        return self._put_commit(kept | new, commit["notes"] | (notes or {}))


def check_batch_keys(batch: DataFrame, keys: list[str], month: str) -> list[str]:
    """The months of a batch; ``DuplicateKeyError`` if a key column is NULL or a key repeats."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    stats = batch.groupBy(*keys).agg(F.count("*").alias("n")).agg(
        F.coalesce(F.max("n"), F.lit(0)).alias("max_n"),
        F.count_if(any_null).alias("null_keys"),
        F.collect_set(F.expr(month)).alias("months")).first()
    if stats["null_keys"]:
        raise DuplicateKeyError(f"batch has a NULL key in {keys}")
    if stats["max_n"] > 1:
        raise DuplicateKeyError(f"batch repeats a key of {keys}")
    return stats["months"]
