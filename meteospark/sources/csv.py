"""CSV export of daily summaries: a folder of files with one header line each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {"header": "true", "nullValue": "", "emptyValue": "", "dateFormat": "yyyy-MM-dd"}


def write_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df`` as CSV; with ``order_by`` files in name order are sorted.

    A global sort range-partitions the rows, and part files are numbered in
    partition order, so reading files by name gives the sorted sequence
    without funnelling the export through one task.
    """
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
