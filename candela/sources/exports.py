"""CSV export, one folder per symbol, and its exact read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {"header": "true", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def write_csv_by_symbol(df: DataFrame, path: str, order_by=("ts",)) -> None:
    """One folder per symbol (``symbol=<code>``) holding one CSV file with a
    header, rows in ``order_by`` order.  A symbol without rows gets no
    folder.  Each symbol's rows are written by one task."""
    (df.repartition("symbol").sortWithinPartitions("symbol", *order_by)
       .write.mode("errorifexists").options(**CSV_OPTIONS).partitionBy("symbol").csv(path))


def read_csv_by_symbol(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with an explicit schema (no type inference), so
    codes such as ``000123`` and ``000123_NX`` stay strings."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
            .select(*schema.fieldNames()))
