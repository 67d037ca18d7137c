"""Reading the stored tables and writing job output."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TABLES = ("ticks", "chart_responses", "listings", "position_updates", "watchlists",
          "strategy_params")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """One table of a table folder (``<root>/<name>.parquet``).

    Naming the columns up front keeps the parquet scan to those columns.
    """
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def write_parquet(df: DataFrame, path: str, partition_by=(), sort_by=()) -> None:
    """Write ``df`` to a new folder; fails rather than replace existing data.

    With partition columns, rows are first clustered by them so each
    partition folder is written by one task as one file.
    """
    if partition_by:
        df = df.repartition(*partition_by)
        if sort_by:
            df = df.sortWithinPartitions(*partition_by, *sort_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_parquet`` with an explicit schema, so
    partition values such as ``000123`` stay strings."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder in the shared work folder and read
    it back.

    Cuts the lineage for results read several times (the aligned frame, a
    trade log that is both exported and aggregated).  Unlike a reliable
    ``checkpoint()``, which computes the plan once for the action and again
    to write the files, the plan runs exactly once.
    """
    from candela.session import new_output_path
    path = new_output_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
