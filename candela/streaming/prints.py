"""A store of trade prints that writes each print once.

The feed delivers some prints again, minutes or days later.  The store keeps
the first delivery of every print, partitioned by trade date, and a
micro-batch is compared only with the dates it touches.  Neither streaming state nor a
watermark is involved, so no print comes too late to count.

A micro-batch lists and reads only the folders of its dates.  Once a date has gathered
MERGE_AFTER batches since it was last merged, its prints are written again as one, beside the batches.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.sources.ticks import TICK_COLUMNS, dedupe_ticks
from candela.streaming.keyed import BATCH_COL, SNAPSHOT_PREFIX, newest_complete, numbered_folders, subfolders

DATE_PREFIX = "trade_date="
#: Batches of one trade date that a reader may have to open.
MERGE_AFTER = 32


class PrintStore:
    """First deliveries of prints (``TICK_COLUMNS``) in a parquet folder."""

    def __init__(self, path: str):
        self.path = path

    def _merged_root(self, date: dt.date) -> str:
        return f"{self.path.rstrip('/')}_merged/{DATE_PREFIX}{date}"

    def _batches(self, spark: SparkSession, date: dt.date) -> list[tuple[int, str]]:
        return numbered_folders(spark, f"{self.path}/{DATE_PREFIX}{date}", f"{BATCH_COL}=")

    def _folders(self, spark: SparkSession, date: dt.date) -> list[str]:
        """What holds the prints of a date: its newest merged folder and the batches since."""
        merged = newest_complete(spark, self._merged_root(date))
        recent = [path for n, path in self._batches(spark, date) if merged is None or n > merged[0]]
        return recent if merged is None else [merged[1], *recent]

    def _read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        types = {"symbol": "string", "seq": "long", "price": "double", "size": "double", "side": "string"}
        schema = ", ".join(f"{c} {types.get(c, 'timestamp_ntz')}" for c in TICK_COLUMNS)
        rows = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
        return rows.withColumn("trade_date", F.to_date("ts"))

    def dates(self, spark: SparkSession) -> list[dt.date]:
        """Every date with prints."""
        return [dt.date.fromisoformat(name) for name in subfolders(spark, self.path, DATE_PREFIX)]

    def read(self, spark: SparkSession, dates: list[dt.date] | None = None) -> DataFrame:
        """The prints of ``dates`` (default: all), with their ``trade_date``."""
        dates = self.dates(spark) if dates is None else dates
        return self._read(spark, [folder for date in dates for folder in self._folders(spark, date)])

    def _merge(self, spark: SparkSession, date: dt.date, before: int) -> None:
        """Writes the prints of a date as one if many batches ahead of batch ``before`` hold them."""
        merged = newest_complete(spark, self._merged_root(date))
        upto = [n for n, _ in self._batches(spark, date) if n < before and (merged is None or n > merged[0])]
        if len(upto) >= MERGE_AFTER:
            recent = [path for n, path in self._batches(spark, date) if n in set(upto)]
            rows = self._read(spark, recent if merged is None else [merged[1], *recent]).drop("trade_date")
            rows.repartitionByRange("symbol", "seq").write.mode("errorifexists").parquet(
                f"{self._merged_root(date)}/{SNAPSHOT_PREFIX}{max(upto)}.{uuid.uuid4().hex}")

    def _write(self, prints: DataFrame, dates: list[dt.date], batch_id: int) -> DataFrame:
        """Stores ``prints`` and returns all that this batch has stored."""
        spark = prints.sparkSession
        prints.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("long")).write.mode("append").partitionBy(
            "trade_date", BATCH_COL).parquet(self.path)
        return self._read(spark, [path for date in dates for n, path in self._batches(spark, date) if n == batch_id])

    def _touched(self, deliveries: DataFrame, batch_id: int) -> list[dt.date]:
        """The trade dates of a batch, one value for each date, made ready for reading."""
        dates = [r[0] for r in deliveries.select(F.to_date("ts")).distinct().collect()]
        for date in dates:
            self._merge(deliveries.sparkSession, date, batch_id)
        return dates

    def add(self, deliveries: DataFrame, batch_id: int) -> DataFrame:
        """Stores the prints that are new and returns those of this batch.

        Prints stored by an earlier attempt at the same batch are not written again.
        """
        dates = self._touched(deliveries, batch_id)
        first = dedupe_ticks(deliveries).select(*TICK_COLUMNS, F.to_date("ts").alias("trade_date"))
        known = self.read(deliveries.sparkSession, dates).select("symbol", "seq")
        return self._write(first.join(known, ["symbol", "seq"], "left_anti"), dates, batch_id)


class DeliveryStore(PrintStore):
    """Every delivery of every print, for feeds whose files may come in any order."""

    def add(self, deliveries: DataFrame, batch_id: int) -> DataFrame:
        """Stores a batch and returns it.  A repeated attempt adds copies, which
        choosing the first delivery leaves out."""
        dates = self._touched(deliveries, batch_id)
        rows = deliveries.select(*TICK_COLUMNS, F.to_date("ts").alias("trade_date"))
        return self._write(rows.repartition("trade_date"), dates, batch_id)
