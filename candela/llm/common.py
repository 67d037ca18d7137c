"""Helpers that several corpus operators share."""

from __future__ import annotations

import string
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.session import new_output_path
from candela.sources.tables import read_table

#: The ASCII white space characters: blank, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\x0c\r"


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The id and text of every document of a table folder."""
    return read_table(spark, root, "documents", ["doc_id", "text"])


#: Where ``stage`` has written the tables that it returned.
_places: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stage(spark: SparkSession, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Work that several later steps read is done once, and a lost executor
    costs only the tasks that were running on it.
    """
    path = new_output_path(spark, f"llm/{name}")
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    staged = spark.read.schema(df.schema).parquet(path)
    _places[staged] = path
    return staged


def _file(spark: SparkSession, path: str):
    """A path and the file system that it is on."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def discard(*staged: DataFrame) -> None:
    """Removes tables that ``stage`` has written in this run and nothing reads any more."""
    for df in staged:
        path, files = _file(df.sparkSession, _places.pop(df))
        files.delete(path, True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the write of the table in the folder ``path`` has finished."""
    path, files = _file(spark, f"{path}/_SUCCESS")
    return files.exists(path)


def lower_ascii(text: Column) -> Column:
    """``text`` with only A-Z in lower case.

    Where a text is pure ASCII (as many bytes as characters) the much
    faster ``lower`` does the same.
    """
    plain = F.octet_length(text) == F.char_length(text)
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(plain, F.lower(text)).otherwise(folded)


def bound_once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, also where ``use``
    refers to it inside a lambda over many array elements."""
    return F.transform(F.array(value), use)[0]
