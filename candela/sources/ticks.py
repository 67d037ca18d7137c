"""The raw trade feed: one row per delivery of a trade print.

A print is identified by (symbol, seq).  The feed delivers some prints more
than once: exact copies, and re-sends that arrive later with a new
``received_at``.  The first delivery is the one that counts.

Deduplication shuffles by (symbol, seq).  That key is spread evenly even
when one symbol carries a third of the feed, so the heaviest symbol is split
over all tasks instead of landing in one.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TICK_COLUMNS = ("symbol", "seq", "ts", "price", "size", "side", "received_at")


def delivery_order(columns=TICK_COLUMNS) -> F.Column:
    """Order of deliveries of one print: earliest ``received_at`` first.

    Deliveries received at the same instant should be identical; when they
    are not, the one with fewer missing values wins, then the smallest
    values, so the choice never depends on partitioning.
    """
    rest = [c for c in ("ts", "price", "size", "side") if c in columns]
    return F.struct(F.col("received_at"), *[F.col(c).isNull() for c in rest], *[F.col(c) for c in rest])


def dedupe_ticks(ticks: DataFrame, columns=TICK_COLUMNS) -> DataFrame:
    """One row per (symbol, seq) from its earliest delivery, plus
    ``dup_count``, the number of raw rows of that print.

    Values are copied unchanged, NULLs and zero prices included.
    """
    values = [c for c in columns if c not in ("symbol", "seq")]
    first = F.min(delivery_order(columns))  # it has all values
    # Shuffled first: values that need a sort are then sorted once, not on both sides of the shuffle.
    # By seq first, which tells prints apart at once; a symbol has very many of them.
    return (ticks.repartition("symbol", "seq").groupBy("seq", "symbol")
            .agg(first.alias("v"), F.count(F.lit(1)).alias("dup_count"))
            .select("symbol", "seq", *[F.col(f"v.{c}").alias(c) for c in values], "dup_count"))


def print_order() -> Column:
    """The order of prints by (ts, seq) as one number.

    Aggregations that choose by a number keep their state in a hash table; with a
    struct they would have to sort all prints.
    """
    micros = F.unix_micros(F.col("ts").cast("timestamp")).cast("decimal(20,0)")
    seq = F.coalesce(F.col("seq").cast("long"), F.lit(-(1 << 63)))
    return (micros * F.lit(Decimal(1 << 64)) + seq).cast("decimal(38,0)")


def minute_of_day(ts="ts") -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.hour(ts) * 60 + F.minute(ts)


# Session in minutes after midnight: prints from 09:00 up to, not including, 15:30.
SESSION_START_MIN = 9 * 60
SESSION_END_MIN = 15 * 60 + 30


def in_session(ts="ts") -> Column:
    m = minute_of_day(ts)
    return (m >= SESSION_START_MIN) & (m < SESSION_END_MIN)


def valid_print() -> Column:
    """A print that can make a bar: positive price and size."""
    return (F.col("price") > 0) & (F.col("size") > 0)


def session_prints(ticks: DataFrame) -> DataFrame:
    """Deduplicated prints with a valid price and size inside the session."""
    prints = dedupe_ticks(ticks, ("symbol", "seq", "ts", "price", "size", "received_at"))
    return prints.where(valid_print() & in_session("ts"))
