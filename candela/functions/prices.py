"""Parsing of the broker's strings and small price formulas.

All functions return ``Column`` expressions, so they run inside whole-stage
code generation and never raise on bad input under ANSI mode: a value that
does not parse becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: digits with an optional fraction.  Exponents,
# "NaN" and "Infinity" are not prices.
_DECIMAL = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Market session in exchange wall-clock time.
SESSION_OPEN = "09:00"
SESSION_CLOSE = "15:30"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numeric_or_null(text) -> Column:
    """Read a decimal string as a double; anything else gives NULL."""
    text = _col(text)
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def unsigned_price(text) -> Column:
    """Broker price string as an unsigned double.

    The broker prefixes prices with ``+`` or ``-`` to say whether they rose or
    fell against the previous close; the sign never makes a price negative.
    Every ``+`` and ``-`` is removed before the rest is read as a number, so
    ``"-70100"`` and ``"+70100"`` both give 70100.0.
    """
    return numeric_or_null(F.translate(_col(text), "+-", ""))


def signed_number(text) -> Column:
    """Decimal string with an optional leading sign as a double, else NULL."""
    text = _col(text)
    body = F.regexp_replace(text, r"^[+-]", "")
    value = numeric_or_null(body)
    return F.when(text.startswith("-"), -value).otherwise(value)


def compact_timestamp(text) -> Column:
    """``yyyyMMddHHmmss`` as a zone-less timestamp; NULL unless exactly 14
    digits forming a real date and time."""
    text = _col(text)

    def part(start, length):
        return F.substring(text, start, length).try_cast("int")

    made = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2),
                                    part(9, 2), part(11, 2), part(13, 2))
    return F.when(text.rlike(r"^[0-9]{14}$"), made)


def compact_date(text) -> Column:
    """``yyyyMMdd`` as midnight of that date (zone-less timestamp); NULL unless
    exactly 8 digits forming a real date."""
    text = _col(text)
    made = F.try_make_timestamp_ntz(
        F.substring(text, 1, 4).try_cast("int"), F.substring(text, 5, 2).try_cast("int"),
        F.substring(text, 7, 2).try_cast("int"), F.lit(0), F.lit(0), F.lit(0))
    return F.when(text.rlike(r"^[0-9]{8}$"), made)


def day_start(ts) -> Column:
    """Midnight of the timestamp's date, as a zone-less timestamp."""
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def session_close(ts) -> Column:
    """15:30 on the timestamp's date: the end of the last bar of a day."""
    return day_start(ts) + F.expr(f"INTERVAL '{SESSION_CLOSE}' HOUR TO MINUTE")


def session_open(ts) -> Column:
    """09:00 on the timestamp's date: the start of the first bar of a day."""
    return day_start(ts) + F.expr(f"INTERVAL '{SESSION_OPEN}' HOUR TO MINUTE")


def minutes(n) -> Column:
    """A day-time interval of ``n`` minutes (``n`` a column or an int)."""
    return F.make_dt_interval(F.lit(0), F.lit(0), n if isinstance(n, Column) else F.lit(int(n)))


def typical_price(high="high", low="low", close="close") -> Column:
    """(high + low + close) / 3."""
    return (_col(high) + _col(low) + _col(close)) / 3.0
