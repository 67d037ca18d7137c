"""Column expressions shared by the operators."""

from candela.functions.prices import (
    compact_date,
    compact_timestamp,
    day_start,
    numeric_or_null,
    session_close,
    signed_number,
    typical_price,
    unsigned_price,
)

__all__ = [
    "compact_date", "compact_timestamp", "day_start", "numeric_or_null",
    "session_close", "signed_number", "typical_price", "unsigned_price",
]
