"""candela: price-series analytics on Spark.

Turns raw trade prints and saved broker chart responses into OHLCV bars,
computes technical indicators over every symbol at once, aligns timeframes
with an as-of join, screens symbols and replays trading rules into signals,
trades and profit reports.  Every operator is a DataFrame transformation;
recurrences that Spark has no built-in for (EMA, Supertrend, position
accounting) run per series inside ``applyInPandas``.

Packages:

* ``candela.functions``  column expressions (price and time parsing).
* ``candela.sources``    readers and writers of the stored tables.
* ``candela.operators``  bars, indicators, joins, signals, trades, reports.
* ``candela.plans``      feature sets and end-to-end jobs over a table folder.
* ``candela.streaming``  Structured Streaming versions of the live jobs.
"""

SERIES_KEYS = ("symbol", "timeframe")
