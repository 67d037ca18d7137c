"""DataFrame operators: bars, indicators, the recursive scan, as-of join,
signals, trades, reports, screens and data-quality statistics."""
