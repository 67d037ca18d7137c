"""Readers and writers of the stored tables: chart responses, the trade feed,
positions, watchlists, parquet and CSV output."""
