"""Feature sets, end-to-end jobs over a table folder, and reference SQL
used by the tests."""
