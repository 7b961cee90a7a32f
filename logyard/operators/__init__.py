"""Reusable DataFrame operators: joins, aggregates, windows, calendars,
reshaping and sketches. Each takes and returns lazy DataFrames."""
