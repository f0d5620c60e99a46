"""Batch job entry points. Each takes DataFrames as input and writes to the run's output directory."""
