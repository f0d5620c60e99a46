"""Predefined queries over a data folder.

Each takes a SparkSession and the folder containing the input tables, and returns a DataFrame. Queries that run
a job also take ``out``, the output folder, which defaults to a new folder on shared storage.
"""
