"""Tenure analytics on Spark.

Turns wide biographical exports and saved HTML tables into typed tables,
counts who was serving, who started and who left in each period, summarises
confirmation waits with exact quantiles, and exports flat or nested results.
Every operation is a function from DataFrames to DataFrames; the jobs in
:mod:`tenureflow.jobs` compose them over a folder of input tables.
"""

__all__ = ["jobs"]
