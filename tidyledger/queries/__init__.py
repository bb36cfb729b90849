"""Built-in jobs and reports. Each takes a SparkSession and a data directory and returns a DataFrame.

The directory contains the tables listed in `tidyledger.sources.tables`. Queries that write output accept an
`output_dir`, which defaults to a scratch directory that exists for the lifetime of the application.
"""
