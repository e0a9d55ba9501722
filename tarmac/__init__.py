"""tarmac: flight on-time analytics and delay modelling on Spark.

The package turns monthly on-time deliveries into a table of current flight
versions, summarises delays by carrier, airport, route and time, profiles
distributions and correlations, and prepares, tunes and scores regression
models of arrival delay. Every function takes and returns Spark DataFrames so
the data stays on the cluster.

Layout:

- ``sources``: raw CSV lines and files, parquet tables, incremental loading.
- ``functions``: column expressions (clock parsing, delay features, key hashes).
- ``operators``: DataFrame-to-DataFrame building blocks (versioning, counts,
  delay summaries, quantiles, profiling, distributions, sampling).
- ``modeling``: Spark ML feature assembly, cross-validation and tuning.
- ``streaming``: Structured Streaming jobs that keep current tables up to date.
- ``plans``: end-to-end jobs that read a data folder and return a result.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
