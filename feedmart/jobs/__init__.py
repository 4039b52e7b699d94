"""Runnable jobs. Each takes a ``SparkSession`` and the folder holding the feed tables
(``<name>.parquet``), and returns its result as a DataFrame. Jobs that write take an output
folder too, defaulting to a new folder under the session's shared checkpoint folder."""
