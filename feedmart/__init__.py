"""feedmart: a Spark-native warehouse for snapshots of forum posts, news headlines and coin prices.

Fetched feed responses are flattened into landed raw records, modelled as a star schema of four
dimensions and three facts, loaded into partitioned warehouse tables, audited, and reported on.
Everything runs as Spark DataFrame, SQL and Structured Streaming plans.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
