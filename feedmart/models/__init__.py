"""Models learned over all rows with Spark ML, each judged on rows that it has not seen."""
