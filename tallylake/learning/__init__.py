"""Models trained on transactions, using Spark ML or aggregated counts."""
