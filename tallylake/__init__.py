"""A bank's data lake on Spark: validated loads, curated tables, reports, streams and models."""

__version__ = "0.1.0"
