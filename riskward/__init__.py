"""Surgical risk scoring on Spark: request ingestion, recoding, models, explanations and drift monitoring."""

__version__ = "0.1.0"
