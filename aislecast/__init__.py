"""Retail demand forecasting on Apache Spark: features, models, business rules and scoring."""

__version__ = "0.1.0"
