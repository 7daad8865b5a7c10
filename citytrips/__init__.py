"""Data lake, warehouse, reports and price model for city taxi trips, built on PySpark."""

__version__ = "0.1.0"
