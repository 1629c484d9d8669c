"""Versioned lake tables and dimensional models on stock PySpark and Parquet."""

__version__ = "0.1.0"
