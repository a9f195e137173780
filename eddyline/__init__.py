"""Event analytics for an online shop, written as PySpark batch and streaming jobs."""

__version__ = "0.1.0"
