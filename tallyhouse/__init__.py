"""Order analytics for online retail on Apache Spark: turns raw exports into reconciled metrics."""

__version__ = "0.1.0"
