"""Order analytics on Spark: from a raw e-commerce export to a warehouse, reports, streams and models."""

__version__ = "0.1.0"
