"""Analytics for advertising auction logs, on Apache Spark."""

__version__ = "0.2.0"
