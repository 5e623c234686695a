"""Flight-fare collection, loading and analysis on Apache Spark."""

__version__ = "0.1.0"
