"""Spark jobs for market basket analysis, recommendations, sentiment analysis and text mining."""

__version__ = "0.1.0"
