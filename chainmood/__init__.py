"""Sentiment, regime and volatility analytics for option quotes, built on PySpark."""

__version__ = "0.1.0"
