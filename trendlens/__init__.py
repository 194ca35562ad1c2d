"""Analytics on daily snapshots of trending videos, built on PySpark."""

__version__ = "0.1.0"
