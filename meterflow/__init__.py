"""Usage billing on Spark: flatten nested request logs and attribute billable operations."""

__version__ = "0.1.0"
