"""Change data capture (CDC) and event streaming jobs for PySpark."""

__version__ = "0.1.0"
