"""An e-commerce data warehouse on Spark: quality checks on raw exports, staging, data marts and analytics."""

__version__ = "0.1.0"
