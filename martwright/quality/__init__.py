"""Data quality checks for raw exports, staging tables and the built warehouse."""
