"""Batch jobs that read an export and write persistent tables."""
