"""Readers for exports and inbox files, and storage for tables and load state."""
