"""Warehouse models, each defined as a pure function of its input tables."""
