"""Transformation rules, storage layout and build stages for the bronze, silver and gold tables."""
