"""Schemas, the lender's extracts and the Parquet tables that jobs write."""
