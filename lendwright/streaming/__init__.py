"""Structured Streaming versions of the monthly jobs.

Each job takes streaming DataFrames and a datamart, stores its checkpoint in that datamart, and
returns the started query. No watermark is used, because corrections arrive months late and must
still be applied. A restarted job resumes from its checkpoint without losing or duplicating rows.
"""
