"""Loan portfolio reports, built from the ledger and its derived arrears.

Each report first aggregates to one row per loan and month, with partial aggregation before the shuffle.
Window partitions by loan therefore hold at most one row per month, however often the loan was reported.
"""
