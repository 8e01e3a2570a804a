"""Loan transitions between arrears bands, and portfolio projections based on them."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwright.functions.loans import ARREARS_BANDS, arrears_band
from lendwright.sources.schemas import small_frame

PROJECTION_SCHEMA = {"months_ahead": "int", "band": "int", "expected_loans": "double"}


def band_transitions(arrears_df: DataFrame) -> DataFrame:
    """Return each loan's worst band per month, with the next month's as ``to_band`` (null if not reported)."""
    bands_df = arrears_df.groupBy("loan_id", "snapshot_date").agg(
        F.max(arrears_band()).alias("from_band")
    )
    loan_window = Window.partitionBy("loan_id").orderBy("snapshot_date")
    has_next_month = F.lead("snapshot_date").over(loan_window) == F.add_months(
        "snapshot_date", 1
    )
    return bands_df.withColumn(
        "to_band", F.when(has_next_month, F.lead("from_band").over(loan_window))
    )


def monthly_roll_rates(arrears_df: DataFrame) -> DataFrame:
    """Compute, per month and band, the fraction of loans that are in each band one month later."""
    transitions_df = band_transitions(arrears_df).filter("to_band is not null")
    counts_df = transitions_df.groupBy("snapshot_date", "from_band", "to_band").agg(
        F.expr("count(*) as loans")
    )
    return counts_df.withColumn(
        "roll_rate",
        F.expr("loans / sum(loans) over (partition by snapshot_date, from_band)"),
    )


def project_bands(
    arrears_df: DataFrame, start: date, horizon_months: int = 12
) -> DataFrame:
    """Project expected loan counts per band from ``start``, using a Markov chain fitted on all earlier transitions.

    A band with no observed outgoing transitions is treated as an absorbing state.
    """
    transitions_df = band_transitions(
        arrears_df.filter(F.col("snapshot_date") <= start)
    )
    counts_df = transitions_df.groupBy(
        (F.col("snapshot_date") == start).alias("at_start"), "from_band", "to_band"
    ).count()
    initial_counts = np.zeros(ARREARS_BANDS)
    transition_counts = np.zeros((ARREARS_BANDS, ARREARS_BANDS))
    for at_start, from_band, to_band, loan_count in counts_df.collect():
        if at_start:
            initial_counts[from_band] += loan_count
        elif to_band is not None:
            transition_counts[from_band, to_band] = loan_count
    row_totals = transition_counts.sum(axis=1, keepdims=True)
    transition_matrix = np.divide(
        transition_counts, row_totals, out=np.eye(ARREARS_BANDS), where=row_totals > 0
    )
    projection_rows = (
        (months_ahead, band, expected_loans)
        for months_ahead in range(horizon_months + 1)
        for band, expected_loans in enumerate(
            initial_counts @ np.linalg.matrix_power(transition_matrix, months_ahead)
        )
    )
    return small_frame(arrears_df.sparkSession, projection_rows, PROJECTION_SCHEMA)
