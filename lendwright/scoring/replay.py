"""Point-in-time replay of monthly scoring, using only the data available in each month.

Backfilled scores leak future data in two ways: outlier fences are fitted on all financials, and
click means include the months before loans that were booked later. Instead of building a feature
store per month, both are computed for all months at once and added alongside the final features.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwright.datamart.clickstream import (
    Activity,
    count_loan_starts,
    get_measure_columns,
)
from lendwright.datamart.features import (
    APPLICATION_KEYS,
    join_applications,
    with_click_features,
)
from lendwright.datamart.fences import OUTLIER_COUNT_COLUMNS, compute_fences_as_of
from lendwright.datamart.financials import (
    clean_financials,
    financial_features,
    parse_numbers,
)
from lendwright.functions.literals import double_literal, identifier
from lendwright.operators.joins import splittable_join
from lendwright.operators.lineage import materialize_as_parquet
from lendwright.periods import SCORING_MONTHS, date_filter
from lendwright.runtime import run_in_parallel
from lendwright.scoring.explanations import IS_FLIPPED, score_counterfactual
from lendwright.scoring.models import Model

# Sentinel as-of date that includes all data.
BACKFILL_AS_OF = date.max


def replay_scores(
    attributes_df: DataFrame,
    financials_df: DataFrame,
    ledger_df: DataFrame,
    activity: Activity,
    models: Sequence[Model],
    months: Sequence[date] = SCORING_MONTHS,
) -> DataFrame:
    """Return point-in-time and backfilled scores for each model and feature store row in ``months``.

    ``attributes_df`` is the gold table, while ``financials_df`` and ``ledger_df`` are raw data.
    """
    unfenced_df = financial_features(
        clean_financials(financials_df.filter(date_filter(months)), fences={})
    )
    applications_df, fences_by_date = run_in_parallel(
        ledger_df.sparkSession,
        lambda: materialize_as_parquet(
            join_applications(attributes_df.filter(date_filter(months)), unfenced_df),
            "applications",
        ),
        lambda: compute_fences_as_of(
            parse_numbers(financials_df), [*months, BACKFILL_AS_OF]
        ),
    )

    def nullify_outliers(name: str, as_of: str) -> str:
        upper_bounds = ", ".join(
            f"date'{day}', {double_literal(fences[name].upper)}"
            for day, fences in fences_by_date.items()
        )
        return f"if({name} between 0 and map({upper_bounds})[{as_of}], {name}, null)"

    clicks_df = materialize_as_parquet(
        _click_features_as_of(applications_df, ledger_df, activity), "clicks"
    )
    click_cols = [*get_measure_columns(clicks_df), "clickstream_days"]
    as_of_clicks_df = clicks_df.withColumnsRenamed(
        {"as_of": "snapshot_date"} | {name: f"as_of_{name}" for name in click_cols}
    )
    df = with_click_features(
        applications_df,
        clicks_df.filter(F.col("as_of") == BACKFILL_AS_OF).drop("as_of"),
    )
    df = splittable_join(df, as_of_clicks_df, APPLICATION_KEYS, "left").fillna(
        {"as_of_clickstream_days": 0}
    )
    df = df.withColumns(
        {
            f"as_of_{name}": F.expr(nullify_outliers(name, "snapshot_date"))
            for name in OUTLIER_COUNT_COLUMNS
        }
    )
    df = df.withColumns(
        {
            name: F.expr(nullify_outliers(name, f"date'{BACKFILL_AS_OF}'"))
            for name in OUTLIER_COUNT_COLUMNS
        }
    )

    overrides = {
        name: identifier(f"as_of_{name}")
        for name in [*click_cols, *OUTLIER_COUNT_COLUMNS]
    }
    overrides["has_clickstream"] = "int(as_of_clickstream_days > 0)"
    return score_counterfactual(
        df,
        models,
        [*APPLICATION_KEYS, "as_of_clickstream_days", "clickstream_days"],
        overrides,
    ).selectExpr(
        *APPLICATION_KEYS,
        "model_name",
        "changed_score as as_of_score",
        "score as backfill_score",
        "as_of_clickstream_days as as_of_click_days",
        "clickstream_days as backfill_click_days",
        f"{IS_FLIPPED} as is_flipped",
    )


def _click_features_as_of(
    applications_df: DataFrame, ledger_df: DataFrame, activity: Activity
) -> DataFrame:
    """Compute each applicant's click features as of each application date and ``BACKFILL_AS_OF`` in one pass."""
    loans_df = ledger_df.groupBy("loan_id", "loan_start_date").agg(
        F.min("snapshot_date").alias("known_from")
    )
    as_of_dates_df = applications_df.selectExpr(
        "customer_id", f"explode(array(snapshot_date, date'{BACKFILL_AS_OF}')) as as_of"
    )
    known_starts_df = (
        count_loan_starts(loans_df, "known_from")
        .join(as_of_dates_df.distinct(), "customer_id")
        .filter("known_from <= as_of")
    )
    grouped_starts = known_starts_df.groupBy(
        "customer_id", "as_of", F.least("last_month", "as_of").alias("last_month")
    )
    return activity.weighted_means(
        grouped_starts.agg(F.sum("loans").alias("loans")), ["customer_id", "as_of"]
    )
