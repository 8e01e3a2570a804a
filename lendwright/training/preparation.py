"""Fit the imputation, scaling and one-hot encoding that turn features into model inputs."""

import itertools
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lendwright.datamart.clickstream import CLICK_MEANS
from lendwright.datamart.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    get_extra_features,
)
from lendwright.functions.literals import text_literal
from lendwright.operators.columns import melt
from lendwright.operators.numbering import number_rows
from lendwright.operators.quantiles import medians
from lendwright.runtime import run_in_parallel
from lendwright.scoring.formulas import is_indicator
from lendwright.scoring.models import TREES, Input

# Imputation strategy per feature. Click means are computed over customers with clickstream data.
MEAN_IMPUTED_FEATURES = (
    "age",
    "num_bank_accounts",
    "num_credit_card",
    "num_of_loan",
    "num_of_delayed_payment",
)
MEDIAN_IMPUTED_FEATURES = (
    "interest_rate",
    "delay_from_due_date",
    "num_credit_inquiries",
    "monthly_balance",
)
IMPUTATION_METHODS = (
    dict.fromkeys(MEAN_IMPUTED_FEATURES, "mean")
    | dict.fromkeys(MEDIAN_IMPUTED_FEATURES, "median")
    | dict.fromkeys(CLICK_MEANS, "click_mean")
)

UNSCALED_FEATURES = ("has_clickstream", "snapshot_month", "snapshot_quarter")
SCALED_FEATURES = tuple(
    name for name in NUMERIC_FEATURES if name not in UNSCALED_FEATURES
)


class NumericStats(NamedTuple):
    """Fitted statistics for a numeric feature. Value count, center and spread are computed after imputation."""

    feature: str
    fill_method: str | None
    fill_value: float | None = None
    missing_rows: int = 0
    value_count: int = 0
    center: float | None = None
    spread: float | None = None


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing state, no larger than what the model itself will store.

    Holds the statistics of the scaled features, each categorical feature's sorted categories with
    their row counts, and the extra numeric features (``further``), which are neither imputed nor scaled.
    """

    numbers: dict[str, NumericStats]
    categories: dict[str, dict[str | None, int]]
    further: tuple[str, ...] = ()

    @staticmethod
    def copied(model_kind: str) -> tuple[str, ...]:
        """Return the standard passthrough features. For trees these include click means, whose nulls are informative."""
        return UNSCALED_FEATURES + (CLICK_MEANS if model_kind == TREES else ())

    @property
    def indicator_counts(self) -> list[int]:
        return [max(len(categories) - 1, 0) for categories in self.categories.values()]

    def inputs(self, model_kind: str) -> tuple[Input, ...]:
        """Return the numeric inputs followed by one-hot indicators, dropping each feature's first category."""
        inputs = []
        for feature in (*NUMERIC_FEATURES, *self.further):
            if feature in self.numbers and feature not in self.copied(model_kind):
                stats = self.numbers[feature]
                inputs.append(
                    Input(
                        len(inputs),
                        feature,
                        None,
                        stats.fill_value,
                        stats.center,
                        stats.spread,
                    )
                )
            else:
                inputs.append(Input(len(inputs), feature))
        for feature, categories in self.categories.items():
            for category in list(categories)[1:]:
                inputs.append(Input(len(inputs), feature, category))
        return tuple(inputs)


def fit_preparation(
    df: DataFrame, extra_features: Sequence[str] | None = None
) -> Preparation:
    """Fit preprocessing on all rows of ``df``. It is scanned several times, so materialize it first.

    ``extra_features`` defaults to the extra features present in ``df``.
    """

    def resolve_extra_features() -> tuple[str, ...]:
        return (
            get_extra_features(df) if extra_features is None else tuple(extra_features)
        )

    return Preparation(
        *run_in_parallel(
            df.sparkSession,
            lambda: fit_numeric_stats(df),
            lambda: _collect_category_counts(df),
            resolve_extra_features,
        )
    )


def category_indices(inputs: Sequence[Input]) -> list[int]:
    """Return each input's 1-based category index, or 0 if it is not a one-hot indicator."""
    counters = defaultdict(lambda: itertools.count(1))
    return [
        next(counters[model_input.feature]) if is_indicator(model_input) else 0
        for model_input in inputs
    ]


def fit_numeric_stats(df: DataFrame) -> dict[str, NumericStats]:
    """Fit imputation and scaling together, deriving the post-imputation mean and variance from the counts."""
    long_df = melt(df, ["has_clickstream"], SCALED_FEATURES)
    moments_df = long_df.groupBy("feature").agg(
        F.expr("count(value) as present"),
        F.expr("count(*) - count(value) as missing"),
        F.expr("min(value) as low"),
        F.expr("max(value) as high"),
        F.expr("avg(value) as mean"),
        F.expr("avg(if(has_clickstream = 1, value, null)) as click_mean"),
        F.expr("var_pop(value) as variance"),
    )
    moment_rows, feature_medians = run_in_parallel(
        df.sparkSession,
        moments_df.collect,
        lambda: dict(
            medians(melt(df, [], MEDIAN_IMPUTED_FEATURES), ["feature"]).collect()
        ),
    )
    stats = {
        row.feature: _stats_after_imputation(row, feature_medians.get(row.feature))
        for row in moment_rows
    }
    return {
        name: stats.get(name, NumericStats(name, IMPUTATION_METHODS.get(name)))
        for name in SCALED_FEATURES
    }


def category_counts(df: DataFrame) -> DataFrame:
    """Count the rows for each value of each categorical feature, including null."""
    long_df = melt(df, [], CATEGORICAL_FEATURES, "string")
    return long_df.groupBy("feature", F.col("value").alias("category")).agg(
        F.expr("count(*) as fit_rows")
    )


def index_categories(df: DataFrame) -> DataFrame:
    """Build a one-hot lookup table of any cardinality, indexing categories from 0 in sorted order, nulls last."""
    numbered = number_rows(
        category_counts(df), ["feature"], ["category is null", "category"]
    )
    offsets_sql = ", ".join(
        f"{text_literal(feature)}, {span.start}L"
        for (feature,), span in numbered.spans.items()
    )
    return numbered.rows.selectExpr(
        "feature",
        f"int(position - cast(map({offsets_sql}) as map<string, bigint>)[feature]) as category_no",
        "category",
        "if(category_no = 0, null, concat(feature, '_', coalesce(category, 'None'))) as column_name",
        "fit_rows",
    )


def _collect_category_counts(df: DataFrame) -> dict[str, dict[str | None, int]]:
    count_rows = sorted(
        category_counts(df).collect(),
        key=lambda row: (row.category is None, row.category or ""),
    )
    return {
        name: {row.category: row.fit_rows for row in count_rows if row.feature == name}
        for name in CATEGORICAL_FEATURES
    }


def _stats_after_imputation(moments: Row, median: float | None) -> NumericStats:
    method = IMPUTATION_METHODS.get(moments.feature)
    if not moments.present:
        return NumericStats(moments.feature, method, None, moments.missing)
    is_constant = moments.low == moments.high
    fill_value = {
        "mean": moments.mean,
        "median": median,
        "click_mean": moments.click_mean,
    }.get(method)
    if fill_value is not None and is_constant:
        fill_value = moments.low

    imputed_count, delta = (
        (0, 0.0) if fill_value is None else (moments.missing, fill_value - moments.mean)
    )
    value_count = moments.present + imputed_count
    imputed_fraction = imputed_count / value_count
    mean = moments.low if is_constant else moments.mean + imputed_fraction * delta
    stddev = (
        1.0
        if is_constant
        else math.sqrt(
            (1 - imputed_fraction) * (moments.variance + imputed_fraction * delta**2)
        )
    )
    return NumericStats(
        moments.feature,
        method,
        fill_value,
        moments.missing,
        value_count,
        mean,
        stddev or 1.0,
    )
