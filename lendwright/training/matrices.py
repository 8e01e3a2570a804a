"""Feature matrices and fitted preprocessing statistics as tables, for experiments and external tools."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwright.datamart.features import CATEGORICAL_FEATURES, MODEL_FEATURES
from lendwright.datamart.layout import Datamart
from lendwright.functions.wide import without_whole_stage_codegen
from lendwright.operators.joins import splittable_join
from lendwright.operators.lineage import broadcast_if_small
from lendwright.runtime import run_in_parallel
from lendwright.scoring.formulas import input_value
from lendwright.scoring.models import LINEAR
from lendwright.sources.schemas import small_frame
from lendwright.training.preparation import (
    NumericStats,
    Preparation,
    fit_numeric_stats,
    index_categories,
)

NUMERIC_STATS_SCHEMA = dict(
    zip(
        NumericStats._fields,
        ("string", "string", "double", "bigint", "bigint", "double", "double"),
    )
)


def build_feature_matrix(
    df: DataFrame, passthrough_cols: Sequence[str], train_df: DataFrame, model_kind: str
) -> DataFrame:
    """Build the inputs for ``model_kind``, fitted on the materialized ``train_df``, rounding scaled values to six decimals.

    The one-hot encoding of a categorical feature F is sparse: ``F_no`` is the index of the active
    indicator, or 0 if there is none, and ``F_hot`` is its name. Both are looked up with a join, so
    cardinality is unlimited. For a linear model, remaining nulls in scaled features become 0, the scaled mean.
    """
    numeric_stats, categories = run_in_parallel(
        df.sparkSession,
        lambda: fit_numeric_stats(train_df),
        lambda: broadcast_if_small(index_categories(train_df)),
    )
    column_exprs = {name: name for name in Preparation.copied(model_kind)}
    for model_input in Preparation(numeric_stats, {}).inputs(model_kind):
        expr = _round_to_six_decimals(input_value(model_input))
        expr = f"coalesce({expr}, 0D)" if model_kind == LINEAR else expr
        column_exprs.setdefault(model_input.feature, f"{expr} as {model_input.feature}")
    # A struct join key is null-safe for the category. All features share one lookup table, so it is broadcast once.
    encoding_df = categories.selectExpr(
        "struct(feature, category)", "category_no", "column_name"
    )
    for feature in CATEGORICAL_FEATURES:
        df = df.withColumn(
            "_value", F.expr(f"struct('{feature}' as feature, {feature} as category)")
        )
        df = splittable_join(
            df,
            encoding_df.toDF("_value", f"{feature}_no", f"{feature}_hot"),
            ["_value"],
            "left",
        )
        column_exprs[feature] = f"{feature}_hot"
    index_exprs = (
        f"{without_whole_stage_codegen(f'coalesce({name}_no, 0)')} as {name}_no"
        for name in CATEGORICAL_FEATURES
    )
    return df.selectExpr(
        *passthrough_cols,
        *(column_exprs[name] for name in MODEL_FEATURES),
        *index_exprs,
    )


def store_numeric_stats(
    mart: Datamart, numeric_stats: Mapping[str, NumericStats]
) -> DataFrame:
    """Write the fitted imputation and scaling statistics to the datamart and read them back."""
    return mart.store(
        "training_number_fits",
        small_frame(mart.spark, numeric_stats.values(), NUMERIC_STATS_SCHEMA).coalesce(
            1
        ),
    )


def _round_to_six_decimals(expr: str) -> str:
    """Return rounding SQL, much faster than the string-based ``round``. The epsilon rounds ties away from zero."""
    return f"(rint({expr} * 1000000.0000000002D) / 1000000D + 0D)"
