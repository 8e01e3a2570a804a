"""Model explanations and the estimated impact of a clickstream outage on scores."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwright.datamart.clickstream import get_measure_columns
from lendwright.datamart.features import (
    APPLICATION_KEYS,
    MODEL_FEATURES,
    with_calendar_features,
)
from lendwright.functions.literals import text_at, text_literal
from lendwright.functions.metrics import DECISION_THRESHOLD
from lendwright.functions.wide import double_array_expr
from lendwright.scoring.ensembles import Ensemble
from lendwright.scoring.formulas import contribution, feature_contributions
from lendwright.scoring.models import LINEAR, Model
from lendwright.scoring.predict import (
    default_probability,
    map_model_batches,
    explode_by_model,
    prepare_for_scoring,
    score_array,
)
from lendwright.sources.schemas import PREDICTIONS, small_frame

REASONS_SCHEMA = PREDICTIONS | {
    "reason_no": "int",
    "feature": "string",
    "category": "string",
    "contribution": "double",
}

IS_FLIPPED = (
    f"(score >= {DECISION_THRESHOLD}D) != (changed_score >= {DECISION_THRESHOLD}D)"
)


def reason_codes(
    features_df: DataFrame, models: Sequence[Model], top_n: int = 3
) -> DataFrame:
    """Return the top risk-increasing inputs for each application flagged by a linear model."""

    def compute_batch_reasons(df: DataFrame, model_batch: Sequence[Model]) -> DataFrame:
        return reduce(
            DataFrame.unionByName,
            (_top_reasons(df, model, top_n) for model in model_batch),
        )

    linear_models = [model for model in models if model.model_kind == LINEAR]
    return (
        map_model_batches(features_df, linear_models, compute_batch_reasons)
        if linear_models
        else small_frame(features_df.sparkSession, [], REASONS_SCHEMA)
    )


def get_model_features(models: Sequence[Model]) -> list[str]:
    """Return the standard features, followed by any additional features the models use."""
    return list(
        dict.fromkeys(
            [
                *MODEL_FEATURES,
                *(item.feature for model in models for item in model.inputs),
            ]
        )
    )


def score_with_effects(
    features_df: DataFrame,
    model: Model,
    keep_cols: Sequence[str],
    features: Sequence[str],
) -> DataFrame:
    """Return predictions with an ``effects`` array of per-feature contributions to the log-odds."""
    return prepare_for_scoring(features_df).select(
        *keep_cols,
        F.lit(model.model_name).alias("model_name"),
        default_probability(model).alias("model_predictions"),
        _feature_effects(model, features).alias("effects"),
    )


def explode_effects(
    effects_df: DataFrame, keep_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Explode ``effects`` into one row per ``feature`` with its ``effect``."""
    exploded_df = effects_df.selectExpr(
        *keep_cols, "posexplode(effects) as (place, effect)"
    )
    return exploded_df.selectExpr(
        *keep_cols, f"{text_at('place', features)} as feature", "effect"
    )


def score_counterfactual(
    df: DataFrame,
    models: Sequence[Model],
    keep_cols: Sequence[str],
    overrides: Mapping[str, str],
) -> DataFrame:
    """Return ``score`` per row and model, plus ``changed_score`` with features overridden by SQL expressions."""
    override_cols = {name: f"_changed_{name}" for name in overrides}

    def with_overridden_inputs(model: Model) -> Model:
        inputs = tuple(
            item._replace(feature=override_cols.get(item.feature, item.feature))
            for item in model.inputs
        )
        return replace(model, inputs=inputs)

    def score_batch(features_df: DataFrame, model_batch: Sequence[Model]) -> DataFrame:
        changed_scores = score_array(list(map(with_overridden_inputs, model_batch)))
        scores_df = prepare_for_scoring(features_df).select(
            *keep_cols,
            score_array(model_batch).alias("score"),
            changed_scores.alias("changed_score"),
        )
        return explode_by_model(
            scores_df, model_batch, keep_cols, "score", "changed_score"
        )

    return map_model_batches(
        df.withColumns(
            {override_cols[name]: F.expr(overrides[name]) for name in overrides}
        ),
        models,
        score_batch,
    )


def outage_impact(features_df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Measure score changes and flipped decisions per model and date if clickstream history is lost."""
    outage_overrides = dict.fromkeys(get_measure_columns(features_df), "double(null)")
    outage_overrides |= {"clickstream_days": "0L", "has_clickstream": "0"}
    by_month = score_counterfactual(
        features_df, models, ["snapshot_date"], outage_overrides
    ).groupBy("model_name", "snapshot_date")
    return by_month.agg(
        F.expr("count(*) as scored_rows"),
        F.expr("avg(score) as mean_score"),
        F.expr("avg(changed_score) as outage_mean_score"),
        F.expr("avg(abs(double(score) - changed_score)) as mean_abs_change"),
        F.expr(f"count_if({IS_FLIPPED}) as flipped_rows"),
    )


def _feature_effects(model: Model, features: Sequence[str]) -> Column:
    if model.model_kind != LINEAR:
        return Ensemble(model).effects(features)
    contributions = feature_contributions(model)
    return F.expr(double_array_expr(contributions.get(name, "0D") for name in features))


def _top_reasons(features_df: DataFrame, model: Model, top_n: int) -> DataFrame:
    """Rank inputs within each row, which avoids a shuffle and keeps duplicate applications separate."""
    inputs = sorted(model.inputs, key=lambda item: item.input_no)
    negated_contributions = double_array_expr(
        f"-{contribution(item)}" for item in inputs
    )
    positions = f"sequence(0, {len(inputs) - 1})"
    ranked_reasons = f"if(model_predictions >= {DECISION_THRESHOLD}D, sort_array(arrays_zip(relief, place)), null)"
    return (
        with_calendar_features(features_df)
        .withColumn("model_predictions", default_probability(model))
        .selectExpr(
            *APPLICATION_KEYS,
            "model_predictions",
            f"{negated_contributions} as relief",
            f"{positions} as place",
        )
        .selectExpr(
            "*", f"posexplode(slice({ranked_reasons}, 1, {top_n})) as (rank, reason)"
        )
        .filter("reason.relief < 0")
        .selectExpr(
            *APPLICATION_KEYS,
            f"{text_literal(model.model_name)} as model_name",
            "model_predictions",
            "rank + 1 as reason_no",
            f"{text_at('reason.place', [item.feature for item in inputs])} as feature",
            f"{text_at('reason.place', [item.category for item in inputs])} as category",
            "-reason.relief as contribution",
        )
    )
