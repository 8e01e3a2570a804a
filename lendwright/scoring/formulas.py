"""SQL expressions for model inputs, shared so that training and scoring apply the same preprocessing."""

import json
import zlib
from collections import defaultdict
from collections.abc import Iterable, Sequence

from lendwright.datamart.features import CATEGORICAL_FEATURES, feature_expr
from lendwright.functions.literals import double_literal, text_literal
from lendwright.functions.wide import (
    double_array_expr,
    without_whole_stage_codegen,
    balanced_sum_expr,
)
from lendwright.scoring.models import Input, Model

# Spark map lookups are linear scans, so categories are hash-bucketed into maps of about this size.
CATEGORIES_PER_MAP = 16


def is_indicator(item: Input) -> bool:
    return item.category is not None or item.feature in CATEGORICAL_FEATURES


def input_value(item: Input) -> str:
    """Return SQL for a 0/1 indicator or an imputed, scaled number. Missing inputs evaluate to null."""
    feature = feature_expr(item.feature)
    if is_indicator(item):
        return f"double({feature} <=> {text_literal(item.category)})"
    value = f"double({feature})"
    if item.fill is not None:
        value = f"coalesce({value}, {double_literal(item.fill)})"
    if (item.center, item.spread) == (0, 1):
        return value
    return (
        f"(({value} - {double_literal(item.center)}) / {double_literal(item.spread)})"
    )


def input_array(inputs: Iterable[Input]) -> str:
    return without_whole_stage_codegen(double_array_expr(map(input_value, inputs)))


def contribution(item: Input) -> str:
    """Return SQL for an input's contribution to a linear model's log-odds. Missing inputs contribute 0."""
    return f"coalesce({double_literal(item.weight)} * {input_value(item)}, 0D)"


def feature_contributions(model: Model) -> dict[str, str]:
    """Return SQL for each feature's contribution to a linear model's log-odds."""
    inputs_by_feature = defaultdict(list)
    for item in model.inputs:
        inputs_by_feature[item.feature].append(item)
    return {
        feature: (
            _category_weight_expr(inputs)
            if all(map(is_indicator, inputs))
            else balanced_sum_expr(list(map(contribution, inputs)))
        )
        for feature, inputs in inputs_by_feature.items()
    }


def linear_log_odds(model: Model) -> str:
    return without_whole_stage_codegen(
        balanced_sum_expr(
            [double_literal(model.intercept), *feature_contributions(model).values()]
        )
    )


def _category_weight_expr(indicators: Sequence[Input]) -> str:
    """Build a single lookup into constant weight maps, regardless of the number of indicators."""
    feature = feature_expr(indicators[0].feature)
    weights = defaultdict(float)
    for item in indicators:
        weights[item.category] += item.weight
    null_weight = weights.pop(None, 0.0)
    buckets = [{} for _ in range(len(weights) // CATEGORIES_PER_MAP + 1)]
    for category, weight in weights.items():
        buckets[zlib.crc32(category.encode()) % len(buckets)][category] = weight
    buckets_expr = (
        f"from_json({text_literal(json.dumps(buckets))}, 'array<map<string, double>>')"
    )
    lookup_expr = f"{buckets_expr}[int(crc32({feature}) % {len(buckets)})][{feature}]"
    return f"if({feature} is null, {double_literal(null_weight)}, coalesce({lookup_expr}, 0D))"
