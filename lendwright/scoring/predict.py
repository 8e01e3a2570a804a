"""Score feature store rows with multiple models in a single pass, without a join or shuffle."""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwright.datamart.features import APPLICATION_KEYS, with_calendar_features
from lendwright.functions.literals import text_literal
from lendwright.functions.metrics import sigmoid
from lendwright.operators.lineage import materialize_as_parquet
from lendwright.runtime import ship_package
from lendwright.scoring.ensembles import Ensemble
from lendwright.scoring.formulas import linear_log_odds
from lendwright.scoring.models import LINEAR, Model

MODELS_PER_PASS = 64


def prepare_for_scoring(features_df: DataFrame) -> DataFrame:
    """Ship the package to executors and add calendar features so that any model can be evaluated."""
    ship_package(features_df.sparkSession)
    return with_calendar_features(features_df)


def log_odds(model: Model) -> Column:
    """Return a model's log-odds of default. The input must go through ``prepare_for_scoring`` first."""
    if model.model_kind == LINEAR:
        return F.expr(linear_log_odds(model))
    return Ensemble(model).leaf_sum() + model.intercept


def default_probability(model: Model) -> Column:
    """Compute the probability of default in double precision and cast it to float, the storage type."""
    return sigmoid(log_odds(model)).cast("float")


def score_array(models: Sequence[Model]) -> Column:
    """Return an array column with each model's probability of default."""
    return F.array(*map(default_probability, models)).cast("array<float>")


def explode_by_model(
    df: DataFrame, models: Sequence[Model], keep_cols: Sequence[str], *array_cols: str
) -> DataFrame:
    """Explode per-model arrays into one row per model, with ``keep_cols`` and ``model_name`` first."""
    model_names = ", ".join(text_literal(model.model_name) for model in models)
    named_df = df.withColumn(
        "model_name", F.expr(f"cast(array({model_names}) as array<string>)")
    )
    return named_df.select(
        *keep_cols, F.inline(F.arrays_zip("model_name", *array_cols))
    )


def map_model_batches(
    features_df: DataFrame,
    models: Sequence[Model],
    batch_fn: Callable[[DataFrame, Sequence[Model]], DataFrame],
) -> DataFrame:
    """Apply ``batch_fn`` to batches of models small enough for one query plan and union the results."""
    if len(models) <= MODELS_PER_PASS:
        return batch_fn(features_df, models)
    features_df = materialize_as_parquet(features_df, "features")
    return reduce(
        DataFrame.union,
        (
            materialize_as_parquet(batch_fn(features_df, model_batch), "scores")
            for model_batch in batched(models, MODELS_PER_PASS)
        ),
    )


def score(
    features_df: DataFrame,
    models: Sequence[Model],
    keep_cols: Sequence[str] = APPLICATION_KEYS,
) -> DataFrame:
    """Return ``keep_cols``, ``model_name`` and ``model_predictions`` for each model and input row."""

    def score_batch(df: DataFrame, model_batch: Sequence[Model]) -> DataFrame:
        scores_df = prepare_for_scoring(df).select(
            *keep_cols, score_array(model_batch).alias("model_predictions")
        )
        return explode_by_model(scores_df, model_batch, keep_cols, "model_predictions")

    return map_model_batches(features_df, models, score_batch)
