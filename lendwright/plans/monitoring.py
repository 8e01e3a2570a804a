"""Plans that monitor delivered scores and the feature store."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendwright.datamart.clickstream import add_clickstream_flag
from lendwright.datamart.features import with_click_features
from lendwright.datamart.layout import Datamart
from lendwright.monitoring import features, quality
from lendwright.monitoring.calibration import calibration_bands, recalibrate
from lendwright.monitoring.metrics import flag_alerts, metrics_table, monitor
from lendwright.monitoring.outcomes import join_labels
from lendwright.monitoring.root_cause import explain_alerts
from lendwright.monitoring.score_drift import score_bins
from lendwright.operators.lineage import materialize_as_parquet
from lendwright.plans.inputs import LenderData


def monitor_monthly_metrics(
    spark: SparkSession, data_dir: str, snapshots: Sequence[date] | None = None
) -> DataFrame:
    """Compute, store and return each model's AUC, F2 and PSI for the given snapshots (all by default)."""
    data = LenderData(spark, data_dir)
    mart = Datamart.fresh(spark)
    mart["gold_label_store"].replace(data.labels)
    monitor(mart, data["model_scores"], snapshots)
    return metrics_table(mart).read().drop("scored_rows", "pair_count")


def monitoring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored metric history, flagging months below the F2 baseline or above the PSI thresholds."""
    return flag_alerts(monitor_monthly_metrics(spark, data_dir))


def drift_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the features and customer segments driving each alert for the models in the model bank."""
    data = LenderData(spark, data_dir)
    return explain_alerts(
        materialize_as_parquet(data.store, "features"), data.labels, data.models
    )


def score_label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each prediction to the label observed six months later."""
    data = LenderData(spark, data_dir)
    return join_labels(data["model_scores"], data.labels)


def psi_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each month's scores by the exact deciles of the training months."""
    return score_bins(LenderData(spark, data_dir)["model_scores"])


def approx_psi_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each month's scores by the approximate deciles of the training months."""
    return score_bins(LenderData(spark, data_dir)["model_scores"], approximate=True)


def approx_monthly_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's monthly AUC to within 0.005, without ranking every score."""
    return quality.estimate_monthly_auc(LenderData(spark, data_dir).score_outcomes)


def score_comparison_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models on AUC, Gini and F2 across the development, out-of-time and live periods."""
    return quality.compare_by_period(LenderData(spark, data_dir).score_outcomes)


def score_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision curves, and the threshold that maximises F2."""
    return quality.threshold_curve(LenderData(spark, data_dir).score_outcomes)


def score_gains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bad rate and default capture rate per score decile, highest risk first."""
    return quality.gains_table(LenderData(spark, data_dir).score_outcomes)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed default rates per model and score band."""
    return calibration_bands(LenderData(spark, data_dir).score_outcomes)


def score_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the intercept and slope that recalibrate each model's scores to observed default rates."""
    return recalibrate(LenderData(spark, data_dir).score_outcomes)


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly model performance for customers with and without clickstream history."""
    data = LenderData(spark, data_dir)
    return quality.quality_by_segment(
        add_clickstream_flag(data.score_outcomes, data.customers_with_clicks)
    )


def model_swap_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the swap sets (differing decisions) and their loan outcomes for each pair of models."""
    return quality.swap_sets(LenderData(spark, data_dir).score_outcomes)


def click_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null clickstream means in the feature store by month."""
    data = LenderData(spark, data_dir)
    return features.count_missing_click_means(
        with_click_features(data.application_keys, data.click_features)
    )


def click_coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feature rows with and without clickstream history by month."""
    data = LenderData(spark, data_dir)
    return features.click_coverage(
        add_clickstream_flag(data.application_keys, data.customers_with_clicks)
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric feature by month: missing values, range, mean, standard deviation and median."""
    return features.profile_features(
        materialize_as_parquet(LenderData(spark, data_dir).store, "features")
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median, quartiles and tail quantiles of each numeric feature."""
    return features.sketch_quantiles(LenderData(spark, data_dir).store)


def feature_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's monthly PSI against the training months."""
    return features.numeric_drift(
        materialize_as_parquet(LenderData(spark, data_dir).store, "features")
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's category distribution with the training months, including unseen categories."""
    return features.categorical_drift(
        LenderData(spark, data_dir).application_categories
    )
