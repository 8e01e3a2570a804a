"""Backtesting: retrain at several dates to check the stability of out-of-time performance."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from lendwright.operators.lineage import materialize_as_parquet
from lendwright.periods import TrainingWindows, month_starts
from lendwright.runtime import run_in_parallel
from lendwright.sources.schemas import small_frame
from lendwright.training.jobs import default_model_name, evaluate
from lendwright.training.logistic import LogisticTrainer, Penalty
from lendwright.training.preparation import fit_preparation
from lendwright.training.rows import labelled_rows

TRAIN_DATES = (date(2024, 3, 1), date(2024, 6, 1), date(2024, 9, 1), date(2024, 12, 1))
BACKTEST_SCHEMA = {
    "train_date": "date",
    "development_rows": "bigint",
    "oot_rows": "bigint",
    "oot_bad_rate": "double",
    "oot_auc": "double",
}


def backtest(
    features_df: DataFrame, labels: DataFrame, train_dates: Sequence[date] = TRAIN_DATES
) -> DataFrame:
    """Refit the preprocessing and L2 logistic regression at each date and evaluate on out-of-time data.

    Features and labels are joined once for all dates, then the models are fitted in parallel.
    """
    start_date = TrainingWindows(min(train_dates)).development.first
    all_windows = TrainingWindows(
        max(train_dates), len(month_starts(start_date, max(train_dates))), oot_months=0
    )
    rows = materialize_as_parquet(
        labelled_rows(features_df, labels, all_windows), "backtest"
    )
    results = run_in_parallel(
        features_df.sparkSession,
        *(
            partial(_fit_and_evaluate, rows, TrainingWindows(train_date))
            for train_date in train_dates
        )
    )
    return small_frame(features_df.sparkSession, results, BACKTEST_SCHEMA)


def _fit_and_evaluate(rows: DataFrame, windows: TrainingWindows) -> tuple:
    development_df = rows.filter(windows.development.holds())
    trainer = LogisticTrainer(development_df, fit_preparation(development_df))
    model = trainer.fit(
        Penalty(), default_model_name(windows.train_date), windows.train_date
    )
    label_counts = trainer.examples.label_counts()
    metrics = (
        evaluate(rows.filter(windows.oot.holds()), [model])
        .select("pair_count", "bad_rate", "roc_auc")
        .first()
    )
    oot_count, bad_rate, auc = metrics or (0, None, None)
    return (
        windows.train_date,
        int(label_counts.sum()),
        oot_count,
        bad_rate,
        auc if label_counts.all() else None,
    )
