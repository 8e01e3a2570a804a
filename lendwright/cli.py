"""Build a lender's credit-risk datamart, train default models on it, and score and monitor them.

Every command is safe to interrupt and rerun, so it can be called from any scheduler.
"""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendwright.datamart.corrections import (
    write_validated_lines,
    refresh_labels,
    validate_lines,
)
from lendwright.datamart.fields import build_field_report
from lendwright.datamart.layout import Datamart
from lendwright.datamart.ledger import DEFAULT_RULE, DefaultRule
from lendwright.datamart.stages import (
    STAGES,
    LoadConfig,
    build_datamart,
    run_stages,
    count_table_rows,
)
from lendwright.lifecycle.retraining import Policy, walk_schedule
from lendwright.lifecycle.schedule import catch_up, run_everything
from lendwright.monitoring.metrics import flag_alerts, metrics_table, monitor
from lendwright.monitoring.root_cause import explain_alerts
from lendwright.periods import (
    CLICKSTREAM_MONTHS,
    LEDGER_MONTHS,
    SCORING_MONTHS,
    WINDOWS,
    Period,
    TrainingWindows,
    month_starts,
)
from lendwright.plans.catalogue import PLANS
from lendwright.runtime import application
from lendwright.scoring.bank import ModelBank, read_models
from lendwright.scoring.models import TREES
from lendwright.scoring.predictions import PredictionStore
from lendwright.sources.extracts import MULTI_LINE_EXTRACTS, read_input
from lendwright.sources.schemas import EXTRACTS
from lendwright.streaming.inbox import STREAMS, Inbox
from lendwright.streaming.sinks import AVAILABLE_NOW
from lendwright.training.boosting import SEARCH_DRAWS, draw_settings
from lendwright.training.inventory import train_on_all_features
from lendwright.training.jobs import (
    TRAINERS,
    compare_model_kinds,
    model_cards,
    train_and_publish,
)


def month_range(text: str) -> tuple[date, ...]:
    """Parse '2024-03' or '2024-03..2024-06' into month start dates."""
    start, _, end = text.partition("..")
    if months := month_starts(
        date.fromisoformat(f"{start}-01"), date.fromisoformat(f"{end or start}-01")
    ):
        return months
    raise ValueError(f"{text} holds no month")


def build(mart: Datamart, given: Namespace) -> DataFrame | None:
    """Build the bronze, silver and gold tables from CSV extracts, or run only the specified stages."""
    if given.stage:
        return run_stages(mart, _build_load_config(given), *given.stage)
    build_datamart(mart, _build_load_config(given))
    return count_table_rows(mart)


def fields(mart: Datamart, given: Namespace) -> DataFrame:
    """Count the values of every bronze column, and of the click means and loan types in the feature store."""
    return build_field_report(mart)


def correct(mart: Datamart, given: Namespace) -> DataFrame:
    """Upsert corrections from ledger_feed into the ledger, and list the labels that changed."""
    valid_table, _ = write_validated_lines(
        mart, validate_lines(read_input(mart.spark, given.data, "ledger_feed"))
    )
    return refresh_labels(
        mart, valid_table.read(), given.ledger_months, _build_default_rule(given)
    )


def train(mart: Datamart, given: Namespace) -> DataFrame:
    """Tune and save a credit default model, backfill its scores, and show all saved model cards."""
    candidate_params = draw_settings(given.draws) if given.kind == TREES else None
    train_and_publish(
        mart,
        *_read_feature_and_label_stores(mart),
        _windows(given),
        given.kind,
        candidate_params,
        given.name,
    )
    return model_cards(mart).read()


def fit(mart: Datamart, given: Namespace) -> DataFrame:
    """Train and save a tree model without tuning, backfill its scores, and list feature usage counts."""
    return train_on_all_features(mart, windows=_windows(given), name=given.name)


def compare(mart: Datamart, given: Namespace) -> DataFrame:
    """Tune boosted trees and logistic regression on the same split and show their model cards without saving."""
    return compare_model_kinds(
        *_read_feature_and_label_stores(mart),
        _windows(given),
        {TREES: draw_settings(given.draws)},
    )


def adopt(mart: Datamart, given: Namespace) -> None:
    """Import models from a model_bank table into the datamart's model bank."""
    ModelBank(mart).save(*read_models(read_input(mart.spark, given.data, "model_bank")))


def score(mart: Datamart, given: Namespace) -> None:
    """Score one snapshot with saved models, unless its scores already exist."""
    models = ModelBank(mart).load(*given.model)
    PredictionStore(mart).score_months(
        mart["gold_feature_store"].read(), models, [given.snapshot_date]
    )


def monitor_snapshot(mart: Datamart, given: Namespace) -> None:
    """Store the AUC, F2 and population stability index of one scored snapshot."""
    monitor(
        mart,
        PredictionStore(mart).read(),
        [given.snapshot_date],
        *_get_monitoring_params(given),
    )


def catch_up_months(mart: Datamart, given: Namespace) -> DataFrame:
    """Score and monitor a range of months with saved models."""
    features_df = mart["gold_feature_store"].read()
    models = ModelBank(mart).load(*given.model)
    return catch_up(
        mart,
        features_df,
        models,
        given.months or SCORING_MONTHS,
        *_get_monitoring_params(given),
    )


def run_all(mart: Datamart, given: Namespace) -> DataFrame:
    """Build and train unless the model already exists, then score and monitor every month."""
    months = given.months or SCORING_MONTHS
    return run_everything(
        mart,
        _build_load_config(given),
        _windows(given),
        months,
        draw_settings(given.draws),
    )


def alerts(mart: Datamart, given: Namespace) -> DataFrame:
    """Show the stored metric history with its F2 and stability alerts."""
    return flag_alerts(metrics_table(mart).read())


def explain(mart: Datamart, given: Namespace) -> DataFrame:
    """Attribute the alerts of saved models to features and customer segments."""
    return explain_alerts(
        *_read_feature_and_label_stores(mart),
        ModelBank(mart).load(*given.model),
        *_get_monitoring_params(given),
    )


def retrain(mart: Datamart, given: Namespace) -> DataFrame:
    """For each month in a range, train a challenger on alerts and save it if it outperforms the champion."""
    policy = Policy(horizon=given.month_on_book, model_kind=given.challenger)
    return walk_schedule(
        mart,
        *_read_feature_and_label_stores(mart),
        given.months or SCORING_MONTHS,
        policy,
    )


def stream(mart: Datamart, given: Namespace) -> None:
    """Incrementally update a table from Parquet files arriving in <inbox>/<input table>."""
    trigger = {"processingTime": given.every} if given.every else AVAILABLE_NOW
    inbox = Inbox(
        mart, given.inbox, trigger, given.ledger_months, given.clickstream_months
    )
    STREAMS[given.job](inbox).awaitTermination()


def report(mart: Datamart, given: Namespace) -> DataFrame:
    """Run a predefined plan directly on a directory of input tables."""
    return PLANS[given.plan](mart.spark, given.data)


OPTIONS = {
    "--datamart": dict(required=True, help="root folder of the stored tables"),
    "--extracts": dict(
        required=True,
        help="folder with a file or folder <extract>.csv for each extract",
    ),
    "--multi-line": dict(
        nargs="*",
        choices=EXTRACTS,
        default=MULTI_LINE_EXTRACTS,
        help="the extracts with line breaks inside quotes",
    ),
    "--data": dict(
        required=True,
        help="folder with a file or folder <table>.parquet for each input table",
    ),
    "--inbox": dict(
        required=True,
        help="folder with a folder of arriving files for each input table",
    ),
    "--output": dict(
        help="new folder for the result as Parquet; without it, the first rows are printed"
    ),
    "--stage": dict(
        action="append", choices=STAGES, help="a stage to run; may be repeated"
    ),
    "--ledger-months": dict(
        type=month_range, default=LEDGER_MONTHS, help="such as 2024-03..2024-06"
    ),
    "--clickstream-months": dict(
        type=month_range, default=CLICKSTREAM_MONTHS, help="such as 2024-03"
    ),
    "--months": dict(type=month_range, help="such as 2024-09..2025-01"),
    "--days-late": dict(
        type=int,
        default=DEFAULT_RULE.days,
        help="days past due that count as a default",
    ),
    "--month-on-book": dict(
        type=int, default=DEFAULT_RULE.mob, help="the month in which loans are judged"
    ),
    "--train-date": dict(
        type=date.fromisoformat,
        default=WINDOWS.train_date,
        help="the day after both windows",
    ),
    "--development-months": dict(
        type=int, default=WINDOWS.development_months, help="months to fit on"
    ),
    "--oot-months": dict(
        type=int,
        default=WINDOWS.oot_months,
        help="later months to test on, out of time",
    ),
    "--kind": dict(choices=TRAINERS, default=TREES, help="the kind of model"),
    "--challenger": dict(
        choices=TRAINERS, default=Policy.model_kind, help="the kind of model to retrain"
    ),
    "--name": dict(
        help="the name to save the model under; default: credit_model_<train date>"
    ),
    "--draws": dict(
        type=int, default=SEARCH_DRAWS, help="how many tree settings the search tries"
    ),
    "--snapshot-date": dict(
        type=date.fromisoformat, required=True, help="such as 2024-09-01"
    ),
    "--model": dict(
        action="append",
        default=[],
        help="a saved model's name; may be repeated; default: all",
    ),
    "--every": dict(
        help="keep running, with a batch such as every '10 minutes'; default: stop when caught up"
    ),
    "job": dict(choices=STREAMS),
    "plan": dict(choices=PLANS, metavar="plan", help=", ".join(PLANS)),
}
EXTRACT_OPTIONS = ("--extracts", "--multi-line")
MONTH_RANGE_OPTIONS = ("--ledger-months", "--clickstream-months")
DEFAULT_RULE_OPTIONS = ("--days-late", "--month-on-book")
TRAINING_OPTIONS = ("--train-date", "--development-months", "--oot-months")
MONITORING_OPTIONS = (*TRAINING_OPTIONS, "--month-on-book")

COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {
    "build": (
        build,
        [
            "--datamart",
            *EXTRACT_OPTIONS,
            "--stage",
            *MONTH_RANGE_OPTIONS,
            *DEFAULT_RULE_OPTIONS,
            "--output",
        ],
    ),
    "fields": (fields, ["--datamart", "--output"]),
    "correct": (
        correct,
        ["--datamart", "--data", "--ledger-months", *DEFAULT_RULE_OPTIONS, "--output"],
    ),
    "train": (
        train,
        ["--datamart", *TRAINING_OPTIONS, "--kind", "--name", "--draws", "--output"],
    ),
    "fit": (fit, ["--datamart", *TRAINING_OPTIONS, "--name", "--output"]),
    "compare": (compare, ["--datamart", *TRAINING_OPTIONS, "--draws", "--output"]),
    "adopt": (adopt, ["--datamart", "--data"]),
    "score": (score, ["--datamart", "--snapshot-date", "--model"]),
    "monitor": (
        monitor_snapshot,
        ["--datamart", "--snapshot-date", *MONITORING_OPTIONS],
    ),
    "catch-up": (
        catch_up_months,
        ["--datamart", "--months", "--model", *MONITORING_OPTIONS, "--output"],
    ),
    "run": (
        run_all,
        [
            "--datamart",
            *EXTRACT_OPTIONS,
            "--months",
            *MONTH_RANGE_OPTIONS,
            *DEFAULT_RULE_OPTIONS,
            *TRAINING_OPTIONS,
            "--draws",
            "--output",
        ],
    ),
    "alerts": (alerts, ["--datamart", "--output"]),
    "explain": (explain, ["--datamart", "--model", *MONITORING_OPTIONS, "--output"]),
    "retrain": (
        retrain,
        ["--datamart", "--months", "--month-on-book", "--challenger", "--output"],
    ),
    "stream": (
        stream,
        ["job", "--datamart", "--inbox", "--every", *MONTH_RANGE_OPTIONS],
    ),
    "report": (report, ["plan", "--data", "--output"]),
}


def parse(argv: Sequence[str] | None = None) -> Namespace:
    parser = argparse.ArgumentParser(prog="lendwright", description=__doc__)
    parser.set_defaults(datamart=None, output=None)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (action, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser.parse_args(argv)


def execute(spark: SparkSession, given: Namespace) -> None:
    """Run a parsed command, and write or print its result if it has one."""
    mart = Datamart(spark, given.datamart) if given.datamart else Datamart.fresh(spark)
    result_df = given.action(mart, given)
    if result_df is not None and given.output:
        result_df.write.parquet(given.output)
    elif result_df is not None:
        result_df.show(100, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    with application() as spark:
        execute(spark, args)


def _build_default_rule(given: Namespace) -> DefaultRule:
    return DefaultRule(given.days_late, given.month_on_book)


def _build_load_config(given: Namespace) -> LoadConfig:
    return LoadConfig(
        given.extracts,
        given.ledger_months,
        given.clickstream_months,
        _build_default_rule(given),
        given.multi_line,
    )


def _windows(given: Namespace) -> TrainingWindows:
    return TrainingWindows(given.train_date, given.development_months, given.oot_months)


def _get_monitoring_params(given: Namespace) -> tuple[Period, int]:
    """Return the reference period for score stability and the label horizon in months."""
    return _windows(given).score_reference, given.month_on_book


def _read_feature_and_label_stores(mart: Datamart) -> tuple[DataFrame, DataFrame]:
    return mart["gold_feature_store"].read(), mart["gold_label_store"].read()
