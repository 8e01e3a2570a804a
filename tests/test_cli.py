"""Test CLI command execution and argument validation."""

import pytest

from lendwright import cli
from lendwright.datamart.layout import Datamart


def run_cli(mart: Datamart, *args: str) -> None:
    cli.execute(mart.spark, cli.parse([*args, "--datamart", mart.root]))


def test_report_runs_plan_by_name(spark, data_dir, capsys):
    cli.execute(
        spark, cli.parse(["report", "count_outlier_fences", "--data", data_dir])
    )
    assert "num_credit_inquiries" in capsys.readouterr().out


@pytest.mark.parametrize(
    "wrong", [["--stage", "platinum"], ["--ledger-months", "2024-06..2024-01"]]
)
def test_rejects_invalid_arguments(wrong):
    with pytest.raises(SystemExit):
        cli.parse(["build", "--datamart", "unused", "--extracts", "unused", *wrong])
