"""Test streaming jobs by feeding them tables in random chunks, with a restart that replays the last batch.

The final output of each stream must match that of the equivalent batch job.
"""

import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lendwright import cli
from lendwright.datamart.corrections import get_corrected_ledger
from lendwright.monitoring.outcomes import join_labels
from lendwright.operators import lineage
from lendwright.scoring.bank import ModelBank
from lendwright.sources.extracts import write_csv
from lendwright.sources.schemas import CLICK_MEASURES, small_frame
from lendwright.streaming import sinks
from lendwright.streaming.clickstream import live_click_features, filter_new_rows
from lendwright.streaming.inbox import Inbox
from lendwright.streaming.ledger import loan_status_table, quarantine_table
from lendwright.streaming.monitoring import confusion_table, score_drift_table
from lendwright.streaming.scoring import live_predictions_table
from lendwright.streaming.sinks import AVAILABLE_NOW, KeyedTable
from tests.support import assert_same_rows, get_executed_plan, compute_f2, to_pandas

NUM_CHUNKS = 3


def delete_checkpoint_commit(mart, batch_id: int) -> None:
    """Delete a batch's commit files to simulate a crash just before the batch was committed."""
    commit_files = list(Path(mart.root).glob(f"checkpoints/*/commits/*{batch_id}*"))
    assert commit_files
    for file in commit_files:
        file.unlink()


@pytest.fixture
def replay(mart, data_dir, tmp_path) -> Callable:
    inbox = Inbox(mart, str(tmp_path / "inbox"), AVAILABLE_NOW, files_per_batch=1)

    def write_chunk(table_names: tuple[str, ...], chunk_index: int) -> None:
        for name in table_names:
            table = pq.read_table(f"{data_dir}/{name}.parquet")
            table_dir = Path(inbox.folder, name)
            table_dir.mkdir(parents=True, exist_ok=True)
            row_indices = np.random.default_rng(4).permutation(len(table))[
                chunk_index::NUM_CHUNKS
            ]
            pq.write_table(
                table.take(row_indices), table_dir / f"{chunk_index}.parquet"
            )

    def run_with_replay(start_query: Callable, *table_names: str) -> None:
        for chunk_index in range(NUM_CHUNKS - 1):
            write_chunk(table_names, chunk_index)
        start_query(inbox).awaitTermination()
        delete_checkpoint_commit(mart, NUM_CHUNKS - 2)
        write_chunk(table_names, NUM_CHUNKS - 1)
        start_query(inbox).awaitTermination()

    return run_with_replay


def test_labels(replay, mart, sql):
    replay(Inbox.labels, "loan_ledger")
    assert_same_rows(mart["gold_label_store"].read(), sql["gold_label_store"])


def test_build_stream_and_correct_run_sequentially_on_same_datamart(
    spark, mart, data, data_dir, sql, tmp_path
):
    arrives_late = F.expr("pmod(hash(loan_id, snapshot_date), 3) = 0")
    write_csv(data["loan_ledger"].where(~arrives_late), f"{tmp_path}/loan_ledger.csv")
    data["loan_ledger"].where(arrives_late).write.parquet(f"{tmp_path}/loan_ledger")

    def run_cli(*args: str) -> None:
        cli.execute(spark, cli.parse([*args, "--datamart", mart.root]))

    stage_args = (
        f"--stage={name}" for name in ("bronze_ledger", "silver_ledger", "gold_labels")
    )
    run_cli("build", f"--extracts={tmp_path}", "--multi-line=loan_ledger", *stage_args)
    run_cli("stream", "labels", f"--inbox={tmp_path}")
    delete_checkpoint_commit(mart, 0)
    run_cli("stream", "labels", f"--inbox={tmp_path}")
    assert_same_rows(mart["gold_label_store"].read(), sql["gold_label_store"])
    run_cli("correct", f"--data={data_dir}", f"--output={tmp_path}/changed")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/changed"), sql["label_store_refresh"]
    )
    assert_same_rows(
        get_corrected_ledger(mart).read().drop("received_at"), sql["ledger_upsert"]
    )


def test_loan_status(replay, mart, sql):
    replay(Inbox.loan_status, "loan_ledger")
    assert_same_rows(loan_status_table(mart).read(), sql["loan_status"])


def test_corrections(replay, mart, data, sql):
    mart["bronze_ledger"].replace(data.ledger)
    replay(Inbox.corrections, "ledger_feed")
    assert_same_rows(
        get_corrected_ledger(mart).read().drop("received_at"), sql["ledger_upsert"]
    )
    invalid_lines = sql(
        "select line_id, line_status from ledger_feed_validation where line_status != 'ok'"
    )
    assert_same_rows(
        quarantine_table(mart).read().select("line_id", "line_status"), invalid_lines
    )


def test_clickstream_appends_to_existing_batch_output(replay, mart, data, sql):
    mart["silver_clickstream"].replace(data.silver_clickstream.where("fe_1 % 2 = 0"))
    replay(Inbox.clickstream, "clickstream")
    assert_same_rows(mart["silver_clickstream"].read(), sql["silver_clickstream"])


def test_deduplicates_without_state_store_or_python_udfs(mart, data, tmp_path):
    duplicates_df = (
        data.clickstream.limit(1)
        .selectExpr("*", "explode(sequence(1, 50000)) as copy")
        .drop("copy")
    )
    duplicates_df.write.parquet(str(tmp_path / "clickstream"))
    query = Inbox(mart, str(tmp_path), AVAILABLE_NOW).clickstream()
    query.awaitTermination()
    assert mart["silver_clickstream"].read().count() == 1
    assert not query.lastProgress.stateOperators
    assert not re.search(
        "Python|Arrow",
        get_executed_plan(
            filter_new_rows(data.clickstream, mart["silver_clickstream"].read())
        ),
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [lineage.BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
def test_click_features(replay, mart, data, sql, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(lineage, "BROADCAST_BYTES", broadcast_bytes)
    mart["silver_loan_dimension"].replace(data.loans)
    replay(Inbox.click_features, "clickstream")
    assert_same_rows(live_click_features(mart), sql["gold_click_features"])


def test_scores(replay, mart, data, sql):
    ModelBank(mart).save(*data.models)
    mart["bronze_financials"].replace(data["customer_financials"])
    mart["gold_attributes"].replace(data.attribute_features)
    mart["gold_click_features"].replace(data.click_features)
    replay(Inbox.scores, "customer_financials")
    expected = sql("""
        select customer_id, snapshot_date, model_name, model_predictions
        from store_scores semi join customer_financials using (customer_id, snapshot_date)
        where not outage
    """)
    assert_same_rows(live_predictions_table(mart).read().drop("batch_id"), expected)


def test_performance(replay, mart, data, labels):
    replay(Inbox.performance, "model_scores", "loan_ledger")
    monthly_groups = to_pandas(join_labels(data["model_scores"], labels)).groupby(
        ["model_name", "snapshot_date"]
    )
    actual = {row[:2]: row[2:] for row in confusion_table(mart).read().collect()}
    assert len(actual) == len(monthly_groups)
    for key, group in monthly_groups:
        y_pred, y_true = group.model_predictions >= 0.5, group.label == 1
        confusion_counts = [
            (prediction & outcome).sum()
            for prediction in (y_pred, ~y_pred)
            for outcome in (y_true, ~y_true)
        ]
        assert actual[key] == pytest.approx(
            (*confusion_counts, compute_f2(y_pred, y_true))
        )


def test_keyed_table_keeps_latest_row_per_key_across_snapshots(
    spark, mart, monkeypatch
):
    monkeypatch.setattr(sinks, "BATCHES_PER_SNAPSHOT", 2)
    schema = {"key": "int", "value": "int"}
    expected = {}
    table = KeyedTable(mart.table("live_values", schema), ("key",))
    assert table.read().isEmpty()
    for batch_id, keys in [
        (0, [1, 2]),
        (1, [2, 3]),
        (2, [3]),
        (2, [3]),
        (3, []),
        (4, [1]),
    ]:
        table.put(
            small_frame(spark, [(key, batch_id) for key in keys], schema), batch_id
        )
        expected |= dict.fromkeys(keys, batch_id)
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert sorted(
        batch_dir.name for batch_dir in Path(table.table.path).glob("batch-*")
    ) == ["batch-2", "batch-3", "batch-4"]


@pytest.mark.parametrize(("copies", "is_broadcast"), [(2, True), (6000, False)])
def test_batch_is_shuffled_once_and_broadcast_only_when_small(
    spark, copies, is_broadcast
):
    def make_clicks(start: int, end: int):
        measure_exprs = (
            f"int(nullif(id % 100, {i})) as {name}"
            for i, name in enumerate(CLICK_MEASURES)
        )
        key_exprs = (
            "string(nullif(id % 10, 0)) as customer_id",
            "date'2023-01-01' as snapshot_date",
        )
        return spark.range(start, end).selectExpr(*key_exprs, *measure_exprs)

    new_rows_df = filter_new_rows(make_clicks(0, 100 * copies), make_clicks(10, 100))
    plan = get_executed_plan(new_rows_df)
    assert ("Broadcast" in plan) == is_broadcast and plan.count(
        "Exchange hashpartitioning"
    ) == 1
    assert_same_rows(new_rows_df, make_clicks(0, 10))
