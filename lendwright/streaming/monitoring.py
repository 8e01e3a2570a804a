"""Streaming model monitoring: score drift as predictions arrive, and performance as loans mature."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendwright.datamart.layout import Datamart
from lendwright.datamart.ledger import derive_arrears, label_loans
from lendwright.functions.metrics import f2_score, psi_level
from lendwright.monitoring.outcomes import JOIN_KEYS, with_label_date
from lendwright.monitoring.quality import is_flagged
from lendwright.monitoring.score_drift import MODEL, score_edges, score_histograms
from lendwright.operators.joins import splittable_join
from lendwright.operators.lineage import broadcast_if_small, measure
from lendwright.operators.stability import stability_index, with_reference
from lendwright.periods import LEDGER_MONTHS, SCORE_REFERENCE, Period, date_filter
from lendwright.scoring.predictions import MODEL_MONTH
from lendwright.streaming.sinks import (
    AVAILABLE_NOW,
    KeyedTable,
    Trigger,
    for_each_batch,
)

SCORE_DRIFT_SCHEMA = {
    "model_name": "string",
    "snapshot_date": "date",
    "scored_rows": "bigint",
    "mean_score": "double",
    "psi": "double",
    "psi_level": "string",
}

# Maps each confusion matrix cell to its prediction condition and label class.
CONFUSION_CELLS = {
    "true_positives": ("flagged", "bad"),
    "false_positives": ("flagged", "good"),
    "false_negatives": ("not flagged", "bad"),
    "true_negatives": ("not flagged", "good"),
}
CONFUSION_SCHEMA = {
    "model_name": "string",
    "snapshot_date": "date",
    **dict.fromkeys(CONFUSION_CELLS, "bigint"),
    "f2_score": "double",
}

# Per-batch counts of identical decisions (label is null) or identical labels (model_name is null).
ARRIVALS_SCHEMA = {
    "customer_id": "string",
    "label_date": "date",
    "model_name": "string",
    "snapshot_date": "date",
    "flagged": "boolean",
    "label": "int",
    "copies": "bigint",
    "batch_id": "bigint",
}


def score_drift_table(mart: Datamart) -> KeyedTable:
    return KeyedTable(mart.table("live_score_drift", SCORE_DRIFT_SCHEMA), MODEL_MONTH)


def confusion_table(mart: Datamart) -> KeyedTable:
    return KeyedTable(mart.table("live_confusion", CONFUSION_SCHEMA), MODEL_MONTH)


def start_score_drift(
    predictions: DataFrame,
    history: DataFrame,
    mart: Datamart,
    reference: Period = SCORE_REFERENCE,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert each month's population stability index (PSI) against the reference months of ``history``.

    Streaming state is one histogram per model and month.
    """
    history = history.filter(reference.holds())
    bin_edges = score_edges(history, reference)
    histograms = with_reference(
        score_histograms(history, bin_edges), bin_edges, MODEL, reference
    )
    reference_counts = broadcast_if_small(
        histograms.select(*MODEL, "reference_counts").distinct()
    )
    drift_table = score_drift_table(mart)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        psi_df = batch_df.join(reference_counts, MODEL, "left").withColumn(
            "psi", stability_index()
        )
        drift_table.put(psi_df.withColumn("psi_level", psi_level()), batch_id)

    return for_each_batch(
        score_histograms(predictions, bin_edges),
        process_batch,
        mart,
        "score_drift",
        trigger,
    )


def start_matured_performance(
    predictions: DataFrame,
    ledger: DataFrame,
    mart: Datamart,
    months: Sequence[date] = LEDGER_MONTHS,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Incrementally update each month's confusion matrix, whether a score or its label arrives first.

    A stream-stream join would produce all pairs for a hot customer key in one task. Instead, each
    batch is pre-aggregated and its counts are persisted. New matches are then counted by
    multiplying those counts by the stored counts for the same customers.
    """
    decisions = with_label_date(predictions).selectExpr(
        *JOIN_KEYS, *MODEL_MONTH, f"{is_flagged()} as flagged"
    )
    labels = label_loans(derive_arrears(ledger)).selectExpr(
        "customer_id", "snapshot_date as label_date", "label"
    )
    events = decisions.unionByName(labels, allowMissingColumns=True).filter(
        date_filter(months, "label_date")
    )
    counts_table = mart.table(
        "live_match_counts", ARRIVALS_SCHEMA, ("label_date", "batch_id")
    )
    totals_table = confusion_table(mart)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = batch_df.groupBy(*batch_df.columns).agg(
            F.expr("count(*) as copies")
        )
        measured = measure(batch_counts, months="collect_set(label_date)")
        counts_table.replace_partitions(
            measured.rows.withColumn("batch_id", F.lit(batch_id))
        )
        stored_counts = counts_table.read().filter(
            (F.col("batch_id") <= batch_id)
            & date_filter(measured["months"], "label_date")
        )
        affected_counts = splittable_join(
            stored_counts, measured.lookup.select(*JOIN_KEYS), JOIN_KEYS, "left_semi"
        )
        totals_table.put(
            _update_totals(
                totals_table.read(batch_id - 1),
                _join_new_arrivals(affected_counts, batch_id),
            ),
            batch_id,
        )

    return for_each_batch(events, process_batch, mart, "matured_performance", trigger)


def _join_new_arrivals(event_counts: DataFrame, batch_id: int) -> DataFrame:
    """Return confusion matrix deltas: new decisions joined to all labels, and earlier decisions to new labels."""
    is_new = f"batch_id = {batch_id}"
    label_counts = (
        event_counts.filter("label is not null")
        .groupBy(*JOIN_KEYS)
        .agg(
            F.expr("sum(label * copies) as bad"),
            F.expr("sum((1 - label) * copies) as good"),
            F.expr(f"sum(if({is_new}, label * copies, 0)) as new_bad"),
            F.expr(f"sum(if({is_new}, (1 - label) * copies, 0)) as new_good"),
        )
    )
    cell_exprs = (
        f"if({condition}, copies * if({is_new}, {label_class}, new_{label_class}), 0) as {cell}"
        for cell, (condition, label_class) in CONFUSION_CELLS.items()
    )
    return splittable_join(
        event_counts.filter("label is null"), label_counts, JOIN_KEYS
    ).selectExpr(*MODEL_MONTH, *cell_exprs)


def _update_totals(totals: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add ``deltas`` to the running totals and return only the affected models and months."""
    return (
        deltas.withColumn("affected", F.lit(True))
        .unionByName(totals, allowMissingColumns=True)
        .groupBy(*MODEL_MONTH)
        .agg(
            F.expr("any(affected) as affected"),
            *(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS),
        )
        .filter("affected")
        .withColumn(
            "f2_score", f2_score("true_positives", "false_positives", "false_negatives")
        )
    )
