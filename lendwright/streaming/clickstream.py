"""Streaming jobs that maintain the silver clickstream table and the click features.

Duplicates can arrive at any time, but neither query uses a state store. Each micro-batch is
deduplicated against existing rows from only the months it contains.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendwright.datamart.clickstream import (
    CLICK_FEATURES_SCHEMA,
    CLICK_KEYS,
    CLICK_MEANS,
    Activity,
    count_loan_starts,
    cast_clickstream,
    weighted_sum_exprs,
    shuffle_with_packed_measures,
)
from lendwright.datamart.layout import Datamart
from lendwright.operators.lineage import checkpoint, fits_broadcast, measure
from lendwright.periods import CLICKSTREAM_MONTHS, date_filter
from lendwright.sources.schemas import CLICK_MEASURES, CLICKSTREAM
from lendwright.streaming.sinks import (
    AVAILABLE_NOW,
    KeyedTable,
    Trigger,
    append_batch,
    for_each_batch,
)


def live_click_features(mart: Datamart) -> DataFrame:
    """Read the current features written by ``start_click_features``."""
    return _running_features_table(mart).read().select(*CLICK_FEATURES_SCHEMA)


def start_deduplication(
    clickstream_df: DataFrame,
    mart: Datamart,
    months: Sequence[date] = CLICKSTREAM_MONTHS,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append to the silver clickstream, deduplicating against existing rows regardless of which job wrote them."""
    silver_table = mart["silver_clickstream"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            mart,
            "silver_clickstream",
            lambda: filter_new_rows(batch_df, silver_table.read_or_empty()),
            "clickstream",
            batch_id,
        )

    return for_each_batch(
        clickstream_df.filter(date_filter(months)),
        process_batch,
        mart,
        "clickstream",
        trigger,
    )


def start_click_features(
    clickstream_df: DataFrame,
    loans_df: DataFrame,
    mart: Datamart,
    months: Sequence[date] = CLICKSTREAM_MONTHS,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Incrementally update each customer's pre-loan means from the stream. ``loans_df`` is the loan dimension.

    Each batch writes its new rows to its own partitions and adds their sums to the running totals
    from the previous batch, so reprocessing a batch is idempotent.
    """
    history_table = mart.table(
        "live_clickstream",
        CLICKSTREAM | {"batch_id": "bigint"},
        ("snapshot_date", "batch_id"),
    )
    features_table = _running_features_table(mart)
    loan_starts_df = checkpoint(count_loan_starts(loans_df))
    sums_sql = ", ".join(
        f"coalesce({sum_expr}, 0D)"
        for name in CLICK_MEASURES
        for sum_expr in weighted_sum_exprs(name)
    )
    mean_exprs = [
        f"try_divide(sums[{2 * i}], sums[{2 * i + 1}]) as {name}"
        for i, name in enumerate(CLICK_MEANS)
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_df = (
            history_table.read_or_empty()
            .filter(F.col("batch_id") < batch_id)
            .drop("batch_id")
        )
        new_df = checkpoint(filter_new_rows(batch_df, history_df))
        history_table.replace_partitions(new_df.withColumn("batch_id", F.lit(batch_id)))
        agg_exprs = f"array({sums_sql}) as added", "sum(loans) as added_days"
        increments = measure(
            Activity(new_df).summarise(loan_starts_df, ["customer_id"], *agg_exprs)
        )
        previous_df = features_table.read(
            batch_id - 1, among=increments.lookup.select("customer_id")
        )
        totals_df = increments.rows.join(previous_df, "customer_id", "left").selectExpr(
            "customer_id",
            "coalesce(zip_with(sums, added, (so_far, more) -> so_far + more), added) as sums",
            "coalesce(clickstream_days, 0) + added_days as clickstream_days",
        )
        features_table.put(totals_df.selectExpr("*", *mean_exprs), batch_id)

    return for_each_batch(
        clickstream_df.filter(date_filter(months)),
        process_batch,
        mart,
        "click_features",
        trigger,
    )


def filter_new_rows(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``batch_df`` that are not in ``existing_df``, using null-safe equality.

    Only the batch's months are read. If the batch's row hashes fit in a broadcast, they prefilter the existing
    rows so that little more than true duplicates is shuffled. Otherwise, all rows are compared in one shuffle.
    """
    row_count, months = batch_df.selectExpr(
        "count(*)", "collect_set(snapshot_date)"
    ).first()
    # Union with an empty DataFrame to add any extra measure columns from the existing data.
    incoming_df = cast_clickstream(
        existing_df.limit(0).unionByName(batch_df, allowMissingColumns=True)
    )
    candidates_df = cast_clickstream(existing_df.filter(date_filter(months)))
    if fits_broadcast(row_count, 8 * row_count):
        hashes_df = F.broadcast(incoming_df.selectExpr("xxhash64(*) as hash"))
        candidates_df = (
            candidates_df.selectExpr("*", "xxhash64(*) as hash")
            .join(hashes_df, "hash", "left_semi")
            .drop("hash")
        )

    def keep_distinct_new_rows(packed_df: DataFrame) -> DataFrame:
        grouped = packed_df.groupBy(*CLICK_KEYS, "packed")
        return grouped.agg(F.expr("bool_and(is_new) as is_new")).filter("is_new")

    combined_df = incoming_df.withColumn("is_new", F.lit(True)).unionByName(
        candidates_df.withColumn("is_new", F.lit(False))
    )
    return shuffle_with_packed_measures(combined_df, keep_distinct_new_rows, "is_new")


def _running_features_table(mart: Datamart) -> KeyedTable:
    """Return the running features table, which stores each mean's numerator and denominator in ``sums``."""
    return KeyedTable(
        mart.table(
            "live_click_features", CLICK_FEATURES_SCHEMA | {"sums": "array<double>"}
        ),
        ("customer_id",),
    )
