"""The ten stages that build the datamart.

Stages are idempotent: each reads only the extracts or upstream tables and overwrites its output.
Any stage can therefore run on its own, and an interrupted build can safely be rerun.
A malformed record in an extract fails its stage and leaves the existing table unchanged.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame

from lendwright.datamart.attributes import attribute_features, clean_attributes
from lendwright.datamart.clickstream import (
    Activity,
    clean_clickstream,
    build_customer_click_features,
)
from lendwright.datamart.features import join_applications, join_feature_store
from lendwright.datamart.financials import clean_financials, financial_features
from lendwright.datamart.layout import TABLES, Datamart
from lendwright.datamart.ledger import (
    DEFAULT_RULE,
    DefaultRule,
    derive_arrears,
    label_loans,
    build_loan_dimension,
    build_loan_products,
)
from lendwright.operators.lineage import materialize_as_parquet
from lendwright.periods import CLICKSTREAM_MONTHS, LEDGER_MONTHS
from lendwright.runtime import run_in_parallel
from lendwright.sources.extracts import MULTI_LINE_EXTRACTS, read_extract


@dataclass(frozen=True)
class LoadConfig:
    """Settings for a datamart load. ``extracts_dir`` holds a file or directory ``<extract>.csv`` for each extract.

    Only the extracts listed in ``multi_line`` may have line breaks inside quoted fields.
    """

    extracts_dir: str
    ledger_months: Sequence[date] = LEDGER_MONTHS
    clickstream_months: Sequence[date] = CLICKSTREAM_MONTHS
    rule: DefaultRule = DEFAULT_RULE
    multi_line: Sequence[str] = MULTI_LINE_EXTRACTS


def land_ledger(mart: Datamart, load: LoadConfig) -> dict[date, int]:
    """Write the configured months of the raw ledger extract to bronze, and return row counts by month."""
    return mart["bronze_ledger"].replace_months(
        _load_extract(mart, load, "loan_ledger"), load.ledger_months, clustered=True
    )


def land_clickstream(mart: Datamart, load: LoadConfig) -> dict[date, int]:
    """Write the configured months of the raw clickstream extract to bronze, and return row counts by month."""
    clicks = _load_extract(mart, load, "clickstream")
    return mart["bronze_clickstream"].replace_months(
        clicks, load.clickstream_months, clustered=True
    )


def land_attributes(mart: Datamart, load: LoadConfig) -> int:
    """Write the full raw attributes extract to bronze, and return its row count."""
    return mart["bronze_attributes"].replace(
        _load_validated_extract(mart, load, "customer_attributes")
    )


def land_financials(mart: Datamart, load: LoadConfig) -> int:
    """Write the full raw financials extract to bronze, and return its row count."""
    return mart["bronze_financials"].replace(
        _load_validated_extract(mart, load, "customer_financials")
    )


def refine_ledger(mart: Datamart, load: LoadConfig) -> None:
    """Derive arrears for the configured months, and rebuild both loan dimensions from all stored months."""
    mart["bronze_ledger"].recover()
    bronze = mart["bronze_ledger"].read()
    run_in_parallel(
        mart.spark,
        lambda: mart["silver_ledger"].replace_months(
            derive_arrears(bronze), load.ledger_months, clustered=True
        ),
        lambda: mart["silver_loan_products"].replace(build_loan_products(bronze)),
        lambda: mart["silver_loan_dimension"].replace(build_loan_dimension(bronze)),
    )


def refine_clickstream(mart: Datamart, load: LoadConfig) -> None:
    """Drop exact duplicates from the configured months."""
    clicks = clean_clickstream(mart["bronze_clickstream"].read())
    mart["silver_clickstream"].replace_months(
        clicks, load.clickstream_months, clustered=True
    )


def refine_attributes(mart: Datamart, load: LoadConfig) -> None:
    """Cast the attributes to their schema and set invalid values to null."""
    mart["silver_attributes"].replace(
        clean_attributes(mart["bronze_attributes"].read())
    )


def refine_financials(mart: Datamart, load: LoadConfig) -> None:
    """Parse and validate the financials, with outlier fences fitted on the whole table."""
    mart["silver_financials"].replace(
        clean_financials(mart["bronze_financials"].read())
    )


def publish_labels(mart: Datamart, load: LoadConfig) -> None:
    """Label the loans that reach the rule's month on book in the configured months."""
    labels = label_loans(mart["silver_ledger"].read(), load.rule)
    mart["gold_label_store"].replace_months(labels, load.ledger_months, clustered=True)


def publish_features(mart: Datamart, load: LoadConfig) -> None:
    """Promote the loan dimensions to gold unchanged, and build the feature tables and the feature store."""
    loans = mart["silver_loan_dimension"].read()
    clicks = mart["silver_clickstream"].read()
    write_feature_tables(
        mart,
        gold_loan_products=mart["silver_loan_products"].read,
        gold_loan_dimension=lambda: loans,
        gold_attributes=lambda: attribute_features(mart["silver_attributes"].read()),
        gold_financials=lambda: financial_features(mart["silver_financials"].read()),
        gold_click_features=lambda: build_customer_click_features(
            Activity(clicks), loans
        ),
    )


def write_feature_tables(mart: Datamart, **builders: Callable[[], DataFrame]) -> None:
    """Write the given gold tables in parallel, then join the stored feature tables into the feature store."""

    def write_table(name: str) -> None:
        mart[name].replace(builders[name]())

    run_in_parallel(mart.spark, *(partial(write_table, name) for name in builders))
    applications = join_applications(
        mart["gold_attributes"].read(), mart["gold_financials"].read()
    )
    mart["gold_feature_store"].replace(
        join_feature_store(applications, mart["gold_click_features"].read())
    )


STAGES = {
    "bronze_ledger": land_ledger,
    "bronze_clickstream": land_clickstream,
    "bronze_attributes": land_attributes,
    "bronze_financials": land_financials,
    "silver_ledger": refine_ledger,
    "silver_clickstream": refine_clickstream,
    "silver_attributes": refine_attributes,
    "silver_financials": refine_financials,
    "gold_labels": publish_labels,
    "gold_features": publish_features,
}


def run_stages(mart: Datamart, load: LoadConfig, *names: str) -> None:
    """Run the named stages sequentially. Nothing runs if any name is unknown."""
    if unknown := [name for name in names if name not in STAGES]:
        raise ValueError(
            f"there is no stage {unknown[0]!r}; the stages are {', '.join(STAGES)}"
        )
    for name in names:
        STAGES[name](mart, load)


def build_datamart(mart: Datamart, load: LoadConfig) -> None:
    """Run all stages: bronze and silver for the four extracts in parallel, then labels and features."""
    run = partial(run_stages, mart, load)
    sources = ("ledger", "clickstream", "attributes", "financials")
    run_in_parallel(
        mart.spark,
        *(partial(run, f"bronze_{source}", f"silver_{source}") for source in sources),
    )
    run_in_parallel(
        mart.spark, partial(run, "gold_labels"), partial(run, "gold_features")
    )


def count_table_rows(mart: Datamart) -> DataFrame:
    """Return the row count of each table. The counts come from the Parquet footers."""

    def count_rows(name: str) -> DataFrame:
        layer = name.partition("_")[0]
        return (
            mart[name]
            .read()
            .selectExpr(
                f"'{name}' as table_name",
                f"'{layer}' as layer",
                "count(*) as row_count",
            )
        )

    return reduce(
        DataFrame.unionByName,
        run_in_parallel(mart.spark, *(partial(count_rows, name) for name in TABLES)),
    )


def _load_extract(mart: Datamart, load: LoadConfig, name: str) -> DataFrame:
    return read_extract(mart.spark, load.extracts_dir, name, load.multi_line)


def _load_validated_extract(mart: Datamart, load: LoadConfig, name: str) -> DataFrame:
    """Materialize an extract so that a malformed record fails the load before the existing table is overwritten."""
    return materialize_as_parquet(_load_extract(mart, load, name), name)
