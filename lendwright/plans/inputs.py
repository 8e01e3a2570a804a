"""Read the lender's source tables from a directory and derive the datamart tables without writing them."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lendwright.datamart.attributes import attribute_features, clean_attributes
from lendwright.datamart.clickstream import (
    Activity,
    clean_clickstream,
    build_customer_click_features,
    find_customers_with_history,
)
from lendwright.datamart.features import (
    APPLICATION_KEYS,
    CATEGORICAL_FEATURES,
    join_applications,
    join_feature_store,
)
from lendwright.datamart.financials import clean_financials, financial_features
from lendwright.datamart.ledger import derive_arrears, label_loans, build_loan_dimension
from lendwright.datamart.loan_types import EXTRA_COUNTS_COLUMN
from lendwright.monitoring.outcomes import with_outcomes
from lendwright.operators.joins import splittable_join
from lendwright.operators.lineage import broadcast_if_small
from lendwright.periods import CLICKSTREAM_MONTHS, LEDGER_MONTHS, WINDOWS, date_filter
from lendwright.runtime import run_in_parallel
from lendwright.scoring.bank import read_models
from lendwright.scoring.models import Model
from lendwright.sources.extracts import read_input
from lendwright.training.rows import ROW_COLUMNS, labelled_rows


@dataclass(frozen=True)
class LenderData:
    """Provides input tables as ``data[name]`` and derived DataFrames as properties.

    The DataFrames are lazy, except that outlier fences and key counts are computed eagerly.
    """

    spark: SparkSession
    data_dir: str

    def __getitem__(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    @cached_property
    def ledger(self) -> DataFrame:
        return self["loan_ledger"].filter(date_filter(LEDGER_MONTHS))

    @cached_property
    def arrears(self) -> DataFrame:
        return derive_arrears(self.ledger)

    @cached_property
    def loans(self) -> DataFrame:
        return build_loan_dimension(self.ledger)

    @cached_property
    def labels(self) -> DataFrame:
        return label_loans(self.arrears)

    @cached_property
    def clickstream(self) -> DataFrame:
        return self["clickstream"].filter(date_filter(CLICKSTREAM_MONTHS))

    @cached_property
    def silver_clickstream(self) -> DataFrame:
        return clean_clickstream(self.clickstream)

    @cached_property
    def activity(self) -> Activity:
        return Activity(self.clickstream, raw=True)

    @cached_property
    def click_features(self) -> DataFrame:
        return build_customer_click_features(self.activity, self.loans)

    @cached_property
    def customers_with_clicks(self) -> DataFrame:
        return find_customers_with_history(self.clickstream, self.loans)

    @cached_property
    def attribute_features(self) -> DataFrame:
        return attribute_features(clean_attributes(self["customer_attributes"]))

    @cached_property
    def silver_financials(self) -> DataFrame:
        return clean_financials(self["customer_financials"])

    @cached_property
    def financial_features(self) -> DataFrame:
        """The standard features only, so that plan output schemas do not depend on the data."""
        return financial_features(self.silver_financials).drop(EXTRA_COUNTS_COLUMN)

    @cached_property
    def applications(self) -> DataFrame:
        return join_applications(self.attribute_features, self.financial_features)

    @cached_property
    def application_keys(self) -> DataFrame:
        """The customer and date of each feature store row, computed without any cleaning or fitting."""
        attributes_df = self["customer_attributes"]
        financials_df = self["customer_financials"]
        return join_applications(
            attributes_df.select(*APPLICATION_KEYS),
            financials_df.select(*APPLICATION_KEYS),
        )

    @cached_property
    def application_categories(self) -> DataFrame:
        """The categorical features of each feature store row, computed without fitting outlier fences."""
        financials_df = financial_features(
            clean_financials(self["customer_financials"], fences={})
        )
        return join_applications(self.attribute_features, financials_df).select(
            *APPLICATION_KEYS, *CATEGORICAL_FEATURES
        )

    @cached_property
    def store(self) -> DataFrame:
        return join_feature_store(
            *run_in_parallel(
                self.spark, lambda: self.applications, lambda: self.click_features
            )
        )

    def store_on(self, snapshot_date: date) -> DataFrame:
        """Return the feature store rows for one date, computing click features only for that date's applicants."""
        is_on_date = date_filter([snapshot_date])

        def build_applications() -> DataFrame:
            return join_applications(
                self.attribute_features.filter(is_on_date),
                self.financial_features.filter(is_on_date),
            )

        def build_click_features() -> DataFrame:
            customers_df = self["customer_attributes"].unionByName(
                self["customer_financials"], allowMissingColumns=True
            )
            applicants_df = broadcast_if_small(
                customers_df.filter(is_on_date).select("customer_id").distinct()
            )
            clicks_df = splittable_join(
                self.clickstream, applicants_df, ["customer_id"], "left_semi"
            )
            return build_customer_click_features(
                Activity(clicks_df, raw=True), self.loans
            )

        return join_feature_store(
            *run_in_parallel(self.spark, build_applications, build_click_features)
        )

    @cached_property
    def labelled_rows(self) -> DataFrame:
        store_df, keys_df = run_in_parallel(
            self.spark, lambda: self.store, lambda: self.application_keys
        )
        return labelled_rows(store_df, self.labels, store_keys=keys_df)

    @cached_property
    def labelled_keys(self) -> DataFrame:
        return labelled_rows(self.application_keys, self.labels).select(*ROW_COLUMNS)

    @cached_property
    def development_rows(self) -> DataFrame:
        return self.labelled_rows.filter(WINDOWS.development.holds())

    @cached_property
    def development_categories(self) -> DataFrame:
        return labelled_rows(self.application_categories, self.labels).filter(
            WINDOWS.development.holds()
        )

    @cached_property
    def score_outcomes(self) -> DataFrame:
        return with_outcomes(self["model_scores"], self.labels)

    @cached_property
    def models(self) -> list[Model]:
        return read_models(self["model_bank"])
