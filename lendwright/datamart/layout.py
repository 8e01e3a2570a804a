"""Storage paths, schemas and partitioning of the datamart tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lendwright.datamart.attributes import (
    GOLD_ATTRIBUTES_SCHEMA,
    SILVER_ATTRIBUTES_SCHEMA,
)
from lendwright.datamart.clickstream import CLICK_FEATURES_SCHEMA
from lendwright.datamart.features import FEATURE_STORE_SCHEMA
from lendwright.datamart.financials import (
    GOLD_FINANCIALS_SCHEMA,
    SILVER_FINANCIALS_SCHEMA,
)
from lendwright.datamart.ledger import (
    LABELS_SCHEMA,
    LOAN_DIMENSION_SCHEMA,
    LOAN_PRODUCTS_SCHEMA,
    SILVER_LEDGER_SCHEMA,
)
from lendwright.runtime import scratch_path
from lendwright.sources.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    FINANCIALS,
    LEDGER,
    Schema,
)
from lendwright.sources.tables import MONTH_PARTITION_COLUMNS, Table

TABLES = {
    "bronze_ledger": (LEDGER, MONTH_PARTITION_COLUMNS),
    "bronze_clickstream": (CLICKSTREAM, MONTH_PARTITION_COLUMNS),
    "bronze_attributes": (ATTRIBUTES, ()),
    "bronze_financials": (FINANCIALS, ()),
    "silver_ledger": (SILVER_LEDGER_SCHEMA, MONTH_PARTITION_COLUMNS),
    "silver_loan_products": (LOAN_PRODUCTS_SCHEMA, ()),
    "silver_loan_dimension": (LOAN_DIMENSION_SCHEMA, ()),
    "silver_attributes": (SILVER_ATTRIBUTES_SCHEMA, ()),
    "silver_financials": (SILVER_FINANCIALS_SCHEMA, ()),
    "silver_clickstream": (CLICKSTREAM, MONTH_PARTITION_COLUMNS),
    "gold_label_store": (LABELS_SCHEMA, MONTH_PARTITION_COLUMNS),
    "gold_loan_products": (LOAN_PRODUCTS_SCHEMA, ()),
    "gold_loan_dimension": (LOAN_DIMENSION_SCHEMA, ()),
    "gold_attributes": (GOLD_ATTRIBUTES_SCHEMA, ()),
    "gold_financials": (GOLD_FINANCIALS_SCHEMA, ()),
    "gold_click_features": (CLICK_FEATURES_SCHEMA, ()),
    "gold_feature_store": (FEATURE_STORE_SCHEMA, MONTH_PARTITION_COLUMNS),
}

# Bronze tables retain all source columns. The others listed here carry extra click measures and loan types.
TABLES_WITH_EXTRA_COLUMNS = (
    *(name for name in TABLES if name.startswith("bronze")),
    "silver_clickstream",
    "gold_financials",
    "gold_click_features",
    "gold_feature_store",
)


@dataclass(frozen=True)
class Datamart:
    """The tables under one root directory: ``mart["gold_label_store"]`` is stored in ``gold/label_store``."""

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Datamart":
        """Create an empty datamart in shared scratch storage, for runs that only need temporary tables."""
        return cls(spark, scratch_path(spark, "datamart"))

    def __getitem__(self, name: str) -> Table:
        return self.table(name, *TABLES[name])

    def path(self, name: str) -> str:
        return f"{self.root}/{name.replace('_', '/', 1)}"

    def table(
        self, name: str, schema: Schema, partition_by: tuple[str, ...] = ()
    ) -> Table:
        return Table(
            self.spark,
            self.path(name),
            schema,
            partition_by,
            name in TABLES_WITH_EXTRA_COLUMNS,
        )

    def store(
        self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()
    ) -> DataFrame:
        """Overwrite a table using the DataFrame's schema, and read it back."""
        table = self.table(name, dict(df.dtypes), partition_by)
        table.replace(df)
        return table.read()
