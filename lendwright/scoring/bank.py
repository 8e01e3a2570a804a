"""The model bank: a registry table with one row per model, holding its parameters and preprocessing."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwright.datamart.layout import Datamart
from lendwright.scoring.models import Input, Model, Node
from lendwright.sources.schemas import MODEL_BANK, small_frame
from lendwright.sources.tables import Table


def read_models(model_bank_df: DataFrame, *names: str) -> list[Model]:
    """Load the named models (all by default) from a DataFrame with the model bank schema, sorted by name."""
    rows = (
        model_bank_df.filter(F.col("model_name").isin(*names))
        if names
        else model_bank_df
    ).collect()
    if missing_names := set(names) - {row.model_name for row in rows}:
        raise LookupError(
            f"the bank holds no model named {', '.join(sorted(missing_names))}"
        )
    return [
        Model(
            row.model_name,
            row.model_kind,
            row.train_date,
            row.intercept,
            tuple(Input(*model_input) for model_input in row.inputs),
            tuple(Node(*node) for node in row.nodes),
        )
        for row in sorted(rows, key=lambda row: row.model_name)
    ]


@dataclass(frozen=True)
class ModelBank:
    """A model registry backed by a datamart table partitioned by model name."""

    mart: Datamart

    @property
    def table(self) -> Table:
        return self.mart.table("models_bank", MODEL_BANK, ("model_name",))

    def holds(self, name: str) -> bool:
        return (
            self.table.exists()
            and not self.table.read().filter(F.col("model_name") == name).isEmpty()
        )

    def load(self, *names: str) -> list[Model]:
        """Load the named models, or all models if no name is given."""
        return read_models(self.table.read_or_empty(), *names)

    def save(self, *models: Model) -> None:
        """Save the models, overwriting any existing models with the same name."""
        rows = [[getattr(model, field) for field in MODEL_BANK] for model in models]
        self.table.replace_partitions(small_frame(self.mart.spark, rows, MODEL_BANK))
