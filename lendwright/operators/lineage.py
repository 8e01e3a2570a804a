"""Materialise DataFrames in storage that survives executor loss, and measure them for broadcast joins."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lendwright.functions.literals import identifier
from lendwright.runtime import scratch_path, shared_folder

# A broadcast table is held in memory several times: as rows, as a hash table and in serialised form.
# Each row adds about 100 bytes of overhead, so the row count is limited too.
BROADCAST_BYTES = 32 * 2**20
MAX_BROADCAST_ROWS = 2**19


@dataclass(frozen=True)
class MeasuredCheckpoint:
    """A checkpointed DataFrame with its ``row_count``, ``byte_count`` and any custom metrics, keyed by name."""

    rows: DataFrame
    measures: dict

    def __getitem__(self, name: str):
        return self.measures[name]

    @property
    def is_small(self) -> bool:
        return fits_broadcast(self["row_count"], self["byte_count"])

    @property
    def lookup(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is small enough; otherwise joining it requires a shuffle."""
        return F.broadcast(self.rows) if self.is_small else self.rows


def fits_broadcast(row_count: int, byte_count: int) -> bool:
    """Return whether a table with this row count and data size is small enough for a broadcast hash join."""
    return row_count <= MAX_BROADCAST_ROWS and byte_count <= BROADCAST_BYTES


def checkpoint(rows: DataFrame) -> DataFrame:
    """Write a reliable checkpoint to the shared folder. Intended for DataFrames with few columns."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def measure(rows: DataFrame, **metrics: str) -> MeasuredCheckpoint:
    """Checkpoint a DataFrame, computing its size and the given aggregate expressions in the same pass."""
    row_bytes = " + ".join(
        _byte_size_expr(identifier(name), dtype) for name, dtype in rows.dtypes
    )
    metrics |= {"row_count": "count(*)", "byte_count": f"coalesce(sum({row_bytes}), 0)"}
    aggregates = [
        F.expr(f"{expression} as {name}") for name, expression in metrics.items()
    ]
    observation = Observation()
    checkpointed_df = checkpoint(rows.observe(observation, *aggregates))
    # Spark reports no observed metrics when it skips an empty plan, so fall back to an aggregation.
    return MeasuredCheckpoint(
        checkpointed_df,
        observation.get or checkpointed_df.agg(*aggregates).first().asDict(),
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and add a broadcast hint if it is small enough."""
    return measure(rows).lookup


def materialize_as_parquet(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a wide DataFrame to the shared folder as Parquet and read it back, so later scans can prune columns."""
    spark = rows.sparkSession
    path = scratch_path(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _byte_size_expr(column: str, kind: str) -> str:
    if kind in ("string", "binary"):
        return f"8L + coalesce(octet_length({column}), 0)"
    return (
        f"8L + 8L * coalesce(octet_length(string({column})), 0)"
        if "<" in kind
        else "8L"
    )
