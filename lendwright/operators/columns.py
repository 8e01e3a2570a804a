"""Operators for casting, adding and unpivoting columns, and for repartitioning DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwright.functions.literals import identifier, text_at
from lendwright.functions.parsing import safe_cast
from lendwright.functions.wide import without_whole_stage_codegen


def cast_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select the schema's columns and cast them to its types. Values that cannot be cast become null."""
    source_types = {name.lower(): dtype for name, dtype in df.dtypes}
    casts = {
        name: safe_cast(identifier(name), source_types[name], dtype)
        for name, dtype in schema.items()
        if source_types.get(name, dtype) != dtype
    }
    return df.withColumns(casts).selectExpr(
        *(f"{name} as {name}" for name in map(identifier, schema))
    )


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns through a generator so that Catalyst cannot inline them into downstream filters."""
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def spread(df: DataFrame, max_split_factor: int = 8) -> DataFrame:
    """Repartition ahead of expensive processing if the current partitions would leave at least half the cores idle."""
    if df.isStreaming:
        return df
    num_partitions = df.rdd.getNumPartitions()
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min(cores, max_split_factor * num_partitions))
        if 0 < 2 * num_partitions <= cores
        else df
    )


def melt(
    df: DataFrame,
    id_columns: Sequence[str],
    features: Sequence[str],
    value_type: str = "double",
) -> DataFrame:
    """Unpivot ``features`` into ``feature`` and ``value`` columns, keeping null values.

    Exploding an array generates one short loop, whereas ``unpivot`` generates code per column.
    """
    values = ", ".join(f"cast({identifier(name)} as {value_type})" for name in features)
    return (
        df.selectExpr(
            *id_columns, f"{without_whole_stage_codegen(f'array({values})')} as _values"
        )
        .selectExpr(*id_columns, "posexplode_outer(_values) as (_place, value)")
        .selectExpr(*id_columns, f"{text_at('_place', features)} as feature", "value")
    )
