"""Shared DataFrame helpers for the corpus operators: document keys and lookup joins."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwright.llm.sieve import USEFUL_KEYS, Sieve
from lendwright.operators.joins import splittable_join
from lendwright.operators.lineage import (
    MeasuredCheckpoint,
    measure,
    materialize_as_parquet,
)

# Maximum size of a broadcast hash table and its per-row overhead, both in bytes.
LOOKUP_BYTES = 48 * 2**20
ROW_OVERHEAD = 48

# Supported join types, and whether each one returns unmatched rows.
_KEEPS_UNMATCHED = {"inner": False, "left_semi": False, "left": True, "left_anti": True}


def document_key(id_column: str = "doc_id") -> Column:
    """Build a composite document key that sorts by id (nulls last), then by text hash.

    Rows with the same id and text are treated as one document and all receive the same result.
    """
    numeric_id = F.col(id_column).cast("long")
    return F.struct(
        numeric_id.isNull().alias("unnumbered"),
        numeric_id.alias("id"),
        F.xxhash64("text").alias("text_hash"),
    )


def sanitized_text() -> Column:
    """Return ``text`` with invalid UTF-8 replaced and nulls converted to empty strings."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def wrap_with_key(docs_df: DataFrame) -> DataFrame:
    """Add a document ``key`` and nest the input in a ``row`` struct to avoid collisions with intermediate columns."""
    return docs_df.select(document_key().alias("key"), F.struct("*").alias("row"))


def unwrap_with_results(rows: DataFrame, **results: Column) -> DataFrame:
    """Reverse ``wrap_with_key`` and add result columns, overwriting input columns with the same names."""
    column_names = rows.schema["row"].dataType.names
    input_columns = [
        results.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in column_names
    ]
    return rows.select(
        *input_columns, *(column.alias(name) for name, column in results.items())
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | MeasuredCheckpoint,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a large DataFrame to a lookup table with few rows per join key.

    The lookup table is materialized once and its size measured. A small table is broadcast to avoid
    shuffling ``rows``. Otherwise a ``Sieve`` of its keys is broadcast as a prefilter, and only the rows
    that pass are shuffled. If there are too many keys for a prefilter, all rows are shuffled.
    Spark can split skewed keys in both cases.
    """
    if how not in _KEEPS_UNMATCHED:
        raise ValueError(f"how must be one of {list(_KEEPS_UNMATCHED)}")
    lookup = lookup if isinstance(lookup, MeasuredCheckpoint) else measure(lookup)
    can_broadcast = (
        lookup["byte_count"] + ROW_OVERHEAD * lookup["row_count"] <= LOOKUP_BYTES
    )
    if can_broadcast:
        return rows.join(F.broadcast(lookup.rows), list(join_keys), how)
    if lookup["row_count"] > USEFUL_KEYS:
        return shuffled_join(rows, lookup.rows, join_keys, how)
    prefilter = Sieve.of(lookup, join_keys)
    joined_df = shuffled_join(prefilter.passed(rows), lookup.rows, join_keys, how)
    return (
        joined_df.unionByName(prefilter.held_back(rows), allowMissingColumns=True)
        if _KEEPS_UNMATCHED[how]
        else joined_df
    )


def shuffled_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two corpus-scale tables, regardless of Spark's size estimates. Skewed keys are split."""
    return splittable_join(rows, lookup_df.hint("merge"), join_keys, how)


def materialize_and_release_shuffle(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize the result of large shuffles and trigger shuffle file cleanup before the next ones start.

    Spark's ContextCleaner relies on driver JVM garbage collection, which otherwise may not run for 30 minutes.
    """
    materialized_df = materialize_as_parquet(rows, purpose)
    rows.sparkSession._jvm.System.gc()
    return materialized_df


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def array_constant(values: list, element_type: str) -> Column:
    """Build an array from JSON. Spark constant-folds this much faster than it handles one literal per value."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
