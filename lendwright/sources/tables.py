"""Parquet tables with overwrite, append and upsert operations. All overwrites are idempotent."""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lendwright.functions.literals import identifier
from lendwright.operators.joins import splittable_join
from lendwright.operators.lineage import measure
from lendwright.periods import date_filter
from lendwright.sources import files
from lendwright.sources.schemas import Schema, to_ddl, small_frame

log = logging.getLogger(__name__)

MONTH_PARTITION_COLUMNS = ("snapshot_date",)

# IDs make up much of every table and compress poorly with Spark's default codec.
COMPRESSION = "zstd"

# Partition values that Spark reads back as null. They are escaped with a marker that URL encoding never emits.
_NULL_PARTITION_VALUES = "'', '__HIVE_DEFAULT_PARTITION__'"
_ESCAPE_MARKER = "'~'"


@dataclass(frozen=True)
class Table:
    """A table backed by a directory of Parquet files. Concurrent writers are not supported.

    The table has the columns in ``schema``. If ``keeps_further`` is set, extra columns in incoming
    data are also preserved; they are null for rows written without them.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: tuple[str, ...] = ()
    keeps_further: bool = False

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        return self._read(self.path)

    def read_or_empty(self) -> DataFrame:
        return (
            self.read() if self.exists() else small_frame(self.spark, [], self.schema)
        )

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table and return its row count. Existing data is deleted before ``df`` is computed."""
        row_count = (
            self._write(self._arranged(df), self.path, "static", "count(*)") or 0
        )
        log.info("%s: %d rows", self.path, row_count)
        return row_count

    def replace_months(
        self, df: DataFrame, months: Sequence[date], clustered: bool = False
    ) -> dict[date, int]:
        """Overwrite the given months with the matching rows of ``df`` and return row counts by month.

        Other months are untouched. A single job writes all months, and none changes if it fails.
        For a single month, or if the input is already ``clustered``, the shuffle is skipped and each
        task writes one file per month. If months are nested under other partition columns, only
        partitions that receive rows are overwritten.
        """
        if not months:
            return {}
        self.recover()
        df = df.filter(date_filter(months))
        df = self._selected(df) if clustered or len(months) == 1 else self._arranged(df)
        table_existed = self.exists()
        # The counts are exact because the sketch has capacity for every month.
        counts_expr = f"approx_top_k(snapshot_date, {len(months)}, {2 * len(months)})"
        row_counts = dict.fromkeys(months, 0) | dict(
            self._write(df, self.path, "dynamic", counts_expr) or []
        )
        for month, row_count in row_counts.items():
            log.info("%s: %d rows for %s", self.path, row_count, month)
            if table_existed and not row_count:
                self._empty_month(month)
        return row_counts

    def append(self, df: DataFrame) -> None:
        self._write(self._arranged(df), self.path, "append")

    def append_once(
        self, build_df: Callable[[], DataFrame], marker_path: str, batch_id: int
    ) -> None:
        """Append the next batch in a sequence, or resume the append if ``marker_path`` already records it.

        Rows are staged and recorded in the marker file before their files are moved into the table.
        Once recorded, they are never recomputed on restart, so they may depend on the table's prior contents.
        """
        self.recover()
        last_batch_id, _, staging_dir = files.read_text(
            self.spark, marker_path
        ).partition(" ")
        if is_new := last_batch_id != str(batch_id):
            staging_dir = self._save_beside(self._arranged(build_df()), "append")
            files.write_text(self.spark, marker_path, f"{batch_id} {staging_dir}")
        files.move_data_files(self.spark, f"{self.path}/{staging_dir}/rows", self.path)
        if is_new:
            files.delete_working_copy(self.spark, f"{self.path}/{staging_dir}")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, which must not be derived from those partitions."""
        self._write(self._arranged(df), self.path, "dynamic")

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df``, replacing existing rows that match on ``keys`` and inserting the rest.

        The table must be partitioned by month, and the month must be one of the keys. Only the
        months present in ``df`` are read and rewritten.
        """
        self.recover()
        updates = measure(
            df.selectExpr(*self.schema), months="collect_set(snapshot_date)"
        )
        if updates["row_count"]:
            existing_df = self.read_or_empty().filter(date_filter(updates["months"]))
            unchanged_df = splittable_join(
                existing_df, updates.lookup.select(*keys), keys, "left_anti"
            )
            self._rewrite_partitions(
                self._arranged(
                    unchanged_df.unionByName(updates.rows, allowMissingColumns=True)
                )
            )

    def recover(self) -> None:
        """Complete an interrupted upsert. Call this before deriving any data from the table."""
        if staging_dir := files.read_text(self.spark, self._pending_note):
            log.warning("%s: finishing the interrupted %s", self.path, staging_dir)
            self._publish(staging_dir)

    @property
    def _pending_note(self) -> str:
        return f"{self.path}/_pending"

    @property
    def _columns_note(self) -> str:
        """Path of the metadata file listing extra columns, so readers need not scan every Parquet footer."""
        return f"{self.path}/_further_columns"

    @property
    def _text_keys(self) -> list[str]:
        return [name for name in self.partition_by if self.schema[name] == "string"]

    def _noted_columns(self) -> Schema:
        return (
            json.loads(files.read_text(self.spark, self._columns_note) or "{}")
            if self.keeps_further
            else {}
        )

    def _further_columns(self, df: DataFrame) -> Schema:
        return (
            {name: dtype for name, dtype in df.dtypes if name not in self.schema}
            if self.keeps_further
            else {}
        )

    def _read(self, path: str) -> DataFrame:
        """Read ``path``, decoding string partition values in an expression so partition pruning still applies."""
        schema = {**self.schema, **self._noted_columns()}
        decode_exprs = {
            name: f"url_decode(replace({name}, {_ESCAPE_MARKER})) as {name}"
            for name in self._text_keys
        }
        encoded_df = self.spark.read.schema(to_ddl(schema)).parquet(path)
        return encoded_df.selectExpr(
            *(decode_exprs.get(name, identifier(name)) for name in schema)
        )

    def _rewrite_partitions(self, df: DataFrame) -> None:
        """Overwrite partitions with rows derived from their current contents.

        A partition overwrite is not atomic, and the old rows are the only source of the new ones.
        The new rows are therefore staged and marked as pending first, so that ``recover`` can
        republish them after an interruption.
        """
        staging_dir = self._save_beside(df, "rewrite")
        files.write_text(self.spark, self._pending_note, staging_dir)
        self._publish(staging_dir)
        files.delete_working_copy(self.spark, f"{self.path}/{staging_dir}")

    def _save_beside(self, df: DataFrame, operation: str) -> str:
        """Write ``df`` to a new staging directory that table readers ignore, and return its name."""
        staging_dir = f"_{operation}-{uuid.uuid4().hex}"
        self._write(df, f"{self.path}/{staging_dir}/rows", "append")
        return staging_dir

    def _publish(self, staging_dir: str) -> None:
        self._write(self._read(f"{self.path}/{staging_dir}/rows"), self.path, "dynamic")
        files.write_text(self.spark, self._pending_note, "")

    def _selected(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *map(identifier, [*self.schema, *self._further_columns(df)])
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Select the table's columns and rebalance by partition columns; AQE splits oversized partitions."""
        df = self._selected(df)
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def _empty_month(self, month: date) -> None:
        """Truncate a month's partition. Dynamic overwrite skips months with no new rows, leaving stale data."""
        partition_path = f"{self.path}/snapshot_date={month}"
        if files.exists(self.spark, partition_path):
            small_frame(self.spark, [], self.schema).drop(
                "snapshot_date"
            ).write.parquet(partition_path, mode="overwrite")

    def _write(self, df: DataFrame, path: str, mode: str, agg_expr: str | None = None):
        """Write ``df`` and return the observed value of ``agg_expr``, or None if Spark detects empty input.

        ``mode`` is 'append' or a partition overwrite mode: 'static' or 'dynamic'.
        """
        observation = Observation()
        if agg_expr:
            df = df.observe(observation, F.expr(f"{agg_expr} as result"))
        for name in self._text_keys:
            df = df.withColumn(
                name,
                F.expr(
                    f"if({name} in ({_NULL_PARTITION_VALUES}), {_ESCAPE_MARKER}, '') || url_encode({name})"
                ),
            )
        writer = df.write.option("compression", COMPRESSION).partitionBy(
            *self.partition_by
        )
        if mode == "append":
            writer.parquet(path, mode="append")
        else:
            writer.option("partitionOverwriteMode", mode).parquet(
                path, mode="overwrite"
            )
        recorded_cols = self._noted_columns()
        if (merged_cols := recorded_cols | self._further_columns(df)) != recorded_cols:
            files.write_text(self.spark, self._columns_note, json.dumps(merged_cols))
        return observation.get.get("result") if agg_expr else None
