"""Restartable streaming sinks for the datamart."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendwright.datamart.layout import Datamart
from lendwright.sources import files
from lendwright.sources.schemas import to_ddl, small_frame
from lendwright.sources.tables import Table

Trigger = Mapping[str, object]

# Process all available data and stop. Pass {"processingTime": "10 minutes"} to keep running.
AVAILABLE_NOW: Trigger = {"availableNow": True}

BATCHES_PER_SNAPSHOT = 10


def for_each_batch(
    rows: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    mart: Datamart,
    job: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch of new or updated rows. A restart may replay the last batch."""
    writer = rows.writeStream.outputMode("update").foreachBatch(process_batch)
    return (
        writer.option("checkpointLocation", _checkpoint_folder(mart, job))
        .trigger(**trigger)
        .start()
    )


def append_batch(
    mart: Datamart, name: str, rows: Callable[[], DataFrame], job: str, batch_id: int
) -> None:
    """Append a job's micro-batch to a regular datamart table exactly once, even if it is replayed."""
    mart[name].append_once(
        rows, f"{_checkpoint_folder(mart, job)}/appended_to_{name}", batch_id
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key, for streaming upserts.

    A batch writes only its changed rows, so its cost does not grow with the table. Every tenth
    batch writes a full snapshot instead, and reads merge that with the later deltas. A batch
    becomes visible atomically when the ``_latest`` marker is updated, and rewriting it is idempotent.

    A writer deletes its own batch directories once two snapshots have superseded them, which
    gives readers ten batches to finish. Directories from earlier runs are not deleted.
    """

    table: Table
    keys: tuple[str, ...]
    _written: set[int] = field(default_factory=set, init=False, compare=False)

    def put(self, rows: DataFrame, batch_id: int) -> None:
        changes = rows.selectExpr(*self.table.schema, f"{batch_id}L as batch_id")
        if batch_id and batch_id % BATCHES_PER_SNAPSHOT == 0:
            changes = self._newest(changes.unionByName(self._changes(batch_id - 1)))
        changes.write.parquet(self._folder(batch_id), mode="overwrite")
        files.write_text(self.table.spark, self._latest_note, str(batch_id))
        self._written.add(batch_id)
        min_retained_id = (batch_id // BATCHES_PER_SNAPSHOT - 1) * BATCHES_PER_SNAPSHOT
        for expired_id in [
            written_id for written_id in self._written if written_id < min_retained_id
        ]:
            files.delete_working_copy(self.table.spark, self._folder(expired_id))
            self._written.remove(expired_id)

    def read(
        self, as_of: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally as of batch ``as_of`` and filtered to the keys in ``among``."""
        if as_of is None:
            as_of = int(files.read_text(self.table.spark, self._latest_note) or -1)
        if as_of < 0:
            return small_frame(self.table.spark, [], self.table.schema)
        changes = self._changes(as_of)
        if among is not None:
            changes = changes.join(among, list(self.keys), "left_semi")
        return self._newest(changes).selectExpr(*self.table.schema)

    @property
    def _latest_note(self) -> str:
        return f"{self.table.path}/_latest"

    def _folder(self, batch_id: int) -> str:
        return f"{self.table.path}/batch-{batch_id}"

    def _changes(self, last: int) -> DataFrame:
        batch_paths = map(
            self._folder, range(last - last % BATCHES_PER_SNAPSHOT, last + 1)
        )
        return self.table.spark.read.schema(
            to_ddl({**self.table.schema, "batch_id": "bigint"})
        ).parquet(*batch_paths)

    def _newest(self, changes: DataFrame) -> DataFrame:
        return (
            changes.groupBy(*self.keys)
            .agg(F.expr("max_by(struct(*), batch_id) as newest"))
            .select("newest.*")
        )


def _checkpoint_folder(mart: Datamart, job: str) -> str:
    return mart.path(f"checkpoints_{job}")
