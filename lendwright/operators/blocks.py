"""Pack rows into NumPy blocks for iterative training that scans the same data many times.

Blocks are packed once and checkpointed, so later passes skip row conversion and tolerate
executor loss. Each pass returns only fixed-size sums, which are combined by tree aggregation.
"""

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from lendwright.operators.lineage import checkpoint
from lendwright.runtime import ship_package

Block = dict[str, Any]

# Approximate number of partial sums merged by one task, or by the driver, during tree aggregation.
FAN_IN = 16

# Cached blocks are checkpointed after this many updates to bound recomputation after executor loss.
CHANGES_PER_CHECKPOINT = 20

# Blocks reach the JVM already serialised. A serialised storage level would compress them and decompress on every pass.
CACHE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# Array arithmetic runs in chunks of about this many elements so that they fit in the CPU cache.
CHUNK_CELLS = 2**14


@dataclass(frozen=True)
class Blocks:
    """A checkpointed DataFrame with one serialised block per row."""

    frame: DataFrame

    @classmethod
    def pack(
        cls,
        rows: DataFrame,
        build: Callable[[pa.RecordBatch], Block],
        block_rows: int = 1,
    ) -> "Blocks":
        """Pack rows into blocks, combining a partition's Arrow batches until each block reaches ``block_rows``."""
        ship_package(rows.sparkSession)

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _coalesce_batches(batches, block_rows):
                yield pa.record_batch({"payload": [pickle.dumps(build(batch))]})

        return cls(checkpoint(rows.mapInArrow(pack_partition, "payload binary")))

    def to_rows(
        self, to_batches: Callable[[Block], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        def unpack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for payload in (
                payload for batch in batches for payload in batch["payload"]
            ):
                yield from to_batches(pickle.loads(payload.as_buffer()))

        return self.frame.mapInArrow(unpack_partition, schema)

    @contextmanager
    def cached(
        self, prepare: Callable[[Block], Block] = dict
    ) -> Iterator["CachedBlocks"]:
        """Cache the prepared blocks on the executors during a fit and unpersist them on exit."""
        blocks = CachedBlocks(
            self.frame.rdd.map(lambda row: prepare(pickle.loads(row.payload)))
        )
        try:
            yield blocks
        finally:
            blocks.release()


class CachedBlocks:
    """Blocks persisted to executor memory and disk. An RDD avoids query planning overhead over hundreds of passes."""

    def __init__(self, blocks: RDD):
        self._versions = [blocks.persist(CACHE_LEVEL)]
        self._changes = 0

    def change(self, change: Callable[[Block], Block]) -> None:
        """Apply ``change`` to each block lazily, as part of the next pass."""
        self._versions.append(self._versions[-1].map(change).persist(CACHE_LEVEL))
        self._changes += 1
        if self._changes % CHANGES_PER_CHECKPOINT == 0:
            self._versions[-1].checkpoint()

    def total(self, summarise: Callable[[Block], list[np.ndarray]]) -> list[np.ndarray]:
        """Sum the per-block arrays from ``summarise`` element-wise. Return an empty list if there are no blocks."""
        blocks = self._versions[-1]
        depth = math.ceil(math.log(max(blocks.getNumPartitions(), 2), FAN_IN))
        sums = blocks.mapPartitions(
            partial(_summarise_blocks, summarise)
        ).treeAggregate([], _add_summaries, _add_summaries, depth)
        self.release(keep=1)
        return sums

    def release(self, keep: int = 0) -> None:
        """Unpersist all but the latest ``keep`` versions of the blocks."""
        while len(self._versions) > keep:
            self._versions.pop(0).unpersist()


def as_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert a column of equal-length double arrays to a matrix, with nulls as NaN."""
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), len(list_array[0]))
    )


def _summarise_blocks(
    summarise: Callable[[Block], list[np.ndarray]], blocks: Iterable[Block]
) -> Iterator[list[np.ndarray]]:
    _freeze_modules()
    return (summarise(block) for block in blocks)


@cache
def _freeze_modules() -> None:
    """Freeze live objects so the Python worker's garbage collection after each task skips imported modules."""
    gc.collect()
    gc.freeze()


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], row_count: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= row_count:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _add_summaries(
    first: list[np.ndarray], second: list[np.ndarray]
) -> list[np.ndarray]:
    return (
        [left + right for left, right in zip(first, second)]
        if first and second
        else first or second
    )
