"""Check that tree model tuning avoids unnecessary passes over the data and repeated work within a pass."""

import gc

import numpy as np
import pytest
from lendwright.operators.blocks import Blocks


def test_workers_exclude_modules_from_garbage_collection(spark):
    def count_gc_tracked_numpy_namespaces(block):
        return [sum(obj is vars(np) for obj in gc.get_objects())]

    with Blocks.pack(
        spark.range(10), lambda batch: {"id": batch["id"].to_numpy()}
    ).cached() as cached:
        assert cached.total(count_gc_tracked_numpy_namespaces) == [0]
