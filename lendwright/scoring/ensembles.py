"""Tree models as column expressions: the JVM preprocesses inputs, and a vectorised Arrow UDF traverses all trees.

Expressed as nested SQL conditions, a few hundred trees take Catalyst longer to plan than it
takes to score a month of data, and deep trees cannot be planned at all.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lendwright.operators.blocks import CHUNK_CELLS, as_matrix
from lendwright.scoring.formulas import input_array
from lendwright.scoring.models import Model


class Ensemble:
    """A tree ensemble stored as flat node arrays. Each leaf is its own successor, so all paths have equal length."""

    def __init__(self, model: Model):
        nodes = model.nodes
        split_inputs = {node.input_no for node in nodes if node.leaf is None}
        self.inputs = [
            model_input
            for model_input in model.inputs
            if model_input.input_no in split_inputs
        ]
        column_indices = {
            model_input.input_no: index for index, model_input in enumerate(self.inputs)
        }
        node_indices = {
            (node.tree_no, node.node_no): index for index, node in enumerate(nodes)
        }

        self.roots = np.flatnonzero([node.node_no == 0 for node in nodes])
        self.columns = np.array(
            [column_indices.get(node.input_no, 0) for node in nodes], np.intp
        )
        self.thresholds = np.array([node.threshold or 0.0 for node in nodes])
        successor_indices = [
            node_indices[node.tree_no, successor]
            for node in nodes
            for successor in node.successors
        ]
        self.successors = np.array(successor_indices, np.intp).reshape(-1, 3)

        is_leaf = np.array([node.leaf is not None for node in nodes], bool)
        self.expected_leaf = np.array([node.leaf or 0.0 for node in nodes])
        self.depth = 0
        level_nodes = self.roots
        while not is_leaf[level_nodes].all():
            self.expected_leaf = self.expected_leaf[self.successors[:, :2]].mean(axis=1)
            level_nodes = np.unique(self.successors[level_nodes])
            self.depth = self.depth + 1

    def leaf_sum(self) -> Column:
        """Return a column with the sum of each row's leaf values across all trees."""

        @F.arrow_udf("double")
        def leaf_sum(inputs: pa.Array) -> pa.Array:
            sums = [
                self.expected_leaf.take(path[-1]).sum(axis=1)
                for path in self.paths(inputs)
            ]
            return pa.array(np.concatenate(sums))

        return leaf_sum(F.expr(input_array(self.inputs)))

    def effects(self, features: Sequence[str]) -> Column:
        """Return an array column of per-feature contributions, which add up to the leaf sum minus a constant.

        Each split on a row's decision path attributes the change in expected leaf value to its feature,
        assuming both branches of a split are equally likely.
        """
        feature_count = len(features)
        feature_indices = np.array(
            [features.index(model_input.feature) for model_input in self.inputs],
            np.intp,
        )

        def compute_contributions(path: np.ndarray) -> np.ndarray:
            row_offsets = feature_count * np.arange(path.shape[1])
            flat_indices = (
                feature_indices[self.columns[path[:-1]]] + row_offsets[:, None]
            )
            deltas = np.diff(self.expected_leaf[path], axis=0)
            return np.bincount(
                flat_indices.ravel(), deltas.ravel(), feature_count * len(row_offsets)
            )

        @F.arrow_udf("array<double>")
        def effects(inputs: pa.Array) -> pa.Array:
            contributions = np.concatenate(
                [compute_contributions(path) for path in self.paths(inputs)],
                dtype=float,
            )
            return pa.ListArray.from_arrays(
                np.arange(0, len(contributions) + 1, feature_count), contributions
            )

        return effects(F.expr(input_array(self.inputs)))

    def successors_for(self, nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the successor that each node selects for the given input values."""
        branches = (values >= self.thresholds.take(nodes)) + np.isnan(values) * np.int8(
            2
        )
        return self.successors.take(3 * nodes + branches)

    def paths(self, inputs: pa.ListArray) -> Iterator[np.ndarray]:
        """Yield the visited node indices for each chunk of rows, as an array of shape (depth + 1, rows, trees)."""
        matrix = as_matrix(inputs)
        chunk_size = 1 + CHUNK_CELLS // (1 + len(self.roots))
        for start in range(0, len(matrix), chunk_size):
            chunk = matrix[start : start + chunk_size]
            row_offsets = chunk.shape[1] * np.arange(len(chunk))[:, None]
            path = np.empty((self.depth + 1, len(chunk), len(self.roots)), np.intp)
            path[0] = self.roots
            for nodes, next_nodes in zip(path, path[1:]):
                next_nodes[:] = self.successors_for(
                    nodes, chunk.take(self.columns.take(nodes) + row_offsets)
                )
            yield path
