"""Exact Shapley values of a tree model's features (Lundberg et al., 2020), and their monthly means.

The first pass counts the feature store rows taking each branch, giving the weights used to marginalise
out unknown features. The second pass attributes each row's log-odds to features, per root-to-leaf path.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwright.operators.blocks import CHUNK_CELLS, as_matrix
from lendwright.scoring.ensembles import Ensemble
from lendwright.scoring.explanations import explode_effects
from lendwright.scoring.formulas import input_array
from lendwright.scoring.models import TREES, Model
from lendwright.scoring.predict import map_model_batches, prepare_for_scoring
from lendwright.sources.schemas import small_frame

IMPORTANCE_SCHEMA = {
    "model_name": "string",
    "snapshot_date": "date",
    "feature": "string",
    "scored_rows": "bigint",
    "mean_contribution": "double",
    "mean_abs_contribution": "double",
}


class TreeEdge(NamedTuple):
    """An edge from a split node to a successor. ``share`` is the fraction of the node's rows that follow it."""

    feature_no: int
    node: int
    successor: int
    share: float


def monthly_importance(features_df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Compute mean and mean absolute contributions per tree model, date and feature. Materialise the input first."""

    def compute_model_importance(df: DataFrame, model: Model) -> DataFrame:
        features = sorted({model_input.feature for model_input in model.inputs})
        effects_df = df.select(
            "snapshot_date", contributions(df, model, features).alias("effects")
        )
        grouped_effects = explode_effects(
            effects_df, ["snapshot_date"], features
        ).groupBy("snapshot_date", "feature")
        return grouped_effects.agg(
            F.lit(model.model_name).alias("model_name"),
            F.expr("count(*) as scored_rows"),
            F.expr("round(avg(effect), 9) as mean_contribution"),
            F.expr("round(avg(abs(effect)), 9) as mean_abs_contribution"),
        ).select(*IMPORTANCE_SCHEMA)

    def compute_batch_importance(
        df: DataFrame, model_batch: Sequence[Model]
    ) -> DataFrame:
        empty_df = small_frame(df.sparkSession, [], IMPORTANCE_SCHEMA)
        return reduce(
            DataFrame.union,
            (
                compute_model_importance(prepare_for_scoring(df), model)
                for model in model_batch
            ),
            empty_df,
        )

    return map_model_batches(
        features_df,
        [model for model in models if model.model_kind == TREES and model.inputs],
        compute_batch_importance,
    )


def contributions(df: DataFrame, model: Model, features: Sequence[str]) -> Column:
    """Return an array column of per-feature Shapley values, summing to a row's log-odds minus the mean over ``df``."""
    ensemble = Ensemble(model)
    inputs_col = F.expr(input_array(ensemble.inputs))
    paths_by_size = defaultdict(list)
    for leaf_value, edges in _iter_leaf_paths(
        ensemble,
        features,
        _count_branch_rows(df.select(inputs_col.alias("inputs")), ensemble),
    ):
        paths_by_size[len({edge.feature_no for edge in edges})].append(
            (leaf_value, sorted(edges))
        )
    path_groups = [
        _LeafPaths(paths, size, len(features))
        for size, paths in paths_by_size.items()
        if size
    ]
    chunk_size = 1 + 4 * CHUNK_CELLS // (
        1 + sum(len(group.nodes) for group in path_groups)
    )

    @F.arrow_udf("array<double>")
    def shapley_values(inputs: pa.Array) -> pa.Array:
        matrix = as_matrix(inputs)
        values = np.zeros((len(inputs), len(features)))
        for start in range(0, len(matrix), chunk_size):
            for group in path_groups:
                values[start : start + chunk_size] += group.attribute(
                    ensemble, matrix[start : start + chunk_size]
                )
        return pa.ListArray.from_arrays(
            np.arange(0, values.size + 1, len(features)), values.ravel()
        )

    return shapley_values(inputs_col)


class _LeafPaths:
    """Root-to-leaf paths that each split on the same number of distinct features.

    A leaf's expected contribution to the log-odds is a product with one factor per feature: an indicator
    that the row satisfies the path's splits if the feature is known, otherwise the fraction of rows that do.
    The Shapley values of a product are integrals of polynomials, which Gauss-Legendre quadrature evaluates exactly.
    """

    def __init__(
        self,
        paths: Sequence[tuple[float, list[TreeEdge]]],
        size: int,
        feature_count: int,
    ):
        feature_indices, self.nodes, self.successors, edge_shares = map(
            np.array, zip(*(edge for _, edges in paths for edge in edges))
        )
        path_indices = np.repeat(
            np.arange(len(paths)), [len(edges) for _, edges in paths]
        )
        self.starts = np.flatnonzero(
            np.diff(path_indices * feature_count + feature_indices, prepend=-1)
        )
        self.shares = np.multiply.reduceat(edge_shares, self.starts).reshape(
            -1, size, 1
        )
        self.leaves = np.zeros((feature_count, len(self.starts)))
        self.leaves[feature_indices[self.starts], np.arange(len(self.starts))] = (
            np.repeat([leaf_value for leaf_value, _ in paths], size)
        )
        points, weights = np.polynomial.legendre.leggauss((size + 1) // 2)
        self.quadrature = list(zip((points + 1) / 2, weights / 2))

    def attribute(self, ensemble: Ensemble, matrix: np.ndarray) -> np.ndarray:
        next_nodes = ensemble.successors_for(
            self.nodes[:, None], matrix.T[ensemble.columns[self.nodes]]
        )
        matches_path = np.logical_and.reduceat(
            next_nodes == self.successors[:, None], self.starts
        )
        deltas = matches_path.reshape(*self.shares.shape[:2], -1) - self.shares
        integrals = 0
        for point, weight in self.quadrature:
            factors = self.shares + point * deltas
            # A factor is 0 only where its delta is also 0, so it is safe to divide by 1 there.
            integrals += (
                weight
                * factors.prod(axis=1, keepdims=True)
                / np.where(factors > 0, factors, 1)
            )
        return (self.leaves @ (deltas * integrals).reshape(len(self.starts), -1)).T


def _count_branch_rows(
    inputs_df: DataFrame, ensemble: Ensemble
) -> dict[int, dict[int, int]]:
    """Count the rows routed from each visited node to each successor. There are at most three counts per node."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ensemble.successors.size, np.int64)
        for path in (path for batch in batches for path in ensemble.paths(batch[0])):
            branches = (ensemble.successors[path[:-1]] == path[1:, ..., None]).argmax(
                axis=-1
            )
            counts += np.bincount(
                (3 * path[:-1] + branches).ravel(), minlength=len(counts)
            )
        yield pa.record_batch(
            {"way": np.flatnonzero(counts), "rows": counts[counts > 0]}
        )

    branch_counts = defaultdict(dict)
    for branch_index, row_count in (
        inputs_df.mapInArrow(count_partition, "way long, rows long")
        .groupBy("way")
        .sum("rows")
        .collect()
    ):
        branch_counts[branch_index // 3][
            ensemble.successors.item(branch_index)
        ] = row_count
    return branch_counts


def _iter_leaf_paths(
    ensemble: Ensemble, features: Sequence[str], branch_counts: dict
) -> Iterator[tuple[float, list[TreeEdge]]]:
    """Yield each root-to-leaf path's leaf value and edges. Nodes with no rows weight their yes/no branches equally."""
    stack = [(root, []) for root in ensemble.roots.tolist()]
    while stack:
        node, edges = stack.pop()
        yes_node, no_node, _ = successors = ensemble.successors[node].tolist()
        if yes_node == node:
            yield ensemble.expected_leaf[node], edges
            continue
        successor_counts = branch_counts.get(node, {yes_node: 1, no_node: 1})
        feature_no = features.index(ensemble.inputs[ensemble.columns[node]].feature)
        for successor in dict.fromkeys(successors):
            edge = TreeEdge(
                feature_no,
                node,
                successor,
                successor_counts.get(successor, 0) / sum(successor_counts.values()),
            )
            stack.append((successor, [*edges, edge]))
