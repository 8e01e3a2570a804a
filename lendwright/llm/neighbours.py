"""Approximate nearest neighbour search by cosine similarity, using beam search over one graph per shard.

Vector tables have ``vec_id`` and ``embedding`` columns. A row is ignored if its id is null, or if
its vector is null, zero or has a null or non-finite component. Only vectors of equal dimension are compared.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from lendwright.llm.proximity_graph import (
    BATCH,
    NO_NODE,
    GraphSettings,
    beam_search,
    build_graph,
)
from lendwright.operators.lineage import measure, materialize_as_parquet
from lendwright.runtime import ship_package

SHARD_ROWS = 8192
MIN_SHARDS = 4
QUERY_BLOCK_ROWS = 16_384
SEARCH_BEAM = 128

_NODE_SCHEMA = (
    "shard int, node int, vec_ids array<long>, vector array<double>, edges array<int>"
)
_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Takes a shard's unit vectors, its edges and the unit query vectors; returns candidate nodes for each query.
SearchFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class GraphIndex:
    """Sharded graph index. ``nodes`` is a plain table of all graph nodes that can be saved; ``shards`` is the shard count."""

    nodes: DataFrame
    shards: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        settings: GraphSettings = GraphSettings(),
        shard_rows: int = SHARD_ROWS,
    ) -> "GraphIndex":
        """Index all valid rows. Rows are sharded by hash, so clusters and duplicate vectors are evenly distributed."""
        ship_package(vectors.sparkSession)
        num_shards = max(math.ceil(vectors.count() / shard_rows), MIN_SHARDS)

        def build_shard_graph(rows: pa.Table) -> pa.Table:
            vec_ids = rows["vec_id"].to_numpy()
            unique_vectors, node_ids = np.unique(
                _matrix(rows["vector"]), axis=0, return_inverse=True
            )
            permutation = np.random.default_rng(0).permutation(len(unique_vectors))
            unique_vectors = unique_vectors[permutation]
            node_ids = np.argsort(permutation)[node_ids]
            return pa.table(
                {
                    "shard": rows["shard"][: len(unique_vectors)],
                    "node": np.arange(len(unique_vectors), dtype=np.int32),
                    "vec_ids": _to_list_array(
                        vec_ids[np.lexsort((vec_ids, node_ids))], np.bincount(node_ids)
                    ),
                    "vector": _matrix_to_list_array(unique_vectors),
                    "edges": _matrix_to_list_array(
                        build_graph(
                            _l2_normalize(unique_vectors).astype(np.float32), settings
                        )
                    ),
                }
            )

        rows = _filter_valid_vectors(vectors).withColumn(
            "shard", F.pmod(F.hash("vec_id", "vector"), F.lit(num_shards))
        )
        return cls(
            materialize_as_parquet(
                _group_round_robin(rows, "shard", num_shards).applyInArrow(
                    build_shard_graph, _NODE_SCHEMA
                ),
                "graphs",
            ),
            num_shards,
        )

    def search(self, queries: DataFrame, k: int, beam: int = SEARCH_BEAM) -> DataFrame:
        """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id``, ``score``.

        The query's own id is excluded. The score is the cosine similarity of the original vectors in
        double precision, and ties go to the smaller id. Duplicate query or neighbour ids use their best score.
        """

        def search_graph(
            vectors: np.ndarray, edges: np.ndarray, query_vectors: np.ndarray
        ) -> np.ndarray:
            return beam_search(
                vectors.astype(np.float32),
                edges,
                query_vectors.astype(np.float32),
                max(beam, k + 1),
            )[0]

        return self._nearest(queries, k, search_graph)

    def search_exactly(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the ground truth for ``search`` by comparing every query with every row, in blocks."""

        def search_brute_force(
            vectors: np.ndarray, _: np.ndarray, query_vectors: np.ndarray
        ) -> np.ndarray:
            return np.argsort(-query_vectors @ vectors.T, axis=1)[:, : k + SEARCH_BEAM]

        return self._nearest(queries, k, search_brute_force)

    def recall(
        self, queries: DataFrame, k: int, beam: int = SEARCH_BEAM
    ) -> float | None:
        """Return the fraction of true nearest neighbours that ``search`` finds, or None if there are none."""
        approximate_hits = self.search(queries, k, beam).select(
            "query_id", "vec_id", F.lit(1).alias("found")
        )
        comparison = self.search_exactly(queries, k).join(
            approximate_hits, ["query_id", "vec_id"], "left"
        )
        return comparison.agg(F.avg(F.coalesce("found", F.lit(0)))).first()[0]

    def _nearest(
        self, queries: DataFrame, k: int, search_fn: SearchFunction
    ) -> DataFrame:
        """Run every query block against every shard and merge the per-shard top ``k`` results."""
        ship_package(queries.sparkSession)
        valid_queries = measure(_filter_valid_vectors(queries))
        num_blocks = max(math.ceil(valid_queries["row_count"] / QUERY_BLOCK_ROWS), 1)
        shard_expr = f"explode(sequence(0, {self.shards - 1})) as shard"
        replicated_queries = valid_queries.rows.selectExpr(
            "*", shard_expr, f"pmod(hash(vec_id, vector), {num_blocks}) as block"
        )
        replicated_nodes = self.nodes.selectExpr(
            "*",
            f"explode(sequence(0, {num_blocks - 1})) as block",
            "size(vector) as length",
        )
        group_args = f"bigint(shard) * {num_blocks} + block", self.shards * num_blocks
        hits = _group_round_robin(replicated_nodes, *group_args).cogroup(
            _group_round_robin(replicated_queries, *group_args)
        )
        hits = hits.applyInArrow(
            lambda nodes, query_block: _search_shard(nodes, query_block, k, search_fn),
            "query_id long, vec_id long, score double",
        )
        best_scores = (
            hits.repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return best_scores.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.selectExpr(
        "bigint(vec_id) as vec_id",
        "embedding as vector",
        "array_size(embedding) as length",
    )
    is_finite = "forall(vector, x -> x is not null and abs(double(x)) < double('inf'))"
    return rows.filter(
        f"vec_id is not null and {is_finite} and exists(vector, x -> x != 0)"
    ).distinct()


def _group_round_robin(rows: DataFrame, group_expr: str, count: int) -> GroupedData:
    """Group rows by ``group_expr``, an id below ``count``, and by vector length.

    Groups are few and expensive, so they are assigned to tasks round-robin to avoid skew.
    """
    num_tasks = min(
        count, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    assigned_rows = rows.selectExpr(
        "*", f"{group_expr} as number", f"int(({group_expr}) % {num_tasks}) as task"
    )
    return assigned_rows.repartitionById(num_tasks, "task").groupBy(
        "task", "number", "length"
    )


def _search_shard(
    nodes: pa.Table, queries: pa.Table, k: int, search_fn: SearchFunction
) -> pa.Table:
    if not len(nodes) or not len(queries):
        return _HIT_SCHEMA.empty_table()
    nodes = nodes.sort_by("node")
    vectors, edges, ids_by_node = (
        _l2_normalize(_matrix(nodes["vector"])),
        _matrix(nodes["edges"], np.int32),
        nodes["vec_ids"],
    )
    # Among rows with the same vector, only the smallest ids can reach a query's top k.
    ids_by_node = [ids[: k + 1] for ids in ids_by_node.to_pylist()]
    hits = []
    for batch in queries.to_batches(BATCH):
        query_vectors = _l2_normalize(_matrix(batch["vector"]))
        for query_id, query, candidates in zip(
            batch["vec_id"].to_pylist(),
            query_vectors,
            search_fn(vectors, edges, query_vectors),
        ):
            candidates = candidates[candidates != NO_NODE]
            node_scores, top_k = (
                zip(
                    candidates.tolist(),
                    (vectors[candidates] * query).sum(axis=1).tolist(),
                ),
                {},
            )
            for score, vec_id in sorted(
                (-score, vec_id)
                for node, score in node_scores
                for vec_id in ids_by_node[node]
            ):
                if vec_id != query_id and len(top_k) < k:
                    top_k.setdefault(vec_id, -score)
            hits += (
                {"query_id": query_id, "vec_id": vec_id, "score": score}
                for vec_id, score in top_k.items()
            )
    return pa.Table.from_pylist(hits, _HIT_SCHEMA)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit norm. Prescaling by a power of two is exact and avoids overflow or underflow when squaring."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _matrix(
    list_array: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    return (
        pc.list_flatten(list_array)
        .to_numpy()
        .astype(dtype)
        .reshape(len(list_array), -1)
    )


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(lengths))), values)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return _to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
