"""Batched construction and search of a per-shard Vamana proximity graph (Subramanya et al., 2019).

Points are unit vectors compared by cosine distance. Adjacency lists are stored as the rows of a
matrix, padded with ``NO_NODE``.
"""

from dataclasses import dataclass

import numpy as np

NO_NODE = -1
# Every search starts from the first few nodes, which are effectively a random sample.
ENTRY_NODES = 64
BATCH = 256


@dataclass(frozen=True)
class GraphSettings:
    """Build parameters. Each node keeps up to ``degree`` neighbours from a beam search of width ``build_beam``.

    A candidate is pruned if an already selected neighbour is ``alpha`` times closer to it than the node is.
    An ``alpha`` above 1 retains some long-range edges, which shorten search paths.
    """

    degree: int = 32
    build_beam: int = 64
    alpha: float = 1.2


def build_graph(points: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Insert points in batches that double in size up to ``BATCH``. All nodes are reachable from the entry nodes."""
    edges = np.full((len(points), settings.degree), NO_NODE, np.int32)
    inserted = 1
    while inserted < len(points):
        nodes = np.arange(inserted, min(2 * inserted, inserted + BATCH, len(points)))
        _, candidates = beam_search(
            points[:inserted], edges, points[nodes], settings.build_beam
        )
        edges[nodes] = robust_prune(points, nodes, candidates, settings)
        _add_reverse_edges(points, edges, nodes, settings)
        inserted += len(nodes)
    return _ensure_reachability(points, edges)


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each query, return the ``width`` nearest nodes found, sorted by distance, and all expanded nodes."""
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, NO_NODE] = True
    results = np.full((len(queries), width), NO_NODE, np.int32)
    expanded = []
    active = np.arange(len(queries))
    beam = results.copy()
    distance = np.full(results.shape, np.inf, np.float32)
    is_open = np.zeros(results.shape, bool)
    candidates = np.tile(
        np.arange(min(ENTRY_NODES, len(points)), dtype=np.int32), (len(queries), 1)
    )
    while len(active):
        is_new = ~visited[active[:, None], candidates]
        visited[active[:, None], candidates] = True
        distance = np.hstack(
            [
                distance,
                np.where(
                    is_new, _distances(points[candidates], queries[active]), np.inf
                ),
            ]
        )
        rows = np.arange(len(active))[:, None]
        best = (
            np.argsort(distance, axis=1, kind="stable")[:, :width]
            + rows * distance.shape[1]
        )
        beam = np.hstack([beam, candidates]).take(best)
        is_open = np.hstack([is_open, is_new]).take(best)
        distance = distance.take(best)

        has_open = is_open.any(axis=1)
        if not has_open.all():
            results[active[~has_open]] = beam[~has_open]
            active = active[has_open]
            beam = beam[has_open]
            distance = distance[has_open]
            is_open = is_open[has_open]
        nearest_open = np.arange(len(active)), is_open.argmax(axis=1)
        is_open[nearest_open] = False
        expanded.append(np.full(len(queries), NO_NODE, np.int32))
        expanded[-1][active] = beam[nearest_open]
        candidates = edges[beam[nearest_open]]
    return results, np.column_stack(expanded)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select each node's neighbours from its distinct candidates, nearest first.

    The first pass selects only candidates closer to the node than to any selected neighbour, so a tight
    cluster cannot exhaust the degree limit. The second pass, relaxed by ``alpha``, fills the remaining slots.
    """
    distance = np.where(
        candidates == NO_NODE, np.inf, _distances(points[candidates], points[nodes])
    )
    order = np.argsort(distance, axis=1)
    candidates = np.take_along_axis(candidates, order, 1)
    distance = np.take_along_axis(distance, order, 1)
    vectors = points[candidates]
    cosines = vectors @ np.ascontiguousarray(vectors.transpose(0, 2, 1))
    distance_to_selected = np.full(distance.shape, np.inf, np.float32)
    selected = np.full((len(nodes), settings.degree), NO_NODE, np.int32)
    degrees = np.zeros(len(nodes), int)
    # Cosine distance is half the squared Euclidean distance, so alpha is squared.
    for relaxation in (1, settings.alpha**2):
        while True:
            is_eligible = relaxation * distance_to_selected > distance
            rows = np.flatnonzero(is_eligible.any(axis=1) & (degrees < settings.degree))
            if not len(rows):
                break
            nearest = is_eligible.argmax(axis=1)[rows]
            selected[rows, degrees[rows]] = candidates[rows, nearest]
            degrees[rows] += 1
            distance[rows, nearest] = np.inf
            distance_to_selected[rows] = np.minimum(
                distance_to_selected[rows], 1 - cosines[rows, nearest]
            )
    return selected


def _distances(vectors: np.ndarray, origins: np.ndarray) -> np.ndarray:
    return 1 - (vectors @ origins[:, :, None])[:, :, 0]


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, nodes: np.ndarray, settings: GraphSettings
) -> None:
    """Add edges back to each new node from its neighbours, pruning adjacency lists that exceed the degree limit."""
    sources, slots = np.nonzero(edges[nodes] != NO_NODE)
    sources = nodes[sources]
    order = np.argsort(edges[sources, slots], kind="stable")
    targets, starts, counts = np.unique(
        edges[sources, slots][order], return_index=True, return_counts=True
    )
    sources = sources[order]
    by_count = np.argsort(counts, kind="stable")
    for batch in np.array_split(by_count, len(by_count) // BATCH + 1):
        offsets = np.arange(counts[batch].max())
        reverse_edges = sources.take(starts[batch, None] + offsets, mode="clip")
        reverse_edges[offsets >= counts[batch, None]] = NO_NODE
        merged = -np.sort(-np.hstack([edges[targets[batch]], reverse_edges]), axis=1)
        overflows = merged[:, settings.degree] != NO_NODE
        edges[targets[batch]] = merged[:, : settings.degree]
        edges[targets[batch][overflows]] = robust_prune(
            points, targets[batch][overflows], merged[overflows], settings
        )


def _ensure_reachability(points: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Add one extra edge slot per node to chain nodes disconnected by pruning to their nearest reachable node."""
    extra_edges = np.full(len(points), NO_NODE, np.int32)
    reachable = np.zeros(len(points), bool)

    def mark_reachable(frontier: np.ndarray) -> None:
        while len(frontier):
            reachable[frontier] = True
            frontier = np.unique(edges[frontier])
            frontier = frontier[(frontier != NO_NODE) & ~reachable[frontier]]

    mark_reachable(np.arange(min(ENTRY_NODES, len(points))))
    while not reachable.all():
        orphan = reachable.argmin()
        parent = np.where(reachable, points @ points[orphan], -np.inf).argmax()
        extra_edges[orphan], extra_edges[parent] = extra_edges[parent], orphan
        mark_reachable(np.array([orphan]))
    return np.column_stack(
        [np.where(edges == extra_edges[:, None], NO_NODE, edges), extra_edges]
    )
