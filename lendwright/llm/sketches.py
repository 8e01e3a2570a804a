"""Word shingling, bottom-k sketches, and pairwise comparison of a small group of documents within one task."""

import hashlib
import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criteria: the Jaccard similarity of two texts' ``words``-word shingles is at least ``percent``.

    A sketch keeps the ``sketch_size`` smallest hashes of a set. The sketch filters are as strict as
    possible while keeping the false negative rate for pairs at the threshold below ``miss_rate``.
    """

    words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_rate: float = 1e-9

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent from 1 to 100")
        if self.least_shared < 1:
            raise ValueError(
                f"sketches of {self.sketch_size} values are too small for {self.percent}% similarity"
            )

    @cached_property
    def least_shared(self) -> int:
        """The minimum number of shared values required in a full union sketch, derived from the binomial tail."""
        size = self.sketch_size
        threshold = self.percent / 100
        pmf = (
            math.comb(size, hits) * threshold**hits * (1 - threshold) ** (size - hits)
            for hits in range(size)
        )
        return sum(tail <= self.miss_rate for tail in accumulate(pmf))

    def shingles(self, text: bytes | None) -> set[bytes]:
        """Return the text's word shingles, splitting on ASCII whitespace and lowercasing A-Z.

        A text with fewer than ``words`` words yields one shingle, and a text with no words yields none.
        """
        words = (text or b"").lower().split()
        return set(
            map(
                b" ".join,
                zip(*(words[offset:] for offset in range(min(self.words, len(words))))),
            )
        )

    def hashes(self, text: bytes | None) -> np.ndarray:
        """Return one hash per distinct shingle, in ascending order."""
        shingles = self.shingles(text)
        return np.sort(
            np.fromiter(
                map(xxh3_64_intdigest, shingles), np.uint64, len(shingles)
            ).view(np.int64)
        )

    def summary(self, text: bytes | None) -> tuple[int, bytes, np.ndarray]:
        """Return the text's distinct shingle count, a digest of its full shingle set, and its sketch."""
        hashes = self.hashes(text)
        return (
            len(hashes),
            hashlib.sha256(hashes).digest()[:16],
            hashes[: self.sketch_size],
        )

    def link(self, members: pa.Table) -> pa.Table:
        """Merge the components of near-duplicate members and return edges from merged components to their new roots.

        ``members`` has the columns ``component``, ``n_shingles``, ``sketch`` and ``text``. Pairs that are
        already connected are skipped, so a group of near-duplicates costs one comparison per member.
        """
        original = members["component"].to_numpy()
        sizes = members["n_shingles"].to_numpy()
        sketches = _Sketches(members["sketch"].combine_chunks(), self.sketch_size)
        shingle_sets = list(map(self.shingles, members["text"].to_pylist()))
        max_overlap = _count_shared_shingles(shingle_sets)
        component = original.copy()
        for i in range(len(members) - 1):
            can_match = self._are_alike(
                np.minimum(max_overlap, max_overlap[i]), sizes + sizes[i]
            )
            candidates = i + np.flatnonzero(
                (can_match & (component != component[i]))[i:]
            )
            for j in (
                self._likely_alike(sketches, sizes, i, candidates).tolist()
                if len(candidates)
                else ()
            ):
                low, high = sorted(component[[i, j]])
                if low != high and self._are_alike(
                    len(shingle_sets[i] & shingle_sets[j]), sizes[i] + sizes[j]
                ):
                    component[component == high] = low
        is_merged = component != original
        return pa.table({"node": original[is_merged], "root": component[is_merged]})

    def _are_alike(self, intersection_size, sum_of_sizes):
        return 100 * intersection_size >= self.percent * (
            sum_of_sizes - intersection_size
        )

    def _likely_alike(
        self,
        sketches: "_Sketches",
        sizes: np.ndarray,
        index: int,
        candidates: np.ndarray,
    ) -> np.ndarray:
        """Filter candidates by overlap with the sketch at ``index``, then by the union-sketch similarity estimate."""
        min_shared = min(
            self.least_shared, math.ceil(self.percent * sizes[index] / 100)
        )
        is_shared = sketches.shared(index, candidates)
        has_min_overlap = is_shared.sum(axis=1) >= min_shared
        candidates = candidates[has_min_overlap]
        is_shared = is_shared[has_min_overlap]
        return candidates[
            sketches.shared_in_union(index, candidates, is_shared) >= min_shared
        ]


def _count_shared_shingles(shingle_sets: list[set[bytes]]) -> np.ndarray:
    """Count each set's shingles that also occur in another set, an upper bound on its pairwise intersection sizes."""
    seen, repeated = set(), set()
    for shingles in shingle_sets:
        repeated |= seen & shingles
        seen |= shingles
    return np.array([len(shingles & repeated) for shingles in shingle_sets])


class _Sketches:
    """A matrix with one sketch per row. Values are replaced by their ranks, and short rows are padded."""

    def __init__(self, sketches: pa.ListArray, size: int):
        values, ranks = np.unique(sketches.flatten().to_numpy(), return_inverse=True)
        self.padding = len(values)
        self.places = np.arange(size)
        self.rows = np.full((len(sketches), size), self.padding)
        self.rows[self.places < sketches.value_lengths().to_numpy()[:, None]] = ranks

    def shared(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the values in each candidate sketch that are also in the sketch at ``index``."""
        in_sketch = np.zeros(self.padding + 1, bool)
        in_sketch[self.rows[index]] = True
        in_sketch[self.padding] = False
        return in_sketch[self.rows[candidates]]

    def shared_in_union(
        self, index: int, candidates: np.ndarray, is_shared: np.ndarray
    ) -> np.ndarray:
        """Count the shared values in each pair's union sketch. Dividing by its size estimates Jaccard similarity."""
        smaller_counts = np.searchsorted(self.rows[index], self.rows[candidates])
        union_rank = (
            self.places + smaller_counts - (np.cumsum(is_shared, axis=1) - is_shared)
        )
        return (is_shared & (union_rank < len(self.places))).sum(axis=1)
