"""Content-defined chunking with a gear rolling hash, used to find candidate duplicate word windows."""

from collections.abc import Callable, Iterable, Iterator, Sequence, Sized
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from lendwright.llm.batches import slice_by_size

# One pseudorandom 16-bit number per byte value. A byte no longer affects the hash after 16 shifts.
GEAR = np.array(
    [xxh3_64_intdigest(bytes([value])) % 2**16 for value in range(256)], np.uint16
)
GEAR_WINDOW = 16

_IS_SPACE = np.array([bytes([value]).isspace() for value in range(256)])
_GROUP_DTYPES = {
    "start": np.int32,
    "count": np.int32,
    "anchor": np.int64,
    "digest": np.int64,
}
_NO_GROUPS = np.empty((len(_GROUP_DTYPES), 0), np.int64)

Span = tuple[int, int]


def squeezed(data: bytes) -> bytes:
    """Normalize whitespace to single spaces between words, so passages match regardless of line wrapping."""
    return b" ".join(data.split())


def map_to_original_spans(data: bytes, spans: list[Span]) -> list[Span]:
    """Map word-aligned spans in the whitespace-normalized text to byte offsets in the original text."""
    if not spans:
        return []
    in_word = ~_IS_SPACE[np.frombuffer(data, np.uint8)]
    offsets = np.flatnonzero(in_word | np.concatenate(([False], in_word[:-1])))
    return [(offsets.item(start), offsets.item(end - 1) + 1) for start, end in spans]


def compute_gear_hashes(data: bytes) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[byte]`` at every byte, doubling the hash window on each pass."""
    hashes = GEAR[np.frombuffer(data, np.uint8)]
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


@dataclass(frozen=True)
class Chunking:
    """Splits text where the gear hash is a local minimum within ``radius`` bytes on either side.

    Chunks are about ``2 * radius`` bytes long. Boundaries depend only on nearby bytes, not on the
    previous boundary, so chunks resynchronize immediately after an insertion. Minima tie only in text
    that repeats with a period shorter than the radius; ties are downsampled to keep the usual chunk
    length. A duplicate must span at least one window of ``min_words`` consecutive words.
    """

    min_words: int = 50
    radius: int = 20

    def __post_init__(self):
        if self.min_words < 1 or self.radius < 1:
            raise ValueError("min_words and radius must be positive")

    @property
    def reach(self) -> int:
        """Maximum distance at which a byte can affect a chunk boundary."""
        return self.radius + GEAR_WINDOW

    def boundaries(self, data: bytes) -> np.ndarray:
        """Return the chunk boundary offsets, including 0 and ``len(data)``."""
        return self._boundaries(data)[0]

    def firm_chunks(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of stable chunks, which appear in any text with the same context.

        The context extends from ``reach`` bytes before a chunk to ``radius`` bytes after it. The first and
        last chunks are excluded, as are chunks that start at a tie, since downsampling looks further back.
        """
        boundaries, is_untied = self._boundaries(data)
        stable_indices = np.flatnonzero(is_untied[:-1]) + 1
        return boundaries[stable_indices], boundaries[stable_indices + 1]

    def chunks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Explode rows of ``key`` and ``bytes`` into one row per stable chunk: ``key``, ``start`` and ``digest``.

        Whitespace is normalized with ``squeezed`` before chunking.
        """
        for batch in batches:
            for row_slice in slice_by_size(pc.binary_length(batch["bytes"])):
                texts = list(map(squeezed, batch["bytes"][row_slice].to_pylist()))
                starts, ends = zip(*map(self.firm_chunks, texts))
                yield pa.record_batch(
                    {
                        "key": batch["key"][row_slice].take(
                            _list_parent_indices(starts)
                        ),
                        "start": np.concatenate(starts).astype(np.int32),
                        "digest": np.concatenate(
                            list(map(_hash_spans, texts, starts, ends))
                        ),
                    }
                )

    def suspects(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find candidate duplicate windows from ``key``, ``bytes`` and the ``repeated`` chunks' start offsets.

        A candidate is any window with no unique stable chunk. Adjacent candidates with the same first stable
        chunk are grouped into one row: ``key``, the ``start`` word index, the window ``count``, that chunk's
        digest as ``anchor``, and the ``digest`` of all words in the group. A window with no stable chunk
        uses its own digest as the anchor.
        """
        return _iter_window_groups(batches, "repeated", self._suspects)

    def windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Explode rows of ``key``, ``bytes`` and ``groups`` (from ``suspects``) into one row per window."""
        return _iter_window_groups(batches, "groups", self._windows)

    def passages(self, data: bytes, runs: Iterable[Span]) -> list[Span]:
        """Merge runs of (start word index, window count) into byte spans of the whitespace-normalized text."""
        merged_spans = []
        for start, count in sorted(runs):
            end = start + count - 1 + self.min_words
            if merged_spans and start <= merged_spans[-1][1]:
                merged_spans[-1] = (merged_spans[-1][0], max(end, merged_spans[-1][1]))
            else:
                merged_spans.append((start, end))
        offsets = _word_offsets(data) if merged_spans else None
        return [
            (offsets.item(start), offsets.item(end) - 1) for start, end in merged_spans
        ]

    def _boundaries(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return all boundaries and a mask of the interior ones whose hash is strictly below those just before it."""
        hashes = compute_gear_hashes(data)
        radius = self.radius
        if len(hashes) <= 2 * radius:
            return np.array([0, len(data)] if data else [0]), np.empty(0, bool)
        rolling_min, width = hashes, 1
        while width < radius:
            step = min(width, radius - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        minima = np.flatnonzero(
            hashes[radius:-radius]
            <= np.minimum(rolling_min[: -radius - 1], rolling_min[radius + 1 :])
        )
        is_untied = hashes[minima + radius] < rolling_min[minima]
        if not is_untied.all():
            gaps = np.diff(minima, prepend=-2 * radius)
            indices = np.arange(len(minima))
            preceding_ties = indices - np.maximum.accumulate(
                np.where(gaps > radius, indices, 0)
            )
            keep_mask = preceding_ties % (2 * radius // gaps + 1) == 0
            minima = minima[keep_mask]
            is_untied = is_untied[keep_mask]
        return np.concatenate(([0], minima + radius + 1, [len(data)])), is_untied

    def _suspects(self, data: bytes, duplicate_starts: np.ndarray | None) -> np.ndarray:
        offsets = _word_offsets(data)
        if not data or len(offsets) <= self.min_words:
            return _NO_GROUPS
        starts = offsets[: -self.min_words]
        ends = offsets[self.min_words :] - 1
        chunk_starts, chunk_ends = self.firm_chunks(data)
        is_unique = np.ones(len(chunk_starts), bool)
        if duplicate_starts is not None:
            is_unique[chunk_starts.searchsorted(duplicate_starts)] = False
        unique_prefix_sum = np.concatenate(([0], is_unique.cumsum()))
        first_chunk = chunk_starts.searchsorted(starts + self.reach)
        stop_chunk = chunk_ends.searchsorted(ends - self.radius, "right")
        candidates = np.flatnonzero(
            unique_prefix_sum[stop_chunk] <= unique_prefix_sum[first_chunk]
        )
        if not len(candidates):
            return _NO_GROUPS
        chunk_ids = np.where(first_chunk < stop_chunk, first_chunk, -1)[candidates]
        is_new_group = (
            (chunk_ids[1:] < 0)
            | (chunk_ids[1:] != chunk_ids[:-1])
            | (candidates[1:] != candidates[:-1] + 1)
        )
        is_group_start = np.concatenate(([True], is_new_group))
        is_group_end = np.concatenate((is_new_group, [True]))
        first_windows = candidates[is_group_start]
        last_windows = candidates[is_group_end]
        chunk_ids = chunk_ids[is_group_start]
        digests = _hash_spans(data, starts[first_windows], ends[last_windows])
        anchors = digests.copy()
        has_chunk = chunk_ids >= 0
        anchors[has_chunk] = _hash_spans(
            data, chunk_starts[chunk_ids[has_chunk]], chunk_ends[chunk_ids[has_chunk]]
        )
        return np.array(
            [first_windows, last_windows - first_windows + 1, anchors, digests]
        )

    def _windows(self, data: bytes, groups: Iterable[dict]) -> np.ndarray:
        windows = [
            (group["start"] + step, group["anchor"])
            for group in groups
            for step in range(group["count"])
        ]
        (word_indices, anchors), offsets = np.array(windows, np.int64).T, _word_offsets(
            data
        )
        digests = _hash_spans(
            data, offsets[word_indices], offsets[word_indices + self.min_words] - 1
        )
        return np.array([word_indices, np.ones_like(word_indices), anchors, digests])


def _iter_window_groups(
    batches: Iterator[pa.RecordBatch], column_name: str, build_groups: Callable
) -> Iterator[pa.RecordBatch]:
    """Yield the window groups from applying ``build_groups`` to each normalized text and its ``column_name`` value."""
    for batch in batches:
        for row_slice in slice_by_size(pc.binary_length(batch["bytes"])):
            texts = map(squeezed, batch["bytes"][row_slice].to_pylist())
            groups_per_text = list(
                map(
                    build_groups,
                    texts,
                    batch[column_name][row_slice].to_numpy(zero_copy_only=False),
                )
            )
            columns = {
                name: values.astype(dtype)
                for (name, dtype), values in zip(
                    _GROUP_DTYPES.items(), np.hstack(groups_per_text)
                )
            }
            yield pa.record_batch(
                {
                    "key": batch["key"][row_slice].take(
                        _list_parent_indices([groups[0] for groups in groups_per_text])
                    ),
                    **columns,
                }
            )


def _word_offsets(data: bytes) -> np.ndarray:
    """Return each word's start offset in whitespace-normalized text, plus a sentinel at ``len(data) + 1``."""
    return np.flatnonzero(np.frombuffer(b" " + data + b" ", np.uint8) == ord(" "))


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    digests = [
        xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(digests, np.uint64).view(np.int64)


def _list_parent_indices(lists: Sequence[Sized]) -> np.ndarray:
    """Return the parent list index for each element of the flattened lists."""
    return np.repeat(np.arange(len(lists)), list(map(len, lists)))
