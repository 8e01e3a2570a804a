"""Character-level n-gram language model trained on the words of a corpus."""

import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwright.llm.batches import prepare_workers, iter_text_slices
from lendwright.llm.frames import sanitized_text

ORDER = 5
CELL_BITS = 22
# Weight of the next lower-order estimate, as a pseudo-count of context occurrences.
SMOOTHING = 4.0
ALPHABET_SIZE = 100

_MULTIPLIER = 0x9E3779B1
_SPACE = ord(" ")

# Maps (context, character) to (n-gram count, probability of the character given the context).
Estimate = Callable[[str, str], tuple[float, float]]


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram counts for lowercased words, each padded with a space on both sides.

    N-grams are hashed into a fixed number of buckets, so the model size is independent of the corpus.
    """

    counts: np.ndarray
    characters: float

    def cost(self, context: str, character: str) -> float:
        """Return the negative log probability of a letter, or an end-of-word space, given the context."""
        return -math.log(self._estimate(None, context, character)[1])

    def read(self, context: str, reading: str) -> tuple[str, float]:
        """Consume ``reading`` and return the updated context and total cost. Repeated spaces add no cost."""
        return _read(partial(self._estimate, None), context, reading)

    def reader(self, cache_size: int) -> Callable[[str, str], tuple[str, float]]:
        """Return ``read`` with an LRU cache per context length, since a new context usually has a cached suffix."""
        backoff = None
        for _ in range(ORDER - 1):
            backoff = lru_cache(cache_size)(partial(self._estimate, backoff))
        return lru_cache(cache_size)(partial(_read, partial(self._estimate, backoff)))

    def _estimate(
        self, backoff: Estimate | None, context: str, character: str
    ) -> tuple[float, float]:
        context_hash = _extend_hash(1, context)
        count = self.counts.item(
            _extend_hash(context_hash, character) >> (32 - CELL_BITS)
        )
        if not context:
            return count, (count + 1) / (self.characters + ALPHABET_SIZE)
        backoff_count, backoff_probability = (backoff or partial(self._estimate, None))(
            context[1:], character
        )
        context_count = self.counts.item(context_hash >> (32 - CELL_BITS))
        # An n-gram cannot outnumber its substrings, so this cap removes most overcounting from hash collisions.
        count = min(count, context_count, backoff_count)
        return count, (count + SMOOTHING * backoff_probability) / (
            context_count + SMOOTHING
        )


def fit_character_model(docs_df: DataFrame) -> CharacterModel:
    """Fit a model on the ``text`` column. Each task pre-aggregates its n-grams, so only bucket counts are shuffled."""
    prepare_workers(docs_df.sparkSession)
    partial_counts_df = docs_df.select(sanitized_text().alias("text")).mapInArrow(
        _count_partition, "cell long, count long"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(2**CELL_BITS + 1, np.float32)
    counts[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return CharacterModel(counts[:-1], float(counts[-1]))


def _extend_hash(ngram_hash: int, characters: str) -> int:
    """Extend an n-gram hash with additional characters. The hash of the empty n-gram is 1."""
    for character in characters:
        ngram_hash = (ngram_hash ^ ord(character)) * _MULTIPLIER & 0xFFFFFFFF
    return ngram_hash


def _read(estimate: Estimate, context: str, reading: str) -> tuple[str, float]:
    cost = 0.0
    for character in reading:
        if character != " " or context != " ":
            cost -= math.log(estimate(context, character)[1])
            context = " " if character == " " else (context + character)[1 - ORDER :]
    return context, cost


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by hash bucket. An extra final bucket holds the total character count."""
    counts = np.zeros(2**CELL_BITS + 1, np.int64)
    for batch in batches:
        for texts in iter_text_slices(batch["text"]):
            codepoints = np.frombuffer(
                f" {' '.join(texts.to_pylist())} ".lower().encode("utf-32-le"),
                np.uint32,
            )
            is_letter = _build_letter_mask()[codepoints]
            codepoints = np.where(is_letter, codepoints, _SPACE)[
                is_letter | np.concatenate(([True], is_letter[:-1]))
            ]
            counts[-1] += len(codepoints) - 1
            # N-grams are counted by start position. Skip the trailing space, since no n-gram starts there.
            hashes = np.ones(len(codepoints) - 1, np.uint32)
            within_word = np.ones(len(codepoints) - 1, bool)
            for offset in range(min(ORDER, len(codepoints))):
                last_chars = codepoints[offset : offset + len(hashes)]
                hashes = (hashes[: len(last_chars)] ^ last_chars) * np.uint32(
                    _MULTIPLIER
                )
                within_word = within_word[: len(last_chars)]
                np.add.at(counts, hashes[within_word] >> (32 - CELL_BITS), 1)
                within_word = (
                    within_word & (last_chars != _SPACE) if offset else within_word
                )
    buckets = np.flatnonzero(counts)
    yield pa.record_batch({"cell": buckets, "count": counts[buckets]})


@cache
def _build_letter_mask() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))
