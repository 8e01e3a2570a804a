"""Substring deduplication: remove long repeated passages regardless of line position or wrapping.

A repeated passage consists of duplicate windows of ``min_words`` words. Texts are split into
content-defined chunks, and windows containing a unique chunk are ruled out. The remaining windows
are matched by digest against every occurrence; full texts are never compared with each other.
"""

from collections.abc import Iterator
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwright.llm.batches import map_rows, prepare_workers
from lendwright.llm.frames import (
    document_key,
    lookup_join,
    shuffled_join,
    materialize_and_release_shuffle,
    sanitized_text,
)
from lendwright.llm.gear import Chunking, map_to_original_spans, squeezed

_KEY_TYPE = "struct<unnumbered: boolean, id: long, text_hash: long>"
_GROUPS_SCHEMA = f"key {_KEY_TYPE}, start int, count int, anchor long, digest long"
_CONTENT_KEYS = ["digest", "anchor", "count"]
_RESULT_SCHEMA = (
    "doc_id long, text string, has_repeat boolean, repeated_bytes long, removed_bytes long, "
    "removed_spans array<struct<start: int, end: int>>"
)


def remove_repeated_passages(
    docs: DataFrame, chunking: Chunking = Chunking()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``text``, keeping only the first occurrence of each repeated passage.

    Passages match if their words are equal, ignoring differences in ASCII whitespace.
    Occurrences are ordered by document id (nulls last), then by position within the document.
    ``removed_spans`` are end-exclusive byte offsets into the original UTF-8 whose lengths sum to
    ``removed_bytes``. ``has_repeat`` and ``repeated_bytes`` also count the retained first occurrences.
    Only whole words are removed, and null text stays null. Rows with the same id and text are
    treated as one document and are not deduplicated against each other.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(
        document_key().alias("key"),
        sanitized_text().cast("binary").alias("bytes"),
        F.isnull("text").alias("is_null"),
    )
    annotated = lookup_join(
        texts,
        materialize_and_release_shuffle(
            _find_repeated_chunks(texts, chunking), "chunks"
        ),
        ["key"],
        "left",
    )
    candidates = materialize_and_release_shuffle(
        annotated.mapInArrow(chunking.suspects, _GROUPS_SCHEMA), "suspects"
    )

    def remove_duplicate_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, data, is_null, starts, counts, duplicate_flags in rows:
            normalized, runs = (
                (squeezed(data), list(zip(starts, counts))) if starts else (b"", [])
            )
            repeated = map_to_original_spans(data, chunking.passages(normalized, runs))
            removed = map_to_original_spans(
                data,
                chunking.passages(normalized, compress(runs, duplicate_flags or ())),
            )
            boundaries = [
                0,
                *(offset for span in removed for offset in span),
                len(data),
            ]
            deduplicated = b"".join(
                data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )
            byte_counts = sum(end - start for start, end in repeated), len(data) - len(
                deduplicated
            )
            yield key["id"], None if is_null else deduplicated.decode(), bool(
                repeated
            ), *byte_counts, removed

    runs = _find_repeated_windows(texts, candidates, chunking)
    runs = runs.groupBy("key").agg(F.flatten(F.collect_list("own")).alias("own"))
    runs = runs.select("key", "own.start", "own.count", "own.is_copy")
    return map_rows(
        shuffled_join(texts, runs, ["key"], "left"),
        remove_duplicate_spans,
        _RESULT_SCHEMA,
    )


def _find_repeated_chunks(texts: DataFrame, chunking: Chunking) -> DataFrame:
    """For each document, collect into ``repeated`` the start offsets of chunks duplicated anywhere in the corpus."""
    chunks = texts.mapInArrow(
        chunking.chunks, f"key {_KEY_TYPE}, start int, digest long"
    )
    return (
        _keep_duplicated_rows(chunks, "digest")
        .groupBy("key")
        .agg(F.collect_set("start").alias("repeated"))
    )


def _find_repeated_windows(
    texts: DataFrame, candidates: DataFrame, chunking: Chunking
) -> DataFrame:
    """Return the repeated candidates in the ``_collect_repeated_groups`` schema, with up to two rows per document.

    Identical window groups are matched as a unit and represented by their first occurrence. Equal windows
    have equal anchors, so only distinct groups that share an anchor are then compared window by window.
    """
    distinct_groups = materialize_and_release_shuffle(
        _find_first_and_last_occurrences(candidates), "groups"
    )
    group_matches = materialize_and_release_shuffle(
        _collect_repeated_groups(candidates, distinct_groups), "repeats"
    )
    collisions = (
        _keep_duplicated_rows(distinct_groups, "anchor")
        .select("first.*", "count", "anchor")
        .groupBy("key")
    )
    collisions = materialize_and_release_shuffle(
        collisions.agg(F.expr("collect_list(struct(start, count, anchor)) as groups")),
        "rivals",
    )
    # This join shares its shuffle of the texts with the final join in remove_repeated_passages.
    windows = shuffled_join(texts, collisions, ["key"]).mapInArrow(
        chunking.windows, _GROUPS_SCHEMA
    )
    return group_matches.unionByName(
        _collect_repeated_groups(windows, _find_first_and_last_occurrences(windows))
    )


def _keep_duplicated_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows whose value in ``column`` occurs more than once."""
    return shuffled_join(
        df, df.groupBy(column).count().filter("count > 1").select(column), [column]
    )


def _find_first_and_last_occurrences(groups: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` position of each distinct window group."""
    position = F.struct("key", "start")
    return groups.groupBy(*_CONTENT_KEYS).agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )


def _collect_repeated_groups(groups: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Collect each document's repeated window groups into ``own``.

    Each entry has ``start``, ``count`` and ``is_copy``, which is true for all but the first occurrence.
    """
    matched = shuffled_join(groups, occurrences.filter("first != last"), _CONTENT_KEYS)
    run = F.expr("struct(start, count, struct(key, start) != first as is_copy)")
    return matched.groupBy("key").agg(F.collect_set(run).alias("own"))
