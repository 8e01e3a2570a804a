"""Deduplicate blocks of lines repeated across a corpus, such as menus, footers and copied paragraphs."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwright.llm.frames import (
    wrap_with_key,
    let,
    lookup_join,
    shuffled_join,
    materialize_and_release_shuffle,
    unwrap_with_results,
)


def remove_repeated_chunks(
    docs: DataFrame, min_lines: int = 2, window: int = 2
) -> DataFrame:
    """Remove blocks of lines that occur earlier from ``text``, and add ``removed_chunks`` and ``removed_lines``.

    Candidate blocks are the content-defined chunks plus every sliding window of ``min_lines`` lines,
    so duplicates are found regardless of context. Overlapping or adjacent blocks count as one removed chunk.

    An occurrence is earlier if it is in a document with a smaller ``doc_id`` (nulls last), or precedes
    the block in the same document without overlapping it. Hashes only select candidates; removal
    requires a byte-for-byte match. Null texts, texts with fewer than ``min_lines`` lines and
    whitespace-only blocks are unchanged. A text that loses all its lines becomes empty. Rows with
    the same id and text are treated as one document.
    """
    keyed_docs = wrap_with_key(docs)
    text = F.col("row.text")
    chunks = keyed_docs.select(
        "key",
        F.inline(
            let(
                F.split(text, "\n"),
                lambda lines: _candidate_blocks(lines, min_lines, window),
            )
        ),
    )
    chunks = chunks.withColumns(
        {"lines": F.size(F.split("chunk", "\n")), "hash": F.xxhash64("chunk")}
    )
    chunks = chunks.filter((F.col("lines") >= min_lines) & F.col("chunk").rlike(r"\S"))

    duplicate_hashes = chunks.groupBy("hash").count().filter("count > 1").select("hash")
    candidates = lookup_join(chunks, duplicate_hashes, ["hash"], "left_semi")
    candidates = candidates.selectExpr(
        "binary(chunk) as bytes", "struct(key, start) as place", "lines"
    )
    candidates = materialize_and_release_shuffle(candidates, "chunks")
    first_occurrences = candidates.groupBy("bytes").agg(F.min("place").alias("first"))
    duplicates = shuffled_join(candidates, first_occurrences, ["bytes"]).select(
        "place.*", "lines", "first"
    )
    duplicates = duplicates.filter("key != first.key or start >= first.start + lines")
    removed_lines = duplicates.selectExpr(
        "key", "explode(sequence(start, start + lines - 1)) as line"
    )
    removed_lines = removed_lines.groupBy("key").agg(
        F.sort_array(F.collect_set("line")).alias("own")
    )
    range_starts = "filter(own, (line, i) -> line - 1 is distinct from get(own, i - 1))"
    range_ends = "filter(own, (line, i) -> line + 1 is distinct from get(own, i + 1))"
    removed_ranges = removed_lines.selectExpr(
        "key",
        f"zip_with({range_starts}, {range_ends}, (head, tail) -> struct(head, tail)) as cuts",
    )
    removed_indices = F.expr(
        "flatten(transform(cuts, cut -> sequence(cut.head, cut.tail)))"
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return unwrap_with_results(
        lookup_join(keyed_docs, removed_ranges, ["key"], "left"),
        text=F.when(F.isnull("cuts"), text).otherwise(
            let(F.split(text, "\n"), join_remaining_lines)
        ),
        removed_chunks=F.expr("coalesce(array_size(cuts), 0)"),
        removed_lines=F.coalesce(F.array_size(removed_indices), F.lit(0)),
    )


def split_line_chunks(text: Column, min_lines: int = 2, window: int = 2) -> Column:
    """Split a text into chunks of at least ``min_lines`` lines. Joining them with newlines restores the text.

    A rolling hash is computed over the hashes of the last ``window`` lines. A chunk ends where that
    hash is a strict local minimum within ``min_lines - 1`` lines on either side. Boundaries depend only
    on nearby lines, so a passage is split the same way wherever it appears, and inserting a line
    affects only the neighbouring chunks.
    """

    def build_chunks(lines: Column) -> Column:
        return F.transform(
            _chunk_spans(lines, min_lines, window),
            lambda span: _join_lines(lines, span),
        )

    return F.when(text.isNotNull(), let(F.split(text, "\n"), build_chunks))


def _candidate_blocks(lines: Column, min_lines: int, window: int) -> Column:
    """Return ``start`` and ``chunk`` text for every sliding window of ``min_lines`` lines and every longer chunk."""
    long_spans = F.filter(
        _chunk_spans(lines, min_lines, window),
        lambda span: span["end"] - span["start"] > min_lines,
    )
    sliding_spans = F.transform(lines, lambda _, index: _span(index, index + min_lines))
    spans = F.concat(
        F.filter(sliding_spans, lambda span: span["end"] <= F.size(lines)), long_spans
    )
    return F.transform(
        spans,
        lambda span: F.struct(
            span["start"].alias("start"), _join_lines(lines, span).alias("chunk")
        ),
    )


def _chunk_spans(lines: Column, min_lines: int, window: int) -> Column:
    if min_lines < 1 or window < 1:
        raise ValueError("min_lines and window must be positive")

    def compute_rolling_hashes(line_hashes: Column) -> Column:
        def hash_window(index: Column) -> Column:
            rotated_hashes = (
                _rotate_left(F.coalesce(F.get(line_hashes, index - lag), F.lit(0)), lag)
                for lag in range(window)
            )
            return reduce(lambda acc, x: acc.bitwiseXOR(x), rotated_hashes)

        return F.transform(line_hashes, lambda _, index: hash_window(index))

    def find_boundaries(rolling_hashes: Column) -> Column:
        def is_boundary(end: Column) -> Column:
            neighbours = (
                F.get(rolling_hashes, end - 1 + offset)
                for offset in range(1 - min_lines, min_lines)
                if offset
            )
            in_bounds = end.between(min_lines, F.size(rolling_hashes) - min_lines)
            return reduce(
                and_,
                (rolling_hashes[end - 1] < neighbour for neighbour in neighbours),
                in_bounds,
            )

        inner_boundaries = F.filter(
            F.sequence(F.lit(1), F.size(rolling_hashes)), is_boundary
        )
        return F.concat(
            F.array(F.lit(0)), inner_boundaries, F.array(F.size(rolling_hashes))
        )

    boundaries = let(
        let(F.transform(lines, lambda line: F.xxhash64(line)), compute_rolling_hashes),
        find_boundaries,
    )
    return let(
        boundaries,
        lambda bounds: F.zip_with(
            F.slice(bounds, 1, F.size(bounds) - 1),
            F.slice(bounds, 2, F.size(bounds)),
            _span,
        ),
    )


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _join_lines(lines: Column, span: Column) -> Column:
    return F.array_join(
        F.transform(
            F.sequence(span["start"], span["end"] - 1), lambda index: lines[index]
        ),
        "\n",
    )


def _rotate_left(bits: Column, shift: int) -> Column:
    return (
        F.shiftleft(bits, shift).bitwiseOR(F.shiftrightunsigned(bits, 64 - shift))
        if shift
        else bits
    )
