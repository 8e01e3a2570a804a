"""Segment words into pieces in Spark SQL: build the lattice with a join, then run Viterbi as a fold over its edges.

Costs are relative to a character-level segmentation. Single characters therefore connect any two
positions at zero cost, and only multi-character pieces need explicit edges.
"""

from collections.abc import Callable

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwright.llm.frames import array_constant, let
from lendwright.llm.piece_model import (
    ID_MARK,
    LENGTH_UNIT,
    POSITION_UNIT,
    RANK_UNIT,
    PieceModel,
)


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return each ``word`` with the ``ids`` of its best segmentation.

    Words must be distinct, normalised and 1 to 1,000 characters long. The piece table is broadcast,
    since its size depends on the model's vocabulary and not on the corpus. If the input is already
    partitioned by word, the edges are therefore grouped without a shuffle.
    """
    piece_table = model.piece_table()
    max_piece_length = pc.max(pc.utf8_length(piece_table["piece"])).as_py()
    substrings = (
        words.selectExpr("word", "explode(sequence(1, length(word))) as end")
        .selectExpr(
            "*",
            f"explode(sequence(greatest(end - {max_piece_length}, 0), greatest(end - 2, 0))) as start",
        )
        .withColumn("piece", F.expr("substring(word, start + 1, end - start)"))
    )
    pieces = F.broadcast(words.sparkSession.createDataFrame(piece_table))
    # Keep the first character's row so that words without edges are not dropped.
    edges = substrings.join(pieces, "piece", "left").filter(
        "terms is not null or end = 1"
    )
    edge = F.when(F.isnotnull("terms"), F.struct("end", "start", "terms"))
    lattices = edges.groupBy("word").agg(
        F.sort_array(F.collect_list(edge)).alias("edges")
    )
    best_path = _best_path(
        F.col("edges"),
        F.length("word"),
        _extend_bpe_path if model.is_bpe else _extend_unigram_path,
    )
    return lattices.select(
        "word", _path_to_ids(best_path, F.col("word"), model).alias("ids")
    )


def _best_path(
    edges: Column,
    word_length: Column,
    extend_path: Callable[[Column, Column, Column], Column],
) -> Column:
    """Fold the edges, sorted by end position, into the lowest-cost path to each position, and return the last.

    A path is a single array of cost terms followed by piece terms, so array ordering matches path
    ordering. Every path has an empty sentinel piece at the end of the word.
    """

    def relax_edge(best_paths: Column, edge: Column) -> Column:
        last_path = F.element_at(best_paths, -1)
        position = edge["start"].cast("long") * POSITION_UNIT
        candidate_path = extend_path(
            F.coalesce(F.get(best_paths, edge["start"]), last_path),
            edge["terms"],
            position,
        )
        padding = F.array_repeat(last_path, edge["end"] - F.size(best_paths))
        return _concat_arrays(
            F.slice(best_paths, 1, edge["end"]),
            padding,
            F.array(F.least(last_path, candidate_path)),
        )

    empty_path = F.array(
        F.lit(0).cast("long"), ID_MARK + word_length.cast("long") * POSITION_UNIT
    )
    return F.aggregate(
        edges,
        F.array(empty_path),
        relax_edge,
        lambda best_paths: F.element_at(best_paths, -1),
    )


def _extend_bpe_path(path: Column, terms: Column, position: Column) -> Column:
    return F.sort_array(
        _concat_arrays(path, F.transform(terms, lambda term: term + position))
    )


def _extend_unigram_path(path: Column, terms: Column, position: Column) -> Column:
    piece_terms = F.sort_array(
        F.array_append(F.slice(path, 2, F.size(path)), terms[1] + position)
    )
    return _concat_arrays(F.array(path[0] + terms[0]), piece_terms)


def _path_to_ids(path: Column, word: Column, model: PieceModel) -> Column:
    """Return the ids of a path's pieces and the characters between them, with byte fallback for unknown characters."""
    char_to_id = model.character_ids
    char_ids, byte_ids = (
        array_constant(ids, "int")
        for ids in (list(char_to_id.values()), model.byte_ids)
    )

    def encode_char(position: Column) -> Column:
        char = F.substring(word, position + 1, 1)
        char_index = F.instr(F.lit("".join(char_to_id)), char)
        hex_bytes = F.regexp_extract_all(F.hex(char), F.lit(".."), 0)
        fallback_ids = F.transform(
            hex_bytes, lambda hex_byte: byte_ids[F.conv(hex_byte, 16, 10).cast("int")]
        )
        return F.when(char_index > 0, F.array(char_ids[char_index - 1])).otherwise(
            fallback_ids
        )

    def encode_terms(terms: Column) -> Column:
        def encode_gap_and_piece(term: Column, index: Column) -> Column:
            previous_term = F.coalesce(F.get(terms, index - 1), F.lit(0))
            start = _extract_position(term)
            gap_start = _extract_position(previous_term) + _extract_bit_field(
                previous_term, LENGTH_UNIT, POSITION_UNIT
            )
            gap_ids = F.flatten(
                F.transform(F.sequence(gap_start, start - 1), encode_char)
            )
            piece_id = _extract_bit_field(term, 1, LENGTH_UNIT)
            return F.when(
                gap_start < start, _concat_arrays(gap_ids, F.array(piece_id))
            ).otherwise(F.array(piece_id))

        return F.flatten(F.transform(terms, encode_gap_and_piece))

    ids = let(F.filter(path, lambda term: term >= ID_MARK), encode_terms)
    return let(
        ids,
        lambda ids_with_sentinel: F.slice(
            ids_with_sentinel, 1, F.size(ids_with_sentinel) - 1
        ),
    )


def _concat_arrays(*arrays: Column) -> Column:
    """Concatenate arrays. Several times faster than ``concat`` inside a lambda, where Spark interprets expressions."""
    return F.flatten(F.array(*arrays))


def _extract_position(term: Column) -> Column:
    return _extract_bit_field(term, POSITION_UNIT, RANK_UNIT)


def _extract_bit_field(term: Column, unit: int, next_unit: int) -> Column:
    return F.shiftright(term.bitwiseAND(next_unit - 1), unit.bit_length() - 1).cast(
        "int"
    )
