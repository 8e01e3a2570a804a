"""Encode texts as SentencePiece ids and decode them.

Each distinct word in the corpus is segmented once, using the Spark SQL lattice. The texts themselves
are never shuffled: each task extracts the words in each block of its texts, and later reads their
segmentations from a shared directory. Each dictionary is limited to the words of one block.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwright.llm.batches import (
    resolve_filesystem,
    prepare_workers,
    qualify_path,
    iter_text_slices,
)
from lendwright.llm.frames import array_constant, let
from lendwright.llm.piece_lattice import segment_words
from lendwright.llm.piece_model import SPACE_MARK, PieceModel
from lendwright.runtime import scratch_path

BLOCK_BYTES = 32 * 2**20
# The Viterbi fold copies its state at every character, so its run time is quadratic in word length.
LATTICE_CHARACTERS = 256
SLICES_PER_LOOKUP = 10

_DICTIONARY = pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())})


def encode(
    docs: DataFrame, model: PieceModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``ids``, the piece ids of each full ``text``: empty for an empty text, and null for a null one.

    The ids match the SentencePiece library's output, although the library itself only encodes words
    over 256 characters. The input is read twice. If it is partitioned differently the second time,
    lookups fall back to a slow scan of the other blocks' dictionaries. A word missing from every
    dictionary raises an error.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    text = F.make_valid_utf8("text")
    dictionary_dir = qualify_path(spark, scratch_path(spark, "dictionaries"))

    def extract_block_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        assigner = _BlockAssigner(block_bytes)
        parts = (part for batch in batches for part in assigner.cut(batch[0]))
        for block_id, block_parts in groupby(parts, itemgetter(0)):
            words_by_slice = [
                model.words(text_slice).values.unique()
                for _, texts in block_parts
                for text_slice in iter_text_slices(texts)
            ]
            words = pa.chunked_array(words_by_slice).unique()
            words = words.filter(
                pc.less_equal(pc.utf8_length(words), LATTICE_CHARACTERS)
            )
            yield pa.record_batch(
                {"word": words, "block": np.full(len(words), block_id)}
            )
            # Release Arrow memory: this worker is idle while JVM memory use peaks for the lattice.
            pa.default_memory_pool().release_unused()

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    block_words = (
        docs.select(text)
        .mapInArrow(extract_block_words, "word string, block long")
        .repartition(num_partitions, "word")
    )
    # Referencing both columns here too lets Spark reuse the same shuffle for the join back to the blocks.
    words = (
        block_words.groupBy("word")
        .agg(F.min("block").alias("first_block"))
        .filter("first_block >= 0")
        .select("word")
    )
    dictionaries = block_words.join(segment_words(words, model).hint("merge"), "word")
    dictionaries.hint("rebalance", "block").write.partitionBy("block").parquet(
        dictionary_dir, compression="zstd"
    )

    @F.arrow_udf("array<int>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        assigner = _BlockAssigner(block_bytes)
        load_dictionary = lru_cache(maxsize=1)(
            lambda block_id: _read_dictionary(f"{dictionary_dir}/block={block_id}")
        )
        for batch in batches:
            for block_id, texts in assigner.cut(batch):
                for text_slices in batched(iter_text_slices(texts), SLICES_PER_LOOKUP):
                    yield from _look_up_ids(
                        text_slices, load_dictionary(block_id), dictionary_dir, model
                    )
            pa.default_memory_pool().release_unused()

    # Mark the UDF non-deterministic so that filter pushdown cannot change which texts a task sees.
    return docs.withColumn("ids", encode_batches.asNondeterministic()(text))


def decode(rows: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``decoded``, the text of each row's ``ids``: empty for an empty list, and null for a null one.

    Control ids decode to an empty string, null and unknown ids to the model's unknown token, and
    invalid byte sequences to replacement characters. The model's space mark '▁' decodes to a
    space, so a round trip is lossless unless the text contains that mark or is changed by normalisation.
    """
    hex_surfaces = array_constant(
        [surface.hex() for surface in model.surfaces()], "string"
    )
    hex_unknown = model.unknown_sign.encode().hex()
    hex_text = F.array_join(
        F.transform("ids", lambda piece_id: F.get(hex_surfaces, piece_id)),
        "",
        hex_unknown,
    )
    text = F.make_valid_utf8(F.unhex(hex_text).cast("string"))
    if model.prefix:
        text = let(
            text,
            lambda value: F.when(
                value.startswith(model.prefix), F.substr(value, F.lit(2))
            ).otherwise(value),
        )
    return rows.withColumn("decoded", F.replace(text, F.lit(SPACE_MARK), F.lit(" ")))


class _BlockAssigner:
    """Assigns a task's texts to blocks by cumulative byte offset, independently of batch boundaries."""

    def __init__(self, block_bytes: int):
        self._block_bytes, self._read = block_bytes, 0
        self._first = TaskContext.get().partitionId() << 32

    def cut(self, texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
        """Split the next batch at block boundaries and yield ``(block_id, texts)`` pairs."""
        sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        block_indices = (self._read + np.cumsum(sizes) - sizes) // self._block_bytes
        self._read += int(sizes.sum())
        for block_index, start, count in zip(
            *np.unique(block_indices, return_index=True, return_counts=True)
        ):
            yield self._first + int(block_index), texts.slice(start, count)


def _read_dictionary(block_dir: str) -> pa.Table:
    file_system, path = resolve_filesystem(block_dir)
    files = file_system.get_file_info(fs.FileSelector(path, allow_not_found=True))
    part_paths = [file.path for file in files if file.base_name.startswith("part-")]
    tables = [
        pq.ParquetFile(part_path, filesystem=file_system)
        .read(use_threads=False)
        .cast(_DICTIONARY)
        for part_path in part_paths
    ]
    return pa.concat_tables([_DICTIONARY.empty_table(), *tables]).combine_chunks()


def _search_blocks(dictionary_dir: str, words: pa.Array) -> Iterator[pa.Table]:
    """Scan the block dictionaries and yield entries for the distinct ``words``, loading one dictionary at a time."""
    file_system, path = resolve_filesystem(dictionary_dir)
    for file_info in file_system.get_file_info(fs.FileSelector(path)):
        if file_info.base_name.startswith("block=") and len(words):
            entries = _read_dictionary(f"{dictionary_dir}/{file_info.base_name}")
            entries = entries.filter(pc.is_in(entries["word"], words))
            words = words.filter(
                pc.invert(pc.is_in(words, entries["word"].combine_chunks()))
            )
            yield entries
    if len(words):
        raise LookupError(
            f"{len(words)} words are in no dictionary: the texts changed, or {dictionary_dir} lost files"
        )


def _look_up_ids(
    text_slices: Sequence[pa.Array],
    dictionary: pa.Table,
    dictionary_dir: str,
    model: PieceModel,
) -> Iterator[pa.ListArray]:
    """Yield the piece ids for each slice of texts. The dictionary's hash table is built once for all slices."""
    words_by_slice = list(map(model.words, text_slices))
    words = pa.concat_arrays([slice_words.values for slice_words in words_by_slice])
    indices = pc.index_in(words, dictionary["word"])
    dictionary_ids = dictionary["ids"].combine_chunks()
    if indices.null_count:
        missing_words = words.filter(indices.is_null()).unique()
        is_long = pc.greater(pc.utf8_length(missing_words), LATTICE_CHARACTERS)
        long_words = missing_words.filter(is_long)
        unmatched_words = missing_words.filter(pc.invert(is_long))
        tables = (
            list(_search_blocks(dictionary_dir, unmatched_words))
            if len(unmatched_words)
            else []
        )
        if len(long_words):
            tables.append(
                pa.table(
                    [long_words, model.encode_directly(long_words)], schema=_DICTIONARY
                )
            )
        fallback_entries = pa.concat_tables(tables)
        indices = pc.coalesce(
            indices,
            pc.add(pc.index_in(words, fallback_entries["word"]), len(dictionary_ids)),
        )
        dictionary_ids = pa.concat_arrays(
            [dictionary_ids, fallback_entries["ids"].combine_chunks()]
        )
    for texts, slice_words in zip(text_slices, words_by_slice):
        ids_by_word = dictionary_ids.take(indices[: len(slice_words.values)])
        indices = indices[len(slice_words.values) :]
        yield pa.ListArray.from_arrays(
            ids_by_word.offsets.take(slice_words.offsets),
            ids_by_word.values,
            mask=texts.is_null(),
        )
