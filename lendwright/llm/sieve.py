"""A size-bounded blocked Bloom filter that drops most unmatched rows before a join's shuffle.

All bits of a key fall in one 64-bit word (Putze, Sanders and Singler, 2007). The words are stored in
a DataFrame, one page per row, so a membership test is a single broadcast join in generated code.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwright.operators.lineage import MeasuredCheckpoint, checkpoint

PAGE_WORDS = 512
PAGE_BITS = 64 * PAGE_WORDS
# Caps the filter at 32 MiB.
MAX_PAGES = 8192
PROBES = 3
# Gives a false positive rate of about 1%.
BITS_PER_KEY = 16
# At this key count, the largest filter has four bits per key and a false positive rate of about 1 in 6.
USEFUL_KEYS = MAX_PAGES * PAGE_BITS // 4


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter over join keys, stored in ``page_count`` ``pages``. ``key_types`` maps key columns to types."""

    pages: DataFrame
    page_count: int
    key_types: dict[str, str]

    @classmethod
    def of(
        cls, table: MeasuredCheckpoint, keys: Sequence[str], max_pages: int = MAX_PAGES
    ) -> "Sieve":
        """Build a filter from the table's keys. Exceeding its capacity only raises the false positive rate."""
        page_count = min(
            max(math.ceil(table["row_count"] * BITS_PER_KEY / PAGE_BITS), 1), max_pages
        )
        key_types = dict(table.rows.select(*keys).dtypes)
        word_index, mask = _bloom_word_and_mask(key_types, page_count)
        zeros = table.rows.sparkSession.range(page_count * PAGE_WORDS).selectExpr(
            "id as word", "0L as bits"
        )
        words = (
            zeros.union(table.rows.select(word_index, mask))
            .groupBy("word")
            .agg(F.bit_or("bits").alias("bits"))
        )
        pages = words.groupBy(F.expr(f"word div {PAGE_WORDS}").alias("_page"))
        pages = pages.agg(
            F.expr("sort_array(collect_list(struct(word, bits))).bits as _words")
        )
        return cls(checkpoint(pages), page_count, key_types)

    def passed(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the source table, plus any false positives."""
        return self._sift(df, "left_semi")

    def held_back(self, df: DataFrame) -> DataFrame:
        """Return the complement of ``passed``: rows whose key is definitely not in the source table."""
        return self._sift(df, "left_anti")

    def _sift(self, df: DataFrame, how: str) -> DataFrame:
        word_index, mask = _bloom_word_and_mask(self.key_types, self.page_count)
        page_matches = F.col("_page") == (word_index / PAGE_WORDS).cast("long")
        missing_bits = F.bitwise_not(
            F.get("_words", (word_index % PAGE_WORDS).cast("int"))
        ).bitwiseAND(mask)
        return df.join(F.broadcast(self.pages), page_matches & (missing_bits == 0), how)


def _bloom_word_and_mask(
    key_types: dict[str, str], page_count: int
) -> tuple[Column, Column]:
    """Return a key's word index and bit mask. Keys are cast first because the hash depends on the data type."""
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(dtype) for name, dtype in key_types.items())
    )

    def probe_mask(probe: int) -> Column:
        position = F.shiftright(key_hash, 6 * probe).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    word_index = F.shiftrightunsigned(key_hash, 6 * PROBES) % (page_count * PAGE_WORDS)
    return word_index, reduce(
        lambda acc, mask: acc.bitwiseOR(mask), map(probe_mask, range(PROBES))
    )
