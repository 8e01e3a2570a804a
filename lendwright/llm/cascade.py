"""Bloom filter cascade for exact membership tests over a known key universe, as a native column expression."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwright.llm.frames import array_constant
from lendwright.operators.lineage import measure

WORD_BITS = 64


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit ``words``. Each key sets one bit per hash seed in ``seeds``."""

    words: list[int]
    seeds: range

    @classmethod
    def of(
        cls, keys_df: DataFrame, key_count: int, bits_per_key: float, level: int
    ) -> "BloomFilter":
        """Build a filter for ``key_count`` keys. Executors merge the bits, so only the final words are collected."""
        num_hashes = max(1, round(bits_per_key * math.log(2)))
        words = [0] * math.ceil(key_count * bits_per_key / WORD_BITS)
        bloom = cls(words, range(level * num_hashes, (level + 1) * num_hashes))
        bits_df = keys_df.select(
            F.explode(
                F.array(
                    *(bloom._bit(F.col("key"), F.lit(seed)) for seed in bloom.seeds)
                )
            )
        )
        bits_by_word = bits_df.groupBy(F.expr(f"col div {WORD_BITS}").alias("word"))
        for word_index, bitmask in bits_by_word.agg(
            F.expr(f"bit_or(shiftleft(1L, int(col % {WORD_BITS})))")
        ).collect():
            words[word_index] = bitmask
        return bloom

    def might_contain(self, key: Column) -> Column:
        words = array_constant(self.words, "long")

        def is_bit_set(seed: Column) -> Column:
            bit = self._bit(key, seed)
            return (
                F.bit_get(
                    F.get(words, (bit / WORD_BITS).cast("int")),
                    (bit % WORD_BITS).cast("int"),
                )
                == 1
            )

        return F.forall(F.lit(list(self.seeds)), is_bit_set)

    def _bit(self, key: Column, seed: Column) -> Column:
        return F.pmod(F.xxhash64(seed, key), F.lit(WORD_BITS * len(self.words)))


@dataclass(frozen=True)
class FilterCascade:
    """Layered Bloom filters: the first holds the member keys, each later one the previous level's false positives."""

    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Test whether a key is a member. The result is exact for keys in the universe used to build the cascade."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return is_member


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, bits_per_key: float = 16
) -> FilterCascade:
    """Build a cascade that distinguishes the keys in ``members_df`` from all other keys in ``universe_df``.

    Both inputs need a non-null ``key`` column and may contain duplicates. The universe is scanned
    once, and only its distinct keys that pass the first level are shuffled. While the false positives
    outnumber the members, their level is a pass-through filter and the next level reduces them. The
    cascade therefore uses about ``bits_per_key`` bits per member per level, regardless of universe size.
    """
    included = measure(members_df.select("key").distinct())
    member_count = included["row_count"]
    excluded_df = universe_df.select("key")
    levels = []
    while included["row_count"]:
        if included["row_count"] > member_count:
            levels.append(BloomFilter([-1], range(1)))
        else:
            levels.append(
                BloomFilter.of(
                    included.rows, included["row_count"], bits_per_key, len(levels)
                )
            )
        false_positives_df = excluded_df.filter(levels[-1].might_contain(F.col("key")))
        if len(levels) == 1:
            tagged_df = false_positives_df.selectExpr("key", "false as listed").union(
                included.rows.selectExpr("key", "true")
            )
            false_positives_df = (
                tagged_df.groupBy("key")
                .agg(F.max("listed").alias("listed"))
                .filter("not listed")
                .select("key")
            )
        included, excluded_df = measure(false_positives_df), included.rows
    return FilterCascade(tuple(levels))
