"""Joins that handle data skew, where a single key accounts for much of an input or of the output."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lendwright.operators.lineage import materialize_as_parquet
from lendwright.sources.schemas import small_frame

SAMPLE_FRACTION = 0.01
MIN_SAMPLE_ROWS = 10
MAX_HOT_KEYS = 10_000

# Keys with fewer rows than this (input plus output) are not worth salting.
MIN_HOT_ROWS = 20_000

# Each salt bucket of a hot key holds about an eighth of an average shuffle partition.
SALT_BUCKETS_PER_PARTITION = 8

# Maps each key too frequent for one task to its number of salt buckets, most frequent key first.
HotKeys = Mapping[object, int]

_SALT_GRID_SCHEMA = {
    "_left_pieces": "int",
    "_right_pieces": "int",
    "_has_pairs": "boolean",
}


def splittable_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark skips skew join optimisation if the join shares its partitioning with an upstream or
    downstream aggregation. Adding a hash of the keys as a join key gives it a distinct partitioning.
    Spark still broadcasts small sides automatically. Use this when the right side has few rows
    per key; for many-to-many joins, use ``balanced_join``.
    """
    left, right = (side.withColumn("_route", F.hash(*keys)) for side in (left, right))
    return left.join(right, [*keys, "_route"], how).drop("_route")


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Run a many-to-many 'inner', 'left' or 'full' join, salting hot keys according to their output size.

    Rows are first counted per key, reading only the key columns. With no hot keys this is a plain
    join. Otherwise both sides are salted, forming a grid of salt pairs that is spread across tasks.
    If the left side is expensive to compute, pass a cheaper DataFrame with exactly the same keys
    as ``traffic`` to count instead.
    """
    if how not in ("inner", "left", "full"):
        raise ValueError(f"how must be 'inner', 'left' or 'full', not {how!r}")
    salt_grids = _plan_salt_grids(left if traffic is None else traffic, right, keys)
    if not salt_grids:
        return left.join(right, list(keys), how)
    key_types = dict(left.select(*keys).dtypes)
    salt_grids_df = F.broadcast(
        small_frame(left.sparkSession, salt_grids, key_types | _SALT_GRID_SCHEMA)
    )
    salted_keys = [*keys, "_left_salt", "_right_salt"]

    def add_salts(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        # Materialised row IDs distinguish duplicate rows and stay stable across task retries.
        indexed_df = materialize_as_parquet(
            rows.withColumn("_place", F.monotonically_increasing_id()), "placed"
        )
        salted_df = indexed_df.join(salt_grids_df, list(keys), "left").selectExpr(
            "*",
            f"pmod(hash(_place), coalesce(_{side}_pieces, 1)) as _{side}_salt",
            f"explode(sequence(0, coalesce(_{other_side}_pieces, 1) - 1)) as _{other_side}_salt",
            f"_has_pairs is true as _{side}_paired",
        )
        # Repartition explicitly, or AQE would coalesce partitions based on their input size.
        return salted_df.drop("_place", *_SALT_GRID_SCHEMA).repartition(
            _get_shuffle_partitions(rows), *salted_keys
        )

    joined_df = add_salts(left, "left", "right").join(
        add_salts(right, "right", "left"), salted_keys, how
    )
    # Keep a row with no match in its salt bucket only if its key has no matches in other buckets.
    filtered_df = joined_df.filter(
        "_left_paired = _right_paired or not coalesce(_left_paired, _right_paired)"
    )
    return filtered_df.drop(
        "_left_salt", "_right_salt", "_left_paired", "_right_paired"
    )


def find_hot_keys(rows: DataFrame, key: str) -> HotKeys:
    """Find the keys that would fill more than half of an average shuffle partition.

    Sampling the key column is safe because the estimate affects only partitioning, not the result.
    """
    num_partitions = _get_shuffle_partitions(rows)
    sample_df = rows.select(key).dropna().sample(SAMPLE_FRACTION, seed=0)
    counts_df = sample_df.rollup(key).count().orderBy(F.desc("count"), key)
    top_counts = counts_df.take(min(2 * num_partitions, MAX_HOT_KEYS) + 1)
    if not top_counts:
        return {}
    (_, total), *key_counts = top_counts
    avg_size = total / num_partitions
    threshold = max(avg_size / 2, MIN_SAMPLE_ROWS)
    return {
        value: math.ceil(SALT_BUCKETS_PER_PARTITION * size / avg_size)
        for value, size in key_counts
        if size > threshold
    }


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, hot_keys: HotKeys
) -> DataFrame:
    """Inner-join only the rows with hot keys, salting each key to spread it across tasks.

    The salt is a hash of the row, so it is deterministic across task retries. Only ``lookup_df`` is replicated.
    """
    is_hot = F.col(key).isin(*hot_keys)
    num_buckets = F.create_map(
        *(F.lit(entry) for pair in hot_keys.items() for entry in pair)
    )[F.col(key)]
    salted_df = rows.filter(is_hot).withColumn(
        "_salt", F.pmod(F.expr("hash(*)"), num_buckets)
    )
    replicated_df = lookup_df.filter(is_hot).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return splittable_join(salted_df, replicated_df, [key, "_salt"]).drop("_salt")


def _plan_salt_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[tuple]:
    """Choose the number of salt buckets per side for each hot key. Square grid cells minimise replication."""
    keys_df = (
        left.selectExpr(*keys, "true as _left")
        .union(right.selectExpr(*keys, "false"))
        .dropna()
    )
    counts_df = keys_df.groupBy(*keys).agg(
        F.expr("count_if(_left) as _lefts"), F.expr("count_if(not _left) as _rights")
    )
    observation = Observation()
    num_partitions = _get_shuffle_partitions(left)
    counts_df = counts_df.selectExpr(
        "*", "double(_lefts) * _rights + _lefts + _rights as _work"
    )
    candidates_df = counts_df.observe(observation, F.sum("_work").alias("work")).filter(
        f"_work >= {MIN_HOT_ROWS}"
    )
    grids = []
    for *key, n_left, n_right, cost in candidates_df.orderBy(F.desc("_work")).take(
        min(2 * num_partitions, MAX_HOT_KEYS)
    ):
        skew_ratio = cost * num_partitions / observation.get["work"]
        if skew_ratio > 0.5:
            cells = math.ceil(SALT_BUCKETS_PER_PARTITION * skew_ratio)
            left_buckets = max(
                min(round(math.sqrt(cells * n_left / max(n_right, 1))), cells, n_left),
                1,
            )
            grids.append(
                (
                    *key,
                    left_buckets,
                    max(min(math.ceil(cells / left_buckets), n_right), 1),
                    bool(n_left and n_right),
                )
            )
    return grids


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
