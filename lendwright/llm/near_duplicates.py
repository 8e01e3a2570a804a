"""Detect near-duplicate documents with bottom-k sketches and verify them against their full shingle sets.

1. Documents with identical shingle sets are collapsed into a single node.
2. An inverted index on sketch values groups overlapping nodes. Each node is added only to its
   shortest posting lists, just enough to share one with every similar node (prefix filtering),
   so the long lists of common phrases stay almost empty.
3. Nodes are compared in tiles of bounded size, where union sketches prune candidates and exact
   similarity verifies them. Each tile returns a spanning forest instead of all matching pairs.
4. Lists too long for one tile are first connected through overlapping tiles, in linear time.
   Only nodes that remain disconnected are then compared with the rest, so no link is missed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwright.llm.batches import map_texts
from lendwright.llm.components import connected_components
from lendwright.llm.frames import (
    document_key,
    wrap_with_key,
    lookup_join,
    shuffled_join,
    materialize_and_release_shuffle,
    unwrap_with_results,
)
from lendwright.llm.sketches import Similarity
from lendwright.operators.lineage import checkpoint, measure, materialize_as_parquet

# Target number of nodes per block. Blocks hold fewer nodes when these exceed the typical shingle count.
BLOCK_NODES = 128
TYPICAL_SHINGLE_COUNT = 400
# The all-pairs comparison uses larger blocks so that each node is replicated to fewer tiles.
BLOCKS_PER_SIDE = 8


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component, and the row with that id is
    kept. Null or blank texts have no shingles and no edges. Rows that share an id are evaluated
    separately by text. Null ids sort last; a component with only null ids has a null
    ``component_id``, and one of its texts is kept.
    """
    return _assign_components(docs, similarity, block_nodes).selectExpr(
        "key.id as doc_id",
        "n_shingles",
        "first.id as component_id",
        "coalesce(key.id = first.id, key = first) as kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep exactly one row per component, with all its columns, even if the first row has exact duplicates."""
    key_counts = (
        _assign_components(docs, similarity, BLOCK_NODES)
        .groupBy("key", F.expr("key = first").alias("is_first"))
        .count()
    )
    duplicate_keys = measure(
        key_counts.filter("not is_first or count > 1").drop("count"),
        repeated="count_if(is_first)",
    )
    flagged_docs = lookup_join(wrap_with_key(docs), duplicate_keys, ["key"], "left")
    deduplicated = flagged_docs.filter("is_first is null")
    if duplicate_keys["repeated"]:
        deduplicated = deduplicated.unionByName(
            flagged_docs.filter("is_first").dropDuplicates(["key"])
        )
    return unwrap_with_results(deduplicated)


def _assign_components(
    docs: DataFrame, similarity: Similarity, block_nodes: int
) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, and the smallest key in its component as ``first``."""
    texts = docs.select(
        document_key().alias("key"), F.col("text").cast("binary").alias("text")
    )
    summary = map_texts(
        docs.sparkSession,
        F.col("text"),
        similarity.summary,
        "n_shingles long, digest binary, sketch array<long>",
    )
    sketches = materialize_as_parquet(
        texts.select("key", summary.alias("summary")).select("key", "summary.*"),
        "sketches",
    )
    shingle_sets = sketches.filter("n_shingles > 0").groupBy("digest", "n_shingles")
    shingle_sets = shingle_sets.agg(
        F.min("key").alias("key"),
        F.first("sketch").alias("sketch"),
        F.count("*").alias("copies"),
    )
    nodes = materialize_as_parquet(
        shingle_sets.withColumn("node", F.monotonically_increasing_id()), "sets"
    )

    node_components = _with_components(
        nodes.drop("sketch"), _link_similar_nodes(nodes, texts, similarity, block_nodes)
    )
    component_stats = node_components.groupBy("component").agg(
        F.min("key").alias("first"), F.sum("copies").alias("size")
    )
    duplicate_digests = shuffled_join(
        node_components, component_stats.filter("size > 1"), ["component"]
    ).select("digest", "first")
    assignments = lookup_join(sketches, duplicate_digests, ["digest"], "left")
    return assignments.select(
        "key", "n_shingles", F.coalesce("first", "key").alias("first")
    )


def _link_similar_nodes(
    nodes: DataFrame, texts: DataFrame, similarity: Similarity, block_nodes: int
) -> DataFrame:
    """Return the component root of every node that is connected to a node with a smaller id."""
    weight = (
        F.greatest(F.col("n_shingles") / TYPICAL_SHINGLE_COUNT, F.lit(1)) / block_nodes
    )
    members = materialize_and_release_shuffle(
        _build_inverted_lists(nodes, similarity).withColumn("weight", weight),
        "neighbourhoods",
    )
    list_sizes = members.groupBy("head").agg(
        F.count("*").alias("size"), F.ceil(F.sum("weight")).alias("blocks")
    )
    members = materialize_as_parquet(
        shuffled_join(members, list_sizes.filter("size > 1"), ["head"]),
        "neighbourhoods",
    )

    candidates = shuffled_join(nodes, members.select("node").distinct(), ["node"])
    candidate_texts = (
        lookup_join(texts, candidates.select("key", "node"), ["key"])
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    contents = materialize_and_release_shuffle(
        candidate_texts.join(candidates.select("node", "sketch").hint("merge"), "node"),
        "candidates",
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        tile_contents = shuffled_join(
            tiles.select("head", "tile", "node", "component", "n_shingles"),
            contents,
            ["node"],
        )
        return tile_contents.groupBy("head", "tile").applyInArrow(
            lambda tile: similarity.link(tile), "node long, root long"
        )

    roots = connected_components(find_edges(_overlapping_tiles(members)))
    multi_block_members = members.filter("blocks > 1")
    if multi_block_members.isEmpty():
        return roots
    remaining_candidates = checkpoint(
        _filter_cross_component_candidates(
            _with_components(multi_block_members, roots), contents, similarity
        )
    )
    extra_edges = measure(find_edges(_remaining_tiles(remaining_candidates)))
    return (
        connected_components(roots.unionByName(extra_edges.rows))
        if extra_edges["row_count"]
        else roots
    )


def _build_inverted_lists(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign nodes to posting lists by prefix filtering. Lists with the same smallest node (``head``) are merged.

    Similar nodes share at least a known number of lists, n. If both drop their n - 1 longest
    lists, they still appear together in the shortest list that they share.
    """
    postings = nodes.select("node", "n_shingles", F.explode("sketch").alias("value"))
    list_stats = postings.groupBy("value").agg(
        F.count("*").alias("length"), F.min("node").alias("head")
    )
    by_node = shuffled_join(
        postings, list_stats.filter("length > 1"), ["value"]
    ).groupBy("node", "n_shingles")
    node_lists = by_node.agg(
        F.sort_array(F.collect_list(F.struct("length", "value", "head")))["head"].alias(
            "heads"
        )
    )

    # Sketches of small sets contain every value, so the overlap bound is exact rather than probabilistic.
    exact_bound = F.ceil(F.col("n_shingles") * similarity.percent / 100)
    is_complete = (
        F.col("n_shingles") * 100 <= similarity.percent * similarity.sketch_size
    )
    min_overlap = F.when(is_complete, exact_bound).otherwise(
        F.least(exact_bound, F.lit(similarity.least_shared))
    )
    prefix = F.slice(
        "heads", 1, F.greatest(F.size("heads") - min_overlap + 1, F.lit(0)).cast("int")
    )
    return node_lists.select(
        "node", "n_shingles", F.explode(F.array_distinct(prefix)).alias("head")
    )


def _overlapping_tiles(members: DataFrame) -> DataFrame:
    """Assign a small neighbourhood to one tile. In a large one, hash each node to two tiles so that they overlap."""
    num_tiles = 2 * F.col("blocks") - 1
    tile_ids = F.array_distinct(
        F.array(_hash_bucket(num_tiles, seed=0), _hash_bucket(num_tiles, seed=1))
    )
    return members.select(
        "*", F.col("node").alias("component"), F.explode(tile_ids).alias("tile")
    )


def _filter_cross_component_candidates(
    members: DataFrame, contents: DataFrame, similarity: Similarity
) -> DataFrame:
    """Drop nodes that share too few shingles with all other components combined.

    The filter is exact, and prunes the many documents that share a passage but also have unique content.
    """
    hashes = map_texts(
        members.sparkSession, F.col("text"), similarity.hashes, "array<long>"
    )
    texts = shuffled_join(
        contents, members.select("node", "component").distinct(), ["node"]
    )
    shingles = texts.select("node", "component", hashes.alias("hashes"))
    shingles = shingles.select("node", "component", F.explode("hashes").alias("value"))
    shared_shingles = (
        shingles.groupBy("value")
        .agg(F.expr("min(component) != max(component) as is_shared"))
        .filter("is_shared")
    )
    shared_counts = (
        shuffled_join(shingles, shared_shingles, ["value"])
        .groupBy("node")
        .agg(F.count("*").alias("shared"))
    )
    return shuffled_join(members, shared_counts, ["node"]).filter(
        f"100 * shared >= {similarity.percent} * n_shingles"
    )


def _remaining_tiles(members: DataFrame) -> DataFrame:
    """Build block pairs that compare the nodes outside a neighbourhood's largest component with all its nodes."""
    component_weights = members.groupBy("head", "component").agg(
        (F.sum("weight") / BLOCKS_PER_SIDE).alias("weight")
    )
    layout = component_weights.groupBy("head").agg(
        F.expr("max(struct(weight, component)).component as largest"),
        F.expr("ceil(max(weight)) as inside"),
        F.expr("ceil(sum(weight) - max(weight)) as outside"),
    )
    is_outside = F.col("component") != F.col("largest")
    inside_blocks = F.col("inside")
    outside_blocks = F.col("outside")
    block = F.when(is_outside, _hash_bucket(outside_blocks, seed=2)).otherwise(
        outside_blocks + _hash_bucket(inside_blocks, seed=2)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(is_outside, outside_blocks + inside_blocks).otherwise(outside_blocks)
        - 1,
    )
    assignments = lookup_join(members, layout.filter("outside > 0"), ["head"])
    assignments = assignments.select(
        "*", block.alias("block"), F.explode(partner_blocks).alias("partner")
    )
    return assignments.withColumn(
        "tile",
        F.expr("least(block, partner) * (outside + inside) + greatest(block, partner)"),
    )


def _hash_bucket(choices: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(seed)), choices)


def _with_components(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return shuffled_join(nodes, roots, ["node"], "left").withColumn(
        "component", F.coalesce("root", "node")
    )
