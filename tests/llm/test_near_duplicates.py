"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from lendwright.llm import near_duplicates as module
from lendwright.llm import plans, statements
from lendwright.llm.components import connected_components
from lendwright.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from lendwright.llm.sketches import Similarity
from lendwright.sources.schemas import small_frame
from tests.llm.texts import make_documents, prose, words
from tests.support import assert_same_rows


def replace_words(base: list[str], num_edits: int, seed: object) -> list[str]:
    positions = set(random.Random(str(seed)).sample(range(len(base)), num_edits))
    return [f"x{seed}y{i}" if i in positions else word for i, word in enumerate(base)]


def brute_force_components(
    texts: list[str], shingle_size: int, threshold_percent: int
) -> list[int]:
    shingles = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, 1))
        }
        for tokens in map(str.split, texts)
    ]
    component_ids = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if 100 * len(shingles[left] & shingles[right]) >= threshold_percent * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted((component_ids[left], component_ids[right]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return component_ids


def borderline_texts() -> list[str]:
    """Generate variants on both sides of the threshold, a chain of small edits, and texts that share only a passage."""
    base = words("base", 150)
    chain = [words("chain", 120)]
    passage = words("passage", 70)
    variants = [replace_words(base, 1 + seed % 5, seed) for seed in range(80)]
    for step in range(20):
        chain.append(replace_words(chain[-1], 2, f"s{step}"))
    overlapping = [passage + words(seed, 2 + seed) for seed in range(40)]
    texts = [" ".join(tokens) for tokens in [base, *variants, *chain, *overlapping]]
    return random.Random(0).sample(texts, len(texts))


@pytest.mark.parametrize(
    "similarity, block_nodes", [(Similarity(), 1000), (Similarity(3, 85), 1)]
)
def test_components_match_brute_force(
    spark, without_broadcasts, similarity, block_nodes
):
    texts = borderline_texts()
    actual = sorted(
        find_near_duplicates(
            make_documents(spark, enumerate(texts)), similarity, block_nodes
        ).collect()
    )
    expected = brute_force_components(texts, similarity.words, similarity.percent)
    assert 10 < len(set(expected)) < len(texts) - 40
    assert [row.component_id for row in actual] == expected


def test_plan_matches_reference_sql(spark, corpus_dir, corpus_sql):
    assert_same_rows(
        plans.near_duplicate_groups(spark, corpus_dir),
        corpus_sql(statements.NEAR_DUPLICATE_GROUPS_SQL),
    )


@pytest.mark.parametrize("shared, links", [(170, 1), (169, 0)])
def test_similarity_threshold_is_inclusive(shared, links):
    similarity = Similarity(words=1, percent=85)
    texts = [" ".join(map(str, range(count))).encode() for count in (200, shared)]
    sizes, _, sketches = zip(*map(similarity.summary, texts))
    tile = pa.table(
        {"component": [0, 1], "n_shingles": sizes, "sketch": sketches, "text": texts}
    )
    assert len(similarity.link(tile)) == links


def test_links_large_near_duplicate_group_with_linear_work(spark, monkeypatch):
    recorded_tiles = []

    def record_results(assign_tiles):
        return (
            lambda members: recorded_tiles.append(assign_tiles(members))
            or recorded_tiles[-1]
        )

    for name in ("_overlapping_tiles", "_remaining_tiles"):
        monkeypatch.setattr(module, name, record_results(getattr(module, name)))
    variants = [
        (doc_id, " ".join(replace_words(words("base", 200), 1, doc_id)))
        for doc_id in range(1500)
    ]
    assert {
        row.component_id
        for row in find_near_duplicates(
            make_documents(spark, variants), block_nodes=50
        ).collect()
    } == {0}
    sizes = [
        row["count"]
        for tiles in recorded_tiles
        for row in tiles.groupBy("head", "tile").count().collect()
    ]
    assert max(sizes) < 100 and sum(sizes) < 10 * len(variants)


def test_handles_edge_case_rows(spark):
    long_text = prose("long", 5000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Two  words"),
        (5, "two\x0bWORDS"),
        (6, "É"),
        (7, "é"),
        (8, long_text),
    ]
    rows += [
        (9, long_text + " More."),
        (None, "two words"),
        (None, "no id"),
        (4, "Two  words"),
        (5, "same id"),
    ]
    actual = find_near_duplicates(make_documents(spark, rows)).collect()
    singletons = [
        (doc_id, size, doc_id, True)
        for doc_id, size in [(1, 0), (2, 0), (3, 0), (6, 1), (7, 1), (5, 1)]
    ]
    short_rows = [
        (4, 1, 4, True),
        (4, 1, 4, True),
        (5, 1, 4, False),
        (None, 1, 4, False),
        (None, 1, None, True),
    ]
    expected = [*singletons, *short_rows, (8, 59_996, 8, True), (9, 59_997, 8, False)]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    expected = [(1, prose(1)), (3, prose(2)), (4, None), (5, None)]
    docs = make_documents(
        spark, [*expected, expected[0], (2, prose(1) + " More."), (None, prose(2))]
    )
    assert_same_rows(drop_near_duplicates(docs), make_documents(spark, expected))


def test_handles_empty_table(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []


def test_path_and_star_graphs_each_form_one_component(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (999, leaf) for leaf in range(500, 999)
    ]
    roots = connected_components(
        small_frame(spark, edges, {"node": "bigint", "root": "bigint"})
    ).collect()
    assert sorted(roots) == [(node, 0) for node in range(1, 200)] + [
        (node, 500) for node in range(501, 1000)
    ]
