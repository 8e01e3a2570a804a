"""Tests for content-defined line chunking and chunk deduplication against a sequential reference."""

import random

import pytest
from pyspark.sql import functions as F

from lendwright.llm import plans
from lendwright.llm.line_chunks import split_line_chunks, remove_repeated_chunks
from tests.llm.texts import make_documents, make_lines, uses_python_execution


def collect_chunks(docs, min_lines: int = 2) -> list[list[str]]:
    return [
        row[1]
        for row in sorted(
            docs.select("doc_id", split_line_chunks(F.col("text"), min_lines)).collect()
        )
    ]


def remove_repeated_blocks(docs, min_lines: int = 2) -> list[str]:
    """Return the texts without blocks of up to eight lines that have an earlier, non-overlapping occurrence."""
    seen, texts = {}, []
    for doc_index, (_, text) in enumerate(
        sorted(docs.select("doc_id", "text").collect())
    ):
        lines, removed_indices = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + min_lines, min(start + 8, len(lines)) + 1):
                block = "\n".join(lines[start:end])
                if block.strip() and seen.setdefault(block, (doc_index, end)) <= (
                    doc_index,
                    start,
                ):
                    removed_indices.update(range(start, end))
        texts.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    return texts


@pytest.mark.parametrize("min_lines", [1, 2, 4])
def test_chunks_cover_text_and_insertions_only_affect_nearby_chunks(spark, min_lines):
    lines = make_lines("text", 300)
    texts = [
        "\n".join(lines),
        "\n".join(["New.", *lines[:150], "Inserted.", *lines[150:]]),
    ]
    before, after = collect_chunks(make_documents(spark, enumerate(texts)), min_lines)
    assert ["\n".join(before), "\n".join(after)] == texts
    assert min(chunk.count("\n") + 1 for chunk in before) == min_lines
    assert len(before) > 30 and len(set(before) - set(after)) <= 4


def test_plan_matches_sequential_reference(spark, corpus_dir):
    cleaned = plans.texts_without_repeated_lines(spark, corpus_dir)
    rows = sorted(cleaned.collect())
    assert [row.text for row in rows] == remove_repeated_blocks(
        plans.read_table(spark, corpus_dir, "documents")
    )
    assert any(row.removed_chunks for row in rows) and not uses_python_execution(
        cleaned
    )


def test_removes_shifted_passage_and_keeps_unique_lines_despite_hash_collisions(
    spark, without_broadcasts, monkeypatch
):
    xxhash64 = F.xxhash64
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda value: xxhash64(value) % 2 if str(value) == "chunk" else xxhash64(value),
    )
    footer = make_lines("footer", 30)
    rng = random.Random(3)
    bodies = [make_lines(seed, rng.randint(8, 20)) for seed in range(20)]
    docs = make_documents(
        spark,
        enumerate("\n".join([*body[:-4], *footer, *body[-4:]]) for body in bodies),
    )
    first, *rest = rows = sorted(remove_repeated_chunks(docs).collect())
    assert [row.text for row in rows] == remove_repeated_blocks(docs)
    assert first.removed_lines == 0 and min(row.removed_lines for row in rest) >= 20
    assert all(
        set(body) <= set(row.text.split("\n")) for body, row in zip(bodies, rows)
    )


@pytest.mark.parametrize("min_lines", [2, 3])
def test_removes_short_repeated_blocks_regardless_of_context(spark, min_lines):
    sizes = [2, 3, 4, 5, 6] * 8
    texts = [
        [
            *make_lines(n, 1 + n % 7),
            *make_lines(f"block {size}", size),
            *make_lines(-n - 1, 3),
        ]
        for n, size in enumerate(sizes)
    ]
    docs = make_documents(spark, enumerate(map("\n".join, [*texts, ["Refrain."] * 9])))
    *block_rows, repeated_line_row = rows = sorted(
        remove_repeated_chunks(docs, min_lines).collect()
    )
    assert [row.text for row in rows] == remove_repeated_blocks(docs, min_lines)
    expected = [
        (1, size) if n >= 5 and size >= min_lines else (0, 0)
        for n, size in enumerate(sizes)
    ]
    assert [(row.removed_chunks, row.removed_lines) for row in block_rows] == expected
    assert repeated_line_row.text.split() == ["Refrain."] * min_lines


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(map(str, range(100_000)))
    unchanged = [
        (1, None),
        (2, ""),
        (3, "one line"),
        (4, "one line"),
        (5, "\n \n"),
        (6, "\n \n"),
        (7, "a\nb"),
        (7, "a\nb"),
    ]
    unchanged += [(8, "A\nb"), (9, "a\r\nb"), (10, long_text)]
    rows = remove_repeated_chunks(
        make_documents(
            spark, [*unchanged, (11, "a\nb"), (None, "a\nb"), (12, long_text)]
        )
    ).collect()
    expected = [(*row, 0) for row in unchanged] + [
        (11, "", 2),
        (None, "", 2),
        (12, "", 100_000),
    ]
    assert sorted(
        ((row.doc_id, row.text, row.removed_lines) for row in rows), key=str
    ) == sorted(expected, key=str)
    assert {(row.key, row.cuts, row["odd.name"]) for row in rows} == {
        ("key", "cuts", "odd.name")
    }


def test_handles_empty_table(spark):
    assert remove_repeated_chunks(make_documents(spark, [])).collect() == []
