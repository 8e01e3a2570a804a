"""Tests for the pipeline from raw documents to token IDs, end to end and per stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lendwright.operators.lineage import materialize_as_parquet
from tests.llm.texts import make_documents, make_lines, prose, make_sentence

ITEM = make_sentence("item", 20)
FOOTER = make_lines("footer", 12)


@pytest.fixture
def tables(spark, tmp_path) -> str:
    make_documents(spark, [(1, ITEM)], "item_id").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_expected_documents(spark, tables):
    texts = {doc_id: prose(doc_id) for doc_id in range(40)}
    # Synthetic text, deliberately corrupted for this test.
    texts |= {
        100 + seed: "!! ".join(prose(seed).upper().split()) for seed in range(5)
    } | {105: None}
    texts |= {
        doc_id: "\n".join([*make_lines(doc_id, 12), *FOOTER]) for doc_id in (200, 201)
    }
    texts |= {202: texts[200], 300: prose(7) + " More.", 400: f"{prose(400)} {ITEM}"}
    docs = make_documents(spark, texts.items()).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    schema = docs.dtypes
    remaining_ids = set(texts)
    removed_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == schema
        docs = materialize_as_parquet(stage(spark, docs, tables), name)
        rows = {row.doc_id: row for row in docs.collect()}
        removed_by_stage.append(sorted(remaining_ids - rows.keys()))
        remaining_ids = set(rows)
    assert removed_by_stage == [list(range(100, 106)), [202], [300], [400], []]
    assert FOOTER[-1] in rows[200].text and FOOTER[-1] not in rows[201].text
    assert all(
        row.round_trips and row.n_chars == len(row.text) and row.key == "key"
        for row in rows.values()
    )


@pytest.mark.parametrize(
    "stage, kept", list(zip(dict(corpus_pipeline.STAGES).values(), [3, 5, 4, 5, 5]))
)
def test_each_stage_handles_edge_case_rows(spark, tables, stage, kept):
    docs = make_documents(
        spark, [(1, None), (2, ""), (None, prose(1)), (3, prose(2)), (3, prose(2))]
    )
    assert len(stage(spark, docs, tables).collect()) == kept


def test_handles_empty_corpus(spark, tables):
    make_documents(spark, []).write.parquet(f"{tables}/documents.parquet")
    assert corpus_pipeline.run(spark, tables).collect() == []


def test_pipeline_output_has_no_duplicates_or_benchmark_contamination(
    spark, corpus_dir, corpus_sql
):
    texts = (
        corpus_pipeline.run(spark, corpus_dir)
        .filter("round_trips")
        .toArrow()["text"]
        .to_pylist()
    )
    assert 700 < len(texts) == len(set(texts)) < 900
    assert not [
        item
        for item in corpus_sql("from benchmark")["text"].to_pylist()
        if any(item in text for text in texts)
    ]
