"""Tests for detecting quoted and re-parameterised benchmark items. All questions here are synthetic."""

import re

import pytest

from lendwright.llm import plans
from lendwright.llm.decontamination import (
    STRETCH,
    WINDOW,
    drop_contaminated,
    mark_contamination,
)
from tests.llm.texts import (
    make_documents,
    prose,
    uses_python_execution,
    make_sentence,
    words,
)
from tests.support import assert_same_rows

TEMPLATE = "{} walks {} {} to the market with {}, and after buying some bread {} walks another {} {} to get back home."
QUESTION = TEMPLATE.format("Maria", 12, "km", "Omar", "Maria", 3.5, "km")
SHORT = "which planet is the largest of all"

# (text, expected number of changed slots), with None for uncontaminated text.
CASES = [
    (QUESTION, 0),
    (QUESTION.upper(), 0),
    (QUESTION.lower().replace(" ", " \n "), 0),
    (" ".join(QUESTION.split()[3 : 3 + WINDOW]), 0),
    (" ".join(QUESTION.split()[4 : 2 + WINDOW]), None),
    (TEMPLATE.format("Chen", "1,200", "miles", "Zoë", "Chen", "seven", "miles"), 7),
    (TEMPLATE.format("Omar", 5, "km", "Maria", "Omar", 5, "km"), 5),
    (TEMPLATE.format("Chen", 4, "miles", "Zoë", "Priya", 7, "miles"), None),
    (TEMPLATE.format("Chen", 4, "miles", "Chen", "Chen", 7, "miles"), None),
    (TEMPLATE.format("Chen", 4, "miles", "Zoë", "Chen", 7, "hours"), None),
    (SHORT, 0),
    (SHORT.replace(" of all", ""), None),
]


def test_detects_quotes_and_consistent_variants(spark, without_broadcasts):
    benchmark = make_documents(
        spark, [(7, QUESTION), (9, QUESTION), (8, SHORT)], "item_id"
    )
    texts = [
        f"{prose(i)} so {text} so {prose(-i - 1)}" for i, (text, _) in enumerate(CASES)
    ]
    rows = sorted(
        mark_contamination(make_documents(spark, enumerate(texts)), benchmark).collect()
    )
    assert [row.changed_slots if row.contaminated else None for row in rows] == [
        changed_slots for _, changed_slots in CASES
    ]
    assert (rows[0].item_ids, rows[0].matched_tokens, rows[-2].item_ids) == (
        [7, 9],
        len(QUESTION.split()),
        [8],
    )


def test_distinguishes_same_template_items_by_slots(spark):
    other_question = TEMPLATE.format("Ada", 1, "km", "Ben", "Cem", 2, "km")
    benchmark = make_documents(spark, [(1, QUESTION), (2, other_question)], "item_id")
    docs = make_documents(
        spark, [(0, TEMPLATE.format("Chen", 4, "miles", "Zoë", "Priya", 7, "miles"))]
    )
    assert mark_contamination(docs, benchmark).first().item_ids == [2]


def test_lists_all_items_sharing_a_quoted_passage(spark):
    passage = make_sentence("passage", 20)
    items = [
        (1, f"{passage} {SHORT}"),
        (2, passage),
        (3, f"{QUESTION} {passage}"),
        (4, QUESTION),
    ]
    marked_df = mark_contamination(
        make_documents(spark, [(0, f"{prose(0)} {passage}")]),
        make_documents(spark, items, "item_id"),
    )
    assert marked_df.first().item_ids == [1, 2, 3]


def test_detects_variant_of_slot_heavy_item(spark):
    template = "{} has {} kg, {} has {} kg, {} has {} kg. Who has the most?"
    benchmark = make_documents(
        spark, [(1, template.format("Tom", 12, "Mary", 7, "John", 3))], "item_id"
    )
    variants = [
        template.format("Ada", 5, "Ben", 9, "Cem", 4),
        template.format("Ada", 5, "Ada", 9, "Cem", 4),
    ]
    docs = make_documents(
        spark,
        enumerate(
            " ".join([*words("filler", STRETCH - 6), variant]) for variant in variants
        ),
    )
    rows = sorted(mark_contamination(docs, benchmark).collect())
    assert [(row.item_ids, row.changed_slots) for row in rows] == [([1], 6), ([], 0)]


def test_detects_single_ngram_at_any_offset(spark):
    item = make_sentence("item", WINDOW)
    offsets = [0, *range(STRETCH - WINDOW - 1, STRETCH + 2), 200_000]
    docs = make_documents(
        spark,
        [(offset, " ".join([*words("filler", offset), item])) for offset in offsets],
    )
    assert drop_contaminated(
        docs, make_documents(spark, [(1, item)], "item_id")
    ).isEmpty()


def test_plan_flags_documents_with_ngram_overlap(spark, corpus_dir, corpus_sql):
    def extract_ngrams(text: str) -> set[tuple]:
        tokens = re.findall(r"\w+|[%$]", text.lower())
        return set(zip(*(tokens[offset:] for offset in range(WINDOW))))

    benchmark_ngrams = set().union(
        *map(extract_ngrams, corpus_sql("select text from benchmark")[0].to_pylist())
    )
    expected = {
        row["doc_id"]
        for row in corpus_sql("from documents").to_pylist()
        if extract_ngrams(row["text"]) & benchmark_ngrams
    }
    marked_df = plans.benchmark_contamination(spark, corpus_dir)
    assert (
        expected
        and {row.doc_id for row in marked_df.filter("contaminated").collect()}
        == expected
    )
    assert not uses_python_execution(marked_df)


def test_handles_edge_case_rows(spark):
    items = [
        (None, QUESTION),
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, " ".join(map(str, range(20)))),
    ]
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (3, "too short"),
        (4, " ".join(map(str, range(30, 60)))),
    ]
    clean_rows += [(None, "1." * 50_000)]
    docs = make_documents(
        spark, [*clean_rows, (None, QUESTION), (3, QUESTION), (3, QUESTION)]
    )
    assert_same_rows(
        drop_contaminated(docs, make_documents(spark, items, "item_id")),
        make_documents(spark, clean_rows),
    )


@pytest.mark.parametrize("docs, items", [([], [(1, QUESTION)]), ([(1, QUESTION)], [])])
def test_handles_empty_tables(spark, docs, items):
    marked_df = mark_contamination(
        make_documents(spark, docs), make_documents(spark, items, "item_id")
    )
    assert marked_df.select("contaminated", "item_ids").collect() == [
        (False, [])
    ] * len(docs)
