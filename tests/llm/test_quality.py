"""Tests for the label model against known accuracies and the quality scorer against held-out labels."""

import numpy as np
import pytest

from lendwright.llm import plans
from lendwright.llm.heuristics import ABSTAIN, BAD, GOOD
from lendwright.llm.quality import LabelModel, fit_quality
from tests.llm.texts import make_documents, prose
from tests.support import assert_same_rows, to_pandas


def junk(seed: int) -> str:
    """Generate low-quality test text by deliberately corrupting prose in one of four ways."""
    tokens = prose(seed).split()
    variants = (
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        "### ".join(tokens),
        " ".join(np.repeat(tokens[:10], 12)),
    )
    return variants[seed % 4]


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.95, 0.9, 0.7, 0.55])
    accuracy_on_bad = np.array([0.6, 0.85, 0.9, 0.8, 0.5])
    is_good = rng.random((100_000, 1)) < 0.75
    is_correct = rng.random((100_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(
        rng.random(is_correct.shape) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good, GOOD, BAD),
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert np.r_[model.accuracy_on_good, model.accuracy_on_bad] == pytest.approx(
        np.r_[accuracy_on_good, accuracy_on_bad], abs=0.02
    )
    majority_vote_accuracy = np.mean((votes.sum(axis=1) >= 0) == is_good[:, 0])
    assert (
        np.mean((model.posterior(votes) >= 0.5) == is_good[:, 0])
        > majority_vote_accuracy + 0.02
    )


def test_plan_agrees_with_ground_truth_labels(spark, corpus_dir, corpus_sql):
    scores = to_pandas(plans.quality_scores(spark, corpus_dir)).merge(
        corpus_sql("from labels").to_pandas()
    )
    assert (
        scores[scores.quality == 1].kept.mean() >= 0.99
        and scores[scores.quality == 0].kept.mean() <= 0.05
    )


def test_classifies_unseen_and_edge_case_texts_after_training_with_many_duplicates(
    spark,
):
    corpus = [
        *map(prose, range(300)),
        *map(junk, range(60)),
        *[junk(0)] * 500,
        None,
        "",
        " ",
    ]
    model = fit_quality(make_documents(spark, enumerate(corpus)), max_examples=200)
    good_rows = [
        (1, prose("new")),
        (1, prose("new")),
        (None, prose("short", 1)),
        (2, prose("long", 10_000)),
    ]
    bad_rows = [
        *enumerate(map(junk, range(1000, 1008))),
        (3, None),
        (4, ""),
        (5, " \n "),
    ]
    bad_rows.append(
        (6, " ".join([prose("a good start", 50), *map(junk, range(2000, 2400, 4))]))
    )
    docs = make_documents(spark, good_rows + bad_rows)
    assert_same_rows(model.keep(docs), make_documents(spark, good_rows))
    assert {
        row.quality_score
        for row in model.score(docs).collect()
        if not (row.text or "").strip()
    } == {0}


@pytest.mark.parametrize("count", [0, 1, 50])
def test_keeps_all_documents_in_clean_corpus(spark, count):
    docs = make_documents(spark, enumerate(map(prose, range(count))))
    assert fit_quality(docs).keep(docs).count() == count
