"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscations are synthetic test data."""

import itertools
import math
from collections import Counter

import pytest

from lendwright.llm import deobfuscation, plans
from lendwright.llm.character_model import (
    ALPHABET_SIZE,
    ORDER,
    SMOOTHING,
    fit_character_model,
)
from lendwright.llm.deobfuscation import Deobfuscator, decode, lattice
from lendwright.llm.toxicity import fit_toxicity_model, deobfuscate_texts
from lendwright.sources.schemas import small_frame
from tests.llm.texts import make_documents, prose
from tests.support import compute_pairwise_auc, to_pandas

LABELS_SCHEMA = {"doc_id": "bigint", "toxic": "int"}
OBFUSCATIONS = {
    "idiot": ["1d10t", "i d i o t", "I.D.I.O.T", "idiooooot!!!", "!di*t", "iiddiioott"],
    "loser": ["l0$3r", "1oser", "l 0 s e r", "lo-ser"],
    "worthless": ["w0rthl3$$", "worthlessssss"],
}


@pytest.fixture(scope="module")
def model(spark):
    insults = itertools.cycle([*OBFUSCATIONS, "", "", "", "", "soon"])
    rows = [
        (doc_id, f"{prose(doc_id, 3)} {next(insults)} {prose(-doc_id, 3)}")
        for doc_id in range(1, 400)
    ]
    labels = [
        (doc_id, int(any(insult in text for insult in OBFUSCATIONS)))
        for doc_id, text in rows[:300]
    ]
    return fit_toxicity_model(
        make_documents(spark, rows), small_frame(spark, labels, LABELS_SCHEMA)
    )


def test_character_model_matches_reference_ngram_counts(spark):
    model = fit_character_model(
        make_documents(spark, enumerate(["Abc, abé! 12", None, "", "ab cab"] * 3))
    )
    padded = [f" {word} " for word in ["abc", "abé", "ab", "cab"] * 3]
    counts = Counter(
        word[i : i + size]
        for word in padded
        for size in (2, 3)
        for i in range(len(word) - size + 1)
    )
    counts.update("".join(word[:-1] for word in padded))
    expected = (counts["é"] + 1) / (
        sum(len(word) - 1 for word in padded) + ALPHABET_SIZE
    )
    for context in ("b", "ab"):
        expected = (counts[context + "é"] + SMOOTHING * expected) / (
            counts[context] + SMOOTHING
        )
    assert model.cost("ab", "é") == pytest.approx(-math.log(expected))


@pytest.mark.parametrize("token", ["1d1*t", "l00o$-e3r", "a.b!!!c"])
def test_viterbi_finds_minimum_cost_path(model, token):
    def compute_path_cost(path: tuple) -> float:
        padded = [
            f" {word} " for word in "".join(candidate for candidate, _ in path).split()
        ]
        transitions = [
            (word[max(i + 1 - ORDER, 0) : i], word[i])
            for word in padded
            for i in range(1, len(word))
        ]
        return sum(cost for _, cost in path) + sum(
            itertools.starmap(model.characters.cost, transitions)
        )

    _, cost = decode(lattice(token), model.characters.read)
    assert cost == pytest.approx(
        min(map(compute_path_cost, itertools.product(*lattice(token))))
    )


def test_restores_obfuscated_words_and_preserves_plain_words(spark, model):
    expected = {
        f"The {variant}, soon.": f"the {word} soon"
        for word in OBFUSCATIONS
        for variant in OBFUSCATIONS[word]
    }
    expected |= {
        prose("plain"): prose("plain").lower().replace(".", ""),
        None: "",
        "1 2 3 ###": "",
    }
    restored = deobfuscate_texts(
        make_documents(spark, enumerate(expected)), model.characters
    )
    assert {row.text: row.restored for row in restored.collect()} == expected


def test_collapses_doubled_letter_unless_spelling_is_correct(spark, model):
    expected = {
        "iddiot": "idiot",
        "Looser!": "loser",
        "lloser": "loser",
        "worthhless": "worthless",
        "soon": "soon",
    }
    rows = model.score(
        deobfuscate_texts(make_documents(spark, enumerate(expected)), model.characters)
    ).collect()
    assert {row.text: row.restored for row in rows} == expected
    assert [row.text for row in rows if row.score < 0.5] == ["soon"]


def test_flags_single_obfuscated_insult_even_at_end_of_long_text(spark, model):
    toxic = [
        f"{prose(variant)} {variant}"
        for variants in OBFUSCATIONS.values()
        for variant in variants
    ]
    clean = [
        None,
        "",
        "soon",
        "x" * 100_000,
        "a1" * 20_000,
        " ".join([prose("long")] * 500),
    ]
    toxic.append(f"{clean[-1]} l0ser")
    scored = model.score(
        make_documents(spark, [(None, text) for text in [*toxic, *clean, *clean]])
    ).collect()
    assert len(scored) == len(toxic) + 2 * len(clean) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert {row.text for row in scored if row.score >= 0.5} == set(toxic)


def test_every_insult_in_large_vocabulary_has_positive_weight(spark):
    insults = [
        "".join(letters)
        for letters in itertools.product(*["bdfgklmnprst", "aeiou"] * 2, "bdfgklmnprst")
    ]
    rows = list(
        enumerate(
            " ".join([*batch, suffix])
            for batch in itertools.batched(insults, 400)
            for suffix in "xyz"
        )
    )
    fitted = fit_toxicity_model(
        make_documents(spark, rows),
        small_frame(spark, [(doc_id, 1) for doc_id, _ in rows], LABELS_SCHEMA),
    )
    assert len(insults) > 2**15 and all(
        fitted.cues.get(f"{insult}.", 0) > 0 for insult in insults
    )


def test_scores_held_out_documents_accurately_without_label_leakage(
    spark, corpus_dir, corpus_sql, tmp_path
):
    scores = to_pandas(plans.toxicity_scores(spark, corpus_dir).orderBy("doc_id"))
    held_out = scores[scores.held_out].merge(corpus_sql("from labels").to_pandas())
    assert (held_out.predicted == held_out.toxic).mean() >= 0.93
    assert compute_pairwise_auc(held_out.score, held_out.toxic) >= 0.9

    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    flipped_label_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) as toxic"
    labels = plans.read_table(spark, corpus_dir, "labels")
    labels.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert to_pandas(
        plans.toxicity_scores(spark, str(tmp_path)).orderBy("doc_id")
    ).equals(scores)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "fine"), (2, "fine"), (None, "idiot"), (3, "idiot")]]
)
def test_flags_nothing_without_toxic_training_examples(spark, rows):
    docs = make_documents(spark, rows)
    labels = small_frame(
        spark, [(1, 0), (2, 0), (2, 0), (None, 1), (3, None)], LABELS_SCHEMA
    )
    assert [
        row.score < 0.5
        for row in fit_toxicity_model(docs, labels).score(docs).collect()
    ] == [True] * len(rows)


def test_decoding_ambiguous_span_matches_decoding_full_word(model):
    deobfuscator = Deobfuscator(model.characters)
    words = {*OBFUSCATIONS, *filter(str.isalpha, prose(1, 3).lower().split())}
    for word, repeats in itertools.product(words, (1, 2, 4)):
        for i in range(len(word)):
            token = word[:i] + word[i] * repeats + word[i:]
            assert (
                deobfuscator(token) == decode(lattice(token), model.characters.read)[0]
            )


def test_decodes_only_span_near_doubled_letter(model, monkeypatch):
    decoded_spans = []
    monkeypatch.setattr(
        deobfuscation,
        "lattice",
        lambda token: decoded_spans.append(token) or lattice(token),
    )
    Deobfuscator(model.characters)("incomprehenssibilities")
    assert decoded_spans == ["ssibi"]
