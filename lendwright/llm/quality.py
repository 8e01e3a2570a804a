"""Weakly supervised document quality classification, with no manual labels.

Overlapping labelling functions vote on every document. Expectation-maximisation estimates their
accuracies from their agreement (Dawid and Skene, 1979), which gives each document a posterior
label. These soft labels train a linear scorer on hashed features, and only the scorer is used at inference.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.llm.batches import map_texts
from lendwright.llm.frames import sanitized_text
from lendwright.llm.heuristics import (
    ABSTAIN,
    BAD,
    BUCKETS,
    GOOD,
    LABELLING_FUNCTIONS,
    TextProfile,
)

MAX_EXAMPLES = 10_000

EM_STEPS = 100
# Prior for each labelling function: the vote pseudocount per class, and the fraction of those that are correct.
PRIOR_VOTES = 10.0
PRIOR_ACCURACY = 0.8

GRADIENT_STEPS = 300
L2_PENALTY = 1e-5


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each labelling function's accuracy per class."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model to the rows of ``votes``, weighted by their document ``counts``."""
        is_good_vote = votes == GOOD
        is_bad_vote = votes == BAD

        def accuracy(weights: np.ndarray, is_correct: np.ndarray) -> np.ndarray:
            return (weights @ is_correct + PRIOR_VOTES * PRIOR_ACCURACY) / (
                weights @ (votes != ABSTAIN) + PRIOR_VOTES
            )

        # Each labelling function detects only some kinds of low-quality text, so two BAD votes initialise a row as bad.
        p_good = (is_bad_vote.sum(axis=1) < 2).astype(float)
        for _ in range(EM_STEPS):
            good, bad = counts * p_good, counts * (1 - p_good)
            model = cls(
                (good.sum() + 1) / (counts.sum() + 2),
                accuracy(good, is_good_vote),
                accuracy(bad, is_bad_vote),
            )
            p_good = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good for each row of votes. Abstentions are ignored."""
        good_evidence = (votes == GOOD) @ np.log(
            self.accuracy_on_good / (1 - self.accuracy_on_bad)
        )
        bad_evidence = (votes == BAD) @ np.log(
            self.accuracy_on_bad / (1 - self.accuracy_on_good)
        )
        return _sigmoid(
            np.log(self.good_share / (1 - self.good_share))
            + good_evidence
            - bad_evidence
        )


@dataclass(frozen=True)
class QualityModel:
    """A linear scorer with one weight per hash bucket and an intercept, plus the label model used to train it."""

    labels: LabelModel
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``quality_score``, from 0 to 1, and a ``kept`` flag. Null or blank text scores 0."""
        scored = docs.withColumn("quality_score", self._score(docs.sparkSession))
        return scored.withColumn("kept", F.col("quality_score") >= threshold)

    def keep(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving the input schema."""
        return docs.filter(self._score(docs.sparkSession) >= threshold)

    def _score(self, spark: SparkSession) -> Column:
        def score_text(text: str) -> float:
            buckets, values = TextProfile(text).features()
            return (
                float(_sigmoid(self.intercept + self.weights[buckets] @ values))
                if len(buckets)
                else 0.0
            )

        return map_texts(spark, sanitized_text(), score_text, "double")


def fit_quality(docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> QualityModel:
    """Fit the label model on all texts, and the scorer on a hash-based sample of at most ``max_examples``.

    Duplicate texts count once, so no single page dominates the model. Null and blank texts are ignored.
    """
    spark = docs.sparkSession
    texts = (
        docs.select(sanitized_text().alias("text"))
        .filter(r"text rlike r'\S'")
        .withColumn("hash", F.xxhash64("text"))
    )
    votes = map_texts(
        spark, F.col("text"), lambda text: TextProfile(text).votes(), "array<byte>"
    )
    # Safe to collect: nine labelling functions produce at most 3 ** 9 distinct vote patterns.
    patterns = (
        texts.select(votes.alias("votes"), "hash")
        .groupBy("votes")
        .agg(F.count_distinct("hash"))
        .toArrow()
    )
    counts = patterns[1].to_numpy()
    label_model = LabelModel.fit(_vote_matrix(patterns["votes"]), counts)

    def featurize(text: str) -> tuple:
        profile = TextProfile(text)
        return profile.votes(), *profile.features()

    sample = texts.filter(
        F.pmod("hash", F.lit(max(int(counts.sum()), 1))) < max_examples
    ).distinct()
    example = map_texts(
        spark,
        F.col("text"),
        featurize,
        "votes array<byte>, buckets array<short>, values array<float>",
    )
    examples = sample.select("hash", example.alias("example")).select(
        "hash", "example.*"
    )
    examples = examples.orderBy("hash").limit(max_examples).toArrow()
    return QualityModel(
        label_model,
        *_fit_scorer(examples, label_model.posterior(_vote_matrix(examples["votes"]))),
    )


def _fit_scorer(examples: pa.Table, targets: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit logistic regression to soft labels by accelerated gradient descent. The intercept is an extra bucket."""
    count = len(examples)
    rows = np.concatenate(
        [pc.list_parent_indices(examples["buckets"]).to_numpy(), np.arange(count)]
    )
    buckets = np.concatenate(
        [pc.list_flatten(examples["buckets"]).to_numpy(), np.full(count, BUCKETS)]
    )
    values = np.concatenate(
        [pc.list_flatten(examples["values"]).to_numpy(), np.ones(count)]
    )
    # The curvature of the loss is bounded by a quarter of the mean squared row norm.
    step_size = 4 * count / max(values @ values, 1)
    weights = lookahead = np.zeros(BUCKETS + 1)
    for step in range(GRADIENT_STEPS):
        errors = (
            _sigmoid(np.bincount(rows, lookahead[buckets] * values, count)) - targets
        )
        gradient = (
            np.bincount(buckets, errors[rows] * values, BUCKETS + 1) / max(count, 1)
            + L2_PENALTY * lookahead
        )
        previous_weights = weights
        weights = lookahead - step_size * gradient
        lookahead = weights + step / (step + 3) * (weights - previous_weights)
    return weights[:-1], float(weights[-1])


def _vote_matrix(votes: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(votes).to_numpy().reshape(-1, len(LABELLING_FUNCTIONS))


def _sigmoid(log_odds):
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
