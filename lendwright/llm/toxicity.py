"""Toxicity scoring of deobfuscated documents.

The scorer is a noisy-OR model over cues (words and word prefixes): each cue in a text has an
independent probability of making it toxic. A single insult therefore counts as much in a long
text as in a short one, whereas averaging over words would dilute it.
"""

import math
from collections import Counter
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.llm.batches import map_texts, map_texts_with_factory
from lendwright.llm.character_model import CharacterModel, fit_character_model
from lendwright.llm.deobfuscation import Deobfuscator
from lendwright.llm.frames import lookup_join, sanitized_text
from lendwright.operators.lineage import materialize_as_parquet

MAX_EXAMPLES = 50_000
STEM_LENGTHS = range(4, 8)
# Minimum number and fraction of the examples containing a cue that must be toxic.
MIN_SUPPORT = 3
MIN_PRECISION = 0.6

EM_STEPS = 200
# Smoothing: the number of non-toxic pseudo-examples added to each cue's occurrence count.
PRIOR_PSEUDOCOUNT = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model with a probability for each of the ``cues`` and a ``base_rate`` for texts without any."""

    characters: CharacterModel
    cues: dict[str, float]
    base_rate: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a document-level toxicity ``score`` from 0 to 1. Null or empty ``text`` gets the base rate."""
        cues = self.cues
        base_rate = self.base_rate
        match_cues = _make_cue_matcher(self.cues)

        def predict(text: str) -> float:
            return 1 - (1 - base_rate) * math.prod(
                1 - cues[cue] for cue in match_cues(text)
            )

        return docs.withColumn(
            "score",
            _map_deobfuscated_texts(
                docs.sparkSession, self.characters, predict, "double"
            ),
        )


def deobfuscate_texts(docs: DataFrame, char_model: CharacterModel) -> DataFrame:
    """Add a ``restored`` column with the deobfuscated words of ``text``. Null text yields an empty string."""
    return docs.withColumn(
        "restored",
        _map_deobfuscated_texts(docs.sparkSession, char_model, str, "string"),
    )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit the character model on all documents, and the scorer on those with a ``toxic`` value in ``labels``.

    At most ``max_examples`` labelled ids are sampled by hash. Null ids and labels are ignored.
    Duplicate texts count once, as toxic if any copy is. Without toxic examples, all scores stay below 0.5.
    """
    spark = docs.sparkSession
    char_model = fit_character_model(docs)
    targets = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic) != 0) as toxic"))
    )
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(targets.count(), 1)))
    sample = (
        targets.filter(hash_bucket < max_examples)
        .orderBy(hash_bucket, "doc_id")
        .limit(max_examples)
    )
    deobfuscated = deobfuscate_texts(
        lookup_join(docs.select("doc_id", "text"), sample, ["doc_id"]), char_model
    )
    examples = materialize_as_parquet(
        deobfuscated.groupBy("restored").agg(F.max("toxic").alias("toxic")), "examples"
    )

    cues = map_texts(
        spark,
        F.col("restored"),
        lambda text: " ".join(extract_cues(set(text.split()))),
        "string",
    )
    example_cues = examples.select("toxic", cues.alias("cues")).filter("cues != ''")
    cue_counts = example_cues.select(
        "toxic", F.explode(F.split("cues", " ")).alias("cue")
    ).groupBy("cue")
    cue_counts = cue_counts.agg(
        F.count_if("toxic").alias("support"), F.count("*").alias("examples")
    )
    selected_cues = cue_counts.filter(
        f"support >= {MIN_SUPPORT} and support >= {MIN_PRECISION} * examples"
    )
    ranked_cues = selected_cues.orderBy(
        F.expr("support * support / examples").desc(), "cue"
    ).collect()

    cue_to_id = {row.cue: cue_id for cue_id, row in enumerate(ranked_cues)}
    match_cues = _make_cue_matcher(cue_to_id)

    def encode_cues(text: str) -> list[int]:
        return [cue_to_id[cue] for cue in match_cues(text)]

    toxic = (
        examples.filter("toxic")
        .select(map_texts(spark, F.col("restored"), encode_cues, "array<int>"))
        .toArrow()[0]
    )
    occurrences = np.array([*(row.examples for row in ranked_cues), examples.count()])
    *probabilities, base_rate = _fit_noisy_or(
        len(toxic),
        pc.list_parent_indices(toxic).to_numpy(),
        pc.list_flatten(toxic).to_numpy(),
        occurrences,
    )
    return ToxicityModel(char_model, dict(zip(cue_to_id, probabilities)), base_rate)


def extract_cues(words: Iterable[str]) -> set[str]:
    """Extract cues from distinct words: 'word.' per word, 'stem' per prefix, and 'stem+' per shared prefix."""
    terminated_words = [word + "." for word in words]
    stems = Counter(
        [
            word[:length]
            for length in STEM_LENGTHS
            for word in terminated_words
            if len(word) > length
        ]
    )
    return {
        *terminated_words,
        *stems,
        *(stem + "+" for stem, count in stems.items() if count > 1),
    }


def _make_cue_matcher(cues: Collection[str]) -> Callable[[str], list[str]]:
    """Return a function that lists the ``cues`` in a deobfuscated text, skipping words whose prefix matches no cue."""
    prefix_len = min(STEM_LENGTHS)
    prefixes, cues = {cue.rstrip(".+")[:prefix_len] for cue in cues}, set(cues)
    return lambda text: sorted(
        cues
        & extract_cues({word for word in text.split() if word[:prefix_len] in prefixes})
    )


def _fit_noisy_or(
    n_toxic: int, example_ids: np.ndarray, cue_ids: np.ndarray, occurrences: np.ndarray
) -> list[float]:
    """Fit each cue's probability by expectation-maximisation. The last cue is a leak term present in every example.

    ``example_ids`` and ``cue_ids`` pair each toxic example with its cues. Responsibility for a toxic
    example is split among its cues, so words that merely co-occur with toxic ones get a low probability.
    """
    example_ids = np.concatenate([example_ids, np.arange(n_toxic)]).astype(int)
    cue_ids = np.concatenate([cue_ids, np.full(n_toxic, len(occurrences) - 1)]).astype(
        int
    )
    probabilities = np.full(len(occurrences), 0.1)
    for _ in range(EM_STEPS):
        p_toxic = -np.expm1(
            np.bincount(example_ids, np.log1p(-probabilities)[cue_ids], n_toxic)
        )
        responsibilities = np.bincount(
            cue_ids, probabilities[cue_ids] / p_toxic[example_ids], len(probabilities)
        )
        probabilities = responsibilities / (occurrences + PRIOR_PSEUDOCOUNT)
    return probabilities.tolist()


def _map_deobfuscated_texts(
    spark: SparkSession, char_model: CharacterModel, func: Callable, result_type: str
) -> Column:
    broadcast_model = spark.sparkContext.broadcast(char_model)

    def make_mapper() -> Callable:
        deobfuscate = Deobfuscator(broadcast_model.value)
        return lambda text: func(deobfuscate(text))

    return map_texts_with_factory(spark, sanitized_text(), make_mapper, result_type)
