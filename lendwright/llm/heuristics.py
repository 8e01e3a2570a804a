"""Heuristic labelling functions and hashed features for the text quality classifier.

The heuristics assume a language with space-separated words. None is treated as ground truth;
their accuracies are estimated from their agreement with each other.
"""

import re
import sys
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import compress
from operator import eq

import numpy as np
from xxhash import xxh32_intdigest

GOOD, ABSTAIN, BAD = 1, 0, -1
BUCKETS = 2**14
SHORT_WORD = 3

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = frozenset("""
    the of and to a in is that it for with as on was
    der die das und den von zu mit ist des ein eine nicht
    le la les de et un une du est que pour dans qui
    el los las y en del se por con para no es
    """.split())

_ANYTHING = re.compile(".*")
_PLAIN_WORD = re.compile(r"""[("'«“¿¡]?(A|A?a)(['’-]A?a){0,3}[)"'»”]?[.,;:?!]?["»”]?""")
_SENTENCE_END = re.compile(r""".*[a0][)"»”]?[.?!]["»”]?""")
_CAPITALISED = re.compile(r"""[("'«“¿¡]?A([^A].*)?""")
_CAPITALS = re.compile(r"[^a]*AA[^a]*")
_WITH_SYMBOL = re.compile(r""".*([^Aa0()"'«»“”’¿¡.,;:?!-]|[?!]{2}).*""")


def get_text_shape(text: str) -> str:
    """Map uppercase letters to 'A', other letters to 'a' and digits to '0', truncating runs, e.g. 'Aa, a AA!!'."""
    char_classes = _character_classes().take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32)
    )
    is_repeat = np.zeros(len(text) + 1, bool)
    is_repeat[2:] = char_classes[1:] == char_classes[:-1]
    is_redundant = is_repeat[1:] & (
        is_repeat[:-1] | (char_classes == ord("a")) | (char_classes == ord("0"))
    )
    return char_classes.compress(~is_redundant).tobytes().decode("utf-32-le")


class TextProfile:
    """Statistics for a full text: word counts (``words``) and word shape bigram counts (``steps``)."""

    def __init__(self, text: str):
        self.text, self.shape = text, get_text_shape(text)
        words, shapes = text.split(), self.shape.split()
        self.size, self.words = len(words), Counter(words)
        # Treat the end of the text as the start of a new sentence.
        self.steps = Counter(
            zip(shapes, [*shapes[1:], "Aa"], map(eq, words, [*words[1:], None]))
        )

    def share_shaped(
        self, pattern: re.Pattern, before: re.Pattern = _ANYTHING
    ) -> float:
        """Return the fraction of words with shape ``pattern`` followed by ``before``. Adjacent repeats count once."""
        bigrams = (
            (shape, next_shape, count)
            for (shape, next_shape, is_repeat), count in self.steps.items()
            if not is_repeat
        )
        return (
            sum(
                count
                for shape, next_shape, count in bigrams
                if _matches_shape(pattern, shape) and _matches_shape(before, next_shape)
            )
            / self.size
        )

    def sentences_per_word(self) -> float:
        return self.share_shaped(_SENTENCE_END, before=_CAPITALISED)

    def share_repeated(self) -> float:
        return (
            sum(count for (_, _, is_repeat), count in self.steps.items() if is_repeat)
            / self.size
        )

    def share_of_commonest(self) -> float:
        return max(self.words.values()) / self.size

    def share_of_function_words(self) -> float:
        fraction = (
            sum(self.words[word] for word in FUNCTION_WORDS & self.words.keys())
            / self.size
        )
        return fraction * (1 - self.share_repeated())

    def share_used_once(self) -> float:
        """Return the fraction of distinct words that occur exactly once. This is about 0.5 for prose of any length."""
        return list(self.words.values()).count(1) / len(self.words)

    def share_in_closed_lines(self) -> float:
        lines, line_shapes = (
            list(filter(str.strip, text.splitlines()))
            for text in (self.text, self.shape)
        )
        ends_sentence = (
            _matches_shape(_SENTENCE_END, line_shape.rsplit(None, 1)[-1])
            for line_shape in line_shapes
        )
        return sum(map(len, compress(lines, ends_sentence))) / sum(map(len, lines))

    def votes(self) -> list[int]:
        return [labeller.vote(self) for labeller in LABELLING_FUNCTIONS]

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return hash buckets and square-rooted relative frequencies for shape bigrams, shapes and short words."""
        counts = Counter()
        for (shape, next_shape, is_repeat), count in self.steps.items():
            for feature in (
                f"step {shape} {next_shape} {is_repeat}",
                f"shape {shape}",
                f"repeat {is_repeat}",
            ):
                counts[_hash_feature(feature)] += count
        for word in [word for word in self.words if len(word) <= SHORT_WORD]:
            counts[_hash_feature(word)] += self.words[word]
        return np.fromiter(counts, np.int16), np.sqrt(
            np.fromiter(counts.values(), np.float32) / max(self.size, 1)
        )


@dataclass(frozen=True)
class LabellingFunction:
    """Votes good or bad when a text metric reaches the ``good`` or ``bad`` threshold, and abstains in between."""

    name: str
    measure: Callable[[TextProfile], float]
    good: float
    bad: float
    min_words: int = 1

    def vote(self, profile: TextProfile) -> int:
        if profile.size < self.min_words:
            return ABSTAIN
        normalized_score = (self.measure(profile) - self.bad) / (self.good - self.bad)
        return (
            GOOD if normalized_score >= 1 else BAD if normalized_score <= 0 else ABSTAIN
        )


LABELLING_FUNCTIONS = (
    LabellingFunction(
        "plain words", lambda text: text.share_shaped(_PLAIN_WORD), good=0.75, bad=0.6
    ),
    LabellingFunction(
        "few symbols", lambda text: text.share_shaped(_WITH_SYMBOL), good=0.15, bad=0.3
    ),
    LabellingFunction(
        "few words in capitals",
        lambda text: text.share_shaped(_CAPITALS),
        good=0.15,
        bad=0.4,
    ),
    LabellingFunction(
        "no stutter", TextProfile.share_repeated, good=0.1, bad=0.3, min_words=3
    ),
    LabellingFunction(
        "no dominant word",
        TextProfile.share_of_commonest,
        good=0.12,
        bad=0.2,
        min_words=30,
    ),
    LabellingFunction(
        "varied vocabulary",
        TextProfile.share_used_once,
        good=0.3,
        bad=0.15,
        min_words=10,
    ),
    LabellingFunction(
        "function words",
        TextProfile.share_of_function_words,
        good=0.1,
        bad=0.04,
        min_words=30,
    ),
    LabellingFunction(
        "sentences", TextProfile.sentences_per_word, good=0.025, bad=0.015, min_words=30
    ),
    LabellingFunction(
        "closed lines",
        TextProfile.share_in_closed_lines,
        good=0.7,
        bad=0.3,
        min_words=10,
    ),
)


@cache
def _character_classes() -> np.ndarray:
    codepoints = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    class_masks = [
        predicate(codepoints.view("U1"))
        for predicate in (np.strings.isupper, np.strings.isalpha, np.strings.isdigit)
    ]
    return np.select(
        class_masks, [np.uint32(ord(symbol)) for symbol in "Aa0"], codepoints
    )


@lru_cache(2**14)
def _matches_shape(pattern: re.Pattern, word_shape: str) -> bool:
    return pattern.fullmatch(word_shape) is not None


@lru_cache(2**16)
def _hash_feature(feature: str) -> int:
    return xxh32_intdigest(feature.encode()) % BUCKETS
