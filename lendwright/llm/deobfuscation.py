"""Restore obfuscated words, such as 'l0$3r', 'l o s e r' or 'looooser', using a noisy-channel model.

Each run of identical characters in a token has several candidate replacements, each with a channel
cost: the negative log probability of that obfuscation. Viterbi decoding finds the path through this
lattice that minimizes the sum of the channel and character language model costs.
"""

import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import filterfalse

import numpy as np

from lendwright.llm.character_model import ORDER, CharacterModel

# Maps each leetspeak character to the letters it can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "€": "e",
    "*": "aeiou",
}
PUNCTUATION = ".,;:!?\"'()"

LOOKALIKE_COST = 1.0
STRETCH_COST = 1.0
DOUBLING_COST = 3.0
SPACING_COST = 1.0
# Costs of treating a lookalike as a literal symbol, and a gap between spaced-out letters as a word boundary.
SIGN_COST = 5.0
BREAK_COST = 2.0

CACHE_SIZE = 2**15

# Matches three or more space-separated characters. The spaces are replaced with _GAP to form a single token.
_SPACED_OUT = re.compile(r" \S \S(?: \S)+(?!\w)")
_GAP = "\0"
# Matches from the first doubled character through the last.
_STRETCHED_PART = re.compile(r"(?=(.)\1).*(.)\2")
# Matches a run of identical characters, capturing at most the first three.
_RUN = re.compile(r"((.)\2{0,2})\2*+", re.DOTALL)
# Three or more identical symbols at either end of a token are decoration, not obfuscated letters.
_DECORATION = re.compile(r"^(\W)\1{2,}|(\W)(?<!\2\2)\2{2,}+$")

Options = list[tuple[str, float]]


class Deobfuscator:
    """Deobfuscates text using a character language model, with an LRU cache of restored tokens."""

    def __init__(self, model: CharacterModel):
        self._restore_token = lru_cache(CACHE_SIZE)(
            partial(_restore_token, model.reader(CACHE_SIZE))
        )

    def __call__(self, text: str) -> str:
        """Return the most likely original words, lowercased and separated by single spaces.

        Alphabetic tokens with no doubled letters have only one lattice path, so they skip decoding.
        """
        padded = " ".join(["", *text.lower().split(), ""])
        normalized = _SPACED_OUT.sub(
            lambda match: " " + _GAP.join(match[0].split()), padded
        )
        normalized = normalized.replace(". ", " ").replace(", ", " ")
        tokens = normalized.split()
        ambiguous_tokens = {
            *filterfalse(str.isalpha, tokens),
            *_find_elongated_tokens(normalized, tokens),
        }
        replacements = dict(
            zip(ambiguous_tokens, map(self._restore_token, ambiguous_tokens))
        )
        return " ".join(filter(None, map(replacements.get, tokens, tokens)))


def decode(
    options_by_position: list[Options],
    read: Callable[[str, str], tuple[str, float]],
    start: str = " ",
) -> tuple[str, float]:
    """Return the best decoding and its cost, from context ``start`` to a word boundary, scored with ``read``."""
    paths = {start: (0.0, None)}
    for options in [*options_by_position, [(" ", 0.0)]]:
        previous_paths, paths = paths, {}
        for context, (cost, backpointer) in previous_paths.items():
            for replacement, channel_cost in options:
                state, language_cost = read(context, replacement)
                total_cost = cost + channel_cost + language_cost
                if state not in paths or total_cost < paths[state][0]:
                    paths[state] = total_cost, (replacement, backpointer)
    cost, backpointer = paths[" "]
    replacements = []
    while backpointer:
        replacement, backpointer = backpointer
        replacements.append(replacement)
    return " ".join("".join(reversed(replacements)).split()), cost


def lattice(token: str) -> list[Options]:
    """Return the (replacement, cost) options for each run of identical characters. A space marks a word boundary."""
    return [
        _get_replacement_options(character, len(run))
        for run, character in _RUN.findall(token)
    ]


def _restore_token(read: Callable[[str, str], tuple[str, float]], token: str) -> str:
    word = _DECORATION.sub("", token)
    word = (
        word.rstrip(PUNCTUATION) if word[:1] in LOOKALIKES else word.strip(PUNCTUATION)
    )
    if not word.isalpha():
        return decode(lattice(word), read)[0] if any(map(str.isalpha, word)) else ""
    if not (match := _STRETCHED_PART.search(word)):
        return word
    # Paths only diverge at the first repeated letter, and converge once the context has moved past the last.
    start = match.start()
    end = match.end() + ORDER - 2
    decoded, _ = decode(lattice(word[start:end]), read, f" {word[:start]}"[1 - ORDER :])
    return word[:start] + decoded + word[end:]


def _find_elongated_tokens(text: str, tokens: list[str]) -> Iterator[str]:
    """Return the tokens that contain a doubled character. ``text`` must start with a space."""
    codepoints = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    is_space = codepoints == ord(" ")
    token_starts = (is_space[:-1] > is_space[1:]).nonzero()[0]
    is_doubled = (codepoints[1:] == codepoints[:-1]) > is_space[1:]
    return map(
        tokens.__getitem__,
        (token_starts.searchsorted(is_doubled.nonzero()[0]) - 1).tolist(),
    )


@lru_cache(CACHE_SIZE)
def _get_replacement_options(character: str, times: int) -> Options:
    if character == _GAP:
        return [("", 0.0), (" ", BREAK_COST)]
    repeat_options = {
        1: [(1, 0.0)],
        2: [(2, 0.0), (1, DOUBLING_COST)],
        3: [(count, STRETCH_COST) for count in (1, 2, 3)],
    }
    if character.isalpha():
        return [(character * count, cost) for count, cost in repeat_options[times]]
    if character not in LOOKALIKES:
        return [(" ", 0.0), ("", SPACING_COST)]
    letters = LOOKALIKES[character]
    letter_options = [
        (letter * count, LOOKALIKE_COST + cost)
        for letter in letters
        for count, cost in repeat_options[times][:2]
    ]
    return [(" ", SIGN_COST), ("", SIGN_COST + SPACING_COST), *letter_options]
