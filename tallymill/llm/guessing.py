"""Estimate password strength as the guesses needed by an attacker who knows common patterns.

See Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (2016). Every substring that matches
a pattern is assigned a cost in bits, and dynamic programming finds the minimum-cost segmentation
into pattern matches and brute-force segments. Runtime is linear in the password's length.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from math import inf, log2
from string import ascii_lowercase, digits
from typing import NamedTuple

# Common passwords and placeholders, in the order an attacker would try them.
COMMON_PASSWORDS = """
    password 123456 qwerty admin letmein welcome iloveyou monkey dragon abc123 login master hello
    secret changeme default example sample test dummy placeholder redacted your here token key api
    none null undefined true false required hidden string value root user guest pass football
    baseball sunshine princess shadow superman trustno1 freedom whatever starwars
""".split()

# The rows of a US keyboard. Each starts half a key to the right of the one above it.
_KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_UNSHIFT = str.maketrans('!@#$%^&*()_+{}:"<>?', "1234567890-=[];',./")
_UNLEET = str.maketrans("@4310!$57", "aaeioisst")

BRUTE_FORCE_BITS = log2(10)
# Penalty for each segment after the first, to account for the choice of pattern.
SEGMENT_PENALTY_BITS = 2.0

_MIN_MATCH_LENGTH = 3
_MAX_REPEAT_UNIT_LENGTH = 32
_YEAR_SPAN = 150
_LAZY_REPEAT_PATTERN = re.compile(rf"(.{{1,{_MAX_REPEAT_UNIT_LENGTH}}}?)\1+", re.DOTALL)
_GREEDY_REPEAT_PATTERN = re.compile(
    rf"(.{{1,{_MAX_REPEAT_UNIT_LENGTH}}})\1+", re.DOTALL
)
_DAY = "(?:[12][0-9]|3[01]|0?[1-9])"
_MONTH = "(?:1[0-2]|0?[1-9])"
_YEAR = "(?:19|20)[0-9]{2}"
_DATE_PATTERNS = [
    re.compile(rf"(?=({first}([-/._]?){second}\2{third}))")
    for first, second, third in (
        (_YEAR, _MONTH, _DAY),
        (_DAY, _MONTH, _YEAR),
        (_MONTH, _DAY, _YEAR),
        (_DAY, _MONTH, "[0-9]{2}"),
        (_MONTH, _DAY, "[0-9]{2}"),
    )
]
_YEAR_PATTERN = re.compile(f"(?=({_YEAR}))")

_KEY_POSITIONS = {
    key: (row, col)
    for row, keys in enumerate(_KEYBOARD_ROWS)
    for col, key in enumerate(keys)
}
_NEIGHBOUR_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_KEY_STEPS = {
    (key, other_key): step
    for key, (row, col) in _KEY_POSITIONS.items()
    for other_key, (other_row, other_col) in _KEY_POSITIONS.items()
    if (step := (other_row - row, other_col - col)) in _NEIGHBOUR_OFFSETS
}
_ALPHABET_STEPS = {
    pair: step
    for alphabet in (ascii_lowercase, digits)
    for step in (1, -1)
    for pair in pairwise(alphabet[::step])
}


class Segment(NamedTuple):
    """A half-open character range ``[start, end)`` and its cost in bits under one pattern."""

    start: int
    end: int
    pattern: str
    bits: float


class PasswordStrengthEstimator:
    """Estimates strength using the common passwords plus extra words, ranked most likely first."""

    def __init__(self, words: Iterable[str] = ()):
        self._ranks: dict[str, int] = {}
        for word in (*COMMON_PASSWORDS, *words):
            self._ranks.setdefault(word, len(self._ranks) + 1)
        self._beginnings = {
            word[:length] for word in self._ranks for length in range(len(word) + 1)
        }

    def bits(self, password: str) -> float:
        """Return log2 of the estimated number of guesses needed for the password."""
        return total_bits(self.cheapest(password))

    def cheapest(self, password: str) -> list[Segment]:
        """Return the minimum-cost segmentation of the password, from left to right."""
        matches_by_end: dict[int, list[Segment]] = {}
        for segment in self.matches(password):
            matches_by_end.setdefault(segment.end, []).append(segment)
        costs = [-SEGMENT_PENALTY_BITS]
        backpointers = [None]
        brute_force_cost, brute_force_start = inf, 0
        for end in range(1, len(password) + 1):
            if costs[-1] + SEGMENT_PENALTY_BITS < brute_force_cost:
                brute_force_cost = costs[-1] + SEGMENT_PENALTY_BITS
                brute_force_start = end - 1
            brute_force_cost += BRUTE_FORCE_BITS
            best_cost = brute_force_cost
            backpointer = brute_force_start
            for segment in matches_by_end.get(end, ()):
                if (
                    cost := costs[segment.start] + SEGMENT_PENALTY_BITS + segment.bits
                ) < best_cost:
                    best_cost, backpointer = cost, segment
            costs.append(best_cost)
            backpointers.append(backpointer)
        segments, end = [], len(password)
        while end:
            backpointer = backpointers[end]
            if not isinstance(backpointer, Segment):
                backpointer = Segment(
                    backpointer,
                    end,
                    "brute_force",
                    (end - backpointer) * BRUTE_FORCE_BITS,
                )
            segments.append(backpointer)
            end = backpointer.start
        return segments[::-1]

    def matches(self, password: str) -> Iterator[Segment]:
        """Yield all dictionary, date, repeat, keyboard and sequence matches in the password."""
        lowercase = "".join(character.lower()[0] for character in password)
        yield from self._words(password, lowercase)
        yield from _match_dates(password)
        yield from self._repeats(password)
        yield from _match_sequences(
            password, lowercase.translate(_UNSHIFT), _KEY_STEPS, "keyboard"
        )
        yield from _match_sequences(password, lowercase, _ALPHABET_STEPS, "sequence")

    def _words(self, password: str, lowercase: str) -> Iterator[Segment]:
        length = len(password)
        for variant in {lowercase, lowercase.translate(_UNLEET)}:
            reversed_matches = (
                (length - b, length - a, 2 * r)
                for a, b, r in self._ranked(variant[::-1])
            )
            for start, end, rank in (*self._ranked(variant), *reversed_matches):
                substitutions = sum(
                    lowercase[i] != variant[i] for i in range(start, end)
                )
                yield Segment(
                    start,
                    end,
                    "word",
                    log2(rank) + substitutions + _case_bits(password[start:end]),
                )

    def _ranked(self, text: str) -> Iterator[tuple[int, int, int]]:
        for start in range(len(text)):
            end = start + _MIN_MATCH_LENGTH
            while end <= len(text) and (word := text[start:end]) in self._beginnings:
                if word in self._ranks:
                    yield start, end, self._ranks[word]
                end += 1

    def _repeats(self, password: str) -> Iterator[Segment]:
        for match in (
            *_LAZY_REPEAT_PATTERN.finditer(password),
            *_GREEDY_REPEAT_PATTERN.finditer(password),
        ):
            unit = match[1][: (match[1] * 2).index(match[1], 1)]
            unit_bits = self.bits(unit) if len(unit) > 1 else BRUTE_FORCE_BITS
            yield Segment(
                *match.span(), "repeat", unit_bits + log2(len(match[0]) / len(unit))
            )


def total_bits(segments: list[Segment]) -> float:
    """Return the total cost of consecutive segments, including segment penalties."""
    return sum(segment.bits for segment in segments) + SEGMENT_PENALTY_BITS * max(
        len(segments) - 1, 0
    )


def _case_bits(word: str) -> float:
    if word == word.lower():
        return 0
    if word in (word.upper(), word.capitalize()):
        return 1
    return min(sum(map(str.isupper, word)) * log2(len(word)), len(word))


def _match_dates(password: str) -> Iterator[Segment]:
    for match in _YEAR_PATTERN.finditer(password):
        yield Segment(*match.span(1), "date", log2(_YEAR_SPAN))
    for pattern in _DATE_PATTERNS:
        for match in pattern.finditer(password):
            yield Segment(
                *match.span(1), "date", log2(365 * _YEAR_SPAN) + 2 * len(match[2])
            )


def _match_sequences(
    password: str, keys: str, steps: dict, pattern: str
) -> Iterator[Segment]:
    """Yield maximal runs of adjacent keys, scored by starting key, length and direction changes."""
    start = 0
    for is_adjacent, run in groupby(map(steps.get, pairwise(keys)), bool):
        directions = list(run)
        end = start + len(directions) + 1
        if is_adjacent and end - start >= _MIN_MATCH_LENGTH:
            turns = sum(1 for _ in groupby(directions))
            is_shifted = password[start:end] != keys[start:end]
            yield Segment(
                start,
                end,
                pattern,
                log2(len(_KEY_POSITIONS) * len(directions)) + 2 * turns + is_shifted,
            )
        start = end - 1
