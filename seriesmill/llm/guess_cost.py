"""Estimate how hard a value is to guess from its minimum-cost segmentation into common patterns (Wheeler 2016).

Costs are base-10 logarithms of guess counts, so they are additive across consecutive segments.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from math import inf, log10
from typing import NamedTuple

MAX_PATTERN_LENGTH = 16
CHARACTER_COST = 1.0
# Per-segment penalty: the attacker must also guess which of the five pattern kinds is used.
SEGMENT_COST = log10(5)
# Placeholders and common passwords, most likely first.
COMMON_WORDS = """password secret token key api your here example test changeme admin user none null true false default
    placeholder redacted dummy sample pass root login welcome letmein master hello dragon monkey iloveyou""".split()
# US keyboard rows as (unshifted, shifted). A key is adjacent to the same and next columns in the row above.
_KEYBOARD_ROWS = (
    ("`1234567890-=", "~!@#$%^&*()_+"),
    (" qwertyuiop[]\\", " QWERTYUIOP{}|"),
    (" asdfghjkl;'", ' ASDFGHJKL:"'),
    (" zxcvbnm,./", " ZXCVBNM<>?"),
)
_KEY_POSITIONS = {
    key: (row, column, shifted)
    for row, layers in enumerate(_KEYBOARD_ROWS)
    for shifted, keys in enumerate(layers)
    for column, key in enumerate(keys)
    if key != " "
}
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_LEET_SUBSTITUTIONS = str.maketrans("4@310$57", "aaeiosst")
_YEAR = "(?:19|20)[0-9]{2}"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
# (regex, approximate number of possible dates) for each date format.
_DATE_PATTERNS = (
    (_YEAR, 200),
    (rf"{_YEAR}([-./_]?){_MONTH}\2{_DAY}", 200 * 366),
    (rf"{_DAY}([-./_]?){_MONTH}\2{_YEAR}", 200 * 366),
    (rf"{_MONTH}([-./_]?){_DAY}\2{_YEAR}", 200 * 366),
    (f"{_DAY}{_MONTH}[0-9]{{2}}|{_MONTH}{_DAY}[0-9]{{2}}", 2 * 100 * 366),
)


class Segment(NamedTuple):
    """A span of a value, with its pattern kind and guess cost."""

    start: int
    end: int
    kind: str
    cost: float


def rank_words(extra_words: Iterable[str] = ()) -> dict[str, int]:
    """Assign 1-based ranks to the common words followed by ``extra_words``, which must be lowercase."""
    return {
        word: rank
        for rank, word in enumerate(dict.fromkeys(chain(COMMON_WORDS, extra_words)), 1)
    }


def _words(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    for start in range(len(value)):
        for end in range(start + 3, min(start + MAX_PATTERN_LENGTH, len(value)) + 1):
            token = value[start:end]
            lower = token.lower()
            for word, n_variants in (
                (lower, 1),
                (lower[::-1], 2),
                (lower.translate(_LEET_SUBSTITUTIONS), 4),
            ):
                if word in ranks:
                    has_common_casing = token.isupper() or token[1:] == lower[1:]
                    n_casings = (
                        1
                        if token == lower
                        else 2 if has_common_casing else 2 ** len(token)
                    )
                    yield Segment(
                        start, end, "word", log10(ranks[word] * n_variants * n_casings)
                    )


def _match_dates(value: str) -> Iterator[Segment]:
    for regex, count in _DATE_PATTERNS:
        yield from (
            Segment(*match.span(1), "date", log10(count))
            for match in re.finditer(f"(?=({regex}))", value)
        )


def _match_repeats(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    for unit_regex in (f".{{1,{MAX_PATTERN_LENGTH}}}?", f".{{1,{MAX_PATTERN_LENGTH}}}"):
        for match in re.finditer(rf"({unit_regex})\1+", value):
            yield Segment(
                *match.span(),
                "repeat",
                guess_cost(match[1], ranks) + log10(len(match[0]) / len(match[1])),
            )


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    positions = [_KEY_POSITIONS.get(character) for character in value]
    for start in range(len(value)):
        direction, n_guesses = None, len(_KEY_POSITIONS)
        for i in range(start + 1, min(start + MAX_PATTERN_LENGTH, len(value))):
            prev, curr = positions[i - 1], positions[i]
            if (
                not prev
                or not curr
                or (offset := (curr[0] - prev[0], curr[1] - prev[1]))
                not in _ADJACENT_KEY_OFFSETS
            ):
                break
            n_guesses *= (1 if offset == direction else len(_ADJACENT_KEY_OFFSETS)) * (
                1 if curr[2] == prev[2] else 2
            )
            direction = offset
            if i - start >= 2:
                yield Segment(start, i + 1, "walk", log10(n_guesses * (i - start)))


def patterns(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Find the dictionary words, dates, repeats and keyboard walks in a value. Matches may overlap."""
    return chain(
        _words(value, ranks),
        _match_dates(value),
        _match_repeats(value, ranks),
        _match_keyboard_walks(value),
    )


def find_min_cost_segments(value: str, ranks: Mapping[str, int]) -> list[Segment]:
    """Find the minimum-cost segmentation into patterns and brute-force spans, in time linear in the value's length."""
    matches_by_end = defaultdict(list)
    for match in patterns(value, ranks):
        matches_by_end[match.end].append(match)
    costs, backpointers = [0.0], []
    brute_force_start, brute_force_cost = 0, inf
    for end in range(1, len(value) + 1):
        if costs[-1] < brute_force_cost:
            brute_force_start = end - 1
            brute_force_cost = costs[-1]
        brute_force_cost += CHARACTER_COST
        brute_force = Segment(
            brute_force_start,
            end,
            "brute force",
            (end - brute_force_start) * CHARACTER_COST,
        )
        backpointers.append(
            min(
                [brute_force, *matches_by_end[end]],
                key=lambda seg: costs[seg.start] + seg.cost,
            )
        )
        costs.append(
            costs[backpointers[-1].start] + backpointers[-1].cost + SEGMENT_COST
        )
    segments, end = [], len(value)
    while end:
        segments.append(backpointers[end - 1])
        end = segments[-1].start
    return segments[::-1]


def guess_cost(value: str, ranks: Mapping[str, int]) -> float:
    """Return the minimum segmentation cost, or 0 for an empty value."""
    segments = find_min_cost_segments(value, ranks)
    return sum(segment.cost for segment in segments) + SEGMENT_COST * max(
        len(segments) - 1, 0
    )
