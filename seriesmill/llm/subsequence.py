"""Bit-parallel matching of a word pattern against a text window, with one integer per dynamic programming row."""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from itertools import pairwise


def build_match_bitmasks(
    pattern: Sequence[Hashable], window: Sequence[Hashable]
) -> list[int]:
    """Return, for each word in ``window``, a bitmask of the positions where it occurs in ``pattern``."""
    masks_by_word: dict[Hashable, int] = {}
    for position, word in enumerate(pattern):
        masks_by_word[word] = masks_by_word.get(word, 0) | 1 << position
    return [masks_by_word.get(word, 0) for word in window]


def longest_common_subsequence(
    match_masks: Sequence[int], pattern_length: int
) -> list[tuple[int, int]]:
    """Return the (pattern index, window index) pairs of a longest common subsequence (LCS).

    The zero bits in each row mark the positions where the LCS length increases (Crochemore et al. 2001).
    """
    rows = [(1 << pattern_length) - 1]
    for mask in match_masks:
        matched_bits = rows[-1] & mask
        rows.append(((rows[-1] + matched_bits) | (rows[-1] - matched_bits)) & rows[0])
    pairs = []
    pattern_index = pattern_length - 1
    window_index = len(match_masks) - 1
    while pattern_index >= 0 and window_index >= 0:
        if (rows[window_index + 1] >> pattern_index) & 1:
            pattern_index -= 1
            continue
        if (rows[window_index] >> pattern_index) & 1:
            pairs.append((pattern_index, window_index))
            pattern_index -= 1
        window_index -= 1
    return pairs[::-1]


def has_contiguous_match(match_masks: Sequence[int], length: int) -> bool:
    """Return whether the window and the pattern share a run of ``length`` consecutive words."""
    while length > 1 and any(match_masks):
        match_masks, length = [
            (prev_mask << 1) & mask for prev_mask, mask in pairwise(match_masks)
        ], length - 1
    return any(match_masks)
