"""Hashes of every run of consecutive words of a text, built by doubling.

The name of a window of 2n words is a mix of the names of its two halves, so names of
all windows of one length follow from those of about half the length in one array step.
"""
from __future__ import annotations

import numpy as np

_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit numbers (the finisher of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    x = (x ^ (x >> np.uint64(27))) * _MIX[2]
    return x ^ (x >> np.uint64(31))


def join_halves(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of windows from the names of their two halves, in order."""
    return scramble(scramble(left + _MIX[0]) * np.uint64(3) + right)


def halvings(length: int, shortest: int) -> list[int]:
    """Window lengths from at least ``shortest`` up to ``length``, each at most twice the one before."""
    lengths = [length]
    while lengths[0] > shortest:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def widen(names: np.ndarray, width: int, to: int) -> np.ndarray:
    """Names of windows of ``to`` words from those of ``width`` words (width <= to <= 2 * width)."""
    step = to - width
    return join_halves(names[: max(0, len(names) - step)], names[step:]) if step else names


def window_names(words: np.ndarray, length: int) -> np.ndarray:
    """Names of all windows of ``length`` words, from one number for each word."""
    width = 1
    for to in halvings(length, 1)[1:] if length > 1 else []:
        words, width = widen(words, width, to), to
    return words
