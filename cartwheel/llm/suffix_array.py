"""Suffix arrays by prefix doubling, on numpy arrays.

The order of all runs of 2n letters follows from that of the runs of n letters,
so the length that is told apart doubles with each sort. A sort moves plain
64-bit numbers that hold a run's code in the upper bits and its place in the
lower ones.
"""

from __future__ import annotations

import numpy as np


def _sorted_places(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in rising order of their codes, then of themselves, and which of them start a new code."""
    bits = np.uint64(len(codes).bit_length())
    if int(codes.max()).bit_length() + int(bits) <= 64:
        keys = np.sort((codes << bits) | np.arange(len(codes), dtype=np.uint64))
        order, found = (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), keys >> bits
    else:
        order = np.argsort(codes, kind="stable")
        found = codes[order]
    return order, np.r_[True, found[1:] != found[:-1]]


def sorted_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all suffixes in rising order of their first `depth` letters, and which differ in these from the one before.

    `text` holds whole numbers below 2**16 and fewer than 2**31 of them. A suffix that ends early
    comes before those that continue it; equal ones stay in text order.
    """
    codes, have, ranked = text.astype(np.uint64) + np.uint64(1), 1, False
    room = 64 - len(text).bit_length()
    while have < depth:
        bits = int(codes.max()).bit_length()
        if 2 * bits > room and not ranked:
            order, new = _sorted_places(codes)
            if new.all():
                return order, new
            codes[order] = np.cumsum(new, dtype=np.uint64)
            ranked = True
            continue
        step = min(have, depth - have)
        longer = codes << np.uint64(bits)
        longer[:-step] |= codes[step:]
        codes, have, ranked = longer, have + step, False
    return _sorted_places(codes)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in rising order."""
    return sorted_suffixes(text, len(text))[0]
