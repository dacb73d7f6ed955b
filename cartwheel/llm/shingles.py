"""Word shingles as sets of 64-bit hashes, and their SuperMinHash signatures.

All functions work on numpy arrays inside a task, for a whole Arrow batch of
documents at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cartwheel.llm.hashing import BYTE_VALUES, MULTIPLIER, mix, prefix_hashes, text_bytes

EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_WHITE_SPACE = np.zeros(256, bool)
_WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FOLDED_VALUES = BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word of each document, and the offsets of documents among them.

    Words are runs of bytes other than ASCII white space, A-Z lower-cased.
    """
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_WHITE_SPACE[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    last = np.zeros(len(data), bool)
    last[offsets[1:][offsets[1:] > 0] - 1] = True
    ends = np.flatnonzero(inside & (~after[1:] | last)) + 1
    sums, inverse = prefix_hashes(_FOLDED_VALUES[data])
    return mix((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the `width`-word shingles of each text.

    A text with fewer words than `width` gives its whole word sequence as one
    shingle; a null text or one without words gives an empty set.
    """
    hashes, offsets = word_hashes(*text_bytes(column))
    long = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for i in range(width):
        long = mix(long * MULTIPLIER + hashes[i : i + len(long)])
    sets = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if end - start >= width:
            found = np.sort(long[start : end - width + 1])
            keep = np.ones(len(found), bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            sets.append(found[keep])
        else:
            short = np.full(min(1, end - start), end - start, np.uint64)
            for code in hashes[start:end]:
                short = mix(short * MULTIPLIER + code)
            sets.append(short)
    return sets


def superminhash(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """SuperMinHash signatures, one row of `slots` 64-bit ranks per set.

    Every element visits the slots in an order of its own (a random
    permutation drawn step by step) and offers the rank `step + fraction`.
    A slot keeps the least rank. Once all slots of a set are filled, later
    steps offer only larger ranks, so the set is finished; a set much larger
    than `slots` needs just a few steps. Empty sets keep the value `EMPTY`.
    """
    count = len(sets)
    ranks = np.full(count * slots, EMPTY, np.uint64)
    owner = np.repeat(np.arange(count), [len(s) for s in sets])
    elements = np.concatenate([np.empty(0, np.uint64), *sets])
    swapped: list[np.ndarray] = []
    for step in range(slots):
        if not len(elements):
            break
        draw = mix(elements + np.uint64((step + 1) * int(MULTIPLIER) % 2**64))
        place = step + (((draw >> np.uint64(32)) * np.uint64(slots - step)) >> np.uint64(32)).astype(np.int64)
        slot = place.copy()
        for earlier in range(step - 1, -1, -1):
            slot[slot == swapped[earlier]] = earlier
        swapped.append(place)
        offer = (np.uint64(step) << np.uint64(32)) | (draw & np.uint64(0xFFFFFFFF))
        np.minimum.at(ranks, owner * slots + slot, offer)
        active = (ranks.reshape(count, slots) == EMPTY).any(axis=1)[owner]
        if not active.all():
            elements, owner = elements[active], owner[active]
            swapped = [x[active] for x in swapped]
    return ranks.reshape(count, slots)


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band of equally many signature slots."""
    count, slots = signatures.shape
    parts = signatures.reshape(count, bands, slots // bands)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (count, bands)).copy()
    for i in range(parts.shape[2]):
        keys = mix(keys * MULTIPLIER + parts[:, :, i])
    return keys
