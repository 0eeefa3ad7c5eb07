"""Fast similarity sketches: minimum-style coordinates filled by rounds of hashed bins.

A set of values is thrown into ``size`` bins once per round, each round with
its own hash.  A bin keeps the smallest hash of the first round that reached
it, so a large set fills its sketch in about one pass over its values instead
of one pass per coordinate.  After ``size`` rounds, each later round fills one
given bin from every value, so every coordinate of a non-empty set is filled.
Two sets agree in a coordinate with a probability of their Jaccard similarity,
and the share of agreeing coordinates concentrates around it.
"""

import numpy as np

from holdfast.llm.hashing import GOLDEN, mix

EMPTY = np.uint64(2**64 - 1)


def sketches(values: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` coordinates for each set; rows of empty sets stay EMPTY."""
    n = len(offsets) - 1
    counts = np.diff(offsets)
    out = np.full(n * size, EMPTY)
    open_sets = np.flatnonzero(counts)
    owner = np.repeat(np.arange(n), counts)
    for k in range(2 * size):
        if not len(open_sets):
            break
        hashed = mix(values + np.uint64((k + 1) * int(GOLDEN) % 2**64))
        if k < size:
            bins = ((hashed >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        else:
            bins = np.full(len(values), k - size)
        slot = owner * size + bins
        free = out[slot] == EMPTY
        slot, hashed = slot[free], hashed[free]
        np.minimum.at(out, slot, np.minimum(mix(hashed), EMPTY - np.uint64(1)))
        still = (out.reshape(n, size)[open_sets] == EMPTY).any(axis=1)
        if not still.all():
            open_sets = open_sets[still]
            keep = np.isin(owner, open_sets)
            values, owner = values[keep], owner[keep]
    return out.reshape(n, size)


def band_keys(sketch: np.ndarray, bands: int) -> np.ndarray:
    """One hash for each of ``bands`` equal runs of coordinates of every sketch."""
    rows = sketch.reshape(len(sketch), bands, -1)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), rows.shape[:2]).copy()
    for k in range(rows.shape[2]):
        keys = mix(keys + GOLDEN) + rows[:, :, k]
    return mix(keys)
