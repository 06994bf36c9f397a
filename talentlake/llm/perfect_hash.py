"""A minimal perfect hash over the keys of one shard.

Keys are hashed into a bit array somewhat larger than their number. Those that
land alone are settled there; the others go on to the next, smaller array. The
number of settled keys before a key's bit is its slot, so n keys fill the slots
0 to n - 1 and a look-up costs about two probes, however many keys there are.
"""

from __future__ import annotations

import numpy as np

SPARE = 1.5


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit hashes of integer keys: one-to-one for each seed."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15) * np.uint64(seed + 1)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def build(keys: np.ndarray) -> list[np.ndarray]:
    """The bit arrays, one per level, for distinct integer ``keys``."""
    levels = []
    while len(keys):
        size = max(8, int(SPARE * len(keys)))
        place = (mixed(keys, len(levels)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(place, minlength=size) == 1
        levels.append(alone)
        keys = keys[~alone[place]]
    return levels


def slots(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The slot of each key. A key that was not built in gets any slot or -1, so
    the caller compares what it stored there."""
    found = np.full(len(keys), -1, dtype=np.int64)
    open_keys, settled = np.arange(len(keys)), 0
    for seed, alone in enumerate(levels):
        place = (mixed(keys[open_keys], seed) % np.uint64(len(alone))).astype(np.int64)
        hit = alone[place]
        found[open_keys[hit]] = settled + np.cumsum(alone)[place[hit]] - 1
        open_keys, settled = open_keys[~hit], settled + int(alone.sum())
    return found
