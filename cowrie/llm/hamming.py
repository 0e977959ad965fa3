"""Pigeonhole keys: exact candidate search for bit strings that differ little."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F


def block_keys(fingerprint: Column, max_distance: int, blocks: int | None = None) -> Column:
    """Keys of a 64-bit fingerprint such that any two fingerprints with at most
    ``max_distance`` differing bits share at least one.

    The bits are cut into ``blocks`` equal ranges.  ``max_distance`` flipped
    bits leave ``blocks - max_distance`` ranges untouched, so there is one key
    for each choice of that many ranges.  More blocks give more, and more
    selective, keys."""
    blocks = blocks or max_distance + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    keys = []
    for number, chosen in enumerate(combinations(masks, blocks - max_distance)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >= 1 << 63 else mask
        keys.append(F.xxhash64(F.lit(number), fingerprint.bitwiseAND(F.lit(signed).cast("long"))))
    return F.array(*keys)
