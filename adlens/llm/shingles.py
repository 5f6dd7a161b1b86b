"""Shingle sets of whole texts: distinct runs of five consecutive words, as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from adlens.llm.words import NOT_SPACE, Words, blocks, mix

WIDTH = 5

_PLACES = np.random.default_rng(5).integers(1, 1 << 63, WIDTH, dtype=np.uint64) | np.uint64(1)


def shingle_hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of each text, in order, and where each text's shingles begin (with the end).

    A text of fewer than ``WIDTH`` words has its whole sequence as its one shingle; a text without
    words has none.
    """
    hashes, counts = words.hashes(), words.counts
    sums = np.zeros(len(hashes), np.uint64)
    text_end = np.repeat(words.first[1:], counts)
    for j, factor in enumerate(_PLACES):
        inside = np.arange(j, len(hashes) + j) < text_end
        sums[inside] += hashes[np.flatnonzero(inside) + j] * factor
    short = (counts > 0) & (counts < WIDTH)
    kept = np.arange(WIDTH - 1, len(hashes) + WIDTH - 1) < text_end
    kept[words.first[:-1][short]] = True
    begins = np.concatenate([[0], np.cumsum(np.where(short, 1, np.maximum(counts - WIDTH + 1, 0)))])
    return mix(sums[kept]), begins


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingles of each text."""
    sets = []
    for _, _, words in blocks(column, NOT_SPACE, lower=True):
        hashes, begins = shingle_hashes(words)
        sets += [np.unique(hashes[a:b]) for a, b in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True)]
    return sets
