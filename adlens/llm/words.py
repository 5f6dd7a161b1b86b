"""Words of whole Arrow text columns, found and hashed with numpy rather than text by text.

A text column is cut into blocks of whole texts. In each block every word gets a start, an end and a
64-bit hash; the hash is a polynomial of the word's bytes, so all words of a block are hashed with
one running sum. Work per distinct word (a tokenizer, a language model) is then done once per
distinct hash and carried back to all places where the word stands.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_BYTE_VALUES = np.random.default_rng(20260302).integers(1, 1 << 63, 256, dtype=np.uint64)

#: Bytes that belong to words cut at ASCII white space, and to words of letters and digits.
#: Bytes above 0x7F (parts of non-ASCII characters) always belong to words.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.ones(256, bool)
ALPHANUMERIC[:0x80] = [chr(b).isalnum() for b in range(0x80)]
#: Letters alone.
LETTERS = ALPHANUMERIC.copy()
LETTERS[ord("0") : ord("9") + 1] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any of them can serve as a hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class _Powers:
    """Powers of the polynomial's base and of its inverse modulo 2**64, for blocks of any length."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
            up[0] = down[0] = 1
            cls.up, cls.down = np.cumprod(up), np.cumprod(down)
        return cls.up, cls.down


class Words:
    """The words of some texts: ``starts`` and ``ends`` are byte positions in ``data``; the words of
    text ``i`` are those from ``first[i]`` up to ``first[i + 1]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, lower: bool):
        self.data = _LOWER[data] if lower else data
        self.offsets = offsets
        inside = word_bytes[self.data]
        before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        borders = offsets[(offsets > 0) & (offsets < len(data))]
        before[borders] = False
        after[borders - 1] = False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.starts, offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    @cached_property
    def _sums(self) -> np.ndarray:
        up, _ = _Powers.upto(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * up[: len(self.data)], out=sums[1:])
        return sums

    def hashes(self, most: int | None = None) -> np.ndarray:
        """A hash of each word, or of its first ``most`` bytes."""
        ends = self.ends if most is None else np.minimum(self.ends, self.starts + most)
        _, down = _Powers.upto(len(self.data) + 1)
        return mix((self._sums[ends] - self._sums[self.starts]) * down[self.starts])

    def strings(self, which: np.ndarray) -> list[str]:
        raw = self.data.tobytes()
        return [raw[a:b].decode("utf-8", "replace") for a, b in zip(self.starts[which].tolist(), self.ends[which].tolist(), strict=True)]


def blocks(column: pa.Array, word_bytes: np.ndarray, lower: bool = False, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, Words]]:
    """``(from_row, to_row, words)`` for consecutive runs of whole texts of about ``block_bytes``
    (a longer text is a block of its own). NULL texts have no words."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        to = min(to, len(column))
        yield row, to, Words(raw[offsets[row] : offsets[to]], offsets[row : to + 1] - offsets[row], word_bytes, lower)
        row = to


def hash_word(word: str) -> np.uint64:
    """The hash that ``Words.hashes`` gives this word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return Words(data, np.array([0, len(data)]), np.ones(256, bool), False).hashes()[0]


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values and a place of each."""
    order = np.argsort(hashes)
    first = np.flatnonzero(np.diff(hashes[order], prepend=np.uint64(0)))  # no hash is 0
    return hashes[order[first]], order[first]


class WordSlots:
    """Gives each distinct word a small number that stays the same from block to block, so that what
    was worked out for a word can be kept in arrays. It starts anew when ``limit`` words are held.

    The numbers lie in an open-addressing table of at least twice that size, probed for all words of
    a block at once."""

    def __init__(self, limit: int = 1_000_000):
        self.limit = limit
        self._clear(1 << (2 * limit - 1).bit_length())

    def _clear(self, size: int) -> None:
        self.keys, self.values, self.held = np.zeros(size, np.uint64), np.zeros(size, np.int32), 0

    def _probe(self, hashes: np.ndarray) -> np.ndarray:
        """For each hash its place in the table, or the free place where the search ended."""
        last = np.uint64(len(self.keys) - 1)
        at = (hashes & last).astype(np.int64)
        found = self.keys[at]
        open_ = np.flatnonzero((found != hashes) & (found != 0))
        while len(open_):
            at[open_] = (at[open_] + 1) & int(last)
            found = self.keys[at[open_]]
            open_ = open_[(found != hashes[open_]) & (found != 0)]
        return at

    def find(self, words: Words, reset: Callable[[], None]) -> tuple[np.ndarray, np.ndarray]:
        """The slot of every word, and one place of each word that had none so far; their slots
        continue the numbering in that order. ``reset`` is called when numbering starts anew."""
        hashes = np.maximum(words.hashes(), np.uint64(1))
        at = self._probe(hashes)
        missing = np.flatnonzero(self.keys[at] == 0)
        new, place = _distinct(hashes[missing])
        if self.held and self.held + len(new) > self.limit:
            self._clear(len(self.keys))
            reset()
            missing = np.arange(len(hashes))
            new, place = _distinct(hashes)
        if 2 * len(new) > len(self.keys):  # one text with more distinct words than the limit
            self._clear(1 << (2 * len(new)).bit_length())
        waiting = np.arange(len(new))
        while len(waiting):
            spots = self._probe(new[waiting])
            self.keys[spots] = new[waiting]  # of several words with one free place the last gets it
            won = self.keys[spots] == new[waiting]
            self.values[spots[won]] = self.held + waiting[won]
            waiting = waiting[~won]
        self.held += len(new)
        if len(new):
            at[missing] = self._probe(hashes[missing])
        return self.values[at].astype(np.int64), missing[place]
