"""Words of whole text columns as NumPy arrays, inside Arrow-batched tasks.

A word is a run of ASCII letters, digits and non-ASCII characters; A-Z count as
a-z.  Texts stay UTF-8 bytes throughout: no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 4 << 20
BYTES = np.arange(256)
IS_UPPER = (BYTES >= ord("A")) & (BYTES <= ord("Z"))
LOWER = np.where(IS_UPPER, BYTES + 32, BYTES).astype(np.uint8)
IS_WORD = IS_UPPER | ((BYTES >= ord("a")) & (BYTES <= ord("z"))) | ((BYTES >= ord("0")) & (BYTES <= ord("9"))) | (BYTES >= 128)
HASH_BASE = 0x9E3779B97F4A7C15


def pieces(batch: pa.RecordBatch, text: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``limit`` bytes of text each; a longer text is a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(ends):
        upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + limit, "right")))
        yield batch.slice(at, upto - at)
        at = upto


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes end to end, and where each text starts (with the total length last); NULL is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(offsets) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of several texts in order: byte ranges, 64-bit hashes, and each text's first word (total last)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    @property
    def rows(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.firsts) - 1), self.counts)


def split_words(column: pa.Array, letters: np.ndarray = LOWER, is_word: np.ndarray = IS_WORD) -> Words:
    """The words of every text in ``column``: runs of bytes in ``is_word``, each byte read as ``letters`` says."""
    raw, offsets = text_bytes(column)
    inside = is_word[raw]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(raw))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    data = letters[raw]
    return Words(data, starts, ends, hash_ranges(data[inside], ends - starts), np.searchsorted(starts, offsets))


def hash_ranges(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each run of ``lengths`` bytes in ``letters``."""
    if not len(lengths):
        return np.zeros(0, np.uint64)
    firsts = np.cumsum(lengths) - lengths
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(int(lengths.max()), HASH_BASE, np.uint64))
        place = np.arange(len(letters)) - np.repeat(firsts, lengths)
        h = np.add.reduceat((letters.astype(np.uint64) + np.uint64(1)) * powers[place], firsts)
        h ^= h >> np.uint64(32)
        return h * np.uint64(0xD6E8FEB86659FD93) ^ lengths.astype(np.uint64)


def hash_words(words: list[str]) -> np.ndarray:
    """Hashes of single words, equal to those that :func:`split_words` gives them."""
    encoded = [w.encode() for w in words]
    return hash_ranges(np.frombuffer(b"".join(encoded), np.uint8), np.array([len(w) for w in encoded], np.int64))
