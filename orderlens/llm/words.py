"""Words of whole texts as NumPy arrays, read straight from Arrow buffers.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  All six separators are single bytes that never
occur inside a longer UTF-8 character, so words are found and hashed on the
bytes of many texts at once, without a Python object per word.

Other kinds of words can be asked for by the bytes they are made of.

Hashes are 64-bit.  A word's hash mixes each eight of its bytes with their place
and adds up the results; a sequence's hash is a polynomial over its word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = b" \t\n\v\f\r"

# Texts are handled in slices of about this many bytes, which bounds the memory
# of the arrays below; one longer text makes a slice of its own.
SLICE_BYTES = 1 << 20

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SEPARATORS)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
# _FIRST_BYTES[n] keeps the first n bytes of eight.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit over all bits."""
    h = h + np.uint64((seed * 0xD1342543DE82EF95 + 0x9E3779B97F4A7C15) % 2**64)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@dataclass
class Words:
    """Words of consecutive texts: byte range of each word, and for text ``i``
    the words ``first[i] : first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def position_in_text(self) -> np.ndarray:
        """0 for the first word of each text, and so on."""
        return np.arange(len(self.starts)) - np.repeat(self.first[:-1], self.counts)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word, by its bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eights = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        h = mix((eights[self.starts] & _FIRST_BYTES[np.minimum(lengths, 8)])
                ^ mix(lengths.astype(np.uint64), seed=1))
        long = np.flatnonzero(lengths > 8)
        if len(long):
            more = (lengths[long] - 1) // 8
            begins = np.cumsum(more) - more
            place = np.arange(more.sum()) - np.repeat(begins, more) + 1
            left = np.repeat(lengths[long], more) - 8 * place
            part = eights[np.repeat(self.starts[long], more) + 8 * place]
            part = mix((part & _FIRST_BYTES[np.minimum(left, 8)])
                       ^ mix(place.astype(np.uint64), seed=2))
            h[long] = mix(h[long] + np.add.reduceat(part, begins))
        return h

    def window_hashes(self, word_hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
        """The hash of the ``size`` words from each word on.  Entries whose
        window would leave the text are meaningless; see ``window_starts``."""
        n = len(word_hashes)
        out = np.zeros(n, dtype=np.uint64)
        base = np.uint64((_BASE * (2 * seed + 1)) % 2**64 | 1)
        for k in range(size):
            out *= base
            out[: n - k] += word_hashes[k:]
        return mix(out, seed + size)

    def window_starts(self, size: int) -> np.ndarray:
        """Whether the ``size`` words from each word on lie in one text."""
        left = np.repeat(self.first[1:], self.counts) - np.arange(len(self.starts))
        return left >= size


def bytes_except(signs: bytes) -> np.ndarray:
    """A table of all bytes but ``signs``, as ``split_words`` takes it."""
    table = np.ones(256, dtype=bool)
    table[list(signs)] = False
    return table


def split_words(texts: pa.Array, lower: bool = False, made_of: np.ndarray = _IS_WORD) -> Words:
    """The words of each text; NULL counts as an empty text.

    ``lower`` turns A-Z (no other letters) into lower case first.  ``made_of`` says for
    each of the 256 bytes whether words hold it; all bytes from 128 on must be alike,
    so that no character is cut.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[
        texts.offset: texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    raw = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    data = raw[offsets[0]: offsets[-1]]
    bounds = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    inside = made_of[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds))


def text_slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in consecutive slices of about ``size`` bytes of ``text``."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
    slot = np.cumsum(sizes, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(slot)) + 1), batch.num_rows]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
