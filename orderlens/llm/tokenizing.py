"""Token ids of many texts at once, each distinct piece encoded once.

A byte-level tokenizer's split pattern never joins characters across a lone space
before a printing character, across a letter and the full stop after it, or across a
lone line feed, so texts may be cut there without changing their ids.  The pieces are
mostly words.  Arrow finds the distinct ones, and only they go through the tokenizer:
thousands at a time, as lines of one text, because a line feed keeps an id of its own.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# What may stand after a space where a text is cut: no white space, control character
# or first byte of an encoded white-space character.
_OPENS_PIECE = np.ones(256, dtype=bool)
_OPENS_PIECE[:33] = False
_OPENS_PIECE[[0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[list(b".,;:!?")] = True

# An optional space, then no white space of any kind: safe as one line among others.
_PLAIN = (r"^ ?[^\x00-\x20\x7F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
          r"\x{202F}\x{205F}\x{3000}]+$")
LINES = 4096

# Known pieces of a worker; at about 60 bytes each they stay below 100 MB.
CACHED_PIECES = 1_500_000


class PieceEncoder:
    """A tokenizer that remembers the ids of pieces from batch to batch."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.pieces = pa.array([], pa.large_string())
        self.ids = np.zeros(0, dtype=np.uint32)
        self.lengths = np.zeros(0, dtype=np.int64)

    def encode(self, pieces: pa.Array) -> np.ndarray:
        """Where each distinct piece stands in ``lengths``, new ones added."""
        if len(self.pieces) + len(pieces) > CACHED_PIECES:
            self._forget()
        at = pc.index_in(pieces, value_set=self.pieces)
        new = pieces.filter(at.is_null())
        if len(new):
            ids, lengths = _encode_distinct(new, self.tokenizer)
            added = np.full(len(pieces), -1)
            added[at.is_null().to_numpy(zero_copy_only=False)] = np.arange(len(new)) + len(self.pieces)
            at = pc.fill_null(at, -1).to_numpy()
            at = np.where(at < 0, added, at)
            self.pieces = pa.concat_arrays([self.pieces, new])
            self.ids = np.concatenate([self.ids, ids])
            self.lengths = np.concatenate([self.lengths, lengths])
            return at
        return at.to_numpy()


@cache
def load_encoder(path: str) -> PieceEncoder:
    """The worker's encoder for the tokenizer file at ``path``."""
    return PieceEncoder(path)


def _encode_distinct(pieces: pa.Array, tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all pieces end to end, and their number per piece."""
    plain = pc.match_substring_regex(pieces, _PLAIN)
    lines = pieces.filter(plain).to_pylist()
    others = pieces.filter(pc.invert(plain)).to_pylist()
    texts = ["\n".join(lines[i: i + LINES]) + "\n" for i in range(0, len(lines), LINES)]
    coded = [np.array(e.ids, dtype=np.uint32)
             for e in tokenizer.encode_batch_fast(texts + others, add_special_tokens=False)]
    (feed,) = tokenizer.encode("\n", add_special_tokens=False).ids
    joined = np.concatenate(coded[: len(texts)] or [np.zeros(0, np.uint32)])
    ends = np.flatnonzero(joined == feed)
    if len(ends) != len(lines):
        raise ValueError("the tokenizer does not keep line feeds apart")
    order = np.argsort(np.concatenate([np.flatnonzero(plain), np.flatnonzero(pc.invert(plain))]))
    lengths = np.concatenate([np.diff(ends, prepend=-1) - 1,
                              [len(x) for x in coded[len(texts):]]]).astype(np.int64)
    values = np.concatenate([joined[joined != feed], *coded[len(texts):]])
    starts = (np.cumsum(lengths) - lengths)[order]
    lengths = lengths[order]
    before = np.cumsum(lengths) - lengths
    return values[np.arange(lengths.sum()) + np.repeat(starts - before, lengths)], lengths


def encode_texts(texts: pa.Array, encoder: PieceEncoder) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts end to end (uint32) and their number per text.

    NULL counts as an empty text, which has no ids.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[
        texts.offset: texts.offset + len(texts) + 1]
    if offsets[0] == offsets[-1]:
        return np.zeros(0, dtype=np.uint32), np.zeros(len(texts), dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]: offsets[-1]]
    bounds = offsets - offsets[0]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[1:-2] = (data[1:-1] == 32) & (data[:-2] > 32) & _OPENS_PIECE[data[2:]]
    cut[1:-1] |= _LETTER[data[:-1]] & _STOP[data[1:]]
    lone = (data[1:-1] == 10) & (data[:-2] > 32) & (data[:-2] < 127) & _OPENS_PIECE[data[2:]]
    cut[1:-2] |= lone
    cut[2:-1] |= lone
    cut[bounds] = True
    edges = np.flatnonzero(cut)
    pieces = pa.LargeStringArray.from_buffers(
        len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data)).dictionary_encode()
    at = encoder.encode(pieces.dictionary)[pieces.indices.to_numpy()]
    starts = np.cumsum(encoder.lengths) - encoder.lengths
    sizes = encoder.lengths[at]
    before = np.concatenate([[0], np.cumsum(sizes)])
    ids = encoder.ids[np.arange(before[-1]) + np.repeat(starts[at] - before[:-1], sizes)]
    return ids, np.diff(before[np.searchsorted(edges, bounds)])
