"""The best few of a stream of scored entries, for many groups at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

LOWEST = -2**63
_NO_ID = 2**63 - 1


def ids_to_numpy(ids: pa.Array) -> np.ndarray:
    """64-bit ids, with the largest one in place of NULL, which thus ranks last."""
    return ids.fill_null(_NO_ID).to_numpy(zero_copy_only=False)


def ids_from_numpy(ids: np.ndarray) -> pa.Array:
    return pa.array(ids, mask=ids == _NO_ID)


class BestEntries:
    """For each of ``groups`` groups the ``k`` entries with the highest score; of equal
    scores those with the smallest id.

    ``floor[g]`` is the score below which an entry can no longer enter group ``g``.
    Memory is bounded by the groups times ``k``, plus what one ``add`` brings.
    """

    def __init__(self, groups: int, k: int, least: int = LOWEST + 1):
        self.k = k
        self.floor = np.full(groups, least, dtype=np.int64)
        self.group = np.zeros(0, dtype=np.int64)
        self.score = np.zeros(0, dtype=np.int64)
        self.id = np.zeros(0, dtype=np.int64)

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        score = score.astype(np.int64, copy=False)
        able = score >= self.floor[group]
        if not able.any():
            return
        group = np.concatenate([self.group, group[able]])
        score = np.concatenate([self.score, score[able]])
        ids = np.concatenate([self.id, ids[able]])
        # ~score turns the order round without leaving 64 bits.
        order = np.lexsort((ids, ~score, group))
        group = group[order]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        kept = order[place < self.k]
        full = order[place == self.k - 1]
        self.group, self.score, self.id = (group[place < self.k], score[kept], ids[kept])
        self.floor[group[place == self.k - 1]] = score[full]

    def add_table(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores[g, j]`` is what entry ``ids[j]`` scores in group ``g``."""
        floor = self.floor
        if scores.shape[1] > self.k:
            best = np.partition(scores, -self.k, axis=1)[:, -self.k]
            floor = np.maximum(floor, best.astype(np.int64))
        group, entry = np.nonzero(scores >= floor[:, None])
        self.add(group, scores[group, entry], ids[entry])
