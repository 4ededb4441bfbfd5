"""Groups in sorted rows, read batch by batch.

A partition sorted by some keys holds each group as one run of rows.  Walking
the runs needs the memory of one batch, whatever the size of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def run_heads(batches: Iterator[pa.RecordBatch], keys: list[str],
              value: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch with, for every row, ``value`` of the first row of its run."""
    last, head = None, 0
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        columns = [batch[k].to_numpy() for k in keys]
        values = batch[value].to_numpy()
        new = np.zeros(n, dtype=bool)
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
        new[0] = [c[0] for c in columns] != last
        start = np.maximum.accumulate(np.where(new, np.arange(n), -1))
        heads = np.where(start >= 0, values[start], head)
        last, head = [c[-1] for c in columns], heads[-1]
        yield batch, heads
