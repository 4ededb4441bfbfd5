"""A quality score from document statistics, learned from labelled documents.

Random Fourier features approximate a Gaussian kernel over standardised statistics of
the text, so a linear fit on them can draw curved boundaries.  The ridge solution needs
only sums of products, which tasks add up in parts; the driver solves a system whose
size is that of the features, not of the data.  The sums are kept apart by fold, and
isotonic regression calibrates scores that each fold got from the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlens.llm.storage import stored
from orderlens.llm.words import split_words, text_slices

FEATURES = 128
KERNEL_WIDTH = 4.0
RIDGE = 1.0
FOLDS = 4
# Raw scores are calibrated on a grid of this many steps.
GRID = 2000
SEED = 7

_SIGNS = {"letters": "A-Za-z", "upper": "A-Z", "digits": "0-9", "stops": ".!?", "shouts": "!",
          "marks": "#*$%&|<>{}[]\\^~_=+@", "breaks": "\n", "other": None}
STATISTICS = 6 + len(_SIGNS)


def _sign_tables() -> np.ndarray:
    tables = np.zeros((len(_SIGNS), 256), dtype=np.float32)
    for row, signs in zip(tables, _SIGNS.values()):
        if signs is None:
            row[128:] = 1
        elif "-" in signs:
            for a, b in zip(signs[::3], signs[2::3]):
                row[ord(a): ord(b) + 1] = 1
        else:
            row[list(signs.encode())] = 1
    return tables


_TABLES = _sign_tables()


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text: its length, the spread of its words, how many are
    distinct or repeat the one before, and the shares of several kinds of signs."""
    words = split_words(texts)
    counts = np.maximum(words.counts, 1)
    text = words.text_of_word()
    lengths = (words.ends - words.starts).astype(np.float64)
    hashes = words.hashes()

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text, weights=values, minlength=len(texts))

    same = np.zeros(len(text))
    same[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    ordered = hashes.copy()
    for a, b in zip(words.first[:-1], words.first[1:]):
        ordered[a:b].sort()
    distinct = np.ones(len(text))
    distinct[1:] = (ordered[1:] != ordered[:-1]) | (text[1:] != text[:-1])
    mean = per_text(lengths) / counts
    spread = np.sqrt(np.maximum(per_text(lengths ** 2) / counts - mean ** 2, 0))
    columns = [np.log1p(words.counts), mean, spread, per_text(distinct) / counts,
               per_text(same) / counts, per_text(lengths <= 3) / counts]
    sizes = np.array([len(t.as_buffer()) if t.is_valid else 0 for t in texts])
    edges = np.concatenate([[0], np.cumsum(sizes)])
    for table in _TABLES:
        sums = np.concatenate([[0], np.cumsum(table[words.data], dtype=np.float64)])
        columns.append((sums[edges[1:]] - sums[edges[:-1]]) / np.maximum(sizes, 1))
    return np.column_stack(columns)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            values = pa.array(statistics(part["text"]).ravel())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.ListArray.from_arrays(
                    pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * STATISTICS), values)],
                names=["doc_id", "stats"])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["stats"].flatten().to_numpy().reshape(-1, STATISTICS)


@dataclass(frozen=True)
class QualityModel:
    """Everything that turns statistics into a score between 0 and 1."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # one column per fold left out, then the one of all rows
    levels: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        draw = np.random.default_rng(SEED)
        waves = draw.normal(0, 1 / KERNEL_WIDTH, (STATISTICS, FEATURES))
        shifts = draw.uniform(0, 2 * np.pi, FEATURES)
        near = np.clip((stats - self.mean) / self.scale, -8, 8)
        return np.column_stack([np.cos(near @ waves + shifts) * np.sqrt(2 / FEATURES) * 8,
                                np.ones(len(stats))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        return self.levels[grid_steps(self.features(stats) @ self.weights[:, -1])]


def grid_steps(raw: np.ndarray) -> np.ndarray:
    """Raw scores from -0.5 to 1.5 as steps of the calibration grid."""
    return np.clip((raw + 0.5) / 2 * GRID, 0, GRID - 1).astype(np.int64)


def isotonic_levels(positives: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The rising step function closest to the rate of positives per grid step."""
    blocks: list[list[float]] = []  # positives, rows, steps
    for p, n in zip(positives.tolist(), counts.tolist()):
        blocks.append([p, n, 1])
        while len(blocks) > 1 and (blocks[-2][1] == 0 or blocks[-1][1] == 0 or
                                   blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]):
            p, n, steps = blocks.pop()
            blocks[-1] = [blocks[-1][0] + p, blocks[-1][1] + n, blocks[-1][2] + steps]
    return np.concatenate([np.full(int(s), p / n if n else 0.5) for p, n, s in blocks])


def _summed(rows: DataFrame, make) -> dict[int, float]:
    """Sums by cell over all tasks; ``make`` gives an array of cells per batch."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = make(batch)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(total.size)), pa.array(total.ravel().astype(np.float64))],
                names=["cell", "value"])
    sums = rows.mapInArrow(add, "cell long, value double").groupBy("cell").sum("value").collect()
    return dict(map(tuple, sums))


def _array(sums: dict[int, float], shape: tuple) -> np.ndarray:
    out = np.zeros(int(np.prod(shape)))
    out[list(sums)] = list(sums.values())
    return out.reshape(shape)


def fit_quality_model(labelled: DataFrame) -> QualityModel:
    """Learn from ``stats``, ``quality`` (0 or 1) and ``fold`` (0 to ``FOLDS`` - 1).

    Without any rows every score is 0.5.
    """
    def moments(batch: pa.RecordBatch) -> np.ndarray:
        x = _matrix(batch)
        return np.concatenate([[len(x)], x.sum(0), (x ** 2).sum(0)])

    n, *rest = _array(_summed(labelled, moments), (1 + 2 * STATISTICS,))
    first, second = np.array(rest).reshape(2, -1) / max(n, 1)
    scale = np.sqrt(np.maximum(second - first ** 2, 0))
    width = FEATURES + 1
    model = QualityModel(first, np.where(scale > 1e-9, scale, 1.0),
                         np.zeros((width, FOLDS + 1)), np.full(GRID, 0.5))

    def products(batch: pa.RecordBatch) -> np.ndarray:
        x, y = model.features(_matrix(batch)), batch["quality"].to_numpy()
        folds = batch["fold"].to_numpy()
        return np.stack([x[folds == f].T @ np.column_stack([x, y])[folds == f]
                         for f in range(FOLDS)])

    sums = _array(_summed(labelled, products), (FOLDS, width, width + 1))
    ridge = RIDGE * np.eye(width)
    weights = np.column_stack([np.linalg.solve(s[:, :-1] + ridge, s[:, -1]) for s in
                               [*(sums.sum(0) - own for own in sums), sums.sum(0)]])

    def rates(batch: pa.RecordBatch) -> np.ndarray:
        raw = model.features(_matrix(batch)) @ weights
        steps = grid_steps(raw[np.arange(len(raw)), batch["fold"].to_numpy()])
        return np.stack([np.bincount(steps, weights=batch["quality"].to_numpy(), minlength=GRID),
                         np.bincount(steps, minlength=GRID)])

    levels = isotonic_levels(*_array(_summed(labelled, rates), (2, GRID)))
    return QualityModel(model.mean, model.scale, weights, levels)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` for every row of ``docs`` (``doc_id``, ``text``).

    ``score`` estimates how likely ``quality`` is 1.  ``labels`` has ``doc_id`` and
    ``quality`` of the documents to learn from; NULL labels are left out.  Only the text
    enters a score; a NULL text counts as an empty one.
    """
    spark = docs.sparkSession
    measured = stored(docs.selectExpr(
        "CAST(doc_id AS LONG) AS doc_id", "CAST(text AS STRING) AS text").mapInArrow(
        _measure, "doc_id long, stats array<double>"), "document-statistics")
    labelled = stored(spark.sql(
        """SELECT stats, CAST(quality AS DOUBLE) AS quality,
                  CAST(pmod(xxhash64(doc_id), {folds}) AS INT) AS fold
           FROM {measured} JOIN {labels} USING (doc_id) WHERE quality IS NOT NULL""",
        measured=measured, labels=labels.select("doc_id", "quality"), folds=FOLDS), "labelled")
    model = fit_quality_model(labelled)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(model.score(_matrix(batch)))], names=["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double")
