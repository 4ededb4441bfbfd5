"""Token ids as flat binary files, for training code that memory-maps them.

A folder holds, per part, ``part-00000.ids`` (all ids of its documents end to end),
``part-00000.ends`` (where each document ends in it, 64-bit) and ``part-00000.docs``
(their doc_id, 64-bit); and once ``bases``, the number of ids before each part,
64-bit.  All numbers are little-endian; ids take 2 bytes if the vocabulary allows,
else 4, as the ending ``.ids2`` or ``.ids4`` says.  Documents stand in ascending order
of doc_id across parts.  Parts are written independently, so only their id counts
meet on the driver, where a prefix sum turns them into bases.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from orderlens.llm.tokenizing import encode_texts, load_encoder
from orderlens.llm.words import text_slices

# Texts go through the tokenizer in slices of about this many bytes.
ENCODE_BYTES = 8 << 20
# Documents are read back in batches of about this many ids.
READ_IDS = 4 << 20
NO_DOC_ID = np.iinfo(np.int64).min


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or URI."""
    if folder.startswith("file:"):
        folder = "/" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def map_file(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A file as an array: memory-mapped where the folder is mounted, else read."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype=kind, mode="r") if os.path.getsize(path) else np.zeros(0, kind)
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read_buffer(), dtype=kind)


def _write_part(folder: str, tokenizer_path: str, end_id: int, width: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        part, attempt = task.partitionId(), task.taskAttemptId()
        store, root = open_folder(folder)
        encoder = load_encoder(tokenizer_path)
        names = [f"{root}/part-{part:05d}.{k}" for k in (f"ids{width}", "ends", "docs")]
        total = docs = 0
        # A task that runs twice writes the same bytes; each run has files of its own
        # until they are complete.
        files = [store.open_output_stream(f"{n}.{attempt}") for n in names]
        for batch in batches:
            for rows in text_slices(batch, size=ENCODE_BYTES):
                ids, counts = encode_texts(rows["text"], encoder)
                ends = np.cumsum(counts + 1)
                closed = np.full(ends[-1], end_id, dtype=f"<u{width}")
                inner = np.ones(len(closed), dtype=bool)
                inner[ends - 1] = False
                closed[inner] = ids
                files[0].write(closed.tobytes())
                files[1].write((ends + total).astype("<i8").tobytes())
                files[2].write(rows["doc_id"].fill_null(NO_DOC_ID).to_numpy().astype("<i8").tobytes())
                total += int(ends[-1])
                docs += rows.num_rows
        for name, file in zip(names, files):
            file.close()
            store.move(f"{name}.{attempt}", name)
        yield pa.RecordBatch.from_pydict({"part": [part], "docs": [docs], "ids": [total]})
    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write the files into the new ``folder``.

    ``folder`` is a path or URI that all executors reach.  Each document's ids end with
    ``end_id``; a NULL text has no others.  Documents without doc_id come first, equal
    doc_ids in the order of their texts.
    """
    store, root = open_folder(folder)
    store.create_dir(root, recursive=True)
    largest = max(end_id, load_encoder(tokenizer_path).tokenizer.get_vocab_size() - 1)
    width = 2 if largest < 1 << 16 else 4
    ordered = docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "CAST(text AS STRING) AS text") \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    parts = ordered.mapInArrow(_write_part(folder, tokenizer_path, end_id, width),
                               "part long, docs long, ids long").collect()
    counts = np.zeros(1 + max((p.part for p in parts), default=-1), dtype="<i8")
    for p in parts:
        counts[p.part] = p.ids
    with store.open_output_stream(f"{root}/bases") as f:
        f.write((np.cumsum(counts) - counts).astype("<i8").tobytes())


def _read_parts(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        bases = map_file(store, f"{root}/bases", "<i8")
        for part in (p for batch in batches for p in batch["id"].to_pylist()):
            stem = f"{root}/part-{part:05d}"
            width = 2 if store.get_file_info(f"{stem}.ids2").type == fs.FileType.File else 4
            ids = map_file(store, f"{stem}.ids{width}", f"<u{width}")
            ends = map_file(store, f"{stem}.ends", "<i8")
            docs = map_file(store, f"{stem}.docs", "<i8")
            starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(ends)]
            cuts = [0, *(np.flatnonzero(np.diff(ends // READ_IDS)) + 1), len(ends)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if b > a:
                    first, last = starts[a], ends[b - 1]
                    data = ids[first:last].astype("<u4")
                    edges = 4 * np.append(starts[a:b] - first, last - first)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(docs[a:b], mask=docs[a:b] == NO_DOC_ID),
                         pa.array(starts[a:b] + bases[part]), pa.array(ends[a:b] - starts[a:b]),
                         pa.LargeBinaryArray.from_buffers(
                             pa.large_binary(), b - a,
                             [None, pa.py_buffer(edges), pa.py_buffer(data)]).cast(pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"])
    return read


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a token folder: ``doc_id``, ``start`` (ids before it in all
    parts), ``n_tokens`` and ``ids`` (binary, little-endian unsigned 32-bit)."""
    store, root = open_folder(folder)
    parts = store.get_file_info(f"{root}/bases").size // 8
    return spark.range(0, parts, 1, max(parts, 1)).mapInArrow(
        _read_parts(folder), "doc_id long, start long, n_tokens long, ids binary")
