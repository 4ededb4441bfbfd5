"""URL allow and block rules looked up in a sorted digest array.

A rule names a host and the beginning of a path, like ``example.org/news/``; it fits
that host and all its subdomains.  The list is stored as the sorted 64-bit xxHash of
every rule, beside the rules themselves.  Tasks memory-map these files, so a list of any
length costs them little memory.  A URL is looked up under every host suffix and path
prefix of a shape that the list has; binary search runs over a whole batch at once, and
a digest counts only if the stored string is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from orderlens.llm.token_files import map_file, open_folder
from orderlens.session import scratch_path

# One pair of files holds about this many rules; a longer list has several, by digest.
RULES_PER_FILE = 4_000_000
VERDICTS = ("allow", "block")


def _write_file(folder: str):
    def write(rules: pa.Table) -> pa.Table:
        rules = rules.sort_by("digest")  # fixed-width hexadecimal sorts as the number
        number = rules["file"][0].as_py()
        texts = [r.encode() for r in rules["entry"].to_pylist()]
        store, root = open_folder(folder)
        contents = {
            "keys": np.array([xxh64_intdigest(t[1:]) for t in texts], dtype="<u8").tobytes(),
            "ends": np.cumsum([len(t) for t in texts], dtype="<i8").tobytes(),
            "text": b"".join(texts)}
        for kind, data in contents.items():
            with store.open_output_stream(f"{root}/{number:05d}.{kind}") as f:
                f.write(data)
        return pa.table({"file": [number]}, schema=pa.schema([("file", pa.int64())]))
    return write


def _digests(files: int):
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rules, verdicts = batch["rule"].to_pylist(), batch["verdict"].to_pylist()
            keys = [xxh64_intdigest(r.encode()) for r in rules]
            # The verdict's number leads the stored string.
            entries = [f"{VERDICTS.index(v)}{r}" for r, v in zip(rules, verdicts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(entries, pa.string()), pa.array([f"{k:016x}" for k in keys], pa.string()),
                 pa.array([k % files for k in keys], pa.int64())], names=["entry", "digest", "file"])
    return digest


class RuleIndex:
    """The files of one list, opened on a worker."""

    def __init__(self, folder: str, files: int):
        store, root = open_folder(folder)
        self.files = [[map_file(store, f"{root}/{i:05d}.{kind}", form) for kind, form in (
            ("keys", "<u8"), ("ends", "<i8"), ("text", "u1"))] for i in range(files)]

    def find(self, candidates: list[str]) -> list[str | None]:
        """The verdict of each candidate that is a rule."""
        found: list[str | None] = [None] * len(candidates)
        if not candidates:
            return found
        texts = [c.encode() for c in candidates]
        digests = np.array([xxh64_intdigest(t) for t in texts], dtype=np.uint64)
        files = (digests % np.uint64(len(self.files))).astype(np.int64)
        for number in np.unique(files).tolist():
            keys, ends, text = self.files[number]
            own = np.flatnonzero(files == number)
            at = np.searchsorted(keys, digests[own])
            hits = at < len(keys)
            hits[hits] = keys[at[hits]] == digests[own[hits]]
            for i, k in zip(own[hits].tolist(), at[hits].tolist()):
                while k < len(keys) and keys[k] == digests[i]:
                    stored = text[ends[k - 1] if k else 0: ends[k]].tobytes()
                    if stored[1:] == texts[i]:
                        found[i] = VERDICTS[int(stored[:1])]
                        break
                    k += 1
        return found


def build_rule_index(rules: DataFrame) -> tuple[str, int, list[tuple[int, int]]]:
    """Write the list's files into the shared folder.

    ``rules`` has ``rule`` and ``verdict`` (``allow`` or ``block``).  Returns the folder, the
    number of files and the list's shapes (labels of the host, length of the path).  A rule
    given with both verdicts blocks.  NULL rules, and those without host or path, are left
    out; an empty list has no files.
    """
    spark = rules.sparkSession
    folder = scratch_path(spark, "url-rules")
    store, root = open_folder(folder)
    store.create_dir(root, recursive=True)
    listed = rules.where("rule RLIKE '^[^/]+/' AND verdict IS NOT NULL").groupBy("rule").agg(
        {"verdict": "max"}).toDF("rule", "verdict")
    shapes = spark.sql(
        """SELECT DISTINCT size(split(split_part(rule, '/', 1), '[.]')) AS labels,
                  length(rule) - length(split_part(rule, '/', 1)) AS path FROM {listed}""",
        listed=listed).collect()
    files = -(-listed.count() // RULES_PER_FILE)
    listed.mapInArrow(_digests(files), "entry string, digest string, file long").groupBy(
        "file").applyInArrow(_write_file(folder), "file long").collect()
    return folder, files, [(s.labels, s.path) for s in shapes]


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The verdict on each page's URL.

    ``pages`` needs ``page_id`` and ``url``; see ``build_rule_index`` for ``rules``.  Returns
    one row per input row: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.  The
    longest fitting rule decides, of two equally long ones that with the longer host.
    Without a rule, ``rule`` is NULL and the verdict ``default``; so it is for every page if
    the list is empty.  A NULL URL, or one without ``://``, has an empty host and fits no rule.
    """
    folder, files, shapes = build_rule_index(rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(folder, files)
        for batch in batches:
            parts = [split_url(u) for u in batch["url"].to_pylist()]
            candidates, owners = [], []
            for i, (host, path) in enumerate(parts):
                labels = host.split(".")
                for n, length in shapes:
                    if n <= len(labels) and length <= len(path):
                        candidates.append(".".join(labels[-n:]) + path[:length])
                        owners.append(i)
            best: list[tuple] = [(0, 0, None, default)] * len(parts)
            for i, rule, verdict in zip(owners, candidates, index.find(candidates)):
                if verdict:
                    best[i] = max(best[i], (len(rule), rule.index("/"), rule, verdict),
                                  key=lambda b: b[:2])
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], *(pa.array(list(column), pa.string()) for column in (
                    [h for h, _ in parts], [p for _, p in parts],
                    [b[2] for b in best], [b[3] for b in best]))],
                names=["page_id", "host", "path", "rule", "verdict"])

    return pages.selectExpr("CAST(page_id AS LONG) AS page_id", "CAST(url AS STRING) AS url") \
        .mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string")
