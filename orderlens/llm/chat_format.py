"""Conversations as marked-up training text that reads back exactly.

Every turn is written between the markers of its role.  A small parser reads the
written turn again; if it does not recover the same role and text, or finds a marker
inside the text, the text is escaped more strictly until it does.  A turn ends at
its own closing marker, so turns written one after the other parse one by one, and a
conversation of any length never has to be in memory as a whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

MARKERS = {
    "system": ("<<SYS>> ", " <</SYS>>\n"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": ("<s> ", " </s>"),
}
OTHER_OPEN, OTHER_CLOSE = "[ROLE ", " [/ROLE]"
LOSS_ROLE = "assistant"

_CONTROL = re.compile(r"\\|<</?SYS>>|\[/?INST\]|</?s>|\[/?ROLE")
_EVERY_SIGN = re.compile(r"[\\\[\]<>]")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_NAME = re.compile(r"\[ROLE (?:=((?:\\.|[^\\\]])*))?\] ", re.DOTALL)


def _closing(marker: str) -> re.Pattern:
    return re.compile(r"\\.|" + re.escape(marker), re.DOTALL)


_CLOSING = {m: _closing(m) for m in [OTHER_CLOSE, *(close for _, close in MARKERS.values())]}

# From none to strict: control strings with backslashes, then every sign they are made of.
_ESCAPES = (
    lambda text: text,
    lambda text: _CONTROL.sub(r"\\\g<0>", text),
    lambda text: _EVERY_SIGN.sub(r"\\\g<0>", text),
)


def _markers(role: str | None) -> tuple[str, str]:
    if role in MARKERS:
        return MARKERS[role]
    name = "" if role is None else "=" + _EVERY_SIGN.sub(r"\\\g<0>", role)
    return f"{OTHER_OPEN}{name}] ", OTHER_CLOSE


def parse_turn(written: str, at: int = 0) -> tuple[str | None, str, int, int, int]:
    """Role and text of the turn that begins at ``at``, where its escaped text begins
    and ends, and where the next turn begins."""
    for role, (opening, closing) in MARKERS.items():
        if written.startswith(opening, at):
            start = at + len(opening)
            break
    else:
        name = _NAME.match(written, at)
        if not name:
            raise ValueError(f"no turn begins at {at}")
        role = None if name[1] is None else _ESCAPED.sub(r"\1", name[1])
        start, closing = name.end(), OTHER_CLOSE
    for sign in _CLOSING[closing].finditer(written, start):
        if sign[0] == closing:
            text = _ESCAPED.sub(r"\1", written[start: sign.start()])
            return role, text, start, sign.start(), sign.end()
    raise ValueError(f"the turn that begins at {at} does not end")


def _reads_back(written: str, role: str | None, text: str) -> bool:
    """Whether ``written`` is this turn alone, with no marker but its own two."""
    try:
        found_role, found_text, start, end, after = parse_turn(written)
    except ValueError:
        return False
    return (found_role == role and found_text == text and after == len(written)
            and not _CONTROL.search(_ESCAPED.sub("", written[start:end])))


def write_turn(role: str | None, text: str) -> str:
    """The turn between its markers, escaped no more than reading it back needs."""
    opening, closing = _markers(role)
    for escape in _ESCAPES:
        written = opening + escape(text) + closing
        if _reads_back(written, role, text):
            return written
    raise ValueError("no escape makes the turn read back")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Each turn as written text.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``.  Returns one row per
    input row: ``conv_id``, ``turn``, ``written``, and ``loss_start`` and ``loss_end``, the
    characters of ``written`` that training should learn (the assistant's text), else
    NULL.  A conversation is its turns' ``written`` in the order of ``turn``.  A NULL text
    counts as empty; any role, NULL too, is kept as it is.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            written, starts, ends = [], [], []
            for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist()):
                turn = write_turn(role, text or "")
                written.append(turn)
                opening, closing = _markers(role)
                learn = role == LOSS_ROLE
                starts.append(len(opening) if learn else None)
                ends.append(len(turn) - len(closing) if learn else None)
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["turn"], pa.array(written, pa.string()),
                 pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
                names=["conv_id", "turn", "written", "loss_start", "loss_end"])

    return turns.selectExpr(
        "CAST(conv_id AS LONG) AS conv_id", "CAST(turn AS LONG) AS turn",
        "CAST(role AS STRING) AS role", "CAST(text AS STRING) AS text").mapInArrow(
        write, "conv_id long, turn long, written string, loss_start long, loss_end long")


class _Digest:
    """What one conversation's written turns hold, summed up turn by turn."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.turns = self.loss = self.written = 0
        self.all, self.learned = hashlib.sha256(), hashlib.sha256()

    def add(self, written: str, start: int | None, end: int | None) -> None:
        at = 0
        while at < len(written):
            role, text, _, _, at = parse_turn(written, at)
            self.all.update(f"{role or ''}\n{text}\n".encode())
            self.turns += 1
        if start is not None:
            text = _ESCAPED.sub(r"\1", written[start:end])
            self.learned.update(text.encode())
            self.loss += len(text)
        self.written += len(written)

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "n_turns": self.turns,
                "turns_sha256": self.all.hexdigest(), "loss_chars": self.loss,
                "loss_sha256": self.learned.hexdigest(), "formatted_chars": self.written}


def digest_conversations(written: DataFrame) -> DataFrame:
    """Reads the output of ``format_conversations`` back, one row per ``conv_id``.

    ``n_turns``; ``turns_sha256`` over role, line feed, text, line feed of each turn;
    ``loss_chars`` and ``loss_sha256`` of the unescaped text to learn; and
    ``formatted_chars``.  Turns of equal number follow each other in the order of what is
    written.  One turn at a time is in memory.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()),
                            ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                            ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
        current = None
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(batch[c].to_pylist() for c in (
                    "conv_id", "written", "loss_start", "loss_end"))):
                if current is None or conv_id != current.conv_id:
                    done += [current.row()] if current else []
                    current = _Digest(conv_id)
                current.add(*turn)
            yield pa.RecordBatch.from_pylist(done, schema=schema)
        if current:
            yield pa.RecordBatch.from_pylist([current.row()], schema=schema)

    return (written.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "written")
            .mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, "
                                "loss_chars long, loss_sha256 string, formatted_chars long"))
