"""Chat formatting: turns to text segments, each flagged whether the loss covers it.

A template declares the marks around a turn, the roles to learn from and which role
may follow which. A finite-state machine over the roles walks each conversation in
order. Control strings inside a text are escaped reversibly, so that a text can
never open or close a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

FORMATTED_SCHEMA = (
    "conv_id long, position long, in_order boolean, segments array<struct<text: string, loss: boolean>>"
)
DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, in_order boolean"
)


@dataclass(frozen=True)
class ChatTemplate:
    """``follows`` maps each role, and None for the start, to the roles that may come next."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str | None, frozenset[str]] = field(
        default_factory=lambda: {
            None: frozenset({"system", "user"}),
            "system": frozenset({"user"}),
            "user": frozenset({"assistant"}),
            "assistant": frozenset({"user"}),
        }
    )

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """A turn's text in pieces, with the loss flag of each."""
        return [
            (f"{self.opening}{escape(role.replace('~', '~0').replace('\n', '~1'))}\n", False),
            (escape(text), role in self.learned),
            (f"{self.closing}\n", False),
        ]

    def parse(self, turn: str) -> tuple[str, str]:
        """Role and text of a formatted turn."""
        role, text = turn.removeprefix(self.opening).removesuffix(f"{self.closing}\n").split("\n", 1)
        return unescape(role).replace("~1", "\n").replace("~0", "~"), unescape(text)


def escape(text: str) -> str:
    """Part every ``<`` from a ``|`` behind it with a backslash more than stood there."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per turn in ``FORMATTED_SCHEMA``; a conversation's text is its segments in order.

    Turns are ordered by ``turn``, ties by role and text; null text and null role count
    as empty, and null conversation ids as one conversation. ``in_order`` tells whether
    all roles up to this turn came as the template allows; turns out of order are
    formatted all the same. Rows stream through the machine, so a conversation may be
    longer than memory. Other columns are not read.
    """
    template = template or ChatTemplate()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, last, position, in_order = object(), None, 0, True
        for batch in batches:
            rows = []
            for conv, role, text in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "role", "text"))):
                if conv != current:
                    current, last, position, in_order = conv, None, 0, True
                in_order = in_order and role in template.follows.get(last, ())
                segments = [{"text": piece, "loss": loss} for piece, loss in template.segments(role or "", text or "")]
                rows.append({"conv_id": conv, "position": position, "in_order": in_order, "segments": segments})
                last, position = role, position + 1
            yield pa.RecordBatch.from_pylist(rows, _arrow_schema())

    columns = ["conv_id", "turn", "role", "text"]
    ordered = turns.select(columns).repartition("conv_id").sortWithinPartitions(columns)
    return ordered.mapInArrow(run, FORMATTED_SCHEMA)


def _arrow_schema() -> pa.Schema:
    segment = pa.struct([("text", pa.string()), ("loss", pa.bool_())])
    return pa.schema(
        [("conv_id", pa.int64()), ("position", pa.int64()), ("in_order", pa.bool_()), ("segments", pa.list_(segment))]
    )


def digest_conversations(formatted: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Read formatted turns back: one row per conversation in ``DIGEST_SCHEMA``.

    ``turns_sha256`` digests role and text of each turn, a line end after either;
    ``loss_sha256`` the unescaped text under the loss flags, joined without a gap.
    """
    template = template or ChatTemplate()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = None
        for batch in batches:
            done = []
            columns = (batch.column(name).to_pylist() for name in ("conv_id", "in_order", "segments"))
            for conv, in_order, segments in zip(*columns):
                if reader is None or reader.conv != conv:
                    done += [reader.row()] if reader else []
                    reader = _Reader(conv, template)
                reader.add(segments, in_order)
            yield _digest_batch(done)
        if reader:
            yield _digest_batch([reader.row()])

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(run, DIGEST_SCHEMA)


class _Reader:
    """Digests one conversation turn by turn."""

    def __init__(self, conv: int | None, template: ChatTemplate):
        self.conv, self.template, self.in_order = conv, template, True
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0

    def add(self, segments: list[dict], in_order: bool) -> None:
        whole = "".join(segment["text"] for segment in segments)
        learned = unescape("".join(segment["text"] for segment in segments if segment["loss"]))
        self.turns.update("{}\n{}\n".format(*self.template.parse(whole)).encode())
        self.loss.update(learned.encode())
        self.n_turns += 1
        self.loss_chars += len(learned)
        self.chars += len(whole)
        self.in_order = in_order

    def row(self) -> tuple:
        digests = self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest()
        return self.conv, self.n_turns, *digests, self.chars, self.in_order


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
    names = [column.split()[0] for column in DIGEST_SCHEMA.split(", ")]
    columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], names)
