"""Conversations as training text with a loss mask.

A declarative template gives each role its markers and says which roles are
learned, and a finite-state machine over the roles tells whether turns come in a
valid order. Every turn becomes text segments, each with its loss flag. Control
strings inside a turn's own text are broken by a backslash, which reading undoes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """``markers`` maps a role to what stands before and after its text. Any other
    role is named in the text, between the markers of ``other``."""

    markers: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str]
    controls: tuple[str, ...]
    learned: frozenset[str]
    #: Next state by (state, role). A missing pair is a turn out of order.
    order: Mapping[tuple[str, str], str]
    start: str = "start"
    ends: frozenset[str] = field(default=frozenset({"answered"}))

    def __post_init__(self) -> None:
        for a, b in product(self.controls, repeat=2):
            overlap = any(a.endswith(b[:n]) for n in range(2, min(len(a), len(b)) + (a != b)))
            if "\\" in a or len(a) < 2 or overlap or (a != b and a in b):
                raise ValueError(f"control strings {a!r} and {b!r} cannot be told apart")

    def pattern(self, slashes: str) -> re.Pattern[str]:
        return re.compile("|".join(f"(?<={re.escape(c[0])}){slashes}(?=\\\\*{re.escape(c[1:])})" for c in self.controls))

    def escape(self, text: str) -> str:
        """Put a backslash after the first character of every control string, and of
        every one that has backslashes there already."""
        return self.pattern("").sub(r"\\", text)

    def unescape(self, text: str) -> str:
        return self.pattern(r"\\").sub("", text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The turn's (text, loss flag) segments."""
        if role in self.markers:
            before, after = self.markers[role]
        else:
            before, after = self.other[0] + self.escape(role) + self.other[1], self.other[2]
        return [(before, False), (self.escape(text), role in self.learned), (after, False)]

    def parse(self, turn: str) -> tuple[str, str]:
        """Role and text of a formatted turn."""
        for role, (before, after) in sorted(self.markers.items(), key=lambda m: -len(m[1][0])):
            if turn.startswith(before) and turn.endswith(after) and not turn.startswith(self.other[0]):
                return role, self.unescape(turn[len(before) : len(turn) - len(after)])
        role, text = turn.removeprefix(self.other[0]).split(self.other[1], 1)
        return self.unescape(role), self.unescape(text.removesuffix(self.other[2]))


INSTRUCT = ChatTemplate(
    markers={
        "system": ("<s>[SYS] ", " [/SYS]</s>"),
        "user": ("<s>[INST] ", " [/INST]</s>"),
        "assistant": ("<s>", "</s>"),
    },
    other=("<s>[ROLE]", "[/ROLE]", "</s>"),
    controls=("<s>", "</s>", "[SYS]", "[/SYS]", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]"),
    learned=frozenset({"assistant"}),
    order={
        ("start", "system"): "briefed",
        ("start", "user"): "asked",
        ("briefed", "user"): "asked",
        ("asked", "assistant"): "answered",
        ("answered", "user"): "asked",
    },
)

FORMATTED = "conv_id long, place long, segments array<struct<text:string,loss:boolean>>, in_order boolean"
SEGMENTS = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
READ = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, valid boolean"
)


def by_conversation(rows: DataFrame, *order: str) -> DataFrame:
    """Each conversation's rows in order in one partition, to be read as a stream: a
    task holds one batch of rows, however long a conversation is."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def format_chats(
    turns: DataFrame, template: ChatTemplate = INSTRUCT,
    key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """One row per turn: its ``place`` in the conversation, its ``segments``, and
    whether all turns up to it are ``in_order``.

    Turns are ordered by number, null first, then by role and text; repeated rows
    stay. A null role or text is empty, and a null conversation id is one
    conversation. An empty table gives no rows.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, place, state = object(), 0, None
        for batch in batches:
            out: dict[str, list] = {"conv_id": [], "place": [], "segments": [], "in_order": []}
            for conversation, own_role, own_text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if conversation != current:
                    current, place, state = conversation, 0, template.start
                state = template.order.get((state, own_role))
                out["conv_id"].append(conversation)
                out["place"].append(place)
                out["segments"].append([{"text": t, "loss": loss} for t, loss in template.segments(own_role, own_text)])
                out["in_order"].append(state is not None)
                place += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(out["conv_id"], pa.int64()), pa.array(out["place"], pa.int64()), pa.array(out["segments"], SEGMENTS), pa.array(out["in_order"], pa.bool_())],
                list(out),
            )

    empty = F.lit("")
    named = turns.select(
        F.col(key).cast("long").alias("conv_id"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), empty).alias("role"),
        F.coalesce(F.col(text), empty).alias("text"),
    )
    return by_conversation(named, "turn", "role", "text").select("conv_id", "role", "text").mapInArrow(rows, FORMATTED)


def read_chats(formatted: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Per conversation, what its formatted text holds: the number of turns and a
    digest of their roles and texts, the length and digest of all text under the
    loss mask (unescaped), the formatted length, and whether it is ``valid``: all
    turns in order, and the last one answered."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_: ChatDigest | None = None
        for batch in batches:
            done = []
            for conversation, segments, in_order in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if open_ is None or conversation != open_.conversation:
                    done += [open_.row()] if open_ else []
                    open_ = ChatDigest(conversation, template)
                open_.add(segments, in_order)
            yield digests(done)
        yield digests([open_.row()] if open_ else [])

    return by_conversation(formatted, "place").select("conv_id", "segments", "in_order").mapInArrow(rows, READ)


class ChatDigest:
    """Running digests of one conversation."""

    def __init__(self, conversation: int | None, template: ChatTemplate):
        self.conversation, self.template = conversation, template
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0
        self.state: str | None = template.start
        self.valid = True

    def add(self, segments: list[dict], in_order: bool) -> None:
        whole = "".join(s["text"] for s in segments)
        role, text = self.template.parse(whole)
        self.turns.update(f"{role}\n{text}\n".encode())
        for segment in segments:
            if segment["loss"]:
                learned = self.template.unescape(segment["text"])
                self.loss.update(learned.encode())
                self.loss_chars += len(learned)
        self.n_turns += 1
        self.formatted_chars += len(whole)
        self.state = self.template.order.get((self.state, role))
        self.valid &= in_order

    def row(self) -> tuple:
        valid = self.valid and self.state in self.template.ends
        return (
            self.conversation, self.n_turns, self.turns.hexdigest(), self.loss_chars,
            self.loss.hexdigest(), self.formatted_chars, valid,
        )


def digests(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_())
    names = [part.split()[0] for part in READ.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], kind) for n, kind in enumerate(kinds)], names)
