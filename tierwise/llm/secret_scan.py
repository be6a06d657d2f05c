"""Secrets inside texts: an Aho-Corasick automaton finds the places worth a look,
regular expressions anchored there decide, and tokens that carry a checksum of their
own must pass it.

Every rule names the keywords that each of its matches begins with. Runs of hex digits
have no keyword, so the automaton meets them in a second reading of the text, in which
every hex digit is written as 0.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tierwise.llm.common import text_bytes

BASE62 = (string.digits + string.ascii_uppercase + string.ascii_lowercase).encode()
HEX_RUN = 24
#: Hex digits (in lower case) become 0, all else a space.
HEX_CLASS = bytes(48 if b in b"0123456789abcdef" else 32 for b in range(256))
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
SPANS_DDL = "array<struct<kind:string,start:long,end:long>>"


def checksum_holds(token: bytes) -> bool:
    """Whether a token's last six characters are the CRC-32 of those between its
    prefix and them, in base 62."""
    body, check = token[token.index(b"_") + 1 : -6], token[-6:]
    value = 0
    for character in check:
        value = value * 62 + BASE62.index(character)
    return value == zlib.crc32(body)


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``pattern`` is tried where a keyword (in lower case) begins.
    A match whose ``group`` is shorter than ``least``, or that is not ``valid``, is no
    secret, but no other match of the kind may begin inside it."""

    kind: str
    keywords: tuple[str, ...]
    pattern: re.Pattern[bytes]
    group: int = 0
    least: int = 0
    valid: Callable[[bytes], bool] | None = None


RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(rb"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
        group=2,
        least=6,
    ),
    Rule("access", ("akia",), re.compile(rb"AKIA[A-Z0-9]+"), least=20),
    Rule("hex", ("0" * HEX_RUN,), re.compile(rb"[0-9a-f]+"), least=HEX_RUN),
    Rule("github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(rb"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), valid=checksum_holds),
    Rule("npm", ("npm_",), re.compile(rb"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), valid=checksum_holds),
)


@lru_cache(maxsize=1)
def keyword_automaton() -> ahocorasick.Automaton:
    """All rules' keywords, each with its length and its rule's number."""
    automaton = ahocorasick.Automaton()
    for number, rule in enumerate(RULES):
        for keyword in rule.keywords:
            automaton.add_word(keyword, (len(keyword), number))
    automaton.make_automaton()
    return automaton


def hits(text: bytes) -> Iterator[tuple[int, int]]:
    """Where keywords begin, with the number of their rule."""
    automaton = keyword_automaton()
    for reading in (text.lower(), text.translate(HEX_CLASS)):
        # One character per byte, so that places are byte offsets.
        for last, (size, number) in automaton.iter(reading.decode("latin-1")):
            yield last + 1 - size, number


def scan(text: bytes) -> list[dict]:
    """The SPANS of one text, by start, then in the order of RULES."""
    found, free = [], [0] * len(RULES)
    for start, number in sorted(hits(text)):
        rule = RULES[number]
        if start < free[number] or not (match := rule.pattern.match(text, start)):
            continue
        free[number] = match.end()
        if len(match[rule.group]) >= rule.least and (rule.valid is None or rule.valid(match[0])):
            found.append((start, number, match.end()))
    if found and not text.isascii():
        points = np.concatenate(([0], np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)))
        found = [(int(points[a]), number, int(points[b])) for a, number, b in found]
    return [{"kind": RULES[number].kind, "start": a, "end": b} for a, number, b in found]


def secret_spans(text: Column) -> Column:
    """The secrets of a text as (kind, start, end), in code points, end exclusive, by
    start. Of one kind, spans do not overlap and the leftmost counts; different kinds
    may overlap. Letters match in either case only in "assign", and only A to Z. Null
    and empty texts hold none. Texts are read whole, each on its own, so repeated rows
    get equal spans."""

    @F.arrow_udf(SPANS_DDL)
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([scan(t) for t in text_bytes(texts)], SPANS)

    return spans(text)


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
