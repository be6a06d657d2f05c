"""Benchmark passages inside training texts, found with one Aho-Corasick automaton.

The automaton holds every window of ``WINDOW`` consecutive words of the benchmark
items (an item with fewer words is one window). Each text is normalised and
scanned once. Matches are runs of whole words and come back as spans of the
original text.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.llm.common import text_bytes

WINDOW = 10
#: The benchmark's text goes to every executor, so its size is checked.
MAX_BENCHMARK_BYTES = 32 << 20
#: A-Z become lower case; ASCII other than letters and digits becomes a space.
NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
MATCHES = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ]
)
MATCHES_DDL = "struct<n_words:long,n_hit:long,items:array<string>,spans:array<struct<start:long,end:long>>>"


@lru_cache(maxsize=2)
def passage_automaton(items: tuple[tuple[str, bytes], ...]) -> ahocorasick.Automaton:
    """Automaton over the windows of all items, one character per byte. A window
    yields its number of words and the ids of the items that hold it."""
    found: dict[bytes, tuple[int, set[str]]] = {}
    for item_id, text in items:
        words = text.translate(NORMAL).split()
        size = min(WINDOW, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            found.setdefault(b" ".join(words[k : k + size]), (size, set()))[1].add(item_id)
    automaton = ahocorasick.Automaton()
    for window, value in found.items():
        automaton.add_word(f" {window.decode('latin-1')} ", value)
    automaton.make_automaton()
    return automaton


def scan(text: bytes, automaton: ahocorasick.Automaton) -> dict:
    """The MATCHES of one text."""
    plain = text.translate(NORMAL)
    words = plain.split()
    line = f" {b' '.join(words).decode('latin-1')} "
    matches = list(automaton.iter(line)) if len(automaton) and words else []
    if not matches:
        return {"n_words": len(words), "n_hit": 0, "items": [], "spans": []}
    gaps = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
    edges = np.zeros(len(words) + 1, np.int64)
    for end, (size, _) in matches:
        last = int(np.searchsorted(gaps, end))
        edges[last - size] += 1
        edges[last] -= 1
    hit = np.cumsum(edges) > 0
    turns = np.flatnonzero(np.diff(np.concatenate(([False], hit))))
    solid = np.concatenate(([False], np.frombuffer(plain, np.uint8) != 32, [False]))
    word_edges = np.flatnonzero(solid[1:] != solid[:-1]).reshape(-1, 2)
    points = np.concatenate(([0], np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)))
    spans = [
        {"start": int(points[word_edges[a, 0]]), "end": int(points[word_edges[b - 1, 1]])}
        for a, b in turns.reshape(-1, 2)
    ]
    items = sorted(set().union(*(ids for _, (_, ids) in matches)))
    return {"n_words": len(words), "n_hit": int(hit.sum()), "items": items, "spans": spans}


def benchmark_matches(text: Column, benchmark: DataFrame, key: str = "item_id", passage: str = "text") -> Column:
    """For a text column: ``n_words``, ``n_hit`` (words inside benchmark windows),
    ``items`` (ids found, as sorted strings) and ``spans`` (code-point offsets of the
    hit passages in the original text). Null and empty texts have no words; items
    without text match nothing, and an item without an id is named ''."""
    rows = benchmark.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("k"), F.col(passage).alias("t"))
    rows = rows.where("t is not null")
    size = rows.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"benchmark has {size} bytes; pass it in parts of at most {MAX_BENCHMARK_BYTES}")
    items = tuple(sorted((r.k, r.t.encode()) for r in rows.collect()))
    shared = benchmark.sparkSession.sparkContext.broadcast(items)

    @F.arrow_udf(MATCHES_DDL)
    def matches(texts: pa.Array) -> pa.Array:
        automaton = passage_automaton(shared.value)
        return pa.array([scan(t, automaton) for t in text_bytes(texts)], MATCHES)

    return matches(text)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` without any benchmark window, with all their columns."""
    return docs.where(benchmark_matches(F.col(text), benchmark)["n_hit"] == 0)
