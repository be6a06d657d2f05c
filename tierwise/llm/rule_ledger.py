"""Quality rules kept as a ledger of failure bits.

Every text is measured once and every rule is evaluated once. The ledger stores
the measurements and one bit per failed rule, so a new policy version, or the
question what a policy would keep without one of its rules, only needs bitwise
operations on the ledger and never reads a text again.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tierwise.llm.common import text_bytes

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_exclaims")
_ODD = np.random.default_rng(8).integers(1, 2**63, REPEAT_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def repeated_words(words: Sequence[bytes], size: int = REPEAT_WORDS) -> int:
    """Words inside a window of ``size`` words that occurs twice or more, its
    first occurrence included. Windows are compared by 64-bit hashes."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = codes[:n] * _ODD[0]
    for k in range(1, size):
        windows += codes[k : k + n] * _ODD[k]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    before = np.concatenate(([0], np.cumsum(np.isin(windows, twice))))
    at = np.arange(len(words))
    return int(np.count_nonzero(before[np.minimum(at, n - 1) + 1] > before[np.maximum(at - size + 1, 0)]))


def measure(text: bytes) -> tuple[int, ...]:
    """The MEASURES of one text, in their order."""
    words = text.split()
    solid = text.translate(None, SPACES)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(solid.decode("utf-8", "replace")),
        len(solid) - len(solid.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        solid.count(b"!"),
    )


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def text_measures(text: pa.Array) -> pa.Array:
    rows = np.array([measure(t) for t in text_bytes(text)], np.int64).reshape(-1, len(MEASURES))
    return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], list(MEASURES))


@dataclass(frozen=True)
class Rule:
    """One rule: a name, its fixed bit, and when a text fails it, as a condition
    on the struct of its measures."""

    name: str
    bit: int
    fails: Callable[[Column], Column]


RULES = (
    Rule("too_short", 0, lambda m: m["n_words"] < 20),
    Rule("repeats_itself", 1, lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]),
    Rule("symbol_noise", 2, lambda m: 10 * m["n_symbols"] > 3 * m["n_words"]),
    Rule("repeated_lines", 3, lambda m: (m["n_lines"] >= 4) & (2 * m["n_dup_lines"] > m["n_lines"])),
    Rule("shouting", 4, lambda m: 5 * m["n_exclaims"] > m["n_words"]),
    Rule("glued_words", 5, lambda m: m["word_chars"] > 40 * m["n_words"]),
)

#: Names of the rules that reject a text, by policy version.
POLICIES: Mapping[str, tuple[str, ...]] = {
    "v1": ("too_short", "repeats_itself"),
    "v2": ("too_short", "repeats_itself", "symbol_noise", "repeated_lines", "shouting", "glued_words"),
}


def policy_mask(policy: str) -> int:
    """The bits of a policy version's rules."""
    return sum(1 << rule.bit for rule in RULES if rule.name in POLICIES[policy])


def failure_bits(measures: Column) -> Column:
    """A long with the bit of every rule that the measures fail."""
    bits = F.lit(0).cast("long")
    for rule in RULES:
        bits = bits.bitwiseOR(F.when(rule.fails(measures), 1 << rule.bit).otherwise(0).cast("long"))
    return bits


def rule_ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key, the MEASURES and ``failed``, the bits
    of the failed rules. A null or empty text has no words and fails "too_short";
    other columns of ``docs`` are left out, so their names cannot clash."""
    measured = docs.select(F.col(key).alias(key), text_measures(F.col(text)).alias("m"))
    return measured.select(key, "m.*").withColumn("failed", failure_bits(F.struct(*MEASURES)))


def passes(policy: str, failed: Column | None = None) -> Column:
    """Whether a ledger row passes a policy version."""
    failed = F.col("failed") if failed is None else failed
    return failed.bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy version: ``n_failed``, the texts that fail it, and
    ``n_only``, those that would pass without it. An empty ledger gives zeros."""
    hit = F.col("failed").bitwiseAND(F.lit(policy_mask(policy)))
    rules = [rule for rule in RULES if rule.name in POLICIES[policy]]
    counts = ledger.agg(
        *(F.count_if(hit.bitwiseAND(F.lit(1 << r.bit)) != 0).alias(f"failed_{r.bit}") for r in rules),
        *(F.count_if(hit == (1 << r.bit)).alias(f"only_{r.bit}") for r in rules),
    )
    row = "struct('{0}' as rule, failed_{1} as n_failed, only_{1} as n_only)"
    return counts.selectExpr(f"inline(array({', '.join(row.format(r.name, r.bit) for r in rules)}))")


def keep_passing(docs: DataFrame, policy: str, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass a policy version, with all their columns."""
    return docs.where(passes(policy, failure_bits(text_measures(F.col(text)))))
