"""Hard negatives by exact threshold joins over an inverted index.

For every anchor the nearest rows of its own label are its positives. Its hard
negatives are rows of other labels whose score lies in a window below each positive's.
Both are searches for the best rows of a score window, and both are threshold joins:
with a threshold t, every row that scores t or more is found. Thresholds start high and
are lowered until every window is full or was searched to its end.

In a task, the index holds a block of rows by groups of dimensions, weak groups first.
What a row has in its first groups is left out of the index as long as its norm there
is too small to reach the threshold alone. Partial scores are summed up from the lists,
strong groups first; pairs whose partial score and remaining norms stay below the
threshold are dropped, and only the others are scored in full, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwise.llm.common import stored
from tierwise.llm.whitening import is_finite, matrix, on_grid

#: Most rows of a block, anchors compared with it at once, and dimensions of a group.
BLOCK_ROWS = 1 << 17
ANCHORS = 64
GROUP = 8
#: Pairs that are scored in full at once.
PAIRS = 1 << 16
#: Norms are rounded up by this much, so that rounding never drops a pair.
SLACK = 1 + 1e-9
#: Thresholds of the search for positives, as parts of the anchor's squared norm, and
#: of that for negatives, as parts of the lowest window's upper end. The last threshold
#: is always the windows' lower end.
POSITIVE_STEPS = (0.4, 0.28, 0.18, 0.1)
NEGATIVE_STEPS = (0.85, 0.6, 0.42)
NO_LIMIT = (1 << 62) - 1
WINDOWS = "array<struct<no:int,low:long,high:long>>"


def prefix_norms(rows: np.ndarray) -> np.ndarray:
    """Norms of each row's first 0, 1, 2, ... groups of dimensions, one line per count."""
    squares = np.add.reduceat(rows * rows, np.arange(0, rows.shape[1], GROUP), axis=1)
    return np.vstack((np.zeros(len(rows)), np.sqrt(np.cumsum(squares, 1)).T * SLACK))


class BlockIndex:
    """The rows of one block, and the inverted lists for the thresholds at hand."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.order = np.argsort((vectors * vectors).sum(0), kind="stable")
        self.ids, self.labels, self.vectors = ids, labels, vectors[:, self.order]
        self.norms = prefix_norms(self.vectors)
        self.ratio = np.inf

    def lower(self, ratio: float) -> None:
        """Index all that rows need to reach ``ratio`` times an anchor's norm. Rows are
        put in the order of their omitted groups, so each list is one piece: that of
        group g has the rows that omit at most g groups."""
        self.ratio = ratio
        omitted = (self.norms[1:] < ratio).sum(0)
        self.rows = np.argsort(omitted, kind="stable")
        self.ends = np.searchsorted(omitted[self.rows], np.arange(len(self.norms)), side="right")
        sorted_rows = self.vectors[self.rows]
        self.lists = [
            np.ascontiguousarray(sorted_rows[:end, g * GROUP : (g + 1) * GROUP].T) for g, end in enumerate(self.ends[:-1])
        ]
        self.sorted_norms = self.norms[:, self.rows]

    def candidates(self, anchors: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (anchor, row) that may score the anchor's level or more."""
        norms = prefix_norms(anchors)
        ratio = float((levels / np.maximum(norms[-1], 1e-300)).min())
        if ratio < self.ratio:
            self.lower(0.95 * ratio)
        partial = np.zeros((len(anchors), self.ends[-2]))
        alive = np.zeros(partial.shape, bool)
        for g in reversed(range(len(self.lists))):
            partial[:, : self.ends[g]] += anchors[:, g * GROUP : (g + 1) * GROUP] @ self.lists[g]
            if 2 * g > len(self.lists):
                continue
            # A row still lacks the groups before g, or all that it omits if those are more.
            edges = [0, *self.ends[g:-1]]
            for lacks, (a, b) in enumerate(pairwise(edges), start=g):
                rest = norms[lacks][:, None] * self.sorted_norms[lacks, a:b]
                alive[:, a:b] = partial[:, a:b] + rest >= levels[:, None]
            if 32 * np.count_nonzero(alive) < alive.size:
                break
        pairs = np.nonzero(alive)
        return pairs[0], self.rows[pairs[1]]

    def best(self, batch: pa.RecordBatch, count: int, same_label: bool) -> pa.RecordBatch:
        """Of each anchor's windows the first ``count`` rows that reach its level."""
        ids, labels, levels = (batch.column(name).to_numpy() for name in ("id", "label", "level"))
        anchors = matrix(batch.column("x"), "float64")[:, self.order]
        a, r = self.candidates(anchors, levels)
        fits = ((labels[a] == self.labels[r]) == same_label) & (ids[a] != self.ids[r])
        a, r = a[fits], r[fits]
        scores = np.zeros(len(a), np.int64)
        for start in range(0, len(a), PAIRS):
            part = slice(start, start + PAIRS)
            scores[part] = (anchors[a[part]].astype(np.int64) * self.vectors[r[part]].astype(np.int64)).sum(1)
        order = np.lexsort((self.ids[r], -scores, a))
        order = order[scores[order] >= levels[a[order]]]
        a, found, scores = a[order], self.ids[r[order]], scores[order]
        windows = batch.column("windows").to_pylist()
        out = []
        for k in range(max(map(len, windows))):
            own = [w[k] if k < len(w) else {"no": 0, "low": 1, "high": 0} for w in windows]
            low, high, no = (np.array([w[name] for w in own]) for name in ("low", "high", "no"))
            inside = np.flatnonzero((scores >= low[a]) & (scores <= high[a]))
            place = np.arange(len(inside)) - np.searchsorted(a[inside], a[inside])
            inside = inside[place < count]
            out.append((ids[a[inside]], no[a[inside]].astype(np.int32), found[inside], scores[inside]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["anchor_id", "no", "id", "score"])


def threshold_join(rows: DataFrame, anchors: DataFrame, blocks: int, count: int, same_label: bool) -> DataFrame:
    """Per anchor and window, the first ``count`` rows of every block that score the
    anchor's level or more. Each row goes to one block, each anchor to all of them."""
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    data = rows.select(block.alias("block"), "id", "label", "x", F.lit(None).cast("double").alias("ratio"), F.lit(0).cast("long").alias("level"), F.array().cast(WINDOWS).alias("windows"))
    norm = F.sqrt(F.aggregate("x", F.lit(0.0), lambda total, v: total + v.cast("double") * v))
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "id", "label", "x", (F.col("level") / F.greatest(norm, F.lit(1.0))).alias("ratio"), "level", "windows")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, index = None, [], None
        for batch in batches:
            keys = batch.column("block").to_numpy() * 2 + batch.column("ratio").is_valid().to_numpy(zero_copy_only=False)
            for a, b in pairwise([0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]):
                if a == b:
                    continue
                part, (block, asks) = batch.slice(a, b - a), divmod(int(keys[a]), 2)
                if block != current:
                    current, parts, index = block, [], None
                if not asks:
                    parts.append(part)
                elif parts or index:
                    if parts:
                        columns = [[p.column(name) for p in parts] for name in ("id", "label", "x")]
                        ids, labels = (np.concatenate([c.to_numpy() for c in column]) for column in columns[:2])
                        index, parts = BlockIndex(ids, labels, np.concatenate([matrix(c, "float64") for c in columns[2]])), []
                    for start in range(0, part.num_rows, ANCHORS):
                        yield index.best(part.slice(start, ANCHORS), count, same_label)

    # In a block, rows come first, then anchors by falling threshold.
    both = data.unionByName(asked).repartition(blocks, "block").sortWithinPartitions("block", F.col("ratio").desc_nulls_first())
    return both.mapInArrow(search, "anchor_id long, no int, id long, score long")


def fill_windows(rows: DataFrame, anchors: DataFrame, levels: Sequence[float], count: int, same_label: bool) -> DataFrame:
    """The first ``count`` rows of every window (all, if fewer), with their ``rank``.

    ``anchors`` holds id, label, x, windows and ``top``. Thresholds are the ``levels``
    times ``top``, then the lowest end of the anchor's windows, which ends every search."""
    spark = rows.sparkSession
    blocks = max(-(-rows.count() // BLOCK_ROWS), spark.sparkContext.defaultParallelism)
    lowest = F.array_min(F.transform("windows", lambda w: w["low"]))
    order = Window.partitionBy("anchor_id", "no").orderBy(F.col("score").desc(), "id")
    waiting, done = anchors, []
    for part in [*levels, 0.0]:
        level = F.greatest(lowest, F.floor(F.col("top") * F.lit(part)))
        found = threshold_join(rows, waiting.withColumn("level", level), blocks, count, same_label)
        found = stored(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count), "window-rows")
        full = found.where(F.col("rank") == count).groupBy(F.col("anchor_id").alias("full_id")).agg(F.count("*").alias("n_full"))
        state = waiting.join(full, F.col("id") == F.col("full_id"), "left")
        ended = (F.coalesce("n_full", F.lit(0)) == F.size("windows")) | (level == lowest)
        state = stored(state.select(*anchors.columns, ended.alias("ended")), "window-anchors")
        done.append(found.join(state.where("ended").select(F.col("id").alias("anchor_id")), "anchor_id", "left_semi"))
        waiting = state.where(~F.col("ended")).drop("ended")
        if waiting.isEmpty():
            break
    return reduce(DataFrame.unionByName, done)


def hard_negatives(
    rows: DataFrame, is_anchor: F.Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256,
    key: str = "vec_id", label: str = "label", vector: str = "embedding",
) -> DataFrame:
    """Hard negatives for the rows that ``is_anchor`` picks, against all rows.

    Scores are inner products of the vectors on a grid of 1 / ``scale``. Higher scores
    come first, ties by smaller key. Positives are an anchor's first ``positives`` other
    rows of its label; the negatives of each are the first ``negatives`` rows of other
    labels that score ``low`` to ``high`` percent of what the positive does. Returns
    anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Rows without a key or label, without a vector, or with an entry that is null or not
    finite take no part, nor do vectors of another length than the longest. A positive
    with a score below 0 has no such window. Rows that repeat a key count as the same
    row for its anchor. An empty table gives no rows. Scores must fit 64 bits.
    """
    good = F.col(key).isNotNull() & F.col(label).isNotNull() & is_finite(F.col(vector))
    grid = rows.where(good).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), on_grid(F.col(vector), scale).alias("x"), F.coalesce(is_anchor, F.lit(False)).alias("asks")
    )
    grid = stored(grid, "grid-vectors")
    grid = grid.where(F.size("x") == F.lit(grid.agg(F.max(F.size("x"))).first()[0]))
    data, anchors = grid.drop("asks"), grid.where("asks").drop("asks").dropDuplicates(["id"])
    square = F.aggregate("x", F.lit(0.0), lambda total, v: total + v.cast("double") * v)
    window = lambda no, low, high: F.struct(no.cast("int").alias("no"), low.cast("long").alias("low"), high.cast("long").alias("high"))
    every = F.array(window(F.lit(0), F.lit(0), F.lit(NO_LIMIT)))
    near = fill_windows(data, anchors.select("id", "label", "x", every.alias("windows"), square.alias("top")), POSITIVE_STEPS, positives, same_label=True)
    near = stored(near.select("anchor_id", F.col("rank").alias("no"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    ends = window(F.col("no"), F.expr(f"({low} * positive_score + 99) div 100"), F.expr(f"{high} * positive_score div 100"))
    windows = near.groupBy("anchor_id").agg(F.collect_list(ends).alias("windows"))
    asked = anchors.join(windows, F.col("id") == F.col("anchor_id")).select(
        "id", "label", "x", "windows", F.array_min(F.transform("windows", lambda w: w["high"])).cast("double").alias("top")
    )
    far = fill_windows(data, asked, NEGATIVE_STEPS, negatives, same_label=False)
    return far.join(near, ["anchor_id", "no"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
