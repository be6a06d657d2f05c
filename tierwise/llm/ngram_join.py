"""Groups of texts whose word n-gram sets are similar (Jaccard), by MinHash banding.

Texts with equal sets form one node. Nodes that share the hash of a band of MinHash
values are candidates. In each such bucket all nodes are compared with one of them,
the hub, so that a group of n near copies costs n comparisons and not n squared. Only
where a bucket still holds nodes of different groups are those compared with all its
nodes, in blocks; a task gives out no more links than it takes to join the groups. Every
link is verified on the full n-gram sets.

That finds the groups, not all links inside them. To count these, every two nodes of a
group are compared, in blocks, and only the counts leave a task.
"""

from __future__ import annotations

import hashlib
import math
import operator
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from tierwise.llm.common import stored, text_bytes

WORDS = 5
#: A band matches with at least this chance at the threshold; that sets its rows.
BAND_CHANCE = 0.25
MOST_ROWS = 32
#: N-grams in a block of texts that are compared in one task.
BLOCK = 1 << 16
#: Bytes of an n-gram's hash. Sets travel between tasks, and their hashes do not compress.
#: Two texts of a thousand words share a hash by chance once in 10**8 pairs.
HASH_BYTES = 6
_MIX = np.uint64(0x9E3779B97F4A7C15)
_DRAW = np.random.default_rng(5)
_BYTE = _DRAW.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = _DRAW.integers(1, 2**63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x5851F42D4C957F2D


def banding(threshold: float, recall: float) -> tuple[int, int]:
    """How many bands of how many MinHash values find a pair at the threshold with this
    probability. More rows make a band stricter, so they are as many as BAND_CHANCE allows."""
    rows = MOST_ROWS if threshold >= 1 else min(MOST_ROWS, max(1, int(math.log(BAND_CHANCE) / math.log(threshold))))
    chance = min(threshold**rows, 1 - 1e-9)
    return math.ceil(math.log(1 - recall) / math.log(1 - chance)), rows


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base, and of its inverse, modulo 2**64."""
    with np.errstate(over="ignore"):
        up = np.full(size, _BASE, np.uint64)
        down = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
        up[0] = down[0] = 1
        return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def ngrams(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of WORDS words. A shorter text is one
    run; a text without words has none."""
    data = np.frombuffer(text, np.uint8)
    solid = np.concatenate(([False], ~_SPACE[data], [False]))
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = powers(1 << max(20, int(len(data) + 1).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * up[: len(data)], dtype=np.uint64)))
    words = mixed((sums[ends] - sums[starts]) * down[starts])
    size = min(WORDS, len(words))
    n = len(words) - size + 1
    runs = words[:n] * _PLACE[0]
    for k in range(1, size):
        runs = runs + words[k : k + n] * _PLACE[k]
    return np.unique(mixed(runs) >> np.uint64(64 - 8 * HASH_BYTES))


@lru_cache(maxsize=1)
def multipliers(count: int) -> np.ndarray:
    return np.random.default_rng(11).integers(0, 2**63, (count, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band of MinHash values."""
    factors = multipliers(bands * rows)
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(grams), 1024):
        least = np.minimum(least, (factors * grams[None, at : at + 1024]).min(1))
    values = mixed(least).reshape(bands, rows)
    return mixed((values * factors[:rows, 0]).sum(1, dtype=np.uint64)).view(np.int64)


def signed(docs: DataFrame, bands: int, band_rows: int) -> DataFrame:
    """Per document its n-gram set's key and band hashes; null without words."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, hashes = [], []
            for text in text_bytes(batch.column(1)):
                grams = ngrams(text)
                keys.append(hashlib.blake2b(grams, digest_size=16).digest() if len(grams) else None)
                hashes.append(signature(grams, bands, band_rows) if len(grams) else None)
            columns = [pa.array(keys, pa.binary()), pa.array(hashes, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "grams_key", "bands"])

    return docs.mapInArrow(rows, "id long, grams_key binary, bands array<long>")


def packed(grams: np.ndarray) -> bytes:
    return grams.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    grams = np.zeros((len(data) // HASH_BYTES, 8), np.uint8)
    grams[:, :HASH_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, HASH_BYTES)
    return grams.view("<u8").ravel()


@F.arrow_udf(BinaryType())
def packed_ngrams(text: pa.Array) -> pa.Array:
    return pa.array([packed(ngrams(t)) for t in text_bytes(text)], pa.binary())


@F.arrow_udf(DoubleType())
def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
    """Similarity of two packed n-gram sets."""
    out = []
    for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True):
        a, b = unpacked(a), unpacked(b)
        both = np.sort(np.concatenate((a, b)))
        shared = int(np.count_nonzero(both[1:] == both[:-1]))
        out.append(shared / (len(both) - shared))
    return pa.array(out, pa.float64())


def verified(pairs: DataFrame, grams: DataFrame, threshold: float) -> DataFrame:
    """The (a, b) pairs whose full n-gram sets are similar enough. The pairs are stored
    first: where they are few, Spark then sends them to the sets and not the sets over the
    network."""
    pairs = stored(pairs, "pairs")
    left = grams.select(F.col("node").alias("a"), F.col("grams").alias("left"))
    right = grams.select(F.col("node").alias("b"), F.col("grams").alias("right"))
    both = pairs.join(left, "a").join(right, "b")
    alike = both.select("a", "b", jaccard("left", "right").alias("similarity")).where(F.col("similarity") >= threshold)
    return stored(alike, "links")


def settled(edges: DataFrame) -> bool:
    """Whether every node has one edge down, to a node that has none itself."""
    ends = edges.selectExpr("u as node", "1 as down", "0 as up").union(edges.selectExpr("v", "0", "1"))
    counts = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return counts.where("down > 1 or (down = 1 and up = 1)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots: the smallest node of each
    connected group. Alternates the large-star and small-star steps, which halve the
    depth of a group, until every node points at its root. All rows of a step lie in
    files, so that a node with very many links can be split."""

    def star(rows: DataFrame, larger: bool) -> DataFrame:
        least = stored(rows.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m")).withColumnRenamed("u", "w"), "least")
        moved = rows.join(least, F.col("u") == F.col("w"))
        moved = moved.where("v > u" if larger else "true").select(F.col("v").alias("u"), F.col("m").alias("v"))
        own = least.select(F.col("w").alias("u"), F.col("m").alias("v"))
        return (moved if larger else moved.union(own)).where("u != v").distinct()

    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    while not settled(edges):
        both = edges.union(edges.select("v", "u"))
        edges = stored(star(stored(star(both, True), "edges"), False), "edges")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def similar_texts(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (the smallest id of its group)
    and ``n_links``, the number of different texts that are similar to its own.

    Texts that are similar at ``threshold`` or more get the same class: directly, or
    through others. Documents with equal n-gram sets share class and links without
    being compared. A text without words is a class of its own, and so is every row
    without an id. An empty table gives no rows.
    """
    members, groups, grams = grouped(docs, threshold, recall, key, text)
    counts = link_counts(groups, grams, threshold).withColumnRenamed("node", "c")
    linked = members.join(counts, F.col("node") == F.col("c"), "left")
    return linked.select(F.col("id").alias("doc_id"), "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))


def grouped(docs: DataFrame, threshold: float, recall: float, key: str, text: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All rows as (id, node, class_id), the (node, root) rows of linked nodes without
    the roots, and the n-gram sets of all nodes that may have links."""
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    marked = stored(signed(texts, *banding(threshold, recall)), "signatures")
    known = marked.where("grams_key is not null and id is not null")
    copies = known.groupBy("grams_key").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = stored(copies.select(F.col("grams_key").alias("k"), "first"), "copies")
    members = known.join(copies, F.col("grams_key") == F.col("k"), "left")
    members = members.select("id", F.coalesce("first", "id").alias("node"), "bands")
    rows = members.where("id = node").select("node", F.posexplode("bands").alias("band", "hash"))
    hubs = rows.groupBy("band", "hash").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub != last")
    hubs = stored(hubs.select(F.col("band").alias("n"), F.col("hash").alias("h"), "hub"), "buckets")
    shared = stored(rows.join(hubs, (F.col("band") == F.col("n")) & (F.col("hash") == F.col("h"))).drop("n", "h"), "bucket-rows")

    # Stored, so that Spark knows their size and moves whole texts only if it must.
    nodes = stored(shared.select("node").distinct(), "nodes")
    grams = texts.join(nodes, F.col("id") == F.col("node")).select("node", packed_ngrams("text").alias("grams"))
    grams = stored(grams, "ngram-sets")

    pairs = shared.where("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    groups = components(verified(pairs, grams, threshold))
    for further in (other_hub_links, bucket_links):
        more = further(open_rows(shared, groups), grams, threshold)
        groups = components(groups.select(F.col("root").alias("a"), F.col("node").alias("b")).union(more.select("a", "b")))

    roots = groups.withColumnRenamed("node", "g")
    named = members.select("id", "node").join(roots, F.col("node") == F.col("g"), "left")
    named = named.select("id", "node", F.coalesce("root", "node").alias("class_id"))
    alone = marked.where("grams_key is null or id is null").select("id", F.lit(None).cast("long").alias("node"), F.col("id").alias("class_id"))
    return named.union(alone), groups, grams


class NgramSets:
    """Packed n-gram sets, none of them empty, for comparing one with many."""

    def __init__(self, rows: pa.ChunkedArray):
        sets = [unpacked(g) for g in rows.to_pylist()]
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        self.held = np.zeros(len(self.codes), np.int32)

    def similarity(self, n: int, first: int = 0) -> np.ndarray:
        """Jaccard similarity of set ``n`` with each set from ``first`` on."""
        own = self.codes[self.starts[n] : self.starts[n] + self.sizes[n]]
        self.held[own] = 1
        both = np.add.reduceat(self.held[self.codes[self.starts[first] :]], self.starts[first:] - self.starts[first])
        self.held[own] = 0
        return both / (self.sizes[n] + self.sizes[first:] - both)


def in_blocks(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` (node, grams and others) of equal keys dealt into blocks of about BLOCK
    n-grams. Every row comes once per block of its group, with ``i`` and ``j``, the two
    blocks to compare, and its own ``block``."""
    sizes = rows.groupBy(*keys).agg(F.ceil(F.sum(F.length("grams")) / (HASH_BYTES * BLOCK)).alias("blocks"))
    sizes = stored(sizes.select(*(F.col(k).alias(f"of_{k}") for k in keys), "blocks"), "block-counts")
    own = reduce(operator.and_, (F.col(k) == F.col(f"of_{k}") for k in keys))
    dealt = rows.join(sizes, own).drop(*(f"of_{k}" for k in keys)).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}).drop("other", "blocks")


def link_counts(groups: DataFrame, grams: DataFrame, threshold: float) -> DataFrame:
    """(node, n_links): with how many nodes of its group a node is similar."""
    nodes = groups.union(groups.select("root", "root").distinct()).withColumnRenamed("node", "g")
    sizes = nodes.groupBy(F.col("root").alias("r")).agg(F.count("*").alias("n"))
    sized = stored(nodes.join(sizes, F.col("root") == F.col("r")).drop("r"), "group-nodes")
    # Two nodes are a group only if they are linked.
    pairs = sized.where("n = 2").select(F.col("g").alias("node"), F.lit(1).cast("long").alias("n_links"))
    rows = grams.join(sized.where("n > 2"), F.col("node") == F.col("g")).select("root", "node", "grams")
    counted = in_blocks(rows, "root").groupBy("root", "i", "j").applyInArrow(lambda t: links_within(t, threshold), "node long, n_links long")
    return pairs.union(counted.groupBy("node").agg(F.sum("n_links").alias("n_links")))


def links_within(rows: pa.Table, threshold: float) -> pa.Table:
    """Links of each node to the other block ``j``, or inside the block if it is ``i``
    itself. A block may be empty."""
    rows = rows.sort_by("block")
    sets = NgramSets(rows.column("grams"))
    apart = rows.column("i")[0] != rows.column("j")[0]
    second = int(np.count_nonzero(rows.column("block").to_numpy() == rows.column("i")[0].as_py()))
    links = np.zeros(len(sets.sizes), np.int64)
    for n in range(second):
        after = second if apart else n + 1
        if after == len(links):
            break
        alike = sets.similarity(n, after) >= threshold
        links[n] += np.count_nonzero(alike)
        links[after:] += alike
    return pa.table({"node": rows.column("node"), "n_links": links})


def bucket_links(rows: DataFrame, grams: DataFrame, threshold: float) -> DataFrame:
    """Links between different groups of a bucket, as many as join them: each node outside
    the bucket's largest group is compared with all its nodes."""
    sets = grams.select(F.col("node").alias("g"), "grams")
    held = rows.select("band", "hash", "node", "root", "main").join(sets, F.col("node") == F.col("g")).drop("g")
    blocks = in_blocks(held, "band", "hash").groupBy("band", "hash", "i", "j")
    return stored(blocks.applyInArrow(lambda t: joining_links(t, threshold), "a long, b long").distinct(), "links")


def joining_links(rows: pa.Table, threshold: float) -> pa.Table:
    """The links of one pair of blocks that join groups which no link before them did."""
    sets = NgramSets(rows.column("grams"))
    nodes, roots, block = (rows.column(name).to_numpy() for name in ("node", "root", "block"))
    apart, groups, links = rows.column("i")[0] != rows.column("j")[0], roots.copy(), []
    for n in np.flatnonzero(roots != rows.column("main").to_numpy()):
        others = (groups != groups[n]) & ((block != block[n]) | (not apart))
        if others.any():
            alike = np.flatnonzero(others & (sets.similarity(n) >= threshold))
            joined, first = np.unique(groups[alike], return_index=True)
            links += [(nodes[n], nodes[m]) for m in alike[first]]
            groups[np.isin(groups, joined)] = groups[n]
    ends = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": ends.min(1, initial=np.iinfo(np.int64).max), "b": ends.max(1, initial=np.iinfo(np.int64).min)})


def open_rows(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows of the buckets that still hold nodes of different groups."""
    named = shared.join(groups.withColumnRenamed("node", "g"), F.col("node") == F.col("g"), "left")
    named = named.select("band", "hash", "node", "hub", F.coalesce("root", "node").alias("root"))
    held = named.groupBy("band", "hash", "root").agg(
        F.count("*").alias("size"), F.min(F.struct(F.xxhash64("node", "band"), "node")).alias("drawn")
    )
    open_ = held.groupBy("band", "hash").agg(
        F.count("*").alias("roots"), F.min("drawn")["node"].alias("other"), F.max_by("root", F.struct("size", "root")).alias("main")
    )
    open_ = stored(open_.where("roots > 1").select(F.col("band").alias("n"), F.col("hash").alias("h"), "other", "main"), "open-buckets")
    return stored(named.join(open_, (F.col("band") == F.col("n")) & (F.col("hash") == F.col("h"))).drop("n", "h"), "open-rows")


def other_hub_links(rows: DataFrame, grams: DataFrame, threshold: float) -> DataFrame:
    """Links of every node to a second hub, which differs from bucket to bucket, so that
    one node has several chances to join a large group."""
    pair = F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")
    return verified(rows.where("node != other and node != hub and other != hub").select(*pair).distinct(), grams, threshold)


def one_of_each(docs: DataFrame, threshold: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without those that are similar to one with a smaller id, with all
    columns. Of repeated rows all stay or all go; rows without an id stay."""
    members, _, _ = grouped(docs, threshold, 0.999, key, text)
    spare = members.where("id != class_id").select(F.col("id").alias("spare"))
    return docs.join(spare, docs[key] == spare["spare"], "left_anti")
