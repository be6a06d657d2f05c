"""Reversible removal of lines that documents share.

A store grows by deliveries. Each delivery appends one reference row per document
and line key, the exact tables, and hands the keys to sharded cuckoo filters. A
filter answers whether an earlier delivery may hold a key. Only such keys, and
those that a delivery itself repeats, are ever looked up in the exact tables; most
lines are unique and never are. Removing documents appends counter-rows, so a line
that loses its other holders comes back.

A key is a line without outer white space and with A-Z lower-cased. Keys of fewer
than ``MIN_CHARS`` code points are never removed.

Folders of a store, per delivery: ``references`` (key, doc_id, change) and
``filters`` (shard, and either a key to look up exactly or the shard's filter).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tierwise.llm.common import stored, text_bytes
from tierwise.llm.cuckoo import CuckooFilter

MIN_CHARS = 10
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
REFERENCES = "key binary, doc_id long, change int"
FILTERS = "shard int, key binary, filter binary"


def line_keys(text: bytes) -> list[bytes | None]:
    """A digest of each line's key; None for keys that are too short."""
    keys: list[bytes | None] = []
    for line in text.split(b"\n"):
        key = line.strip().translate(LOWER)
        long_enough = len(key) >= MIN_CHARS and (key.isascii() or len(key.decode("utf-8", "replace")) >= MIN_CHARS)
        keys.append(hashlib.blake2b(key, digest_size=16).digest() if long_enough else None)
    return keys


def references(docs: DataFrame, change: int, key: str, text: str) -> DataFrame:
    """One row per document and distinct line key. Rows without an id have none."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for doc_id, body in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), strict=True):
                own = set(line_keys(body)) - {None}
                keys += sorted(own)
                ids += [doc_id] * len(own)
            columns = [pa.array(keys, pa.binary()), pa.array(ids, pa.int64()), pa.array(np.full(len(ids), change, np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "change"])

    named = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    return named.mapInArrow(rows, REFERENCES)


def insert(keys: pa.Table, filters: pa.Table) -> pa.Table:
    """One shard of a delivery: the keys to look up exactly, and the new filter.
    A key that the filter seems to hold is not inserted again."""
    known = CuckooFilter.loaded(next((f for f in filters["filter"].to_pylist() if f), b""))
    digests = keys["key"].combine_chunks()
    raw = np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 2)
    seen = known.contains(raw)
    known.insert(raw[~seen])
    exact = digests.filter(pa.array(seen | keys["repeated"].to_numpy(zero_copy_only=False).astype(bool)))
    return shard_rows(keys["shard"] if keys.num_rows else filters["shard"], exact, known)


def remove(keys: pa.Table, filters: pa.Table) -> pa.Table:
    known = CuckooFilter.loaded(next((f for f in filters["filter"].to_pylist() if f), b""))
    known.remove(np.frombuffer(b"".join(keys["key"].to_pylist()), "<u8").reshape(-1, 2))
    return shard_rows(keys["shard"] if keys.num_rows else filters["shard"], pa.array([], pa.binary()), known)


def shard_rows(shard: pa.ChunkedArray, exact: pa.Array, known: CuckooFilter) -> pa.Table:
    keys = [*exact.to_pylist(), None]
    blobs = [None] * len(exact) + [known.dumped()]
    return pa.table(
        {
            "shard": pa.array([shard[0].as_py()] * len(keys), pa.int32()),
            "key": pa.array(keys, pa.binary()),
            "filter": pa.array(blobs, pa.binary()),
        }
    )


@dataclass
class LineStore:
    """The deliveries in ``folder``. A task handles the keys of one shard. Before a shard
    could hold more than ``shard_keys``, the store doubles its ``shards``."""

    spark: SparkSession
    folder: str
    shards: int = 64
    deliveries: int = 0
    shard_keys: int = 1 << 20

    def table(self, kind: str, schema: str, last: bool = False) -> DataFrame:
        numbers = range(self.deliveries)[-1:] if last else range(self.deliveries)
        paths = [f"{self.folder}/{kind}/{n}" for n in numbers]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _deliver(self, docs: DataFrame, change: int, key: str, text: str) -> None:
        path = f"{self.folder}/references/{self.deliveries}"
        references(docs, change, key, text).write.parquet(path)
        new = self.spark.read.schema(REFERENCES).parquet(path)
        filters = self._filters(new.count())
        keys = new.groupBy("key").agg((F.min("doc_id") != F.max("doc_id")).alias("repeated"))
        if change < 0:
            shared = self.table("filters", FILTERS).where("key is not null").select("key")
            keys = keys.join(shared, "key", "left_anti")
        self._updated(keys, filters, insert if change > 0 else remove).write.parquet(f"{self.folder}/filters/{self.deliveries}")
        self.deliveries += 1

    def _updated(self, keys: DataFrame, filters: DataFrame, change: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
        shard = F.pmod(F.xxhash64("key"), F.lit(self.shards)).cast("int").alias("shard")
        return keys.select(shard, "key", "repeated").groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(change, FILTERS)

    def _filters(self, added: int) -> DataFrame:
        """The filters as the last delivery left them. A store that outgrows its shards
        gets more, and filters made anew from the reference counts."""
        last, shards = self.table("filters", FILTERS, last=True), self.shards
        earlier = self.table("references", REFERENCES)
        rows = added + earlier.count()
        while rows > self.shards * self.shard_keys:
            self.shards *= 2
        if self.deliveries and self.shards > shards:
            live = earlier.groupBy("key").agg(F.sum("change").alias("n")).where("n > 0").withColumn("repeated", F.lit(False))
            last = stored(self._updated(live, last.where("false").select("shard", "filter"), insert), "line-filters")
        return last.where("filter is not null").select("shard", "filter")

    def add(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> None:
        """Count the lines of new documents. An id must not be added twice."""
        self._deliver(docs, 1, key, text)

    def remove(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> None:
        """Take back the lines of documents that were added with the same text."""
        self._deliver(docs, -1, key, text)

    def shared_references(self) -> DataFrame:
        """Live (key, doc_id) rows of the keys that need an exact look. Both join
        sides come from files, so a key with very many documents can be split."""
        shared = self.table("filters", FILTERS).where("key is not null").select("key")
        rows = self.table("references", REFERENCES).join(shared, "key", "left_semi")
        return rows.groupBy("key", "doc_id").agg(F.sum("change").alias("n")).where("n > 0").drop("n")

    def repeated_keys(self) -> DataFrame:
        """Reference counts: keys with two documents or more, how many, and the
        smallest doc_id, which keeps its lines."""
        counts = self.shared_references().groupBy("key").agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("keeper"))
        return counts.where("n_docs > 1")


KEPT = StructType(
    [StructField("text", StringType()), StructField("n_lines", LongType()), StructField("n_dropped", LongType())]
)


@F.arrow_udf(KEPT)
def without_lines(text: pa.Array, dropped: pa.Array) -> pa.Array:
    """The text without the lines whose keys are listed."""
    rows = []
    for body, keys in zip(text_bytes(text), dropped.to_pylist(), strict=True):
        lines = body.split(b"\n")
        gone = set(keys or ())
        kept = [line for line, key in zip(lines, line_keys(body), strict=True) if key not in gone] if gone else lines
        rows.append((b"\n".join(kept), len(lines), len(lines) - len(kept)))
    texts, n_lines, n_dropped = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.StructArray.from_arrays(
        [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
        ["text", "n_lines", "n_dropped"],
    )


def drop_shared_lines(docs: DataFrame, store: LineStore, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs``, which the store must hold, as (doc_id, text, n_lines, n_dropped)
    after every repeated line went from all documents but its keeper. A null or
    empty text is one empty line; documents without an id keep all lines."""
    repeated = stored(store.repeated_keys(), "repeated-lines")
    spare = stored(store.shared_references(), "shared-lines").join(repeated, "key").where("doc_id != keeper")
    drops = spare.groupBy("doc_id").agg(F.collect_list("key").alias("keys")).withColumnRenamed("doc_id", "id")
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = rows.join(drops, F.col("doc_id") == F.col("id"), "left")
    return rows.select("doc_id", without_lines("text", "keys").alias("kept")).select("doc_id", "kept.*")
