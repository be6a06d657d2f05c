"""A convolutional text classifier for toxicity, trained on every labelled text.

A word is the sum of two hashed embeddings, its own and that of its first letters,
so that unseen forms of a known word still count. Filters of several widths slide
over the words, and max pooling keeps each filter's strongest hit wherever it lies
in the text. Thresholds are calibrated by language; scores never see the language.

Each task trains a copy of the model on its own share of the texts. After every pass the
copies are averaged, and the next pass starts from there. So only models leave a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from tierwise.llm.common import stored, text_bytes
from tierwise.llm.decontamination import NORMAL

BUCKETS = 1 << 16
STEM = 5
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
#: Buckets that fewer training texts use say nothing: they share bucket 0.
MIN_TEXTS = 4
EPOCHS = 8
BATCH = 64
#: About how many words are held as vectors at a time.
PORTION = 50_000
MIN_POSITIVES = 20
#: Tasks report their models in units of 2**-32, as whole numbers: their sum does not
#: depend on the order of the tasks.
UNIT = 2.0**32
#: Bits per labelled key, and at most, of the sketch that tells which texts may have a label.
KEY_BITS = 16
MOST_BITS = 1 << 28
#: Calibration counts texts by raw score, in steps of 1 / STEPS.
STEPS = 256


PAD = BUCKETS


def buckets(text: bytes) -> np.ndarray:
    """Two bucket numbers per word, then padding for the widest filter. A text
    without words is one unknown word."""
    words = text.translate(NORMAL).split() or [b""]
    both = np.full((len(words) + WIDTHS[-1] - 1, 2), PAD, np.int32)
    both[: len(words), 0] = np.fromiter(map(crc32, words), np.int64, len(words)) % BUCKETS
    both[: len(words), 1] = np.fromiter((crc32(w[:STEM], 1) for w in words), np.int64, len(words)) % BUCKETS
    return both


def bounds(texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's words begin and end when the texts are joined."""
    ends = np.cumsum([len(t) for t in texts])
    return np.concatenate(([0], ends[:-1])), ends - WIDTHS[-1] + 1


@dataclass(eq=False)
class TextCnn:
    """``known`` maps a bucket to itself, or to PAD, whose embedding is zero.
    ``filters`` holds an array (width, SIZE, FILTERS) per width."""

    known: np.ndarray
    embedding: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float
    scale: float = 1.0
    shift: float = 0.0
    thresholds: dict[str | None, float] = field(default_factory=dict)

    def tables(self) -> np.ndarray:
        """Every filter row's answer to every bucket."""
        return np.concatenate([self.embedding @ row for f in self.filters for row in f], 1)

    def logits(self, texts: Sequence[np.ndarray], tables: np.ndarray) -> np.ndarray:
        starts, ends = bounds(texts)
        ids = self.known[np.concatenate(texts)]
        answers = tables[ids[:, 0]] + tables[ids[:, 1]]
        pooled, column = [], 0
        for width in WIDTHS:
            hits = answers[:, column : column + FILTERS].copy()
            for k in range(1, width):
                hits[:-k] += answers[k:, column + k * FILTERS : column + (k + 1) * FILTERS]
            pooled.append(np.maximum.reduceat(hits, np.stack((starts, ends), 1).ravel(), axis=0)[::2])
            column += width * FILTERS
        return np.maximum(np.concatenate(pooled, 1), 0) @ self.weights + self.bias

    def scores(self, logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * logits + self.shift, -30, 30)))


def bucket_counts(texts: Iterable[np.ndarray], labels: Iterable[float]) -> np.ndarray:
    """In how many texts of label 0, and of label 1, each bucket occurs."""
    counts = np.zeros((2, BUCKETS + 1), np.int64)
    for ids, label in zip(texts, labels, strict=True):
        counts[int(label), np.unique(ids)] += 1
    return counts


def new_model(counts: np.ndarray, totals: np.ndarray, draw: np.random.Generator) -> TextCnn:
    """An untrained model, from the buckets' counts and the number of texts by label. The
    first dimension of a bucket starts as its log odds."""
    known = np.where(counts.sum(0) >= MIN_TEXTS, np.arange(BUCKETS + 1), PAD)
    known[PAD] = PAD
    rates = (counts + 0.5) / (totals[:, None] + 1)
    embedding = draw.normal(0, 0.05, (BUCKETS + 1, SIZE))
    embedding[:, 0] = np.clip(np.log(rates[1] / rates[0]), -3, 3) / 3
    embedding[PAD] = 0
    filters = [draw.normal(0, 0.2, (width, SIZE, FILTERS)) for width in WIDTHS]
    for f in filters:
        f[:, 0, :] = np.abs(f[:, 0, :])
    return TextCnn(known, embedding, filters, draw.uniform(0.1, 0.5, FILTERS * len(WIDTHS)), -2.0)


class Trainer:
    """Stochastic gradient descent with per-parameter steps, whose past squares it keeps."""

    def __init__(self, model: TextCnn):
        self.model = model
        self.parameters = [model.embedding, *model.filters, model.weights]
        self.squares = [np.full_like(p, 1e-3) for p in self.parameters]

    def state(self) -> np.ndarray:
        """All that training changes, as rows of 2 * SIZE numbers; the bias comes last."""
        rows = [np.concatenate([x.reshape(-1, SIZE) for x in part]) for part in (self.parameters, self.squares)]
        return np.concatenate((np.concatenate(rows, 1), np.full((1, 2 * SIZE), self.model.bias)))

    def restore(self, state: np.ndarray) -> None:
        at = 0
        for parameter, square in zip(self.parameters, self.squares, strict=True):
            rows = state[at : at + parameter.size // SIZE]
            parameter[:] = rows[:, :SIZE].reshape(parameter.shape)
            square[:] = rows[:, SIZE:].reshape(parameter.shape)
            at += len(rows)
        self.model.bias = float(state[-1, 0])

    def learn(self, texts: Sequence[np.ndarray], labels: np.ndarray, draw: np.random.Generator) -> None:
        """One pass over the texts, in random order."""
        parts = max(1, len(texts) // BATCH, min(len(texts), sum(map(len, texts)) // PORTION))
        for batch in np.array_split(draw.permutation(len(texts)), parts):
            self.step([texts[i] for i in batch], labels[batch])

    def step(self, texts: Sequence[np.ndarray], labels: np.ndarray) -> None:
        model = self.model
        starts, ends = bounds(texts)
        ids = model.known[np.concatenate(texts)]
        words = model.embedding[ids[:, 0]] + model.embedding[ids[:, 1]]
        best, pooled = [], []
        for f in model.filters:
            hits = words @ f[0]
            for k in range(1, len(f)):
                hits[:-k] += words[k:] @ f[k]
            at = np.stack([a + hits[a:b].argmax(0) for a, b in zip(starts, ends, strict=True)])
            best.append(at)
            pooled.append(np.take_along_axis(hits, at, 0))
        features = np.maximum(np.concatenate(pooled, 1), 0)
        error = 1 / (1 + np.exp(-(features @ model.weights + model.bias))) - labels
        error /= len(texts)
        model.bias -= 2.0 * float(error.sum())
        back = np.outer(error, model.weights) * (features > 0)
        steps, used, moves = [np.zeros_like(f) for f in model.filters], [], []
        for n, (f, at) in enumerate(zip(model.filters, best, strict=True)):
            own = back[:, n * FILTERS : (n + 1) * FILTERS]
            for k in range(len(f)):
                steps[n][k] += np.einsum("tfd,tf->df", words[at + k], own)
                used.append(ids[at + k].reshape(-1, 2))
                moves.append((own[:, :, None] * f[k].T).reshape(-1, SIZE))
        # Few buckets have a part in a batch's strongest hits; only those move.
        rows, places = np.unique(np.concatenate(used), return_inverse=True)
        places, moves, step = places.reshape(-1, 2), np.concatenate(moves), np.zeros((len(rows), SIZE))
        for side in (0, 1):
            np.add.at(step, places[:, side], moves)
        step[rows == PAD] = 0
        self.squares[0][rows] += step**2
        model.embedding[rows] -= 0.05 * step / np.sqrt(self.squares[0][rows])
        for parameter, square, step in zip(self.parameters[1:], self.squares[1:], [*steps, error @ features], strict=True):
            square += step**2
            parameter -= 0.05 * step / np.sqrt(square)


def train(texts: Sequence[np.ndarray], labels: np.ndarray, seed: int = 3) -> TextCnn:
    """Fit a model to texts in memory."""
    draw = np.random.default_rng(seed)
    trainer = Trainer(new_model(bucket_counts(texts, labels), np.bincount(labels.astype(int), minlength=2), draw))
    for _ in range(EPOCHS):
        trainer.learn(texts, labels, draw)
    return trainer.model


def calibrate(
    model: TextCnn, logits: np.ndarray, toxic: np.ndarray, langs: Sequence[str | None], texts: np.ndarray | None = None
) -> None:
    """Turn raw scores into probabilities, and choose each language's threshold: the
    one with the best F1, or 0.5 where a language has few toxic texts. Every raw score
    stands for a number of ``texts`` (default: one), of which so many are ``toxic``."""
    texts = np.ones(len(logits)) if texts is None else texts
    positives, negatives = toxic.sum(), (texts - toxic).sum()
    target = toxic * (positives + 1) / (positives + 2) + (texts - toxic) / (negatives + 2)
    x = np.stack((logits, np.ones(len(logits))), 1)
    fit = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (texts * p - target) + 1e-3 * (fit - [1.0, 0.0])
        fit -= np.linalg.solve((x * (texts * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope).clip(-2, 2)
    model.scale, model.shift = float(max(fit[0], 1e-3)), float(fit[1])
    scores, rows = model.scores(logits), {}
    for n, lang in enumerate(langs):
        rows.setdefault(lang, []).append(n)
    for lang, own in rows.items():
        if toxic[own].sum() >= MIN_POSITIVES:
            order = np.array(own)[np.argsort(-scores[own])]
            f1 = 2 * np.cumsum(toxic[order]) / (np.cumsum(texts[order]) + toxic[own].sum())
            model.thresholds[lang] = float(scores[order][f1.argmax()])


def packed_words(texts: pa.Array) -> pa.Array:
    """The bucket numbers of each text's words, two bytes each."""
    return pa.array([buckets(t)[: 1 - WIDTHS[-1]].astype("<u2").tobytes() for t in text_bytes(texts)], pa.binary())


def key_sketch(keys: DataFrame) -> np.ndarray:
    """A bit for every hash in column ``h``, modulo the number of bits."""
    size = min(MOST_BITS, 1 << max(15, (KEY_BITS * keys.count()).bit_length()))
    bit = F.pmod("h", F.lit(size)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    sketch = np.zeros((size >> 15, 1 << 12), np.uint8)
    for row in parts.toLocalIterator():
        sketch[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return sketch.ravel()


def words_of_labelled(rows: DataFrame, known: DataFrame) -> DataFrame:
    """The words of all texts whose key ``id`` is among the keys ``k`` of ``known``, and of
    the few others that share a bit with one. So only these need to move for a join."""
    shared = rows.sparkSession.sparkContext.broadcast(key_sketch(known.select(F.xxhash64("k").alias("h"))))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("h").to_numpy() & (8 * len(shared.value) - 1)
            some = batch.filter(pa.array((shared.value[place >> 3] >> (place & 7) & 1).astype(bool)))
            columns = [some.column("id"), some.column("lang"), packed_words(some.column("text"))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "lang", "words"])

    kinds = StructType([*rows.select("id", "lang").schema, StructField("words", BinaryType())])
    return rows.select("id", "lang", "text", F.xxhash64("id").alias("h")).mapInArrow(packed, kinds)


def unpacked(words: pa.Array) -> Iterator[np.ndarray]:
    for text in words:
        ids = np.frombuffer(text.as_buffer(), "<u2").reshape(-1, 2)
        yield np.concatenate((ids, np.full((WIDTHS[-1] - 1, 2), PAD)), dtype=np.int32)


def count_buckets(rows: DataFrame) -> np.ndarray:
    """:func:`bucket_counts` over all rows."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS + 1), np.int64)
        for batch in batches:
            counts += bucket_counts(unpacked(batch.column("words")), batch.column("y").to_pylist())
        used = np.flatnonzero(counts.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, *counts[:, used])], ["bucket", "clean", "toxic"])

    found = rows.select("words", "y").mapInArrow(counted, "bucket long, clean long, toxic long")
    found = found.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
    counts = np.zeros((2, BUCKETS + 1), np.int64)
    counts[:, found["bucket"]] = found["clean"], found["toxic"]
    return counts


def train_pass(rows: DataFrame, trainer: Trainer, seed: int) -> None:
    """One pass over all rows. Every task goes on from the trainer's state with its own
    rows; what several tasks changed becomes their mean."""
    shared = rows.sparkSession.sparkContext.broadcast((trainer.model, trainer.state()))
    names = [f"v{n}" for n in range(2 * SIZE)]

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, before = shared.value
        own = Trainer(TextCnn(model.known, model.embedding.copy(), [f.copy() for f in model.filters], model.weights.copy(), model.bias))
        own.restore(before)
        draw = np.random.default_rng(seed)
        for batch in batches:
            if batch.num_rows:
                own.learn(list(unpacked(batch.column("words"))), np.array(batch.column("y").to_pylist(), float), draw)
        after = own.state()
        moved = np.flatnonzero((after != before).any(1))
        values = np.rint(after[moved] * UNIT).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (moved, *values.T)], ["place", *names])

    found = rows.select("words", "y").mapInArrow(learned, ", ".join(f"{n} long" for n in ("place", *names)))
    found = found.groupBy("place").agg(F.count("*").alias("n"), *(F.sum(n).alias(n) for n in names)).toPandas()
    state = trainer.state()
    state[found["place"]] = found[names].to_numpy(float) / found[["n"]].to_numpy() / UNIT
    trainer.restore(state)
    shared.unpersist()


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", lang: str = "lang", key: str = "doc_id"
) -> TextCnn:
    """Train on all labelled texts, whole; a quarter of them, picked by a hash of their key,
    is kept for calibration. Rows without key, text or label have no part in it. With only
    one label present, or no rows, every score is the share of toxic rows, smoothed.

    ``labels`` gives (key, label) alone. The words become bucket numbers, two for each."""
    kind = docs.select(key).union(labels.select(key)).schema[0].dataType
    known = labels.select(F.col(key).cast(kind).alias("k"), F.col(label).cast("int").alias("y")).where("k is not null and y is not null")
    rows = docs.select(F.col(key).cast(kind).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text")).where("id is not null and text is not null")
    # Dealt by key, so that every task learns from a fair mix. The join needs no other order.
    rows = words_of_labelled(rows, known).repartition("id").join(known, F.col("id") == F.col("k"))
    rows = rows.select(F.xxhash64("id").alias("h"), "y", "lang", "words").sortWithinPartitions("h", "y", F.xxhash64("words"))
    rows = stored(rows, "labelled-words")
    held = F.pmod("h", F.lit(4)) == 3
    totals = np.zeros((2, 2), np.int64)
    for row in rows.groupBy(held.cast("int").alias("held"), "y").count().collect():
        totals[row["held"], row["y"]] = row["count"]
    clean, toxic = map(int, totals.sum(0))
    if not clean or not toxic:
        share = (toxic + 0.5) / (clean + toxic + 1) if clean + toxic else 0.01
        model = new_model(np.zeros((2, BUCKETS + 1)), np.zeros(2), np.random.default_rng(0))
        model.weights[:] = 0
        model.bias = float(np.log(share / (1 - share)))
        return model
    learned, kept = rows, rows
    if totals[:, 1].min() >= MIN_POSITIVES:
        learned, kept, totals = rows.where(~held), rows.where(held), totals[:1]
    # As many copies of the model as there are cores: what they report does not grow with the texts.
    learned = learned.coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    trainer = Trainer(new_model(count_buckets(learned), totals.sum(0), np.random.default_rng(3)))
    for n in range(EPOCHS):
        train_pass(learned, trainer, n)
    found = raw_scores(kept, trainer.model).toPandas()
    langs = [None if absent else x for x, absent in zip(found["lang"], found["lang"].isna(), strict=True)]
    calibrate(trainer.model, found["step"].to_numpy(float) / STEPS, found["toxic"].to_numpy(float), langs, found["texts"].to_numpy(float))
    return trainer.model


def raw_scores(rows: DataFrame, model: TextCnn) -> DataFrame:
    """How many texts, and toxic ones, each language has at each step of the raw score."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(DoubleType())
    def logit(words: pa.Array) -> pa.Array:
        return pa.array(text_logits(shared.value, unpacked(words)), pa.float64())

    step = F.floor(F.least(F.greatest(logit("words"), F.lit(-100.0)), F.lit(100.0)) * STEPS)
    counts = rows.select("lang", "y", step.alias("step")).groupBy("lang", "step")
    return counts.agg(F.count("*").alias("texts"), F.sum("y").alias("toxic")).orderBy("lang", "step")


@lru_cache(maxsize=1)
def filter_answers(model: TextCnn) -> np.ndarray:
    return model.tables().astype(np.float32)


def text_logits(model: TextCnn, texts: Iterable[np.ndarray]) -> np.ndarray:
    """Raw scores of many texts, some at a time: every word takes a row of filter answers."""
    out, part, words = [np.zeros(0)], [], 0
    for ids in texts:
        part.append(ids)
        words += len(ids)
        if words > PORTION:
            out.append(model.logits(part, filter_answers(model)))
            part, words = [], 0
    if part:
        out.append(model.logits(part, filter_answers(model)))
    return np.concatenate(out).astype(float)


def toxicity_score(text: Column, model: TextCnn, docs: DataFrame) -> Column:
    """Probability from 0 to 1 that a text is toxic, over its whole length. Null and
    empty texts score as one unknown word."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(text_logits(shared.value, map(buckets, text_bytes(texts)))), pa.float64())

    return score(text)


def over_threshold(score: Column, lang: Column, model: TextCnn) -> Column:
    """Whether a score reaches the threshold of its text's language."""
    limit = F.lit(0.5)
    for name, value in model.thresholds.items():
        limit = F.when(lang.eqNullSafe(F.lit(name)), value).otherwise(limit)
    return score >= limit
