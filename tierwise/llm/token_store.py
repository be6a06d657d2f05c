"""Token ids of a corpus in Re-Pair compressed blocks.

Texts are encoded in ascending key order and cut into blocks. In each block,
frequent pairs of neighbouring ids are replaced by new symbols, again and again.
A block keeps its rules, the expansion length of every rule, and for each text
the range of its symbols, so that one text, or a slice of it, decodes without
the rest.

A store is a folder of Parquet files with one row per block; binary columns are
little-endian arrays:

- ``shard``, ``block``: place of the block; ascending order is corpus order
- ``n_ids``: ids in the block, expanded
- ``keys`` (int64) and ``no_key`` (uint8, 1 for a null key), per text
- ``symbol_ends``, ``id_ends`` (int64): where each text ends in symbols and ids
- ``symbols`` (int32): ids below ``first_rule``, else ``first_rule`` + rule number
- ``rules`` (int32): left and right symbol of each rule
- ``rule_sizes`` (int32): ids that each rule expands to
"""

from __future__ import annotations

import pickle
import re
import string
import tempfile
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress as pick
from itertools import repeat
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Bytes of text in a block, which is encoded at a time.
BLOCK_BYTES = 3 << 20
MIN_PAIRS = 8
#: How many texts a worker gets at a time.
TEXTS = 256
CACHED_WORDS = 400_000
TOKEN_ID = attrgetter("id")
#: Letters of most words in Latin script, and the marks that may follow them.
LETTERS = "".join(chr(c) for c in range(65, 256) if chr(c).isalpha() and c not in (170, 181, 186))
MARKS = string.punctuation
#: Whether a letter of ``LETTERS`` ends with a byte, and from 256 on, with one after 0xC3.
LETTER_ENDS = np.array([chr(n) in LETTERS for n in range(128)] + [False] * 256 + [chr(n + 64) in LETTERS for n in range(128, 192)] + [False] * 64)
BLOCK = pa.schema(
    [
        ("shard", pa.int32()),
        ("block", pa.int32()),
        ("n_ids", pa.int64()),
        ("first_rule", pa.int32()),
        *((name, pa.binary()) for name in ("keys", "no_key", "symbol_ends", "id_ends", "symbols", "rules", "rule_sizes")),
    ]
)
BLOCK_DDL = (
    "shard int, block int, n_ids long, first_rule int, keys binary, no_key binary, "
    "symbol_ends binary, id_ends binary, symbols binary, rules binary, rule_sizes binary"
)


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    This equals encoding whole texts when the tokenizer drops spaces and line
    breaks and never joins characters across them.
    """

    END = None

    def __init__(self, tokenizer: Tokenizer, end_id: int):
        self.tokenizer, self.end_id = tokenizer, end_id
        # How the tokenizer spells each letter for its model. If it spells all of them in a
        # row as one piece, then words of these letters need no more than its model.
        spelled = {c: "".join(self.pieces(c)) for c in LETTERS}
        plain = self.pieces(LETTERS) == ["".join(spelled.values())]
        self.plain = re.compile(f"[{LETTERS}]+" if plain else "(?!)").fullmatch
        self.spelling = str.maketrans(spelled)
        # Marks that always begin a new piece after a letter, and whether capitals count.
        apart = [c for c in MARKS if plain and all(self.pieces(a + c) == [*self.pieces(a), *self.pieces(c)] for a in "aZé")]
        self.marks = bytes(chr(n) in apart for n in range(256))
        self.caseless = all(spelled[c] == spelled[c.lower()] for c in string.ascii_uppercase)
        # Control tokens are found letter by letter in the text itself.
        control = [re.escape(token.content.encode().lower()) for token in tokenizer.get_added_tokens_decoder().values()]
        self.control = re.compile(b"|".join(control) or b"(?!)").finditer
        self.file = tempfile.TemporaryFile()
        self.clear()

    def pieces(self, text: str) -> list[str]:
        """The parts of a text that the tokenizer's model gets to see."""
        text = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        splitter = self.tokenizer.pre_tokenizer
        return [piece for piece, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def clear(self) -> None:
        self.codes: dict[str | None, int] = {self.END: 0}
        self.ids = np.array([self.end_id], np.int32)
        self.ends = np.array([0, 1], np.int64)
        self.uses = np.zeros(1, np.int32)

    def forget(self) -> None:
        """Drop the words that were seen only once. Uses count half from now on, so that a
        word that is no longer seen goes later."""
        kept = self.uses > 1
        kept[0] = True
        sizes = np.diff(self.ends)
        self.codes = dict(zip(pick(self.codes, kept), range(kept.sum()), strict=True))
        self.ids = self.ids[np.repeat(kept, sizes)]
        self.ends = np.concatenate(([0], np.cumsum(sizes[kept])))
        self.uses = self.uses[kept] // 2

    def put_away(self) -> None:
        """Move the words seen more than once from memory to a file, which the system
        removes when this process ends."""
        self.forget()
        self.file.seek(0)
        pickle.dump((list(self.codes), self.ids, self.ends, self.uses), self.file, pickle.HIGHEST_PROTOCOL)
        self.file.truncate()
        self.file.flush()
        self.clear()

    def take_out(self) -> None:
        """Know again the words that were put away, if any."""
        self.file.seek(0)
        if self.file.read(1):
            self.file.seek(0)
            words, self.ids, self.ends, self.uses = pickle.load(self.file)
            self.codes = dict(zip(words, range(len(words)), strict=True))

    def learn(self, words: np.ndarray) -> np.ndarray:
        """Keep the ids of new words and return the words' codes. Those of known letters go
        straight to the model; the others pass the whole tokenizer."""
        plain = np.fromiter(map(self.plain, words), bool, len(words))
        codes = len(self.codes) + np.where(plain, np.cumsum(plain), plain.sum() + np.cumsum(~plain)) - 1
        stems, others = list(pick(words, plain)), list(pick(words, ~plain))
        tokenize, spelling = self.tokenizer.model.tokenize, self.spelling
        ids, ends = [], []
        for stem in stems:
            ids += map(TOKEN_ID, tokenize(stem.translate(spelling)))
            ends.append(len(ids))
        encoded = self.tokenizer.encode(others, is_pretokenized=True, add_special_tokens=False)
        sizes = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(others))
        ends = np.concatenate((np.array(ends, np.int64), len(ids) + np.cumsum(sizes)))
        self.codes.update(zip(stems + others, range(len(self.codes), len(self.codes) + len(words)), strict=True))
        self.ends = np.concatenate((self.ends, self.ends[-1] + ends))
        self.ids = np.concatenate((self.ids, np.array(ids + encoded.ids, np.int32)))
        self.uses = np.concatenate((self.uses, np.zeros(len(words), np.int32)))
        return codes

    def words(self, texts: pa.Array) -> pa.Array:
        """The words of each text. Marks are parted from the letters before them, and capitals
        become small where the tokenizer ignores case, so that fewer words are distinct."""
        texts = texts.fill_null("").cast(pa.large_string())
        _, places, data = texts.buffers()
        places = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        whole = data[places[0] : places[-1]].to_pybytes().replace(b"\n", b" ")
        places = places - places[0]
        found = np.frombuffer(whole, np.uint8)
        if self.caseless:
            small = np.frombuffer(whole.lower(), np.uint8).copy()
            # An accent may follow as a character of its own; such letters stay as they are.
            before = np.maximum(np.flatnonzero(found > 127) - 1, 0)
            small[before] = found[before]
            found = small
        cuts = np.flatnonzero(np.frombuffer(whole.translate(self.marks), bool))
        cuts = cuts[cuts > 1]
        cuts = cuts[LETTER_ENDS[found[cuts - 1] + 256 * (found[cuts - 2] == 0xC3)]]
        for start, end in map(re.Match.span, self.control(whole.lower())):
            found = found if found.flags.writeable else found.copy()
            found[start:end] = np.frombuffer(whole[start:end], np.uint8)
            cuts = cuts[(cuts <= start) | (cuts >= end)]
        places += np.searchsorted(cuts, places)
        apart = pa.py_buffer(np.insert(found, cuts, 32))
        return pc.split_pattern(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(places), apart), " ")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text ends in them, its end id included."""
        if len(self.codes) > CACHED_WORDS:
            while len(self.codes) > CACHED_WORDS // 2:
                self.forget()
        lists = self.words(texts)
        found = lists.flatten().dictionary_encode()
        words = found.dictionary.to_numpy(zero_copy_only=False)
        codes = np.fromiter(map(self.codes.get, words, repeat(-1)), np.int64, len(words))
        if len(unknown := np.flatnonzero(codes < 0)):
            codes[unknown] = self.learn(words[unknown])
        places = found.indices.to_numpy()
        self.uses[codes] += np.bincount(places, minlength=len(words)).astype(np.int32)
        text_ends = np.cumsum(pc.list_value_length(lists).to_numpy())
        codes = np.insert(codes[places], text_ends, self.codes[self.END])
        sizes = self.ends[codes + 1] - self.ends[codes]
        after = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.ends[codes] - after + sizes, sizes) + np.arange(after[-1] if len(after) else 0)]
        return ids, after[text_ends + np.arange(len(text_ends))]


def compress(ids: np.ndarray, ends: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair on one block: symbols, where each text ends in them, rules, and
    the rules' expansion lengths. No rule spans two texts. Each round replaces
    the pairs that then occur ``MIN_PAIRS`` times or more, until there is none.

    A pair that is rare stays so until one of its symbols is replaced, so a round looks
    only at the places that are still ``open``."""
    symbols, ends = ids.astype(np.int32), ends.copy()
    open_ = np.ones(len(ids), bool)
    sizes = np.ones(first_rule, np.int64)
    rules = [np.zeros((0, 2), np.int64)]
    while True:
        open_[ends - 1] = False
        at, rule, pairs = frequent_pairs(symbols, np.flatnonzero(open_))
        # Of pairs that overlap in a row, every second one.
        steps = np.arange(len(at))
        heads = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, steps, 0))
        free = np.flatnonzero((steps - heads) & 1 == 0)
        used = np.bincount(rule[free], minlength=len(pairs)) >= MIN_PAIRS // 2
        if not used.any():
            break
        free = free[used[rule[free]]]
        left = at[free]
        symbols[left] = (len(sizes) + np.cumsum(used) - 1)[rule[free]]
        open_[:] = False
        open_[at] = open_[np.maximum(left - 1, 0)] = True
        keep = np.ones(len(symbols), bool)
        keep[left + 1] = False
        keep = np.flatnonzero(keep)
        symbols, open_ = symbols[keep], open_[keep]
        ends -= np.searchsorted(left + 1, ends)
        rules.append(pairs[used])
        sizes = np.concatenate((sizes, sizes[pairs[used]].sum(1)))
    return symbols, ends, np.concatenate(rules), sizes[first_rule:]


def frequent_pairs(symbols: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the places ``at``, in order, those where a pair begins that occurs ``MIN_PAIRS``
    times or more at them; the number of each one's pair; and these pairs."""
    wide, place = int(symbols.max(initial=0)).bit_length(), len(symbols).bit_length()
    pairs = symbols[at].astype(np.int64)
    pairs <<= wide
    pairs |= symbols[at + 1]
    if 2 * wide + place < 64:
        # Pair and place fit into one number, which sorts faster than an index.
        pairs <<= place
        pairs |= at
        pairs.sort()
        at = pairs & ((1 << place) - 1)
        pairs >>= place
    else:
        order = np.argsort(pairs)
        at, pairs = at[order], pairs[order]
    # Whether a pair is the same as the one MIN_PAIRS - 1 further on: true in a row from its first place.
    same = np.zeros(max(len(pairs) - MIN_PAIRS + 1, 0) + 2, bool)
    same[1:-1] = pairs[MIN_PAIRS - 1 :] == pairs[: len(same) - 2]
    starts = np.flatnonzero(same[1:] & ~same[:-1])
    counts = np.flatnonzero(same[:-1] & ~same[1:]) - starts + MIN_PAIRS - 1
    found = np.repeat(starts - np.cumsum(counts) + counts, counts)
    found += np.arange(len(found))
    pairs = pairs[starts]
    ordered = at[found]
    ordered <<= 32
    ordered |= np.repeat(np.arange(len(starts)), counts)
    ordered.sort()
    return ordered >> 32, ordered & 0xFFFFFFFF, np.stack((pairs >> wide, pairs & ((1 << wide) - 1)), 1)


def expand(symbols: np.ndarray, first_rule: int, rules: np.ndarray, rule_sizes: np.ndarray) -> np.ndarray:
    """The ids that the symbols stand for."""
    flat = np.arange(first_rule, first_rule + len(rules), dtype=np.int64)
    while (inner := flat >= first_rule).any():
        ends = np.cumsum(inner + 1)
        out = np.empty(ends[-1], np.int64)
        out[ends - 1 - inner] = np.where(inner, rules[flat * inner - first_rule * inner, 0], flat)
        out[ends[inner] - 1] = rules[flat[inner] - first_rule, 1]
        flat = out
    flat = np.concatenate((np.arange(first_rule), flat))
    sizes = np.concatenate((np.ones(first_rule, np.int64), rule_sizes))
    starts = np.cumsum(sizes) - sizes
    own = sizes[symbols]
    after = np.cumsum(own)
    return flat[np.repeat(starts[symbols] - after + own, own) + np.arange(after[-1] if len(after) else 0)].astype(np.uint32)


@lru_cache(maxsize=1)
def word_encoder(definition: str, end_id: int) -> WordEncoder:
    """The encoder of this Python worker, which stays for later tasks."""
    return WordEncoder(Tokenizer.from_str(definition), end_id)


def free_memory() -> None:
    """Give memory that is no longer used back to the machine: a worker outlives its task."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def block_row(shard: int, block: int, keys: list[int | None], ids: np.ndarray, ends: np.ndarray, first_rule: int) -> pa.RecordBatch:
    symbols, symbol_ends, rules, sizes = compress(ids, ends, first_rule)
    arrays = (
        np.array([k or 0 for k in keys], "<i8"),
        np.array([k is None for k in keys], "u1"),
        symbol_ends.astype("<i8"),
        ends.astype("<i8"),
        symbols.astype("<i4"),
        rules.astype("<i4"),
        sizes.astype("<i4"),
    )
    row = [shard, block, len(ids), first_rule, *(a.tobytes() for a in arrays)]
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, BLOCK, strict=True)], schema=BLOCK)


def write_token_store(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode the whole text of every row and write the store to ``path``.

    ``end_id`` closes every text. Null and empty texts hold the end id alone. Null
    keys come first and repeated keys stay, ordered by a hash of their text; an
    empty table gives an empty store. Other columns are not read.
    """
    definition = Tokenizer.from_file(tokenizer_file)
    first_rule = max(definition.get_vocab_size(), end_id + 1)
    shared = docs.sparkSession.sparkContext.broadcast(definition.to_str())

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, block = word_encoder(shared.value, end_id), TaskContext.get().partitionId(), 0
        keys: list[int | None] = []
        texts: list[pa.Array] = []
        held = 0
        encoder.take_out()

        def packed() -> pa.RecordBatch:
            row = block_row(shard, block, keys, *encoder.encode(pa.concat_arrays(texts)), first_rule)
            free_memory()
            return row

        for batch in batches:
            keys += batch.column(0).to_pylist()
            texts.append(batch.column(1).cast(pa.large_string()))
            held += texts[-1].nbytes
            if held >= BLOCK_BYTES:
                yield packed()
                keys, texts, held, block = [], [], 0, block + 1
        if keys:
            yield packed()
        # An executor may hold more workers than it runs tasks, so none keeps its words in memory while it waits.
        keys, texts = [], []
        encoder.put_away()
        free_memory()

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("tie"))
    ordered = rows.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie").select("key", "text")
    # Workers get few texts at a time, not a whole partition.
    conf, setting = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = conf.get(setting)
    conf.set(setting, TEXTS)
    try:
        ordered.mapInArrow(blocks, BLOCK_DDL).write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(setting, before)


def read_token_store(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per stored text: ``doc_id``, ``start`` (ids of all texts before it),
    ``n_tokens``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    integers) and, if asked for, ``ids``."""
    store = spark.read.schema(BLOCK_DDL).parquet(path)
    schema = "shard int, block int, doc_id long, place long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield decoded(batch.slice(row, 1).to_pylist()[0], with_ids)
        free_memory()

    shards = store.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per writing task, so this ordering without a partition stays small.
    shards = shards.select("shard", before(Window.orderBy("shard")).alias("shard_start"))
    blocks = store.select("shard", "block", F.col("n_ids").alias("n")).join(shards, "shard")
    blocks = blocks.select(
        "shard", "block", (F.col("shard_start") + before(Window.partitionBy("shard").orderBy("block"))).alias("block_start")
    )
    rows = store.mapInArrow(texts, schema).join(blocks, ["shard", "block"])
    return rows.select(
        "doc_id", (F.col("block_start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids
    )


def decoded(block: dict, with_ids: bool) -> pa.RecordBatch:
    """The texts of one block row."""
    array = lambda name, kind: np.frombuffer(block[name], kind)
    ids = expand(
        array("symbols", "<i4"), block["first_rule"], array("rules", "<i4").reshape(-1, 2), array("rule_sizes", "<i4")
    )
    ends = array("id_ends", "<i8")
    starts = np.concatenate(([0], ends[:-1]))
    crcs = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends, strict=True)]
    columns = {
        "shard": pa.array(np.full(len(ends), block["shard"], np.int32)),
        "block": pa.array(np.full(len(ends), block["block"], np.int32)),
        "doc_id": pa.array(array("keys", "<i8"), mask=array("no_key", "u1").astype(bool)),
        "place": pa.array(starts),
        "n_tokens": pa.array(ends - starts),
        "ids_crc32": pa.array(crcs, pa.int64()),
    }
    if with_ids:
        columns["ids"] = pa.ListArray.from_arrays(
            pa.array(np.concatenate(([0], ends)).astype(np.int32)), pa.array(ids.astype(np.int32))
        )
    return pa.RecordBatch.from_pydict(columns)


def text_slice(block: dict, text: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of one text of a block row. Expansion lengths tell
    which symbols hold them; only those are decoded."""
    ends = np.frombuffer(block["symbol_ends"], "<i8")
    symbols = np.frombuffer(block["symbols"], "<i4")[ends[text - 1] if text else 0 : ends[text]]
    rule_sizes = np.frombuffer(block["rule_sizes"], "<i4")
    rules, first = np.frombuffer(block["rules"], "<i4").reshape(-1, 2), block["first_rule"]
    sizes = np.ones(len(symbols), np.int64)
    sizes[symbols >= first] = rule_sizes[symbols[symbols >= first] - first]
    after = np.cumsum(sizes)
    a, b = np.searchsorted(after, start, side="right"), np.searchsorted(after, stop) + 1
    return expand(symbols[a:b], first, rules, rule_sizes)[start - (after[a] - sizes[a] if a < len(after) else start) :][: stop - start]
