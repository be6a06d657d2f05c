"""The training-text operators on small made-up rows, against plain versions."""

import gc
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from builders_text import DOCS, prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierwise.llm import (
    arc_to_warc,
    decontamination,
    license_scan,
    line_dedup,
    mixture,
    ngram_join,
    rule_ledger,
    token_store,
    toxicity,
)
from tierwise.llm.chat_format import INSTRUCT, format_chats, read_chats
from tierwise.llm.common import work_folder

ODD = (None, "", " \n\t ", "a", "é́ <|endoftext|>\x1cb\xa0c\tI'LL 12!! ..\n\n", "same same " * 3000)


def test_token_store_round_trip(spark, docs):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, *(prose(n % 4, 60) for n in range(40))]
    path = work_folder(spark, "tokens")
    token_store.write_token_store(docs(*texts), path, tokenizer, 2)
    encoder, start = Tokenizer.from_file(tokenizer), 0
    for row in token_store.read_token_store(spark, path).orderBy("doc_id").collect():
        ids = [*encoder.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.ids) == (start, ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    block = spark.read.parquet(path).first().asDict()
    ids = token_store.decoded(block, True).column("ids")
    for n in range(len(ids)):
        whole = ids[n].as_py()
        for a, b in ((0, 1), (len(whole) // 2, len(whole)), (1, 7)):
            assert token_store.text_slice(block, n, a, b).tolist() == whole[a:b]


def test_words_share_their_letters():
    """Capitals and marks make no new words, and ids stay those of whole texts."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder = token_store.WordEncoder(tokenizer, 2)
    texts = ["Word word, WORD. word!? word### Été été, ÉTÉ;", ",", ".x", "", None, "a", "é,", "J\u030c, j\u030c H\u0331. E\u0301;", "it's IT'S, ×, ÷. ß; İ, Σ. ΑΣ, 5, x2. 你好, ñ'll a'", "x<|endoftext|>, <|ENDOFTEXT|>."]
    ids, ends = encoder.encode(pa.array(["skipped", *texts]).slice(1))
    whole = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    assert [part.tolist() for part in np.split(ids, ends)[:-1]] == whole
    encoder.clear()
    encoder.encode(pa.array(texts[:1]))
    assert {w for w in encoder.codes if w and w.isascii() and w.isalpha()} == {"word"}


def test_the_next_task_knows_frequent_words():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder = token_store.WordEncoder(tokenizer, 2)
    encoder.take_out()
    encoder.encode(pa.array(["ñandú quaggas 12 ñandú quaggas 12 once"]))
    encoder.put_away()
    assert len(encoder.codes) == 1
    encoder.take_out()
    assert set(encoder.codes) == {None, "ñandú", "quaggas", "12"}
    ids, _ = encoder.encode(pa.array(["12 new quaggas, once ñandú"]))
    assert ids.tolist() == [*tokenizer.encode("12 new quaggas, once ñandú", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("largest", [40, 2**31 - 1])
def test_frequent_pairs_are_found_in_order(largest):
    symbols = np.random.default_rng(2).integers(largest - 9, largest, 1000, np.int32, endpoint=True)
    every = [*zip(symbols[:-1].tolist(), symbols[1:].tolist(), strict=True)]
    at, pair, pairs = token_store.frequent_pairs(symbols, np.arange(999))
    assert at.tolist() == [n for n, p in enumerate(every) if every.count(p) >= token_store.MIN_PAIRS]
    assert [tuple(p) for p in pairs[pair].tolist()] == [every[n] for n in at]


def test_blocks_compress_in_little_memory():
    ids = (np.random.default_rng(1).zipf(1.3, 1 << 18) % 40_000).astype(np.int32)
    tracemalloc.start()
    try:
        token_store.compress(ids, np.array([len(ids)]), 50_000)
        assert tracemalloc.get_traced_memory()[1] < 52 * len(ids)
    finally:
        tracemalloc.stop()


def test_waiting_workers_keep_no_words(spark, docs):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_store.write_token_store(docs(*(prose(n, 60) for n in range(40))), work_folder(spark, "tokens"), tokenizer, 2)

    def kept(batches):
        for _ in batches:
            sizes = [len(x.codes) for x in gc.get_objects() if type(x) is token_store.WordEncoder]
            yield pa.RecordBatch.from_pydict({"words": pa.array(sizes, pa.int64())})

    rows = spark.range(0, 32, 1, 32).mapInArrow(kept, "words long").collect()
    assert {row.words for row in rows} == {1}


def test_rule_ledger(docs):
    shout = "WHAT! NOW! " * 20
    ledger = rule_ledger.rule_ledger(docs(None, prose(1, 100), prose(2, 10) + " " + prose(2, 10), shout)).orderBy("doc_id")
    rows = ledger.collect()
    assert [r.n_words for r in rows] == [0, 100, 20, 40]
    assert [r.n_repeat_words for r in rows] == [0, 0, 20, 40]
    assert [r.failed for r in rows] == [1, 0, 2, 2 + 16]
    ablated = {r.rule: (r.n_failed, r.n_only) for r in rule_ledger.ablation(ledger, "v2").collect()}
    assert ablated["repeats_itself"] == (2, 1) and ablated["shouting"] == (1, 0) and ablated["too_short"] == (1, 1)
    kept = rule_ledger.keep_passing(docs(None, prose(1, 100)), "v2")
    assert kept.columns == [c.split()[0] for c in DOCS.split(", ")] and [r.doc_id for r in kept.collect()] == [1]


def test_benchmark_spans_point_at_the_original(spark, docs):
    item = prose(5, 14)
    text = f"É, {prose(6, 20)}! {item.upper().replace(' ', ', ')}? {prose(7, 20)}"
    bench = spark.createDataFrame([(1, item), (2, "two words"), (3, None)], "item_id long, text string")
    found = decontamination.benchmark_matches(F.col("text"), bench)
    rows = docs(text, "xtwo words", "say TWO-words", None).select("doc_id", "text", found.alias("m")).orderBy("doc_id").collect()
    assert [(r.m.n_hit, r.m["items"]) for r in rows] == [(14, ["1"]), (0, []), (2, ["2"]), (0, [])]
    span = rows[0].m.spans[0]
    assert re.findall(r"\w+", text[span.start : span.end].lower()) == item.split()


def test_mixture_meets_targets(spark, docs):
    rows = docs(*(prose(n, 5 + n % 50) for n in range(900)), sources=("a", "b", None))
    weights = spark.createDataFrame([("a", 3), ("b", 1), (None, 2)], "source string, weight int")
    plan = mixture.mixture_plan(rows, weights, share=1.5)
    mixed = mixture.mixed(rows, plan)
    taken = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(mixture.word_count("text")).alias("n")).collect()}
    for row in plan.collect():
        assert abs(taken[row.source] - row.target) <= 0.02 * row.target
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2


def test_mixture_passes_over_documents_that_do_not_fit(spark, docs):
    """Five documents are longer than the target; short ones fill it."""
    rows = docs(*("w " * (10 + n % 40) for n in range(1000)), *["w " * 30_000] * 5)
    plan = mixture.mixture_plan(rows, spark.createDataFrame([("a", 1)], "source string, weight int"), share=0.14)
    taken = mixture.mixed(rows, plan).agg(F.sum(mixture.word_count("text"))).first()[0]
    assert 0.99 <= taken / plan.first().target <= 1


def test_long_documents_are_more_likely(spark, docs):
    """In a small source nearly all of which is wanted, the longest document is certain,
    and short ones fill the gap. A column named copy stays."""
    rows = docs(*("w " * size for size in [1200, *range(20, 120, 4), *range(20, 120, 4)]), None).withColumn("copy", F.lit("own"))
    plan = mixture.mixture_plan(rows, spark.createDataFrame([("a", 1)], "source string, weight int"), share=0.93)
    mixed = mixture.mixed(rows, plan)
    sizes = [r.text.count("w") for r in mixed.collect()]
    assert 0.95 <= sum(sizes) / plan.first().target <= 1 and max(sizes) == 1200
    assert mixed.columns == rows.columns and len(set(mixed.select("doc_id").collect())) == len(sizes)
    # Over many draws, a document is taken as often as its size asks for.
    rows = docs(*("w " * (10 if n % 2 else 30) for n in range(4000)))
    plan = mixture.mixture_plan(rows, spark.createDataFrame([("a", 1)], "source string, weight int"), share=0.3)
    taken = [r.text.count("w") for r in mixture.mixed(rows, plan).collect()]
    assert 2.6 < taken.count(30) / taken.count(10) < 3.5 and abs(sum(taken) - plan.first().target) <= 30


def test_removed_documents_give_lines_back(spark, docs):
    rows = docs("A shared line here\nown one", "  a SHARED line here\t\nother text", "short\nshort", None)
    store = line_dedup.LineStore(spark, work_folder(spark, "lines"), shards=4)
    store.add(rows.where("doc_id = 0"))
    store.add(rows.where("doc_id > 0"))
    kept = lambda: {r.doc_id: (r.text, r.n_dropped) for r in line_dedup.drop_shared_lines(rows, store).collect()}
    assert kept()[1] == ("other text", 1) and kept()[2] == ("short\nshort", 0) and kept()[3] == ("", 0)
    store.remove(rows.where("doc_id = 0"))
    assert kept()[1][1] == 0


def test_lines_equal_a_plain_version(spark, docs):
    """Three deliveries into a store that outgrows its shards, then one taken back."""
    draw = random.Random(3)
    lines = [*(prose(n, 2 + n % 3) for n in range(60)), "", "short", "  ÄÖÜäöüßé ", "ÉÉÉÉÉÉÉÉÉÉ", "\t" + prose(1, 3).upper()]
    texts = ["\n".join(draw.choices(lines, k=draw.randrange(1, 9))) for _ in range(120)] + [None, "", "same long line\n" * 4000]
    rows = docs(*texts).withColumn("key", F.lit("own"))
    store = line_dedup.LineStore(spark, work_folder(spark, "lines"), shards=2, shard_keys=40)
    for n in range(3):
        store.add(rows.where(F.col("doc_id") % 3 == n))
    assert store.shards >= 8

    def plain(held):
        keys = lambda n: [re.sub("[A-Z]", lambda c: c[0].lower(), line.strip(" \t\n\v\f\r")) for line in (texts[n] or "").split("\n")]
        holders = {}
        for n in held:
            for key in keys(n):
                holders.setdefault(key, set()).add(n)
        stays = lambda n, key: len(key) < 10 or min(holders[key]) == n
        return {n: "\n".join(line for line, key in zip((texts[n] or "").split("\n"), keys(n)) if stays(n, key)) for n in held}

    kept = lambda held: {r.doc_id: r.text for r in line_dedup.drop_shared_lines(held, store).collect()}
    assert kept(rows) == plain(range(len(texts)))
    store.remove(rows.where("doc_id % 3 = 0"))
    assert kept(rows.where("doc_id % 3 > 0")) == plain([n for n in range(len(texts)) if n % 3])


def test_similar_texts_share_a_class(docs):
    base = prose(1, 200).split()
    near = base[:100] + ["changed"] + base[101:]
    far = [w if n % 6 else "x" for n, w in enumerate(base)]
    rows = docs(" ".join(base), prose(2, 200), " ".join(near), " ".join(far), "\n".join(base), None, "", "two words", "two words")
    found = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.similar_texts(rows).collect()}
    assert found == {0: (0, 1), 1: (1, 0), 2: (0, 1), 3: (3, 0), 4: (0, 1), 5: (5, 0), 6: (6, 0), 7: (7, 0), 8: (7, 0)}


def test_every_link_of_a_group_counts(docs, monkeypatch):
    """Texts that each change one word of the same text, in one block and in several."""
    base = prose(1, 300).split()
    texts = [" ".join([*base[: 7 * n], "changed", *base[7 * n + 1 :]]) for n in range(40)]
    for block in (ngram_join.BLOCK, 3000):
        monkeypatch.setattr(ngram_join, "BLOCK", block)
        found = ngram_join.similar_texts(docs(*texts, texts[3], prose(2, 300))).collect()
        assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {**dict.fromkeys(range(41), (0, 39)), 41: (41, 0)}


def test_groups_equal_a_full_comparison(docs):
    """Chains of texts that drift apart word by word, so that groups hold pairs below the
    threshold, next to texts just below it; in random order, with repeats and odd rows."""
    texts = []
    for chain in range(12):
        words = prose(chain, 120).split()
        for step in range(14):
            texts.append(" ".join(words))
            for at in range(1 + chain % 4):
                words[(7 * step + 31 * at) % 120] = f"x{chain}y{step}z{at}"
    texts = [*sorted(texts, key=hash), texts[5], None, "", "word " * 9000]
    sets = [set(ngram_join.ngrams((t or "").encode()).tolist()) for t in texts]
    known = list(map(frozenset, sets))
    alike = [[m for m, b in enumerate(sets) if a and b and len(a & b) >= 0.8 * len(a | b)] for a in sets]
    wanted = {}
    for n in range(len(texts)):
        if n not in wanted:
            group, todo = {n}, [n]
            while todo:
                new = set(alike[todo.pop()]) - group
                group |= new
                todo += new
            wanted |= dict.fromkeys(group, n)
    found = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.similar_texts(docs(*texts)).collect()}
    links = [len({known[m] for m in alike[n]} - {known[n]}) for n in range(len(texts))]
    assert found == {n: (wanted[n], links[n]) for n in range(len(texts))}


def test_bands_suit_the_threshold():
    for threshold in (0.3, 0.5, 0.8, 0.95, 1.0):
        bands, rows = ngram_join.banding(threshold, 0.999)
        assert bands <= 32 and 1 - (1 - threshold**rows) ** bands >= 0.999 or threshold == 1.0


def test_linked_nodes_find_the_smallest(spark):
    """A long chain, a star with a large centre, and a pair."""
    links = [(n, n + 1) for n in range(10, 40)] + [(99, n) for n in range(50, 60)] + [(3, 2)]
    roots = {r.node: r.root for r in ngram_join.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**dict.fromkeys(range(11, 41), 10), **dict.fromkeys([*range(51, 60), 99], 50), 3: 2}


def test_license_notices(spark, docs):
    rows = docs(prose(1, 60) + "\nReleased under the MIT License.\n" + prose(2, 9), "Released under the licence", None, "Licensed under CC-BY-NC 4.0")
    found = license_scan.license_matches(rows, license_scan.notices(spark)).collect()
    assert {(r.doc_id, r.template_id) for r in found} == {(0, "MIT"), (3, "CC-BY-NC-4.0")}


def test_license_headers_and_short_notices(spark, docs):
    gpl = """This program is free software: you can redistribute it and/or modify
        it under the terms of the GNU {}General Public License as published by
        the Free Software Foundation, either version {} of the License, or
        (at your option) any later version."""
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
        of this software and associated documentation files (the "Software"), to deal"""
    rows = docs(gpl.format("", 3), gpl.format("", 2), gpl.format("Lesser ", 3), mit, "(c) A. All rights reserved.", "all rights", "overall rights reserved")
    found = license_scan.license_matches(rows, license_scan.notices(spark)).collect()
    assert sorted((r.doc_id, r.template_id) for r in found) == [
        (0, "GPL-3.0"), (1, "GPL-2.0"), (2, "LGPL-3.0"), (3, "MIT"), (4, "LicenseRef-All-Rights-Reserved"),
    ]


def test_sister_licenses_are_told_apart(spark, docs):
    start = """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: 1. Redistributions of source code must retain the notice."""
    third = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission."""
    title = "GNU {}GENERAL PUBLIC LICENSE Version 3, 29 June 2007"
    texts = [start, f"{start} {third}", "Licensed under the MIT License.", "licensed under CC BY 4.0", "Licensed under CC BY-SA 4.0."]
    found = license_scan.license_matches(docs(*texts, title.format(""), title.format("LESSER ")), license_scan.notices(spark))
    assert [r.template_id for r in found.orderBy("doc_id").collect()] == [
        "BSD-2-Clause", "BSD-3-Clause", "MIT", "CC-BY-4.0", "CC-BY-SA-4.0", "GPL-3.0", "LGPL-3.0",
    ]


def test_no_short_notice_is_missed(spark, docs):
    """A notice of one shingle at every place of a text: at its start, its end, and between."""
    texts = [f"{prose(n, n % 9)} Released under the MIT License. {prose(-n, n // 9 % 9)}" for n in range(600)]
    found = license_scan.license_matches(docs(*texts, texts[0], "word " * 20_000), license_scan.notices(spark)).collect()
    assert sorted((r.doc_id, r.template_id) for r in found) == [(n, "MIT") for n in range(601)]


def test_toxicity_on_unseen_texts():
    bad = ["nastyword", "vileword"]
    texts = [(prose(n, 30) + (f" {bad[n % 2]} " if n % 4 == 0 else " ") + prose(-n, 9)).encode() for n in range(1, 1200)]
    labels = np.array([n % 4 == 0 for n in range(1, 1200)], float)
    ids = [toxicity.buckets(t) for t in texts]
    model = toxicity.train(ids[:800], labels[:800])
    toxicity.calibrate(model, model.logits(ids[:800], model.tables()), labels[:800], ["en"] * 800)
    scores = model.scores(model.logits(ids[800:], model.tables()))
    assert ((scores >= 0.5) == labels[800:]).mean() > 0.97


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([*INSTRUCT.controls, "\\", "<", "s>", "[", "INST]", "a", " "])).map("".join), st.sampled_from(["user", "assistant", "tool"]))
def test_control_strings_are_escaped_reversibly(text, role):
    assert not any(c in INSTRUCT.escape(text) for c in INSTRUCT.controls)
    assert INSTRUCT.parse("".join(part for part, _ in INSTRUCT.segments(role, text))) == (role, text)


def test_turn_order(spark):
    """Made-up chat turns."""
    turns = [(1, 0, "user", "a"), (1, 1, "assistant", "bc"), (2, 0, "assistant", "d"), (3, None, None, None), (None, 0, "user", "e")]
    rows = read_chats(format_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))).collect()
    assert {r.conv_id: (r.n_turns, r.loss_chars, r.valid) for r in rows} == {
        1: (2, 2, True), 2: (1, 1, False), 3: (1, 0, False), None: (1, 0, False),
    }


def test_arc_versions_and_damage():
    """A made-up archive with a record of each version."""
    v1 = b"1 0 T\nURL IP-address Archive-date Content-type Archive-length\n"
    v2 = b"2 0 T\nfields\n"
    body = b"HTTP/1.0 200 OK\r\n\r\nhi\n\nthere"
    data = b"filedesc://x 0.0.0.0 20010101000000 text/plain %d\n%s" % (len(v1), v1)
    data += b"\nhttp://a/ 1.2.3.4 20010203040506 text/html %d\n%s\n" % (len(body), body)
    data += b"filedesc://y 0.0.0.0 20010101000000 text/plain 200 - - 0 y %d\n%s" % (len(v2), v2)
    data += b"\nhttp://b/ 1.2.3.4 20010203040506 text/html 200 - - 9 y %d\n%s\n" % (len(body), body)
    records = list(arc_to_warc.parse_arc("x", data))
    assert [(r[2], r[7]) for r in records] == [("http://a/", 9), ("http://b/", 9)]
    with pytest.raises(ValueError, match="cut short"):
        list(arc_to_warc.parse_arc("x", data[:-5]))


def test_empty_tables(spark, docs):
    empty = docs("x").where("false")
    assert ngram_join.similar_texts(empty).count() == 0
    assert license_scan.license_matches(empty, license_scan.notices(spark)).count() == 0
    assert mixture.mixture_plan(empty, spark.createDataFrame([("a", 1)], "source string, weight int"), 1.5).count() == 0
    store = line_dedup.LineStore(spark, work_folder(spark, "lines"), shards=2)
    store.add(empty)
    assert line_dedup.drop_shared_lines(empty, store).count() == 0
    assert line_dedup.drop_shared_lines(docs("never added"), store).first().text == "never added"
    bench = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.drop_contaminated(docs("any text", None), bench).count() == 2
    path = work_folder(spark, "tokens")
    token_store.write_token_store(empty, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2)
    assert token_store.read_token_store(spark, path).count() == 0


def test_toxicity_from_tables(spark, docs):
    """Training picks its rows by label; scores and thresholds come back per document."""
    texts = [prose(n, 30) + " nastyword" * (n % 4 == 0) for n in range(1600)]
    rows = docs(*texts, None, "", "word " * 20_000).withColumn("id", F.lit("own"))
    labels = spark.createDataFrame([(n, int(n % 4 == 0), "own") for n in range(1500)] + [(None, 1, ""), (7, None, "")], "doc_id long, toxic int, lang string")
    model = toxicity.fit_toxicity(rows, labels)
    assert set(model.thresholds) == {"en"}
    score = toxicity.toxicity_score(F.col("text"), model, rows)
    found = rows.select("doc_id", score.alias("score"), toxicity.over_threshold(score, F.col("lang"), model).alias("over")).collect()
    assert len(found) == 1603 and all(0 <= r.score <= 1 for r in found)
    unseen = [r for r in found if 1500 <= r.doc_id < 1600]
    for hit in (lambda r: r.score >= 0.5, lambda r: r.over):
        assert sum(hit(r) == (r.doc_id % 4 == 0) for r in unseen) >= 95
    one_kind = toxicity.fit_toxicity(rows, labels.where("toxic = 1"))
    assert rows.select(toxicity.toxicity_score(F.col("text"), one_kind, rows)).distinct().count() == 1
    assert toxicity.fit_toxicity(rows, labels.where("false")).bias < 0


def test_only_labelled_texts_move(spark, docs):
    rows = docs(*(f"text {n}" for n in range(4000))).selectExpr("doc_id id", "lang", "text")
    found = {r.id for r in toxicity.words_of_labelled(rows, spark.range(0, 4000, 10).withColumnRenamed("id", "k")).collect()}
    assert found >= set(range(0, 4000, 10)) and len(found) < 800


def test_toxicity_learns_from_long_texts(spark):
    """Made-up texts of 44,000 bytes, which differ in one word."""
    rows = spark.range(240).selectExpr(
        "id doc_id", "'en' lang", "cast(id % 4 = 0 as int) toxic", "repeat(concat('w', id % 7, 'x '), 11000) || if(id % 4 = 0, 'nastyword', 'word') text"
    )
    model = toxicity.fit_toxicity(rows, rows.select("doc_id", "toxic"))
    scored = rows.select("toxic", (toxicity.toxicity_score(F.col("text"), model, rows) >= 0.5).cast("int").alias("found"))
    assert scored.where("toxic != found").isEmpty()


def test_ngram_sets_pack_small():
    grams = ngram_join.ngrams(prose(1, 500).encode())
    data = ngram_join.packed(grams)
    assert len(grams) == 496 and len(data) == 6 * 496 and (ngram_join.unpacked(data) == grams).all()
