"""Hard negatives, whitening and secret scans against plain versions."""

import re
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tierwise.llm import hard_negatives, secret_scan, whitening

SCHEMA = "vec_id long, label int, embedding array<float>, n long, id string, x string"


def vectors(spark, rows):
    """Rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, 7, "own", "own") for row in rows], SCHEMA)


def made_up(size, dims=20, seed=1):
    """Random vectors with near copies and ties, and rows that take no part."""
    draw = np.random.default_rng(seed)
    rows = draw.normal(0, 0.3, (size, dims))
    rows[::5] = rows[0] + draw.normal(0, 0.01, (len(rows[::5]), dims))
    rows[3::40] = rows[3]
    rows[7] = 0
    out = [(n, n % 3, row.tolist()) for n, row in enumerate(rows)]
    bad = [[0.1] * (dims - 1) + [None], [float("nan")] * dims, [float("inf")] * dims, None, [], [0.5]]
    return out, [(size + n, 1, row) for n, row in enumerate(bad)] + [(size + 9, None, out[0][2]), (None, 1, out[0][2])]


def plain_negatives(rows, every):
    ids, labels = (np.array([r[k] for r in rows]) for k in (0, 1))
    x = np.floor(256 * np.array([r[2] for r in rows], np.float32).astype(float)).astype(int)
    out = set()
    for a in np.flatnonzero(ids % every == 0):
        scores = x @ x[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            out |= {(ids[a], ids[p], k, ids[i], scores[p], scores[i]) for k, i in enumerate(fits[:10], 1)}
    return out


def test_hard_negatives_equal_a_full_search(spark, monkeypatch):
    rows, bad = made_up(400)
    rows.append((1000, 9, rows[1][2]))  # the only row of its label
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    found = hard_negatives.hard_negatives(vectors(spark, rows + bad), F.col("vec_id") % 7 == 0).collect()
    assert {tuple(r) for r in found} == plain_negatives(rows, 7) and len(found) == len(set(found)) > 500


def test_the_index_leaves_nothing_out():
    draw = np.random.default_rng(2)
    rows = np.floor(draw.normal(0, 1, (3000, 40)) * np.linspace(5, 90, 40))
    index = hard_negatives.BlockIndex(np.arange(3000), np.zeros(3000), rows)
    anchors = rows[:50, index.order]
    for part in (0.9, 0.5, 0.2, 0.0):
        levels = part * (anchors**2).sum(1)
        pairs = set(zip(*(c.tolist() for c in index.candidates(anchors, levels)), strict=True))
        wanted = set(zip(*(c.tolist() for c in np.nonzero(rows[:50] @ rows.T >= levels[:, None])), strict=True))
        assert wanted <= pairs and (part < 0.5 or len(pairs) < 15_000)
        assert part < 0.9 or index.ends[0] < 3000  # rows omit their weak dimensions


def test_whitening_equals_a_plain_decomposition(spark):
    rows, bad = made_up(300, dims=6)
    rows += [(n + 1000, 0, rows[1][2]) for n in range(50)]  # copies weigh nothing
    found = whitening.whitened_embeddings(vectors(spark, rows + bad)).collect()
    x = np.floor(256 * np.array([r[2] for r in rows + bad[-2:]], np.float32).astype(float))
    fitted = np.unique(x, axis=0)
    values, parts = np.linalg.eigh(np.cov(fitted.T, bias=True))
    want = (x - fitted.mean(0)) @ (parts / np.sqrt(values))[:, ::-1][:, :4]
    deviation = ((len(fitted) * x - fitted.sum(0)) ** 2).sum(1)
    by_key = {(r.vec_id, r.component): r for r in found}
    assert len(found) == 4 * len(x)
    for component in range(4):
        own = [by_key[key, component + 1] for key in [r[0] for r in rows + bad[-2:]]]
        got = np.array([r.whitened for r in own])
        assert np.allclose(got * np.sign(got[0]), want[:, component] * np.sign(want[0, component]), atol=1e-9)
        assert [r.deviation for r in own] == deviation.tolist() and own[0].n == len(fitted)
        assert abs(own[0].explained - values[::-1][component] / values.sum()) < 1e-12 and own[0].identity_error < 1e-9


def test_fewer_dimensions_than_components(spark):
    line = [(n, 0, [n / 256, 2 * n / 256, 0.0]) for n in range(9)]
    found = whitening.whitened_embeddings(vectors(spark, line)).collect()
    assert {r.component for r in found} == {1} and len(found) == 9 and abs(found[0].explained - 1) < 1e-12
    assert whitening.whitened_embeddings(vectors(spark, line[:1] * 3)).count() == 0


def test_empty_vector_tables(spark):
    empty = vectors(spark, [])
    assert whitening.whitened_embeddings(empty).count() == 0
    assert hard_negatives.hard_negatives(empty, F.col("vec_id") % 2 == 0).count() == 0
    alone = vectors(spark, [(0, 1, [1.0])])
    assert hard_negatives.hard_negatives(alone, F.col("vec_id") == 0).count() == 0


def plain_spans(text):
    found = []
    for number, (kind, pattern, group, least) in enumerate([
        ("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", r"AKIA[A-Z0-9]+", 0, 20),
        ("hex", r"[0-9a-f]+", 0, 24),
    ]):
        found += [(m.start(), number, kind, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


# Made-up pieces of secrets.
PIECES = ["password", "passwd", "ToKeN", "secret", "api_key", "APIKEY", "apikey", "=", ":", " ", '"', "'", "abc", "x1/+", "AKIA", "AKI", "ABCDEFGH01234567", "akia", "0123456789abcdef", "deadbeef", "0" * 30, "é", "ſ", "K", "\n", "tokentoken"]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=25).map("".join))
def test_secrets_equal_a_plain_search(text):
    assert [(s["kind"], s["start"], s["end"]) for s in secret_scan.scan(text.encode())] == plain_spans(text)


def test_checksums_decide_about_tokens(spark, docs):
    """Made-up tokens, one with a wrong last character."""
    body, check = b"0123456789ABCDEFGHIJabcdefghij", ""
    value = zlib.crc32(body)
    for _ in range(6):
        value, digit = divmod(value, 62)
        check = chr(secret_scan.BASE62[digit]) + check
    good = f"ghp_{body.decode()}{check}"
    bad = good[:-1] + ("0" if good[-1] != "0" else "1")
    rows = docs(f"é {good} {bad} {good}x", None, "", "word " * 50_000 + good.replace("ghp", "npm"), f"token: {good}")
    found = rows.select("doc_id", secret_scan.span_list(secret_scan.secret_spans(F.col("text"))).alias("s")).collect()
    assert {r.doc_id: r.s for r in found} == {
        0: "github:2:42", 1: "", 2: "", 3: "npm:250000:250040", 4: "assign:0:47,github:7:47",
    }
