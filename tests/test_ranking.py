"""The distributed rank, quantile, gap and position operators against
brute-force computations on random data."""

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tierwise.operators.ranking import exact_quantiles, ordered_positions, tie_averaged_pct
from tierwise.operators.reports import consecutive_gaps


def _random_rows(seed, n=600):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        g = rng.choice(["a", "b", "c"])
        kind = rng.random()
        if kind < 0.3:
            v = rng.randint(0, 3)
        elif kind < 0.6:
            v = rng.randint(-10**7, 10**9)
        else:
            v = rng.randint(0, 10**12)
        rows.append((i, g, v))
    rows.append((n, "lone", 5))
    return rows


def test_tie_averaged_pct_matches_pandas(spark):
    rows = _random_rows(1)
    df = spark.createDataFrame(rows, "id long, g string, v long")
    got = {r["id"]: r["p"] for r in tie_averaged_pct(df, ["g"], "v", "p").collect()}
    pdf = pd.DataFrame(rows, columns=["id", "g", "v"])
    pdf["p"] = pdf.groupby("g")["v"].rank(pct=True, method="average")
    for i, p in zip(pdf["id"], pdf["p"]):
        assert got[i] == p


def test_exact_quantiles_match_numpy(spark):
    rows = _random_rows(2)
    df = spark.createDataFrame(rows, "id long, g string, v long")
    levels = [0.25, 0.5, 0.6, 0.75, 0.9]
    got = {(r["g"], r["level"]): r["value"] for r in exact_quantiles(df, ["g"], "v", levels).collect()}
    pdf = pd.DataFrame(rows, columns=["id", "g", "v"])
    for g, part in pdf.groupby("g"):
        for q in levels:
            expected = np.quantile(part["v"].to_numpy(dtype=float), q)
            assert abs(got[(g, q)] - expected) <= 1e-6 * max(1.0, abs(expected))


def test_exact_quantile_hand_case(spark):
    df = spark.createDataFrame([(v,) for v in [100, 200, 300, 400, 500]], "v long").withColumn("g", F.lit(1))
    got = exact_quantiles(df, ["g"], "v", [0.6]).collect()[0]["value"]
    assert got == 340.0


def test_consecutive_gaps_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for oid in range(400):
        acct = rng.choice([1, 2, 3])
        base = 1_700_000_000 + rng.randint(0, 30 * 86400)
        if rng.random() < 0.1 and rows:
            base = int(rows[-1][2].timestamp())
        rows.append((oid, acct, pd.Timestamp(base, unit="s").to_pydatetime(), "S"))
    df = spark.createDataFrame(rows, "order_id long, partner_id long, order_date timestamp_ntz, segment string")
    got = sorted(r["gap_us"] for r in consecutive_gaps(df, "partner_id", "order_date", "order_id").collect())
    pdf = pd.DataFrame(rows, columns=["order_id", "partner_id", "order_date", "segment"])
    pdf = pdf.sort_values(["partner_id", "order_date", "order_id"])
    diffs = pdf.groupby("partner_id")["order_date"].diff().dropna()
    expected = sorted(int(d.total_seconds() * 1_000_000) for d in diffs)
    assert got == expected


def test_ordered_positions_match_sorting(spark):
    rng = random.Random(4)
    rows = [
        (i, rng.choice([1, 3, 6, 7]), float(rng.choice([0, 0, 0, 5, 10.5, 1e6, -3.25, rng.random() * 1e4])))
        for i in range(300)
    ]
    df = spark.createDataFrame(rows, "id long, rank long, m double")
    out = ordered_positions(df, [("rank", False), ("m", False), ("id", True)])
    got = {r["id"]: r["position"] for r in out.collect()}
    expected = sorted(rows, key=lambda r: (-r[1], -r[2], r[0]))
    assert [got[r[0]] for r in expected] == list(range(1, len(rows) + 1))
