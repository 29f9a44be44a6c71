"""Quantiles, previous-row lookups and sessions against brute-force versions."""

import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from relayline.operators.ordered import with_previous
from relayline.operators.quantiles import exact_quantiles, relative_error_quantiles
from relayline.operators.sessions import sessions


def _groups(seed=7):
    rnd = random.Random(seed)
    rows = []
    # one hot group holding most rows, a few small ones, ties, nulls, negatives, a single-value group
    rows += [("hot", rnd.randint(-5_000, 2_000_000)) for _ in range(3000)]
    rows += [("hot", 42)] * 200
    rows += [("small", v) for v in [5, 1, 3, 3, 9]]
    rows += [("single", 17)]
    rows += [("nulls", None), ("nulls", 4), ("nulls", None)]
    rows += [("only-null", None)]
    rows += [(None, v) for v in (7, 8)]
    return rows


def _linear(vals, p):
    s = sorted(vals)
    pos = p * (len(s) - 1)
    lo = math.floor(pos)
    hi = min(lo + 1, len(s) - 1)
    return s[lo] + (pos - lo) * (s[hi] - s[lo])


def _nearest(vals, p):
    s = sorted(vals)
    k = max(1, math.ceil(p * len(s) - 1e-12))
    return s[k - 1]


@pytest.mark.parametrize("method", ["linear", "nearest_rank"])
def test_exact_quantiles_match_brute_force(spark, method):
    rows = _groups()
    df = spark.createDataFrame(rows, "g string, v long")
    probs = {"p0": 0.0, "p50": 0.5, "p95": 0.95, "p99": 0.99, "p100": 1.0}
    got = {
        r.g: r
        for r in exact_quantiles(df, ["g"], "v", probs, method=method).collect()
    }
    by_group = {}
    for g, v in rows:
        if v is not None:
            by_group.setdefault(g, []).append(v)
    assert set(got) == {g for g, _ in rows}
    assert all(got["only-null"][name] is None for name in probs)
    for g, vals in by_group.items():
        for name, p in probs.items():
            want = _linear(vals, p) if method == "linear" else _nearest(vals, p)
            assert got[g][name] == pytest.approx(want), (g, name)


def test_relative_error_quantiles_stay_within_accuracy(spark):
    rnd = random.Random(3)
    vals = [rnd.lognormvariate(0, 2) * rnd.choice([1, 1, 1, -1]) for _ in range(4000)] + [0.0] * 30
    df = spark.createDataFrame([("a", v) for v in vals], "g string, v double")
    probs = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    row = relative_error_quantiles(df, ["g"], "v", probs, relative_accuracy=0.01).first()
    assert row.n == len(vals)
    for name, p in probs.items():
        exact = _nearest(vals, p)
        assert abs(row[name] - exact) <= 0.01 * abs(exact) + 1e-12, name


def test_with_previous_matches_window_lag(spark):
    rnd = random.Random(11)
    rows = [("hot", i, rnd.randint(0, 50)) for i in range(2000)]
    rows += [(f"k{j}", i, rnd.randint(0, 50)) for j in range(30) for i in range(rnd.randint(1, 5))]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    got = with_previous(df, ["k"], ["o"], ["v"], partitions=16).select("k", "o", "prev_v").collect()
    want = {}
    ordered = sorted(rows)
    for i, (k, o, v) in enumerate(ordered):
        prev = ordered[i - 1] if i > 0 and ordered[i - 1][0] == k else None
        want[(k, o)] = prev[2] if prev else None
    assert {(r.k, r.o): r.prev_v for r in got} == want


def test_sessions_match_brute_force(spark):
    rnd = random.Random(5)
    t0 = datetime(2026, 3, 2, tzinfo=timezone.utc)
    rows = []
    for key in ["hot", "a", "b"]:
        t = t0
        for _ in range(400 if key == "hot" else 20):
            t += timedelta(minutes=rnd.choice([1, 5, 29, 30, 31, 90]), microseconds=rnd.randint(0, 999))
            rows.append((key, t))
    rows.append(("a", rows[-1][1]))  # two messages at the same instant
    df = spark.createDataFrame(rows, "k string, t timestamp")
    gap = 30 * 60 * 1_000_000
    got = sorted((r.k, r.session_start, r.session_end, r.messages) for r in sessions(df, ["k"], "t", gap).collect())
    want = []
    for key in sorted({k for k, _ in rows}):
        times = sorted(t for k, t in rows if k == key)
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev < timedelta(minutes=30):
                n += 1
            else:
                want.append((key, start, prev + timedelta(minutes=30), n))
                start, n = t, 1
            prev = t
        want.append((key, start, prev + timedelta(minutes=30), n))
    norm = lambda xs: sorted((k, s.replace(tzinfo=None), e.replace(tzinfo=None), n) for k, s, e, n in xs)
    assert norm(got) == norm(want)


def test_previous_rows_of_a_hot_key_on_wide_rows(spark):
    rows = spark.range(0, 40_000, 1, 7).selectExpr(
        "if(id % 3 = 0, id % 50, -1) as k", "hash(id) as t", "id", "repeat(cast(id as string), 20) as wide"
    )
    got = with_previous(rows, ["k"], ["t", "id"], ["id"], partitions=9)
    want = rows.withColumn("want", F.lag("id").over(Window.partitionBy("k").orderBy("t", "id"))).select("id", "want")
    assert got.count() == 40_000
    assert got.join(want, "id").where("not (prev_id <=> want)").isEmpty()
