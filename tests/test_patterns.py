"""The repetition detector against golden cases and a brute-force model."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from driftwatch.operators import patterns
from driftwatch.operators.patterns import Rule
from tests.helpers import readings

GOLDEN = [
    (2, "0:10 10:10", [[0, 1]]),
    (2, "0:10 10:80 20:20", [[0, 2]]),
    (2, "0:20 10:21", []),
    (2, "0:10 10:10 20:10", [[0, 1]]),
    (2, "0:10 10:10 20:10 30:10", [[0, 1], [2, 3]]),
    (2, "0:10 60:10", []),
    (2, "0:10 59.999:10", [[0, 1]]),
    (2, "0:10 70:10 80:10", [[1, 2]]),
    (4, "0:10 50:10 70:10 80:10 90:10", [[1, 2, 3, 4]]),
    (4, "0:10 30:10 60:10 90:10", []),
    (2, "5:10 5:10 5:10", [[0, 1]]),
    (1, "0:10 100:10", [[0], [1]]),
]


def _events(spec):
    out = []
    for i, item in enumerate(spec.split()):
        sec, temp = item.split(":")
        out.append((0, i, float(sec), int(temp), "A", "1"))
    return out


@pytest.mark.parametrize("chunk_rows", [50_000, 2])
def test_golden_cases(spark, chunk_rows):
    for n, spec, want in GOLDEN:
        df = readings(spark, _events(spec))
        matches = patterns.detect(df, F.col("temp") < 21, Rule(n, 60_000), chunk_rows=chunk_rows)
        got = sorted([e.offset for e in r.events] for r in matches.collect())
        assert got == want, (n, spec)


def test_keys_keep_devices_apart(spark):
    rows = [(0, 0, 0.0, 10, "A", "1"), (0, 1, 10.0, 10, "A", "2")]
    df = readings(spark, rows)
    cold = F.col("temp") < 21
    assert patterns.detect(df, cold, Rule(2, 60_000)).count() == 1
    assert patterns.detect(df, cold, Rule(2, 60_000), keys=["device_type", "device_id"]).count() == 0


def brute_force(events, n, d_ms):
    """events: (time_ms, tie, id) sorted; greedy non-overlapping acceptance of candidates."""
    out, last = [], -1
    for i in range(n - 1, len(events)):
        if events[i][0] - events[i - n + 1][0] < d_ms and i - n + 1 > last:
            out.append(tuple(e[2] for e in events[i - n + 1:i + 1]))
            last = i
    return out


def _random_rows(rng, keys, length):
    rows = []
    offset = 0
    for k in range(keys):
        t = 0.0
        for _ in range(rng.randint(0, length)):
            t += rng.choice([0, 0, 1, 5, 20, 45, 70, 200])  # ties, bursts and gaps
            rows.append((rng.randint(0, 3), offset, t, rng.choice([5, 15, 20, 21, 30]), "A", f"d{k}"))
            offset += 1
    rng.shuffle(rows)
    return rows


def _expected(rows, n, d_ms, keyed):
    groups = {}
    for p, o, sec, temp, dtype, did in rows:
        if temp < 21:
            groups.setdefault((dtype, did) if keyed else None, []).append((round(sec * 1000), (p, o), o))
    want = set()
    for key, evs in groups.items():
        evs.sort(key=lambda e: (e[0], e[1]))
        for m in brute_force([(t, tie, o) for t, tie, o in evs], n, d_ms):
            want.add((key, m))
    return want


@pytest.mark.parametrize("n,chunk_rows,fold_group", [(2, 3, 2), (3, 4, 2), (4, 5, 3), (6, 50_000, 4096)])
def test_random_keys_match_brute_force(spark, n, chunk_rows, fold_group, monkeypatch):
    monkeypatch.setattr(patterns, "FOLD_GROUP", fold_group)
    rng = random.Random(n * 1000 + chunk_rows)
    rows = _random_rows(rng, keys=12, length=60)
    df = readings(spark, rows)
    keys = ["device_type", "device_id"]
    matches = patterns.accepted_matches(
        df.where(F.col("temp") < 21), keys, ["ts", "partition", "offset"],
        ["ts", "partition", "offset", "temp"], F.lit(n), F.lit(60_000_000), n, chunk_rows, fold_group=fold_group,
    )
    got = {((r.device_type, r.device_id), tuple(e.offset for e in r.events)) for r in matches.collect()}
    assert got == _expected(rows, n, 60_000, keyed=True)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 90), st.sampled_from([10, 30])), min_size=0, max_size=40),
       st.integers(1, 4), st.integers(2, 6))
def test_unkeyed_property(spark, steps, n, chunk_rows):
    rows, t = [], 0.0
    for i, (step, temp) in enumerate(steps):
        t += step
        rows.append((i % 2, i, t, temp, "A", str(i % 3)))
    df = readings(spark, rows) if rows else readings(spark, [(0, 0, 0.0, 99, "A", "1")])
    matches = patterns.detect(df, F.col("temp") < 21, Rule(n, 60_000), chunk_rows=chunk_rows)
    got = {(None, tuple(e.offset for e in r.events)) for r in matches.collect()}
    assert got == _expected(rows, n, 60_000, keyed=False)


def test_candidates_include_overlaps(spark):
    df = readings(spark, _events("0:10 10:10 20:10"))
    cands = patterns.candidates(df, F.col("temp") < 21, Rule(2, 60_000))
    assert sorted([e.offset for e in r.events] for r in cands.collect()) == [[0, 1], [1, 2]]


def test_match_presentation(spark):
    df = readings(spark, _events("0:10 10:15"))
    matches = patterns.detect(df, F.col("temp") < 21, Rule(2, 60_000))
    row = patterns.match_summary(matches, []).collect()[0]
    assert (row.first_offset, row.last_offset, row.temps) == (0, 1, "10 15")
    detail = patterns.match_event_rows(matches.withColumn("m", F.lit(1)), ["m"]).collect()
    assert [(r.position, r.temp) for r in detail] == [(0, 10), (1, 15)]


def test_rule_requires_positive_values():
    with pytest.raises(ValueError):
        Rule(0, 60_000)
    with pytest.raises(ValueError):
        Rule(2, 0)
