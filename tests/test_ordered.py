"""Bucketed running aggregates and row numbers against plain sequential computation."""

import random

from pyspark.sql import functions as F

from driftwatch.operators import ordered
from tests.helpers import readings


def _rows(seed, n=400):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        key = rng.choice(["hot", "hot", "hot", "a", "b"])  # one key holds most rows
        out.append((rng.randint(0, 2), i, rng.choice([0, 1, 2, 30, 200]) + (i // 3), rng.randint(0, 40), "A", key))
    return out


def test_row_numbers_with_sliced_hot_buckets(spark):
    rows = _rows(1)
    df = readings(spark, rows)
    staged = ordered.time_buckets(df, ["device_id"], F.unix_micros("ts"), "_b", width_us=60_000_000, hot_rows=5)
    numbered = ordered.with_row_number(staged, ["device_id"], ["ts", "partition", "offset"], F.col("_b"), "rn")
    got = {(r.device_id, r.offset): r.rn for r in numbered.collect()}
    expected = {}
    for key in {r[5] for r in rows}:
        mine = sorted((r for r in rows if r[5] == key), key=lambda r: (r[2], r[0], r[1]))
        for i, r in enumerate(mine, start=1):
            expected[(key, r[1])] = i
    assert got == expected


def test_running_max_before_each_row(spark):
    rows = _rows(2)
    df = readings(spark, rows)
    out = ordered.with_running_by_time(
        df, ["device_id"], ["ts", "partition", "offset"], "temp", "prior", how="max", inclusive=False, hot_rows=4
    )
    got = {(r.device_id, r.offset): r.prior for r in out.collect()}
    for key in {r[5] for r in rows}:
        best = None
        for r in sorted((r for r in rows if r[5] == key), key=lambda r: (r[2], r[0], r[1])):
            assert got[(key, r[1])] == best
            best = r[3] if best is None else max(best, r[3])


def test_running_sum_without_keys(spark):
    rows = _rows(3, 120)
    df = readings(spark, rows)
    out = ordered.with_running_by_time(df, [], ["ts", "partition", "offset"], "temp", "total", hot_rows=3)
    got = {r.offset: r.total for r in out.collect()}
    total = 0
    for r in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        total += r[3]
        assert got[r[1]] == total


def test_number_rows_by_time_both_paths(spark):
    rows = _rows(4, 300)
    df = readings(spark, rows)
    expected = {}
    for key in {r[5] for r in rows}:
        mine = sorted((r for r in rows if r[5] == key), key=lambda r: (r[2], r[0], r[1]))
        for i, r in enumerate(mine, start=1):
            expected[(key, r[1])] = i
    for hot in (3, 1_000_000):  # sliced and unsliced buckets
        out = ordered.number_rows_by_time(df, ["device_id"], ["ts", "partition", "offset"], F.unix_micros("ts"),
                                          "rn", hot_rows=hot)
        assert {(r.device_id, r.offset): r.rn for r in out.collect()} == expected
