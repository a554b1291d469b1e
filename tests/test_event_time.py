"""Streaming jobs on made-up readings and packets: any order, late rows, repeated micro-batches, restarts."""

import datetime as dt
import random


from driftwatch.operators import patterns, windows
from driftwatch.plans import streams
from driftwatch.streaming.event_time import Arrivals, RepetitionAlerts, WindowCounts
from driftwatch.streaming.group_reader import GroupReader
from driftwatch.streaming.latest import LatestReadings
from driftwatch.streaming.packet_pairs import PacketAlerts
from driftwatch.streaming.replay import replay
from driftwatch.streaming.sources import print_stream
from driftwatch.streaming.tables import first_time
from tests.helpers import BASE, readings, records

PAIR = patterns.Rule(2, 60_000)


def _pairs(rows):
    return sorted((r.first_offset, r.last_offset) for r in rows.collect())


def _greedy(times, n, seconds):
    """Matches of a sequential scan over sorted times, as positions."""
    out, open_rows = [], []
    for i, t in enumerate(times):
        open_rows = [*open_rows, i][-n:]
        if len(open_rows) == n and t - times[open_rows[0]] < seconds:
            out.append((open_rows[0], i))
            open_rows = []
    return out


def test_any_cut_into_micro_batches_gives_the_same_alerts(spark, scratch):
    rnd = random.Random(4)
    times = sorted(rnd.sample(range(0, 6000), 120))
    rows = [(0, i, t, rnd.choice([5, 20]), rnd.choice("AB"), str(rnd.randint(1, 3))) for i, t in enumerate(times)]
    for n in (4,):
        expected = _greedy(times, n, 60 * n)
        arrived = sorted(rows, key=lambda r: r[2] + rnd.randint(0, 500))  # up to 500 s out of order
        cuts = [0, *sorted(rnd.sample(range(1, 120), 3)), 120]
        job = RepetitionAlerts(Arrivals(f"{scratch}/{n}", delay_ms=600_000), streams.cold_by_rule(patterns.Rule(n, 60_000 * n)), n, streams.fleet_pairs)
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            job(readings(spark, arrived[a:b]), k)
            if k == 2:  # as after a stop in the middle of a micro-batch
                job(readings(spark, arrived[a:b]), k)
        assert _pairs(job.close(spark)) == expected
        assert job.arrivals.late(spark).count() == 0


def test_late_readings_and_the_end_of_input(spark, scratch):
    job = RepetitionAlerts(Arrivals(scratch, delay_ms=3_600_000), streams.cold_by_rule(PAIR), 2, streams.device_alerts, ("device_type", "device_id"))
    job(readings(spark, [(0, 0, 0, 10, "A", "1"), (0, 1, 30, 11, "A", "1"), (0, 2, 35, 11, "B", "1"), (1, 0, 30, 11, "A", "1")]), 0)
    job(readings(spark, [(0, 3, 7200, 12, "A", "1")]), 1)
    job(readings(spark, [(0, 4, 100, 9, "B", "1"), (0, 5, 7210, 13, "A", "1")]), 2)  # offset 4 is nearly two hours behind
    assert _pairs(job.close(spark)) == [(0, 1), (3, 5)]
    assert [r.offset for r in job.arrivals.late(spark).collect()] == [4]
    assert [(r.batch_id, r.late_rows, r.total_late_rows) for r in job.arrivals.late_counts(spark).orderBy("batch_id").collect()] == [(0, 0, 0), (1, 0, 0), (2, 1, 1)]
    # The input goes on after all: what was matched at its supposed end is matched anew.
    job(readings(spark, [(0, 6, 7205, 1, "A", "1")]), 3)
    assert _pairs(job.close(spark)) == [(0, 1), (3, 6)]


def test_only_rows_that_can_still_match_stay_open(spark, scratch):
    job = RepetitionAlerts(Arrivals(scratch, delay_ms=3_600_000), streams.cold_by_rule(PAIR), 2, streams.device_alerts, ("device_type", "device_id"))
    job(readings(spark, [(0, 0, 100, 10, "B", "1"), (0, 1, 3590, 11, "A", "1"), (0, 2, 3610, 12, "A", "1"), (0, 3, 7200, 12, "C", "1")]), 0)
    assert [r.offset for r in spark.read.parquet(f"{scratch}/open").collect()] == [1]
    assert _pairs(job.close(spark)) == [(1, 2)]


def test_windows_are_counted_once_complete(spark, scratch):
    rows = [(0, i, t, 5 + i, "A", "1") for i, t in enumerate([0, 14, 15, 29, 7000, 16, 9000])]
    job = WindowCounts(Arrivals(scratch, delay_ms=60_000, step_ms=15_000), windows.device_window_counts)
    job(readings(spark, rows[:4]), 0)
    job(readings(spark, rows[4:5]), 1)
    job(readings(spark, rows[5:]), 2)  # the reading at 16 s is late
    got = sorted((r.window_start.minute * 60 + r.window_start.second, r.n) for r in job.close(spark).where("n > 1").collect())
    assert got == [(0, 2), (15, 2)] and job.close(spark).count() == 4


def test_fan_out_writes_both_tables(spark, scratch):
    job = streams.RoutedFanOut(scratch)
    first = [(3, 0, 0, 10, "A", "1"), (0, 1, 30, 11, "A", "1"), (1, 1, 30, 11, "A", "1"), (0, 2, 31, 5, "B", "1"), (0, 3, 32, 5, "A", "01")]
    job(readings(spark, first), 0)
    job(readings(spark, [(0, 4, 40_000, 30, "A", "1")]), 1)
    job(readings(spark, [(0, 5, 50, 9, "A", "1"), (2, 6, 30, 11, "A", "1")]), 2)  # both late, the second a retry
    assert _pairs(job.close(spark)) == [(0, 1)]
    assert sorted((r.partition, r.offset) for r in job.readings(spark).collect()) == [(0, 1), (0, 4), (0, 5), (3, 0)]


def test_packets_in_any_order(spark, scratch):
    rnd = random.Random(8)
    rows = [(BASE + dt.timedelta(seconds=rnd.randint(0, 900)), f"p{i:02d}") for i in range(40)]
    ordered = sorted(rows)
    expected = [(ordered[a][1], ordered[b][1]) for a, b in _greedy([t.timestamp() for t, _ in ordered], 2, 60)]
    for name, arrival in (("shuffled", rows),):
        job = PacketAlerts(f"{scratch}/{name}", PAIR)
        for k in range(4):
            part = spark.createDataFrame(arrival[k * 10 : k * 10 + 10], "modificationTime TIMESTAMP, path STRING")
            job(part, k)
            if k == 1:
                job(part, k)
        job(part.limit(0), 4)
        assert sorted((r.first_path, r.last_path) for r in job.alerts(spark).collect()) == sorted(expected)


def test_group_reader_commits_what_it_delivers(spark, scratch):
    rows = [("t", p, o, 10 * o + p, b"x%d" % o) for p in (0, 1) for o in range(6)] + [("other", 0, 0, 1, b"y")]
    commits = spark.createDataFrame([("g", "t", 0, 3, BASE, None), ("h", "t", 0, 1, BASE, None)],
                                    "group_id STRING, topic STRING, partition INT, committed_offset BIGINT, commit_time TIMESTAMP, metadata STRING")
    job = GroupReader(f"{scratch}/first", "g", commits)
    # Out of offset order, with a repeat of the landing and a micro-batch done twice.
    for k, part in enumerate([rows[4:8], rows[:6], rows[4:8], rows[8:]]):
        job(records(spark, part), k)
        if k == 1:
            job(records(spark, part), k)
    assert sorted((r.partition, r.offset) for r in job.records(spark).collect()) == [(0, 3), (0, 4), (0, 5), *[(1, o) for o in range(6)]]
    after = job.commits(spark)
    next_run = GroupReader(f"{scratch}/second", "g", after)
    next_run(records(spark, rows), 0)
    assert next_run.records(spark).count() == 0
    other = GroupReader(f"{scratch}/third", "h", after)
    other(records(spark, rows), 0)
    assert sorted((r.partition, r.offset) for r in other.records(spark).collect()) == [*[(0, o) for o in range(1, 6)], *[(1, o) for o in range(6)]]


def test_latest_state_ignores_arrival_order(spark, scratch):
    rows = [(1, 5, 10, 20, "A", "1"), (0, 9, 10, 21, "A", "1"), (0, 1, 5, 22, "A", "1"), (0, 2, 3, 23, "a", "1"), (0, 7, 10, 24, "A", "1")]
    for order in (rows, rows[::-1]):
        job = LatestReadings(f"{scratch}/{order[0][1]}")
        for k, row in enumerate(order):
            job(readings(spark, [row]), k)
        assert sorted((r.device_type, r.partition, r.offset, r.temp) for r in job.state(spark).collect()) == [("A", 0, 7, 24), ("a", 0, 2, 23)]


def test_replay_keeps_the_order_of_time(spark):
    table = spark.createDataFrame([(None, 0), *[(BASE + dt.timedelta(seconds=s), s) for s in (5, 50, 95, 99)]], "at TIMESTAMP, n INT")
    seen = {}
    replay(table, "at", lambda batch, k: seen.__setitem__(k, sorted(r.n for r in batch.collect())), parts=2)
    assert seen == {0: [0, 5, 50], 1: [95, 99]}


def test_stream_on_the_console(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/in")
    query = print_stream(spark.readStream.schema("id BIGINT").parquet(f"{scratch}/in"), f"{scratch}/progress")
    query.awaitTermination()
    assert query.exception() is None and sum(p["numInputRows"] for p in query.recentProgress) == 3


def test_repeats_of_stored_records_are_found_in_one_pass(spark):
    rows = [("t", 0, 5, 1, b"new"), ("t", 0, 5, 1, b"new"), ("t", 0, 2, 1, b"stored"), ("t", 0, 3, 1, b"came late"), ("t", 1, 2, 1, None), (None, 0, 2, 1, b"no topic"), (None, 0, 2, 1, b"no topic")]
    stored = [("t", 0, 2, 1, b"stored"), ("t", 0, 4, 1, b"stored"), (None, 0, 2, 1, b"no topic")]
    found = first_time(records(spark, rows), records(spark, stored))
    assert sorted((r.topic or "", r.partition, r.offset) for r in found.collect()) == [("", 0, 2), ("t", 0, 3), ("t", 0, 5), ("t", 1, 2)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Scan ExistingRDD") == 2
