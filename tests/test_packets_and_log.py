"""Edge packets, consumer positions, offset gaps and rules, from small made-up tables."""

import datetime as dt

from driftwatch.operators import rules
from driftwatch.sources import topic
from tests.helpers import BASE, readings, records

PACKET_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY, "
    "attributes ARRAY<STRUCT<key: STRING, value: STRING>>"
)


def _packets(spark, items):
    rows = []
    for i, (content, attrs) in enumerate(items):
        rows.append((f"file:/drop/p{i:02d}.dat", BASE + dt.timedelta(seconds=10 * i), len(content), content, attrs))
    return spark.createDataFrame(rows, PACKET_SCHEMA)


# Packet contents are made up for the test: JSON, JSON lines, CSV, Latin-1, BOM, empty and junk.
ITEMS = [
    (b'{"deviceType":"A","temp":12,"deviceID":"1","timestamp":1772452800000}',
     [("uuid", "u0"), ("mime.type", "application/json"), ("s2s.host", "gw-1")]),
    (b'{"deviceType":"A","temp":13,"deviceID":"1","timestamp":1772452801000}\n'
     b'{"deviceType":"A","temp":"x","deviceID":"1","timestamp":1772452802000}\n', None),
    (b"A,14,1,1772452803000\nB,15,2\n", [("uuid", "u2")]),
    (b"\xef\xbb\xbf" + b'{"deviceType":"B","temp":40,"deviceID":"3","timestamp":1772452804000}', None),
    (b'{"deviceType":"\xe9","temp":1}', None),
    (b"", None),
    (b"\n\n", None),
    (b'{"deviceType":"A","temp":12,"deviceID":"1","timestamp":1772452800000}', None),
]


COMMIT_SCHEMA = "group_id STRING, topic STRING, partition INT, committed_offset BIGINT, commit_time TIMESTAMP, metadata STRING"


def _commits(spark):
    def t(s):
        return BASE + dt.timedelta(seconds=s)

    rows = [
        ("g", "t1", 0, 5, t(1), None), ("g", "t1", 0, 5, t(1), None),  # identical repeat
        ("g", "t1", 0, 7, t(5), ""), ("g", "t1", 0, 6, t(5), "x"),  # tie on time: larger offset wins
        ("g", "t1", 1, 3, t(2), None), ("h", "t2", 0, 1, t(3), None),
    ]
    return spark.createDataFrame(rows, COMMIT_SCHEMA)


def _log(spark):
    rows = [("t1", 0, o, o, b"v") for o in range(0, 10)] + [("t1", 1, o, o, b"v") for o in (0, 1, 2, 3, 4, 8)]
    rows += [("t1", 2, o, o, b"v") for o in (5, 6)] + [("t1", 0, 9, 9, b"v")]  # landing repeat of offset 9
    return records(spark, rows)


def test_positions_lag_and_unread_records(spark):
    pos = {(r.group_id, r.topic, r.partition): r for r in topic.positions_in_force(_commits(spark)).collect()}
    assert pos[("g", "t1", 0)].committed_offset == 7 and pos[("g", "t1", 0)].commits == 3
    lag = {(r.group_id, r.partition): r.lag for r in topic.consumer_lag(_commits(spark), _log(spark)).collect()}
    assert lag[("g", 0)] == 3 and lag[("g", 1)] == 6
    unread = sorted((r.partition, r.offset) for r in topic.unread_records(_log(spark), _commits(spark), "g").collect())
    assert unread == [(0, 7), (0, 8), (0, 9), (1, 3), (1, 4), (1, 8), (2, 5), (2, 6)]


def test_offset_gaps_across_ranges(spark, monkeypatch):
    monkeypatch.setattr(topic, "OFFSET_BUCKET", 2)
    gaps = sorted((r.partition, r.after_offset, r.next_offset, r.missing) for r in topic.offset_gaps(_log(spark)).collect())
    assert gaps == [(1, 4, 8, 3)]


def test_landing_dedup_is_idempotent(spark):
    once = topic.dedup_landed(_log(spark))
    assert once.count() == 18 and topic.dedup_landed(once).count() == 18


RULE_SCHEMA = (
    "rule_id BIGINT, rule_name STRING, occurrences INT, duration_ms BIGINT, below_temp INT, "
    "device_type STRING, device_id STRING, per_device BOOLEAN, created_at TIMESTAMP"
)


def test_rule_validation_and_scoped_matches(spark):
    rows = [
        (1, "pair-any ", 2, 60000, 21, None, None, False, BASE),
        (2, "pair-a1", 2, 60000, 21, "A", "1", True, BASE),
        (3, "bad-n", 0, 60000, 21, None, None, True, BASE),
        (4, "bad-d", 2, 0, 21, None, None, True, BASE),
        (5, "no-temp", 2, 60000, None, None, None, True, BASE),
        (6, "unknown", 2, 60000, 21, None, None, None, BASE),
        (7, "single-b", 1, 1000, 50, "B", None, True, BASE),
    ]
    table = spark.createDataFrame(rows, RULE_SCHEMA)
    checked = {r.rule_id: (r.valid, r.reason, r.rule_name) for r in rules.validate_rules(table).collect()}
    assert checked[1] == (True, None, "pair-any ")
    assert [checked[i][1] for i in (3, 4, 5, 6)] == ["occurrences", "duration", "below_temp", "per_device"]
    df = readings(spark, [(0, 0, 0, 10, "A", "1"), (0, 1, 5, 10, "A", "2"), (0, 2, 6, 10, "A", "1"), (0, 3, 7, 30, "B", "9")])
    got = sorted(
        (r.rule_id, r.key_type, r.key_id, tuple(e.offset for e in r.events))
        for r in rules.rule_matches(df, table).collect()
    )
    assert got == [(1, None, None, (0, 1)), (2, "A", "1", (0, 2)), (7, "B", "9", (3,))]


def test_trace_lines_and_run_metrics(spark):
    # Made-up records: a reading, a number, a null value and invalid UTF-8.
    recs = records(spark, [
        ("device-readings", 0, 1, 0, b'{"a":1}'), ("number-values", 0, 2, 1, b"57"),
        ("number-values", 0, 3, 2, None), ("device-readings", 0, 4, 3, b"\xff"),
    ])
    trace, observation = topic.observe_trace(topic.record_trace(recs))
    lines = sorted(r.line.split(" ", 1)[1] for r in trace.collect())
    assert lines == sorted(['57', '{"a":1}', 'null', '�'])
    metrics = observation.get
    assert metrics["rows"] == 4 and metrics["device-readings"] == 2 and metrics["number-values"] == 2
