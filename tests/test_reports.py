"""Incidents, the cold timeline, payload fields and gateway reports, compared with plain models on small made-up tables."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from driftwatch.operators import incidents, readings, timeline
from driftwatch.plans import alerts, ingest
from driftwatch.sources.sinks import write_table
from driftwatch.streaming.latest import newest
from tests.helpers import BASE, records, seconds
from tests.helpers import readings as reading_rows

ALERTS = ("rule_id BIGINT, device_type STRING, device_id STRING, first_ts TIMESTAMP, last_ts TIMESTAMP, "
          "first_partition INT, first_offset BIGINT, temps STRING")


def _alerts(spark, rng):
    data = []
    for key in [(1, "A", "1"), (1, "A", None), (2, None, None), (2, "", "")]:
        at = 0
        for i in range(60):
            at += rng.choice([0, 5, 599, 600, 601, 5000])
            end = at + rng.choice([0, 30])
            data.append((*key, BASE + dt.timedelta(seconds=at), BASE + dt.timedelta(seconds=end), 0, i, f"{rng.randint(-9, 20)} 20"))
            at = end
    return spark.createDataFrame(data, ALERTS), data


@pytest.mark.parametrize("quiet_ms", [0, 600_000])
def test_incidents_equal_a_plain_scan(spark, quiet_ms):
    table, data = _alerts(spark, random.Random(quiet_ms))
    want, last = [], {}
    for rule, kind, device, first, end, _, offset, temps in data:
        low = min(int(t) for t in temps.split())
        open_one = last.get((rule, kind, device))
        if open_one and (first - open_one[1]).total_seconds() * 1000 <= quiet_ms:
            open_one[1:4] = [end, open_one[2] + 1, min(open_one[3], low)]
        else:
            open_one = last[(rule, kind, device)] = [offset, end, 1, low]
            want.append(((rule, kind, device), open_one))
    got = incidents.incidents(table, quiet_ms, width_us=300_000_000).collect()
    assert sorted((repr((r.rule_id, r.device_type, r.device_id)), r.first_offset, seconds(r.end_ts), r.alerts, r.min_temp) for r in got) == sorted(
        (repr(key), offset, seconds(end), n, low) for key, (offset, end, n, low) in want)


def test_timeline_equals_a_plain_scan(spark):
    rng = random.Random(5)
    rows = [(i % 3, i, rng.randint(0, 900), rng.choice([5, 20, 21, 30, None]), rng.choice(["A", None]), str(rng.randint(0, 4))) for i in range(700)]
    first = {}
    for partition, offset, sec, temp, kind, device in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        first.setdefault((sec, kind, device), temp is not None and temp < 21)
    cold, want = set(), {}
    for (sec, kind, device), is_cold in first.items():
        if is_cold != ((kind, device) in cold):
            (cold.add if is_cold else cold.remove)((kind, device))
            went = want.setdefault(sec, [0, 0, 0])
            went[0 if is_cold else 1] += 1
        if sec in want:
            want[sec][2] = len(cold)
    got = timeline.state_timeline(reading_rows(spark, rows), F.col("temp") < 21, width_us=60_000_000).collect()
    assert {seconds(r.ts): [r.entered, r.left, r.inside] for r in got} == want
    assert timeline.state_timeline(reading_rows(spark, rows[:0]), F.col("temp") < 21).count() == 0


def test_fields_by_type(spark):
    payloads = [
        b'{"a":1,"a":"x","a":2.5,"b":{"c":1,"c":2},"t\\u0061":"{\\"q\\":1}","e":true,"f":null,"g":["s"],"":-1}',
        b'{ "a" : 7 , "A":"7", " a":false}',
        b"{}", b"57", b'{"z":1},{"y":2}', b'{"z":1}] {}', b'{\\"z":1}', b"{'z':1}", b'{"z":01}', b'{"z":"\xff"}', None,
    ]
    rows = [("device-readings", 0, i, i, v) for i, v in enumerate(payloads)]
    found = readings.field_inventory(records(spark, rows + rows[:2] + [("number-values", 0, 0, 0, b'{"n":1}')])).collect()
    assert {(r.field, r.json_type): (r.records, seconds(r.first_log_ts), seconds(r.last_log_ts)) for r in found} == {
        ("a", "number"): (2, 0, 1), ("a", "string"): (1, 0, 0), ("b", "object"): (1, 0, 0), ("ta", "string"): (1, 0, 0), ("e", "boolean"): (1, 0, 0),
        ("f", "null"): (1, 0, 0), ("g", "array"): (1, 0, 0), ("", "number"): (1, 0, 0), ("A", "string"): (1, 1, 1), (" a", "boolean"): (1, 1, 1)}


def test_a_rerun_replaces_the_table(spark, scratch):
    for n in (5, 3):
        assert write_table(spark.range(n), f"{scratch}/t").count() == n


def test_reports_agree_with_their_sources(spark, data_root):
    folder = f"{data_root}/sf0.001"
    assert alerts.alert_incidents(spark, folder).agg(F.sum("alerts")).first()[0] == alerts.rule_table_alerts(spark, folder).count()
    last = alerts.fleet_cold_timeline(spark, folder).orderBy(F.desc("ts")).first()
    usable = readings.without_clock_faults(ingest.load_valid_readings(spark, folder))
    assert last.cold_devices == newest(usable).where("temp < 21").count()
