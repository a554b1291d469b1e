"""Named jobs on one small, made-up log whose results are worked out by hand."""

import json

import pytest

from driftwatch.plans import alerts, ingest, routing
from tests.helpers import BASE, records

START_MS = int(BASE.timestamp() * 1000)
RULES = ("rule_id BIGINT, rule_name STRING, occurrences INT, duration_ms BIGINT, below_temp INT, device_type STRING, device_id STRING, "
         "per_device BOOLEAN")


def _reading(partition, offset, log_sec, dtype, device, temp, sec):
    payload = {"deviceType": dtype, "deviceID": device, "temp": temp, "timestamp": START_MS + sec * 1000}
    return "device-readings", partition, offset, log_sec, json.dumps(payload).encode()


@pytest.fixture
def log(spark, scratch):
    rows = [
        _reading(0, 0, 0, "A", "1", 10, 0),
        _reading(0, 1, 30, "A", "1", 20, 30),
        _reading(0, 2, 40, "A", "01", 21, 40),
        _reading(0, 3, 50, "B", "1", 5, 50),
        _reading(0, 4, 60, "A", "1", 30, 20),  # behind the reading of second 30
        _reading(0, 5, 70, "A", "2", 30, 200),  # stamped 130 s ahead
        ("device-readings", 0, 6, 80, None),
        ("device-readings", 0, 7, 90, b'{"deviceType":'),
        _reading(1, 0, 100_000, "A", "1", 30, 100_000),
        _reading(1, 1, 100_010, "A", "2", 30, 99_000),  # more than ten minutes behind
        ("number-values", 0, 0, 5, b"x"),
    ]
    records(spark, rows).write.parquet(f"{scratch}/topic_records.parquet")
    rules = [(1, "pair", 2, 60_000, 21, None, None, True), (2, "fleet", 3, 60_000, 21, None, None, False),
             (3, "none", 0, 1, 21, None, None, True)]
    spark.createDataFrame(rules, RULES).write.parquet(f"{scratch}/alert_rules.parquet")
    return str(scratch)


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_filters_and_routes(spark, log):
    place = ("partition", "offset")
    of_device_1 = [(0, 0), (0, 1), (0, 4), (1, 0)]
    assert _rows(routing.cold_readings(spark, log), *place) == [(0, 0), (0, 1), (0, 3)]
    assert _rows(routing.type_a_readings(spark, log), *place) == [(0, 0), (0, 1), (0, 2), (0, 4), (0, 5), (1, 0), (1, 1)]
    assert _rows(routing.split_routes(spark, log).where("temp = 21"), "offset", "routes") == [(2, ["01"])]
    assert _rows(routing.select_route(spark, log), *place) == of_device_1
    tags = routing.side_output_tags(spark, log)
    assert _rows(tags.where("tag = 'device01-output'"), *place) == of_device_1
    assert _rows(tags.where("tag is null"), *place) == [(0, 2), (0, 5), (1, 1)]


def test_clocks_and_order(spark, log):
    assert _rows(ingest.clock_fault_readings(spark, log), "offset", "reason", "skew_ms") == [(5, "ahead", 130_000)]
    assert _rows(ingest.out_of_order_readings(spark, log), "partition", "offset", "behind_ms") == [(0, 4, 10_000)]
    assert _rows(ingest.late_rows_by_watermark(spark, log), "partition", "offset", "behind_ms") == [(1, 1, 400_000)]
    lags = _rows(ingest.event_time_choice(spark, log).where("partition = 0 and offset > 2"), "offset", "lag_ms")
    assert lags == [(3, 0), (4, 40_000), (5, -130_000)]


def test_rejects_are_counted_by_reason(spark, log):
    counts = _rows(ingest.reject_reason_counts(spark, log), "topic", "reason", "n")
    assert counts == [("device-readings", "empty", 1), ("device-readings", "malformed", 1), ("number-values", "not_integer", 1)]


def test_rule_alerts_by_device_and_hour(spark, log):
    # Rule 1 pairs cold readings of one device; rule 2 takes three of the whole fleet; rule 3 is not valid.
    assert _rows(alerts.rule_table_alerts(spark, log), "rule_id", "first_offset", "last_offset") == [(1, 0, 1), (2, 0, 3)]
    counts = alerts.alert_counts_by_device_hour(spark, log)
    assert _rows(counts.where("rule_id = 1"), "device_type", "device_id", "n") == [("A", "1", 1)]
    assert _rows(counts.where("rule_id = 2"), "n") == [(1,)]
