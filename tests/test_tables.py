"""Writing steps: positions upsert, record merge without loss on rerun, route-partitioned store, republish."""

import datetime as dt
import json

from pyspark.sql import functions as F

from driftwatch.operators import readings as R
from driftwatch.operators import routing
from driftwatch.sources import sinks, topic
from tests.helpers import BASE, readings, records

COMMIT_SCHEMA = "group_id STRING, topic STRING, partition INT, committed_offset BIGINT, commit_time TIMESTAMP, metadata STRING"


def test_positions_upsert_equals_compaction(spark, scratch):
    t = [BASE + dt.timedelta(seconds=s) for s in range(6)]
    first = [("g", "t", 0, 5, t[0], None), ("g", "t", 1, 2, t[1], None)]
    later = [("g", "t", 0, 9, t[3], "m"), ("g", "t", 2, 4, t[4], None)]
    table = f"{scratch}/positions"
    topic.upsert_positions(spark, spark.createDataFrame(first, COMMIT_SCHEMA), table)
    merged = topic.upsert_positions(spark, spark.createDataFrame(later, COMMIT_SCHEMA), table)
    at_once = topic.positions_in_force(spark.createDataFrame(first + later, COMMIT_SCHEMA))
    cols = ["group_id", "topic", "partition", "committed_offset", "commit_time", "commits"]
    expected = sorted(at_once.select(*cols).collect())
    assert sorted(merged.select(*cols).collect()) == expected
    again = topic.upsert_positions(spark, spark.createDataFrame(later + later, COMMIT_SCHEMA), table)  # a rerun
    assert sorted(again.select(*cols).collect()) == expected


def test_commits_after_processing_skip_read_records(spark):
    recs = records(spark, [("t", 0, o, o, b"v") for o in range(5)] + [("t", 1, 7, 7, b"v")])
    commits = topic.commits_after(recs, "g", F.lit(BASE))
    positions = {(r.partition, r.committed_offset) for r in commits.collect()}
    assert positions == {(0, 5), (1, 8)}
    assert topic.unread_records(recs, commits, "g").count() == 0


def test_merge_records_is_idempotent(spark, scratch):
    table = f"{scratch}/records"
    batch = records(spark, [("t", 0, 1, 0, b"a"), ("t", 0, 1, 0, b"a"), ("t", 0, 2, 0, None)])
    topic.merge_new_records(spark, batch, table)
    topic.merge_new_records(spark, batch, table)  # a rerun adds nothing
    topic.merge_new_records(spark, records(spark, [("t", 0, 3, 0, b"c")]), table)
    assert sorted(r.offset for r in spark.read.parquet(table).collect()) == [1, 2, 3]


def test_route_store_keeps_text_routes(spark, scratch):
    # Made-up IDs, including a trailing NUL and a slash, which are not valid as plain folder names.
    rows = [(0, 0, 0, 10, "A", "1"), (0, 1, 1, 11, "A", "01"), (0, 2, 2, 12, "A", "1"), (0, 3, 3, 13, "A", "a/b"),
            (0, 4, 4, 14, "A", "1\x00")]
    df = readings(spark, rows)
    folder = f"{scratch}/routes"
    routing.write_by_route(df, folder)
    schema = ("topic STRING, partition INT, offset BIGINT, log_ts TIMESTAMP, ts TIMESTAMP, "
              "device_type STRING, device_id STRING, temp INT")
    back = routing.read_routes(spark, folder, schema)
    assert sorted((r.route, r.offset) for r in back.collect()) == [
        ("01", 1), ("1", 0), ("1", 2), ("1\x00", 4), ("a/b", 3)]
    assert sorted(r.offset for r in routing.read_routes(spark, folder, schema, "01").collect()) == [1]
    assert sorted(r.offset for r in routing.read_routes(spark, folder, schema, "1\x00").collect()) == [4]
    assert sorted(r.offset for r in routing.read_routes(spark, folder, schema, "1").collect()) == [0, 2]


def test_republished_messages_round_trip(spark):
    # Made-up readings, one with a NUL character in its ID.
    df = readings(spark, [(0, 0, 1.5, -3, "A", "1\x00"), (0, 1, 2, 40, "Ｂ", "7")])
    msgs = sinks.encode_readings(df, "clean").collect()
    decoded = sorted(json.loads(bytes(m.value).decode("utf-8"))["deviceID"] for m in msgs)
    assert decoded == ["1\x00", "7"] and all(m.key is None and m.topic == "clean" for m in msgs)
    again = records(spark, [("device-readings", 0, i, 0, bytes(m.value)) for i, m in enumerate(msgs)])
    back = sorted((r.device_id, r.temp) for r in R.valid_readings(again).collect())
    assert back == [("1\x00", -3), ("7", 40)]
    epoch_ms = int((BASE + dt.timedelta(seconds=1.5)).timestamp() * 1000)
    assert any(json.loads(bytes(m.value))["timestamp"] == epoch_ms for m in msgs)
