"""Tasks stay small on large tables: rows are dealt out by their number, and payloads are read the short way."""

import pytest
from pyspark.sql import functions as F

from driftwatch import session
from driftwatch.functions import text
from driftwatch.operators import patterns
from driftwatch.operators import windows as windows_of
from driftwatch.operators.readings import distinct_readings
from driftwatch.operators.rules import scoped_readings
from driftwatch.plans import routing
from tests.helpers import BASE, readings, records, seconds


def _landed(spark, folder, n=400):
    ms = int(BASE.timestamp() * 1000)
    payload = b'{"deviceType":"A","temp":%d,"deviceID":"%d","timestamp":%d}'
    rows = [("device-readings", 0, i, i, payload % (i % 50, i % 7, ms + 15_000 * i)) for i in range(n)]
    records(spark, rows).write.parquet(f"{folder}/topic_records.parquet")


@pytest.mark.parametrize("job", [routing.side_output_tags, routing.split_routes, routing.type_a_readings])
def test_more_rows_get_more_tasks(spark, scratch, monkeypatch, job):
    monkeypatch.setattr(session, "TASK_ROWS", 20)
    _landed(spark, scratch)
    found = job(spark, scratch).select("*", F.spark_partition_id().alias("task"))
    sizes = [r["count"] for r in found.groupBy("task").count().collect()]
    assert sum(sizes) == 400 and len(sizes) > 12 and max(sizes) < 80


def test_fleet_windows_count_by_device_first(spark):
    rows = [(0, i, i % 20, i % 40, "A", str(i % 6)) for i in range(240)]
    found = windows_of.fleet_window_counts(readings(spark, rows), rows=240)
    want = {s: [r for r in rows if r[2] // 15 * 15 == s] for s in (0, 15)}
    assert {seconds(r.window_start): (r.n, r.cold, r.devices) for r in found.collect()} == {
        s: (len(x), sum(r[3] < 21 for r in x), len({r[5] for r in x})) for s, x in want.items()}


def test_flat_payloads_skip_the_full_parse(spark):
    names = ["a", "b"]
    texts = ['{"a":"x","b":12}', '{"a":true,"b":1.50}', '{"a":{"a":1},"b":2}', '{"a":"x","b":2} {}', '{"a":"\\u0041","b":2}', "{'a':1}", "7"]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING").select("i", text.flat_object_texts("t", names).alias("o"))
    plain = found.select("i", *[text.is_plain_text(F.col("o")[n]).alias(n) for n in names]).orderBy("i").collect()
    assert [(r.a, r.b) for r in plain] == [(True, True)] + [(False, False)] * 6


def test_payloads_of_one_format_share_a_shape(spark):
    texts = ['{"a:1,": "x:5,", "b":12}', '{"a:1,": "", "b":-7}', '{"a":007,"b":1}', '{"a":1.5,"b":1}', '{"a":"\\"","b":1}']
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING").select("i", text.json_shape("t").alias("s"))
    assert [r.s for r in found.orderBy("i").collect()] == ['{"a:1,": "0", "b":0}'] * 2 + texts[2:]


def test_detector_tasks_stay_small(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 20)
    # Half of the readings have no device, and nulls are a key of their own.
    rows = [(0, i, 40 * i, 5, "A" if i % 2 else None, "1") for i in range(400)]
    found = patterns.detect(readings(spark, rows), F.lit(True), patterns.Rule(2, 90_000), ["device_type", "device_id"], chunk_rows=10)
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 200 and len(sizes) > 8 and max(sizes) < 50


def test_readings_too_warm_for_any_rule_are_not_shuffled(spark):
    rules = spark.createDataFrame([(1, "a", 2, 60_000, 5, None, None, True), (2, "b", 2, 60_000, 21, "A", None, True), (3, "broken", 0, 60_000, 90, None, None, True)],
                                  "rule_id BIGINT, rule_name STRING, occurrences INT, duration_ms BIGINT, below_temp INT, device_type STRING, device_id STRING, per_device BOOLEAN")
    rows = [(0, i, i, i, "A" if i % 2 else "B", "1") for i in range(40)]
    paired = scoped_readings(distinct_readings(readings(spark, rows)), rules)
    assert sorted((r.rule_id, r.temp) for r in paired.collect()) == [*[(1, t) for t in range(5)], *[(2, t) for t in range(1, 21, 2)]]
    plan = paired._jdf.queryExecution().optimizedPlan().toString()
    assert "< 21" in plan[plan.index("RepartitionByExpression"):]
