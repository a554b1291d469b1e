"""Payloads and samples that must not depend on luck: deliberately odd texts, made up for the test."""

from pyspark.sql import functions as F

from driftwatch.operators import readings
from driftwatch.sources import topic
from tests.helpers import records

GOOD = b'{"deviceType":"A","temp":1,"deviceID":"1","timestamp":1772452800000}'


def test_text_after_the_object_and_times_outside_timestamp_are_rejected(spark):
    late = GOOD.replace(b"1772452800000", b"9223372036854775807")
    rows = [("device-readings", 0, i, 0, v) for i, v in enumerate([GOOD, GOOD + b"] junk", late, GOOD + b"," + GOOD])]
    text = records(spark, rows).selectExpr("offset", "string(value) AS value")
    staged = readings.with_parsed_reading(text, F.col("value"))
    got = {r["offset"]: (r["_p_parsed"], r["_p_bad_int"]) for r in staged.collect()}
    assert got[0] == (True, False)
    assert not got[1][0] and not got[3][0]
    assert got[2] == (True, True)


def test_trace_sample_ignores_partitioning(spark):
    rows = [("device-readings", i % 3, i // 3, i, b"x") for i in range(3000)]
    trace = topic.record_trace(records(spark, rows + rows[:50]))
    one, many = (sorted(topic.sample_trace(trace.repartition(n), 0.1).collect()) for n in (1, 7))
    assert one == many and 200 < len(one) < 420


def test_stored_sample_draws_repeats_apart_and_shuffles_nothing(spark, scratch):
    rows = [("device-readings", 0, i // 2, 0, b"x") for i in range(6000)]
    records(spark, rows).repartition(3).write.parquet(f"{scratch}/topic_records.parquet")
    sample = topic.sample_stored(topic.read_records(spark, scratch), 0.1)
    offsets = [r["offset"] for r in sample.collect()]
    assert 480 < len(offsets) < 720
    assert sorted(offsets) == sorted(r["offset"] for r in sample.collect())
    # Of 3,000 repeated records, about 30 are drawn twice; drawn together, all of them would be.
    assert 5 < len(offsets) - len(set(offsets)) < 70
    assert "Exchange" not in sample._jdf.queryExecution().executedPlan().toString()
