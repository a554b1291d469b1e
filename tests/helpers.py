"""Builders for small input tables used across the tests."""

import datetime as dt

from pyspark.sql import functions as F

from driftwatch.sources.topic import RECORD_SCHEMA

BASE = dt.datetime(2026, 3, 2, 12, 0, 0, tzinfo=dt.timezone.utc)


def records(spark, rows):
    """rows: (topic, partition, offset, seconds_after_base, value bytes or None[, key])."""
    data = []
    for r in rows:
        topic, partition, offset, sec, value = r[:5]
        key = r[5] if len(r) > 5 else None
        data.append((key, value, topic, partition, offset, BASE + dt.timedelta(seconds=sec), 0))
    return spark.createDataFrame(data, RECORD_SCHEMA)


def readings(spark, rows):
    """rows: (partition, offset, seconds, temp, device_type, device_id[, log_seconds])."""
    data = []
    for r in rows:
        partition, offset, sec, temp, dtype, did = r[:6]
        log_sec = r[6] if len(r) > 6 else sec
        data.append(("device-readings", partition, offset, BASE + dt.timedelta(seconds=log_sec),
                     BASE + dt.timedelta(seconds=sec), dtype, did, temp))
    schema = ("topic STRING, partition INT, offset BIGINT, log_ts TIMESTAMP, ts TIMESTAMP, "
              "device_type STRING, device_id STRING, temp INT")
    return spark.createDataFrame(data, schema)


def seconds(ts):
    """Seconds after BASE of a collected timestamp (naive values are UTC in these tests)."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return (ts - BASE).total_seconds()


def ts_col(sec):
    return F.lit(BASE + dt.timedelta(seconds=sec))
