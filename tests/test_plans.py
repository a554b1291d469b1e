"""Every named job runs over the smallest landed tables and returns its documented columns."""

import pytest

from driftwatch.plans import alerts, ingest, log


def test_valid_and_rejects_partition_the_topic(spark, data_root):
    d = f"{data_root}/sf0.001"
    valid = ingest.valid_readings(spark, d).count()
    rejects = ingest.reading_rejects(spark, d).count()
    envelope = ingest.json_envelope(spark, d).count()
    assert valid + rejects == envelope


def test_matches_have_n_event_rows(spark, data_root):
    d = f"{data_root}/sf0.001"
    detail = alerts.match_event_rows(spark, d)
    per_match = detail.groupBy("rule_id", "first_partition", "first_offset").count()
    rules = spark.read.parquet(f"{d}/alert_rules.parquet").select("rule_id", "occurrences").distinct()
    assert per_match.join(rules, "rule_id").where("count <> occurrences").count() == 0
    assert per_match.count() > 0
