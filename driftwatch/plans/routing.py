"""Filtering and routing jobs over distinct readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftwatch.operators import routing
from driftwatch.operators.readings import READING_COLUMNS
from driftwatch.plans.ingest import load_distinct_readings
from driftwatch.session import scratch_path
from driftwatch.sources.topic import read_records

VIEW = routing.READING_VIEW


def cold_readings(spark: SparkSession, data_dir: str, below: int = 21) -> DataFrame:
    """Every reading with temp strictly below 21."""
    return routing.cold_readings(load_distinct_readings(spark, data_dir), below)


def type_a_readings(spark: SparkSession, data_dir: str, device_type: str = "A") -> DataFrame:
    """Readings of devices whose type is exactly 'A'."""
    return routing.type_readings(load_distinct_readings(spark, data_dir), device_type)


def split_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-A readings labelled with their route list, the one-element list of the device ID."""
    typed = routing.type_readings(load_distinct_readings(spark, data_dir))
    return routing.split_routes(typed).select("routes", *VIEW)


def select_route(spark: SparkSession, data_dir: str, route: str = "1") -> DataFrame:
    """Type-A readings of one route (exact text: '01' is not '1')."""
    typed = routing.type_readings(load_distinct_readings(spark, data_dir))
    return routing.select_route(routing.split_routes(typed), route).select(*VIEW)


def side_output_tags(
    spark: SparkSession, data_dir: str, device: str = "1", tag: str = "device01-output"
) -> DataFrame:
    """Type-A readings tagged for the side output of one device; other rows untagged."""
    typed = routing.type_readings(load_distinct_readings(spark, data_dir))
    tagged = routing.tag_side_output(typed, routing.device_side_output(device, tag))
    return tagged.select("tag", *VIEW)


def route_partitioned_store(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Store type-A readings one folder per route in one pass, and read them back with text routes.

    Without ``folder`` the store goes to a fresh folder under the session's
    shared checkpoint folder.
    """
    target = folder or scratch_path(spark, "routes")
    typed = routing.of_type(load_distinct_readings(spark, data_dir)).select(*READING_COLUMNS)
    routing.write_by_route(typed, target, rows=read_records(spark, data_dir).count())
    schema = (
        "topic STRING, partition INT, offset BIGINT, log_ts TIMESTAMP, ts TIMESTAMP, "
        "device_type STRING, device_id STRING, temp INT"
    )
    return routing.read_routes(spark, target, schema).select("route", *READING_COLUMNS)


def republish_readings(spark: SparkSession, data_dir: str, topic_name: str = "device-readings-clean") -> DataFrame:
    """Clean readings re-encoded as keyless JSON messages for a clean topic, event time in the payload."""
    from driftwatch.sources.sinks import encode_readings

    return encode_readings(load_distinct_readings(spark, data_dir), topic_name)

