"""Incidents: successive alerts of one rule and device, joined while little time passes between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.operators.ordered import with_running_by_time
from driftwatch.session import MICROS_PER_HOUR, cut_lineage, epoch_us

SEQUENCE = ["rule_id", "device_type", "device_id"]
ORDER = ["first_ts", "first_partition", "first_offset"]


def incidents(alerts: DataFrame, quiet_ms: int = 600_000, width_us: int = MICROS_PER_HOUR) -> DataFrame:
    """Join an alert to the one before it when it begins at most ``quiet_ms`` after that one's last reading.

    Alerts of one rule and device never overlap, so the largest ``last_ts`` so far is that of the alert before. Both
    this and the number of the incident are running aggregates over time buckets: a rule over the whole fleet, which
    may raise most alerts, is spread over many tasks.
    """
    lowest = F.array_min(F.transform(F.split("temps", " "), lambda t: t.cast("int")))
    staged = cut_lineage(alerts.select(*SEQUENCE, *ORDER, "last_ts", lowest.alias("min_temp")))
    before = with_running_by_time(staged, SEQUENCE, ORDER, "last_ts", "_last_end", how="max", inclusive=False, width_us=width_us)
    joins = F.coalesce(epoch_us("first_ts") - epoch_us("_last_end") <= quiet_ms * 1000, F.lit(False))
    opened = cut_lineage(before.select(*staged.columns, (~joins).cast("int").alias("_opens")))
    numbered = with_running_by_time(opened, SEQUENCE, ORDER, "_opens", "_incident", how="sum", width_us=width_us)
    joined = numbered.groupBy(*SEQUENCE, "_incident").agg(
        F.min(F.struct(*ORDER)).alias("_first"), F.max("last_ts").alias("end_ts"), F.count("*").alias("alerts"), F.min("min_temp").alias("min_temp"))
    return joined.select(*SEQUENCE, F.col("_first.first_ts").alias("start_ts"), "end_ts", "_first.first_partition", "_first.first_offset", "alerts", "min_temp")
