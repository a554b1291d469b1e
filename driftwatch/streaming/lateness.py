"""Readings behind an event-time watermark that moves once every hour of log time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwatch.operators.readings import clock_fault_reason
from driftwatch.session import cut_lineage, hour_start
from driftwatch.streaming.tables import first_time, read_parts, write_part

_LATE = ("topic STRING, partition INT, offset BIGINT, log_ts TIMESTAMP, ts TIMESTAMP, device_type STRING, device_id STRING, temp INT, hour_number BIGINT")


@dataclass(frozen=True)
class HourlyLateness:
    """Sets aside readings whose event time is over ``delay_ms`` behind the largest of all earlier log hours.

    The log is cut by the hour in which a record was logged, not by micro-batch, so results don't depend on how
    much each micro-batch takes in. Hours are stored with the largest event time in them and numbered in order.
    Records have to arrive in order of their log hour.
    """

    folder: str
    delay_ms: int = 600_000

    def __call__(self, decoded: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch of decoded records, rejects included; to be given to ``foreachBatch``."""
        spark = decoded.sparkSession
        usable = F.col("reason").isNull() & clock_fault_reason().isNull()
        rows = cut_lineage(decoded.select("topic", "partition", "offset", "log_ts", F.when(usable, F.col("ts")).alias("ts"),
                                          "device_type", "device_id", "temp", hour_start("log_ts").alias("hour")))
        write_part(rows.groupBy("hour").agg(F.max("ts").alias("largest")), self.folder, "hours", batch_id)
        hours = read_parts(spark, self.folder, "hours", "hour TIMESTAMP, largest TIMESTAMP").where(F.col("batch_id") <= batch_id)
        # One row per hour of log, so one task can put them in order.
        in_order = Window.orderBy("hour")
        marks = hours.groupBy("hour").agg(F.max("largest").alias("largest")).select(
            "hour", (F.row_number().over(in_order) - 1).cast("long").alias("hour_number"),
            F.max("largest").over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("seen"))
        late = rows.join(marks, "hour").where(F.unix_micros("ts") < F.unix_micros("seen") - self.delay_ms * 1000).drop("hour", "seen")
        stored = read_parts(spark, self.folder, "late", _LATE).where(F.col("batch_id") < batch_id)
        write_part(first_time(late, stored), self.folder, "late", batch_id)

    def late(self, spark: SparkSession) -> DataFrame:
        """The table of late readings; ``device`` is type and ID in one, and ``batch_id`` the number of the log hour."""
        found = read_parts(spark, self.folder, "late", _LATE).drop("batch_id").withColumnRenamed("hour_number", "batch_id")
        return found.withColumn("device", F.concat_ws("/", "device_type", "device_id"))
