"""A table with the newest reading of every device."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.streaming.tables import read_parts, write_part

DEVICE = ["device_type", "device_id"]
STATE_SCHEMA = "device_type STRING, device_id STRING, ts TIMESTAMP, temp INT, log_ts TIMESTAMP, partition INT, offset BIGINT"


def newest(readings: DataFrame) -> DataFrame:
    """Per device its reading with the largest event time; equal times go to the smallest partition, then offset."""
    rank = F.struct("ts", (-F.col("partition")).alias("p"), (-F.col("offset")).alias("o"))
    columns = ["ts", "temp", "log_ts", "partition", "offset"]
    return readings.groupBy(*DEVICE).agg(F.max_by(F.struct(*columns), rank).alias("r")).select(*DEVICE, *[f"r.{c}" for c in columns])


@dataclass(frozen=True)
class LatestReadings:
    """Merges each micro-batch into the current state: one row per device, whatever order readings arrive in.

    Each micro-batch writes the state after it, from the state before it, so doing it again changes nothing.
    """

    folder: str

    def __call__(self, readings: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch; to be given to ``foreachBatch``."""
        update = newest(readings)
        write_part(newest(update.unionByName(self.state(readings.sparkSession, batch_id))), self.folder, "state", batch_id)

    def state(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The current rows (as micro-batch ``before`` found them)."""
        states = read_parts(spark, self.folder, "state", STATE_SCHEMA)
        if before is not None:
            states = states.where(F.col("batch_id") < before)
        last = states.agg(F.max("batch_id")).first()[0]
        return states.where(F.col("batch_id") == F.lit(-1 if last is None else last)).drop("batch_id")
