"""Message sinks: readings re-encoded as topic messages, and writers for live topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def encode_readings(readings: DataFrame, topic_name: str) -> DataFrame:
    """One keyless message per reading: JSON with deviceType, temp, deviceID and timestamp (epoch ms).

    Text is written unchanged and escaped as JSON requires. The message time
    is left to the writer's clock; event time travels in the payload.
    """
    payload = F.to_json(
        F.struct(
            F.col("device_type").alias("deviceType"),
            F.col("temp").alias("temp"),
            F.col("device_id").alias("deviceID"),
            F.unix_millis("ts").alias("timestamp"),
        )
    )
    return readings.select(
        F.lit(topic_name).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(payload, "UTF-8").alias("value"),
    )


def write_to_kafka(messages: DataFrame, servers: str, topic_name: str | None = None) -> None:
    """Publish messages (columns value, optional key and topic) with the Kafka connector."""
    writer = messages.write.format("kafka").option("kafka.bootstrap.servers", servers)
    if topic_name is not None:
        writer = writer.option("topic", topic_name)
    writer.save()


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Store a result as a Parquet table, in place of what an earlier run left there, and return the stored table."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
