"""Live topics as a stream, and streams shown on the console."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from driftwatch.sources.topic import RECORD_COLUMNS


def kafka_records(spark: SparkSession, servers: str, topics: str, starting: str = "latest") -> DataFrame:
    """Live topic records (needs the Kafka connector). ``starting='latest'`` skips the backlog;
    a restarted query resumes from its checkpoint, not from this setting."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting)
        .load()
        .select(*RECORD_COLUMNS)
    )


def print_stream(stream: DataFrame, checkpoint: str, rows: int = 20) -> StreamingQuery:
    """Print the first rows of every micro-batch, to watch a stream while developing; jobs write tables."""
    options = {"numRows": rows, "truncate": "false", "checkpointLocation": checkpoint}
    return stream.writeStream.format("console").options(**options).trigger(availableNow=True).start()
