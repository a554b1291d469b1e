"""The message log as landed records, and consumer-group positions on it.

A landed record has the columns of Spark's Kafka source: key and value as
bytes, topic, partition, offset, timestamp (log time) and timestampType.
(topic, partition, offset) identifies a record; a restarted landing may
write the same record twice as identical rows.

Any DataFrame with those columns can stand in for a topic, so the same
transforms run over a landed Parquet table, a Kafka batch read
(``spark.read.format("kafka")``) or a Kafka stream.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwatch.functions.text import utf8_text

RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
RECORD_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)
RECORD_ID = ["topic", "partition", "offset"]

READINGS_TOPIC = "device-readings"
NUMBERS_TOPIC = "number-values"

# Offsets are grouped into ranges of this many for per-partition scans, so one
# busy partition is spread over many tasks instead of one.
OFFSET_BUCKET = 1 << 16


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed log table, with log time as a TIMESTAMP."""
    df = spark.read.parquet(table_path(data_dir, "topic_records"))
    return df.withColumn("timestamp", F.col("timestamp").cast("timestamp"))


def read_kafka(spark: SparkSession, servers: str, topics: str, starting: str = "earliest") -> DataFrame:
    """Batch read of live topics with the Kafka connector (needs the connector on the classpath)."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting)
        .load()
        .select(*RECORD_COLUMNS)
    )


def records_of(records: DataFrame, topic: str) -> DataFrame:
    return records.where(F.col("topic") == topic)


def dedup_landed(records: DataFrame) -> DataFrame:
    """One row per log record: drop the identical rows a restarted landing wrote twice.

    Producer retries have their own offsets and are kept. Idempotent.
    """
    return records.dropDuplicates(RECORD_ID)


def merge_new_records(spark: SparkSession, records: DataFrame, table: str) -> DataFrame:
    """Append to a deduplicated records table only the records it does not hold yet.

    Rows sharing (topic, partition, offset) are identical, so an insert-only
    merge is exact; a rerun after a failure adds nothing twice because each
    append commits atomically. Returns what was appended.
    """
    fresh = dedup_landed(records)
    try:
        existing = spark.read.parquet(table).select(*RECORD_ID)
        fresh = fresh.join(existing, RECORD_ID, "left_anti")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    fresh = fresh.select(*RECORD_COLUMNS)
    fresh.write.mode("append").parquet(table)
    return fresh


def record_trace(records: DataFrame) -> DataFrame:
    """Audit tap: every landed row as ``<log ms> <payload text>``.

    The payload is decoded as UTF-8 with invalid bytes replaced; a null payload
    prints as ``null``. Row count equals input row count (repeats included).
    """
    log_ms = F.unix_millis("timestamp")
    return records.select(
        "topic",
        "partition",
        "offset",
        log_ms.alias("log_ms"),
        F.concat(log_ms.cast("string"), F.lit(" "), F.coalesce(utf8_text("value"), F.lit("null"))).alias("line"),
    )


def observe_trace(trace: DataFrame, topics: tuple[str, ...] = ()) -> tuple[DataFrame, "Observation"]:
    """Attach run metrics to a trace: total rows and rows per named topic.

    The metrics are collected while the trace is written, with no extra pass;
    read them from the returned Observation after the write.
    """
    from pyspark.sql import Observation

    names = topics or (READINGS_TOPIC, NUMBERS_TOPIC)
    observation = Observation("trace_counts")
    observed = trace.observe(
        observation,
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col("topic") == name).alias(name) for name in names],
    )
    return observed, observation


def trace_counts(trace: DataFrame) -> DataFrame:
    """Rows per topic of a trace, the run metric of the tap."""
    return trace.groupBy("topic").agg(F.count(F.lit(1)).alias("rows"))


def sample_trace(trace: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Bernoulli sample of trace rows, the same for the same input and seed however it is partitioned.

    Each row draws by a hash of its record and, among repeats of the record, its copy number.
    """
    copy = F.row_number().over(Window.partitionBy("topic", "partition", "offset").orderBy("log_ms", "line"))
    draw = F.pmod(F.xxhash64("topic", "partition", "offset", "_copy", F.lit(seed)), F.lit(1 << 30))
    return trace.withColumn("_copy", copy).where(draw < fraction * (1 << 30)).drop("_copy")


def sample_stored(records: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Bernoulli sample of a table read from Parquet files, drawn while it is scanned.

    Each row draws by its file and its place there, so repeats of a record draw apart and nothing is shuffled. The sample
    is the same whatever the split sizes; once the table is rewritten into other files, it is another one.
    """
    place = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    draw = F.pmod(F.xxhash64(*place, F.lit(seed)), F.lit(1 << 30))
    return records.where(draw < fraction * (1 << 30))


def offset_gaps(records: DataFrame) -> DataFrame:
    """Holes in each partition's offset sequence.

    Offsets are deduplicated, then compared with their successor. The
    successor is found within fixed offset ranges and, at range edges, from a
    small per-range summary, so a busy partition does not land in one task.
    """
    offsets = records.select("topic", "partition", "offset").distinct()
    offsets = offsets.withColumn("bucket", F.floor(F.col("offset") / OFFSET_BUCKET))
    part_key = ["topic", "partition", "bucket"]
    within = offsets.withColumn(
        "next_offset", F.lead("offset").over(Window.partitionBy(*part_key).orderBy("offset"))
    )
    summary = offsets.groupBy(*part_key).agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    summary = summary.withColumn(
        "next_lo", F.lead("lo").over(Window.partitionBy("topic", "partition").orderBy("bucket"))
    )
    edges = summary.select(
        "topic", "partition", F.col("hi").alias("offset"), F.col("next_lo").alias("edge_next")
    )
    pairs = within.join(edges, ["topic", "partition", "offset"], "left").select(
        "topic",
        "partition",
        F.col("offset").alias("after_offset"),
        F.coalesce("next_offset", "edge_next").alias("next_offset"),
    )
    return pairs.where(F.col("next_offset") - F.col("after_offset") > 1).withColumn(
        "missing", F.col("next_offset") - F.col("after_offset") - 1
    )


def end_offsets(records: DataFrame) -> DataFrame:
    """One past the largest offset of each (topic, partition): where a reader at the log's end starts."""
    return records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def from_positions(records: DataFrame, positions: DataFrame, position_col: str = "start_offset") -> DataFrame:
    """Records at or after a per-partition start position (records of unlisted partitions are dropped)."""
    return records.join(positions.select("topic", "partition", position_col), ["topic", "partition"]).where(
        F.col("offset") >= F.col(position_col)
    ).drop(position_col)


def start_from_latest(records: DataFrame) -> DataFrame:
    """Start positions of a reader that skips the backlog: each partition's end offset."""
    return end_offsets(records).withColumnRenamed("end_offset", "start_offset")


# --- consumer groups -----------------------------------------------------------

COMMIT_KEY = ["group_id", "topic", "partition"]


def read_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, "consumer_offsets"))
    return df.withColumn("commit_time", F.col("commit_time").cast("timestamp"))


def positions_in_force(commits: DataFrame) -> DataFrame:
    """Compact a commit history to the position in force per (group, topic, partition).

    The commit in force has the latest commit_time, ties broken by the larger
    offset; identical repeated commits count once in ``commits``.
    """
    distinct = commits.dropDuplicates()
    latest = F.max(F.struct("commit_time", "committed_offset"))
    return distinct.groupBy(*COMMIT_KEY).agg(
        latest.alias("_in_force"), F.count(F.lit(1)).alias("commits")
    ).select(
        *COMMIT_KEY,
        F.col("_in_force.committed_offset").alias("committed_offset"),
        F.col("_in_force.commit_time").alias("commit_time"),
        "commits",
    )


def upsert_positions(spark: SparkSession, new_commits: DataFrame, table: str) -> DataFrame:
    """Add newly arrived commits to a positions table and return the positions in force.

    The table keeps each distinct commit: a call writes those not stored yet
    as a new part ``<table>/part=<id>``. Repeated commits and reruns therefore
    change nothing, and what a failed write leaves behind is never read.
    """
    stored = _stored_commits(spark, table)
    fresh = new_commits.distinct()
    if stored is not None:
        fresh = fresh.subtract(stored.select(fresh.columns))
    fresh.write.parquet(f"{table.rstrip('/')}/part={uuid.uuid4().hex}")
    return read_positions(spark, table)


def _stored_commits(spark: SparkSession, table: str) -> DataFrame | None:
    """Commits of all completely written parts of a positions table."""
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folder = path_of(table)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return None
    parts = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part=")]
    written = [p.toString() for p in parts if fs.exists(path_of(p, "_SUCCESS"))]
    return spark.read.parquet(*written) if written else None


def read_positions(spark: SparkSession, table: str) -> DataFrame | None:
    """The positions in force of a table kept by :func:`upsert_positions` (None: nothing stored yet)."""
    stored = _stored_commits(spark, table)
    return None if stored is None else positions_in_force(stored)


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """How far each group's position in force trails the end of each partition it reads."""
    positions = positions_in_force(commits).drop("commits")
    ends = end_offsets(records)
    return positions.join(ends, ["topic", "partition"], "left").select(
        *COMMIT_KEY,
        "committed_offset",
        "commit_time",
        "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
    )


def unread_records(records: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Records a consumer group has not read yet, resuming from its positions in force.

    Only topics the group committed at least once are read. A partition of
    such a topic without a commit starts at its smallest offset.
    """
    mine = positions_in_force(commits.where(F.col("group_id") == group)).select(
        "topic", "partition", F.col("committed_offset").alias("start_offset")
    )
    topics = mine.select("topic").distinct()
    # Positions are joined first, so only unread records are shuffled to drop landing repeats.
    candidates = records.join(topics, "topic", "left_semi").join(mine, ["topic", "partition"], "left")
    unread = candidates.where(F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset")))
    return dedup_landed(unread.select(*RECORD_COLUMNS))


def commits_after(records: DataFrame, group: str, commit_time: Column | None = None) -> DataFrame:
    """New commit rows for a group that has processed ``records``: one past the last offset read."""
    when = commit_time if commit_time is not None else F.current_timestamp()
    return records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset")).select(
        F.lit(group).alias("group_id"),
        "topic",
        "partition",
        "committed_offset",
        when.alias("commit_time"),
        F.lit(None).cast("string").alias("metadata"),
    )
