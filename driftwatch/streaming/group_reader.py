"""A live reader of the log that starts where its consumer group left off."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.session import path_exists
from driftwatch.sources.topic import COMMIT_KEY, RECORD_COLUMNS, RECORD_SCHEMA, commits_after, positions_in_force
from driftwatch.streaming.tables import first_time, read_parts, write_part

COMMIT_SCHEMA = "group_id STRING, topic STRING, partition INT, committed_offset BIGINT, commit_time TIMESTAMP, metadata STRING"


@dataclass(frozen=True)
class GroupReader:
    """Delivers every record that ``group`` has not read, once, and commits how far it got.

    A run starts at the positions in force when it first starts and keeps to them after a stop, as records can arrive out of offset
    order. Each micro-batch writes its records, then its commit, both in its own folder: after a stop between the two, it is done again
    and replaces both. ``earlier`` holds the commits made so far, of any group.
    """

    folder: str
    group: str
    earlier: DataFrame

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch; to be given to ``foreachBatch``."""
        spark = records.sparkSession
        start = self._start(spark)
        delivered = read_parts(spark, self.folder, "records", RECORD_SCHEMA).where(F.col("batch_id") < batch_id)
        unread = records.join(start.select("topic").distinct(), "topic", "left_semi").join(start, ["topic", "partition"], "left").where(
            F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset")))
        write_part(first_time(unread.select(*RECORD_COLUMNS), delivered), self.folder, "records", batch_id)
        own = read_parts(spark, self.folder, "records", RECORD_SCHEMA).where(F.col("batch_id") <= batch_id)
        write_part(commits_after(own.drop("batch_id"), self.group), self.folder, "commits", batch_id)

    def _start(self, spark: SparkSession) -> DataFrame:
        """Start positions of this run, written down by its first micro-batch."""
        path = f"{self.folder}/start"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            mine = positions_in_force(self.earlier.where(F.col("group_id") == self.group))
            mine.select("topic", "partition", F.col("committed_offset").alias("start_offset")).write.mode("overwrite").parquet(path)
        return spark.read.schema("topic STRING, partition INT, start_offset BIGINT").parquet(path)

    def records(self, spark: SparkSession) -> DataFrame:
        """What this run has delivered."""
        return read_parts(spark, self.folder, "records", RECORD_SCHEMA).drop("batch_id")

    def commits(self, spark: SparkSession) -> DataFrame:
        """All commits, those of this run included; the next run of any group starts from these.

        As a run only reads on, its position in a partition is the largest it has committed there.
        """
        own = read_parts(spark, self.folder, "commits", COMMIT_SCHEMA)
        latest = own.groupBy(*COMMIT_KEY).agg(F.max("committed_offset").alias("committed_offset"), F.max("commit_time").alias("commit_time"),
                                              F.lit(None).cast("string").alias("metadata"))
        return self.earlier.select(latest.columns).unionByName(latest)
