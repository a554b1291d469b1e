"""Jobs over the log's own bookkeeping: positions of consumer groups, completeness, lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftwatch.sources import topic

# Reference SQL (DuckDB, over tables registered under their names) for the
# jobs below; tests compare each job with its statement.

COMMIT_IN_FORCE_SQL = """
WITH commits AS (SELECT DISTINCT * FROM consumer_offsets),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY group_id, topic, "partition"
                            ORDER BY commit_time DESC, committed_offset DESC) AS rn,
         count(*) OVER (PARTITION BY group_id, topic, "partition") AS commits
  FROM commits
)
SELECT group_id, topic, "partition", committed_offset, commit_time, commits
FROM ranked WHERE rn = 1
"""

CONSUMER_LAG_SQL = """
WITH commits AS (SELECT DISTINCT * FROM consumer_offsets),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                               ORDER BY commit_time DESC, committed_offset DESC) AS rn
  FROM commits
),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM topic_records GROUP BY topic, "partition")
SELECT r.group_id, r.topic, r."partition", r.committed_offset, r.commit_time, e.end_offset,
       e.end_offset - r.committed_offset AS lag
FROM ranked r LEFT JOIN ends e ON r.topic = e.topic AND r."partition" = e."partition"
WHERE r.rn = 1
"""

OFFSET_GAPS_SQL = """
WITH offsets AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
pairs AS (
  SELECT topic, "partition", "offset" AS after_offset,
         lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS next_offset
  FROM offsets
)
SELECT topic, "partition", after_offset, next_offset, next_offset - after_offset - 1 AS missing
FROM pairs WHERE next_offset - after_offset > 1
"""

LOG_END_POSITIONS_SQL = """
SELECT topic, "partition", max("offset") + 1 AS start_offset FROM topic_records GROUP BY topic, "partition"
"""

UNREAD_RECORDS_SQL = """
WITH mine AS (SELECT DISTINCT * FROM consumer_offsets WHERE group_id = 'tally-reader'),
positions AS (
  SELECT topic, "partition", committed_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition"
                                 ORDER BY commit_time DESC, committed_offset DESC) AS rn
    FROM mine) WHERE rn = 1
),
records AS (
  SELECT DISTINCT ON (topic, "partition", "offset") *
  FROM topic_records WHERE topic IN (SELECT topic FROM mine)
)
SELECT r."key", r."value", r.topic, r."partition", r."offset", r."timestamp", r."timestampType"
FROM records r LEFT JOIN positions p ON r.topic = p.topic AND r."partition" = p."partition"
WHERE p.committed_offset IS NULL OR r."offset" >= p.committed_offset
"""


def resume_from_group_offsets(spark: SparkSession, data_dir: str, group: str = "tally-reader") -> DataFrame:
    """Records a consumer group has not read yet, from its positions in force."""
    return topic.unread_records(topic.read_records(spark, data_dir), topic.read_commits(spark, data_dir), group)


def start_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a reader that skips the backlog starts: one past the last offset of each partition."""
    return topic.start_from_latest(topic.read_records(spark, data_dir))


def committed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The commit history compacted to the position in force per group, topic and partition."""
    return topic.positions_in_force(topic.read_commits(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each group's committed position trails the end of each partition."""
    return topic.consumer_lag(topic.read_commits(spark, data_dir), topic.read_records(spark, data_dir))


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holes in each partition's offset sequence."""
    return topic.offset_gaps(topic.read_records(spark, data_dir))
