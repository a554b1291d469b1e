"""Tables that a stream adds to, one folder per micro-batch, so that a repeated micro-batch replaces its own rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftwatch.session import path_exists
from driftwatch.sources.topic import RECORD_ID


def write_part(df: DataFrame, folder: str, table: str, batch_id: int) -> None:
    """Write what a micro-batch adds to a table; doing it again replaces it."""
    df.write.mode("overwrite").parquet(f"{folder}/{table}/batch_id={batch_id}")


def read_parts(spark: SparkSession, folder: str, table: str, schema: str) -> DataFrame:
    """All that micro-batches have added to a table, with their ``batch_id``; no rows if there is no table yet."""
    if not path_exists(spark, f"{folder}/{table}"):
        return spark.createDataFrame([], f"{schema}, batch_id BIGINT")
    return spark.read.schema(f"{schema}, batch_id BIGINT").parquet(f"{folder}/{table}")


def first_time(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows whose log record is not ``stored`` yet, each record once.

    A landing that restarts writes records again, as identical rows. New rows are shuffled once, by record, and both their repeats and
    those of stored records are found there.
    """
    once = rows.repartition(*RECORD_ID).dropDuplicates(RECORD_ID)
    return once.join(stored.select(*RECORD_ID), RECORD_ID, "left_anti")
