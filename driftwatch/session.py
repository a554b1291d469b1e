"""Session-level helpers shared by every job.

Jobs never assume who built the SparkSession. They read the settings they
depend on (the shared checkpoint folder) from the session, and they express
time arithmetic on epoch microseconds so results do not depend on the
session time zone.
"""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MICROS_PER_MS = 1000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


#: About how many rows one task should group or sort. Telemetry compresses so well that a partition of ordinary size in bytes would
#: hold millions of them.
TASK_ROWS = 250_000

#: Intermediate tables written by this process, oldest first.
_written: list[str] = []


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder that driver and executors share for intermediate data.

    It is the one named by ``spark.checkpoint.dir``, else the context's checkpoint folder. Where
    neither is set, a local session gets a temporary folder of its own, and a cluster session a
    folder in the warehouse, which all of its machines reach.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        master = spark.conf.get("spark.master", "local")
        if master == "local" or master.startswith("local["):
            folder = tempfile.mkdtemp(prefix="driftwatch-")
        else:
            folder = f"{spark.conf.get('spark.sql.warehouse.dir')}/driftwatch-intermediate"
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared checkpoint folder."""
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    _written.append(path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used where one intermediate result feeds several later stages, so the
    expensive upstream work runs once and a lost executor does not replay
    the whole plan. A written table is computed in one pass (an eager RDD
    checkpoint would compute its input twice: once to count, once to write).
    """
    path = scratch_path(df.sparkSession, "driftwatch")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def deal_out(df: DataFrame, rows: int | None, *keys: Column | str) -> DataFrame:
    """Shuffle ``df`` by ``keys`` into so many partitions that each gets about ``TASK_ROWS`` of its ``rows`` rows.

    What a task needs in memory then stays the same however large the table is. ``rows`` may be a rough figure; without it Spark chooses
    the partitions by their size in bytes.
    """
    if rows is None:
        return df.repartition(*keys)
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / TASK_ROWS)), *keys)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def drop_intermediates(spark: SparkSession) -> int:
    """Delete the intermediate data that this process has written, once results are stored.

    DataFrames returned by earlier jobs can't be read afterwards. Returns the number of paths deleted.
    """
    jvm, hadoop = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    deleted = 0
    while _written:
        path = jvm.org.apache.hadoop.fs.Path(_written.pop())
        deleted += bool(path.getFileSystem(hadoop).delete(path, True))
    return deleted


def fence(df: DataFrame) -> DataFrame:
    """Pass rows through a one-row generator so later filters stay above this point.

    Filters on columns computed by an expensive projection (such as a JSON
    parse) would otherwise be pushed into it, and the optimizer would inline
    the expensive expression once per condition.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def ship_by_value(module_name: str) -> None:
    """Pickle functions of ``module_name`` by value when Spark sends them to Python workers."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def epoch_us(ts: Column | str) -> Column:
    """Timestamp as epoch microseconds (time-zone independent)."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def from_epoch_us(us: Column) -> Column:
    return F.timestamp_micros(us)


def truncate_to(ts: Column | str, step_us: int) -> Column:
    """Floor a timestamp to a multiple of ``step_us`` since the epoch, in UTC."""
    us = epoch_us(ts)
    return from_epoch_us(us - F.pmod(us, F.lit(step_us)))


def hour_start(ts: Column | str) -> Column:
    """The UTC hour a timestamp falls in."""
    return truncate_to(ts, MICROS_PER_HOUR)


def millis_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole milliseconds (floor), as BIGINT."""
    diff = epoch_us(later) - epoch_us(earlier)
    return F.floor(diff / MICROS_PER_MS).cast("bigint")
