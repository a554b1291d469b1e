"""Plays a stored table back to a streaming job, as if its rows were just arriving."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.session import scratch_path


def replay(table: DataFrame, time: str, write: Callable[[DataFrame, int], None], parts: int = 3,
           prepare: Callable[[DataFrame], DataFrame] = lambda stream: stream) -> None:
    """Run a streaming job over ``table`` in order of the timestamp column ``time``.

    The rows land in ``parts`` steps of equal time. After each step the job is started from its saved progress, takes in what is
    new as one micro-batch (``prepare`` first, then ``write`` with its number) and stops. Rows without a time come first.
    """
    spark = table.sparkSession
    folder = scratch_path(spark, "replay")
    low, high = table.select(F.min(F.unix_micros(time)), F.max(F.unix_micros(time))).first()
    bounds = [None] if low is None else [low + (high - low + 1) * k // parts for k in range(1, parts)]
    for k, (start, end) in enumerate(zip([None, *bounds], [*bounds, None])):
        # The first step has no lower bound and takes rows without a time, the last has no upper one.
        after = F.lit(True) if start is None else F.col(time) >= F.timestamp_micros(F.lit(start))
        before = F.lit(True) if end is None else F.col(time) < F.timestamp_micros(F.lit(end))
        part = table.where(after & (before | F.col(time).isNull() if start is None else before))
        part.write.parquet(f"{folder}/landed/part={k}")
        stream = spark.readStream.schema(table.schema).parquet(f"{folder}/landed/part=*")
        query = prepare(stream).writeStream.foreachBatch(write).option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start()
        query.awaitTermination()
