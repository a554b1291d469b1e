"""Tumbling event-time windows and the tallies built on them.

Windows are epoch-aligned and half-open, ``[start, start + width)``; a
window with no rows produces no row. Aggregations are plain grouped
aggregates, so Spark combines partial counts map-side before the shuffle.
The same functions serve batch and streaming inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.operators.ordered import with_running
from driftwatch.operators.routing import is_cold
from driftwatch.session import MICROS_PER_HOUR, deal_out, epoch_us

DEVICE = ["device_type", "device_id"]
WINDOW_KEY = [*DEVICE, "window_start", "window_end"]

# Running totals over windows are computed per day of window start, then
# carried across days from a small per-day summary.
_DAY_US = 24 * MICROS_PER_HOUR


def windowed(
    df: DataFrame,
    width: str,
    aggs: list[Column],
    keys: list[str] | None = None,
    time_col: str = "ts",
    rows: int | None = None,
) -> DataFrame:
    """Group rows by tumbling window of ``width`` on ``time_col`` (plus ``keys``) and aggregate.

    Where there may be nearly as many groups as rows, give about how many ``rows`` there are, which bounds the memory of a task.
    """
    keys = keys or []
    window = F.window(time_col, width).alias("_w")
    if rows is not None:
        df, window = deal_out(df.select("*", window), rows, *keys, "_w"), F.col("_w")
    grouped = df.groupBy(*keys, window).agg(*aggs)
    names = [c for c in grouped.columns if c not in keys and c != "_w"]
    return grouped.select(
        *keys,
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        *names,
    )


def equal_tally(readings: DataFrame, temp: int = 11, width: str = "15 seconds", time_col: str = "ts") -> DataFrame:
    """Readings whose temperature equals ``temp``, counted per tumbling window."""
    hits = readings.where(F.col("temp") == F.lit(temp))
    return windowed(hits, width, [F.count(F.lit(1)).alias("n")], time_col=time_col)


def with_running_total(windows: DataFrame, value: str = "n", out: str = "total") -> DataFrame:
    """Running sum of ``value`` over windows in start order."""
    day = F.floor(epoch_us("window_start") / _DAY_US)
    return with_running(windows, [], ["window_start"], value, day, out, how="sum", inclusive=True)


def counter_literal(windows: DataFrame) -> DataFrame:
    """The window output of a reducer that ignores its inputs and returns a never-reset counter.

    A reducer folding n rows is called n - 1 times. With S(k) the running sum
    of (n - 1), a one-row window emits its own text '11' and any other emits
    S(k) - 1. Counts 3, 1, 4 give '1', '11', '4'.
    """
    staged = windows.withColumn("_calls", F.col("n") - 1)
    totals = with_running_total(staged, "_calls", "_s")
    output = F.when(F.col("n") == 1, F.lit("11")).otherwise((F.col("_s") - 1).cast("string"))
    return totals.select("window_start", "window_end", output.alias("output"))


def fleet_window_counts(readings: DataFrame, width: str = "15 seconds", below: int = 21, rows: int | None = None) -> DataFrame:
    """Readings, cold readings and distinct devices per tumbling window.

    Readings are counted per device first, so each device is one row of its window.
    """
    known = F.col("device_type").isNotNull() & F.col("device_id").isNotNull()
    return device_window_counts(readings, width, below, rows).groupBy("window_start", "window_end").agg(
        F.sum("n").alias("n"), F.sum("cold").alias("cold"), F.count_if(known).alias("devices")
    )


def device_window_counts(readings: DataFrame, width: str = "15 seconds", below: int = 21, rows: int | None = None) -> DataFrame:
    """Readings and cold readings per device and tumbling window."""
    return windowed(
        readings,
        width,
        [F.count(F.lit(1)).alias("n"), F.count_if(is_cold(below)).alias("cold")],
        keys=DEVICE,
        rows=rows,
    )


def type_temp_stats(readings: DataFrame, width: str = "1 minute") -> DataFrame:
    """Temperature minimum, maximum and mean per device type and tumbling window."""
    stats = windowed(
        readings,
        width,
        [
            F.count(F.lit(1)).alias("n"),
            F.min("temp").alias("min_temp"),
            F.max("temp").alias("max_temp"),
            F.avg("temp").alias("avg_temp"),
        ],
        keys=["device_type"],
    )
    return stats.select("window_start", "window_end", "device_type", "n", "min_temp", "max_temp", "avg_temp")


def published_and_corrected(readings: DataFrame, late: DataFrame, width: str = "15 seconds", below: int = 21, rows: int | None = None) -> DataFrame:
    """Window counts per device without and with late readings, and whether the window has any (``late``).

    ``late`` holds the readings whose log records (topic, partition, offset) came too late. A reading sent more than once is late
    only if all its records are. Both tables are shuffled once, by device and window, and all that follows is grouped within these.
    """
    reading, record = ["ts", *DEVICE, "temp", "_start"], ["topic", "partition", "offset"]
    columns = [*DEVICE, "ts", "temp", *record]
    came = readings.select(*columns, F.lit(False).alias("_behind"))
    both = came.unionByName(late.dropna(subset=record).select(*columns, F.lit(True).alias("_behind")))
    dealt = deal_out(both.withColumn("_start", F.window("ts", width)["start"]), rows, *DEVICE, "_start")
    # These window functions share one sort, which needs less memory than grouping by records and again by readings.
    marked = dealt.withColumn("_late", F.bool_or("_behind").over(Window.partitionBy(*reading, *record))).where(~F.col("_behind"))
    copies = Window.partitionBy(*reading).orderBy(*record)
    all_late = F.bool_and("_late").over(copies.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    once = marked.select(*reading, all_late.alias("_late"), F.row_number().over(copies).alias("_copy")).where("_copy = 1")
    on_time, cold = ~F.col("_late"), is_cold(below)
    return windowed(once, width, [
        F.count_if(on_time).alias("n_published"), F.count_if(on_time & cold).alias("cold_published"),
        F.count("*").alias("n"), F.count_if(cold).alias("cold"), F.bool_or("_late").alias("late"),
    ], keys=[*DEVICE, "_start"]).drop("_start")


def merge_windows(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """The stored window table with corrected windows in place of their old rows; merging again changes nothing."""
    kept = stored.join(corrections, WINDOW_KEY, "left_anti")
    return kept.unionByName(corrections.select(*stored.columns))
