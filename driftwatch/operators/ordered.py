"""Running aggregates over an ordered sequence without a single-task window.

A window function over a whole key (or over no key at all) sorts that key
in one task. When one key holds a large share of the rows, that task
dominates the job. These helpers cut each key into ordered buckets of
time: the part of the aggregate that comes from earlier buckets is read
from a small per-bucket summary, and only the rows of one bucket are
sorted together. :func:`time_buckets` splits a bucket that holds too many
rows into finer time slices, so bursts stay bounded too.

``bucket`` must be non-decreasing along ``order`` within each key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.session import cut_lineage, deal_out

_AGG = {"sum": F.sum, "max": F.max, "count": F.count}

# Default bucket width and the row count above which a bucket is sliced finer.
BUCKET_US = 60 * 1_000_000
HOT_BUCKET_ROWS = 1_000_000
# Finer slices are numbered within their bucket; this many slots fit per bucket.
_SLOTS_PER_BUCKET = 1 << 26


def null_safe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner", rows: int | None = None) -> DataFrame:
    """Equi-join on ``cols`` where nulls match nulls; keeps the left copy of the join columns.

    ``rows``, about how many rows the larger side has, bounds the memory of a task.
    """
    if not cols:
        raise ValueError("null_safe_join needs at least one column")
    if rows is not None:
        # Structs are equal where both hold a null, so that rows can be dealt out by the very column that joins them.
        left, right = (deal_out(df.withColumn("_on", F.struct(*cols)), rows, "_on") for df in (left, right))
        return left.join(right.drop(*cols), "_on", how).drop("_on")
    renamed = right
    for c in cols:
        renamed = renamed.withColumnRenamed(c, f"_r_{c}")
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in cols])
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in cols])


def _key_window(keys: list[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))


def time_buckets(
    df: DataFrame,
    keys: list[str],
    time_us: Column,
    out: str = "_bucket",
    width_us: int = BUCKET_US,
    hot_rows: int = HOT_BUCKET_ROWS,
) -> DataFrame:
    """Add a bucket number, non-decreasing in ``time_us`` within each key, with bounded rows.

    Buckets are ``width_us`` wide. A bucket of one key holding more than
    ``hot_rows`` rows is cut into equal time slices sized for about
    ``hot_rows`` rows each. The table of hot buckets has at most
    ``rows / hot_rows`` entries, which bounds its broadcast.
    """
    staged = df.withColumn("_tus", time_us).withColumn("_coarse", F.floor(F.col("_tus") / width_us))
    counts = staged.groupBy(*keys, "_coarse").agg(F.count(F.lit(1)).alias("_cnt"))
    hot = counts.where(F.col("_cnt") > hot_rows).select(
        *keys,
        "_coarse",
        F.greatest(F.lit(1), F.floor(F.lit(width_us * hot_rows) / F.col("_cnt"))).alias("_slice_us"),
    )
    joined = null_safe_join(staged, F.broadcast(hot), keys + ["_coarse"], "left")
    offset_us = F.col("_tus") - F.col("_coarse") * width_us
    fine = F.coalesce(F.floor(offset_us / F.col("_slice_us")), F.lit(0))
    bucket = F.col("_coarse") * _SLOTS_PER_BUCKET + F.least(fine, F.lit(_SLOTS_PER_BUCKET - 1))
    return joined.withColumn(out, bucket).drop("_tus", "_coarse", "_slice_us")


def with_running(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: Column | str,
    bucket: Column,
    out: str,
    how: str = "sum",
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out``: the running ``how`` ('sum', 'max' or 'count') of ``value`` along ``order`` per key.

    With ``inclusive`` the row itself counts; otherwise only rows before it.
    Rows before the first contributing row get null for 'max' and 0 for
    'sum'/'count'.
    """
    agg = _AGG[how]
    val = F.col(value) if isinstance(value, str) else value
    staged = df.withColumn("_bucket", bucket).withColumn("_val", val)
    part = keys + ["_bucket"]
    end = 0 if inclusive else -1
    within = agg("_val").over(
        Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    )
    staged = staged.withColumn("_within", within)
    summary = staged.groupBy(*part).agg(agg("_val").alias("_bucket_agg"))
    summary_agg = F.max if how == "max" else F.sum
    summary = summary.withColumn(
        "_before",
        summary_agg("_bucket_agg").over(
            _key_window(keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).drop("_bucket_agg")
    joined = null_safe_join(staged, summary, part, "left")
    if how == "max":
        combined = F.greatest("_within", "_before")
    else:
        combined = (F.coalesce("_within", F.lit(0)) + F.coalesce("_before", F.lit(0))).cast("bigint")
    return joined.withColumn(out, combined).drop("_bucket", "_val", "_within", "_before")


def with_running_by_time(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: Column | str,
    out: str,
    how: str = "sum",
    inclusive: bool = True,
    width_us: int = BUCKET_US,
    hot_rows: int = HOT_BUCKET_ROWS,
) -> DataFrame:
    """:func:`with_running` with buckets taken from the first ``order`` column (a timestamp)."""
    staged = time_buckets(df, keys, F.unix_micros(F.col(order[0])), "_tb", width_us, hot_rows)
    return with_running(staged, keys, order, value, F.col("_tb"), out, how, inclusive).drop("_tb")


def with_row_number(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
    out: str = "rn",
    counts: DataFrame | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Number rows 1, 2, ... along ``order`` within each key, without sorting a key in one task.

    Row numbers are the row count of earlier buckets (a prefix sum over a
    per-bucket count table) plus the row's position within its bucket.
    ``counts`` (keys, ``_bucket``, ``_n``) may be passed when already known, and
    ``rows``, the number of rows, to bound the memory of a task.
    """
    staged = df.withColumn("_bucket", bucket)
    part = keys + ["_bucket"]
    if counts is None:
        counts = staged.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    if keys:
        counts = deal_out(counts, rows, *keys)
    before = F.sum("_n").over(_key_window(keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select(F.struct(*part).alias("_part"), F.coalesce(before, F.lit(0)).alias("_before"))
    # Numbering and join share one shuffle and one sort by bucket.
    dealt = deal_out(staged.withColumn("_part", F.struct(*part)), rows, "_part")
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    numbered = dealt.withColumn("_local", local).join(deal_out(counts, rows, "_part"), "_part")
    return numbered.withColumn(out, (F.col("_before") + F.col("_local")).cast("bigint")).drop(
        "_part", "_bucket", "_local", "_before"
    )


def number_rows_by_time(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    time_us: Column,
    out: str = "rn",
    width_us: int = BUCKET_US,
    hot_rows: int = HOT_BUCKET_ROWS,
    rows: int | None = None,
) -> DataFrame:
    """:func:`with_row_number` with time buckets of ``width_us``, sliced finer only when needed.

    The per-bucket counts are computed once. When no bucket holds more than
    ``hot_rows`` rows (checked on that small table), they serve directly as
    the prefix-sum input; otherwise hot buckets are sliced first.
    """
    staged = df.withColumn("_coarse", F.floor(time_us / width_us))
    counts = deal_out(staged.select(*keys, "_coarse"), rows, *keys, "_coarse") if rows is not None else staged
    counts = cut_lineage(counts.groupBy(*keys, "_coarse").agg(F.count(F.lit(1)).alias("_n")))
    largest = counts.agg(F.max("_n")).first()[0]
    if largest is None or largest <= hot_rows:
        coarse_counts = counts.withColumnRenamed("_coarse", "_bucket")
        return with_row_number(staged, keys, order, F.col("_coarse"), out, counts=coarse_counts, rows=rows).drop("_coarse")
    sliced = time_buckets(staged.drop("_coarse"), keys, time_us, "_tb", width_us, hot_rows)
    return with_row_number(sliced, keys, order, F.col("_tb"), out, rows=rows).drop("_tb")
