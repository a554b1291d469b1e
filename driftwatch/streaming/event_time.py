"""Event-time results of a stream, computed by the batch operators.

Readings arrive out of order, so a result is final only once no earlier reading can still count. Each
micro-batch stores what has arrived and moves a mark: the largest event time seen, less a delay. Rows behind the mark are
*released*, each in one micro-batch only, and go through the same transforms as a landed table. Rows that
arrive behind the mark are late and set aside.

All state is in tables, one folder per micro-batch, which a repeated micro-batch overwrites. Rows waiting for
release are stored once, by hour of event time, and never rewritten or gathered under one key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwatch.operators.ordered import null_safe_join
from driftwatch.operators.patterns import accepted_matches
from driftwatch.operators.readings import distinct_readings
from driftwatch.session import cut_lineage
from driftwatch.streaming.tables import read_parts, write_part

FOUR_HOURS_MS = 4 * 3_600_000
_HOUR_MS = 3_600_000
_START = -(1 << 62)

READING_SCHEMA = ("topic STRING, partition INT, offset BIGINT, log_ts TIMESTAMP, ts TIMESTAMP, "
                  "device_type STRING, device_id STRING, temp INT")
ORDER = ["ts", "partition", "offset"]


@dataclass(frozen=True)
class Arrivals:
    """The readings of a stream, held in ``folder`` until they are ``delay_ms`` behind the largest event time.

    The mark moves in steps of ``step_ms``, so that what is counted in windows of that width is released together.
    """

    folder: str
    delay_ms: int = FOUR_HOURS_MS
    step_ms: int = 1000

    def _mark(self, spark: SparkSession, before: int | None = None) -> int:
        """Event time up to which earlier micro-batches (or all) have released their rows."""
        marks = read_parts(spark, self.folder, "marks", "seen_ms BIGINT")
        seen = (marks if before is None else marks.where(F.col("batch_id") < before)).agg(F.max("seen_ms")).first()[0]
        return _START if seen is None else (seen - self.delay_ms) // self.step_ms * self.step_ms

    def _between(self, spark: SparkSession, low: int, high: int | None, last_batch: int | None) -> DataFrame:
        rows = spark.read.schema(f"{READING_SCHEMA}, batch_id BIGINT, hour BIGINT").parquet(f"{self.folder}/arrived")
        rows = rows.where((F.col("hour") >= low // _HOUR_MS) & (F.unix_millis("ts") >= low))
        if high is not None:
            rows = rows.where((F.col("hour") <= high // _HOUR_MS) & (F.unix_millis("ts") < high))
        if last_batch is not None:
            rows = rows.where(F.col("batch_id") <= last_batch)
        return rows.drop("batch_id", "hour")

    def add(self, readings: DataFrame, batch_id: int) -> DataFrame:
        """Store a micro-batch and its late rows; returns the distinct readings that it releases."""
        spark = readings.sparkSession
        hour = F.floor(F.unix_millis("ts") / _HOUR_MS)
        readings.withColumn("hour", hour).write.mode("overwrite").partitionBy("hour").parquet(f"{self.folder}/arrived/batch_id={batch_id}")
        own = spark.read.schema(f"{READING_SCHEMA}, hour BIGINT").parquet(f"{self.folder}/arrived/batch_id={batch_id}")
        before = self._mark(spark, batch_id)
        write_part(own.where((F.col("hour") <= before // _HOUR_MS) & (F.unix_millis("ts") < before)).drop("hour"), self.folder, "late", batch_id)
        write_part(own.agg(F.unix_millis(F.max("ts")).alias("seen_ms")), self.folder, "marks", batch_id)
        released = self._between(spark, before, self._mark(spark, batch_id + 1), batch_id)
        return distinct_readings(released, released.count())

    def next_batch(self, spark: SparkSession, before: int | None = None) -> int:
        """One more than the number of the last micro-batch (of those before ``before``)."""
        marks = read_parts(spark, self.folder, "marks", "seen_ms BIGINT")
        last = (marks if before is None else marks.where(F.col("batch_id") < before)).agg(F.max("batch_id")).first()[0]
        return 0 if last is None else last + 1

    def waiting(self, spark: SparkSession) -> DataFrame:
        """Distinct readings not released yet: what is left once the input has ended."""
        left = self._between(spark, self._mark(spark), None, None)
        return distinct_readings(left, left.count())

    def late(self, spark: SparkSession) -> DataFrame:
        return read_parts(spark, self.folder, "late", READING_SCHEMA)

    def late_counts(self, spark: SparkSession) -> DataFrame:
        """Rows that each micro-batch set aside as late, none included, and their running total."""
        found = self.late(spark).groupBy("batch_id").agg(F.count("*").alias("late_rows"))
        batches = read_parts(spark, self.folder, "marks", "seen_ms BIGINT").select("batch_id")
        counts = batches.join(found, "batch_id", "left").select("batch_id", F.coalesce("late_rows", F.lit(0)).alias("late_rows"))
        # One row per micro-batch, so one task can add them up.
        running = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
        return counts.withColumn("total_late_rows", F.sum("late_rows").over(running))


@dataclass(frozen=True)
class WindowCounts:
    """Counts per tumbling window, each window written once, when no reading can still fall into it.

    ``count`` turns distinct readings into window rows. The steps of ``arrivals`` are as wide as the windows.
    """

    arrivals: Arrivals
    count: Callable[[DataFrame], DataFrame]

    def __call__(self, readings: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch; to be given to ``foreachBatch``."""
        write_part(self.count(self.arrivals.add(readings, batch_id)), self.arrivals.folder, "windows", batch_id)

    def close(self, spark: SparkSession) -> DataFrame:
        """Count the windows still open, as the input has ended, and return the table of windows."""
        write_part(self.count(self.arrivals.waiting(spark)), self.arrivals.folder, "windows", self.arrivals.next_batch(spark))
        return spark.read.parquet(f"{self.arrivals.folder}/windows").drop("batch_id")


@dataclass(frozen=True)
class RepetitionAlerts:
    """Alerts on N qualifying readings within a duration, each found once, when final.

    ``qualify`` turns distinct readings into qualifying rows with the columns ``keys``, ``_rule_n`` and ``_rule_d`` (microseconds) beside
    the reading; ``most`` is the largest N. ``shape`` gives matches their output columns. Without keys all
    readings are one sequence, which the detector still cuts into chunks.

    Released rows follow all earlier ones in time. What a later match can still use of those is stored as ``open``: per key
    the last N - 1 rows after its last match, if they are within the duration of what is still to be released.
    """

    arrivals: Arrivals
    qualify: Callable[[DataFrame], DataFrame]
    most: int
    shape: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...] = ()

    def __call__(self, readings: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch; to be given to ``foreachBatch``."""
        self.match(self.arrivals.add(readings, batch_id), batch_id)

    def match(self, released: DataFrame, batch_id: int) -> None:
        rows, matches = self._alert(released, batch_id)
        write_part(self._still_open(rows, matches, batch_id), self.arrivals.folder, "open", batch_id)

    def _alert(self, released: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Write the alerts of a micro-batch; returns the rows it looked at and their matches."""
        rows = cut_lineage(self._with_open(released, batch_id))
        matches = cut_lineage(self._matches(rows))
        write_part(self.shape(matches), self.arrivals.folder, "alerts", batch_id)
        return rows, matches

    def close(self, spark: SparkSession) -> DataFrame:
        """Match the rows that still wait, as the input has ended, and return the alerts table.

        Their alerts go where the next micro-batch would put its own, so if the stream goes on after all, it replaces them.
        """
        self._alert(self.arrivals.waiting(spark), self.arrivals.next_batch(spark))
        return spark.read.parquet(f"{self.arrivals.folder}/alerts").drop("batch_id")

    def _matches(self, rows: DataFrame) -> DataFrame:
        return accepted_matches(rows, list(self.keys), ORDER, [*ORDER, "device_type", "device_id", "temp"], F.col("_rule_n"), F.col("_rule_d"), self.most)

    def _with_open(self, released: DataFrame, batch_id: int) -> DataFrame:
        """Qualifying rows, after those that the micro-batch before left open."""
        spark = released.sparkSession
        rows = self.qualify(released)
        before = self.arrivals.next_batch(spark, batch_id) - 1
        if before < 0:
            return rows
        return rows.unionByName(spark.read.schema(rows.schema).parquet(f"{self.arrivals.folder}/open/batch_id={before}"))

    def _still_open(self, rows: DataFrame, matches: DataFrame, batch_id: int) -> DataFrame:
        keys = list(self.keys) or ["_all"]
        # Rows to come are not before the mark, so whatever is a whole duration behind it can't match any of them.
        mark = self.arrivals._mark(rows.sparkSession, batch_id + 1)
        rows = rows.where(F.unix_millis("ts") >= F.lit(mark) - F.col("_rule_d") / 1000)
        rows, matches = (df if self.keys else df.withColumn("_all", F.lit(0)) for df in (rows, matches))
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*[F.desc(c) for c in ORDER]))
        # A bound on the row number lets each task pass on no more rows of a key than can be needed.
        latest = rows.withColumn("_place", place).where(F.col("_place") < self.most).where(F.col("_place") < F.col("_rule_n"))
        last = F.element_at("events", -1)
        ends = matches.groupBy(*keys).agg(F.max(F.struct(*[last[c].alias(c) for c in ORDER])).alias("_end"))
        latest = null_safe_join(latest, ends, keys, "left")
        return latest.where(F.col("_end").isNull() | (F.struct(*ORDER) > F.col("_end"))).drop("_place", "_end", *([] if self.keys else ["_all"]))
