"""Streaming jobs over a stored log, played back in the order in which it was written.

Each job reads a stream and stores its tables as it goes; the DataFrame it returns is the final state of its main table. On a live topic,
give the job's writer to ``foreachBatch`` of a stream from :func:`driftwatch.streaming.sources.kafka_records`, which starts at the log's end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.operators import numbers, patterns, routing, rules, windows
from driftwatch.operators.readings import READING_COLUMNS, READING_IDENTITY, REJECT_COLUMNS, decode_records, decoded_readings, distinct_readings, without_clock_faults
from driftwatch.session import cut_lineage, scratch_path
from driftwatch.sources import packets
from driftwatch.sources.topic import NUMBERS_TOPIC, RECORD_SCHEMA, positions_in_force, read_commits, read_records
from driftwatch.streaming.event_time import READING_SCHEMA, Arrivals, RepetitionAlerts, WindowCounts
from driftwatch.streaming.group_reader import GroupReader
from driftwatch.streaming.packet_pairs import PacketAlerts
from driftwatch.streaming.lateness import HourlyLateness
from driftwatch.streaming.latest import LatestReadings
from driftwatch.streaming.replay import replay
from driftwatch.streaming.tables import first_time, read_parts, write_part

DEVICE = ["device_type", "device_id"]
PAIR_IN_A_MINUTE = patterns.Rule(occurrences=2, duration_ms=60_000)
FOUR_IN_A_MINUTE = patterns.Rule(occurrences=4, duration_ms=60_000)


def usable_readings(records: DataFrame) -> DataFrame:
    """Valid readings whose device clock agrees with the log's, so that they can drive event time."""
    return without_clock_faults(decoded_readings(records))


def cold_by_rule(rule: patterns.Rule, below: int = 21) -> Callable[[DataFrame], DataFrame]:
    """Cold readings as rows of one repetition rule."""
    return lambda readings: readings.where(routing.is_cold(below)).select(
        "*", F.lit(rule.occurrences).alias("_rule_n"), F.lit(rule.duration_ms * 1000).cast("long").alias("_rule_d"))


def fleet_pairs(matches: DataFrame) -> DataFrame:
    """Alerts over all devices: first and last reading, temperatures and devices in order."""
    summary = patterns.match_summary(matches.withColumn("devices", patterns.devices_joined()), ["devices"])
    return summary.select(*[c for c in summary.columns if c != "devices"], "devices")


def device_alerts(matches: DataFrame) -> DataFrame:
    return patterns.match_summary(matches, DEVICE)


def stream_cold_pair_alerts_any_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two cold readings within a minute from any mix of devices, as one live sequence."""
    job = RepetitionAlerts(Arrivals(scratch_path(spark, "fleet-pairs")), cold_by_rule(PAIR_IN_A_MINUTE), 2, fleet_pairs)
    replay(read_records(spark, data_dir), "timestamp", job, prepare=usable_readings)
    return job.close(spark)


def stream_cold_pair_alerts_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two cold readings within a minute, every device on its own."""
    job = RepetitionAlerts(Arrivals(scratch_path(spark, "device-pairs")), cold_by_rule(PAIR_IN_A_MINUTE), 2, device_alerts, tuple(DEVICE))
    replay(read_records(spark, data_dir), "timestamp", job, prepare=usable_readings)
    return job.close(spark)


def stream_resume_after_stop(spark: SparkSession, data_dir: str, stops: int = 3) -> DataFrame:
    """Four cold readings of the type-A device '1' within a minute, by a job that is stopped and resumed."""

    def side_output(readings: DataFrame) -> DataFrame:
        tagged = routing.tag_side_output(routing.of_type(readings), routing.device_side_output("1", "device01-output"))
        return routing.side_output(tagged, "device01-output").drop("tag")

    job = RepetitionAlerts(Arrivals(scratch_path(spark, "side-output")), lambda r: cold_by_rule(FOUR_IN_A_MINUTE)(side_output(r)), 4, device_alerts, tuple(DEVICE))
    replay(read_records(spark, data_dir), "timestamp", job, parts=stops + 1, prepare=usable_readings)
    return job.close(spark)


def stream_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid rule of the rule table, each in its scope."""
    table = cut_lineage(rules.valid_rules(rules.read_rules(spark, data_dir)))
    most = table.agg(F.max("occurrences")).first()[0] or 1

    def shape(matches: DataFrame) -> DataFrame:
        return patterns.match_summary(matches, rules.RULE_KEY).withColumnsRenamed({"key_type": "device_type", "key_id": "device_id"})

    job = RepetitionAlerts(Arrivals(scratch_path(spark, "rules")), lambda r: rules.scoped_readings(r, table), most, shape, tuple(rules.RULE_KEY))
    replay(read_records(spark, data_dir), "timestamp", job, prepare=usable_readings)
    return job.close(spark)


class RoutedFanOut:
    """One routed stream that feeds two tables: the readings of a route, and alerts on them.

    Both come from what a micro-batch releases, so a reading and its retries are one row. Late readings miss the alerts
    but still reach the table of readings, unless a copy is already there.
    """

    def __init__(self, folder: str, route: str = "1"):
        self.route = route
        self.alerts = RepetitionAlerts(Arrivals(folder), cold_by_rule(PAIR_IN_A_MINUTE), 2, device_alerts, tuple(DEVICE))

    def _routed(self, readings: DataFrame) -> DataFrame:
        return routing.select_route(routing.split_routes(routing.of_type(readings)), self.route).drop("routes")

    def __call__(self, readings: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch; to be given to ``foreachBatch``."""
        self._write(self.alerts.arrivals.add(readings, batch_id), batch_id)

    def _write(self, released: DataFrame, batch_id: int) -> None:
        spark, arrivals = released.sparkSession, self.alerts.arrivals
        routed = cut_lineage(self._routed(released))
        late = self._routed(distinct_readings(arrivals.late(spark).where(F.col("batch_id") == batch_id).drop("batch_id")))
        if batch_id:
            late = late.join(self.readings(spark, batch_id), READING_IDENTITY, "left_anti").select(routed.columns)
        write_part(routed.unionByName(late), arrivals.folder, "readings", batch_id)
        self.alerts.match(routed, batch_id)

    def readings(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The table of routed readings (as micro-batch ``before`` found it)."""
        stored = spark.read.parquet(f"{self.alerts.arrivals.folder}/readings")
        return (stored if before is None else stored.where(F.col("batch_id") < before)).drop("batch_id")

    def close(self, spark: SparkSession) -> DataFrame:
        """Write what still waits to both tables, as the input has ended, and return the alerts."""
        self._write(self.alerts.arrivals.waiting(spark), self.alerts.arrivals.next_batch(spark))
        return spark.read.parquet(f"{self.alerts.arrivals.folder}/alerts").drop("batch_id")


def stream_split_route_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-A readings split by device; route '1' goes to a table of readings and to the detector. Returns the alerts."""
    job = RoutedFanOut(scratch_path(spark, "fan-out"))
    replay(read_records(spark, data_dir), "timestamp", job, prepare=usable_readings)
    return job.close(spark)


def _window_job(spark: SparkSession, data_dir: str, count: Callable[[DataFrame], DataFrame]) -> WindowCounts:
    job = WindowCounts(Arrivals(scratch_path(spark, "windows"), step_ms=15_000), count)
    replay(read_records(spark, data_dir), "timestamp", job, prepare=usable_readings)
    return job


def stream_device_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and cold readings per device in 15-second windows, each window written once, when it is final."""
    return _window_job(spark, data_dir, windows.device_window_counts).close(spark)


def stream_window_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of exactly 11 degrees per 15-second window."""
    return _window_job(spark, data_dir, windows.equal_tally).close(spark)


def stream_late_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings set aside as late by each micro-batch of the window counts, and in total."""
    return _window_job(spark, data_dir, windows.device_window_counts).arrivals.late_counts(spark)


def stream_packet_pair_alerts(spark: SparkSession, data_dir: str, predicate: str = "cold") -> DataFrame:
    """Two qualifying edge packets within a minute of landing, revised as packets arrive. ``predicate`` is 'cold' or 'none'."""
    if predicate not in ("cold", "none"):
        raise ValueError("predicate must be 'none' or 'cold'")
    condition = routing.is_cold(21) if predicate == "cold" else F.lit(False)
    job = PacketAlerts(scratch_path(spark, "packet-pairs"), PAIR_IN_A_MINUTE)
    replay(packets.read_packets(spark, data_dir), "modificationTime", job, prepare=lambda p: packets.single_reading(p).where(condition))
    return job.alerts(spark)


def stream_group_catch_up(spark: SparkSession, data_dir: str, group: str = "audit-reader") -> DataFrame:
    """Every record that a consumer group has not read yet, delivered once; its new positions are committed."""
    job = GroupReader(scratch_path(spark, "group"), group, read_commits(spark, data_dir))
    replay(read_records(spark, data_dir), "timestamp", job)
    return job.records(spark)


# --- jobs on single records -----------------------------------------------------------


def stream_record_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log record once, though the landing wrote some again."""
    folder = scratch_path(spark, "records")

    def write(records: DataFrame, batch_id: int) -> None:
        stored = read_parts(spark, folder, "records", RECORD_SCHEMA).where(F.col("batch_id") < batch_id)
        write_part(first_time(records, stored), folder, "records", batch_id)

    replay(read_records(spark, data_dir), "timestamp", write)
    return read_parts(spark, folder, "records", RECORD_SCHEMA).drop("batch_id")


def stream_ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings decoded as they arrive; what doesn't decode goes to a table of rejects beside them."""
    folder = scratch_path(spark, "ingest")
    rejects = "topic STRING, partition INT, offset BIGINT, log_ts TIMESTAMP, value_text STRING, reason STRING"

    def write(decoded: DataFrame, batch_id: int) -> None:
        # Decoding comes first, so no payload but those of rejects is shuffled.
        decoded = cut_lineage(decoded)
        for table, schema, part in (("readings", READING_SCHEMA, decoded.where("reason is null").select(*READING_COLUMNS)),
                                    ("rejects", rejects, decoded.where("reason is not null").select(*REJECT_COLUMNS))):
            stored = read_parts(spark, folder, table, schema).where(F.col("batch_id") < batch_id)
            write_part(first_time(part, stored), folder, table, batch_id)

    replay(read_records(spark, data_dir), "timestamp", write, prepare=decode_records)
    return read_parts(spark, folder, "readings", READING_SCHEMA).drop("batch_id")


def stream_numbers_above_50(spark: SparkSession, data_dir: str, group: str = "tally-reader") -> DataFrame:
    """Numbers above 50 with their text, from where the consumer group left off; rejects go to a table of their own."""
    folder = scratch_path(spark, "numbers")
    mine = positions_in_force(read_commits(spark, data_dir).where(F.col("group_id") == group))
    start = cut_lineage(mine.where(F.col("topic") == NUMBERS_TOPIC).select("partition", F.col("committed_offset").alias("start")))
    schema = "topic STRING, partition INT, offset BIGINT, log_ts TIMESTAMP, text STRING"

    def write(records: DataFrame, batch_id: int) -> None:
        decoded = numbers.decode_numbers(records).withColumn("topic", F.lit(NUMBERS_TOPIC)).join(start, "partition", "left")
        decoded = cut_lineage(decoded.where(F.col("start").isNull() | (F.col("offset") >= F.col("start"))))
        for table, extra, part in (("report", "", decoded.where("number > 50")), ("rejects", ", reason STRING", decoded.where("reason is not null"))):
            stored = read_parts(spark, folder, table, schema + extra).where(F.col("batch_id") < batch_id)
            part = part.select("topic", "partition", "offset", "log_ts", "text", *(["reason"] if extra else []))
            write_part(first_time(part, stored), folder, table, batch_id)

    replay(read_records(spark, data_dir), "timestamp", write)
    return read_parts(spark, folder, "report", schema).drop("topic", "batch_id")


def stream_packet_ingest(spark: SparkSession, data_dir: str, files: int = 40, per_batch: int = 5) -> DataFrame:
    """Edge packets as text with their flow attributes, each once, from at most ``per_batch`` landed files per micro-batch."""
    folder = scratch_path(spark, "packets")
    landed = packets.read_packets(spark, data_dir)
    landed.repartition(files).write.parquet(f"{folder}/landed")
    stream = spark.readStream.schema(landed.schema).option("maxFilesPerTrigger", per_batch).parquet(f"{folder}/landed")

    def write(batch: DataFrame, batch_id: int) -> None:
        ingested = cut_lineage(packets.ingest(batch))
        lines = cut_lineage(packets.decode_lines(packets.packet_lines(ingested)))
        for table, part in (("packets", ingested), ("readings", packets.packet_readings(lines)), ("rejects", packets.packet_rejects(lines))):
            write_part(part, folder, table, batch_id)

    stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(f"{folder}/packets").drop("batch_id")


# --- tables kept up to date -----------------------------------------------------------


def stream_device_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per device, its newest reading, kept up to date as readings arrive."""
    job = LatestReadings(scratch_path(spark, "latest"))
    replay(read_records(spark, data_dir), "timestamp", job, prepare=usable_readings)
    return job.state(spark)


def _hourly_lateness(spark: SparkSession, data_dir: str, delay_ms: int) -> HourlyLateness:
    job = HourlyLateness(scratch_path(spark, "late-rows"), delay_ms)
    replay(read_records(spark, data_dir), "timestamp", job, prepare=decode_records)
    return job


def late_rows_table_stream(spark: SparkSession, data_dir: str, delay_ms: int = 600_000) -> DataFrame:
    """Every reading that arrived behind the watermark, with the number of the log hour that set it aside."""
    late = _hourly_lateness(spark, data_dir, delay_ms).late(spark)
    return late.select("topic", "partition", "offset", "log_ts", "ts", "device", "temp", "batch_id")


def late_window_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows whose published counts miss late readings, with both counts; the stored window table is corrected."""
    late = _hourly_lateness(spark, data_dir, 600_000).late(spark)
    records = read_records(spark, data_dir)
    counts = cut_lineage(windows.published_and_corrected(usable_readings(records), late, rows=records.count()))
    changed = counts.where("late").drop("late")
    folder = scratch_path(spark, "window-table")
    published = counts.where("n_published > 0").select(*windows.WINDOW_KEY, F.col("n_published").alias("n"), F.col("cold_published").alias("cold"))
    write_part(published, folder, "windows", 0)
    stored = spark.read.parquet(f"{folder}/windows/batch_id=0")
    write_part(windows.merge_windows(stored, changed), folder, "windows", 1)
    return changed
