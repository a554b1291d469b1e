"""Ingestion jobs: decode the log into readings, rejects and clean derived tables.

Every job takes the folder holding the landed tables and returns a
DataFrame; nothing is collected. Decoding happens once per plan, before
any shuffle, and deduplication runs on the narrow decoded rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.operators import numbers, readings
from driftwatch.session import cut_lineage, hour_start, scratch_path
from driftwatch.sources import topic

# Reference SQL (DuckDB) for the landing dedup: rows sharing a record id are identical.
LANDED_DEDUP_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset")
       "key", "value", topic, "partition", "offset", "timestamp", "timestampType"
FROM topic_records
"""


def load_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.valid_readings(topic.read_records(spark, data_dir))


def load_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded readings with producer retries and landing repeats collapsed (one shuffle)."""
    records = topic.read_records(spark, data_dir)
    return readings.distinct_readings(readings.decoded_readings(records), records.count())


def valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every readings-topic record that decodes strictly, once per log record."""
    return load_valid_readings(spark, data_dir)


def reading_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every readings-topic record that does not decode, with the first reason."""
    return readings.reading_rejects(topic.read_records(spark, data_dir))


def distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each physical reading once: the copy with the smallest partition, then offset."""
    return load_distinct_readings(spark, data_dir)


def landed_record_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per log record of both topics, dropping rows a restarted landing wrote twice."""
    return topic.dedup_landed(topic.read_records(spark, data_dir)).select(*topic.RECORD_COLUMNS)


def json_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings-topic records as key text plus string-typed payload fields, before validation."""
    return readings.json_envelope(topic.read_records(spark, data_dir))


def payload_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of reading payloads by JSON type, with count and first and last sighting: new firmware shows as a new row."""
    return readings.field_inventory(topic.read_records(spark, data_dir))


def number_messages_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number topic as text, each record parsed strictly as a 32-bit integer or rejected."""
    return numbers.decode_numbers(topic.read_records(spark, data_dir))


def numbers_above_50(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number-topic messages whose strict value is above 50, with their original text."""
    return numbers.numbers_above(numbers.decode_numbers(topic.read_records(spark, data_dir)), 50)


def record_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit tap of every landed row: log time in epoch ms beside the payload text."""
    return topic.record_trace(topic.read_records(spark, data_dir))


def sampled_trace(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible 1% Bernoulli sample of the record trace."""
    return topic.record_trace(topic.sample_stored(topic.read_records(spark, data_dir), fraction, seed))


def event_time_choice(spark: SparkSession, data_dir: str, clock: str = "event") -> DataFrame:
    """Valid readings with one clock column (event or log time) and the delivery lag."""
    return readings.with_clock(load_valid_readings(spark, data_dir), clock)


def clock_fault_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings stamped more than a minute ahead of the log clock, or more than a day behind it."""
    return readings.clock_faults(load_valid_readings(spark, data_dir))


def out_of_order_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that reached the log after a later reading of the same device."""
    return readings.out_of_order(load_distinct_readings(spark, data_dir))


def late_rows_by_watermark(spark: SparkSession, data_dir: str, delay_ms: int = 600_000) -> DataFrame:
    """Readings a 10-minute event-time watermark would treat as late, in arrival order."""
    return readings.late_by_watermark(load_valid_readings(spark, data_dir), delay_ms)


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts of rejected records by topic and reason."""
    records = topic.read_records(spark, data_dir)
    reading_rej = readings.reading_rejects(records).select("topic", "log_ts", "reason")
    number_rej = numbers.number_rejects(numbers.decode_numbers(records)).select(
        F.lit(topic.NUMBERS_TOPIC).alias("topic"), "log_ts", "reason"
    )
    both = reading_rej.unionByName(number_rej)
    return both.groupBy("topic", hour_start("log_ts").alias("hour_start"), "reason").agg(
        F.count(F.lit(1)).alias("n")
    )


def ingest_run_balance(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load the landed log into clean tables and account for every landed row, by topic and hour.

    Writes ``readings``, ``numbers``, ``reading_rejects`` and ``number_rejects`` to ``out``, replacing what an earlier run left there. Each landed
    row is a repeat of the landing, a reject, a producer's retry, or kept in a table.
    """
    out = out or scratch_path(spark, "ingest-run")
    records = topic.read_records(spark, data_dir)
    decoded = cut_lineage(readings.decode_records(records))
    parsed = cut_lineage(numbers.decode_numbers(records).withColumn("topic", F.lit(topic.NUMBERS_TOPIC)))
    good, bad = decoded.where("reason is null").select(*readings.READING_COLUMNS), decoded.where("reason is not null")
    tables = {
        "readings": readings.distinct_readings(good, good.count()),
        "numbers": parsed.where("reason is null").drop("reason"),
        "reading_rejects": bad.select(*readings.REJECT_COLUMNS).distinct(),
        "number_rejects": parsed.where("reason is not null").drop("number"),
    }
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{out}/{name}")

    def per_hour(rows: DataFrame, name: str, time: str = "log_ts") -> DataFrame:
        return rows.groupBy("topic", hour_start(time).alias("hour_start")).agg(F.count("*").alias("n")).withColumn("what", F.lit(name))

    stored = {name: spark.read.parquet(f"{out}/{name}") for name in tables}
    counts = [per_hour(records.where(F.col("topic").isin(topic.READINGS_TOPIC, topic.NUMBERS_TOPIC)), "landed", "timestamp"),
              per_hour(good.distinct(), "valid"), per_hour(stored["numbers"], "valid"),
              per_hour(stored["readings"], "kept"), per_hour(stored["numbers"], "kept"),
              per_hour(stored["reading_rejects"], "rejected"), per_hour(stored["number_rejects"], "rejected")]
    together = reduce(DataFrame.unionByName, counts).groupBy("topic", "hour_start")
    number = lambda name: F.coalesce(F.sum(F.when(F.col("what") == name, F.col("n"))), F.lit(0))
    return together.agg(number("landed").alias("landed"), (number("landed") - number("rejected") - number("valid")).alias("repeats"),
                        number("rejected").alias("rejected"), (number("valid") - number("kept")).alias("retries"), number("kept").alias("kept"))


def unbalanced_hours(balance: DataFrame) -> DataFrame:
    """Hours in which some landed rows are not accounted for, or more came out than landed."""
    parts = ["repeats", "rejected", "retries", "kept"]
    negative = reduce(lambda a, b: a | b, [F.col(c) < 0 for c in parts])
    return balance.where((F.col("landed") != sum((F.col(c) for c in parts), F.lit(0))) | negative)
