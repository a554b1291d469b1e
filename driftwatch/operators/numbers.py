"""The integer topic: plain-text numbers parsed strictly, with rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.text import strict_int, utf8_text
from driftwatch.sources.topic import NUMBERS_TOPIC, records_of

NUMBER_COLUMNS = ["partition", "offset", "log_ts", "text", "number", "reason"]


def decode_numbers(records: DataFrame) -> DataFrame:
    """One row per number-topic record: its text, the strict 32-bit integer, or a reject reason.

    ``reason`` is 'empty' for a null value, 'not_integer' for any text that
    is not a whole-string optional sign plus ASCII digits within 32-bit range,
    and null for parsed rows.
    """
    recs = records_of(records, NUMBERS_TOPIC)
    text = utf8_text("value")
    number = strict_int(text, 32)
    decoded = recs.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").cast("timestamp").alias("log_ts"),
        text.alias("text"),
        number.alias("number"),
    ).withColumn(
        "reason",
        F.when(F.col("text").isNull(), F.lit("empty")).when(F.col("number").isNull(), F.lit("not_integer")),
    )
    return decoded.select(*NUMBER_COLUMNS).distinct()


def numbers_above(decoded: DataFrame, threshold: int = 50) -> DataFrame:
    """Parsed numbers strictly above ``threshold``, with the text exactly as sent."""
    return decoded.where(F.col("number") > threshold).select("partition", "offset", "log_ts", "text")


def number_rejects(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull())
