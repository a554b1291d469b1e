"""Typed device readings decoded from the log, and checks on them.

A reading is a JSON object with the fields ``deviceType``, ``temp``,
``deviceID`` and ``timestamp`` (epoch milliseconds). Decoding is strict and
happens once, at ingestion: each record is either a typed reading or a
reject with the first reason that applies.

Reject reasons, in order:

* ``empty`` -- the record has no value (a tombstone);
* ``malformed`` -- not UTF-8, not JSON, single-quoted, truncated, or not a JSON object;
* ``missing_field`` -- a required field is absent or null, or deviceType/deviceID
  is neither a string nor a number (field names are case-sensitive);
* ``bad_integer`` -- temp (32-bit) or timestamp (64-bit) is not an integer literal or
  a digit string with optional sign, or is out of range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.text import (
    flat_object_texts,
    has_unstable_number,
    is_plain_text,
    is_utf8,
    json_field_types,
    json_literals,
    json_objects,
    json_shape,
    json_text_objects,
    single_object,
    strict_int,
    utf8_text,
    variant_kind,
    variant_scalar_text,
    variant_strict_int,
)
from driftwatch.operators.ordered import BUCKET_US, with_running_by_time
from driftwatch.session import cut_lineage, deal_out, epoch_us, fence, millis_between
from driftwatch.sources.topic import READINGS_TOPIC, records_of

READING_FIELDS = ["deviceType", "temp", "deviceID", "timestamp"]
READING_COLUMNS = ["topic", "partition", "offset", "log_ts", "ts", "device_type", "device_id", "temp"]
REJECT_COLUMNS = ["topic", "partition", "offset", "log_ts", "value_text", "reason"]
DEVICE = ["device_type", "device_id"]
READING_IDENTITY = ["device_type", "device_id", "ts", "temp"]


def _millis_to_ts(ms: Column) -> Column:
    return F.timestamp_micros(F.try_multiply(ms, F.lit(1000)))


def with_parsed_reading(df: DataFrame, text: Column, prefix: str = "_p") -> DataFrame:
    """Strictly decode the JSON reading held in ``text`` into staged columns.

    Adds ``<prefix>_parsed`` (text is one JSON object), ``<prefix>_missing``
    (a required field is absent, null or of the wrong kind),
    ``<prefix>_bad_int`` (temp or timestamp not a valid integer) and the
    typed ``<prefix>_device_type``, ``<prefix>_device_id``, ``<prefix>_temp``
    and ``<prefix>_ts``. The parse and the type probes are separate
    projections, so the JSON is parsed once per row even though many
    conditional expressions read it.

    Nearly all payloads are flat objects with plain texts and integers; these are read directly. Only the others are
    parsed into variants, which tell the kind of every field but take several times as long.
    """
    obj, flat, plain = f"{prefix}_obj", f"{prefix}_flat", f"{prefix}_plain"
    staged = df.withColumn(flat, flat_object_texts(text, READING_FIELDS))
    staged = staged.withColumn(f"{prefix}_i", strict_int(F.col(flat)["temp"], 32)).withColumn(f"{prefix}_l", strict_int(F.col(flat)["timestamp"], 64))
    is_plain = (
        F.col(f"{prefix}_i").isNotNull() & F.col(f"{prefix}_l").isNotNull()
        & is_plain_text(F.col(flat)["deviceType"]) & is_plain_text(F.col(flat)["deviceID"])
    )
    staged = staged.withColumn(plain, is_plain)
    text = F.when(~F.col(plain), text)
    staged = staged.withColumn(f"{prefix}_arr", json_objects(text, READING_FIELDS))
    staged = staged.withColumn(obj, single_object(F.col(f"{prefix}_arr"), text)).drop(f"{prefix}_arr")
    kind = {f: f"{prefix}_k_{f}" for f in READING_FIELDS}
    staged = staged.select("*", *[variant_kind(F.col(obj)[f]).alias(kind[f]) for f in READING_FIELDS])

    def field(f: str) -> Column:
        return F.col(obj)[f]

    def absent(f: str) -> Column:
        return F.col(kind[f]).isNull() | (F.col(kind[f]) == "null")

    def exact_text(f: str) -> Column:
        # Numbers such as 1.50 are read again from the text, as a variant does not keep how they are written.
        number = F.col(kind[f]).isin("integer", "number") & has_unstable_number(text)
        return F.when(number, json_literals(text, READING_FIELDS)[f]).otherwise(variant_scalar_text(field(f), F.col(kind[f])))

    device_type, device_id = exact_text("deviceType"), exact_text("deviceID")
    temp = variant_strict_int(field("temp"), F.col(kind["temp"]), 32)
    ms = variant_strict_int(field("timestamp"), F.col(kind["timestamp"]), 64)
    staged = staged.select(
        "*",
        (F.col(plain) | F.col(obj).isNotNull()).alias(f"{prefix}_parsed"),
        F.when(F.col(plain), F.col(flat)["deviceType"]).otherwise(device_type).alias(f"{prefix}_device_type"),
        F.when(F.col(plain), F.col(flat)["deviceID"]).otherwise(device_id).alias(f"{prefix}_device_id"),
        F.when(F.col(plain), F.col(f"{prefix}_i")).otherwise(temp).alias(f"{prefix}_temp"),
        F.when(F.col(plain), F.col(f"{prefix}_l")).otherwise(ms).alias(f"{prefix}_ms"),
    )
    missing = ~F.col(plain) & (
        F.col(f"{prefix}_device_type").isNull()
        | F.col(f"{prefix}_device_id").isNull()
        | absent("temp")
        | absent("timestamp")
    )
    # A time outside TIMESTAMP is as bad as no integer: a valid reading always has an event time.
    bad_int = F.col(f"{prefix}_temp").isNull() | _millis_to_ts(F.col(f"{prefix}_ms")).isNull()
    return staged.select(
        "*",
        missing.alias(f"{prefix}_missing"),
        bad_int.alias(f"{prefix}_bad_int"),
        _millis_to_ts(F.col(f"{prefix}_ms")).alias(f"{prefix}_ts"),
    ).drop(obj, flat, plain, f"{prefix}_i", f"{prefix}_l", f"{prefix}_ms", *kind.values())


def decode_records(records: DataFrame) -> DataFrame:
    """Decode landed records of the readings topic into readings and rejects in one pass.

    Output columns: topic, partition, offset, log_ts, ts, device_type,
    device_id, temp, reason (null for a valid reading) and value_text (the
    payload as text, kept for rejects only). Landing repeats are not removed
    here; :func:`valid_readings` and :func:`distinct_readings` do that after
    decoding, so the shuffle carries narrow rows rather than raw payloads.
    """
    staged = records_of(records, READINGS_TOPIC).select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").cast("timestamp").alias("log_ts"),
        "value",
        is_utf8("value").alias("_utf8"),
    )
    parsed = with_parsed_reading(staged, F.when(F.col("_utf8"), F.col("value").cast("string")))
    reason = (
        F.when(F.col("value").isNull(), F.lit("empty"))
        .when(~F.col("_utf8") | ~F.col("_p_parsed"), F.lit("malformed"))
        .when(F.col("_p_missing"), F.lit("missing_field"))
        .when(F.col("_p_bad_int"), F.lit("bad_integer"))
    )
    decoded = parsed.select(
        "topic",
        "partition",
        "offset",
        "log_ts",
        F.col("_p_ts").alias("ts"),
        F.col("_p_device_type").alias("device_type"),
        F.col("_p_device_id").alias("device_id"),
        F.col("_p_temp").alias("temp"),
        reason.alias("reason"),
        F.when(reason.isNotNull(), utf8_text("value")).alias("value_text"),
    )
    # Later filters on decoded columns (such as "reason is null") must not be
    # pushed into the decoding projection.
    return fence(decoded)


def valid_readings(records: DataFrame) -> DataFrame:
    """Typed readings, one per log record (landing repeats collapsed, producer retries kept).

    Rows sharing (topic, partition, offset) are identical records, so they
    decode to identical rows and a hash-based distinct of the narrow decoded
    rows removes them.
    """
    decoded = decode_records(records).where(F.col("reason").isNull())
    return decoded.select(*READING_COLUMNS).distinct()


def reading_rejects(records: DataFrame) -> DataFrame:
    """Records of the readings topic that do not decode, each with one reason."""
    decoded = decode_records(records).where(F.col("reason").isNotNull())
    return decoded.select(*REJECT_COLUMNS).distinct()


def fail_on_reject(decoded: DataFrame) -> DataFrame:
    """Fail mode: the job stops with an error at the first record that does not decode."""
    message = F.concat(
        F.lit("bad record "),
        F.col("topic"),
        F.lit("/"),
        F.col("partition").cast("string"),
        F.lit("@"),
        F.col("offset").cast("string"),
        F.lit(": "),
        F.col("reason"),
    )
    checked = decoded.withColumn("_check", F.when(F.col("reason").isNotNull(), F.raise_error(message)))
    return checked.where(F.col("_check").isNull()).select(*READING_COLUMNS)


def write_decoded(decoded: DataFrame, readings_table: str, rejects_table: str, mode: str = "overwrite") -> None:
    """Write the readings table and, beside it, the rejects table."""
    decoded.where(F.col("reason").isNull()).select(*READING_COLUMNS).distinct().write.mode(mode).parquet(
        readings_table
    )
    decoded.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS).distinct().write.mode(mode).parquet(
        rejects_table
    )


def distinct_readings(readings: DataFrame, rows: int | None = None) -> DataFrame:
    """Collapse producer retries: one row per (device_type, device_id, ts, temp).

    The copy kept is the one with the smallest partition, then offset, with its
    own topic and log time; landing repeats collapse here too, so this can
    take decoded records directly. Rows are shuffled once, on the reading
    identity; two hash aggregations on that partitioning then pick the
    smallest offset within each partition and the smallest partition. ``rows``, about how many readings come in, bounds
    the memory of a task (see :func:`driftwatch.session.deal_out`).
    """
    identity = READING_IDENTITY + ["topic"]
    clustered = deal_out(readings, rows, *READING_IDENTITY)
    per_partition = clustered.groupBy(*identity, "partition").agg(
        F.min("offset").alias("offset"), F.min_by("log_ts", "offset").alias("log_ts")
    )
    first = per_partition.groupBy(*identity).agg(
        F.min("partition").alias("partition"),
        F.min_by("offset", "partition").alias("offset"),
        F.min_by("log_ts", "partition").alias("log_ts"),
    )
    return first.select(*READING_COLUMNS)


def decoded_readings(records: DataFrame) -> DataFrame:
    """Valid decoded rows, before any deduplication."""
    return decode_records(records).where(F.col("reason").isNull()).select(*READING_COLUMNS)


def json_envelope(records: DataFrame) -> DataFrame:
    """Each readings-topic record as a key and an envelope of string-typed fields, before validation.

    Records are decoded first and the narrow envelopes deduplicated after,
    so raw payloads are never shuffled.
    """
    recs = records_of(records, READINGS_TOPIC)
    utf8 = is_utf8("value")
    text = F.when(utf8, F.col("value").cast("string"))
    staged = recs.select("partition", "offset", "key", text.alias("_text"))
    staged = staged.withColumn("_arr", json_text_objects("_text", READING_FIELDS))
    staged = staged.withColumn("_obj", single_object(F.col("_arr"), "_text"))
    literals = F.when(F.col("_obj").isNotNull() & has_unstable_number("_text"), json_literals("_text", READING_FIELDS))
    staged = staged.select("partition", "offset", "key", "_obj", literals.alias("_literals"))
    parsed = F.coalesce(F.col("_obj").isNotNull(), F.lit(False))

    def field(f: str) -> Column:
        # Objects and arrays keep their numbers without quotes.
        plain = F.col("_obj")[f]
        return F.when(parsed, F.when(plain.rlike(r"\A[\[{]"), plain).otherwise(F.coalesce(F.col("_literals")[f], plain)))

    envelope = staged.select(
        "partition",
        "offset",
        utf8_text("key").alias("key_text"),
        parsed.alias("parsed"),
        field("deviceType").alias("device_type"),
        field("temp").alias("temp"),
        field("deviceID").alias("device_id"),
        field("timestamp").alias("event_ms"),
    )
    return fence(envelope).distinct()


def field_inventory(records: DataFrame) -> DataFrame:
    """Every field that payloads of the readings topic carry, by JSON type, with how many records hold it and when.

    Payloads need not be valid readings, only JSON objects. They are reduced to their shapes, of which there are few, and only
    each shape is parsed.
    """
    text = F.when(is_utf8("value"), F.col("value").cast("string"))
    shapes = records_of(records, READINGS_TOPIC).select("partition", "offset", F.col("timestamp").alias("log_ts"), json_shape(text).alias("_shape"))
    once = fence(shapes).where(F.col("_shape").isNotNull()).distinct()
    seen = once.groupBy("_shape").agg(F.count("*").alias("n"), F.min("log_ts").alias("first"), F.max("log_ts").alias("last"))
    fields = fence(seen.select("n", "first", "last", json_field_types("_shape").alias("_fields")))
    return fields.select("n", "first", "last", F.inline("_fields")).groupBy("field", "json_type").agg(
        F.sum("n").alias("records"), F.min("first").alias("first_log_ts"), F.max("last").alias("last_log_ts"))


# --- per-reading checks ------------------------------------------------------------


def with_clock(readings: DataFrame, clock: str = "event") -> DataFrame:
    """Attach one clock column: payload event time ('event') or log time ('log').

    ``lag_ms`` is log time minus event time, negative when the device clock runs ahead.
    """
    if clock not in ("event", "log"):
        raise ValueError("clock must be 'event' or 'log'")
    return readings.select(
        "partition",
        "offset",
        *DEVICE,
        "temp",
        F.col("ts" if clock == "event" else "log_ts").alias("clock_ts"),
        millis_between("log_ts", "ts").alias("lag_ms"),
    )


def is_ahead(ahead_ms: int = 60_000) -> Column:
    """True when the reading's ts is later than its log time plus ahead_ms."""
    return (epoch_us("ts") - epoch_us("log_ts")) > ahead_ms * 1000


def clock_fault_reason(ahead_ms: int = 60_000, stale_ms: int = 86_400_000) -> Column:
    """'ahead' when ts is later than log time plus ahead_ms, 'stale' when earlier than log time minus stale_ms."""
    skew_us = epoch_us("ts") - epoch_us("log_ts")
    return F.when(skew_us > ahead_ms * 1000, F.lit("ahead")).when(skew_us < -stale_ms * 1000, F.lit("stale"))


def clock_faults(readings: DataFrame, ahead_ms: int = 60_000, stale_ms: int = 86_400_000) -> DataFrame:
    """Readings whose device clock disagrees with the log clock."""
    reason = clock_fault_reason(ahead_ms, stale_ms)
    return readings.select(
        "partition",
        "offset",
        *DEVICE,
        "ts",
        "log_ts",
        reason.alias("reason"),
        millis_between("ts", "log_ts").alias("skew_ms"),
    ).where(F.col("reason").isNotNull())


def without_clock_faults(readings: DataFrame, ahead_ms: int = 60_000, stale_ms: int = 86_400_000) -> DataFrame:
    """Readings whose event time can drive an event-time clock."""
    return readings.where(clock_fault_reason(ahead_ms, stale_ms).isNull())


def out_of_order(readings: DataFrame, bucket_us: int = BUCKET_US) -> DataFrame:
    """Readings that reached the log after a later reading of the same device.

    Arrival order per device is (log_ts, partition, offset); a reading is out
    of order when its ts is earlier than the largest ts that arrived before it.
    """
    arrival = ["log_ts", "partition", "offset"]
    staged = cut_lineage(readings.select(*DEVICE, *arrival, "ts"))
    with_max = with_running_by_time(
        staged, DEVICE, arrival, "ts", "prior_max_ts", how="max", inclusive=False, width_us=bucket_us
    )
    return with_max.where(F.col("ts") < F.col("prior_max_ts")).select(
        *DEVICE,
        "partition",
        "offset",
        "ts",
        "prior_max_ts",
        millis_between("prior_max_ts", "ts").alias("behind_ms"),
    )


def late_by_watermark(
    readings: DataFrame,
    delay_ms: int = 600_000,
    ahead_ms: int = 60_000,
    bucket_us: int = BUCKET_US,
) -> DataFrame:
    """Readings a bounded-delay event-time watermark would call late, in arrival order.

    The mark for a reading is the largest ts that arrived before it minus the
    delay; readings stamped ahead of the log clock neither count nor move it.
    """
    arrival = ["log_ts", "partition", "offset"]
    usable = cut_lineage(readings.where(~is_ahead(ahead_ms)).select(*DEVICE, *arrival, "ts"))
    with_max = with_running_by_time(
        usable, [], arrival, "ts", "_max_before", how="max", inclusive=False, width_us=bucket_us
    )
    mark = F.timestamp_micros(epoch_us("_max_before") - F.lit(delay_ms * 1000))
    return (
        with_max.withColumn("mark_ts", mark)
        .where(F.col("ts") < F.col("mark_ts"))
        .select(
            "partition",
            "offset",
            *DEVICE,
            "ts",
            "log_ts",
            "mark_ts",
            millis_between("mark_ts", "ts").alias("behind_ms"),
        )
    )
