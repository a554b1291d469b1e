"""Alert rules from a table, checked and applied to readings in one pass.

A rule names N (``occurrences``), D (``duration_ms``), the qualifying
threshold ``temp < below_temp``, an optional scope (``device_type``,
``device_id``; null means any) and whether it runs per device or over the
whole scope as one sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.operators.ordered import null_safe_join
from driftwatch.operators.patterns import accepted_matches
from driftwatch.sources.topic import table_path

RULE_KEY = ["rule_id", "key_type", "key_id"]
MATCH_CARRY = ["ts", "partition", "offset", "device_type", "device_id", "temp"]


def read_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "alert_rules"))


def read_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "rule_edits"))


def edited_rules(rules: DataFrame, edits: DataFrame) -> DataFrame:
    """The rule table after edits: each rule takes the whole definition of its last edit, and goes if that retired it.

    Of edits made at one time, the one with the largest ``edit_id`` is the last.
    """
    definition = ["rule_name", "occurrences", "duration_ms", "below_temp", "device_type", "device_id", "per_device"]
    latest = edits.groupBy("rule_id").agg(F.max_by(F.struct("retired", *definition), F.struct("edited_at", "edit_id")).alias("_last"))
    untouched = rules.join(latest, "rule_id", "left_anti").select("rule_id", *definition)
    return untouched.unionByName(latest.where(~F.col("_last.retired")).select("rule_id", *[f"_last.{c}" for c in definition]))


def validate_rules(rules: DataFrame) -> DataFrame:
    """Each rule with ``valid`` and the first reason it is not valid (null when valid)."""
    reason = (
        F.when(F.col("occurrences").isNull() | (F.col("occurrences") < 1), F.lit("occurrences"))
        .when(F.col("duration_ms").isNull() | (F.col("duration_ms") <= 0), F.lit("duration"))
        .when(F.col("below_temp").isNull(), F.lit("below_temp"))
        .when(F.col("per_device").isNull(), F.lit("per_device"))
    )
    return rules.select("rule_id", "rule_name", reason.isNull().alias("valid"), reason.alias("reason"))


def valid_rules(rules: DataFrame) -> DataFrame:
    checked = validate_rules(rules).where("valid").select("rule_id")
    return rules.join(checked, "rule_id", "left_semi")


def scoped_readings(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Pair each reading with every valid rule whose scope and threshold it meets.

    A reading is looked up under its four scope patterns -- (type, id),
    (type, any), (any, id), (any, any) -- so matching a rule is one
    null-safe equi-join, whatever the number of rules. The key of the
    resulting sequence is (rule_id, key_type, key_id), with null key_type and
    key_id for rules that run over their whole scope.

    Readings too warm for every rule go first. ``temp`` tells retries apart, so Spark drops them even before it
    shuffles readings to collapse retries.
    """
    warmest = valid_rules(rules).agg(F.max("below_temp")).first()[0]
    readings = readings.where(F.col("temp") < F.lit(warmest))
    patterns = F.array(
        F.struct(F.col("device_type").alias("s_type"), F.col("device_id").alias("s_id")),
        F.struct(F.col("device_type").alias("s_type"), F.lit(None).cast("string").alias("s_id")),
        F.struct(F.lit(None).cast("string").alias("s_type"), F.col("device_id").alias("s_id")),
        F.struct(F.lit(None).cast("string").alias("s_type"), F.lit(None).cast("string").alias("s_id")),
    )
    probes = readings.select("*", F.explode(patterns).alias("_s")).select(
        "*", F.col("_s.s_type").alias("s_type"), F.col("_s.s_id").alias("s_id")
    ).drop("_s")
    scope = valid_rules(rules).select(
        "rule_id",
        F.col("device_type").alias("s_type"),
        F.col("device_id").alias("s_id"),
        F.col("occurrences").alias("_rule_n"),
        (F.col("duration_ms") * 1000).alias("_rule_d"),
        "below_temp",
        "per_device",
    )
    paired = null_safe_join(probes, scope, ["s_type", "s_id"])
    paired = paired.where(F.col("temp") < F.col("below_temp"))
    return paired.withColumn("key_type", F.when(F.col("per_device"), F.col("device_type"))).withColumn(
        "key_id", F.when(F.col("per_device"), F.col("device_id"))
    ).drop("s_type", "s_id", "below_temp", "per_device")


def rule_matches(readings: DataFrame, rules: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Accepted matches of every valid rule, keyed by (rule_id, key_type, key_id)."""
    order = order or ["ts", "partition", "offset"]
    max_n = valid_rules(rules).agg(F.max("occurrences")).first()[0]
    paired = scoped_readings(readings, rules)
    if max_n is None:
        max_n = 1
    return accepted_matches(
        paired,
        RULE_KEY,
        order,
        MATCH_CARRY,
        F.col("_rule_n"),
        F.col("_rule_d"),
        int(max_n),
    )
