"""Alert jobs: the repetition detector applied with fixed rules, per device, fleet-wide and by rule table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.operators import forecast, incidents, patterns, routing, rules, spells, timeline
from driftwatch.operators.patterns import Rule
from driftwatch.operators.readings import decoded_readings, without_clock_faults
from driftwatch.plans.ingest import load_distinct_readings, load_valid_readings
from driftwatch.session import cut_lineage, hour_start, scratch_path
from driftwatch.sources.sinks import write_table
from driftwatch.sources.topic import read_records

# Reference SQL (DuckDB) for rule validation: the first failing check names the reason.
RULE_CHECK_SQL = """
SELECT rule_id, rule_name, reason IS NULL AS valid, reason
FROM (
  SELECT rule_id, rule_name,
         CASE WHEN occurrences IS NULL OR occurrences < 1 THEN 'occurrences'
              WHEN duration_ms IS NULL OR duration_ms <= 0 THEN 'duration'
              WHEN below_temp IS NULL THEN 'below_temp'
              WHEN per_device IS NULL THEN 'per_device' END AS reason
  FROM alert_rules
)
"""

DEVICE = ["device_type", "device_id"]
COLD_BELOW = 21
PAIR_IN_A_MINUTE = Rule(occurrences=2, duration_ms=60_000)
# The side-output job reads its rule as a value: four readings within one minute.
FOUR_IN_A_MINUTE = Rule(occurrences=4, duration_ms=60_000)


def cold_pair_alerts_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two cold readings within a minute, every device of the fleet on its own."""
    matches = patterns.detect(load_distinct_readings(spark, data_dir), routing.is_cold(COLD_BELOW), PAIR_IN_A_MINUTE, keys=DEVICE)
    return patterns.match_summary(matches, DEVICE)


def cold_pair_alerts_any_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two cold readings within a minute from any mix of devices, as one sequence."""
    matches = patterns.detect(load_distinct_readings(spark, data_dir), routing.is_cold(COLD_BELOW), PAIR_IN_A_MINUTE)
    summary = patterns.match_summary(matches.withColumn("devices", patterns.devices_joined()), ["devices"])
    return summary.select(
        "first_ts", "last_ts", "first_partition", "first_offset", "last_partition", "last_offset", "temps", "devices"
    )


def cold_pair_alerts_split_a1(spark: SparkSession, data_dir: str, route: str = "1") -> DataFrame:
    """Type-A readings split by device ID; route '1' alerts on two cold readings within a minute."""
    typed = routing.of_type(load_distinct_readings(spark, data_dir))
    routed = routing.select_route(routing.split_routes(typed), route)
    matches = patterns.detect(routed, routing.is_cold(COLD_BELOW), PAIR_IN_A_MINUTE, keys=DEVICE)
    return patterns.match_summary(matches, DEVICE)


def cold_four_alerts_side_a1(
    spark: SparkSession, data_dir: str, rule: Rule = FOUR_IN_A_MINUTE, tag: str = "device01-output"
) -> DataFrame:
    """Type-A device '1' readings sent to a side output feed a four-in-a-minute rule."""
    typed = routing.of_type(load_distinct_readings(spark, data_dir))
    tagged = routing.tag_side_output(typed, routing.device_side_output("1", tag))
    side = routing.side_output(tagged, tag)
    matches = patterns.detect(side, routing.is_cold(COLD_BELOW), rule, keys=DEVICE)
    return patterns.match_summary(matches, DEVICE)


def cold_four_alerts_fleet_unkeyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four cold readings within a minute from anywhere in the fleet, as one dense sequence."""
    matches = patterns.detect(load_distinct_readings(spark, data_dir), routing.is_cold(COLD_BELOW), FOUR_IN_A_MINUTE)
    return patterns.match_summary(matches, [])


def cold_pair_alerts_log_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two cold records within a minute of arrival, any devices, ordered by log time, retries included."""
    matches = patterns.detect(
        load_valid_readings(spark, data_dir),
        routing.is_cold(COLD_BELOW),
        PAIR_IN_A_MINUTE,
        order=["log_ts", "partition", "offset"],
        carry=["log_ts", "partition", "offset", "device_type", "device_id", "temp"],
    )
    return patterns.match_summary(matches, [], time_name="log_ts")


def pattern_candidates(spark: SparkSession, data_dir: str, rule: Rule = FOUR_IN_A_MINUTE) -> DataFrame:
    """Every run of four cold readings per device spanning under a minute, overlaps included."""
    cands = patterns.candidates(load_distinct_readings(spark, data_dir), routing.is_cold(COLD_BELOW), rule, keys=DEVICE)
    first, last = F.col("events")[0], F.element_at("events", -1)
    return cands.select(
        *DEVICE,
        first["partition"].alias("first_partition"),
        first["offset"].alias("first_offset"),
        last["partition"].alias("last_partition"),
        last["offset"].alias("last_offset"),
        F.floor(F.col("_span_us") / 1000).cast("bigint").alias("span_ms"),
        F.array_join(F.transform("events", lambda e: e["temp"].cast("string")), " ").alias("temps"),
    )


def rule_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each alert rule with whether it is valid and the first reason it is not."""
    return rules.validate_rules(rules.read_rules(spark, data_dir))


def _rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = load_distinct_readings(spark, data_dir)
    return rules.rule_matches(readings, rules.read_rules(spark, data_dir))


def rule_table_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All matches of every valid rule in the rule table, each within its scope, tagged by rule."""
    return _rule_alerts(_rule_matches(spark, data_dir))


def _rule_alerts(matches: DataFrame) -> DataFrame:
    summary = patterns.match_summary(matches, rules.RULE_KEY)
    return summary.select(
        "rule_id",
        F.col("key_type").alias("device_type"),
        F.col("key_id").alias("device_id"),
        "first_ts",
        "last_ts",
        "first_partition",
        "first_offset",
        "last_partition",
        "last_offset",
        "temps",
    )


def rule_change_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts that the edits of the rule table add or remove, by rule.

    Only rules whose definition changes (not just in name) are replayed, before and after in one run of the detector.
    """
    before = rules.read_rules(spark, data_dir)
    after = rules.edited_rules(before, rules.read_edits(spark, data_dir))
    definition = ["rule_id", "occurrences", "duration_ms", "below_temp", "device_type", "device_id", "per_device"]
    sides = before.select(*definition, F.lit(0).alias("side")).unionByName(after.select(*definition, F.lit(1).alias("side")))
    changed = sides.groupBy(*definition).agg(F.count("*").alias("n"), F.max("side").alias("side")).where("n = 1")
    # Both versions of a rule run side by side under numbers of their own.
    versions = cut_lineage(changed.withColumn("rule_id", F.col("rule_id") * 2 + F.col("side")).withColumn("rule_name", F.lit("")))
    alerts = _rule_alerts(rules.rule_matches(load_distinct_readings(spark, data_dir), versions))
    alerts = alerts.withColumn("_after", F.pmod("rule_id", F.lit(2)) == 1).withColumn("rule_id", F.floor(F.col("rule_id") / 2))
    columns = [c for c in alerts.columns if c != "_after"]
    one_side = alerts.groupBy(*columns).agg(F.count("*").alias("_n"), F.bool_or("_after").alias("_after")).where("_n = 1")
    return one_side.select("rule_id", F.when(F.col("_after"), "added").otherwise("removed").alias("change"), *columns[1:])


def changes_by_rule(changes: DataFrame) -> DataFrame:
    """How many alerts each rule's edits add and remove."""
    return changes.groupBy("rule_id").agg(F.count_if(F.col("change") == "added").alias("added"), F.count_if(F.col("change") == "removed").alias("removed"))


def invalid_rules_after_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules that the edits leave without a valid definition, with the reason."""
    edited = rules.edited_rules(rules.read_rules(spark, data_dir), rules.read_edits(spark, data_dir))
    return rules.validate_rules(edited).where("not valid")


def cold_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken spell of cold readings per device, however long, and when it ended."""
    return spells.spells(without_clock_faults(load_distinct_readings(spark, data_dir)), routing.is_cold(COLD_BELOW))


def alert_incidents(spark: SparkSession, data_dir: str, quiet_ms: int = 600_000, out: str | None = None) -> DataFrame:
    """Each rule's alerts joined into incidents: one row per cold episode rather than per match.

    The incidents are stored in the table ``out``, in place of those of an earlier run.
    """
    found = incidents.incidents(rule_table_alerts(spark, data_dir), quiet_ms)
    return write_table(found, out or scratch_path(spark, "incidents"))


def fleet_cold_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many devices are cold at once, at every change: a site-wide failure shows as a jump, a faulty device does not."""
    readings = without_clock_faults(decoded_readings(read_records(spark, data_dir)))
    found = timeline.state_timeline(readings, routing.is_cold(COLD_BELOW))
    return found.select("ts", F.col("entered").alias("went_cold"), F.col("left").alias("went_warm"), F.col("inside").alias("cold_devices"))


def device_temp_forecast(
    spark: SparkSession, data_dir: str, start: dt.datetime = dt.datetime(2026, 3, 2, 18, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Every device's temperature forecast ten minutes ahead, to warn before it turns cold, beside what was then measured."""
    return forecast.temperature_forecast(without_clock_faults(load_distinct_readings(spark, data_dir)), start)


def match_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per matched reading of each rule match, in match order."""
    matches = _rule_matches(spark, data_dir)
    ident = matches.select(
        "rule_id",
        F.col("events")[0]["partition"].alias("first_partition"),
        F.col("events")[0]["offset"].alias("first_offset"),
        "events",
    )
    return patterns.match_event_rows(ident, ["rule_id", "first_partition", "first_offset"])


def alert_counts_by_device_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches per rule, device and UTC hour of the first reading."""
    alerts = rule_table_alerts(spark, data_dir)
    return alerts.groupBy("rule_id", "device_type", "device_id", hour_start("first_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n")
    )
