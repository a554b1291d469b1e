"""Tumbling windows, tallies, running totals and fleet statistics on small made-up readings."""

from pyspark.sql import functions as F

from driftwatch.operators import windows
from tests.helpers import readings, seconds


def _tally_input(spark):
    # Readings of 11 degrees at 0, 1, 14.999, 15, 45, 46, 47 and 48 seconds after a window edge.
    secs = [0, 1, 14.999, 15, 45, 46, 47, 48]
    return readings(spark, [(0, i, s, 11, "A", "1") for i, s in enumerate(secs)] + [(0, 99, 2, 12, "A", "1")])


def test_tally_windows_are_half_open(spark):
    tally = windows.equal_tally(_tally_input(spark), 11, "15 seconds")
    got = sorted((seconds(r.window_start), seconds(r.window_end), r.n) for r in tally.collect())
    assert got == [(0, 15, 3), (15, 30, 1), (45, 60, 4)]


def test_counter_literal_and_running_total(spark):
    tally = windows.equal_tally(_tally_input(spark), 11, "15 seconds")
    literal = [r.output for r in windows.counter_literal(tally).orderBy("window_start").collect()]
    assert literal == ["1", "11", "4"]
    totals = [r.total for r in windows.with_running_total(tally).orderBy("window_start").collect()]
    assert totals == [3, 4, 8]


def test_fleet_and_device_window_counts(spark):
    rows = [(0, 0, 1, 10, "A", "1"), (0, 1, 2, 30, "A", "01"), (0, 2, 3, 20, "a", "1"), (0, 3, 20, 25, "A", "1")]
    df = readings(spark, rows)
    fleet = sorted((seconds(r.window_start), r.n, r.cold, r.devices) for r in windows.fleet_window_counts(df).collect())
    assert fleet == [(0, 3, 2, 3), (15, 1, 0, 1)]
    per_device = windows.device_window_counts(df)
    assert per_device.agg(F.sum("n")).first()[0] == 4
    stats_rows = windows.type_temp_stats(df).collect()
    assert {(r.device_type, r.n, r.min_temp, r.max_temp) for r in stats_rows} == {("A", 3, 10, 30), ("a", 1, 20, 20)}


def test_extract_equal_emits_text(spark):
    from driftwatch.operators import routing

    df = readings(spark, [(0, 0, 0, 11, "A", "1"), (0, 1, 1, 12, "A", "1"), (0, 2, 2, 11, "B", "2")])
    assert [r.temp for r in routing.extract_equal(df, "temp", 11).collect()] == ["11", "11"]


def test_windows_are_corrected_by_late_readings(spark):
    rows = [(0, 0, 1, 10, "A", "1"), (0, 1, 2, 30, "A", "1"), (0, 1, 2, 30, "A", "1"),  # offset 1 was landed twice
            (0, 2, 3, 5, "A", "1"), (1, 2, 3, 5, "A", "1"),  # sent twice, late once
            (0, 4, 20, 7, "A", "1"), (1, 4, 20, 7, "A", "1"),  # sent twice, late twice
            (0, 5, 50, 7, None, "1"), (0, 6, 51, 8, None, "1"), (None, 7, 52, 9, None, "1"), (0, 8, 1, 9, "A/1", "")]
    late = [rows[1], rows[3], rows[5], rows[6], rows[7], rows[9], (0, 9, 1, 1, "A", "1")]  # the last one is no reading of this table
    found = windows.published_and_corrected(readings(spark, rows), readings(spark, late), rows=len(rows))
    got = {(r.device_type, seconds(r.window_start)): (r.n_published, r.cold_published, r.n, r.cold, r.late) for r in found.collect()}
    assert got == {("A", 0): (2, 2, 3, 2, True), ("A", 15): (0, 0, 1, 1, True), (None, 45): (2, 2, 3, 3, True), ("A/1", 0): (1, 1, 1, 1, False)}
    # However many readings are late, no table is shuffled again to find them.
    assert found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].count("Exchange") == 1
