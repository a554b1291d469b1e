"""Temperature forecasts: their inputs against a plain search, their error on stored readings, and that the future has no part in them."""

import datetime as dt
import random

from pyspark.sql import functions as F

from driftwatch import session
from driftwatch.operators import forecast
from driftwatch.plans import alerts
from tests.helpers import BASE, readings, seconds

HORIZON = 600


def _rows(rng, n=500):
    return [(i % 3, i, rng.randint(0, 7200), rng.randint(-5, 60), rng.choice(["A", None]), rng.choice("12")) for i in range(n)]


def _plain(rows, row):
    """Last temperature and means of whole minutes, found by looking at every reading."""
    past = [r for r in rows if r[4:] == row[4:] and r[2] <= row[2] - HORIZON]
    last = max(past, key=lambda r: (r[2], r[0], r[1]))[3] if past else None
    minute = (row[2] - HORIZON) // 60
    means = []
    for span in forecast.SPANS:
        temps = [r[3] for r in past if minute - span <= r[2] // 60 < minute]
        means.append(sum(temps) / len(temps) if temps else last)
    return last, means


def test_inputs_equal_a_plain_search(spark):
    rows = _rows(random.Random(3))
    table = readings(spark, rows)
    known = forecast.with_last_before(table, HORIZON * 1_000_000)
    got = {(r.partition, r.offset): r for r in forecast.with_recent_means(known, table, HORIZON * 1_000_000).collect()}
    assert len(got) == len(rows)
    for row in rows:
        found, (last, means) = got[row[:2]], _plain(rows, row)
        assert found.last_temp == last
        assert all(a == b or abs(a - b) < 1e-9 for a, b in zip([found[f"mean_{n}"] for n in forecast.SPANS], means))


def test_readings_and_moments_are_not_stored_together(spark):
    table, written = readings(spark, _rows(random.Random(5))), len(session._written)
    assert forecast.with_last_before(table, HORIZON * 1_000_000).count() == 500
    assert len(session._written) == written


def test_later_readings_change_no_forecast(spark):
    rows = _rows(random.Random(4))
    start = BASE + dt.timedelta(seconds=5000)
    changed = [r if r[2] <= 5000 else (*r[:3], 99, *r[4:]) for r in rows]
    first, second = ({(r.partition, r.offset): r for r in forecast.temperature_forecast(readings(spark, t), start).collect()} for t in (rows, changed))
    assert set(first) == {r[:2] for r in rows if r[2] >= 5000}
    early = [k for k, r in first.items() if seconds(r.ts) <= 5000 + HORIZON]
    assert early and all((first[k].forecast is None) == (first[k].last_temp is None) for k in first)
    assert all(first[k].forecast == second[k].forecast or abs(first[k].forecast - second[k].forecast) < 1e-6 for k in early)


def test_nothing_to_learn_from(spark):
    rows = [(0, 0, 0, 7, "A", "1"), (0, 1, 700, 9, "A", "1")]
    got = forecast.temperature_forecast(readings(spark, rows), BASE).orderBy("offset").collect()
    assert [(r.last_temp, r.forecast) for r in got] == [(None, None), (7, 7.0)]
    assert forecast.temperature_forecast(readings(spark, []), BASE).count() == 0


def test_forecasts_beat_the_last_temperature(spark, data_root):
    error = forecast.forecast_error(alerts.device_temp_forecast(spark, f"{data_root}/sf0.01")).first()
    assert error.n > 10_000 and error.forecast < 0.95 * error.last_temp
