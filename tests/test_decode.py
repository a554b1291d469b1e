"""Strict decoding of readings, envelopes and numbers from made-up log records."""

import pytest

from driftwatch.operators import numbers, readings
from tests.helpers import records

# Payloads are made up for the test; each exercises one decoding rule.
READING_CASES = [
    (b'{"deviceType":"A","temp":11,"deviceID":"1","timestamp":1772452800000}', None, 11),
    (b'{"deviceType":"A","temp":"11","deviceID":"1","timestamp":"1772452800000"}', None, 11),
    (b'{"deviceType":"A","temp":"+11","deviceID":"1","timestamp":1772452800000}', None, 11),
    (b'{"deviceType":"A","temp":"011","deviceID":"1","timestamp":1772452800000}', None, 11),
    (b'{"deviceType":"A","temp":-5,"deviceID":7,"timestamp":1772452800000,"fw":"1.0"}', None, -5),
    (b'{"deviceType":"A","temp":11.0,"deviceID":"1","timestamp":1772452800000}', "bad_integer", None),
    (b'{"deviceType":"A","temp":" 11 ","deviceID":"1","timestamp":1772452800000}', "bad_integer", None),
    (b'{"deviceType":"A","temp":"","deviceID":"1","timestamp":1772452800000}', "bad_integer", None),
    (b'{"deviceType":"A","temp":"11\\n","deviceID":"1","timestamp":1772452800000}', "bad_integer", None),
    (b'{"deviceType":"A","temp":2147483648,"deviceID":"1","timestamp":1772452800000}', "bad_integer", None),
    (b'{"deviceType":"A","temp":{"a":1},"deviceID":"1","timestamp":1772452800000}', "bad_integer", None),
    (b'{"deviceType":"A","temp":11,"deviceID":"1","timestamp":"17724528.5"}', "bad_integer", None),
    (b'{"deviceType":"A","deviceID":"1","timestamp":1772452800000}', "missing_field", None),
    (b'{"deviceType":"A","temp":null,"deviceID":"1","timestamp":1772452800000}', "missing_field", None),
    (b'{"deviceType":"A","Temp":11,"deviceID":"1","timestamp":1772452800000}', "missing_field", None),
    (b'{"deviceType":true,"temp":11,"deviceID":"1","timestamp":1772452800000}', "missing_field", None),
    (b'{"deviceType":"A","temp":11,"deviceID":[1],"timestamp":1772452800000}', "missing_field", None),
    (b'{"deviceType":"A","temp":11.5,"deviceID":"1"}', "missing_field", None),
    (b"57", "malformed", None),
    (b"{bad", "malformed", None),
    (b"{'deviceType':'A','temp':11,'deviceID':'1','timestamp':1}", "malformed", None),
    (b'{"deviceType":"A","temp":11,"deviceID":"1","timestamp":1} trailing', "malformed", None),
    (b'{"deviceType":"A","temp":11,"deviceID":"1","timestamp":1}{"a":1}', "malformed", None),
    (b'{"deviceType":"A","temp":11,"deviceID":"1","timestamp":1},{}]', "malformed", None),
    (b'{"deviceType":"A","temp":11,"deviceID":"1","timestamp":1},{}] junk', "malformed", None),
    (b'{"deviceType":"A","temp":11,"deviceID":"1","timestamp":1},{"_end":"1"}] {}', "malformed", None),
    (b' {"deviceType":"A","temp":11,"deviceID":"1","timestamp":1772452800000,"_end":[2]}\n', None, 11),
    (b'{"deviceType":"\xff","temp":11,"deviceID":"1","timestamp":1}', "malformed", None),
    (b'{"deviceType":"A","temp":NaN,"deviceID":"1","timestamp":1}', "malformed", None),
    (b"", "malformed", None),
    (None, "empty", None),
]


def test_reading_reasons_and_values(spark):
    rows = [("device-readings", 0, i, i, v) for i, (v, _, _) in enumerate(READING_CASES)]
    decoded = {r.offset: r for r in readings.decode_records(records(spark, rows)).collect()}
    for i, (payload, reason, temp) in enumerate(READING_CASES):
        row = decoded[i]
        assert row.reason == reason, payload
        if reason is None:
            assert row.temp == temp
            assert row.value_text is None
        else:
            assert row.value_text == (payload.decode("utf-8", "replace") if payload is not None else None)


def test_text_is_kept_exactly(spark):
    payloads = [
        b'{"deviceType":" A","temp":1,"deviceID":"01","timestamp":1772452800000}',
        b'{"deviceType":"\xef\xbc\xa1","temp":1,"deviceID":"1\\u0000","timestamp":1772452800000}',
        b'{"deviceType":"a","temp":1,"deviceID":100007,"timestamp":1772452800000}',
    ]
    rows = [("device-readings", 0, i, 0, v) for i, v in enumerate(payloads)]
    got = sorted((r.offset, r.device_type, r.device_id) for r in readings.valid_readings(records(spark, rows)).collect())
    assert got == [(0, " A", "01"), (1, "Ａ", "1\x00"), (2, "a", "100007")]


NUMBER_IDS = ["1.50", "1e2", "-0", "-0.0", "123456789012345678901234567890123456789012", "1E+2", "7"]


def test_numbers_keep_their_literal_text(spark):
    # Made-up payloads; nested fields and strings of the same look come first to mislead a search by name.
    payloads = [
        f'{{"x":{{"deviceID":2.50}},"n":"\\"deviceID\\":3.50, -1","deviceType":{n},"temp":1,"deviceID": {n},"timestamp":5}}'.encode()
        for n in NUMBER_IDS
    ]
    table = records(spark, [("device-readings", 0, i, 0, v) for i, v in enumerate(payloads)])
    for rows in (readings.valid_readings(table), readings.json_envelope(table)):
        assert [(r.device_type, r.device_id) for r in sorted(rows.collect(), key=lambda r: r.offset)] == [(n, n) for n in NUMBER_IDS]


def test_long_texts_with_unstable_numbers(spark):
    note = '\\"1.5 ' * 50_000
    payload = f'{{"note":"{note}","deviceType":"A","temp":{{"c":1}},"deviceID":1.50,"timestamp":5}}'.encode()
    row = readings.json_envelope(records(spark, [("device-readings", 0, 0, 0, payload)])).first()
    assert (row.device_id, row.temp, row.event_ms, row.device_type) == ("1.50", '{"c":1}', "5", "A")


def test_landing_repeats_collapse_and_retries_stay(spark):
    payload = b'{"deviceType":"A","temp":5,"deviceID":"1","timestamp":1772452800000}'
    rows = [
        ("device-readings", 0, 10, 0, payload),
        ("device-readings", 0, 10, 0, payload),  # landing repeat: same record written twice
        ("device-readings", 3, 4, 1, payload),  # producer retry: new offset, same reading
    ]
    recs = records(spark, rows)
    assert readings.valid_readings(recs).count() == 2
    distinct = readings.distinct_readings(readings.decoded_readings(recs)).collect()
    assert [(r.partition, r.offset) for r in distinct] == [(0, 10)]


def test_rejects_have_text_with_replacement(spark):
    rows = [("device-readings", 1, 1, 0, b"\xff{bad"), ("device-readings", 1, 2, 0, None)]
    rej = {r.offset: r for r in readings.reading_rejects(records(spark, rows)).collect()}
    assert rej[1].reason == "malformed" and rej[1].value_text == "�{bad"
    assert rej[2].reason == "empty" and rej[2].value_text is None


def test_fail_mode_stops_on_bad_record(spark):
    rows = [("device-readings", 0, 0, 0, b"nope")]
    failing = readings.fail_on_reject(readings.decode_records(records(spark, rows)))
    with pytest.raises(Exception):
        failing.collect()


def test_json_envelope_text_fields(spark):
    payloads = [
        b'{"deviceType":"A","temp":11.0,"deviceID":1,"timestamp":5,"x":[1]}',
        b'{"deviceType":"A","temp":{"c":1}}',
        b"57",
    ]
    rows = [("device-readings", 0, i, 0, v, b"k") for i, v in enumerate(payloads)]
    env = {r.offset: r for r in readings.json_envelope(records(spark, rows)).collect()}
    assert (env[0].parsed, env[0].temp, env[0].device_id, env[0].event_ms, env[0].key_text) == (
        True, "11.0", "1", "5", "k")
    assert env[1].temp == '{"c":1}' and env[1].device_id is None
    assert env[2].parsed is False and env[2].device_type is None


NUMBER_CASES = [
    (b"57", 57, None), (b"+73", 73, None), (b"-88", -88, None), (b"094", 94, None),
    (b" 50", None, "not_integer"), (b"57\n", None, "not_integer"), (b"91.5", None, "not_integer"),
    (b"", None, "not_integer"), (b"n/a", None, "not_integer"), (b"2147483648", None, "not_integer"),
    ("６５".encode(), None, "not_integer"), (None, None, "empty"),
]


def test_number_decoding(spark):
    rows = [("number-values", 0, i, 0, v) for i, (v, _, _) in enumerate(NUMBER_CASES)]
    got = {r.offset: r for r in numbers.decode_numbers(records(spark, rows)).collect()}
    for i, (_, number, reason) in enumerate(NUMBER_CASES):
        assert (got[i].number, got[i].reason) == (number, reason)
    above = numbers.numbers_above(numbers.decode_numbers(records(spark, rows)), 50)
    assert sorted(r.text for r in above.collect()) == ["094", "57", "+73"][0:0] + sorted(["57", "+73", "094"])
