"""Decoding rules on small made-up messages, odd ones included."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from devicepulse.functions.events import decode_log, event_date, event_hour, valid_events
from devicepulse.operators.dedup import ARRIVAL_ORDER, first_per_key

# Made-up topic messages: (partition, offset, value). Arrival order is the row order.
EDGE_MESSAGES = [
    (0, 0, '{"common":{"mid":"m1","uid":"u1","ar":"11","ch":"web","vc":"v1"},"ts":1704103200000}'),
    (0, 1, '{"common":{"mid":"m1","uid":"u2"},"ts":1704099600000}'),
    (1, 0, '{"common":{"mid":"m2","uid":"u1"},"ts":1704153599999}'),
    (1, 1, '{"common":{"mid":"m2","uid":"u1"},"ts":1704153600000}'),
    (0, 2, '{"common":{"mid":"m1"},"ts":1704106800000}'),
    (0, 3, '{"common":{"mid":7},"ts":"1704112496000","dt":"old","extra":{"a":[1,2]}}'),
    (1, 2, "not json"),
    (1, 3, '{"common":{"mid":"m4"}}'),
    (1, 4, '{"ts":1704103200000}'),
    (1, 5, '{"common":{"mid":"m5"},"ts":9223372036854775807}'),
    (1, 6, None),
    (0, 4, '{"common":{"mid":"m1"},"ts":1704412800000}'),
    (0, 5, '{"common":{"mid":"m9"},"ts":1704096000000}'),
]

# (value, expected reject_reason, expected ts, expected mid)
ODD_VALUES = [
    ('{"common":"abc","ts":1}', "no_mid", 1, None),
    ('{"common":[1,2],"ts":1}', "no_mid", 1, None),
    ('[{"common":{"mid":"x"},"ts":1}]', "bad_json", None, None),
    ('"str"', "bad_json", None, None),
    ("123", "bad_json", None, None),
    ("", "bad_json", None, None),
    ("   ", "bad_json", None, None),
    ("null", "bad_json", None, None),
    ('{"common":{"ar":"12","md":', "bad_json", None, None),
    ('{"common":{"mid":"x"},"ts":1.5}', "bad_ts", None, "x"),
    ('{"common":{"mid":"x"},"ts":1e3}', "bad_ts", None, "x"),
    ('{"common":{"mid":"x"},"ts":"1.0"}', "bad_ts", None, "x"),
    ('{"common":{"mid":"x"},"ts":"soon"}', "bad_ts", None, "x"),
    ('{"common":{"mid":"x"},"ts":99999999999999999999}', "bad_ts", None, "x"),
    ('{"common":{"mid":"x"},"ts":253402300800000}', "bad_ts", None, "x"),
    ('{"common":{"mid":"x"},"ts":253402300799999}', None, 253402300799999, "x"),
    ('{"common":{"mid":"x"},"ts":-62135596800000}', None, -62135596800000, "x"),
    ('{"common":{"mid":"x"},"ts":-62135596800001}', "bad_ts", None, "x"),
    ('{"common":{"mid":null},"ts":5}', "no_mid", 5, None),
    ('{"common":null,"ts":5}', "no_mid", 5, None),
    ('{"ts":null,"common":{"mid":"x"}}', "bad_ts", None, "x"),
    ('  {"common":{"mid":"MID_1 "},"ts":"-5"}', None, -5, "MID_1 "),
    ('{"common":{"mid":4669,"uid":12},"ts":0}', None, 0, "4669"),
    ('{"common":{"mid":"\\u00e9"},"ts":1}', None, 1, "é"),
    ('{"common":{"mid":""},"ts":1}', None, 1, ""),
    ('{"common":{"mid":"a"},"ts":1},{"b":2}', "bad_json", None, None),
    ('{"common":{"mid":"a"},"ts":1}}', "bad_json", None, None),
    ('{"common":{"mid":"{"},"ts":1}}', "bad_json", None, None),
    ('{"common":{"mid":"a"},"ts":1}]', "bad_json", None, None),
    ('{"common":{"mid":"a"},"ts":1} x', "bad_json", None, None),
    ('{"common":{"mid":"a"},"ts":1},', "bad_json", None, None),
    ('{"common":{"mid":"}"},"ts":1}', None, 1, "}"),
    ('{"common":{"mid":1.50},"ts":1}', None, 1, "1.50"),
    ('{"common":{"mid" : 1e3},"ts":1}', None, 1, "1e3"),
    ('{"common":{"mid":"1.50"},"ts":1}', None, 1, "1.50"),
    ('{"common":{"mid":-0.0},"ts":1}', None, 1, "-0.0"),
]


def _log(spark, rows):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    data = [
        (None, v, "app_start", p, o, base + dt.timedelta(seconds=i), 0) for i, (p, o, v) in enumerate(rows)
    ]
    return spark.createDataFrame(
        data,
        "key string, value string, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )


def test_edge_messages_reasons(spark):
    out = {
        (r.partition, r.offset): r
        for r in decode_log(_log(spark, EDGE_MESSAGES)).collect()
    }
    assert out[(1, 2)].reject_reason == "bad_json"
    assert out[(1, 3)].reject_reason == "bad_ts"
    assert out[(1, 4)].reject_reason == "no_mid"
    assert out[(1, 5)].reject_reason == "bad_ts"
    assert out[(1, 6)].reject_reason == "bad_json"
    assert out[(0, 3)].mid == "7" and out[(0, 3)].ts == 1704112496000
    kept = [k for k, r in out.items() if r.reject_reason is None]
    assert len(kept) == 8


def test_edge_messages_first_seen(spark):
    ev = valid_events(_log(spark, EDGE_MESSAGES))
    first = first_per_key(ev, ["dt", "mid"], ARRIVAL_ORDER, ["hour", "partition", "offset"]).collect()
    got = {(r.dt, r.mid): (r.hour, r.partition, r.offset) for r in first}
    assert got == {
        ("2024-01-01", "m1"): ("10", 0, 0),
        ("2024-01-01", "m2"): ("23", 1, 0),
        ("2024-01-02", "m2"): ("00", 1, 1),
        ("2024-01-01", "7"): ("12", 0, 3),
        ("2024-01-05", "m1"): ("00", 0, 4),
        ("2024-01-01", "m9"): ("08", 0, 5),
    }


def test_event_time_order_and_zone(spark):
    ev = valid_events(_log(spark, EDGE_MESSAGES), tz="Asia/Shanghai")
    pairs = {(r.dt, r.mid) for r in ev.select("dt", "mid").distinct().collect()}
    # Rows 3 and 4 both fall on 2024-01-02 in Shanghai.
    assert ("2024-01-02", "m2") in pairs and ("2024-01-01", "m2") not in pairs
    by_ts = first_per_key(valid_events(_log(spark, EDGE_MESSAGES)), ["dt", "mid"], ("ts", "partition", "offset"), ["offset"])
    got = {(r.dt, r.mid): r.offset for r in by_ts.collect()}
    assert got[("2024-01-01", "m1")] == 1


def test_only_single_objects_are_json(spark):
    """Pieces of made-up JSON in any order, against Python's parser."""
    rnd = random.Random(1)
    pieces = ["{", "}", "[", "]", ",", '"a"', ":", "1", '{"a":1}', '{"ts":1}', '"{"', '"}"', " ", "null"]
    values = ["".join(rnd.choices(pieces, k=rnd.randrange(1, 9))) for _ in range(4000)] + ['{"ts":1}', '{"a":"{"}', "{}", ' {"a":[{}]} ']

    def is_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rows = decode_log(_log(spark, [(0, i, v) for i, v in enumerate(values)])).collect()
    wrong = [values[r.offset] for r in rows if (r.reject_reason != "bad_json") != is_object(values[r.offset])]
    assert not wrong and sum(map(is_object, values)) > 20


@pytest.mark.parametrize("value,reason,ts,mid", ODD_VALUES)
def test_odd_values(spark, value, reason, ts, mid):
    row = decode_log(_log(spark, [(0, 0, value)])).first()
    assert row.reject_reason == reason
    assert row.ts == ts
    assert row.mid == mid


def test_days_and_hours_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(1704153599999,), (1704153600000,), (-1,), (0,), (-62135596800000,)], "ts bigint")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(
                [
                    tuple(r)
                    for r in df.select(
                        event_date(F.col("ts")), event_hour(F.col("ts")),
                        event_date(F.col("ts"), "Asia/Shanghai"), event_hour(F.col("ts"), "Asia/Shanghai"),
                    ).collect()
                ]
            )
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
    assert results[0][0] == ("2024-01-01", "23", "2024-01-02", "07")
    assert results[0][1] == ("2024-01-02", "00", "2024-01-02", "08")
    assert results[0][2] == ("1969-12-31", "23", "1970-01-01", "07")
    assert results[0][4][:2] == ("0001-01-01", "00")
