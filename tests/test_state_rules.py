"""Small state rules on made-up rows: expiry boundary, arrival ties, JSON key names."""

from __future__ import annotations

import datetime as dt

import pytest

from devicepulse.functions.jsonrows import rows_to_json
from devicepulse.operators.dedup import ARRIVAL_ORDER, first_per_key
from devicepulse.plans.state import seen_state_expiry_job

UTC = dt.timezone.utc


def _seen(spark):
    rows = [
        ("2024-01-01", "a", dt.datetime(2024, 1, 1, 10, 0, tzinfo=UTC)),
        ("2024-01-01", "b", dt.datetime(2024, 1, 1, 23, 0, tzinfo=UTC)),
        ("2024-01-01", "b", dt.datetime(2024, 1, 1, 23, 30, tzinfo=UTC)),
    ]
    return spark.createDataFrame(rows, "dt string, mid string, seen_at timestamp")


def test_day_expires_24_hours_after_its_first_insert(spark):
    seen = _seen(spark)
    before = seen_state_expiry_job(seen, as_of=dt.datetime(2024, 1, 2, 9, 59, tzinfo=UTC))
    at = seen_state_expiry_job(seen, as_of=dt.datetime(2024, 1, 2, 10, 0, tzinfo=UTC))
    assert sorted(tuple(r) for r in before.collect()) == [("2024-01-01", "a"), ("2024-01-01", "b")]
    # The later insert of b does not extend the day: the whole day is gone.
    assert at.count() == 0


def test_arrival_ties_go_to_the_lower_partition(spark):
    same = dt.datetime(2024, 1, 1, 12, 0, tzinfo=UTC)
    df = spark.createDataFrame(
        [("d", "m", same, 1, 0, "p1"), ("d", "m", same, 0, 9, "p0")],
        "dt string, mid string, timestamp timestamp, partition int, offset bigint, tag string",
    )
    got = first_per_key(df, ["dt", "mid"], ARRIVAL_ORDER, ["tag"]).collect()
    assert [r.tag for r in got] == ["p0"]


def test_row_json_rejects_repeated_names(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int").toDF("a", "a")
    with pytest.raises(ValueError):
        rows_to_json(df)
