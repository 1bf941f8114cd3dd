"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from devicepulse.plans import activity, metrics
from support import data_dir


def _plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def _log(spark):
    return spark.read.parquet(f"{data_dir('sf0.01')}/activity_log.parquet")


def _before_first_exchange(plan: str, marker: str) -> bool:
    """True when ``marker`` appears below (after, in the text) the first shuffle."""
    lines = plan.splitlines()
    first = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    return any(marker in line for line in lines[first:])


def test_first_seen_limits_rows_per_key_before_the_shuffle(spark):
    plan = _plan(activity.first_seen_daily_job(_log(spark)))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert _before_first_exchange(plan, "WindowGroupLimit")


def test_top_k_limits_rows_per_day_before_the_shuffle(spark):
    plan = _plan(metrics.top_devices_daily_job(_log(spark)))
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines())


def test_daily_counts_aggregate_partially_before_the_shuffle(spark):
    from devicepulse.functions.events import valid_events

    plan = _plan(metrics.dau_daily_counts_job(valid_events(_log(spark))))
    assert _before_first_exchange(plan, "HashAggregate")
    assert "partial_count" in plan


def test_decode_runs_once_and_filters_reach_the_scan(spark):
    from devicepulse.functions.events import valid_events

    plan = _plan(valid_events(_log(spark)))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "EqualTo(topic,app_start)" in scan
    assert "from_json" not in scan
    # The JSON parse sits in one projection, not also in a filter under it.
    assert sum("from_json" in line and "Filter" in line for line in plan.splitlines()) == 0
