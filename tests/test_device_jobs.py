"""Device periods, conversions, return scores and recommendations on small made-up logs, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from collections import defaultdict

from pyspark.sql import functions as F

from devicepulse.functions.events import valid_events
from devicepulse.plans.devices import device_history_job, device_return_scores_job
from devicepulse.plans.engagement import entry_conversion_job, item_recommendations_job
from support import as_multiset, data_dir

SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, value string"
HOUR = 3_600_000
START = 1_709_251_200_000  # 2024-03-01 00:00 UTC


def made_up_log(spark, messages):
    """Messages (topic, mid, ts, common fields, payload) in the order in which they arrive."""
    rows = []
    for offset, (topic, mid, ts, common, payload) in enumerate(messages):
        value = json.dumps({"common": {"mid": mid, **common}, "ts": ts, **payload})
        rows.append((topic, 0, offset, dt.datetime(2024, 3, 1) + dt.timedelta(seconds=offset), value))
    return spark.createDataFrame(rows, SCHEMA)


def test_history_over_many_hours(spark):
    # Few states and times, so that runs cross hours, return to earlier states and share times.
    rng = random.Random(5)
    messages = [
        ("app_start", rng.choice("ab"), START + rng.randrange(60) * HOUR // 4, {"vc": rng.choice(["1", "2", None])}, {})
        for _ in range(150)
    ]
    last = {(mid, ts): common["vc"] for _, mid, ts, common, _ in messages}
    expected = []
    for mid in "ab":
        runs = []
        for ts in sorted(t for m, t in last if m == mid):
            if not runs or runs[-1][1] != last[mid, ts]:
                runs.append((ts, last[mid, ts]))
        ends = [ts for ts, _ in runs[1:]] + [None]
        expected += [(mid, ts, end, vc) for (ts, vc), end in zip(runs, ends)]
    log = made_up_log(spark, messages)
    got = device_history_job(log.union(log)).select("mid", "valid_from", "valid_to", "vc").collect()
    assert as_multiset(got) == as_multiset(expected)


def test_conversion_over_many_hours(spark):
    rng = random.Random(6)
    messages = []
    for _ in range(200):
        ts = START + rng.randrange(400) * HOUR // 4
        if rng.random() < 0.25:
            messages.append(("app_start", rng.choice("ab"), ts, {}, {"start": {"entry": rng.choice(["icon", "notice", None])}}))
        else:
            messages.append(("app_page", rng.choice("ab"), ts, {}, {"page": {"page_id": rng.choice(["home", "home", "payment"])}}))
    starts = {}
    for topic, mid, ts, _, payload in messages:
        if topic == "app_start":
            starts.setdefault((mid, ts), payload["start"]["entry"])
    reached = defaultdict(int)
    for topic, mid, ts, _, payload in messages:
        before = [t for m, t in starts if m == mid and t <= ts]
        if topic == "app_page" and before:
            level = 2 if payload["page"]["page_id"] == "payment" else 1
            reached[mid, max(before)] = max(reached[mid, max(before)], level)
    totals = defaultdict(lambda: [0, 0, 0])
    for (mid, ts), entry in starts.items():
        day = dt.datetime.fromtimestamp(ts / 1000, dt.timezone.utc).date().isoformat()
        for level in range(reached[mid, ts] + 1):
            totals[day, entry][level] += 1
    got = entry_conversion_job(made_up_log(spark, messages)).collect()
    assert as_multiset(got) == as_multiset([(*key, *counts) for key, counts in totals.items()])


def test_recommendations_do_not_depend_on_blocks(spark):
    log = spark.read.parquet(os.path.join(data_dir("sf0.001"), "activity_log.parquet"))
    whole, cut = item_recommendations_job(log), item_recommendations_job(log, block=3)
    assert whole.count() > 100
    assert as_multiset(whole.collect()) == as_multiset(cut.collect())


def test_return_scores_beat_the_share_that_returned(spark):
    log = spark.read.parquet(os.path.join(data_dir("sf0.1"), "activity_log.parquet"))
    scores = device_return_scores_job(log)
    returned = valid_events(log).where(F.col("dt").between("2024-03-23", "2024-03-29")).select("mid", F.lit(1).alias("y")).distinct()
    rows = [(r.return_probability, r.y or 0) for r in scores.join(returned, "mid", "left").collect()]
    share = sum(y for _, y in rows) / len(rows)
    assert all(0 <= p <= 1 for p, _ in rows)
    assert sum((p - y) ** 2 for p, y in rows) / len(rows) < 0.97 * share * (1 - share)


def test_return_scores_ignore_what_arrives_later(spark):
    log = spark.read.parquet(os.path.join(data_dir("sf0.001"), "activity_log.parquet"))
    early = log.where(F.unix_millis("timestamp") < START + 22 * 24 * HOUR)
    scores = as_multiset(device_return_scores_job(log).collect())
    assert scores and scores == as_multiset(device_return_scores_job(early).collect())
    assert device_return_scores_job(log.limit(0)).count() == 0
