"""Approximate jobs against exact answers, and identity groups against a union-find."""

from __future__ import annotations

import contextlib
import io
import json
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from devicepulse.functions.events import valid_events
from devicepulse.operators.dedup import first_per_key
from devicepulse.operators.identity import identity_groups
from devicepulse.plans import metrics, people, quality, sketches
from support import data_dir, duckdb_rows
from devicepulse.plans.reference_sql import with_events


def _exact(sql, tables):
    return duckdb_rows(sql, tables)[1]


def test_dau_approx_within_five_percent(spark):
    tables = data_dir("sf0.01")
    est = {r.dt: r.dau_est for r in sketches.dau_approx(spark, tables).collect()}
    exact = dict(_exact(metrics.DAU_DAILY_COUNTS_SQL, tables))
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n, (day, est[day], n)


def test_rolling_approx_within_five_percent(spark):
    tables = data_dir("sf0.01")
    est = {r.dt: (r.wau_est, r.mau_est) for r in sketches.rolling_active_devices_approx(spark, tables).collect()}
    exact = {r[0]: (r[2], r[3]) for r in _exact(metrics.ROLLING_ACTIVE_DEVICES_SQL, tables)}
    assert set(est) == set(exact)
    for day, (wau, mau) in exact.items():
        assert abs(est[day][0] - wau) <= 0.05 * wau
        assert abs(est[day][1] - mau) <= 0.05 * mau


def test_lag_quantiles_rank_error(spark):
    tables = data_dir("sf0.01")
    got = {r.arrival_dt: r for r in quality.arrival_lag_quantiles(spark, tables).collect()}
    lags = _exact(
        with_events(
            """
, m AS (SELECT DISTINCT "partition", "offset", ts, "timestamp" FROM valid_start)
SELECT strftime("timestamp", '%Y-%m-%d'), epoch_us("timestamp") // 1000 - ts FROM m
"""
        ),
        tables,
    )
    per_day = defaultdict(list)
    for day, lag in lags:
        per_day[day].append(lag)
    assert set(per_day) == set(got)
    for day, values in per_day.items():
        values.sort()
        n = len(values)
        assert got[day].n == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99"), (0.999, "p999")):
            v = getattr(got[day], name)
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks, (day, name, v)
            target = q * n
            assert min(abs(r + 1 - target) for r in ranks) <= 0.01 * n + 1, (day, name)


def test_loading_time_quantiles_rank_error(spark):
    from devicepulse.plans.engagement import loading_time_quantiles

    tables = data_dir("sf0.01")
    got = {(r.dt, r.vc): r for r in loading_time_quantiles(spark, tables).collect()}
    rows = _exact(
        with_events(
            """
, m AS (SELECT DISTINCT v.topic, v."partition", v."offset", v.dt, v.vc,
               TRY_CAST(json_extract_string(d.j, '$.start.loading_time') AS BIGINT) AS ms
        FROM valid_start v JOIN raw_log d USING (topic, "partition", "offset"))
SELECT dt, vc, ms FROM m WHERE ms IS NOT NULL
"""
        ),
        tables,
    )
    groups = defaultdict(list)
    for day, vc, ms in rows:
        groups[(day, vc)].append(ms)
    assert set(groups) == set(got)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].n == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i for i, x in enumerate(values) if x == getattr(got[key], name)]
            assert ranks and min(abs(r + 1 - q * n) for r in ranks) <= 0.01 * n + 1


def test_heavy_devices_bounds(spark):
    tables = data_dir("sf0.01")
    got = {(r.dt, r.mid): r.events_est for r in sketches.heavy_devices_approx(spark, tables).collect()}
    rows = _exact(
        with_events(
            """
, m AS (SELECT DISTINCT topic, "partition", "offset", dt, mid FROM valid_all)
SELECT dt, mid, count(*) AS c, sum(count(*)) OVER (PARTITION BY dt) AS n FROM m GROUP BY dt, mid
"""
        ),
        tables,
    )
    for day, mid, c, n in rows:
        if c > 0.01 * n:
            assert (day, mid) in got and abs(got[(day, mid)] - c) <= 0.005 * n
        if c <= 0.005 * n:
            assert (day, mid) not in got


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for m, u in edges:
        a, b = find(("m", m)), find(("u", u))
        if a != b:
            parent[a] = b
    comps = defaultdict(set)
    for node in list(parent):
        comps[find(node)].add(node)
    out = {}
    for nodes in comps.values():
        mids = sorted(n[1] for n in nodes if n[0] == "m")
        users = [n for n in nodes if n[0] == "u"]
        for m in mids:
            out[m] = (mids[0], len(mids), len(users))
    return out


def test_identity_groups_match_union_find(spark):
    tables = data_dir("sf0.01")
    got = {r.mid: (r.identity, r.devices, r.users) for r in people.device_identity_groups(spark, tables).collect()}
    ev = valid_events(spark.read.parquet(f"{tables}/activity_log.parquet"))
    edges = {(r.mid, r.uid) for r in ev.where("uid IS NOT NULL AND uid <> ''").select("mid", "uid").collect()}
    assert got == _union_find(edges)


def test_identity_groups_on_a_chain(spark):
    # A path m0-u0-m1-u1-...: the smallest device id must travel the whole chain.
    edges = [(f"m{i}", f"u{i}") for i in range(12)] + [(f"m{i + 1}", f"u{i}") for i in range(11)]
    df = spark.createDataFrame(edges, "mid string, uid string")
    got = {r.mid: (r.identity, r.devices, r.users) for r in identity_groups(df).collect()}
    assert got == _union_find(edges)


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "A", "a "]), st.integers(0, 3), st.integers(0, 50)),
        min_size=1,
        max_size=40,
    ),
    st.integers(1, 5),
)
def test_first_per_key_ignores_partitioning_and_copies(spark, rows, parts):
    df = spark.createDataFrame([(k, t, o, f"{k}{t}{o}") for k, t, o in rows], "k string, t int, o int, payload string")
    doubled = df.unionByName(df).repartition(parts)
    got = {r.k: (r.t, r.o, r.payload) for r in first_per_key(doubled, ["k"], ("t", "o")).collect()}
    expected = {}
    for k, t, o in rows:
        if k not in expected or (t, o) < expected[k][:2]:
            expected[k] = (t, o, f"{k}{t}{o}")
    assert got == expected


def test_json_enrich_keeps_every_other_field(spark):
    from devicepulse.plans.activity import json_enrich

    tables = data_dir("odd")
    log = spark.read.parquet(f"{tables}/activity_log.parquet").select("topic", "partition", "offset", "value")
    rows = json_enrich(spark, tables).join(log.dropDuplicates(["topic", "partition", "offset"]), ["topic", "partition", "offset"]).collect()
    assert rows
    import datetime as dt

    for r in rows:
        src, out = json.loads(r.value), json.loads(r.value_out)
        when = dt.datetime.fromtimestamp(int(src["ts"]) / 1000, tz=dt.timezone.utc)
        src["dt"], src["hour"] = when.strftime("%Y-%m-%d"), when.strftime("%H")
        assert src == out


def test_rows_to_json_keeps_nulls_and_instants(spark):
    from devicepulse.plans.topics import rows_to_json_table

    tables = data_dir("odd")
    got = rows_to_json_table(spark, tables).collect()
    users = {r.user_id: r for r in spark.read.parquet(f"{tables}/user_info.parquet").collect()}
    assert len(got) == len(users)
    import datetime as dt

    for r in got:
        obj = json.loads(r.json)
        src = users[r.user_id]
        assert set(obj) == set(src.asDict())
        assert obj["user_id"] == src.user_id and obj["nick_name"] == src.nick_name
        assert obj["gender"] == src.gender
        assert obj["birthday"] == (src.birthday.isoformat() if src.birthday else None)
        for c in ("create_time", "operate_time"):
            if src[c] is None:
                assert obj[c] is None
            else:
                parsed = dt.datetime.fromisoformat(obj[c].replace("Z", "+00:00"))
                expected = src[c] if src[c].tzinfo else src[c].replace(tzinfo=dt.timezone.utc)
                assert parsed == expected


def test_json_field_profile_matches_python(spark):
    tables = data_dir("odd")
    got = {(r.topic, r.path): (r.rows, r.nulls) for r in quality.json_field_profile(spark, tables).collect()}
    expected = defaultdict(lambda: [0, 0])
    for r in spark.read.parquet(f"{tables}/activity_log.parquet").select("topic", "value").collect():
        if r.value is None or not r.value.lstrip(" \t\r\n").startswith("{"):
            continue
        try:
            doc = json.loads(r.value)
        except ValueError:
            continue
        for k, v in doc.items():
            expected[(r.topic, k)][0] += 1
            expected[(r.topic, k)][1] += v is None
        if isinstance(doc.get("common"), dict):
            for k, v in doc["common"].items():
                expected[(r.topic, "common." + k)][0] += 1
                expected[(r.topic, "common." + k)][1] += v is None
    assert got == {k: tuple(v) for k, v in expected.items()}


def test_published_daily_rows_round_trip(spark):
    from devicepulse.plans.topics import activity_json_publish

    tables = data_dir("sf0.01")
    got = activity_json_publish(spark, tables).collect()
    daily = spark.read.parquet(f"{tables}/daily_activity.parquet").collect()
    assert len(got) == len(daily)
    parts = defaultdict(set)
    for r in got:
        parts[r.key].add(r.partition)
    assert all(len(p) == 1 for p in parts.values())
    sent = sorted(json.dumps(json.loads(r.value), sort_keys=True) for r in got)
    src = sorted(json.dumps(r.asDict(), sort_keys=True) for r in daily)
    assert sent == src


def test_first_seen_publish_one_message_per_pair(spark):
    from devicepulse.plans.topics import stream_first_seen_publish

    tables = data_dir("sf0.01")
    got = stream_first_seen_publish(spark, tables).collect()
    pairs = [(r.key, json.loads(r.value)["dt"]) for r in got]
    assert len(pairs) == len(set(pairs))
    exact = {tuple(r) for r in _exact(with_events("SELECT DISTINCT mid, dt FROM valid_start"), tables)}
    assert set(pairs) == exact
    assert {json.loads(r.value)["mi"] for r in got} == {"00"}


def test_dimension_messages(spark):
    from devicepulse.plans.topics import dimension_to_topic

    tables = data_dir("sf0.01")
    got = dimension_to_topic(spark, tables).collect()
    areas = {r.area_code: r.asDict() for r in spark.read.parquet(f"{tables}/areas.parquet").collect()}
    assert len(got) == len(areas)
    for r in got:
        assert r.topic == "dim_areas" and json.loads(r.value) == areas[r.key]


def test_daily_table_dedup_keeps_whole_earliest_rows(spark):
    from devicepulse.plans.state import daily_table_dedup

    tables = data_dir("odd")
    got = daily_table_dedup(spark, tables).collect()
    src = spark.read.parquet(f"{tables}/daily_activity.parquet").collect()
    by_key = defaultdict(list)
    for r in src:
        by_key[(r.index_dt, r.mid)].append(tuple(r[c] for c in got[0].__fields__))
    assert len(got) == len(by_key)
    for r in got:
        rows = by_key[(r.index_dt, r.mid)]
        assert tuple(r) in rows and r.ts == min(x[8] for x in rows)


def test_first_seen_plan_has_one_exchange_and_no_python(spark):
    from devicepulse.plans.activity import first_seen_daily_job

    log = spark.read.parquet(f"{data_dir('sf0.01')}/activity_log.parquet")
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        first_seen_daily_job(log).explain()
    plan = text.getvalue()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEval" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,app_start)]" in plan
    assert "ReadSchema: struct<value:string,topic:string,partition:int,offset:bigint,timestamp:timestamp>" in plan
