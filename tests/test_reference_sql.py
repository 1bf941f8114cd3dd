"""Each job with an exact answer equals its DuckDB statement over the same tables."""

from __future__ import annotations

import importlib

import pytest

from support import assert_same_rows, data_dir

# (module, job function, reference SQL constant)
JOBS = [
    ("activity", "json_decode", "JSON_DECODE_SQL"),
    ("activity", "event_time_columns", "EVENT_TIME_COLUMNS_SQL"),
    ("activity", "activity_record", "ACTIVITY_RECORD_SQL"),
    ("activity", "first_seen_daily", "FIRST_SEEN_DAILY_SQL"),
    ("activity", "first_seen_incremental", "FIRST_SEEN_INCREMENTAL_SQL"),
    ("activity", "daily_active_set", "DAILY_ACTIVE_SET_SQL"),
    ("activity", "first_seen_event_order", "FIRST_SEEN_EVENT_ORDER_SQL"),
    ("activity", "dau_by_user", "DAU_BY_USER_SQL"),
    ("metrics", "dau_daily_counts", "DAU_DAILY_COUNTS_SQL"),
    ("metrics", "dau_by_hour", "DAU_BY_HOUR_SQL"),
    ("metrics", "dau_hourly_cumulative", "DAU_HOURLY_CUMULATIVE_SQL"),
    ("metrics", "dau_by_channel", "DAU_BY_CHANNEL_SQL"),
    ("metrics", "dau_by_version", "DAU_BY_VERSION_SQL"),
    ("metrics", "dau_by_area", "DAU_BY_AREA_SQL"),
    ("metrics", "dau_cube", "DAU_CUBE_SQL"),
    ("metrics", "dau_day_over_day", "DAU_DAY_OVER_DAY_SQL"),
    ("metrics", "rolling_active_devices", "ROLLING_ACTIVE_DEVICES_SQL"),
    ("metrics", "new_devices_daily", "NEW_DEVICES_DAILY_SQL"),
    ("metrics", "device_retention", "DEVICE_RETENTION_SQL"),
    ("metrics", "device_activity_summary", "DEVICE_ACTIVITY_SUMMARY_SQL"),
    ("metrics", "multi_device_users", "MULTI_DEVICE_USERS_SQL"),
    ("metrics", "device_uid_changes", "DEVICE_UID_CHANGES_SQL"),
    ("metrics", "top_devices_daily", "TOP_DEVICES_DAILY_SQL"),
    ("people", "daily_users_profile", "DAILY_USERS_PROFILE_SQL"),
    ("offsets", "offset_ranges", "OFFSET_RANGES_SQL"),
    ("offsets", "offsets_load", "OFFSETS_LOAD_SQL"),
    ("offsets", "offsets_compact", "OFFSETS_COMPACT_SQL"),
    ("offsets", "offset_rewinds", "OFFSET_REWINDS_SQL"),
    ("offsets", "consumer_lag", "CONSUMER_LAG_SQL"),
    ("offsets", "offset_gaps", "OFFSET_GAPS_SQL"),
    ("offsets", "redelivery_dedup", "REDELIVERY_DEDUP_SQL"),
    ("offsets", "offsets_commit", "OFFSETS_COMMIT_SQL"),
    ("quality", "reject_summary", "REJECT_SUMMARY_SQL"),
    ("quality", "event_volume_hourly", "EVENT_VOLUME_HOURLY_SQL"),
    ("quality", "arrival_lag_profile", "ARRIVAL_LAG_PROFILE_SQL"),
    ("quality", "late_events", "LATE_EVENTS_SQL"),
    ("state", "seen_state_rebuild", "SEEN_STATE_REBUILD_SQL"),
    ("state", "seen_state_compact", "SEEN_STATE_COMPACT_SQL"),
    ("state", "seen_state_expiry", "SEEN_STATE_EXPIRY_SQL"),
    ("state", "daily_table_reconcile", "DAILY_TABLE_RECONCILE_SQL"),
    ("pipeline", "dau_backfill", "DAU_BACKFILL_SQL"),
    ("pipeline", "dau_stream", "DAU_STREAM_SQL"),
    ("pipeline", "write_then_commit", "WRITE_THEN_COMMIT_SQL"),
    ("pipeline", "keyed_upsert", "KEYED_UPSERT_SQL"),
    ("pipeline", "daily_partition_write", "DAILY_PARTITION_WRITE_SQL"),
    ("topics", "topic_scan", "TOPIC_SCAN_SQL"),
    ("topics", "topic_scan_group", "TOPIC_SCAN_GROUP_SQL"),
    ("topics", "topic_scan_from_offsets", "TOPIC_SCAN_FROM_OFFSETS_SQL"),
    ("topics", "topic_resume", "TOPIC_RESUME_SQL"),
    ("topics", "topic_archive", "TOPIC_ARCHIVE_SQL"),
    ("engagement", "page_views_daily", "PAGE_VIEWS_DAILY_SQL"),
    ("engagement", "start_entry_mix", "START_ENTRY_MIX_SQL"),
    ("engagement", "session_lengths", "SESSION_LENGTHS_SQL"),
    ("engagement", "purchase_funnel", "PURCHASE_FUNNEL_SQL"),
    ("metrics", "dau_by_hour_cumulative_users", "DAU_BY_HOUR_CUMULATIVE_USERS_SQL"),
    ("metrics", "dau_restatements", "DAU_RESTATEMENTS_SQL"),
    ("offsets", "offsets_reset_to_time", "OFFSETS_RESET_TO_TIME_SQL"),
    ("state", "daily_table_rebuild", "DAILY_TABLE_REBUILD_SQL"),
    ("pipeline", "dau_filed_by_write_date", "DAU_FILED_BY_WRITE_DATE_SQL"),
    ("topics", "event_log_split", "EVENT_LOG_SPLIT_SQL"),
    ("topics", "page_events_wide", "PAGE_EVENTS_WIDE_SQL"),
    ("devices", "device_history", "DEVICE_HISTORY_SQL"),
    ("engagement", "entry_conversion", "ENTRY_CONVERSION_SQL"),
    ("engagement", "item_recommendations", "ITEM_RECOMMENDATIONS_SQL"),
    ("quality", "error_rate_by_version", "ERROR_RATE_BY_VERSION_SQL"),
]

# Jobs whose reference picks one row among rows tied on the ordering: compared
# on the key columns and the ordering value only.
ANY_OF_TIES = {"keyed_upsert", "daily_partition_write"}


def _run(spark, module, func, const, scale):
    mod = importlib.import_module(f"devicepulse.plans.{module}")
    tables = data_dir(scale)
    df = getattr(mod, func)(spark, tables)
    sql = getattr(mod, const)
    if func in ANY_OF_TIES:
        df = df.select("index_dt", "mid", "ts")
        sql = f"SELECT index_dt, mid, ts FROM ({sql})"
    assert_same_rows(df, sql, tables)


@pytest.mark.parametrize("module,func,const", JOBS, ids=[j[1] for j in JOBS])
def test_matches_reference_sf001(spark, module, func, const):
    _run(spark, module, func, const, "sf0.01")


ODD_JOBS = JOBS


@pytest.mark.parametrize("module,func,const", ODD_JOBS, ids=[j[1] for j in ODD_JOBS])
def test_matches_reference_odd(spark, module, func, const):
    _run(spark, module, func, const, "odd")


def test_backfill_by_day_equals_single_pass(spark):
    from devicepulse.plans import pipeline

    tables = data_dir("sf0.001")
    assert_same_rows(pipeline.dau_backfill_batched(spark, tables), pipeline.DAU_BACKFILL_SQL, tables)
