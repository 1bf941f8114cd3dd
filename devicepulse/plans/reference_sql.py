"""DuckDB statements of the decoding rules, shared by the jobs' reference SQL.

Each job in ``plans`` that has an exact answer keeps a DuckDB statement of it
as a module constant named ``<JOB>_SQL``; the tests run it over the same
Parquet tables (registered as views under their table names) and compare.
These CTE fragments spell out the event rules once.
"""

# Decoded log: one row per activity_log row with the event fields and the
# reject reason (bad_json, bad_ts, no_mid), as the library's decoder defines them.
DECODED_LOG_CTE = r"""
raw_log AS (
  SELECT key, value, topic, "partition", "offset", "timestamp",
         CASE WHEN value IS NOT NULL AND regexp_matches(value, '^[ \t\r\n]*\{')
                   AND json_valid(value) THEN value::JSON END AS j
  FROM activity_log
),
typed_log AS (
  SELECT *,
         json_type(j, '$.ts') AS ts_type,
         json_extract_string(j, '$.ts') AS ts_text,
         json_type(j, '$.common') AS common_type
  FROM raw_log
),
ts_log AS (
  SELECT *,
         CASE WHEN ts_type IN ('BIGINT', 'UBIGINT')
                   OR (ts_type = 'VARCHAR' AND regexp_matches(ts_text, '^-?[0-9]+$'))
              THEN TRY_CAST(ts_text AS BIGINT) END AS ts_num
  FROM typed_log
),
decoded_log AS (
  SELECT topic, "partition", "offset", "timestamp", key, value,
         CASE WHEN j IS NOT NULL AND common_type = 'OBJECT' THEN json_extract_string(j, '$.common.mid') END AS mid,
         CASE WHEN j IS NOT NULL AND common_type = 'OBJECT' THEN json_extract_string(j, '$.common.uid') END AS uid,
         CASE WHEN j IS NOT NULL AND common_type = 'OBJECT' THEN json_extract_string(j, '$.common.ar') END AS ar,
         CASE WHEN j IS NOT NULL AND common_type = 'OBJECT' THEN json_extract_string(j, '$.common.ch') END AS ch,
         CASE WHEN j IS NOT NULL AND common_type = 'OBJECT' THEN json_extract_string(j, '$.common.vc') END AS vc,
         CASE WHEN ts_num BETWEEN -62135596800000 AND 253402300799999 THEN ts_num END AS ts,
         CASE WHEN j IS NULL THEN 'bad_json'
              WHEN ts_num IS NULL OR ts_num NOT BETWEEN -62135596800000 AND 253402300799999 THEN 'bad_ts'
              WHEN common_type IS DISTINCT FROM 'OBJECT' OR json_extract_string(j, '$.common.mid') IS NULL THEN 'no_mid'
         END AS reject_reason
  FROM ts_log
),
valid_all AS (
  SELECT topic, "partition", "offset", "timestamp", mid, uid, ar, ch, vc, ts,
         strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS dt,
         strftime(make_timestamp(ts * 1000), '%H') AS "hour"
  FROM decoded_log
  WHERE reject_reason IS NULL
),
valid_start AS (
  SELECT * FROM valid_all WHERE topic = 'app_start'
)
"""


def with_events(body: str) -> str:
    """Prefix a statement with the decoding CTEs."""
    return "WITH " + DECODED_LOG_CTE.strip() + "\n" + body.strip() + "\n"
