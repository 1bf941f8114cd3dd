"""Jobs about users behind the devices: identities and user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicepulse.functions.events import valid_events
from devicepulse.operators.dedup import ARRIVAL_ORDER, first_per_key
from devicepulse.operators.identity import identity_groups
from devicepulse.operators.metrics import as_date
from devicepulse.plans.reference_sql import with_events
from devicepulse.session import read_log, read_table


def _logged_in(events: DataFrame) -> DataFrame:
    return events.where(F.col("uid").isNotNull() & (F.col("uid") != F.lit("")))


def device_identity_groups_job(events: DataFrame) -> DataFrame:
    return identity_groups(_logged_in(events).select("mid", "uid"))


def device_identity_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Devices grouped with the users they share into identities."""
    return device_identity_groups_job(valid_events(read_log(spark, tables)))


def whole_years(start, end):
    """Whole years from date ``start`` to date ``end`` (birthday arithmetic)."""
    years = F.year(end) - F.year(start)
    before = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start))
    )
    return (years - F.when(before, 1).otherwise(0)).cast("int")


def daily_users_profile_job(events: DataFrame, users: DataFrame) -> DataFrame:
    first = first_per_key(_logged_in(events), ["dt", "uid"], ARRIVAL_ORDER, ["mid"])
    dim = users.select(
        F.col("user_id").cast("string").alias("uid"), "gender", "user_level", "birthday"
    )
    joined = first.join(dim, "uid", "left")
    return joined.select(
        "dt", "uid", "mid", "gender", "user_level",
        whole_years(F.col("birthday"), as_date(F.col("dt"))).alias("age"),
    )


def daily_users_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Daily active users with gender, level and age from the user dimension."""
    return daily_users_profile_job(
        valid_events(read_log(spark, tables)), read_table(spark, tables, "user_info")
    )


DAILY_USERS_PROFILE_SQL = with_events(
    """
, f AS (SELECT dt, uid, mid FROM valid_start WHERE uid IS NOT NULL AND uid <> ''
        QUALIFY row_number() OVER (PARTITION BY dt, uid ORDER BY "timestamp", "partition", "offset") = 1)
SELECT f.dt, f.uid, f.mid, u.gender, u.user_level,
       CAST(date_sub('year', u.birthday, CAST(f.dt AS DATE)) AS INTEGER) AS age
FROM f LEFT JOIN user_info u ON CAST(u.user_id AS VARCHAR) = f.uid
"""
)
