"""Decoding of JSON app events and derivation of event day and hour.

Everything here is a Column expression or a narrow DataFrame transform, so
it runs inside whole-stage code generation on the executors with no Python
in the row path.

A message is *usable* when its value is a JSON object, its ``ts`` is an
integer epoch-millisecond value in years 0001-9999 (a JSON integer, or a
string of an optional minus and digits), and ``common.mid`` is present and
not null. Anything else gets a ``reject_reason``:

* ``bad_json`` -- value null, empty or not a JSON object;
* ``bad_ts``   -- ``ts`` missing, not an integer, or out of range;
* ``no_mid``   -- ``common`` missing or not an object, or ``mid`` null.

Text fields of ``common`` keep their exact text: numbers become their
digits, absent or null give null, an empty string stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Declared fields that the jobs read from an event. Unknown fields are skipped by the parser; text
# leaves keep numbers as text, and a field that is not of the declared kind is null.
COMMON_FIELDS = ("mid", "uid", "ar", "ch", "vc")
EVENT_FIELDS = "common struct<" + ",".join(f"{name}:string" for name in COMMON_FIELDS) + ">, ts string"
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Put behind a text before it is parsed: only after a single whole value is this the second one.
END_MARK = "\x7fend of message\x7f"

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999
MS_PER_DAY = 86400000
MS_PER_HOUR = 3600000

BAD_JSON = "bad_json"
BAD_TS = "bad_ts"
NO_MID = "no_mid"


def parse_object(value: Column, kind: str, mark: str = "ts") -> Column:
    """Parse a text that is one JSON object, with nothing behind it; any other text gives null.

    ``kind`` is a struct or map type with a text field named ``mark``. A parser stops at the end of the first
    value, so the text is read as the first element of an array that goes on with a mark.
    """
    end = '{"%s":"%s"}' % (mark, END_MARK.replace("\x7f", "\\u007f"))
    parsed = F.from_json(F.concat(F.lit("["), value, F.lit(f",{end}]")), f"array<{kind}>", JSON_OPTIONS)
    return F.when((F.size(parsed) == 2) & (F.get(parsed, F.lit(1))[mark] == END_MARK), F.get(parsed, F.lit(0)))


def written_number(text: Column, value: Column, name: str) -> Column:
    """A field's text, where numbers with a fraction or exponent are as written in the message ``value``.

    The parser gives 1.50 as 1.5 and 1e3 as 1000.0. Only for such texts is the message searched for the number.
    """
    written = F.regexp_extract(value, f'"{name}"[ \\t\\r\\n]*:[ \\t\\r\\n]*(-?[0-9][0-9.eE+-]*)', 1)
    same = written.try_cast("double") == text.try_cast("double")
    return F.when(text.rlike(r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?$") & same, written).otherwise(text)


def nested_text(text: Column, value: Column, name: str) -> Column:
    """The JSON text of a top-level list or object of the message ``value``; null where the field is a string.

    Once it is read, a string that holds such a text looks the same. The type is looked up only in messages that
    have a string after a field of this name.
    """
    field = F.try_variant_get(F.try_parse_json(value), f"$.{name}", "variant")
    is_string = value.rlike(f'"{name}"[ \\t\\r\\n]*:[ \\t\\r\\n]*"') & (F.schema_of_variant(field) == "STRING")
    return F.when(~F.coalesce(is_string, F.lit(False)), text)


def decode_value(value: Column, extra: dict[str, str] | None = None) -> Column:
    """Parse a message value into a struct of mid, uid, ar, ch, vc, ts and reject_reason.

    ``ts`` is a bigint (null unless valid); ``reject_reason`` is null for a
    usable message. ``extra`` names further top-level fields and their types, read in the same
    parse; a field of another kind is null. The type string gives the JSON text of a list or object.
    """
    extra = extra or {}
    event = parse_object(value, f"struct<{EVENT_FIELDS}" + "".join(f", `{name}` {kind}" for name, kind in extra.items()) + ">")
    ts_num = F.when(event["ts"].rlike(r"^-?[0-9]+\z"), event["ts"].try_cast("bigint"))
    ts = F.when(ts_num.between(MIN_EPOCH_MS, MAX_EPOCH_MS), ts_num)
    common = event["common"]
    reason = (
        F.when(event.isNull(), F.lit(BAD_JSON)).when(ts.isNull(), F.lit(BAD_TS)).when(common["mid"].isNull(), F.lit(NO_MID))
    )
    return F.struct(
        *[written_number(common[name], value, name).alias(name) for name in COMMON_FIELDS],
        ts.alias("ts"),
        reason.alias("reject_reason"),
        *[
            (nested_text(event[name], value, name) if kind == "string" else event[name]).alias(name)
            for name, kind in extra.items()
        ],
    )


def event_date(ts: Column, tz: str = "UTC") -> Column:
    """'yyyy-MM-dd' of epoch-ms ``ts`` in zone ``tz``, independent of the session zone."""
    if tz.upper() in ("UTC", "Z", "GMT", "+00:00"):
        return F.date_from_unix_date(F.floor(ts / F.lit(MS_PER_DAY)).cast("int")).cast("string")
    return F.substring(_wall_clock(ts, tz), 1, 10)


def event_hour(ts: Column, tz: str = "UTC") -> Column:
    """Zero-padded 'HH' of epoch-ms ``ts`` in zone ``tz``; milliseconds never round up."""
    if tz.upper() in ("UTC", "Z", "GMT", "+00:00"):
        hour = F.floor(F.pmod(ts, F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")
        return F.lpad(hour.cast("string"), 2, "0")
    return F.substring(_wall_clock(ts, tz), 12, 2)


def _wall_clock(ts: Column, tz: str) -> Column:
    # Zone-free instant -> local wall clock in ``tz``; converting a
    # timestamp_ntz avoids the session zone entirely.
    ntz = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        secs=(ts / F.lit(1000)).cast("decimal(20,3)")
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), ntz).cast("string")


def utc_day_of_timestamp(ts: Column) -> Column:
    """'yyyy-MM-dd' of a timestamp in UTC, independent of the session zone."""
    return event_date(F.unix_millis(ts))


def decode_log(
    log: DataFrame, keep=("topic", "partition", "offset", "timestamp"), extra: dict[str, str] | None = None
) -> DataFrame:
    """One row per log row: the kept coordinates plus decoded fields and reject_reason.

    The struct is computed once in a projection, where the parse is shared
    by all its fields, and then expanded with ``inline`` over a one-element
    array. A generator's outputs cannot be filtered beneath it, so a later
    filter on ``reject_reason`` stays above the parse instead of being
    pushed into the scan as a second copy of it.
    """
    parsed = log.select(*keep, decode_value(F.col("value"), extra).alias("_decoded"))
    return parsed.select(*keep, F.inline(F.array(F.col("_decoded"))))


def valid_events(
    log: DataFrame,
    topic: str | None = "app_start",
    tz: str = "UTC",
    keep=("topic", "partition", "offset", "timestamp"),
    extra: dict[str, str] | None = None,
) -> DataFrame:
    """Usable events of one topic (or all topics when ``topic`` is None) with dt and hour.

    The topic filter is applied before parsing so that it reaches the scan.
    """
    if topic is not None:
        log = log.where(F.col("topic") == F.lit(topic))
    return usable(decode_log(log, keep=keep, extra=extra), tz)


def usable(decoded: DataFrame, tz: str = "UTC") -> DataFrame:
    """Rows of ``decode_log`` output without a reject reason, with dt and hour added."""
    ok = decoded.where(F.col("reject_reason").isNull()).drop("reject_reason")
    return ok.withColumns({"dt": event_date(F.col("ts"), tz), "hour": event_hour(F.col("ts"), tz)})


def activity_record_columns(prefix: str | None = None) -> list[Column]:
    """The nine activity-record columns, with ``mi`` fixed at '00'."""

    def c(name: str) -> Column:
        return F.col(f"{prefix}.{name}") if prefix else F.col(name)

    return [
        c("mid").alias("mid"),
        c("uid").alias("uid"),
        c("ar").alias("ar"),
        c("ch").alias("ch"),
        c("vc").alias("vc"),
        c("dt").alias("dt"),
        c("hour").alias("hour"),
        F.lit("00").alias("mi"),
        c("ts").alias("ts"),
    ]
