"""Rows to JSON objects and edits of JSON documents, as Column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ISO-8601 with an explicit offset; rendered in UTC so the text names the
# instant whatever the session zone is.
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": ISO_TIMESTAMP,
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
}


def row_json(df: DataFrame, columns: list[str] | None = None) -> Column:
    """A JSON object of the given columns (default: all) under their names, nulls kept.

    Column names must be unique: a repeated name would silently overwrite
    a field, so it is rejected.
    """
    columns = list(df.columns if columns is None else columns)
    seen = set()
    for c in columns:
        if c in seen:
            raise ValueError(f"duplicate column name {c!r}; JSON keys must be unique")
        seen.add(c)
    return F.to_json(F.struct(*[F.col(f"`{c}`") for c in columns]), JSON_WRITE_OPTIONS)


def rows_to_json(df: DataFrame, key: str | None = None) -> DataFrame:
    """One JSON object per row; with ``key``, that column is kept beside the JSON."""
    js = row_json(df).alias("json")
    return df.select(key, js) if key else df.select(js)


def set_top_level_fields(value: Column, fields: Mapping[str, Column]) -> Column:
    """Set string fields at the top level of a JSON object text, keeping all others.

    A document without these fields keeps its text, and the fields are added
    at its end. Otherwise it is parsed into a variant, where the old fields
    are replaced and all others keep their name, type and value. A variant
    cannot hold a repeated name or an integer of more than 38 digits; such a
    document keeps its text too, and the new fields follow the old ones, so
    that readers which take the last of equal names see the new values.
    """
    names = list(fields)
    added = F.to_json(F.struct(*[col.cast("string").alias(name) for name, col in fields.items()]), JSON_WRITE_OPTIONS)
    text = F.rtrim(value, F.lit(" \t\r\n"))
    present = F.json_object_keys(value)
    comma = F.when(F.size(present) > 0, ",").otherwise("")
    appended = F.concat(F.left(text, F.length(text) - 1), comma, F.substring(added, 2, 1 << 30))

    doc = F.try_variant_get(F.try_parse_json(value), "$", "map<string,variant>")
    kept = F.map_filter(doc, lambda k, _v: ~k.isin(names))
    new = F.create_map(*[x for name, col in fields.items() for x in (F.lit(name), col.cast("variant"))])
    replaced = F.when(~value.rlike("[0-9]{39}"), F.to_json(F.map_concat(kept, new)))

    stale = F.arrays_overlap(present, F.array(*map(F.lit, names)))
    return F.when(stale, F.coalesce(replaced, appended)).otherwise(appended)


def object_fields(parsed: Column) -> Column:
    """Fields of a JSON object that was read as a map: an array of (key, value), the last one of repeated names."""
    entries = F.map_entries(parsed)
    names = F.transform(entries, lambda e: e["key"])
    last = F.transform(
        F.array_distinct(names), lambda name: F.element_at(F.filter(entries, lambda e: e["key"] == name), -1)
    )
    return F.when(F.size(F.array_distinct(names)) == F.size(names), entries).otherwise(last)
