"""Builders for small flat and raw event tables written by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clickpath.schemas import FLAT_COLUMNS, FLAT_SCHEMA, RAW_EVENT_SCHEMA

UTC = dt.timezone.utc


def micros(moment: str) -> int:
    """Epoch microseconds of an ISO time in UTC."""
    stamp = dt.datetime.fromisoformat(moment).replace(tzinfo=UTC)
    return int(stamp.timestamp()) * 1_000_000 + stamp.microsecond


def flat_event(**fields) -> dict:
    """A flat row; event_time (ISO, UTC) fills the date and timestamps."""
    row = dict.fromkeys(FLAT_COLUMNS)
    row.update(platform="WEB", origem_dados="web", stream_id="s1", event_name="page_view")
    moment = fields.pop("event_time", None)
    if moment is not None:
        ts = micros(moment)
        row.update(
            event_timestamp=ts,
            event_timestamp_seconds=ts // 1_000_000,
            event_date=dt.date.fromisoformat(moment[:10]),
        )
    row.update(fields)
    return row


def flat_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[c] for c in FLAT_COLUMNS) for r in rows], FLAT_SCHEMA)


def param(key: str, string=None, integer=None, double=None) -> dict:
    return {"key": key, "value": {"string_value": string, "int_value": integer, "float_value": None, "double_value": double}}


def raw_event(**fields) -> dict:
    row = {f.name: None for f in RAW_EVENT_SCHEMA.fields}
    row.update(event_date="20251210", event_timestamp=micros("2025-12-10T12:00:00"), event_name="page_view",
               platform="WEB", stream_id="s1", table_suffix="20251210", event_params=[])
    row.update(fields)
    return row


def raw_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = [f.name for f in RAW_EVENT_SCHEMA.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], RAW_EVENT_SCHEMA)
