"""The raw export: nested events in daily and intraday shards.

Shards are told apart by table_suffix: 'YYYYMMDD' for closed days and
'intraday_YYYYMMDD' for provisional ones. Whether the suffix is a stored
column or a partition directory (table_suffix=.../), the suffix filter below
reaches the scan, as a pushed filter or as partition pruning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.config import as_date
from clickpath.schemas import RAW_EVENT_SCHEMA

DAILY_SUFFIX_PATTERN = "^[0-9]{8}$"


def shard_suffix(day) -> str:
    """The daily shard suffix of a date: YYYYMMDD."""
    return as_date(day).strftime("%Y%m%d")


def read_raw_events(spark: SparkSession, *paths: str) -> DataFrame:
    """All rows of one or more raw export locations, read as one table."""
    return spark.read.schema(RAW_EVENT_SCHEMA).parquet(*paths)


def select_daily_shards(raw: DataFrame, start: str, end: str) -> DataFrame:
    """Rows of daily shards whose suffix lies in [start, end] as text."""
    suffix = F.col("table_suffix")
    return raw.where(suffix.between(start, end) & suffix.rlike(DAILY_SUFFIX_PATTERN))


def read_event_shards(spark: SparkSession, paths, start, end=None) -> DataFrame:
    """Raw rows of the daily shards from start to end (YYYYMMDD or dates).

    Intraday suffixes never match, since a daily suffix is exactly eight
    digits. With end omitted a single shard is read.
    """
    if isinstance(paths, str):
        paths = [paths]
    start_s = start if isinstance(start, str) else shard_suffix(start)
    end_value = start if end is None else end
    end_s = end_value if isinstance(end_value, str) else shard_suffix(end_value)
    return select_daily_shards(read_raw_events(spark, *paths), start_s, end_s)


def yesterday_suffix(run_date) -> str:
    """Suffix of the shard a daily run on run_date processes."""
    return shard_suffix(as_date(run_date) - dt.timedelta(days=1))
