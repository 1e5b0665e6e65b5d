"""Daily operation: flatten a shard, merge it, report, quarantine bad rows.

Reports are stored partitioned by event_date with dynamic partition
overwrite, so recomputing a day replaces that day's rows and nothing else.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpath.config import as_date
from clickpath.functions import param_keys
from clickpath.operators.normalize import normalize_events
from clickpath.plans.reports import daily_device_report, daily_device_reports, report_days
from clickpath.schemas import RAW_EVENT_SCHEMA, REPORT_COLUMNS, REPORT_SCHEMA
from clickpath.sources.export import DAILY_SUFFIX_PATTERN, read_event_shards, yesterday_suffix
from clickpath.sources.flat_table import read_flat_events, write_flat_events

QUARANTINE_COLUMNS = ("table_suffix", "event_timestamp", "user_pseudo_id", "event_name", "reason", "repeated_key")


def normalize_day(spark: SparkSession, raw_paths, flat_path: str, run_date) -> None:
    """Flatten the shard of the day before run_date into the flat table,
    replacing that day's partition only."""
    shard = read_event_shards(spark, raw_paths, yesterday_suffix(run_date))
    write_flat_events(normalize_events(shard), flat_path)


def write_report_days(report: DataFrame, path: str, days: list[dt.date]) -> None:
    """Store report rows of `days`, replacing all that is stored for these days.

    Dynamic overwrite only replaces days that have rows, so each day also gets
    one row of NULLs, which read_report leaves out. A day recomputed to nothing
    thereby loses its old rows.
    """
    dates = F.array(*map(F.lit, days)).cast("array<date>")
    marks = report.sparkSession.range(1).select(F.explode(dates).alias("event_date"))
    (
        report.unionByName(marks, allowMissingColumns=True)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(path)
    )


def read_report(spark: SparkSession, path: str, columns=REPORT_COLUMNS) -> DataFrame:
    """The report rows stored at path; none before the first day was reported."""
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], REPORT_SCHEMA)
    return stored.where(F.col("sessions").isNotNull()).select(*columns)


def daily_refresh_report(spark: SparkSession, raw_paths, flat_path: str, report_path: str, run_date) -> DataFrame:
    """Flatten yesterday's shard into the stored table, then report yesterday
    from the merged table and store the report day."""
    normalize_day(spark, raw_paths, flat_path, run_date)
    day = as_date(run_date) - dt.timedelta(days=1)
    report = daily_device_report(read_flat_events(spark, flat_path), run_date)
    write_report_days(report, report_path, [day])
    return read_report(spark, report_path).where(F.col("event_date") == F.lit(day))


def backfill_daily_reports(spark: SparkSession, flat: DataFrame, report_path: str, start, end) -> DataFrame:
    """The daily report of every day in [start, end], each from its own
    31-day history, computed in one job; the write replaces exactly these days."""
    days = report_days(start, end)
    write_report_days(daily_device_reports(flat, start, end), report_path, days)
    rows = read_report(spark, report_path)
    return rows.where(F.col("event_date").between(F.lit(days[0]), F.lit(days[-1])))


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """One row per raw row and failed check, with the first repeated key."""
    event_date = F.col("event_date")
    bad_date = ~F.coalesce(
        event_date.rlike(DAILY_SUFFIX_PATTERN) & F.try_to_date(event_date, "yyyyMMdd").isNotNull(),
        F.lit(False),
    )
    suffix_day = F.regexp_replace(F.col("table_suffix"), "^intraday_", "")
    mismatch = ~suffix_day.eqNullSafe(event_date)
    keys = param_keys(F.col("event_params"))
    repeats = F.filter(keys, lambda k, i: (i > 0) & F.array_contains(F.slice(keys, 1, i), k))
    repeated_key = F.get(repeats, 0)
    has_repeat = F.coalesce(F.size(repeats) > 0, F.lit(False))

    def reason(test, name, key):
        return F.when(test, F.struct(F.lit(name).alias("reason"), key.alias("repeated_key")))

    null_key = F.lit(None).cast("string")
    found = F.filter(
        F.array(
            reason(bad_date, "bad_date", null_key),
            reason(mismatch, "suffix_mismatch", null_key),
            reason(has_repeat, "repeated_param_key", repeated_key),
        ),
        lambda r: r.isNotNull(),
    )
    return raw.select("*", F.explode(found).alias("_found")).select("*", "_found.*").drop("_found")


def quarantine_and_flatten(spark: SparkSession, raw: DataFrame, quarantine_path: str, flat_path: str) -> DataFrame:
    """Write bad raw rows with their reasons to their own table and flatten
    every row whose date can be parsed. Returns the quarantine table."""
    quarantine_reasons(raw).write.mode("overwrite").parquet(quarantine_path)
    valid_date = F.col("event_date").rlike(DAILY_SUFFIX_PATTERN) & F.try_to_date(F.col("event_date"), "yyyyMMdd").isNotNull()
    write_flat_events(normalize_events(raw.where(valid_date)), flat_path)
    schema = T.StructType(
        RAW_EVENT_SCHEMA.fields
        + [T.StructField("reason", T.StringType()), T.StructField("repeated_key", T.StringType())]
    )
    return spark.read.schema(schema).parquet(quarantine_path).select(*QUARANTINE_COLUMNS)
