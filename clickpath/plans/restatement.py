"""Bring published daily reports up to date after days of the export were delivered again.

A changed day can move credit in the reports of the following 30 days, but only
for devices whose events changed, and only on days when these devices were active.
An index of changed device-days finds those report days; all others stay as published.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.config import as_date, daily_preset
from clickpath.operators.sessions import DEVICE
from clickpath.plans.daily import write_report_days
from clickpath.plans.reports import daily_device_reports, report_days
from clickpath.runtime import materialize, new_run_dir
from clickpath.schemas import ATTRIBUTION_COLUMNS, FLAT_COLUMNS
from clickpath.sources.flat_table import read_flat_events, write_flat_events


def changed_device_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """(user_pseudo_id, event_date) whose events differ between two versions of some days.

    The versions are compared as multisets of the columns that reports read: their
    order doesn't matter, repeated rows do. Rows are added up before the shuffle, so a
    busy device moves as one row per task. Rows without a device never reach a report.
    """
    # a hash skips NULLs, so where they stand is hashed too
    mark = F.xxhash64(*ATTRIBUTION_COLUMNS, *(F.col(c).isNull() for c in ATTRIBUTION_COLUMNS)).cast("decimal(20,0)")

    def signed(rows: DataFrame, sign: int) -> DataFrame:
        known = rows.where(F.col(DEVICE).isNotNull())
        return known.select(DEVICE, "event_date", F.lit(sign).alias("events"), (mark * sign).alias("marks"))

    sums = signed(before, -1).unionByName(signed(after, 1)).groupBy(DEVICE, "event_date")
    differences = sums.agg(F.sum("events").alias("events"), F.sum("marks").alias("marks"))
    return differences.where("events != 0 OR marks != 0").select(DEVICE, "event_date")


def affected_report_days(changed: DataFrame, flat: DataFrame, start, end, pad_days: int) -> list[dt.date]:
    """Report days in [start, end] that the changed device-days can reach, in order.

    flat is the table after the change. A device counts on the changed day itself, where
    it may have lost all events, and on each day with events up to pad_days later.
    """
    period = (F.lit(as_date(start)), F.lit(as_date(end)))
    active = flat.where(F.col("event_date").between(*period)).select(DEVICE, F.col("event_date").alias("day")).distinct()
    within = F.col("day").between(F.col("event_date"), F.date_add("event_date", pad_days))
    later = changed.join(active, DEVICE).where(within).select("day")
    own = changed.where(F.col("event_date").between(*period)).select(F.col("event_date").alias("day"))
    return sorted(r.day for r in later.union(own).distinct().collect())


def consecutive(days: list[dt.date]) -> list[tuple[dt.date, dt.date]]:
    """First and last day of each unbroken run of sorted days."""
    runs: list[tuple[dt.date, dt.date]] = []
    for day in days:
        if runs and day - runs[-1][1] == dt.timedelta(days=1):
            runs[-1] = (runs[-1][0], day)
        else:
            runs.append((day, day))
    return runs


def refresh_and_restate(
    spark: SparkSession, redelivered: DataFrame, flat_path: str, report_path: str, start, end
) -> list[dt.date]:
    """Replace the redelivered days of the flat table and redo the published reports of [start, end] that this reaches.

    Reports are written first, from the table as it will be. A run that stops halfway
    therefore still finds the difference when it is repeated, and a repeated full run
    finds none. Returns the report days that were computed again.
    """
    staged = f"{new_run_dir(spark, 'redelivered')}/flat"
    redelivered.select(*FLAT_COLUMNS).write.parquet(staged)
    redelivered = read_flat_events(spark, staged)
    days = [r.event_date for r in redelivered.select("event_date").distinct().collect()]
    stored, delivered = read_flat_events(spark, flat_path), F.col("event_date").isin(days)
    refreshed = stored.where(~delivered).unionByName(redelivered.select(*stored.columns))
    changed = materialize(changed_device_days(stored.where(delivered), redelivered))
    affected = affected_report_days(changed, refreshed, start, end, daily_preset(end).pad_days)
    for first, last in consecutive(affected):
        write_report_days(daily_device_reports(refreshed, first, last), report_path, report_days(first, last))
    write_flat_events(redelivered, flat_path)
    return affected
