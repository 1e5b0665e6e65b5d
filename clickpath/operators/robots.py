"""Devices that click like robots: steadily, every few seconds, without ever pausing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.config import EVENT_SCAN_BUCKET_MICROS, HOT_KEY_ROWS
from clickpath.operators.scans import max_before
from clickpath.operators.sessions import DEVICE
from clickpath.runtime import materialize

MIN_MOMENTS = 100
MAX_GAP_SECONDS = 30
#: The quantile sketch's rank error is one in this many gaps.
ACCURACY = 1000


def robot_devices(flat: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """One row per device: moments, gap_p90 and is_robot.

    moments counts its distinct event times. gap_p90 is the 90th percentile of the
    seconds between one and the next, from a quantile sketch that is merged map-side.
    People pause between sessions and pages, so a device with at least MIN_MOMENTS
    whose gap_p90 is no longer than MAX_GAP_SECONDS is a robot. Gaps are found slice
    by slice, as the busiest devices are the ones looked for.
    """
    known = flat.where(F.col(DEVICE).isNotNull())
    moments = materialize(known.select(DEVICE, "event_timestamp").distinct())
    moment = F.col("event_timestamp")
    scanned = max_before(moments, [DEVICE], "event_timestamp", moment, "_before", EVENT_SCAN_BUCKET_MICROS, hot_rows)
    gap = F.percentile_approx(moment - F.col("_before"), 0.9, ACCURACY) / 1_000_000
    devices = scanned.groupBy(DEVICE).agg(F.count(F.lit(1)).alias("moments"), gap.alias("gap_p90"))
    steady = (F.col("moments") >= MIN_MOMENTS) & (F.col("gap_p90") <= MAX_GAP_SECONDS)
    return devices.withColumn("is_robot", F.coalesce(steady, F.lit(False)))


def without_robots(flat: DataFrame, robots: DataFrame) -> DataFrame:
    """The events of all devices that robot_devices doesn't call robots; events without a device stay."""
    return flat.join(robots.where("is_robot").select(DEVICE), DEVICE, "left_anti").select(*flat.columns)
