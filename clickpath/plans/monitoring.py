"""Watching the reports: alarms on daily figures, and the reach of channels over any span of days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.config import ReportConfig, as_date
from clickpath.operators.metrics import channel_report
from clickpath.operators.sessions import DEVICE
from clickpath.plans.reports import attributed_sessions, joined_sessions
from clickpath.runtime import materialize

ALL_CHANNELS = "(all)"

#: Earlier weeks whose same weekday sets what is expected.
WEEKS = 8
#: Spreads that a figure may be off before it raises an alarm.
TOLERATED_SPREADS = 3
#: Turns a median distance into a standard deviation, for normally distributed figures.
NORMAL_SPREAD = 1.4826

#: log2 of the registers of a device sketch: a standard error of 0.4 %, and at most 64 KB a sketch.
SKETCH_SIZE = 16


def daily_figures(flat: DataFrame, cfg: ReportConfig) -> DataFrame:
    """(event_date, channel, metric, value): sessions and purchases per day and channel, and over all channels."""
    report = channel_report(joined_sessions(flat, cfg))
    figure = lambda name: F.named_struct(F.lit("metric"), F.lit(name), F.lit("value"), F.coalesce(name, F.lit(0)))
    metrics = F.array(figure("sessions"), figure("purchases"))
    channels = F.explode(F.array("final_session_attribution", F.lit(ALL_CHANNELS))).alias("channel")
    rows = report.select("event_date", channels, metrics.alias("metrics")).select("event_date", "channel", F.inline("metrics"))
    return rows.groupBy("event_date", "channel", "metric").agg(F.sum("value").alias("value"))


def median(values: Column, size: int) -> Column:
    """Median of a sorted array of `size` numbers."""
    return (F.get(values, (size - 1) // 2) + F.get(values, size // 2)) / 2


def alarms(figures: DataFrame, start, end, weeks: int = WEEKS) -> DataFrame:
    """Compares each day's figure with the same weekday of earlier weeks, for each channel and metric of figures.

    expected is the median of these weeks and spread their median distance from it,
    scaled to a standard deviation, but at least 1 and the root of expected, as counts
    vary by chance. Missing figures are 0. Comparing weekdays keeps weekends quiet, and
    medians keep one odd week from hiding the next.
    """
    days = F.explode(F.sequence(F.lit(as_date(start)), F.lit(as_date(end)))).alias("event_date")
    watched = figures.select("channel", "metric").distinct().select("channel", "metric", days)
    back = F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("back")
    asked = watched.select("*", back).withColumn("day", F.expr("date_sub(event_date, 7 * back)"))
    known = figures.select("channel", "metric", F.col("event_date").alias("day"), "value")
    value = F.coalesce("value", F.lit(0)).cast("long")
    compared = asked.join(known, ["channel", "metric", "day"], "left").groupBy("event_date", "channel", "metric").agg(
        F.max(F.when(F.col("back") == 0, value)).alias("value"),
        F.array_sort(F.collect_list(F.when(F.col("back") > 0, value))).alias("earlier"),
    )
    compared = compared.withColumn("expected", median(F.col("earlier"), weeks))
    distances = F.array_sort(F.transform("earlier", lambda v: F.abs(v - F.col("expected"))))
    spread = F.greatest(F.lit(1.0), F.sqrt("expected"), NORMAL_SPREAD * median(distances, weeks))
    off = (F.col("value") - F.col("expected")) / F.col("spread")
    alarm = F.when(off < -TOLERATED_SPREADS, "low").when(off > TOLERATED_SPREADS, "high").otherwise("none")
    return compared.withColumn("spread", spread).select(
        "event_date", "channel", "metric", "value", "expected", "spread", alarm.alias("alarm")
    )


def channel_alarms(flat: DataFrame, cfg: ReportConfig, start, end) -> DataFrame:
    """Alarms from start to end on the report of cfg, whose period must hold the weeks before."""
    return alarms(materialize(daily_figures(flat, cfg)), start, end)


def store_reach(flat: DataFrame, cfg: ReportConfig, path: str) -> None:
    """Store a mergeable sketch of the devices of each day and channel; days written again are replaced."""
    sketches = attributed_sessions(flat, cfg).groupBy("event_date", F.col("final_session_attribution").alias("channel")).agg(
        F.hll_sketch_agg(DEVICE, SKETCH_SIZE).alias("devices")
    )
    sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(path)


def read_reach(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("event_date date, channel string, devices binary").parquet(path)


def channel_reach(stored: DataFrame, start, end, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Devices per channel, and over all, in the `days` days up to each date from start to end.

    Answered from the sketches of store_reach alone, for spans of any length."""
    first, last = as_date(start), as_date(end)
    day, days = F.col("day"), F.col("days")
    read = stored.where(F.col("event_date").between(F.lit(first - dt.timedelta(days=max(spans) - 1)), F.lit(last)))
    lengths = F.explode(F.array(*(F.lit(n).cast("long") for n in spans))).alias("days")
    channels = F.explode(F.array("channel", F.lit(ALL_CHANNELS))).alias("channel")
    asked = read.select(F.col("event_date").alias("day"), "channel", "devices", lengths).select("day", "days", "devices", channels)
    until = F.least(F.date_add(day, (days - 1).cast("int")), F.lit(last))
    asked = asked.where(until >= F.lit(first)).withColumn("event_date", F.explode(F.sequence(F.greatest(day, F.lit(first)), until)))
    return asked.groupBy("event_date", "days", "channel").agg(
        F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("devices")
    )
