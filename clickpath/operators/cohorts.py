"""Newly acquired devices: how long they stay, and how long they take to buy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.config import CHANNEL_SEPARATOR, DIRECT, FIRST_VISIT_EVENTS, PURCHASE_EVENT
from clickpath.operators.sessions import DEVICE


DAY_MICROS = 86_400 * 1_000_000


def new_devices(flat: DataFrame) -> DataFrame:
    """One row per device with a first visit: its moment, event_date and the channel that brought it."""
    channel = F.coalesce(
        F.concat(F.col("first_user_source"), F.lit(CHANNEL_SEPARATOR), F.col("first_user_medium")), F.lit(DIRECT)
    )
    visits = flat.where(F.col(DEVICE).isNotNull() & F.col("event_name").isin(*FIRST_VISIT_EVENTS))
    first = F.min(F.struct("event_timestamp", "event_date", channel.alias("channel")))
    return visits.groupBy(DEVICE).agg(first.alias("visit")).select(DEVICE, "visit.*")


def time_to_purchase(flat: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of new devices that bought within so many days, per channel.

    Devices that have not bought yet count as at risk until the table's last moment, so
    recently acquired ones don't make a channel look worse. A row for day 0 and for
    each day on which a device of the channel buys.
    """
    visited, moment = new_devices(flat), F.col("event_timestamp")
    purchases = flat.where((F.col("event_name") == PURCHASE_EVENT) & F.col(DEVICE).isNotNull())
    bought = (
        purchases.select(DEVICE, moment.alias("bought_at")).distinct()
        .join(visited.select(DEVICE, moment), DEVICE)
        .where(F.col("bought_at") >= moment)
        .groupBy(DEVICE).agg(F.min("bought_at").alias("bought_at"))
    )
    end = flat.agg(F.max("event_timestamp")).first()[0]
    day = F.floor((F.coalesce("bought_at", F.lit(end)) - moment) / DAY_MICROS).cast("long")
    left = visited.join(bought, DEVICE, "left").groupBy("channel", day.alias("day")).agg(
        F.count(F.lit(1)).alias("devices"), F.count("bought_at").alias("buyers")
    )
    opening = left.select("channel", F.lit(0).cast("long").alias("day"), F.lit(0).alias("devices"), F.lit(0).alias("buyers"))
    days = left.union(opening.distinct()).groupBy("channel", "day").agg(
        F.sum("devices").alias("devices"), F.sum("buyers").alias("buyers")
    )
    # a channel has one row per day of the table, so these windows stay small
    by_day = Window.partitionBy("channel").orderBy("day")
    at_risk = F.sum("devices").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    counted = days.withColumn("at_risk", at_risk).where((F.col("buyers") > 0) | (F.col("day") == 0))
    kept = F.product(1 - F.col("buyers") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counted.select("channel", "day", "at_risk", "buyers", (1 - kept).alias("bought_share"))


def acquisition_cohorts(flat: DataFrame) -> DataFrame:
    """Weekly activity, purchases and revenue of new devices by the channel that first brought them.

    Every cohort has a row for each week up to the table's last, quiet weeks included.
    """
    known = flat.where(F.col(DEVICE).isNotNull())

    def week_of(day: Column) -> Column:
        return F.date_trunc("week", day).cast("date")

    acquired = new_devices(flat).select(DEVICE, week_of(F.col("event_date")).alias("cohort_week"), "channel")
    active = known.groupBy(DEVICE, week_of(F.col("event_date")).alias("active_week")).agg(
        F.count_if(F.col("event_name") == PURCHASE_EVENT).alias("purchases"),
        F.sum("ec_purchase_revenue").alias("revenue"),
    )

    def weeks_since(week: Column) -> Column:
        return F.floor(F.datediff(week, F.col("cohort_week")) / 7)

    cohort = ["cohort_week", "channel"]
    activity = (
        acquired.join(active, DEVICE)
        .where(F.col("active_week") >= F.col("cohort_week"))
        .groupBy(*cohort, weeks_since(F.col("active_week")).alias("week"))
        .agg(F.count("*").alias("active_devices"), F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"))
    )
    last_week = flat.agg(week_of(F.max("event_date"))).scalar()
    weeks = acquired.groupBy(*cohort).agg(F.count("*").alias("devices")).withColumn("_last", last_week)
    weeks = weeks.select(*cohort, "devices", F.explode(F.sequence(F.lit(0).cast("long"), weeks_since(F.col("_last")))).alias("week"))
    return weeks.join(activity, [*cohort, "week"], "left").select(
        *cohort, "week", "devices",
        *(F.coalesce(name, F.lit(0)).alias(name) for name in ("active_devices", "purchases")),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )
