"""Why reported revenue differs: from the store's, and from what was published before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.config import PURCHASE_EVENT, ReportConfig
from clickpath.operators.metrics import RAW_ID
from clickpath.operators.sessions import DEVICE, session_id_column
from clickpath.plans.reports import daily_device_reports, in_period, keyed_events, session_rows

RESTATED = ("total_revenue", "purchases", "sessions")


def revenue_reconciliation(flat: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Revenue per day that the range report leaves out, by reason, or counts.

    reported_revenue counts a session's revenue once per vendor channel, as the
    report does. Events are summed per session before they meet the sessions.
    """
    left_out = (
        F.when(~F.col("platform").eqNullSafe(cfg.metrics_platform), "not_web")
        .when(F.col(DEVICE).isNull(), "no_device")
        .when(F.col(RAW_ID).isNull(), "no_session_id")
    )
    events = in_period(flat, cfg).where(F.col("ec_purchase_revenue").isNotNull()).withColumn("left_out", left_out)
    session_id = F.when(F.col("left_out").isNull(), session_id_column(F.col(DEVICE), F.col(RAW_ID)))
    money = events.groupBy("event_date", "left_out", session_id.alias("session_id")).agg(
        F.count_if(F.col("event_name") == PURCHASE_EVENT).alias("purchases"),
        F.sum("ec_purchase_revenue").alias("revenue"),
    )
    sessions = in_period(session_rows(keyed_events(flat, cfg), cfg), cfg)
    times = sessions.groupBy("session_id").agg(F.count("*").alias("times"))
    outcome = F.coalesce("left_out", F.when(F.col("times").isNull(), "session_outside_period").otherwise("reported"))
    return (
        money.join(times, "session_id", "left")
        .groupBy("event_date", outcome.alias("outcome"))
        .agg(
            F.sum("purchases").alias("purchases"),
            F.sum("revenue").alias("revenue"),
            F.sum(F.col("revenue") * F.coalesce("times", F.lit(0))).alias("reported_revenue"),
        )
    )


def report_restatement(flat: DataFrame, redelivered: DataFrame, start, end) -> DataFrame:
    """Daily channel reports of [start, end] before and after days are delivered again.

    Each day in redelivered replaces that whole day of flat. Changed history can
    also move credit between the channels of later days.
    """
    days = redelivered.select("event_date").distinct()
    refreshed = flat.join(days, "event_date", "left_anti").unionByName(redelivered.select(*flat.columns))
    before = daily_device_reports(flat, start, end).withColumn("_version", F.lit("before"))
    after = daily_device_reports(refreshed, start, end).withColumn("_version", F.lit("after"))
    versions = [
        F.max(F.when(F.col("_version") == version, F.col(name))).alias(f"{name}_{version}")
        for name in RESTATED
        for version in ("before", "after")
    ]
    return before.unionByName(after).groupBy("event_date", "final_session_attribution").agg(*versions)
