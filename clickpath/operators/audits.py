"""Audits of the raw export, the flat table and the attribution stages.

All of them are grouped aggregations that combine map-side; none collects
rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.config import PURCHASE_EVENT, SESSION_ID_TOLERANCE_SECONDS
from clickpath.functions import is_junk_transaction, param_keys

APPROX_RSD = 0.005


def session_id_repair_profile(keyed: DataFrame, tolerance_seconds: int = SESSION_ID_TOLERANCE_SECONDS) -> DataFrame:
    """Events per day by how their session id was obtained."""
    own, nxt, second = F.col("ep_ga_session_id"), F.col("next_session_id"), F.col("event_timestamp_seconds")
    outcome = (
        F.when(own.isNotNull(), "own")
        .when(nxt.isNotNull() & (nxt - second <= tolerance_seconds), "next_id")
        .when(nxt.isNotNull(), "own_second")
        .otherwise("no_next")
    )
    return (
        keyed.withColumn("outcome", outcome)
        .groupBy("event_date", "outcome")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_pseudo_id").alias("devices"))
    )


def vendor_vs_computed_channels(attributed: DataFrame) -> DataFrame:
    """Cross-tab of vendor, computed and final channel (NULL is a value)."""
    return attributed.groupBy("ga_session_attr", "session_attribution", "final_session_attribution").agg(
        F.count(F.lit(1)).alias("session_rows"), F.count_distinct("session_id").alias("sessions")
    )


def transaction_duplicates(flat: DataFrame) -> DataFrame:
    """Real transaction ids on two or more purchase events."""
    tid = F.col("ec_transaction_id")
    purchases = flat.where(
        (F.col("event_name") == PURCHASE_EVENT) & tid.isNotNull() & ~is_junk_transaction(tid)
    )
    grouped = purchases.groupBy("ec_transaction_id").agg(
        F.count(F.lit(1)).alias("purchase_events"),
        F.count_distinct("user_pseudo_id").alias("devices"),
        F.sum("ec_purchase_revenue").alias("revenue"),
        F.min("event_timestamp").alias("first_ts"),
        F.max("event_timestamp").alias("last_ts"),
    )
    return grouped.where(F.col("purchase_events") >= 2)


def approx_report(joined: DataFrame) -> DataFrame:
    """The range report with HyperLogLog++ distinct counts (1% error)."""
    grouped = joined.groupBy("event_date", "final_session_attribution", "session_attribution").agg(
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("shipping").alias("shipping"),
        F.approx_count_distinct("session_id", APPROX_RSD).alias("sessions"),
        F.sum("purchases").alias("purchases"),
        F.approx_count_distinct("user_pseudo_id", APPROX_RSD).alias("users"),
    )
    return grouped.select(
        "event_date",
        "final_session_attribution",
        "total_revenue",
        "shipping",
        "sessions",
        "purchases",
        "users",
        "session_attribution",
    )


def approx_daily_devices(flat: DataFrame) -> DataFrame:
    """Daily events, approximate distinct devices and users per platform."""
    return flat.groupBy("event_date", "platform").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_pseudo_id", APPROX_RSD).alias("devices"),
        F.approx_count_distinct("user_id", APPROX_RSD).alias("users"),
    )


def _slot(value: Column) -> Column:
    return (
        F.when(value["string_value"].isNotNull(), "string")
        .when(value["int_value"].isNotNull(), "int")
        .when(value["double_value"].isNotNull(), "double")
        .when(value["float_value"].isNotNull(), "float")
        .otherwise("none")
    )


def event_param_key_inventory(raw: DataFrame) -> DataFrame:
    """Per (key, slot): entries, rows holding one, rows repeating the key.

    Each row's distinct (key, slot) pairs and their counts are worked out on
    the array inside the row, so only one summary per pair and row is
    exploded and aggregated.
    """
    entries = F.transform("event_params", lambda p: F.struct(p["key"].alias("key"), _slot(p["value"]).alias("slot")))
    rows = raw.select(entries.alias("_entries"), param_keys(F.col("event_params")).alias("_keys"))
    pairs = rows.select(
        F.explode(
            F.transform(
                F.array_distinct("_entries"),
                lambda e: F.struct(
                    e["key"].alias("key"),
                    e["slot"].alias("slot"),
                    F.size(F.filter("_entries", lambda x: x.eqNullSafe(e))).alias("n"),
                    F.size(F.filter("_keys", lambda k: k.eqNullSafe(e["key"]))).alias("key_n"),
                ),
            )
        ).alias("p")
    ).select("p.*")
    return pairs.groupBy("key", "slot").agg(
        F.sum("n").alias("entries"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("key_n") > 1).alias("repeated_rows"),
    )


def raw_export_profile(raw: DataFrame) -> DataFrame:
    """Per shard: volume, missing device and session ids, purchases, empty params."""
    params = F.col("event_params")
    has_session_id = F.exists(params, lambda p: (p["key"] == "ga_session_id") & p["value"]["int_value"].isNotNull())
    return raw.groupBy("table_suffix").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_pseudo_id").alias("devices"),
        F.count_if(F.col("user_pseudo_id").isNull()).alias("no_device"),
        F.count_if(~F.coalesce(has_session_id, F.lit(False))).alias("no_session_id"),
        F.count_if(F.col("event_name") == PURCHASE_EVENT).alias("purchases"),
        F.count_if(params.isNull() | (F.size(params) == 0)).alias("empty_params"),
    )


def lateness_band(offset: Column) -> Column:
    return (
        F.when(offset.isNull(), "unknown")
        .when(offset < 60_000_000, "under_1m")
        .when(offset < 3_600_000_000, "1m_1h")
        .when(offset < 86_400_000_000, "1h_1d")
        .otherwise("over_1d")
    )


def late_event_profile(raw: DataFrame) -> DataFrame:
    """Rows and platforms per shard and lateness band of the upload offset."""
    banded = raw.withColumn("band", lateness_band(F.col("event_server_timestamp_offset")))
    return banded.groupBy("table_suffix", "band").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("platform").alias("platforms")
    )


def intraday_daily_overlap(intraday: DataFrame, daily: DataFrame) -> DataFrame:
    """Per intraday day: its rows, the daily shard's rows, and whether it exists."""
    provisional = intraday.groupBy("event_date").agg(F.count(F.lit(1)).alias("intraday_rows"))
    closed = daily.groupBy("event_date").agg(F.count(F.lit(1)).alias("daily_rows"))
    joined = provisional.join(closed, "event_date", "left")
    rows = F.coalesce(F.col("daily_rows"), F.lit(0)).cast("long")
    return joined.select("event_date", "intraday_rows", rows.alias("daily_rows"), (rows > 0).alias("in_daily"))
