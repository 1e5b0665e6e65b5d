"""Per-session money and purchases, the session join and the channel report.

Metrics are reduced per session before they meet the session rows, so the
join carries one row per session instead of one per event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.config import PURCHASE_EVENT
from clickpath.functions import is_junk_transaction
from clickpath.operators.sessions import session_id_column

DEVICE = "user_pseudo_id"
RAW_ID = "ep_ga_session_id"


def raw_session_events(events: DataFrame) -> DataFrame:
    """Events that carry both parts of the stored session key."""
    return events.where(F.col(DEVICE).isNotNull() & F.col(RAW_ID).isNotNull())


def purchase_events_column() -> Column:
    return F.count_if(F.col("event_name") == PURCHASE_EVENT)


def distinct_transactions_column() -> Column:
    """Distinct real transaction ids on any event; re-sent orders count once."""
    tid = F.col("ec_transaction_id")
    return F.count_distinct(F.when(~is_junk_transaction(tid), tid))


def money_columns(revenue_includes_shipping: bool = False, shipping_on_all_events: bool = False) -> list[Column]:
    """total_revenue and shipping of a group of events.

    By default shipping counts on purchase events only (0 elsewhere) and
    revenue excludes it. All-NULL sums stay NULL.
    """
    shipping_value = F.col("ep_shipping")
    if not shipping_on_all_events:
        shipping_value = F.when(F.col("event_name") == PURCHASE_EVENT, shipping_value).otherwise(F.lit(0.0))
    shipping = F.sum(shipping_value)
    revenue = F.sum("ec_purchase_revenue")
    if revenue_includes_shipping:
        revenue = revenue + shipping
    return [revenue.alias("total_revenue"), shipping.alias("shipping")]


def session_metrics(
    events: DataFrame,
    purchase_mode: str = "events",
    revenue_includes_shipping: bool = False,
    shipping_on_all_events: bool = False,
    key: tuple[str, str] = (DEVICE, RAW_ID),
) -> DataFrame:
    """One row per session key: session_id, user_pseudo_id, purchases,
    total_revenue, shipping. The default key is the stored (device, id)."""
    if purchase_mode == "events":
        purchases = purchase_events_column()
    elif purchase_mode == "transactions":
        purchases = distinct_transactions_column()
    else:
        raise ValueError(f"unknown purchase mode {purchase_mode!r}")
    device, number = key
    rows = events.where(F.col(device).isNotNull() & F.col(number).isNotNull())
    grouped = rows.groupBy(device, number).agg(
        purchases.alias("purchases"), *money_columns(revenue_includes_shipping, shipping_on_all_events)
    )
    return grouped.select(
        session_id_column(F.col(device), F.col(number)).alias("session_id"),
        F.col(device).alias(DEVICE),
        "purchases",
        "total_revenue",
        "shipping",
    )


def count_purchase_events(events: DataFrame) -> DataFrame:
    grouped = raw_session_events(events).groupBy(DEVICE, RAW_ID).agg(purchase_events_column().alias("purchases"))
    return grouped.select(
        session_id_column(F.col(DEVICE), F.col(RAW_ID)).alias("session_id"), DEVICE, "purchases"
    )


def count_distinct_transactions(events: DataFrame) -> DataFrame:
    grouped = raw_session_events(events).groupBy(DEVICE, RAW_ID).agg(
        distinct_transactions_column().alias("purchases")
    )
    return grouped.select(
        session_id_column(F.col(DEVICE), F.col(RAW_ID)).alias("session_id"), DEVICE, "purchases"
    )


def join_session_metrics(metrics: DataFrame, sessions: DataFrame) -> DataFrame:
    """Inner equi-join on session_id: a session row per vendor channel each
    carries the session's metrics. The device comes from the metrics side."""
    return metrics.join(sessions.drop(DEVICE), "session_id", "inner")


def channel_report(joined: DataFrame, dims=("event_date", "final_session_attribution"), extra=()) -> DataFrame:
    """Sums of money and purchases, exact distinct sessions and devices."""
    grouped = joined.groupBy(*dims, *extra).agg(
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("shipping").alias("shipping"),
        F.count_distinct("session_id").alias("sessions"),
        F.sum("purchases").alias("purchases"),
        F.count_distinct(DEVICE).alias("users"),
    )
    return grouped.select(
        *dims, "total_revenue", "shipping", "sessions", "purchases", "users", *extra
    )
