"""Crediting sessions to a channel: lookback, direct default, blend, reconcile.

The 30-day last-click lookback is a running maximum of (start second, last
touch) over earlier touched sessions of the same identity, dropped when that
latest donor started too long ago. If the latest earlier touched session is
outside the window, no session inside it has a touch, so this equals the
sliding-frame definition without its per-row frame cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.config import (
    DIRECT,
    HOT_KEY_ROWS,
    LOOKBACK_SECONDS,
    SAFEFRAME_MARKER,
    SAFEFRAME_RELABEL,
    SESSION_SCAN_BUCKET_SECONDS,
    UNINFORMATIVE_VENDOR_CHANNELS,
)
from clickpath.functions import cut_at_hyphen
from clickpath.operators.scans import max_before
from clickpath.runtime import materialize

START = "first_event_timestamp_seconds"
FIRST = "first_value_traffic_source"
LAST = "last_attribution_event_traffic_source"


def lookback(
    sessions: DataFrame,
    identity: str,
    out_channel: str,
    out_second: str,
    lookback_seconds: int = LOOKBACK_SECONDS,
    bucket_seconds: int = SESSION_SCAN_BUCKET_SECONDS,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Own first touch, else the last touch of the identity's latest touched
    session that started 1 to lookback_seconds earlier, else NULL.

    Ties between donors go to the larger last touch. out_second is the start
    second of the session that supplied the channel. Rows whose identity is
    NULL keep only their own first touch and never donate; they are scanned
    under their own device instead, so that anonymous traffic spreads over
    many keys rather than piling onto a single NULL key.
    """
    start, first, who = F.col(START), F.col(FIRST), F.col(identity)
    key = F.when(who.isNotNull(), F.concat(F.lit("i:"), who)).otherwise(
        F.concat(F.lit("d:"), F.col("user_pseudo_id"))
    )
    candidate = F.when(F.col(LAST).isNotNull(), F.struct(start.alias("s"), F.col(LAST).alias("c")))
    scanned = max_before(
        sessions.withColumn("_identity", key), ["_identity"], START, candidate, "_donor", bucket_seconds, hot_rows
    )
    donor = F.when(who.isNotNull() & (F.col("_donor")["s"] >= start - lookback_seconds), F.col("_donor"))
    return scanned.withColumns(
        {
            out_channel: F.when(first.isNotNull(), first).otherwise(donor["c"]),
            out_second: F.when(first.isNotNull(), start).otherwise(donor["s"]),
        }
    ).drop("_donor", "_identity")


def lookback_device(
    sessions: DataFrame, lookback_seconds: int = LOOKBACK_SECONDS, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    return lookback(
        sessions, "user_pseudo_id", "session_attribution", "attribution_second", lookback_seconds, hot_rows=hot_rows
    )


def lookback_user(
    sessions: DataFrame, lookback_seconds: int = LOOKBACK_SECONDS, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    return lookback(
        sessions, "user_id", "session_attribution_user_id", "attribution_second_user", lookback_seconds,
        hot_rows=hot_rows,
    )


def default_direct(df: DataFrame, *columns: str) -> DataFrame:
    """Channels still NULL after the lookback become direct."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(DIRECT)) for c in columns})


def unpack_channel(second: Column, channel: Column, keep_hyphens: bool) -> Column:
    """Channel as the packed '<second>-<channel>' form yields it, direct when NULL."""
    return F.coalesce(cut_at_hyphen(second, channel, keep_hyphens), F.lit(DIRECT))


def blend_identities_column(
    device_channel: Column, device_second: Column, user_channel: Column, user_second: Column
) -> Column:
    """The device result only when strictly newer than the user's (NULL as 0)
    and not direct; otherwise the user result."""
    newer = device_second > F.coalesce(user_second, F.lit(0))
    return F.when(newer & (device_channel != DIRECT), device_channel).otherwise(user_channel)


def reconcile_column(vendor: Column, computed: Column) -> Column:
    """Keep the vendor channel unless uninformative; relabel safeframe traffic."""
    return (
        F.when(vendor.isin(*UNINFORMATIVE_VENDOR_CHANNELS), computed)
        .when(vendor.contains(SAFEFRAME_MARKER), computed)
        .when(computed.contains(SAFEFRAME_MARKER), F.lit(SAFEFRAME_RELABEL))
        .when(vendor.isNull(), computed)
        .otherwise(vendor)
    )


def reconcile_vendor_channel(df: DataFrame, computed: str = "session_attribution") -> DataFrame:
    return df.withColumn(
        "final_session_attribution", reconcile_column(F.col("ga_session_attr"), F.col(computed))
    )


def stamp_touches(sessions: DataFrame) -> DataFrame:
    """Pack first and last touch as '<start>-<channel>' and unpack them again."""
    start = F.col(START).cast("string")
    first_packed = F.when(F.col(FIRST).isNotNull(), F.concat(start, F.lit("-"), F.col(FIRST)))
    last_packed = F.when(F.col(LAST).isNotNull(), F.concat(start, F.lit("-"), F.col(LAST)))
    return sessions.withColumns({"first_and_date": first_packed, "last_and_date": last_packed}).withColumns(
        {
            "first_channel": F.get(F.split("first_and_date", "-"), 1),
            "last_channel": F.get(F.split("last_and_date", "-"), 1),
            "first_second": F.get(F.split("first_and_date", "-"), 0).cast("long"),
            "last_second": F.get(F.split("last_and_date", "-"), 0).cast("long"),
        }
    )


def blend(
    sessions: DataFrame,
    lookback_seconds: int = LOOKBACK_SECONDS,
    keep_hyphens: bool = False,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Device and user lookbacks, unpacked, defaulted and blended.

    Adds session_attribution (device), session_attribution_user_id,
    attribution_second, attribution_second_user and attr_w_user_id. The
    device result is checkpointed, since the user lookback reads its input
    three times.
    """
    device_credited = materialize(lookback_device(sessions, lookback_seconds, hot_rows))
    both = lookback_user(device_credited, lookback_seconds, hot_rows)
    device = unpack_channel(F.col("attribution_second"), F.col("session_attribution"), keep_hyphens)
    user = unpack_channel(F.col("attribution_second_user"), F.col("session_attribution_user_id"), keep_hyphens)
    unpacked = both.withColumns({"session_attribution": device, "session_attribution_user_id": user})
    return unpacked.withColumn(
        "attr_w_user_id",
        blend_identities_column(
            F.col("session_attribution"),
            F.col("attribution_second"),
            F.col("session_attribution_user_id"),
            F.col("attribution_second_user"),
        ),
    )
