"""Session rebuilding: id repair, session keys and session rows.

The export's session id is the epoch second of the session start. Events
that lost it borrow the next id of the same device and day (when close
enough ahead) or fall back to their own second. This is id repair, not
gap-based sessionisation.

Session rows come from one aggregation per session key. Every aggregate is a
min or max over a struct that carries the tie-break order, so results do not
depend on input order, and all of them combine map-side before the shuffle:
a long bot session never reaches one reducer as raw events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.config import EVENT_SCAN_BUCKET_MICROS, HOT_KEY_ROWS, SESSION_ID_TOLERANCE_SECONDS
from clickpath.functions import epoch_seconds
from clickpath.operators.scans import min_at_or_after, with_key_summary
from clickpath.runtime import materialize

DEVICE = "user_pseudo_id"
NUMBER = "session_number"
SESSION_KEY = (DEVICE, NUMBER)

SESSION_COLUMNS = (
    "event_date",
    "user_pseudo_id",
    "session_id",
    "first_event_timestamp_seconds",
    "first_value_traffic_source",
    "last_attribution_event_traffic_source",
    "ga_session_attr",
)


def with_next_session_id(
    events: DataFrame, bucket_micros: int = EVENT_SCAN_BUCKET_MICROS, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """next_session_id: the own id, else the id of the event with the smallest
    (event_timestamp, id) among id-holding events of the same device and
    event_date at or after this one (ties included); NULL when none.

    Events with an id bypass the scan. The moments of the device-days that have
    events without one are stored once, as narrow rows; the scan reads only these,
    and its answers are joined back by device, day and moment."""
    own = F.col("ep_ga_session_id")
    device_day = [DEVICE, "event_date"]
    lacking = events.where(own.isNull())
    moments = events.select(*device_day, "event_timestamp", own)
    moments = materialize(moments.join(lacking.select(*device_day).distinct(), device_day, "left_semi").distinct())
    candidate = F.when(own.isNotNull(), F.struct(F.col("event_timestamp").alias("ts"), own.alias("id")))
    scanned = min_at_or_after(moments, device_day, "event_timestamp", candidate, "_next", bucket_micros, hot_rows)
    found = scanned.where(own.isNull()).select(*device_day, "event_timestamp", F.col("_next")["id"].alias("next_session_id"))
    repaired = lacking.join(found, [*device_day, "event_timestamp"], "left")
    return events.where(own.isNotNull()).withColumn("next_session_id", own).unionByName(repaired)


def session_number_column(tolerance_seconds: int = SESSION_ID_TOLERANCE_SECONDS) -> Column:
    """The own id; else the next id when at most tolerance ahead (a negative
    gap passes); else the event's own second."""
    own = F.col("ep_ga_session_id")
    nxt = F.col("next_session_id")
    second = F.col("event_timestamp_seconds")
    return F.coalesce(own, F.when(nxt - second <= tolerance_seconds, nxt), second)


def session_id_column(device: Column, number: Column) -> Column:
    """The device id followed directly by the digits of the session number."""
    return F.concat(device, number.cast("string"))


def with_session_key(
    events: DataFrame,
    tolerance_seconds: int = SESSION_ID_TOLERANCE_SECONDS,
    bucket_micros: int = EVENT_SCAN_BUCKET_MICROS,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Adds next_session_id, session_number and session_id to device events."""
    if "event_timestamp_seconds" not in events.columns:
        events = events.withColumn("event_timestamp_seconds", epoch_seconds(F.col("event_timestamp")))
    keyed = with_next_session_id(events, bucket_micros, hot_rows).withColumn(
        NUMBER, session_number_column(tolerance_seconds)
    )
    return keyed.withColumn("session_id", session_id_column(F.col(DEVICE), F.col(NUMBER)))


def _first_by_time(value: Column) -> Column:
    """Value of the earliest event among those where it is non-NULL."""
    return F.min(F.when(value.isNotNull(), F.struct(F.col("event_timestamp").alias("t"), value.alias("v"))))["v"]


def first_touch_column() -> Column:
    """Channel of the first event, NULL included; a tagged event wins a tie."""
    ch = F.col("manual_traffic_source")
    return F.min(F.struct(F.col("event_timestamp").alias("t"), ch.isNull().alias("n"), ch.alias("v")))["v"]


def last_touch_column() -> Column:
    """Channel of the last event with a channel."""
    ch = F.col("manual_traffic_source")
    return F.max(F.when(ch.isNotNull(), F.struct(F.col("event_timestamp").alias("t"), ch.alias("v"))))["v"]


def session_summary_aggregates() -> list[Column]:
    return [
        _first_by_time(F.col("event_date")).alias("event_date"),
        F.min("event_timestamp_seconds").alias("first_event_timestamp_seconds"),
        first_touch_column().alias("first_value_traffic_source"),
        last_touch_column().alias("last_attribution_event_traffic_source"),
    ]


def _with_session_id(df: DataFrame) -> DataFrame:
    return df.withColumn("session_id", session_id_column(F.col(DEVICE), F.col(NUMBER)))


def collapse_sessions(
    keyed: DataFrame,
    by_platform: bool = False,
    one_row_per_session: bool = False,
    with_user: bool = False,
    with_device_channel: bool = False,
) -> DataFrame:
    """One row per session key and distinct vendor channel (NULL is a value).

    by_platform splits further by platform; with_user adds the session's
    first logged-in user and with_device_channel the device channel
    (canal_dispositivo) of its earliest event that has one.
    one_row_per_session keeps only the vendor channel of the earliest event
    that has one.
    """
    aggregates = session_summary_aggregates()
    vendor = F.col("ga_session_attr")
    if one_row_per_session:
        aggregates.append(_first_by_time(vendor).alias("ga_session_attr"))
        if by_platform:
            aggregates.append(_first_by_time(F.col("platform")).alias("platform"))
    else:
        fields = [vendor.alias("ga_session_attr")]
        if by_platform:
            fields.append(F.col("platform").alias("platform"))
        aggregates.append(F.collect_set(F.struct(*fields)).alias("_variants"))
    if with_user:
        aggregates.append(_first_by_time(F.col("user_id")).alias("user_id"))
    if with_device_channel:
        aggregates.append(_first_by_time(F.col("canal_dispositivo")).alias("canal_dispositivo"))
    sessions = keyed.groupBy(*SESSION_KEY).agg(*aggregates)
    if not one_row_per_session:
        sessions = sessions.select("*", F.explode("_variants").alias("_variant")).select(
            "*", "_variant.*"
        ).drop("_variants", "_variant")
    columns = list(SESSION_COLUMNS)
    if by_platform:
        columns.append("platform")
    if with_user:
        columns.append("user_id")
    if with_device_channel:
        columns.append("canal_dispositivo")
    return _with_session_id(sessions).select(*columns, NUMBER)


def session_days(keyed: DataFrame) -> DataFrame:
    """One mergeable row per session key, event date and vendor channel.

    Each column keeps the order it was chosen by, so merge_session_days gets
    the rows of collapse_sessions from any choice of days."""
    channel = F.col("manual_traffic_source")
    moment = F.col("event_timestamp").alias("t")
    return keyed.groupBy(*SESSION_KEY, "event_date", "ga_session_attr").agg(
        F.min("event_timestamp").alias("_opened"),
        F.min("event_timestamp_seconds").alias("_second"),
        F.min(F.struct(moment, channel.isNull().alias("n"), channel.alias("v"))).alias("_first"),
        F.max(F.when(channel.isNotNull(), F.struct(moment, channel.alias("v")))).alias("_last"),
    )


def merge_session_days(days: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Session rows, one per distinct vendor channel, from rows of session_days.

    scope columns are extra grouping keys carried to the output."""
    sessions = days.groupBy(*scope, *SESSION_KEY).agg(
        F.min(F.struct("_opened", "event_date"))["event_date"].alias("event_date"),
        F.min("_second").alias("first_event_timestamp_seconds"),
        F.min("_first")["v"].alias("first_value_traffic_source"),
        F.max("_last")["v"].alias("last_attribution_event_traffic_source"),
        F.collect_set(F.struct("ga_session_attr")).alias("_variants"),
    )
    variants = sessions.select("*", F.inline("_variants"))
    return _with_session_id(variants).select(*SESSION_COLUMNS, NUMBER, *scope)


def session_table(keyed: DataFrame, aggregates: list[Column]) -> DataFrame:
    """One row per session key with the given aggregates."""
    return _with_session_id(keyed.groupBy(*SESSION_KEY).agg(*aggregates))


def stitch_user_id(keyed: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Every event gets its session's first logged-in user id; reads keyed three times.

    A session of more than hot_rows events is spread over several tasks."""
    user = _first_by_time(F.col("user_id")).alias("session_user_id")
    return with_key_summary(keyed, SESSION_KEY, [user], "event_timestamp", hot_rows)
