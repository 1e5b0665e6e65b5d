"""Attribution reports: one pipeline, configured by a ReportConfig preset.

history → event channels → session keys → session rows → lookback credit
→ direct default → (blend) → reconcile with the vendor channel; metrics per
session over the report period; inner join on the session key; report per
day and channel.

Shuffles, in order: events by (device, day, time slice) for the id repair;
events by session key, combined map-side, for the session rows; session rows
by (identity, start slice) for each lookback; session metrics and session
rows by session_id for the join; the report groups. Every key is either
sliced in time or pre-aggregated, so a hot device or session does not land
its raw rows in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.config import ReportConfig, as_date, blended_preset, daily_preset, range_preset
from clickpath.operators.credit import (
    blend,
    default_direct,
    lookback_device,
    reconcile_column,
)
from clickpath.operators.metrics import channel_report, join_session_metrics, session_metrics
from clickpath.operators.scans import with_key_summary
from clickpath.operators.sessions import collapse_sessions, merge_session_days, session_days, with_session_key
from clickpath.operators.touches import with_event_channels
from clickpath.runtime import materialize
from clickpath.sources.flat_table import scan_lookback

DEVICE_SESSION_COLUMNS = (
    "session_id",
    "ga_session_attr",
    "event_date",
    "user_pseudo_id",
    "session_attribution",
    "final_session_attribution",
)
BLENDED_SESSION_COLUMNS = (
    "session_id",
    "ga_session_attr",
    "platform",
    "event_date",
    "user_id",
    "session_attribution",
    "session_attribution_user_id",
    "attr_w_user_id",
    "final_session_attribution",
)


def history_events(flat: DataFrame, cfg: ReportConfig, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows the sessions are built from: the padded period, known devices."""
    if cfg.device_channel_dim:
        extra = (*extra, "canal_dispositivo")
    rows = scan_lookback(flat, cfg.start, cfg.end, cfg.pad_days, cfg.history_platform, extra=extra)
    return rows.where(F.col("user_pseudo_id").isNotNull())


def keyed_events(flat: DataFrame, cfg: ReportConfig, extra: tuple[str, ...] = ()) -> DataFrame:
    """History events with their touch channel, vendor channel and session key;
    extra names further flat columns to carry."""
    events = with_event_channels(history_events(flat, cfg, extra), cfg.channel_mode, cfg.decode_utm)
    return with_session_key(events, cfg.tolerance_seconds, hot_rows=cfg.hot_key_rows)


def session_rows(keyed: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Session rows of the history, checkpointed: both lookback branches and
    the period filter read them."""
    blended = cfg.identity == "blended"
    sessions = collapse_sessions(
        keyed,
        by_platform=blended,
        one_row_per_session=cfg.one_row_per_session,
        with_user=blended,
        with_device_channel=cfg.device_channel_dim,
    )
    return materialize(sessions)


def attribute_sessions(sessions: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Credit every session row and reconcile with the vendor channel."""
    if cfg.identity == "blended":
        credited = blend(sessions, cfg.lookback_seconds, cfg.keep_hyphens, cfg.hot_key_rows)
        computed = F.col("attr_w_user_id")
    else:
        credited = default_direct(
            lookback_device(sessions, cfg.lookback_seconds, cfg.hot_key_rows), "session_attribution"
        )
        computed = F.col("session_attribution")
    return credited.withColumn(
        "final_session_attribution", reconcile_column(F.col("ga_session_attr"), computed)
    )


def in_period(df: DataFrame, cfg: ReportConfig) -> DataFrame:
    return df.where(F.col("event_date").between(F.lit(cfg.start), F.lit(cfg.end)))


def attributed_sessions(flat: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Attributed session rows dated in the period (padding sessions only donate)."""
    sessions = attribute_sessions(session_rows(keyed_events(flat, cfg), cfg), cfg)
    columns = BLENDED_SESSION_COLUMNS if cfg.identity == "blended" else DEVICE_SESSION_COLUMNS
    return in_period(sessions, cfg).select(*columns)


def period_metrics(flat: DataFrame, cfg: ReportConfig, keyed: DataFrame | None = None) -> DataFrame:
    """Session metrics over the period's events, by stored or repaired key."""
    options = dict(
        purchase_mode=cfg.purchase_mode,
        revenue_includes_shipping=cfg.revenue_includes_shipping,
        shipping_on_all_events=cfg.shipping_on_all_events,
    )
    if cfg.repaired_metric_key:
        events = in_period(keyed, cfg)
        if cfg.metrics_platform is not None:
            events = events.where(F.col("platform") == cfg.metrics_platform)
        return session_metrics(events, key=("user_pseudo_id", "session_number"), **options)
    events = in_period(flat, cfg)
    if cfg.metrics_platform is not None:
        events = events.where(F.col("platform") == cfg.metrics_platform)
    return session_metrics(events, **options)


def joined_sessions(flat: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Metrics rows joined to the attributed session rows of the period."""
    keyed = keyed_events(flat, cfg)
    sessions = in_period(attribute_sessions(session_rows(keyed, cfg), cfg), cfg)
    joined = join_session_metrics(period_metrics(flat, cfg, keyed), sessions)
    if cfg.output_platform is not None:
        joined = joined.where(F.col("platform") == cfg.output_platform)
    return joined


def attribution_report(flat: DataFrame, cfg: ReportConfig) -> DataFrame:
    """The report of a preset: per day and final channel (and more dims)."""
    extra = []
    if cfg.session_attribution_dim:
        extra.append("session_attribution")
    if cfg.split_by_platform:
        extra.append("platform")
    if cfg.device_channel_dim:
        extra.append("canal_dispositivo")
    return channel_report(joined_sessions(flat, cfg), extra=extra)


def daily_device_report(flat: DataFrame, run_date) -> DataFrame:
    """Yesterday's web report with device identity and distinct orders."""
    return attribution_report(flat, daily_preset(run_date))


def range_device_report(flat: DataFrame, start, end, **options) -> DataFrame:
    """Web report over a period, device identity, UTM fallback."""
    return attribution_report(flat, range_preset(start, end).with_(**options))


def blended_report(flat: DataFrame, start, end, **options) -> DataFrame:
    """Web report where credit may cross a logged-in user's devices."""
    return attribution_report(flat, blended_preset(start, end).with_(**options))


def unjoined_session_metrics(flat: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Metrics of the period whose session is not dated in the period."""
    keyed = keyed_events(flat, cfg)
    sessions = session_rows(keyed, cfg)
    dated = sessions.select("session_id", F.col("event_date").alias("session_date")).distinct()
    attributed = in_period(sessions, cfg).select("session_id")
    period = period_metrics(flat, cfg)
    unjoined = period.join(attributed, "session_id", "left_anti")
    return unjoined.join(dated, "session_id", "left").select(
        "session_id", "user_pseudo_id", "session_date", "purchases", "total_revenue", "shipping"
    )


def daily_device_reports(flat: DataFrame, start, end) -> DataFrame:
    """The daily device report of every day R in [start, end] in one job,
    each day computed from its own history [R - 30, R] exactly as a separate
    daily run would.

    Session ids are repaired once (the repair only looks within a device's
    day, so it does not depend on the report day). Events are reduced to one
    row per session and event date. Only these rows are repeated for the
    report days whose history holds them, with the device id scoped by that day,
    so that sessions, lookbacks and the metrics join never mix report days. As
    only sessions dated on the report day count, and credit stays within a device,
    a device's rows are repeated just for the days on which it has events
    (at most pad_days + 1 times). The scoped device id only exists
    inside the job: the report carries no ids, and per-day distinct counts
    are unchanged by a prefix shared within the day.
    """
    first, last = as_date(start), as_date(end)
    cfg = daily_preset(first + dt.timedelta(days=1)).with_(start=first, end=last)
    parts = materialize(session_days(keyed_events(flat, cfg)))
    scoped = repeat_for_active_days(parts, cfg).withColumn("user_pseudo_id", _scoped_device("_day"))
    sessions = materialize(merge_session_days(scoped, scope=("_day",)))
    credited = attribute_sessions(sessions, cfg)
    dated = credited.where(F.col("event_date") == F.col("_day")).drop("_day")
    events = in_period(flat, cfg).where(F.col("platform") == cfg.metrics_platform)
    events = events.withColumn("user_pseudo_id", _scoped_device("event_date"))
    joined = join_session_metrics(session_metrics(events, purchase_mode=cfg.purchase_mode), dated)
    return channel_report(joined)


def repeat_for_active_days(parts: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Rows of session_days, once for each report day (_day) on which their device has
    events and whose history holds them. Reads parts three times."""
    date = F.col("event_date")
    active = F.collect_set(F.when(date.between(F.lit(cfg.start), F.lit(cfg.end)), date)).alias("_active")
    rows = with_key_summary(parts, ["user_pseudo_id"], [active], "session_number", cfg.hot_key_rows)
    reached = F.filter("_active", lambda day: day.between(date, F.date_add(date, cfg.pad_days)))
    return rows.select(*parts.columns, F.explode(reached).alias("_day"))


def _scoped_device(day: str):
    return F.concat(F.col(day).cast("string"), F.lit("#"), F.col("user_pseudo_id"))


LAG_BANDS = (("under_1h", 3_600), ("1h_1d", 86_400), ("1d_7d", 604_800))


def attribution_lag_profile(flat: DataFrame, cfg: ReportConfig) -> DataFrame:
    """How sessions dated in the period got their channel, per day.

    credit: 'own_touch' (the session's first event is tagged), 'inherited'
    (last touch of an earlier session within the lookback) or 'direct'
    (nothing to inherit). For inherited credit, lag_band is the time from
    the donor session's start to this session's start; NULL otherwise.
    Counts distinct sessions and devices, so a session with several vendor
    channels counts once.
    """
    sessions = session_rows(keyed_events(flat, cfg), cfg)
    credited = in_period(lookback_device(sessions, cfg.lookback_seconds, cfg.hot_key_rows), cfg)
    own = F.col("first_value_traffic_source").isNotNull()
    credit = F.when(own, "own_touch").when(F.col("session_attribution").isNotNull(), "inherited").otherwise("direct")
    lag = F.col("first_event_timestamp_seconds") - F.col("attribution_second")
    band = None
    for name, limit in LAG_BANDS:
        band = F.when(lag < limit, name) if band is None else band.when(lag < limit, name)
    band = band.otherwise("7d_plus")
    profiled = credited.withColumns(
        {"credit": credit, "lag_band": F.when(~own & F.col("attribution_second").isNotNull(), band)}
    )
    return profiled.groupBy("event_date", "credit", "lag_band").agg(
        F.count_distinct("session_id").alias("sessions"), F.count_distinct("user_pseudo_id").alias("devices")
    )


def report_days(start, end) -> list[dt.date]:
    first, last = as_date(start), as_date(end)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
