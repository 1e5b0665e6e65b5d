"""Runnable jobs over a folder of export tables.

Each function takes a SparkSession and a folder holding the tables as
<name>.parquet (ga_events, ga_events_intraday, events_treated) and returns
the job's result as a DataFrame. Jobs that store tables write them below the
session's shared folder (spark.checkpoint.dir) in a fresh run folder and
return what they wrote, read back. Parameters default to the periods the
store's reporting uses; every job accepts its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.config import (
    DIRECT,
    LOOKBACK_SECONDS,
    WEB_PLATFORM,
    ReportConfig,
    blended_preset,
    daily_preset,
    range_preset,
)
from clickpath.operators import audits, cohorts, credit, metrics, normalize, robots, sessions, touches
from clickpath.streaming import intraday
from clickpath.streaming.sessions import SessionStore, keep_sessions
from clickpath.plans import (
    campaigns,
    daily,
    journeys,
    monitoring,
    propensity,
    reconciliation,
    reports,
    restatement,
    sequences,
)
from clickpath.runtime import materialize, new_run_dir, tune_session
from clickpath.schemas import FLAT_SUMMARY_COLUMNS
from clickpath.sources import export, flat_table

PERIOD = ("2025-12-01", "2025-12-31")


def table(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def flat_events(spark: SparkSession, root: str) -> DataFrame:
    tune_session(spark)
    return flat_table.read_flat_events(spark, table(root, "events_treated"))


def raw_daily(spark: SparkSession, root: str) -> DataFrame:
    tune_session(spark)
    return export.read_raw_events(spark, table(root, "ga_events"))


def raw_intraday(spark: SparkSession, root: str) -> DataFrame:
    tune_session(spark)
    return export.read_raw_events(spark, table(root, "ga_events_intraday"))


def raw_all(spark: SparkSession, root: str) -> DataFrame:
    tune_session(spark)
    return export.read_raw_events(spark, table(root, "ga_events"), table(root, "ga_events_intraday"))


# Scans and sinks


def read_event_shards(spark: SparkSession, root: str, start: str = "20251222", end: str = "20260104") -> DataFrame:
    paths = [table(root, "ga_events"), table(root, "ga_events_intraday")]
    return export.read_event_shards(spark, paths, start, end)


def scan_lookback(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1], pad_days=30, platform=WEB_PLATFORM):
    return flat_table.scan_lookback(flat_events(spark, root), start, end, pad_days, platform)


def filter_report_window(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1], platform=WEB_PLATFORM):
    return flat_table.filter_report_window(flat_events(spark, root), start, end, platform)


def write_flat_events(spark: SparkSession, root: str) -> DataFrame:
    target = f"{new_run_dir(spark, 'write_flat_events')}/flat"
    flat_table.write_flat_events(flat_events(spark, root), target)
    return flat_table.read_flat_events(spark, target).select(*FLAT_SUMMARY_COLUMNS)


# Normalisation of the raw export


def derive_event_time(spark: SparkSession, root: str) -> DataFrame:
    return normalize.derive_event_time(raw_daily(spark, root))


def flatten_event_structs(spark: SparkSession, root: str) -> DataFrame:
    return normalize.flatten_event_structs(raw_daily(spark, root))


def extract_event_params(spark: SparkSession, root: str) -> DataFrame:
    return normalize.extract_event_params(raw_daily(spark, root))


def classify_platform(spark: SparkSession, root: str) -> DataFrame:
    return normalize.classify_platform(raw_daily(spark, root))


def classify_device_channel(spark: SparkSession, root: str) -> DataFrame:
    return normalize.classify_device_channel(raw_daily(spark, root))


def resolve_source(spark: SparkSession, root: str) -> DataFrame:
    return normalize.resolve_source(raw_daily(spark, root))


def resolve_medium(spark: SparkSession, root: str) -> DataFrame:
    return normalize.resolve_medium(raw_daily(spark, root))


def resolve_campaign(spark: SparkSession, root: str) -> DataFrame:
    return normalize.resolve_campaign(raw_daily(spark, root))


def normalize_events(spark: SparkSession, root: str, run_date="2026-01-05") -> DataFrame:
    """Flatten yesterday's shard into a flat table and return its rows."""
    target = f"{new_run_dir(spark, 'normalize_events')}/flat"
    daily.normalize_day(spark, [table(root, "ga_events")], target, run_date)
    return flat_table.read_flat_events(spark, target).select(*FLAT_SUMMARY_COLUMNS)


def backfill_flat_events(spark: SparkSession, root: str, start="20250901", end="20260112") -> DataFrame:
    target = f"{new_run_dir(spark, 'backfill_flat_events')}/flat"
    flat_table.backfill_flat_events(spark, [table(root, "ga_events")], target, start, end)
    return flat_table.read_flat_events(spark, target).select(*FLAT_SUMMARY_COLUMNS)


def refresh_flat_events(spark: SparkSession, root: str) -> DataFrame:
    """Stored table = events_treated; every daily shard of ga_events replaces its day."""
    target = f"{new_run_dir(spark, 'refresh_flat_events')}/flat"
    flat_table.write_flat_events(flat_events(spark, root), target)
    new_rows = normalize.normalize_events(export.select_daily_shards(raw_daily(spark, root), "00000000", "99999999"))
    flat_table.refresh_flat_events(new_rows, target)
    return flat_table.read_flat_events(spark, target).select(*FLAT_SUMMARY_COLUMNS)


def merge_late_events(spark: SparkSession, root: str) -> DataFrame:
    """Stored table = events_treated; every daily shard of ga_events is merged, late rows into their own day."""
    target = f"{new_run_dir(spark, 'merge_late_events')}/flat"
    flat_table.write_flat_events(flat_events(spark, root), target)
    shards = export.select_daily_shards(raw_daily(spark, root), "00000000", "99999999")
    flat_table.merge_late_events(spark, shards, target)
    return flat_table.read_flat_events(spark, target).select(*FLAT_SUMMARY_COLUMNS)


def daily_refresh_report(spark: SparkSession, root: str, run_date="2026-01-05") -> DataFrame:
    run = new_run_dir(spark, "daily_refresh_report")
    store = f"{run}/flat"
    flat_table.write_flat_events(flat_events(spark, root), store)
    return daily.daily_refresh_report(spark, [table(root, "ga_events")], store, f"{run}/report", run_date)


def validate_raw_events(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "validate_raw_events")
    return daily.quarantine_and_flatten(spark, raw_all(spark, root), f"{run}/quarantine", f"{run}/flat")


# Touch channels


def null_sentinel_fields(spark: SparkSession, root: str) -> DataFrame:
    return touches.null_sentinel_fields(flat_events(spark, root))


def fill_not_set(spark: SparkSession, root: str) -> DataFrame:
    return touches.fill_not_set(flat_events(spark, root))


def null_sentinel_pair(spark: SparkSession, root: str) -> DataFrame:
    return touches.null_sentinel_pair(flat_events(spark, root))


def extract_utm(spark: SparkSession, root: str) -> DataFrame:
    return touches.extract_utm(flat_events(spark, root), decode=True)


def extract_utm_raw(spark: SparkSession, root: str) -> DataFrame:
    return touches.extract_utm(flat_events(spark, root), decode=False)


def compose_channels(spark: SparkSession, root: str) -> DataFrame:
    return touches.compose_channels(flat_events(spark, root))


def fallback_to_utm(spark: SparkSession, root: str) -> DataFrame:
    return touches.fallback_to_utm(flat_events(spark, root))


def event_touches(spark: SparkSession, root: str) -> DataFrame:
    return touches.event_touches(flat_events(spark, root))


# Sessions over all dates of the stored table


def device_events(spark: SparkSession, root: str, platform: str | None = WEB_PLATFORM) -> DataFrame:
    """Events with a known device (one platform or all), channels and keys."""
    rows = flat_events(spark, root).where(F.col("user_pseudo_id").isNotNull())
    if platform is not None:
        rows = rows.where(F.col("platform") == platform)
    return sessions.with_session_key(touches.with_event_channels(rows))


def backfill_session_id(spark: SparkSession, root: str) -> DataFrame:
    return device_events(spark, root).select(
        "event_timestamp", "user_pseudo_id", "event_name", "ep_ga_session_id", "next_session_id"
    )


def assign_session_key(spark: SparkSession, root: str) -> DataFrame:
    return device_events(spark, root).select(
        "event_timestamp", "user_pseudo_id", "event_name", "session_number", "session_id"
    )


def stitch_user_id(spark: SparkSession, root: str) -> DataFrame:
    columns = ("event_timestamp", "user_pseudo_id", "event_name", "user_id", "session_number", "session_id")
    keyed = materialize(device_events(spark, root, platform=None).select(*columns))
    return sessions.stitch_user_id(keyed).select(
        "event_timestamp", "user_pseudo_id", "event_name", "session_id", "session_user_id"
    )


def session_start(spark: SparkSession, root: str) -> DataFrame:
    aggregates = sessions.session_summary_aggregates()[:2]
    return sessions.session_table(device_events(spark, root), aggregates).select(
        "session_id", "user_pseudo_id", "event_date", "first_event_timestamp_seconds"
    )


def session_first_touch(spark: SparkSession, root: str) -> DataFrame:
    aggregates = [sessions.first_touch_column().alias("first_value_traffic_source")]
    return sessions.session_table(device_events(spark, root), aggregates).select(
        "session_id", "first_value_traffic_source"
    )


def session_last_touch(spark: SparkSession, root: str) -> DataFrame:
    aggregates = [sessions.last_touch_column().alias("last_attribution_event_traffic_source")]
    return sessions.session_table(device_events(spark, root), aggregates).select(
        "session_id", "last_attribution_event_traffic_source"
    )


def _collapsed(spark: SparkSession, root: str) -> DataFrame:
    return materialize(sessions.collapse_sessions(device_events(spark, root)))


def _collapsed_by_platform(spark: SparkSession, root: str) -> DataFrame:
    keyed = device_events(spark, root, platform=None)
    return materialize(sessions.collapse_sessions(keyed, by_platform=True, with_user=True))


def collapse_sessions(spark: SparkSession, root: str) -> DataFrame:
    return _collapsed(spark, root).select(*sessions.SESSION_COLUMNS)


def collapse_sessions_by_platform(spark: SparkSession, root: str) -> DataFrame:
    return _collapsed_by_platform(spark, root).select(*sessions.SESSION_COLUMNS, "platform", "user_id")


def session_id_repair_profile(spark: SparkSession, root: str) -> DataFrame:
    return audits.session_id_repair_profile(device_events(spark, root))


def session_table(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    cfg = range_preset(start, end)
    rows = reports.session_rows(reports.keyed_events(flat_events(spark, root), cfg), cfg)
    return rows.select(*sessions.SESSION_COLUMNS)


# Credit


def lookback_device(spark: SparkSession, root: str, lookback_seconds: int = LOOKBACK_SECONDS) -> DataFrame:
    return credit.lookback_device(_collapsed(spark, root), lookback_seconds).select(
        "session_id", "ga_session_attr", "session_attribution", "attribution_second"
    )


def lookback_user(spark: SparkSession, root: str, lookback_seconds: int = LOOKBACK_SECONDS) -> DataFrame:
    return credit.lookback_user(_collapsed_by_platform(spark, root), lookback_seconds).select(
        "session_id", "ga_session_attr", "platform", "session_attribution_user_id", "attribution_second_user"
    )


def default_direct(spark: SparkSession, root: str) -> DataFrame:
    credited = credit.lookback_device(_collapsed(spark, root))
    return credit.default_direct(credited, "session_attribution").select(
        "session_id", "ga_session_attr", "session_attribution"
    )


def reconcile_vendor_channel(spark: SparkSession, root: str) -> DataFrame:
    credited = credit.default_direct(credit.lookback_device(_collapsed(spark, root)), "session_attribution")
    return credit.reconcile_vendor_channel(credited).select(
        "session_id", "ga_session_attr", "session_attribution", "final_session_attribution"
    )


def stamp_touches(spark: SparkSession, root: str) -> DataFrame:
    return credit.stamp_touches(_collapsed_by_platform(spark, root)).select(
        "session_id",
        "ga_session_attr",
        "platform",
        "first_and_date",
        "last_and_date",
        "first_channel",
        "last_channel",
        "first_second",
        "last_second",
    )


def blend_identities(spark: SparkSession, root: str) -> DataFrame:
    return credit.blend(_collapsed_by_platform(spark, root)).select(
        "session_id", "ga_session_attr", "platform", "session_attribution", "session_attribution_user_id", "attr_w_user_id"
    )


def attributed_sessions_device(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    return reports.attributed_sessions(flat_events(spark, root), range_preset(start, end))


def attributed_sessions_blended(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    return reports.attributed_sessions(flat_events(spark, root), blended_preset(start, end))


def identity_disagreements(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    rows = attributed_sessions_blended(spark, root, start, end)
    return rows.where(
        (F.col("session_attribution") != F.col("session_attribution_user_id"))
        & (F.col("session_attribution_user_id") != DIRECT)
    )


def vendor_vs_computed_channels(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    return audits.vendor_vs_computed_channels(attributed_sessions_device(spark, root, start, end))


# Metrics


def _period_web_events(spark: SparkSession, root: str, start, end) -> DataFrame:
    return flat_table.filter_report_window(flat_events(spark, root), start, end, WEB_PLATFORM)


def count_purchase_events(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    return metrics.count_purchase_events(_period_web_events(spark, root, start, end))


def count_distinct_transactions(spark: SparkSession, root: str, day="2025-12-28") -> DataFrame:
    return metrics.count_distinct_transactions(_period_web_events(spark, root, day, day))


def session_metrics(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    return metrics.session_metrics(_period_web_events(spark, root, start, end))


def join_session_metrics(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    cfg = range_preset(start, end)
    return reports.joined_sessions(flat_events(spark, root), cfg).select(
        "event_date",
        "session_id",
        "user_pseudo_id",
        "ga_session_attr",
        "session_attribution",
        "final_session_attribution",
        "purchases",
        "total_revenue",
        "shipping",
    )


def channel_report(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    return metrics.channel_report(join_session_metrics(spark, root, start, end))


def unjoined_session_metrics(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    cfg = range_preset(start, end)
    return reports.unjoined_session_metrics(flat_events(spark, root), cfg)


def transaction_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return audits.transaction_duplicates(flat_events(spark, root))


# Reports


def _report(spark: SparkSession, root: str, cfg: ReportConfig) -> DataFrame:
    return reports.attribution_report(flat_events(spark, root), cfg)


def daily_device_report(spark: SparkSession, root: str, run_date="2025-12-29") -> DataFrame:
    return _report(spark, root, daily_preset(run_date))


def range_device_report(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    return _report(spark, root, range_preset(start, end))


def range_device_report_long(spark: SparkSession, root: str, start="2025-06-01", end="2025-12-28") -> DataFrame:
    return _report(spark, root, range_preset(start, end).with_(pad_days=90))


def range_device_report_short_lookback(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    return _report(spark, root, range_preset(start, end).with_(lookback_seconds=259_200))


def range_report_undecoded_utm(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    return _report(spark, root, range_preset(start, end).with_(decode_utm=False))


def range_report_with_shipping(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    cfg = range_preset(start, end).with_(revenue_includes_shipping=True, shipping_on_all_events=True)
    return _report(spark, root, cfg)


def range_report_one_row_per_session(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    return _report(spark, root, range_preset(start, end).with_(one_row_per_session=True))


def range_report_repaired_keys(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    return _report(spark, root, range_preset(start, end).with_(repaired_metric_key=True))


def blended_report(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    return _report(spark, root, blended_preset(start, end))


def blended_report_all_platforms(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    cfg = blended_preset(start, end).with_(output_platform=None, split_by_platform=True)
    return _report(spark, root, cfg)


def blended_report_keep_hyphens(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    return _report(spark, root, blended_preset(start, end).with_(keep_hyphens=True))


def blended_report_web_history(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    cfg = blended_preset(start, end).with_(history_platform=WEB_PLATFORM, metrics_platform=WEB_PLATFORM)
    return _report(spark, root, cfg)


def device_channel_report(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    """The range report split by the session's device channel."""
    return _report(spark, root, range_preset(start, end).with_(device_channel_dim=True))


def attribution_lag_profile(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    return reports.attribution_lag_profile(flat_events(spark, root), range_preset(start, end))


def approx_channel_report(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    cfg = range_preset(start, end)
    return audits.approx_report(reports.joined_sessions(flat_events(spark, root), cfg))


def daily_device_report_backfill(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    target = f"{new_run_dir(spark, 'daily_device_report_backfill')}/report"
    return daily.backfill_daily_reports(spark, flat_events(spark, root), target, start, end)


# Audits of the raw export and the stored table


def event_param_key_inventory(spark: SparkSession, root: str) -> DataFrame:
    return audits.event_param_key_inventory(raw_daily(spark, root))


def raw_export_profile(spark: SparkSession, root: str) -> DataFrame:
    return audits.raw_export_profile(raw_all(spark, root))


def late_event_profile(spark: SparkSession, root: str) -> DataFrame:
    return audits.late_event_profile(raw_all(spark, root))


def intraday_daily_overlap(spark: SparkSession, root: str) -> DataFrame:
    return audits.intraday_daily_overlap(raw_intraday(spark, root), raw_daily(spark, root))


def approx_daily_devices(spark: SparkSession, root: str) -> DataFrame:
    return audits.approx_daily_devices(flat_events(spark, root))


def device_user_components(spark: SparkSession, root: str) -> DataFrame:
    from clickpath.operators.identity import device_user_components as components

    return components(flat_events(spark, root))


# Journeys, campaigns and reconciliation


def conversion_paths(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    return journeys.conversion_paths(flat_events(spark, root), range_preset(start, end))


def multi_touch_credit(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    return journeys.multi_touch_credit(flat_events(spark, root), range_preset(start, end))


def data_driven_credit(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    return journeys.data_driven_credit(flat_events(spark, root), range_preset(start, end))


def purchase_funnel(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    return journeys.purchase_funnel(flat_events(spark, root), range_preset(start, end))


def campaign_report(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    return campaigns.campaign_report(flat_events(spark, root), range_preset(start, end))


def acquisition_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.acquisition_cohorts(flat_events(spark, root))


def time_to_purchase(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.time_to_purchase(flat_events(spark, root))


def frequent_touch_sequences(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    return sequences.frequent_touch_sequences(flat_events(spark, root), range_preset(start, end))


def purchase_propensity(spark: SparkSession, root: str, today="2025-12-17") -> DataFrame:
    """Scores as of today; how well they did in the two weeks after is stored beside them, in quality."""
    flat, run = flat_events(spark, root), new_run_dir(spark, "purchase_propensity")
    propensity.purchase_propensity(flat, today).write.parquet(f"{run}/scores")
    scores = spark.read.parquet(f"{run}/scores")
    propensity.ranking_quality(scores, propensity.buyers(flat, today)).write.parquet(f"{run}/quality")
    return scores


def robot_devices(spark: SparkSession, root: str) -> DataFrame:
    return robots.robot_devices(flat_events(spark, root))


def channel_alarms(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    return monitoring.channel_alarms(flat_events(spark, root), range_preset("2025-10-01", end), start, end)


def channel_reach(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    target = f"{new_run_dir(spark, 'channel_reach')}/devices"
    monitoring.store_reach(flat_events(spark, root), range_preset("2025-11-01", end), target)
    return monitoring.channel_reach(monitoring.read_reach(spark, target), start, end)


def revenue_reconciliation(spark: SparkSession, root: str, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    return reconciliation.revenue_reconciliation(flat_events(spark, root), range_preset(start, end))


def report_restatement(spark: SparkSession, root: str, start="2025-12-22", end="2025-12-31") -> DataFrame:
    """What the daily shards of ga_events change in reports made from events_treated."""
    shards = export.select_daily_shards(raw_daily(spark, root), "00000000", "99999999")
    return reconciliation.report_restatement(flat_events(spark, root), normalize.normalize_events(shards), start, end)


def restated_daily_reports(spark: SparkSession, root: str, start="2025-12-18", end="2025-12-31") -> DataFrame:
    """Daily reports published from events_treated, brought up to date with the daily shards of ga_events."""
    run = new_run_dir(spark, "restated_daily_reports")
    flat, report = f"{run}/flat", f"{run}/report"
    flat_table.write_flat_events(flat_events(spark, root), flat)
    daily.backfill_daily_reports(spark, flat_table.read_flat_events(spark, flat), report, start, end)
    shards = export.select_daily_shards(raw_daily(spark, root), "00000000", "99999999")
    restatement.refresh_and_restate(spark, normalize.normalize_events(shards), flat, report, start, end)
    return daily.read_report(spark, report)


# Streaming over the intraday export


def _intraday_stream(spark: SparkSession, root: str) -> DataFrame:
    tune_session(spark)
    # Spark streams a single file only if its path is a glob; this one matches a file and a folder of that name
    return intraday.read_intraday_stream(spark, f"{root.rstrip('/')}/ga_events_intraday.parque[t]")


def stream_normalize_intraday(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream_normalize_intraday")
    intraday.normalize_intraday(_intraday_stream(spark, root), f"{run}/flat", f"{run}/checkpoint")
    return flat_table.read_flat_events(spark, f"{run}/flat").select(*FLAT_SUMMARY_COLUMNS)


def stream_dedupe_intraday(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream_dedupe_intraday")
    stream = _intraday_stream(spark, root)
    intraday.dedupe_intraday(stream, f"{run}/distinct", f"{run}/checkpoint")
    return flat_table.read_stored(spark, f"{run}/distinct", stream.schema).select(*stream.columns)


def stream_intraday_totals(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream_intraday_totals")
    intraday.intraday_totals(_intraday_stream(spark, root), f"{run}/totals", f"{run}/checkpoint")
    return intraday.intraday_totals_table(spark, f"{run}/totals")


def stream_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of events_treated, kept current while the intraday export arrives."""
    run = new_run_dir(spark, "stream_sessions")
    store = SessionStore(spark, f"{run}/store")
    store.start(flat_events(spark, root))
    keep_sessions(_intraday_stream(spark, root), store, f"{run}/checkpoint")
    return store.sessions()


def stream_session_attribution(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream_session_attribution")
    intraday.session_attribution_stream(
        _intraday_stream(spark, root), lambda: flat_events(spark, root), f"{run}/flat", f"{run}/report", f"{run}/checkpoint"
    )
    return daily.read_report(spark, f"{run}/report")
