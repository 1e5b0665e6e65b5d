"""Relations between jobs that hold on any data, checked on the shipped tables."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import diff, spark_rows
from pyspark.sql import functions as F

from clickpath.config import blended_preset, range_preset
from clickpath.operators.metrics import session_metrics
from clickpath.operators.normalize import normalize_events
from clickpath.plans import catalog, reports
from clickpath.sources.flat_table import read_flat_events


@pytest.fixture(scope="module")
def root(data_root):
    folder = data_root / "sf0.01"
    if not folder.exists():
        pytest.skip(f"{folder} is missing")
    return str(folder)


def _close(exact: int, approx: int, share: float, floor: int, small: int) -> bool:
    return abs(exact - approx) <= (floor if exact < small else share * exact)


def test_approximate_report_is_within_tolerance(spark, root):
    exact = {(r[0], r[1], r[7]): r for r in catalog.range_device_report(spark, root).collect()}
    approx = {(r[0], r[1], r[7]): r for r in catalog.approx_channel_report(spark, root).collect()}
    assert exact.keys() == approx.keys()
    for key, row in exact.items():
        other = approx[key]
        for field in ("total_revenue", "shipping", "purchases"):
            a, b = row[field], other[field]
            assert (a is None and b is None) or a == pytest.approx(b)
        assert _close(row.sessions, other.sessions, 0.05, 2, 40)
        assert _close(row.users, other.users, 0.05, 2, 40)


def test_approximate_daily_devices_within_tolerance(spark, root):
    flat = catalog.flat_events(spark, root)
    exact = {
        (r.event_date, r.platform): r
        for r in flat.groupBy("event_date", "platform").agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("user_pseudo_id").alias("devices"),
            F.count_distinct("user_id").alias("users"),
        ).collect()
    }
    approx = {(r.event_date, r.platform): r for r in catalog.approx_daily_devices(spark, root).collect()}
    assert exact.keys() == approx.keys()
    for key, row in exact.items():
        assert row.events == approx[key].events
        assert _close(row.devices, approx[key].devices, 0.03, 2, 60)
        assert _close(row.users, approx[key].users, 0.03, 2, 60)


def test_all_platform_blended_report_restricted_to_web_is_the_blended_report(spark, root):
    split = catalog.blended_report_all_platforms(spark, root).where(F.col("platform") == "WEB").drop("platform")
    only_a, only_b = diff(spark_rows(split)[1], spark_rows(catalog.blended_report(spark, root))[1])
    assert not only_a and not only_b


def test_one_row_per_session_counts_money_once(spark, root):
    flat = catalog.flat_events(spark, root)
    cfg = range_preset("2025-12-01", "2025-12-31").with_(one_row_per_session=True)
    report_total = reports.attribution_report(flat, cfg).agg(F.sum("total_revenue")).first()[0]
    in_period = F.col("event_date").between("2025-12-01", "2025-12-31")
    dated = reports.session_rows(reports.keyed_events(flat, cfg), cfg).where(in_period).select("session_id").distinct()
    metrics = session_metrics(flat.where(in_period & (F.col("platform") == "WEB")))
    expected = metrics.join(dated, "session_id", "left_semi").agg(F.sum("total_revenue")).first()[0]
    assert expected > 0
    assert report_total == pytest.approx(expected)


def test_blended_equals_device_report_without_users_hyphens_or_apps(spark, root):
    flat = catalog.flat_events(spark, root).where(F.col("platform") == "WEB").withColumn(
        "user_id", F.lit(None).cast("string")
    )
    for column in ("treated_manual_source", "treated_manual_medium", "ep_page_location"):
        flat = flat.withColumn(column, F.regexp_replace(column, "-", "_"))
    device = reports.attribution_report(flat, range_preset("2025-12-01", "2025-12-31"))
    blended = reports.attribution_report(flat, blended_preset("2025-12-01", "2025-12-31"))
    only_a, only_b = diff(spark_rows(device)[1], spark_rows(blended)[1])
    assert not only_a and not only_b


def test_report_backfill_is_the_daily_report_of_each_day(spark, root):
    backfilled = catalog.daily_device_report_backfill(spark, root, "2025-12-20", "2025-12-22")
    expected = None
    for day in ("2025-12-20", "2025-12-21", "2025-12-22"):
        run = dt.date.fromisoformat(day) + dt.timedelta(days=1)
        one = catalog.daily_device_report(spark, root, run_date=run.isoformat())
        expected = one if expected is None else expected.unionByName(one)
    only_a, only_b = diff(spark_rows(backfilled)[1], spark_rows(expected)[1])
    assert not only_a and not only_b


def test_streamed_report_is_the_daily_report_over_history_and_intraday(spark, root):
    streamed = catalog.stream_session_attribution(spark, root)
    intraday = normalize_events(catalog.raw_intraday(spark, root))
    flat = read_flat_events(spark, f"{root}/events_treated.parquet").unionByName(intraday)
    days = sorted(r[0] for r in intraday.select("event_date").distinct().collect())
    expected = None
    for day in reports.report_days(days[0], days[-1]):
        one = reports.daily_device_report(flat, day + dt.timedelta(days=1))
        expected = one if expected is None else expected.unionByName(one)
    only_a, only_b = diff(spark_rows(streamed)[1], spark_rows(expected)[1])
    assert not only_a and not only_b


def test_device_channel_split_adds_up_to_the_range_report(spark, root):
    keys = ["event_date", "final_session_attribution", "session_attribution"]
    split = catalog.device_channel_report(spark, root).groupBy(*keys).agg(
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("shipping").alias("shipping"),
        F.sum("sessions").alias("sessions"),
        F.sum("purchases").alias("purchases"),
    )
    whole = catalog.range_device_report(spark, root).select(*keys, "total_revenue", "shipping", "sessions", "purchases")
    only_a, only_b = diff(spark_rows(split.select(*whole.columns))[1], spark_rows(whole)[1])
    assert not only_a and not only_b


def test_reports_are_unchanged_when_every_busy_key_gets_narrow_slices(spark, root):
    flat = catalog.flat_events(spark, root)
    for preset in (range_preset, blended_preset):
        cfg = preset("2025-12-01", "2025-12-31")
        narrow = reports.attribution_report(flat, cfg.with_(hot_key_rows=5))
        only_a, only_b = diff(spark_rows(narrow)[1], spark_rows(reports.attribution_report(flat, cfg))[1])
        assert not only_a and not only_b
