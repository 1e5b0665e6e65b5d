"""Published reports after a redelivery: only days that it reaches are redone, and all are right."""

import datetime as dt

import pytest
from compare import diff, spark_rows
from pyspark.sql import functions as F
from rows import flat_event, flat_frame

from clickpath.config import daily_preset
from clickpath.operators.sessions import session_days
from clickpath.plans import catalog, daily, reports, restatement
from clickpath.sources.flat_table import read_flat_events, write_flat_events


def visit(device, day, source=None, **fields):
    moment = f"{day}T12:00:00"
    second = int(dt.datetime.fromisoformat(moment + "+00:00").timestamp())
    return flat_event(event_time=moment, user_pseudo_id=device, ep_ga_session_id=second,
                      treated_manual_source=source, treated_manual_medium=source and "cpc", **fields)


def same(a, b):
    return not any(diff(spark_rows(a)[1], spark_rows(b)[1]))


def test_only_days_that_a_change_reaches_are_redone(spark, scratch):
    flat, report, period = str(scratch / "flat"), str(scratch / "report"), ("2025-12-01", "2025-12-31")
    # made-up visits: device "a" changes on the 1st, "b" doesn't, "c" loses its only visit, no device on the 20th
    stored = [visit("a", "2025-11-30", "mail"), visit("a", "2025-12-03"), visit("a", "2025-12-31"), visit("b", "2025-11-30"),
              visit("b", "2025-12-10"), visit("c", "2025-12-20"), visit("b", "2025-12-20"), visit(None, "2025-12-22")]
    again = [visit("a", "2025-11-30", "ads"), visit("b", "2025-11-30"), visit("b", "2025-12-20"), visit(None, "2025-12-22", "ads")]
    write_flat_events(flat_frame(spark, stored), flat)
    daily.backfill_daily_reports(spark, read_flat_events(spark, flat), report, *period)
    redone = restatement.refresh_and_restate(spark, flat_frame(spark, again), flat, report, *period)
    # the 31st is more than 30 days after the change
    assert redone == [dt.date(2025, 12, 3), dt.date(2025, 12, 20)]
    whole = daily.backfill_daily_reports(spark, read_flat_events(spark, flat), str(scratch / "whole"), *period)
    assert same(daily.read_report(spark, report), whole)
    credited = {(r.event_date.day, r.final_session_attribution) for r in whole.collect()}
    assert any(day == 3 and "ads" in channel for day, channel in credited)
    assert restatement.refresh_and_restate(spark, flat_frame(spark, again), flat, report, *period) == []


@pytest.mark.parametrize("hot_rows", [1, 100])
def test_history_is_repeated_only_for_days_with_events_of_the_device(spark, hot_rows):
    # made-up visits: "a" comes on three days of the period, "b" only before it
    visits = [visit("a", "2025-11-30"), visit("a", "2025-12-01"), visit("a", "2025-12-20"), visit("a", "2025-12-31"),
              visit("b", "2025-11-30")]
    cfg = daily_preset("2025-12-02").with_(end=dt.date(2025, 12, 31), hot_key_rows=hot_rows)
    parts = session_days(reports.keyed_events(flat_frame(spark, visits), cfg))
    rows = reports.repeat_for_active_days(parts, cfg).select("event_date", "_day").collect()
    assert sorted((r.event_date.day, r._day.day) for r in rows) == [
        (1, 1), (1, 20), (1, 31), (20, 20), (20, 31), (30, 1), (30, 20), (31, 31)]


def test_changes_are_compared_as_multisets(spark):
    one, other = visit("a", "2025-12-01", ep_page_location="x"), visit("a", "2025-12-01", ep_page_referrer="x")

    def changed(before, after):
        return restatement.changed_device_days(flat_frame(spark, before), flat_frame(spark, after)).count()

    assert changed([one, other, one], [one, one, other]) == 0
    assert changed([one, one], [one]) == 1
    assert changed([], [one]) == 1
    assert changed([], []) == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_restated_reports_equal_a_full_recomputation(spark, data_root, folder):
    root = str(data_root / folder)
    full = catalog.report_restatement(spark, root, "2025-12-18", "2025-12-31").where(F.col("sessions_after").isNotNull())
    names = ["total_revenue", "purchases", "sessions"]
    keys = ["event_date", "final_session_attribution"]
    after = full.select(*keys, *(F.col(f"{n}_after").alias(n) for n in names))
    assert same(catalog.restated_daily_reports(spark, root).select(*keys, *names), after)
