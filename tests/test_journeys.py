"""Journeys, campaigns, cohorts and reconciliation on hand-built rows, and their laws."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import diff, spark_rows
from pyspark.sql import functions as F
from rows import flat_event, flat_frame, micros

from clickpath.config import range_preset
from clickpath.operators.cohorts import acquisition_cohorts
from clickpath.plans import campaigns, catalog, journeys, reconciliation

CFG = range_preset("2025-12-01", "2025-12-31")
DIRECT = "(direct) / (none)"


def event(moment, source=None, device="d", session=None, **fields):
    """An event of the session that starts at `session` (default: at the event itself)."""
    return flat_event(event_time=moment, user_pseudo_id=device, ep_ga_session_id=micros(session or moment) // 1_000_000,
                      treated_manual_source=source, treated_manual_medium=source and "m", **fields)


def purchase(moment, revenue, **fields):
    return event(moment, event_name="purchase", ec_purchase_revenue=revenue, **fields)


@pytest.fixture(scope="module")
def bought(spark):
    """Two touched sessions and a direct one that buys, a first-touch buyer and a direct buyer."""
    rows = [
        event("2025-11-20T10:00:00", "a"),
        event("2025-12-04T10:00:00", "b"),
        purchase("2025-12-11T10:00:00", 10.0),
        purchase("2025-12-05T10:00:00", 5.0, device="e", source="a"),
        purchase("2025-12-05T10:00:00", None, device="f"),
        event("2025-10-01T10:00:00", "old", device="f"),
    ]
    return flat_frame(spark, rows).cache()


def test_paths_hold_touches_within_the_lookback(bought):
    got = {r.path: tuple(r)[1:] for r in journeys.conversion_paths(bought, CFG).collect()}
    assert got == {"a / m > b / m": (2, 1, 1, 10.0, 1), "a / m": (1, 1, 1, 5.0, 1), DIRECT: (1, 1, 1, None, 1)}


def test_each_model_shares_whole_conversions(bought):
    rows = journeys.multi_touch_credit(bought, CFG).collect()
    got = {(r.model, r.channel): (r.conversions, r.total_revenue) for r in rows}
    assert got["first", "a / m"] == (2.0, 15.0) and ("first", "b / m") not in got
    assert got["last", "b / m"] == (1.0, 10.0) and got["last", DIRECT] == (1.0, None)
    assert got["linear", "a / m"] == got["position", "a / m"] == (1.5, 10.0)
    older, newer = 2 ** (-21 / 7), 2 ** (-7 / 7)
    assert got["time_decay", "b / m"][0] == pytest.approx(newer / (older + newer))


def test_position_credit_of_longer_paths(spark):
    rows = [event(f"2025-12-0{day}T10:00:00", name) for day, name in ((1, "a"), (2, "b"), (3, "c"))]
    flat = flat_frame(spark, [*rows, purchase("2025-12-04T10:00:00", 1.0, source="d")])
    credit = journeys.multi_touch_credit(flat, CFG).where(F.col("model") == "position")
    got = {r.channel[0]: round(r.conversions, 9) for r in credit.collect()}
    assert got == {"a": 0.4, "b": 0.1, "c": 0.1, "d": 0.4}


def test_funnel_steps_need_the_step_before(spark):
    start = "2025-12-05T10:00:00"
    steps = [("add_to_cart", 1), ("view_item", 2), ("add_to_cart", 3), ("begin_checkout", 3), ("purchase", 2)]
    rows = [event(f"2025-12-05T10:0{m}:00", session=start, event_name=name) for name, m in steps]
    rows += rows + [event(start, device="e", event_name="purchase"), event(start, "a", device="f")]
    got = {tuple(r)[1:] for r in journeys.purchase_funnel(flat_frame(spark, rows), CFG).collect()}
    assert got == {(DIRECT, 2, 1, 1, 1, 0), ("a / m", 1, 0, 0, 0, 0)}


def test_campaign_is_that_of_the_credited_event(spark):
    donor = "2025-12-02T10:00:00"
    rows = [
        event(donor, "a", treated_manual_campaign_name="early"),
        event("2025-12-02T10:05:00", "a", session=donor, treated_manual_campaign_name="ab"),
        event("2025-12-02T10:05:00", "a", session=donor, treated_manual_campaign_name="a", KEYWORD="k"),
        event("2025-12-02T10:05:00", "a", session=donor),
        purchase("2025-12-03T10:00:00", 7.0),
        event("2025-12-03T10:00:00", device="e", treated_manual_campaign_name="unused"),
    ]
    got = {tuple(r)[1:6] for r in campaigns.campaign_report(flat_frame(spark, rows), CFG).collect()}
    assert got == {
        ("a / m", "early", None, None, None), ("a / m", "a", "k", None, 7.0), (DIRECT, None, None, None, None)
    }


def test_cohorts_keep_quiet_weeks(spark):
    rows = [
        event("2025-12-03T10:00:00", event_name="first_visit", first_user_source="s", first_user_medium="m"),
        event("2025-11-03T10:00:00"),
        purchase("2025-12-15T10:00:00", 4.0),
        event("2025-12-07T10:00:00", device="e", event_name="first_open", first_user_source="s"),
    ]
    monday = dt.date(2025, 12, 1)
    got = {tuple(r) for r in acquisition_cohorts(flat_frame(spark, rows)).collect()}
    assert got == {
        (monday, "s / m", 0, 1, 1, 0, 0.0), (monday, "s / m", 1, 1, 0, 0, 0.0), (monday, "s / m", 2, 1, 1, 1, 4.0),
        (monday, DIRECT, 0, 1, 1, 0, 0.0), (monday, DIRECT, 1, 1, 0, 0, 0.0), (monday, DIRECT, 2, 1, 0, 0, 0.0),
    }


def test_every_revenue_event_has_one_outcome(spark):
    late = "2025-11-30T23:59:00"
    rows = [
        purchase("2025-12-01T10:00:00", 1.0, platform="IOS"),
        purchase("2025-12-01T10:00:00", 2.0, device=None),
        purchase("2025-12-01T10:00:00", 4.0) | {"ep_ga_session_id": None},
        event(late, device="e"),
        purchase("2025-12-01T00:01:00", 8.0, device="e", session=late),
        purchase("2025-12-01T10:00:00", 16.0, device="f"),
        event("2025-12-01T10:00:00", device="f", session_traffic_source_source="v", session_traffic_source_medium="m"),
    ]
    got = {tuple(r)[1:] for r in reconciliation.revenue_reconciliation(flat_frame(spark, rows), CFG).collect()}
    assert got == {
        ("not_web", 1, 1.0, 0.0), ("no_device", 1, 2.0, 0.0), ("no_session_id", 1, 4.0, 0.0),
        ("session_outside_period", 1, 8.0, 0.0), ("reported", 1, 16.0, 32.0),
    }


@pytest.fixture(scope="module")
def odd(data_root):
    folder = data_root / "odd"
    if not folder.exists():
        pytest.skip(f"{folder} is missing")
    return str(folder)


def total(df, column="total_revenue"):
    return pytest.approx(df.agg(F.sum(column)).first()[0])


def test_revenue_agrees_with_the_range_reports(spark, odd):
    once = total(catalog.range_report_one_row_per_session(spark, odd))
    assert catalog.campaign_report(spark, odd).agg(F.sum("total_revenue")).first()[0] == once
    reported = catalog.revenue_reconciliation(spark, odd).where(F.col("outcome") == "reported").cache()
    assert reported.agg(F.sum("revenue")).first()[0] == once
    assert reported.agg(F.sum("reported_revenue")).first()[0] == total(catalog.range_device_report(spark, odd))


def test_restatement_holds_the_reports_before(spark, odd):
    restated = catalog.report_restatement(spark, odd, "2025-12-22", "2025-12-23").where("sessions_before IS NOT NULL")
    before = catalog.daily_device_report_backfill(spark, odd, "2025-12-22", "2025-12-23")
    keys = ["event_date", "final_session_attribution"]
    names = ["total_revenue", "purchases", "sessions"]
    only_a, only_b = diff(
        spark_rows(restated.select(*keys, *(f"{n}_before" for n in names)))[1], spark_rows(before.select(*keys, *names))[1]
    )
    assert not only_a and not only_b


def test_redelivering_the_same_days_restates_nothing(spark, odd):
    flat = catalog.flat_events(spark, odd)
    again = flat.where(F.col("event_date") >= F.lit("2025-12-20"))
    restated = reconciliation.report_restatement(flat, again, "2025-12-22", "2025-12-23")
    changed = F.col("sessions_before").eqNullSafe(F.col("sessions_after")) & F.col("purchases_before").eqNullSafe(
        F.col("purchases_after")
    )
    assert restated.count() > 0 and restated.where(~changed).count() == 0
