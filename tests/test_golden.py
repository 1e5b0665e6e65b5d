"""Ten hand-made events and the three reports derived from them by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from rows import flat_event, flat_frame, micros

from clickpath.config import blended_preset, daily_preset, range_preset
from clickpath.plans.reports import attribution_report

DAY = dt.date(2025, 12, 10)


def _event(device, moment, name="page_view", user=None, platform="WEB", manual=None, vendor=None,
           session_start=None, transaction=None, revenue=None, shipping=None, url=None):
    source, medium = manual or (None, None)
    vendor_source, vendor_medium = vendor or (None, None)
    start = session_start or moment
    return flat_event(
        event_time=moment,
        user_pseudo_id=device,
        user_id=user,
        event_name=name,
        platform=platform,
        treated_manual_source=source,
        treated_manual_medium=medium,
        session_traffic_source_source=vendor_source,
        session_traffic_source_medium=vendor_medium,
        ep_ga_session_id=micros(start) // 1_000_000,
        ec_transaction_id=transaction,
        ec_purchase_revenue=revenue,
        ep_shipping=shipping,
        ep_page_location=url,
    )


DIRECT_PAIR = ("(direct)", "(none)")


@pytest.fixture(scope="module")
def flat(spark):
    a_start = "2025-12-10T09:00:00"
    rows = [
        _event("A", "2025-12-01T10:00:00", manual=("news", "email")),
        _event("A", a_start, vendor=DIRECT_PAIR),
        _event("A", "2025-12-10T09:05:00", "purchase", vendor=DIRECT_PAIR, session_start=a_start,
               transaction="x1", revenue=100.0, shipping=10.0),
        _event("A", "2025-12-10T09:06:00", "purchase", vendor=DIRECT_PAIR, session_start=a_start,
               transaction="x1", revenue=100.0, shipping=10.0),
        _event("B", "2025-12-08T12:00:00", "screen_view", user="u1", platform="ANDROID", manual=("push", "crm")),
        _event("C", "2025-12-05T08:00:00", manual=("bing", "cpc")),
        _event("C", "2025-12-10T11:00:00", "purchase", user="u1", vendor=("google", "organic"),
               transaction="x2", revenue=50.0, shipping=5.0),
        _event("D", "2025-12-10T12:00:00", url="https://shop.example/?utm_source=insta&utm_medium=social"),
        _event("E", "2025-12-10T13:00:00", manual=("my-site", "referral")),
        _event("F", "2025-12-10T14:00:00", "purchase", vendor=("meta", "paid"), transaction="x3", revenue=20.0),
    ]
    return flat_frame(spark, rows)


def _by_device_revenue(report):
    return sorted((tuple(r) for r in report.collect()), key=lambda r: (r[1], str(r[2])))


def test_daily_device_report(flat):
    report = attribution_report(flat, daily_preset("2025-12-11"))
    assert report.columns == [
        "event_date", "final_session_attribution", "total_revenue", "shipping", "sessions", "purchases", "users"
    ]
    got = {r.final_session_attribution: tuple(r)[2:] for r in report.collect()}
    assert all(r.event_date == DAY for r in report.collect())
    assert got == {
        "news / email": (200.0, 20.0, 1, 1, 1),
        "bing / cpc": (50.0, 5.0, 1, 1, 1),
        "(direct) / (none)": (None, 0.0, 1, 0, 1),
        "my-site / referral": (None, 0.0, 1, 0, 1),
        "meta / paid": (20.0, None, 1, 1, 1),
    }


def test_range_device_report(flat):
    report = attribution_report(flat, range_preset(DAY, DAY))
    got = {(r.final_session_attribution, r.session_attribution): tuple(r)[2:7] for r in report.collect()}
    assert got == {
        ("news / email", "news / email"): (200.0, 20.0, 1, 2, 1),
        ("bing / cpc", "bing / cpc"): (50.0, 5.0, 1, 1, 1),
        ("insta / social", "insta / social"): (None, 0.0, 1, 0, 1),
        ("my-site / referral", "my-site / referral"): (None, 0.0, 1, 0, 1),
        ("meta / paid", "(direct) / (none)"): (20.0, None, 1, 1, 1),
    }


def test_blended_report(flat):
    report = attribution_report(flat, blended_preset(DAY, DAY))
    got = {(r.final_session_attribution, r.session_attribution): tuple(r)[2:7] for r in report.collect()}
    assert got == {
        ("news / email", "news / email"): (200.0, 20.0, 1, 2, 1),
        ("push / crm", "bing / cpc"): (50.0, 5.0, 1, 1, 1),
        ("insta / social", "insta / social"): (None, 0.0, 1, 0, 1),
        ("my", "my"): (None, 0.0, 1, 0, 1),
        ("meta / paid", "(direct) / (none)"): (20.0, None, 1, 1, 1),
    }


def test_blended_keeps_hyphens_on_request(flat):
    report = attribution_report(flat, blended_preset(DAY, DAY).with_(keep_hyphens=True))
    finals = {r.final_session_attribution for r in report.collect()}
    assert "my-site / referral" in finals and "my" not in finals
