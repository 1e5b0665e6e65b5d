"""Audits of the raw export and the stored table, on hand-built rows."""

from __future__ import annotations

import datetime as dt

from rows import flat_event, flat_frame, micros, param, raw_event, raw_frame

from clickpath.config import range_preset
from clickpath.operators import audits
from clickpath.operators.sessions import with_session_key
from clickpath.plans import reports


def test_lateness_bands_and_their_edges(spark):
    offsets = [None, -5, 59_999_999, 60_000_000, 3_599_999_999, 3_600_000_000, 86_400_000_000]
    rows = [raw_event(event_server_timestamp_offset=o, platform=p) for o, p in zip(offsets, "ABCDEFG")]
    got = {(r.band, r.events) for r in audits.late_event_profile(raw_frame(spark, rows)).collect()}
    assert got == {("unknown", 1), ("under_1m", 2), ("1m_1h", 2), ("1h_1d", 1), ("over_1d", 1)}


def test_export_profile_counts_missing_ids_and_empty_parameters(spark):
    rows = [
        raw_event(user_pseudo_id="d1", event_params=[param("ga_session_id", integer=1)]),
        raw_event(user_pseudo_id="d1", event_params=[param("ga_session_id", string="1")]),
        raw_event(user_pseudo_id=None, event_params=None, event_name="purchase"),
        raw_event(user_pseudo_id="d2", event_params=[]),
    ]
    got = audits.raw_export_profile(raw_frame(spark, rows)).first()
    assert (got.events, got.devices, got.no_device, got.no_session_id, got.purchases, got.empty_params) == (
        4, 2, 1, 3, 1, 2
    )


def test_parameter_inventory_by_slot(spark):
    rows = [
        raw_event(event_params=[param("shipping", double=1.0), param("shipping", integer=5), param("shipping", double=2.0)]),
        raw_event(event_params=[param("shipping", double=3.0)]),
        raw_event(event_params=[param("empty")]),
    ]
    got = {(r.key, r.slot): (r.entries, r.rows, r.repeated_rows)
           for r in audits.event_param_key_inventory(raw_frame(spark, rows)).collect()}
    assert got == {("shipping", "double"): (3, 2, 1), ("shipping", "int"): (1, 1, 1), ("empty", "none"): (1, 1, 0)}


def test_transaction_duplicates_ignore_placeholders(spark):
    def purchase(tid, device, seconds, revenue):
        return flat_event(event_time=f"2025-12-10T10:00:{seconds:02d}", user_pseudo_id=device, event_name="purchase",
                          ec_transaction_id=tid, ec_purchase_revenue=revenue)

    rows = [purchase("x1", "a", 0, 10.0), purchase("x1", "a", 1, 10.0), purchase("x1", None, 2, None),
            purchase("(not set)", "a", 3, 1.0), purchase("(not set)", "b", 4, 1.0), purchase("x2", "a", 5, 5.0)]
    got = [tuple(r) for r in audits.transaction_duplicates(flat_frame(spark, rows)).collect()]
    assert len(got) == 1
    tid, events, devices, revenue, first, last = got[0]
    assert (tid, events, devices, revenue, last - first) == ("x1", 3, 1, 20.0, 2_000_000)


def test_intraday_days_without_a_daily_shard(spark):
    intraday = raw_frame(spark, [raw_event(event_date="20260105", table_suffix="intraday_20260105"),
                                 raw_event(event_date="20260104", table_suffix="intraday_20260104")])
    daily = raw_frame(spark, [raw_event(event_date="20260104", table_suffix="20260104")] * 2)
    got = {r.event_date: (r.intraday_rows, r.daily_rows, r.in_daily)
           for r in audits.intraday_daily_overlap(intraday, daily).collect()}
    assert got == {"20260105": (1, 0, False), "20260104": (1, 2, True)}


def test_repair_profile_names_how_each_event_got_its_session(spark):
    start = micros("2025-12-10T10:00:00") // 1_000_000
    rows = [
        flat_event(event_time="2025-12-10T09:59:00", user_pseudo_id="near"),
        flat_event(event_time="2025-12-10T10:00:00", user_pseudo_id="near", ep_ga_session_id=start),
        flat_event(event_time="2025-12-10T10:00:00", user_pseudo_id="far"),
        flat_event(event_time="2025-12-10T10:40:00", user_pseudo_id="far", ep_ga_session_id=start + 2400),
        flat_event(event_time="2025-12-10T10:00:00", user_pseudo_id="alone"),
        flat_event(event_time="2025-12-10T10:01:00", user_pseudo_id="alone"),
    ]
    profile = audits.session_id_repair_profile(with_session_key(flat_frame(spark, rows)))
    got = {r.outcome: (r.events, r.devices) for r in profile.collect()}
    assert got == {"own": (2, 2), "next_id": (1, 1), "own_second": (1, 1), "no_next": (2, 1)}


def test_channel_crosstab_keeps_missing_vendor_channels(spark):
    rows = [("s1", None, "a / b", "a / b"), ("s1", None, "a / b", "a / b"), ("s2", None, "a / b", "a / b"),
            ("s3", "c / d", "(direct)", "c / d")]
    schema = "session_id string, ga_session_attr string, session_attribution string, final_session_attribution string"
    got = {tuple(r) for r in audits.vendor_vs_computed_channels(spark.createDataFrame(rows, schema)).collect()}
    assert got == {(None, "a / b", "a / b", 3, 2), ("c / d", "(direct)", "c / d", 1, 1)}


def test_money_of_a_session_that_began_before_the_period_is_unjoined(spark):
    before, inside = (micros(t) // 1_000_000 for t in ("2025-12-09T23:50:00", "2025-12-10T12:00:00"))

    def event(time, device, session, **more):
        return flat_event(event_time=time, user_pseudo_id=device, ep_ga_session_id=session, **more)

    order = {"event_name": "purchase", "ep_shipping": 5.0}
    rows = [
        event("2025-12-09T23:50:00", "over", before),
        event("2025-12-10T00:05:00", "over", before, ec_purchase_revenue=30.0, **order),
        event("2025-12-10T12:00:00", "in", inside, ec_purchase_revenue=10.0, **order),
    ]
    cfg = range_preset("2025-12-10", "2025-12-11")
    got = [tuple(r) for r in reports.unjoined_session_metrics(flat_frame(spark, rows), cfg).collect()]
    assert got == [(f"over{before}", "over", dt.date(2025, 12, 9), 1, 30.0, 5.0)]
