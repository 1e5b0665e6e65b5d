"""Lookback credit, direct default, blending and reconciliation."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from clickpath.config import DIRECT
from clickpath.operators import credit

SESSION_SCHEMA = (
    "session_id string, user_pseudo_id string, user_id string, ga_session_attr string, "
    "first_event_timestamp_seconds long, first_value_traffic_source string, "
    "last_attribution_event_traffic_source string"
)
L = 2_592_000


def _sessions(spark, rows):
    return spark.createDataFrame(rows, SESSION_SCHEMA)


@pytest.mark.parametrize("gap, inherits", [(0, False), (1, True), (L, True), (L + 1, False)])
def test_lookback_window_edges(spark, gap, inherits):
    start = 10_000_000
    rows = [
        ("donor", "d", None, None, start - gap, "x / y", "x / y"),
        ("me", "d", None, None, start, None, None),
    ]
    got = {r.session_id: r for r in credit.lookback_device(_sessions(spark, rows)).collect()}
    me = got["me"]
    if gap == 0:
        assert me.session_attribution is None and me.attribution_second is None
    elif inherits:
        assert (me.session_attribution, me.attribution_second) == ("x / y", start - gap)
    else:
        assert me.session_attribution is None


def test_credit_never_chains(spark):
    day = 86_400
    rows = [
        ("s0", "d", None, None, 0, "paid / cpc", "paid / cpc"),
        ("s20", "d", None, None, 20 * day, None, None),
        ("s40", "d", None, None, 40 * day, None, None),
    ]
    credited = credit.default_direct(credit.lookback_device(_sessions(spark, rows)), "session_attribution")
    got = {r.session_id: r.session_attribution for r in credited.collect()}
    assert got == {"s0": "paid / cpc", "s20": "paid / cpc", "s40": DIRECT}


def test_mid_session_touch_credits_later_sessions_only(spark):
    rows = [
        ("s1", "d", None, None, 100, None, "mail / crm"),
        ("s2", "d", None, None, 200, None, None),
    ]
    got = {r.session_id: r.session_attribution for r in credit.lookback_device(_sessions(spark, rows)).collect()}
    assert got == {"s1": None, "s2": "mail / crm"}


def test_anonymous_sessions_never_share_user_credit(spark):
    rows = [
        ("a1", "d1", None, None, 100, "x / y", "x / y"),
        ("a2", "d2", None, None, 200, None, None),
        ("k1", "d3", "u1", None, 100, "p / q", "p / q"),
        ("k2", "d4", "u1", None, 200, None, None),
    ]
    got = {r.session_id: r.session_attribution_user_id for r in credit.lookback_user(_sessions(spark, rows)).collect()}
    assert got == {"a1": "x / y", "a2": None, "k1": "p / q", "k2": "p / q"}


def test_lookback_over_many_slices_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(300):
        touched = rnd.random() < 0.4
        rows.append((f"s{i}", f"d{i % 4}", None, None, rnd.randrange(0, 90 * 86_400),
                     f"c{rnd.randrange(3)} / m" if rnd.random() < 0.3 else None,
                     f"c{rnd.randrange(5)} / m" if touched else None))
    got = {r.session_id: (r.session_attribution, r.attribution_second)
           for r in credit.lookback_device(_sessions(spark, rows)).collect()}
    for sid, device, _, _, start, first, last in rows:
        if first is not None:
            assert got[sid] == (first, start)
            continue
        donors = [(s, lt) for _, d, _, _, s, _, lt in rows if d == device and lt is not None and 1 <= start - s <= L]
        expected = (max(donors)[1], max(donors)[0]) if donors else (None, None)
        assert got[sid] == expected


@pytest.mark.parametrize(
    "device, user, expected",
    [
        (("x", 9), ("y", 5), "x"),
        (("x", 5), ("y", 5), "y"),
        ((DIRECT, 9), ("y", 5), "y"),
        (("x", 5), (DIRECT, 9), DIRECT),
        (("x", None), ("y", None), "y"),
        (("x", 3), ("y", None), "x"),
    ],
)
def test_blend_rule(spark, device, user, expected):
    df = spark.createDataFrame([(device[0], device[1], user[0], user[1])], "dc string, ds long, uc string, us long")
    got = df.select(credit.blend_identities_column(F.col("dc"), F.col("ds"), F.col("uc"), F.col("us"))).first()[0]
    assert got == expected


@pytest.mark.parametrize(
    "vendor, computed, expected",
    [
        ("meta / paid", "a.safeframe.googlesyndication.com / referral", "google / cpc"),
        (None, "a.safeframe.googlesyndication.com / referral", "google / cpc"),
        ("google / organic", "a.safeframe.googlesyndication.com / referral", "a.safeframe.googlesyndication.com / referral"),
        ("b.safeframe.googlesyndication.com / referral", "news / email", "news / email"),
        ("(not set) / (not set)", "news / email", "news / email"),
        (DIRECT, "news / email", "news / email"),
        (None, "news / email", "news / email"),
        ("meta / paid", "news / email", "meta / paid"),
        ("Google / Organic", "news / email", "Google / Organic"),
    ],
)
def test_reconcile_rule(spark, vendor, computed, expected):
    df = spark.createDataFrame([(vendor, computed)], "v string, c string")
    assert df.select(credit.reconcile_column(F.col("v"), F.col("c"))).first()[0] == expected


def test_stamped_touches_split_on_every_hyphen(spark):
    rows = [("s", "d", None, None, 123, "my-site / referral", None)]
    got = credit.stamp_touches(_sessions(spark, rows)).first()
    assert (got.first_and_date, got.first_channel, got.first_second) == ("123-my-site / referral", "my", 123)
    assert got.last_and_date is None and got.last_channel is None


def test_hot_keys_get_narrower_slices_with_the_same_result(spark):
    from clickpath.operators import scans

    rnd = random.Random(5)
    rows = [(f"s{i}", "bot" if i % 4 else f"d{i}", None, None, rnd.randrange(0, 30 * 86_400),
             None, f"c{rnd.randrange(4)} / m" if rnd.random() < 0.5 else None) for i in range(400)]
    sessions = _sessions(spark, rows)
    widths = {r.user_pseudo_id: r._width for r in scans.hot_key_widths(
        sessions, ["user_pseudo_id"], "first_event_timestamp_seconds", 86_400, hot_rows=2).collect()}
    assert set(widths) == {"bot"} and widths["bot"] < 86_400 // 4
    candidate = F.when(F.col("last_attribution_event_traffic_source").isNotNull(),
                       F.struct(F.col("first_event_timestamp_seconds").alias("s"),
                                F.col("last_attribution_event_traffic_source").alias("c")))
    got = {
        r.session_id: r.best
        for r in scans.max_before(sessions, ["user_pseudo_id"], "first_event_timestamp_seconds", candidate, "best",
                                  86_400, hot_rows=2).collect()
    }
    for sid, device, _, _, start, _, _ in rows:
        earlier = [(s, lt) for _, d, _, _, s, _, lt in rows if d == device and lt is not None and s < start]
        expected = max(earlier) if earlier else None
        assert (tuple(got[sid]) if got[sid] else None) == expected
