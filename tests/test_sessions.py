"""Session id repair, session keys and session rows."""

from __future__ import annotations

from rows import flat_event, flat_frame

from clickpath.operators import sessions, touches

T = 1_765_360_800  # 2025-12-10T10:00:00Z
DAY = "2025-12-10"


def _at(offset_seconds: int) -> str:
    import datetime as dt

    return (dt.datetime(2025, 12, 10, 10, 0, 0) + dt.timedelta(seconds=offset_seconds)).isoformat()


def _keyed(spark, rows):
    return sessions.with_session_key(touches.with_event_channels(flat_frame(spark, rows)))


def test_repair_tolerance_is_one_sided(spark):
    rows = []
    for device, gap in [("neg", -50), ("edge", 1800), ("far", 1801)]:
        rows.append(flat_event(event_time=_at(0), user_pseudo_id=device, event_name="id_less"))
        rows.append(flat_event(event_time=_at(max(gap, 1)), user_pseudo_id=device, ep_ga_session_id=T + gap))
    rows.append(flat_event(event_time=_at(0), user_pseudo_id="none", event_name="id_less"))
    got = {
        r.user_pseudo_id: (r.next_session_id, r.session_number, r.session_id)
        for r in _keyed(spark, rows).where("event_name = 'id_less'").collect()
    }
    assert got["neg"] == (T - 50, T - 50, f"neg{T - 50}")
    assert got["edge"] == (T + 1800, T + 1800, f"edge{T + 1800}")
    assert got["far"] == (T + 1801, T, f"far{T}")
    assert got["none"] == (None, T, f"none{T}")


def test_next_id_includes_ties_and_ignores_other_days(spark):
    rows = [
        flat_event(event_time=_at(0), user_pseudo_id="d", event_name="id_less"),
        flat_event(event_time=_at(0), user_pseudo_id="d", ep_ga_session_id=T + 7),
        flat_event(event_time=_at(0), user_pseudo_id="d", ep_ga_session_id=T + 5),
        flat_event(event_time="2025-12-11T00:00:01", user_pseudo_id="late", ep_ga_session_id=T),
        flat_event(event_time="2025-12-10T23:59:59", user_pseudo_id="late", event_name="id_less"),
    ]
    got = {r.user_pseudo_id: r.next_session_id for r in _keyed(spark, rows).where("event_name = 'id_less'").collect()}
    assert got == {"d": T + 5, "late": None}


def test_next_id_over_many_slices_matches_a_plain_scan(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for i in range(400):
        has_id = rnd.random() < 0.3
        rows.append(flat_event(event_time=_at(rnd.randrange(0, 40_000)), user_pseudo_id=f"d{i % 3}",
                               ep_ga_session_id=T + rnd.randrange(0, 90_000) if has_id else None))
    keyed = _keyed(spark, rows).collect()
    for row in keyed:
        later = [
            (o.event_timestamp, o.ep_ga_session_id)
            for o in keyed
            if o.user_pseudo_id == row.user_pseudo_id and o.event_date == row.event_date
            and o.ep_ga_session_id is not None and o.event_timestamp >= row.event_timestamp
        ]
        expected = row.ep_ga_session_id if row.ep_ga_session_id is not None else (min(later)[1] if later else None)
        assert row.next_session_id == expected


def test_first_and_last_touch(spark):
    channels = [None, ("x", "m"), ("y", "m"), None]
    rows = [
        flat_event(event_time=_at(i), user_pseudo_id="d", ep_ga_session_id=T,
                   treated_manual_source=c[0] if c else None, treated_manual_medium=c[1] if c else None)
        for i, c in enumerate(channels)
    ]
    row = sessions.collapse_sessions(_keyed(spark, rows)).first()
    assert row.first_value_traffic_source is None
    assert row.last_attribution_event_traffic_source == "y / m"
    assert row.first_event_timestamp_seconds == T


def test_tagged_event_wins_an_exact_tie_for_first_touch(spark):
    rows = [
        flat_event(event_time=_at(0), user_pseudo_id="d", ep_ga_session_id=T),
        flat_event(event_time=_at(0), user_pseudo_id="d", ep_ga_session_id=T,
                   treated_manual_source="a", treated_manual_medium="b"),
    ]
    assert sessions.collapse_sessions(_keyed(spark, rows)).first().first_value_traffic_source == "a / b"


def test_one_row_per_vendor_channel_with_null_as_a_value(spark):
    rows = [
        flat_event(event_time=_at(0), user_pseudo_id="d", ep_ga_session_id=T),
        flat_event(event_time=_at(5), user_pseudo_id="d", ep_ga_session_id=T,
                   session_traffic_source_source="(direct)", session_traffic_source_medium="(none)"),
        flat_event(event_time=_at(9), user_pseudo_id="d", ep_ga_session_id=T,
                   session_traffic_source_source="(direct)", session_traffic_source_medium="(none)"),
    ]
    keyed = _keyed(spark, rows)
    vendors = sorted(str(r.ga_session_attr) for r in sessions.collapse_sessions(keyed).collect())
    assert vendors == ["(direct) / (none)", "None"]
    single = sessions.collapse_sessions(keyed, one_row_per_session=True).collect()
    assert [r.ga_session_attr for r in single] == ["(direct) / (none)"]


def test_session_date_is_the_first_event_day(spark):
    rows = [
        flat_event(event_time="2025-12-10T23:50:00", user_pseudo_id="d", ep_ga_session_id=T),
        flat_event(event_time="2025-12-11T00:10:00", user_pseudo_id="d", ep_ga_session_id=T),
    ]
    row = sessions.collapse_sessions(_keyed(spark, rows)).first()
    assert str(row.event_date) == DAY


def test_stitched_user_is_the_first_logged_in_user(spark):
    rows = [
        flat_event(event_time=_at(0), user_pseudo_id="d", ep_ga_session_id=T),
        flat_event(event_time=_at(1), user_pseudo_id="d", ep_ga_session_id=T, user_id="u1"),
        flat_event(event_time=_at(2), user_pseudo_id="d", ep_ga_session_id=T, user_id="u2"),
    ]
    stitched = sessions.stitch_user_id(_keyed(spark, rows)).collect()
    assert [r.session_user_id for r in stitched] == ["u1", "u1", "u1"]


def test_hot_device_next_id_with_narrow_slices(spark):
    import random

    from pyspark.sql import functions as F

    from clickpath.operators import scans

    rnd = random.Random(3)
    rows = [flat_event(event_time=_at(rnd.randrange(0, 40_000)), user_pseudo_id="bot" if i % 5 else f"d{i}",
                       ep_ga_session_id=T + i if rnd.random() < 0.2 else None) for i in range(300)]
    events = flat_frame(spark, rows)
    own = F.col("ep_ga_session_id")
    candidate = F.when(own.isNotNull(), F.struct(F.col("event_timestamp").alias("ts"), own.alias("id")))
    got = scans.min_at_or_after(events, ["user_pseudo_id", "event_date"], "event_timestamp", candidate, "nxt",
                                600 * 1_000_000, hot_rows=3).collect()
    for row in got:
        later = [(o.event_timestamp, o.ep_ga_session_id) for o in got
                 if o.user_pseudo_id == row.user_pseudo_id and o.ep_ga_session_id is not None
                 and o.event_timestamp >= row.event_timestamp]
        assert (tuple(row.nxt) if row.nxt else None) == (min(later) if later else None)


def test_session_with_most_events_is_spread(spark):
    rows = spark.range(9000).selectExpr(
        "if(id % 3 = 0, concat('d', id % 50), 'bot') as user_pseudo_id", "7L as session_number", "id as event_timestamp",
        "if(id = 4 or id > 100, concat('u', id), null) as user_id")
    stitched = sessions.stitch_user_id(rows, hot_rows=500)
    assert stitched.count() == 9000
    assert [r.session_user_id for r in stitched.where("user_pseudo_id = 'bot'").select("session_user_id").distinct().collect()] == ["u4"]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    tasks = sessions.stitch_user_id(rows, hot_rows=500).where("user_pseudo_id = 'bot'").selectExpr("spark_partition_id() as task")
    sizes = [r["count"] for r in tasks.groupBy("task").count().collect()]
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) > 4 and max(sizes) < 3000
