"""Alarms, reach and robots against plain computations."""

import datetime as dt
import random
import statistics
from collections import defaultdict

from rows import flat_event, flat_frame

from clickpath.config import range_preset
from clickpath.operators.robots import robot_devices, without_robots
from clickpath.plans import monitoring, reports


def test_alarms(spark):
    rng, first = random.Random(3), dt.date(2025, 10, 1)
    figures = {}
    for i in range(92):
        day = first + dt.timedelta(days=i)
        for channel, level in (("busy / m", 400), ("rare / m", 2)):
            if (value := round(level * (0.3 if day.weekday() > 4 else 1) * rng.uniform(0.9, 1.1))) and rng.random() < 0.97:
                figures[day, channel, "sessions"] = value
    figures[dt.date(2025, 12, 10), "busy / m", "sessions"] = 31
    figures[dt.date(2025, 12, 11), "busy / m", "sessions"] = 900
    table = spark.createDataFrame([(*k, v) for k, v in figures.items()], "event_date date, channel string, metric string, value long")
    found = {(r.event_date, r.channel, r.metric): r for r in monitoring.alarms(table, "2025-12-01", "2025-12-31").collect()}
    assert len(found) == 62
    for (day, channel, metric), row in found.items():
        earlier = [figures.get((day - dt.timedelta(days=7 * i), channel, metric), 0) for i in range(1, 9)]
        expected = statistics.median(earlier)
        spread = max(1, expected**0.5, 1.4826 * statistics.median(abs(v - expected) for v in earlier))
        value = figures.get((day, channel, metric), 0)
        assert (row.value, row.expected) == (value, expected) and abs(row.spread - spread) < 1e-9
        assert row.alarm == ("low" if value < expected - 3 * spread else "high" if value > expected + 3 * spread else "none")
    raised = {(k[0].day, r.alarm) for k, r in found.items() if k[1] == "busy / m" and r.alarm != "none"}
    assert {(10, "low"), (11, "high")} <= raised and len(raised) <= 4


def test_figures_add_up_over_channels(spark, data_root):
    from clickpath.plans import catalog

    figures = catalog.channel_alarms(spark, str(data_root / "sf0.001")).where("metric = 'sessions'")
    totals = defaultdict(int)
    for r in figures.collect():
        totals[r.event_date] += r.value if r.channel != "(all)" else -r.value
    assert len(totals) == 31 and set(totals.values()) == {0}


def test_reach_from_stored_sketches(spark, scratch, data_root):
    from clickpath.plans import catalog

    flat, cfg = catalog.flat_events(spark, str(data_root / "sf0.01")), range_preset("2025-11-01", "2025-12-31")
    monitoring.store_reach(flat, cfg, str(scratch / "reach"))
    stored = monitoring.read_reach(spark, str(scratch / "reach"))
    devices = defaultdict(set)
    for r in reports.attributed_sessions(flat, cfg).collect():
        for channel in (r.final_session_attribution, "(all)"):
            devices[r.event_date, channel].add(r.user_pseudo_id)
    for spans, start in (((1, 7, 30), "2025-12-01"), ((11,), "2025-12-20")):
        exact = defaultdict(set)
        for (day, channel), own in devices.items():
            for days in spans:
                for i in range(days):
                    if dt.date.fromisoformat(start) <= day + dt.timedelta(days=i) <= dt.date(2025, 12, 31):
                        exact[day + dt.timedelta(days=i), days, channel] |= own
        found = {tuple(r)[:3]: r.devices for r in monitoring.channel_reach(stored, start, "2025-12-31", spans).collect()}
        assert set(found) == set(exact)
        assert all(abs(found[k] - len(own)) <= max(2, 0.03 * len(own)) for k, own in exact.items())


def test_robots(spark):
    def events(device, gaps):
        at, rows = dt.datetime(2025, 12, 1), []
        for gap in [0, *gaps]:
            at += dt.timedelta(seconds=gap)
            rows.append(flat_event(event_time=at.isoformat(), user_pseudo_id=device))
        return rows

    rng = random.Random(1)
    gaps = {"bot": [rng.choice([3, 4, 5]) for _ in range(400)] + [90_000] * 20, "short": [4] * 98, "person": [rng.expovariate(0.01) // 1 + 1 for _ in range(300)],
            "once": [], None: [1] * 200}
    rows = [row for device, own in gaps.items() for row in events(device, own)]
    flat = flat_frame(spark, rows + rows[:50])
    found = {r.user_pseudo_id: r for r in robot_devices(flat, hot_rows=100).collect()}
    assert set(found) == {"bot", "short", "person", "once"}
    assert [d for d, r in found.items() if r.is_robot] == ["bot"]
    assert found["once"].gap_p90 is None and found["short"].moments == 99
    for device in ("bot", "short", "person"):
        own, gap = gaps[device], found[device].gap_p90
        assert sum(g <= gap for g in own) >= 0.89 * len(own) and sum(g < gap for g in own) <= 0.91 * len(own)
    left = without_robots(flat, robot_devices(flat))
    assert left.where("user_pseudo_id = 'bot'").count() == 0
    assert left.count() == flat.where("user_pseudo_id <> 'bot' or user_pseudo_id is null").count()
