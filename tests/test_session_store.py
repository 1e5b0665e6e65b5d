"""The stored session table equals one computation over all events, however they arrive."""

import random

import pytest
from rows import flat_event, flat_frame, micros, param, raw_event, raw_frame

from clickpath.operators.normalize import normalize_events
from clickpath.operators.sessions import SESSION_COLUMNS, collapse_sessions, with_session_key
from clickpath.operators.touches import with_event_channels
from clickpath.streaming import intraday
from clickpath.streaming.sessions import SessionStore, keep_sessions


def sessions_of(flat):
    rows = flat.where("platform = 'WEB' and user_pseudo_id is not null")
    return sorted(map(str, collapse_sessions(with_session_key(with_event_channels(rows))).select(*SESSION_COLUMNS).collect()))


def some_events(n, seed):
    """Made-up raw events: few devices, lost ids, sessions over midnight, changing vendor channels."""
    rng, rows = random.Random(seed), []
    for _ in range(n):
        day, hour = rng.choice(["10", "11", "12"]), rng.randrange(24)
        moment = micros(f"2025-12-{day}T{hour:02d}:{rng.randrange(60):02d}:00")
        start = moment // 1_000_000 - rng.randrange(0, 7200)
        source = rng.choice([None, None, "shop", "news"])
        rows.append(raw_event(
            event_date=f"202512{day}", event_timestamp=moment, user_pseudo_id=rng.choice(["a", "b", "c", "d", None]),
            platform=rng.choice(["WEB", "WEB", "WEB", "IOS"]),
            event_params=[param("ga_session_id", integer=start // 7200 * 7200)] if rng.random() < 0.6 else [],
            collected_traffic_source={"manual_source": source, "manual_medium": source and "ad", "manual_campaign_name": None,
                                      "manual_content": None, "manual_term": None, "gclid": None, "dclid": None}))
    return rows


@pytest.mark.parametrize("batches", [1, 3])
def test_store_follows_the_stream(spark, scratch, batches):
    history = normalize_events(raw_frame(spark, some_events(60, 1)))
    arriving = some_events(90, 2)
    arriving += arriving[:5]
    store = SessionStore(spark, str(scratch / "store"), buckets=3)
    store.start(history)
    assert sorted(map(str, store.sessions().collect())) == sessions_of(history)
    source = scratch / "in"
    source.mkdir()
    for i in range(batches):
        raw_frame(spark, arriving[i::batches]).coalesce(1).write.parquet(str(source / f"p{i}"))
        keep_sessions(intraday.read_intraday_stream(spark, str(source / "*")), store, str(scratch / "ck"))
    everything = history.unionByName(normalize_events(raw_frame(spark, arriving)))
    assert sorted(map(str, store.sessions().collect())) == sessions_of(everything)


def test_late_id_merges_sessions_and_only_its_bucket_is_written(spark, scratch):
    def visit(device, time, number=None):
        return flat_event(event_time=f"2025-12-10T{time}", user_pseudo_id=device, ep_ga_session_id=number)

    second = micros("2025-12-10T10:10:00") // 1_000_000
    history = flat_frame(spark, [visit("a", "10:00:00"), visit("a", "10:05:00"), *(visit(d, "09:00:00", 5) for d in "bcdefg")])
    store = SessionStore(spark, str(scratch / "store"), buckets=4)
    store.start(history)
    assert store.sessions().where("user_pseudo_id = 'a'").count() == 2
    files = lambda: {p for p in (scratch / "store" / "session_days").rglob("*.parquet")}
    before = files()
    late = flat_frame(spark, [visit("a", "10:10:00", second)])
    for _ in range(2):
        store.absorb(late, 0)
        assert [r.session_id for r in store.sessions().where("user_pseudo_id = 'a'").collect()] == [f"a{second}"]
    assert len({p.parent for p in before ^ files()}) == 1
    store.absorb(late.limit(0), 1)
    assert store.sessions().count() == 7
