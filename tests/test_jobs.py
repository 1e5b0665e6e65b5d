"""Stored tables: partition-wise rewrites, resumable backfill, streaming restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from rows import micros, param, raw_event, raw_frame

from clickpath.operators.normalize import normalize_events
from clickpath.plans import catalog, daily
from clickpath.sources import flat_table
from clickpath.streaming import intraday


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _shards(spark, folder):
    """Three daily shards and one intraday shard; day 2 carries a late row of day 1."""
    rows = []
    for day in ("20251210", "20251211", "20251212"):
        iso = f"{day[:4]}-{day[4:6]}-{day[6:]}"
        for i in range(3):
            rows.append(raw_event(event_date=day, table_suffix=day, user_pseudo_id=f"d{i}",
                                  event_timestamp=micros(f"{iso}T1{i}:00:00"),
                                  event_params=[param("ga_session_id", integer=i)]))
    rows.append(raw_event(event_date="20251210", table_suffix="20251211", user_pseudo_id="late",
                          event_timestamp=micros("2025-12-10T23:00:00")))
    rows.append(raw_event(event_date="20251212", table_suffix="intraday_20251212", user_pseudo_id="intraday"))
    path = str(folder / "export")
    raw_frame(spark, rows).write.parquet(path)
    return path


def test_rewriting_days_replaces_only_those_days(spark, scratch):
    raw = raw_frame(spark, [raw_event(event_date=d, table_suffix=d, user_pseudo_id=f"d{d}") for d in
                            ("20251210", "20251211", "20251212")])
    path = str(scratch / "flat")
    flat_table.write_flat_events(normalize_events(raw), path)
    before = flat_table.read_flat_events(spark, path)
    assert before.count() == 3
    changed = normalize_events(raw.where(F.col("event_date") == "20251211").withColumn("user_id", F.lit("u")))
    flat_table.write_flat_events(changed, path)
    flat_table.write_flat_events(changed, path)
    after = flat_table.read_flat_events(spark, path)
    assert after.count() == 3
    assert after.where("user_id = 'u'").count() == 1
    assert after.where("event_date <> DATE '2025-12-11'").where("user_id IS NULL").count() == 2


def test_backfill_resumes_and_keeps_late_rows(spark, scratch):
    export = _shards(spark, scratch)
    path = str(scratch / "flat")
    written = flat_table.backfill_flat_events(spark, [export], path, "20251210", "20251211")
    assert written == ["20251210", "20251211"]
    written = flat_table.backfill_flat_events(spark, [export], path, "20251201", "20251231")
    assert written == ["20251212"]
    assert flat_table.backfill_flat_events(spark, [export], path, "20251201", "20251231") == []
    stored = flat_table.read_flat_events(spark, path)
    expected = normalize_events(
        spark.read.parquet(export).where(~F.col("table_suffix").startswith("intraday"))
    )
    assert _rows(stored) == _rows(expected)
    assert stored.where("user_pseudo_id = 'late'").count() == 1


def test_backfill_of_the_next_range_keeps_stored_days_whole(spark, scratch):
    export, path = _shards(spark, scratch), str(scratch / "flat")
    flat_table.backfill_flat_events(spark, [export], path, "20251210", "20251210")
    assert flat_table.read_flat_events(spark, path).count() == 3
    # the second range holds a late row of the first one's day
    flat_table.backfill_flat_events(spark, [export], path, "20251211", "20251212")
    stored = flat_table.read_flat_events(spark, path)
    days = {str(r.event_date): r["count"] for r in stored.groupBy("event_date").count().collect()}
    assert days == {"2025-12-10": 4, "2025-12-11": 3, "2025-12-12": 3}


def test_backfill_keeps_days_whose_shard_has_left_the_export(spark, scratch):
    export, path = _shards(spark, scratch), str(scratch / "flat")
    flat_table.backfill_flat_events(spark, [export], path, "20251210", "20251210")
    newer = str(scratch / "newer")
    spark.read.parquet(export).where("table_suffix <> '20251210'").write.parquet(newer)
    for _ in range(2):
        flat_table.backfill_flat_events(spark, [newer], path, "20251211", "20251212")
    stored = flat_table.read_flat_events(spark, path)
    assert _rows(stored) == _rows(normalize_events(spark.read.parquet(export).where("table_suffix not like 'i%'")))


def test_late_rows_join_their_day(spark, scratch):
    def event(day, shard, device, times=1):
        return [raw_event(event_date=day, table_suffix=shard, user_pseudo_id=device)] * times

    path = str(scratch / "flat")
    stored = event("20251209", "20251209", "kept", 3) + event("20251210", "20251210", "old") + event("20251208", "20251208", "x")
    flat_table.write_flat_events(normalize_events(raw_frame(spark, stored)), path)
    new = event("20251210", "20251210", "twice", 2) + event("20251211", "20251211", "next")
    # late rows: known once or more often than stored, new, and of a day that only they reach
    new += event("20251210", "20251211", "twice", 3) + event("20251209", "20251210", "kept", 2)
    new += event("20251209", "20251211", "late", 2) + event("20251207", "20251211", "alone")
    shards = raw_frame(spark, new)
    untouched = sorted((scratch / "flat" / "event_date=2025-12-08").iterdir())
    for _ in range(2):
        flat_table.merge_late_events(spark, shards, path)
        rows = flat_table.read_flat_events(spark, path).groupBy("event_date", "user_pseudo_id").count().collect()
        assert {(str(r.event_date)[8:], r.user_pseudo_id): r["count"] for r in rows} == {
            ("07", "alone"): 1, ("08", "x"): 1, ("09", "kept"): 3, ("09", "late"): 2, ("10", "twice"): 3, ("11", "next"): 1,
        }
    assert sorted((scratch / "flat" / "event_date=2025-12-08").iterdir()) == untouched


def test_backfill_stops_and_goes_on(spark, scratch, monkeypatch):
    export, path = _shards(spark, scratch), str(scratch / "flat")
    write, written = flat_table.write_flat_events, []

    def stops(df, to):
        if written:
            raise KeyboardInterrupt
        written.append(to)
        write(df, to)

    monkeypatch.setattr(flat_table, "write_flat_events", stops)
    with pytest.raises(KeyboardInterrupt):
        flat_table.backfill_flat_events(spark, [export], path, "20251210", "20251212")
    monkeypatch.setattr(flat_table, "write_flat_events", write)
    left = flat_table.backfill_flat_events(spark, [export], path, "20251210", "20251212")
    assert left == ["20251211", "20251212"]
    assert flat_table.read_flat_events(spark, path).count() == 10


def test_backfill_daily_run_and_refresh_share_one_table(spark, scratch):
    export, path = _shards(spark, scratch), str(scratch / "flat")
    flat_table.backfill_flat_events(spark, [export], path, "20251210", "20251212")
    daily.normalize_day(spark, [export], path, "2025-12-13")
    new = normalize_events(raw_frame(spark, [raw_event(event_date="20251211", table_suffix="20251211",
                                                       user_pseudo_id="new")]))
    flat_table.refresh_flat_events(new, path)
    stored = flat_table.read_flat_events(spark, path)
    days = {str(r.event_date): r.n for r in stored.groupBy("event_date").agg(F.count("*").alias("n")).collect()}
    assert days == {"2025-12-10": 4, "2025-12-11": 1, "2025-12-12": 3}


def test_mixed_splits_write_few_files(spark, scratch):
    rows = [raw_event(event_date=f"202512{d}", table_suffix="20251212", user_pseudo_id=str(i))
            for d in (10, 11, 12) for i in range(20)]
    flat_table.write_flat_events(normalize_events(raw_frame(spark, rows).repartition(16)), str(scratch / "flat"))
    assert len(list((scratch / "flat").rglob("*.parquet"))) <= 6


def test_report_day_recomputed_to_nothing_loses_its_rows(spark, scratch):
    path = str(scratch / "report")
    day = dt.date(2025, 12, 10)
    schema = "event_date date, final_channel string, revenue double, sessions long"
    report = spark.createDataFrame([(day, "a / b", 10.0, 1)], schema)
    daily.write_report_days(report, path, [day])
    assert daily.read_report(spark, path, report.columns).count() == 1
    daily.write_report_days(report.limit(0), path, [day])
    assert daily.read_report(spark, path, report.columns).count() == 0


def test_refresh_is_idempotent(spark, scratch):
    export = _shards(spark, scratch)
    path = str(scratch / "flat")
    old = raw_frame(spark, [raw_event(event_date=d, table_suffix=d, user_pseudo_id="old") for d in
                            ("20251209", "20251210")])
    flat_table.write_flat_events(normalize_events(old), path)
    new = normalize_events(spark.read.parquet(export).where(F.col("table_suffix") == "20251211"))
    flat_table.refresh_flat_events(new, path)
    once = _rows(flat_table.read_flat_events(spark, path))
    flat_table.refresh_flat_events(new, path)
    assert _rows(flat_table.read_flat_events(spark, path)) == once
    devices = sorted(r[1] for r in once)
    assert devices.count("old") == 1
    assert "late" in devices


def test_quarantine(spark, scratch):
    # Made-up export rows for the test: an impossible date, a suffix of
    # another day and a repeated parameter key.
    rows = [
        raw_event(event_date="20251332", table_suffix="20251332"),
        raw_event(event_date="20251210", table_suffix="intraday_20251211",
                  event_params=[param("a", string="1"), param("b", string="2"), param("b", string="3"),
                                param("a", string="4")]),
        raw_event(),
    ]
    got = daily.quarantine_and_flatten(spark, raw_frame(spark, rows), str(scratch / "q"), str(scratch / "f"))
    reasons = sorted((r.reason, r.repeated_key) for r in got.collect())
    assert reasons == [("bad_date", None), ("repeated_param_key", "b"), ("suffix_mismatch", None)]
    assert flat_table.read_flat_events(spark, str(scratch / "f")).count() == 2


def test_streaming_flattening_survives_restarts(spark, scratch):
    first = [raw_event(user_pseudo_id="a"), raw_event(user_pseudo_id="a")]
    second = [raw_event(user_pseudo_id="b", event_name="purchase")]
    source = scratch / "in"
    source.mkdir()
    raw_frame(spark, first).coalesce(1).write.parquet(str(source / "p0"))
    stream = intraday.read_intraday_stream(spark, str(source / "*"))
    intraday.normalize_intraday(stream, str(scratch / "flat"), str(scratch / "ck"))
    intraday.normalize_intraday(stream, str(scratch / "flat"), str(scratch / "ck"))
    raw_frame(spark, second).coalesce(1).write.parquet(str(source / "p1"))
    intraday.normalize_intraday(intraday.read_intraday_stream(spark, str(source / "*")), str(scratch / "flat"),
                                str(scratch / "ck"))
    stored = flat_table.read_flat_events(spark, str(scratch / "flat"))
    assert sorted(r.user_pseudo_id for r in stored.collect()) == ["a", "a", "b"]


def test_streaming_dedupe_and_totals_across_batches(spark, scratch):
    purchase = raw_event(user_pseudo_id="a", event_name="purchase",
                         ecommerce={"total_item_quantity": 1, "tax_value": None, "unique_items": 1,
                                    "transaction_id": "x", "purchase_revenue": 10.0})
    resent = dict(purchase, event_timestamp=purchase["event_timestamp"] + 1_000_000)
    source = scratch / "in"
    source.mkdir()
    for i, rows in enumerate([[purchase, purchase], [purchase, resent, raw_event(user_pseudo_id=None)]]):
        raw_frame(spark, rows).coalesce(1).write.parquet(str(source / f"p{i}"))
        stream = intraday.read_intraday_stream(spark, str(source / "*"))
        intraday.dedupe_intraday(stream, str(scratch / "distinct"), str(scratch / "ck1"))
        intraday.intraday_totals(stream, str(scratch / "totals"), str(scratch / "ck2"))
    distinct = spark.read.parquet(str(scratch / "distinct"))
    assert distinct.count() == 3
    # far behind the newest row, without an upload offset, and repeated in a later file
    late = raw_event(user_pseudo_id="late", event_timestamp=purchase["event_timestamp"] - 9 * 3600 * 1_000_000,
                     event_server_timestamp_offset=None)
    for i in (2, 3):
        raw_frame(spark, [late, purchase]).coalesce(1).write.parquet(str(source / f"p{i}"))
        stream = intraday.read_intraday_stream(spark, str(source / "*"))
        intraday.dedupe_intraday(stream, str(scratch / "distinct"), str(scratch / "ck1"))
    stored = spark.read.parquet(str(scratch / "distinct"))
    assert (stored.count(), stored.where("user_pseudo_id = 'late'").count()) == (4, 1)
    totals = intraday.intraday_totals_table(spark, str(scratch / "totals")).first()
    assert (totals.events, totals.purchases, totals.revenue, totals.devices) == (5, 4, 40.0, 1)


def test_streaming_totals_keep_a_null_platform_group(spark, scratch):
    source = scratch / "in"
    source.mkdir()
    rows = [raw_event(user_pseudo_id="a", platform=None), raw_event(user_pseudo_id="b", platform=None),
            raw_event(user_pseudo_id="a")]
    raw_frame(spark, rows).coalesce(1).write.parquet(str(source / "p0"))
    intraday.intraday_totals(intraday.read_intraday_stream(spark, str(source / "*")), str(scratch / "t"),
                             str(scratch / "ck"))
    got = {r.platform: (r.events, r.devices) for r in intraday.intraday_totals_table(spark, str(scratch / "t")).collect()}
    assert got == {None: (2, 2), "WEB": (1, 1)}


def test_streaming_totals_without_any_device(spark, scratch):
    source = scratch / "in"
    source.mkdir()
    raw_frame(spark, [raw_event(user_pseudo_id=None)]).coalesce(1).write.parquet(str(source / "p0"))
    intraday.intraday_totals(intraday.read_intraday_stream(spark, str(source / "*")), str(scratch / "t"),
                             str(scratch / "ck"))
    totals = intraday.intraday_totals_table(spark, str(scratch / "t")).first()
    assert (totals.events, totals.devices) == (1, 0)


def test_streamed_report_leaves_final_days_to_the_history(spark, scratch):
    source, history = scratch / "in", str(scratch / "history")
    source.mkdir()
    bought = {"total_item_quantity": 1, "tax_value": None, "unique_items": 1, "transaction_id": "x",
              "purchase_revenue": 10.0}
    row = raw_event(event_date="20251210", table_suffix="20251210", user_pseudo_id="a", event_name="purchase",
                    event_timestamp=micros("2025-12-10T15:00:00"), ecommerce=bought,
                    event_params=[param("ga_session_id", integer=1765378800)])
    flat_table.write_flat_events(normalize_events(raw_frame(spark, [row])), history)
    raw_frame(spark, [row]).coalesce(1).write.parquet(str(source / "p0"))
    intraday.session_attribution_stream(
        intraday.read_intraday_stream(spark, str(source / "*")), lambda: flat_table.read_flat_events(spark, history),
        str(scratch / "flat"), str(scratch / "report"), str(scratch / "ck"))
    report = daily.read_report(spark, str(scratch / "report"))
    assert report.agg(F.sum("total_revenue")).first()[0] == 10.0


@pytest.mark.parametrize("files", ["folder", "file"])
def test_streams_read_an_export_of_one_or_several_files(spark, scratch, files):
    rows = [raw_event(user_pseudo_id=f"d{i % 3}") for i in range(8)]
    table = scratch / "ga_events_intraday.parquet"
    if files == "folder":
        raw_frame(spark, rows).repartition(4).write.parquet(str(table))
    else:
        raw_frame(spark, rows).coalesce(1).write.parquet(str(scratch / "parts"))
        table.write_bytes(next((scratch / "parts").glob("*.parquet")).read_bytes())
    assert catalog.stream_dedupe_intraday(spark, str(scratch)).count() == 3
    assert catalog.stream_normalize_intraday(spark, str(scratch)).count() == 8
    assert catalog.stream_intraday_totals(spark, str(scratch)).first().events == 8


def test_streamed_report_reads_an_export_of_several_files(spark, scratch):
    visit = [raw_event(user_pseudo_id=f"d{i}", event_params=[param("ga_session_id", integer=1765368000)]) for i in range(4)]
    raw_frame(spark, visit).repartition(4).write.parquet(str(scratch / "ga_events_intraday.parquet"))
    earlier = raw_frame(spark, [raw_event(event_date="20251209", event_timestamp=micros("2025-12-09T12:00:00"))])
    normalize_events(earlier).write.parquet(str(scratch / "events_treated.parquet"))
    report = catalog.stream_session_attribution(spark, str(scratch))
    assert [(r.event_date, r.sessions) for r in report.collect()] == [(dt.date(2025, 12, 10), 4)]


def test_streams_accept_an_export_without_rows(spark, scratch):
    export, history = str(scratch / "ga_events_intraday.parquet"), str(scratch / "events_treated.parquet")
    raw_frame(spark, []).write.parquet(export)
    normalize_events(raw_frame(spark, [])).write.parquet(history)
    assert catalog.stream_session_attribution(spark, str(scratch)).count() == 0
    assert catalog.stream_dedupe_intraday(spark, str(scratch)).count() == 0
    assert catalog.stream_normalize_intraday(spark, str(scratch)).count() == 0
    assert catalog.stream_intraday_totals(spark, str(scratch)).count() == 0
