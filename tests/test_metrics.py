"""Session metrics, the session join and the channel report."""

from __future__ import annotations

from pyspark.sql import functions as F
from rows import flat_event, flat_frame

from clickpath.operators import metrics

T = 1_765_360_800


def _event(name="page_view", sid=T, device="d", **fields):
    return flat_event(event_time="2025-12-10T10:00:00", user_pseudo_id=device, ep_ga_session_id=sid,
                      event_name=name, **fields)


def test_distinct_real_transactions(spark):
    ids = ["x1", "x1", "(not set)", "nao-aplicavel", None, "nao_aplicavel_2"]
    rows = [_event("purchase", ec_transaction_id=i) for i in ids] + [_event("add_to_cart", ec_transaction_id="x9")]
    got = metrics.count_distinct_transactions(flat_frame(spark, rows)).first()
    assert got.purchases == 2  # x1 and x9; '-' and '_' both match the one-character wildcard


def test_purchase_events_count_repeats(spark):
    rows = [_event("purchase"), _event("purchase"), _event("page_view")]
    assert metrics.count_purchase_events(flat_frame(spark, rows)).first().purchases == 2


def test_events_without_a_stored_key_are_left_out(spark):
    rows = [_event("purchase", sid=None, ec_purchase_revenue=10.0), _event("purchase", device=None)]
    assert metrics.session_metrics(flat_frame(spark, rows)).count() == 0


def test_shipping_counts_on_purchases_only_and_sums_stay_null(spark):
    rows = [
        _event("purchase", ep_shipping=None, ec_purchase_revenue=None),
        _event("purchase", ep_shipping=None, ec_purchase_revenue=None),
    ]
    got = metrics.session_metrics(flat_frame(spark, rows)).first()
    assert got.shipping is None and got.total_revenue is None
    rows.append(_event("page_view", ep_shipping=7.0))
    got = metrics.session_metrics(flat_frame(spark, rows)).first()
    assert got.shipping == 0.0
    got = metrics.session_metrics(flat_frame(spark, rows), shipping_on_all_events=True,
                                  revenue_includes_shipping=True).first()
    assert got.shipping == 7.0 and got.total_revenue is None


def test_a_session_with_two_vendor_channels_repeats_its_money(spark):
    metric_rows = spark.createDataFrame(
        [("dX", "d", 1, 100.0, 0.0)], "session_id string, user_pseudo_id string, purchases long, total_revenue double, shipping double"
    )
    session_rows = spark.createDataFrame(
        [("dX", "d", None, "x / y", "x / y"), ("dX", "d", "(direct) / (none)", "x / y", "x / y")],
        "session_id string, user_pseudo_id string, ga_session_attr string, session_attribution string, final_session_attribution string",
    ).withColumn("event_date", F.lit("2025-12-10").cast("date"))
    report = metrics.channel_report(metrics.join_session_metrics(metric_rows, session_rows)).first()
    assert (report.total_revenue, report.sessions, report.purchases, report.users) == (200.0, 1, 2, 1)
