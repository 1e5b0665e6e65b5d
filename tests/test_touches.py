"""Touch channels: sentinel handling, '(not set)' fill, UTM extraction."""

from __future__ import annotations

import pytest
from rows import flat_event, flat_frame

from clickpath.operators import touches


def _flat(spark, **fields):
    return flat_frame(spark, [flat_event(event_time="2025-12-10T10:00:00", user_pseudo_id="d1", **fields)])


@pytest.mark.parametrize(
    "source, medium, field_channel, pair_channel",
    [
        ("Data Not Available", "cpc", "(not set) / cpc", "Data Not Available / cpc"),
        ("data not available", "DATA NOT AVAILABLE", "data not available / DATA NOT AVAILABLE", None),
        ("Data Not Available", "Data Not Available", None, None),
        ("bing", None, "bing / (not set)", "bing / (not set)"),
        (None, "email", "(not set) / email", "(not set) / email"),
        ("", "x", " / x", " / x"),
        (None, None, None, None),
    ],
)
def test_sentinels_and_fill(spark, source, medium, field_channel, pair_channel):
    flat = _flat(spark, treated_manual_source=source, treated_manual_medium=medium)
    assert touches.compose_channels(flat).first().manual_traffic_source == field_channel
    assert touches.null_sentinel_pair(flat).first().manual_traffic_source == pair_channel


# Made-up page URLs for the test, some with deliberately malformed escapes
# (%2 cut short, %C3%28 not valid UTF-8).
@pytest.mark.parametrize(
    "url, decoded, raw",
    [
        ("https://s/?utm_source=a%26b&utm_medium=c#top", ("a", "c#top"), ("a%26b", "c#top")),
        ("https://s/?utm_source=insta%20gram&utm_medium=social", ("insta gram", "social"), ("insta%20gram", "social")),
        ("https://s/?utm_source=a+b&utm_medium=c", ("a+b", "c"), ("a+b", "c")),
        ("https://s/?utm_source=solo", ("solo", None), ("solo", None)),
        ("https://s/?utm_source=&utm_medium=email", ("", "email"), ("", "email")),
        ("https://s/?UTM_SOURCE=x&utm_medium=y", (None, "y"), (None, "y")),
        ("https://s/?utm_source=q%2&utm_medium=c%20d", ("q%2", "c%20d"), ("q%2", "c%20d")),
        ("https://s/?utm_source=%C3%28&utm_medium=m", ("%C3%28", "m"), ("%C3%28", "m")),
        ("https://s/?utm_source=cupom%E2%9C%93&utm_medium=paid", ("cupom✓", "paid"), ("cupom%E2%9C%93", "paid")),
        ("https://s/?utm_source=a&utm_source=b&utm_medium=c&utm_medium=d", ("a", "c"), ("a", "c")),
        (None, (None, None), (None, None)),
    ],
)
def test_utm_extraction(spark, url, decoded, raw):
    flat = _flat(spark, ep_page_location=url)
    got = touches.extract_utm(flat, decode=True).first()
    assert (got.utm_source, got.utm_medium) == decoded
    got = touches.extract_utm(flat, decode=False).first()
    assert (got.utm_source, got.utm_medium) == raw


def test_utm_fallback_only_when_manual_channel_missing(spark):
    url = "https://s/?utm_source=insta&utm_medium=social"
    tagged = _flat(spark, treated_manual_source="news", treated_manual_medium="email", ep_page_location=url)
    untagged = _flat(spark, ep_page_location=url)
    half = _flat(spark, ep_page_location="https://s/?utm_source=insta")
    assert touches.fallback_to_utm(tagged).first().manual_traffic_source == "news / email"
    assert touches.fallback_to_utm(untagged).first().manual_traffic_source == "insta / social"
    assert touches.fallback_to_utm(half).first().manual_traffic_source is None


def test_vendor_channel_needs_both_halves(spark):
    flat = _flat(spark, session_traffic_source_source="google", session_traffic_source_medium=None)
    assert touches.event_touches(flat).first().ga_session_attr is None
