"""Flattening of raw rows: parameters, classification and source repair."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from rows import param, raw_event, raw_frame

from clickpath.operators import normalize
from clickpath.schemas import FLAT_COLUMNS


def _tags(**values):
    tags = dict.fromkeys(
        ["manual_source", "manual_medium", "manual_campaign_name", "manual_content", "manual_term", "gclid", "dclid"]
    )
    tags.update(values)
    return tags


def _one(spark, **fields):
    return normalize.normalize_events(raw_frame(spark, [raw_event(**fields)])).first()


def test_flat_table_has_74_columns_in_order(spark):
    flat = normalize.normalize_events(raw_frame(spark, [raw_event()]))
    assert flat.columns == list(FLAT_COLUMNS)
    assert len(flat.columns) == 74


def test_row_count_is_unchanged_with_repeats(spark):
    rows = [raw_event(), raw_event(), raw_event(event_name="purchase")]
    assert normalize.normalize_events(raw_frame(spark, rows)).count() == 3


def test_event_time(spark):
    row = _one(spark, event_date="20251210", event_timestamp=-1)
    assert row.event_date == dt.date(2025, 12, 10)
    assert row.event_timestamp_seconds == -1


def test_invalid_export_date_fails(spark):
    # 2025-13-01 is made up for the test: month 13 does not exist.
    with pytest.raises(PySparkException):
        normalize.derive_event_time(raw_frame(spark, [raw_event(event_date="20251301")])).collect()


def test_parameters_first_entry_wins_and_slots_are_typed(spark):
    params = [
        param("shipping", integer=5),
        param("ga_session_id", integer=11),
        param("ga_session_id", integer=22),
        param("value", double=2.5),
        param("session_engaged", string="1"),
        param("Page_location", string="https://wrong.case/"),
    ]
    row = _one(spark, event_params=params)
    assert row.ep_shipping is None
    assert row.ep_ga_session_id == 11
    assert row.ep_value == 2.5
    assert row.ep_string_session_engaged == "1"
    assert row.ep_int_session_engaged is None
    assert row.ep_page_location is None


@pytest.mark.parametrize("params", [[], None])
def test_empty_or_null_parameters(spark, params):
    row = _one(spark, event_params=params)
    assert row.ep_page_location is None and row.ep_ga_session_id is None


@pytest.mark.parametrize(
    "platform, category, origem, canal",
    [
        (None, "desktop", "app", None),
        ("WEB", "smart tv", "web", None),
        ("web", "Desktop", "web", "Site Desktop"),
        ("WEB", "tablet", "web", "Site Mobile"),
        ("IOS", None, "app", "App"),
        ("Android", "mobile", "app", "App"),
    ],
)
def test_platform_and_device_channel(spark, platform, category, origem, canal):
    device = {"category": category, "operating_system": None, "browser": None}
    row = _one(spark, platform=platform, device=device)
    assert (row.origem_dados, row.canal_dispositivo) == (origem, canal)


FIRST_TOUCH = {"name": "first_campaign", "medium": "first_medium", "source": "first_source"}


@pytest.mark.parametrize(
    "event_name, tags, url, expected",
    [
        ("page_view", _tags(manual_source="google", manual_medium="organic", gclid="g"), None, ("google", "cpc", "(cpc)")),
        ("page_view", _tags(manual_source="google", manual_medium="youtube", gclid="g", manual_campaign_name="c"), None,
         ("google", "cpc", "(cpc)")),
        ("page_view", _tags(gclid="g"), None, ("google", "cpc", None)),
        ("page_view", _tags(dclid="d"), None, ("dbm", "cpm", "(cpm)")),
        ("page_view", _tags(dclid="d"), "https://s/?wbraid=1", ("google", "cpc", "(cpm)")),
        ("page_view", _tags(manual_source="meta", manual_medium="paid"), "https://s/?gbraid=1", ("google", "cpc", None)),
        ("first_visit", _tags(gclid="g"), None, ("first_source", "first_medium", "first_campaign")),
        ("first_open", _tags(manual_source="push"), None, ("push", "first_medium", "first_campaign")),
        ("page_view", _tags(manual_source="meta", manual_medium="paid", manual_campaign_name="c1"), None,
         ("meta", "paid", "c1")),
        ("page_view", None, None, (None, None, None)),
    ],
)
def test_source_medium_campaign_rules(spark, event_name, tags, url, expected):
    params = [param("page_location", string=url)] if url else []
    row = _one(spark, event_name=event_name, collected_traffic_source=tags, traffic_source=FIRST_TOUCH,
               event_params=params)
    assert (row.treated_manual_source, row.treated_manual_medium, row.treated_manual_campaign_name) == expected


def test_first_visit_rule_beats_click_id_even_when_null(spark):
    row = _one(spark, event_name="first_visit", collected_traffic_source=_tags(gclid="g"), traffic_source=None)
    assert row.treated_manual_source is None and row.treated_manual_medium is None


def test_flattening_needs_no_shuffle(spark):
    plan = normalize.normalize_events(raw_frame(spark, [raw_event()]))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_strict_extraction_fails_on_a_repeated_key(spark):
    raw = raw_frame(spark, [raw_event(event_params=[param("coupon", string="a"), param("coupon", string="b")])])
    assert normalize.extract_event_params(raw).first().ep_coupon == "a"
    with pytest.raises(PySparkException):
        normalize.extract_event_params(raw, strict=True).collect()
