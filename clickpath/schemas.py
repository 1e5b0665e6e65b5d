"""Schemas of the raw export and of the flat event table."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


PARAM_VALUE = _struct(
    ("string_value", S), ("int_value", L), ("float_value", D), ("double_value", D)
)
EVENT_PARAMS = T.ArrayType(_struct(("key", S), ("value", PARAM_VALUE)), True)

# One nested row per logged event, as the daily and intraday shards store it.
RAW_EVENT_SCHEMA = _struct(
    ("event_date", S),
    ("event_timestamp", L),
    ("event_name", S),
    ("event_params", EVENT_PARAMS),
    ("event_server_timestamp_offset", L),
    ("user_id", S),
    ("user_pseudo_id", S),
    ("privacy_info", _struct(("analytics_storage", S), ("ads_storage", S), ("uses_transient_token", S))),
    ("is_active_user", T.BooleanType()),
    ("device", _struct(("category", S), ("operating_system", S), ("browser", S))),
    ("geo", _struct(("region", S), ("city", S))),
    ("stream_id", S),
    ("platform", S),
    ("traffic_source", _struct(("name", S), ("medium", S), ("source", S))),
    (
        "collected_traffic_source",
        _struct(
            ("manual_source", S),
            ("manual_medium", S),
            ("manual_campaign_name", S),
            ("manual_content", S),
            ("manual_term", S),
            ("gclid", S),
            ("dclid", S),
        ),
    ),
    (
        "session_traffic_source_last_click",
        _struct(
            (
                "manual_campaign",
                _struct(
                    ("campaign_id", S),
                    ("campaign_name", S),
                    ("source", S),
                    ("medium", S),
                    ("term", S),
                    ("content", S),
                ),
            )
        ),
    ),
    (
        "ecommerce",
        _struct(
            ("total_item_quantity", L),
            ("tax_value", D),
            ("unique_items", L),
            ("transaction_id", S),
            ("purchase_revenue", D),
        ),
    ),
    ("table_suffix", S),
)

# Parameters pivoted into the flat table: (column, parameter key, value slot),
# in the order the columns appear.
PARAM_COLUMNS = (
    ("ep_page_location", "page_location", "string"),
    ("ep_page_referrer", "page_referrer", "string"),
    ("ep_page_title", "page_title", "string"),
    ("ep_application", "application", "string"),
    ("ep_engaged_session_event", "engaged_session_event", "int"),
    ("ep_ga_session_id", "ga_session_id", "int"),
    ("ep_ga_session_number", "ga_session_number", "int"),
    ("ep_content_type", "content_type", "string"),
    ("ep_search_term", "search_term", "string"),
    ("ep_payment_type", "payment_type", "string"),
    ("ep_shipping_tier", "shipping_tier", "string"),
    ("ep_int_session_engaged", "session_engaged", "int"),
    ("ep_string_session_engaged", "session_engaged", "string"),
    ("ep_firebase_screen", "firebase_screen", "string"),
    ("ep_firebase_screen_class", "firebase_screen_class", "string"),
    ("ep_method", "method", "string"),
    ("ep_coupon", "coupon", "string"),
    ("ep_engagement_time_msec", "engagement_time_msec", "int"),
    ("ep_shipping", "shipping", "double"),
    ("ep_tax", "tax", "double"),
    ("ep_item_list", "item_list", "string"),
    ("ep_item_list_id", "item_list_id", "string"),
    ("ep_item_list_name", "item_list_name", "string"),
    ("ep_item_id", "item_id", "string"),
    ("ep_content_group", "content_group", "string"),
    ("ep_creative_name", "creative_name", "string"),
    ("ep_creative_slot", "creative_slot", "string"),
    ("ep_promotion_id", "promotion_id", "string"),
    ("ep_promotion_name", "promotion_name", "string"),
    ("ep_currency", "currency", "string"),
    ("ep_value", "value", "double"),
    ("ep_transaction_id", "transaction_id", "string"),
)

SLOT_TYPES = {"string": S, "int": L, "double": D}

# The flat table, column by column in its stored order.
FLAT_FIELDS = (
    [
        ("event_date", T.DateType()),
        ("user_pseudo_id", S),
        ("user_id", S),
        ("event_name", S),
        ("event_timestamp", L),
        ("event_timestamp_seconds", L),
        ("is_active_user", T.BooleanType()),
        ("privacy_info_analytics_storage", S),
        ("privacy_info_ads_storage", S),
        ("privacy_info_uses_transient_token", S),
        ("state", S),
        ("city", S),
        ("platform", S),
        ("origem_dados", S),
        ("device_category", S),
        ("operating_system", S),
        ("browser", S),
        ("stream_id", S),
        ("first_user_campaign_name", S),
        ("first_user_medium", S),
        ("first_user_source", S),
        ("session_traffic_source_campaign_id", S),
        ("session_traffic_source_campaign_name", S),
        ("session_traffic_source_source", S),
        ("session_traffic_source_medium", S),
        ("session_traffic_source_term", S),
        ("session_traffic_source_content", S),
        ("collected_traffic_source_manual_source", S),
        ("collected_traffic_source_manual_medium", S),
        ("collected_traffic_source_manual_campaign_name", S),
        ("CONTEUDO_ANUNCIO", S),
        ("KEYWORD", S),
        ("gclid", S),
        ("treated_manual_source", S),
        ("treated_manual_medium", S),
        ("treated_manual_campaign_name", S),
        ("canal_dispositivo", S),
    ]
    + [(name, SLOT_TYPES[slot]) for name, _, slot in PARAM_COLUMNS]
    + [
        ("ec_total_item_quantity", L),
        ("ec_tax_value", D),
        ("ec_unique_items", L),
        ("ec_transaction_id", S),
        ("ec_purchase_revenue", D),
    ]
)
FLAT_COLUMNS = tuple(name for name, _ in FLAT_FIELDS)
FLAT_SCHEMA = _struct(*FLAT_FIELDS)

# The columns returned by the jobs that write the flat table; the table itself
# always holds all of FLAT_COLUMNS.
FLAT_SUMMARY_COLUMNS = (
    "event_date",
    "user_pseudo_id",
    "user_id",
    "event_name",
    "event_timestamp",
    "event_timestamp_seconds",
    "platform",
    "origem_dados",
    "session_traffic_source_source",
    "session_traffic_source_medium",
    "CONTEUDO_ANUNCIO",
    "KEYWORD",
    "treated_manual_source",
    "treated_manual_medium",
    "treated_manual_campaign_name",
    "canal_dispositivo",
    "ep_page_location",
    "ep_ga_session_id",
    "ep_shipping",
    "ep_value",
    "ep_transaction_id",
    "ec_transaction_id",
    "ec_purchase_revenue",
)

# The flat columns that attribution reads.
ATTRIBUTION_COLUMNS = (
    "event_date",
    "user_pseudo_id",
    "user_id",
    "event_name",
    "event_timestamp",
    "platform",
    "session_traffic_source_source",
    "session_traffic_source_medium",
    "treated_manual_source",
    "treated_manual_medium",
    "ep_page_location",
    "ep_ga_session_id",
    "ep_shipping",
    "ec_transaction_id",
    "ec_purchase_revenue",
)

REPORT_COLUMNS = (
    "event_date",
    "final_session_attribution",
    "total_revenue",
    "shipping",
    "sessions",
    "purchases",
    "users",
)
REPORT_SCHEMA = (
    "event_date date, final_session_attribution string, total_revenue double, shipping double, "
    "sessions long, purchases long, users long"
)
