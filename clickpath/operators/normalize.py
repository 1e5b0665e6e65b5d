"""Raw nested export rows to the 74-column flat event table.

Every step is a narrow projection: no shuffle, no explode. The parameter array
is turned into its key list once per row and every parameter column is one
array_position lookup into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.config import FIRST_VISIT_EVENTS
from clickpath.functions import epoch_seconds, param_keys, param_value, parse_export_date
from clickpath.schemas import FLAT_COLUMNS, PARAM_COLUMNS

ID_COLUMNS = ("event_timestamp", "user_pseudo_id", "event_name")
_KEYS = "_param_keys"

# Output name → raw field for the columns lifted unchanged from nested records.
STRUCT_FIELDS = (
    ("privacy_info_analytics_storage", "privacy_info.analytics_storage"),
    ("privacy_info_ads_storage", "privacy_info.ads_storage"),
    ("privacy_info_uses_transient_token", "privacy_info.uses_transient_token"),
    ("state", "geo.region"),
    ("city", "geo.city"),
    ("device_category", "device.category"),
    ("operating_system", "device.operating_system"),
    ("browser", "device.browser"),
    ("first_user_campaign_name", "traffic_source.name"),
    ("first_user_medium", "traffic_source.medium"),
    ("first_user_source", "traffic_source.source"),
    ("session_traffic_source_campaign_id", "session_traffic_source_last_click.manual_campaign.campaign_id"),
    ("session_traffic_source_campaign_name", "session_traffic_source_last_click.manual_campaign.campaign_name"),
    ("session_traffic_source_source", "session_traffic_source_last_click.manual_campaign.source"),
    ("session_traffic_source_medium", "session_traffic_source_last_click.manual_campaign.medium"),
    ("session_traffic_source_term", "session_traffic_source_last_click.manual_campaign.term"),
    ("session_traffic_source_content", "session_traffic_source_last_click.manual_campaign.content"),
    ("collected_traffic_source_manual_source", "collected_traffic_source.manual_source"),
    ("collected_traffic_source_manual_medium", "collected_traffic_source.manual_medium"),
    ("collected_traffic_source_manual_campaign_name", "collected_traffic_source.manual_campaign_name"),
    ("CONTEUDO_ANUNCIO", "collected_traffic_source.manual_content"),
    ("KEYWORD", "collected_traffic_source.manual_term"),
    ("gclid", "collected_traffic_source.gclid"),
    ("ec_total_item_quantity", "ecommerce.total_item_quantity"),
    ("ec_tax_value", "ecommerce.tax_value"),
    ("ec_unique_items", "ecommerce.unique_items"),
    ("ec_transaction_id", "ecommerce.transaction_id"),
    ("ec_purchase_revenue", "ecommerce.purchase_revenue"),
)


def _with_keys(raw: DataFrame) -> DataFrame:
    return raw.withColumn(_KEYS, param_keys(F.col("event_params")))


def _param(name: str, strict: bool = False) -> Column:
    for column, key, slot in PARAM_COLUMNS:
        if column == name:
            return param_value(F.col("event_params"), F.col(_KEYS), key, slot, strict)
    raise KeyError(name)


def time_columns() -> dict[str, Column]:
    return {
        "event_date": parse_export_date(F.col("event_date")),
        "event_timestamp_seconds": epoch_seconds(F.col("event_timestamp")),
    }


def struct_columns() -> dict[str, Column]:
    return {name: F.col(path) for name, path in STRUCT_FIELDS}


def param_columns(strict: bool = False) -> dict[str, Column]:
    return {name: _param(name, strict) for name, _, _ in PARAM_COLUMNS}


def platform_column() -> Column:
    """'web' when the lower-cased platform is 'web', else 'app' (NULL too)."""
    return F.when(F.lower(F.col("platform")) == "web", "web").otherwise("app")


def device_channel_column() -> Column:
    platform = F.lower(F.col("platform"))
    category = F.lower(F.col("device.category"))
    return (
        F.when(platform.isin("ios", "android"), "App")
        .when((platform == "web") & (category == "desktop"), "Site Desktop")
        .when((platform == "web") & category.isin("mobile", "tablet"), "Site Mobile")
    )


class _Tags:
    """Manual tags and click ids collected on an event."""

    def __init__(self) -> None:
        tags = F.col("collected_traffic_source")
        self.source = tags["manual_source"]
        self.medium = tags["manual_medium"]
        self.campaign = tags["manual_campaign_name"]
        self.gclid = tags["gclid"]
        self.dclid = tags["dclid"]
        self.first_visit = F.col("event_name").isin(*FIRST_VISIT_EVENTS)
        self.google_organic_click = (
            (self.source == "google") & self.medium.isin("organic", "youtube") & self.gclid.isNotNull()
        )
        url = _param("ep_page_location")
        self.paid_search_click = self.gclid.isNotNull() | url.contains("gbraid") | url.contains("wbraid")
        self.display_click = self.dclid.isNotNull() & self.gclid.isNull()


def source_column() -> Column:
    t = _Tags()
    return (
        F.when(t.first_visit & t.source.isNull(), F.col("traffic_source.source"))
        .when(t.google_organic_click, "google")
        .when(t.paid_search_click, "google")
        .when(t.display_click, "dbm")
        .otherwise(t.source)
    )


def medium_column() -> Column:
    t = _Tags()
    return (
        F.when(t.first_visit & t.medium.isNull(), F.col("traffic_source.medium"))
        .when(t.google_organic_click, "cpc")
        .when(t.paid_search_click, "cpc")
        .when(t.display_click, "cpm")
        .otherwise(t.medium)
    )


def campaign_column() -> Column:
    """Campaign rules differ: no rule for gclid alone or gbraid/wbraid."""
    t = _Tags()
    return (
        F.when(t.first_visit & t.campaign.isNull(), F.col("traffic_source.name"))
        .when(t.google_organic_click, "(cpc)")
        .when(t.display_click, "(cpm)")
        .otherwise(t.campaign)
    )


def _identified(raw: DataFrame, columns: dict[str, Column], keys: bool = False) -> DataFrame:
    source = _with_keys(raw) if keys else raw
    return source.select(*ID_COLUMNS, *[c.alias(n) for n, c in columns.items()])


def derive_event_time(raw: DataFrame) -> DataFrame:
    """Export date parsed from YYYYMMDD and event time floored to seconds."""
    return _identified(raw, time_columns())


def flatten_event_structs(raw: DataFrame) -> DataFrame:
    """Consent, geo, device, traffic-source and ecommerce fields as columns."""
    return _identified(raw, struct_columns())


def extract_event_params(raw: DataFrame, strict: bool = False) -> DataFrame:
    """The 32 known parameters as typed columns, first entry per key (with
    strict, a repeated known key fails the job)."""
    return _identified(raw, param_columns(strict), keys=True)


def classify_platform(raw: DataFrame) -> DataFrame:
    return _identified(raw, {"platform": F.col("platform"), "origem_dados": platform_column()})


def classify_device_channel(raw: DataFrame) -> DataFrame:
    return _identified(
        raw,
        {
            "platform": F.col("platform"),
            "device_category": F.col("device.category"),
            "canal_dispositivo": device_channel_column(),
        },
    )


def resolve_source(raw: DataFrame) -> DataFrame:
    return _identified(raw, {"treated_manual_source": source_column()}, keys=True)


def resolve_medium(raw: DataFrame) -> DataFrame:
    return _identified(raw, {"treated_manual_medium": medium_column()}, keys=True)


def resolve_campaign(raw: DataFrame) -> DataFrame:
    return _identified(raw, {"treated_manual_campaign_name": campaign_column()}, keys=True)


def normalize_events(raw: DataFrame, strict: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """All 74 flat columns in stored order, one row per raw row; keep names
    raw columns carried along after them."""
    columns: dict[str, Column] = {
        "user_pseudo_id": F.col("user_pseudo_id"),
        "user_id": F.col("user_id"),
        "event_name": F.col("event_name"),
        "event_timestamp": F.col("event_timestamp"),
        "is_active_user": F.col("is_active_user"),
        "platform": F.col("platform"),
        "stream_id": F.col("stream_id"),
        "origem_dados": platform_column(),
        "treated_manual_source": source_column(),
        "treated_manual_medium": medium_column(),
        "treated_manual_campaign_name": campaign_column(),
        "canal_dispositivo": device_channel_column(),
    }
    columns.update(time_columns())
    columns.update(struct_columns())
    columns.update(param_columns(strict))
    return _with_keys(raw).select(*[columns[name].alias(name) for name in FLAT_COLUMNS], *keep)
