"""Per-event touch channels: the tagged channel, the vendor's and UTM's.

An event is a touch when its manual channel is non-NULL. All of this is a
narrow projection over the flat table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.config import NOT_SET, SENTINEL, SENTINEL_PAIR
from clickpath.functions import channel, decode_url, utm_value

ID_COLUMNS = ("event_timestamp", "user_pseudo_id", "event_name")
_URL = "_utm_url"


def sentinel_fields(source: Column, medium: Column) -> tuple[Column, Column]:
    """Blank each half that is exactly the placeholder, independently."""
    return F.nullif(source, F.lit(SENTINEL)), F.nullif(medium, F.lit(SENTINEL))


def fill_not_set_pair(source: Column, medium: Column) -> tuple[Column, Column]:
    """A half-tagged pair gets '(not set)' for the missing half."""
    filled_source = F.when(source.isNull() & medium.isNotNull(), F.lit(NOT_SET)).otherwise(source)
    filled_medium = F.when(medium.isNull() & source.isNotNull(), F.lit(NOT_SET)).otherwise(medium)
    return filled_source, filled_medium


def sentinel_pair(value: Column) -> Column:
    """Blank a channel whose two halves are the placeholder, in any case."""
    return F.when(F.lower(value) == SENTINEL_PAIR, F.lit(None).cast("string")).otherwise(value)


def vendor_channel() -> Column:
    return channel(F.col("session_traffic_source_source"), F.col("session_traffic_source_medium"))


def manual_channel(mode: str) -> Column:
    """The tagged channel before any UTM fallback.

    "field_sentinel_utm": placeholder blanked per field, then '(not set)' fill.
    "pair_sentinel": '(not set)' fill on the stored fields, then the whole
    channel blanked when both halves are the placeholder.
    """
    source, medium = F.col("treated_manual_source"), F.col("treated_manual_medium")
    if mode == "field_sentinel_utm":
        return channel(*fill_not_set_pair(*sentinel_fields(source, medium)))
    if mode == "pair_sentinel":
        return sentinel_pair(channel(*fill_not_set_pair(source, medium)))
    raise ValueError(f"unknown channel mode {mode!r}")


def _utm_url(decode: bool) -> Column:
    url = F.col("ep_page_location")
    return decode_url(url) if decode else url


def with_event_channels(flat: DataFrame, mode: str = "field_sentinel_utm", decode: bool = True) -> DataFrame:
    """Adds manual_traffic_source (the touch channel) and ga_session_attr."""
    if mode == "pair_sentinel":
        return flat.withColumns(
            {"manual_traffic_source": manual_channel(mode), "ga_session_attr": vendor_channel()}
        )
    with_url = flat.withColumn(_URL, _utm_url(decode))
    utm = channel(utm_value(F.col(_URL), "utm_source"), utm_value(F.col(_URL), "utm_medium"))
    return with_url.withColumns(
        {
            "manual_traffic_source": F.coalesce(manual_channel(mode), utm),
            "ga_session_attr": vendor_channel(),
        }
    ).drop(_URL)


def null_sentinel_fields(flat: DataFrame) -> DataFrame:
    source, medium = sentinel_fields(F.col("treated_manual_source"), F.col("treated_manual_medium"))
    return flat.select(*ID_COLUMNS, source.alias("manual_source"), medium.alias("manual_medium"))


def fill_not_set(flat: DataFrame) -> DataFrame:
    source, medium = fill_not_set_pair(
        *sentinel_fields(F.col("treated_manual_source"), F.col("treated_manual_medium"))
    )
    return flat.select(*ID_COLUMNS, source.alias("manual_source"), medium.alias("manual_medium"))


def null_sentinel_pair(flat: DataFrame) -> DataFrame:
    return flat.select(*ID_COLUMNS, manual_channel("pair_sentinel").alias("manual_traffic_source"))


def extract_utm(flat: DataFrame, decode: bool = True) -> DataFrame:
    """utm_source and utm_medium of the (decoded) page URL."""
    return flat.withColumn(_URL, _utm_url(decode)).select(
        *ID_COLUMNS,
        utm_value(F.col(_URL), "utm_source").alias("utm_source"),
        utm_value(F.col(_URL), "utm_medium").alias("utm_medium"),
    )


def compose_channels(flat: DataFrame, decode: bool = True) -> DataFrame:
    with_url = flat.withColumn(_URL, _utm_url(decode))
    return with_url.select(
        *ID_COLUMNS,
        manual_channel("field_sentinel_utm").alias("manual_traffic_source"),
        vendor_channel().alias("ga_session_attr"),
        channel(utm_value(F.col(_URL), "utm_source"), utm_value(F.col(_URL), "utm_medium")).alias(
            "utm_traffic_source"
        ),
    )


def fallback_to_utm(flat: DataFrame, decode: bool = True) -> DataFrame:
    return with_event_channels(flat, "field_sentinel_utm", decode).select(
        *ID_COLUMNS, "manual_traffic_source"
    )


def event_touches(flat: DataFrame, decode: bool = True) -> DataFrame:
    return with_event_channels(flat, "field_sentinel_utm", decode).select(
        *ID_COLUMNS, "manual_traffic_source", "ga_session_attr"
    )
