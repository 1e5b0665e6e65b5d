"""Revenue per campaign, keyword and ad content under last-click credit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.config import ReportConfig
from clickpath.operators.credit import FIRST, LAST, START, default_direct, lookback_device
from clickpath.operators.metrics import channel_report, join_session_metrics
from clickpath.operators.sessions import DEVICE, session_summary_aggregates, session_table
from clickpath.plans.reports import in_period, keyed_events, period_metrics
from clickpath.runtime import materialize

# Report column → the flat column it shows.
TAGS = {"campaign": "treated_manual_campaign_name", "keyword": "KEYWORD", "ad_content": "CONTEUDO_ANUNCIO"}


def tags_column() -> Column:
    """An event's tags as a struct whose order puts NULLs last."""
    fields = []
    for name, column in TAGS.items():
        fields += [F.col(column).isNull().alias(f"no_{name}"), F.col(column).alias(name)]
    return F.struct(*fields)


def descending(text: Column) -> Column:
    """A string that sorts in the opposite order of text, NULL lowest.

    Each hex digit of the text is turned into its complement; the closing G,
    above all digits, puts a text before those that continue it."""
    return F.concat(F.translate(F.hex(text), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("G"))


def first_tags_column() -> Column:
    """Tags of the session's first event; the smallest where events tie."""
    channel = F.col("manual_traffic_source")
    return F.min(F.struct("event_timestamp", channel.isNull(), channel, tags_column().alias("tags")))["tags"]


def last_tags_column() -> Column:
    """Tags of the session's last event with a channel; the smallest where events tie."""
    channel = F.col("manual_traffic_source")
    order = [descending(F.col(column)) for column in TAGS.values()]
    touch = F.struct("event_timestamp", channel, *order, tags_column().alias("tags"))
    return F.max(F.when(channel.isNotNull(), touch))["tags"]


def campaign_report(flat: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Money, purchases, sessions and devices per day, channel and the tags of
    the event that supplied the channel (all NULL for direct sessions).

    Each session counts once, whatever its vendor channels.
    """
    keyed = keyed_events(flat, cfg, extra=tuple(TAGS.values()))
    aggregates = [*session_summary_aggregates(), first_tags_column().alias("_own"), last_tags_column().alias("_last")]
    sessions = materialize(session_table(keyed, aggregates))
    donors = (
        sessions.where(F.col(LAST).isNotNull())
        .groupBy(DEVICE, F.col(START).alias("attribution_second"), F.col(LAST).alias("session_attribution"))
        .agg(F.min("_last").alias("_donor"))
    )
    credited = in_period(lookback_device(sessions, cfg.lookback_seconds, cfg.hot_key_rows), cfg)
    credited = credited.join(donors, [DEVICE, "attribution_second", "session_attribution"], "left")
    tags = F.when(F.col(FIRST).isNotNull(), F.col("_own")).otherwise(F.col("_donor"))
    tagged = credited.withColumn("_tags", tags).select("*", *(F.col(f"_tags.{name}") for name in TAGS))
    joined = join_session_metrics(period_metrics(flat, cfg), default_direct(tagged, "session_attribution"))
    dims = ("event_date", "session_attribution", *TAGS)
    return channel_report(joined, dims).select(*dims, "total_revenue", "shipping", "purchases", "sessions", "users")
