"""Literals and report presets.

Every constant that decides a result lives here, so a report preset is a
plain value that can be printed, compared and varied in tests.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# Attribution lookback between session starts, in seconds (30 days).
LOOKBACK_SECONDS = 2_592_000
# A missing session id may borrow the next id of the same device and day when
# that id is at most this many seconds ahead of the event.
SESSION_ID_TOLERANCE_SECONDS = 1_800
# Days of history read before a report period so that sessions can inherit.
DEFAULT_PAD_DAYS = 30

# Channel strings are "<source> / <medium>".
CHANNEL_SEPARATOR = " / "
DIRECT = "(direct) / (none)"
NOT_SET = "(not set)"

# Placeholder the export writes for unknown tags, compared exactly per field.
SENTINEL = "Data Not Available"
# The same placeholder for a whole channel, compared after lower-casing.
SENTINEL_PAIR = "data not available / data not available"

# Vendor session channels that carry no information and yield to ours.
UNINFORMATIVE_VENDOR_CHANNELS = ("(not set) / (not set)", "google / organic", DIRECT)
# Ad-serving frames that hide the real paid-search click.
SAFEFRAME_MARKER = "safeframe.googlesyndication"
SAFEFRAME_RELABEL = "google / cpc"

# Transaction ids that are not real orders (SQL LIKE patterns, case-sensitive).
JUNK_TRANSACTION_PATTERNS = ("%nao_aplicavel%", "%(not set)%")

# Event names that open a device's first visit (web) or first open (app).
FIRST_VISIT_EVENTS = ("first_visit", "first_open")
PURCHASE_EVENT = "purchase"
WEB_PLATFORM = "WEB"

# Width of the ordered slices used by the skew-safe window scans.
EVENT_SCAN_BUCKET_MICROS = 600 * 1_000_000
SESSION_SCAN_BUCKET_SECONDS = 3_600
# Rows of one key above which the scans give that key narrower slices.
HOT_KEY_ROWS = 2_000_000


@dataclass(frozen=True)
class ReportConfig:
    """One attribution report: what history it reads and how it credits.

    channel_mode: "field_sentinel_utm" blanks the sentinel per field and falls
    back to UTM tags from the page URL; "pair_sentinel" blanks a channel whose
    two halves are both the sentinel (any case) and never uses UTM tags.
    identity: "device" credits within a device; "blended" also credits across
    the devices of a logged-in user.
    purchase_mode: "events" counts purchase events; "transactions" counts
    distinct real transaction ids.
    """

    start: dt.date
    end: dt.date
    pad_days: int = DEFAULT_PAD_DAYS
    lookback_seconds: int = LOOKBACK_SECONDS
    tolerance_seconds: int = SESSION_ID_TOLERANCE_SECONDS
    channel_mode: str = "field_sentinel_utm"
    decode_utm: bool = True
    identity: str = "device"
    history_platform: str | None = WEB_PLATFORM
    metrics_platform: str | None = WEB_PLATFORM
    output_platform: str | None = None
    split_by_platform: bool = False
    purchase_mode: str = "events"
    revenue_includes_shipping: bool = False
    shipping_on_all_events: bool = False
    one_row_per_session: bool = False
    repaired_metric_key: bool = False
    keep_hyphens: bool = False
    session_attribution_dim: bool = True
    device_channel_dim: bool = False
    hot_key_rows: int = HOT_KEY_ROWS

    @property
    def history_start(self) -> dt.date:
        return self.start - dt.timedelta(days=self.pad_days)

    def with_(self, **changes) -> "ReportConfig":
        return replace(self, **changes)


def as_date(value) -> dt.date:
    """Accept a date, a datetime or an ISO string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def daily_preset(run_date) -> ReportConfig:
    """Yesterday's device report: 31 days of web history, distinct orders."""
    run = as_date(run_date)
    day = run - dt.timedelta(days=1)
    return ReportConfig(
        start=day,
        end=day,
        pad_days=30,
        channel_mode="pair_sentinel",
        purchase_mode="transactions",
        session_attribution_dim=False,
    )


def range_preset(start, end) -> ReportConfig:
    """Device report over a period with UTM fallback."""
    return ReportConfig(start=as_date(start), end=as_date(end))


def blended_preset(start, end) -> ReportConfig:
    """Cross-device report: all platforms donate, only web is reported."""
    return ReportConfig(
        start=as_date(start),
        end=as_date(end),
        identity="blended",
        history_platform=None,
        metrics_platform=None,
        output_platform=WEB_PLATFORM,
    )
