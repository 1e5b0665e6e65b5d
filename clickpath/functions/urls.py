"""Page-URL decoding and UTM tag extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT_CHAR = "\ufffd"
ENCODED_REPLACEMENT_CHAR = "%EF%BF%BD"


def _count(text: Column, needle: str) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(needle), F.lit("")))) / len(needle)


def decode_url(url: Column) -> Column:
    """Percent-decode a URL as UTF-8, keeping '+' as it is.

    A malformed escape or bytes that are not valid UTF-8 leave the whole URL
    undecoded. Spark's decoder reads '+' as a space, so '+' is escaped first;
    it raises on a malformed escape (try_ gives NULL) and writes U+FFFD for
    invalid UTF-8, which shows up as more replacement characters than the
    input held literally or encoded.
    """
    decoded = F.try_url_decode(F.replace(url, F.lit("+"), F.lit("%2B")))
    expected = _count(url, REPLACEMENT_CHAR) + _count(F.upper(url), ENCODED_REPLACEMENT_CHAR)
    valid = decoded.isNotNull() & (
        ~decoded.contains(REPLACEMENT_CHAR) | (_count(decoded, REPLACEMENT_CHAR) == expected)
    )
    return F.when(url.isNull(), F.lit(None).cast("string")).when(valid, decoded).otherwise(url)


def utm_value(url: Column, name: str) -> Column:
    """Text after the first '<name>=' up to the next '&' or the end.

    '' when the value is empty, NULL when the marker is absent or the URL is
    NULL. The marker is a case-sensitive substring and '#' stays in the value.
    """
    marker = f"{name}="
    position = F.instr(url, marker)
    rest = F.substr(url, position + len(marker))
    return F.when(position > 0, F.substring_index(rest, "&", 1))
