"""Channel strings and transaction-id hygiene."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickpath.config import CHANNEL_SEPARATOR, JUNK_TRANSACTION_PATTERNS


def channel(source: Column, medium: Column) -> Column:
    """'<source> / <medium>', NULL when either half is NULL."""
    return F.concat(source, F.lit(CHANNEL_SEPARATOR), medium)


def cut_at_hyphen(second: Column, value: Column, keep_hyphens: bool = False) -> Column:
    """Unpack a channel that was packed as '<second>-<channel>'.

    By default the packed text is split on every '-' and the second piece is
    kept, so 'my-site / referral' becomes 'my'. keep_hyphens splits at the
    first '-' only and returns the channel whole.
    """
    packed = F.concat(second.cast("string"), F.lit("-"), value)
    if keep_hyphens:
        return F.substr(packed, F.instr(packed, "-") + 1)
    return F.get(F.split(packed, "-"), 1)


def is_junk_transaction(transaction_id: Column) -> Column:
    """True for ids matching a placeholder pattern ('_' is a wildcard)."""
    test = None
    for pattern in JUNK_TRANSACTION_PATTERNS:
        match = transaction_id.like(pattern)
        test = match if test is None else (test | match)
    return test
