"""Skew-safe running minimum and maximum over ordered groups.

A window partitioned by a device (or a device and day) sends all of that
key's rows to one task, and a bot device can hold a large share of all rows.
These scans cut every key into ordered slices of the order column (fixed
width buckets), so the row-level window only ever sees one slice:

1. a window partitioned by (key, slice) gives the in-slice result;
2. the rows are reduced to one summary value per (key, slice), combined
   map-side before the shuffle, so a hot key ships one value per task;
3. a window over the summaries (one row per slice, so small per key) carries
   the best value of all earlier (or later) slices;
4. the carried value is joined back on (key, slice) and combined; the
   summary side is small, so AQE broadcasts it when its measured size allows.

A key much denser than the rest (a bot, or a third of all rows) would
still fill its slices, so keys holding more than hot_rows rows get a
narrower width of their own, span × hot_rows / rows, which gives slices of
about hot_rows rows at a steady rate. Those keys come from one grouped count
(combined map-side) and there are at most rows / hot_rows of them, a size
bound that holds for any input, so the table of their widths is broadcast
and joined map-side without moving the large side.

The input is read three times (window, summary, key counts), so callers
hand in either a cheap projection of a scan or a checkpointed table.

The result equals the plain growing-frame window over the whole key. Both
functions need non-NULL keys; callers route NULL-key rows around the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.config import HOT_KEY_ROWS

_SLICE = "_slice"
_CANDIDATE = "_candidate"
_LOCAL = "_local"
_CARRY = "_carry"
_SUMMARY = "_summary"
_WIDTH = "_width"

HOT_ROWS = HOT_KEY_ROWS


def hot_key_widths(df: DataFrame, keys, order: str, width: int, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Slice width of every key with more than hot_rows rows."""
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"), F.min(order).alias("_low"), F.max(order).alias("_high")
    )
    span = F.col("_high") - F.col("_low") + 1
    narrow = F.floor(span * F.lit(hot_rows) / F.col("_rows")).cast("long")
    return stats.where(F.col("_rows") > hot_rows).select(
        *keys, F.greatest(F.lit(1), F.least(F.lit(width), narrow)).alias(_WIDTH)
    )


def _sliced(df: DataFrame, keys, order: str, candidate: Column, width: int, hot_rows: int) -> DataFrame:
    widths = F.broadcast(hot_key_widths(df, keys, order, width, hot_rows))
    with_width = df.join(widths, list(keys), "left")
    key_width = F.coalesce(F.col(_WIDTH), F.lit(width))
    return with_width.withColumns(
        {_SLICE: F.floor(F.col(order) / key_width).cast("long"), _CANDIDATE: candidate}
    ).drop(_WIDTH)


def _combine(sliced: DataFrame, df: DataFrame, keys, out: str, summary, carry_window, pick) -> DataFrame:
    summaries = sliced.groupBy(*keys, _SLICE).agg(summary(_CANDIDATE).alias(_SUMMARY))
    carried = summaries.select(*keys, _SLICE, summary(_SUMMARY).over(carry_window).alias(_CARRY))
    joined = df.join(carried, [*keys, _SLICE], "left")
    return joined.withColumn(out, pick(F.col(_LOCAL), F.col(_CARRY))).drop(
        _SLICE, _CANDIDATE, _LOCAL, _CARRY
    )


def min_at_or_after(
    df: DataFrame, keys, order: str, candidate: Column, out: str, width: int, hot_rows: int = HOT_ROWS
) -> DataFrame:
    """out = smallest non-NULL candidate among rows of the same keys whose
    order value is at or after this row's (ties included)."""
    sliced = _sliced(df, keys, order, candidate, width, hot_rows)
    local = Window.partitionBy(*keys, _SLICE).orderBy(F.col(order).desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    scanned = sliced.withColumn(_LOCAL, F.min(_CANDIDATE).over(local))
    later = Window.partitionBy(*keys).orderBy(F.col(_SLICE).desc()).rowsBetween(Window.unboundedPreceding, -1)
    return _combine(sliced, scanned, keys, out, F.min, later, F.least)


def max_before(
    df: DataFrame, keys, order: str, candidate: Column, out: str, width: int, hot_rows: int = HOT_ROWS
) -> DataFrame:
    """out = largest non-NULL candidate among rows of the same keys whose
    integral order value is strictly smaller than this row's."""
    sliced = _sliced(df, keys, order, candidate, width, hot_rows)
    local = Window.partitionBy(*keys, _SLICE).orderBy(F.col(order)).rangeBetween(Window.unboundedPreceding, -1)
    scanned = sliced.withColumn(_LOCAL, F.max(_CANDIDATE).over(local))
    earlier = Window.partitionBy(*keys).orderBy(F.col(_SLICE)).rowsBetween(Window.unboundedPreceding, -1)
    return _combine(sliced, scanned, keys, out, F.max, earlier, F.greatest)


def with_key_summary(df: DataFrame, keys, aggregates: list[Column], spread_by: str, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Every row with the aggregates over all rows of its keys; reads df three times. See join_spread."""
    summary = df.groupBy(*keys).agg(*aggregates, F.count(F.lit(1)).alias("_rows"))
    return _join_in_parts(df, summary, keys, spread_by, hot_rows)


def join_spread(df: DataFrame, small: DataFrame, keys, spread_by: str, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Left join of df with a table that has one row per key, for keys of any size.

    Adaptive execution doesn't split a join with a table grouped by the join's keys. So
    a key of more than hot_rows rows is dealt into parts by a hash of spread_by, and each
    part meets a copy of the key's row. The keys dealt this way number at most
    rows / hot_rows and are broadcast. Reads df three times; rows with a NULL key find
    nothing.
    """
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return _join_in_parts(df, small.join(sizes, list(keys)), keys, spread_by, hot_rows)


def _join_in_parts(df: DataFrame, sized: DataFrame, keys, spread_by: str, hot_rows: int) -> DataFrame:
    parts = F.ceil(F.col("_rows") / hot_rows).cast("int")
    hot = sized.where(F.col("_rows") > hot_rows).select(*keys, parts.alias("_parts"))
    copies = sized.withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_rows")
    part = F.coalesce(F.pmod(F.xxhash64(spread_by), "_parts").cast("int"), F.lit(0))
    dealt = df.join(F.broadcast(hot), list(keys), "left").withColumn("_part", part).drop("_parts")
    return dealt.join(copies, [*keys, "_part"], "left").drop("_part")
