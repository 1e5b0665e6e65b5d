"""Channel sequences that many devices go through, mined by growing frequent beginnings.

A sequence can only be frequent if its beginning is. So each round takes the frequent
sequences with, for every device that has them, the touch that first completes them,
and looks for the next touch of each channel after it. Devices are counted per longer
sequence, and the frequent ones go into the next round. Only the completing touch is
kept of a device's journey, so no journey is ever gathered in one row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.config import PURCHASE_EVENT, ReportConfig
from clickpath.operators.credit import LAST, START
from clickpath.operators.scans import with_key_summary
from clickpath.operators.sessions import DEVICE, NUMBER
from clickpath.plans.journeys import PATH_SEPARATOR
from clickpath.plans.reports import history_events, keyed_events, session_rows
from clickpath.runtime import materialize

#: A frequent sequence is had by this share of the devices with a touch, and by LEAST_DEVICES.
SUPPORT = 0.005
LEAST_DEVICES = 2


def mine_sequences(touches: DataFrame, support: float = SUPPORT, least: int = LEAST_DEVICES) -> DataFrame:
    """(sequence array, device, touch) of every frequent sequence and device that has it.

    touches has device, channel and touch, a struct that orders the device's touches and
    differs between any two of them. touch in the result is the one that completes the
    sequence first.
    """
    devices = touches.agg(F.count_distinct("device")).first()[0]
    needed = max(least, math.ceil(support * devices - 1e-9))

    def frequent(found: DataFrame) -> DataFrame:
        # a short sequence may be had by most devices
        counted = with_key_summary(materialize(found), ["sequence"], [F.count(F.lit(1)).alias("had_by")], "device")
        return materialize(counted.where(F.col("had_by") >= needed).select("sequence", "device", "touch"))

    first = touches.groupBy("device", F.array("channel").alias("sequence")).agg(F.min("touch").alias("touch"))
    grown = frequent(first)
    # a channel that is rare by itself can't be part of a frequent sequence
    channels = grown.select(F.col("sequence")[0].alias("channel")).distinct()
    later = materialize(touches.join(channels, "channel", "left_semi").select("device", "channel", F.col("touch").alias("next")))
    found = grown
    while grown.take(1):
        longer = grown.join(later, "device").where(F.col("next") > F.col("touch"))
        longer = longer.groupBy("device", F.array_append("sequence", F.col("channel")).alias("sequence")).agg(F.min("next").alias("touch"))
        grown = frequent(longer)
        found = found.union(grown)
    return found


def frequent_touch_sequences(flat: DataFrame, cfg: ReportConfig, support: float = SUPPORT) -> DataFrame:
    """Frequent sequences of sessions' last touches: their devices, and how many of these buy from then on."""
    cfg = cfg.with_(one_row_per_session=True)
    sessions = session_rows(keyed_events(flat, cfg), cfg).where(F.col(LAST).isNotNull())
    touch = F.struct(F.col(START).alias("second"), F.col(LAST).alias("channel"), F.col(NUMBER).alias("number"))
    found = mine_sequences(sessions.select(F.col(DEVICE).alias("device"), F.col(LAST).alias("channel"), touch.alias("touch")), support)
    purchases = history_events(flat, cfg, ("event_timestamp_seconds",)).where(F.col("event_name") == PURCHASE_EVENT)
    last = purchases.groupBy(F.col(DEVICE).alias("device")).agg(F.max("event_timestamp_seconds").alias("bought"))
    return found.join(last, "device", "left").groupBy("sequence").agg(
        F.count(F.lit(1)).alias("devices"), F.count_if(F.col("bought") >= F.col("touch.second")).alias("buyers")
    ).select(
        F.array_join("sequence", PATH_SEPARATOR).alias("sequence"), F.size("sequence").cast("long").alias("steps"), "devices", "buyers"
    )
