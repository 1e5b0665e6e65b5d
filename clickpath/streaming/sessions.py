"""A stored session table that stays current while events arrive.

The store holds two tables, both dealt by device into buckets and by event date:

- events: the few columns of each event that sessions depend on;
- session_days: one row per session, event date and vendor channel, from which
  whole sessions are merged when they are read.

A missing session id is repaired within one device and day, so an arriving event
can only change session rows of its own device and day. A batch therefore adds its
events and computes anew the session_days of the buckets and dates that it touched,
from the events stored there. Sessions that grow, merge, vanish or start earlier all
follow from these rows, and no outdated one remains.

Rows are written under the number of their batch and whole partitions are replaced,
so a batch that is done again after a stop leaves the same store. Nothing is ever too
late.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.config import WEB_PLATFORM
from clickpath.operators.normalize import normalize_events
from clickpath.operators.sessions import (
    DEVICE,
    SESSION_COLUMNS,
    merge_session_days,
    session_days,
    with_session_key,
)
from clickpath.operators.touches import with_event_channels

#: Device buckets per event date; more buckets reread less for a small upload, but make more files.
BUCKETS = 4
#: Batch number of the events that were there before the stream.
HISTORY = -1

EVENT_COLUMNS = (DEVICE, "event_timestamp", "ep_ga_session_id", "manual_traffic_source", "ga_session_attr")


class SessionStore:
    """Sessions of one platform below a shared folder.

    The number of buckets belongs to the stored tables: give the same one each time.
    """

    def __init__(self, spark: SparkSession, path: str, platform: str = WEB_PLATFORM, buckets: int = BUCKETS):
        self.spark, self.platform, self.buckets = spark, platform, buckets
        self.events, self.days = f"{path}/events", f"{path}/session_days"

    def start(self, flat: DataFrame) -> None:
        """Fill an empty store from a flat event table."""
        self._add_events(flat, HISTORY)
        self._write(self._session_days(self.spark.read.parquet(self.events)), self.days, "event_date", "bucket")

    def absorb(self, flat: DataFrame, batch: int) -> None:
        """Add the flat events of one batch, and bring the sessions that they can affect up to date."""
        self._add_events(flat, batch)
        stored = self.spark.read.parquet(self.events)
        touched = self._touched(stored, batch)
        if touched is not None:
            self._write(self._session_days(stored.where(touched)), self.days, "event_date", "bucket")

    def sessions(self) -> DataFrame:
        """All sessions as they stand, one row for each of a session's vendor channels."""
        return merge_session_days(self.spark.read.parquet(self.days)).select(*SESSION_COLUMNS)

    def _add_events(self, flat: DataFrame, batch: int) -> None:
        rows = flat.where((F.col("platform") == self.platform) & F.col(DEVICE).isNotNull())
        events = with_event_channels(rows).select("event_date", *EVENT_COLUMNS)
        bucket = F.pmod(F.xxhash64(DEVICE), F.lit(self.buckets)).cast("int")
        numbered = events.withColumns({"bucket": bucket, "batch": F.lit(batch)})
        self._write(numbered, self.events, "event_date", "bucket", "batch")

    def _touched(self, stored: DataFrame, batch: int) -> Column | None:
        """Filter for the dates and buckets that hold events of a batch."""
        buckets: dict = {}
        for row in stored.where(F.col("batch") == batch).select("event_date", "bucket").distinct().collect():
            buckets.setdefault(row.event_date, []).append(row.bucket)
        filters = [(F.col("event_date") == day) & F.col("bucket").isin(own) for day, own in buckets.items()]
        return reduce(or_, filters) if filters else None

    def _session_days(self, events: DataFrame) -> DataFrame:
        bucket = F.pmod(F.xxhash64(DEVICE), F.lit(self.buckets)).cast("int")
        return session_days(with_session_key(events)).withColumn("bucket", bucket)

    def _write(self, rows: DataFrame, path: str, *parts: str) -> None:
        gathered = rows.hint("rebalance", F.col("event_date"), F.col("bucket"))
        gathered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def keep_sessions(stream: DataFrame, store: SessionStore, checkpoint: str, available_now: bool = True):
    """Absorb a stream of raw export rows into a started store, batch by batch."""
    writer = stream.writeStream.foreachBatch(lambda rows, batch: store.absorb(normalize_events(rows), batch))
    writer = writer.option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query
