"""The flat event table: scans for reports and partition-wise writes.

The table is Parquet partitioned by event_date. Writes use dynamic partition
overwrite, so writing a set of days replaces exactly those days and a rerun
never appends twice. Nothing is replaced before every task has succeeded; a
crash during the commit itself can leave some of the days old or absent, and
running the same write again completes it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.config import as_date
from clickpath.operators.normalize import normalize_events
from clickpath.schemas import ATTRIBUTION_COLUMNS, FLAT_COLUMNS, FLAT_SCHEMA
from clickpath.sources.export import read_event_shards

PROGRESS_DIR = "_backfill_progress"
PROGRESS_SCHEMA = "event_date string, table_suffix string"


def read_stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table that earlier runs stored; empty before the first."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_flat_events(spark: SparkSession, path: str) -> DataFrame:
    """The flat table at path, a single file or a partitioned folder."""
    return spark.read.schema(FLAT_SCHEMA).parquet(path).select(*FLAT_COLUMNS)


def _platform_filter(df: DataFrame, platform: str | None) -> DataFrame:
    return df if platform is None else df.where(F.col("platform") == platform)


def scan_lookback(
    flat: DataFrame, start, end, pad_days: int = 30, platform: str | None = None, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Attribution inputs for [start - pad_days, end], optionally one
    platform; extra names further flat columns to carry."""
    first = as_date(start) - dt.timedelta(days=pad_days)
    rows = flat.where(F.col("event_date").between(F.lit(first), F.lit(as_date(end))))
    return _platform_filter(rows, platform).select(*ATTRIBUTION_COLUMNS, *extra)


def filter_report_window(flat: DataFrame, start, end, platform: str | None = None) -> DataFrame:
    """Events that count toward the metrics of [start, end]."""
    rows = flat.where(F.col("event_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
    return _platform_filter(rows, platform).select(*ATTRIBUTION_COLUMNS)


def write_flat_events(df: DataFrame, path: str) -> None:
    """Replace the event_date partitions present in df; keep all others.

    Rows are gathered by day first, so a day gets few files however many
    tasks read it; adaptive execution splits large days.
    """
    (
        df.select(*FLAT_COLUMNS)
        .hint("rebalance", F.col("event_date"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(path)
    )


def refresh_flat_events(new_flat: DataFrame, path: str) -> None:
    """Merge newly flattened days: each day in new_flat replaces that whole
    stored day, other days stay untouched. Rerunning is idempotent."""
    write_flat_events(new_flat, path)


def rows_beyond(rows: DataFrame, base: DataFrame) -> DataFrame:
    """The flat rows that base lacks: each row as often as rows hold it more often than base.

    Rows are the same when all columns are. Only rows of base whose hash occurs in
    rows are compared, so a small table of rows never moves a large base.
    """
    mark = F.xxhash64(*FLAT_COLUMNS).alias("_mark")
    near = base.select(*FLAT_COLUMNS, mark).join(rows.select(mark).distinct(), "_mark", "left_semi")
    return rows.select(*FLAT_COLUMNS).exceptAll(near.select(*FLAT_COLUMNS))


def add_missing_rows(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Append the rows that the stored table lacks. Stored files stay as they are, so a stop loses
    nothing, and the same call again adds only what is still missing."""
    days = [r.event_date for r in rows.select("event_date").distinct().collect()]
    stored = _stored_events(spark, path).where(F.col("event_date").isin(days))
    missing = rows_beyond(rows, stored).hint("rebalance", F.col("event_date"))
    missing.write.mode("append").partitionBy("event_date").parquet(path)


def _stored_events(spark: SparkSession, path: str) -> DataFrame:
    """The flat table at path; empty before the first write."""
    return read_stored(spark, path, FLAT_SCHEMA).select(*FLAT_COLUMNS)


def merge_late_events(spark: SparkSession, shards: DataFrame, path: str) -> None:
    """Merge raw rows of daily shards into the table without dropping or doubling late rows.

    A row is late when it arrives in the shard of another day. A day whose own shard
    is among `shards` is replaced by its rows and the late ones that these lack; any
    other day keeps its stored rows and gets the late ones that are missing there.
    Days without new rows stay untouched, and a rerun changes nothing.
    """
    on_time = F.col("event_date") == F.col("table_suffix")
    own, late = normalize_events(shards.where(on_time)), normalize_events(shards.where(~on_time))
    delivered = [r.event_date for r in own.select("event_date").distinct().collect()]
    in_delivered = F.col("event_date").isin(delivered)
    write_flat_events(own.unionByName(rows_beyond(late.where(in_delivered), own)), path)
    add_missing_rows(spark, late.where(~in_delivered), path)


def backfill_flat_events(spark: SparkSession, raw_paths, path: str, start: str, end: str) -> list[str]:
    """Flatten every daily shard with suffix in [start, end] into the table.

    A shard may hold late rows of other days, so the unit of work is the event date.
    A progress folder inside the table (ignored by readers, as its name starts with
    '_') records for each day the shards whose rows of that day are stored. A day is
    written whole, in one write, from these and the new ones. Where its own shard or
    another of them has left the export, the stored rows stay and only missing ones
    are added. Each day is recorded as soon as it is written; a rerun after a stop
    does the others. Returns the days written in this run.
    """
    export = read_event_shards(spark, raw_paths, "00000000", "99999999")
    progress = f"{path}/{PROGRESS_DIR}"
    held, recorded = _shards_by_day(export), _shards_by_day(read_stored(spark, progress, PROGRESS_SCHEMA))
    written = []
    for day in sorted(held):
        wanted = {shard for shard in held[day] if start <= shard <= end}
        known = recorded.get(day, set())
        if wanted <= known:
            continue
        shards = wanted | known
        rows = normalize_events(export.where((F.col("event_date") == day) & F.col("table_suffix").isin(*shards)))
        if day in shards and shards <= held[day]:
            write_flat_events(rows, path)
        else:
            add_missing_rows(spark, rows, path)
        spark.createDataFrame([(day, shard) for shard in wanted - known], PROGRESS_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(progress)
        written.append(day)
    return written


def _shards_by_day(rows: DataFrame) -> dict[str, set[str]]:
    """The suffixes of the shards that hold rows of each event date."""
    found: dict[str, set[str]] = {}
    for row in rows.select("event_date", "table_suffix").distinct().collect():
        found.setdefault(row.event_date, set()).add(row.table_suffix)
    return found
