"""Structured Streaming over the intraday export.

The intraday shards are read as a file stream: every new file of the export
folder is a new batch. All jobs checkpoint their progress, and every sink is
exactly-once: the file sink commits through its metadata log, and the
foreachBatch sinks overwrite the output of a batch id, so a replayed batch
replaces what a failed attempt left behind.

No job drops a row for being late: what a batch needs to know of earlier ones
it reads from the stored output, not from state under a watermark.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clickpath.config import PURCHASE_EVENT, as_date
from clickpath.functions import parse_export_date
from clickpath.operators.normalize import normalize_events
from clickpath.plans.daily import write_report_days
from clickpath.plans.reports import daily_device_reports, report_days
from clickpath.schemas import FLAT_COLUMNS, FLAT_SCHEMA, RAW_EVENT_SCHEMA
from clickpath.sources.flat_table import read_flat_events, read_stored

SUMS_SCHEMA = "event_date date, platform string, events long, purchases long, revenue double, batch_id long"
DEVICES_SCHEMA = "event_date date, platform string, user_pseudo_id string, batch_id long"


def read_intraday_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The intraday export as a stream of raw rows. folder may be a glob, which may also match single files."""
    reader = spark.readStream.schema(RAW_EVENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(writer, available_now: bool = True):
    """Start a query; with available_now, process everything there and stop."""
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def normalize_intraday(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Append one flat row per arriving raw row to a table partitioned by
    event_date. The file sink's metadata log makes a restart from the
    checkpoint neither lose nor repeat a row."""
    writer = (
        normalize_events(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .partitionBy("event_date")
        .option("path", sink)
    )
    return _run(writer, available_now)


def dedupe_intraday(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Store each distinct raw row once, however late a repeat arrives.

    A batch's distinct rows are compared, NULLs as equal, with what other
    batches stored for the same days. Its own output is left out, so a replayed
    batch replaces itself.
    """
    columns = stream.columns
    stored_schema = StructType([*stream.schema.fields, StructField("batch_id", LongType())])

    def absorb(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        days = [row.event_date for row in batch.select("event_date").distinct().collect()]
        stored = read_stored(spark, sink, stored_schema).where(
            (F.col("batch_id") != batch_id) & F.col("event_date").isin(days)
        )
        earlier = stored.select(*columns).toDF(*[f"stored_{name}" for name in columns])
        same = reduce(and_, [batch[name].eqNullSafe(earlier[f"stored_{name}"]) for name in columns])
        _write_batch(batch.join(earlier, same, "left_anti").distinct(), sink, batch_id)

    writer = stream.writeStream.foreachBatch(absorb).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def _batch_partials(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = batch.withColumn("event_date", parse_export_date(F.col("event_date")))
    sums = rows.groupBy("event_date", "platform").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == PURCHASE_EVENT).alias("purchases"),
        F.sum("ecommerce.purchase_revenue").alias("revenue"),
    )
    devices = rows.where(F.col("user_pseudo_id").isNotNull()).select("event_date", "platform", "user_pseudo_id").distinct()
    return sums, devices


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store a batch's rows by day and batch, so that readers of a day skip all others."""
    df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("event_date", "batch_id").parquet(path)


def intraday_totals_table(spark: SparkSession, out: str, since=None) -> DataFrame:
    """Running totals from the per-batch partials stored so far, of all days or of those from `since` on."""

    def partials(name: str, schema: str) -> DataFrame:
        rows = read_stored(spark, f"{out}/{name}", schema)
        return rows if since is None else rows.where(F.col("event_date") >= F.lit(as_date(since)))

    sums = partials("sums", SUMS_SCHEMA).groupBy("event_date", "platform").agg(
        F.sum("events").alias("events"), F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue")
    )
    devices = partials("devices", DEVICES_SCHEMA).groupBy("event_date", "platform").agg(
        F.count_distinct("user_pseudo_id").alias("devices")
    )
    same_group = (sums["event_date"] == devices["event_date"]) & sums["platform"].eqNullSafe(devices["platform"])
    joined = sums.join(devices, same_group, "left")
    return joined.select(
        sums["event_date"],
        sums["platform"],
        F.col("events").cast("long").alias("events"),
        F.col("purchases").cast("long").alias("purchases"),
        "revenue",
        F.coalesce(F.col("devices"), F.lit(0)).cast("long").alias("devices"),
    )


def intraday_totals(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Per batch, store partial sums per (day, platform) and the batch's
    distinct (day, platform, device) triples under the batch id; totals are
    the sum of partials and the distinct count over the triples. NULL
    platforms group together (a grouping key, not a join key)."""

    def absorb(batch: DataFrame, batch_id: int) -> None:
        sums, devices = _batch_partials(batch)
        _write_batch(sums, f"{out}/sums", batch_id)
        _write_batch(devices, f"{out}/devices", batch_id)

    writer = stream.writeStream.foreachBatch(absorb).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def session_attribution_stream(
    stream: DataFrame,
    open_history: Callable[[], DataFrame],
    flat_sink: str,
    report_out: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Keep the daily device report of the intraday days current.

    Each batch is flattened and stored under its batch id; then every report
    day from the earliest day the batch touched to the latest intraday day
    is recomputed from the stored history plus all intraday rows so far (a
    day's report reads 31 days back, so an event can change later days),
    and those days' report partitions are replaced. open_history returns the
    flat table and is called for every batch, so days that a daily run adds or
    replaces meanwhile are seen. Days in it are final: their intraday rows no
    longer count.
    """
    spark = stream.sparkSession
    stored_schema = StructType([*FLAT_SCHEMA.fields, StructField("batch_id", LongType())])

    def absorb(batch: DataFrame, batch_id: int) -> None:
        _write_batch(normalize_events(batch), flat_sink, batch_id)
        stored = read_stored(spark, flat_sink, stored_schema)
        touched = stored.where(F.col("batch_id") == batch_id).agg(F.min("event_date")).first()[0]
        if touched is None:
            return
        last = stored.agg(F.max("event_date")).first()[0]
        history = open_history().select(*FLAT_COLUMNS)
        final_days = history.select("event_date").distinct()
        open_days = stored.select(*FLAT_COLUMNS).join(final_days, "event_date", "left_anti")
        report = daily_device_reports(history.unionByName(open_days), touched, last)
        write_report_days(report, report_out, report_days(touched, last))

    writer = stream.writeStream.foreachBatch(absorb).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_intraday_flat(spark: SparkSession, sink: str) -> DataFrame:
    return read_flat_events(spark, sink)
