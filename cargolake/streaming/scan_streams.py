"""Streaming jobs over the scanner feed.

The feed is a folder of Parquet files that the scanners' platform adds to in
arrival (``received_at``) order.  Jobs read it with the declared event schema
and run until stopped, or, with ``available_now``, until every file present
at start has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cargolake.functions.columns import DELAYED
from cargolake.operators.joins import bounded_broadcast
from cargolake.plans.scan_jobs import upsert_current_status
from cargolake.schemas import PARCEL_EVENTS
from cargolake.session import apply_runtime_defaults
from cargolake.sources.catalog import replace_table_atomically
from cargolake.streaming.sinks import path_exists

EVENT_COLUMNS = [f.name for f in PARCEL_EVENTS.fields]

# Streaming state for de-duplication and aggregation lives in RocksDB, which
# spills to local disk and checkpoints incrementally, instead of the JVM heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_scan_feed(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The scan feed as a stream, schema declared (never inferred)."""
    apply_runtime_defaults(spark)
    reader = spark.readStream.schema(PARCEL_EVENTS).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def start(df_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def use_rocksdb(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


_KEYS = ("event_id", "received_at")


def _first_copies(batch: DataFrame) -> DataFrame:
    """One row per event_id of a micro-batch: its earliest delivered copy."""
    return (
        batch.groupBy("event_id")
        .agg(F.min(F.struct("received_at", *[c for c in EVENT_COLUMNS if c not in _KEYS])).alias("s"))
        .select("event_id", *[F.col(f"s.{c}").alias(c) for c in EVENT_COLUMNS if c != "event_id"])
        .select(*EVENT_COLUMNS)
        .withColumn("event_date", F.to_date("event_time"))
    )


def redelivered_ids(batch: DataFrame, seen: DataFrame | None) -> DataFrame:
    """The event_ids that a micro-batch holds several times or that are among
    those ``seen`` before (``stored``)."""
    ids = batch.select("event_id", F.lit(1).alias("copies"), F.lit(False).alias("stored"))
    if seen is not None:
        ids = ids.union(seen.select("event_id", F.lit(0), F.lit(True)))
    counts = ids.groupBy("event_id").agg(F.sum("copies").alias("copies"), F.max("stored").alias("stored"))
    return counts.where((F.col("copies") > 1) | (F.col("stored") & (F.col("copies") > 0))).select("event_id", "stored")


def new_scans(batch: DataFrame, redelivered: DataFrame) -> DataFrame:
    """The scans of a micro-batch that are not stored yet, each as it first
    arrived.  Only copies are grouped; all other rows stay where they are."""
    single = batch.join(bounded_broadcast(redelivered.select("event_id")), "event_id", "left_anti")
    several = bounded_broadcast(redelivered.where(~F.col("stored")).select("event_id"))
    firsts = _first_copies(batch.join(several, "event_id", "left_semi"))
    return single.withColumn("event_date", F.to_date("event_time")).unionByName(firsts)


def start_event_ingest(
    spark: SparkSession,
    feed_folder: str,
    events_table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each scan of the feed once to the events table at ``events_table``.

    Per micro-batch: keep the earliest copy of each event_id, drop event_ids
    the table already holds, and append the rest.  The table is partitioned
    by scan date and copies of a scan share its event_time, so only the date
    folders present in the batch are listed and read.  A batch replayed after
    a failure finds whatever it already appended and adds only what is
    missing, so no scan is lost or stored twice.

    Redelivered scans are few.  They are found by comparing ids alone, so whole
    rows move once, to be written with others of their date.
    """

    def ingest(batch: DataFrame, batch_id: int) -> None:
        # The scan dates of one micro-batch are a short list; naming them
        # keeps listing and reading to those date folders.
        dates = [r[0] for r in batch.select(F.to_date("event_time")).distinct().collect()]
        folders = [f"{events_table}/event_date={d.isoformat()}" for d in dates if d is not None]
        folders = [f for f in folders if path_exists(spark, f)]
        seen = spark.read.option("basePath", events_table).parquet(*folders).select("event_id") if folders else None
        redelivered = redelivered_ids(batch, seen).persist()
        try:
            # Gathered by date, a batch adds few files to each date folder; busy
            # dates are split where adaptive execution is on.
            by_date = new_scans(batch, redelivered).hint("rebalance", F.col("event_date"))
            by_date.write.mode("append").partitionBy("event_date").parquet(events_table)
        finally:
            redelivered.unpersist()

    feed = read_scan_feed(spark, feed_folder, max_files_per_trigger)
    return start(feed.writeStream.foreachBatch(ingest), checkpoint, available_now)


def ingested_events(spark: SparkSession, events_table: str) -> DataFrame:
    """The events table written by :func:`start_event_ingest`."""
    return spark.read.parquet(events_table).select(*EVENT_COLUMNS)


def start_status_stream(
    spark: SparkSession,
    feed_folder: str,
    status_table: str,
    versions_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain the catalog table ``status_table`` with each parcel's latest scan.

    Every micro-batch is merged into it as a batch load would be (see
    :func:`cargolake.plans.scan_jobs.upsert_current_status`), so late old scans
    and replayed batches change nothing.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_current_status(batch.sparkSession, status_table, batch, versions_root)

    feed = read_scan_feed(spark, feed_folder, max_files_per_trigger)
    return start(feed.writeStream.foreachBatch(upsert), checkpoint, available_now)


def published(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of a table that a stream publishes."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def current_status(spark: SparkSession, status_table: str) -> DataFrame:
    """One row per parcel: its latest scan so far."""
    return published(spark, status_table).drop("received_at")


def _start_totals(
    totals: DataFrame, table: str, versions_root: str, checkpoint: str, available_now: bool
) -> StreamingQuery:
    """Publish all of a streaming aggregation's totals as ``table`` after each batch."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_table_atomically(batch, table, versions_root)

    return start(totals.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, available_now)


def start_hourly_city_scans(
    spark: SparkSession,
    feed_folder: str,
    totals_table: str,
    versions_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Scans and delayed scans per (hour of event_time, city), late scans
    included, as catalog table ``totals_table``.  Copies of a scan with the same
    city are dropped in streaming state."""
    use_rocksdb(spark)
    feed = read_scan_feed(spark, feed_folder, max_files_per_trigger)
    counts = (
        feed.dropDuplicates(["event_id", "city"])
        .groupBy(F.window("event_time", "1 hour").alias("w"), "city")
        .agg(
            F.count(F.lit(1)).alias("scans"),
            F.sum(F.when(F.col("status") == F.lit(DELAYED), 1).otherwise(0)).cast("long").alias("delayed"),
        )
        .select(F.col("w.start").alias("window_start"), "city", "scans", "delayed")
    )
    return _start_totals(counts, totals_table, versions_root, checkpoint, available_now)


def start_delayed_scans_by_city(
    spark: SparkSession,
    feed_folder: str,
    totals_table: str,
    versions_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running number of distinct delayed scans per city and the latest one, as
    catalog table ``totals_table``.  Copies of a scan that name different cities
    count once for each."""
    use_rocksdb(spark)
    feed = read_scan_feed(spark, feed_folder, max_files_per_trigger)
    counts = (
        feed.where(F.col("status") == F.lit(DELAYED))
        .dropDuplicates(["event_id", "city"])
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("delayed"), F.max("event_time").alias("last_delayed_at"))
    )
    return _start_totals(counts, totals_table, versions_root, checkpoint, available_now)


def start_watermarked_city_scans(
    spark: SparkSession,
    feed_folder: str,
    output_folder: str,
    checkpoint: str,
    lateness: str = "6 hours",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Hourly scans per city with bounded state: the watermark trails the
    newest event_time by ``lateness``; a window is emitted once (append mode)
    when the watermark passes its end, and scans older than the watermark are
    dropped.  Copies of a scan within the lateness bound count once."""
    use_rocksdb(spark)
    feed = read_scan_feed(spark, feed_folder, max_files_per_trigger)
    counts = (
        feed.withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(["event_id"])
        .groupBy(F.window("event_time", "1 hour").alias("w"), "city")
        .agg(
            F.count(F.lit(1)).alias("scans"),
            F.sum(F.when(F.col("status") == F.lit(DELAYED), 1).otherwise(0)).cast("long").alias("delayed"),
        )
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "city", "scans", "delayed")
    )
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", output_folder)
    return start(writer, checkpoint, available_now)
