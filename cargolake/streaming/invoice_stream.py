"""Invoicing parcels as their delivery scans arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cargolake.functions.columns import DELIVERED
from cargolake.operators.billing import INVOICE_COLUMNS, bill_deliveries
from cargolake.operators.joins import bounded_broadcast
from cargolake.streaming.scan_streams import read_scan_feed, start, use_rocksdb

BILLED, SET_ASIDE = "billed", "set_aside"
# A batch with more parcels than this writes each of its days by several tasks.
ROWS_PER_TASK = 1_000_000
BILLING_SCHEMA = """package_id string, billed_at timestamp, region string, base_rate double, fuel_surcharge double,
total_invoice double, reason string, batch_id long, outcome string, billed_date date"""


def start_delivery_invoices(
    spark: SparkSession,
    feed_folder: str,
    read_shipments: Callable[[], DataFrame],
    read_rate_updates: Callable[[], DataFrame],
    billing_table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Bill every parcel once, when its first delivery scan arrives, at the
    surcharge known at that moment.

    Shipments and surcharges are read anew for every micro-batch.  The feed is
    in arrival order, so streaming state knows a parcel's billing time for good
    once it was delivered.  A parcel with further delivery scans is looked up
    among the earlier batches of its billing day, and left out if it is there.
    Each batch is a folder of ``billing_table`` that a repeated batch replaces as
    a whole; parcels that can't be invoiced are set aside there with a reason.
    Rows are gathered by billing day before they are written, so the number of
    files grows with days and rows, not with tasks.
    """
    use_rocksdb(spark)

    def bill(changed: DataFrame, batch_id: int) -> None:
        session = changed.sparkSession
        changed = changed.withColumn("billed_date", F.to_date("billed_at")).persist()
        earlier = billing_rows(session, billing_table).where(F.col("batch_id") < batch_id)
        # Parcels with further scans are few: they go to the earlier rows, not those to them.
        rescanned = bounded_broadcast(changed.where("scans > 1").select("package_id", "billed_date"))
        again = earlier.join(rescanned, ["package_id", "billed_date"], "left_semi").select("package_id").persist()
        try:
            fresh = changed.join(bounded_broadcast(again), "package_id", "left_anti")
            own = bounded_broadcast(fresh.select("package_id"))
            invoices = bill_deliveries(fresh, read_shipments().join(own, "package_id", "left_semi"), read_rate_updates())
            outcome = F.when(F.col("reason").isNull(), BILLED).otherwise(SET_ASIDE)
            dated = invoices.withColumn("outcome", outcome).withColumn("billed_date", F.to_date("billed_at"))
            slot = F.pmod(F.xxhash64("package_id"), F.lit(1 + changed.count() // ROWS_PER_TASK))
            by_date = dated.repartition("billed_date", slot)
            by_date.write.mode("overwrite").partitionBy("outcome", "billed_date").parquet(f"{billing_table}/batch_id={batch_id}")
        finally:
            changed.unpersist()
            again.unpersist()

    delivered = (
        read_scan_feed(spark, feed_folder, max_files_per_trigger)
        .where(F.col("status") == F.lit(DELIVERED))
        .groupBy("package_id")
        .agg(F.min("received_at").alias("billed_at"), F.count(F.lit(1)).alias("scans"))
    )
    empty = spark.createDataFrame([], BILLING_SCHEMA)
    empty.write.mode("ignore").partitionBy("batch_id", "outcome", "billed_date").parquet(billing_table)
    return start(delivered.writeStream.outputMode("update").foreachBatch(bill), checkpoint, available_now)


def billing_rows(spark: SparkSession, billing_table: str) -> DataFrame:
    return spark.read.schema(BILLING_SCHEMA).parquet(billing_table)


def delivery_invoices(spark: SparkSession, billing_table: str) -> DataFrame:
    """The invoices written so far, one per parcel."""
    return billing_rows(spark, billing_table).where(F.col("outcome") == BILLED).select(*INVOICE_COLUMNS)


def parcels_set_aside(spark: SparkSession, billing_table: str) -> DataFrame:
    """Delivered parcels that could not be invoiced, with the reason."""
    return billing_rows(spark, billing_table).where(F.col("outcome") == SET_ASIDE).select("package_id", "billed_at", "reason")
