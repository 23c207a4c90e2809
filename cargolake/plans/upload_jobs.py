"""Jobs over uploaded shipment CSV lines: ingest, quarantine, summary, merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.operators import uploads
from cargolake.plans.context import JobContext
from cargolake.sources.catalog import replace_table_atomically


def ingest_upload_lines(ctx: JobContext, lines: DataFrame) -> DataFrame:
    """Classify every upload line and write them once to the
    ``upload_lines`` table, partitioned by outcome ('loaded' or
    'quarantined').  Returns the table; readers select a partition."""
    outcome = uploads.with_outcome(uploads.classify_lines(lines))
    return ctx.write(outcome, "upload_lines", partition_by=["outcome"])


def shipment_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploaded CSV lines into the typed ``upload_lines`` table (rejects
    land in its quarantined partition) and return the loaded rows."""
    ctx = JobContext(spark, data_dir)
    table = ingest_upload_lines(ctx, ctx.table("shipment_uploads"))
    return table.where(F.col("outcome") == uploads.LOADED).select(*uploads.LOADED_COLUMNS)


def upload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected upload lines with the first reason that applies; they are
    kept with their text in the quarantined partition of ``upload_lines``."""
    ctx = JobContext(spark, data_dir)
    table = ingest_upload_lines(ctx, ctx.table("shipment_uploads"))
    return table.where(F.col("outcome") == uploads.QUARANTINED).select("line_id", "file_name", "line_no", "reason")


def upload_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: header validity and loaded and rejected line counts."""
    ctx = JobContext(spark, data_dir)
    lines = ctx.table("shipment_uploads")
    return uploads.file_summary(lines, uploads.classify_lines(lines))


def upsert_uploads(spark: SparkSession, table: str, lines: DataFrame, root: str) -> DataFrame:
    """Merge the loadable lines of ``lines`` into catalog table ``table``.

    The merged version is written to a new folder under ``root`` and published
    in one catalog step, so readers never see a half-applied merge.  Merging
    the same uploads again yields the same table.
    """
    merged = uploads.merge_uploads(spark.table(table), uploads.loaded_rows(uploads.classify_lines(lines)))
    return replace_table_atomically(merged, table, root)


def shipment_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the upload lines (quarantining the bad ones), merge the loaded ones
    into ``shipment_history`` by package_id and publish the result as
    ``shipments_current`` in one step."""
    ctx = JobContext(spark, data_dir)
    name = f"{ctx.namespace}.shipments_current"
    root = f"{ctx.output_root}/versions"
    table = ingest_upload_lines(ctx, ctx.table("shipment_uploads"))
    loaded = table.where(F.col("outcome") == uploads.LOADED)
    merged = uploads.merge_uploads(ctx.table("shipment_history"), loaded)
    return replace_table_atomically(merged, name, root)


def shipment_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each uploaded parcel record with its validity period,
    written as the history table ``shipment_versions``."""
    ctx = JobContext(spark, data_dir)
    table = ingest_upload_lines(ctx, ctx.table("shipment_uploads"))
    return ctx.write(uploads.version_history(table.where(F.col("outcome") == uploads.LOADED)), "shipment_versions")
