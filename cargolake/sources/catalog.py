"""Catalog tables: namespaces, table writes and atomic replacement."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


# The table format that jobs write, for example an open table format whose
# connector the cluster provides.
PROVIDER_CONF = "spark.cargolake.table.provider"
DEFAULT_PROVIDER = "parquet"
# Formats whose tables are plain folders of files.
FILE_PROVIDERS = frozenset(("parquet", "orc", "csv", "json", "avro", "text"))


def table_provider(spark: SparkSession) -> str:
    return spark.conf.get(PROVIDER_CONF, DEFAULT_PROVIDER)


def quote_ident(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def quote_text(text: str) -> str:
    """``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """``CREATE SCHEMA IF NOT EXISTS``, optionally at a storage location."""
    where = f" LOCATION {quote_text(location)}" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote_ident(namespace)}{where}")


def save_table(
    df: DataFrame,
    name: str,
    location: str | None = None,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    provider: str = "parquet",
) -> DataFrame:
    """Write ``df`` as catalog table ``name`` and return the table as read back.

    With ``location`` the table is external (its files live there and survive
    a catalog that forgets the table); otherwise it is a managed table in the
    warehouse.  Partition columns move to the end of a partitioned table, so
    the read-back frame reselects the input's column order.
    """
    spark = df.sparkSession
    namespace = name.rsplit(".", 1)[0] if "." in name else None
    if namespace:
        create_namespace(spark, namespace)
    writer = df.write.format(provider).mode(mode)
    if location:
        writer = writer.option("path", location)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    spark.catalog.refreshTable(name)
    return spark.table(name).select(*df.columns)


def replace_table_atomically(df: DataFrame, name: str, root: str, provider: str | None = None) -> DataFrame:
    """Publish a new version of table ``name`` in one metadata step.

    The rows are written to a fresh folder under ``root`` first; only then is
    the table pointed at it (created on first use).  Readers see the old
    version or the new one, never a half-written mix, and the input may read
    the current version of the same table.  Old versions stay on storage for
    readers that are still using them.

    ``provider`` is the configured table format by default.  An open table format
    keeps versions itself, so there the table is replaced through its catalog.
    """
    spark = df.sparkSession
    provider = provider or table_provider(spark)
    namespace = name.rsplit(".", 1)[0] if "." in name else None
    if namespace:
        create_namespace(spark, namespace)
    if provider.lower() not in FILE_PROVIDERS:
        df.writeTo(quote_ident(name)).using(provider).createOrReplace()
        return spark.table(name)
    location = f"{root.rstrip('/')}/{name.replace('.', '/')}/v_{uuid.uuid4().hex}"
    df.write.format(provider).mode("errorifexists").save(location)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {quote_ident(name)} SET LOCATION {quote_text(location)}")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=location, source=provider)
    return spark.table(name)
