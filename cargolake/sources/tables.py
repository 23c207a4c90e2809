"""Read the shipping tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargolake.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with its declared schema.

    Filters and projections applied later are pushed into this scan by
    Catalyst, so callers select only the columns they need.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def register_views(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> list[str]:
    """Expose the tables in ``data_dir`` to Spark SQL as temporary views named
    after the tables (declared schemas, nothing read yet), so reports can be
    written as SQL: ``spark.sql("SELECT ... FROM shipment_history ...")``."""
    registered = []
    for name in names or list(TABLE_SCHEMAS):
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
        registered.append(name)
    return registered
