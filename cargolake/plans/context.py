"""Where jobs read their inputs and write their tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargolake.session import apply_runtime_defaults
from cargolake.sources.catalog import save_table, table_provider
from cargolake.sources.tables import read_table

# Settings that override where jobs keep their tables and which catalog
# namespace they use.
OUTPUT_ROOT_CONF = "spark.cargolake.output.root"
NAMESPACE_CONF = "spark.cargolake.namespace"
DEFAULT_NAMESPACE = "shipping"


class JobContext:
    """Inputs from ``data_dir``; outputs as external catalog tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        apply_runtime_defaults(spark)
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def namespace(self) -> str:
        return self.spark.conf.get(NAMESPACE_CONF, DEFAULT_NAMESPACE)

    @property
    def output_root(self) -> str:
        root = self.spark.conf.get(OUTPUT_ROOT_CONF, None)
        if not root:
            root = self.spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/cargolake"
        return root.rstrip("/")

    def table_location(self, table: str) -> str:
        return f"{self.output_root}/{self.namespace}/{table}"

    def write(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
        """Overwrite table ``<namespace>.<table>`` and return it read back."""
        return save_table(
            df,
            f"{self.namespace}.{table}",
            location=self.table_location(table),
            partition_by=partition_by,
            provider=table_provider(self.spark),
        )
