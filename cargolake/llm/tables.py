"""Reading the corpus tables and keeping intermediate results in shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.session import apply_runtime_defaults
from cargolake.sources.tables import table_path

# Rows per Arrow batch handed to a Python worker.  Documents can be long, so
# batches are kept small: a worker holds one batch of texts at a time.
BATCH_ROWS = 500


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``."""
    apply_runtime_defaults(spark)
    return spark.read.parquet(table_path(data_dir, name))


def small_batches(spark: SparkSession) -> None:
    """Bound the memory of Python workers that receive whole texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run, under ``spark.checkpoint.dir`` or, where that
    is unset, under the warehouse folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    root = root or spark.conf.get("spark.sql.warehouse.dir") + "/checkpoints"
    return f"{root.rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    This cuts the lineage: later steps read files that survive the loss of an
    executor, and an expensive step runs once however often it is used.
    """
    spark = df.sparkSession
    folder = shared_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def row_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """A 64-bit key of a document row that also works where ids are null or
    repeated.  Rows with equal id and text share it, and they always share the
    results that are joined back by it."""
    present = F.col(id_column).isNotNull().cast("int")
    return F.xxhash64(F.col(id_column), present, F.col(text_column))


ARROW_TYPES = {"long": pa.int64(), "double": pa.float64(), "string": pa.string(), "boolean": pa.bool_()}


def map_texts(
    docs: DataFrame,
    column: str,
    added: dict[str, str],
    start: Callable[[], Callable[[list[str]], list[tuple]]],
    keep_text: bool = False,
) -> DataFrame:
    """``docs`` with columns computed from the texts in ``column``.

    Each task calls ``start`` once for a function that turns a list of texts
    (null as empty) into a row of the ``added`` columns for each.  The text
    itself is dropped unless ``keep_text``.  Columns of ``docs`` that are named
    like an added one are replaced.
    """
    small_batches(docs.sparkSession)
    carried = [f for f in docs.schema.fields if f.name not in added and f.name != column]
    kept = [f for f in docs.schema.fields if f in carried or keep_text and f.name == column]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"{k} {v}" for k, v in added.items())])
    names = [*(f.name for f in kept), *added]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            rows = compute([text or "" for text in batch.column(column).to_pylist()])
            columns = [pa.array([row[i] for row in rows], ARROW_TYPES[kind]) for i, kind in enumerate(added.values())]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *columns], names=names)

    return docs.select(*(f"`{f.name}`" for f in carried), column).mapInArrow(work, schema)
