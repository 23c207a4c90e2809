"""Exact duplicates, found by a stream that remembers every text it has seen.

The stream keeps one small entry per distinct text in disk-backed state that
never expires: the digest, how many rows have it, and the id and place (file
and row) of the one to keep.  Texts that arrive in later files are matched
against all earlier ones without reading those again.  Where a digest was hit
more than once, the full texts are compared, so two texts that only share a
digest stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cargolake.llm.tables import read_corpus, settle, shared_folder
from cargolake.operators.joins import bounded_broadcast
from cargolake.sources.tables import table_path

WHITE_SPACE = " \t\n\x0b\x0c\r"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BYTES_PER_BATCH = 256 << 30


def without_space(text: Column) -> Column:
    """The text that is compared: white space deleted, null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def digest_rows(docs: DataFrame, digest_bits: int, *extra: Column) -> DataFrame:
    """(digest, place) of every row, and ``extra``.

    The smallest ``place`` of equal texts is the row to keep: that with the most
    code points, then the smallest id (nulls last), then the first in its file.
    """
    place = F.struct(
        (-F.length(F.coalesce("text", F.lit("")))).alias("shorter"),
        F.col("doc_id").isNull().alias("no_id"),
        "doc_id",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    digest = F.substring(F.unhex(F.sha2(without_space(F.col("text")), 256)), 1, digest_bits // 8)
    # Never null: joins on it need not hash every text once more to filter nulls.
    return docs.select(F.coalesce(digest, F.lit(b"")).alias("digest"), place.alias("place"), *extra)


def remember_texts(
    spark: SparkSession,
    source: str,
    schema: StructType,
    memory: str,
    checkpoint: str,
    digest_bits: int = 256,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> None:
    """Take in the Parquet files of ``source`` (a folder or pattern) that ``checkpoint`` has not seen.

    Each batch writes the entries it changed to a partition of ``memory``; a
    batch repeated after a failure overwrites its own.  Call it again when files
    were added.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # Each open store holds some megabytes of disk; close it as soon as its task is done.
    spark.conf.set("spark.sql.streaming.stateStore.unloadOnCommit", "true")
    files = spark.readStream.schema(schema).option("maxBytesPerTrigger", str(bytes_per_batch)).parquet(source)
    entries = digest_rows(files, digest_bits).groupBy("digest").agg(F.count("*").alias("size"), F.min("place").alias("kept"))

    def publish(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{memory}/batch={batch}")

    stream = entries.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    stream.foreachBatch(publish).trigger(availableNow=True).start().awaitTermination()


def remembered(spark: SparkSession, memory: str) -> DataFrame:
    """The newest entry of every digest: (digest, size, kept).  Entries only
    grow, so the newest one has the largest size and the smallest place."""
    entries = spark.read.parquet(memory)
    return entries.groupBy("digest").agg(F.max("size").alias("size"), F.min("kept").alias("kept"))


def compare_hits(docs: DataFrame, entries: DataFrame, digest_bits: int) -> DataFrame:
    """Groups (digest, body, size, kept) of full texts whose digest another text
    has too; no rows unless digests collide.

    Grouping compares whole texts inside each task first, so a text with very
    many copies is shipped once per task.
    """
    hit = entries.where("size > 1").select("digest")
    rows = digest_rows(docs, digest_bits, without_space(F.col("text")).alias("body"))
    bodies = rows.join(bounded_broadcast(hit), "digest", "left_semi").groupBy("digest", "body")
    exact = settle(bodies.agg(F.count("*").alias("size"), F.min("place").alias("kept")), "compared-texts")
    collided = exact.groupBy("digest").count().where("count > 1").select("digest")
    return exact.join(collided, "digest", "left_semi")


def copy_groups(docs: DataFrame, entries: DataFrame, digest_bits: int = 256) -> DataFrame:
    """For every row of ``docs`` the group of equal texts it belongs to.

    ``docs`` is read from the Parquet files that the entries were made from.
    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` (true for one row
    of each group) and ``text_sha256`` of the text without white space.  Null
    and blank texts are equal to empty ones.  Of repeated rows one is kept, and
    ``keep_id`` is null only if no row of the group has an id.  Further columns
    play no part.
    """
    entries = settle(entries, "text-entries")
    found = settle(compare_hits(docs, entries, digest_bits), "collided-texts")
    sha = F.sha2(without_space(F.col("text")), 256).alias("text_sha256")

    def outcome(rows: DataFrame, groups: DataFrame, on: list[str]) -> DataFrame:
        return rows.join(groups, on).select(
            F.col("place.doc_id").alias("doc_id"),
            F.col("kept.doc_id").alias("keep_id"),
            F.col("size").alias("group_size"),
            (F.col("place") == F.col("kept")).alias("kept"),
            "text_sha256",
        )

    if found.isEmpty():
        return outcome(digest_rows(docs, digest_bits, sha), entries, ["digest"])
    collided = found.select("digest").distinct()
    rows = digest_rows(docs, digest_bits, sha, without_space(F.col("text")).alias("body"))
    alone = outcome(rows.drop("body"), entries.join(collided, "digest", "left_anti"), ["digest"])
    return alone.union(outcome(rows, found, ["digest", "body"]))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of all with the same text."""
    docs, memory = read_corpus(spark, data_dir, "documents"), shared_folder(spark, "text-memory")
    # A stream takes a table that is a single file only where a pattern names it.
    source = table_path(data_dir, "[d]ocuments")
    remember_texts(spark, source, docs.schema, f"{memory}/entries", f"{memory}/progress")
    return copy_groups(docs, remembered(spark, f"{memory}/entries"))


DOCUMENT_COPIES_SQL = r"""
WITH bodies AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id, first(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id) = 1 AS kept, text_sha256
FROM bodies
WINDOW same AS (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""
