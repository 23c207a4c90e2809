"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds one bit for each bit position of the shingle hashes: the
value most of them have.  Documents are linked if their fingerprints differ in
few bits.

Comparing all fingerprints is out of the question, so each is placed in a
small space first: cut into segments, it becomes the vector of their numbers
of set bits.  A differing bit moves one coordinate by one at most, so the
Manhattan distance of two vectors never exceeds the bit distance, and
fingerprints within ``2 r`` bits have vectors that share a grid point within
``r`` steps of both.  Fingerprints alone at all their grid points have no
partner; most end here.  The rest is verified in the same way on single bits,
where a shared point means a true distance of at most ``2 r``: points, not
pairs, carry the links, so a crowd of near-copies costs rows in proportion to
its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.llm.components import connected_components
from cargolake.llm.tables import map_texts, read_corpus, row_key, settle

BITS = 64
HASH_SEED = 42
HASHES_AT_ONCE = 20_000


def shingle_hashes(text: bytes, length: int) -> Iterator[int]:
    """XXH64 of every shingle of ``length`` words, repeats included."""
    words = text.lower().split()
    joined, ends, at = b" ".join(words), [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    if len(words) <= length:
        return iter([xxhash.xxh64_intdigest(joined, HASH_SEED)] if words else [])
    starts = [0, *(end + 1 for end in ends)]
    return (xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[length - 1 :]))


def fingerprint(text: bytes, length: int) -> int:
    """SimHash of a text as a signed 64-bit number; 0 for a text without words."""
    hashes, counts, total = shingle_hashes(text, length), np.zeros(BITS, dtype=np.int64), 0
    while len(block := np.fromiter(islice(hashes, HASHES_AT_ONCE), dtype=">u8")):
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        total += len(block)
    return int(np.packbits(2 * counts > total).view(">i8")[0])


def fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``docs`` with the column ``text`` replaced by ``fingerprint`` (long).

    ``A``-``Z`` are lower-cased and words are what ASCII white space separates.
    A shorter text is one shingle; one without words (or null) has fingerprint 0.
    """

    def compute(texts: list[str]) -> list[tuple]:
        return [(fingerprint(text.encode(), shingle_words),) for text in texts]

    return map_texts(docs, "text", {"fingerprint": "long"}, lambda: compute)


def grid_points(fingerprints: Column, segments: int) -> Column:
    """Hashes of the grid points within one step of the segment bit counts."""
    width = BITS // segments
    mask = (1 << width) - 1
    counts = [F.bit_count(F.shiftrightunsigned(fingerprints, width * i).bitwiseAND(F.lit(mask))) for i in range(segments)]
    # A point is a sum of random multiples, so a step adds or takes one of them.
    steps = [int(x) for x in np.random.default_rng(segments).integers(-(2**62), 2**62, segments) // 64]
    here = sum((count.cast("long") * F.lit(step) for count, step in zip(counts, steps)), F.lit(0).cast("long"))
    return F.transform(F.array(*(F.lit(s) for s in [0, *steps, *(-s for s in steps)])), lambda step: here + step)


def flipped(fingerprints: Column) -> Column:
    """The fingerprint and all that differ from it in one bit."""
    masks = [0, *(1 << i for i in range(BITS - 1)), -(1 << (BITS - 1))]
    return F.transform(F.array(*(F.lit(m).cast("long") for m in masks)), lambda mask: fingerprints.bitwiseXOR(mask))


def close_fingerprints(distinct: DataFrame, segments: int = 32) -> DataFrame:
    """Links (a, b) that connect all fingerprints within 2 bits of each other.

    ``distinct`` has each ``fingerprint`` once.  Every link is a true one; of a
    crowd around one point, each member is linked to the smallest.  More
    ``segments`` (a divisor of 64) leave fewer fingerprints to verify, for more
    rows at the grid.
    """
    # The fingerprints are few bytes, so they would sit in few tasks; their points are many.
    distinct = distinct.repartition(int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fingerprint")
    placed = distinct.select("fingerprint", F.explode(grid_points(F.col("fingerprint"), segments)).alias("point"))
    # Sums tell a point with several fingerprints from one with a single one.
    shared = placed.groupBy("point").agg(F.count("*").alias("n")).where("n > 1").select("point")
    candidates = settle(placed.join(shared, "point", "left_semi").select("fingerprint").distinct(), "simhash-candidates")
    exact = candidates.select("fingerprint", F.explode(flipped(F.col("fingerprint"))).alias("point"))
    meeting = exact.groupBy("point").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n")).where("n > 1")
    return exact.join(meeting, "point").select("a", F.col("fingerprint").alias("b")).where("a <> b").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, segments: int = 32) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, more) without text, with ``fingerprint``
    and ``component`` (longs) and ``component_id``.

    Documents whose fingerprints differ in at most two bits are linked, and
    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included.  Rows without an id take part and never name a
    group; a group without any id has a null ``component_id``.  ``component``, a
    fingerprint of the group, tells all groups apart.
    """
    prints = settle(fingerprint_documents(docs, shingle_words), "simhash")
    distinct = settle(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    links = settle(close_fingerprints(distinct.select("fingerprint"), segments), "simhash-links")
    groups = connected_components(links).withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = labelled.join(smallest, "component").select("fingerprint", "component", "component_id")
    return prints.drop("component", "component_id").join(named, "fingerprint")


def one_of_each_group(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the
    smallest ``doc_id``, nulls last.  Repeated rows are one document."""
    keyed = docs.withColumn("row_key", row_key())
    groups = near_duplicate_groups(keyed.select("doc_id", "text", "row_key"), shingle_words)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    chosen = groups.groupBy("component").agg(F.min(order)["row_key"].alias("row_key")).select("row_key")
    return keyed.join(settle(chosen, "simhash-chosen"), "row_key", "left_semi").dropDuplicates(["row_key"]).select(*docs.columns)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
