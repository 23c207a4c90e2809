"""Exact removal of long repeated passages, with a growing family of suffix arrays.

A string of ``LENGTH`` bytes that occurs twice in a corpus starts two suffixes
with a long common beginning, and these are neighbours once all suffixes are
sorted.  Sorting every suffix of a large corpus is not needed for that: of each
string of ``LENGTH`` bytes, one suffix is picked by its content (that with the
smallest hash of its first ``GRAM`` bytes), so equal strings pick equal suffixes.
The picked ones, about one in eighty, make up the suffix array.  It is sorted
by those hashes, since all the scan needs is that equal beginnings meet.

The index is a family of arrays.  A new batch of documents gets an array of its
own, is scanned against the arrays there are, and arrays of equal size are
merged, so that their number grows with the logarithm of the number of batches.

Suffixes with a common beginning only say where to look.  The strings that
picked a suffix lie in one stretch of text; stretches that occur twice as a whole
are repeated, and those at the edge of a repeated passage are compared string by
string.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.llm.tables import read_corpus, row_key, settle, small_batches

LENGTH = 200
GRAM = 40
BATCHES = 2
CHUNK = 1 << 18
ENTRY = "gram long, stretch long, doc_key long, place long"
# Places are packed: start of the stretch, then the distance from there to the
# picked suffix and the number of strings in a byte each.
BYTE = 256
# At the edge of a passage, so many neighbouring strings are first judged at once.
NEIGHBOURS = 16
ODD = 0x9E3779B97F4A7C15


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2 to the 64th."""
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class SuffixPicker:
    """Picks suffixes of byte strings by content."""

    def __init__(self) -> None:
        rng = np.random.default_rng(LENGTH)
        self.letters = rng.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.up = powers(ODD, CHUNK + LENGTH)
        self.down = powers(pow(ODD, -1, 2**64), CHUNK + LENGTH)

    def hashes(self, part: np.ndarray) -> np.ndarray:
        """A hash of the ``GRAM`` bytes at each position."""
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(self.letters[part] * self.up[: len(part)], out=sums[1:])
        value = (sums[GRAM:] - sums[:-GRAM]) * self.down[: len(part) - GRAM + 1]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        value ^= value >> np.uint64(29)
        return value

    def stretches(self, raw: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(gram hash, start, distance to the suffix, number of strings) of the
        stretch of each picked suffix, by chunk of text.

        Every string of ``LENGTH`` bytes belongs to one stretch."""
        data = np.frombuffer(raw, dtype=np.uint8)
        span = LENGTH - GRAM + 1
        for start in range(0, len(data) - LENGTH + 1, CHUNK):
            part = data[start : start + CHUNK + LENGTH - 1]
            grams = self.hashes(part)
            at = np.arange(len(grams), dtype=np.uint64)
            # The place in the low bits lets the first of equal grams win.
            keys = (grams & ~np.uint64(2**20 - 1)) | at
            padded = np.full(-(-len(keys) // span) * span, 2**64 - 1, dtype=np.uint64)
            padded[: len(keys)] = keys
            rows = padded.reshape(-1, span)
            ahead = np.minimum.accumulate(rows, axis=1).ravel()
            back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
            strings = len(part) - LENGTH + 1
            picked = (np.minimum(back[:strings], ahead[span - 1 : span - 1 + strings]) & np.uint64(2**20 - 1)).astype(np.int64)
            first = np.flatnonzero(np.concatenate([[True], picked[1:] != picked[:-1]]))
            yield grams[picked[first]], first + start, picked[first] - first, np.diff(np.append(first, strings))


def suffix_entries(docs: DataFrame) -> DataFrame:
    """The picked suffixes of ``docs`` (``doc_key``, ``text``) in the columns of
    ``ENTRY``, sorted within each task."""
    small_batches(docs.sparkSession)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        picker = SuffixPicker()
        for batch in batches:
            columns = [[np.zeros(0, np.int64)] for _ in range(4)]
            for key, text in zip(batch.column("doc_key").to_pylist(), batch.column("text").to_pylist()):
                raw = (text or "").encode()
                for grams, first, ahead, counts in picker.stretches(raw):
                    ends = (first + counts + LENGTH - 1).tolist()
                    whole = [xxhash.xxh64_intdigest(raw[a:b]) for a, b in zip(first.tolist(), ends)]
                    columns[0].append(grams.view(np.int64))
                    columns[1].append(np.array(whole, dtype=np.uint64).view(np.int64))
                    columns[2].append(np.full(len(first), key, dtype=np.int64))
                    columns[3].append((first * BYTE + ahead) * BYTE + counts)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], names=["gram", "stretch", "doc_key", "place"])

    return docs.select("doc_key", "text").mapInArrow(pick, ENTRY).sortWithinPartitions("gram")


class SuffixFamily:
    """Suffix arrays of all batches so far, in levels of doubling size."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, docs: DataFrame) -> None:
        """Index a batch, after merging the newest levels while they are of equal
        size."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, a), (_, b) = self.levels.pop(), self.levels.pop()
            merged = a.unionByName(b).repartition("gram").sortWithinPartitions("gram")
            self.levels.append((2 * size, settle(merged, "suffixes")))
        self.levels.append((1, settle(suffix_entries(docs), "suffixes")))

    def shared_suffixes(self) -> DataFrame:
        """The suffixes that share their beginning with another, from one scan of
        the newest array against all levels before it."""
        suffixes = reduce(DataFrame.unionByName, (level for _, level in self.levels))
        met = suffixes.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
        return suffixes.join(met, "gram", "left_semi")


def cut_stretches(docs: DataFrame) -> DataFrame:
    """The text of the listed ``stretches`` of each document, a row for each."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, stretches in zip(*(batch.column(c).to_pylist() for c in ("doc_key", "text", "stretches"))):
                raw = text.encode()
                for s in stretches:
                    start, count = s["place"] // BYTE**2, s["place"] % BYTE
                    rows.append((s["gram"], key, s["place"], s["unsure"], raw[start : start + count + LENGTH - 1]))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], names=names)

    names = ["gram", "doc_key", "place", "unsure", "bytes"]
    return docs.mapInArrow(take, "gram long, doc_key long, place long, unsure boolean, bytes binary")


def map_stretches(stretches: DataFrame, work: Callable[[dict], Iterator[tuple]], schema: str) -> DataFrame:
    """The rows of longs that ``work`` makes of each stretch."""
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for stretch in batch.to_pylist() for row in work(stretch)]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], pa.int64()) for i in range(len(names))], names=names)

    return stretches.mapInArrow(run, schema)


def signed_hash(part: bytes) -> int:
    return xxhash.xxh64_intdigest(part) - 2**63


def neighbour_hashes(stretch: dict) -> Iterator[tuple]:
    """For each group of neighbouring strings, hashes of the bytes that all of
    them hold and of those that any of them holds.

    Groups are counted back from the picked suffix, so equal texts form equal ones."""
    ahead, count = stretch["place"] // BYTE % BYTE, stretch["place"] % BYTE
    for last in range(ahead, -1, -NEIGHBOURS):
        first, end = max(last - NEIGHBOURS + 1, 0), min(last, count - 1)
        if first <= end:
            common = signed_hash(stretch["bytes"][last : last - NEIGHBOURS + 1 + LENGTH])
            whole = signed_hash(stretch["bytes"][first : end + LENGTH])
            yield stretch["gram"], common, whole, stretch["doc_key"], stretch["place"], first * BYTE + end - first + 1, int(stretch["unsure"])


def string_hashes(stretch: dict) -> Iterator[tuple]:
    """A hash of every string in the listed groups of a stretch."""
    start = stretch["place"] // BYTE**2
    for group in stretch["groups"]:
        first, count = divmod(group, BYTE)
        for i in range(first, first + count):
            yield stretch["gram"], signed_hash(stretch["bytes"][i : i + LENGTH]), stretch["doc_key"], start + i, int(stretch["unsure"])


def met_again(rows: DataFrame, column: str) -> DataFrame:
    """The values of ``column`` that occur at least twice with a ``gram``."""
    return rows.groupBy("gram", column).agg(F.count("*").alias("n")).where("n > 1").select("gram", column)


def repeated_spans(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """(doc_key, start, end): bytes of ``docs`` under repeated strings.

    ``shared`` has every suffix whose beginning occurs again.  Spans of a
    document may touch or overlap."""
    start = F.shiftright("place", 16)
    sizes = shared.groupBy("gram", "stretch").agg(F.count("*").alias("n"), F.min(F.struct("doc_key", "place")).alias("one"))
    kinds = sizes.groupBy("gram").agg(F.count("*").alias("kinds"), F.min("n").alias("least"))
    whole = shared.join(sizes.where("n > 1").select("gram", "stretch"), ["gram", "stretch"], "left_semi")
    spans = whole.select("doc_key", start.alias("start"), (start + F.col("place") % BYTE + LENGTH - 1).alias("end"))
    # A stretch that occurs once can still share strings with others of its gram.
    looked = sizes.join(kinds.where("kinds > 1 and least = 1").select("gram"), "gram", "left_semi")
    lists = looked.select("one.doc_key", F.struct("gram", "one.place", (F.col("n") == 1).alias("unsure")).alias("s"))
    lists = lists.groupBy("doc_key").agg(F.collect_list("s").alias("stretches"))
    edges = cut_stretches(docs.join(lists, "doc_key"))
    groups = settle(map_stretches(edges, neighbour_hashes, "gram long, common long, whole long, doc_key long, place long, strings long, unsure long"), "edges")
    # Without common bytes elsewhere no string of a group is repeated; if all its
    # bytes are found elsewhere, every string is.
    possible = groups.join(met_again(groups, "common"), ["gram", "common"], "left_semi")
    sure = met_again(groups, "whole").withColumn("sure", F.lit(True))
    judged = settle(possible.join(sure, ["gram", "whole"], "left"), "edges")
    first = F.shiftright("place", 16) + F.shiftright("strings", 8)
    spans = spans.unionByName(
        judged.where("sure and unsure = 1").select("doc_key", first.alias("start"), (first + F.col("strings") % BYTE + LENGTH - 1).alias("end"))
    )
    open_ = judged.where("sure is null and unsure = 1").select("gram", "common").distinct()
    asked = judged.join(open_, ["gram", "common"], "left_semi").groupBy("doc_key", "gram", "place").agg(F.collect_set("strings").alias("groups"))
    strings = map_stretches(edges.join(asked, ["doc_key", "gram", "place"]), string_hashes, "gram long, string long, doc_key long, at long, unsure long")
    found = strings.where("unsure = 1").join(met_again(strings, "string"), ["gram", "string"], "left_semi")
    return spans.unionByName(found.select("doc_key", F.col("at").alias("start"), (F.col("at") + LENGTH).alias("end")))


def cut(raw: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``raw`` without the bytes in ``spans``, and the number of removed runs."""
    if not spans:
        return raw, 0
    edges = np.zeros(len(raw) + 1, dtype=np.int32)
    starts, ends = np.array(spans).T
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends, -1)
    gone = np.cumsum(edges[:-1]) > 0
    runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(raw, dtype=np.uint8)[~gone].tobytes(), runs


def remove_repeats(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with ``kept`` (binary) in place of the text,
    and with ``n_bytes``, ``n_removed`` and ``n_spans``.

    Every byte is removed that lies in a string of ``LENGTH`` bytes which also
    starts anywhere else in the corpus, the same document included; all
    occurrences go.  Null texts count as empty; shorter texts stay whole.
    What is kept need not be valid UTF-8.  The corpus is indexed in ``batches``.
    """
    keyed = docs.select("doc_id", "text", row_key().alias("doc_key"))
    family = SuffixFamily()
    for i in range(batches):
        family.add(keyed.where(F.pmod("doc_key", F.lit(batches)) == i))
    spans = repeated_spans(keyed, settle(family.shared_suffixes(), "shared-suffixes"))
    listed = spans.groupBy("doc_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                raw = (text or "").encode()
                kept, runs = cut(raw, [(s["start"], s["end"]) for s in spans or ()])
                rows.append((kept, len(raw), len(raw) - len(kept), runs))
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds))],
                names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    joined = keyed.join(listed, "doc_key", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What exact removal of repeated passages leaves of every document."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
