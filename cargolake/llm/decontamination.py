"""Benchmark texts in a corpus, found by greedy string tiling.

A test item counts as leaked if most of its words occur in a document in runs
of some length, in any order: sentences that were shuffled are still known to a
model that has read them.  Documents and items are joined by runs of a few
shared words.  For the pairs that could pass, tiling marks the longest run that
both share and whose words are still free, again and again, until only short
ones are left.  The share of the item's words under tiles decides.

The benchmark is a stated set of queries.  It goes to the documents in blocks of
bounded size, one pass for each, so documents are never shuffled.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.llm.tables import read_corpus, small_batches

LEAST_RUN = 5
LEAST_COVERAGE = 0.8
# Words of test items that one pass over the documents looks for.
BLOCK_WORDS = 2_000_000
WORDS = re.compile(r"\w+")
BASE, MODULUS = 1_000_003, (1 << 61) - 1
LEAKS = "array<struct<item_id: bigint, coverage: double, words: int, tiles: int>>"


def text_words(text: str) -> list[str]:
    return WORDS.findall(text.lower())


def run_hashes(words: list[int], length: int) -> Iterator[tuple[int, int]]:
    """(start, hash) of every run of ``length`` free words, by a rolling hash.

    Marked words are negative."""
    top, value, since = pow(BASE, length - 1, MODULUS), 0, 0
    for i, word in enumerate(words):
        if word < 0:
            value = since = 0
            continue
        if since >= length:
            value -= words[i - length] * top
        value = (value * BASE + word) % MODULUS
        since += 1
        if since >= length:
            yield i - length + 1, value


def tile(item: list[int], text: list[int], least: int = LEAST_RUN) -> list[int]:
    """Lengths of the tiles of ``item`` in ``text``, longest first.

    Each word of either belongs to one tile at most."""
    item, text, tiles, length = list(item), list(text), [], least
    while True:
        places = defaultdict(list)
        for at, value in run_hashes(item, length):
            places[value].append(at)
        found = []
        for there, value in run_hashes(text, length):
            for here in places.get(value, ()):
                if here and there and item[here - 1] == text[there - 1] >= 0:
                    continue  # part of the longer match that began a word before
                n = 0
                while here + n < len(item) and there + n < len(text) and item[here + n] == text[there + n] >= 0:
                    n += 1
                if n >= length:
                    found.append((n, here, there))
        if not found:
            return tiles
        longest = max(found)[0]
        for n, here, there in found:
            if n == longest and min(item[here : here + n]) >= 0 and min(text[there : there + n]) >= 0:
                tiles.append(n)
                item[here : here + n] = text[there : there + n] = [-1] * n


class TestItems:
    """A block of test items, ready to be found in documents."""

    def __init__(self, items: list[tuple[list[int | None], list[str]]], least: int, coverage: float):
        self.least, self.coverage = least, coverage
        self.numbers = {word: i for i, word in enumerate(sorted({w for _, words in items for w in words}), 1)}
        self.items = [(ids, [self.numbers[w] for w in words]) for ids, words in items]
        hashes = [self.seeds(np.array(words)) for _, words in self.items]
        owners = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
        places = np.concatenate([np.arange(len(h)) for h in hashes]) if hashes else np.zeros(0, np.int64)
        flat = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        order = np.argsort(flat, kind="stable")
        self.hashes, self.owners, self.places = flat[order], owners[order], places[order]

    def seeds(self, words: np.ndarray) -> np.ndarray:
        """A hash for each run of ``least`` words."""
        n, value = len(words) - self.least + 1, np.zeros(max(len(words) - self.least + 1, 0), np.uint64)
        for i in range(self.least if n > 0 else 0):
            value = (value ^ words[i : n + i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(29)
        return value

    def leaks(self, text: str) -> list[dict]:
        """The items that the text holds."""
        found = text_words(text)
        words = np.fromiter(map(self.numbers.get, found, repeat(0)), np.int64, len(found))
        unknown = np.concatenate([[0], np.cumsum(words == 0)])
        known = np.flatnonzero(unknown[self.least :] == unknown[: -self.least]) if len(words) >= self.least else []
        if not len(known) or not len(self.hashes):
            return []
        values = self.seeds(words)[known]
        first = np.searchsorted(self.hashes, values)
        shared = self.hashes[np.minimum(first, len(self.hashes) - 1)] == values
        covered, near, holders = defaultdict(set), defaultdict(set), {}
        for at, i, value in zip(known[shared].tolist(), first[shared].tolist(), values[shared].tolist()):
            if value not in holders:
                end = int(np.searchsorted(self.hashes, np.uint64(value), "right"))
                holders[value] = set(self.owners[i:end].tolist())
                for owner, place in zip(self.owners[i:end].tolist(), self.places[i:end].tolist()):
                    covered[owner].update(range(place, place + self.least))
            for owner in holders[value]:
                near[owner].update(range(at, at + self.least))
        leaks = []
        for item, inside in covered.items():
            ids, own = self.items[item]
            if len(inside) < self.coverage * len(own):
                continue
            # Only runs of shared seeds can hold tiles; a mark parts them.
            spots, before, runs = sorted(near[item]), -1, []
            for spot in spots:
                runs += [int(words[spot])] if spot == before + 1 else [-1, int(words[spot])]
                before = spot
            tiles = tile(own, runs, self.least)
            if sum(tiles) >= self.coverage * len(own):
                share = {"coverage": sum(tiles) / len(own), "words": sum(tiles), "tiles": len(tiles)}
                leaks += [{"item_id": item_id, **share} for item_id in ids]
        return sorted(leaks, key=lambda leak: (-leak["coverage"], leak["item_id"] is None, leak["item_id"]))


def item_blocks(benchmark: DataFrame, least: int, coverage: float, block_words: int) -> Iterator[TestItems]:
    """The benchmark in blocks; one block at a time is in the driver's memory.

    Equal texts are looked for once, for all their ids."""
    ids = F.collect_set(F.struct("item_id")).alias("ids")
    distinct = benchmark.where("text is not null").groupBy("text").agg(ids)
    items, size = [], 0
    for row in distinct.toLocalIterator():
        words = text_words(row.text)
        if len(words) < least:
            continue
        items.append(([item.item_id for item in row.ids], words))
        size += len(words)
        if size >= block_words:
            yield TestItems(items, least, coverage)
            items, size = [], 0
    if items:
        yield TestItems(items, least, coverage)


def mark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    least: int = LEAST_RUN,
    coverage: float = LEAST_COVERAGE,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``docs`` with ``leaks``: the items of ``benchmark`` that each text holds.

    An item (``item_id``, ``text``) leaks if tiles of at least ``least`` words
    cover ``coverage`` of it.  Case and punctuation don't count.  Items with
    fewer words than a tile cannot be told from chance and are passed over, as
    are null texts; a document with a null or empty text has no leaks.
    """
    spark = docs.sparkSession
    small_batches(spark)
    docs = docs.drop("leaks")
    marked = docs.withColumn("leaks", F.array().cast(LEAKS))
    for items in item_blocks(benchmark, least, coverage, block_words):
        marked = marked.mapInArrow(leak_finder(spark.sparkContext.broadcast(items)), marked.schema)
    return marked


def leak_finder(known):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("leaks")
            texts, before = batch.column("text").to_pylist(), batch.column(place).to_pylist()
            leaks = [old + known.value.leaks(text or "") for old, text in zip(before, texts)]
            yield batch.set_column(place, batch.schema.field(place), pa.array(leaks, batch.schema.field(place).type))

    return find


def leaked_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold test items, a row for each document and item."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    leaks = mark_leaks(docs, read_corpus(spark, data_dir, "benchmark").select("item_id", "text"))
    return leaks.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
