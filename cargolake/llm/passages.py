"""Fuzzy repeated passages, found by pairs of shared seeds.

A passage that was copied and edited still shares runs of a few words with its
source.  Of every stretch of such runs one is picked by content (that with the
smallest hash), so that copies pick the same: these are the seeds.  Two seeds
that stand about as far apart as a passage is long make documents candidates:
whoever has both, and the words between, has most of the passage too.  A pair of
seeds leads from each document to the first that has it, by key.  That one stands
for all others, so very many copies cost a row each, never a row for each two.

Candidates are compared on their whole texts, as short hashes of the words.  The
stretches that both share are blocks in a plane; a chain is a sequence of blocks
that advances in both texts, and the best one, with a cost for gaps, comes from a
Fenwick tree of prefix maxima.  Gaps are then aligned word by word.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cargolake.llm.tables import read_corpus, row_key, settle, small_batches

RUN = 5
WINDOW = 8
# Words from one seed of a pair to the other.
NEAREST, FARTHEST = 10, 46
LEAST_WORDS = 40
LEAST_SIMILARITY = 0.8
# Words that each word of a gap costs a chain: a block is worth its words.
GAP_COST = 0.04
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hashes of words, remembered while they are few enough."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def pick_seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, place) of the seeds of a text, given the hashes of its words."""
    n = len(words) - RUN + 1
    if n < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    runs = np.zeros(n, dtype=np.uint64)
    for i in range(RUN):
        runs = (runs ^ words[i : n + i]) * MIX
        runs ^= runs >> np.uint64(31)
    if n <= WINDOW:
        places = np.array([runs.argmin()])
    else:
        windows = np.lib.stride_tricks.sliding_window_view(runs, WINDOW)
        places = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    return runs[places], places


def text_seeds(docs: DataFrame) -> DataFrame:
    """(doc_key, words, seeds) for each of ``docs``: a byte for each word, and the
    hashes and places of the seeds."""
    small_batches(docs.sparkSession)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            low, seeds, places, ends = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [0]
            for text in batch.column("text").to_pylist():
                found = (text or "").lower().encode().split()
                words = np.fromiter(map(known.__getitem__, found), np.uint64, len(found))
                hashes, at = pick_seeds(words)
                low.append((words >> np.uint64(56)).astype(np.uint8).tobytes())
                seeds.append(hashes)
                places.append(at)
                ends.append(ends[-1] + len(at))
            spots = pa.StructArray.from_arrays(
                [pa.array(np.concatenate(places).astype(np.int32)), pa.array(np.concatenate(seeds).view(np.int64))], names=["at", "seed"]
            )
            spots = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spots)
            yield pa.RecordBatch.from_arrays([batch.column("doc_key"), pa.array(low, pa.binary()), spots], names=["doc_key", "words", "seeds"])

    return docs.select("doc_key", "text").mapInArrow(pick, "doc_key long, words binary, seeds array<struct<at: int, seed: long>>")


def seed_pairs(spots: DataFrame) -> DataFrame:
    """(pair, doc_key, other_key) for each two seeds of a document that
    stand ``NEAREST`` to ``FARTHEST`` words apart, given its ``spots`` in order.

    Of the documents in a batch only the first with a pair looks for others
    elsewhere; the rest have it as ``other_key``, under a ``pair`` of their own.
    A pair in very many documents so leaves a row in each batch.
    """

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for key, own in zip(batch.column("doc_key").to_pylist(), batch.column("spots")):
                at = own.values.field("at").to_numpy()
                seeds = own.values.field("seed").to_numpy().view(np.uint64)
                for step in range(1, min(len(at), FARTHEST + 1)):
                    apart = at[step:] - at[:-step]
                    if (apart > FARTHEST).all():
                        break
                    fit = (apart >= NEAREST) & (apart <= FARTHEST)
                    pairs.append((seeds[:-step][fit] * MIX) ^ seeds[step:][fit])
                    owners.append(np.full(len(pairs[-1]), key))
            found, owner = np.concatenate(pairs).view(np.int64), np.concatenate(owners)
            order = np.lexsort((owner, found))
            found, owner = found[order], owner[order]
            leads = np.r_[True, found[1:] != found[:-1]][: len(found)]
            first = owner[leads][np.cumsum(leads) - 1]
            links = np.unique(np.stack([owner, first])[:, owner != first], axis=1)
            none = pa.nulls(int(leads.sum()), pa.int64())
            columns = [
                np.r_[found[leads], (links[0].view(np.uint64) * MIX).view(np.int64) ^ links[1]],
                np.r_[owner[leads], links[0]],
                pa.chunked_array([none, pa.array(links[1])]).combine_chunks(),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["pair", "doc_key", "other_key"])

    return spots.mapInArrow(pair, "pair long, doc_key long, other_key long")


def candidates(seeds: DataFrame) -> DataFrame:
    """(doc_key, other_key) of documents that share a pair of seeds: each with the
    first one that has the pair, at once or by way of the first one of its batch."""
    spots = seeds.select("doc_key", F.explode("seeds").alias("spot")).select("doc_key", "spot.at", "spot.seed")
    holders = seeds.select(F.explode(F.array_distinct("seeds.seed")).alias("seed")).groupBy("seed").count()
    shared = spots.join(settle(holders.where("count > 1").select("seed"), "shared-seeds"), "seed", "left_semi")
    own = shared.groupBy("doc_key").agg(F.sort_array(F.collect_set(F.struct("at", "seed"))).alias("spots"))
    # In order, so that a repeated task forms the same batches.
    pairs = seed_pairs(own.sortWithinPartitions("doc_key"))
    first = F.min("doc_key").over(Window.partitionBy("pair"))
    met = pairs.select("doc_key", F.coalesce("other_key", first).alias("other_key"))
    return met.where("doc_key <> other_key").distinct()


def occurrences(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``runs`` in order, the places they had, and for each place how many equal
    runs stand before it."""
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    before = np.empty(len(runs), np.int64)
    before[order] = np.arange(len(runs)) - np.searchsorted(ordered, ordered)
    return ordered, order, before


def common_blocks(a: bytes, b: bytes) -> list[tuple[int, int, int]]:
    """Stretches that two texts share, as (place, other place, words), in order.

    The n-th occurrence of a run in one meets the n-th in the other, or the last
    if it has fewer."""
    runs = []
    for text in (a, b):
        words = np.frombuffer(text, np.uint8).astype(np.uint64)
        n = max(len(words) - RUN + 1, 0)
        runs.append(sum((words[i : n + i] << np.uint64(8 * i) for i in range(RUN)), np.zeros(n, np.uint64)))
    sides, points = [occurrences(side) for side in runs], []
    for own, other in ((0, 1), (1, 0)):
        ordered, order, _ = sides[other]
        low, high = np.searchsorted(ordered, runs[own]), np.searchsorted(ordered, runs[own], "right")
        met = np.flatnonzero(high > low)
        points.append((met, order[np.minimum(low[met] + sides[own][2][met], high[met] - 1)])[:: 1 - 2 * own])
    x, y = (np.concatenate(part) for part in zip(*points))
    if not len(x):
        return []
    # Points on one diagonal, each a word after the one before, are a block.
    line, x = np.unique(np.stack([x - y, x]), axis=1)
    starts = np.flatnonzero(np.r_[True, (np.diff(line) != 0) | (np.diff(x) != 1)])
    lengths = np.diff(np.r_[starts, len(x)]) + RUN - 1
    return sorted(zip(x[starts].tolist(), (x - line)[starts].tolist(), lengths.tolist()))


def best_chains(blocks: list[tuple[int, int, int]]) -> list[list[int]]:
    """Chains of ``blocks`` (sorted), best first; each block is in one chain.

    A block adds its words, and each word between two blocks of a chain takes
    ``GAP_COST`` off.  Blocks that follow each other may share less than a run."""
    ends = sorted({y + n - RUN for _, y, n in blocks})
    tree = [(0.0, -1)] * (len(ends) + 1)
    score, before = [0.0] * len(blocks), [-1] * len(blocks)
    waiting: list[tuple[int, int]] = []
    for i, (x, y, n) in enumerate(blocks):
        while waiting and waiting[0][0] < x:
            j = heappop(waiting)[1]
            end = blocks[j][1] + blocks[j][2] - RUN
            value, at = (score[j] + GAP_COST * (blocks[j][0] + blocks[j][1] + 2 * blocks[j][2]), j), bisect_left(ends, end) + 1
            while at < len(tree):
                tree[at] = max(tree[at], value)
                at += at & -at
        best, at = (0.0, -1), bisect_left(ends, y)
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - GAP_COST * (x + y) if best[1] >= 0 else 0.0
        score[i], before[i] = (n + gain, best[1]) if gain > 0 else (n, -1)
        heappush(waiting, (x + n - RUN, i))
    chains, used = [], set()
    for i in sorted(range(len(blocks)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(i)
            i = before[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def common_words(a: bytes, b: bytes) -> int:
    """Length of the longest common subsequence, by bits of one number."""
    if a == b:
        return len(a)
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    free = full
    for word in b:
        met = free & places.get(word, 0)
        free = ((free + met) | (free - met)) & full
    return len(a) - free.bit_count()


def extension(a: bytes, b: bytes) -> tuple[int, int]:
    """(words, matches) by which an alignment can go on without gaps: the
    stretch in which matches outweigh twice the mismatches by most."""
    best, value, matches, end = 0, 0, 0, (0, 0)
    for i, (x, y) in enumerate(zip(a, b), 1):
        matches += x == y
        value += 1 if x == y else -2
        if value > best:
            best, end = value, (i, matches)
        elif value < best - 8:
            break
    return end


def common_passages(a: bytes, b: bytes, least_words: int, least_similarity: float) -> list[tuple]:
    """(start, end, other_start, other_end, similarity) of the passages that two
    texts share, given a byte for each word.

    A chain that is not similar enough as a whole is parted where it matches
    worst, until its parts are, or are too short.  Parts go on at both ends while
    words match.  Equal texts are one passage."""
    if a == b:
        return [(0, len(a), 0, len(b), 1.0)]
    blocks, found = common_blocks(a, b), []
    for chain in best_chains(blocks):
        chain = [blocks[i] for i in chain]
        matches, misses = [], []
        for (x, y, n), (next_x, next_y, _) in zip(chain, chain[1:]):
            gaps = next_x - x - n, next_y - y - n
            # Two blocks can share words in a text; these count once.
            matches.append(common_words(a[x + n : next_x], b[y + n : next_y]) if min(gaps) > 0 else min(*gaps, 0))
            misses.append(max(gaps) - matches[-1])
        parts = [(0, len(chain) - 1)]
        while parts:
            i, j = parts.pop()
            (x, y, _), (last_x, last_y, n) = chain[i], chain[j]
            left, more = extension(a[:x][::-1], b[:y][::-1])
            right, most = extension(a[last_x + n :], b[last_y + n :])
            start, end, other_start, other_end = x - left, last_x + n + right, y - left, last_y + n + right
            longest = max(end - start, other_end - other_start)
            if longest < least_words:
                continue
            same = sum(block[2] for block in chain[i : j + 1]) + sum(matches[i:j]) + more + most
            if same >= least_similarity * longest:
                found.append((start, end, other_start, other_end, min(1.0, same / longest)))
            elif i < j:
                worst = max(range(i, j), key=misses.__getitem__)
                parts += [(i, worst), (worst + 1, j)]
    return found


def fewest_passages(found: list[tuple]) -> list[tuple]:
    """As few of ``found`` as cover the same words of the first text.  A text that
    repeats itself shares the same passage at every place."""
    kept, reached, farthest = [], -1, None
    for passage in sorted(found):
        if farthest and passage[0] > reached:
            kept.append(farthest)
            reached, farthest = farthest[1], None
        if passage[1] > max(reached, farthest[1] if farthest else -1):
            farthest = passage
    return kept + [farthest] * bool(farthest)


def shared_passages(docs: DataFrame, least_words: int = LEAST_WORDS, least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """Passages that documents share with an earlier one, by key.

    ``docs`` has ``doc_key`` (unique but for repeated rows) and ``text``.  Returns
    ``doc_key``, ``other_key`` (the earlier document, which stands for all that
    have the passage), the places of the passage in both, in words (``start``,
    ``end``, ``other_start``, ``other_end``), and ``similarity``, the share of its
    words that match in order.  What lies within another passage of the same
    document is left out, so rows grow with the texts, not with the number of
    documents that share them.  Case doesn't count; null texts and those of fewer than five words
    share nothing, and repeated rows are one document.
    """
    seeds = settle(text_seeds(docs), "seeds")
    pairs = settle(candidates(seeds), "candidates")
    words = seeds.select("doc_key", "words").dropDuplicates(["doc_key"])
    texts = pairs.join(words, "doc_key").join(words.toDF("other_key", "other_words"), "other_key")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, other, own, others in zip(*(batch.column(i).to_pylist() for i in range(4))):
                found = common_passages(own, others, least_words, least_similarity)
                found = fewest_passages([passage for passage in found if passage[1] - passage[0] >= least_words])
                rows += [(key, other, *passage) for passage in found]
            kinds = [pa.int64()] * 2 + [pa.int32()] * 4 + [pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], names=names)

    names = ["doc_key", "other_key", "start", "end", "other_start", "other_end", "similarity"]
    schema = "doc_key long, other_key long, start int, end int, other_start int, other_end int, similarity double"
    found = texts.select("doc_key", "other_key", "words", "other_words").mapInArrow(compare, schema)
    in_order = Window.partitionBy("doc_key").orderBy("start", F.desc("end"), "other_key", "other_start", "other_end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return found.withColumn("reached", reached).where("reached is null or end > reached").drop("reached")


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words in ``spans`` and the white space after them."""
    raw, kept, at = text.encode(), [], 0
    places = [word.start() for word in WORD.finditer(raw)]
    for start, end in sorted(spans):
        first, after = places[start], places[end] if end < len(places) else len(raw)
        if after > at:
            kept.append(raw[at : max(first, at)])
            at = after
    return b"".join([*kept, raw[at:]]).decode()


def remove_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, more) without the passages that an earlier
    document has, by key; one copy of each stays.

    Documents of which no word is left go.  Texts without repeated passages, null
    texts included, are untouched."""
    keyed = docs.withColumn("doc_key", row_key())
    passages = settle(shared_passages(keyed), "passages")
    later = passages.select("doc_key", F.struct("start", "end").alias("span"))
    spans = later.groupBy("doc_key").agg(F.collect_set("span").alias("spans"))

    @F.pandas_udf("string")
    def cut(texts, spans):
        return texts.combine(spans, lambda text, found: text if found is None else cut_words(text, [(s["start"], s["end"]) for s in found]))

    joined = keyed.join(spans, "doc_key", "left")
    changed = joined.withColumn("text", F.when(F.col("spans").isNull(), F.col("text")).otherwise(cut("text", "spans")))
    return changed.where("spans is null or trim(text) <> ''").select(*docs.columns)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with a passage that another has too: the document that stands for
    the passage, and where it is in both."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", row_key().alias("doc_key"))
    passages = shared_passages(docs)
    ids = docs.select("doc_key", "doc_id").distinct()
    found = passages.join(ids, "doc_key").join(ids.toDF("other_key", "other_id"), "other_key")
    return found.select("doc_id", "other_id", "start", "end", "other_start", "other_end", "similarity")
