"""Mixing sources to target weights by balanced sampling.

Each source has a target number of words.  A document enters the mix as often
as its source's target exceeds the source's size in whole numbers, and once
more with the probability that is left.  Drawing these last copies one by one
would let totals drift, so they are drawn by the cube method: probabilities of
three documents at a time move along a direction that changes neither the
expected number of words nor that of documents, until one of them becomes 0 or
1.  At the end a few documents are left, which are settled so that the totals
come nearest.

The movement runs in blocks of a source's documents at once; what blocks leave
open (three documents at most each) meets in new blocks, until one block for
each source remains.
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargolake.llm.tables import read_corpus, settle

WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_REPEATS = 2
BLOCK = 20_000
WORD = r"[^\x20\x09-\x0D]+"
ALMOST = 1e-9


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with each source's ``target``.

    Sources in code-point order, null last, take the ``weights`` in turn and
    divide ``share`` times all words by them.  No target exceeds
    ``max_repeats`` times its source; what is over goes to the others by weight.
    The frame has one row for each source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), place % len(weights)))
    # Sources fill up in order of how soon they do; level is what a weight of 1
    # gets if all before are full.
    full = (max_repeats * F.col("source_size")).alias("full")
    ordered = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onwards = ordered.rowsBetween(Window.unboundedPreceding, -1), ordered.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    levels = weighted.select("*", full).select(
        "*",
        (
            (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(before), F.lit(0.0)))
            / F.sum("weight").over(onwards)
        ).alias("level"),
    )
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("full"), F.struct(F.col("source_size") / F.col("weight"), "level"))).over(everything)["level"]
    return levels.select("source", "source_size", F.least("full", F.coalesce(level * F.col("weight"), "full")).alias("target"))


def fly(chances: list[float], words: list[int], rows: list[int], draw: random.Random) -> list[float]:
    """Move ``chances`` to 0 or 1 and keep the expected ``words`` and ``rows``.

    Three entries at most are left between."""
    active: list[int] = []
    for i in range(len(chances)):
        if not ALMOST < chances[i] < 1 - ALMOST:
            chances[i] = round(chances[i])
            continue
        active.append(i)
        while len(active) == 3:
            a, b, c = active
            way = (
                words[b] * rows[c] - words[c] * rows[b],
                words[c] * rows[a] - words[a] * rows[c],
                words[a] * rows[b] - words[b] * rows[a],
            )
            if not any(way):  # all three are alike
                way = (rows[b], -rows[a], 0)
            moves = [(k, w) for k, w in zip(active, way) if w]
            up = min((1 - chances[k]) / w if w > 0 else chances[k] / -w for k, w in moves)
            down = min(chances[k] / w if w > 0 else (1 - chances[k]) / -w for k, w in moves)
            step = up if draw.random() * (up + down) < down else -down
            for k, w in moves:
                chances[k] += step * w
                if not ALMOST < chances[k] < 1 - ALMOST:
                    chances[k] = round(chances[k])
            active = [k for k in active if 0 < chances[k] < 1]
    return chances


def land(chances: list[float], words: list[int], rows: list[int]) -> list[float]:
    """Settle the few entries left so that the words, then the rows, come nearest."""
    open_ = [i for i, chance in enumerate(chances) if 0 < chance < 1]

    def miss(choice: tuple[int, ...]) -> tuple[float, float]:
        return tuple(abs(sum((take - chances[i]) * of[i] for take, i in zip(choice, open_))) for of in (words, rows))

    best = min(itertools.product((0, 1), repeat=len(open_)), key=miss)
    for take, i in zip(best, open_):
        chances[i] = take
    return chances


def mover(seed: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The work on one block: move its chances and, in the last round, settle them."""

    def move(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("key", ignore_index=True)
        chances, words, rows = (group[c].tolist() for c in ("chance", "words", "rows"))
        chances = fly(chances, words, rows, random.Random(f"{seed} {group.key[0]}"))
        group["chance"] = [float(chance) for chance in (land(chances, words, rows) if last else chances)]
        return group

    return move


def balanced_draw(units: DataFrame, seed: int = 0, block: int = BLOCK) -> DataFrame:
    """(key, drawn): which units a balanced sample takes.

    ``units`` has ``key`` (long, unique), ``source``, ``words``, ``rows`` and the
    inclusion probability ``chance``.  The draw depends on the rows and the
    ``seed`` alone, not on how they are partitioned.
    """
    decided, left = None, settle(units, "mix-units")
    while True:
        counts = left.groupBy("source").agg(F.ceil(F.count("*") / block).alias("blocks"))
        last = not counts.where("blocks > 1").limit(1).count()
        blocks = left.join(counts.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
        blocks = blocks.withColumn("block", F.pmod(F.xxhash64("key", F.lit(seed)), F.col("blocks")))
        moved = blocks.groupBy("source", "block").applyInPandas(mover(seed, last), blocks.schema).select(*units.columns)
        moved = settle(moved, "mix-moved")
        done = moved.where("chance in (0, 1)").select("key", F.col("chance").cast("int").alias("drawn"))
        decided = done if decided is None else decided.unionByName(done)
        if last:
            return decided
        left = moved.where("chance not in (0, 1)")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = MIX_SHARE,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``source`` and ``text``.  Returns ``mix_key``,
    ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` and
    ``copies``, a row for each row.  Rows equal in id, source and text share a
    ``mix_key`` and a number of copies.  Null and empty texts have no words and
    are never taken.
    """
    sized = settle(docs.select(mix_key().alias("mix_key"), "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = settle(source_targets(totals, weights, share, max_repeats), "mix-targets")
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    named = targets.select(F.col("source").alias("of"), "source_size", "target", F.floor(ratio + ALMOST).cast("int").alias("whole"), ratio.alias("ratio"))
    placed = sized.join(F.broadcast(named), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    units = placed.where("size > 0").groupBy("mix_key").agg(
        F.first("source").alias("source"),
        F.sum("size").alias("words"),
        F.count("*").alias("rows"),
        F.first(F.greatest(F.col("ratio") - F.col("whole"), F.lit(0.0))).alias("chance"),
    )
    drawn = balanced_draw(units.withColumnRenamed("mix_key", "key"), seed).withColumnRenamed("key", "mix_key")
    copies = F.when(F.col("size") > 0, F.col("whole") + F.coalesce("drawn", F.lit(0))).otherwise(0)
    return placed.join(drawn, "mix_key", "left").select("mix_key", "doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def mix_key() -> Column:
    """A 64-bit key shared by rows equal in id, source and text."""
    columns = ["doc_id", "source", "text"]
    return F.xxhash64(*columns, *(F.col(c).isNull() for c in columns))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, with ``copies``: how often it does."""
    taken = mix_sources(docs).where("copies > 0").select("mix_key", "copies").distinct()
    return docs.drop("copies").withColumn("mix_key", mix_key()).join(taken, "mix_key").drop("mix_key")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes from every document."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "source", "text")
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", taken, "source", "copies")
