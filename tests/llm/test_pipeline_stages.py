"""Every pipeline stage on odd rows and on columns named like its own."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from cargolake.llm import decontamination
from cargolake.llm.decontamination import mark_leaks, tile
from cargolake.llm.language import gram_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING = ["n_words", "kept", "row_key", "spans", "doc_key", "leaks", "mix_key", "copies", "fingerprint", "my column"]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["the", "parcel", "was", "sent", "to", "a", "town", "by", "train", "and", "late"]) for _ in range(n))


def odd_documents(spark):
    rng = random.Random(1)
    rows = [(i, f"{prose(rng, 90)}. {i}", "en", rng.choice(["a", "b", None]), 0) for i in range(40)]
    rows += [(40, None, None, None, None), (41, "", "en", "a", 0), (None, prose(rng, 80), None, "a", 1), rows[3], rows[3]]
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs.selectExpr("*", *(f"coalesce(doc_id, -1) * 10 + {i} AS `{name}`" for i, name in enumerate(CLASHING)))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_other_columns_come_back(spark, sf001, name, stage):
    docs = odd_documents(spark)
    got = stage(spark, docs, sf001)
    assert got.columns[: len(docs.columns)] == docs.columns
    rows = got.collect()
    for row in rows:
        assert [row[c] for c in CLASHING] == [(-1 if row.doc_id is None else row.doc_id) * 10 + i for i in range(len(CLASHING))]
    if stage is corpus_pipeline.benchmark_leaks:
        assert len(rows) == docs.count()
    if stage is corpus_pipeline.source_mix:
        assert got.columns[-1] == "mix_copies" and all(row.mix_copies > 0 for row in rows)
    assert stage(spark, docs.limit(0), sf001).count() == 0


def test_short_texts_pass_the_quality_stage(spark, sf001):
    rows = [(1, "A short note on a parcel.", "en", "a", 0), (2, " \n", "en", "a", 0), (3, None, "en", "a", 0), (4, "so it is " * 9, "en", "a", 0)]
    kept = corpus_pipeline.quality_rules(spark, spark.createDataFrame(rows, SCHEMA), sf001)
    assert [row.doc_id for row in kept.collect()] == [1]


def test_every_id_of_an_item_is_reported(spark):
    words = "one two three four five six seven eight"
    docs = spark.createDataFrame([(1, f"so {words} indeed"), (2, "nothing here")], "doc_id long, text string")
    items = spark.createDataFrame([(7, words), (8, words), (9, "what is quite another question here")], "item_id long, text string")
    assert [[leak.item_id for leak in r.leaks] for r in mark_leaks(docs, items).orderBy("doc_id").collect()] == [[7, 8], []]


def plain_tiles(item: list[int], text: list[int], least: int) -> int:
    """Words covered by greedy tiles, looking at every two places each time."""
    item, text, total = list(item), list(text), 0
    while True:
        best = (least - 1, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] >= 0:
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < least:
            return total
        item[i : i + n] = text[j : j + n] = [-1] * n
        total += n


def test_tiles_match_plain_tiling():
    rng = random.Random(12)
    for _ in range(150):
        # Few repeats, so that ties between equally long tiles don't matter.
        text = rng.sample(range(200), 60)
        cuts = sorted(rng.sample(range(60), 4))
        parts = [text[a:b] for a, b in zip([0, *cuts], [*cuts, 60])]
        rng.shuffle(parts)
        item = [rng.choice([w, w, w, w, 999]) for part in parts[:3] for w in part]
        assert sum(tile(item, text, 3)) == plain_tiles(item, text, 3)


def test_a_long_repetitive_text_is_searched_quickly():
    items = decontamination.TestItems([([1], ["again"] * 200), ([2], ["again", "and"] * 50)], 5, 0.6)
    assert [leak["item_id"] for leak in items.leaks("again " * 100_000)] == [1]


def test_number_signs_are_no_letters():
    assert gram_counts("½ ²³ ① 12_") is None and gram_counts("½ é") is not None
