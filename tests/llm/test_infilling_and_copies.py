"""Fill-in-the-middle examples and exact copies against plain versions, on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from cargolake.llm.exact_copies import copy_groups, document_copies, remember_texts, remembered, DOCUMENT_COPIES_SQL
from cargolake.llm.infilling import InfillRule, document_infills, infill_documents, original_text
from oracle import TABLES, assert_same
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string"


def plain_infill(doc_id, text, rule):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{rule.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(part, 16) for part in re.findall("." * 8, digest)[:4]]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rule.infilled:
        return len(lines), "plain", None, None, text
    low, high = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if h[3] % 100 < rule.suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("rule", [InfillRule(), InfillRule(seed=3, infilled=60, suffix_first=20)])
def test_examples_match_and_give_the_text_back(spark, rule):
    rng = random.Random(2)
    texts = ["".join(rng.choices(["a", "é", "\n", "<", "P", ">", "😀", "\r"], k=rng.randint(0, 40))) for _ in range(300)]
    texts += [None, "", "\n", "a<S>b\nc", "line\n" * 50_000, "<\n>" * 9]
    rows = [*enumerate(texts), (None, "no\nid"), (1, texts[1]), (1, texts[1])]
    got = infill_documents(spark.createDataFrame(rows, SCHEMA), rule)
    got = got.withColumn("restored", original_text(F.col("output"), F.col("form"))).drop("text").collect()
    want = Counter((i, *plain_infill(i, t or "", rule), t or "") for i, t in rows)
    assert Counter(tuple(r) for r in got) == want
    assert {r.form for r in got} == {"plain", "spm", "psm"}


def test_infill_keeps_other_columns(spark):
    docs = spark.createDataFrame([(1, "a\nb", 5, "x")], "doc_id long, text string, n int, lang string")
    got = infill_documents(docs.select("*", F.lit(7).alias("my column")))
    assert got.columns == ["doc_id", "text", "lang", "my column", "n", "form", "prefix_chars", "middle_chars", "output"]
    assert got.first()["my column"] == 7 and infill_documents(docs.limit(0)).count() == 0


def plain_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    want = Counter()
    for body, members in groups.items():
        keep = min(members, key=lambda m: m[:3])[3]
        sha = hashlib.sha256(body.encode()).hexdigest()
        want.update((m[3], keep, len(members), sha) for m in members)
    return want, len(groups)


@pytest.mark.parametrize("digest_bits", [256, 8])
def test_copies_across_batches_and_colliding_digests(spark, scratch_dir, digest_bits):
    rng = random.Random(digest_bits)
    texts = ["".join(rng.choices(["a", "b", "ü", " ", "\t", " "], k=rng.randint(0, 9))) for _ in range(400)]
    rows = [*enumerate(texts), (500, None), (501, " \n"), (None, "ab"), (None, "only here"), (7, texts[7]), (7, texts[7])]
    folder = f"{scratch_dir}/copies-{digest_bits}"
    for part in range(3):  # later files arrive after a stop
        batch = spark.createDataFrame(rows[part::3], SCHEMA)
        batch.repartition(2).write.mode("append").parquet(f"{folder}/docs")
        remember_texts(spark, f"{folder}/docs", batch.schema, f"{folder}/entries", f"{folder}/progress", digest_bits, 1)
    docs = spark.read.parquet(f"{folder}/docs")
    got = copy_groups(docs, remembered(spark, f"{folder}/entries"), digest_bits).collect()
    want, groups = plain_groups(rows)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == groups and all(r.doc_id == r.keep_id for r in got if r.kept)


def test_copies_of_an_empty_table(spark, scratch_dir):
    folder = f"{scratch_dir}/no-copies"
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert document_copies(spark, folder).count() == 0
    assert document_infills(spark, folder).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_copies_match_sql(spark, request, folder, monkeypatch):
    monkeypatch.setattr("oracle.TABLES", [*TABLES, "documents"])
    data = request.getfixturevalue(folder)
    if folder == "sf001":
        assert_same(document_copies(spark, data), data, DOCUMENT_COPIES_SQL)
    else:
        assert document_copies(spark, data).count() == spark.read.parquet(f"{data}/documents.parquet").count()
