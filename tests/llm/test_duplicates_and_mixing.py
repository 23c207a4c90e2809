"""Duplicate search and mixing against brute force on small made-up rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import xxhash

from cargolake.llm.components import connected_components
from cargolake.llm.fingerprints import close_fingerprints, near_duplicate_groups
from cargolake.llm.mixing import mix_sources
from cargolake.llm.passages import fewest_passages, remove_passages, shared_passages
from cargolake.llm.repeats import LENGTH, remove_repeats


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def components(pairs: list[tuple[int, int]]) -> dict[int, int]:
    found = {x: x for pair in pairs for x in pair}
    while True:
        after = dict(found)
        for a, b in pairs:
            after[a] = after[b] = min(after[a], after[b])
        if after == found:
            return found
        found = after


def test_components_of_long_paths_and_stars(spark):
    rng = random.Random(3)
    pairs = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 40)] + [(200, 200)]
    pairs += [(rng.randint(300, 380), rng.randint(300, 380)) for _ in range(50)]
    got = connected_components(spark.createDataFrame(pairs, "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == components(pairs)


def test_close_fingerprints_are_all_linked(spark):
    rng, prints = random.Random(5), []
    for _ in range(25):
        prints.append(rng.getrandbits(64))
        for _ in range(4):
            prints.append(prints[-1] ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3))))
    signed = sorted({p - (p >> 63 << 64) for p in prints})
    distance = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count()
    want = components([(a, b) for a in signed for b in signed if distance(a, b) <= 2])
    links = [tuple(r) for r in close_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()]
    assert all(distance(a, b) <= 2 for a, b in links)
    assert components(links + [(p, p) for p in signed]) == want


def test_groups_with_odd_rows(spark):
    rows = [(5, "A b c d"), (3, "a B\tc d"), (9, None), (8, ""), (None, "a b c d"), (7, "other words here"), (7, "other words here")]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id) for r in got) == Counter([(5, 3), (3, 3), (None, 3), (9, 8), (8, 8), (7, 7), (7, 7)])
    assert next(r.fingerprint for r in got if r.doc_id == 9) == 0
    assert next(r.fingerprint for r in got if r.doc_id == 7) % 2**64 == xxhash.xxh64_intdigest(b"other words here", 42)


@pytest.mark.parametrize("batches", [1, 3])
def test_every_repeated_byte_goes(spark, batches):
    rng = random.Random(7)
    shared, docs = [prose(rng, 80) for _ in range(4)], []
    for _ in range(30):
        parts = [prose(rng, rng.randint(0, 60)), rng.choice(shared)[rng.randint(0, 90) :], prose(rng, 5), rng.choice(shared)[: rng.randint(150, 400)]]
        docs.append(" ".join(parts))
    docs += ["a" * 450, "é" * 99, docs[0], "", None]
    rows = [*enumerate(docs), (0, docs[0]), (None, shared[0])]
    raw = [(t or "").encode() for _, t in rows]
    seen = Counter(t[i : i + LENGTH] for t in raw for i in range(len(t) - LENGTH + 1))
    want = Counter()
    for (key, _), t in zip(rows, raw):
        gone = bytearray(len(t))
        for i in range(len(t) - LENGTH + 1):
            if seen[t[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        want[key, bytes(b for b, g in zip(t, gone) if not g), len([x for x in bytes(gone).split(b"\0") if x])] += 1
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), batches).collect()
    assert Counter((r.doc_id, bytes(r.kept), r.n_spans) for r in got) == want


def test_edited_passages_are_found_and_one_copy_stays(spark):
    rng = random.Random(11)
    passage = prose(rng, 90).split()
    edited = passage[:40] + ["changed"] + passage[41:70] + passage[72:]
    rows = [(1, f"{prose(rng, 50)} {' '.join(passage)} {prose(rng, 30)}"), (2, f"{prose(rng, 20)} {' '.join(edited)}")]
    rows += [(i, prose(rng, 120)) for i in range(3, 8)] + [(8, None), (9, ""), (3, "few words")]
    docs = spark.createDataFrame([(k, k, t) for k, t in rows], "doc_key long, doc_id long, text string")
    got = shared_passages(docs).collect()
    assert {(r.doc_key, r.other_key) for r in got} == {(2, 1)}
    assert all(r.similarity >= 0.8 and r.end - r.start >= 80 for r in got)
    kept = remove_passages(docs.select("doc_id", "text")).collect()
    changed = Counter((r.doc_id, r.text) for r in kept) - Counter(rows)
    assert len(kept) == len(rows) and len(changed) == 1
    assert sum(passage[5] in (r.text or "").split() for r in kept) == 1


def test_short_and_edited_passages_are_found(spark):
    rng, rows = random.Random(17), []
    for i in range(0, 400, 2):
        passage = prose(rng, 51 if i < 200 else 60).split()
        edited = [prose(rng, 1) if i >= 200 and n % 10 == 5 else word for n, word in enumerate(passage)]
        rows += [(i + k, f"{prose(rng, 70)} {' '.join(p)} {prose(rng, 70)}") for k, p in enumerate((passage, edited))]
    found = shared_passages(spark.createDataFrame(rows, "doc_key long, text string")).collect()
    got = {key for r in found for key in (r.doc_key, r.other_key)}
    assert len([k for k in got if k < 200]) == 200 and len([k for k in got if k >= 200]) >= 190


def test_passages_are_found_though_earlier_documents_have_parts(spark):
    rng, rows = random.Random(19), []
    for i in range(0, 80, 4):
        passage = prose(rng, 60).split()
        parts = passage[:35], passage, passage, passage[-35:]
        for key, part in zip((i, 1000 + i, 1001 + i, i + 1), parts):
            rows.append((key, f"{prose(rng, 50)} {' '.join(part)} {prose(rng, 50)}"))
    got = {(r.doc_key, r.other_key) for r in shared_passages(spark.createDataFrame(rows, "doc_key long, text string")).collect()}
    assert got == {(i + 1, i) for i in range(1000, 1080, 4)}


def test_fewest_passages_cover_all_words():
    rng = random.Random(23)
    for _ in range(200):
        found = [(a, a + rng.randint(1, 12)) for a in rng.choices(range(40), k=rng.randint(0, 15))]
        kept = fewest_passages(found)
        covered = lambda spans: {word for a, b in spans for word in range(a, b)}
        assert covered(kept) == covered(found) and set(kept) <= set(found)
    assert len(fewest_passages([(i, i + 50) for i in range(1000)])) <= 2 * 1050 // 50


def test_repetitive_texts_and_many_copies_give_few_rows(spark):
    rng = random.Random(29)
    passage = prose(rng, 60)
    rows = [(i, f"{prose(rng, 40)} {passage} {prose(rng, 40)}") for i in range(1200)] + [(i, "again " * 3000) for i in (2000, 2001)]
    rows += [(2002, "again " * 2000 + passage)]
    got = Counter(r.doc_key for r in shared_passages(spark.createDataFrame(rows, "doc_key long, text string")).collect())
    assert set(range(1, 1200)) <= set(got) and {2001, 2002} <= set(got) and max(got.values()) <= 3


def test_mix_meets_its_targets(spark):
    rng = random.Random(13)
    rows = [(i, prose(rng, rng.randint(1, 40)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(600)]
    rows += [(600, None, "a"), (601, "", "empty"), (602, " \n", "b"), (5, *rows[5][1:])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs).collect()
    assert len(got) == len(rows) and Counter(got) == Counter(mix_sources(docs.repartition(7)).collect())
    total = sum(r["size"] for r in got)
    assert abs(sum({r.source: r.target for r in got}.values()) - 1.5 * total) < 1e-6 * total
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert own[0].target <= 2 * own[0].source_size and abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= 40
    assert max(r.copies for r in got) <= 2
    assert mix_sources(docs.limit(0)).count() == 0
