"""Text operators against plain Python on small rows made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from cargolake.llm.archives import ArchiveError, read_archives, read_frames, write_archives
from cargolake.llm.decontamination import mark_leaks, tile
from cargolake.llm.language import fit_languages, identify_languages
from cargolake.llm.main_text import extract_main_text, learn_tag_scores, main_text
from cargolake.llm.quality_rules import default_tokenizer, judge_fertility, measure_documents
from cargolake.llm.url_rules import judge_urls

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.net", "/en/x"), ("block", "a.b", "")]


def covering(host: str, path: str) -> tuple[str | None, str]:
    fits = [
        (len(h + p), len(h), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return max(fits)[2:] if fits else (None, "allow")


def test_urls_get_the_longest_rule(spark):
    hosts = ["net", "x.net", "example.net", "w.example.net", "notexample.net", "a.b", "q.a.b", "ba.b", "org"]
    paths = ["", "/", "/en", "/en/", "/en/x1", "/en/y", "/de/"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths]
    odd = [None, "", "no scheme", "http://", "HTTP://X.NET/en/?q#f", "http://x.net/en/?q#f", "http://x.net/en/?q#f"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls + odd)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    got = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert len(got) == len(urls) + len(odd)
    for i, (host, path) in enumerate((h, p) for h in hosts for p in paths):
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, *covering(host, path))
    assert [(r.host, r.path) for r in (got[len(urls) + i] for i in (0, 2, 4, 5))] == [("", "")] * 2 + [("x.net", "/en/")] * 2
    assert judge_urls(pages.limit(0), rules).count() == 0


PAGE = (
    '<html><head><title>t</title><script>if (a < b) "</p>"</script></head><body><nav><a>Home page of the site</a></nav>'
    '<div class="ad">Buy one and get another one free</div><article><h1>A &lt;head&gt;</h1><p>First  <b>bo</b>ld<br>line &amp; more'
    '<p>Second one is here.<div class="comments"><p>Nice words by a reader</p></div></article><footer>&copy; all of it</footer>'
)


def test_main_text_of_pages(spark):
    want = "A <head>\nFirst bold line & more\nSecond one is here."
    pages = spark.createDataFrame([(1, PAGE, 5), (2, None, 5), (3, "", 5), (4, "<", 5)], "page_id long, html string, n_chars int")
    scores = learn_tag_scores(pages)
    assert main_text(PAGE, scores) == want
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(pages, scores).collect()}
    assert got == {1: (want, len(want)), 2: ("", 0), 3: ("", 0), 4: ("<", 1)}


@pytest.mark.parametrize("frame", ['body class="no-sidebar"', 'article class="post has-comments"', 'main class="with-menu"', 'body class="sidebar"', 'div id="ad-free"'])
def test_classes_of_the_page_frame_keep_its_text(frame):
    page = f'<{frame}><p>All of the text.</p><div class="wide ad">Buy one</div></{frame.split()[0]}>'
    assert main_text(page, {}) == "All of the text."


@pytest.mark.parametrize("frame", ["article", "div", "body"])
def test_asides_within_a_text_cost_none_of_it(frame):
    ad, long = '<div class="ad">Buy one</div>', "word " * 60 + "end"
    page = f"<nav>Home</nav><{frame}><h1>A title of words</h1>{ad}<p>{long}</p>{ad}<p>The last words of it.</p></{frame}><footer>All</footer>"
    assert main_text(page, {}) == f"A title of words\n{long}\nThe last words of it."


LONG = "word " * 40 + "end"
WHOLE_TEXTS = {
    "list": ("<h1>A title</h1><ul>" + "<li>Milk</li>" * 8 + f"</ul><p>{LONG}</p>", ["A title", *["Milk"] * 8, LONG]),
    "picture": (f"<h1>Title</h1><figure><img src=x><figcaption>A cap</figcaption></figure><p>{LONG}", ["Title", "A cap", LONG]),
    "table": (f"<p>{LONG}</p><table>" + "<tr><td>1<td>2" * 30 + "</table><p>The end</p>", [LONG, *["1", "2"] * 30, "The end"]),
    "code at the end": (f"<p>{LONG}</p><pre>x = 1\ny</pre>", [LONG, "x = 1 y"]),
    "no spaces": ("<h1>标题</h1><p>" + "中文文本没有空格" * 9 + "</p><p>第二段也要留下来。", ["标题", "中文文本没有空格" * 9, "第二段也要留下来。"]),
    "paragraph advert": (f'<h1>A title</h1><p class="ad">Buy now<p>{LONG}</p>', ["A title", LONG]),
    "open advert": (f'<p>{LONG}</p><div class="ad">Buy <p>now', [LONG]),
}


@pytest.mark.parametrize("frame", ["article", "main", "div"])
@pytest.mark.parametrize("case", WHOLE_TEXTS)
def test_all_kinds_of_blocks_stay(frame, case):
    body, want = WHOLE_TEXTS[case]
    page = f"<body><nav><a>Home</a></nav><{frame}>{body}</{frame}><footer>All rights</footer></body>"
    assert main_text(page, {"article": -40.0, "/article": -40.0, "p": -0.1}) == "\n".join(want)


def test_list_items_that_are_adverts_end_with_the_next():
    page = f'<article><h1>Title</h1><ul><li class="social">Share<li>{LONG}</ul></article>'
    assert main_text(page, {}) == f"Title\n{LONG}"


def test_menus_without_a_mark_are_left_out():
    menu = "<ul>" + "<li><a href=x>One more page</a></li>" * 9 + "</ul>"
    assert main_text(f"<body>{menu}<div><h1>Title</h1><p>{LONG}</p></div>{menu}</body>", {}) == f"Title\n{LONG}"


def test_reordered_items_are_leaks(spark):
    a, b = "one two three four five six", "seven eight nine ten eleven twelve"
    assert tile(list(range(12)), [6, 7, 8, 9, 10, 11, 99, 0, 1, 2, 3, 4, 5]) == [6, 6]
    items = spark.createDataFrame([(1, f"{a} {b}"), (2, "too short"), (3, None)], "item_id long, text string")
    texts = [f"x {a} {b} y", f"{b.upper()}; so {a}", f"only {a} here", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(x.item_id, x.tiles) for x in r.leaks] for r in mark_leaks(docs, items).collect()}
    assert got == {0: [(1, 1)], 1: [(1, 2)], 2: [], 3: [], 4: []}
    assert mark_leaks(docs, items.limit(0)).where(F.size("leaks") > 0).count() == 0


def test_languages_of_held_out_texts(spark):
    rng, words = random.Random(1), {"aa": "the and of with that", "bb": "der und nicht mit das", "cc": "что это как для все"}
    rows = [(i, " ".join(rng.choices(words[k].split(), k=12)), k) for i, k in enumerate(sorted(words) * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs.where("doc_id >= 30"), 20, 2)
    odd = spark.createDataFrame([(90, None, None), (91, "12 !", None), (92, "", None)], docs.schema)
    got = {r.doc_id: r for r in identify_languages(docs.where("doc_id < 30").unionByName(odd), model).collect()}
    assert all(got[i].lang_pred == rows[i][2] and 0 < got[i].score <= 1 for i in range(30))
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i in (90, 91, 92))


def test_archives_give_pages_back(spark, scratch_dir):
    long = "<p>é" + "word " * 40
    rows = [(3, "http://a/ b", long), (1, None, long), (2, "u", "short"), (4, "u", "short"), (5, "u", None), (1, None, long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = f"{scratch_dir}/archives"
    write_archives(pages, folder)
    got = sorted(read_archives(spark, folder).collect(), key=lambda r: (r.page_id, r.record_type))
    assert [(r.page_id, r.record_type, r.refers_to) for r in got] == [
        (1, "response", None), (1, "response", None), (2, "response", None), (3, "revisit", 1), (4, "response", None), (5, "response", None),
    ]
    assert [r.payload_bytes for r in got] == [len((h or "").encode()) for h in (long, long, "short", long, "short", None)]
    assert bytes(got[0].payload).decode() == long and got[3].payload is None
    name = next(n for n in os.listdir(folder) if n.startswith("part-") and os.path.getsize(f"{folder}/{n}"))
    with open(f"{folder}/{name}", "rb") as file, pytest.raises(ArchiveError):
        list(read_frames(file.read()[:-12]))


def test_quality_measures(spark):
    texts = ["a b c x a b c", "one\n\none\n two\none", "# $ ok", "", None, "  é", "plain words of a text " * 20]
    docs = spark.createDataFrame([(i, t, "en", 7) for i, t in enumerate(texts)], "doc_id long, text string, lang string, n_words int")
    got = judge_fertility(measure_documents(docs, default_tokenizer())).orderBy("doc_id").collect()
    counts = [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got]
    assert counts[:6] == [(7, 7, 0, 0, 6), (4, 12, 0, 2, 0), (3, 4, 2, 0, 0), (0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (2, 2, 0, 0, 0)]
    assert counts[6][0] == counts[6][4] == 100 and all(r.base_failed and not r.kept for r in got)
    assert measure_documents(docs.limit(0), default_tokenizer()).count() == 0


def test_bands_of_few_documents_come_from_their_neighbours(spark):
    # (lang, n_tokens, chars_per_token) of documents made up for the test.
    rows = [("en", 300, 4 + i % 5 / 10) for i in range(60)] + [("en", 9000, 1.0), ("en", 5000, 4.1), ("en", 5000, 4.2), ("fi", 300, 2.0), ("fi", 300, 2.2)]
    measured = spark.createDataFrame(rows, "lang string, n_tokens int, chars_per_token double").selectExpr(
        "*", "200 n_words", "0 n_repeat_words", "0D byte_share", "0.9D token_entropy", "'latin' script"
    )
    rejected = judge_fertility(measured).where("not kept").collect()
    assert [(r.lang, r.n_tokens, r.out_of_band) for r in rejected] == [("en", 9000, ["chars_per_token"])]
