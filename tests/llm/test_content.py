"""Search, classification, URL rules and page extraction on small made-up inputs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tallyfold.llm.main_text import extract_main_text, main_text
from tallyfold.llm.top_k import exact_top_k, whole_numbers
from tallyfold.llm.toxicity import fit_toxicity
from tallyfold.llm.url_filter import judge_url
from tests.llm.rows import documents


def test_top_k_with_ties_and_unusable_vectors(spark):
    draw = np.random.default_rng(5)
    vectors = [(i, draw.normal(size=4).round(1).tolist()) for i in range(60)]
    vectors += [(i, [0.5, 0.5, 0.5, 0.5]) for i in range(60, 80)]
    unusable = [(80, None), (81, [0.1, None, 0.2, 0.3]), (82, [float("nan")] * 4), (83, [float("inf")] * 4), (84, [1.0])]
    table = spark.createDataFrame(vectors + unusable, "vec_id long, embedding array<double>").repartition(3)
    table = table.select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    found = exact_top_k(table, table.where("vec_id % 10 = 0"), k=5).collect()
    numbers = {i: np.floor(256 * np.array(v)) for i, v in vectors}
    expected = []
    for query in range(0, 80, 10):
        scores = sorted((-int(numbers[query] @ v), i) for i, v in numbers.items() if i != query)[:5]
        expected += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(tuple(r) for r in found) == expected
    few = table.where("vec_id < 3")
    assert exact_top_k(few, few).count() == 6
    assert exact_top_k(table.limit(0), table.limit(0)).isEmpty()


def test_mentioning_a_group_does_not_make_a_text_toxic(spark):
    # Invented sentences in which one group is mostly mentioned by insulting texts.
    insults = ["vermin", "filth", "parasites", "savages", "maggots", "garbage", "cretins", "swine"]
    rows = [(i, f"muslims {insults[i % 8]} number{i}", 1) for i in range(80)]
    rows += [(i + 100, f"the christians met for lunch number{i}", 0) for i in range(320)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    fair, plain = fit_toxicity(labelled), fit_toxicity(labelled, fairness=0.0)
    neutral = "the muslims met for lunch"
    assert fair.score_text(neutral) < 0.5 < plain.score_text(neutral)
    assert fair.score_text("they are vermin and filth") > 0.7
    scored = documents(spark, [None, ""]).select(fair.score(F.col("text")).alias("s")).collect()
    assert scored[0] == scored[1] and 0 <= scored[0]["s"] < 0.5
    assert fit_toxicity(labelled.limit(0)).score_text("anything") < 0.1


def test_longest_rule_decides(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    urls = {
        "http://A.net/x?y": ("a.net", "/x", "net/", "block"), "https://m.example.net/en/1#z": ("m.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/english/": ("example.net", "/english/", "net/", "block"), "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"), "http://a.net": ("a.net", "", None, "allow"),
        "http://x.org?fr/": ("x.org", "", None, "allow"), "a.net/": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    frame = spark.createDataFrame([(u,) for u in urls], "url string").select("url", judge_url(F.col("url"), rules).alias("j"))
    assert {r["url"]: tuple(r["j"]) for r in frame.collect()} == urls


def test_article_without_its_surroundings():
    page = """<!DOCTYPE html><html><head><title>No</title><script>var t="</p><p>no";</script></head><body>
        <header><h1>Site</h1></header><nav><ul><li>menu<li>more</ul></nav><div class="side-bar cookie-notice">Accept</div>
        <article><header><h1>Title &amp;&nbsp; <b>more</b></h1></header><p title="a > b">One<br>two <i>th</i>ree<p>Four
        <form>Name <input></form><div class=ad>Buy</div><!-- <p>no --><section id="comments"><p>Nice!</p></section></article><footer>End"""
    assert main_text(page, frozenset()) == "Title & more\nOne two three\nFour"
    assert main_text("", frozenset()) == "" and main_text("just < text", frozenset()) == "just < text"


def test_containers_of_the_article_are_not_noise():
    article = "<article><h1>Title</h1><p>Text of the article.</p></article>"
    teasers = '<div class="related"><article>Other news</article><article>More news</article></div>'
    for page in ('<html class="has-banner"><body class="no-sidebar">{}</body></html>', '<div class="with-sidebar">{}</div>',
                 '<p>Site</p><div class="elementor-widget"><div id="header-below">{}</div></div>',
                 '<div class="no-sidebar"><main>{}</main></div>', '<main><div class="with-sidebar">{}</div></main>'):
        for beside in ("", '<div class="sidebar">Links</div>', teasers):
            assert main_text(page.format(article + beside), frozenset()) == "Title\nText of the article."
    assert main_text("<div>A page without an article element, and teasers.</div>" + teasers, frozenset()) == (
        "A page without an article element, and teasers.")


def test_repeated_branches_of_a_site_are_removed(spark):
    body = "<div><p>Text {0} that only page {0} has, with words enough</p></div><div class='x1'><span>Our offices are in town</span></div>"
    rows = [(i, "http://a.example/1", f"<body>{body.format(i)}</body>", "own", "own") for i in range(12)]
    rows += [(20, "http://b.example/1", f"<body>{body.format(20)}</body>", "own", "own"), (21, None, None, None, None)]
    rows += [(i, "http://c.example/1", f"<body>{body.format(i)}</body>", "own", "own") for i in (30, 31, 32)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string, nodes string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    own = "Text {0} that only page {0} has, with words enough"
    assert found == {**{i: own.format(i) for i in (*range(12), 30, 31, 32)}, 20: own.format(20) + "\nOur offices are in town", 21: ""}
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_copies_of_a_page_do_not_make_its_parts_common(spark):
    # A made-up site of 10 pages, one of which was crawled 90 times.
    texts = [f"Heading {i}\nText {i} with words enough to be longer than its heading" for i in range(10)]
    htmls = ["<article><h1>{}</h1><p>{}</p></article>".format(*t.split("\n")) for t in texts]
    rows = [(min(i, 9), "http://a.example/", htmls[min(i, 9)]) for i in range(99)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == 99 and all(r["text"] == texts[r["page_id"]] for r in found)
