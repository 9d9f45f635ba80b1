"""Near-duplicate groups, boilerplate lines and paragraph sketches against plain versions of the same rules."""

from __future__ import annotations

import random

from tallyfold.llm.components import smallest_reachable
from tallyfold.llm.line_dedup import drop_boilerplate_lines
from tallyfold.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates, near_pairs
from tallyfold.llm.sketches import compare_versions
from tests.llm.rows import ODD_TEXTS, documents


def groups(links: list[tuple[int, int]], nodes) -> dict[int, int]:
    smallest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


def test_pairs_of_fingerprints_equal_brute_force(spark):
    draw = random.Random(3)
    prints = {0, -1, 1 << 63 - 1}
    for _ in range(60):
        base = draw.getrandbits(64)
        for _ in range(8):
            prints.add(base)
            for _ in range(draw.randint(1, 4)):
                base ^= 1 << draw.randrange(64)
    signed = sorted({p - (1 << 64) if p >= 1 << 63 else p for p in prints})
    for distance in (1, 3, 5):
        found = near_pairs(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), distance)
        expected = {(a, b) for i, a in enumerate(signed) for b in signed[i + 1:] if
                    ((a ^ b) & (1 << 64) - 1).bit_count() <= distance}
        assert {tuple(r) for r in found.collect()} == expected


def test_components_reach_along_chains(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, 200), (300, 200), (5, 5)]
    found = smallest_reachable(spark.createDataFrame(links, "u long, v long"))
    expected = groups(links, {n for link in links for n in link})
    assert {r["node"]: r["smallest"] for r in found.collect()} == {n: s for n, s in expected.items() if n != s}


def test_near_duplicates_with_odd_rows(spark):
    long_text = " ".join(f"word{i}" for i in range(400))
    docs = documents(spark, [*ODD_TEXTS, long_text, long_text + " more", "ONE two\tthree"])
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicates(docs).collect()}
    prints = {i: fingerprint((t or "").encode(), 3) for i, t in enumerate([*ODD_TEXTS, long_text, long_text + " more", "ONE two\tthree"])}
    near = [(a, b) for a in prints for b in prints if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 3]
    assert found == {i: (prints[i], s) for i, s in groups(near, prints).items()}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {s for _, s in found.values()}
    assert near_duplicates(docs.limit(0)).isEmpty()


def test_one_row_of_a_repeated_document_stays(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (1, None), (2, "other words here"), (3, "a b c d"), (None, "no id"), (None, "no id"), (None, "else")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["doc_id"] or 0 for r in kept.collect())) == [0, 0, 1, 2]


def test_texts_without_an_id_still_link_others(spark):
    words = [f"word{i}" for i in range(300)]
    texts = []
    for i in range(60):
        words[5 * i] = "changed"
        texts.append(" ".join(words))
    ids = [None if i % 3 else 100 - i for i in range(60)]
    prints = [fingerprint(t.encode(), 3) for t in texts]
    near = [(a, b) for a in range(60) for b in range(a) if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 3]
    reached = groups(near, range(60))
    named: dict[int, int] = {}
    for i, doc_id in enumerate(ids):
        if doc_id is not None:
            named[reached[i]] = min(doc_id, named.get(reached[i], doc_id))
    found = near_duplicates(spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")).collect()
    expected = [(ids[i], prints[i], named.get(reached[i])) for i in range(60)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_boilerplate_is_relative_to_the_site(spark):
    # Every fourth page of the site repeats a line; one page was crawled many times.
    texts = [f"page {i}\n\nshared " if i % 4 == 0 else f"page {i}" for i in range(20)] + ["crawled often"] * 20
    texts += [f"shared\nother {i}" if i == 0 else f"other {i}" for i in range(20)] + [None, ""]
    sources = ["a"] * 40 + [None] * 20 + ["b"] * 2
    docs = documents(spark, texts, sources)
    found = drop_boilerplate_lines(docs, ratio=0.2, min_pages=3)
    assert found.columns == [*docs.columns, "n_removed"]
    rows = {r["doc_id"]: (r["text"], r["n_removed"]) for r in found.collect()}
    expected = {i: (t.removesuffix("\nshared ") if i < 20 and t else t, int(i < 20 and i % 4 == 0)) for i, t in enumerate(texts)}
    assert rows == expected
    assert drop_boilerplate_lines(docs.limit(0)).isEmpty()


def test_boilerplate_of_small_and_large_sites(spark):
    # On both made-up sites a footer stands on every fiftieth page, and a quotation on two pages.
    sizes = {"small": 150, "large": 1500}
    pages = [(site, f"page {i} of the site with a text of its own", i) for site, n in sizes.items() for i in range(n)]
    texts = [body + "\nAll rights reserved" * (i % 50 == 0) + "\nas they say" * (i in (1, 2)) for _, body, i in pages]
    found = drop_boilerplate_lines(documents(spark, texts, [site for site, _, _ in pages])).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {i: t.removesuffix("\nAll rights reserved") for i, t in enumerate(texts)}


def test_near_copies_of_a_page_are_not_boilerplate(spark):
    # Made-up site: 40 pages with a menu of three lines, and many versions of two articles, each with some lines edited.
    draw = random.Random(5)
    menu = "Home\nAll news\nSign in\n"
    articles = [[f"paragraph {i} of article {a} " + "word " * draw.randint(5, 30) + "end" for i in range(12)] for a in range(2)]
    bodies = [f"report {i} tells of things that no other page of the site has" for i in range(40)]
    for article, n in zip(articles, (300, 6)):
        for version in range(n):
            edited = draw.sample(range(12), 2)
            bodies.append("\n".join(f"{p} {version}" if i in edited else p for i, p in enumerate(article)))
    found = drop_boilerplate_lines(documents(spark, [menu + b for b in bodies]), ratio=0.05).collect()
    assert {r["doc_id"]: (r["text"], r["n_removed"]) for r in found} == {i: (b, 3) for i, b in enumerate(bodies)}


def test_menus_go_whatever_their_share_of_the_text(spark):
    # Made-up sites with 200 pages each, whose texts take from nine tenths to a tenth of the page; a heading stands on three of 500.
    draw = random.Random(8)
    menu = "".join(f"Section {i} of the daily news\n" for i in range(12))

    def body(length: int) -> str:
        return " ".join("".join(draw.choices("aeinorst", k=7)) for _ in range(length // 8))

    pages = [(site, menu, body(length)) for site, length in {"a": 40, "b": 340, "c": 3000}.items() for _ in range(200)]
    pages += [("d", "A common heading\n" * (i < 3), body(60)) for i in range(500)]
    found = drop_boilerplate_lines(documents(spark, [top + text for _, top, text in pages], [site for site, *_ in pages])).collect()
    expected = {i: text if site != "d" else top + text for i, (site, top, text) in enumerate(pages)}
    assert {r["doc_id"]: r["text"] for r in found} == expected


def test_sketches_recover_all_differences(spark):
    long_text = "\n".join(f"paragraph {i}" for i in range(500))
    versions = [(0, "a\nb\nc", "a\nb\nd", 1), (1, "x", "x", 0), (2, None, "", 3), (3, long_text, long_text.replace("7", "8"), 2)]
    rows = compare_versions(spark.createDataFrame(versions, "doc_id long, text string, edited string, next_id long")).collect()
    found = {r["doc_id"]: r for r in rows}
    texts = {i: t or "" for i, t, _, _ in versions}
    for i, text, edited, following in versions:
        a, b, c = ({p for p in (t or "").split("\n") if p} for t in (text, edited, texts[following]))
        assert found[i]["near_edited"] == (len(a & b) / len(a | b) if a | b else 1.0)
        assert found[i]["near_next"] == (len(a & c) / len(a | c) if a | c else 1.0)
        assert (found[i]["fingerprint"] == found[i]["edited_fingerprint"]) == (a == b)
        assert found[i]["n_chars"] == len(text or "")
