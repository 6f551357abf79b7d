"""Main text and URL verdicts on pages made up for the tests."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bozor.llm.host_reputation import BOUND_WIDTH, PRIOR_PAGES, filter_urls, host_reputation, shown_document
from bozor.llm.main_text import BLOCKS, Node, PageTree, _measure, extract_main_text, main_text

LONG = "A sentence of the article that goes on for a while, as sentences in articles do. " * 3
WANTED = LONG.strip()


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("<html><body></body></html>", ""),
        ("only &amp; text", "only & text"),
        (f"<p>{LONG}<p>{LONG}", f"{WANTED}\n\n{WANTED}"),
        (f"<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>{LONG}</p><p>a&nbsp;<b>b</b>\n c</p></article><footer>x</footer>",
         f"Title\n\n{WANTED}\n\na b c"),
        (f"<div class='cookie-notice'><p>{LONG}</p></div><main><p>{LONG}</p><p>{LONG}</p></main><section id=comments><p>{LONG}</p></section>",
         f"{WANTED}\n\n{WANTED}"),
        (f"<div><section><p>{LONG}</p><p>{LONG}</p></section><section><p>{LONG}</p><p>{LONG}</p></section></div>",
         "\n\n".join([WANTED] * 4)),
        (f"<script>var x='<p>{LONG}</p>'</script><style>p{{}}</style><article><p>{LONG}</p><p>{LONG}", f"{WANTED}\n\n{WANTED}"),
    ],
)
def test_article_without_its_surroundings(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize(
    "html",
    [
        f"<html><head><title>t</title><meta name=a><body><p>{LONG}</p><p>{LONG}</p></body></html>",
        f"<head><title>t</title><link rel=a><div><p>{LONG}</p><p>{LONG}</p></div>",
        *[f"<div class='{c}'><main><p>{LONG}</p><p>{LONG}</p></main><div class=sidebar><p>{LONG}</p></div></div>"
          for c in ("has-sidebar", "no-sidebar", "content-sidebar-wrap")],
        f"<div><p>{LONG}</p><p>{LONG}</p></div><div id=comments>{f'<p>{LONG}</p>' * 6}</div>",
    ],
)
def test_open_heads_and_wrappers_keep_the_article(html):
    assert main_text(html) == f"{WANTED}\n\n{WANTED}"


def test_text_beside_the_densest_part_stays_in_page_order():
    quote = "q" * 300
    html = f"<div>{'a' * 700}<br>{'b' * 700}<br><b>{'c' * 600}</b><blockquote><p>{quote}</p><p>{quote}</p></blockquote>end</div>"
    assert main_text(html) == "\n\n".join([f"{'a' * 700} {'b' * 700} {'c' * 600}", quote, quote])


@pytest.mark.parametrize(
    "html, text",
    [
        (f"<form action=/><div class=top><input name=q></div><div><p>{LONG}</p><p>{LONG}</p></div></form>", f"{WANTED}\n\n{WANTED}"),
        (f"<form><label>Find</label><input></form><div><p>{LONG}</p><p>{LONG}</p></div>", f"{WANTED}\n\n{WANTED}"),
        (f"<header>Site</header><article><header><h1>Title</h1></header><div><p>{LONG}</p><p>{LONG}</p></div></article>",
         f"Title\n\n{WANTED}\n\n{WANTED}"),
        (f"<div><div class=entry-header><h1>Title</h1></div><div><p>{LONG}</p><p>{LONG}</p></div></div>", f"Title\n\n{WANTED}\n\n{WANTED}"),
        (f"<article><p>{LONG}</p><figure><img src=x><figcaption>A bridge.</figcaption></figure><p>{LONG}</p></article>",
         f"{WANTED}\n\nA bridge.\n\n{WANTED}"),
        *[(f"<{tag}><section><h2>One</h2><p>{LONG}</p><p>{LONG}</p></section><section><h2>Two</h2><p>Short.</p></section></{tag}>",
           f"One\n\n{WANTED}\n\n{WANTED}\n\nTwo\n\nShort.") for tag in ("article", "div")],
        (f"<div><p>{LONG}</p><p class=related-work>{LONG}</p><div class=related-posts><p>{LONG}</p></div></div>", f"{WANTED}\n\n{WANTED}"),
        *[(f"<article><p>{LONG}</p><p>{LONG}</p></article><div {mark}><p>{LONG * 2}</p><p>{LONG * 2}</p></div>", f"{WANTED}\n\n{WANTED}")
          for mark in ("class=user-reviews", "itemprop=comment", "itemtype=https://schema.org/Comment", "class=x><h3>12 Comments</h3")],
        (f"<div><section><h2>One</h2><p>{LONG}</p></section><section><h2>More</h2><a href=/a>One link</a> <a href=/b>Another link</a></section></div>",
         f"One\n\n{WANTED}"),
    ],
)
def test_parts_of_the_article_stay_and_others_go(html, text):
    assert main_text(html) == text


def plain_score(node, share):
    """A node's score by the definition, each count taken anew from the subtree."""

    def within(top):
        yield top
        for part in top.parts:
            if isinstance(part, Node):
                yield from within(part)

    def count(top):
        below = list(within(top))
        text = lambda nodes: sum(len("".join(s.split())) for n in nodes for s in n.parts if isinstance(s, str))
        links = [n for n in below if n.tag == "a"]
        return text(below), len(below) - 1, text(links), len(links)

    def density(top):
        chars, tags, link_chars, link_tags = count(top)
        if not link_chars:
            return chars / max(1, tags)
        base = math.log(chars / max(1, chars - link_chars) * link_chars + share * chars + math.e)
        links = math.log(chars / link_chars * max(1, tags) / max(1, link_tags))
        return chars / max(1, tags) * max(0.0, links) / max(1.0, math.log(base) if base > math.e else 1.0)

    return sum(density(n) for n in node.parts if isinstance(n, Node) and n.tag in BLOCKS and count(n)[0])


def test_scores_equal_the_plain_definition():
    pick = random.Random(4)

    def page(depth):
        parts = []
        for _ in range(pick.randint(1, 4)):
            kind = pick.choice(["text", "a", "b", "div", "section", "p"])
            words = "word " * pick.randint(1, 30)
            parts.append(f"<div>{page(depth - 1)}</div>" if kind in ("div", "section") and depth else words if kind == "text" else f"<{kind}>{words}</{kind}>")
        return "".join(parts)

    for _ in range(60):
        tree = PageTree()
        tree.feed(page(4))
        tree.close()
        share = _measure(tree.order)
        for node in tree.order:
            assert node.score == pytest.approx(plain_score(node, share))


def test_deep_and_broken_markup_ends():
    assert main_text("<div>" * 20_000 + "deep") == "deep"
    assert isinstance(main_text("<p <b>></i></p><<a href='x>" * 50), str)


def test_every_page_row_gives_a_row(spark):
    pages = spark.createDataFrame([(1, None, None, 3), (1, None, None, 3), (2, "u", "<p>hi", 4)], "page_id long, url string, html string, n_chars long")
    assert sorted((r.page_id, r.text, r.n_chars) for r in extract_main_text(pages).collect()) == [(1, "", 0), (1, "", 0), (2, "hi", 2)]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_rules_then_reputation(spark):
    urls = [
        "HTTP://WWW.Example.ORG/es/1?q", "http://example.org/en/12", "http://example.org/en/2", "http://notexample.org.com/de/", "http://x.com",
        None, "no-scheme", "http://bad.test/a", "http://good.test/a", "http://new.test/a",
    ]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    seen = spark.createDataFrame([(100 + i, f"http://{h}.test/{i}", "x") for h in ("bad", "good") for i in range(60)], pages.schema)
    seen = seen.withColumn("page_id", seen.page_id + 1000 * seen.url.contains("good").cast("int"))
    outcomes = seen.selectExpr("page_id", "page_id < 1000 AS bad").union(spark.sql("SELECT NULL, NULL"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages.union(seen), outcomes).collect()}
    assert [got[i] for i in range(10)] == [
        ("www.example.org", "/es/1", "example.org/es/", "block"),
        ("example.org", "/en/12", "example.org/en/1", "block"),
        ("example.org", "/en/2", "org/", "allow"),
        ("notexample.org.com", "/de/", "com/de/", "block"),
        ("x.com", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("bad.test", "/a", None, "block"),
        ("good.test", "/a", None, "allow"),
        ("new.test", "/a", None, "allow"),
    ]
    assert filter_urls(pages.limit(0), outcomes.limit(0)).count() == 0


def plain_bounds(outcomes):
    """Lower bounds of the hosts' rates by the definition, level by level."""
    def tally(name):
        counts = defaultdict(lambda: [0, 0])
        for host, bad in outcomes:
            counts[name(host)][0] += bad
            counts[name(host)][1] += 1
        return counts

    last = lambda n: lambda host: ".".join(host.split(".")[-n:])
    bad, all_pages = tally(lambda _: "")[""]
    usual = (bad + 1) / (all_pages + 2)
    mean = lambda count, prior: (count[0] + PRIOR_PAGES * prior) / (count[1] + PRIOR_PAGES)
    suffixes = {s: mean(c, usual) for s, c in tally(last(1)).items()}
    domains = {d: mean(c, suffixes[last(1)(d)]) for d, c in tally(last(2)).items()}
    bounds = {}
    for host, (k, n) in tally(str).items():
        prior = domains[last(2)(host)]
        a, b = k + PRIOR_PAGES * prior, n - k + PRIOR_PAGES * (1 - prior)
        bounds[host] = a / (a + b) - BOUND_WIDTH * math.sqrt(a * b / ((a + b) ** 2 * (a + b + 1)))
    return bounds, usual


def test_bounds_equal_the_plain_definition_and_single_out_hosts_worse_than_usual(spark):
    pick = random.Random(6)
    hosts = [f"{sub}.{name}.{end}" for sub in ("www", "m") for name in ("one", "two", "three") for end in ("test", "example")]
    outcomes = [(h, pick.random() < (0.45 if h == "m.two.test" else 0.1)) for h in hosts for _ in range(pick.randint(40, 60))]
    bounds, usual = plain_bounds(outcomes)
    rows = host_reputation(spark.createDataFrame(outcomes, "host string, bad boolean")).collect()
    assert {r.host: r.bad_rate_bound for r in rows} == pytest.approx(bounds)
    assert [r.usual_rate for r in rows] == pytest.approx([usual] * len(hosts))

    pages = spark.createDataFrame([(i, f"http://{h}/{i}") for i, (h, _) in enumerate(outcomes)], "page_id long, url string")
    seen = spark.createDataFrame([(i, bad) for i, (_, bad) in enumerate(outcomes)], "page_id long, bad boolean")
    judged = filter_urls(pages, seen).select("host", "verdict").distinct().collect()
    assert {r.host for r in judged if r.verdict == "block"} == {"m.two.test"}


def test_a_page_shows_the_document_that_its_path_ends_with(spark):
    urls = {"http://a.test/en/17/": 17, "http://a.test/2/x/31?page=4": 31, "http://a7.test/": None, None: None, "http://a.test/" + "9" * 40: None}
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", shown_document(F.col("url")).alias("doc")).collect()
    assert {r.url: r.doc for r in rows} == urls
