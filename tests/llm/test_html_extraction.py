"""The pages here are made up for the tests."""

import html
import re
from itertools import product

import numpy
import pytest

from millrace.llm import queries
from millrace.llm.html_extraction import extract_main_text, fit_extractor
from millrace.llm.html_layouts import built_in_page
from millrace.llm.html_model import sum_product
from millrace.llm.html_tree import parse_pages
from tests.llm.texts import VERY_LONG, generate_text
from tests.support.rows import collect_multiset, make_df, collect_tuples

FIRST, SECOND, REMARK = (generate_text(seed, 60) + "." for seed in range(3))
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"
ARTICLE_HTML = f"<h1>A title</h1>{BODY}"
ARTICLE_TEXT = f"A title\n{FIRST}\n{SECOND}"
LINKS = "<ul><li><a href=/>Home<li><a href=/a>About us<li><a href=/b>Shop</ul>"

PAGES = {
    "semantic markup": (
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{ARTICLE_HTML}"
        f"<div class='ad-slot'>Buy now</div><footer>Tags</footer><section id=comments>"
        f"{f'<article><p>{REMARK}</p></article>' * 9}</section></article></main>"
        f"<aside><p>{REMARK}</aside><form><p>Sign up<input><button>Go</button></form>",
        ARTICLE_TEXT,
    ),
    "named boxes": (
        f"<div class='page has-sidebar'><div class=cookieNotice><p>We use cookies.</div>"
        f"<div id=content>{ARTICLE_HTML}</div><div class=sidebar><p>{REMARK}</div></div>",
        ARTICLE_TEXT,
    ),
    "bare boxes": (
        f"<div>{LINKS}</div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{LINKS}</div><div>© Site</div>",
        ARTICLE_TEXT,
    ),
    "bare links within main": (
        f"<main><div>{LINKS}</div>{ARTICLE_HTML}</main>",
        ARTICLE_TEXT,
    ),
    "a form around the page": (
        f"<form><nav>{LINKS}</nav><main>{ARTICLE_HTML}</main></form>",
        ARTICLE_TEXT,
    ),
    "a title above the named text": (
        f"<div>{LINKS}</div><div><h1>A title</h1><div class=entry-content>{BODY}</div></div>",
        ARTICLE_TEXT,
    ),
    "a title in the header of main": (
        f"<header><h1>Site</h1></header><main><header><h1>A title</h1></header>{BODY}</main>",
        ARTICLE_TEXT,
    ),
    "a title in a named header": (
        f"<div class=post><div class=post-header><h1>A title</h1></div>{BODY}</div>",
        ARTICLE_TEXT,
    ),
    "a site's name above a story without a title": (
        f"<header><h1>Site</h1></header><main>{BODY}</main>",
        f"{FIRST}\n{SECOND}",
    ),
    "a site's name above a story with a heading": (
        f"<h1>Site</h1><div class=post><h2>A title</h2>{BODY}</div>",
        ARTICLE_TEXT,
    ),
    "teasers that are articles too": (
        f"<article>{ARTICLE_HTML}</article><div>{f'<article><h3><a>Next</a></h3>{REMARK}</article>' * 3}",
        ARTICLE_TEXT,
    ),
    "comments known by their heading": (
        f"<main>{ARTICLE_HTML}<section><h2>2 Comments</h2><p>{REMARK}<p>{REMARK}</section></main>",
        ARTICLE_TEXT,
    ),
    "a chapter with a similar heading": (
        f"<main>{ARTICLE_HTML}<section><h2>Related work</h2><p>{REMARK}</section></main>",
        f"{ARTICLE_TEXT}\nRelated work\n{REMARK}",
    ),
    "names that only describe the story": (
        f"<article class='post tag-social comments-open'>{ARTICLE_HTML}</article>"
        f"<div id=comments>{f'<p>{REMARK}' * 9}</div>",
        ARTICLE_TEXT,
    ),
    "names written as one word": (
        f"<main><div id=cookiebar>{REMARK}</div>{ARTICLE_HTML}<div class=adslot>{REMARK}</div></main>",
        ARTICLE_TEXT,
    ),
    "nothing but a story": (ARTICLE_HTML, ARTICLE_TEXT),
    "one short paragraph": (
        "<html><body><p>Hello there</p></body></html>",
        "Hello there",
    ),
    "no markup": (" just\n some  text ", "just some text"),
    "all kinds of blocks": (
        "<article><header><h1>T</h1></header>loose<ul><li>a<li>b<ol><li>c</ol></ul>"
        "<table><tr><td>1<td>2<tr><td>3</table><pre> x\n y </pre><p><a href=x>link</a></article>",
        "T\nloose\na\nb\nc\n1\n2\n3\nx y\nlink",
    ),
    "references and inline tags": (
        "<article><p> a&amp;b &lt;i&gt; &#x1F600;&eacute;\t<b>bo</b>ld <i>open<br>next</b>"
        "<p>&nbsp;</p><p>&amp;amp;</article>",
        "a&b <i> 😀é bold open\nnext\n&amp;",
    ),
    "unseen parts": (
        "<title>x</title><article><script>'</p><p>x'</script><style>p{}</style><!-- <p>x -->"
        "<p>se<span hidden>x</span>en<![if x]></p><div style='display: none'><p>x</div></article>",
        "seen",
    ),
    "cut off": (
        f"<nav>{LINKS}</nav><article>{ARTICLE_HTML}<p>the end",
        f"{ARTICLE_TEXT}\nthe end",
    ),
    "deeply nested": (f"<article>{'<div>' * 5000}{ARTICLE_HTML}", ARTICLE_TEXT),
    "very long": (
        f"<article><p>{VERY_LONG}{'<p>line' * 20_000}</article>",
        VERY_LONG + "\nline" * 20_000,
    ),
    "only furniture": (f"<nav>{LINKS}</nav><footer><p>{REMARK}</footer>", ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def model(session, corpus):
    return fit_extractor(queries.PAGES.read(session, corpus))


@pytest.fixture(scope="module")
def extracted(session, model):
    rows = [(name, page, "clashing") for name, (page, _) in PAGES.items()] * 2
    pages_df = make_df(session, "name string, html string, text string", rows)
    return collect_tuples(extract_main_text(pages_df, model), "name", "text")


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(extracted, name):
    assert [text for page_name, text in extracted if page_name == name] == [
        PAGES[name][1]
    ] * 2


def test_sum_product_marginals_match_brute_force():
    forest = parse_pages(["<div><p>a</p>b<ul><li>c</ul></div>", "d"])
    nodes = numpy.arange(len(forest.kinds))
    rng = numpy.random.default_rng(0)
    log_odds = rng.normal(size=len(nodes))
    potentials = rng.normal(size=(len(nodes), 2, 2))
    weight_sums = numpy.zeros_like(potentials)
    for states in map(numpy.array, product([0, 1], repeat=len(nodes))):
        indices = nodes, states[forest.parents], states
        weight_sums[indices] += numpy.exp(
            log_odds @ states + potentials[indices][forest.depths > 0].sum()
        )
    log_normalizer, pairwise_marginals = sum_product(forest, log_odds, potentials)
    assert log_normalizer == pytest.approx(numpy.log(weight_sums[0].sum()))
    numpy.testing.assert_allclose(
        pairwise_marginals, weight_sums / weight_sums[0].sum()
    )


def test_model_fitted_on_empty_input_generalizes_to_unseen_layouts(spark):
    pages_df = make_df(
        spark, "html string, truth string", map(built_in_page, range(5000, 5400))
    )
    extracted_df = extract_main_text(pages_df, fit_extractor(pages_df.limit(0)))
    line_counts = [
        [collect_multiset(text.split("\n")) for text in row]
        for row in collect_tuples(extracted_df, "text", "truth")
    ]
    assert sum((a & b).total() for a, b in line_counts) >= 0.97 * sum(
        (a | b).total() for a, b in line_counts
    )
    assert extracted_df.limit(0).isEmpty()


def test_training_labels_determine_extracted_content(spark):
    rows = [
        (f"<nav>{LINKS}</nav><article><p>{generate_text(n, 40)}</article>",)
        for n in range(20)
    ]
    pages_df = make_df(spark, "html string", rows).selectExpr(
        "*", "'Home\nAbout us\nShop' AS wanted"
    )
    nav_model = fit_extractor(pages_df, "wanted", built_in_pages=0)
    assert extract_main_text(pages_df, nav_model).filter("text != wanted").isEmpty()


def test_extracts_article_from_every_corpus_page(spark, corpus):
    def extract_article(page):
        blocks = re.split(
            "</?(?:h1|p|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = collect_tuples(queries.PAGES.read(spark, corpus))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_multiset(queries.main_texts(spark, corpus)) == collect_multiset(
        expected
    )
