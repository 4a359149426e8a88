import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dealwright.llm import queries, site_templates
from dealwright.llm.page_outline import PageOutline
from dealwright.llm.site_templates import extract_main_text
from dealwright.llm.tables import SCHEMAS, read_corpus
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import in_order, prose, table


def extract_texts(spark, pages):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    return in_order(
        extract_main_text(table(spark, rows, SCHEMAS["pages"])), "text", "page_id"
    )


def unmarked_page(article: str) -> str:
    """Wrap the article in boilerplate HTML with no semantic markup identifying the main content."""
    return f"""<div class="x1"><a href="/">Home</a> <a href="/shop">Shop</a></div>
        <div class="x2"><p>{article}</p></div><div>All rights reserved.</div>"""


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp;lt; <b>b</b>c\n\t&#x1F600;&nbsp;d<br>e<p> <p>f",
            "a &lt; bc 😀 d e\n\nf",
        ),
        (
            '<title>t</title><script>x="</p><p>"</script><!-- <p>c --><p title="a>b">1 < 2',
            "1 < 2",
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul>d</ul><table><tr><td>e<td>f",
            "a\n\nb\n\nc\n\nd\n\ne\n\nf",
        ),
        (
            "<header>site</header>x<article><header><h1>T</h1></header>a</article>y",
            "T\n\na",
        ),
        (
            "<main>a<aside><article>teaser</article></aside><form>f</form>b</main>",
            "a\n\nb",
        ),
        ('<article>a<div id="comments"><article>c</article></div></article>', "a"),
        (
            '<form><div class="has-sidebar"><main>a<i class="ad">b</i></main></div></form>',
            "a",
        ),
        (
            '<div class="cookie-bar">c</div><p hidden>h</p><pre><i class="comment">#</i></pre>',
            "#",
        ),
        ("</div></p>a<style>never closed", "a"),
        ("&#" + "9" * 5000 + ";", "�"),
        ("<div>" * 50_000 + "deep", "deep"),
    ],
    ids=range(11),
)
def test_html_parsing_matches_browser_behavior(html, text):
    assert PageOutline(html).article_text() == text


@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"'&# x\0", "<p", "<li>", "</", "<!--", "script", "html>"]
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    text = PageOutline("".join(fragments)).article_text()
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_removes_recurring_subtrees_only_within_same_host(
    unshrunk, monkeypatch, broadcasts
):
    monkeypatch.setattr(site_templates, "is_small", lambda _: broadcasts)
    articles = [prose(seed, 30) for seed in range(8)]
    urls = [f"https://user@Shop.example:8{n}/{n}" for n in range(6)] + [
        "http://b.example",
        None,
    ]
    texts = extract_texts(unshrunk, zip(urls, map(unmarked_page, articles)))
    assert texts[:6] == articles[:6]
    assert texts[6:] == [
        f"Home Shop\n\n{a}\n\nAll rights reserved." for a in articles[6:]
    ]


def test_duplicates_quotations_and_revisions_are_not_treated_as_templates(spark):
    articles_with_quote = [
        f"{prose(seed, 30)}</p><p>A well-known saying." for seed in range(5)
    ]
    articles = [
        *articles_with_quote,
        *(prose(seed, 30) for seed in range(5, 12)),
        *[prose(12, 30)] * 60,
    ]
    revised_pages = [
        f"<article><p>{prose(1)}<p>Revision {n}</article>" for n in range(6)
    ]
    pages_with_notice = [
        f"<article><p>{prose(n)}<p>Please subscribe!</article>" for n in range(6)
    ]
    pages_by_host = {
        "a": map(unmarked_page, articles),
        "b": revised_pages,
        "c": pages_with_notice,
    }
    texts = extract_texts(
        spark,
        [
            (f"//{host}", page)
            for host, pages in pages_by_host.items()
            for page in pages
        ],
    )
    assert texts[:-12] == [article.replace("</p><p>", "\n\n") for article in articles]
    assert texts[-12:-6] == [f"{prose(1)}\n\nRevision {n}" for n in range(6)]
    assert texts[-6:] == [prose(n) for n in range(6)]


def test_handles_nulls_duplicates_long_pages_and_column_collisions(spark):
    long_text = prose(1, 200_000)
    pages = [
        (None, None, None),
        (1, "?", ""),
        *[(2, "//a", "<p>twice")] * 2,
        (3, "//a", long_text),
    ]
    schema = f"{SCHEMAS['pages']}, text string, host string, templates int"
    extracted_df = extract_main_text(
        table(spark, [(*p, "old", "own", 7) for p in pages], schema)
    )
    expected = [(1, ""), (2, "twice"), (2, "twice"), (3, long_text), (None, "")]
    assert collect_sorted_rows(extracted_df, "page_id", "text", "host") == [
        (*row, "own") for row in expected
    ]
    assert extract_texts(spark, []) == []


def test_query_extracts_articles_from_sample_corpus(spark, small_corpus):
    expected = []
    for page in collect_sorted_rows(read_corpus(spark, small_corpus, "pages")):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page[2])[1]
        )
        words = [unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks]
        text = "\n\n".join(" ".join(block) for block in words if block)
        expected.append((*page[:2], text, len(text)))
    assert [
        row[:4] for row in collect_sorted_rows(queries.main_texts(spark, small_corpus))
    ] == expected
