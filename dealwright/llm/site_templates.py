"""Main text extraction from web pages by removing each site's template.

Each block element is hashed together with its subtree. Spark counts the hashes per host, and
subtrees that recur on many of a host's pages are removed. Boilerplate that does not recur, such as
a page's reader comments, is removed if its markup identifies it. The count shuffles only hashes and
pre-aggregates them, so a very large host does not cause skew.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    regexp_extract,
    size,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from dealwright.llm.batches import make_batch_udf
from dealwright.llm.expressions import text_or_empty, with_struct_fields
from dealwright.llm.page_outline import PARAGRAPH_TAGS, Element, PageOutline
from dealwright.operators.salted import salted_join
from dealwright.session import is_small, materialize


@dataclass(frozen=True)
class TemplateThresholds:
    """Minimum frequency among a host's distinct articles for a subtree to count as template.

    Prose needs a much higher threshold than layout, since articles also quote one another.
    """

    min_pages: int = 4
    layout_share: float = 0.01
    prose_share: float = 0.8


def extract_main_text(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Add ``text`` and ``n_template_subtrees`` to pages with a ``url`` and their full ``html``.

    The text is the article's blocks in document order, joined by blank lines, with HTML entities
    decoded and whitespace collapsed to single spaces. A null or empty page yields empty text. A
    page without a host has no template. Duplicate rows and other copies of an article count as one
    page, but text is extracted for each. Existing columns with either output name are overwritten.
    """
    df = pages.select(extract_host("url").alias("host"), struct("*").alias("row"))
    df = _join_by_host(
        df, materialize(find_templates(pages, thresholds)), "row", "left"
    )
    extract_udf = make_batch_udf(_extract_texts, "text string, n_template_subtrees int")
    df = df.select(
        "row", extract_udf(text_or_empty("row.html"), "host", "templates").alias("new")
    )
    row = col("row")
    for name in ("text", "n_template_subtrees"):
        row = row.withField(name, col("new")[name])
    return df.select(row.alias("row")).select("row.*")


def find_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return one row per ``host`` that has a template, with its subtree hashes in ``templates``.

    The array size is bounded by the host's mean subtrees per page divided by ``layout_share``.
    """
    outline_udf = make_batch_udf(_outline_pages, "article long, subtrees array<long>")
    pages_with_host = pages.select(extract_host("url").alias("host"), "html").filter(
        col("host") != ""
    )
    articles = materialize(
        with_struct_fields(pages_with_host, outline_udf(text_or_empty("html")))
        .filter(size("subtrees") > 0)
        .groupBy("host", "article")
        .agg(F.min("subtrees").alias("subtrees"))
    )
    host_counts = materialize(
        articles.groupBy("host").agg(count("*").alias("host_pages"))
    )
    frequent_subtrees = (
        articles.select("host", explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= thresholds.min_pages)
    )
    min_share = when(col("subtree") < 0, thresholds.prose_share).otherwise(
        thresholds.layout_share
    )
    return (
        _join_by_host(frequent_subtrees, host_counts, "subtree", "inner")
        .filter(col("pages") >= min_share * col("host_pages"))
        .groupBy("host")
        .agg(collect_list("subtree").alias("templates"))
    )


def extract_host(url: str) -> Column:
    """Return the lowercase URL host without user info or port, or an empty string if absent."""
    pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
    return coalesce(lower(regexp_extract(url, pattern, 1)), lit(""))


def _join_by_host(
    df: DataFrame, host_df: DataFrame, member: str, how: str
) -> DataFrame:
    if is_small(host_df):
        return df.join(broadcast(host_df), "host", how)
    return salted_join(df, host_df, "host", member, how)


def _hash_subtrees(page: PageOutline) -> list[tuple[int, Element]]:
    """Return a (hash, element) pair per block element, using negative hashes to mark prose."""
    page_non_link_chars = page.root.chars - page.root.link_chars

    def is_prose(element: Element) -> bool:
        is_plain = element.name in PARAGRAPH_TAGS or not element.is_named
        return not element.is_furniture and (
            element.in_article
            or element.is_article
            or (is_plain and 2 * element.link_chars < element.chars)
            or 2 * (element.chars - element.link_chars) > page_non_link_chars
        )

    blocks = (element for element in page.elements if element.block is element)
    return [(~e.subtree_hash if is_prose(e) else e.subtree_hash, e) for e in blocks]


def _outline_pages(html_batch: pa.Array) -> list[list]:
    article_hashes, subtree_hashes = [], []
    for page in map(PageOutline, html_batch.to_pylist()):
        article_hashes.append(xxh3_64_intdigest(page.article_text().encode()) >> 1)
        subtree_hashes.append(
            sorted({subtree_hash for subtree_hash, _ in _hash_subtrees(page)})
        )
    return [article_hashes, subtree_hashes]


def _extract_texts(
    html_batch: pa.Array, hosts: pa.Array, templates: pa.Array
) -> list[list]:
    hosts = hosts.to_pylist()
    templates_by_host = {
        host: set(templates[row_index].as_py() or ())
        for host, row_index in {
            host: row_index for row_index, host in enumerate(hosts)
        }.items()
    }
    texts, counts = [], []
    for page, host in zip(map(PageOutline, html_batch.to_pylist()), hosts):
        removed = [
            e
            for subtree_hash, e in _hash_subtrees(page)
            if subtree_hash in templates_by_host[host]
        ]
        outside_article = [
            e
            for e in removed
            if not (e.in_article or e.is_article or e.has_main_article)
        ]
        text = page.article_text(removed)
        # If most of a marked-up article recurs, treat it as one of many revisions, not a template.
        if len(outside_article) < len(removed) and 2 * len(text) < len(
            full_text := page.article_text(outside_article)
        ):
            text, removed = full_text, outside_article
        texts.append(text)
        counts.append(len(removed))
    return [texts, counts]
