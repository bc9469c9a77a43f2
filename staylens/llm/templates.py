"""Extract the main text of web pages by detecting and removing site templates.

The first pass hashes every element subtree and counts the pages containing it per host. The second
removes recurring subtrees. Boilerplate that varies between pages, such as ads and reader comments,
cannot be detected by frequency and is removed by tag, class or role instead.
"""

from collections.abc import Collection
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from staylens.llm.arrays import as_strings, map_slices
from staylens.llm.html_blocks import MAIN, UNMARKED, Page
from staylens.llm.rows import stashed_column, restore_columns, stash_columns, stored

# Sentinel subtree hash emitted for every page, so its count is the host's total page count.
_WHOLE_PAGE = -1


def extract_host(url: Column | str) -> Column:
    """Return the lowercase hostname of a URL, or null if it has none."""
    host = F.regexp_extract(
        url, r"^\s*(?:[\w+.-]+:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]+)", 1
    )
    return F.nullif(F.lower(host), F.lit("")).alias("host")


def find_site_templates(
    pages: DataFrame,
    min_pages: int = 3,
    min_share: float = 0.1,
    article_share: float = 0.8,
) -> DataFrame:
    """Return each `host` with its `template`, the hashes of the subtrees that recur on its pages.

    A subtree must appear on at least `min_pages` pages and `min_share` of the host's pages. Subtrees
    marked up as article content must meet `article_share` instead, since articles quote each other.
    Pages that differ only in boilerplate count once, so mirrored articles are not seen as templates.
    The threshold also caps a template at about 1 / `min_share` times the subtree count of one page.
    """
    pages_with_host = pages.select(
        extract_host("url"), F.col("html").alias("text")
    ).dropna()
    subtrees = map_slices(
        pages_with_host,
        _extract_subtrees,
        "host string, content bigint, subtree bigint, in_article boolean",
    )
    subtree_counts = subtrees.groupBy("host", "subtree").agg(
        F.count_distinct("content").alias("pages"),
        F.bool_or("in_article").alias("in_article"),
    )
    subtree_counts = stored(
        subtree_counts.filter(F.col("pages") >= min_pages), "subtree-counts"
    )

    is_total = F.col("subtree") == _WHOLE_PAGE
    host_totals = subtree_counts.filter(is_total).select(
        "host", F.col("pages").alias("host_pages")
    )
    required_share = F.when(F.col("in_article"), article_share).otherwise(min_share)
    templates = (
        subtree_counts.filter(~is_total)
        .join(host_totals, "host")
        .filter(F.col("pages") >= required_share * F.col("host_pages"))
        .groupBy("host")
        .agg(F.collect_list("subtree").alias("template"))
    )
    return stored(templates, "templates")


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add `text` and `n_template_blocks` (template blocks removed) to rows with `url` and `html`.

    `templates` is the output of `find_site_templates`, computed from `pages` by default. If a page
    marks up an article or main section, only that content is kept. The entire main section is kept
    if its headline is outside the articles. Character references are decoded, whitespace within a
    block is collapsed to a single space, and blocks are separated by a blank line.

    All rows are preserved, including duplicates. Null or empty `html` produces empty text, pages
    without a host have no template, and the output columns replace any with the same name.
    """

    @F.arrow_udf("text string, n_template_blocks bigint")
    def extract_main_text_udf(
        html_docs: pa.Array, page_templates: pa.Array
    ) -> pa.Array:
        results = [
            _main_text(Page(html), set(template.as_py() or ()))
            for html, template in zip(as_strings(html_docs), page_templates)
        ]
        fields = [("text", pa.string()), ("n_template_blocks", pa.int64())]
        return pa.array(results, pa.struct(fields))

    templates = find_site_templates(pages) if templates is None else templates
    extracted = (
        stash_columns(pages, extract_host("url"))
        .join(templates, "host", "left")
        .withColumn("main", extract_main_text_udf(stashed_column("html"), "template"))
    )
    return restore_columns(
        extracted,
        text=F.col("main.text"),
        n_template_blocks=F.col("main.n_template_blocks"),
    )


def _extract_subtrees(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = []
    content_hashes = []
    subtree_hashes = []
    in_article = []
    for row, html in enumerate(as_strings(batch["text"])):
        page = Page(html)
        content_blocks = (
            block for block, zone in zip(page.blocks, page.zones) if zone >= UNMARKED
        )
        article_prefix_sums = [0, *accumulate(zone >= MAIN for zone in page.zones)]
        subtrees = [(_WHOLE_PAGE, 0, 0), *page.subtrees]
        rows += [row] * len(subtrees)
        content_hashes += [
            xxh3_64_intdigest("\n".join(content_blocks).encode()) >> 1
        ] * len(subtrees)
        subtree_hashes += [subtree_hash for subtree_hash, _, _ in subtrees]
        in_article += [
            article_prefix_sums[end] > article_prefix_sums[start]
            for _, start, end in subtrees
        ]
    columns = [batch["host"].take(rows), content_hashes, subtree_hashes, in_article]
    return pa.record_batch(columns, ["host", "content", "subtree", "in_article"])


def _main_text(page: Page, template: Collection[int]) -> tuple[str, int]:
    is_removed = [False] * len(page.blocks)
    # Reverse order visits parents first, so descendants of a removed subtree are not marked again.
    for subtree_hash, start, end in reversed(page.subtrees):
        if subtree_hash in template and not is_removed[start]:
            is_removed[start:end] = [True] * (end - start)
    remaining = [
        entry
        for entry, removed in zip(zip(page.zones, page.blocks), is_removed)
        if not removed
    ]
    best_zone = max([UNMARKED, *(zone for zone, _ in remaining)])
    min_zone = min(best_zone, MAIN) if page.headline_zone == MAIN else best_zone
    return "\n\n".join(block for zone, block in remaining if zone >= min_zone), sum(
        is_removed
    )
