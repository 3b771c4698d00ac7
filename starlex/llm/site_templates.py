"""Extract the main text of web pages by removing each site's template.

Pages are parsed once into text blocks and the hashes of their DOM subtrees. The hashes are counted per host,
and subtrees that recur across many of a host's pages are removed. Every descendant of a recurring subtree
also recurs, so it is enough to check each block's innermost element.

Only hashes are shuffled for the count. A host's template is at most a few times the size of its average page,
regardless of page count. Templates are attached with a broadcast join, or a salted join if there are too many hosts.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlex.llm.frames import (
    bind_once,
    join_lookup,
    quoted_col,
    make_text_udf,
    materialize,
    with_struct_fields,
)
from starlex.llm.page_blocks import ParsedPage
from starlex.llm.urls import extract_host
from starlex.runtime import stored

BLOCK_SEPARATOR = "\n\n"

_PARSED_SCHEMA = "marked boolean, subtrees array<long>, texts array<string>"
_OUTPUT_COLUMNS = ("text", "n_template_blocks")
_ROW_OVERHEAD_BYTES = 48


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for template detection.

    A subtree is part of the template if it appears on at least ``least_pages`` and at least ``percent`` percent
    of a host's distinct pages. Within explicitly marked main content, ``marked_percent`` replaces ``percent``.
    """

    least_pages: int = 4
    percent: int = 40
    marked_percent: int = 75

    def __post_init__(self):
        if self.least_pages < 2 or not 0 < self.percent <= self.marked_percent <= 100:
            raise ValueError(
                "A template takes two pages, and shares from 1 to 100 percent, the marked one no lower."
            )


def extract_main_text(
    pages: DataFrame,
    settings: TemplateSettings = TemplateSettings(),
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Replace ``html`` with the page's main ``text`` and add ``n_template_blocks``, the number of template blocks removed.

    Scripts, styles and elements marked up as menus, headers, footers, sidebars, notices, ads, forms or comments
    are removed first, followed by the host's template. HTML entities are decoded, whitespace within a block is
    collapsed, and blocks are joined with a blank line. Pages with identical content are counted once, so a
    duplicated article is not mistaken for a template. Near-duplicates are also protected: marked main content is
    kept intact if more than half of it would be removed.

    Null or empty HTML yields empty text, and long or malformed pages are parsed in full. Pages without a host have
    no template. Thresholds are inclusive. Duplicate rows are preserved, and empty input yields empty output. Other
    columns pass through unless their names collide with an output column.
    """
    passthrough_cols = [
        name
        for name in pages.columns
        if name != html and name.lower() not in _OUTPUT_COLUMNS
    ]
    host = extract_host(quoted_col(url))
    projected_df = pages.select(
        F.struct(*map(quoted_col, passthrough_cols or [url])).alias("rest"),
        F.when(host != "", F.xxhash64(host)).alias("site"),
        quoted_col(html).cast("binary").alias("html"),
    )
    parsed_df = stored(
        with_struct_fields(
            projected_df, make_text_udf(_parse_pages, _PARSED_SCHEMA)("html")
        ).drop("html"),
        "page-blocks",
    )
    templates_df = _detect_templates(parsed_df, settings)
    estimated_bytes = templates_df.agg(
        F.sum(16 * F.size("template") + _ROW_OVERHEAD_BYTES)
    ).first()[0]
    template = F.when(F.col("marked"), F.col("marked_template")).otherwise(
        F.col("template")
    )
    cleaned_df = join_lookup(
        parsed_df, templates_df, "site", estimated_bytes or 0
    ).withColumn("kept", _remove_template_blocks(template))
    return cleaned_df.select(
        *(F.col("rest")[name].alias(name) for name in passthrough_cols),
        F.array_join("kept", BLOCK_SEPARATOR).alias("text"),
        (F.size("texts") - F.size("kept")).cast("long").alias("n_template_blocks"),
    )


def _parse_pages(sources: pa.Array) -> dict:
    pages = [
        ParsedPage((source or b"").decode("utf-8-sig", "replace"))
        for source in sources.to_pylist()
    ]
    return {
        name: [getattr(page, name) for page in pages]
        for name in ("marked", "subtrees", "texts")
    }


def _detect_templates(parsed_df: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return one row per site with a template: its ``template`` subtree hashes and the stricter ``marked_template`` subset."""
    distinct_pages = (
        parsed_df.filter("site is not null and size(subtrees) > 0")
        .select("site", "subtrees")
        .distinct()
    )
    # Append a null sentinel to every page, so that the count for null is the site's page count.
    subtree_col = F.explode(
        F.array_append(F.array_distinct("subtrees"), F.lit(None).cast("long"))
    ).alias("subtree")
    subtree_counts = (
        distinct_pages.select("site", subtree_col).groupBy("site", "subtree").count()
    )
    recurring_df = materialize(
        subtree_counts.filter(F.col("count") >= settings.least_pages),
        "recurring-subtrees",
    )
    page_counts = recurring_df.filter("subtree is null").select(
        "site", F.col("count").alias("pages")
    )
    joined_df = join_lookup(
        recurring_df.filter("subtree is not null"),
        page_counts,
        "site",
        page_counts.count() * _ROW_OVERHEAD_BYTES,
    )

    def meets_threshold(percent: int) -> Column:
        return 100 * F.col("count") >= percent * F.col("pages")

    marked_template = F.collect_list(
        F.when(meets_threshold(settings.marked_percent), F.col("subtree"))
    ).alias("marked_template")
    by_site = joined_df.filter(meets_threshold(settings.percent)).groupBy("site")
    return materialize(
        by_site.agg(F.collect_list("subtree").alias("template"), marked_template),
        "site-templates",
    )


def _remove_template_blocks(template: Column) -> Column:
    """Return the text blocks of a page that are not inside any template subtree."""
    texts = F.col("texts")
    subtrees = F.col("subtrees")

    def total_bytes(blocks: Column) -> Column:
        return F.aggregate(
            blocks,
            F.lit(0).cast("long"),
            lambda acc, block: acc + F.octet_length(block),
        )

    def restore_if_near_duplicate(content_blocks: Column) -> Column:
        return F.when(
            F.col("marked") & (2 * total_bytes(content_blocks) < total_bytes(texts)),
            texts,
        ).otherwise(content_blocks)

    def filter_blocks(matched_subtrees: Column) -> Column:
        content_blocks = F.filter(
            texts,
            lambda _, index: ~F.array_contains(
                matched_subtrees, F.get(subtrees, index)
            ),
        )
        return F.when(
            F.size(matched_subtrees) > 0,
            bind_once(content_blocks, restore_if_near_duplicate),
        ).otherwise(texts)

    return bind_once(F.array_intersect(subtrees, template), filter_blocks)
