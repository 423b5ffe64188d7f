"""Extract the main text of web pages by removing site templates.

The first pass hashes each page's element subtrees, and Spark counts them per host. Subtrees that
appear on a large fraction of a host's pages form its template. The second pass removes them, along
with anything the markup identifies as boilerplate. Parsing twice is cheaper than storing and
shuffling the text.
"""

from collections.abc import Iterator, Set
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govlake.llm.common.rows import pack_rows, unpack_rows, encode_utf8
from govlake.llm.urls.parts import extract_host
from govlake.llm.web.markup import Page
from govlake.llm.web.zones import Zone
from govlake.operators.joins import join_dimension
from govlake.storage.scratch import materialize


@dataclass(frozen=True)
class TemplateThreshold:
    """Minimum number and fraction of a host's distinct pages that must contain a template subtree."""

    pages: int
    share: float


OUTSIDE_ARTICLE_THRESHOLD = TemplateThreshold(pages=3, share=0.3)
# Real content can repeat too, so inside a marked article only remove subtrees on nearly every page.
INSIDE_ARTICLE_THRESHOLD = TemplateThreshold(pages=8, share=0.9)


def extract_main_text(
    pages: DataFrame,
    *,
    url: str = "url",
    html: str = "html",
    around: TemplateThreshold = OUTSIDE_ARTICLE_THRESHOLD,
    within: TemplateThreshold = INSIDE_ARTICLE_THRESHOLD,
) -> DataFrame:
    """Add each page's main ``text`` and ``n_template``, the number of template blocks removed.

    Character references are decoded, whitespace is collapsed within each block, and blocks are
    joined with newlines in document order. If most of an article matches the template, the page is
    treated as a duplicate of another page and its article is kept.

    Null or empty HTML yields empty text. Pages are parsed in full regardless of length or nesting
    depth. A page without a host has no template. Duplicate pages count once for template detection
    but are all returned. Empty input gives empty output, and output columns overwrite input columns
    of the same name.
    """
    templates = materialize(
        detect_site_templates(pages, url=url, html=html, around=around, within=within)
    )
    joined = join_dimension(
        pack_rows(pages, host=extract_host(url)),
        templates,
        "host",
        ["around", "within"],
    )
    extracted = joined.withColumn(
        "main", _main_text_column(encode_utf8(F.col("row")[html]), "around", "within")
    )
    return unpack_rows(extracted.select("row", "main.*"), "text", "n_template")


def detect_site_templates(
    pages: DataFrame,
    *,
    url: str,
    html: str,
    around: TemplateThreshold,
    within: TemplateThreshold,
) -> DataFrame:
    """Return the fingerprints to remove ``around`` and ``within`` marked articles for each ``host``.

    Each list's length is bounded by the host's average subtree count per page divided by the
    threshold's ``share``.
    """
    host_pages = pages.select(
        extract_host(url).alias("host"), encode_utf8(html).alias("html")
    ).where("host != ''")
    distinct_pages = host_pages.select(
        "host", _fingerprints_column("html").alias("subtrees")
    ).distinct()
    # Append a null sentinel to every page so that its count gives the host's page count.
    exploded = F.explode(F.array_append("subtrees", F.lit(None).cast("long"))).alias(
        "subtree"
    )
    counts = distinct_pages.select("host", exploded).groupBy("host", "subtree").count()
    counts = materialize(
        counts.where(F.col("count") >= min(around.pages, within.pages))
    )
    counts = join_dimension(
        counts, counts.where("subtree IS NULL"), "host", {"pages": "count"}
    )
    remove_outside, remove_inside = (
        F.col("count")
        >= F.greatest(F.lit(threshold.pages), F.col("pages") * threshold.share)
        for threshold in (around, within)
    )
    return (
        counts.where(F.col("subtree").isNotNull() & (remove_outside | remove_inside))
        # Group by a computed key so Spark can still split a skewed host's partition in the join.
        .groupBy(F.concat("host", F.lit("")).alias("host")).agg(
            F.collect_list(F.when(remove_outside, F.col("subtree"))).alias("around"),
            F.collect_list(F.when(remove_inside, F.col("subtree"))).alias("within"),
        )
    )


def extract_page_text(
    page: Page, around: Set[int], within: Set[int]
) -> tuple[str, int]:
    """Return a page's main text and the number of template blocks removed."""
    main_zone = max([Zone.PLAIN, *(block.zone for block in page.blocks)])
    outside_mask = _template_mask(page, around)
    inside_mask = (
        _template_mask(page, within) if main_zone > Zone.PLAIN else outside_mask
    )
    main_indices = [i for i, block in enumerate(page.blocks) if block.zone == main_zone]
    content_indices = [i for i in main_indices if not inside_mask[i]]

    def count_chars(indices: list[int]) -> int:
        return sum(len(page.blocks[i].text) for i in indices)

    if not content_indices or (
        main_zone > Zone.PLAIN
        and 2 * count_chars(content_indices) < count_chars(main_indices)
    ):
        content_indices = main_indices
    n_removed = (
        len(main_indices)
        - len(content_indices)
        + sum(outside_mask)
        - sum(outside_mask[i] for i in main_indices)
    )
    return "\n".join(page.blocks[i].text for i in content_indices), n_removed


def _template_mask(page: Page, template: Set[int]) -> list[bool]:
    """Return a mask of the blocks that fall inside a template subtree."""
    depth_deltas = [0] * (len(page.blocks) + 1)
    for subtree in page.subtrees:
        if subtree.fingerprint in template:
            depth_deltas[subtree.first] += 1
            depth_deltas[subtree.end] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


def _parse_pages(markup: pa.Array) -> Iterator[Page]:
    return (Page(page.as_py().decode("utf-8-sig", "replace")) for page in markup)


def _fingerprints_column(markup: str) -> Column:
    @F.arrow_udf("array<long>")
    def compute_fingerprints(markup: pa.Array) -> pa.Array:
        fingerprints = [
            sorted({tree.fingerprint for tree in page.subtrees})
            for page in _parse_pages(markup)
        ]
        return pa.array(fingerprints, pa.list_(pa.int64()))

    return compute_fingerprints(markup)


def _main_text_column(markup: Column, around: str, within: str) -> Column:
    @F.arrow_udf("text string, n_template long")
    def extract(markup: pa.Array, around: pa.Array, within: pa.Array) -> pa.Array:
        results = [
            extract_page_text(page, _as_set(outside_template), _as_set(inside_template))
            for page, outside_template, inside_template in zip(
                _parse_pages(markup), around, within
            )
        ]
        return pa.array(
            results, pa.struct({"text": pa.string(), "n_template": pa.int64()})
        )

    return extract(markup, around, within)


def _as_set(fingerprints: pa.ListScalar) -> set[int]:
    return (
        set(fingerprints.values.to_numpy().tolist()) if fingerprints.is_valid else set()
    )
