"""Extract article text from web pages by wrapper induction.

The pages of a host are aligned into one wrapper. Slots with constant text are the site template, and slots with varying
text are content. Ads, comments and link lists vary too, so the article is the content with the most prose across pages.
Elements that the markup declares as boilerplate are excluded up front, but a boilerplate keyword in an element's names
only applies once the alignment has shown that the element does not hold the article's prose.

All counts are aggregated per host. Pages with the same outline (the DOM tree without its text) are aligned once and
share their extraction rules, so only hashes and outlines need to be grouped.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    inline_outer,
    lit,
    lower,
    posexplode,
    regexp_extract,
    size,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from stockroute.llm.dom import Page
from stockroute.llm.expressions import text_or_empty
from stockroute.llm.page_summaries import (
    ExtractionRules,
    anchored_tree,
    extract_article_text,
    count_prose_by_slot,
    summarise_page,
    deserialise_blocks,
)
from stockroute.llm.sites import (
    find_host_constants,
    assign_host_slots,
    find_first_seen_texts,
)
from stockroute.llm.spreading import skew_safe_lookup, pin_with_row_ids
from stockroute.llm.templates import (
    MENU_LINK_SHARE,
    ContentHash,
    is_near_duplicate,
    collect_content_hashes,
)
from stockroute.storage import materialize

PAGES_PER_COHORT = 128

_SUMMARY_TYPE = pa.struct(
    {
        "page": pa.int64(),
        "layout": pa.int64(),
        "structure": pa.string(),
        "tree": pa.binary(),
        "blocks": pa.binary(),
        "marks": pa.list_(
            pa.struct({"hash": pa.int64(), "is_run": pa.bool_(), "spot": pa.int32()})
        ),
        "links": pa.list_(
            pa.struct(
                {"spot": pa.int32(), "chars": pa.int32(), "link_chars": pa.int32()}
            )
        ),
    }
)
_SLOT_PROSE_TYPE = pa.list_(pa.struct({"slot": pa.int32(), "prose": pa.int64()}))


def extract_articles(
    pages: DataFrame,
    *,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    pages_per_cohort: int = PAGES_PER_COHORT,
) -> DataFrame:
    """Return each page's ``key``, ``url`` and article ``text``, with the blocks in page order and single-spaced.

    The text is empty if the page is null, empty or all boilerplate. Pages whose URL is null or has no host are grouped
    as one host. A host with a single page has no template, so only that page's markup and prose are used. Every input
    row is returned once. Duplicate pages count as one page, so that their article is not mistaken for template text.
    Pages are never truncated, whatever their length or depth. Ties between slots with the same amount of prose across
    the site are broken by the amount of prose on the page, and then by position.

    Pages with distinct outlines are aligned in batches of about ``pages_per_cohort``, and the results are merged.
    """
    input_df = pages.select(
        col(key).alias("key"), col(url).alias("url"), text_or_empty(html).alias("html")
    )
    summary = _apply_row_udf(
        lambda source: summarise_page(Page.parse(source)), _SUMMARY_TYPE, "html"
    )
    parsed_df = pin_with_row_ids(
        input_df.select("key", "url", summary.alias("summary"))
        .select("key", "url", extract_host(col("url")).alias("host"), "summary.*")
        .withColumns(
            {
                "layout": xxhash64("host", "layout"),
                "outline": xxhash64("host", "structure"),
            }
        )
    )
    with_rules_df = skew_safe_lookup(
        parsed_df,
        _build_outline_rules(parsed_df, pages_per_cohort),
        "outline",
        "serial",
    )

    def extract_text(tree: bytes, blocks: bytes, rules_json: str) -> str:
        return extract_article_text(tree, blocks, ExtractionRules.from_json(rules_json))

    return with_rules_df.select(
        "key",
        "url",
        _apply_row_udf(extract_text, pa.string(), "tree", "blocks", "rules"),
    ).toDF(key, url, "text")


def _build_outline_rules(parsed_df: DataFrame, pages_per_cohort: int) -> DataFrame:
    """Return the extraction ``rules`` for each ``outline``, serialised as JSON."""

    def hash_unless_near_duplicate(
        serialised_blocks: bytes, first_seen: list[int]
    ) -> list[ContentHash] | None:
        blocks, spots = deserialise_blocks(serialised_blocks)
        return (
            None
            if is_near_duplicate(blocks, set(first_seen))
            else collect_content_hashes(blocks, spots)
        )

    # The content hashes (``marks``) are derived from the blocks, so recompute them rather than shuffle them.
    distinct_df = parsed_df.select(
        "host", "page", "layout", "outline", "blocks"
    ).dropDuplicates(["host", "page"])
    content_hashes = _apply_row_udf(
        hash_unless_near_duplicate, _SUMMARY_TYPE["marks"].type, "blocks", "new"
    )
    deduplicated_df = materialize(
        distinct_df.join(find_first_seen_texts(parsed_df), ["host", "page"]).withColumn(
            "marks", content_hashes
        )
    )
    deduplicated_df = deduplicated_df.where(col("marks").isNotNull())
    outlines_df = _align_outlines(
        parsed_df, materialize(find_host_constants(deduplicated_df)), pages_per_cohort
    )
    spot_slots_df = outlines_df.select(
        "host", "outline", posexplode("slots").alias("spot", "slot")
    )

    def join_slot_stats(
        df: DataFrame, slot_stats_df: DataFrame, stat: Column, output_col: str
    ) -> DataFrame:
        outline_stats_df = (
            spot_slots_df.join(slot_stats_df, ["host", "slot"])
            .groupBy("outline")
            .agg(collect_set(stat).alias(output_col))
        )
        return df.join(outline_stats_df, "outline", "left")

    def serialise_rules(df: DataFrame) -> DataFrame:
        return df.select(
            "outline",
            to_json(struct(*df.drop("host", "outline").columns)).alias("rules"),
        )

    links_df = (
        parsed_df.where(size("links") > 0)
        .select("host", "page", "outline", "links")
        .distinct()
    )
    menu_slots_df = (
        links_df.select("outline", inline("links"))
        .groupBy("outline", "spot")
        .agg(F.sum("chars").alias("chars"), F.sum("link_chars").alias("link_chars"))
        .join(spot_slots_df, ["outline", "spot"])
        .groupBy("host", "slot")
        .agg((F.sum("link_chars") > MENU_LINK_SHARE * F.sum("chars")).alias("is_menu"))
        .where("is_menu")
    )
    templates_df = materialize(
        join_slot_stats(outlines_df, menu_slots_df, col("slot"), "menus")
    )

    def count_first_seen_prose(
        blocks: bytes, first_seen: list[int], rules_json: str
    ) -> list[tuple[int, int]]:
        return list(
            count_prose_by_slot(
                blocks, set(first_seen), ExtractionRules.from_json(rules_json)
            ).items()
        )

    slot_prose_df = (
        skew_safe_lookup(
            deduplicated_df, serialise_rules(templates_df), "outline", "page"
        )
        .select(
            "host",
            inline_outer(
                _apply_row_udf(
                    count_first_seen_prose, _SLOT_PROSE_TYPE, "blocks", "new", "rules"
                )
            ),
        )
        .groupBy("host", "slot")
        .agg(F.sum("prose").alias("prose"))
    )
    return serialise_rules(
        join_slot_stats(templates_df, slot_prose_df, array("slot", "prose"), "prose")
    )


def _align_outlines(
    parsed_df: DataFrame, constants_df: DataFrame, pages_per_cohort: int
) -> DataFrame:
    """Return each ``outline`` with its ``host``, the ``constants`` on its pages, and the ``slots`` its spots map to."""
    anchors_df = (
        parsed_df.select("host", "outline", inline("marks"))
        .distinct()
        .join(constants_df, ["host", "hash"], "left_semi")
        .groupBy("outline")
        .agg(
            collect_list(array("spot", "hash")).alias("anchors"),
            collect_set("hash").alias("constants"),
        )
    )
    structures_df = (
        parsed_df.select("host", "outline", "structure")
        .distinct()
        .join(anchors_df, "outline", "left")
    )
    tree = _apply_row_udf(
        anchored_tree, pa.binary(), "structure", coalesce("anchors", array())
    )
    trees_df = materialize(
        structures_df.select("host", "outline", "constants", tree.alias("tree"))
    )
    return materialize(
        trees_df.drop("tree").join(
            assign_host_slots(trees_df.drop("constants"), pages_per_cohort), "outline"
        )
    )


def _apply_row_udf(
    func: Callable, return_type: pa.DataType, *columns: Column | str
) -> Column:
    @arrow_udf(from_arrow_type(return_type))
    def apply_to_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            [func(*[value.as_py() for value in row]) for row in zip(*arrays)],
            return_type,
        )

    return apply_to_batch(*columns)


def extract_host(url: Column) -> Column:
    """Return the lower-cased host of a URL, or an empty string if it has none."""
    host = regexp_extract(
        url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return coalesce(lower(host), lit(""))
