"""Wrapper induction for one site in plain Python, without cohorts, joins or aggregates, to compare the job with."""

from collections import Counter, defaultdict
from collections.abc import Sequence

from stockroute.llm.dom import Page
from stockroute.llm.page_summaries import (
    ExtractionRules,
    anchored_tree,
    extract_article_text,
    count_prose_by_slot,
    summarise_page,
    deserialise_blocks,
)
from stockroute.llm.templates import (
    CONSTANT_SHARE,
    MENU_LINK_SHARE,
    MIN_PAGES_FOR_CONSTANT_SLOT,
    MIN_PAGES_FOR_CONSTANT_TEXT,
    ContentHash,
    is_near_duplicate,
)
from stockroute.llm.wrappers import merge_trees


def find_boilerplate(
    witnesses: Sequence[tuple[int, Sequence[ContentHash]]],
) -> set[int]:
    """The constant texts and runs of a site, from the layout and marks of each page that is no near copy.

    They are on nearly all pages of the site, or of some layouts. A layout's only page says nothing about that.
    """
    layout_pages = Counter(layout for layout, _ in witnesses)
    pages_with = defaultdict(Counter)
    for_slot = 2 if len(witnesses) == 2 else MIN_PAGES_FOR_CONSTANT_SLOT
    for layout, marks in witnesses:
        for mark in marks:
            pages_with[
                mark.hash, for_slot if mark.is_run else MIN_PAGES_FOR_CONSTANT_TEXT
            ][layout] += 1

    def support(counts: Counter) -> int:
        if counts.total() >= CONSTANT_SHARE * len(witnesses):
            return counts.total()
        return sum(
            count
            for layout, count in counts.items()
            if count >= max(2, CONSTANT_SHARE * layout_pages[layout])
        )

    return {
        value
        for (value, enough), counts in pages_with.items()
        if support(counts) >= enough
    }


def extract_site_articles(pages: Sequence[Page]) -> list[str]:
    """The article of each of one site's ``pages``, by the same rules but in memory. Their trees are pruned in place."""
    summaries = [summarise_page(page) for page in pages]
    distinct = dict(sorted({summary.page: summary for summary in summaries}.items()))
    seen, new_on = set(), {}
    for page, summary in distinct.items():
        new = {mark.hash for mark in summary.marks if not mark.is_run} - seen
        seen |= new
        if not is_near_duplicate(deserialise_blocks(summary.blocks)[0], new):
            new_on[page] = new
    constants = find_boilerplate(
        [(distinct[page].layout, distinct[page].marks) for page in new_on]
    )

    anchors = defaultdict(set)
    for summary in distinct.values():
        anchors[summary.structure].update(
            (mark.spot, mark.hash) for mark in summary.marks if mark.hash in constants
        )
    trees = dict(
        sorted(
            (anchored_tree(structure, anchors[structure]), structure)
            for structure in anchors
        )
    )
    slots = dict(
        zip(
            trees.values(),
            merge_trees([Page.from_bytes(tree).root for tree in trees])[1],
        )
    )

    all_chars, in_links = Counter(), Counter()
    for summary in distinct.values():
        for spot, chars, link_chars in summary.links:
            all_chars[slots[summary.structure][spot]] += chars
            in_links[slots[summary.structure][spot]] += link_chars
    menus = {
        slot
        for slot, chars in all_chars.items()
        if in_links[slot] > MENU_LINK_SHARE * chars
    }
    prose = Counter()
    rules = {
        structure: ExtractionRules(slots[structure], constants, menus, prose)
        for structure in slots
    }
    for page, new in new_on.items():
        prose.update(
            count_prose_by_slot(
                distinct[page].blocks, new, rules[distinct[page].structure]
            )
        )
    return [
        extract_article_text(summary.tree, summary.blocks, rules[summary.structure])
        for summary in summaries
    ]
