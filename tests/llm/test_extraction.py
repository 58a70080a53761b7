"""Tests for article extraction. All pages, including their notices and reader comments, are synthetic."""

import html
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from stockroute.llm.dom import Page
from stockroute.llm.extraction import extract_articles
from stockroute.llm.queries import page_articles
from stockroute.llm.wrappers import Wrapper
from tests.llm.corpus import prose, records
from tests.llm.one_site import extract_site_articles
from tests.support import sample_extract_path


def make_text_line(seed, num_words=30):
    return " ".join(prose(seed, num_words).split())


def extract_from_html(*pages):
    return extract_site_articles(
        [Page.from_bytes(Page.parse(page).to_bytes()) for page in pages]
    )


def unmarked_page(number):
    """Return HTML with no semantic markup and its expected article text. The boilerplate is longer than the article."""
    paragraphs = [make_text_line(100 * number + i) for i in range(2 + number % 3)]
    page = f"""<html><title>Story {number}</title><body>
        <div class=a1><a href=/>Home</a> <a href=/{number}>{make_text_line(-number, 3)}</a></div>
        {"<div class=z>We are closed on Monday.</div>" * (number % 2)}
        <div class=b><h1>Story {number}</h1>{"".join(f"<p>{paragraph}" for paragraph in paragraphs)}<p>Tell your friends.</p>
            <div class=c>Printed on recycled electrons.</div></div>
        <div class=d>{"".join(f"<div class=e><p>{make_text_line(9000 + 10 * number + n, 20)}</div>" for n in range(8))}</div>
        <div class=f><p>{make_text_line(5, 400)}</div>"""
    return page, " ".join([f"Story {number}", *paragraphs])


def test_classifies_constant_nodes_as_template_and_varying_slots_as_content():
    pages, expected = zip(*map(unmarked_page, range(1, 8)))
    assert extract_from_html(*pages) == list(expected)
    assert extract_from_html(pages[0]) != [expected[0]]


def test_tree_matching_aligns_siblings_by_subtree():
    first = Page.parse("<div><h2>a</h2><p>b<p>c</div><div><ul><li>d</ul></div>").root
    second = Page.parse(
        "<div>new</div><div><h2>e</h2><p>f</div><div><ul><li>g<li>h</ul></div>"
    ).root
    wrapper = Wrapper([first, second])
    slots = {
        leaf.text: wrapper.slot_of[leaf] for leaf in first.leaves() + second.leaves()
    }
    aligned_texts = {
        "".join(text for text in slots if slots[text] is slot)
        for slot in slots.values()
    }
    assert aligned_texts == {"ae", "bcf", "dgh", "new"}


def test_duplicate_and_near_duplicate_articles_are_not_treated_as_template():
    page = f"<title>T</title><article><h1>T</h1><p>{make_text_line(1)}<h2>More</h2><p>{make_text_line(2)}<p>%s</article>"
    endings = ["same"] * 4 + ["one", "other"]
    assert extract_from_html(*[page % end for end in endings]) == [
        f"T {make_text_line(1)} More {make_text_line(2)} {end}" for end in endings
    ]


@pytest.mark.parametrize("stories", [6, 70])
def test_keeps_body_of_retitled_duplicates(stories):
    originals = [unmarked_page(number) for number in range(1, stories + 1)]
    versions = [
        [part.replace("Story", "Print version of story") for part in original]
        for original in originals
    ]
    pages, expected = zip(*originals, *versions)
    assert extract_from_html(*pages) == list(expected)


@pytest.mark.parametrize("versions", [2, 12])
def test_keeps_body_when_site_has_only_versions_of_one_article(versions):
    pages = [
        f"<title>Take {n}</title><div><h1>Take {n}</h1><p>{make_text_line(1)}<p>{make_text_line(2)}</div>"
        for n in range(versions)
    ]
    assert extract_from_html(*pages) == [
        f"Take {n} {make_text_line(1)} {make_text_line(2)}" for n in range(versions)
    ]


@pytest.mark.parametrize(
    "markup", ["<blockquote>%s</blockquote>", "<div class=q><p>%s</div>"]
)
def test_keeps_quote_shared_by_a_few_articles(markup):
    quotes = [make_text_line(99)] * 3 + [""] * 17
    pages = [
        f"<title>{n}</title><div><h1>{n}</h1><p>{make_text_line(n)}{markup % quote}</div>"
        for n, quote in enumerate(quotes)
    ]
    assert extract_from_html(*pages) == [
        f"{n} {make_text_line(n)} {quote}".strip() for n, quote in enumerate(quotes)
    ]


def test_removes_long_boilerplate_with_two_variants():
    pages = [
        f"<div class=b><h1>{n}</h1><p>{make_text_line(n, 90)}</div><div class=f>{make_text_line(50 + n % 2, 200)}"
        for n in range(12)
    ]
    assert extract_from_html(*pages) == [
        f"{n} {make_text_line(n, 90)}" for n in range(12)
    ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain &amp; simple &#233;&eacute;", "plain & simple éé"),
        (
            "<p> in<b>line</b>\n <i>tags<br>break<p>next</i> block",
            "inline tags break next block",
        ),
        (
            "<script>x='<p>no</p>'</script><style>p{}</style><!-- no --><p>yes<span hidden>no</span>",
            "yes",
        ),
        ("<nav>menu</nav><footer>foot</footer><div id=cookieNotice>accept</div>", ""),
        (
            "<article><header><h1>Head</h1>By me</header><p>Body<aside>no</aside><form>no</form></article>",
            "Head Body",
        ),
        (
            "<form><div class=has-sidebar><h1>Head</h1><p>The body</div></form>",
            "Head The body",
        ),
        (
            "<h1>Head</h1><div><section><p>First part</section><section><p>Two</section></div>",
            "Head First part Two",
        ),
        (
            "<table><tr><td><a href=/>Home</a><td><p>Text<ul><li>a long item<li>b</ul></table>",
            "Text a long item b",
        ),
        ("<article><p>Text<ul><li><a href=/>Read this next</a></ul></article>", "Text"),
        pytest.param("<div>" * 5000 + "deep" + "</div>" * 5000, "deep", id="deep"),
    ],
)
def test_single_page_falls_back_to_markup_heuristics(page, text):
    assert extract_from_html(page) == [text]


@pytest.mark.parametrize("opening", ["<font>", "<div>"])
@pytest.mark.parametrize("inner", [0, 300])
def test_deep_nesting_preserves_boilerplate_hints_and_end_tags(opening, inner):
    boilerplate = "<div>no" * inner + "no" + "</div>" * inner
    long_text = make_text_line(1, 600)
    body = f"<h1>Head</h1><p>{long_text}</p><nav>{boilerplate}</nav><div class=ad>{boilerplate}</div><div hidden>{boilerplate}</div><p>End</p>"
    assert extract_from_html(f"<div class=story>{opening * 300}{body}") == [
        f"Head {long_text} End"
    ]
    assert extract_from_html(
        f"{opening * 300}<form>{body}</form><footer>{boilerplate}</footer>"
    ) == [f"Head {long_text} End"]


def test_aligns_deeply_nested_pages_with_different_layouts():
    pages = ["<div>" * 5000 + f"<{tag}>{tag}" for tag in ("p", "h2", "pre")]
    assert extract_from_html(*pages) == ["p", "h2", "pre"]


def test_long_pages_are_not_truncated():
    pages = [
        f"<title>{n}</title><article>"
        + "".join(f"<h2>{n}h{k}<p>{n}p{k}" for k in range(1500))
        for n in (1, 2)
    ]
    assert [len(text.split()) for text in extract_from_html(*pages)] == [3000, 3000]


def test_fully_aligns_long_sibling_lists_of_unequal_length():
    sections = "".join(f"<h2>head {k}<p>text {k}</p>" for k in range(150))
    first = Page.parse(sections).root
    second = Page.parse("<h3>a</h3><pre>b</pre>" * 200 + sections).root
    wrapper = Wrapper([first, second])
    slots = [wrapper.slot_of[leaf] for leaf in first.leaves()]
    assert [wrapper.slot_of[leaf] for leaf in second.leaves()[400:]] == slots


TAGS = "p li td tr div a b h1 title script select table article svg".split()
HTML_FRAGMENTS = [
    *[f"<{tag}>" for tag in TAGS],
    *[f"</{tag}>" for tag in TAGS],
    "<![",
    "<!",
    "<?",
    "&#",
    "<",
    ">",
    "x",
    "\0",
]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_handles_malformed_html(pages):
    assert all(text == " ".join(text.split()) for text in extract_from_html(*pages))


def test_splits_large_host_and_preserves_edge_case_rows(spark, no_broadcasts):
    rows = [
        (n, f"https://Hot.example:8080/{n}", *unmarked_page(n)) for n in range(1, 91)
    ]
    rows += [
        rows[0],
        (None, None, None, ""),
        (91, "no address", "", ""),
        (92, None, "<p>alone", "alone"),
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string, text string"
    )
    pages_df = pages_df.withColumns(
        dict.fromkeys(["host", "cohort", "tree", "key"], lit(1))
    ).coalesce(2)
    actual = extract_articles(pages_df, pages_per_cohort=30).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (row[0], row[1], row[3]) for row in rows
    )
    assert extract_articles(pages_df.limit(0)).collect() == []


def extract_texts_by_id(spark, rows, **options):
    pages_df = spark.createDataFrame(
        [row[:3] for row in rows], "page_id long, url string, html string"
    ).coalesce(2)
    return {
        row["page_id"]: row["text"]
        for row in extract_articles(pages_df, **options).collect()
    }


# (HTML template, expected text) pairs. Placeholders: {0} headline, {1} and {2} paragraphs, {3} non-article text.
MISLEADING_MARKUP_CASES = [
    (
        '<article class="post category-social"><h2>{0}</h2><p>{1}<p>{2}</article>',
        "{0} {1} {2}",
    ),
    (
        '<article class="post social"><h2>{0}</h2><p>{1}<p>{2}</article><div class="col sidebar">{3}',
        "{0} {1} {2}",
    ),
    ('<h1>{0}</h1><div class="content has-sidebar"><p>{1}<p>{2}</div>', "{0} {1} {2}"),
    (
        '<h1>{0}</h1><div class="content comments-open"><h2 id=no-comment>{1}</h2><p>{2}</div>',
        "{0} {1} {2}",
    ),
    (
        '<h1>{0}</h1><div class="story promo"><p>{1}<p>{2}</div><div class="col sidebar"><p>{3}</div>',
        "{0} {1} {2}",
    ),
    (
        "<article><h1>{0}</h1><p>{1}<section id=market-share><p>{2}</section></article>",
        "{0} {1} {2}",
    ),
    (
        "<article><h1>{0}</h1><p>{1}<section id=cookies><p>{2}</section><div class=ad-slot>{3}</div>",
        "{0} {1} {2}",
    ),
    (
        "<div><h1>{0}</h1><p>{1}<div class=more-related><a href=/>{3}</a></div><p>{2}</div>",
        "{0} {1} {2}",
    ),
    (
        "<h2>Our kitchen</h2><article><h1>{0}</h1><h2>Ingredients</h2><p>{1}<h2>Method</h2><p>{2}<h2>Share</h2>",
        "{0} Ingredients {1} Method {2}",
    ),
    (
        "<article><h1>{0}</h1><p>{1}<p>{2}</article><div class=kommentare><p>{3}</div>",
        "{0} {1} {2}",
    ),
    (
        "<h1>{0}</h1><article><p>{1}<p>{2}</article><div class=kommentare><p>{3}</div>",
        "{0} {1} {2}",
    ),
    *[
        (
            "<div>" * depth
            + "<p>Seen {0} times</p><article><h1>{0}</h1><p>{1}"
            + "<div>" * 12
            + "{2}",
            "{0} {1} {2}",
        )
        for depth in (5, 105, 1500)
    ],
]


def test_extracts_full_article_despite_misleading_attributes_constant_subheadings_and_nesting(
    spark,
):
    rows = []
    for host, (page, article) in enumerate(MISLEADING_MARKUP_CASES):
        for number in range(10):
            parts = (
                f"Story {number}",
                make_text_line(number),
                make_text_line(100 + number),
                make_text_line(200 + number, 400),
            )
            rows.append(
                (
                    len(rows),
                    f"//host{host}.example",
                    page.format(*parts),
                    article.format(*parts),
                )
            )
    assert extract_texts_by_id(spark, rows) == {row[0]: row[3] for row in rows}


def test_minority_layout_extraction_is_independent_of_host_size(spark):
    minority = [unmarked_page(n) for n in range(1, 8)]
    majority = [
        (
            f"<title>{n}</title><main><h1>{n}</h1><p>{make_text_line(n)}",
            f"{n} {make_text_line(n)}",
        )
        for n in range(20_000, 22_000)
    ]
    pages = [("//small.example", *page) for page in minority]
    pages += [("//large.example", *page) for page in minority + majority]
    rows = [(n, *page) for n, page in enumerate(pages)]
    assert extract_texts_by_id(spark, rows) == {row[0]: row[3] for row in rows}


def test_cohorts_share_one_wrapper_when_host_has_many_layouts(spark):
    def make_page(number, headline):
        # The first page's long comment can only be distinguished from its article by comparing with other pages.
        body = make_text_line(number)
        comment = make_text_line(500 + number, 10 if number else 400)
        unique_list = f"<ul class={'x' * (number + 1)}><li>{number}</ul>"
        page_html = f"{unique_list}<div class=b><h1>{headline}</h1><p>{body}<p>Tell your friends.</div><div class=e>{comment}"
        return page_html, f"{headline} {body}"

    pages = [
        make_page(number, f"{prefix} {number}")
        for number in range(24)
        for prefix in ("Story", "Print version")
    ]
    rows = [(n, "//site.example", *page) for n, page in enumerate(pages)]
    assert extract_texts_by_id(spark, rows, pages_per_cohort=4) == {
        row[0]: row[3] for row in rows
    }
    assert extract_from_html(*[page_html for page_html, _ in pages]) == [
        text for _, text in pages
    ]


def test_preserves_duplicate_rows_exceeding_cohort_size(spark, no_broadcasts):
    rows = [(n, f"https://site.example/{n}", *unmarked_page(n)) for n in range(1, 21)]
    rows += [rows[0]] * 200 + [(None, None, None, "")] * 100
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string, text string"
    ).coalesce(2)
    actual = extract_articles(pages_df, pages_per_cohort=30).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (row[0], row[1], row[3]) for row in rows
    )


def test_sample_extraction_matches_article_elements(spark):
    corpus_path = sample_extract_path("sf0.01")
    text_by_id = {
        row["page_id"]: row["text"]
        for row in records(page_articles(spark, corpus_path))
    }
    for page in pq.read_table(f"{corpus_path}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        assert text_by_id.pop(page["page_id"]) == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
    assert not text_by_id
