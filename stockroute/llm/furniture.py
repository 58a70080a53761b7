"""Classify HTML elements by how strongly their markup indicates boilerplate rather than article content."""

from __future__ import annotations

import re

# Confidence levels, from weakest to strongest. HINTED: a boilerplate keyword inside a longer name ("market-share",
# "has-sidebar"). NAMED: a boilerplate name among others ("column sidebar"). DECLARED: the markup is unambiguous.
UNMARKED, HINTED, NAMED, DECLARED = range(4)

# Tags, and keywords in a class, id or role, that indicate boilerplate. The strong keywords are rarely used for
# anything else.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
STRONG_BOILERPLATE_WORDS = frozenset(
    """ads advert adverts advertisement breadcrumb breadcrumbs comment comments contentinfo footer masthead nav navbar
    pagination popup replies sponsored""".split()
)
BOILERPLATE_WORDS = STRONG_BOILERPLATE_WORDS | frozenset(
    """ad alert banner complementary consent cookie cookies dialog header menu modal navigation newsletter notice promo
    related reply share sidebar social sponsor subscribe widget""".split()
)

# Neutral words that only describe an element's owner, position or container type.
LAYOUT_WORDS = frozenset(
    """area article articles bar block bottom box button buttons container content entry global inline item left link
    links list main media page panel post posts primary reader right secondary section site slot top unit user wrap
    wrapper""".split()
)

# Prefixes of names that describe what an element contains or is about, rather than what it is.
QUALIFIER_WORDS = frozenset("category has no tag topic with without".split())

# Elements whose id is often generated from their title.
TITLED_TAGS = frozenset("h1 h2 h3 h4 h5 h6 section".split())


def classify_element(tag: str, attributes: dict[str, str]) -> int:
    if tag in BOILERPLATE_TAGS or attributes.get("role") in BOILERPLATE_WORDS:
        return DECLARED
    levels = [_classify_name(name) for name in attributes.get("class", "").split()]
    if id_level := _classify_name(attributes.get("id", "")):
        levels.append(HINTED if tag in TITLED_TAGS and id_level == NAMED else id_level)
    if levels and min(levels) >= NAMED:
        return DECLARED
    return min(
        max(levels, default=UNMARKED), NAMED if tag in ("article", "main") else DECLARED
    )


def _classify_name(name: str) -> int:
    words = [word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)]
    if BOILERPLATE_WORDS.isdisjoint(words):
        return UNMARKED
    is_strong_match = words[
        0
    ] not in QUALIFIER_WORDS and not STRONG_BOILERPLATE_WORDS.isdisjoint(words)
    is_full_match = all(
        word in BOILERPLATE_WORDS or word in LAYOUT_WORDS for word in words
    )
    return (
        DECLARED
        if is_strong_match and is_full_match
        else NAMED if is_strong_match or is_full_match else HINTED
    )
