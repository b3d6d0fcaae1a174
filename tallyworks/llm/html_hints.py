"""Detect boilerplate from an element's tag, role, classes and id. A hint is a weight on its lines' tag ratios."""

import re
from collections.abc import Mapping

NEUTRAL_WEIGHT = 1.0
DOUBTFUL_WEIGHT = 0.5
UNLIKELY_WEIGHT = 0.05
BOILERPLATE_WEIGHT = 0.001

# HTML elements and ARIA roles intended for content outside the main article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)

# Keywords in class names and ids: adverts, other boilerplate, and ambiguous words that may be an article's topic.
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset("""
    alert banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies copyright dialog disqus foot
    footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    recommended related replies reply respond share sharing side sidebar signup social subscribe toolbar topbar
    """.split())
_AMBIGUOUS_WORDS = frozenset("discussion search widget".split())
# Words that only describe position or structure, as in "site-footer" or "comment-list".
_LAYOUT_WORDS = frozenset("""
    area article articles author bar block body bottom box button buttons col column container entry form global icons
    inline inner item items left links list main meta mobile outer page panel post posts primary reader right row
    secondary section site slot sticky stories text thread top unit user wrap wrapper
    """.split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


def hint(
    tag: str, attributes: Mapping[str, str | None], is_anchor: bool = False
) -> float:
    """Return `BOILERPLATE_WEIGHT` for clear boilerplate, `DOUBTFUL_WEIGHT` for a partial match, else `NEUTRAL_WEIGHT`.

    "cookie-notice" is clear boilerplate; "tag-cookies" is a partial match. The id of an anchor (a section or heading in
    an article) is usually generated from its title, so it is at most a partial match unless it contains "comment".
    """
    if tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
        return BOILERPLATE_WEIGHT
    if not attributes:
        return NEUTRAL_WEIGHT
    class_weight = min(
        map(_name_hint, (attributes.get("class") or "").split()), default=NEUTRAL_WEIGHT
    )
    element_id = attributes.get("id") or ""
    return min(
        class_weight,
        max(
            _name_hint(element_id),
            (
                DOUBTFUL_WEIGHT
                if is_anchor and "comment" not in element_id
                else BOILERPLATE_WEIGHT
            ),
        ),
    )


def is_header(tag: str, attributes: Mapping[str, str | None]) -> bool:
    """Return whether the element is a site or article header."""
    return tag == "header" or "header" in (attributes.get("class") or "").lower()


def is_advert(attributes: Mapping[str, str | None]) -> bool:
    """Return whether a class name or id clearly marks the element as an advert."""
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split()
    return any(
        words & _ADVERT_WORDS and _has_only_known_words(words)
        for words in map(_split_words, names)
    )


def is_hidden(attributes: Mapping[str, str | None]) -> bool:
    """Return whether the element is hidden by its `hidden` attribute or inline style."""
    return "hidden" in attributes or bool(
        (style := attributes.get("style")) and _HIDING_STYLE.search(style)
    )


def _name_hint(name: str) -> float:
    words = _split_words(name)
    if words & _BOILERPLATE_WORDS:
        return BOILERPLATE_WEIGHT if _has_only_known_words(words) else DOUBTFUL_WEIGHT
    return DOUBTFUL_WEIGHT if words & _AMBIGUOUS_WORDS else NEUTRAL_WEIGHT


def _has_only_known_words(words: set[str]) -> bool:
    return not words - _BOILERPLATE_WORDS - _AMBIGUOUS_WORDS - _LAYOUT_WORDS


def _split_words(name: str) -> set[str]:
    return set(map(str.lower, _WORD.findall(name)))
