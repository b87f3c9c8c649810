"""Detect article and boilerplate regions from HTML markup and derive weak training labels."""

from collections import Counter
from itertools import groupby

from marginbook.llm.html_blocks import INLINE_TAGS, Element, Page

BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav".split()
)
# Class, id and role tokens that indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr
    header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply respond responses search share sharing side sidebar signup social sponsor
    sponsored subscribe teaser toolbar topbar widget""".split()
)
# Tags that explicitly mark the article (most specific first), and class, id and role tokens that suggest it.
ARTICLE_TAGS = ("article", "main")
ARTICLE_NAMES = frozenset("article entry post story".split())
CONTENT_NAMES = ARTICLE_NAMES | frozenset("body content main text".split())
# Tags that structure text within an article and are not treated as containers.
TEXT_TAGS = INLINE_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 header li ol p pre ul".split()
)

# Minimum number of consecutive link-heavy blocks that count as a menu, even inside an article.
MENU_LINKS = 3
_LINK_SHARE = 0.7
# An element with an h1 and more than this fraction of the page's prose wraps the article, regardless of its name.
_WRAPPER_SHARE = 0.8


def label_article_blocks(page: Page) -> list[bool]:
    """Return whether each block belongs to the article. Pages are unlabelled, so training uses these weak labels."""
    boilerplate = find_boilerplate_elements(page)
    roots = _find_article_roots(page, *_compute_prose_stats(page, boilerplate))
    article_elements = set(roots)
    for element in page.elements:
        if element.parent in article_elements and element not in boilerplate:
            article_elements.add(element)

    # Link-heavy blocks count as a menu, except for short runs inside an explicitly tagged article.
    min_menu_length = (
        MENU_LINKS if all(root.tag in ARTICLE_TAGS for root in roots) else 1
    )
    labels = []
    for is_link, run in groupby(
        page.blocks, lambda block: block.link_share > _LINK_SHARE
    ):
        elements = [block.element for block in run]
        is_menu = is_link and len(elements) >= min_menu_length
        labels += [element in article_elements and not is_menu for element in elements]
    return labels


def find_containers(page: Page) -> dict[Element, Element]:
    """Map each element to its nearest ancestor-or-self whose tag is not in `TEXT_TAGS`."""
    containers = {}
    for element in page.elements:
        containers[element] = (
            containers[element.parent] if element.tag in TEXT_TAGS else element
        )
    return containers


def find_boilerplate_elements(page: Page) -> set[Element]:
    """Return boilerplate elements and their descendants, excluding article wrappers and the article's heading."""
    prose_chars, headline_elements = _compute_prose_stats(page, set())
    wrappers = {
        element for element in page.elements if element.tag in ("html", "body", "main")
    }
    for element in reversed(page.elements):
        if element in wrappers:
            wrappers.add(element.parent)
    wrapper_threshold = _WRAPPER_SHARE * prose_chars[page.elements[0]]
    boilerplate, in_article = set(), set()
    for element in page.elements:
        if (
            element.tag in ARTICLE_TAGS
            or element.parent in in_article
            or ARTICLE_NAMES.intersection(element.names)
        ):
            in_article.add(element)
        if element.parent in boilerplate:
            boilerplate.add(element)
        elif element.tag in BOILERPLATE_TAGS or BOILERPLATE_NAMES.intersection(
            element.names
        ):
            is_large = (
                element.tag != "header" and prose_chars[element] > wrapper_threshold
            )
            if element not in wrappers and not (
                element in headline_elements and (is_large or element in in_article)
            ):
                boilerplate.add(element)
    return boilerplate


def _compute_prose_stats(
    page: Page, excluded: set[Element]
) -> tuple[Counter, set[Element]]:
    """Return the non-link character count per subtree, and the elements containing an h1 with non-link text."""
    prose_chars, headline_elements = Counter(), set()
    for block in page.blocks:
        if block.element not in excluded:
            prose_chars[block.element] += len(block.text) * (1 - block.link_share)
    for element in reversed(page.elements):
        if n_chars := prose_chars.get(element):
            prose_chars[element.parent] += n_chars
            if element.tag == "h1" or element in headline_elements:
                headline_elements.update((element, element.parent))
    return prose_chars, headline_elements


def _find_article_roots(
    page: Page, prose_chars: Counter, headline_elements: set[Element]
) -> set[Element]:
    """Return the `article` or `main` elements, falling back to the container with the highest prose score."""
    candidates = [element for element in page.elements if prose_chars.get(element)]
    for tag in ARTICLE_TAGS:
        if tagged := {element for element in candidates if element.tag == tag}:
            return tagged & headline_elements or tagged

    prose_scores = Counter()
    containers = find_containers(page)
    for block in page.blocks:
        container = containers[block.element]
        weight = (
            len(block.text) * (1 - block.link_share)
            if prose_chars.get(block.element)
            else 0
        )
        while container is not None and weight >= 1:
            prose_scores[container] += weight
            container, weight = container.parent, 0.6 * weight

    def score_candidate(element: Element) -> float:
        has_content_name = not CONTENT_NAMES.isdisjoint(element.names)
        has_headline = element in headline_elements and element.tag not in (
            "",
            "html",
            "body",
        )
        return (
            prose_scores[element]
            * (2 if has_content_name else 1)
            * (3 if has_headline else 1)
        )

    return {max(candidates, key=score_candidate)} if candidates else set()
