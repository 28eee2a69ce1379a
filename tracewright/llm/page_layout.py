"""Locate a page's main article from its HTML structure, as a signal for classifying its text blocks."""

import re
from collections import Counter
from collections.abc import Iterable
from enum import Enum

from tracewright.llm.html_blocks import HEADING_TAGS, Block, Element

# Tags and class, id and role keywords that identify article content and the surrounding boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion "
    "disqus foot footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice "
    "notification pager pagination popup promo promotion recommended related replies reply respond share sharing side "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget widgets".split()
)
_ARTICLE_NAMES = frozenset("article entry post story".split())
_CONTENT_NAMES = _ARTICLE_NAMES | {"content", "main"}
_TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt li ol p pre ul".split()
)
SENTENCE_ENDS = tuple('.!?:;"”»)。！？')

# Matches comment section headings in English, German, French and Spanish, with an optional comment count.
_COMMENT_HEADING_PATTERN = re.compile(
    r"[\W\d]*+(?:(?:reader )?comments|replies|leave a (?:comment|reply)|kommentare|commentaires|comentarios)[\W\d]*+",
    re.IGNORECASE,
)


class PageRegion(Enum):
    """The page region a block belongs to. Values are the log odds that the block is content."""

    ARTICLE = 5.0
    NEARBY = 0.0
    OUTSIDE = -5.0
    FURNITURE = -12.0


def classify_block_regions(
    elements: list[Element], blocks: list[Block]
) -> list[PageRegion]:
    """Return the page region of each block."""
    boilerplate = _find_boilerplate_elements(elements, blocks)
    regions = _find_article_regions(
        elements, [block for block in blocks if block.element not in boilerplate]
    )
    for element in elements:
        regions.setdefault(element, regions.get(element.parent, PageRegion.OUTSIDE))
    return [
        PageRegion.FURNITURE if block.element in boilerplate else regions[block.element]
        for block in blocks
    ]


def _find_article_regions(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, PageRegion]:
    """Label the container with the most prose, or its enclosing `article` or `main` element, as the article.

    A container's score includes half the prose of its child containers. If any container has a headline
    and several sentences of its own, only such containers and those with a content keyword get this bonus,
    so that many comments cannot outweigh a short article. If the headline is just outside the article,
    their shared container is labelled `NEARBY`.
    """
    if not blocks:
        return {}
    container_of = _find_nearest_containers(elements, blocks)
    direct_scores = Counter()
    child_scores = Counter()
    n_sentences = Counter()
    with_direct_headline = set()
    with_headline = set()
    for block in blocks:
        inner = container_of[block.element]
        outer = container_of.get(inner.parent)
        direct_scores[inner] += _non_link_text_length(block)
        n_sentences[inner] += block.text.endswith(SENTENCE_ENDS)
        if outer:
            child_scores[outer] += _non_link_text_length(block) / 2
        if block.element.box.tag == "h1":
            with_direct_headline.add(inner)
            with_headline.update((inner, outer or inner))

    landmarks = {}
    for element in elements:
        outer = landmarks.get(element.parent)
        landmarks[element] = (
            element
            if _is_landmark(element) and not (outer and outer.tag == "article")
            else outer
        )
    full_articles = {
        container for container in with_direct_headline if n_sentences[container] > 1
    }
    # Landmarks take priority unless none contains the headline, as they may then be teasers next to an untagged article.
    untagged_articles = (
        set()
        if any(map(landmarks.get, with_direct_headline))
        else full_articles - _find_ancestors(filter(_is_landmark, elements))
    )

    def score_container(container: Element) -> tuple[bool, float]:
        has_content_name = not container.names.isdisjoint(_CONTENT_NAMES)
        text_score = direct_scores[container] + child_scores[container] * (
            has_content_name or not full_articles or container in full_articles
        )
        has_priority = bool(
            text_score and (landmarks[container] or container in untagged_articles)
        )
        return has_priority, text_score * (
            1 + has_content_name + (container in with_headline)
        )

    best_container = max([*direct_scores, *child_scores], key=score_container)
    article = landmarks[best_container] or best_container
    regions = {article: PageRegion.ARTICLE}
    outer = container_of.get(article.parent)
    if (
        outer in with_headline
        and article not in with_headline
        and (_is_landmark(outer) or not _is_landmark(article))
    ):
        regions[outer] = PageRegion.NEARBY
    return regions


def _find_nearest_containers(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, Element]:
    """Map each element to its nearest ancestor-or-self that is a landmark or has multiple children with text."""
    n_text_children = Counter(block.element for block in blocks)
    for element in reversed(elements):
        n_text_children[element.parent] += n_text_children[element] > 0
    container_of = {}
    for element in elements:
        is_container = _is_landmark(element) or (
            n_text_children[element] > 1 and element.tag not in _TEXT_BLOCK_TAGS
        )
        container_of[element] = (
            element if is_container else container_of.get(element.parent, element)
        )
    return container_of


def _find_boilerplate_elements(
    elements: list[Element], blocks: list[Block]
) -> set[Element]:
    """Return elements marked as boilerplate and their descendants, except headings in an article's own header."""
    markers_by_element = _find_boilerplate_markers(elements, blocks)
    boilerplate = set()
    in_article = set()
    in_article_header = set()
    for element in elements:
        markers = markers_by_element[element]
        has_article_name = element.tag not in (
            "html",
            "body",
        ) and not element.names.isdisjoint(_ARTICLE_NAMES)
        if element.parent in in_article or _is_landmark(element) or has_article_name:
            in_article.add(element)
        is_header_root = (
            markers == {"header"}
            and element in in_article
            and element.parent not in boilerplate
        )
        if is_header_root or (
            element.parent in in_article_header and markers <= {"header"}
        ):
            if element.tag in HEADING_TAGS:
                continue
            in_article_header.add(element)
        if markers or element.parent in boilerplate:
            boilerplate.add(element)
    return boilerplate


def _find_boilerplate_markers(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, frozenset[str]]:
    """Map each element to the keywords that mark it as boilerplate.

    Markers are ignored on page wrappers: ancestors of `main`, or elements containing a headline and most
    of the prose. Boilerplate without a headline, such as a long comment thread, is excluded from the prose total.
    """
    with_headline = _find_ancestors(
        element for element in elements if element.tag == "h1"
    )
    with_main = _find_ancestors(
        element for element in elements if element.tag == "main"
    )
    markers = {
        element: element.names & _BOILERPLATE_NAMES | {element.tag} & _BOILERPLATE_TAGS
        for element in elements
    }
    markers.update(
        dict.fromkeys(
            _find_comment_sections(elements, blocks, with_headline),
            frozenset({"comments"}),
        )
    )

    text_lengths = Counter()
    for block in blocks:
        text_lengths[block.element] += _non_link_text_length(block)
    for element in reversed(elements):
        if (
            not markers[element]
            or element in with_headline
            or element in with_main
            or element.tag == "main"
        ):
            text_lengths[element.parent] += text_lengths[element]
    for element in elements:
        is_wrapper = (
            element in with_headline
            and text_lengths[element] > text_lengths[None] / 2
            and "header" not in markers[element]
        )
        if (
            element.tag in ("html", "body", "main")
            or element in with_main
            or is_wrapper
        ):
            markers[element] = frozenset()
    return markers


def _find_comment_sections(
    elements: list[Element], blocks: list[Block], with_headline: set[Element]
) -> set[Element]:
    """Find unmarked comments: articles nested in the headline's article, and sections opened by a comment heading."""
    sections = set()
    in_article = set()
    with_preceding_text = set()
    for element in elements:
        if element.tag == "article" and element.parent in in_article:
            sections.add(element)
        if element.parent in in_article or (
            element.tag == "article" and element in with_headline
        ):
            in_article.add(element)
    for block in blocks:
        box, element = block.element.box, block.element
        if (
            box.tag in HEADING_TAGS
            and box.parent not in with_preceding_text
            and _COMMENT_HEADING_PATTERN.fullmatch(block.text)
        ):
            sections.add(box.parent)
        while element and element not in with_preceding_text:
            with_preceding_text.add(element)
            element = element.parent
    return {
        section
        for section in sections - with_headline
        if section.names.isdisjoint(_CONTENT_NAMES)
    }


def _find_ancestors(elements: Iterable[Element]) -> set[Element]:
    ancestors = set()
    for element in elements:
        while (element := element.parent) and element not in ancestors:
            ancestors.add(element)
    return ancestors


def _is_landmark(element: Element) -> bool:
    return element.tag in ("article", "main")


def _non_link_text_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)
