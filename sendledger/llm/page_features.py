"""Features for the main-text model, derived from each leaf block's ancestors, text and position in the page."""

import re
from collections import Counter

from sendledger.llm.crf import FeatureSequence
from sendledger.llm.html_blocks import Block, Element, Page

# CRF transition types: whether a block is in the same container as the previous block.
SAME_CONTAINER, OTHER_CONTAINER = 0, 1
NUM_TRANSITION_TYPES = 2

# Tags and id, class and role keywords that usually indicate boilerplate or content. They map to shared
# features with learned weights, so the model generalizes to names missing from the training data.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright disclaimer discussion foot footer gdpr header hidden legal login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply respond responses search share sharing side sidebar signup social sponsor sponsored subscribe "
    "tags toolbar topbar widget".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())

# Formatting-only elements. A block's container is its nearest enclosing non-formatting element.
_FORMAT_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre table tbody td tfoot th "
    "thead tr ul".split()
)
_MAX_DATA_CELL_LENGTH = 100
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def extract_block_features(page: Page) -> FeatureSequence:
    """Return each block's features and transition type (whether it shares the previous block's container)."""
    if not page.blocks:
        return FeatureSequence([], [])
    containers = _find_containers(page)
    non_link_chars = Counter()
    for block in page.blocks:
        non_link_chars[containers[block.element]] += len(block.text) - block.link_chars
    headline = _find_headline(page)
    inherited_features = _compute_inherited_features(page, non_link_chars, headline)
    # A container that starts with a link is a teaser or a menu rather than an article.
    first_blocks = {containers[block.element]: block for block in reversed(page.blocks)}
    link_containers = {
        container
        for container, block in first_blocks.items()
        if 2 * block.link_chars > len(block.text)
    }

    total_chars = max(non_link_chars.total(), 1)
    features = []
    transitions = []
    previous_container = None
    position = "before"
    for block in page.blocks:
        text, container = block.text, containers[block.element]
        position = "from" if block is headline else position
        features.append(
            (
                *inherited_features[block.element],
                f"tag={block.element.tag}",
                f"words={min((text.count(' ') + 1).bit_length(), 7)}",
                f"links={-(-3 * block.link_chars // len(text))}",
                f"sentence={text[-1] in '.!?。'}",
                f"container_share={min((total_chars // max(non_link_chars[container], 1)).bit_length(), 5)}",
                f"opens_with_link={container in link_containers}",
                f"headline={'none' if headline is None else 'this' if block is headline else position}",
            )
        )
        transitions.append(
            SAME_CONTAINER if container is previous_container else OTHER_CONTAINER
        )
        previous_container = container
    return FeatureSequence(features, transitions)


def _find_containers(page: Page) -> dict[Element, Element]:
    """Map each element to its container.

    A table cell with nested blocks, mostly link text or long text is treated as a layout container.
    A nested leaf ``div`` without an id, class or role is treated as a paragraph.
    """
    parents = {element.parent for element in page.elements}
    long_or_link_heavy = {
        block.element
        for block in page.blocks
        if len(block.text) > _MAX_DATA_CELL_LENGTH
        or 2 * block.link_chars > len(block.text)
    }
    containers = {}
    for element in page.elements:
        if element.tag == "div":
            is_formatting = (
                not element.names
                and element not in parents
                and element.parent.tag not in ("html", "body")
            )
        elif element.tag == "td":
            is_formatting = element not in parents and element not in long_or_link_heavy
        else:
            is_formatting = element.tag in _FORMAT_TAGS
        inherits_container = is_formatting and BOILERPLATE_WORDS.isdisjoint(
            _tokenize_element_names(element)
        )
        containers[element] = (
            containers[element.parent] if inherits_container else element
        )
    return containers


def _find_headline(page: Page) -> Block | None:
    """Return the longest heading found in the title, else a block matching most of the title, else an ``h1``."""

    def score_block(block: Block) -> tuple:
        is_heading = block.element.tag in ("h1", "h2")
        length = len(block.text)
        is_title = (
            is_heading or 2 * length > len(page.title)
        ) and block.text in page.title
        return (
            is_title and is_heading,
            length * is_title,
            block.element.tag == "h1",
            not block.link_chars,
        )

    best = max(page.blocks, key=score_block)
    return best if any(score_block(best)[:3]) else None


def _compute_inherited_features(
    page: Page, non_link_chars: Counter, headline: Block | None
) -> dict[Element, frozenset[str]]:
    """Map each element to the features inherited by all blocks in its subtree."""
    subtree_chars = non_link_chars.copy()
    for element in reversed(page.elements[1:]):
        subtree_chars[element.parent] += subtree_chars[element]
    headline_ancestors, element = [], headline.element if headline else None
    while element:
        headline_ancestors.append(element)
        element = element.parent
    story_root = next(
        (
            element
            for element in headline_ancestors
            if subtree_chars[element] > len(headline.text)
        ),
        None,
    )
    # An element with the headline and most of the text is a page wrapper, even if it is a form or named ``has-sidebar``.
    wrappers = {
        element
        for element in headline_ancestors
        if 2 * subtree_chars[element] > subtree_chars[page.elements[0]]
    }

    features = {None: frozenset()}
    for element in page.elements:
        words = _tokenize_element_names(element)
        parent_features = features[element.parent]
        own_features = {f"in={element.tag}"}
        if element.tag in CONTENT_WORDS or not CONTENT_WORDS.isdisjoint(words):
            own_features.add("content")
        boilerplate_markers = BOILERPLATE_WORDS.intersection(
            words
        ) | BOILERPLATE_TAGS.intersection([element.tag])
        if boilerplate_markers and element not in wrappers and element.tag != "body":
            own_features.add(
                "lead"
                if boilerplate_markers == {"header"}
                and "content" in parent_features | own_features
                else "frame"
            )
        features[element] = parent_features | own_features

    densest = max(
        (element for element in non_link_chars if "frame" not in features[element]),
        key=non_link_chars.get,
        default=None,
    )
    has_article = any(
        element.tag == "article" and "frame" not in features[element]
        for element in page.elements
    )
    landmarks = {None: frozenset()}
    for element in page.elements:
        own_features = {
            name
            for name, landmark in (("story", story_root), ("densest", densest))
            if element is landmark
        }
        landmarks[element] = landmarks[element.parent] | own_features
        is_outside_article = has_article and "in=article" not in features[element]
        features[element] = features[element].union(
            landmarks[element], ["beside_article"] * is_outside_article
        )
    return features


def _tokenize_element_names(element: Element) -> list[str]:
    return (
        [word.lower() for word in _NAME_WORD_PATTERN.findall(element.names)]
        if element.names
        else []
    )
