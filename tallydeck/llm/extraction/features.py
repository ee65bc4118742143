"""Per-node features for main text extraction. None is a hard rule: the model learns the weight of each feature."""

import math
from collections import defaultdict

import numpy as np

from tallydeck.llm.extraction.dom import TEXT, Node, Page

# Tags grouped by structural role for one-hot encoding.
_TAG_GROUPS = (
    (TEXT,),
    ("body",),
    ("article",),
    ("main",),
    ("header", "hgroup"),
    ("h1",),
    ("h2", "h3", "h4", "h5", "h6"),
    ("p",),
    ("ul", "ol", "dl"),
    ("li", "dt", "dd"),
    ("table", "thead", "tbody", "tfoot", "tr"),
    ("td", "th", "caption"),
    ("blockquote", "pre", "figure", "figcaption"),
    ("section",),
)
_TAG_TO_GROUP = {tag: index for index, tags in enumerate(_TAG_GROUPS) for tag in tags}
_ONE_HOT = np.eye(len(_TAG_GROUPS) + 1)

# Tags and class, id or role keywords that usually indicate boilerplate or article content.
_BOILERPLATE_TAGS = frozenset(
    "nav aside header footer form menu dialog address".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner bottom breadcrumb breadcrumbs byline comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion "
    "disqus foot footer gdpr head header hidden legal login masthead menu modal nav navbar navigation newsletter "
    "notice overlay pager pagination popular popup promo rail recommended related replies reply respond responses "
    "search share sharing side sidebar signup social sponsor sponsored subscribe tags toolbar top topbar trending "
    "widget widgets".split()
)
_ARTICLE_NAMES = frozenset("article body content entry main post story text".split())
_SENTENCE_ENDS = tuple('.!?…。"”')
_SHORT_TEXT_LENGTH = 40


def node_features(page: Page) -> np.ndarray:
    """Build a feature matrix with one row per node: tag group, text statistics and position relative to page landmarks."""
    nodes = page.nodes
    char_counts = np.array(subtree_sums(nodes, [len(node.text) for node in nodes]))
    link_chars = subtree_sums(nodes, [node.link_chars for node in nodes])
    block_counts = subtree_sums(nodes, [node.tag == TEXT for node in nodes])
    is_boilerplate = _flag_boilerplate(
        nodes, (char_counts - link_chars).tolist(), block_counts
    )
    in_boilerplate = _propagate_flags(nodes, is_boilerplate)
    own_prose_chars = [
        0 if excluded else len(node.text) - node.link_chars
        for node, excluded in zip(nodes, in_boilerplate)
    ]
    prose_chars = subtree_sums(nodes, own_prose_chars)
    paragraph_chars = _paragraph_prose(nodes, own_prose_chars)

    headline_index = _find_headline(page, in_boilerplate)
    densest_index = paragraph_chars.index(max(paragraph_chars))
    container_index = (
        _find_article_container(nodes, headline_index, prose_chars)
        if headline_index
        else densest_index
    )
    is_repeated = _flag_repeated_siblings(nodes, block_counts)
    landmark_masks = (
        [
            node.tag == "article" and n_chars > 0
            for node, n_chars in zip(nodes, prose_chars)
        ],
        [node.tag == "main" or "main" in node.names for node in nodes],
        [
            not excluded and not _ARTICLE_NAMES.isdisjoint(node.names)
            for node, excluded in zip(nodes, in_boilerplate)
        ],
        _single_node_mask(nodes, headline_index),
        _single_node_mask(nodes, container_index),
        _single_node_mask(
            nodes,
            (
                container_index
                if headline_index and paragraph_chars[container_index]
                else None
            ),
        ),
        _single_node_mask(nodes, densest_index),
        _single_node_mask(nodes, own_prose_chars.index(max(own_prose_chars))),
        is_repeated,
    )

    link_density = np.divide(link_chars, np.maximum(char_counts, 1))
    prose_ratio = np.divide(prose_chars, max(prose_chars[0], 1))
    repeated_chars = subtree_sums(
        nodes,
        [
            len(node.text) * in_repeated
            for node, in_repeated in zip(nodes, _propagate_flags(nodes, is_repeated))
        ],
    )
    feature_columns = [
        is_boilerplate,
        in_boilerplate,
        *[
            relation
            for mask in landmark_masks
            for relation in _landmark_relations(nodes, mask)
        ],
        np.arange(len(nodes)) < (headline_index or 0),
        link_density,
        link_density > 0.7,
        (link_density > 0.7)
        & _propagate_flags(nodes, [node.tag == "p" for node in nodes]),
        np.divide(repeated_chars, np.maximum(char_counts, 1)) > 0.8,
        np.divide(paragraph_chars, max(*paragraph_chars, 1)),
        prose_ratio,
        prose_ratio > 0.5,
        char_counts == 0,
        char_counts < _SHORT_TEXT_LENGTH,
        np.minimum(np.log1p(char_counts) / math.log(1_000), 1),
        np.equal(block_counts, 1),
        [node.text.endswith(_SENTENCE_ENDS) for node in nodes],
        [node.text.startswith("©") for node in nodes],
    ]
    return np.hstack(
        [
            _ONE_HOT[[_TAG_TO_GROUP.get(node.tag, -1) for node in nodes]],
            np.array(feature_columns, float).T,
        ]
    )


def subtree_sums(nodes: list[Node], values: list) -> list[int]:
    """Sum ``values`` over each node and its descendants."""
    totals = list(values)
    for index in range(len(nodes) - 1, 0, -1):
        totals[nodes[index].parent] += totals[index]
    return totals


def _propagate_flags(nodes: list[Node], flags: list[bool]) -> list[bool]:
    """Return whether each node or any of its ancestors is flagged."""
    flags = list(flags)
    for index in range(1, len(nodes)):
        flags[index] |= flags[nodes[index].parent]
    return flags


def _landmark_relations(nodes: list[Node], is_landmark: list[bool]) -> tuple:
    """Return masks for whether each node is a landmark, is inside one, contains one, or is disjoint from all of them."""
    in_landmark = np.array(_propagate_flags(nodes, is_landmark))
    has_landmark = np.greater(subtree_sums(nodes, is_landmark), 0)
    return (
        is_landmark,
        in_landmark,
        has_landmark,
        has_landmark[0] & ~in_landmark & ~has_landmark,
    )


def _single_node_mask(nodes: list[Node], target_index: int | None) -> list[bool]:
    return [index == target_index for index in range(len(nodes))]


def _flag_boilerplate(
    nodes: list[Node], prose_chars: list[int], block_counts: list[int]
) -> list[bool]:
    """Flag elements with boilerplate tags or keywords, except for article wrappers and headers within an article."""
    h1_counts = subtree_sums(nodes, [node.tag == "h1" for node in nodes])
    main_counts = subtree_sums(nodes, [node.tag == "main" for node in nodes])
    in_article = _propagate_flags(
        nodes, [node.tag in ("article", "main") for node in nodes]
    )

    def belongs_to_article(index: int) -> bool:
        has_most_prose = (
            block_counts[index] > 2 and 2 * prose_chars[index] > prose_chars[0]
        )
        return bool(
            main_counts[index]
            or h1_counts[index]
            and (
                in_article[index]
                or has_most_prose
                or nodes[index].names & _ARTICLE_NAMES
            )
        )

    return [
        (node.tag in _BOILERPLATE_TAGS or not _BOILERPLATE_NAMES.isdisjoint(node.names))
        and not belongs_to_article(index)
        for index, node in enumerate(nodes)
    ]


def _find_headline(page: Page, in_boilerplate: list[bool]) -> int | None:
    """Return the index of the most likely headline text node, or None if no candidate scores above zero.

    The score favours h1 and h2 text and matches with the page title, and penalizes links. Ties go to the earliest node.
    """

    def score_headline(index: int) -> int:
        node = page.nodes[index]
        matches_title = node.text in page.title and 3 * len(node.text) > len(page.title)
        return (
            {"h1": 3, "h2": 1}.get(page.nodes[node.parent].tag, 0)
            + 3 * matches_title
            - 2 * (node.link_chars > 0)
        )

    candidates = [
        index
        for index, node in enumerate(page.nodes)
        if node.text and not in_boilerplate[index]
    ]
    best_index = max(candidates, key=score_headline, default=None)
    return best_index if best_index and score_headline(best_index) > 0 else None


def _find_article_container(
    nodes: list[Node], headline_index: int, prose_chars: list[int]
) -> int:
    """Find the headline's nearest ancestor that is an ``article`` or adds more prose than a byline, or else the root."""
    index = headline_index
    while (
        index
        and nodes[index].tag != "article"
        and prose_chars[index] - prose_chars[headline_index] < _SHORT_TEXT_LENGTH
    ):
        index = nodes[index].parent
    return index


def _paragraph_prose(nodes: list[Node], own_prose_chars: list[int]) -> list[int]:
    """Count the prose characters directly in each element, attributing the text of a ``p`` to its parent."""
    totals = [0] * len(nodes)
    for node, n_chars in zip(nodes, own_prose_chars):
        if n_chars:
            parent_node = nodes[node.parent]
            totals[
                parent_node.parent if parent_node.tag == "p" else node.parent
            ] += n_chars
    return totals


def _flag_repeated_siblings(nodes: list[Node], block_counts: list[int]) -> list[bool]:
    """Flag multi-block elements that have a sibling with the same structure, as is typical of comments and teasers."""
    tags_by_parent = defaultdict(list)
    sibling_groups = defaultdict(list)
    for node in nodes[1:]:
        tags_by_parent[node.parent].append(node.tag)
    for index, child_tags in tags_by_parent.items():
        if (
            block_counts[index] > 1
            and nodes[index].tag in ("div", "li", "article")
            and set(child_tags) != {"p"}
        ):
            sibling_groups[
                nodes[index].parent, block_counts[index], *child_tags
            ].append(index)
    repeated_indices = {
        index for group in sibling_groups.values() if len(group) > 1 for index in group
    }
    return [index in repeated_indices for index in range(len(nodes))]
