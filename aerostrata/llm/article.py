"""Extract the main article from the non-template content of a page.

Ads, link lists and user comments vary between pages just as the article does, so template
detection alone cannot remove them. They are identified by their markup instead.
"""

import re
from collections import Counter
from collections.abc import Container, Iterator

from aerostrata.llm.dom import HEADINGS, PROSE_TAGS, TEXT_TAG, Node

_BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog".split())
# Words in classes, ids and roles that identify page or article headers and other boilerplate.
_HEADER_WORDS = frozenset("header masthead".split())
_BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu menubar topbar toolbar breadcrumb breadcrumbs pagination pager"
    " footer foot contentinfo copyright disclaimer byline"
    " sidebar side aside rail complementary widget related recommended popular trending"
    " ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo banner"
    " cookie cookies consent gdpr notice notices announcement alert dialog popup modal overlay"
    " newsletter subscribe subscription signup login search share sharing social"
    " comment comments commentlist disqus reply replies respond responses".split()
)
# Modifier classes, like ``has-sidebar``, describe an element's state or topic, not its role.
_MODIFIER_PREFIX_PATTERN = re.compile(r"(?:has|with|without|no|is|tag|category)[-_]")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Link density above which an element with multiple links is treated as a menu.
_MENU_LINK_DENSITY = 0.7
# A block with at least this many non-link characters is prose, regardless of its tag.
_MIN_PROSE_CHARS = 80
# Container scoring weights: boost text under the headline and heavily discount template text.
_HEADLINE_WEIGHT = 5.0
_CONSTANT_WEIGHT = 0.001


def extract_article_blocks(
    root: Node, constant_leaves: Container[Node], site_wide_leaves: Container[Node]
) -> list[str]:
    """Return the article's text blocks in document order, given the page's template leaves.

    ``site_wide_leaves`` are always dropped. Other ``constant_leaves`` may be passages shared
    between articles, so they are kept if their markup matches the article's variable text.
    """
    leaves = [
        leaf
        for leaf in _iter_content_leaves(root, root)
        if leaf not in site_wide_leaves
    ]
    if not leaves:
        return []
    headline = _find_headline(leaves, root.text, constant_leaves)
    main_nodes = {
        node
        for container in _find_main_containers(leaves, headline, constant_leaves)
        for node in container.walk()
    }
    article = [leaf for leaf in leaves if leaf in main_nodes]

    variable_leaves = [leaf for leaf in article if leaf not in constant_leaves]
    if any(leaf.parent.tag not in HEADINGS for leaf in variable_leaves) and len(
        variable_leaves
    ) < len(article):
        layout_paths = set(map(_get_layout_path, variable_leaves))
        article = [leaf for leaf in article if _get_layout_path(leaf) in layout_paths]
    if (
        headline
        and headline not in constant_leaves
        and leaves.index(headline) < leaves.index(article[0])
    ):
        article.insert(0, headline)
    return [leaf.text for leaf in article]


def _find_headline(
    leaves: list[Node], title: str, constant_leaves: Container[Node]
) -> Node | None:
    """Return the longest heading in the title, else the first ``h1``, preferring variable text."""
    headings = (leaf for leaf in leaves if leaf.parent.tag in HEADINGS)
    candidates = [
        leaf for leaf in headings if leaf.parent.tag == "h1" or leaf.text in title
    ]

    def score_candidate(leaf: Node) -> tuple:
        return (
            leaf not in constant_leaves,
            _find_container(leaf).tag == "article",
            (leaf.text in title) * leaf.chars,
        )

    return max(candidates, key=score_candidate, default=None)


def _iter_content_leaves(node: Node, root: Node) -> Iterator[Node]:
    """Yield text leaves outside boilerplate, keeping only the headings from article headers."""
    for child in node.children:
        if child.tag == TEXT_TAG:
            yield child
            continue
        words = _tokenize_names(child)
        is_header = child.tag == "header" or not words.isdisjoint(_HEADER_WORDS)
        is_likely_boilerplate = child.tag == "form" or not words.isdisjoint(
            _BOILERPLATE_WORDS
        )
        if child.tag in _BOILERPLATE_TAGS or _is_menu(child):
            continue
        if not (is_header or is_likely_boilerplate) or _is_page_wrapper(child, root):
            yield from _iter_content_leaves(child, root)
        elif not is_likely_boilerplate and _belongs_to_article(child, words):
            yield from (
                n
                for n in child.walk()
                if n.tag == TEXT_TAG and n.parent.tag in HEADINGS
            )


def _tokenize_names(node: Node) -> set[str]:
    # Skip headings, whose ids are usually generated from their text.
    if not node.names or node.tag in HEADINGS:
        return set()
    names = (name for name in node.names if not _MODIFIER_PREFIX_PATTERN.match(name))
    return {word.lower() for name in names for word in _NAME_WORD_PATTERN.findall(name)}


def _is_menu(node: Node) -> bool:
    is_link_dense = node.links > 1 and node.link_chars > _MENU_LINK_DENSITY * node.chars
    return is_link_dense and not any(
        _is_prose(descendant)
        or (
            descendant.tag in ("p", "h1")
            and descendant.link_chars < descendant.chars / 2
        )
        for descendant in node.walk()
    )


def _is_prose(node: Node) -> bool:
    return node.tag == TEXT_TAG and node.chars - node.link_chars >= _MIN_PROSE_CHARS


def _is_page_wrapper(node: Node, root: Node) -> bool:
    """Check if an element wraps the headline and most of the page's prose, regardless of class."""
    has_most_text = 2 * (node.chars - node.link_chars) > root.chars - root.link_chars
    if node.tag == "header" or not has_most_text:
        return False
    tags = {descendant.tag for descendant in node.walk()}
    return "main" in tags or {"h1", "p"} <= tags


def _belongs_to_article(header: Node, words: set[str]) -> bool:
    has_article_keyword = not words.isdisjoint(("article", "entry", "post", "story"))
    return has_article_keyword or any(
        ancestor.tag in ("article", "main") for ancestor in header.ancestors()
    )


def _find_main_containers(
    leaves: list[Node], headline: Node | None, constant_leaves: Container[Node]
) -> set[Node]:
    """Return the elements with the most variable prose, scoring similar siblings as one group."""
    if headline and _find_container(headline).tag == "article":
        return {_find_container(headline)}
    containers = [_find_container(leaf) for leaf in leaves]
    group_keys = [
        (
            (container.parent, container.label)
            if container.names or container.tag == "section"
            else container
        )
        for container in containers
    ]
    headline_keys = set()
    if headline:
        headline_idx = leaves.index(headline)
        prose_keys = (
            group_keys[i]
            for i in range(headline_idx + 1, len(leaves))
            if _is_prose(leaves[i])
        )
        headline_keys = {
            *group_keys[headline_idx : headline_idx + 2],
            next(prose_keys, None),
        }

    scores: Counter = Counter()
    for leaf, container, key in zip(leaves, containers, group_keys):
        is_likely_article = key in headline_keys or container.tag in ("article", "main")
        weight = _HEADLINE_WEIGHT if is_likely_article else 1.0
        weight *= (
            _CONSTANT_WEIGHT if leaf in constant_leaves or leaf is headline else 1.0
        )
        scores[key] += weight * (leaf.chars - leaf.link_chars)
    best_key = max(scores, key=scores.get)
    main_containers = {
        container for container, key in zip(containers, group_keys) if key == best_key
    }

    # Subheadings and lead paragraphs may be siblings of the containers rather than descendants.
    parent = next(iter(main_containers)).parent
    if parent and (parent.parent or len(main_containers) > 1) and parent.tag != "tr":
        main_containers |= {
            child for child in parent.children if child.tag in PROSE_TAGS
        }
    return main_containers


def _find_container(leaf: Node) -> Node:
    """Return a leaf's enclosing article, or else the nearest layout element with other blocks."""
    ancestors = list(leaf.ancestors())
    layout_nodes = (
        node
        for node in ancestors
        if node.tag not in PROSE_TAGS or (node.tag == "td" and node is not leaf.parent)
    )
    nearest = next(layout_nodes)
    if (
        nearest is leaf.parent
        and not nearest.names
        and nearest.parent in ancestors[:-1]
    ):
        nearest = next(layout_nodes)
    return next((node for node in ancestors if node.tag == "article"), nearest)


def _get_layout_path(leaf: Node) -> tuple[str, ...]:
    """Return the labels of a leaf's ancestors, excluding plain prose tags."""
    return tuple(
        node.label for node in leaf.ancestors() if node.label not in PROSE_TAGS
    )
