"""Extract the article from the variable slots of a page aligned with its wrapper (site template).

Teasers, ads and reader comments also vary between pages. The article is distinguished by its
amount of prose and by appearing first after the headline.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import takewhile
from typing import NamedTuple

from tracklake.llm.dom import HEADING_TAGS, PROSE_TAGS, Node
from tracklake.llm.furniture import ARTICLE_TAGS, MASTHEAD, repeats_title

# Weights applied to a block's text length when scoring its container as an article candidate.
BOILERPLATE_WEIGHT = 1e-4
HEADLINE_WEIGHT = 0.01
THREAD_WEIGHT = 0.2
DISTANT_BLOCK_WEIGHT = 0.02
ARTICLE_WEIGHT = 3
HEADED_ARTICLE_WEIGHT = 100
# Approximate amount of text (byline and lead) allowed between a headline and the article body.
LEAD_CHARS = 300
SIGNATURE_CHARS = 80

Path = tuple[Node, ...]


class Block(NamedTuple):
    """A text block and its position in the DOM tree."""

    node: Node
    ancestors: Path
    container: Path  # Path to the element this block counts as a paragraph of
    thread: Node | None  # Enclosing thread of user posts, if any

    @property
    def is_template(self) -> bool:
        return self.node.slot.is_template(self.node.text)

    def is_in(self, *tags: str) -> bool:
        return any(node.tag in tags for node in self.ancestors)


class Page:
    """A DOM tree aligned to template slots. ``masses`` holds each container's content score."""

    def __init__(self, tree: Node) -> None:
        self._blocks = list(_iter_blocks((tree,), (tree,), None))
        self._headlines = {
            b.node: b for b in self._blocks if _is_headline(b, tree.title)
        }
        self.masses = self._weigh()

    def article(self, slot_scores: Counter) -> list[str]:
        """Return the headline and the text around the container with the highest slot score."""
        if not self._blocks:
            return []
        main_path = max(
            self.masses,
            key=lambda path: (slot_scores[path[-1].slot], self.masses[path]),
        )
        body = self._within(_find_article_region(main_path), main_path)
        headline = self._headline(body)
        if headline and headline not in body:
            body = self._within(
                [
                    *_find_article_region(main_path),
                    *_iter_adjacent_prose(headline, main_path),
                ],
                main_path,
            )
        body = _remove_template_blocks(
            [block for block in body if block is not headline]
        )
        body_nodes = {block.node for block in body}
        return [
            b.node.text for b in self._blocks if b.node in body_nodes or b is headline
        ]

    def _weigh(self) -> dict[Path, float]:
        scores = Counter()
        gaps = {}
        headline_distance = float("inf")
        for block in self._blocks:
            score = block.node.chars - block.node.linked
            if block.node in self._headlines:
                score, headline_distance = score * HEADLINE_WEIGHT, 0
            elif block.is_template:
                score *= BOILERPLATE_WEIGHT
            gaps[block.container] = min(
                gaps.get(block.container, headline_distance), headline_distance
            )
            scores[block.container] += score * (THREAD_WEIGHT if block.thread else 1)
            headline_distance += score
        headline_ancestors = {
            node for block in self._headlines.values() for node in block.ancestors
        }

        def compute_weight(container: Path) -> float:
            proximity = max(
                1 / (1 + (gaps[container] / LEAD_CHARS) ** 4), DISTANT_BLOCK_WEIGHT
            )
            article_nodes = [
                n for n in container if n.tag in ARTICLE_TAGS and not n.slot.repeats
            ]
            if article_nodes and not (
                headline_ancestors and headline_ancestors.isdisjoint(article_nodes)
            ):
                return proximity * HEADED_ARTICLE_WEIGHT
            return proximity * (ARTICLE_WEIGHT if article_nodes else 1)

        return {
            container: score * compute_weight(container)
            for container, score in scores.items()
        }

    def _within(self, region: list[Node], main_path: Path) -> list[Block]:
        """Return the region's blocks, excluding link lists and any threads after the main text."""
        if not self.masses[main_path]:
            return []
        content_nodes = {
            node for subtree in region for node in _iter_content_blocks(subtree)
        }
        last_index = max(
            index
            for index, block in enumerate(self._blocks)
            if block.container == main_path
        )
        threads = {block.thread for block in self._blocks[last_index:]}.difference(
            main_path
        )
        return [
            b
            for b in self._blocks
            if b.node in content_nodes and threads.isdisjoint(b.ancestors)
        ]

    def _headline(self, body: list[Block]) -> Block | None:
        """Find a headline in the body, else the last one before it, else a heading just above."""
        if not body:
            return None
        body_headlines = [b for b in body if b.node in self._headlines] or [
            b for b in body if b.is_in("h1")
        ]
        if body_headlines:
            return body_headlines[0]
        preceding_blocks = takewhile(lambda block: block is not body[0], self._blocks)
        variable_blocks = [block for block in preceding_blocks if not block.is_template]
        candidates = [
            block for block in variable_blocks if block.node in self._headlines
        ]
        candidates = candidates or [
            block
            for block in variable_blocks[-1:]
            if block.is_in(*HEADING_TAGS - {"h1"})
        ]
        return candidates[-1] if candidates else None


def _iter_blocks(path: Path, container: Path, thread: Node | None) -> Iterator[Block]:
    """Yield the blocks under the last node of ``path`` in document order."""
    for run in path[-1].runs:
        are_paragraphs = (
            run[0].tag in PROSE_TAGS or len(run) > 1 and all(map(_is_flat, run))
        )
        for child in run:
            if child.text:
                yield Block(child, path, container, thread)
                continue
            child_path = (*path, child)
            child_thread = thread or (path[-1] if _is_post(child) else None)
            blocks = _iter_blocks(
                child_path, container if are_paragraphs else child_path, child_thread
            )
            if _is_data_table(child):
                blocks = (cell._replace(container=container) for cell in blocks)
            yield from blocks


def _is_single_block(node: Node) -> bool:
    while len(node.children) == 1:
        node = node.children[0]
    return not node.children


def _is_flat(node: Node) -> bool:
    return _is_single_block(node) or all(child.text for child in node.children)


def _is_data_table(node: Node) -> bool:
    """Return whether a node is a data table rather than a layout table."""
    if node.tag != "table":
        return False
    rows = [row for row in node.walk() if row.tag == "tr"]
    cells = (cell for row in rows for cell in row.children)
    is_grid = len(rows) > 1 and all(len(row.children) > 1 for row in rows)
    return is_grid and all(map(_is_single_block, cells))


def _is_post(node: Node) -> bool:
    """Return whether a node is a repeated element that starts or ends with a short signature."""
    if (
        node.tag not in ("div", "article", "li")
        or not node.slot.repeats
        or len(node.runs) < 2
    ):
        return False
    signature_tags = (
        ("div", "header") if node.tag == "li" else ("div", "header", "#text")
    )
    first_and_last = node.children[0], node.children[-1]
    return first_and_last[0].tag not in HEADING_TAGS and any(
        child.chars <= SIGNATURE_CHARS
        and (child.tag in signature_tags or child.tag == "p" and child.names)
        for child in first_and_last
    )


def _is_headline(block: Block, title: str) -> bool:
    """Return whether a block is non-template text that repeats the page title or is in an h1.

    An h1 in the site header or next to a menu only qualifies if other pages show that it varies.
    """
    node, path = block.node, block.ancestors
    depth = next(
        (depth for depth, ancestor in enumerate(path) if ancestor.tag == "h1"), 0
    )
    if not depth:
        is_title = repeats_title(node, title) and (
            not node.linked or block.is_in(*HEADING_TAGS)
        )
        return is_title and not block.is_template
    parent, h1 = path[depth - 1 : depth + 1]
    is_beside_menu = 2 * (parent.linked - h1.linked) > parent.chars - h1.chars
    is_site_name = is_beside_menu or MASTHEAD in parent.names
    is_title_prefix = repeats_title(node, title) and title.startswith(node.text)
    return (
        node.slot.pages > 1 or is_title_prefix or not is_site_name
    ) and not block.is_template


def _find_article_region(main_path: Path) -> list[Node]:
    """Return the enclosing article element, or else the container and its similar siblings."""
    for node in reversed(main_path):
        if node.tag == "article":
            return [node]
    node = main_path[-1]
    if len(main_path) == 1 or not (node.names or node.tag == "section"):
        return [node]
    siblings = main_path[-2].children
    if sum(sibling.label == node.label for sibling in siblings) == 1:
        return [node]
    return [
        sibling
        for sibling in siblings
        if sibling.label == node.label or _is_prose(sibling)
    ]


def _iter_adjacent_prose(headline: Block, main_path: Path) -> Iterator[Node]:
    """Yield the lead between the headline and the body, and any prose continuing the body."""
    headline_nodes = {*headline.ancestors, headline.node}
    common_depth = max(
        depth for depth, node in enumerate(main_path) if node in headline_nodes
    )
    for parent, child in zip(main_path[common_depth:], main_path[common_depth + 1 :]):
        index = parent.children.index(child)
        for node in takewhile(
            lambda node: node not in headline_nodes, reversed(parent.children[:index])
        ):
            is_lead = node.tag in ("div", "#text") and _is_single_block(node)
            if (is_lead or _is_prose(node)) and not _is_link_list(node):
                yield node
        if parent is not main_path[0]:
            following = list(takewhile(_is_prose, parent.children[index + 1 :]))
            while following and following[-1].tag in HEADING_TAGS:
                following.pop()
            yield from following


def _is_prose(node: Node) -> bool:
    return (node.tag in PROSE_TAGS or _is_data_table(node)) and not _is_link_list(node)


def _is_link_list(node: Node) -> bool:
    is_list = len(node.children) > 1 or node.tag in ("div", "ul", "ol")
    return is_list and 3 * node.linked > 2 * node.chars


def _iter_content_blocks(node: Node) -> Iterator[Node]:
    """Yield the text blocks under a node, skipping link lists and the masthead."""
    if node.text:
        yield node
    elif MASTHEAD not in node.names:
        for child in node.children:
            if not _is_link_list(child):
                yield from _iter_content_blocks(child)


def _remove_template_blocks(body: list[Block]) -> list[Block]:
    """Remove template blocks, unless nothing would remain or the page is a near duplicate.

    Near duplicates share most of their paragraphs, so shared text does not indicate a template.
    """
    variable_blocks = [block for block in body if not block.is_template]
    shared_chars = sum(
        b.node.chars for b in body if b.node.slot.is_run and b.is_template
    )
    is_near_duplicate = 2 * shared_chars > sum(block.node.chars for block in body)
    return body if is_near_duplicate or not variable_blocks else variable_blocks
