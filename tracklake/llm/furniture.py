"""Remove boilerplate from a page based on its tags, classes and ids."""

from tracklake.llm.dom import BOILERPLATE_TAGS, BOILERPLATE_NAMES, HEADING_TAGS, Node

ARTICLE_TAGS = ("article", "main")
# Class or id tokens that distinguish an article header from the site header.
ARTICLE_NAMES = frozenset("article entry post story".split())
# Marks the h1 retained from a site header, since other pages may show it to be a headline.
MASTHEAD = "#masthead"
MIN_ARTICLE_CHARS = 200


def remove_boilerplate(tree: Node) -> Node:
    """Remove boilerplate elements in place, keeping those that appear to contain the article."""
    page_chars = tree.chars
    headlines = _find_headline_candidates(tree)
    min_chars = MIN_ARTICLE_CHARS + sum(headline.chars for headline in headlines)

    def contains_article(node: Node) -> bool:
        subtree = set(node.walk())
        tags = {element.tag for element in subtree}
        has_most_text = 2 * node.chars > page_chars
        if "main" in tags or {"h1", "article"} <= tags:
            return True
        if has_most_text and (
            "h1" in tags or node.tag == "form" and "p" in tags and headlines <= subtree
        ):
            return True
        return (
            bool(headlines)
            and headlines <= subtree
            and node.chars - node.linked >= min_chars
        )

    def filter_node(node: Node, in_article: bool) -> Node | None:
        if "#hidden" in node.names:
            return None
        if _is_header(node):
            keep = (
                in_article
                or not ARTICLE_NAMES.isdisjoint(node.names)
                or contains_article(node)
            )
            return node if keep else _extract_masthead(node)
        if node.tag in BOILERPLATE_TAGS and node.tag != "form":
            return None
        is_boilerplate = node.tag == "form" or not BOILERPLATE_NAMES.isdisjoint(
            node.names
        )
        return None if is_boilerplate and not contains_article(node) else node

    def prune(node: Node, in_article: bool) -> bool:
        in_article = in_article or node.tag in ARTICLE_TAGS
        retained = [
            result
            for child in node.children
            if (result := filter_node(child, in_article))
        ]
        changed = [prune(child, in_article) for child in retained if child.children]
        if changed := any(changed) or retained != node.children:
            node.children = retained
            node.close()
        return changed

    prune(tree, False)
    return tree


def repeats_title(block: Node, title: str) -> bool:
    """Check if a block matches over a third of the title, which often includes the site name."""
    return 3 * len(block.text) > len(title) and block.text in title


def _find_headline_candidates(tree: Node) -> set[Node]:
    """Return headings that repeat the title, falling back to h1 elements. Skip site headers."""
    headings, stack = [], [tree]
    while stack:
        if (node := stack.pop()).tag in HEADING_TAGS:
            headings.append(node)
        elif node.children and not (
            _is_header(node) and ARTICLE_NAMES.isdisjoint(node.names)
        ):
            stack += node.children
    title_matches = {
        node for node in headings if repeats_title(node.children[0], tree.title)
    }
    return title_matches or {node for node in headings if node.tag == "h1"}


def _is_header(node: Node) -> bool:
    return node.tag == "header" or "header" in node.names


def _extract_masthead(header: Node) -> Node:
    masthead = Node("div", (MASTHEAD,))
    masthead.children = [node for node in header.walk() if node.tag == "h1"][-1:]
    masthead.close()
    return masthead
