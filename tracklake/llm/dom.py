"""A lenient HTML parser that builds a tree of block elements with text blocks as leaves."""

import re
from collections.abc import Iterator
from html import unescape
from itertools import groupby

# HTML tag categories. Unlisted tags are treated as inline and flattened to their text.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote address ul ol li dl dt dd figure figcaption caption details summary".split()
)
BOILERPLATE_TAGS = frozenset("nav aside header footer form menu dialog".split())
BLOCK_TAGS = (
    PROSE_TAGS
    | BOILERPLATE_TAGS
    | frozenset(
        "div main article section center hgroup fieldset table thead tbody tfoot tr td th".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = """script style title textarea noscript template iframe svg object video audio canvas
    select button""".split()
# Class, id or role tokens that mark an element as boilerplate, even if its text varies by page.
BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies disqus footer gdpr
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related
    replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar
    topbar trending widget""".split()
)
# Modifier classes, such as "has-sidebar", describe an element's state or topic, not its purpose.
CLASS_MODIFIER_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|is|no|with|without|tag|category)[-_]\S+|comments[-_](?:open|closed))"
    r"|--\S+|[-_](?:has|no|with|without)[-_]\S+"
)
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
# Nesting is capped, as in browsers. Deeper elements are flattened and their text is preserved.
MAX_DEPTH = 100

MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![\w-])[^>]*>?", re.IGNORECASE) for tag in SKIPPED_TAGS
}
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Node:
    """An HTML element or a text block (tag ``#text``). Alignment compares nodes by ``label``."""

    title = ""  # Page title, set only on the root node

    def __init__(
        self, tag: str, names: tuple[str, ...] = (), text: str = "", link_chars: int = 0
    ):
        self.tag = tag
        self.names = names
        self.label = (tag, names)
        self.text = text
        self.chars = len(text)
        self.linked = link_chars
        self.children: list[Node] = []
        self.runs: list[list[Node]] = []
        self.shape: tuple = (self.label, ())
        self.slot = None

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += node.children[::-1]

    def close(self) -> None:
        """Sum the children's character counts and group adjacent same-shape children into runs."""
        self.chars = sum(child.chars for child in self.children)
        self.linked = sum(child.linked for child in self.children)
        self.children = [child for child in self.children if child.chars]
        self.runs = [
            list(run) for _, run in groupby(self.children, lambda child: child.shape)
        ]
        self.shape = (self.label, tuple(run[0].shape for run in self.runs))


def parse(html: str) -> Node:
    """Parse HTML into a tree of visible blocks, decoding entities and collapsing whitespace."""
    builder = _TreeBuilder()
    position = 0
    unclosed_tags = set()
    title = ""
    while markup := MARKUP_PATTERN.search(html, position):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        if not markup[2]:
            continue
        tag = markup[2].lower()
        if markup[1]:
            builder.end(tag)
        elif tag not in SKIPPED_TAG_END_PATTERNS:
            builder.start(tag, markup[3])
        elif not markup[3].endswith("/") and tag not in unclosed_tags:
            if end_match := SKIPPED_TAG_END_PATTERNS[tag].search(html, position):
                if tag == "title" and not title:
                    title = " ".join(
                        unescape(html[position : end_match.start()]).split()
                    )
                position = end_match.end()
            elif tag in ("script", "style"):
                position = len(html)
            else:
                unclosed_tags.add(tag)
    builder.add_text(html[position:])
    return builder.finish(title)


class _TreeBuilder:
    def __init__(self) -> None:
        self._open = [Node("body")]
        self._parts: list[str] = []
        self._linked = 0
        self._in_link = self._after_break = False
        self._too_deep = 0
        self._hidden_inline: list[str] = []

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._hidden_inline:
            self._parts.append(text := unescape(raw_text))
            self._linked += len(text) * self._in_link
            self._after_break &= text.isspace()

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS or _custom_tag_boilerplate_names(tag):
            self._end_block()
            if self._open[-1].tag == "p" or {tag, self._open[-1].tag} <= HEADING_TAGS:
                self._close_to(len(self._open) - 1)
            if tag in IMPLIED_END_TAGS:
                self._close_nearest(*IMPLIED_END_TAGS[tag])
            if len(self._open) >= MAX_DEPTH:
                self._too_deep += tag != "p"
                return
            node = Node(
                tag,
                _custom_tag_boilerplate_names(tag) + _extract_name_tokens(attributes),
            )
            self._open[-1].children.append(node)
            self._open.append(node)
        elif tag == "hr" or tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag in self._hidden_inline or _is_hidden_inline(tag, attributes):
            self._hidden_inline.append(tag)
        elif tag == "a":
            self._in_link = True

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS or _custom_tag_boilerplate_names(tag):
            self._end_block()
            if self._too_deep:
                self._too_deep -= tag != "p"
            else:
                self._close_nearest(
                    HEADING_TAGS if tag in HEADING_TAGS else {tag}, set()
                )
        elif tag in self._hidden_inline:
            self._hidden_inline.remove(tag)
        elif tag == "a":
            self._in_link = False

    def finish(self, title: str) -> Node:
        root = self._open[0]
        root.title = title
        self._end_block()
        self._close_to(0)
        return root

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            link_chars = min(self._linked, len(text))
            names = ("links",) if 2 * link_chars > len(text) else ()
            self._open[-1].children.append(Node("#text", names, text, link_chars))
            self._in_link = False
        self._parts, self._linked, self._after_break, self._hidden_inline = (
            [],
            0,
            False,
            [],
        )

    def _close_nearest(self, tags: set[str], boundary_tags: set[str]) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if (tag := self._open[depth].tag) in tags:
                self._close_to(depth)
            if tag in tags or tag in boundary_tags:
                return

    def _close_to(self, depth: int) -> None:
        while len(self._open) > depth:
            self._open.pop().close()


def _custom_tag_boilerplate_names(tag: str) -> tuple[str, ...]:
    """Return the boilerplate tokens in a custom element's tag, such as ``cookie-banner``."""
    return (
        tuple(token for token in tag.split("-") if token in BOILERPLATE_NAMES)
        if "-" in tag
        else ()
    )


def _is_hidden_inline(tag: str, attributes: str) -> bool:
    may_be_hidden = "hidden" in attributes or "none" in attributes
    return (
        may_be_hidden
        and tag not in VOID_TAGS | {"html", "body"}
        and "#hidden" in _extract_name_tokens(attributes)
    )


def _extract_name_tokens(attributes: str) -> tuple[str, ...]:
    """Tokenize an element's class, id and role, dropping digits because they vary by page."""
    if not attributes:
        return ()
    values = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    name_text = CLASS_MODIFIER_PATTERN.sub(
        "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    is_hidden = "hidden" in values or HIDDEN_STYLE_PATTERN.search(
        values.get("style", "")
    )
    return (
        *map(str.lower, NAME_PART_PATTERN.findall(name_text)),
        *(["#hidden"] if is_hidden else []),
    )
