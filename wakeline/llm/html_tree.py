"""A lenient HTML parser that builds a tree of block elements with text lines as leaves.

Parsing is non-recursive and takes linear time on any input. Inline elements are flattened into their enclosing line.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Element categories in the HTML standard.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTAINER_TAGS = {
    "article",
    "aside",
    "center",
    "details",
    "dialog",
    "div",
    "fieldset",
    "footer",
    "form",
    "header",
    "main",
}
CONTAINER_TAGS |= {"menu", "nav", "section", "td"}
LIST_TAGS = {"dl", "ol", "table", "ul"}
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | LIST_TAGS
    | {"address", "blockquote", "caption", "dd", "dt", "figcaption", "figure"}
)
BLOCK_TAGS |= {"hgroup", "legend", "li", "p", "pre", "summary", "th", "tr"}
BREAK_TAGS = {"br", "hr"}
# Void elements, and document structure elements whose tags are optional anyway.
IGNORED_TAGS = {
    "area",
    "base",
    "body",
    "col",
    "embed",
    "head",
    "html",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
}
IGNORED_TAGS |= {"track", "wbr"}
# Elements whose content is neither markup nor page text.
RAW_TEXT_TAGS = {
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
}
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search for them.
IMPLIED_END_TAGS = {
    "a": ({"a"}, {"td", "th"}),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys([*HEADING_TAGS, "p"], (HEADING_TAGS, CONTAINER_TAGS)),
}

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<end>/?) (?P<tag>[a-zA-Z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_OVERLONG_CHAR_REF = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = {
    "aside",
    "button",
    "dialog",
    "footer",
    "form",
    "label",
    "menu",
    "nav",
    "select",
    "svg",
    "template",
}
BOILERPLATE_ROLES = {
    "alert",
    "alertdialog",
    "banner",
    "complementary",
    "contentinfo",
    "dialog",
    "form",
    "menu",
}
BOILERPLATE_ROLES |= {"menubar", "navigation", "search"}
BOILERPLATE_WORDS = {
    *(
        "breadcrumb",
        "breadcrumbs",
        "menu",
        "nav",
        "navbar",
        "navigation",
        "pager",
        "pagination",
        "toolbar",
        "topbar",
    ),
    *("colophon", "copyright", "foot", "footer", "masthead"),
    *(
        "aside",
        "popular",
        "rail",
        "recommended",
        "related",
        "side",
        "sidebar",
        "trending",
    ),
    *("share", "sharing", "social"),
    *(
        "alert",
        "banner",
        "consent",
        "cookie",
        "cookies",
        "disclaimer",
        "gdpr",
        "modal",
        "notice",
        "popup",
    ),
    *(
        "ad",
        "ads",
        "adsbygoogle",
        "advert",
        "advertisement",
        "adverts",
        "promo",
        "sponsor",
        "sponsored",
    ),
    *("login", "newsletter", "signup", "subscribe"),
}
COMMENT_WORDS = {
    "comment",
    "commentlist",
    "comments",
    "discussion",
    "replies",
    "reply",
    "respond",
    "responses",
}
# A header with one of these words in its class or id, such as "entry-header", belongs to the article.
ARTICLE_WORDS = {"article", "entry", "post", "story"}
# Classes such as "has-sidebar" and "tag-social" describe the content instead of identifying a page region.
_MODIFIER_CLASS = re.compile(
    r"(?<![a-zA-Z])(?:has|with|without|no|category|tag)[-_]\S*"
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Generated names such as "x7ad3" can contain short keywords by chance.
_GENERATED_SUFFIX = re.compile(r"\d[a-zA-Z0-9]*")


@dataclass
class Node:
    """A block element, or a text line if ``tag`` is empty. Nodes are stored in document order, body first."""

    tag: str
    parent: int
    end: int = 0
    """The index just past the node's last descendant."""
    kind: str = ""
    """The role declared by the markup: article, main, header, furniture (boilerplate), comments, hidden, or empty."""
    classes: str = ""
    text: str = ""
    link_chars: int = 0
    links: int = 0


def parse_page(markup: str) -> tuple[list[Node], str]:
    """Parse a page and return its nodes and title. A missing title is returned as an empty string."""
    builder, title = _TreeBuilder(), ""
    position = 1 if markup.startswith("\ufeff") else 0
    while match := _MARKUP.search(markup, position):
        builder.add_text(markup[position : match.start()])
        position = match.end()
        tag = (match["tag"] or "").lower()
        if tag in BREAK_TAGS:
            builder.end_line()
        elif not tag or tag in IGNORED_TAGS:
            continue
        elif match["end"]:
            builder.close(tag)
        elif tag not in BLOCK_TAGS and tag != "a" and match["attributes"].endswith("/"):
            continue
        elif tag in RAW_TEXT_TAGS:
            end_match = _RAW_END[tag].search(markup, position)
            if tag == "title" and not title:
                title = " ".join(_decoded(markup[position : end_match.start()]).split())
            position = end_match.end()
        else:
            builder.open(tag, _parse_attributes(match["attributes"]))
    builder.add_text(markup[position:])
    builder.close_from(0)
    return builder.nodes, title


def _decoded(text: str) -> str:
    return html.unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(markup: str) -> dict[str, str]:
    return {name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(markup)}


def _classify_element(tag: str, attributes: dict[str, str], trust_names: bool) -> str:
    role = attributes.get("role", "").lower()
    words = set()
    if attributes:
        style = attributes.get("style", "").lower().replace(" ", "")
        is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
        if is_hidden or "display:none" in style or "visibility:hidden" in style:
            return "hidden"
        if trust_names and (
            names := f"{attributes.get('class', '')} {attributes.get('id', '')}".strip()
        ):
            words = set(
                map(
                    str.lower,
                    _WORD.findall(
                        _GENERATED_SUFFIX.sub("", _MODIFIER_CLASS.sub("", names))
                    ),
                )
            )
    if "main" in (tag, role):
        return "main"
    if words & COMMENT_WORDS:
        return "comments"
    if (
        tag in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES
        or words & BOILERPLATE_WORDS
    ):
        return "furniture"
    if tag == "header" or "header" in words and tag in CONTAINER_TAGS:
        return "" if words & ARTICLE_WORDS else "header"
    return "article" if "article" in (tag, role) else ""


class _OpenElement(NamedTuple):
    tag: str
    block: int
    in_link: bool
    muted: bool


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node("body", parent=-1)]
        self._open = [_OpenElement("body", 0, False, False)]
        self._depths: dict[str, list[int]] = {"body": [0]}
        self._line: list[str] = []
        self._linked: Counter[str] = Counter()

    def add_text(self, text: str) -> None:
        if not text or self._open[-1].muted:
            return
        text = _decoded(text)
        self._line.append(text)
        if self._open[-1].in_link:
            self._linked["chars"] += len(" ".join(text.split()))

    def end_line(self) -> None:
        if not self._line:
            return
        if text := " ".join("".join(self._line).split()):
            link_chars = self._linked["chars"]
            links = max(1, self._linked["links"]) if link_chars else 0
            end = len(self.nodes) + 1
            self.nodes.append(
                Node(
                    "",
                    self._open[-1].block,
                    end,
                    text=text,
                    link_chars=link_chars,
                    links=links,
                )
            )
        self._line.clear()
        self._linked.clear()

    def open(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in BLOCK_TAGS:
            self.close("p")
        if tag in IMPLIED_END_TAGS:
            tags_to_close, scope_tags = IMPLIED_END_TAGS[tag]
            if (depth := self._innermost(tags_to_close)) and depth > self._innermost(
                scope_tags
            ):
                self.close_from(depth)
        parent = self._open[-1]
        # Ignore classes and ids inside code, since syntax highlighters use classes such as "comment".
        kind = _classify_element(
            tag,
            attributes,
            trust_names=not attributes or not self._innermost({"pre", "code"}),
        )
        self._depths.setdefault(tag, []).append(len(self._open))
        if tag in BLOCK_TAGS:
            self._open.append(
                _OpenElement(tag, len(self.nodes), parent.in_link, parent.muted)
            )
            self.nodes.append(
                Node(tag, parent.block, kind=kind, classes=attributes.get("class", ""))
            )
        else:
            is_link = tag == "a" and "href" in attributes
            self._linked["links"] += is_link
            skip_text = parent.muted or kind in ("hidden", "furniture", "comments")
            self._open.append(
                _OpenElement(tag, parent.block, parent.in_link or is_link, skip_text)
            )

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        depth = self._innermost(HEADING_TAGS if tag in HEADING_TAGS else {tag})
        if depth and (
            tag in BLOCK_TAGS
            or tag == "a"
            or self._open[depth].muted
            or self._holds_no_block(depth)
        ):
            self.close_from(depth)

    def close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, block, *_ = self._open[-1]
            if tag == self.nodes[block].tag:
                self.end_line()
                self.nodes[block].end = len(self.nodes)
            self._depths[tag].pop()
            self._open.pop()

    def _holds_no_block(self, depth: int) -> bool:
        """Check that an element contains no open block, which a misnested end tag such as ``</b>`` must not close."""
        return self._open[depth].block == self._open[-1].block

    def _innermost(self, tags: set[str]) -> int:
        """Return the depth of the innermost open element with one of the tags, or zero if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )
