"""Main content extraction for web pages, using composite text density (Sun, Song and Liao, 2011).

A node's density is its characters per tag, penalized by its share of link text. The article is the subtree whose
children have the highest total density. The minimum density on the path from the body to that subtree is the threshold
for including any other part of the page.

Density alone can't distinguish a long user comment from a short article. Text that is marked up as boilerplate or
structured as a comment thread is therefore weighted like link text and never returned. Content marked up as an article
gets a higher score. So does a *story*, an element that starts with a headline followed by prose, which identifies the
article on pages without semantic markup.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate, pairwise, takewhile

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.columns import ColumnOrName
from wakeline.llm.html_tree import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    Node,
    parse_page,
)

# Density sum multiplier for nodes inside a declared article, main element or story, or adjacent to a headline.
DECLARED_ARTICLE_WEIGHT = 4
# Maximum number and length of bylines, such as author and date, between a headline and the article.
MAX_BYLINES = 2
BYLINE_CHARS = 60
# Share of the densest subtree's density sum that a structurally different subtree needs to be part of the article.
MIN_CONTINUATION_SHARE = 0.5
# A lower-level heading counts as a headline if it covers at least this share of the page title.
MIN_TITLE_SHARE = 0.4
# A list with at least this many links is a menu, which ends a story. An ad between two paragraphs has fewer.
MENU_LINKS = 3
# Lower bound on a page's link share, because the formula's logarithm degenerates on pages without links.
MIN_LINK_SHARE = 0.1


def extract_main_text(markup: ColumnOrName) -> Column:
    """Extract article text, one block per line in document order, with entities decoded and whitespace collapsed.

    A line break ends a block. The whole page is parsed, however long or malformed. Null, empty and boilerplate-only
    pages return an empty string. Ties between equally dense subtrees go to the first. No shuffle is required.
    """

    @F.arrow_udf("string")
    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(page.as_py() or "").encode() for page in pages),
            pa.string(),
        )

    return extract_batch(F.make_valid_utf8(markup))


def extract_page_text(markup: str) -> str:
    """Extract the article text of a single page. See ``extract_main_text``."""
    page = _Page(*parse_page(markup))
    return "\n".join(page.lines(page.article_parts()))


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_share: float
) -> float:
    if chars == link_chars:
        return 0.0
    tags = max(tags, 1)
    base = math.log(
        chars / (chars - link_chars) * link_chars + page_link_share * chars + math.e
    )
    return (
        chars
        / tags
        * math.log(1 + chars / max(link_chars, 1) * tags / max(links, 1), base)
    )


def _get_template_signature(node: Node) -> tuple[int, str, str]:
    """Return a key shared by siblings rendered from the same template."""
    return node.parent, node.tag, node.classes


class _Page:
    """A page's nodes and their metrics. Node ``i`` has descendants from ``i + 1`` up to its ``end`` (exclusive)."""

    def __init__(self, nodes: list[Node], title: str):
        self.nodes = nodes
        self.chars = self._totals([len(node.text) for node in nodes])
        self.lines_before = [0, *accumulate(bool(node.text) for node in nodes)]
        self.line_places = [idx for idx, node in enumerate(nodes) if node.text]
        self.titled = self._titled_heading(title.casefold())
        self.is_headline = [
            node.tag == "h1" or idx == self.titled for idx, node in enumerate(nodes)
        ]
        self.headlines = self._totals(self.is_headline)
        self.posts = self._posts()
        self.excluded, self.declared = self._read_declarations()
        flagged_nodes = [
            (node, self.excluded[idx] and bool(node.text))
            for idx, node in enumerate(nodes)
        ]
        self.link_chars = self._totals(
            [
                len(node.text) if excluded else node.link_chars
                for node, excluded in flagged_nodes
            ]
        )
        self.excluded_chars = self._totals(
            [len(node.text) * excluded for node, excluded in flagged_nodes]
        )
        self.links = links = self._totals(
            [max(node.links, excluded) for node, excluded in flagged_nodes]
        )
        self.prose = self._totals(
            [not excluded and self._is_prose(node) for node, excluded in flagged_nodes]
        )
        self.paragraphs = Counter(
            nodes[nodes[line].parent].parent
            for line in self.line_places
            if self.prose[line]
        )
        elements = self._totals([bool(node.tag) for node in nodes])
        tags = [
            num_elements - bool(node.tag) + num_links
            for node, num_elements, num_links in zip(nodes, elements, links)
        ]
        link_share = max(MIN_LINK_SHARE, self.link_chars[0] / max(1, self.chars[0]))
        self.density = [
            composite_density(*counts, link_share)
            for counts in zip(self.chars, tags, self.link_chars, links)
        ]
        self.density_sum = [0.0] * len(nodes)
        for node, density in zip(nodes[1:], self.density[1:]):
            self.density_sum[node.parent] += density
        self.dense_lines = [line for line in self.line_places if self.density[line]]
        self.makes = Counter(map(_get_template_signature, nodes))

    def article_parts(self) -> list[int]:
        """Return the root indices of the subtrees that make up the article."""
        nodes = self.nodes
        headlines = self._usable_headlines()
        stories = {headline: self._story(headline) for headline in headlines}
        scores = self._merits(stories)
        densest = list(range(len(nodes)))
        for idx in reversed(range(1, len(nodes))):
            parent = nodes[idx].parent
            densest[parent] = max(
                densest[parent],
                densest[idx],
                key=lambda candidate: (scores[candidate], -candidate),
            )
        path = [densest[0]]
        while path[-1]:
            path.append(nodes[path[-1]].parent)
        min_density = min(self.density[idx] for idx in path)
        min_score = MIN_CONTINUATION_SHARE * scores[path[0]]
        article_root = next(
            (idx for idx in path if nodes[idx].kind == "article"), path[0]
        )
        path, is_declared = (
            path[path.index(article_root) :],
            nodes[article_root].kind == "article",
        )

        story_roots = set(stories.values())
        scope = next(
            (idx for idx in path if idx in story_roots or nodes[idx].kind == "main"), 0
        )
        preceding_headlines = [
            headline for headline in headlines if scope < headline < article_root
        ][-1:]
        parts = [self._head(headline, article_root) for headline in preceding_headlines]
        if scope in story_roots and not is_declared:
            parts += self._rest_of_story(path[: path.index(scope) + 1])
        # A declared article may extend beyond its story, but only into other declared article elements.
        idx = 0 if is_declared else scope
        end = nodes[idx].end
        while idx < end:
            if self.density[idx] < min_density or self.excluded[idx]:
                idx = nodes[idx].end
                continue
            if self._continues(idx, article_root):
                parts.append(idx)
            elif (
                scores[densest[idx]] >= min_score and self.paragraphs[densest[idx]] > 1
            ):
                if (
                    is_declared
                    and nodes[idx].kind == "article"
                    and not idx < article_root < nodes[idx].end
                ):
                    parts.append(idx)
                elif scope <= idx < nodes[scope].end:
                    parts.append(densest[idx])
            idx += 1
        return [
            article_root,
            *[
                part
                for part in parts
                if not (
                    is_declared and self._is_other_story(part, article_root, headlines)
                )
            ],
        ]

    def lines(self, parts: list[int]) -> Iterator[str]:
        """Yield each text line in the subtrees once, skipping boilerplate and link lists."""
        idx = 0
        for part in sorted(parts):
            idx = max(idx, part)
            while idx < self.nodes[part].end:
                node = self.nodes[idx]
                if (
                    self.excluded[idx]
                    or self._is_link_list(idx)
                    and (idx != part or not self.density[idx])
                ):
                    idx = node.end
                    continue
                if node.text:
                    yield node.text
                idx += 1

    def _totals(self, values: list[int]) -> list[int]:
        """Sum the values over each node's subtree."""
        prefix_sums = [0, *accumulate(values)]
        return [
            prefix_sums[node.end] - prefix_sums[idx]
            for idx, node in enumerate(self.nodes)
        ]

    def _read_declarations(self) -> tuple[list[bool], list[bool]]:
        """Return two masks: nodes inside boilerplate, and nodes inside a declared article or main element.

        Some pages wrap everything in a form, or name a wrapper after the sidebar it contains. An element is therefore
        not boilerplate if it contains the main element, the headline and much of the text, or nearly the whole page.
        """
        nodes = self.nodes
        headline_counts = self.headlines
        main_counts = self._totals([node.kind == "main" for node in nodes])
        paragraph_counts = self._totals([node.tag == "p" for node in nodes])
        excluded = [False] * len(nodes)
        declared = [False] * len(nodes)
        for idx, node in enumerate(nodes[1:], 1):
            declared[idx] = declared[node.parent] or node.kind in ("article", "main")
            if node.kind in ("furniture", "comments") and node.tag not in (
                "aside",
                "footer",
                "nav",
            ):
                text_share = self.chars[idx] / max(1, self.chars[0])
                has_headline = (
                    headline_counts[idx]
                    and paragraph_counts[idx]
                    and (text_share > 0.5 or node.tag == "article")
                )
                is_whole_page = (
                    text_share > 0.9
                    and paragraph_counts[idx] > 1
                    and node.kind == "furniture"
                )
                is_boilerplate = not (
                    main_counts[idx]
                    or has_headline
                    or is_whole_page
                    and headline_counts[0] == headline_counts[idx]
                )
            elif node.kind == "header":
                is_boilerplate = not declared[idx]
            else:
                is_boilerplate = (
                    node.kind in ("furniture", "comments", "hidden")
                    or idx in self.posts
                )
            excluded[idx] = excluded[node.parent] or is_boilerplate
        return excluded, declared

    def _lines_of(self, idx: int) -> range:
        """Return the positions of a subtree's lines in ``line_places``."""
        return range(self.lines_before[idx], self.lines_before[self.nodes[idx].end])

    def _line(self, line_number: int) -> Node:
        return self.nodes[self.line_places[line_number]]

    def _children(self, idx: int) -> Iterator[int]:
        child = idx + 1
        while child < self.nodes[idx].end:
            yield child
            child = self.nodes[child].end

    def _is_prose(self, line: Node) -> bool:
        return (
            len(line.text) - line.link_chars > BYLINE_CHARS
            and self.nodes[line.parent].tag not in HEADING_TAGS
        )

    def _titled_heading(self, title: str) -> int | None:
        """Find the longest heading contained in the title. Ties go to the highest-ranking heading, then the first."""
        candidates = [
            (-len(line.text), tag, line.parent)
            for line in map(self.nodes.__getitem__, self.line_places)
            if (tag := self.nodes[line.parent].tag) in ("h1", "h2", "h3")
            and len(line.text) >= MIN_TITLE_SHARE * len(title)
            and " " in line.text
            and line.text.casefold() in title
        ]
        return min(candidates)[-1] if candidates else None

    def _usable_headlines(self) -> list[int]:
        """Return headlines outside boilerplate, skipping link-only ones as site logos unless they match the title."""
        indices = (
            idx for idx, is_headline in enumerate(self.is_headline) if is_headline
        )
        return [
            idx
            for idx in indices
            if self.density[idx] or idx == self.titled and not self.excluded[idx]
        ]

    def _posts(self) -> set[int]:
        """Find the posts in comment threads, and the heading above each thread.

        Posts are sibling containers that share a template and appear after the article text starts. Each has a byline
        above its text, or ends with the same link as the others, such as a reply link.
        """
        nodes = self.nodes
        sibling_groups = defaultdict(list)
        headline = self.titled or next(
            (idx for idx, node in enumerate(nodes) if node.tag == "h1"), len(nodes)
        )
        search_range = range(headline, len(nodes))
        text_start = next(
            (
                idx
                for idx in search_range
                if nodes[idx].tag == "p" or self._is_prose(nodes[idx])
            ),
            len(nodes),
        )
        for idx, node in enumerate(nodes):
            if node.tag in CONTAINER_TAGS or node.tag == "li" and node.classes:
                sibling_groups[_get_template_signature(node)].append(idx)

        def has_byline(idx: int) -> bool:
            first, second = map(self._line, self._lines_of(idx)[:2])
            byline = nodes[first.parent]
            body = nodes[second.parent]
            has_distinct_markup = first.links or (byline.tag, byline.classes) != (
                body.tag,
                body.classes,
            )
            return (
                bool(has_distinct_markup)
                and len(first.text) <= BYLINE_CHARS
                and byline.tag not in HEADING_TAGS
            )

        def is_thread(siblings: list[int]) -> bool:
            if (
                len(siblings) < 2
                or siblings[0] < text_start
                or nodes[siblings[0]].tag == "td"
            ):
                return False
            if any(
                self.headlines[idx] or len(self._lines_of(idx)) < 2 for idx in siblings
            ):
                return False
            last_lines = [self._line(self._lines_of(idx)[-1]) for idx in siblings]
            return all(map(has_byline, siblings)) or all(
                line.links and line.text == last_lines[0].text for line in last_lines
            )

        posts = set()
        for siblings in filter(is_thread, sibling_groups.values()):
            preceding = self._line(self.lines_before[siblings[0]] - 1).parent
            posts.update(
                siblings,
                (
                    [preceding]
                    if nodes[preceding].tag in HEADING_TAGS
                    and text_start < preceding < siblings[0]
                    else []
                ),
            )
        return posts

    def _story(self, headline: int) -> int | None:
        """Find the smallest element that starts with the headline and contains prose, unless it is the whole page.

        The story extends beyond a standfirst (lead paragraph), and beyond the first of several sections.
        """
        idx = self.nodes[headline].parent
        while (
            self.chars[idx] < self.chars[0]
            and self.lines_before[headline] - self.lines_before[idx] <= MAX_BYLINES
        ):
            if (
                self.prose[idx]
                and not self._is_standfirst(idx)
                and not self._is_section(idx)
            ):
                return idx
            idx = self.nodes[idx].parent
        return None

    def _is_standfirst(self, idx: int) -> bool:
        """Check whether an element has a single paragraph, closely followed by another with no heading in between."""
        nodes = self.nodes
        start = bisect_left(self.dense_lines, self.nodes[idx].end)
        next_lines = self.dense_lines[start : start + MAX_BYLINES + 1]
        lines_before_heading = takewhile(
            lambda line: nodes[nodes[line].parent].tag not in HEADING_TAGS, next_lines
        )
        return self.prose[idx] == 1 and any(
            self.prose[line] for line in lines_before_heading
        )

    def _is_section(self, idx: int) -> bool:
        node = self.nodes[idx]
        return self.makes[_get_template_signature(node)] > 1 and (
            bool(node.classes) or node.tag == "section"
        )

    def _rest_of_story(self, path: list[int]) -> Iterator[int]:
        """Yield siblings along the path from the densest subtree to its story, stopping at the next menu or thread."""
        boundary_counts = self._totals(
            [idx in self.posts or self._is_menu(idx) for idx in range(len(self.nodes))]
        )
        for current, parent in pairwise(path):
            for child in self._children(parent):
                if boundary_counts[child] and child > current:
                    return
                if (
                    not boundary_counts[child]
                    and child != current
                    and self.density[child]
                    and not self._is_link_list(child)
                ):
                    yield child

    def _merits(self, stories: dict[int, int | None]) -> list[float]:
        """Score article candidates by weighted density sum. Other nodes, such as a paragraph or list, score zero."""
        nodes = self.nodes
        story_roots = set(stories.values())
        standalone_headlines = [
            headline for headline, story in stories.items() if story is None
        ]
        headline_parents = {nodes[idx].parent for idx in standalone_headlines}
        lines_after_headline = {
            self._lines_of(idx).stop + offset
            for idx in standalone_headlines
            for offset in range(MAX_BYLINES + 1)
        }
        in_story = [False] * len(nodes)
        for idx, node in enumerate(nodes[1:], 1):
            in_story[idx] = idx in story_roots or in_story[node.parent]

        def score_node(idx: int) -> float:
            is_boosted = (
                self.declared[idx]
                or in_story[idx]
                or idx in headline_parents
                or self.lines_before[idx] in lines_after_headline
            )
            return self.density_sum[idx] * (
                DECLARED_ARTICLE_WEIGHT if is_boosted else 1
            )

        return [
            score_node(idx) if node.tag in CONTAINER_TAGS or not idx else 0.0
            for idx, node in enumerate(nodes)
        ]

    def _continues(self, idx: int, article_root: int) -> bool:
        """Check whether a node is a sibling of the article root with the same template, such as the next section."""
        node = self.nodes[idx]
        root_node = self.nodes[article_root]
        return _get_template_signature(node) == _get_template_signature(root_node) and (
            self._is_section(article_root) or node.kind == root_node.kind == "article"
        )

    def _is_other_story(
        self, part: int, article_root: int, headlines: list[int]
    ) -> bool:
        """Check whether a subtree falls under a different headline, or starts with a link-only line like a teaser."""
        if bisect_left(headlines, self.nodes[part].end) != bisect_left(
            headlines, self.nodes[article_root].end
        ):
            return True
        leading_lines = map(self._line, self._lines_of(part)[:1])
        return not self.headlines[part] and any(
            line.link_chars == len(line.text) for line in leading_lines
        )

    def _head(self, headline: int, article_root: int) -> int:
        """Return the headline, or its parent if that holds a lead paragraph directly above the article root."""
        parent = self.nodes[headline].parent
        is_adjacent = self._lines_of(parent).stop == self.lines_before[article_root]
        return parent if is_adjacent and self._is_standfirst(parent) else headline

    def _is_menu(self, idx: int) -> bool:
        return self.links[idx] >= MENU_LINKS and self._is_link_list(idx)

    def _is_link_list(self, idx: int) -> bool:
        tag = self.nodes[idx].tag
        excluded_chars = self.excluded_chars[idx]
        mostly_links = self.link_chars[idx] - excluded_chars > 0.7 * (
            self.chars[idx] - excluded_chars
        )
        return mostly_links and (tag in CONTAINER_TAGS or tag in LIST_TAGS or not idx)
