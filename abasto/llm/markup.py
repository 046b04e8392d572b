"""Parse an HTML page into text blocks, each with its tag path."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block elements, split into those that structure text and those used for page layout.
TEXT_TAGS = HEADING_TAGS | frozenset(
    "p blockquote pre ul ol li dl dt dd table caption thead tbody tfoot tr td th figure figcaption "
    "section hgroup details summary".split()
)
_LAYOUT_TAGS = frozenset(
    "html body main article div center address header footer nav aside form fieldset menu "
    "dialog".split()
)
_BLOCK_TAGS = TEXT_TAGS | _LAYOUT_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is not rendered as page text.
_NON_CONTENT_TAGS = frozenset(
    "title script style noscript template iframe object svg canvas audio video select textarea "
    "button".split()
)
# Open blocks that a start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("nav aside footer header menu dialog form".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply search share sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
# Class names that describe an element's topic or state rather than its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|tag|has|no)[-_]\S*|(?<![a-z])with[-_]\S*"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class TagPath:
    """The chain of block elements from the root to a text block.

    Elements are distinguished by tag, class and id, and by whether they contain an ``h1``.
    """

    parent: "TagPath | None" = None
    tag: str = "html"
    in_article: bool = False


@dataclass(eq=False, slots=True)
class TextBlock:
    """A contiguous run of text, and the number of its characters that are inside links."""

    path: TagPath
    text: str
    link_chars: int


def parse_page(html: str) -> tuple[list[TagPath], list[TextBlock]]:
    """Return a page's tag paths, parents first, and its text blocks in document order.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    Hidden text and boilerplate, such as menus, ads and comments, are dropped.
    """
    parser = _PageParser()
    html = html.removeprefix("\N{BYTE ORDER MARK}")
    parser.feed(_OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()

    root, *nodes = parser.boxes
    for node in reversed(nodes):
        node.parent.chars += node.chars
        node.parent.holds_main |= node.holds_main
        node.parent.holds_title |= node.holds_title
    paths, paths_by_key = {root: TagPath()}, {}
    for node in nodes:
        if node.parent in paths and not node.is_frame(root.chars):
            parent_path = paths[node.parent]
            key = parent_path, node.tag, node.words, node.holds_title
            paths[node] = paths_by_key.setdefault(
                key, TagPath(parent_path, node.tag, node.in_article)
            )
    blocks = [
        TextBlock(paths[node], text, link_chars)
        for node, text, link_chars in parser.texts
        if node in paths and (node.tag in HEADING_TAGS or not node.in_article_header)
    ]
    return [paths[root], *paths_by_key.values()], blocks


@dataclass(eq=False, slots=True)
class _Box:
    """A block element node, with its class/id/role ``words`` and its boilerplate ``labels``."""

    parent: "_Box | None" = None
    tag: str = ""
    words: frozenset[str] = frozenset()
    labels: frozenset[str] = frozenset()
    in_article: bool = False
    in_article_header: bool = False
    holds_main: bool = False
    holds_title: bool = False
    chars: int = 0

    def child(
        self, tag: str, tokens: frozenset[str], labels: frozenset[str], is_main: bool
    ):
        # In an article's own header, the headings are the title and the rest is metadata.
        is_header = labels == {"header"} and (
            self.in_article or bool(tokens & _ARTICLE_KEYWORDS)
        )
        # A heading's id repeats its text, and the body's classes describe the whole page.
        is_exempt = is_header or tag in HEADING_TAGS or tag in ("html", "body")
        return _Box(
            self,
            tag,
            tokens,
            labels=frozenset() if is_exempt else labels,
            in_article=self.in_article or is_main or tag == "article",
            in_article_header=self.in_article_header or is_header,
            holds_main=is_main,
            holds_title=tag == "h1",
        )

    def is_frame(self, page_chars: int) -> bool:
        """Return whether the element is labelled as boilerplate and does not wrap the article."""
        wraps_article = (
            self.holds_title and 2 * self.chars > page_chars and self.tag != "header"
        )
        return bool(self.labels) and not (self.holds_main or wraps_article)


class _OpenElement(NamedTuple):
    """An element that is still open, and the block node that receives its text."""

    tag: str
    box: _Box
    is_unseen: bool = False
    is_link: bool = False


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.boxes = [_Box()]
        self.texts: list[tuple[_Box, str, int]] = []
        self._stack = [_OpenElement("", self.boxes[0])]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self._end_block()
        elif tag in _BLOCK_TAGS:
            self._end_implied_by(tag)
            self._end_block()
        if tag not in _VOID_TAGS:
            self._open(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self._end_block()
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_unseen:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._stack[-1].is_link else 0

    def close(self) -> None:
        super().close()
        self._end_block()

    def _open(self, tag: str, attrs: dict[str, str | None]) -> None:
        _, node, skip_text, is_link = self._stack[-1]
        tokens = _extract_name_tokens(attrs)
        labels = (_BOILERPLATE_TAGS & {tag}) | (_BOILERPLATE_KEYWORDS & tokens)
        if tag == "article" and self._open_tags[tag]:
            labels |= {"comment"}
        if tag in _BLOCK_TAGS:
            is_main = (
                "main" in (tag, attrs.get("role"))
                or attrs.get("itemprop") == "articleBody"
            )
            node = node.child(tag, tokens, labels, is_main)
            self.boxes.append(node)
        elif labels and node.tag != "pre":
            skip_text = True
        skip_text = skip_text or tag in _NON_CONTENT_TAGS or _is_hidden(attrs)
        self._stack.append(
            _OpenElement(
                tag, node, skip_text, is_link or (tag == "a" and "href" in attrs)
            )
        )
        self._open_tags[tag] += 1

    def _end_implied_by(self, tag: str) -> None:
        end_tags = _IMPLIED_END_TAGS.get(tag, ())
        while (
            (current := self._stack[-1].box.tag) == "p"
            or current in HEADING_TAGS
            or current in end_tags
        ):
            self.handle_endtag(current)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            node = self._stack[-1].box
            self.texts.append((node, text, min(self._link_chars, len(text))))
            node.chars += len(text)
        self._pieces, self._link_chars = [], 0


def _extract_name_tokens(attrs: dict[str, str | None]) -> frozenset[str]:
    names = " ".join(filter(None, map(attrs.get, ("class", "id", "role"))))
    return frozenset(
        map(
            str.lower,
            _NAME_TOKEN_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names)),
        )
    )


def _is_hidden(attrs: dict[str, str | None]) -> bool:
    has_hidden_attr = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    return has_hidden_attr or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
    )
