"""Tokenize a web page into tags and text runs, each linked to its enclosing element.

Parsing is linear in the page length and tolerates malformed markup: elements may be left unclosed, and
unmatched end tags are ignored. Comments, scripts, styles and the title produce no text.
"""

import functools
import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Standard HTML elements, grouped by how their content is handled.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_ELEMENTS = frozenset(
    "iframe noembed noframes script style textarea title".split()
)
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
HEADING_ELEMENTS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_ELEMENTS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
    "head": BLOCK_ELEMENTS,
}

# Boilerplate is content the page marks as non-article, by element name or by a keyword in a class, id or role.
BOILERPLATE_ELEMENTS = frozenset(
    "aside audio button canvas dialog footer form head header menu nav noscript object select svg template "
    "video".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog aside banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disqus foot "
    "footer gdpr header masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup "
    "promo related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
# Keywords that identify the article container on pages without <article> or <main>.
ARTICLE_KEYWORDS = frozenset("article entry post story".split())
CONTENT_KEYWORDS = ARTICLE_KEYWORDS | {"content", "main"}
# Names with one of these prefixes, like "has-sidebar" or "tag-social", do not describe the element itself.
QUALIFIERS = frozenset("category has no tag with without".split())

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_END_TAGS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in NON_RENDERED_ELEMENTS
}
# Python rejects integers with thousands of digits. Truncating is safe because no code point has eight digits.
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the tokens `[first, end)`. `block` is the nearest block element: itself or an ancestor.

    `marks` are the boilerplate markers in its start tag. The `holds_*` flags cover the element and its descendants.
    """

    name: str
    parent: "Element | None"
    first: int
    marks: frozenset[str] = frozenset()
    content_rank: int = 0
    end: int = 0
    holds_heading: bool = False
    holds_h1: bool = False
    holds_headline: bool = False
    holds_content: bool = False
    in_furniture: bool = False
    in_article: bool = False
    in_link: bool = False
    block: "Element | None" = None


class Token(NamedTuple):
    """A text run with its character references decoded or, if `text` is None, the start or end tag of `element`."""

    element: Element
    text: str | None = None


class Page:
    def __init__(self, markup: str):
        self.tokens: list[Token] = []
        self.elements = [Element("html", None, 0)]
        self._open = self.elements[:]
        self._n_open = Counter()
        position = 0
        while match := _MARKUP.search(markup, position):
            self._text(markup[position : match.start()])
            position, (closing_slash, name, attributes) = match.end(), match.groups()
            if name is None:
                continue
            name = name.lower()
            if closing_slash:
                self._close(name)
            elif name in NON_RENDERED_ELEMENTS and not attributes.endswith("/"):
                position = _END_TAGS[name].search(markup, position).end()
            else:
                self._start(name, attributes)
        self._text(markup[position:])
        for element in self._open:
            element.end = len(self.tokens)
        self._inherit()

    def _text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
        if text:
            self.tokens.append(Token(self._open[-1], text))

    def _start(self, name: str, attributes: str) -> None:
        if name in IMPLICITLY_CLOSED_BY["p"]:
            self._close("p")
        while name in IMPLICITLY_CLOSED_BY.get(self._open[-1].name, ()):
            self._close(self._open[-1].name)
        element = Element(
            name, self._open[-1], len(self.tokens), end=len(self.tokens) + 1
        )
        in_article = element.parent.in_article
        element.marks, element.content_rank = _classify_start_tag(
            name, attributes, in_article
        )
        element.in_article = in_article or element.content_rank > 1
        self.elements.append(element)
        self.tokens.append(Token(element))
        if (
            name not in VOID_ELEMENTS
            and not attributes.endswith(("'/", '"/', " /"))
            and attributes != "/"
        ):
            self._open.append(element)
            self._n_open[name] += 1

    def _close(self, name: str) -> None:
        while self._n_open[name]:
            element = self._open.pop()
            self._n_open[element.name] -= 1
            self.tokens.append(Token(element))
            element.end = len(self.tokens)
            if element.name == name:
                return

    def _inherit(self) -> None:
        """Propagate the `holds_*` flags up the tree, then `in_furniture`, `in_link` and `block` down it."""
        for element in reversed(self.elements[1:]):
            name, parent = element.name, element.parent
            element.holds_heading |= name in HEADING_ELEMENTS or name == "th"
            element.holds_h1 |= name == "h1"
            element.holds_headline |= name == "main" or (
                name == "h1" and element.in_article
            )
            element.holds_content |= name == "article" or (
                element.content_rank > 0 and element.holds_h1
            )
            parent.holds_heading |= element.holds_heading
            parent.holds_h1 |= element.holds_h1
            parent.holds_headline |= element.holds_headline
            parent.holds_content |= element.holds_content
        self.elements[0].block = self.elements[0]
        for element in self.elements[1:]:
            parent = element.parent
            element.in_furniture = parent.in_furniture or (
                bool(element.marks) and not _is_exempt_from_boilerplate(element)
            )
            element.in_link = parent.in_link or element.name == "a"
            element.block = element if element.name in BLOCK_ELEMENTS else parent.block


def _is_exempt_from_boilerplate(element: Element) -> bool:
    """Return whether an element should be kept despite its boilerplate markers.

    This applies to a wrapper around the article, a form around the whole page, the header of a section or
    table within the article, and elements in a code block, where classes are used for syntax highlighting.
    """
    return (
        element.holds_headline
        or (element.marks == {"form"} and element.holds_content)
        or (
            element.marks == {"header"} and element.in_article and element.holds_heading
        )
        or element.parent.block.name == "pre"
    )


@functools.lru_cache(maxsize=4096)
def _classify_start_tag(
    name: str, attributes: str, in_article: bool
) -> tuple[frozenset[str], int]:
    """Return a start tag's boilerplate markers and content rank (0 to 3; higher is more likely to be the article)."""
    if name in ("html", "body"):
        return frozenset(), 0
    attr_values = {key.lower(): value for key, value in _ATTRIBUTE.findall(attributes)}
    # Ignore the id of a heading, since it is generated from the heading's text.
    identifiers = " ".join(
        attr_values.get(key, "")
        for key in (
            "class",
            "role",
            "itemprop",
            *["id"] * (name not in HEADING_ELEMENTS),
        )
    )
    word_lists = (
        [word.lower() for word in _NAME_WORD.findall(identifier)]
        for identifier in identifiers.split()
    )
    keywords = {
        word
        for word_list in word_lists
        if QUALIFIERS.isdisjoint(word_list[:1])
        for word in word_list
    }
    markers = (BOILERPLATE_KEYWORDS & keywords) | (BOILERPLATE_ELEMENTS & {name})
    if "hidden" in attr_values or _HIDDEN_STYLE.search(attr_values.get("style", "")):
        markers |= {"hidden"}
    if markers == {"header"} and keywords & ARTICLE_KEYWORDS:
        return frozenset(), 3 * (name == "article")
    if markers:
        return markers, 3 * (name == "article" and not in_article)
    if name in ("article", "main") or "main" in attr_values.get("role", ""):
        return markers, 3 if name == "article" else 2
    return markers, int(
        name in ("div", "section", "td") and bool(keywords & CONTENT_KEYWORDS)
    )
