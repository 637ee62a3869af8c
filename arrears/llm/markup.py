"""Cut a web page into blocks of text, each with its place in the markup."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from zlib import crc32

#: What the markup says about a block: not part of the text, nothing, or part of the text.
CHROME, OPEN, MAIN = 0, 1, 2

_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCKS = _HEADINGS | {
    "address", "article", "aside", "blockquote", "body", "dd", "details", "dialog", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "footer", "form", "header", "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary",
    "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
#: Elements without text of the page, whatever they are called.
_NO_TEXT = {"aside", "audio", "button", "canvas", "dialog", "footer", "form", "head", "header", "iframe", "menu", "nav", "noscript",
            "object", "script", "select", "style", "svg", "template", "textarea", "title", "video"}
#: Elements that end where another of the same list begins, unless one of the second list lies between.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
#: Words in class, id or role that name menus, adverts, notices, comments and the like.
_NAMES = re.compile(
    r"(?<![a-z])(ads?|advert[a-z]*|banner|breadcrumbs?|byline|comment[a-z]*|complementary|consent|contentinfo|cookies?|disclaimer|disqus|foot(er)?|"
    r"gdpr|head(er)?|login|masthead|menu[a-z]*|modal|nav[a-z]*|newsletter|notices?|popup|promo[a-z]*|recommended|related|replies|reply|respond|"
    r"search|share|sharing|sidebar|signup|social|sponsor[a-z]*|subscri[a-z]*|toolbar|widget)(?![a-z])").search
_TEXT_NAMES = re.compile(r"(?<![a-z])(article-?body|(article|post|entry|main|story)-?(content|text|body)|main)(?![a-z])").search


class _Blocks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [("", OPEN, 0)]  # tag, kind, region
        self.parts, self.found = [], []

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            tag, kind, region = self.open[-1]
            self.found.append((text, kind, region, tag == "h1"))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag not in _BLOCKS and tag not in _NO_TEXT:
            return
        self.flush()
        tags = [t for t, _, _ in self.open]
        if tag in _BLOCKS and tags[-1] in {"p"} | _HEADINGS:  # a paragraph ends where a block begins
            self.open.pop()
        ends, within = _ENDS.get(tag, ((), ()))
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in ends:
                del self.open[at:]
            elif self.open[at][0] not in within:
                continue
            break
        if tag == "hr":
            return
        above, kind, region = self.open[-1]
        given = {k: v or "" for k, v in attrs}
        name = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", " ".join(given.get(k, "") for k in ("class", "id", "role", "itemprop"))).lower()
        if tag == "main" or (tag == "article" and not (kind == CHROME and above not in {"nav", "header"}) and not _NAMES(name)):
            kind = MAIN
        elif kind == CHROME and above == "header" and tag in _HEADINGS and len(self.open) > 2 and self.open[-2][1] == MAIN:
            kind = MAIN  # the title of an article
        elif tag in _NO_TEXT or "hidden" in given or (tag not in {"html", "body"} and _NAMES(name)):
            kind = CHROME
        elif kind == OPEN and _TEXT_NAMES(name):
            kind = MAIN
        if tag not in {"p"} | _HEADINGS or name.strip():
            region = crc32(re.sub(r"\d+", "", f"{tag} {name}").encode(), region)
        self.open.append((tag, kind, region))

    def handle_endtag(self, tag: str) -> None:
        if tag not in _BLOCKS and tag not in _NO_TEXT:
            return
        self.flush()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] not in {"script", "style", "title", "template"}:
            self.parts.append(data)


def blocks(html: str) -> list[tuple[str, int, int]]:
    """Text, kind and region of each block of a page, in page order.

    White space of a block is one space, and character references are decoded.
    The region stands for the elements around the block, by their names
    without digits, so that pages of one design share it. A title outside of the article belongs to it if it has none.
    """
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    titled = any(kind == MAIN and h1 for _, kind, _, h1 in parser.found)
    return [(text, MAIN if h1 and kind == OPEN and not titled else kind, region) for text, kind, region, h1 in parser.found]
