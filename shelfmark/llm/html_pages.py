"""Parse an HTML page into a token sequence and an element tree with text blocks.

An element's *role* is a hash of its path from the root, including the first class name at each level. A token encodes
a role's start tag, end tag or text block, so identical markup at different paths produces different tokens.
"""

import html
import re
from collections import Counter
from typing import NamedTuple

import xxhash

# The low two bits of a token encode its kind. A role equals the token of its start tag.
START, END, TEXT = range(3)
KIND_BITS = 3

# Confidence that an element is boilerplate, based on its markup alone.
NO_HINT, NAMED_LIKE_FURNITURE, FURNITURE = range(3)

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = HEADING_TAGS | {
    *(
        "address",
        "article",
        "aside",
        "blockquote",
        "caption",
        "center",
        "dd",
        "details",
        "dialog",
        "div",
        "dl",
        "dt",
    ),
    *(
        "fieldset",
        "figcaption",
        "figure",
        "footer",
        "form",
        "header",
        "hgroup",
        "li",
        "main",
        "menu",
        "nav",
        "ol",
        "p",
    ),
    *(
        "pre",
        "search",
        "section",
        "summary",
        "table",
        "tbody",
        "td",
        "tfoot",
        "th",
        "thead",
        "tr",
        "ul",
    ),
}
_VOID_TAGS = {
    *(
        "area",
        "base",
        "br",
        "col",
        "embed",
        "hr",
        "img",
        "input",
        "link",
        "meta",
        "param",
        "source",
        "track",
        "wbr",
    ),
    # Treated as void because they may be missing, unclosed or repeated, and do not help locate text.
    *("html", "head", "body"),
}
# Start tag -> the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
    "p": HEADING_TAGS,
}
_BOILERPLATE_TAGS = {
    *(
        "aside",
        "audio",
        "button",
        "canvas",
        "dialog",
        "footer",
        "header",
        "menu",
        "nav",
        "object",
        "search",
        "select",
    ),
    *("svg", "template", "video"),
}
_BOILERPLATE_ROLES = {
    "alert",
    "banner",
    "complementary",
    "contentinfo",
    "dialog",
    "menu",
    "navigation",
    "search",
}
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?<!has.)(?<!with.)(?<!no.)(?:(?:ads?|nav|share|social|tags|head|foot)(?![a-z])|advert|sponsor|promo"
    r"|banner|cookie|consent|notice|newsletter|subscri|signup|popup|modal|sidebar|widget|related|recommend|menu|navbar"
    r"|navigation|breadcrumb|pagination|topbar|toolbar|masthead|header|footer|copyright|comment(?!ary)|repl(?:y|ies))"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# As in a browser, unclosed constructs extend to the end of the page, so matching takes linear time.
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
        | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*+>?|\Z)
        | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+) >?
        | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Element(NamedTuple):
    """A node in the element tree. ``parent`` is an index into ``Page.elements``, where parents precede children."""

    tag: str
    role: int
    parent: int
    hint: int


class TextBlock(NamedTuple):
    """The text between two block boundaries, with whitespace normalized and character references decoded."""

    element: int
    token: int
    text: str
    links: int
    plain_chars: int


class Page:
    """A parsed page; tolerates malformed HTML. ``tokens`` holds (token, role, non-link char count) in page order."""

    def __init__(self, markup: str):
        self.elements = [Element("", 0, 0, NO_HINT)]
        self.blocks = []
        self.tokens = []
        self._open = [0]
        self._open_tags = Counter()
        self._siblings = Counter()
        self._pieces = []
        self._in_link = False
        self._links = 0
        self._link_chars = 0
        # Text in inline boilerplate, such as an icon or a button, is skipped without splitting the enclosing block.
        self._hiding, self._hiding_in = [], 0
        parts = _MARKUP_PATTERN.split(markup)
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text and not self._hiding:
                self._add_text(text)
        self._end_block()
        while len(self._open) > 1:
            self._close()

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(
                _OVERLONG_REFERENCE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._pieces.append(text)
        if self._in_link:
            self._link_chars += len(self._pieces[-1])

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
            self._links += self._in_link
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag in _BLOCK_TAGS:
            self._enter(tag, *_get_name_and_hint(tag, attributes))
        elif tag in _VOID_TAGS or attributes.endswith("/"):
            return
        elif tag in self._hiding[:1]:
            self._hiding.append(tag)
        elif (
            not self._hiding
            and _get_name_and_hint(tag, attributes)[1]
            and not self._open_tags["pre"]
        ):
            self._hiding, self._hiding_in = [tag], self._open[-1]

    def _enter(self, tag: str, name: str, hint: int) -> None:
        self._end_block()
        while (
            current_tag := self.elements[self._open[-1]].tag
        ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close()
        parent = self._open[-1]
        if not name and tag == "div":
            # Divs without a class or id can only be distinguished by sibling position.
            self._siblings[parent] += 1
            name = str(min(self._siblings[parent], 8))
        role = _hash_token(f"{tag}.{name}".encode(), self.elements[parent].role, START)
        self._open.append(len(self.elements))
        self._open_tags[tag] += 1
        self.elements.append(Element(tag, role, parent, hint))
        self.tokens.append((role, role, 0))

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in self._hiding[:1]:
            self._hiding.pop()
        elif self._open_tags[tag]:
            self._end_block()
            while self._close() != tag:
                pass

    def _close(self) -> str:
        if self._open[-1] == self._hiding_in:
            self._hiding = []
        element = self.elements[self._open.pop()]
        self._open_tags[element.tag] -= 1
        self.tokens.append((element.role | END, element.role, 0))
        self._in_link = False
        return element.tag

    def _end_block(self) -> None:
        if self._pieces:
            encoded = b" ".join("".join(self._pieces).encode().split())
            if (text := encoded.decode()).strip():
                role = self.elements[self._open[-1]].role
                plain_chars = max(0, len(text) - self._link_chars)
                self.tokens.append(
                    (_hash_token(encoded, role, TEXT), role, plain_chars)
                )
                self.blocks.append(
                    TextBlock(
                        self._open[-1],
                        self.tokens[-1][0],
                        text,
                        self._links,
                        plain_chars,
                    )
                )
            self._pieces, self._links, self._link_chars = [], 0, 0


def _hash_token(content: bytes, role: int, kind: int) -> int:
    return xxhash.xxh3_64_intdigest(content, role) >> 1 & ~KIND_BITS | kind


def _get_name_and_hint(tag: str, attributes: str) -> tuple[str, int]:
    """Return the element's name (its first class, or else its id, with digits removed) and its boilerplate hint."""
    hint = (
        FURNITURE
        if tag in _BOILERPLATE_TAGS
        else NAMED_LIKE_FURNITURE if tag == "form" else NO_HINT
    )
    if not attributes:
        return "", hint
    values = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = f"{values.get('class', '')} {values.get('id', '')}"
    is_hidden = "hidden" in values or values.get("aria-hidden") == "true"
    if (
        is_hidden
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
        or values.get("role") in _BOILERPLATE_ROLES
    ):
        hint = FURNITURE
    elif _BOILERPLATE_NAME_PATTERN.search(names):
        hint = max(hint, NAMED_LIKE_FURNITURE)
    return re.sub(r"\s.*|\d", "", names.strip(), flags=re.DOTALL), hint
