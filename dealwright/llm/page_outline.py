"""Single-pass, non-recursive HTML parser that extracts a page's text and subtree hashes."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape
from itertools import accumulate

from xxhash import xxh3_64_intdigest

MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")

# HTML element categories.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
PARAGRAPH_TAGS = set("p h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = PARAGRAPH_TAGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
HIDDEN_TAG_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in "iframe noembed noframes noscript script style textarea title".split()
}
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class/id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = set(
    "aside button dialog footer form menu nav select svg template".split()
)
BOILERPLATE_ROLES = set(
    "alert banner complementary contentinfo dialog navigation search".split()
)
BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer masthead menu nav navbar navigation newsletter notice popup promo related
    share sidebar social sponsor sponsored subscribe""".split()
)
# Words ignored when matching a class or id: "cookie-bar" is boilerplate, "has-sidebar" is not.
LAYOUT_WORDS = set(
    """area bar block bottom box buttons container item left links list main page post posts
    primary reader right section side site slot top user widget wrap wrapper""".split()
)

BLOCK_BREAK = "\0"


class Element:
    """An HTML element spanning the text fragments from ``first`` to ``last`` (exclusive)."""

    def __init__(self, name: str, attributes: str, parent: Element | None, first: int):
        self.name = name
        self.first = first
        self.last = first
        self.block = self if name in BLOCK_TAGS else parent.block
        self.in_article = bool(parent) and (parent.in_article or parent.is_article)
        self.in_code = name in ("pre", "code") or bool(parent) and parent.in_code
        self.is_article = name in ("article", "main")
        self.is_furniture = (
            name in BOILERPLATE_TAGS or name == "header" and not self.in_article
        )
        self.is_named = self.is_furniture
        if attributes:
            self._read_attributes(attributes)
        self.has_title = name == "h1"
        self.has_main_article = False
        self.chars = self.link_chars = self.subtree_hash = 0
        self.content = [name]

    def _read_attributes(self, source: str) -> None:
        attrs = {
            name: "".join(value)
            for name, *value in ATTRIBUTE_PATTERN.findall(source.lower())
        }
        names = f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
        self.is_article |= attrs.get("role") == "main"
        self.is_furniture |= self.name not in ("html", "body") and (
            "hidden" in attrs
            or "display:none" in attrs.get("style", "").replace(" ", "")
            or attrs.get("role") in BOILERPLATE_ROLES
            or not self.in_code
            and any(map(self._names_furniture, names))
        )
        self.is_named = self.is_furniture or bool(names)

    def _names_furniture(self, name: str) -> bool:
        keywords = set(re.findall("[a-z]+", name)) - LAYOUT_WORDS
        if keywords == {"header"}:
            return not self.in_article
        return bool(keywords) and keywords <= BOILERPLATE_WORDS


class PageOutline:
    """A parsed page: ``fragments`` of decoded text and block breaks, and ``elements`` with text.

    Malformed HTML is handled much as in a browser: unmatched end tags are ignored, and unclosed
    elements are closed with their parent.
    """

    def __init__(self, html: str):
        self.fragments: list[str] = []
        self.elements: list[Element] = []
        self.root = Element("html", "", None, 0)
        self._open = [self.root]
        self._open_names = Counter()
        html, pos = html.replace(BLOCK_BREAK, ""), 0
        while tag := MARKUP_PATTERN.search(html, pos):
            if tag.start() > pos:
                self._add_text(html[pos : tag.start()])
            pos = tag.end()
            is_end_tag, name, attributes = tag.groups("")
            name = name.lower()
            if is_end_tag:
                self._close_through(name)
            elif name in HIDDEN_TAG_END_PATTERNS and not attributes.endswith("/"):
                pos = HIDDEN_TAG_END_PATTERNS[name].search(html, pos).end()
            elif name:
                self._begin(name, attributes)
        self._add_text(html[pos:])
        while len(self._open) > 1:
            self._close()
        self.root.last = len(self.fragments)

    def article_text(self, excluded: Iterable[Element] = ()) -> str:
        """Return the page text without ``excluded`` elements or those marked as boilerplate.

        Uses the first scope with any remaining text: ``article``, then ``main``, then the page.
        """
        boilerplate = (
            e for e in self.elements if e.is_furniture and not e.has_main_article
        )
        removal_mask = self._covered_by([*excluded, *boilerplate])
        containers = [element for element in self.elements if element.is_article]
        for scope in (
            [e for e in containers if e.name == "article"],
            containers,
            [self.root],
        ):
            text = "".join(
                fragment
                for fragment, in_scope, is_removed in zip(
                    self.fragments, self._covered_by(scope), removal_mask
                )
                if in_scope and not is_removed or fragment == BLOCK_BREAK
            )
            if blocks := [
                " ".join(w) for w in map(str.split, text.split(BLOCK_BREAK)) if w
            ]:
                return "\n\n".join(blocks)
        return ""

    def _covered_by(self, elements: Iterable[Element]) -> list[int]:
        deltas = [0] * (len(self.fragments) + 1)
        for element in elements:
            deltas[element.first] += 1
            deltas[element.last] -= 1
        return list(accumulate(deltas))

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text))
        self.fragments.append(text)
        if stripped := text.strip():
            self._open[-1].chars += len(stripped)
            self._open[-1].block.content.append(stripped)

    def _begin(self, name: str, attributes: str) -> None:
        if name in BLOCK_TAGS:
            tags_to_close = IMPLIED_END_TAGS.get(name, ())
            while (
                current := self._open[-1].block.name
            ) == "p" or current in tags_to_close:
                self._close()
            self.fragments.append(BLOCK_BREAK)
        elif name == "br":
            self.fragments.append(" ")
        if name not in VOID_TAGS and (
            name in BLOCK_TAGS or not attributes.endswith("/")
        ):
            self._open.append(
                Element(name, attributes, self._open[-1], len(self.fragments))
            )
            self._open_names[name] += 1

    def _close_through(self, name: str) -> None:
        target_count = max(self._open_names[name] - 1, 0)
        while self._open_names[name] > target_count:
            self._close()

    def _close(self) -> None:
        element = self._open.pop()
        parent = self._open[-1]
        self._open_names[element.name] -= 1
        element.last = len(self.fragments)
        if element.block is element:
            self.fragments.append(BLOCK_BREAK)
        if not element.chars:
            return
        if element.block is element:
            digest = xxh3_64_intdigest(BLOCK_BREAK.join(element.content).encode())
            element.subtree_hash = digest >> 1
            parent.block.content.append(str(digest))
        element.has_main_article |= element.is_article and (
            element.has_title or element.name != "article"
        )
        parent.has_main_article |= element.has_main_article
        parent.has_title |= element.has_title
        parent.chars += element.chars
        parent.link_chars += (
            element.chars if element.name == "a" else element.link_chars
        )
        self.elements.append(element)
