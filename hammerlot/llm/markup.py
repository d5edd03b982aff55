"""A lenient HTML parser that converts a web page into a flat list of tag and text tokens."""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache

# Elements whose content is neither visible text nor markup to parse.
_SKIPPED_TAGS_PATTERN = "script|style|title|textarea|noscript|template|iframe"
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    rf"|<({_SKIPPED_TAGS_PATTERN})(?![\w-])[^>]*+(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S++))?""")

# HTML elements grouped by layout behaviour.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes. Any block also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "option": {"option"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in a class, id or role, that indicate boilerplate rather than main content.
_BOILERPLATE_TAGS = frozenset(
    "nav footer aside form button select dialog menu svg".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies dialog "
    "discussion disqus foot footer gdpr masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo recommended related replies reply respond share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Classes with these prefixes describe the content ("has-comments"), not the element's role.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
_ARTICLE_NAMES = frozenset("article content entry post story".split())

FURNITURE = "furniture"
HEADER = "header"
LANDMARK = "landmark"


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``block`` is its nearest block-level ancestor, or itself if block-level."""

    tag: str
    role: str | None
    parent: "Element | None"
    block: "Element | None" = None
    in_link: bool = False


type Token = tuple[Element, str | None]


@lru_cache(maxsize=1 << 12)
def _classify_tag(tag: str, attributes: str) -> str | None:
    """Classify a tag as `FURNITURE` (boilerplate), `HEADER`, `LANDMARK` (main content) or None."""
    if tag in ("html", "body"):
        return None
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    # Ignore a heading's id, which repeats its text and does not indicate its role.
    label_attrs = (
        ("class", "role")
        if tag in HEADING_TAGS
        else ("class", "id", "role", "itemprop")
    )
    labels = " ".join(attrs.get(name, "") for name in label_attrs).split()
    role_labels = " ".join(
        label for label in labels if not label.startswith(_MODIFIER_PREFIXES)
    )
    keywords = {
        word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", role_labels)
    }
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    if tag == "main" or attrs.get("role") == "main":
        return LANDMARK
    if is_hidden or tag in _BOILERPLATE_TAGS or keywords & _BOILERPLATE_NAMES:
        return FURNITURE
    if (tag == "header" or "header" in keywords) and not keywords & _ARTICLE_NAMES:
        return HEADER
    return LANDMARK if tag == "article" or attrs.get("role") == "article" else None


def parse_html(html: str) -> tuple[list[Element], list[Token]]:
    """Parse a page into its elements and tokens, both in document order.

    A token is ``(element, None)`` for a tag, or ``(enclosing element, text)`` for text. HTML
    entities are not decoded. Comments, scripts and styles are dropped. Missing end tags are
    inferred and unmatched ones are ignored. Runs in time linear in the page length.
    """
    root = Element("", None, None)
    root.block = root
    elements, tokens, open_by_tag, current = [root], [], defaultdict(list), root

    def close_element(element: Element) -> Element:
        node = current
        while node is not element.parent:
            open_by_tag[node.tag].pop()
            node = node.parent
        tokens.append((element, None))
        return node

    leading_text, *parts = _MARKUP.split(html)
    if leading_text:
        tokens.append((root, leading_text))
    columns = (parts[start::5] for start in range(1, 5))
    for is_end_tag, tag, attributes, text in zip(*columns, strict=True):
        tag = tag and tag.lower()
        if is_end_tag:
            if open_by_tag[tag] and (
                tag not in INLINE_TAGS or open_by_tag[tag][-1].block is current.block
            ):
                current = close_element(open_by_tag[tag][-1])
            elif tag not in INLINE_TAGS:
                tokens.append((current.block, None))
        elif tag:
            is_block = tag not in INLINE_TAGS
            if is_block and tag != "br" and current.block.tag == "p":
                current = close_element(current.block)
            while current.block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                current = close_element(current.block)
            element = Element(
                tag,
                _classify_tag(tag, attributes),
                current,
                current.block,
                current.in_link,
            )
            element.in_link |= tag == "a"
            if is_block:
                element.block = element
            elements.append(element)
            tokens.append((element, None))
            if tag not in _VOID_TAGS and not (
                tag == "svg" and attributes.endswith("/")
            ):
                open_by_tag[tag].append(element)
                current = element
        if text:
            tokens.append((current, text))
    return elements, tokens
