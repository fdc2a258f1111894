"""Parse an HTML page into text blocks and hash each element subtree that contains them."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate

from xxhash import xxh3_64_intdigest

LAYOUT = "layout"
PROSE = "prose"
ARTICLE_PROSE = "article prose"

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^>]*/>).*?(?:</\1[^>]*>?|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Tags grouped by structural role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = set(
    "aside center dialog div fieldset footer form header menu nav section".split()
)
_BLOCK_TAGS = (_HEADING_TAGS | _CONTAINER_TAGS).union(
    "address article blockquote caption dd details dl dt figcaption figure hgroup li main".split(),
    "ol p pre summary table tbody td tfoot th thead tr ul".split(),
)
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "tr": {"tr"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr"}),
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}

# An element is marked as boilerplate by its tag, its ARIA role, or a keyword in its class or id.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_AD_KEYWORDS = set(
    "ad ads adsbygoogle advert advertisement promo sponsor sponsored".split()
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS.union(
    "banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header".split(),
    "masthead menu modal nav navbar navigation newsletter notice pagination popup related".split(),
    "replies share sidebar social subscribe".split(),
)


@dataclass(slots=True)
class _Element:
    tag: str
    parent: "_Element | None"
    first_block: int = 0
    end_block: int = 0
    is_furniture: bool = False
    # Content priority: 2 inside an article, 1 inside the main region, 0 elsewhere.
    standing: int = 0
    content: list[str] = field(default_factory=list)
    digest: int = 0


def extract_blocks(html: str) -> tuple[list[str], list[tuple[int, str, int, int]]]:
    """Extract candidate main-content blocks and the subtrees that contain them.

    Blocks inside boilerplate elements are dropped, as are blocks outside the page's articles or,
    if it has none, its main region. On a page with neither, blocks that are mostly links are dropped.

    Returns:
        The blocks in page order, and the hash, kind and block range of each subtree. The hash
        covers tags and text but not attributes, which vary within a template.
    """
    parser = _PageParser()
    position = 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        _, closing, tag, attributes = markup.groups()
        if closing:
            parser.end_tag(tag.lower())
        elif tag:
            parser.start_tag(tag.lower(), attributes)
    parser.add_text(html[position:])
    return parser.finish()


class _PageParser:
    """Builds the tree of block elements, tolerating unclosed and unmatched tags."""

    def __init__(self) -> None:
        self.current = _Element("", None)
        self.elements: list[_Element] = []
        self.blocks: list[tuple[str, _Element, bool]] = []
        self.open: list[tuple[str, bool]] = []
        self.open_count: Counter[str] = Counter()
        self.texts: list[str] = []
        self.link_chars = self.muted = 0

    def add_text(self, text: str) -> None:
        if not self.muted:
            self.texts.append(unescape(text))
            if self.open_count["a"]:
                self.link_chars += len(text.strip())

    def start_tag(self, tag: str, attribute_text: str) -> None:
        if tag in ("br", "hr"):
            self._end_block()
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or _is_self_closing(tag, attribute_text)
        ):
            return
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attribute_text)
        }
        is_boilerplate = _is_boilerplate(tag, attributes)
        suppresses_text = is_boilerplate and tag not in _BLOCK_TAGS
        if tag in _BLOCK_TAGS:
            while tag in _IMPLICITLY_CLOSED_BY.get(self.current.tag, ()):
                self.end_tag(self.current.tag)
            self._end_block()
            priority = max(self.current.standing, _content_priority(tag, attributes))
            self.current = _Element(
                tag, self.current, len(self.blocks), 0, is_boilerplate, priority
            )
            self.elements.append(self.current)
        self.open.append((tag, suppresses_text))
        self.open_count[tag] += 1
        self.muted += suppresses_text

    def end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        closed_tag = None if self.open_count[tag] else tag
        while closed_tag != tag and (
            tag in _BLOCK_TAGS or self.open[-1][0] not in _BLOCK_TAGS
        ):
            closed_tag, suppresses_text = self.open.pop()
            self.open_count[closed_tag] -= 1
            self.muted -= suppresses_text
            if closed_tag in _BLOCK_TAGS:
                element, self.current = self.current, self.current.parent
                element.end_block = len(self.blocks)
                element.digest = (
                    xxh3_64_intdigest("\n".join([closed_tag, *element.content])) >> 1
                )
                if element.content:
                    self.current.content.append(f"\t{element.digest}")

    def finish(self) -> tuple[list[str], list[tuple[int, str, int, int]]]:
        self._end_block()
        while self.open:
            self.end_tag(self.open[-1][0])
        _propagate_boilerplate(self.elements)
        max_priority = max(
            (e.standing for _, e, _ in self.blocks if not e.is_furniture), default=0
        )
        keep_mask = [
            not element.is_furniture
            and element.standing == max_priority
            and (max_priority > 0 or not is_link_heavy)
            for _, element, is_link_heavy in self.blocks
        ]
        output_offsets = list(accumulate(keep_mask, initial=0))
        spans = (
            (e, output_offsets[e.first_block], output_offsets[e.end_block])
            for e in self.elements
        )
        return (
            [text for (text, _, _), keep in zip(self.blocks, keep_mask) if keep],
            [
                (e.digest, _classify_block(e), start, end)
                for e, start, end in spans
                if start < end
            ],
        )

    def _end_block(self) -> None:
        if self.texts and (text := " ".join("".join(self.texts).split())):
            self.blocks.append((text, self.current, self.link_chars > 0.6 * len(text)))
            self.current.content.append(text)
        self.texts, self.link_chars = [], 0


def _is_self_closing(tag: str, attribute_text: str) -> bool:
    return tag not in _BLOCK_TAGS and attribute_text.endswith("/")


def _content_priority(tag: str, attributes: dict[str, str]) -> int:
    tag_and_role = (tag, attributes.get("role"))
    return 2 if "article" in tag_and_role else 1 if "main" in tag_and_role else 0


def _is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    if tag in _BOILERPLATE_TAGS or not attributes:
        return tag in _BOILERPLATE_TAGS
    # Ignore the id of a heading or paragraph, since it is often generated from the element's text.
    element_id = (
        attributes.get("id", "") if tag not in _HEADING_TAGS and tag != "p" else ""
    )
    class_and_id = _STATE_CLASS.sub("", f"{attributes.get('class', '')} {element_id}")
    keywords = (
        _BOILERPLATE_KEYWORDS
        if tag in _BLOCK_TAGS and tag not in _HEADING_TAGS
        else _AD_KEYWORDS
    )
    return (
        not keywords.isdisjoint(map(str.lower, _NAME_PART.findall(class_and_id)))
        or attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
    )


def _propagate_boilerplate(elements: list[_Element]) -> None:
    """Propagate the boilerplate flag to descendants.

    The main region, the headline and their ancestors are never treated as boilerplate.
    """
    content_ancestor_ids = set()
    for element in reversed(elements):
        is_headline = (
            element.tag == "h1" and element.standing and not element.is_furniture
        )
        if is_headline or element.tag == "main" or id(element) in content_ancestor_ids:
            element.is_furniture = False
            content_ancestor_ids.add(id(element.parent))
    for element in elements:
        element.is_furniture |= element.parent.is_furniture


def _classify_block(element: _Element) -> str:
    if element.tag in _CONTAINER_TAGS:
        return LAYOUT
    return ARTICLE_PROSE if element.standing else PROSE
