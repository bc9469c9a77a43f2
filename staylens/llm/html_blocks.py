"""Parse an HTML page into text blocks and hashes of the DOM subtrees that contain them."""

import html
import re
from collections import Counter

from xxhash import xxh3_64_intdigest

# Zones classify blocks by markup, from boilerplate (FURNITURE) up to the likeliest main content. A
# form is not main content but may contain the article, since some sites wrap the whole page in one.
FURNITURE, FORM, UNMARKED, MAIN, ARTICLE = range(5)

# HTML elements that start a new text block, have no end tag, or never contain prose, respectively.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header iframe label menu nav noscript object select "
    "svg template video".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Start tags that implicitly close an element with an optional end tag. Any block tag closes a `p`.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
        | (?P<raw>script|textarea|(?:style|title)(?![^<>]*/>))(?=[\s/>])
          .*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
        | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
          (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
        | [!?/][^>]*+(?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")

# Python rejects very long integer strings. Eight digits already exceed the maximum code point.
_LONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Keywords in a class, id or role that indicate boilerplate, unless they describe a layout.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z0-9])(?<!has-)(?<!with-)(?<!no-)(?!(?<=content-)sidebar-wrap)"
    r"(?:ads?|advert\w*|alert|banner|breadcrumbs?|comment(?:s|list)?|complementary|consent"
    r"|contentinfo|cookies?|dialog|disqus|footer|header|masthead|menu|nav|navbar|navigation"
    r"|newsletter|notice|popup|promo|related|share|sidebar|social|sponsored)(?![a-z0-9])"
)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z]{3})(?=[A-Z][a-z])")

# Blogs include a post's categories and tags in its CSS classes.
_TOPIC_NAME = re.compile(r"(?<!\S)(?:category|tag)-\S+")


def _classify_zone(tag: str, raw_attrs: str, parent_zone: int, in_code: bool) -> int:
    """Return an element's zone based on its tag, attributes and `parent_zone`."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attrs)
    }
    if tag in ("html", "body"):
        return parent_zone
    if "hidden" in attrs or "display:none" in attrs.get("style", "").lower().replace(
        " ", ""
    ):
        return FURNITURE
    if tag == "main" or attrs.get("role", "").lower() == "main":
        return max(parent_zone, MAIN)
    if tag == "header" and parent_zone == ARTICLE:
        return ARTICLE
    if parent_zone == FURNITURE or tag in _BOILERPLATE_TAGS:
        return FURNITURE
    # In a code block, classes such as `comment` are only for syntax highlighting.
    if attrs and not in_code and _has_boilerplate_name(tag, attrs):
        return FURNITURE
    return {"article": ARTICLE, "form": FORM}.get(tag, parent_zone)


def _has_boilerplate_name(tag: str, attrs: dict[str, str]) -> bool:
    """Check for boilerplate keywords, ignoring heading ids, which are usually slugs of the text."""
    attr_keys = ("class", "role") if tag in _HEADINGS else ("class", "id", "role")
    names = _CAMEL_CASE_BOUNDARY.sub(
        "-", " ".join(attrs.get(key, "") for key in attr_keys)
    ).lower()
    if tag == "article" or "hentry" in names:
        names = _TOPIC_NAME.sub("", names)
    return bool(_BOILERPLATE_NAME.search(names))


class Page:
    """A parsed HTML page. Accepts any input; unclosed elements are closed with their parent.

    `blocks` holds the text blocks in document order and `zones` their zones. `subtrees` holds a
    `(hash, first block, end block)` tuple for each block element with text. The hash covers the
    subtree's tags and text but not its attributes, which often vary within one template.
    `headline_zone` is the highest zone that contains an `h1`.
    """

    def __init__(self, source: str):
        self.blocks: list[str] = []
        self.zones: list[int] = []
        self.subtrees: list[tuple[int, int, int]] = []
        self.headline_zone = FURNITURE
        # Stack of open elements: (tag, zone, first block index, child hashes of its block element).
        self._open = [("", UNMARKED, 0, [])]
        self._open_tags = Counter()
        self._open_blocks = [""]
        self._text: list[str] = []
        self._text_zone = FURNITURE

        position = 0
        for markup in _MARKUP.finditer(source):
            self._add_text(source[position : markup.start()])
            position = markup.end()
            if markup["end"]:
                self._end(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["attributes"])
        self._add_text(source[position:])
        while len(self._open) > 1:
            self._close_innermost()
        self._end_block()

    def _add_text(self, text: str) -> None:
        """Append to the current block, keeping inline boilerplate only if it has no other text."""
        if not text:
            return
        zone = self._text_zone if text.isspace() else self._open[-1][1]
        if self._text_zone == FURNITURE != zone:
            self._text, self._text_zone = [], zone
        if zone != FURNITURE or self._text_zone == FURNITURE:
            self._text.append(html.unescape(_LONG_CHAR_REF.sub(r"&#\1", text)))

    def _end_block(self) -> None:
        if not self._text:
            return
        if block := " ".join("".join(self._text).split()):
            self.blocks.append(block)
            self.zones.append(self._text_zone)
            self._open[-1][3].append(xxh3_64_intdigest(block.encode()))
        self._text, self._text_zone = [], FURNITURE

    def _start(self, tag: str, raw_attrs: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open_blocks[-1], ()):
                self._close_innermost()
            self._end_block()
        if tag in _VOID_TAGS or (raw_attrs.endswith("/") and not is_block):
            self._add_text(" " if tag == "br" else "")
            return
        _, parent_zone, _, child_hashes = self._open[-1]
        zone = _classify_zone(
            tag, raw_attrs, parent_zone, in_code=self._open_tags["pre"] > 0
        )
        if tag == "h1":
            self.headline_zone = max(self.headline_zone, zone)
        self._open.append(
            (tag, zone, len(self.blocks), [] if is_block else child_hashes)
        )
        self._open_tags[tag] += 1
        if is_block:
            self._open_blocks.append(tag)

    def _end(self, tag: str) -> None:
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_depth >= 0:
            self._close_innermost()
        if tag in _BLOCK_TAGS:
            self._end_block()
        elif tag == "br":
            self._add_text(" ")

    def _close_innermost(self) -> None:
        tag, _, first_block, child_hashes = self._open[-1]
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._open_blocks.pop()
            if child_hashes:
                subtree_hash = xxh3_64_intdigest(f"{tag}{child_hashes}".encode()) >> 1
                self.subtrees.append((subtree_hash, first_block, len(self.blocks)))
                self._open[-2][3].append(subtree_hash)
        self._open.pop()
        self._open_tags[tag] -= 1
