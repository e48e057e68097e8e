"""Parse an HTML page into its visible text leaves, each with its path of ancestor tags.

The meaning of a word in a class or id depends on its position in the path. `sidebar` on a small
container identifies the container, but on an element that encloses the article it only describes
the layout, and on a heading it repeats the heading's text. Names are therefore tracked separately
at four levels.
"""

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from itertools import accumulate
from html.parser import HTMLParser
from typing import NamedTuple

# Standard HTML element names, grouped by how they are rendered.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "audio canvas iframe noscript script select style svg template textarea title video".split()
)
_BLOCK_TAGS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Possible path steps: groups of tags, and groups of words in class, id and role attributes.
TAG_STEPS = {
    "article": "article",
    "main": "main",
    "nav": "nav menu",
    "header": "header",
    "footer": "footer",
    "aside": "aside",
    "dialog": "dialog",
    "form": "form",
    "control": "button label legend",
    "box": "div section center",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "item": "li dt dd",
    "cell": "td th caption",
    "quote": "blockquote pre",
    "figure": "figure",
    "link": "a",
    "stress": "b strong i em code",
    "span": "span small time",
}
NAME_STEPS = {
    ".article": "article articlebody entry post story",
    ".main": "main content",
    ".nav": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar skip",
    ".header": "header masthead topbar",
    ".footer": "footer foot contentinfo copyright legal",
    ".aside": "sidebar side aside rail widget complementary related recommended popular trending",
    ".notice": "notice cookie cookies consent gdpr alert banner modal popup dialog disclaimer",
    ".advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo",
    ".form": "form search login signup subscribe newsletter share sharing social",
    ".comment": "comment comments reply replies respond responses discussion",
    ".topic": "",
}
# Ids inside an article are often generated from headings, so these common words may be a topic.
TOPIC_WORDS = (
    "discussion responses reply side rail foot social legal search consent related"
).split()
# Number of hash buckets for all other words in a class, id or role. Each is an additional step.
_OTHER_NAME_BUCKETS = 8

STEP_BITS = {step: 1 << index for index, step in enumerate([*TAG_STEPS, *NAME_STEPS])}
PATH_WIDTH = len(STEP_BITS) + _OTHER_NAME_BUCKETS


def step_mask(*steps: str) -> int:
    """Return the path bitmask with only the given steps set."""
    return sum(STEP_BITS[step] for step in steps)


NAME_BITS = step_mask(*NAME_STEPS)
ARTICLE_BITS = step_mask("article", "main", ".article", ".main")
HEADLINE_BITS = step_mask("title", "heading")
BOILERPLATE_BITS = NAME_BITS & ~ARTICLE_BITS | step_mask(
    "nav", "header", "footer", "aside", "dialog", "form", "control"
)

_TAG_BITS = {
    tag: STEP_BITS[step] for step, tags in TAG_STEPS.items() for tag in tags.split()
}
_NAME_BITS = {
    name: STEP_BITS[step]
    for step, names in NAME_STEPS.items()
    for name in names.split()
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_RELEVANT_ATTRIBUTES = {*_NAMING_ATTRIBUTES, "hidden", "style"}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names such as `has-sidebar` or `tag-social` do not describe the element itself.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
_BODY_SHARE = 0.8
# Python rejects integer strings with thousands of digits. Nine digits exceed any valid code point.
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{100})0*([0-9]{0,9})[0-9]*")


class Level(IntEnum):
    """The structural level of a named element in a path. The first matching level applies.

    A wrapper encloses the page's lead: the article headline, or else the leaf that most resembles
    article text. A body contains nearly all the non-heading text of the nearest enclosing article
    landmark.
    """

    WRAPPER = 0
    HEADING = 1
    BODY = 2
    PART = 3


class Leaf(NamedTuple):
    """A text node, including its surrounding whitespace.

    `path` is a bitmask of its ancestors' steps, and `names` holds the name steps split by `Level`.
    `climbed` and `descended` count the block elements exited and entered since the previous leaf.
    """

    text: str
    path: int
    opens_block: bool
    climbed: int
    descended: int
    names: tuple[int, ...] = (0,) * len(Level)


def parse_leaves(html: str) -> list[Leaf]:
    """Return leaves in document order, with character references decoded. Accepts any string."""
    parser = _LeafParser()
    parser.feed(_OVERLONG_CHAR_REF.sub(r"&#0\1", html))
    # Feed a final tag to flush buffered text. Closing the parser would emit unterminated markup
    # as text, and take quadratic time to do so.
    parser.feed("<wbr>")
    return _assign_levels(parser.leaves, parser.holders, parser.named)


def extract_block_texts(leaves: list[Leaf]) -> list[str]:
    """Return the text of each block, trimmed and with whitespace collapsed to single spaces."""
    blocks: list[list[str]] = []
    for leaf in leaves:
        if leaf.opens_block or not blocks:
            blocks.append([])
        blocks[-1].append(leaf.text)
    return [" ".join("".join(parts).split()) for parts in blocks]


@dataclass(slots=True)
class _NamedElement:
    """A landmark or an element with a recognised name, spanning `leaves[first:end]`."""

    parent: int
    steps: int
    in_heading: bool
    first: int
    end: int | None = None


class _Element(NamedTuple):
    tag: str
    path: int
    unseen: bool
    block: str
    depth: int
    holder: int


class _LeafParser(HTMLParser):
    """Tracks the stack of open elements and implicitly closes unclosed ones as a browser would.

    The `holder` of an element or leaf is the index in `named` of the nearest enclosing named
    element, or 0 for the document root.
    """

    def __init__(self) -> None:
        super().__init__()
        self.leaves: list[Leaf] = []
        self.holders: list[int] = []
        self.named = [_NamedElement(0, 0, False, 0)]
        self._open = [_Element("", 0, False, "", 0, 0)]
        self._open_tags = Counter()
        self._space = ""
        self._new_block = True
        self._after_break = False
        self._last_depth = self._shallowest = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (
            tag in _BLOCK_TAGS
            and not self._open[-1].unseen
            or tag == self._open[-1].block
        ):
            self._new_block = True
            while self._open[-1].block == "p" or self._open[
                -1
            ].block in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self._open[-1].block)
        if tag == "br" and not self._open[-1].unseen:
            # A single line break counts as whitespace; two in a row end the block.
            self._new_block |= self._after_break
            self._space, self._after_break = " ", True
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        relevant_attrs = tuple(
            attr for attr in attrs if attr[0] in _RELEVANT_ATTRIBUTES
        )
        parent = self._open[-1]
        steps, is_hidden = _classify_element(
            tag, relevant_attrs, bool(parent.path & ARTICLE_BITS)
        )
        # Some sites wrap the whole page in a form.
        inherited_path = (
            parent.path & ~STEP_BITS["form"] if steps & ARTICLE_BITS else parent.path
        )
        block, depth = (
            (tag, parent.depth + 1)
            if tag in _BLOCK_TAGS
            else (parent.block, parent.depth)
        )
        named_index = parent.holder
        is_hidden = parent.unseen or is_hidden
        if steps & (NAME_BITS | ARTICLE_BITS):
            in_heading = bool(_TAG_BITS.get(block, 0) & HEADLINE_BITS)
            self.named.append(
                _NamedElement(named_index, steps, in_heading, len(self.leaves))
            )
            named_index = len(self.named) - 1
        self._open.append(
            _Element(tag, inherited_path | steps, is_hidden, block, depth, named_index)
        )
        self._open_tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        # Browsers create an element for an unmatched `</br>` or `</p>`.
        if tag in ("br", "p") and not self._open_tags[tag]:
            self.handle_starttag(tag, [])
        while self._open_tags[tag]:
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed.holder != self._open[-1].holder:
                self.named[closed.holder].end = len(self.leaves)
            self._new_block |= closed.tag in _BLOCK_TAGS and not closed.unseen
            if closed.tag == tag:
                self._shallowest = min(self._shallowest, self._open[-1].depth)
                return

    def handle_data(self, data: str) -> None:
        parent = self._open[-1]
        if parent.unseen or not data:
            return
        if data.isspace():
            self._space = " "
            return
        depth_changes = (
            self._last_depth - self._shallowest,
            parent.depth - self._shallowest,
        )
        self.leaves.append(
            Leaf(self._space + data, parent.path, self._new_block, *depth_changes)
        )
        self.holders.append(parent.holder)
        self._space, self._new_block, self._after_break = "", False, False
        self._last_depth = self._shallowest = parent.depth

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(i, report)


def _assign_levels(
    leaves: list[Leaf], named_indices: list[int], named_elements: list[_NamedElement]
) -> list[Leaf]:
    lead_index = _find_lead_index(leaves)
    text_lengths = (
        0 if leaf.path & HEADLINE_BITS else len(leaf.text) for leaf in leaves
    )
    text_offsets = [0, *accumulate(text_lengths)]
    name_masks = [(0,) * len(Level)]
    landmark_sizes = [text_offsets[-1]]
    for element in named_elements[1:]:
        end = len(leaves) if element.end is None else element.end
        size = text_offsets[end] - text_offsets[element.first]
        landmark_size = landmark_sizes[element.parent]
        if element.first <= lead_index < end:
            level = Level.WRAPPER
        elif element.in_heading:
            level = Level.HEADING
        else:
            level = Level.BODY if size > _BODY_SHARE * landmark_size else Level.PART
        element_masks = list(name_masks[element.parent])
        element_masks[level] |= element.steps & NAME_BITS
        name_masks.append(tuple(element_masks))
        landmark_sizes.append(size if element.steps & ARTICLE_BITS else landmark_size)
    return [
        Leaf(*leaf[:-1], name_masks[named_index])
        for leaf, named_index in zip(leaves, named_indices)
    ]


def _find_lead_index(leaves: list[Leaf]) -> int:
    """Return the index of the lead leaf, or -1 if the page has neither a landmark nor a title."""
    title_bit = STEP_BITS["title"]
    link_bit = STEP_BITS["link"]

    def score_leaf(index: int) -> tuple:
        text, path = leaves[index][:2]
        penalty = (path & (BOILERPLATE_BITS | link_bit)).bit_count()
        return bool(path & ARTICLE_BITS), bool(path & title_bit), -penalty, len(text)

    candidates = (
        index
        for index, leaf in enumerate(leaves)
        if leaf.path & (ARTICLE_BITS | title_bit)
    )
    return max(candidates, key=score_leaf, default=-1)


@lru_cache(maxsize=4096)
def _classify_element(
    tag: str, attrs: tuple[tuple[str, str | None], ...], in_landmark: bool
) -> tuple[int, bool]:
    """Return the step bits an element adds to the path, and whether its text is hidden."""
    attr_values = {name: value or "" for name, value in attrs}
    steps = _TAG_BITS.get(tag, 0)
    for attribute in _NAMING_ATTRIBUTES:
        names = (
            token
            for token in attr_values.get(attribute, "").split()
            if not token.startswith(_MODIFIER_PREFIXES)
        )
        for word in map(str.lower, _NAME_WORD.findall(" ".join(names))):
            hashed_step = (
                len(STEP_BITS) + zlib.crc32(word.encode()) % _OTHER_NAME_BUCKETS
            )
            is_topic = in_landmark and attribute == "id" and word in TOPIC_WORDS
            steps |= (
                STEP_BITS[".topic"]
                if is_topic
                else _NAME_BITS.get(word, 1 << hashed_step)
            )
    is_display_none = (
        "display:none" in attr_values.get("style", "").replace(" ", "").lower()
    )
    return steps, tag in _HIDDEN_TAGS or "hidden" in attr_values or is_display_none
