"""Parse an HTML page into text blocks and the tree of layout regions that contain them."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# Elements with no content, and elements whose content is not body text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Layout containers, and block elements that only hold text within a container.
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header main menu nav ol section table td"
    " tr ul".split()
)
TEXT_BLOCK_TAGS = frozenset(
    "address blockquote br caption dd dt figcaption h1 h2 h3 h4 h5 h6 hgroup hr legend li p pre summary th".split()
)
# Tags, ARIA roles and class or id tokens that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer"
    " header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share"
    " sidebar social sponsor sponsored subscribe widget".split()
)
# Tokens that only describe the position or form of boilerplate, as in "top-banner" and "related-posts".
LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box buttons container content global inner item items left links list main"
    " page panel post posts reader right section site slot stories text thread top unit user wrap wrapper".split()
)
HEADING_TAGS = frozenset("caption dt h1 h2 h3 h4 h5 h6 th".split())
# Region weights based on markup alone, in order: a boilerplate tag or role; a form, user comment or full boilerplate
# class or id; a region outside the page's marked-up article; and a class or id that only contains a boilerplate token.
FURNITURE_WEIGHT = 0.0
NAMED_WEIGHT = 0.1
OUTSIDE_WEIGHT = 0.25
SUSPECT_WEIGHT = 0.75

# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
_WHITE_SPACE = re.compile(r"\s+")


@dataclass(eq=False)
class Region:
    """A layout element, identified among its siblings by ``label``. ``layout`` lists its blocks' labels in order."""

    label: str
    parent: "Region | None" = None
    # ``article`` or ``main``, if the element has that tag or role.
    landmark: str | None = None
    # The weight implied by the element's own markup, and its enclosing landmarks, including its own.
    hint: float = 1.0
    within: frozenset[str] = frozenset()
    children: dict[str, "Region"] = field(default_factory=dict)
    namesakes: Counter = field(default_factory=Counter)
    layout: list[str] = field(default_factory=list)
    # The non-link character count, and whether the region contains an <h1>. Both include descendant regions.
    prose: int = 0
    titled: bool = False
    weight: float = 1.0


class TextBlock(NamedTuple):
    """Text between two block boundaries, with character references decoded and whitespace collapsed."""

    region: Region
    text: str
    link_chars: int
    is_heading: bool


class _Element(NamedTuple):
    tag: str
    region: Region
    unseen: bool
    in_link: bool
    # Index of the innermost open block in the stack of open elements.
    block: int


def outline(html: str) -> tuple[list[Region], list[TextBlock]]:
    """Parse a page into regions (parents first) and text blocks (in document order). Tolerates malformed HTML."""
    parser = _OutlineParser()
    parser.feed(html)
    parser.close()
    _assign_region_weights(parser.regions)
    return parser.regions, parser.blocks


class _OutlineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.regions, self.blocks = [Region("body")], []
        self._open = [
            _Element("", self.regions[0], unseen=False, in_link=False, block=0)
        ]
        self._open_tags: Counter = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in TEXT_BLOCK_TAGS or tag in CONTAINER_TAGS
        if is_block and tag != "br":
            self._end_implied(tag)
        parent = self._open[-1]
        if is_block and not parent.unseen:
            self._end_block()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = parent.unseen or tag in NON_TEXT_TAGS or _is_hidden(attributes)
        region = (
            self._region_of(tag, attributes, parent.region)
            if is_block and not is_hidden
            else parent.region
        )
        region.titled |= tag == "h1" and not is_hidden
        block_index = (
            len(self._open) if is_block or tag in NON_TEXT_TAGS else parent.block
        )
        self._open.append(
            _Element(
                tag,
                region,
                is_hidden,
                parent.in_link or (tag == "a" and "href" in attributes),
                block_index,
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            if tag == "p" and not self._open[-1].unseen:
                self._end_block()
            return
        index = next(
            i for i in reversed(range(len(self._open))) if self._open[i].tag == tag
        )
        if self._open[index].block == index or self._open[-1].block < index:
            self._close_from(index)
        else:
            # Closing an inline element inside a nested block, as in <a><p>one</a> two</p>, leaves that block open.
            parent = self._open[index - 1]
            descendants = self._open[index + 1 :]
            self._open_tags[tag] -= 1
            self._open[index:] = [
                parent._replace(tag=""),
                *(element._replace(in_link=parent.in_link) for element in descendants),
            ]

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if element.in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. Some versions of the base class raise an error instead."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_implied(self, tag: str) -> None:
        while (
            block := self._open[self._open[-1].block]
        ).tag == "p" or block.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close_from(block.block)

    def _close_from(self, index: int) -> None:
        if self._open[index].block == index and not self._open[index].unseen:
            self._end_block()
        while len(self._open) > index:
            self._open_tags[self._open.pop().tag] -= 1

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            is_heading = self._open[self._open[-1].block].tag in HEADING_TAGS
            block = TextBlock(
                self._open[-1].region,
                text,
                min(self._link_chars, len(text)),
                is_heading,
            )
            block.region.prose += len(text) - block.link_chars
            self.blocks.append(block)
        self._parts, self._link_chars = [], 0

    def _region_of(
        self, tag: str, attributes: dict[str, str], parent: Region
    ) -> Region:
        name_tokens = _tokenize_id_and_classes(attributes)
        role = attributes.get("role", "").strip().lower()
        landmark = next(
            (kind for kind in ("article", "main") if kind in (tag, role)), None
        )
        markup_weight = _get_markup_weight(tag, role, name_tokens, parent.within)
        label = ".".join([tag, *sorted(set().union(*name_tokens))]) + (
            f"[{role}]" if role else ""
        )
        parent.layout.append(label)

        # A paragraph or heading belongs to its enclosing region unless its class marks it as boilerplate.
        is_layout_container = tag in CONTAINER_TAGS and (
            name_tokens or "article" not in parent.within
        )
        if not (is_layout_container or landmark or markup_weight < SUSPECT_WEIGHT):
            return parent
        parent.namesakes[label] += 1
        if not name_tokens or landmark:
            label += f":{parent.namesakes[label]}"
        if label not in parent.children:
            parent.children[label] = Region(
                label,
                parent,
                landmark,
                markup_weight,
                parent.within | {landmark} - {None},
            )
            self.regions.append(parent.children[label])
        return parent.children[label]


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = (
        _WHITE_SPACE.sub("", attributes["style"].lower())
        if "style" in attributes
        else ""
    )
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


def _tokenize_id_and_classes(attributes: dict[str, str]) -> list[set[str]]:
    """Return a token set for each class and the id of an element. Digits are dropped since they vary across pages."""
    if not attributes:
        return []
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    return [
        tokens
        for name in names
        if (
            tokens := {
                word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)
            }
        )
    ]


def _get_markup_weight(
    tag: str, role: str, name_tokens: list[set[str]], ancestor_landmarks: frozenset[str]
) -> float:
    # A header inside an article or main landmark holds the title, so it is not boilerplate.
    exempt = {"header"} if ancestor_landmarks else set()
    if tag in BOILERPLATE_TAGS and tag not in exempt or role in BOILERPLATE_ROLES:
        return FURNITURE_WEIGHT
    flagged_names = [
        tokens
        for tokens in name_tokens
        if not BOILERPLATE_WORDS.isdisjoint(tokens - exempt)
    ]
    has_boilerplate_name = tag not in HEADING_TAGS and any(
        tokens - BOILERPLATE_WORDS <= LAYOUT_WORDS for tokens in flagged_names
    )
    # By HTML convention, a nested article is a user comment.
    if (
        has_boilerplate_name
        or tag == "form"
        or (tag == "article" and "article" in ancestor_landmarks)
    ):
        return NAMED_WEIGHT
    return SUSPECT_WEIGHT if flagged_names else 1.0


def _assign_region_weights(regions: list[Region]) -> None:
    """Assign each region the minimum markup weight of the region and its ancestors."""
    root = regions[0]
    for region in reversed(regions[1:]):
        if region.hint > FURNITURE_WEIGHT:
            region.parent.prose += region.prose
            region.parent.titled |= region.titled
    for region in regions[1:]:
        # Do not penalize a whole-page wrapper, which may be a form or have a class like "with-sidebar".
        wraps_page = (
            region.titled == root.titled
            and region.prose > (0.5 if region.titled else 0.9) * root.prose
        )
        region.weight = min(
            region.parent.weight, 1.0 if wraps_page and region.hint else region.hint
        )

    landmarks = (
        region for region in regions if region.landmark and region.weight > NAMED_WEIGHT
    )
    if candidates := [
        region for region in landmarks if region.titled or 3 * region.prose > root.prose
    ]:
        content_regions = {
            max(
                candidates,
                key=lambda region: (
                    region.titled,
                    region.landmark == "article",
                    region.prose,
                ),
            )
        }
        for region in regions:
            if region.parent in content_regions:
                content_regions.add(region)
            elif region not in content_regions:
                region.weight = min(region.weight, OUTSIDE_WEIGHT)
