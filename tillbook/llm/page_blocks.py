"""Parse a web page into leaf text blocks and extract features for classifying them."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tag groups: block-level elements, void elements (no end tag), elements whose text is never
# rendered as prose, and elements that are implicitly closed by a sibling or a new block.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Page regions and the keywords that identify them in tags, classes, ids and roles.
REGION_KEYWORDS = {
    "comments": "comment comments commentlist reply replies respond responses discussion disqus",
    "advert": "ad ads adv advert adverts advertisement advertising sponsor sponsored promo banner",
    "notice": "cookie cookies consent gdpr notice alert popup modal dialog disclaimer paywall",
    "extras": "related recommended popular trending share sharing social tags newsletter subscribe",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar",
    "side": "aside sidebar side widget widgets complementary rail",
    "footer": "footer foot contentinfo copyright legal colophon bottom",
    "header": "header masthead topbar top logo",
    "form": "form search login signup",
    "article": "article main content post entry story text body prose",
}
# Region paths in which an article's own title can appear.
TITLE_REGIONS = ((), ("article",), ("article", "header"))
_REGION_BY_KEYWORD = {
    word: region for region, words in REGION_KEYWORDS.items() for word in words.split()
}
# Modifier classes such as "has-comments", "tag-social" or "border-top" do not identify a region.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|is|no|tag|category|type|border|margin|padding|align)[-_]\S*"
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Separators between menu links do not count as unlinked text.
_SEPARATORS = " \t\r\n\xa0|·•»›>/-"
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class _ElementContext(NamedTuple):
    """Parser state for an open element, including state inherited from its ancestors."""

    tag: str = ""
    block_tag: str = "body"
    depth_of_block: int = 0
    # IDs of the nearest enclosing block elements, innermost first; the page root is 0.
    lineage: tuple[int, ...] = (0, 0)
    tags: frozenset[str] = frozenset()
    regions: tuple[str, ...] = ()
    # ID of the nearest enclosing ``<article>``, or 0 if there is none.
    article: int = 0
    linked: bool = False
    unseen: bool = False


@dataclass
class Block:
    """The text between two block boundaries, with its link density and DOM context."""

    text: str
    link_share: float
    place: _ElementContext


def parse_leaf_blocks(html: str | None) -> list[Block]:
    """Return the non-empty blocks in page order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Browsers treat any "<![" outside XML as a comment, but HTMLParser rejects some of them.
    parser.feed((html or "").replace("<![", "<! ["))
    parser.close()
    return parser.blocks


def find_page_titles(blocks: list[Block]) -> list[Block]:
    """Return the ``<h1>`` blocks, falling back to the first ``<h2>`` in :data:`TITLE_REGIONS`.

    A heading whose only region is a header is treated as the site name and skipped.
    """
    h1_blocks = [
        b
        for b in blocks
        if b.place.block_tag == "h1" and b.place.regions != ("header",)
    ]
    h2_blocks = [
        b
        for b in blocks
        if b.place.block_tag == "h2" and b.place.regions in TITLE_REGIONS
    ]
    return h1_blocks or h2_blocks[:1]


def extract_block_features(blocks: list[Block]) -> list[list[str]]:
    """Return the names of the active features for each block of a page."""
    unlinked_chars = Counter()
    for block in blocks:
        unlinked_chars[block.place.lineage[1]] += len(block.text) * (
            1 - block.link_share
        )
    max_unlinked_chars = max(unlinked_chars.values(), default=0)
    titles = [block.place for block in find_page_titles(blocks)]
    titled_articles = {context.article for context in titles} - {0}
    has_article_region = any("article" in block.place.regions for block in blocks)

    def build_features(block: Block, title_relation: str) -> list[str]:
        context, text = block.place, block.text
        nearest_region = (
            context.regions[-1]
            if context.regions
            else f"none, article marked {has_article_region}"
        )
        below_title = bool(title_relation)
        article_status = (
            "titled" if context.article in titled_articles else bool(context.article)
        )
        base_features = [
            f"tag {context.block_tag}",
            f"words {min(text.count(' ').bit_length(), 6)}",
            f"links {int(block.link_share * 3 + 0.7)}",
            f"sentence {text[-1] in '.!?:。'}",
            f"standing {title_relation}",
            f"below title {below_title}, page has one {bool(titles)}",
            f"prose around {int(3 * unlinked_chars[context.lineage[1]] / (max_unlinked_chars or 1))}",
            f"copyright {'©' in text}",
        ]
        return [
            f"nearest {nearest_region}, below title {below_title or not titles}",
            f"nearest {nearest_region}, {base_features[0]}, below title {below_title or not titles}",
            f"path {context.regions[-2:]}, title {context.block_tag == 'h1'}, article marked {has_article_region}",
            f"in article {article_status}, one titled {bool(titled_articles)}, below title {below_title}",
            *(
                f"{feature}, in a region {bool(context.regions)}"
                for feature in base_features
            ),
            *(f"within {region}" for region in context.regions),
            *(f"under {tag}" for tag in context.tags),
        ]

    return list(map(build_features, blocks, _get_title_relations(blocks, titles)))


def _get_title_relations(
    blocks: list[Block], titles: list[_ElementContext]
) -> list[str]:
    """Return each block's relation to its title, or an empty string outside any title's scope.

    A title's scope is its ``<article>`` or the nearest ancestor, excluding its own header, that
    contains another block. The scope is the whole page only if the title is a direct child of it.
    """
    block_counts = Counter(
        element for block in blocks for element in block.place.lineage
    )
    is_wrapped = {}
    for title in titles:
        ancestors = title.lineage[1 + (title.regions[-1:] == ("header",)) :]
        title_scope = next(
            (e for e in ancestors if block_counts[e] > 1 or e == title.article),
            ancestors[-1],
        )
        if title_scope or not ancestors[0]:
            is_wrapped[title_scope] = title_scope != ancestors[0]

    scopes, unlinked_chars = [], Counter()
    for block in blocks:
        scopes.append(next((e for e in block.place.lineage if e in is_wrapped), None))
        unlinked_chars[scopes[-1]] += len(block.text) * (1 - block.link_share)
    largest_scope = max(is_wrapped, key=unlinked_chars.__getitem__, default=None)

    def format_relation(block: Block, scope: int) -> str:
        is_direct_child = scope == block.place.lineage[1]
        return f"beside {is_direct_child}, fullest {scope == largest_scope}, wrapped {is_wrapped[scope]}"

    return [
        "" if scope is None else format_relation(block, scope)
        for block, scope in zip(blocks, scopes)
    ]


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_ElementContext()]
        self._open_tags = Counter()
        self._elements = 0
        self._begin_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self._end_block()
        while tag in _BLOCK_TAGS and tag != "br" and self._is_closed_by(tag):
            self._close_from(self._open[-1].depth_of_block)
        if tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            self._open.append(self._place_of(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self._end_block()
        if self._open_tags[tag]:
            depth = len(self._open) - 1
            while self._open[depth].tag != tag:
                depth -= 1
            # A misnested inline end tag must not close the blocks opened inside its element.
            if (
                tag in _BLOCK_TAGS
                or tag in _NON_CONTENT_TAGS
                or depth > self._open[-1].depth_of_block
            ):
                self._close_from(depth)

    def handle_data(self, data: str) -> None:
        context = self._open[-1]
        if not context.unseen:
            self._pieces.append(data)
            self._chars_by_linked[context.linked] += len(data.strip(_SEPARATORS))
            if self._first_place is None and not data.isspace():
                self._first_place = context

    def close(self) -> None:
        super().close()
        self._end_block()

    def _is_closed_by(self, tag: str) -> bool:
        current_tag = self._open[-1].block_tag
        return current_tag == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ())

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._open_tags[self._open.pop().tag] -= 1

    def _place_of(self, tag: str, attributes: dict[str, str | None]) -> _ElementContext:
        parent = self._open[-1]
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        in_link = parent.linked or tag == "a"
        is_ignored = parent.unseen or is_hidden or tag in _NON_CONTENT_TAGS
        if tag not in _BLOCK_TAGS:
            return _ElementContext(tag, *parent[1:-2], in_link, is_ignored)

        names = " ".join(
            [tag, *(attributes.get(name) or "" for name in ("class", "id", "role"))]
        )
        tokens = _NAME_TOKEN_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names))
        matched_regions = {_REGION_BY_KEYWORD.get(token.lower()) for token in tokens}
        regions = parent.regions
        if region := next(
            (region for region in REGION_KEYWORDS if region in matched_regions), None
        ):
            regions = (
                *(inherited for inherited in regions if inherited != region),
                region,
            )
        self._elements += 1
        lineage = self._elements, *parent.lineage[:7]
        article_id = self._elements if tag == "article" else parent.article
        block_fields = (
            tag,
            len(self._open),
            lineage,
            parent.tags | {tag},
            regions,
            article_id,
        )
        return _ElementContext(tag, *block_fields, in_link, is_ignored)

    def _begin_block(self) -> None:
        self._pieces, self._chars_by_linked, self._first_place = [], [0, 0], None

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                unlinked_chars, linked_chars = self._chars_by_linked
                self.blocks.append(
                    Block(
                        text,
                        linked_chars / (unlinked_chars + linked_chars or 1),
                        self._first_place,
                    )
                )
            self._begin_block()
