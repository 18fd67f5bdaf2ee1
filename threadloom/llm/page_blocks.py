"""Split a web page into leaf text blocks and extract features from each block's ancestors and text."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

from threadloom.llm.crf import Chain

# HTML tags grouped by role.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Block tags that structure body text. All other block tags are treated as layout containers.
_TEXT_BLOCK_TAGS = _HEADINGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Page zones, with the tags and the class, id or role keywords that usually identify them.
CONTENT = "content"
_ZONE_TAGS = {
    "article": CONTENT,
    "main": CONTENT,
    "nav": "menu",
    "menu": "menu",
    "header": "header",
    "footer": "footer",
}
_ZONE_TAGS |= {"aside": "sidebar", "form": "form", "dialog": "notice"}
ZONE_WORDS = {
    "comments": "comment comments discussion disqus replies reply respond".split(),
    "advert": "ad ads adsbygoogle advert advertisement advertising promo promotion sponsor sponsored".split(),
    "notice": "alert consent cookie cookies gdpr modal notice paywall popup".split(),
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination share social toolbar".split(),
    "sidebar": "aside complementary recommended related side sidebar widget".split(),
    "form": "login newsletter search signup subscribe".split(),
    "footer": "contentinfo copyright foot footer legal".split(),
    "header": "banner header masthead topbar".split(),
    CONTENT: "article content entry main post story".split(),
}
# Names such as "has-sidebar" or "tag-social" describe an element's contents or topic, not its zone.
_ASIDE_NAME = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S+")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_LONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Context(NamedTuple):
    """Parser state inherited by the descendants of an open element."""

    tag: str = ""
    block_tag: str = "body"
    container: int = 0
    zones: tuple[str, ...] = ()
    ancestors: frozenset[str] = frozenset()
    linked: bool = False
    hidden: bool = False


class Block(NamedTuple):
    text: str
    link_share: float
    context: Context


@dataclass(frozen=True)
class Page:
    blocks: list[Block]

    @classmethod
    def parse(cls, html: str | None) -> Page:
        """Parse any string as HTML, decoding character references and collapsing whitespace within each block."""
        parser = _BlockParser()
        # HTMLParser fails on unknown marked sections (browsers treat them as comments) and overlong numeric references.
        parser.feed(_LONG_REFERENCE.sub(r"&#\1", (html or "").replace("<![", "<! [")))
        parser.close()
        return cls(parser.blocks)

    def marked_as_content(self) -> list[bool]:
        """Return, for each block, whether the markup places it in the content zone and no other."""
        return [block.context.zones == (CONTENT,) for block in self.blocks]

    def without_landmarks(self) -> Page:
        """Return a copy of the page with zones cleared and landmark tags replaced by ``div``."""

        def normalize_tag(tag: str) -> str:
            return "div" if tag in _ZONE_TAGS else tag

        def strip_landmarks(context: Context) -> Context:
            ancestors = frozenset(map(normalize_tag, context.ancestors))
            return context._replace(
                block_tag=normalize_tag(context.block_tag),
                zones=(),
                ancestors=ancestors,
            )

        return Page(
            [
                block._replace(context=strip_landmarks(block.context))
                for block in self.blocks
            ]
        )

    def chain(self) -> Chain:
        """Build the CRF chain: each block's features and whether it shares a container with the previous block."""
        non_link_chars = Counter()
        for block in self.blocks:
            non_link_chars[block.context.container] += len(block.text) * (
                1 - block.link_share
            )
        max_chars = max(non_link_chars.values(), default=0) or 1
        has_content = any(self.marked_as_content())
        has_zones = any(block.context.zones for block in self.blocks)
        default_zone = (
            "outside"
            if has_content
            else "remainder" if has_zones or len(non_link_chars) == 1 else "unmarked"
        )
        features = []
        same_container = []
        previous_container = None
        for text, link_share, context in self.blocks:
            zones = context.zones
            markup_features = [
                "bias",
                f"tag={context.block_tag}",
                f"zone={zones[-1] if zones else default_zone}",
                *(f"within={zone}" for zone in zones if zone != CONTENT),
                *(f"ancestor={tag}" for tag in sorted(context.ancestors)),
            ]
            text_features = [
                f"words={min((text.count(' ') + 1).bit_length(), 7)}",
                f"links={round(3 * link_share)}",
                f"sentence={text[-1] in '.!?。'}",
                f"copyright={'©' in text}",
                f"heading={context.block_tag in _HEADINGS}",
                f"container_prose={int(4 * non_link_chars[context.container] / max_chars)}",
            ]
            # Text features are more informative on pages without zone markup, so they get separate weights there.
            features.append(
                markup_features
                + (
                    text_features
                    if has_zones
                    else [f"unmarked_{name}" for name in text_features]
                )
            )
            same_container.append(context.container == previous_container)
            previous_container = context.container
        return Chain(features, same_container)


class _BlockParser(HTMLParser):
    """Linear-time parser that tracks open elements on a stack and closes them as leniently as a browser."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._stack, self._open = [Context()], Counter()
        self._texts: list[tuple[str, Context]] = []
        self._containers = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_implied_by(tag)
        elif tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._stack.append(self._inside(tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            closed_tag = None
            while closed_tag != tag:
                closed_tag = self._stack.pop().tag
                self._open[closed_tag] -= 1
                if closed_tag in _BLOCK_TAGS and not self._stack[-1].hidden:
                    self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].hidden:
            self._texts.append((data, self._stack[-1]))

    def close(self) -> None:
        """Flush the last block, discarding any truncated tag or comment at the end of the input."""
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            super().close()
        self._end_block()

    def _end_implied_by(self, tag: str) -> None:
        current = self._stack[-1]
        if current.hidden and current.tag != current.block_tag:
            return
        self._end_block()
        for implied_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            if self._stack[-1].block_tag == implied_tag:
                self.handle_endtag(implied_tag)

    def _inside(self, tag: str, attrs: dict[str, str | None]) -> Context:
        _, block_tag, container, zones, ancestors, linked, hidden = self._stack[-1]
        zone = _detect_zone(tag, attrs, "article" in ancestors)
        if tag in _BLOCK_TAGS:
            block_tag, ancestors = tag, ancestors | {tag}
            # Ancestors of <main>, and a form around an <article>, are only page wrappers, so discard their zones.
            zones = (
                () if tag == "main" or (tag, zones) == ("article", ("form",)) else zones
            )
            zones = (
                (*(outer for outer in zones if outer != zone), zone) if zone else zones
            )
            if tag not in _TEXT_BLOCK_TAGS:
                container = self._containers = self._containers + 1
        elif zone == "advert":
            hidden = True
        skip_text = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attrs
            or "display:none" in (attrs.get("style") or "").replace(" ", "")
        )
        return Context(
            tag,
            block_tag,
            container,
            zones,
            ancestors,
            linked or tag == "a",
            hidden or skip_text,
        )

    def _end_block(self) -> None:
        fragments, self._texts = self._texts, []
        if text := " ".join("".join(data for data, _ in fragments).split()):
            sizes = [(len(data.strip()), context.linked) for data, context in fragments]
            link_share = sum(size for size, linked in sizes if linked) / sum(
                size for size, _ in sizes
            )
            self.blocks.append(Block(text, link_share, fragments[0][1]))


def _detect_zone(
    tag: str, attrs: dict[str, str | None], in_article: bool
) -> str | None:
    """Infer an element's zone from its markup. A header in an article holds its title, so it gets no separate zone."""
    zone = _ZONE_TAGS.get(tag)
    if attrs and tag not in ("html", "body") and zone in (None, CONTENT):
        attr_values = " ".join(
            attrs.get(name) or "" for name in ("class", "id", "role")
        )
        words = {
            word.lower()
            for word in _NAME_WORD.findall(_ASIDE_NAME.sub("", attr_values))
        }
        zone = next(
            (
                candidate
                for candidate, keywords in ZONE_WORDS.items()
                if not words.isdisjoint(keywords)
            ),
            zone,
        )
    return None if zone == "header" and in_article else zone
