"""Generate labelled synthetic pages with filler text to cover common layouts missing from the training sample."""

from __future__ import annotations

import random
import string

from threadloom.llm.page_blocks import CONTENT, ZONE_WORDS

_TAGS_BY_ZONE = {
    CONTENT: ("article", "main"),
    "menu": ("nav",),
    "header": ("header",),
    "footer": ("footer",),
}
_TAGS_BY_ZONE |= {"sidebar": ("aside",), "form": ("form",)}


def generate_layout_examples(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``(html, main text)`` pairs for pages whose zones are marked by tags, by classes, or not at all."""
    rng = random.Random(seed)
    return [
        _PageGenerator(rng, ("tags", "classes", "plain")[i % 3]).page()
        for i in range(count)
    ]


class _PageGenerator:
    def __init__(self, rng: random.Random, style: str) -> None:
        self._chance, self._style = rng, style

    def page(self) -> tuple[str, str]:
        article, lines = self._article()
        if self._chance.random() < 0.1:
            return article, "\n".join(lines)
        main_html = (
            self._some("sidebar")
            + article
            + self._some("advert", "comments", "form", "sidebar")
        )
        if self._chance.random() < 0.4:
            main_html = self._wrap(CONTENT, main_html)
        body = (
            self._some("notice", "header", "menu", "advert")
            + main_html
            + self._some("unnamed", "footer", "notice")
        )
        return f"<html><body>{body}</body></html>", "\n".join(lines)

    def _article(self) -> tuple[str, list[str]]:
        lines = [self._words(2, 12)] if self._chance.random() < 0.8 else []
        parts = [f"<h1>{title}</h1>" for title in lines]
        templates = [
            *["<p>{}</p>"] * 10,
            *(
                "<h2>{}</h2>",
                "<h3>{}</h3>",
                "<ul><li>{}</li></ul>",
                "<ol><li>{}</li></ol>",
                "<pre>{}</pre>",
                "<div>{}</div>",
            ),
            *(
                "<blockquote><p>{}</p></blockquote>",
                "<table><tr><td>{}</td></tr></table>",
                "<section><p>{}</p></section>",
            ),
        ]
        for template in self._chance.choices(templates, k=self._chance.randint(1, 9)):
            is_short = "<p>" not in template or self._chance.random() < 0.2
            lines.append(
                self._words(1, 10) + self._chance.choice(["", "."])
                if is_short
                else self._words(12, 90) + "."
            )
            is_link = self._style != "plain" and self._chance.random() < 0.05
            parts.append(
                template.format(f"<a>{lines[-1]}</a>" if is_link else lines[-1])
            )
            if self._style != "plain" and self._chance.random() < 0.2:
                parts.append(
                    self._part(
                        self._chance.choice(
                            [
                                "advert",
                                "sidebar",
                                "menu",
                                "form",
                                "notice",
                                "comments",
                                "footer",
                            ]
                        )
                    )
                )
        html = "".join(parts)
        return (
            self._chance.choice(
                [html, f"<div>{html}</div>", *[self._wrap(CONTENT, html)] * 5]
            ),
            lines,
        )

    def _some(self, *zones: str) -> str:
        return "".join(
            self._part(zone) for zone in zones if self._chance.random() < 0.55
        )

    def _part(self, zone: str) -> str:
        links = [
            f"<a>{self._words(1, 5)}</a>" for _ in range(self._chance.randint(2, 5))
        ]
        links_html = self._chance.choice(
            [f"<ul><li>{'<li>'.join(links)}</ul>", " | ".join(links)]
        )
        filler = self._words(
            2, 20 if self._style == "plain" else 80
        ) + self._chance.choice(["", "."])
        filler = self._chance.choice([filler, f"<p>{filler}</p>"])
        heading = "<{0}>{1}</{0}>".format(
            self._chance.choice(["h2", "h3", "h4"]), self._words(1, 3)
        )
        reply = self._chance.choice(
            [
                "<div><p>{}.</p></div>",
                "<article>{}.</article>",
                '<div class="post">{}.</div>',
            ]
        )
        reply = "<div><p>{}.</p></div>" if self._style == "plain" else reply
        replies = "".join(reply.format(self._words(4, 40)) for _ in links)
        variants_by_zone = {
            "menu": [links_html],
            "header": [f"<h1>{links[0]}</h1>", links_html + filler, filler],
            "sidebar": [heading + links_html, heading + filler, filler],
            "footer": [f"<p>&copy; {self._words(2, 12)}</p>", links_html, filler],
            "comments": [heading + replies, replies],
        }
        return self._wrap(
            zone, self._chance.choice(variants_by_zone.get(zone, [filler]))
        )

    def _wrap(self, zone: str, inner_html: str) -> str:
        if self._style == "plain" or zone not in ZONE_WORDS:
            return f"<div>{inner_html}</div>"
        if self._style == "tags" and zone in _TAGS_BY_ZONE:
            return "<{0}>{1}</{0}>".format(
                self._chance.choice(_TAGS_BY_ZONE[zone]), inner_html
            )
        tag = self._chance.choice(["div", "div", "section"])
        return f'<{tag} class="{self._chance.choice(ZONE_WORDS[zone])}">{inner_html}</{tag}>'

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._chance.randint(min_words, max_words)
        return " ".join(
            "".join(self._chance.choices(string.ascii_lowercase, k=5))
            for _ in range(count)
        )
