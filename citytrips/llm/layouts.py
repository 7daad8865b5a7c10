"""Generate labeled training pages by placing a source page's words in a random layout.

Training only on pages whose markup identifies the main content makes a model rely on that markup.
These pages use semantic tags, descriptive class names or neither, so it also learns structure.
"""

from __future__ import annotations

from html import escape
from random import Random

from citytrips.llm.dom import BOILERPLATE_WORDS, CONTENT_WORDS

MARKUP_STYLES = (
    "semantic",
    "semantic",
    "named",
    "named",
    "mixed",
    "mixed",
    "bare",
    "cells",
)


class SyntheticPage:
    """A randomly generated page: its ``html`` and the ``main_blocks`` an extractor should find."""

    def __init__(self, words: list[str], rng: Random):
        self._words = words
        self._random = rng
        self._style = rng.choice(MARKUP_STYLES)
        self.main_blocks: list[str] = []
        body = self._some(0.15, self._menu, self._notice) + self._article()
        body += self._some(
            0.35, self._comments, self._teasers, self._notice, self._form
        )
        if self._chance(0.5):
            body = self._box("main", CONTENT_WORDS, body)
        body = self._some(0.2, self._sidebar) + body + self._some(0.4, self._sidebar)
        page = self._some(
            0.6, self._masthead, self._menu, self._notice
        ) + self._wrapped(body)
        footer = self._some(0.2, self._notice) + self._some(0.85, self._footer)
        if self._style == "cells":
            page = f"<table><tr>{page}"
            footer = f"<tr>{footer}</table>"
        self.html = self._wrapped(page + footer)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, probability: float, *builders) -> str:
        shuffled = self._random.sample(builders, len(builders))
        return "".join(build() for build in shuffled if self._chance(probability))

    def _many(self, min_count: int, max_count: int, build) -> str:
        return "".join(
            build() for _ in range(self._random.randint(min_count, max_count))
        )

    def _text(self, max_words: int) -> str:
        start = self._random.randrange(len(self._words))
        count = self._random.randint(1, max_words)
        return " ".join(
            self._words[(start + i) % len(self._words)] for i in range(count)
        )

    def _element(self, tag: str, max_words: int) -> str:
        return f"<{tag}>{escape(self._text(max_words))}</{tag}>"

    def _wrapped(self, inner: str) -> str:
        css_class = self._random.choice(
            ["wrap", "page", "row", "page with-sidebar", "site-content"]
        )
        return (
            self._wrapped(f'<div class="{css_class}">{inner}</div>')
            if self._chance(0.25)
            else inner
        )

    def _box(self, tag: str, css_classes: set[str], inner: str) -> str:
        style = self._style
        if style == "cells":
            return (
                f"<td><table><tr>{inner}</table></td>"
                if "<td" in inner
                else f"<td>{inner}</td>"
            )
        if style == "mixed":
            style = self._random.choice(["semantic", "named", "named", "bare"])
        has_class_hint = (
            style == "named"
            or style == "semantic"
            and (tag == "div" or self._chance(0.3))
        )
        css_class = self._random.choice(sorted(css_classes)) if has_class_hint else "x"
        if has_class_hint and self._chance(0.2):
            css_class += "-" + self._random.choice(sorted(CONTENT_WORDS))
        tag = tag if style == "semantic" else "div"
        return f'<{tag} class="{css_class}">{inner}</{tag}>'

    def _links(self, max_words: int) -> str:
        if self._chance(0.3):
            return self._many(2, 8, lambda: self._element("a", max_words) + " | ")
        return (
            "<ul>"
            + self._many(2, 8, lambda: f"<li>{self._element('a', max_words)}</li>")
            + "</ul>"
        )

    def _remark(self, max_words: int) -> str:
        text = escape(self._text(max_words)) + self._some(
            0.25, lambda: " " + self._element("a", 3)
        )
        return f"<p>{text}</p>" if self._chance(0.5) else text

    def _caption(self) -> str:
        return self._some(0.5, lambda: self._element("h3", 4))

    def _menu(self) -> str:
        return self._box("nav", BOILERPLATE_WORDS, self._links(2))

    def _masthead(self) -> str:
        site_name = self._element(self._random.choice(["a", "div", "p", "h1"]), 6)
        return self._box(
            "header", {"header", "masthead"}, site_name + self._some(0.5, self._menu)
        )

    def _notice(self) -> str:
        button = self._some(0.3, lambda: self._element("button", 2))
        return self._box("div", BOILERPLATE_WORDS, self._remark(40) + button)

    def _form(self) -> str:
        return f"<form>{self._remark(20)}<input>{self._element('button', 2)}</form>"

    def _teasers(self) -> str:
        return self._box("aside", BOILERPLATE_WORDS, self._caption() + self._links(10))

    def _sidebar(self) -> str:
        inner = (
            self._caption()
            + self._remark(80)
            + self._some(0.4, self._teasers, self._notice)
        )
        return self._box("aside", BOILERPLATE_WORDS, inner)

    def _comments(self) -> str:
        tag = self._random.choice(["div", "div", "article", "li"])
        author_tag = self._random.choice(["b", "div", "a"])
        max_words = self._random.choice([20, 60, 150])

        def build_comment():
            author = self._some(0.7, lambda: self._element(author_tag, 2))
            return self._box(
                tag, {"comment", "item"}, author + self._element("p", max_words)
            )

        return self._box(
            "div", BOILERPLATE_WORDS, self._caption() + self._many(1, 6, build_comment)
        )

    def _footer(self) -> str:
        links = self._some(0.4, lambda: self._links(2))
        return self._box("footer", BOILERPLATE_WORDS, self._remark(40) + links)

    def _main(self, tag: str, max_words: int) -> str:
        self.main_blocks.append(self._text(max_words))
        words = escape(self.main_blocks[-1]).split()
        if len(words) > 2 and self._chance(0.3):
            index = self._random.randrange(len(words))
            inline_tag = self._random.choice("ab")
            words[index] = f"<{inline_tag}>{words[index]}</{inline_tag}>"
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _passage(self, tag: str, max_words: int) -> str:
        def build_list():
            return "<ul>" + self._many(2, 5, lambda: self._main("li", 20)) + "</ul>"

        def build_table():
            rows = self._many(
                2, 3, lambda: "<tr>" + self._many(2, 3, lambda: self._main("td", 5))
            )
            return f"<table>{rows}</table>"

        def build_ad():
            css_class = self._random.choice(sorted(BOILERPLATE_WORDS))
            return f'<div class="{css_class}">{self._remark(40)}</div>'

        extras = (
            lambda: self._main("h2", 8),
            lambda: self._main("blockquote", 50),
            lambda: f"<blockquote>{self._main('p', 50)}</blockquote>",
            lambda: f"<aside>{self._remark(40)}</aside>",
        )
        return self._main(tag, max_words) + self._some(
            0.025, *extras, build_list, build_table, build_ad, build_ad
        )

    def _article(self) -> str:
        tag = self._random.choice(["p"] * 7 + ["div"])
        max_words = self._random.choice([12, 60, 150, 150])
        title = self._some(
            0.9, lambda: self._main(self._random.choice(["h1"] * 5 + ["h2"]), 12)
        )
        if self._style == "semantic" and self._chance(0.2):
            title = f"<header>{title}</header>"

        def build_passages(max_count):
            return self._many(1, max_count, lambda: self._passage(tag, max_words))

        def build_section():
            return f"<section>{self._main('h2', 8)}{build_passages(4)}</section>"

        if self._chance(0.15):
            body = self._many(1, 4, build_section)
        elif self._chance(0.12):
            body = self._main("span", 2 * max_words)
        else:
            body = build_passages(self._random.choice([2, 6, 14]))
        if self._chance(0.3):
            body = self._box("div", CONTENT_WORDS, body)
        extras = self._some(0.07, self._teasers, self._form, self._comments, self._menu)
        return self._box("article", CONTENT_WORDS, title + body + extras)
