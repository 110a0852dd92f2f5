"""Generate synthetic training pages by rendering sampled text in random layouts.

A sample may cover only a few page designs. Synthetic pages add the components it may lack, such as
sidebars, forms and reader comments, along with many variations of article markup.
"""

import random
from collections.abc import Callable, Sequence
from html import escape
from string import ascii_lowercase

from ledgerlens.llm.html_blocks import CONTENT_CUES, BOILERPLATE_CUES

_MENU_CUES = ("<nav>", "breadcrumb", "menu", "nav", "navbar", "navigation")
_HEADER_CUES = ("<header>", "banner", "header", "masthead")
_SIDEBAR_CUES = ("<aside>", "complementary", "related", "sidebar", "widget")
_COMMENT_CUES = ("comment", "comments", "replies")
# A single comment is often marked up like an article, but never as the page's <main> element.
_REPLY_CUES = (*(cue for cue in CONTENT_CUES if cue != "<main>"), *_COMMENT_CUES)
_FOOTER_CUES = ("<footer>", "contentinfo", "footer")

# Boilerplate phrases that commonly appear around articles.
_NOTICES = (
    "Advertisement",
    "All rights reserved",
    "Copyright ©",
    "Privacy policy and terms of use",
    "Share this on social media",
    "Sign in or register",
    "Sponsored: buy now",
    "Subscribe to our newsletter",
    "We use cookies. Accept all cookies",
)
_COMMENT_HEADINGS = ("Comments", "Leave a reply", "Reader comments", "Responses")

_MAX_TEXT_LENGTH = 600


class SyntheticPageGenerator:
    """Generates pages whose markup provides ground-truth labels for the article blocks."""

    def __init__(self, words: Sequence[str], seed: int = 0) -> None:
        self._random = random.Random(seed)
        self._borrowed = words
        self._names = [self._name() for _ in range(5_000)]
        self._words: Sequence[str] = ()

    def page(self) -> str:
        """Generate the HTML of a random page."""
        self._words = self._vocabulary()
        body = self._bare_body() if self._chance(0.25) else self._full_body()
        return f"<html><body>{body}</body></html>" if self._chance(0.8) else body

    def _vocabulary(self) -> Sequence[str]:
        """Return the sampled words or a random per-page vocabulary, to avoid spurious word features."""
        if len(self._borrowed) > _MAX_TEXT_LENGTH and self._chance(0.5):
            return self._borrowed
        random_words = self._random.sample(self._names, 300)
        return self._random.choices(
            random_words, [1 / rank for rank in range(1, 301)], k=1_000
        )

    def _bare_body(self) -> str:
        if self._chance(0.5):
            return self._wrapped(self._article())
        text = (
            self._several(self._paragraph, 3) if self._chance(0.7) else self._text(100)
        )
        return self._marked(CONTENT_CUES, text)

    def _full_body(self) -> str:
        top_parts = [
            self._header,
            self._menu,
            self._notice,
            self._notice,
            self._sidebar,
            self._form,
        ]
        bottom_parts = [self._comments, self._sidebar, self._notice, self._form]
        content = self._wrapped(self._article() + self._some(bottom_parts))
        return self._wrapped(
            self._some(top_parts) + content + self._some([self._footer], 0.8)
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _name(self) -> str:
        return "".join(
            self._random.choices(ascii_lowercase, k=self._random.randint(5, 8))
        )

    def _text(self, max_words: int) -> str:
        start = self._random.randrange(len(self._words) - max_words)
        return escape(
            " ".join(self._words[start : start + self._random.randint(1, max_words)])
        )

    def _some(
        self, parts: Sequence[Callable[[], str]], probability: float = 0.45
    ) -> str:
        shuffled = self._random.sample(parts, len(parts))
        return "".join(part() for part in shuffled if self._chance(probability))

    def _several(self, part: Callable[[], str], max_count: int) -> str:
        return "".join(part() for _ in range(self._random.randint(1, max_count)))

    def _element(self, tags: Sequence[str], inner_html: str) -> str:
        tag = self._random.choice(tags)
        class_attr = f' class="{self._name()}"' if self._chance(0.25) else ""
        return f"<{tag}{class_attr}>{inner_html}</{tag}>"

    def _wrapped(self, inner_html: str) -> str:
        while self._chance(0.35):
            inner_html = self._element(
                ("div", "div", "div", "section", "center"), inner_html
            )
        return (
            f"<table><tr><td>{inner_html}</td></tr></table>"
            if self._chance(0.03)
            else inner_html
        )

    def _marked(self, cues: Sequence[str], inner_html: str) -> str:
        cue = self._random.choice(cues)
        if cue.startswith("<"):
            return self._element([cue.strip("<>")], self._wrapped(inner_html))
        tag = self._random.choice(("div", "div", "section"))
        return f'<{tag} class="{cue}">{self._wrapped(inner_html)}</{tag}>'

    def _link(self, max_words: int = 3) -> str:
        return f"<a>{self._text(max_words)}</a> "

    def _links(self, max_words: int) -> str:
        if self._chance(0.3):
            return self._several(lambda: self._link(max_words), 6)
        return (
            f"<ul>{self._several(lambda: f'<li>{self._link(max_words)}</li>', 7)}</ul>"
        )

    def _paragraph(self) -> str:
        link = self._link() + self._text(30) if self._chance(0.2) else ""
        max_words = self._random.choice((8, 60, 150, 150, _MAX_TEXT_LENGTH))
        return self._element(
            ("p", "p", "p", "p", "div"), f"{self._text(max_words)} {link}"
        )

    def _passage(self) -> str:
        def render_items(
            outer_tags: Sequence[str], inner_tags: Sequence[str], max_words: int
        ) -> str:
            items = self._several(
                lambda: self._element(inner_tags, self._text(max_words)), 4
            )
            return self._element(outer_tags, items)

        alternatives = (
            lambda: self._element(("h2", "h2", "h3", "h4", "h5", "h6"), self._text(8)),
            lambda: self._element(
                ("blockquote", "section"), self._several(self._paragraph, 3)
            ),
            lambda: self._element(("blockquote", "pre", "address"), self._text(40)),
            lambda: f"<p>{self._link(8)}</p>",
            lambda: f"{self._text(80)}<br>",
            lambda: render_items(("ul", "ol"), ("li",), 20),
            lambda: render_items(("dl",), ("dt", "dd"), 20),
            lambda: render_items(("figure",), ("figcaption",), 20),
            lambda: f"<table><tbody>{render_items(('tr',), ('td', 'th'), 5)}</tbody></table>",
            self._notice,
            self._notice,
        )
        return (
            self._paragraph()
            if self._chance(0.65)
            else self._random.choice(alternatives)()
        )

    def _article(self) -> str:
        headline = (
            self._element(("h1", "h1", "h2"), self._text(12))
            if self._chance(0.8)
            else ""
        )
        passages = self._several(self._passage, 12) if self._chance(0.85) else ""
        ending = self._some(
            [self._comments, self._sidebar, self._footer, self._form], 0.08
        )
        article = self._marked(
            CONTENT_CUES, headline + self._paragraph() + passages + ending
        )
        return self._marked(CONTENT_CUES, article) if self._chance(0.3) else article

    def _menu(self) -> str:
        return self._marked(_MENU_CUES, self._links(2))

    def _header(self) -> str:
        title = self._element(("h1", "div", "p"), self._text(5))
        return self._marked(_HEADER_CUES, title + self._some([self._menu]))

    def _notice(self) -> str:
        text = f"{self._random.choice(_NOTICES)} " if self._chance(0.5) else ""
        text += self._text(self._random.choice((6, 20, 20, 100)))
        return self._marked(
            BOILERPLATE_CUES, f"<p>{text}</p>" if self._chance(0.4) else text
        )

    def _sidebar(self) -> str:
        heading = self._element(("h2", "h3", "h4"), self._text(3))
        return self._marked(
            _SIDEBAR_CUES, heading + self._some([self._paragraph]) + self._links(8)
        )

    def _form(self) -> str:
        fields = self._several(
            lambda: self._element(("label", "p", "button"), self._text(6)), 3
        )
        return f"<form>{fields}</form>"

    def _comment(self) -> str:
        content = (
            self._element(("div", "h4", "p"), self._link(2))
            if self._chance(0.7)
            else ""
        )
        content += self._paragraph()
        if self._chance(0.4):
            return self._marked(_REPLY_CUES, content)
        return self._element(("div", "li"), content)

    def _comments(self) -> str:
        heading = self._element(("h2", "h3"), self._random.choice(_COMMENT_HEADINGS))
        heading = heading if self._chance(0.7) else ""
        return self._marked(_COMMENT_CUES, heading + self._several(self._comment, 4))

    def _footer(self) -> str:
        text = f"{self._random.choice(_NOTICES)} {self._text(15)}"
        return self._marked(_FOOTER_CUES, self._some([lambda: self._links(2)]) + text)
