"""Training data augmentation: render a page's words in synthetic layouts with known labels.

Only pages with semantic markup are cheap to label, and a model trained on those alone overfits to
that markup. Generated layouts may use semantic tags, descriptive class names or neither, so the
model must also learn the structure of articles, menus and comments.
"""

import random
from collections.abc import Callable, Sequence
from html import escape

from shelfcast.llm.dom_features import CONTENT_NAMES, BOILERPLATE_NAMES

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
}


def generate_page(words: Sequence[str], seed: int) -> tuple[str, list[str]]:
    """Generate a random page from `words` and return its HTML and main text blocks."""
    generator = _LayoutGenerator(words, random.Random(seed))
    return generator.page(), generator.content


class _LayoutGenerator:
    def __init__(self, words: Sequence[str], rng: random.Random) -> None:
        self.words = words
        self.draw = rng
        self.content = []
        self.tagged = self.chance(0.4)
        self.named = self.chance(0.5)
        self.paragraph_words = rng.choice([10, 40, 80, 150, 300])

    def page(self) -> str:
        trailing = [
            self.maybe(self.comments, 0.5),
            self.maybe(self.form),
            self.maybe(self.sidebar),
        ]
        self.draw.shuffle(trailing)
        nest_trailing = self.chance(0.25) and (self.named or self.tagged)
        article = (
            self.article("".join(trailing))
            if nest_trailing
            else self.article() + "".join(trailing)
        )
        columns = [
            self.wrap(article),
            self.maybe(self.sidebar, 0.6),
            self.maybe(self.advert),
        ]
        self.draw.shuffle(columns)
        top = [
            self.maybe(self.notice),
            self.maybe(self.header, 0.6),
            self.maybe(self.menu, 0.8),
        ]
        bottom = [
            self.maybe(self.advert),
            self.maybe(self.footer, 0.9),
            self.maybe(self.notice),
        ]
        if not self.tagged and self.chance(0.2):
            return _render_element(
                "table", "".join(map(self.row, [top, columns, bottom]))
            )
        middle = self.maybe(self.advert) + self.wrap("".join(columns))
        return self.wrap("".join([*top, middle, *bottom]), "div")

    def row(self, sections: Sequence[str]) -> str:
        """Render a layout table row, randomly replacing empty sections with filler text."""
        cells = [
            section or self.maybe(lambda: self.filler(3, 20), 0.5)
            for section in sections
        ]
        return _render_element(
            "tr", "".join(_render_element("td", cell) for cell in cells if cell)
        )

    def article(self, trailing_html: str = "") -> str:
        heading_tag = self.draw.choices(["h1", "h2", ""], [6, 1, 2])[0]
        headline = (
            self.kept(heading_tag, 2, 12, sentence=self.chance(0.3))
            if heading_tag
            else ""
        )
        if self.named:
            headline += self.maybe(lambda: self.part("extras", self.filler(2, 6)), 0.2)
        if heading_tag == "h1" and self.chance(0.25):
            headline = _render_element("header" if self.tagged else "div", headline)
        use_div = self.chance(0.2)
        body = self.paragraph(use_div) + self.several(
            lambda: self.passage(use_div), 0, 14
        )
        if self.chance(0.15):
            continuation = self.several(lambda: self.paragraph(use_div), 1, 5)
            continuation = (
                self.maybe(
                    lambda: self.kept(self.draw.choice(["h2", "h3"]), 1, 8, False)
                )
                + continuation
            )
            tag = self.draw.choice(["section", "section", "div"])
            body = (
                _render_element(tag, body)
                + self.maybe(self.advert)
                + _render_element(tag, continuation)
            )
        inner_html = headline + self.wrap(body, "div") + trailing_html
        class_name = self.draw.choice(CONTENT_NAMES) if self.named else ""
        omit_wrapper = not (self.tagged or self.named) and self.chance(0.25)
        tag = (
            self.draw.choice(["article", "article", "main", "div"])
            if self.tagged
            else "div"
        )
        return (
            inner_html if omit_wrapper else _render_element(tag, inner_html, class_name)
        )

    def passage(self, use_div: bool) -> str:
        def render_data_row() -> str:
            return _render_element(
                "tr", self.several(lambda: self.kept("td", 1, 4, False), 2, 3)
            )

        renderer_weights = {
            lambda: self.paragraph(use_div): 30,
            lambda: self.kept(self.draw.choice(["h2", "h3"]), 1, 8, False): 4,
            lambda: _render_element(
                "ul", self.several(lambda: self.kept("li", 2, 25), 2, 5)
            ): 2,
            lambda: _render_element("blockquote", self.paragraph(False)): 1,
            lambda: self.kept(self.draw.choice(["pre", "blockquote"]), 3, 40): 1,
            lambda: _render_element("figure", self.kept("figcaption", 3, 15)): 1,
            lambda: _render_element("table", self.several(render_data_row, 1, 3)): 1,
            lambda: self.part("extras", self.links()): 1,
            lambda: self.advert() if self.named else "": 2,
            lambda: self.sidebar() if self.named or self.tagged else "": 1,
        }
        return self.draw.choices([*renderer_weights], [*renderer_weights.values()])[0]()

    def paragraph(self, use_div: bool) -> str:
        max_words = self.paragraph_words if self.chance(0.85) else 4
        return self.kept(
            "div" if use_div else "p", 1, max_words, sentence=self.chance(0.9)
        )

    def menu(self) -> str:
        return self.part("menu", self.links())

    def header(self) -> str:
        site_name = self.link() if self.chance(0.6) else self.filler(1, 4)
        tagline = self.maybe(lambda: _render_element("p", self.filler(3, 12)))
        title = _render_element("h1" if self.chance(0.25) else "div", site_name)
        return self.part("header", title + tagline + self.maybe(self.menu))

    def footer(self) -> str:
        paragraphs = self.several(
            lambda: _render_element("p", self.filler(4, 30)), 0, 2
        )
        copyright_text = self.maybe(lambda: "&copy; ", 0.7) + self.filler(2, 20)
        return self.part("footer", self.maybe(self.links) + paragraphs + copyright_text)

    def sidebar(self) -> str:
        def render_teaser() -> str:
            title = self.maybe(lambda: _render_element("h4", self.link()), 0.7)
            return self.wrap(title + _render_element("p", self.filler(6, 45)), "div")

        entries = (
            self.links() if self.chance(0.5) else self.several(render_teaser, 1, 4)
        )
        return self.part("sidebar", self.maybe(self.caption, 0.7) + entries)

    def notice(self) -> str:
        text = (
            self.filler(5, 30)
            + self.maybe(lambda: " cookies ", 0.5)
            + self.maybe(self.link)
        )
        return self.part(
            "notice", _render_element("p", text) if self.chance(0.5) else text
        )

    def advert(self) -> str:
        text = self.filler(3, 25) + self.maybe(self.link)
        if self.named and self.chance(0.2):
            return _render_element(
                "span", text, self.draw.choice(BOILERPLATE_NAMES["advert"])
            )
        return self.part(
            "advert", _render_element("p", text) if self.chance(0.3) else text
        )

    def form(self) -> str:
        prompt = _render_element("p", self.filler(3, 25))
        return _render_element(
            "form", f"{self.maybe(self.caption)}{prompt}{self.filler(1, 3)}<input>"
        )

    def comments(self) -> str:
        tag = self.draw.choice(["div", "li", "article" if self.tagged else "div"])
        show_author = self.chance(0.75)
        link_author = self.chance(0.6)

        def render_comment() -> str:
            author = _render_element(
                "div", self.link() if link_author else self.filler(1, 4, False)
            )
            text = _render_element("p", self.filler(3, 90))
            return (
                _render_element(tag, author + self.wrap(text, "div"))
                if show_author
                else text
            )

        thread = self.several(render_comment, 1, 8)
        thread = _render_element("ol", thread) if tag == "li" else thread
        return self.part("comments", self.maybe(self.caption, 0.7) + thread)

    def part(self, section_type: str, inner_html: str) -> str:
        fallback_tag = self.draw.choice(["div", "div", "section"])
        tag = _SEMANTIC_TAGS.get(section_type, fallback_tag) if self.tagged else "div"
        has_class = self.named and self.chance(0.9)
        if (has_class or tag in _SEMANTIC_TAGS.values()) and self.chance(0.15):
            # Hard negative: boilerplate that differs from an article only in its markup.
            paragraphs = self.several(
                lambda: _render_element("p", self.filler(5, self.paragraph_words)), 1, 6
            )
            inner_html = self.wrap(paragraphs, "article")
        return _render_element(
            tag,
            inner_html,
            self.draw.choice(BOILERPLATE_NAMES[section_type]) if has_class else "",
        )

    def wrap(self, inner_html: str, semantic_tag: str = "main") -> str:
        class_name = (
            self.draw.choice(CONTENT_NAMES) if self.named and self.chance(0.4) else ""
        )
        tag = semantic_tag if self.tagged else "div"
        return (
            _render_element(tag, inner_html, class_name)
            if self.chance(0.4)
            else inner_html
        )

    def caption(self) -> str:
        return _render_element("h3", self.filler(1, 4, False))

    def link(self) -> str:
        return f'<a href="/">{self.filler(1, self.draw.choice([2, 8]), False)}</a>'

    def links(self) -> str:
        if self.chance(0.3):
            return _render_element(
                "div", self.several(lambda: f"{self.link()} | ", 2, 7)
            )
        return _render_element(
            "ul", self.several(lambda: _render_element("li", self.link()), 2, 7)
        )

    def kept(
        self, tag: str, min_words: int, max_words: int, sentence: bool = True
    ) -> str:
        """Render a main text block and record it in `content`. The first word may be a link."""
        self.content.append(self.phrase(min_words, max_words, sentence))
        first_word, _, rest = escape(self.content[-1]).partition(" ")
        first_word = (
            f'<a href="/">{first_word}</a>' if rest and self.chance(0.2) else first_word
        )
        return _render_element(tag, f"{first_word} {rest}")

    def filler(self, min_words: int, max_words: int, sentence: bool = True) -> str:
        return escape(self.phrase(min_words, max_words, sentence and self.chance(0.8)))

    def phrase(self, min_words: int, max_words: int, sentence: bool) -> str:
        text = " ".join(
            self.draw.choices(self.words, k=self.draw.randint(min_words, max_words))
        )
        return text + "." * sentence

    def several(self, render: Callable[[], str], min_count: int, max_count: int) -> str:
        return "".join(render() for _ in range(self.draw.randint(min_count, max_count)))

    def maybe(self, render: Callable[[], str], probability: float = 0.3) -> str:
        return render() if self.chance(probability) else ""

    def chance(self, probability: float) -> bool:
        return self.draw.random() < probability


def _render_element(tag: str, inner_html: str, class_name: str = "") -> str:
    return f'<{tag} class="{class_name}">{inner_html}</{tag}>'
