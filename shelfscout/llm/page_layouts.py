"""Generate synthetic training pages with known main text by placing a real page's words in a random layout.

Layouts mimic the variation in real HTML. Any block may be identified by its tag, a descriptive class or id, a
random one, or nothing; boilerplate appears around and inside the article; and wrappers and sections often have
misleading names.
"""

import random
from collections.abc import Callable, Sequence
from html import escape

# Common HTML tags and class/id keywords for each type of boilerplate block.
_BOILERPLATE_BLOCKS = {
    "menu": (
        "nav nav nav menu",
        "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar",
    ),
    "masthead": ("header", "header header masthead banner branding topbar"),
    "footer": ("footer", "footer footer foot contentinfo copyright legal colophon"),
    "sidebar": (
        "aside",
        "sidebar sidebar side aside complementary widget widgets rail",
    ),
    "related": ("aside", "related recommended teaser teasers popular trending"),
    "advert": (
        "",
        "ad ad ads advert adverts advertisement advertising promo sponsor sponsored banner",
    ),
    "notice": (
        "dialog",
        "cookie cookies consent gdpr notice alert popup modal dialog paywall disclaimer",
    ),
    "form": ("form form form search", "newsletter subscribe signup login search form"),
    "share": ("", "share sharing social follow tags"),
    "comments": (
        "",
        "comment comments comments reply replies responses disqus discussion",
    ),
}
_MAIN_AREA_NAMES = "main main content maincontent primary".split()
_ARTICLE_NAMES = "article post entry story content body text blog news prose".split()
_CONTAINER_NAMES = "wrapper wrap container page site inner row col grid box block section area layout list item bar".split()
_MODIFIER_NAMES = "left right top bottom open closed enabled wide".split()
_STATE_PREFIXES = "has with no is tag category layout page show".split()
_PASSAGE_NAMES = "lead intro summary note quote caption paragraph chapter highlight title headline".split()
_TOPIC_NAMES = "history background methods results discussion conclusion overview impact work issues policy media".split()

_BOILERPLATE_INSIDE_ARTICLE = (
    "advert",
    "advert",
    "share",
    "related",
    "sidebar",
    "form",
    "notice",
    "menu",
)
_BOILERPLATE_BEFORE_ARTICLE = (
    "masthead",
    "masthead",
    "menu",
    "menu",
    "advert",
    "notice",
    "form",
    "sidebar",
)
_BOILERPLATE_AFTER_ARTICLE = (
    "comments",
    "comments",
    "footer",
    "footer",
    *_BOILERPLATE_INSIDE_ARTICLE,
)


def generate_synthetic_page(words: Sequence[str], seed: int) -> tuple[str, str]:
    """Return an HTML page built from spans of ``words``, and its main text with one block per line."""
    generator = _PageGenerator(words, seed)
    return generator.page(), "\n".join(generator.main_blocks)


class _PageGenerator:
    def __init__(self, words: Sequence[str], seed: int):
        self.words = words
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.main_blocks: list[str] = []
        self._is_main: dict[str, bool] = {}
        self._paragraph_words = self.pick([3, 15, 50, 50, 120])
        self._paragraph_tag = self.pick(["p"] * 6 + ["div", "br"])

    def page(self) -> str:
        if self._chance(0.06):
            return self._some(
                lambda: self._furniture(
                    _BOILERPLATE_BEFORE_ARTICLE + _BOILERPLATE_AFTER_ARTICLE,
                    marked=True,
                ),
                1,
                3,
            )
        if self._chance(0.05):
            excerpt = self._some(
                self.pick(
                    [
                        self._paragraph,
                        lambda: f"{self._main(self._paragraph_words)}<br>",
                    ]
                ),
                1,
                3,
            )
            return self._wrapper(excerpt) if self._chance(0.3) else excerpt
        html, is_enclosed = self._article()
        for _ in range(self.pick([0, 1, 1, 1, 2, 2, 3])):
            before = self._some(
                lambda: self._furniture(
                    _BOILERPLATE_BEFORE_ARTICLE, marked=not is_enclosed
                ),
                0,
                2,
            )
            after = self._some(
                lambda: self._furniture(
                    _BOILERPLATE_AFTER_ARTICLE, marked=not is_enclosed
                ),
                0,
                3,
            )
            if self._chance(0.06):
                html = f"<table><tr><td>{before}<td>{html}{self.pick(['', '<tr>'])}<td>{after}</table>"
            else:
                html = (
                    self._wrapper(before + html + after)
                    if self._chance(0.6)
                    else before + html + after
                )
        return html

    def _article(self) -> tuple[str, bool]:
        """Return the article HTML and whether an enclosing element separates it from unmarked siblings."""
        named_containers = [
            (
                self.pick(["div", "div", "div", "section"]),
                _ARTICLE_NAMES + _MAIN_AREA_NAMES,
            )
        ] * 2
        tag, names = self.pick(
            [
                ("article", ()),
                ("article", _ARTICLE_NAMES),
                ("main", ()),
                *named_containers,
            ]
        )
        marked, title = self._chance(0.7), ""
        if self._chance(0.88):
            title = self._element(
                self.pick(["h1"] * 4 + ["h2"]), self._main(9), self._passage()
            )
        if title and marked and self._chance(0.3):
            name = f"{self.pick(_ARTICLE_NAMES)}-header"
            header_tag, name = self.pick(
                [("header", ""), ("header", ""), ("header", name), ("div", name)]
            )
            title = self._element(
                header_tag, title + self._some(self._paragraph, 0, 1), name
            )
        body = self._some(
            lambda: self._body(sections=self._chance(0.3)), 1, self.pick([1, 1, 1, 3])
        )
        body += self._some(
            lambda: self._furniture(_BOILERPLATE_AFTER_ARTICLE, marked=True),
            0,
            self.pick([0, 2]),
        )
        if not marked:
            return (
                (self._wrapper(title + body), True)
                if self._chance(0.7)
                else (title + body, False)
            )
        name = f"{self._name(names) if names else ''} {self._misleading(0.3)}"
        if title.startswith("<h1") and self._chance(0.15):
            wrapped_title = self._element(
                self.pick(["div", "section"]),
                title,
                self.pick([self._passage(), self._nonsense()]),
            )
            return (
                self.pick([title, wrapped_title]) + self._element(tag, body, name),
                False,
            )
        return self._element(tag, title + body, name), True

    def _body(self, sections: bool) -> str:
        def build_section() -> str:
            content = self._heading() + self._some(self._block, 1, 3)
            return (
                f"<{tag} id={self._slug()}>{content}</{tag}>"
                if self._chance(0.8)
                else f"<{tag}>{content}</{tag}>"
            )

        tag = self.pick(["section", "section", "div"])
        blocks = self._paragraph() + self._some(
            self._block, 0, self.pick([1, 4, 4, 4, 25])
        )
        blocks += self._some(build_section, 1, 4) if sections else ""
        name = self.pick(
            [
                self._name(_ARTICLE_NAMES),
                self._name(_CONTAINER_NAMES),
                self._nonsense(),
                "",
            ]
        )
        return self._element("div", blocks, name) if self._chance(0.3) else blocks

    def _block(self) -> str:
        def build_table_row() -> str:
            return "<tr>" + self._some(
                lambda: f"<{self.pick(['td', 'td', 'th'])}>{self._main(3)}", 2, 3
            )

        builders = [
            self._heading,
            lambda: self._furniture(_BOILERPLATE_INSIDE_ARTICLE, marked=True),
            lambda: self._furniture(_BOILERPLATE_INSIDE_ARTICLE, marked=True),
            lambda: self._element(
                self.pick(["ul", "ol"]),
                self._some(lambda: f"<li>{self._main(10)}</li>", 1, 4),
            ),
            lambda: self._element(
                "table", self._some(build_table_row, 1, 2), self._passage()
            ),
            lambda: self._element("dl", f"<dt>{self._main(3)}<dd>{self._main(15)}"),
            lambda: self._element(
                self.pick(["blockquote", "div"]), self._paragraph(), self._passage()
            ),
            lambda: self._element(
                "figure", f"<img src=a.png><figcaption>{self._main(12)}</figcaption>"
            ),
            lambda: self._element(
                self.pick(["pre", "blockquote", "div", "div"]),
                self._main(40),
                self._passage(),
            ),
        ]
        return self.pick(builders)() if self._chance(0.55) else self._paragraph()

    def _paragraph(self) -> str:
        text = self._main(self._paragraph_words)
        tag = "br" if self._chance(0.05) else self._paragraph_tag
        return (
            f"<br>{text}<br>"
            if tag == "br"
            else self._element(tag, text, self._passage())
        )

    def _heading(self) -> str:
        tag = self.pick(["h2", "h2", "h3", "h4"])
        return (
            f"<{tag}{f' id={self._slug()}' * self._chance(0.5)}>{self._main(5)}</{tag}>"
        )

    def _wrapper(self, content: str) -> str:
        names = [
            "",
            self._name(_CONTAINER_NAMES),
            self._name(_CONTAINER_NAMES),
            self._name(_MAIN_AREA_NAMES),
            self._nonsense(),
            self._misleading(1),
        ]
        tag = self.pick(["div"] * 7 + ["main", "main", "section", "center"])
        is_whole_page = self.main_blocks and self._chance(0.06)
        return self._element(
            "form" if is_whole_page else tag,
            content,
            f"{self.pick(names)} {self._misleading(0.1)}",
        )

    def _furniture(self, block_types: Sequence[str], marked: bool) -> str:
        """Generate a boilerplate block. Unless ``marked``, it may be identifiable only by position and content."""
        block_type = self.pick(block_types)
        tags, keywords = (
            options.split() for options in _BOILERPLATE_BLOCKS[block_type]
        )
        content = self._furniture_content(block_type)
        if not marked and block_type != "comments" and self._chance(0.25):
            return self._element(
                "div",
                content,
                self.pick(["", self._nonsense(), self._name(_CONTAINER_NAMES)]),
            )
        if tags and self._chance(0.45):
            return self._element(
                self.pick(tags),
                content,
                self.pick(["", "", self._name(keywords), self._nonsense()]),
            )
        if "<" not in content and self._chance(0.3):
            return f"<br>{self._element(self.pick(['p', 'span']), content, self._name(keywords))}<br>"
        return self._element(
            self.pick(["div"] * 5 + ["section"]),
            content,
            self._name(keywords, _ARTICLE_NAMES + _MAIN_AREA_NAMES),
        )

    def _furniture_content(self, block_type: str) -> str:
        def build_links(max_words: int = 2) -> str:
            item_tag = self.pick(["<li>", "<li>", ""])
            items = self._some(
                lambda: f"{item_tag}<a href=/>{self._other(max_words)}</a> ", 2, 7
            )
            return f"<ul>{items}</ul>" if item_tag else items

        def build_heading(tag: str = "h3") -> str:
            return self._element(tag, self._other(3)) * self._chance(0.5)

        def build_text(max_words: int = 30) -> str:
            return (
                self._some(lambda: f"<p>{self._other(max_words)}</p>", 1, 2)
                if self._chance(0.5)
                else self._other(max_words)
            )

        def build_entry(names: Sequence[str], header: str) -> str:
            tag = self.pick(["div", "div", "article", "li"])
            name = self.pick(["", self._name(names)])
            return self._element(
                tag, header * self._chance(0.6) + build_text(self.pick([15, 70])), name
            )

        def build_comment_thread() -> str:
            entries = self._some(
                lambda: build_entry(["comment"], build_heading("h4")), 1, 6
            )
            wrapped_entries = self._element(self.pick(["ol", "ul", "div"]), entries)
            return build_heading("h2") + self.pick([entries, wrapped_entries])

        builders = {
            "menu": [build_links, build_links, build_links, lambda: self._other(5)],
            "masthead": [
                lambda: build_heading("h1") + build_links(),
                lambda: f"<h1>{self._other(3)}</h1>",
                lambda: build_text(8),
            ],
            "footer": [build_text, build_text, lambda: build_links() + build_text(12)],
            "sidebar": [
                lambda: build_heading() + build_links(5),
                lambda: build_heading() + build_text(50),
            ],
            "related": [
                lambda: build_heading() + build_links(8),
                lambda: self._some(
                    lambda: build_entry(_CONTAINER_NAMES, build_links(5)), 1, 3
                ),
            ],
            "form": [
                lambda: build_heading()
                + build_text(40)
                + self._some(lambda: "<input name=q>", 0, 3)
            ],
            "share": [build_links, lambda: self._other(6)],
            "comments": [build_text, build_comment_thread, build_comment_thread],
        }
        return self.pick(builders.get(block_type, [build_text]))()

    def _main(self, max_words: int) -> str:
        """Generate and record a block of main text, sometimes containing a link."""
        self.main_blocks.append(self._text(max_words, is_main=True))
        words = escape(self.main_blocks[-1]).split()
        if self._chance(0.2):
            start = self.random.randrange(len(words))
            words[start : start + 2] = [
                f"<a href=/>{' '.join(words[start : start + 2])}</a>"
            ]
        return " ".join(words)

    def _other(self, max_words: int) -> str:
        return escape(self._text(max_words, is_main=False))

    def _text(self, max_words: int, is_main: bool) -> str:
        """Sample a span of words, ensuring the same string is never labelled both main text and boilerplate."""
        start = self.random.randrange(len(self.words))
        count = self.random.randint(1, max_words)
        text = " ".join(
            self.words[(start + offset) % len(self.words)] for offset in range(count)
        )
        while self._is_main.setdefault(text, is_main) != is_main:
            text += "."
        return text

    def _element(self, tag: str, content: str, name: str = "") -> str:
        attribute = (
            "class"
            if " " in name.strip()
            else self.pick(["class"] * 6 + ["id", "id", "role"])
        )
        return f'<{tag} {attribute}="{name}">{content}</{tag}>'

    def _name(
        self, keywords: Sequence[str], parent_names: Sequence[str] = _CONTAINER_NAMES
    ) -> str:
        word = self.pick(keywords)
        filler = self.pick(
            [self.pick(_CONTAINER_NAMES), self.pick(_MODIFIER_NAMES), self._nonsense()]
        )
        compounds = [
            f"{word}-{filler}",
            f"{filler}-{word}",
            f"{word} {filler}",
            f"{filler} {word}",
        ]
        compounds += [
            f"{self.pick(parent_names)}-{word}",
            f"{word}-{self.pick(parent_names)}",
            f"{word}-{self.pick(keywords)}",
        ]
        return self.pick(compounds) if self._chance(0.5) else word

    def _misleading(self, probability: float) -> str:
        """Return, with the given probability, a name that refers to boilerplate elsewhere, e.g. ``has-sidebar``."""
        word = self.pick([self._furniture_word(), "sidebar", "comments"])
        prefix = self.pick(_STATE_PREFIXES + _MAIN_AREA_NAMES)
        suffix = self.pick(_MODIFIER_NAMES + _CONTAINER_NAMES)
        return self.pick(
            [f"{prefix}-{word}", f"{word}-{suffix}", f"{prefix}-{word}-{suffix}"]
        ) * self._chance(probability)

    def _slug(self) -> str:
        """Generate a heading slug. Headings can cover any topic, so it may contain a boilerplate keyword."""
        words = [
            self.pick(
                [self.pick(_TOPIC_NAMES), self.pick(_TOPIC_NAMES), self._nonsense()]
            )
        ]
        words += [
            self.pick([self._furniture_word(), self.pick(_TOPIC_NAMES)])
        ] * self._chance(0.4)
        return "-".join(self.random.sample(words, len(words)))

    def _passage(self) -> str:
        return self.pick(
            [
                self._name(_PASSAGE_NAMES, _ARTICLE_NAMES),
                self._name(_CONTAINER_NAMES),
                self._nonsense(),
            ]
        ) * self._chance(0.25)

    def _furniture_word(self) -> str:
        return self.pick(
            self.pick(
                [
                    keywords
                    for block_type, (_, keywords) in _BOILERPLATE_BLOCKS.items()
                    if block_type != "comments"
                ]
            ).split()
        )

    def _nonsense(self) -> str:
        return "".join(self.random.choices("bcdfghjklmnpqrstvwxz", k=6))

    def _some(self, builder: Callable[[], str], min_count: int, max_count: int) -> str:
        return "".join(
            builder() for _ in range(self.random.randint(min_count, max_count))
        )

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability
