"""Generate labelled synthetic training pages by placing filler text in random layouts.

Pages with clean semantic markup can be labelled automatically, but do not generalise to other pages.
These layouts cover the remaining cases: sections with class-only hints, misleading hints or no hints.
"""

import random
import re
import string
from collections.abc import Callable

from tillwatch.llm.html.dom import HINT_WORDS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
    "content": "main",
    "article": "article",
}
_AUTHOR_MARKUP = (
    "<b>{}</b>",
    "<div><a href=u>{}</a></div>",
    "<span>{}</span>",
    "<h4>{}</h4>",
    "<p>{}</p>",
    "",
)
_ANONYMOUS_BOX = re.compile(r"^<(div|section)(?: class=x\d+)?>(.*)</\1>$")


def composed_page(seed: int) -> tuple[str, set[str]]:
    """Generate a synthetic page and return its HTML and the texts of its article blocks."""
    generator = _LayoutGenerator(seed)
    return generator.page(), generator.main_blocks


class _LayoutGenerator(random.Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.main_blocks: set[str] = set()
        self._words = [
            "".join(self.choices(string.ascii_lowercase, k=self.randint(2, 9)))
            for _ in range(80)
        ]
        self._semantic = self.choice([0, 0, 0.5, 1])
        self._named = self.choice([0, 0.6, 1, 1])
        self._in_table = self._chance(0.1 if self._named else 0.4)
        self._paragraph = self.choices(
            ["<p>{}</p>", "<div>{}</div>", "<div><p>{}</p></div>", None], [12, 2, 1, 1]
        )[0]
        self._paragraph_words = self.choices([4, 12, 25, 50, 90], [1, 3, 3, 3, 3])[0]

    def page(self) -> str:
        article = self._article() + self._some(
            (0.2, self._extra),
            (0.2, self._sidebar),
            (0.15, self._advert),
            (0.35, self._comments),
            (0.1, self._form),
        )
        columns = [self._box("content", article) if self._chance(0.5) else article]
        for _ in range(self.choice([0, 0, 1, 1, 2])):
            columns.insert(
                self.randint(0, len(columns)),
                self._sidebar() if self._chance(0.8) else self._advert(),
            )
        top = self._some(
            (0.3, self._notice),
            (0.6, self._header),
            (0.6, self._menu),
            (0.4, self._advert),
        )
        bottom = self._some(
            (0.2, self._advert),
            (0.15, self._form),
            (0.85, self._footer),
            (0.2, self._notice),
        )
        if self._in_table:
            body = f"<table>{self._each('tr', [self._cells(row) for row in ([top], columns, [bottom])])}</table>"
        else:
            body = top + self._wrapped("".join(columns)) + bottom
        return f"<html><body>{self._wrapped(body)}</body></html>"

    def _article(self) -> str:
        blocks = []
        paragraphs = [
            self._prose(self._paragraph_words)
            for _ in range(self.choice([1, 1, 2, 3, 5, 8, 12, 25]))
        ]
        # Without paragraph markup (e.g. only line breaks), the whole text is a single block.
        for paragraph in paragraphs if self._paragraph else [" ".join(paragraphs)]:
            blocks.append((self._paragraph or "{}").format(self._main(paragraph)))
            blocks.append(
                self._some((0.2, self._structure), (0.06, self._interruption))
            )
        body = "".join(blocks)
        if self._chance(0.1):
            body = "".join(
                self._box(None, "".join(blocks[start : start + 6]))
                for start in range(0, len(blocks), 6)
            )
        if self._chance(0.3):
            body = self._box(self.choice(["content", "article"]), body, tagged=False)
        title = ""
        if self._chance(0.92):
            title = self._each(
                "h1" if self._chance(0.85) else "h2", [self._main(self._phrase(2, 12))]
            )
        byline = self._some((0.15, lambda: self._hinted("extra", self._phrase(2, 6))))
        header = (
            self._box("header", title + byline)
            if self._chance(0.15)
            else title + byline
        )
        article = (
            header + body + self._some((0.15, self._extra), (0.12, self._comments))
        )
        return article if self._chance(0.06) else self._box("article", article)

    def _structure(self) -> str:
        def build_items(tag: str, max_words: int) -> str:
            return self._each(
                tag,
                [
                    self._main(self._phrase(1, max_words))
                    for _ in range(self.randint(2, 5))
                ],
            )

        match self.randrange(7):
            case 0 | 1:
                return self._each(
                    self.choice(["h2", "h3"]), [self._main(self._phrase(1, 8))]
                )
            case 2 | 3:
                return self._each(
                    self.choice(["ul", "ol"]), [build_items("li", self.choice([5, 25]))]
                )
            case 4:
                return f"<table>{self._each('tr', [build_items('td', 4) for _ in range(self.randint(1, 4))])}</table>"
            case 5:
                return f"<figure><img src=a><figcaption>{self._main(self._phrase(3, 14))}</figcaption></figure>"
        quote = self._main(self._prose(20))
        return self._each(
            self.choice(["blockquote", "pre"]),
            [self.choice([quote, f"<p>{quote}</p>"])],
        )

    def _interruption(self) -> str:
        if self._chance(0.6):
            text = self._prose(14)
            role = self.choice(["advert", "advert", "notice", "sidebar"])
            return self._hinted(role, self.choice([text, f"<p>{text}"]))
        return self.choice(
            [self._form, self._extra, lambda: self._box("sidebar", self._links(3, 9))]
        )()

    def _menu(self) -> str:
        return self._box("menu", self._links(1, 2))

    def _extra(self) -> str:
        return self._box("extra", self._links(1, 2))

    def _header(self) -> str:
        site_name = self._each(
            self.choice(["h1", "div", "div", "p"]),
            [self._maybe_link(self._phrase(1, 3))],
        )
        return self._box(
            "header",
            site_name
            + self._some((0.4, lambda: f"<p>{self._prose(8)}</p>"), (0.6, self._menu)),
        )

    def _footer(self) -> str:
        lines = self._each(
            self.choice(["p", "span", "div"]),
            [self._prose(12) for _ in range(self.randint(1, 2))],
        )
        return self._box(
            "footer",
            self._some((0.4, self._menu))
            + lines
            + self._some((0.3, lambda: self._links(1, 3))),
        )

    def _notice(self) -> str:
        action = self.choice(
            ["", "<button>ok</button>", self._link(self._phrase(1, 3))]
        )
        return self._box(
            "notice", self._each(self.choice(["p", "span"]), [self._prose(22)]) + action
        )

    def _advert(self) -> str:
        return self._box(
            "advert",
            self._each(
                self.choice(["p", "span", "span"]), [self._maybe_link(self._prose(10))]
            ),
        )

    def _form(self) -> str:
        fields = f"<form><label>{self._phrase(1, 5)}</label><input name=a><button>go</button></form>"
        return self._box(
            "form",
            self._some((0.4, self._caption), (0.6, lambda: f"<p>{self._prose(15)}</p>"))
            + fields,
        )

    def _sidebar(self) -> str:
        def build_teasers() -> str:
            entries = [
                f"<h4>{self._link(self._phrase(3, 8))}</h4><p>{self._prose(20)}</p>"
                for _ in range(3)
            ]
            return self._each(
                self.choice(["div", "article"]), entries[: self.randint(1, 3)]
            )

        def build_text_widget() -> str:
            return self._each(
                self.choice(["p", "span"]), [self._prose(25)]
            ) + self._some((0.5, self._extra))

        widget_builders = [lambda: self._links(1, 8), build_teasers, build_text_widget]
        widgets = [
            self._some((0.7, self._caption)) + self.choice(widget_builders)()
            for _ in range(self.randint(1, 2))
        ]
        return self._box("sidebar", "".join(map(self._wrapped, widgets)))

    def _comments(self) -> str:
        wrapper_template = self._box(
            "comment", "{}", self.choice(["div", "div", "li", "article"])
        )
        mean_words = self.choice([12, 30, 70])
        author_template = self.choice(_AUTHOR_MARKUP)
        comment_template = wrapper_template.format(
            author_template + "<p>{text}</p>" + self.choice(["", "<a href=r>reply</a>"])
        )
        thread = "".join(
            comment_template.format(self._phrase(1, 4), text=self._prose(mean_words))
            for _ in range(self.randint(1, 7))
        )
        thread = f"<ol>{thread}</ol>" if wrapper_template.startswith("<li") else thread
        return self._box(
            "comment",
            self._some((0.7, self._caption)) + thread + self._some((0.3, self._form)),
        )

    def _box(
        self,
        role: str | None,
        inner_html: str,
        tag: str | None = None,
        tagged: bool = True,
    ) -> str:
        if tagged and role in _SEMANTIC_TAGS and self._chance(self._semantic):
            return self._each(_SEMANTIC_TAGS[role], [inner_html])
        tag = tag or self.choice(["div", "div", "section"])
        if role and self._chance(self._named):
            return self._hinted(role, inner_html, tag)
        return f"<{tag}{self.choice(['', f' class=x{self.randrange(1000)}'])}>{inner_html}</{tag}>"

    def _cells(self, fragments: list[str]) -> str:
        """Wrap each fragment in a table cell, sometimes replacing its outer `div` or `section` if that has no hints."""
        return self._each(
            "td",
            [
                _ANONYMOUS_BOX.sub(r"\2", fragment) if self._chance(0.7) else fragment
                for fragment in fragments
            ],
        )

    def _hinted(self, role: str, inner_html: str, tag: str = "div") -> str:
        class_template = self.choices(
            ["{}", "site-{}", "post-{}", "{}-content", "main-{}"], [10, 2, 1, 1, 1]
        )[0]
        return f'<{tag} class="{class_template.format(self.choice(HINT_WORDS[role].split()))}">{inner_html}</{tag}>'

    def _wrapped(self, inner_html: str) -> str:
        if self._chance(0.04):
            return self._hinted(self.choice(list(HINT_WORDS)), inner_html)
        return (
            self._wrapped(self._box(None, inner_html))
            if self._chance(0.35)
            else inner_html
        )

    def _main(self, text: str) -> str:
        self.main_blocks.add(text)
        words = text.split()
        if len(words) > 5 and self._chance(0.25):
            start = self.randrange(len(words) - 3)
            length = self.randint(1, len(words) // 3)
            words[start : start + length] = [
                self._link(" ".join(words[start : start + length]))
            ]
        return " ".join(words)

    def _links(self, min_words: int, max_words: int) -> str:
        links = [
            self._link(self._phrase(min_words, max_words))
            for _ in range(self.randint(2, 7))
        ]
        return (
            f"<ul>{self._each('li', links)}</ul>"
            if self._chance(0.6)
            else self.choice([" ", " | "]).join(links)
        )

    def _caption(self) -> str:
        return self._each(self.choice(["h2", "h3"]), [self._phrase(1, 4)])

    def _prose(self, mean_words: int) -> str:
        num_words = 1 + int(self.gammavariate(1.6, mean_words / 1.6))
        punctuation = self.choices(
            ["", ",", "."], [self.uniform(5, 25), 1, 1], k=num_words
        )
        return " ".join(
            map(str.__add__, self.choices(self._words, k=num_words), punctuation)
        ) + self.choice([".", ".", ""])

    def _phrase(self, min_words: int, max_words: int) -> str:
        words = self.choices(self._words, k=self.randint(min_words, max_words))
        return self.choice([" ", " ", " ", ", "]).join(words) + self.choice(
            ["", "", "."]
        )

    def _link(self, text: str) -> str:
        return f"<a href=u>{text}</a>"

    def _maybe_link(self, text: str) -> str:
        return self.choice([text, self._link(text)])

    def _each(self, tag: str, fragments: list[str]) -> str:
        return "".join(f"<{tag}>{fragment}</{tag}>" for fragment in fragments)

    def _some(self, *optional_sections: tuple[float, Callable[[], str]]) -> str:
        return "".join(
            build()
            for probability, build in optional_sections
            if self._chance(probability)
        )

    def _chance(self, probability: float) -> bool:
        return self.random() < probability
