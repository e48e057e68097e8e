"""Generate synthetic training pages with varied HTML layouts from a corpus's own words.

A crawl sample may cover only a few site templates, and a classifier trained on those alone does not
generalise to new ones. The generator tracks which text belongs to the article, so labels do not
depend on the markup, and class names can be misleading, as they are on real sites.
"""

from collections.abc import Callable, Sequence
from functools import partial
from random import Random

from climatally.llm.html_leaves import NAME_STEPS, TOPIC_WORDS, Leaf, parse_leaves

# Generic wrapper classes that do not identify a page section.
_NEUTRAL_CLASSES = (
    "wrap page container row col inner grid text body lead note block".split()
)
_SECTION_CLASS_NAMES = [
    names.split() for step, names in NAME_STEPS.items() if names and step != ".comment"
]
_COMMENT_WORDS = NAME_STEPS[".comment"].split()
# Sentinel prefixed to all generated text and stripped when the text is used as boilerplate.
_ARTICLE_MARK = "\x01"


class PageComposer:
    """Generates random HTML pages from a sequence of corpus words."""

    def __init__(self, words: Sequence[str], random: Random) -> None:
        self._words = [
            word for word in words if not {"<", _ARTICLE_MARK} & set(word)
        ] or ["text"]
        self._random = random
        self._trickery = 0.0
        self._topics = TOPIC_WORDS

    def labelled_page(self) -> tuple[list[Leaf], list[bool]]:
        """Generate a page and return its leaves and their labels (True for article text)."""
        leaves = parse_leaves(self._page())
        clean_leaves = [
            leaf._replace(text=leaf.text.replace(_ARTICLE_MARK, "")) for leaf in leaves
        ]
        return clean_leaves, [_ARTICLE_MARK in leaf.text for leaf in leaves]

    def _page(self) -> str:
        """Generate an article surrounded by a random, possibly empty, set of boilerplate blocks."""
        boilerplate_rate = self._random.choice([0, 0.3, 0.6, 0.9])
        self._trickery = self._random.choice([0, 0.15, 0.4])

        def maybe_each(*builders: Callable[[], str]) -> str:
            blocks = (
                builder() for builder in builders if self._chance(boilerplate_rate)
            )
            return "".join(blocks).replace(_ARTICLE_MARK, "")

        def maybe_one(*builders: Callable[[], str]) -> str:
            return maybe_each(*self._random.sample(builders, 1))

        article = self._article(
            maybe_one, is_marked=boilerplate_rate > 0 or self._chance(0.5)
        )
        if self._chance(0.03):
            article, self._trickery = "", 0
        main = maybe_one(self._menu, self._advert, str) + self._wrapped(article, "")
        main += maybe_one(self._advert, self._sidebar, self._form)
        main += maybe_one(
            self._comments, self._comments, partial(self._comments, on_a_topic=True)
        )
        main = self._wrapped(main, "", "", "main", "div", "div.content")
        columns = [main, maybe_each(self._sidebar)][:: self._random.choice([1, 1, -1])]
        if self._chance(0.05):
            columns = [f"<table><tr><td>{columns[0]}<td>{columns[1]}</table>"]
        top = maybe_one(self._notice, str) + maybe_each(
            self._masthead, self._menu, self._advert
        )
        bottom = (
            maybe_one(self._form, self._advert)
            + maybe_each(self._footer)
            + maybe_one(self._notice, str)
        )
        return self._wrapped(
            top + self._wrapped("".join(columns), "", "div") + bottom, "", "div"
        )

    def _article(self, sample_boilerplate: Callable[..., str], is_marked: bool) -> str:
        self._topics = TOPIC_WORDS if is_marked else _NEUTRAL_CLASSES
        tag = self._random.choice(["p"] * 6 + ["div"])
        inset_rate = self._random.choice([0, 0.2, 0.5])
        blocks = []
        for _ in range(self._random.choice([1, 2, 3, 4, 6, 9, 14, 24])):
            blocks.append(self._one_of(self._prose(), tag))
            if self._chance(inset_rate):
                blocks.append(self._inset())
            if self._chance(0.08):
                blocks.append(
                    sample_boilerplate(
                        self._advert, self._sidebar, self._form, self._notice
                    )
                )
        if self._chance(0.3):
            blocks.append(
                self._random.choice([self._inset, self._inset, self._section])()
            )
        title = self._one_of(self._text(2, 12), "h1", "h1", "h1", "h2") * self._chance(
            0.85
        )
        if is_marked and self._chance(0.15):
            title = self._one_of(
                title + self._one_of(self._text(2, 6), "p", "div"), "header"
            )
        if not is_marked and not title:
            self._trickery = 0
        body = title + self._wrapped(
            "".join(blocks), "", "", "div", "section", words=_SECTION_CLASS_NAMES
        )
        body = self._wrapped(body, "", words=_SECTION_CLASS_NAMES)
        if self._chance(0.3):
            body += sample_boilerplate(self._footer, self._comments, self._menu)
        if not is_marked:
            return body if self._chance(0.8) else self._prose()
        return self._wrapped(
            body,
            "article",
            "article",
            "article.post",
            "div.post",
            "main",
            "div.content",
        )

    def _inset(self) -> str:
        """Generate an article block other than a plain paragraph, such as a list or table."""
        if self._chance(0.25):
            return self._one_of(
                self._several(lambda: f"<li>{self._text(1, 25)}", 5), "ul"
            )
        if self._chance(0.25):
            return self._table()
        if self._chance(0.4):
            return self._section()
        if self._chance(0.6):
            return self._subheading()
        return self._one_of(
            self._one_of(self._text(3, 40), "", "p"), "blockquote", "figure"
        )

    def _section(self) -> str:
        paragraphs = self._several(lambda: f"<p>{self._prose()}</p>", 3)
        return self._on_a_topic(self._subheading() * self._chance(0.8) + paragraphs)

    def _table(self) -> str:
        n_columns = self._random.randint(1, 4)
        max_words = self._random.choice([1, 3, 12])
        cell_tags = ["th"] * self._chance(0.5) + ["td"] * self._random.randint(1, 3)
        rows = (
            "".join(f"<{tag}>{self._text(1, max_words)}" for _ in range(n_columns))
            for tag in cell_tags
        )
        return f"<table><tr>{'<tr>'.join(rows)}</table>"

    def _subheading(self) -> str:
        """Generate a subheading whose id may be any keyword, including a boilerplate one."""
        slug = self._random.choice(
            self._random.choice([*_SECTION_CLASS_NAMES, _COMMENT_WORDS, TOPIC_WORDS])
        )
        text = self._text(1, self._random.choice([2, 9]))
        return f'<h2 id="{slug * self._chance(0.4)}">{text}</h2>'

    def _prose(self) -> str:
        """Generate paragraph content of varying length, sometimes with inline markup."""
        text = self._text(*self._random.choice([(1, 8), (8, 40), (20, 80), (40, 200)]))
        if self._chance(0.2):
            return f"{text} {self._one_of(self._text(1, 5), 'a', 'b', 'span')} {self._text(1, 30)}"
        return self._one_of(text, *[""] * 12, "b", "span")

    def _menu(self) -> str:
        return self._one_of(self._links(), "nav", "nav.menu", "div.menu")

    def _masthead(self) -> str:
        site_name = self._one_of(
            self._one_of(self._text(1, 4), "", "a"), "h1", "div", ""
        )
        extra = self._random.choice([str, self._menu, self._form, self._remark])()
        return self._one_of(site_name + extra, "header", "div.header")

    def _footer(self) -> str:
        content = self._several(
            lambda: self._random.choice([self._links, self._remark])(), 2
        )
        return self._one_of(content, "footer", "div.footer")

    def _advert(self) -> str:
        return self._one_of(
            self._one_of(self._remark(), "", "", "a"), "div.ad", "div.ad", "aside.ad"
        )

    def _notice(self) -> str:
        if self._chance(0.2):
            return self._one_of(self._text(4, 40), "p.notice", "p.ad", "p.share")
        button = (
            self._one_of(self._text(1, 2), "button", "a") if self._chance(0.6) else ""
        )
        return self._one_of(
            self._remark() + button, "div.notice", "div.notice", "dialog"
        )

    def _form(self) -> str:
        fields = self._several(
            lambda: self._one_of(self._text(1, 4), "label", "button", "a"), 3
        )
        return self._one_of(
            self._remark() * self._chance(0.6) + fields, "form", "div.subscribe"
        )

    def _sidebar(self) -> str:
        def build_teaser() -> str:
            return self._one_of(
                f"<h3><a>{self._text(3, 9)}</a></h3>{self._remark()}", "div", "article"
            )

        content = self._several(
            self._random.choice([self._links, self._remark, build_teaser]), 2
        )
        if "<a>" in content and self._chance(0.1):
            return self._on_a_topic(self._heading() + content)
        return self._one_of(self._heading() + content, "aside", "div.sidebar")

    def _comments(self, on_a_topic: bool = False) -> str:
        container = self._random.choice(
            ["div.comment", "div", "li", "article", "article.comment", ""]
        )
        author_tag = self._random.choice(["b", "span", "a", "div", "h4", None])

        def build_comment() -> str:
            author = self._one_of(self._text(1, 3), author_tag) if author_tag else ""
            return self._one_of(
                author + self._one_of(self._text(4, 90), "p", "p", "div.content"),
                container,
            )

        content = self._heading() + self._several(build_comment, 5)
        if on_a_topic or container and author_tag and self._chance(0.2):
            return self._on_a_topic(content)
        return self._one_of(content, "section.comments")

    def _heading(self) -> str:
        return self._one_of(self._text(1, 3), "h3") * self._chance(0.7)

    def _remark(self) -> str:
        return self._one_of(
            self._text(*self._random.choice([(3, 15), (8, 60)])), "", "p", "div"
        )

    def _links(self) -> str:
        container, item_tag = self._random.choice(
            [("ul", "li"), ("ul", "li"), ("", ""), ("p", ""), ("", "div")]
        )
        separator = "" if item_tag else self._random.choice([" ", " | "])
        count = self._random.randint(2, 6)
        links = [
            self._one_of(f"<a>{self._text(1, 4)}</a>", item_tag) for _ in range(count)
        ]
        return self._one_of(separator.join(links), container)

    def _text(self, min_words: int, max_words: int) -> str:
        start = self._random.randrange(len(self._words))
        indices = range(start, start + self._random.randint(min_words, max_words))
        text = " ".join(self._words[index % len(self._words)] for index in indices)
        return _ARTICLE_MARK + text + "." * (max_words > 12 and self._chance(0.7))

    def _one_of(self, content: str, *selectors: str) -> str:
        """Wrap `content` in a randomly chosen `tag` or `tag.class`; "" leaves it unwrapped."""
        tag, _, class_name = self._random.choice(selectors).partition(".")
        neutral_class = self._random.choice(_NEUTRAL_CLASSES) * self._chance(0.3)
        return (
            f'<{tag} class="{class_name} {neutral_class}">{content}</{tag}>'
            if tag
            else content
        )

    def _wrapped(
        self,
        content: str,
        *selectors: str,
        words: Sequence[list[str]] = (*_SECTION_CLASS_NAMES, _COMMENT_WORDS),
    ) -> str:
        """Wrap like `_one_of`, but sometimes add a misleading class such as `sidebar-right`."""
        if not self._chance(self._trickery):
            return self._one_of(content, *selectors)
        tag, _, class_name = self._random.choice(selectors).partition(".")
        word_groups = self._random.sample(words, self._random.randint(1, 2))
        misleading_class = "-".join(map(self._random.choice, word_groups))
        return self._one_of(content, f"{tag or 'div'}.{class_name} {misleading_class}")

    def _on_a_topic(self, content: str) -> str:
        """Wrap `content` in a section whose id could indicate either article or boilerplate."""
        return f'<section id="{self._random.choice(self._topics)}">{content}</section>'

    def _several(self, builder: Callable[[], str], max_count: int) -> str:
        return "".join(builder() for _ in range(self._random.randint(1, max_count)))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
