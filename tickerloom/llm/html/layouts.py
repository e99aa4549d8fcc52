"""Generate synthetic training pages with common layouts and known main text.

Crawled pages are unlabelled, and those with article markup may all share one template. Synthetic
pages add variety: unnamed containers, misleading wrappers, adverts inside the article, and comment
threads longer than the article. The words are placeholders, since no feature depends on them.
"""

import random

from tickerloom.llm.html.dom import CUES

# Placeholder word that appears only in article text.
MAIN_WORD = "story"
OTHER_WORD = "other"

_SEMANTIC_TAGS = {
    "article": ("article", "main"),
    "menu": ("nav",),
    "header": ("header",),
    "footer": ("footer",),
    "sidebar": ("aside",),
    "form": ("form",),
}


class SyntheticPageGenerator:
    """Generates random HTML pages, reproducibly for a given seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def page(self) -> str:
        """Generate a page with a random markup style: semantic tags, class names, or neither."""
        self.by_tag = self.random.choice((0, 0.5, 1))
        self.by_class = self.random.choice((0, 0.3, 0.8, 1, 1))
        article = self._article()
        column = article + self._some(
            0.4, self._comments, self._sidebar, self._form, self._advert
        )
        columns = [self._wrapped(column), self._some(0.5, self._sidebar)]
        self.random.shuffle(columns)
        above = self._some(0.6, self._header, self._menu, self._notice, self._advert)
        below = self._some(0.2, self._advert, self._notice) + self._some(
            0.9, self._footer
        )
        return f"<html><body>{self._wrapped(above + self._wrapped(''.join(columns)) + below)}"

    def _article(self) -> str:
        tag = self.random.choice(("p", "p", "p", "div"))
        blocks = []
        for _ in range(self._count(1, 25)):
            min_words = self.random.choice((1, 20, 20))
            blocks.append(f"<{tag}>{self._prose(MAIN_WORD, min_words, 250)}</{tag}>")
            blocks.append(
                self._some(0.06, self._subheading, self._listing, self._quotation)
            )
            blocks.append(
                self._some(0.025, self._advert, self._sidebar, self._notice, self._form)
            )
        # Some articles are split across two containers.
        is_split = self.by_class == 1 and self._chance(0.15)
        split_index = self.random.randint(1, len(blocks)) if is_split else len(blocks)
        body = "".join(blocks[:split_index])
        rest = "".join(blocks[split_index:])
        if rest:
            rest = self._some(0.6, self._advert) + self._box("article", rest)
        if self._chance(0.3):
            body = self._box("article", body)
        level = self.random.choice("1112")
        headline = (
            f"<h{level}>{self._words(MAIN_WORD, 1, 14)}</h{level}>" * self._chance(0.85)
        )
        if self._chance(0.1):
            headline = f"<header>{headline}</header>"
        ending = self._some(0.12, self._footer, self._comments, self._menu)
        return (
            self._box("article", self._some(0.1, self._menu) + headline + body + ending)
            + rest
        )

    def _subheading(self) -> str:
        return f"<h2>{self._words(MAIN_WORD, 1, 9)}</h2>"

    def _listing(self) -> str:
        outer, inner = self.random.choice(
            (("ul", "<li>"), ("ol", "<li>"), ("table", "<tr><td>"))
        )
        items = (
            inner + self._prose(MAIN_WORD, 1, 40) for _ in range(self._count(1, 8))
        )
        return f"<{outer}>{''.join(items)}</{outer}>"

    def _quotation(self) -> str:
        tag = self.random.choice(("blockquote", "section", "div", "pre"))
        return f"<{tag}>{self._paragraphs(MAIN_WORD, 4, 120)}</{tag}>"

    def _menu(self) -> str:
        return self._box("menu", self._links(3))

    def _header(self) -> str:
        tag = self.random.choice(("h1", "div", "a", "p"))
        name = f"<{tag}>{self._words(OTHER_WORD, 1, 8)}</{tag}>"
        return self._box(
            "header", name + self._some(0.4, self._menu, self._form, self._remark)
        )

    def _footer(self) -> str:
        return self._box(
            "footer", self._remark() + self._some(0.3, self._menu, self._remark)
        )

    def _sidebar(self) -> str:
        title = f"<h3>{self._words(OTHER_WORD, 1, 4)}</h3>" * self._chance(0.6)
        headline = f"<h3><a>{self._words(OTHER_WORD, 3, 9)}</a></h3>"
        teaser = f"<article>{headline}{self._remark()}</article>"
        parts = (self._links(10), self._remark(), teaser * self._count(1, 4))
        return self._box(
            "sidebar", title + "".join(self.random.sample(parts, self._count(1, 2)))
        )

    def _notice(self) -> str:
        return self._box("notice", self._remark() + self._some(0.5, self._button))

    def _advert(self) -> str:
        return self._box(
            "advert", self._remark() if self._chance(0.6) else self._links(12), True
        )

    def _form(self) -> str:
        fields = f"<label>{self._words(OTHER_WORD, 1, 5)}</label><input>" * self._count(
            1, 3
        )
        return f"<form>{self._some(0.5, self._remark)}{fields}{self._button()}</form>"

    def _button(self) -> str:
        return f"<button>{self._words(OTHER_WORD, 1, 3)}</button>"

    def _comments(self) -> str:
        tag = self.random.choice(("div", "li", "article"))
        named = self._chance(0.5)
        has_author = self._chance(0.7)
        author_tag = self.random.choice("ab")
        comments = [f"<h3>{self._words(OTHER_WORD, 1, 3)}</h3>" * self._chance(0.6)]
        for _ in range(self._count(1, 12)):
            author = (
                f"<div><{author_tag}>{self._words(OTHER_WORD, 1, 3)}</{author_tag}></div>"
                * has_author
            )
            comment = author + self._paragraphs(OTHER_WORD, 2, 200)
            comments.append(
                self._box("comment", comment) if named else f"<{tag}>{comment}</{tag}>"
            )
        return self._box("comment", "".join(comments), always_named=not has_author)

    def _remark(self) -> str:
        if self._chance(0.5):
            return self._paragraphs(OTHER_WORD, 2, 70)
        return self._prose(OTHER_WORD, 2, 50) + " "

    def _links(self, max_words: int) -> str:
        anchor_texts = (
            self._words(OTHER_WORD, 1, max_words) for _ in range(self._count(1, 9))
        )
        links = [f"<a>{text}</a>" for text in anchor_texts]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.7)
            else " | ".join(links)
        )

    def _box(self, role: str, content: str, always_named: bool = False) -> str:
        if role in _SEMANTIC_TAGS and self._chance(self.by_tag):
            tag = self.random.choice(_SEMANTIC_TAGS[role])
            return f"<{tag}>{content}</{tag}>"
        cues = [role] * (always_named or self._chance(self.by_class))
        if cues == ["article"] and self._chance(0.15):
            cues.append(self.random.choice(list(CUES)))
        class_names = " ".join(self.random.choice(CUES[cue].split()) for cue in cues)
        return f'<div class="{class_names}">{content}</div>'

    def _wrapped(self, content: str) -> str:
        """Wrap ``content`` in zero or more layout divs, whose class names may be misleading."""
        while self._chance(0.35):
            name = self.random.choice(
                ("", "", "", "", "main", "content", "has-sidebar", "form")
            )
            content = f'<div class="{name}">{content}</div>'
        return content

    def _paragraphs(self, word: str, max_paragraphs: int, max_words: int) -> str:
        texts = (
            self._prose(word, 4, max_words)
            for _ in range(self._count(1, max_paragraphs))
        )
        return "".join(f"<p>{text}</p>" for text in texts)

    def _prose(self, word: str, min_words: int, max_words: int) -> str:
        link = f" <a>{self._words(word, 1, 6)}</a>" * self._chance(0.25)
        return self._words(word, min_words, max_words) + link

    def _words(self, word: str, min_words: int, max_words: int) -> str:
        return " ".join(
            [word] * self._count(min_words, max_words)
        ) + "." * self.random.randrange(6)

    def _some(self, probability: float, *builders) -> str:
        return "".join(builder() for builder in builders if self._chance(probability))

    def _count(self, min_count: int, max_count: int) -> int:
        """Sample a log-uniform count, so that small counts are more likely, as on real pages."""
        return int(min_count * ((max_count + 1) / min_count) ** self.random.random())

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability
