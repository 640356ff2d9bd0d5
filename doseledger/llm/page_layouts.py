"""Synthetic training pages for the block classifier, for use with unlabelled crawls.

Each page is randomly assembled from common site components and filled with random words, so its main text is known.
A component may have a semantic tag, a descriptive class name, a random class name, or none of these. Descriptive
keywords also appear on wrappers and inside articles as noise, so the classifier learns how reliable each signal is.
"""

from collections.abc import Callable
from random import Random
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from doseledger.sources.workspace import distribute_library

# Maps each component role to its semantic tags and common class name keywords.
MARKUP_BY_ROLE = {
    "menu": (
        "nav nav menu",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination",
    ),
    "masthead": ("header", "header masthead banner"),
    "advert": (
        "aside",
        "ad ad ads advert adverts advertisement banner promo sponsor sponsored",
    ),
    "notice": (
        "dialog",
        "alertdialog consent cookie cookies dialog modal notice popup",
    ),
    "sharing": ("nav footer", "share social"),
    "teasers": ("aside", "related"),
    "thread": (
        "",
        "comment comments comments commentlist disqus replies reply respond",
    ),
    "form": ("form form search", "newsletter signup subscribe"),
    "sidebar": ("aside", "sidebar sidebar complementary"),
    "footer": ("footer", "footer footer contentinfo copyright"),
    "story": ("article article article main", "article content entry main post story"),
}
# Keywords that also appear in the class names of page wrappers, article sections and inline spans.
LAYOUT_WORDS = "layout page site wrap".split()
TOPIC_WORDS = "banner consent cookie copyright menu navigation notice related share social".split()
WRAPPER_WORDS = [*TOPIC_WORDS, *"footer header nav sidebar sidebar sidebar".split()]

# Templates for blocks between article paragraphs. A link-only line counts as content only in that position.
LINK_LINE_TEMPLATE = "<p><a href=/>{}</a></p>"
MINOR_BLOCK_TEMPLATES = [
    *(f"<{tag}>{{}}</{tag}>" for tag in "h2 h3 p pre blockquote div li".split()),
    "<blockquote><p>{}</p></blockquote>",
    "<figure><img><figcaption>{}</figcaption></figure>",
    "<ul><li>{}</ul>",
    "<ul><li>{}<li>{}<li>{}</ul>",
    "<ol><li>{}<li>{}</ol>",
    f"<ul>{'<li>{}' * 7}</ul>",
    "<ul><li><p>{}</p><li><p>{}</p></ul>",
    "<ol><li>{}<ul><li>{}<li>{}</ul><li>{}</ol>",
    "<dl><dt>{}<dd>{}</dl>",
    "<table><tr><th>{}<th>{}<tr><td>{}<td>{}</table>",
    "<table><thead><tr><th>{}<th>{}</thead><tbody><tr><td>{}<td>{}<tr><td>{}<td>{}</table>",
]


def generate_pages(
    spark: SparkSession, num_pages: int = 6000, first_seed: int = 0
) -> DataFrame:
    """Generate deterministic ``html`` and ``main_text`` rows, using consecutive seeds starting at ``first_seed``."""
    distribute_library(spark)

    @arrow_udf("struct<html: string, main_text: string>")
    def generate_batch(seeds: pa.Array) -> pa.Array:
        columns = zip(*map(compose_page, seeds.to_pylist()))
        return pa.StructArray.from_arrays(list(columns), ["html", "main_text"])

    return (
        spark.range(first_seed, first_seed + num_pages)
        .select(generate_batch("id").alias("page"))
        .select("page.*")
    )


def compose_page(number: int) -> tuple[str, str]:
    generator = _PageGenerator(number)
    return generator.page(), "\n".join(generator.content)


class _PageGenerator(Random):
    """Seeded generator for one page. Article text is appended to ``content``, so generate it in document order."""

    def __init__(self, number: int):
        super().__init__(number)
        self.content: list[str] = []
        self._words = [
            "".join(self.choices(ascii_lowercase, k=self.randint(3, 8)))
            for _ in range(40)
        ]
        self._wordiness = self.choice([6, 15, 15, 30, 60])
        self._story_marking = self._marking("story", 0.5, 0.25, 0.1)
        self._has_story = self._chance(0.94)
        self._is_marked = self._has_story and self._story_marking != ("div", "")

    def page(self) -> str:
        article = self._story() if self._has_story else ""
        if article and self._chance(0.08):
            return article
        if article and self._chance(0.04):
            return self._grid(article)
        header = self._some(0.4, self._masthead, self._menu, self._notice, self._advert)
        main_column = (
            self._some(0.15, self._menu, self._advert)
            + article
            + self._some(0.3, self._teasers, self._thread)
        )
        if article and self._chance(0.5):
            main_column = self._element(
                self.choice(["main", "div", "div"]),
                self.choice(["", "main", "content"]),
                main_column,
            )
        # Boilerplate in a plain div is distinguishable only when the article has identifying markup.
        distractor = self._some(
            0.2 * self._is_marked, lambda: f"<div>{self._aside_text()}</div>"
        )
        columns = [
            self._some(0.2, self._sidebar),
            main_column,
            self._some(0.35, self._sidebar),
        ]
        columns[self.choice([0, 2])] += distractor
        body = (
            f"<table><tr><td>{'<td>'.join(columns)}</table>"
            if self._chance(0.1)
            else "".join(columns)
        )
        footer = self._some(0.45, self._footer) + self._some(
            0.15, self._notice, self._form, self._menu
        )
        return self.choice(["", "<html><body>"]) + self._wrapped(
            header + self._wrapped(body) + footer
        )

    def _grid(self, article: str) -> str:
        """Render a table-based page layout with a descriptive class name on each cell."""

        def render_cell(role: str, inner_html: str) -> str:
            return self._element("td", self._marking(role, 0, 1, 0)[1], inner_html)

        rows = [
            self._some(0.7, lambda: render_cell("masthead", self._phrase(1, 4))),
            render_cell("menu", self._links()) + render_cell("story", article),
            self._some(0.7, lambda: render_cell("footer", self._aside_text())),
        ]
        return f"<table><tr>{'<tr>'.join(rows)}</table>"

    def _story(self) -> str:
        header = self._some(0.7, self._head)
        body = self._body()
        if self._chance(0.25):
            body = self._element("div", self._marking("story", 0, 0.6, 0.2)[1], body)
        article = (
            header
            + body
            + self._some(0.15, self._link_line, self._sharing, self._thread)
        )
        article += self._some(
            0.1, self._copyright, self._teasers, self._form, self._footer
        )
        return (
            self._element(*self._story_marking, article)
            if self._is_marked or self._chance(0.7)
            else article
        )

    def _head(self) -> str:
        heading_tag = self.choice(["h1", "h1", "h1", "h2"])
        header = self._element(
            heading_tag,
            "",
            self._kept(self._phrase(1, 12) + self.choice(["", "", "", "."])),
        )
        if self._chance(0.6):
            return header
        header += self._some(0.5, lambda: f"<p>{self._kept(self._prose())}</p>")
        byline = self._phrase(1, 4) + self.choice(["", " 2020"])
        header += self.choice(
            [
                "",
                byline,
                self._element(self.choice(["div", "span"]), self._word(), byline),
            ]
        )
        return self._element(
            *self.choice(
                [("header", ""), ("header", "entry-header"), ("div", "header")]
            ),
            header,
        )

    def _body(self) -> str:
        style = self.choice(
            ["flat"] * 6 + ["sections"] * 3 + ["lines", "boxes", "boxes"]
        )
        num_paragraphs = self.choice([1, 1, 2, 2, 3, 5, 8])
        if style == "lines":
            return "".join(f"{self._story_text()}<br>" for _ in range(num_paragraphs))
        if style == "boxes":
            template = self._boxed(self.choice(["{}", "<p>{}</p>", "<p>{}</p>"]))
            return "".join(
                template.format(self._story_text()) for _ in range(num_paragraphs)
            )
        body = self._run(num_paragraphs) if style == "flat" or self._chance(0.7) else ""
        return body + self._sections(2) if style == "sections" else body

    def _sections(self, level: int) -> str:
        sections = ""
        for _ in range(self.randint(1, 3)):
            topic = "-".join(
                self.sample(
                    [self._word(), self.choice([self._word(), *TOPIC_WORDS])], 2
                )
            )
            heading = self._some(
                0.7,
                lambda: self._element(f"h{level}", "", self._kept(self._phrase(1, 5))),
            )
            tag = "div" if heading and self._chance(0.2) else "section"
            inner_html = heading + self._run(self.randint(1, 3))
            inner_html += self._some(0.15 * (level == 2), lambda: self._sections(3))
            sections += self._element(tag, self.choice(["", topic, topic]), inner_html)
        return sections

    def _boxed(self, inner_html: str) -> str:
        """Wrap a block in non-semantic divs, as page builders do."""
        for _ in self._few():
            inner_html = self._element(
                "div",
                self.choice(["", self._word(), f"{self._word()} {self._word()}"]),
                inner_html,
            )
        return inner_html

    def _run(self, num_paragraphs: int) -> str:
        """Generate paragraphs interleaved with minor blocks and occasional boilerplate."""
        html = self._paragraph()
        for _ in range(num_paragraphs - 1):
            html += self._some(0.35, self._lesser_block)
            html += (
                self._some(0.04, self._advert, self._advert, self._teasers, self._form)
                + self._paragraph()
            )
        return html + self._some(
            0.15 * self._is_marked, lambda: self._lesser_block(links=False)
        )

    def _story_text(self) -> str:
        """Generate paragraph text, allowing arbitrary fragments only if the article has identifying markup."""
        if self._is_marked and self._chance(0.25):
            return self._kept(
                self._phrase(1, self.choice([3, 40])) + self.choice(["", "."])
            )
        return self._kept(self._prose())

    def _paragraph(self) -> str:
        text = self._story_text()
        first, space, rest = text.partition(" ")
        styled = [
            f"<b>{text}</b>",
            f"<span class={self.choice(TOPIC_WORDS)}>{first}</span>{space}{rest}",
        ]
        linked = (
            [f"<a href=/>{first}</a> {rest}", self._cross_linked(text)]
            if len(rest) > 20
            else []
        )
        return self._element(
            "p",
            self._word() if self._chance(0.1) else "",
            self.choice([text] * 5 + styled + linked),
        )

    def _cross_linked(self, text: str) -> str:
        """Turn up to about half of the words into links, as in an encyclopaedia article."""
        first, *middle, last = text.split(" ")
        link_prob = self.uniform(0.15, 0.6)
        return " ".join(
            [
                first,
                *(
                    f"<a href=/>{word}</a>" if self._chance(link_prob) else word
                    for word in middle
                ),
                last,
            ]
        )

    def _lesser_block(self, links: bool = True) -> str:
        template = self.choice(MINOR_BLOCK_TEMPLATES + [LINK_LINE_TEMPLATE] * 2 * links)
        suffix = self.choice(["", "", "."])
        max_words = self.choice([3, 6, 15])
        if template.startswith(("<table", "<pre", "<figure")) and self._chance(0.3):
            template = self._boxed(template)
        generate_text = (
            self._prose
            if "<li>" in template and self._chance(0.3)
            else lambda: self._phrase(2, max_words) + suffix
        )
        return template.format(
            *(self._kept(generate_text()) for _ in range(template.count("{}")))
        )

    def _link_line(self) -> str:
        return LINK_LINE_TEMPLATE.format(
            self._phrase(2, self.choice([3, 6, 15])) + self.choice(["", "", "."])
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(), unmarked=0.3)

    def _sharing(self) -> str:
        return (
            self._links()
            if self._chance(0.5)
            else self._part("sharing", self._links(), unmarked=0.2)
        )

    def _masthead(self) -> str:
        title = self._element(
            self.choice(["h1", "div", "a href=/"]), "", self._phrase(1, 3)
        )
        return self._part(
            "masthead", title + self._some(0.5, self._aside_text, self._links)
        )

    def _advert(self) -> str:
        return self._part("advert", self._aside_text() + self._some(0.2, self._links))

    def _notice(self) -> str:
        mentions_cookies = self._chance(0.6)
        text = (
            f"{self._phrase(2, 10)} cookies."
            if mentions_cookies
            else self._aside_text()
        )
        return self._part("notice", text, unmarked=0.3 * mentions_cookies)

    def _form(self) -> str:
        return self._part("form", f"{self._aside_text()}<input>")

    def _sidebar(self) -> str:
        heading = self._some(0.4, lambda: f"<h3>{self._phrase(1, 3)}</h3>")
        return self._part(
            "sidebar",
            heading
            + (self._some(0.4, self._links, self._teasers) or self._aside_text()),
        )

    def _copyright(self) -> str:
        text = f"{self.choice(['©', '© 2020', 'Copyright 2020'])} {self._phrase(1, 12)}{self.choice(['', '.'])}"
        return self._element(
            self.choice(["p", "p", "div"]),
            "",
            self.choice([text, text, f"<small>{text}</small>"]),
        )

    def _footer(self) -> str:
        obvious_boilerplate = self._some(
            0.5, self._links, self._copyright
        ) + self._some(0.15, self._notice)
        return self._part(
            "footer",
            obvious_boilerplate or self._aside_text(),
            unmarked=0.4 * bool(obvious_boilerplate),
        )

    def _teasers(self) -> str:
        item_tag = self.choice(["article", "article", "div", "li"])
        title_tag = self.choice(["h2", "h3", "h4", "div"])
        has_summary = self._chance(0.7)
        is_linked = self._chance(0.8)
        title_template = (
            f"<{title_tag}><a href=/>{{}}</a></{title_tag}>"
            if is_linked
            else f"<{title_tag}>{{}}</{title_tag}>"
        )
        teasers = (
            title_template.format(self._phrase(2, 8))
            + f"<p>{self._sentence()}</p>" * has_summary
            for _ in self._few()
        )
        items = "".join(self._element(item_tag, "", teaser) for teaser in teasers)
        if item_tag == "article" and self._has_story and self._chance(0.4):
            return items
        return self._part(
            "teasers",
            f"<h2>{self._phrase(1, 3)}</h2>" * self._chance(0.4) + items,
            0.3 * is_linked,
        )

    def _thread(self) -> str:
        item_tag = self.choice(["article", "div", "li"])
        class_name = self.choice(["", "", "comment", self._word()])
        author_template = self.choice(
            [
                "",
                "",
                "<div>{}</div>",
                "<b>{}</b>",
                "<footer><a href=/>{}</a> 2020</footer>",
            ]
        )
        quote = self._some(0.15, self._aside_block)
        posts = (
            f"{author_template.format(self._phrase(1, 2))}{quote}<p>{self._prose()}</p>"
            for _ in self._few()
        )
        items = "".join(
            posts
            if self._chance(0.3)
            else (self._element(item_tag, class_name, post) for post in posts)
        )
        if items.startswith("<li"):
            items = self._element(self.choice(["ol", "ul"]), "", items)
        if items.startswith("<article") and self._is_marked and self._chance(0.3):
            return f"<section>{items}</section>"
        title = self.choice(
            ["", "", "2 comments", self._phrase(1, 1), self._phrase(1, 3)]
        )
        heading = self._element(self.choice(["h2", "h3"]), "", title)
        return self._part(
            "thread", heading + items, unmarked=0.4 * title.startswith("2")
        )

    def _links(self) -> str:
        links = [
            f"<a href=/>{self._phrase(1, 3)}</a>" for _ in range(self.randint(1, 5))
        ]
        if self._chance(0.5):
            return self._element(
                self.choice(["ul", "ul", "ol"]), "", f"<li>{'<li>'.join(links)}"
            )
        return self._element(
            self.choice(["p", "div"]), "", self.choice([" ", " | ", "<br>"]).join(links)
        )

    def _aside_text(self) -> str:
        text = self.choice([self._sentence(), self._prose(), self._phrase(2, 12)])
        return (
            self._aside_block()
            if self._chance(0.15)
            else self.choice([text, f"<p>{text}</p>"])
        )

    def _aside_block(self) -> str:
        """Generate a minor block as boilerplate, since lists, tables and quotes also occur outside articles."""
        template = self.choice(MINOR_BLOCK_TEMPLATES)
        return template.format(
            *(self._phrase(1, 10) for _ in range(template.count("{}")))
        )

    def _part(self, role: str, inner_html: str, unmarked: float = 0) -> str:
        """Wrap a boilerplate component in markup sampled for its role.

        Pages without an article always use a semantic tag or descriptive class name. Otherwise the classifier
        would learn to drop short articles.
        """
        probabilities = [(1 - unmarked) * weight for weight in (0.35, 0.45, 0.2)]
        tag, class_name = self._marking(
            role,
            *(
                probabilities
                if self._has_story
                else (0.5 * bool(MARKUP_BY_ROLE[role][0]), 1, 0)
            ),
        )
        return self._element(
            "section" if tag == "div" and class_name and self._chance(0.15) else tag,
            class_name,
            inner_html,
        )

    def _marking(
        self, role: str, tag_prob: float, keyword_prob: float, random_name_prob: float
    ) -> tuple[str, str]:
        """Sample a tag and class name for a role. Any remaining probability goes to a plain div."""
        tags, keywords = map(str.split, MARKUP_BY_ROLE[role])
        keyword = self.choice(keywords)
        draw = self.random()
        if draw < tag_prob:
            return (
                (self.choice(tags), self.choice(["", "", keyword, self._word()]))
                if tags
                else ("div", self._word())
            )
        if draw < tag_prob + keyword_prob:
            return "div", self.choice(
                [
                    keyword,
                    keyword,
                    f"{keyword}-{self._word()}",
                    f"{self._word()}-{keyword}",
                ]
            )
        return "div", (
            self._word() if draw < tag_prob + keyword_prob + random_name_prob else ""
        )

    def _wrapped(self, inner_html: str) -> str:
        class_name = f"{self.choice([*LAYOUT_WORDS, self._word()])} {self.choice(WRAPPER_WORDS)}-{self.choice(LAYOUT_WORDS)}"
        wrapper = self.choice(
            [("div", ""), ("div", class_name), ("div", class_name), ("form", "")]
        )
        return self._element(*wrapper, inner_html) if self._chance(0.25) else inner_html

    def _element(self, tag: str, class_name: str, inner_html: str) -> str:
        attribute = f' class="{class_name}"' if class_name else ""
        return f"<{tag}{attribute}>{inner_html}</{tag.split()[0]}>"

    def _kept(self, text: str) -> str:
        self.content.append(text)
        return text

    def _prose(self) -> str:
        """Generate body text, occasionally adding a word typical of a dateline or cookie notice as noise."""
        noise = " 2020" * self._chance(0.12) + " cookies" * self._chance(0.005)
        return f"{self._phrase(self._wordiness // 2 + 2, 2 * self._wordiness)}{noise}."

    def _sentence(self) -> str:
        return f"{self._phrase(5, 24)}."

    def _phrase(self, min_words: int, max_words: int) -> str:
        """Generate a phrase that starts with a new random word, to avoid duplicate block text."""
        return " ".join(
            [
                self._word(),
                *self.choices(self._words, k=self.randint(min_words, max_words) - 1),
            ]
        )

    def _word(self) -> str:
        return "".join(self.choices(ascii_lowercase, k=6))

    def _few(self) -> range:
        return range(self.choice([1, 1, 2, 3]))

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(build() for build in builders if self._chance(probability))

    def _chance(self, probability: float) -> bool:
        return self.random() < probability
