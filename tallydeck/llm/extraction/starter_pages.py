"""Synthetic training pages for bootstrapping the extractor on a corpus without labels.

Pages are generated from common layouts filled with random words, so their labels are exact. The features depend only on
how the text is structured, not on its meaning. Add hand-labelled pages from a crawl to fit that crawl better.
"""

import random

from pyspark.sql import DataFrame, SparkSession

from tallydeck.sources.tables import records_to_df

# Maps each page component to the tags and class names that sites commonly use for it.
_PARTS = {
    "menu": ("nav", "menu navbar main-nav breadcrumbs"),
    "header": ("header", "header masthead site-header topbar"),
    "footer": ("footer", "footer site-footer copyright bottom"),
    "sidebar": ("aside", "sidebar widget related-posts right-rail"),
    "notice": ("div dialog", "cookie-notice consent alert popup"),
    "advert": ("div aside", "ad advert sponsored promo banner"),
    "form": ("form", "newsletter search login"),
    "comments": ("section div", "comments discussion responses"),
    "comment": ("article div li", "comment reply item"),
    "links": ("div footer", "share tags related pagination"),
    "main": ("main", "main content page-body container"),
    "article": ("article", "post story entry article content"),
    "body": ("div section", "entry-content article-body text"),
    "layout": ("div", "wrapper page row container has-sidebar"),
}
_INSETS = (
    "<blockquote><p>{}</p></blockquote>",
    "<pre>{}</pre>",
    "<figure><img src=x><figcaption>{}</figcaption></figure>",
    "<div><p>{}</p></div>",
)
_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()


def generate_synthetic_pages(
    spark: SparkSession, n_pages: int = 700, seed: int = 0
) -> DataFrame:
    """Generate ``html`` and ``main_text`` rows for :func:`tallydeck.llm.extraction.main_text.fit_extractor`."""
    pages = [
        _Layout(random.Random(f"{seed} {index}")).page() for index in range(n_pages)
    ]
    return records_to_df(spark, pages, "html string, main_text string")


class _Layout:
    """Builds one random page whose components are identified by semantic tags, class names, both or neither."""

    def __init__(self, rng: random.Random) -> None:
        self._dice = rng
        self._semantic, self._named = rng.choice(
            [(1, 0), (1, 1), (0, 1), (0, 0), (0, 0), (0.5, 0.7)]
        )
        self._kept = []

    def page(self) -> dict[str, str]:
        site_name = self._words(1, 3)
        title = self._words(1, 12)
        trailing_html = self._some(
            0.4, self._links, self._advert, self._comments, self._form
        )
        article = self._article(
            title,
            trailing_html if (is_nested := self._chance(0.25 * self._named)) else "",
        )
        main_html = (
            self._some(0.3, self._advert, self._menu)
            + article
            + ("" if is_nested else trailing_html)
        )
        main_html = self._part("main", main_html) if self._chance(0.5) else main_html
        columns = [
            self._some(0.25, self._sidebar),
            main_html,
            self._some(0.5, self._sidebar),
        ]
        if not self._semantic and self._chance(0.2):
            main_html = f"<table><tr>{''.join(f'<td>{column}</td>' for column in columns if column)}</tr></table>"
        else:
            main_html = (
                self._part("layout", "".join(columns))
                if self._chance(0.4)
                else "".join(columns)
            )
        header = self._some(0.3, self._notice) + self._some(
            0.7, lambda: self._header(site_name), self._menu
        )
        body = (
            header
            + main_html
            + self._some(0.8, self._footer)
            + self._some(0.2, self._notice)
        )
        body = (
            article
            if self._chance(0.08)
            else self._part("layout", body) if self._chance(0.3) else body
        )
        page_title = self._dice.choice(
            [title, title, f"{title} | {site_name}", site_name]
        )
        return {
            "html": f"<html><head><title>{page_title}</title></head><body>{body}",
            "main_text": "\n".join(self._kept),
        }

    def _article(self, title: str, trailing_html: str) -> str:
        heading_tag = self._dice.choice(["h1"] * 7 + ["h2", "div", None, None])
        header = (
            f"<{heading_tag}>{self._keep(title)}</{heading_tag}>" if heading_tag else ""
        )
        header += (
            f'<div class="byline">{self._words(2, 5)}</div>'
            if self._chance(0.2 * self._named)
            else ""
        )
        header = (
            f"<header>{header}</header>"
            if heading_tag == "h1" and self._chance(0.2 * self._semantic)
            else header
        )
        paragraph_template = self._dice.choice(
            ["<p>{}</p>"] * 7 + ["<p>{}", "<div>{}</div>", "{}<br><br>"]
        )
        sections = [
            self._section(paragraph_template)
            for _ in range(self._dice.choice([1, 1, 1, 2, 3]))
        ]
        body = "".join(
            map(
                self._dice.choice(
                    ["{}"] * 6 + ["<section>{}</section>", "<div>{}</div>"]
                ).format,
                sections,
            )
        )
        article_html = (
            header
            + (self._part("body", body) if self._chance(0.35) else body)
            + trailing_html
        )
        return (
            article_html
            if self._named == self._semantic == 1 and self._chance(0.2)
            else self._part("article", article_html)
        )

    def _section(self, paragraph_template: str) -> str:
        def render_items(tag: str, max_words: int) -> str:
            return "".join(
                f"<{tag}>{self._keep(self._words(1, max_words))}</{tag}>"
                for _ in self._times(2, 4)
            )

        extra_builders = (
            lambda: f"<h2>{self._keep(self._words(1, 8))}</h2>",
            lambda: f"<ul>{render_items('li', 14)}</ul>",
            lambda: f"<table>{''.join('<tr>' + render_items('td', 3) for _ in self._times(2, 3))}</table>",
        )
        blocks = []
        for _ in self._times(1, self._dice.choice([1, 4, 9])):
            words = self._keep(self._prose()).split()
            if n_link_words := self._dice.choice([0] * 12 + [1, 2, len(words)]):
                words[:n_link_words] = [
                    f'<a href="/">{" ".join(words[:n_link_words])}</a>'
                ]
            blocks.append(
                (
                    self._dice.choice(_INSETS)
                    if self._chance(0.12)
                    else paragraph_template
                ).format(" ".join(words))
            )
            blocks.append(
                self._some(
                    0.04,
                    *extra_builders,
                    self._links,
                    lambda: self._advert(linked=self._named < 1),
                )
            )
        return "".join(blocks)

    def _header(self, site_name: str) -> str:
        name_template = self._dice.choice(
            [
                "<div>{}</div>",
                '<h1><a href="/">{}</a></h1>',
                '<a href="/">{}</a>',
                "<h1>{}</h1>",
            ]
        )
        extra_html = self._some(
            0.4, lambda: f"<p>{self._words(3, 12)}</p>", self._menu, self._form
        )
        return self._part("header", name_template.format(site_name) + extra_html)

    def _menu(self) -> str:
        return self._part("menu", self._link_list(2))

    def _links(self) -> str:
        return self._part(
            "links",
            self._some(0.5, self._caption) + self._link_list(7),
            anonymous=False,
        )

    def _sidebar(self) -> str:
        def render_teasers() -> str:
            tag = "article" if self._chance(self._semantic / 2) else "div"
            return "".join(
                f"<{tag}><h3>{self._link(7)}</h3>{self._paragraph()}</{tag}>"
                for _ in self._times(2, 3)
            )

        inner_html = self._some(
            0.4,
            self._caption,
            self._paragraph,
            render_teasers,
            self._advert,
            lambda: self._link_list(7),
        )
        return self._part("sidebar", inner_html)

    def _footer(self) -> str:
        legal_notice = self._dice.choice(
            ["&copy; {}", "<p>&copy; {}</p>", "<p>{}</p>"]
        ).format(self._words(2, 25))
        return self._part(
            "footer",
            self._some(0.3, lambda: self._link_list(2), self._paragraph) + legal_notice,
        )

    def _notice(self) -> str:
        return self._part(
            "notice",
            f"<p>{self._words(8, 40)}. {self._link(2)}</p><button>OK</button>",
            anonymous=False,
        )

    def _advert(self, linked: bool = False) -> str:
        variants = [self._link(10), f"{self._words(1, 25)}.", self._paragraph()]
        return self._part(
            "advert",
            variants[0] if linked else self._dice.choice(variants),
            anonymous=False,
        )

    def _form(self) -> str:
        fields = f"<label>{self._words(1, 4)}</label><input name=q><button>OK</button>"
        return self._part(
            "form",
            f"<form>{self._some(0.4, self._caption, self._paragraph)}{fields}</form>",
        )

    def _comments(self) -> str:
        author_template = self._dice.choice(
            ["<div>{0}</div>", "<b>{0}</b>", "<h4>{0}</h4>", ""]
        )
        comment_template = self._part(
            "comment", f"{author_template}{{1}}{self._some(0.3, lambda: self._link(1))}"
        )
        comments = "".join(
            comment_template.format(self._words(1, 3), self._paragraph())
            for _ in self._times(1, 8)
        )
        return self._part(
            "comments", self._some(0.6, self._caption) + comments, anonymous=False
        )

    def _part(self, component: str, inner_html: str, anonymous: bool = True) -> str:
        """Wrap ``inner_html`` in an element for the given page component.

        Components without a dedicated tag pass ``anonymous=False``, so they usually get a descriptive class name on
        sites with semantic markup.
        """
        tags, class_names = _PARTS[component]
        use_semantic_tag = self._chance(self._semantic)
        tag = self._dice.choice(tags.split()) if use_semantic_tag else "div"
        use_known_class = (
            self._chance(self._named)
            or not anonymous
            and self._chance(0.8 * self._semantic)
        )
        class_name = (
            self._dice.choice(class_names.split())
            if use_known_class
            else self._dice.choice(["", self._words(1, 1)])
        )
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _link_list(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in self._times(2, 6)]
        return (
            f"<ul>{''.join(f'<li>{link}' for link in links)}</ul>"
            if self._chance(0.6)
            else " | ".join(links)
        )

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _caption(self) -> str:
        return "<{0}>{1}</{0}>".format(
            self._dice.choice(["h2", "h3", "h4"]), self._words(1, 3)
        )

    def _paragraph(self) -> str:
        return f"<p>{self._prose()}</p>"

    def _prose(self) -> str:
        return self._words(1, self._dice.choice([4, 25, 60, 120])) + self._dice.choice(
            [".", ".", ".", ""]
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            "".join(self._dice.choices(_SYLLABLES, k=2 + i % 2))
            for i in self._times(min_words, max_words)
        )

    def _keep(self, text: str) -> str:
        self._kept.append(text)
        return text

    def _some(self, probability: float, *builders) -> str:
        return "".join(builder() for builder in builders if self._chance(probability))

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._dice.randint(min_count, max_count))

    def _chance(self, probability: float) -> bool:
        return self._dice.random() < probability
