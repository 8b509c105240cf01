"""Generate a small synthetic training set of HTML pages, for users without labelled data.

Pages are assembled from common components in several markup styles and filled with numbered
placeholder words. The classifier uses only lengths, links and nesting, never the words themselves.
Misleading class names and ids, such as a wrapper called ``sidebar-right``, occur in every style.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Components are marked up with semantic HTML5 tags, descriptive class names or opaque class names.
_MARKUP_STYLES = ("elements", "classes", "unknown")
_MISLEADING_CLASSES = (
    "layout-sidebar",
    "share-prices",
    "related-studies",
    "menu-open",
    "cookie-recipes",
)


def generate_example_pages(
    spark: SparkSession, n_pages: int = 2100, seed: int = 0
) -> DataFrame:
    """Return synthetic pages with their ``html`` and the expected ``main_text``."""
    rng = Random(seed)
    pages = [
        _PageGenerator(rng, _MARKUP_STYLES[i % len(_MARKUP_STYLES)]).compose()
        for i in range(n_pages)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(pages))


class _PageGenerator:
    def __init__(self, rng: Random, style: str) -> None:
        self._random, self._style = rng, style
        self._serials = count()
        self._main_blocks: list[str] = []
        # Some sites wrap every paragraph in its own <div>, or use <div> instead of <p>.
        self._paragraph = rng.choices(["p", "div"], [10, 1])[0]
        self._boxed_share = rng.choices([0.1, 1], [6, 1])[0]

    def compose(self) -> dict[str, str]:
        top_html = self._some(
            0.6, self._masthead, self._menu, self._notice, self._advert
        )
        side_html = self._some(0.5, self._comments, self._sidebar, self._advert)
        bottom_html = self._some(0.5, self._form, self._blurb, self._footer)
        main_html = self._wrapped(self._article() + side_html, "main")
        page_html = self._wrapped(top_html + main_html + bottom_html, "form")
        return {
            "html": f"<body>{page_html}</body>",
            "main_text": "\n\n".join(self._main_blocks),
        }

    def _happens(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self._happens(probability))

    def _several(
        self, builder: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        n_words = round(min_words * (max_words / min_words) ** self._random.random())
        return " ".join([f"w{next(self._serials)}"] * n_words)

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _links(self, max_words: int) -> str:
        return (
            "<ul>"
            + self._several(lambda: f"<li>{self._link(max_words)}</li>", 2, 6)
            + "</ul>"
        )

    def _box(self, semantic_tag: str, class_name: str, content: str) -> str:
        tag = semantic_tag if self._style == "elements" else "div"
        use_class_name = self._style == "classes" or (
            self._style == "elements" and self._happens(0.8)
        )
        return f'<{tag} class="{class_name if use_class_name else "kasten"}">{content}</{tag}>'

    def _wrapped(self, content: str, wrapper_tag: str) -> str:
        tag = wrapper_tag if self._happens(0.3) else "div"
        return self._named(tag, content) if self._happens(0.4) else content

    def _named(self, tag: str, content: str) -> str:
        element_id = (
            self._random.choice(_MISLEADING_CLASSES) if self._happens(0.4) else "part"
        )
        return f'<{tag} id="{element_id}">{content}</{tag}>'

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        words = self._words(min_words, max_words).split()
        self._main_blocks.append(" ".join(words))
        (link_density,) = self._random.choices(
            [0, self._random.random() ** 2 * 0.8, 1], [80, 24, 1]
        )
        if n_link_words := int(len(words) * link_density):
            words[:n_link_words] = ['<a href="/">', *words[:n_link_words], "</a>"]
        wrap_in_div = tag == "p" and self._happens(self._boxed_share)
        tag = self._paragraph if tag == "p" else tag
        block = f"<{tag}>{' '.join(words)}</{tag}>"
        return f"<div>{block}</div>" if wrap_in_div else block

    def _passage(self) -> str:
        builder_weights = {
            lambda: self._main("p", 10, 150): 12,
            lambda: self._main("p", 1, 10): 3,
            lambda: self._main("h3", 1, 8): 2,
            lambda: self._main("blockquote", 5, 40): 1,
            lambda: f"<div>{self._main('pre', 4, 80)}</div>": 1,
            lambda: f"<ul>{self._several(lambda: self._main('li', 1, 15), 1, 4)}</ul>": 1,
            lambda: f"<table>{self._several(lambda: self._main('td', 1, 6), 2, 6)}</table>": 0.4,
        }
        return self._random.choices([*builder_weights], [*builder_weights.values()])[
            0
        ]()

    def _chapter(self) -> str:
        tag = "section" if self._happens(0.6) else "div"
        title = self._main("h2", 1, 8) if self._happens(0.7) else ""
        content = title + self._main("p", 10, 150) + self._several(self._passage, 0, 2)
        return self._named(tag, content) if title else f"<{tag}>{content}</{tag}>"

    def _article(self) -> str:
        headline = self._main("h1", 1, 14) if self._happens(0.85) else ""
        if headline and self._happens(0.25):
            headline = self._box("header", "title", headline)
        builders = [
            self._passage,
            self._chapter,
            self._advert,
            self._form,
            lambda: self._links(8),
        ]
        sampled_builders = self._random.choices(
            builders, [12, 3, 2.5, 0.8, 0.5], k=self._random.randint(-1, 8)
        )
        intro = self._main("span" if self._happens(0.2) else "p", 1, 150)
        body = intro + "".join(builder() for builder in sampled_builders)
        body = self._named("div", body) if self._happens(0.25) else body
        trailing_html = self._some(0.15, self._footer, self._comments)
        if self._style == "elements" and self._happens(0.25):
            return headline + body + trailing_html
        class_name = (
            self._random.choice(_MISLEADING_CLASSES) if self._happens(0.3) else "post"
        )
        return self._box("article", class_name, headline + body + trailing_html)

    def _masthead(self) -> str:
        tag = self._random.choice(["h1", "h2", "div"])
        title_and_tagline = (
            f"<{tag}>{self._words(1, 3)}</{tag}><p>{self._words(2, 9)}</p>"
        )
        return self._box("header", "banner", title_and_tagline)

    def _menu(self) -> str:
        return self._box("nav", "menu", self._links(3))

    def _notice(self) -> str:
        return self._box(
            "div", "cookie-notice", f"<p>{self._words(8, 60)} {self._link(2)}</p>"
        )

    def _advert(self) -> str:
        is_unknown_style = self._style == "unknown"
        ad_link = self._some(0.9 if is_unknown_style else 0.5, lambda: self._link(5))
        text = f"{self._words(2, 30 if is_unknown_style else 120)} {ad_link}"
        return self._box("div", "ad", f"<p>{text}</p>" if self._happens(0.5) else text)

    def _blurb(self) -> str:
        return f"<div><p>{self._words(2, 30)}</p></div>"

    def _sidebar(self) -> str:
        about_html = f"<h3>{self._words(1, 3)}</h3><p>{self._words(8, 60)}</p>"
        return self._box("aside", "sidebar", about_html + self._links(9))

    def _comments(self) -> str:
        build_author = (
            self._link
            if self._happens(0.7)
            else lambda max_words: self._words(1, max_words)
        )
        thread = self._several(
            lambda: f"<div><p>{build_author(3)}<p>{self._words(3, 90)}</div>", 1, 4
        )
        title = self._some(0.7, lambda: f"<h3>{self._words(1, 3)}</h3>")
        return self._box("section", "comments", title + thread)

    def _form(self) -> str:
        return f"<form><p>{self._words(4, 90)}</p><label>{self._words(1, 3)}</label><input></form>"

    def _footer(self) -> str:
        links = self._some(0.6, lambda: self._links(2))
        return self._box("footer", "footer", f"<p>{self._words(3, 120)}</p>{links}")
