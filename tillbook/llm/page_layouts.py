"""Generate synthetic labelled pages to bootstrap training without hand-labelled data.

Pages are built from common site components filled with random words, so the main text of each
is known. Regions are marked by semantic tags, by class names, or not at all.
"""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.llm.page_blocks import REGION_KEYWORDS
from tillbook.sources.tables import create_local_dataframe

_SEMANTIC_TAGS = {
    "menu": "nav",
    "side": "aside",
    "footer": "footer",
    "header": "header",
}
# Templates for an article's text blocks. The most common one is repeated to weight the sampling.
_TEXT_TEMPLATES = (
    *["<p>{}</p>"] * 9,
    *("<div>{}</div>", "{}<br>", "<h2>{}</h2>", "<h3>{}</h3>", "<pre>{}</pre>"),
    *("<ul><li>{}</li></ul>", "<ol><li>{}</li></ol>", "<dl><dd>{}</dd></dl>"),
    *("<blockquote><p>{}</p></blockquote>", "<section><p>{}</p></section>"),
    *(
        "<table><tr><td>{}</td></tr></table>",
        "<figure><figcaption>{}</figcaption></figure>",
    ),
)
# Templates for containers that mark a region by class name.
_CONTAINER_TEMPLATES = (
    *['<div class="{}">{}</div>'] * 3,
    '<section class="{}">{}</section>',
    '<table><tr><td class="{}">{}</td></tr></table>',
)


def generate_synthetic_pages(
    spark: SparkSession, num_pages: int = 600, seed: int = 0
) -> DataFrame:
    """Return the ``html`` and ``main_text`` of ``num_pages`` generated pages in varied layouts."""
    pages = [_PageGenerator(Random(f"{seed} {i}")).page() for i in range(num_pages)]
    return create_local_dataframe(
        spark, pages, StructType.fromDDL("html string, main_text string")
    )


class _PageGenerator:
    def __init__(self, rng: Random):
        self._random = rng
        self._style = rng.choice(["tags", "classes", "plain"])
        # On a sparse page, any region can be adjacent to the article.
        self._density = rng.choice([0.2, 0.5, 0.8])
        # Simulate auto-generated or non-English class names, which do not identify a region.
        self._nameless = rng.choice([0, 0, 0.5, 1])
        alt_template = (
            "<section>{}</section>"
            if self._style == "tags"
            else "<table><tr><td>{}</table>"
        )
        self._unnamed = rng.choice(["<div>{}</div>", "<div>{}</div>", alt_template])
        title_templates = [
            *["<h1>{}</h1>"] * 3,
            "<h2>{}</h2>",
            "<div><h1>{}</h1></div>",
        ]
        self._title = rng.choice(
            title_templates + ["<header><h1>{}</h1></header>"] * self._announces
        )

    def page(self) -> tuple[str, str]:
        article, lines = self._article()
        sections = [
            self._some("side", "advert"),
            article,
            self._some("extras", "comments", "side"),
        ]
        layout = self._random.choice(
            [
                "{}{}{}",
                "<div>{}{}{}</div>",
                "<table><tr><td>{}</td><td>{}</td><td>{}</td></tr></table>",
                *["<main>{}{}{}</main>", '<div id="content">{}{}{}</div>']
                * self._announces,
                *['<div class="with-sidebar">{}{}{}</div>'] * self._announces,
                *["<form>{}{}{}</form>"] * self._announces,
            ]
        )
        top = (
            self._some("notice")
            + self._part("header")
            + self._some("menu", "advert", "")
        )
        bottom = self._some("form", "advert", "", "footer", "notice")
        return (
            f"<html><body>{top}{layout.format(*sections)}{bottom}</body></html>",
            "\n".join(lines),
        )

    @property
    def _announces(self) -> bool:
        return self._style != "plain"

    @property
    def _names_all_parts(self) -> bool:
        return self._announces and not self._nameless

    def _article(self) -> tuple[str, list[str]]:
        rng = self._random
        lines = [self._words(1, 12)]
        title, parts = self._title.format(lines[0]), []
        for _ in range(rng.choice([0, 1, 1, 2, 3, 5, 8, 13])):
            lines.append(
                self._words(1, rng.choice([4, 20, 90])) + rng.choice([".", ".", ""])
            )
            head, space, tail = lines[-1].partition(" ")
            line_html = (
                f'<a href="/">{head}</a>{space}{tail}'
                if rng.random() < 0.25
                else lines[-1]
            )
            parts.append(rng.choice(_TEXT_TEMPLATES).format(line_html))
            if self._announces and rng.random() < 0.15:
                boilerplate_region = rng.choice(
                    ["advert", "extras", "side", "notice", "menu"]
                )
                parts.append(self._part(boilerplate_region, in_article=True))
        body = "".join(parts)
        if rng.random() < 0.25:
            body = self._wrapped("article", body, in_article=True)
        if self._announces and rng.random() < 0.5:
            body += self._some("extras", "footer", "form", "comments", in_article=True)
        # If all other regions are marked, the article's own container can be omitted.
        omit_container = self._names_all_parts and rng.random() < 0.2
        if omit_container and title.startswith(("<h1", "<h2")):
            return title + body, lines
        return self._wrapped("article", title + body), lines

    def _some(self, *regions: str, in_article: bool = False) -> str:
        sampled_regions = [
            region for region in regions if self._random.random() < self._density
        ]
        return "".join(self._part(region, in_article) for region in sampled_regions)

    def _part(self, region: str, in_article: bool = False) -> str:
        rng = self._random
        links = [
            f'<a href="/">{self._words(1, 5)}</a>' for _ in range(rng.randint(1, 6))
        ]
        link_list = f"<ul><li>{'</li><li>'.join(links)}</li></ul>"
        lengths = (rng.choice([8, 25, 60]) for _ in range(rng.randint(1, 3)))
        sentences = [f"{self._words(2, length)}." for length in lengths]
        level = 1 if region == "header" else rng.choice([2, 3, 3, 4])
        # When regions are unmarked, only the heading level distinguishes the article's title.
        if "h2" in self._title and not self._names_all_parts:
            level = max(level, 3)
        heading = rng.choice(["", f"<h{level}>{{}}</h{level}>"])
        if region == "comments":
            variants = ["<p>{}</p>", "<div>{}</div>", "<ol><li><p>{}</p></li></ol>"]
            author = rng.choice([links[0], f"<b>{self._words(1, 3)}</b>"])
            variants += [
                "<blockquote>{}</blockquote>",
                f"<div>{author}<p>{{}}</p></div>",
            ]
            if self._announces:
                variants += [
                    *["<article><p>{}</p></article>"] * 3,
                    '<div class="text">{}</div>',
                ]
            inner_html = "".join(map(rng.choice(variants).format, sentences))
        elif region == "menu":
            inner_html = rng.choice([link_list, " | ".join(links), "<br>".join(links)])
        else:
            prefix = "© " * (region == "footer" and rng.random() < 0.7)
            variants = [
                link_list,
                " ".join(links),
                prefix + sentences[0],
                f"<p>{prefix}{sentences[0]}</p>",
            ]
            variants += [prefix + self._words(1, 3), *[""] * 3 * (region == "header")]
            teasers = [f"<article><h3>{links[0]}</h3><p>{sentences[0]}</p></article>"]
            has_teasers = self._announces and region in ("side", "extras", "footer")
            inner_html = rng.choice(variants + teasers * has_teasers)
        return self._wrapped(
            region, heading.format(self._words(1, 3)) + inner_html, in_article
        )

    def _wrapped(self, region: str, inner_html: str, in_article: bool = False) -> str:
        tags = _SEMANTIC_TAGS | {
            "article": self._random.choice(["article", "article", "main"])
        }
        if region == "form" or (self._style == "tags" and region in tags):
            return "<{0}>{1}</{0}>".format(tags.get(region, region), inner_html)
        # Even a site that marks its other regions may leave the article unmarked.
        unmarked_probability = (
            0.2 if region == "article" else self._nameless * (not in_article)
        )
        is_unmarked = self._random.random() < unmarked_probability
        if is_unmarked or not (region and self._announces):
            return self._unnamed.format(inner_html)
        class_name = self._random.choice(REGION_KEYWORDS[region].split())
        return self._random.choice(_CONTAINER_TEMPLATES).format(class_name, inner_html)

    def _words(self, min_words: int, max_words: int) -> str:
        lengths = (
            self._random.randint(2, 9)
            for _ in range(self._random.randint(min_words, max_words))
        )
        return " ".join(
            "".join(self._random.choices("aeilnorst", k=n)) for n in lengths
        )
