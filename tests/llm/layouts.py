"""Synthetic web pages in a variety of layouts, each paired with its ground-truth main text."""

from random import Random

from tests.llm.corpus import generate_text

# Templates for the main content container. `{}` is the placeholder for the content.
CONTAINERS = [
    "<article>{}</article>",
    "<div class='post'>{}</div>",
    "<main>{}</main>",
    "<div>{}</div>",
    "<article class='entry category-search'>{}</article>",
    "<section class='c7'>{}</section>",
    "<div id='story' class='text'>{}</div>",
    "<main><article class='tag-cookies'>{}</article></main>",
    "<table><tr><td>{}</td></tr></table>",
    "{}",
]
WRAPPERS = [
    "{}",
    "<div id='content'>{}</div>",
    "<div>{}</div>",
    "<div class='has-sidebar'>{}</div>",
    "<form>{}</form>",
]
TOPICS = "history methods social-life search-results dark-side related-species the-menu discussion".split()


class Site:
    """Page generator for one site layout. Boilerplate is marked by tags, class names, both, or neither."""

    def __init__(self, seed: int, container: str):
        self._dice = Random(seed)
        self._container = container
        self._story = []
        self._marks = self._dice.choice(
            [["tag"], ["name"], ["tag", "name"], ["tag", "name", "none"], ["none"]]
        )

    def page(self) -> tuple[str, str]:
        """Generate a page and return its HTML and main text."""
        if self._dice.random() < 0.05:
            self._marks = ["tag"]
            return self._some(0.5, self._menu, self._sidebar, self._footer), ""
        content = self._container.format(
            self._body() + self._some(0.1, self._related, self._comments)
        )
        if self._container == "{}":
            menu = self._links().replace("<ul>", "").replace("</ul>", "</li>")
            return (
                f"<body>{menu}<p></p>{content}<div>{self._links()}</div>{self._footer()}",
                " ".join(self._story),
            )
        before = self._some(0.2, self._sidebar)
        after = self._some(0.35, self._comments, self._teasers, self._sidebar)
        middle = self._dice.choice(WRAPPERS).format(before + content + after)
        header = self._some(0.5, self._notice, self._masthead, self._menu, self._advert)
        template = self._dice.choice(
            ["<html><body>{}", "<html><body class='nav-open'>{}", "{}"]
        )
        return template.format(
            header + middle + self._some(0.6, self._footer)
        ), " ".join(self._story)

    def _some(self, probability: float, *builders) -> str:
        return "".join(
            builder() for builder in builders if self._dice.random() < probability
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return generate_text(
            self._dice.randint(min_words, max_words) + 1, self._dice.getrandbits(32)
        ).partition(" ")[2]

    def _told(self, min_words: int, max_words: int, suffix: str = "") -> str:
        self._story.append(self._words(min_words, max_words) + suffix)
        return self._story[-1]

    def _box(self, tag: str, names: str, inner_html: str) -> str:
        marker = self._dice.choice(self._marks)
        if marker == "tag" and tag:
            return f"<{tag}>{inner_html}</{tag}>"
        if marker == "none":
            return (
                self._dice.choice(["<div>", f"<div class='{self._words(1, 1)}'>"])
                + f"{inner_html}</div>"
            )
        return f"<div {self._dice.choice(['class', 'id'])}='{self._dice.choice(names.split())}'>{inner_html}</div>"

    def _links(self) -> str:
        links = [
            f"<a href=x>{self._words(1, 4)}</a>"
            for _ in range(self._dice.randint(2, 6))
        ]
        return self._dice.choice(
            [" | ".join(links), f"<ul><li>{'<li>'.join(links)}</ul>"]
        )

    def _title(self) -> str:
        byline = f"<header><h1>{{}}</h1><p>By {self._words(2, 3)}</p></header>"
        title = self._dice.choice(
            ["<h1>{}</h1>"] * 4 + ["<h2>{}</h2>", "<h2>{}</h2>", byline, ""]
        )
        return title and title.format(self._told(1, 9))

    def _body(self) -> str:
        title = self._title()
        tag = self._dice.choice(["p"] * 5 + ["div"])
        variant = self._dice.random()
        if variant < 0.08:
            return title + self._told(30, 200, ".")
        if variant < 0.25:
            opening = self._dice.choice([f"{title}<div>", f"<div>{title}"])
            return f"{opening}{self._passage('p')}</div><div>{self._links()}</div><div>{self._passage('p')}</div>"
        return title + (
            f"<div class='text'>{self._passage(tag)}</div>"
            if variant < 0.4
            else self._passage(tag)
        )

    def _passage(self, tag: str) -> str:
        def make_paragraph() -> str:
            return (
                f"<{tag}>{self._told(3, self._dice.choice([15, 90, 90]), '.')}</{tag}>"
            )

        def make_advert() -> str:
            ad_tag = self._dice.choice(["div", "span", "ins", "p"])
            class_name = self._dice.choice(["ad", "newsletter"])
            return f"<{ad_tag} class='{class_name}'>{self._words(2, 30)}.</{ad_tag}>"

        builders = [
            lambda: f"<{tag}>{self._told(1, 3, self._dice.choice(['.', '']))}</{tag}>",
            lambda: f"<h2 id='{self._dice.choice(TOPICS)}'>{self._told(1, 4)}</h2>",
            lambda: f"<section id='{self._dice.choice(TOPICS)}'><h2>{self._told(1, 3)}</h2>{make_paragraph()}</section>",
            lambda: f"<ul><li>{self._told(1, 8)}<li>{self._told(1, 2)}</ul>",
            lambda: f"<pre>{self._told(1, 20)}</pre>",
            lambda: f"<p><a href=x>{self._told(1, 4)}</a></p>",
            lambda: f"<div class='share'>{self._words(1, 3)} {self._links()}</div>",
            lambda: f"<form><p>{self._words(3, 30)}.</p><input></form>",
            lambda: f"<aside><p>{self._words(3, 30)}.</p></aside>",
            make_advert,
            make_advert,
            str,
        ]
        return make_paragraph() + "".join(
            self._dice.choice(builders)() + make_paragraph()
            for _ in range(self._dice.randint(0, 4))
        )

    def _masthead(self) -> str:
        name = self._dice.choice(
            ["<h1>{}</h1>", "<h1><a href=x>{}</a></h1>", "<b>{}</b>"]
        ).format(self._words(1, 2))
        return self._box(
            "header", "site-header masthead", f"{name}<p>{self._words(3, 25)}.</p>"
        )

    def _menu(self) -> str:
        return self._box("nav", "navbar mainmenu breadcrumbs", self._links())

    def _notice(self) -> str:
        return self._box(
            "dialog",
            "cookie-notice consent alert notice",
            f"<p>{self._words(8, 30)}.</p>",
        )

    def _advert(self) -> str:
        return self._box("", "ad adSlot sponsored", f"{self._words(4, 25)}.")

    def _related(self) -> str:
        return self._box(
            "aside",
            "related-posts recommended",
            f"<h3>{self._words(1, 3)}</h3>{self._links()}",
        )

    def _sidebar(self) -> str:
        about = f"<p>{self._words(10, self._dice.choice([40, 220]))}.</p>"
        return self._box(
            "aside", "sidebar widget side", about + self._some(0.5, self._links)
        )

    def _teasers(self) -> str:
        def make_teaser() -> str:
            title = self._dice.choice(
                ["<h3><a href=x>{}</a></h3>", "<h2>{}</h2>", "<a href=x>{}</a>"]
            )
            return f"<article>{title.format(self._words(2, 6))}<p>{self._words(3, 25)}.</p></article>"

        return self._dice.choice(["{}", "<div>{}</div>"]).format(
            "".join(make_teaser() for _ in range(self._count()))
        )

    def _comments(self) -> str:
        tag = self._dice.choice(["div", "article", "li"])

        def make_comment() -> str:
            author = f"<div><a href=u>{self._words(1, 2)}</a> wrote</div>"
            return f"<{tag}>{author * (self._dice.random() < 0.85)}<p>{self._words(3, 60)}.</p></{tag}>"

        heading = f"<h3>{self._words(1, 3)}</h3>" * (self._dice.random() < 0.7)
        return self._box(
            "",
            "comments responses",
            heading + "".join(make_comment() for _ in range(self._count())),
        )

    def _count(self) -> int:
        return self._dice.choice([1, 1, 3, 4, 7])

    def _footer(self) -> str:
        small_print = self._some(
            0.5, self._links, lambda: f"<p>{self._words(5, 30)}.</p>"
        )
        return self._box(
            "footer", "footer copyright", f"{small_print}© {self._words(1, 12)}"
        )


def generate_pages(
    n_pages: int, containers: list[str] = CONTAINERS, first_seed: int = 0
) -> list[tuple[str, str]]:
    """Generate (HTML, main text) pairs, each from a separately seeded site."""
    return [
        Site(seed, containers[seed % len(containers)]).page()
        for seed in range(first_seed, first_seed + n_pages)
    ]
