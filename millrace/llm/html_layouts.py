"""Synthetic labelled pages: randomly generated common layouts filled with placeholder text.

The model uses page structure rather than vocabulary, so these pages train it on sidebars, notices,
forms, comment threads and pages without semantic markup, even if the labelled data has none.
"""

from __future__ import annotations

from random import Random

_FILLER = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor".split()
# Maps each page section to its semantic tag and a typical CSS class.
_PARTS = {
    "header": ("header", "masthead"),
    "menu": ("nav", "menu"),
    "notice": ("dialog", "cookie-notice"),
    "advert": ("aside", "advert"),
    "sidebar": ("aside", "sidebar"),
    "form": ("form", "newsletter"),
    "comments": ("aside", "comments"),
    "footer": ("footer", "footer"),
    "article": ("article", "post"),
}


def built_in_page(seed: int) -> tuple[str, str]:
    """Generate a synthetic page and return its HTML and main text."""
    generator = _LayoutGenerator(Random(seed))
    return generator.page(), "\n".join(generator.main_blocks)


class _LayoutGenerator:
    def __init__(self, rng: Random) -> None:
        self._random = rng
        self._share_marked = rng.choice([0, 0, 0.5, 1])
        self.main_blocks: list[str] = []

    def page(self) -> str:
        sample_parts = self._some
        top = sample_parts(["header", "menu", "notice", "advert"])
        columns = [
            sample_parts(["sidebar"]),
            self._part("article") + sample_parts(["advert", "comments", "form"]),
        ]
        self._random.shuffle(columns)
        wrapper = self._random.choice(
            [
                "{}{}",
                "<div>{}{}</div>",
                "<table><tr><td>{}</td><td>{}</td></tr></table>",
            ]
        )
        return f"<body>{top}{wrapper.format(*columns)}{sample_parts(['menu', 'footer'])}</body>"

    def _some(self, names: list[str]) -> str:
        return "".join(
            self._part(name) for name in names if self._random.random() < 0.6
        )

    def _part(self, name: str) -> str:
        inner_html = getattr(self, f"_{name}")()
        tag, css_class = _PARTS[name]
        if self._random.random() >= self._share_marked:
            return f"<div>{inner_html}</div>"
        div_with_class = (
            f'<div class="{css_class}">{inner_html}<div>{self._links(8)}</div></div>'
        )
        return self._random.choice([f"<{tag}>{inner_html}</{tag}>", div_with_class])

    def _words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self._random.random())
        return " ".join(self._random.choices(_FILLER, k=count))

    def _sentence(self, min_words: int, max_words: int) -> str:
        return self._words(min_words, max_words) + self._random.choice(
            [".", ".", ".", ""]
        )

    def _links(self, max_words: int) -> str:
        count = self._random.randint(3, 7)
        links = [f"<a>{self._words(1, max_words)}</a>" for _ in range(count)]
        list_html = f"<ul><li>{'<li>'.join(links)}</ul>"
        return self._random.choice(
            [list_html, list_html, " | ".join(links), "<br>".join(links)]
        )

    def _short(self, text: str) -> str:
        return self._random.choice([text, f"<p>{text}</p>"])

    def _header(self) -> str:
        name = self._words(1, 4)
        return self._random.choice(
            [name, f"<h1><a>{name}</a></h1>", f"<a>{name}</a><p>{name}</p>"]
        )

    def _menu(self) -> str:
        return self._links(2)

    def _notice(self) -> str:
        return self._short(f"{self._sentence(8, 30)} <a>{self._words(1, 3)}</a>")

    def _advert(self) -> str:
        return self._short(self._sentence(3, 20))

    def _sidebar(self) -> str:
        about = self._random.choice(["", f"<p>{self._sentence(8, 40)}</p>"])
        return f"<h3>{self._words(1, 3)}</h3>{about}{self._links(8)}"

    def _form(self) -> str:
        return self._short(f"<label>{self._words(2, 10)}</label><input>")

    def _comments(self) -> str:
        posts = (
            f"<div><div>{self._words(1, 4)}</div>{self._short(self._sentence(4, 60))}</div>"
            for _ in range(self._random.randint(1, 5))
        )
        return f"<h3>{self._words(1, 2)}</h3>{''.join(posts)}"

    def _footer(self) -> str:
        return self._short(
            self._random.choice(["© ", "© ", ""]) + self._sentence(3, 20)
        )

    def _main(self, template: str, text: str) -> str:
        self.main_blocks.append(text)
        link_chars = int(len(text) * self._random.choice([0, 0, 0, 0, 0.1, 0.3, 0.6]))
        return template.format(f"<a>{text[:link_chars]}</a>{text[link_chars:]}")

    def _article(self) -> str:
        rng = self._random
        paragraph = rng.choice(["<p>{}</p>"] * 4 + ["<div>{}</div>", "{}<br>"])
        title = rng.choice(["<h1>{}</h1>"] * 4 + ["<h2>{}</h2>", paragraph])
        parts = [self._main(title, self._words(2, 12))]
        parts.append(self._main(paragraph, self._sentence(15, 150)))
        for _ in range(rng.choice([0, 1, 2, 4, 8, 12])):
            wrapper, item_template, count, max_words = rng.choice(
                [("{}", paragraph, 1, 150)] * 8
                + [
                    ("{}", "<h2>{}</h2>", 1, 8),
                    ("<section>{}</section>", paragraph, 2, 150),
                    ("<blockquote>{}</blockquote>", "<p>{}</p>", 1, 40),
                    ("<ul>{}</ul>", "<li>{}</li>", 3, 15),
                    ("<table><tr>{}</tr></table>", "<td>{}</td>", 3, 4),
                ]
            )
            items = (
                self._main(item_template, self._sentence(1, max_words))
                for _ in range(count)
            )
            parts.append(wrapper.format("".join(items)))
        return "".join(parts)
