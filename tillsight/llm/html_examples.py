"""Labelled synthetic pages used to train the default block classifier.

Articles and boilerplate are rendered in three styles: semantic elements, descriptive class names,
and generic markup, where only word counts and link densities distinguish them.
"""

from itertools import product


def _filler_text(n_words: int, word: str) -> str:
    return " ".join([word] * n_words)


def _links(*word_counts: int) -> str:
    return "".join(
        f'<li><a href="/">{_filler_text(n_words, "link")}</a></li>'
        for n_words in word_counts
    )


# Each article is a sequence of (tag, plain word count, linked word count) blocks.
_ARTICLES = (
    (
        ("h1", 7, 0),
        ("p", 62, 2),
        ("p", 35, 0),
        ("h2", 3, 0),
        ("p", 80, 6),
        ("p", 24, 0),
    ),
    (("h1", 3, 0), ("p", 28, 0), ("p", 6, 0), ("p", 44, 9), ("p", 2, 0), ("p", 130, 0)),
    (
        ("h1", 12, 0),
        ("p", 19, 3),
        ("p", 21, 0),
        ("li", 9, 0),
        ("p", 300, 0),
        ("p", 11, 0),
    ),
    (("h1", 1, 0), ("p", 50, 0), ("p", 32, 0)),
    (("p", 40, 0),),
)
# Short articles that can only be identified by their markup.
_TERSE_ARTICLES = (
    (("h1", 1, 0), ("p", 1, 0)),
    (("p", 4, 0), ("li", 2, 0), ("li", 1, 0), ("p", 2, 3), ("p", 1, 4), ("p", 8, 0)),
)
# Boilerplate sections before and after the article, as (tag, class name, contents).
_PAGE_LAYOUTS = (
    ((), ()),
    (
        (("nav", "menu", _links(1, 1)),),
        (
            ("nav", "menu", _links(2, 1)),
            ("footer", "copyright", _filler_text(3, "legal")),
        ),
    ),
    (
        (
            ("header", "masthead", _filler_text(2, "site")),
            ("nav", "menu", _links(1, 1, 2, 1)),
        ),
        (
            ("aside", "related", _links(6, 9, 22)),
            ("footer", "footer", _filler_text(7, "legal")),
        ),
    ),
    (
        (
            ("dialog", "cookie-notice", _filler_text(13, "notice")),
            ("nav", "breadcrumbs", _links(1, 3)),
        ),
        (
            ("nav", "share", _links(1, 1)),
            ("form", "newsletter", f"<h3>sign up</h3>{_filler_text(9, 'offer')}"),
            (
                "footer",
                "footer",
                f'{_filler_text(4, "legal")} <a href="/">{_filler_text(5, "link")}</a>',
            ),
        ),
    ),
)
# Boilerplate that resembles article text and can only be identified by its markup.
_LONG_BOILERPLATE = (
    f'<div class="advert">{_filler_text(40, "offer")}</div>'
    f'<div class="comments"><h3>replies</h3><p>{_filler_text(70, "reply")}<p>{_filler_text(25, "reply")}</div>'
)


def example_pages() -> list[tuple[str, str]]:
    """Return an ``(html, main_text)`` pair for each synthetic page."""
    pages = []
    for style, article, layout, add_boilerplate in product(
        ("semantic", "named", "bare"),
        _ARTICLES + _TERSE_ARTICLES,
        _PAGE_LAYOUTS,
        (False, True),
    ):
        if style == "bare" and (add_boilerplate or article in _TERSE_ARTICLES):
            continue
        body = "".join(
            f'<{tag}>{_filler_text(n_plain, "text")} <a href="/">{_filler_text(n_linked, "text")}</a></{tag}>'
            for tag, n_plain, n_linked in article
        )
        before, after = (
            "".join(_wrap_section(style, *section) for section in sections)
            for sections in layout
        )
        if add_boilerplate:
            body += _links(5, 1) + _LONG_BOILERPLATE
            after += f"<h2>about us</h2><p>{_filler_text(45, 'blurb')}</p>{_LONG_BOILERPLATE}"
        main_text = "\n".join(
            _filler_text(n_plain + n_linked, "text") for _, n_plain, n_linked in article
        )
        pages.append(
            (before + _wrap_section(style, "article", "post", body) + after, main_text)
        )
    return pages


def _wrap_section(style: str, tag: str, class_name: str, contents: str) -> str:
    if style == "semantic":
        return f"<{tag}>{contents}</{tag}>"
    return f'<div class="{class_name if style == "named" else "box"}">{contents}</div>'
