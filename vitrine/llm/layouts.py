"""Pages with known main text, made to train the extractor.

Real sentences are laid out as articles amid the menus, notices, adverts,
forms and comments of usual page designs. Elements whose text is part of the
article carry the attribute ``data-main``.
"""

from __future__ import annotations

import numpy as np

_MAIN = ("<article>", "<main>", '<div class="content">', '<div id="post-body">', '<section class="entry">', "<div>")
_ASIDE = ("<aside>", '<div class="sidebar">', '<div class="related">', '<section class="widget">')
_NOTICE = ('<div class="cookie-notice">', '<div class="alert" role="alert">', '<div id="consent">', '<div class="notice">')
_ADVERT = ('<div class="ad">', '<div class="advert">', '<div class="sponsored">', '<aside class="promo">')
_COMMENTS = ('<section class="comments">', '<div id="comments">', '<div class="discussion">', '<section id="replies">')
_FOOTER = ("<footer>", '<div class="footer">', '<div id="site-footer">')
_HEADER = ("<header>", '<div class="header">', '<div class="banner">')
_MENU = ("<nav>", '<div class="menu">', '<div id="navigation">', '<ul class="breadcrumb">')


def _close(tag: str) -> str:
    return f"</{tag[1:].split()[0].rstrip('>')}>"


def training_page(rng: np.random.Generator, sentences: list[str]) -> str:
    """One page; its texts are drawn from ``sentences``."""

    def some(low: int, high: int) -> str:
        return " ".join(sentences[i] for i in rng.integers(0, len(sentences), rng.integers(low, high + 1)))

    def wrap(tags: tuple[str, ...], inside: str) -> str:
        tag = tags[rng.integers(len(tags))]
        return tag + inside + _close(tag)

    def links(n: int) -> str:
        return "".join(f'<li><a href="/{i}">{some(1, 1)[:20]}</a></li>' for i in range(n))

    def maybe(chance: float, make) -> str:
        return make() if rng.random() < chance else ""

    def advert() -> str:
        return wrap(_ADVERT, some(1, 2))

    def comment() -> str:
        return f'<div class="comment"><b>{some(1, 1)[:12]}</b><p>{some(1, 4)}</p></div>'

    def comment_section() -> str:
        return wrap(_COMMENTS, "<h3>Comments</h3>" + "".join(comment() for _ in range(rng.integers(1, 8))))

    def form() -> str:
        return f"<form><label>{some(1, 1)[:40]}</label><input><button>Send</button></form>"

    parts = []
    for _ in range(rng.choice([1, 1, 2, 5, 10, 20])):
        parts.append(f"<p data-main>{some(1, 8)}</p>")
        parts.append(maybe(0.1, lambda: f"<h2 data-main>{some(1, 1)[:60]}</h2>"))
        parts.append(maybe(0.05, lambda: f"<ul>{''.join(f'<li data-main>{some(1, 2)}</li>' for _ in range(4))}</ul>"))
        parts.append(maybe(0.05, lambda: f"<blockquote data-main>{some(1, 3)}</blockquote>"))
        parts.append(maybe(0.03, advert))
    title = f"<h1 data-main>{some(1, 1)[:80]}</h1>"
    title = f"<header>{title}</header>" if rng.random() < 0.2 else title
    comments = maybe(0.5, comment_section)
    share = maybe(0.2, lambda: f'<div class="share"><a href="#">{some(1, 1)[:15]}</a></div>')
    inside = rng.random() < 0.3
    article = wrap(_MAIN, title + "".join(parts) + share + (comments if inside else ""))
    body = [
        maybe(0.6, lambda: wrap(_HEADER, f"<p>{some(1, 1)[:40]}</p>")),
        maybe(0.9, lambda: wrap(_MENU, f"<ul>{links(rng.integers(3, 12))}</ul>")),
        maybe(0.4, lambda: wrap(_NOTICE, f"<p>{some(1, 3)}</p>")),
        maybe(0.5, advert),
        maybe(0.3, lambda: wrap(_ASIDE, f"<h3>{some(1, 1)[:20]}</h3><p>{some(1, 3)}</p><ul>{links(4)}</ul>")),
        article,
        "" if inside else comments,
        maybe(0.3, lambda: wrap(_ASIDE, f"<ul>{links(6)}</ul><p>{some(1, 2)}</p>")),
        maybe(0.3, form),
        maybe(0.9, lambda: wrap(_FOOTER, f"© {some(1, 2)}")),
    ]
    content = "".join(body)
    return f"<html><body>{'<div>' + content + '</div>' if rng.random() < 0.3 else content}</body></html>"
