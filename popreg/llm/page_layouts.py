"""Labelled pages to learn from: common page layouts filled with random words.

Real pages mark their parts with the elements of HTML or, just as often, with
names of ``div`` elements.  Each page built here picks a container for the
article and for every other part from lists of such habits, so that a model
sees all combinations.  The text is random letters: only structure and form
can be learned, no language or topic.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

from popreg.llm.page_blocks import Block, blocks

#: Marks the blocks of the article while a page is built.
_MAIN = ""

ARTICLES = ["<article>", "<main>", "<main><article>", '<div class="content">', '<div id="main-content">', "<section>",
            '<div class="post"><div class="entry-content">', '<article class="story-body">', '<div role="main">', "<div>",
            '<div id="page"><div class="article-text">', "<table><tr><td>", "", ""]
MENUS = ["<nav>", '<div class="menu">', '<div id="navigation">', '<ul class="nav-links">', '<header><nav class="top-bar">',
         '<div class="breadcrumbs">', '<div role="navigation">', "<div>"]
HEADERS = ["<header>", '<div class="header">', '<div id="masthead">', '<div class="site-title banner">']
FOOTERS = ["<footer>", '<div class="footer">', '<div id="site-footer">', '<div class="copyright legal">',
           '<div role="contentinfo">']
SIDEBARS = ["<aside>", '<div class="sidebar">', '<div id="right-column" class="widget">', '<div class="related">',
            '<section class="recommended more-stories">', '<div role="complementary">']
NOTICES = ['<div class="cookie-notice">', '<div id="consent-banner">', '<div class="alert message">', "<dialog>",
           '<div class="popup modal newsletter">', '<div role="alert">', '<div class="notice">', '<div class="gdpr">']
ADVERTS = ['<div class="ad">', '<div class="advert">', '<div id="ads-top">', '<aside class="sponsored">',
           '<div class="promo advertisement">', '<p class="ad">', '<div class="banner-ad">']
FORMS = ["<form>", '<form class="search">', '<form id="subscribe"><fieldset>', '<div class="signup login"><form>']
COMMENTS = ['<div class="comments">', '<section id="comments">', '<ol class="comment-list">', '<div id="disqus" class="replies">',
            '<div class="reader-comments discussion">', '<section class="responses">']
SHARES = ['<div class="share social">', '<ul class="share-buttons">', '<div class="tags meta">']


class _Page:
    def __init__(self, seed: int) -> None:
        self.r = random.Random(seed)
        self.out: list[str] = []

    def words(self, least: int, most: int) -> str:
        return " ".join("".join(self.r.choices("abcdefghijklmnopqrstuvwxyzéüñ", k=self.r.randint(2, 9)))
                        for _ in range(self.r.randint(least, most)))

    def prose(self, most: int) -> str:
        parts = []
        for _ in range(self.r.randint(1, most)):
            words = self.words(1, 18).split()
            comma = self.r.randrange(len(words))
            parts.append(" ".join(w + "," * (i == comma and i < len(words) - 1) for i, w in enumerate(words)).capitalize())
        return ". ".join(parts) + "."

    def inside(self, opening: str, *content: str) -> str:
        tags = [part.split()[0].strip("<>") for part in opening.split("<")[1:]]
        return opening + "".join(content) + "".join(f"</{t}>" for t in reversed(tags))

    def links(self, opening: str) -> str:
        items = [f'<a href="/x">{self.words(1, 4)}{self.r.choice(["", "", "", ".", ",", "?"])}</a>' for _ in range(self.r.randint(2, 7))]
        style = self.r.choice(["<li>{}</li>", "<p>{}</p>", "<div>{}</div>", "{} | "])
        return self.inside(opening, *(style.format(i) for i in items))

    def note(self, opening: str, most: int = 2) -> str:
        text = self.prose(most) if self.r.random() < 0.8 else self.words(1, 9)
        return self.inside(opening, self.r.choice([text, f"<p>{text}</p>", f"<h3>{self.words(1, 3)}</h3><p>{text}</p>"]))

    def form(self) -> str:
        return self.inside(self.r.choice(FORMS), f"<label>{self.words(1, 4)}</label><input><p>{self.prose(1)}</p>",
                           f"<button>{self.words(1, 2)}</button>")

    def comments(self) -> str:
        item = self.r.choice(["<li>", '<div class="comment">', "<article>", "<p>"])
        return self.inside(self.r.choice(COMMENTS), f"<h3>{self.words(1, 3)}</h3>", *(
            self.inside(item, self.r.choice(["", f"<b>{self.words(1, 2)}</b> "]), self.prose(4))
            for _ in range(self.r.randint(1, 5))))

    def extra(self) -> str:
        r = self.r
        return r.choice([lambda: self.note(r.choice(ADVERTS)), lambda: self.links(r.choice(SIDEBARS)), self.form,
                         lambda: self.links(r.choice(SHARES)), lambda: self.note(r.choice(NOTICES)),
                         lambda: self.note(r.choice(SIDEBARS))])()

    def paragraph(self) -> str:
        r, text = self.r, self.prose(8)
        if r.random() < 0.15:
            text = f'{text} <a href="/y">{self.words(1, 4)}</a> {self.prose(1)}'
        return r.choice([f"<p>{_MAIN}{text}</p>"] * 12 + [
            f"<h2>{_MAIN}{self.words(1, 8)}</h2>", f"<blockquote>{_MAIN}{text}</blockquote>",
            f"<ul><li>{_MAIN}{self.words(1, 9)}</li><li>{_MAIN}{self.prose(1)}</li></ul>",
            f"<p>{_MAIN}{self.words(1, 3)}.</p>", f"<p>{_MAIN}{self.words(1, 12)}</p>", f"<pre>{_MAIN}{self.words(3, 20)}</pre>", f"<p><b>{_MAIN}{text}<br>",
            f"<figure><img><figcaption>{_MAIN}{self.prose(1)}</figcaption></figure>",
            f"<table><tr><td>{_MAIN}{self.words(1, 3)}</td><td>{_MAIN}{self.words(1, 3)}</td></tr></table>"])

    def build(self) -> str:
        r = self.r
        title = f"<h1>{_MAIN}{self.prose(1) if r.random() < 0.5 else self.words(2, 12)}</h1>"
        body = [self.paragraph() for _ in range(r.randint(1, 12))]
        for _ in range(r.choice([0, 0, 0, 1, 2])):  # adverts, forms and the like also stand inside articles
            body.insert(r.randint(0, len(body)), self.extra())
        if r.random() < 0.15:
            body.append(self.comments())
        if r.random() < 0.2:
            title = f"<header>{title}</header>"
        top = [self.links(r.choice(MENUS))] * (r.random() < 0.8)
        top += [self.inside(r.choice(HEADERS), f"<p>{self.words(1, 5)}</p>")] * (r.random() < 0.4)
        top += [self.extra() for _ in range(r.choice([0, 1, 1, 2]))]
        r.shuffle(top)
        end = [self.comments()] * (r.random() < 0.3) + [self.extra() for _ in range(r.choice([0, 0, 1, 2]))]
        end += [self.inside(r.choice(FOOTERS), f"{r.choice(['&copy; ', ''])}{self.words(1, 4)} &middot; {self.prose(2)}")
                ] * (r.random() < 0.9)
        article = self.inside(r.choice(ARTICLES), title * (r.random() < 0.9), *body)
        return f"<html><head><title>x</title></head><body>{''.join(top)}{article}{''.join(end)}</body></html>"


def labelled_pages(count: int, seed: int = 0) -> Iterator[tuple[list[Block], list[bool]]]:
    """The blocks of ``count`` pages, with whether each belongs to the article."""
    for i in range(count):
        found = blocks(_Page(seed + i).build())
        yield [b._replace(text=b.text.replace(_MAIN, "") or "-") for b in found], [_MAIN in b.text for b in found]
