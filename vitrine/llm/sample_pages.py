"""Invented web pages whose main text is known, to learn from.

Layouts, names of classes and texts are drawn at random. Each piece of markup
says whether its text is part of the article; the mark is an attribute, which
``page_text`` reads as the answer and never as a feature.
"""

from __future__ import annotations

from random import Random

# Attribute that marks what belongs to the article; its name is no one's class or id.
ANSWER = "data-main"

SYLLABLES = "the an ing er ou tion le que en aux sch ich die der ción os ra и но ст по 的 是 一 在".split()
ARTICLE = "article content post entry story text body main article-body post-content entry-content storytext prose".split()
NEUTRAL = ["", "", "", "row", "wrap", "inner", "col", "block", "box", "container", "module"]
# Names that sites give to what surrounds an article.
AROUND = {
    "menu": "nav menu navbar navigation breadcrumb breadcrumbs topnav pagination tabs".split(),
    "head": "header masthead site-header topbar branding logo".split(),
    "foot": "footer site-footer bottom copyright legal colophon".split(),
    "side": "sidebar side related recommended widget trending popular more-stories".split(),
    "advert": "ad ads advert advertisement sponsored promo banner ad-slot partner".split(),
    "notice": "cookie cookies consent notice alert newsletter subscribe paywall gdpr popup".split(),
    "comments": "comments comment responses discussion replies disqus reader-comments feedback".split(),
    "form": "search login signup search-form contact".split(),
    "share": "share social sharing follow tools".split(),
}
TAGS = {"menu": "nav", "head": "header", "foot": "footer", "side": "aside", "form": "form", "comments": "section"}


class PageMaker:
    def __init__(self, seed: int):
        self.rng = Random(seed)
        # One language and one habit of naming for each page.
        self.syllables = self.rng.sample(SYLLABLES, 9)
        self.named = self.rng.random() < 0.8

    def words(self, least: int, most: int) -> str:
        rng = self.rng
        words = ["".join(rng.choices(self.syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(least, most))]
        return " ".join(words).capitalize() + rng.choice([".", ".", "", "!"])

    def element(self, tag: str, inner: str, name: str = "", main: bool = False) -> str:
        attribute = f' {self.rng.choice(["class", "class", "id"])}="{name}"' if name and self.named else ""
        return f"<{tag}{attribute}{f' {ANSWER}' if main else ''}>{inner}</{tag}>"

    def links(self) -> str:
        items = [f'<a href="/{k}">{self.words(1, 4)}</a>' for k in range(self.rng.randint(1, 9))]
        return "<ul>" + "".join(f"<li>{item}</li>" for item in items) + "</ul>" if self.rng.random() < 0.7 else " ".join(items)

    def around(self, kind: str) -> str:
        """A part of the page that is not the article."""
        rng = self.rng
        if kind in ("menu", "share"):
            inner = self.links()
        elif kind == "form":
            inner = f"<label>{self.words(1, 3)}</label><input><button>{self.words(1, 2)}</button>"
        elif kind == "comments":
            one = lambda: self.element(rng.choice(["div", "li", "article"]), f"<b>{self.words(1, 2)}</b><p>{self.words(2, 60)}</p>", rng.choice(["comment", "reply", ""]))
            inner = f"<h3>{self.words(1, 3)}</h3>" + "".join(one() for _ in range(rng.randint(1, 6)))
        elif kind == "side":
            inner = f"<h3>{self.words(1, 4)}</h3>" + self.links() + (f"<p>{self.words(3, 25)}</p>" if rng.random() < 0.5 else "")
        elif kind == "foot":
            inner = f"&copy; {self.words(1, 12)}" + (self.links() if rng.random() < 0.4 else "")
        else:
            inner = rng.choice(["", f"<b>{self.words(1, 3)}</b>"]) + rng.choice([self.words(1, 30), f"<p>{self.words(1, 30)}</p>"])
        own_tag = kind in TAGS and (rng.random() < 0.6 or not self.named)
        # An advert or notice without a name could not be told from the article.
        named, self.named = self.named, self.named or not own_tag
        made = self.element(TAGS[kind] if own_tag else "div", inner, rng.choice(AROUND[kind]))
        self.named = named
        return made

    def paragraph(self) -> str:
        rng, kind = self.rng, self.rng.random()
        text = self.words(1, rng.choice([6, 40, 160]))
        if rng.random() < 0.3:
            text = rng.choice([f"<b>{text}</b>", f"{text} <a href='/x'>{self.words(1, 4)}</a> {self.words(1, 9)}", f"<i>{self.words(1, 3)}</i> {text}<br>"])
        if kind < 0.8:
            return self.element("p", text, main=True)
        if kind < 0.87:
            return self.element(rng.choice(["h2", "h3", "h4"]), self.words(1, 8), main=True)
        if kind < 0.93:
            items = "".join(self.element("li", self.words(1, 15), main=True) for _ in range(rng.randint(1, 5)))
            return self.element(rng.choice(["ul", "ol"]), items, main=True)
        if kind < 0.96:
            return self.element("blockquote", self.element("p", text, main=True), main=True)
        return self.element("figure", self.element("figcaption", self.words(2, 12), main=True), main=True)

    def page(self) -> str:
        rng = self.rng
        body = [self.paragraph() for _ in range(rng.choice([1, 2, 5, 12, 25]))]
        for _ in range(rng.choice([0, 0, 1, 2])):
            body.insert(rng.randint(0, len(body)), self.around(rng.choice(["advert", "notice", "side", "share"])))
        title = self.element("h1", self.words(1, 12), main=True)
        tag = rng.choice(["article", "article", "main", "div"])
        inside = rng.random() < 0.7
        article = self.element(tag, (title if inside else "") + "".join(body), rng.choice(ARTICLE if tag == "div" else [*ARTICLE, ""]), main=True)
        article = article if inside else title + article
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            article = self.element("div", article, rng.choice(NEUTRAL), main=True)
        before = [self.around(kind) for kind in ("head", "menu", "notice", "advert", "form", "share") if rng.random() < 0.45]
        after = [self.around(kind) for kind in ("share", "advert", "comments", "side", "menu", "form", "foot") if rng.random() < 0.45]
        rng.shuffle(before)
        return f"<!DOCTYPE html><html><head><title>{self.words(1, 9)}</title></head><body>{''.join(before)}{article}{''.join(after)}</body></html>"


def sample_page(number: int) -> str:
    """The page with this number; always the same one."""
    return PageMaker(number).page()
