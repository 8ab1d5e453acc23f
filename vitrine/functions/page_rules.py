"""The fixed questions the engine asks of a captured page.

Selectors are plain data: a path is a tuple of ``Step`` joined by child
combinators, whose first step may match anywhere in the document. Positions
count element children only, from 1, and a class matches one whole token of
the ``class`` attribute (case-sensitive). There is no selector language.

``page_facts`` answers every question of the shop pages in one pass over one
page, so a page is parsed once however many fields a job reads.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from vitrine.functions.html_tree import Element, iter_elements, parse_html


@dataclass(frozen=True)
class Step:
    """One compound selector: tag, one class token, id and element position."""

    tag: str | None = None
    cls: str | None = None
    id: str | None = None
    nth: int | None = None

    def matches(self, element: Element) -> bool:
        if self.tag is not None and element.tag != self.tag:
            return False
        if self.nth is not None and element.position != self.nth:
            return False
        if self.id is not None and element.attrs.get("id") != self.id:
            return False
        if self.cls is not None:
            value = element.attrs.get("class")
            # substring test first: most elements fail it without splitting their class list
            if not value or self.cls not in value or self.cls not in element.classes():
                return False
        return True


def match_path(element: Element, path: tuple[Step, ...]) -> bool:
    """True when ``element`` ends a chain of parent-child matches of ``path``."""
    node = element
    for step in reversed(path):
        if node is None or node.parent is None or not step.matches(node):
            return False
        node = node.parent
    return True


_TABS = Step(cls="product_infos_tabs")


@dataclass(frozen=True)
class PageRules:
    """Where each product field sits on a shop page (the shops' own layout by default)."""

    title: Step = Step("h1", cls="main-title")
    subtitle: Step = Step("div", id="product-description-short")
    details: tuple[Step, ...] = (_TABS, Step("li", nth=1), Step("div", nth=2), Step("ul", nth=1))
    materials_list: tuple[Step, ...] = (_TABS, Step("li", nth=2), Step("div", nth=2), Step("ul", nth=1))
    materials_para: tuple[Step, ...] = (_TABS, Step("li", nth=2), Step("div", nth=2), Step("p", nth=1))
    article_tag: str = "li"
    photo_attr: tuple[str, str] = ("itemprop", "image")  # attribute equal to value
    gallery_attr: tuple[str, str] = ("alt", "aria_openGallery")  # attribute containing value
    photo_tag: str = "img"
    link: Step = Step("a", cls="product-thumbnail")
    answer: Step = Step(cls="result-container")


FACT_FIELDS = (
    "title",
    "subtitle",
    "details_is_element",
    "details_text",
    "materials_list",
    "materials_para",
    "li_sole",
    "photos",
    "photos_missing_src",
    "gallery",
    "gallery_missing_src",
    "gallery_n",
    "links",
    "answer",
)


def _node_text(node) -> str:
    if isinstance(node, Element):
        return node.text()
    return str(node)


def _answers_with_content(el: Element, rules: PageRules) -> bool:
    """Whether an answer may be made of what ``el`` contains, so that all of it must be there."""
    steps, paths = (rules.title, rules.subtitle, rules.answer), (rules.details, rules.materials_list, rules.materials_para)
    return el.tag == rules.article_tag or any(step.matches(el) for step in steps) or any(match_path(el, path) for path in paths)


def page_facts(markup: str | Iterable[str] | None, rules: PageRules = PageRules(), add_link: Callable | None = None) -> dict:
    """Answer every page question of ``rules`` for one page.

    Of a long page only the part still open is held: finished elements are
    read and released while the page is parsed. ``add_link`` takes the links,
    one by one, instead of the list in the answers, which then stays empty.
    """
    title = subtitle = answer = None
    details = materials_list = materials_para = None
    li_sole: list[str] = []
    photos: list[str] = []
    gallery: list[str] = []
    links: list = []
    add_link = add_link or links.append
    photos_missing = gallery_missing = subtitle_seen = False
    gallery_n = 0
    photo_name, photo_value = rules.photo_attr
    gallery_name, gallery_value = rules.gallery_attr
    read: set[Element] = set()
    link, heading, answering = rules.link, rules.title, rules.answer
    path_ends = {path[-1].tag for path in (rules.details, rules.materials_list, rules.materials_para)}

    def visit(el: Element) -> None:
        nonlocal title, subtitle, answer, details, materials_list, materials_para
        nonlocal photos_missing, gallery_missing, subtitle_seen, gallery_n
        tag = el.tag
        if tag == rules.photo_tag:
            if el.attrs.get(photo_name) == photo_value:
                src = el.attrs.get("src")
                if src is None:
                    photos_missing = True
                else:
                    photos.append(src)
            value = el.attrs.get(gallery_name)
            if value is not None and gallery_value in value:
                gallery_n += 1
                src = el.attrs.get("src")
                if src is None:
                    gallery_missing = True
                else:
                    gallery.append(src)
            return
        if tag == rules.article_tag:
            sole = el.sole_string()
            if sole is not None:
                li_sole.append(sole)
        if link.tag in (tag, None) and link.matches(el):
            add_link(el.attrs.get("href"))
        if title is None and heading.tag in (tag, None) and heading.matches(el):
            title = el.text()
        if answer is None and answering.matches(el):
            answer = el.text()
        if not subtitle_seen and rules.subtitle.matches(el):
            # only the first matching div counts, even when it has no element child
            subtitle_seen = True
            first = next((c for c in el.children if isinstance(c, Element)), None)
            subtitle = None if first is None else first.text()
        if tag not in path_ends and None not in path_ends:
            return
        if details is None and match_path(el, rules.details):
            details = el.children
        if materials_list is None and match_path(el, rules.materials_list):
            materials_list = [c.text() for c in el.children if isinstance(c, Element)]
        if materials_para is None and match_path(el, rules.materials_para):
            materials_para = el.text()

    def release(path: list[Element]) -> bool:
        nonlocal read
        if any(_answers_with_content(el, rules) for el in path):
            return False
        reached = list(iter_elements(path[-1]))
        for el in reached:
            if el not in read:
                visit(el)
        read = set(path)
        for el in reached:
            if el not in read:
                el.parent = None  # else it would wait for the garbage collector
        for el in path:
            el.children[:] = [node for node in el.children[-1:] if type(node) is str or node in read]
        return True

    for el in iter_elements(parse_html(markup, release)):
        if el not in read:
            visit(el)
    return {
        "title": title,
        "subtitle": subtitle,
        "details_is_element": None if details is None else [isinstance(c, Element) for c in details],
        "details_text": None if details is None else [_node_text(c) for c in details],
        "materials_list": materials_list,
        "materials_para": materials_para,
        "li_sole": li_sole,
        "photos": photos,
        "photos_missing_src": photos_missing,
        "gallery": gallery,
        "gallery_missing_src": gallery_missing,
        "gallery_n": gallery_n,
        "links": links,
        "answer": answer,
    }


def answer_text(markup: str | None, rules: PageRules = PageRules()) -> str | None:
    """Text of the first element matching ``rules.answer`` (a translator page's result)."""
    for el in iter_elements(parse_html(markup)):
        if rules.answer.matches(el):
            return el.text()
    return None


__all__ = ["FACT_FIELDS", "PageRules", "Step", "answer_text", "match_path", "page_facts"]
