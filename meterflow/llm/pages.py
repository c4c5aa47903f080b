"""Blocks of text in web pages, and made-up page layouts to learn from.

A page is read tag by tag, as browsers do with unclosed and stray tags. Text
between two block-level tags is one block. Each block knows its place in the
page, which is the path of block-level elements around it with the words of
their class, id and role.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import numpy as np

#: Elements whose content is never text of the page.
HIDDEN = "script|style|title|noscript|template|svg|iframe|object|canvas|select|textarea"
#: Elements within a line of text. All others begin and end blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q ruby rt rp s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base col embed hr input link meta param source track".split())
#: Elements that end an open one of the same list, up to the element that holds them.
SIBLINGS = {
    "li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr", "td", "th"), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
}
HOLDS_PARAGRAPHS = frozenset("article aside blockquote body button dd div dl footer form header html li main nav ol section table td th ul".split())
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b[^>]*>.*?(?:</\1\b[^>]*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+")


@dataclass(slots=True)
class Block:
    """A run of text, the place it is in, and how many of its characters are links."""

    text: str
    place: int
    linked: int


class Places:
    """Numbers for the places of a page: each is an element within another place. Place 0 is the page itself."""

    def __init__(self) -> None:
        self.within = [0]
        self.element = [("",)]
        self.known: dict[tuple[int, str, str], int] = {}

    def inside(self, place: int, tag: str, attributes: str) -> int:
        """The place of an element with this tag and these attributes."""
        key = (place, tag, attributes)
        found = self.known.get(key)
        if found is None:
            names = " ".join(map("".join, NAMES.findall(attributes))) if attributes else ""
            found = self.known[key] = len(self.within)
            self.within.append(place)
            self.element.append(("<" + tag, *(w.lower() for w in WORDS.findall(names))))
        return found


def blocks(page: str, places: Places) -> list[Block]:
    """The blocks of a page, in page order."""
    found: list[Block] = []
    tags: list[str] = []
    path = [0]
    parts: list[str] = []
    linked = at = 0
    in_link = False

    def finish() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            found.append(Block(text, path[-1], linked))
        parts.clear()
        linked = 0

    def close(names: tuple[str, ...] | frozenset[str], until: tuple[str, ...] | frozenset[str] = ()) -> None:
        """End the innermost open element of these names, and all within it."""
        for i in range(len(tags) - 1, -1, -1):
            if tags[i] in names:
                del tags[i:], path[i + 1 :]
                return
            if tags[i] in until:
                return

    for m in MARKUP.finditer(page):
        if m.start() > at:
            text = page[at : m.start()]
            parts.append(html.unescape(text) if "&" in text else text)
            linked += len(text) * in_link
        at = m.end()
        tag = m[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                in_link = not m[2]
            elif tag == "br":
                parts.append(" ")
            continue
        finish()
        if m[2]:
            close((tag,))
        elif tag not in EMPTY:
            close(("p",), HOLDS_PARAGRAPHS)
            if tag in SIBLINGS:
                close(*SIBLINGS[tag])
            tags.append(tag)
            path.append(places.inside(path[-1], tag, m[4]))
    if at < len(page):
        parts.append(html.unescape(page[at:]))
    finish()
    return found


#: Elements that hold the main text, outer ones first.
MAIN = (
    "article", "main", "main > article", "div.content", "div#content > div.post", "div.entry-content", "section.article-body",
    "div#main-content", "div.story", "div.post-body", "article.post > div.text", "div.container > article", "div.page > main.content",
    "table > tr > td.content", "div role=main",
)
#: Everything else: where it stands and what it consists of.
FURNITURE = (
    ("nav > ul", "li > a"), ("nav", "a"), ("div.menu > ul", "li > a"), ("ul.navigation", "li > a"), ("div#topnav", "a"), ("ul.breadcrumb", "li > a"),
    ("header", "a"), ("header", "p"), ("header.site-header", "div"), ("div.header", "p"), ("div.masthead", "span"),
    ("footer", "p"), ("footer", ""), ("div.footer", "small"), ("footer > ul", "li > a"), ("div#footer", "p"), ("div.copyright", ""),
    ("aside", "p"), ("aside > ul", "li > a"), ("aside", "h3"), ("div.sidebar", "p"), ("div#sidebar > div.widget", "li > a"), ("div.widget", "h4"),
    ("div.notice", "p"), ("div.cookie-banner", "p"), ("div.alert", ""), ("div#consent", "button"), ("div.message role=alert", "p"), ("div.cookie-notice", ""),
    ("div.ad", ""), ("div.ads", "p"), ("div.advert", "a"), ("div.advertisement", "p"), ("div.sponsored", "p"), ("div.promo", "p"), ("div.banner", ""), ("aside.ad", "p"),
    ("form", "label"), ("form.search", "button"), ("form", "p"), ("form.newsletter", "p"), ("div.subscribe > form", "button"), ("form.login", "label"),
    ("section.comments", "p"), ("div.comments > div.comment", "p"), ("section#comments > article.comment", "p"), ("ol.comment-list > li", "p"),
    ("section#comments", "h2"), ("section#comments > article", "p"), ("div.comment-section", "p"), ("div#comments", "h3"), ("ul.comments > li.comment", "div"), ("div.comment", ""), ("section.comments", "div"), ("div.replies > div.reply", "p"),
    ("div.related", "a"), ("div.share", "a"), ("ul.social", "li > a"), ("section.related-posts", "h3"), ("div.tags", "a"), ("div.pagination", "a"),
)
#: Phrases that are common around articles.
PHRASES = (
    "accept all cookies;we use cookies on this site;subscribe to our newsletter;sign in;log in;search;read more;share this;menu;home;contact;about us;"
    "privacy policy;terms of use;all rights reserved;advertisement;sponsored;related articles;comments;leave a reply;reply;post a comment;"
    "wir verwenden cookies;alle akzeptieren;anmelden;suche;startseite;impressum;datenschutz;anzeige;kommentare;antworten;mehr lesen;"
    "usamos cookies;aceptar;iniciar sesión;buscar;inicio;contacto;publicidad;comentarios;responder;leer más;"
    "nous utilisons des cookies;accepter;connexion;rechercher;accueil;contact;publicité;commentaires;répondre;lire la suite"
).split(";")
MARK = "\x01"


def _element(path: str, inner: str) -> str:
    """Markup of an element path such as ``div.menu > ul`` around some markup."""
    for part in reversed(path.split(" > ") if path else []):
        tag, names, role = re.fullmatch(r"(\w+)((?:[.#][\w-]+)*)(?: role=(\w+))?", part).groups()
        found = "".join(f' {"id" if n[0] == "#" else "class"}="{n[1:]}"' for n in re.findall(r"[.#][\w-]+", names))
        inner = f"<{tag}{found}{f' role={role}' if role else ''}>{inner}</{tag}>"
    return inner


def made_up_page(texts: list[list[str]], rng: np.random.Generator) -> str:
    """A page whose main text is marked, put together from the words of real pages."""

    def words(low: int, high: int) -> str:
        some = texts[rng.integers(len(texts))]
        size = int(np.exp(rng.uniform(np.log(low), np.log(high + 1))))
        begin = int(rng.integers(max(1, len(some) - size + 1)))
        return html.escape(" ".join(some[begin : begin + size]))

    def furniture() -> str:
        where, item = FURNITURE[rng.integers(len(FURNITURE))]
        say = lambda: PHRASES[rng.integers(len(PHRASES))] if rng.random() < 0.3 else words(1, 8 if "a" in item.split() else 60)
        return _element(where, "".join(_element(item, say()) for _ in range(rng.integers(1, 9 if item else 2))))

    def main() -> str:
        kind = rng.choice(["p", "h2", "ul > li", "blockquote > p", "pre", "div", "section > p"], p=[0.8, 0.06, 0.04, 0.03, 0.02, 0.03, 0.02])
        text = MARK + words(1, 10 if kind == "h2" else 200)
        return _element(kind, f'<a href="#">{text}</a>' if rng.random() < 0.02 else text)

    several = lambda most: "".join(furniture() for _ in range(rng.integers(most + 1)))
    title = _element(rng.choice(["h1", "header > h1"], p=[0.9, 0.1]), MARK + words(1, 15)) if rng.random() < 0.8 else ""
    body = [main() for _ in range(int(np.exp(rng.uniform(0, 3.4))))]
    for _ in range(rng.integers(5)):
        body.insert(rng.integers(len(body) + 1), furniture())
    inside = rng.random() < 0.8
    text = _element(MAIN[rng.integers(len(MAIN))], title * inside + "".join(body))
    return f"<html><body>{several(4)}{title * (not inside)}{text}{several(4)}</body></html>"
