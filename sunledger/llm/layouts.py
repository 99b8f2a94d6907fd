"""Labelled web pages for fitting a block labeller: random layouts filled with given texts.

Every page has one article among menus, notices, comments and the like. Which blocks belong
to the article is known from how the page was put together, not from its markup, and some
layouts give no hint in tag or class names at all.
"""

from __future__ import annotations

import random

#: Elements (tag, class names to choose from) that hold an article.
ARTICLES = [("article", ["", "post", "entry", "story"]), ("main", ["", "content"]),
            ("div", ["article", "content", "main", "post body", "entry content", "story text", "page text", ""]),
            ("section", ["article", "content", "post", ""])]
#: Elements around it, and what their blocks hold: links, prose, or fields of a form.
OTHERS = [("nav", ["", "menu", "navbar", "breadcrumb"], "links"), ("header", ["", "site header", "masthead"], "mixed"),
          ("footer", ["", "site footer", "copyright"], "mixed"), ("aside", ["", "sidebar", "related", "widget"], "mixed"),
          ("div", ["menu", "nav", "topbar", "toolbar", "pagination", "tags", "share social", "related links"], "links"),
          ("ul", ["menu", "nav", "links", "breadcrumbs"], "links"),
          ("div", ["ad", "ads", "advert", "advertisement", "banner", "promo", "sponsored", "sponsor"], "prose"),
          ("div", ["cookie notice", "cookies consent", "notice", "alert", "popup modal", "gdpr"], "prose"),
          ("div", ["sidebar", "widget", "header", "footer", "newsletter subscribe", "author bio"], "mixed"),
          ("form", ["", "search", "login", "newsletter", "contact"], "form"),
          ("section", ["comments", "comment list", "replies", "discussion"], "comments"),
          ("div", ["comments", "comment", "disqus thread", "responses"], "comments")]
#: What such blocks often say.
PHRASES = ["Home", "About us", "Contact", "Log in", "Sign up", "Search", "Read more", "Next page", "Share on",
           "Privacy policy", "Terms of use", "All rights reserved", "We use cookies to improve this site",
           "Accept all cookies", "Subscribe to our newsletter", "Your email address", "Advertisement", "Leave a reply",
           "Posted by a reader", "Related articles", "Impressum", "Datenschutz", "Mentions légales", "Aviso legal"]
WRAPPERS = ["wrapper", "container", "row", "page", "layout", "col", ""]


class Composer:
    """Composes pages from `texts`; each page comes with a label (1: article) for every block of text."""

    def __init__(self, texts: list[str], seed: int):
        self.random, self.texts = random.Random(seed), [t.split() for t in texts if t.strip()] or [["text"]]

    def _words(self, most: int) -> str:
        words = self.random.choice(self.texts)
        start = self.random.randrange(len(words))
        out = " ".join(words[start:start + self.random.randint(1, most)])
        return out.replace("&", "&amp;").replace("<", "&lt;")

    def _open(self, tag: str, name: str) -> str:
        kind = self.random.choice(["class", "class", "id"])
        return f'<{tag} {kind}="{name.replace(" ", self.random.choice("- _"))}">' if name else f"<{tag}>"

    def _article(self, deep: bool = True) -> tuple[str, list[int]]:
        tag, names = self.random.choice(ARTICLES)
        parts, labels = [self._open(tag, self.random.choice(names))], []
        if self.random.random() < 0.85:
            parts.append(f"<h1>{self._words(8)}</h1>")
            labels.append(1)
        for _ in range(self.random.choice([1, 1, 2, 4, 8, 15])):
            kind = self.random.choice(["p"] * 9 + ["h2", "li", "blockquote", "td", "pre", "figcaption"])
            text = self._words(self.random.choice([2, 10, 60, 60]))
            if self.random.random() < 0.15:
                text = self.random.choice([f"<b>{text}<br>", f'<a href="/x">{text}</a>', f"{text} <em>{self._words(3)}</em>"])
            before, after = {"li": ("<ul>", "</ul>"), "td": ("<table><tr>", "</tr></table>")}.get(kind, ("", ""))
            end = "" if kind == "p" and self.random.random() < 0.2 else f"</{kind}>"
            parts.append(f"{before}<{kind}>{text}{end}{after}")
            labels.append(1)
            if deep and self.random.random() < 0.05:
                inner, zeros = self._other()
                parts.append(inner)
                labels += zeros
        return "".join(parts) + f"</{tag}>", labels

    def _other(self) -> tuple[str, list[int]]:
        tag, names, holds = self.random.choice(OTHERS)
        parts, count = [self._open(tag, self.random.choice(names))], self.random.choice([1, 1, 2, 3, 6, 10])
        for _ in range(count):
            long = holds in ("prose", "comments") or holds == "mixed" and self.random.random() < 0.4
            text = self.random.choice(PHRASES) if self.random.random() < 0.3 else self._words(40 if long else 4)
            if holds == "links" or holds == "mixed" and not long:
                kind = "li" if tag == "ul" else self.random.choice(["li", "div", "p"])
                parts.append(f'<{kind}><a href="/{self.random.randrange(99)}">{text}</a></{kind}>')
            elif holds == "form":
                kind = self.random.choice(["label", "button", "p", "div"])
                parts.append(f"<div><{kind}>{text}</{kind}><input></div>")
            elif holds == "comments":
                kind = self.random.choice(["p", "li", "article", "div"])
                parts.append(f"<{kind}>{text}</{kind}>")
            elif count == 1 and self.random.random() < 0.7:
                parts.append(text)
            else:
                parts.append(f"<p>{text}</p>")
        return "".join(parts) + f"</{tag}>", [0] * count

    def page(self) -> tuple[str, list[int]]:
        around = [self._other() for _ in range(self.random.randint(1, 7))]
        at = self.random.randint(0, len(around))
        parts = [*around[:at], self._article(), *around[at:]]
        body = "".join(html for html, _ in parts)
        for _ in range(self.random.randrange(3)):
            body = self._open("div", self.random.choice(WRAPPERS)) + body + "</div>"
        return f"<html><body>{body}</body></html>", [x for _, labels in parts for x in labels]
