"""Random page layouts with known main text, to train the extraction model.

No web pages come with marked main text.  These layouts hold the parts that pages
are built of, in many orders and spellings, around made-up words; the attribute
``data-main`` marks what belongs to the article.  Each page names its elements in one
way: by telling words, by words without meaning, by words of the wrong part, or not at
all.  So the model cannot rely on names, nor on the tags made for each part.
"""

from __future__ import annotations

import random

#: Parts around an article: tags that may hold it, and words of its class or id.
AROUND = {
    "menu": (["nav", "div", "ul"], ["nav", "menu", "navbar", "topnav", "breadcrumb", "toolbar"]),
    "header": (["header", "div"], ["header", "masthead", "banner", "site-header", "top-bar"]),
    "footer": (["footer", "div"], ["footer", "copyright", "site-footer", "bottom", "legal"]),
    "sidebar": (["aside", "div", "section"], ["sidebar", "widget", "related", "trending", "rail"]),
    "advert": (["div", "aside", "section"], ["ad", "ads", "advert", "sponsored", "promo", "banner-ad"]),
    "notice": (["div", "section"], ["cookie", "notice", "consent", "newsletter", "alert", "popup"]),
    "form": (["form", "div"], ["search", "subscribe", "login", "signup", "form"]),
    "comments": (["div", "section", "ul"], ["comments", "comment-list", "replies", "disqus", "discussion"]),
    "main": (["article", "main", "div", "section"],
             ["article", "content", "post", "entry", "story", "article-body", "text"]),
    "frame": (["div"], ["wrapper", "page", "container", "layout", "has-sidebar header-fixed", "page top", "with-menu"]),
}
NAMING = ("telling", "telling", "meaningless", "wrong", "none")


class Layouts:
    def __init__(self, seed: int = 1, naming: tuple[str, ...] = NAMING):
        self.random = random.Random(seed)
        self.naming = naming

    def chance(self, share: float) -> bool:
        return self.random.random() < share

    def words(self, least: int, most: int) -> str:
        words = ["".join(self.random.choices("aeinorstlu", k=self.random.randint(1, 9)))
                 + self.random.choice(["", "", "", "", ",", "."])
                 for _ in range(self.random.randint(least, most))]
        return " ".join(words).capitalize() + self.random.choice([".", ".", ""])

    def attributes(self, part: str, named: float = 1.0) -> str:
        if self.names == "none" or not self.chance(named):
            return ""
        if self.names == "meaningless":
            name = self.invented.setdefault(part, f"{self.random.choice(['css-', 'x', 'block_'])}{self.random.getrandbits(24):x}")
        else:
            name = self.random.choice(AROUND[self.random.choice(list(AROUND)) if self.names == "wrong" else part][1])
        return f' {self.random.choice(["class", "class", "id"])}="{name}"'

    def tag(self, part: str) -> str:
        tags = AROUND[part][0]
        return self.random.choice(tags if self.telling_tags else [t for t in tags if t in ("div", "ul")])

    def links(self, least: int, most: int) -> list[str]:
        return [f'<a href="/x">{self.words(1, 4)}</a>' for _ in range(self.random.randint(least, most))]

    def around(self, part: str) -> str:
        tag = self.tag(part)
        head = f"<{tag}{self.attributes(part, 1 if tag in ('div', 'section', 'ul') else 0.5)}>"
        if part == "menu":
            links = self.links(2, 12)
            items = "".join(f"<li>{a}</li>" for a in links)
            inside = items if tag == "ul" else self.random.choice([f"<ul>{items}</ul>", " ".join(links), " | ".join(links)])
        elif part == "comments":
            shape = self.random.choice(["<div class='comment'><p>{}</p></div>", "<div><b>{who}</b><p>{}</p></div>",
                                        "<div><p>{who}</p><p>{}</p></div>", "<li>{}</li>", "<p>{}</p>"])
            if self.names != "telling":
                shape = shape.replace(" class='comment'", self.attributes("comment") if self.names == "meaningless" else "")
            inside = f"<h3>{self.words(1, 3)}</h3>" * self.chance(0.5) + "".join(
                shape.format(self.words(2, 60), who=self.words(1, 2)) for _ in range(self.random.randint(1, 8)))
        elif part == "form":
            inside = f"<label>{self.words(1, 4)}</label><input name=q><button>{self.words(1, 2)}</button>"
        elif part == "sidebar":
            items = "".join(f"<li>{a}</li>" for a in self.links(2, 9))
            inside = f"<h3>{self.words(1, 4)}</h3>" + self.random.choice([f"<ul>{items}</ul>", f"<p>{self.words(5, 50)}</p>"])
        elif part == "header":
            inside = self.random.choice(["<h1>{}</h1>", "<a href='/'>{}</a>", "<p>{}</p>", "{}"]).format(self.words(1, 6))
        else:
            text = self.words(1, 30)
            if part == "footer":
                text = self.random.choice(["&copy; ", "&copy; 2020 ", ""]) + text + self.random.choice(
                    ["", " &middot; " + " &middot; ".join(self.links(1, 4))])
            inside = self.random.choice(["{}", "<p>{}</p>", "{}<br>" + self.words(1, 12), "<span>{}</span>"]).format(text)
        return f"{head}{inside}</{tag}>"

    def paragraphs(self) -> str:
        parts = []
        for _ in range(self.random.choice([1, 2, 3, 5, 8, 13, 20])):
            kind = self.random.random()
            text = self.words(1, self.random.choice([3, 10, 40, 150, 400]))
            if kind < 0.8:
                parts.append(self.random.choice(["<p data-main>{}</p>", "<p data-main>{}", "<p data-main><b>{}<br>"])
                             .format(text))
            elif kind < 0.87:
                parts.append(f"<h2 data-main>{self.words(1, 8)}</h2>")
            elif kind < 0.93:
                parts.append("<ul data-main>" + "".join(
                    f"<li data-main>{self.words(1, 25)}</li>" for _ in range(self.random.randint(1, 6))) + "</ul>")
            elif kind < 0.97:
                parts.append(f"<blockquote data-main>{text}</blockquote>")
            elif self.names == "telling" or self.telling_tags:
                parts.append(self.around(self.random.choice(["advert", "notice", "sidebar", "form"])))
        return "".join(parts) or f"<p data-main>{self.words(10, 90)}</p>"

    def article(self) -> str:
        title = f"<h1 data-main>{self.words(2, 14)}</h1>" if self.chance(0.9) else ""
        text = self.paragraphs()
        if self.chance(0.1):
            return title + text
        tag = self.tag("main")
        head = f"<{tag} data-main{self.attributes('main', 0.8 if tag in ('div', 'section') else 0.4)}>"
        return f"{title}{head}{text}</{tag}>" if self.chance(0.15) else f"{head}{title}{text}</{tag}>"

    def page(self) -> str:
        self.names, self.telling_tags, self.invented = self.random.choice(self.naming), self.chance(0.55), {}
        pick = lambda parts: [self.around(p) for p in parts if self.chance(0.55)]
        top, left = pick(["notice", "header", "menu"]), pick(["form", "advert", "sidebar", "menu"])
        below, right = pick(["advert", "comments"]), pick(["sidebar", "form"])
        bottom = pick(["footer", "notice"])
        article = self.article() + ("".join(below) if self.chance(0.3) else "")
        if below and article.endswith(below[-1]):
            below = []
        if self.chance(0.12):
            cells = lambda parts: "".join(f"<td>{p}</td>" for p in parts)
            text = "".join(f"<tr>{cells([p])}</tr>" for p in top)
            text += f"<tr data-main>{cells(left)}<td data-main>{article}{''.join(below)}</td>{cells(right)}</tr>"
            text = f"<table data-main>{text}{''.join(f'<tr>{cells([p])}</tr>' for p in bottom)}</table>"
        else:
            middle = "".join(left) + article + "".join(below + right)
            if self.chance(0.3):
                middle = f"<div data-main{self.attributes('frame', 0.6)}>{middle}</div>"
            text = "".join(top) + middle + "".join(bottom)
        for _ in range(self.random.randint(0, 2)):
            text = f"<div data-main{self.attributes('frame', 0.6)}>{text}</div>"
        if self.chance(0.08):
            text = f"<form data-main action='/'>{text}</form>"
        return f"<html><head><title>{self.words(2, 9)}</title></head><body data-main{self.attributes('frame', 0.3)}>{text}</body></html>"
