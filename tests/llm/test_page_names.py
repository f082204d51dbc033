"""Main text of pages whose names and tags mislead, say nothing, or are in another language.

The pages are made up for the test.
"""

import numpy as np
import pytest

from haze.llm.html_text import Page, trained
from haze.llm.page_layouts import Layouts

PARAGRAPHS = ["The ferry left the harbour at dawn, an hour later than planned, because of fog over the bay.",
              "Passengers had waited on the pier since five, wrapped in blankets that the crew handed out.",
              "By noon the fog was gone, and the second boat sailed on time with every seat taken.",
              "The company says that it will add a third boat in spring, if the new pier is ready by then."]
TITLE = "Fog delays the morning ferry"
STORY = f"<h1>{TITLE}</h1>" + "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
MENU = "<ul>" + "".join(f'<li><a href="/{w}">{w}</a></li>' for w in ("Home", "News", "Sport", "Weather", "Contact")) + "</ul>"
COMMENTS = "<h3>3 comments</h3>" + "".join(f"<div><b>{who}</b><p>{said}</p></div>" for who, said in (
    ("Ana", "I was there too."), ("Ben", "Five hours for nothing, never again."), ("Cho", "The blankets were nice.")))
LEGAL = '&copy; 2024 Harbour Post &middot; <a href="/terms">Terms</a> &middot; <a href="/privacy">Privacy</a>'

PAGES = {
    "semantic tags": f"<header><a href='/'>Harbour Post</a></header><nav>{MENU}</nav><main><article>{STORY}</article></main>"
                     f"<footer>{LEGAL}</footer>",
    "form around the page": f'<form action="/"><div class="menu">{MENU}</div><div class="content">{STORY}</div>'
                            f'<div class="footer">{LEGAL}</div></form>',
    "misleading frames": f'<body class="has-sidebar header-fixed"><div class="page top"><div class="nav">{MENU}</div>'
                         f'<div class="article">{STORY}</div><div class="footer">{LEGAL}</div></div></body>',
    "meaningless names": f'<div class="css-1ab">{MENU}</div><div class="css-9xk">{STORY}</div>'
                         f'<div class="css-77q">{COMMENTS}</div><div class="css-0fz">{LEGAL}</div>',
    "German names": f'<div class="kopfleiste">{MENU}</div><div class="beitrag">{STORY}</div>'
                    f'<div class="leserbriefe">{COMMENTS}</div><div class="fusszeile">{LEGAL}</div>',
    "table layout": f'<table><tr><td>{MENU}</td><td>{STORY}</td></tr><tr><td colspan="2">{LEGAL}</td></tr></table>',
}


@pytest.fixture(scope="module")
def model():
    return trained()


@pytest.mark.parametrize("kind", PAGES)
def test_article_is_whole_and_alone(model, kind):
    page = PAGES[kind] if PAGES[kind].startswith("<body") else f"<body>{PAGES[kind]}</body>"
    assert model.texts([Page(f"<html>{page}</html>")]) == ["\n".join([TITLE, *PARAGRAPHS])]


def test_most_text_is_right_whatever_names_say(model):
    for naming in ("meaningless", "wrong", "none"):
        layouts = Layouts(78, (naming,))
        pages = [Page(layouts.page()) for _ in range(100)]
        likeness = []
        for page, got in zip(pages, model.texts(pages)):
            got, wanted = set(got.split("\n")), {t for t, keep in zip(page.text, page.labels) if keep and t}
            likeness.append(2 * len(got & wanted) / (len(got) + len(wanted)))
        assert np.mean(likeness) > 0.9, naming
