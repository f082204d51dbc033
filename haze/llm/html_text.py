"""Main text of web pages.

Boosted trees score every node of a page by its own shape, that of its surroundings
and the tokens of its attributes.  What a token says is learned, in hashed buckets;
an unknown one says nothing, and then the shape decides.  The best set of nodes is then chosen for the page as a whole: a node
can only be kept together with all nodes around it, so that no kept paragraph
stands in a rejected part.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from haze.llm.boosting import BoostedTrees
from haze.llm.page_layouts import Layouts

TAG = re.compile(r"""<!--.*?(?:--!?>|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>?""", re.S)
ATTRIBUTE = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements whose content is never text of the page.
HIDDEN = {"script", "style", "template", "noscript", "title", "textarea", "select", "option", "svg", "iframe", "object"}
#: Those whose content has no tags: without an end tag they reach to the end of the page.
RAW = {"script", "style", "title", "textarea"}
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
             "samp small span strike strong sub sup time tt u var wbr input button meta link".split())
#: Inline elements without content.
EMPTY = {"br", "img", "input", "link", "meta", "wbr"}
VOID = {"hr", "base", "source", "col", "embed", "area", "track", "param", "html", "head"}
#: An opening tag of the first kind ends an open element of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}, "optgroup": {"option", "optgroup"}}
KINDS = ["article", "main", "section", "div", "p", "ul", "li", "table", "blockquote", "nav", "aside", "header", "footer",
         "form", "body"]
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Signs that legal lines and lists of links are full of.
SIGNS = re.compile("[©®|·•»›→]")
NAME_BUCKETS = 4096


class Page:
    """Nodes of one page in order: parent, tag, names, and the text runs between block boundaries."""

    def __init__(self, source: str):
        self.parent, self.tag, self.names, self.text = [-1], ["body"], [""], [""]
        self.linked, self.labels = [0], [True]
        stack, run, links, at = [0], [], 0, 0
        # Open elements from the outermost hidden one on, and how many inline ones are open around it.
        hidden, inline = [], Counter()

        def close_run() -> None:
            text = " ".join(html.unescape("".join(t for t, _ in run)).split())
            if text:
                self.add(stack[-1], "", "", self.labels[stack[-1]], text, sum(len(t) for t, link in run if link))
            run.clear()

        length = len(source)
        while at < length:
            found = TAG.search(source, at)
            if not hidden:
                run.append((source[at:found.start() if found else length], links > 0))
            if not found:
                break
            at = found.end()
            if not found[2]:
                continue
            name, closing = found[2].lower(), bool(found[1])
            if name in RAW:
                if not closing and not found[3].endswith("/"):
                    end = re.compile(f"</{name}[^>]*>?", re.I).search(source, at)
                    at = end.end() if end else length
                continue
            if hidden:
                if closing and name in hidden:
                    del hidden[len(hidden) - 1 - hidden[::-1].index(name):]
                    continue
                if not closing and name != "body":
                    while hidden and hidden[-1] in ENDS.get(name, ()):
                        hidden.pop()
                    if name not in VOID | EMPTY and not found[3].endswith("/"):
                        hidden.append(name)
                    continue
                # The end of an element around the hidden one ends that too.
                if closing and not inline[name] and name not in {"head", "body", "html"} and all(
                        self.tag[i] != name for i in stack[1:]):
                    continue
                hidden.clear()
            if name in HIDDEN:
                if not closing and not found[3].endswith("/"):
                    hidden.append(name)
                continue
            if name in INLINE:
                if name not in EMPTY:
                    inline[name] = max(0, inline[name] + (-1 if closing else 1))
                links = max(0, links + (-1 if closing else 1)) if name == "a" else links
                if name in ("br", "img", "button", "label", "input"):
                    run.append((" ", False))
                continue
            close_run()
            inline.clear()
            if name in VOID:
                continue
            links = 0
            if closing:
                for depth in range(len(stack) - 1, 0, -1):
                    if self.tag[stack[depth]] == name:
                        del stack[depth:]
                        break
                continue
            ended = ENDS.get(name, set()) | {"p"} | (HEADINGS if name in HEADINGS else set())
            while len(stack) > 1 and self.tag[stack[-1]] in ended:
                stack.pop()
            if name == "body":
                continue
            names = " ".join("".join(groups) for groups in ATTRIBUTE.findall(found[3])).lower()
            stack.append(self.add(stack[-1], name, re.sub(r"[-_]", " ", names), "data-main" in found[3], "", 0))
        close_run()

    def add(self, parent: int, tag: str, names: str, label: bool, text: str, linked: int) -> int:
        for column, value in ((self.parent, parent), (self.tag, tag), (self.names, names), (self.text, text),
                              (self.linked, linked), (self.labels, label)):
            column.append(value)
        return len(self.parent) - 1

    def features(self, tokens: list[float]) -> np.ndarray:
        """One row a node: subtree density, learned attribute tokens, place in the page, siblings, and its parents' rows.

        Two places guide the rest: the core, which directly holds the most unlinked
        text, and the title, the last top heading that is not behind the core.
        """
        n, parent = len(self.parent), np.array(self.parent)
        depth, order, children, nodes = [0] * n, [0] * n, [0] * n, [1] * n
        for i in range(1, n):
            p = self.parent[i]
            depth[i], order[i] = depth[p] + 1, children[p]
            children[p] += 1
        for i in range(n - 1, 0, -1):
            nodes[self.parent[i]] += nodes[i]
        index, up = np.arange(n), np.maximum(parent, 0)
        end = index + nodes
        chars = np.array([len(t) for t in self.text], float)
        linked = np.array(self.linked, float)
        cells = np.stack([chars, [t.count(".") + t.count(",") for t in self.text], linked, chars > 0,
                          [len(SIGNS.findall(t)) for t in self.text]], axis=1)
        before = np.concatenate((np.zeros((1, cells.shape[1])), cells.cumsum(axis=0)))
        sums = before[end] - before[:-1]
        size, page = np.maximum(sums[:, 0], 1), max(before[-1, 0], 1)
        share = sums[:, 0] / page

        keys = list(zip(self.parent, self.tag, self.names))
        same = Counter(keys)
        alike = [same[key] if held > 2 else 0 for key, held in zip(keys, nodes)]
        said = {x: token_score(tokens, x) for x in {*self.names, *(f"<{t}" for t in self.tag)}}
        name, kinds = [said[x] for x in self.names], [said[f"<{t}"] for t in self.tag]
        # Elements that hold most of the page are frames; their names say little about what is inside.
        low_name, low_kind = [0.0] * n, [0.0] * n
        for i in range(1, n):
            p, frame = self.parent[i], share[i] > 0.5
            low_name[i] = low_name[p] if frame else min(low_name[p], name[i])
            low_kind[i] = low_kind[p] if frame else min(low_kind[p], kinds[i])

        plain = np.maximum(chars - linked, 0)
        held = np.bincount(up, plain, n) + np.bincount(up[up], plain, n)
        core = int(held.argmax())
        titles = [i for i in range(n) if self.tag[i] == "h1" and i < end[core]]
        title = titles[-1] if titles else 0
        place = lambda at: np.where(index >= end[at], 3, np.where(index >= at, 2, np.where(end > at, 1, 0)))
        common = [0] * n
        for i in range(1, n):
            common[i] = i if i <= core < end[i] else common[self.parent[i]]
        apart = depth[core] - np.array(depth)[common]

        kind = [KINDS.index(t) if t in KINDS else len(KINDS) + (t in HEADINGS) + 2 * (t == "") for t in self.tag]
        own = np.stack([np.log1p(sums[:, 0]), sums[:, 1] / size, sums[:, 2] / size, np.array(nodes) / size,
                        sums[:, 0] / np.maximum(sums[:, 3], 1), sums[:, 4] / np.maximum(sums[:, 3], 1), name, kind, alike],
                       axis=1)
        around = np.array(children)[up]
        extra = np.stack([depth, order, order / np.maximum(around, 1), around, share, before[:-1, 0] / page,
                          1 - before[end, 0] / page, low_name, low_kind, held / max(held[core], 1), place(core), apart,
                          place(title), place(self.parent[title] if title else 0)], axis=1)
        return np.concatenate((own, extra, own[up], own[up[up]]), axis=1)

    def main_text(self, odds: np.ndarray) -> str:
        """Text of the set of nodes with the highest total log odds in which all parents are kept."""
        worth = odds.tolist()
        for i in range(len(worth) - 1, 0, -1):
            if worth[i] > 0:
                worth[self.parent[i]] += worth[i]
        kept = [True] * len(worth)
        for i in range(1, len(worth)):
            kept[i] = kept[self.parent[i]] and worth[i] > 0
        return "\n".join(text for text, keep in zip(self.text, kept) if keep and text)


def token_buckets(names: str) -> list[int]:
    return [zlib.crc32(token.encode(errors="replace")) % NAME_BUCKETS for token in names.split()]


def token_score(tokens: list[float], names: str) -> float:
    """Mean of what the tokens say; no tokens, and the tag of a text run, say nothing."""
    buckets = token_buckets(names) if names != "<" else []
    return sum(tokens[b] for b in buckets) / max(len(buckets), 1)


def learned_tokens(pages: list[Page]) -> list[float]:
    """For each bucket of attribute and tag tokens, the log odds that its elements belong to the main text."""
    seen = np.zeros((2, NAME_BUCKETS))
    for page in pages:
        for tag, names, label in zip(page.tag, page.names, page.labels):
            if tag:
                for bucket in {*token_buckets(f"<{tag}"), *token_buckets(names)}:
                    seen[int(label), bucket] += 1
    return np.log((seen[1] + 2) / (seen[0] + 2)).tolist()


class Extractor:
    """Learned tokens and boosted trees, fitted on different pages."""

    def __init__(self, pages: list[Page]):
        half = len(pages) // 2
        self.tokens = learned_tokens(pages[:half])
        self.trees = BoostedTrees(np.concatenate([p.features(self.tokens) for p in pages[half:]]),
                                  np.concatenate([np.array(p.labels, float) for p in pages[half:]]), trees=60, depth=5)

    def texts(self, pages: list[Page]) -> list[str]:
        odds = self.trees.log_odds(np.concatenate([p.features(self.tokens) for p in pages]))
        ends = np.cumsum([len(p.parent) for p in pages])[:-1]
        return [p.main_text(o) for p, o in zip(pages, np.split(odds, ends))]


def trained(pages: int = 1800, seed: int = 1) -> Extractor:
    """An extractor fitted on random layouts."""
    layouts = Layouts(seed)
    return Extractor([Page(layouts.page()) for _ in range(pages)])


def extract_text(pages: DataFrame, model: Extractor, keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` and the main ``text`` of every page's ``html``.

    Blocks of text are joined by line ends; inside them white space is one space and
    character references are decoded.  A null, empty or textless page has an empty
    text.  Repeated rows give equal texts and an empty table gives an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 200):
                part = batch.slice(low, 200)
                texts = model.texts([Page(source or "") for source in part["html"].to_pylist()])
                yield pa.RecordBatch.from_arrays([part["row"], pa.array(texts, pa.string())], ["row", "text"])

    kept = F.struct(*keep).alias("row")
    kind = pages.select(kept).schema["row"].dataType.simpleString()
    return pages.select(kept, "html").mapInArrow(run, f"row {kind}, text string").select("row.*", "text")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    return extract_text(spark.read.parquet(f"{base_dir}/pages.parquet"), trained()).withColumn(
        "n_chars", F.char_length("text").cast("long"))
