"""Extracting the article of a web page.

A page becomes a tree of elements.  Gradient-boosted trees judge each element
by its tag, attribute words, depth, text and link density of its subtree, and
how it compares with its siblings.  Decoding over the whole tree then picks the
likeliest labelling in which nothing inside a removed element is kept.

The boosted trees are trained when a job starts, on pages laid out by the rules
below, whose parts are known.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from betlake.llm.storage import map_batches

# Elements that never hold text of a page.
_SILENT = "script|style|noscript|template|svg|iframe|object|title"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/])[^>]*/>|<({_SILENT})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    # Quotes count only where a value begins, so an apostrophe in an unquoted value opens nothing.
    r"|<(/?)([a-z][^\s/>]*)((?>=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# Elements that only frame a page: the first is always there, and the end of the second may be left out.
_FRAME = {"html", "head"}
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Markup inside a line of text: no elements of their own, their text belongs to what they stand in.
_INLINE = set("a abbr b bdi bdo big cite code del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr br".split())
# Elements whose start ends an open paragraph, and those that end an earlier one of their kind.
_ENDS_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_PARAGRAPH = {"p"}
_SCOPES = set("ul ol dl table div section article main body td th".split())

# Groups of tags and of attribute words that elements are described by.
TAG_GROUPS = ["nav menu", "header", "footer", "aside", "form input select textarea button fieldset label", "article main", "section",
              "div", "p blockquote pre", "h1 h2 h3 h4 h5 h6", "ul ol li dl dt dd", "table tbody thead tr td th", "figure figcaption", "body html"]
WORD_GROUPS = ["nav menu breadcrumb breadcrumbs pagination toc skip", "header masthead topbar head logo", "footer foot copyright colophon",
               "sidebar side aside related widget recommended trending more", "ad ads advert advertisement sponsored sponsor promo banner",
               "cookie consent notice alert popup modal newsletter subscribe paywall", "comment comments discussion reply replies disqus respond",
               "share social follow author byline tags meta", "form search login signup contact",
               "article content main post entry story body text prose"]
_TAGS = {tag: i for i, group in enumerate(TAG_GROUPS) for tag in group.split()}
_WORDS = {word: i for i, group in enumerate(WORD_GROUPS) for word in group.split()}


@dataclass
class Page:
    """Elements in page order, and the texts with the element, the block and (or not) the link they stand in."""

    parents: list[int] = field(default_factory=lambda: [-1])
    tags: list[str] = field(default_factory=lambda: ["html"])
    names: list[str] = field(default_factory=lambda: [""])
    texts: list[tuple[int, int, bool, str]] = field(default_factory=list)


def parse(source: str) -> Page:
    """Read a page as browsers do in the common cases of unclosed and stray tags."""
    page, stack, block, link, at = Page(), [0], 0, False, 0
    loose = {}  # paragraphs for text that stands in no element but the body, by block

    def add(node: int, text: str) -> None:
        if page.tags[node] in ("html", "body") and (text.strip() or block in loose):
            if block not in loose:
                loose[block] = len(page.tags)
                page.parents.append(node)
                page.tags.append("p")
                page.names.append("")
            node = loose[block]
        page.texts.append((node, block, link, text))

    for m in _MARKUP.finditer(source):
        if m.start() > at:
            add(stack[-1], html.unescape(source[at:m.start()]))
        at = m.end()
        tag = m[3] and m[3].lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                link = not m[2]
            elif tag == "br":
                add(stack[-1], " ")
            continue
        block, link = block + 1, False
        if m[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if page.tags[stack[depth]] == tag:
                    del stack[depth:]
                    break
                if tag == "p" and page.tags[stack[depth]] in _SCOPES:
                    break
        elif tag not in _VOID | _FRAME:
            ends = _ENDS_ITSELF.get(tag, _PARAGRAPH)
            for depth in range(len(stack) - 1, 0, -1):
                open_tag = page.tags[stack[depth]]
                if open_tag in ends:
                    del stack[depth:]
                    break
                if open_tag in _SCOPES:
                    break
            page.parents.append(stack[-1])
            page.tags.append(tag)
            page.names.append(" ".join(a or b or c for a, b, c in _NAMES.findall(m[4])).lower() if "=" in m[4] else "")
            stack.append(len(page.tags) - 1)
    if at < len(source):
        add(stack[-1], html.unescape(source[at:]))
    return page


def describe(page: Page) -> np.ndarray:
    """One row of features for each element."""
    n = len(page.tags)
    own, linked, count, inner, depth = [0] * n, [0] * n, [1] * n, [0] * n, [0] * n
    for node, _, link, text in page.texts:
        size = len(text.strip())
        own[node] += size
        if link:
            linked[node] += size
    total = own[:]
    width = len(TAG_GROUPS) + len(WORD_GROUPS)
    kinds = np.zeros((n, 2 * width), dtype=np.float32)
    for i in range(n):
        if i:
            depth[i] = depth[page.parents[i]] + 1
        kinds[i, _TAGS.get(page.tags[i], 7)] = 1
        for word in re.split(r"[\s_-]+", page.names[i]) if page.names[i] else ():
            if word in _WORDS:
                kinds[i, len(TAG_GROUPS) + _WORDS[word]] = 1
    for i in range(n - 1, 0, -1):  # children come after their parents
        up = page.parents[i]
        total[up] += total[i]
        linked[up] += linked[i]
        count[up] += count[i]
        inner[up] += 1
    # What an element's ancestors are describes it as well.
    for i in range(1, n):
        up = page.parents[i]
        np.maximum(kinds[up, width:], kinds[up, :width], out=kinds[i, width:])
    parents = np.array([max(0, p) for p in page.parents])
    total_, linked_, count_, inner_ = (np.array(x, dtype=np.float32) for x in (total, linked, count, inner))
    others = np.maximum(inner_[parents] - 1, 1)
    numbers = np.stack([
        np.log1p(total_), np.log1p(np.array(own, dtype=np.float32)), linked_ / (total_ + 1), np.log1p(total_ / count_), np.log1p(count_),
        np.array(depth, dtype=np.float32), inner_, total_ / (total_[parents] + 1),
        np.log1p(np.maximum(total_[parents] - total_, 0) / others), others, np.arange(n, dtype=np.float32) / n], axis=1)
    return np.concatenate([kinds, numbers], axis=1)


class BoostedTrees:
    """Gradient boosting of small regression trees for a yes-or-no question, over binned features."""

    def __init__(self, rounds: int = 40, depth: int = 4, rate: float = 0.3, bins: int = 24):
        self.rounds, self.depth, self.rate, self.bins = rounds, depth, rate, bins
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins + 1)[1:-1])) for c in x.T]
        binned = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T)], axis=1)
        offset = np.arange(x.shape[1]) * self.bins
        raw = np.zeros(len(x))
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-raw))
            gradient, weight = y - p, p * (1 - p)
            node = np.zeros(len(x), dtype=np.int64)
            features, limits = np.zeros(2 ** self.depth - 1, dtype=np.int64), np.full(2 ** self.depth - 1, np.inf)
            for at in range(2 ** self.depth - 1):
                rows = np.flatnonzero(node == at)
                node[rows] = 2 * at + 1
                if len(rows) < 20:
                    continue
                cells = (binned[rows] + offset).ravel()
                sums = [np.bincount(cells, np.repeat(v[rows], x.shape[1]), x.shape[1] * self.bins).reshape(-1, self.bins).cumsum(axis=1)
                        for v in (gradient, weight)]
                g, w = sums[0][:, -1:], sums[1][:, -1:]
                gain = sums[0] ** 2 / (sums[1] + 1) + (g - sums[0]) ** 2 / (w - sums[1] + 1) - g ** 2 / (w + 1)
                best = int(gain.argmax())
                f, b = divmod(best, self.bins)
                if gain.ravel()[best] > 1e-3 and b < len(cuts[f]):
                    features[at], limits[at] = f, cuts[f][b]
                    node[rows] += binned[rows, f] > b
            leaf = node - (2 ** self.depth - 1)
            values = self.rate * np.bincount(leaf, gradient, 2 ** self.depth) / (np.bincount(leaf, weight, 2 ** self.depth) + 1)
            raw += values[leaf]
            self.trees.append((features, limits, values))
        return self

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out, rows = np.zeros(len(x)), np.arange(len(x))
        for features, limits, values in self.trees:
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, features[node]] > limits[node])
            out += values[node - (2 ** self.depth - 1)]
        return out


# By how much the parts of an article must speak against themselves to be removed from it.
EVIDENCE = 3.0


def decode(page: Page, scores: np.ndarray) -> list[bool]:
    """Which elements to keep: the labelling of highest total score without a kept element in a removed one.

    An element is kept, removed, or a mere container whose parts are judged
    each on their own.
    """
    n, scores = len(page.tags), scores.tolist()
    kept, removed, held = scores[:], [-s for s in scores], [-0.5] * n  # best total of each subtree by its root's label
    for i in range(n - 1, 0, -1):
        up = page.parents[i]
        removed[up] += removed[i]
        kept[up] += max(kept[i], removed[i] - EVIDENCE)
        held[up] += max(kept[i], removed[i], held[i])
    labels = [""] * n
    labels[0] = "held"
    for i in range(1, n):
        above = labels[page.parents[i]]
        if above == "removed" or above == "kept" and removed[i] - EVIDENCE > kept[i]:
            labels[i] = "removed"
        elif above == "kept" or kept[i] >= max(removed[i], held[i]):
            labels[i] = "kept"
        else:
            labels[i] = "removed" if removed[i] >= held[i] else "held"
    return [label == "kept" for label in labels]


def text_of(page: Page, keep: list[bool]) -> str:
    """The kept text: one line for each block, white space as single spaces."""
    blocks: dict[int, list[str]] = {}
    for node, block, _, text in page.texts:
        if keep[node]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def training_page(rng: random.Random) -> str:
    """A made-up page of usual layout; its parts are marked as article or not."""
    words = lambda lo, hi: " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(lo, hi)))
    links = lambda: "<ul>" + "".join(f'<li><a href="/{i}">{words(1, 3)}</a></li>' for i in range(rng.randint(3, 9))) + "</ul>"
    paragraph = lambda: f"<p>{words(1, rng.choice([4, 90, 90]))}" + rng.choice(["", f' <a href="/">{words(1, 4)}</a> {words(2, 9)}', f" <b>{words(1, 5)}</b>", "<br>"]) + "</p>"

    def part(tag: str, group: int, inner: str, mark: str = "no") -> str:
        name = rng.choice(WORD_GROUPS[group].split())
        plain = rng.random() < 0.5
        shown = f' class="{name}{rng.choice(["", "-box", " x1"])}"' if not plain or rng.random() < 0.3 else ""
        element = tag if plain else rng.choice(["div", "section", "div"])
        return f'<{element}{shown} data-part="{mark}">{inner}</{element}>'

    advert = lambda: part("div", 4, rng.choice([words(3, 25), paragraph()])) if rng.random() < 0.5 else f'<div class="{rng.choice(WORD_GROUPS[4].split())}" data-part="no">{words(3, 30)}</div>'
    notice = lambda: f'<div class="{rng.choice(WORD_GROUPS[5].split())}" data-part="no">{paragraph()}</div>'
    comments = lambda: f'<{(t := rng.choice(["section", "div"]))} class="{rng.choice(WORD_GROUPS[6].split())}" data-part="no"><h3>{words(1, 2)}</h3>' + "".join(f"<div>{paragraph()}</div>" for _ in range(rng.randint(1, 5))) + f"</{t}>"
    form = lambda: f'<form data-part="no"><label>{words(1, 3)}</label><input><button>{words(1, 2)}</button></form>'
    body = [f"<h1>{words(3, 12)}</h1>"] + [rng.choice([paragraph, paragraph, paragraph, lambda: f"<h2>{words(2, 7)}</h2>", lambda: f"<blockquote>{words(9, 40)}</blockquote>",
            lambda: "<ul>" + "".join(f"<li>{words(4, 20)}</li>" for _ in range(3)) + "</ul>"])() for _ in range(rng.randint(1, rng.choice([1, 3, 14])))]
    for extra in (advert, comments, form, notice):
        if rng.random() < 0.2:
            body.insert(rng.randint(1, len(body)), extra())
    some = lambda chance, make: make() if rng.random() < chance else ""
    article = part("article", 9, "".join(body), "yes")
    bare = rng.random()
    if bare < 0.05:
        article = f'<div data-part="yes">{"".join(body)}</div>'
    elif bare < 0.12:  # no element of its own: each part of the article stands in what holds the page
        article = "".join(b if "data-part" in b[:b.index(">")] else re.sub(r"^<(\w+)", r'<\1 data-part="yes"', b) for b in body)
    if rng.random() < 0.4:
        article = f"<{(t := rng.choice(['main', 'div']))}>{article}{some(0.5, comments)}</{t}>"
    return (f"<html><body>{some(0.6, lambda: part('header', 1, words(1, 9) + some(0.5, links)))}{some(0.8, lambda: part('nav', 0, links()))}"
            f"{some(0.4, notice)}{some(0.5, advert)}{some(0.3, lambda: part('aside', 3, links() + paragraph()))}{article}{some(0.3, advert)}"
            f"{some(0.4, comments)}{some(0.4, lambda: part('aside', 3, paragraph() + links()))}{some(0.3, form)}"
            f"{some(0.9, lambda: part('footer', 2, '&copy; ' + words(1, 25) + some(0.4, links)))}</body></html>")


_PART = re.compile(r' data-part="(yes|no)"')


def known_parts(marked: str) -> tuple[Page, list[str | None]]:
    """A made-up page and, for each element, whether it is of the article; None for what holds both kinds."""
    page = parse(_PART.sub("", marked))
    marks = [m and m[1] for m in (_PART.search(t[0]) for t in re.finditer(r"<([a-z]\w*)[^>]*>", marked) if t[1] not in _INLINE | _VOID | _FRAME)]
    labels: list[str | None] = [None] * len(page.tags)
    for i in range(1, len(page.tags)):
        labels[i] = marks[i - 1] or labels[page.parents[i]]
    return page, labels


def train(pages: int = 1000, seed: int = 1) -> BoostedTrees:
    """Boosted trees fitted on ``pages`` laid-out pages; containers of both kinds are left out."""
    rng, xs, ys = random.Random(seed), [], []
    for _ in range(pages):
        page, labels = known_parts(training_page(rng))
        chosen = [i for i, label in enumerate(labels) if label]
        xs.append(describe(page)[chosen])
        ys += [labels[i] == "yes" for i in chosen]
    return BoostedTrees().fit(np.concatenate(xs), np.array(ys, dtype=float))


def extract(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Per row of ``pages``: ``page_id``, ``url``, the article's ``text`` and its length ``n_chars``.

    A null or empty page, and one without an article, gives an empty text.
    Long pages are read whole.  Repeated rows are extracted once each, other
    columns are ignored, and an empty table gives no rows.
    """
    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                parsed = [parse(t.as_py() or "") for t in batch.column(2)]
                scores = model.log_odds(np.concatenate([describe(p) for p in parsed]))
                ends = np.cumsum([len(p.tags) for p in parsed])
                texts = [text_of(p, decode(p, s)) for p, s in zip(parsed, np.split(scores, ends[:-1]))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    names=["page_id", "url", "text", "n_chars"])

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return map_batches(pages.select("page_id", "url", "html"), extracted,
                       f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars bigint")


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract(spark.read.parquet(f"{sf_dir}/pages.parquet"), train())
