"""Main text of web pages, by boosted trees over the elements of a page.

Every block element is described by its text and link density, attributes,
depth and siblings, and the trees give the chance that it is main text. The
choices are then decoded together: an element is wholly main text, wholly
other text, or mixed, and only a mixed element lets its children choose. No
element so contradicts the one around it.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.layouts import training_page
from vitrine.llm.trees import BoostedTrees, fit_trees
from vitrine.llm.words import map_texts

#: Pages whose sentences the training layouts use; they pass through the driver.
SAMPLE_PAGES = 200
TRAINING_PAGES = 800
#: Cost, in log-odds, of letting the children of an element choose.
MIXED_COST = 1.0

_UNREAD = "script style template title textarea select".split()
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(" + "|".join(_UNREAD) + r""")\b[^>]*>.*?(?:</\1\s*+>|\Z)"""
    # A tag ends at the first > outside quotes, or at the very first if a quote is never closed.
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^"'>]++|"[^"]*"|'[^']*')*+(?=>)|[^>]*)>|<[!?][^>]*>""",
    re.DOTALL | re.IGNORECASE,
)
_NO_TAG = re.compile("<(?!!--)")
_SPACES = re.compile(r"[ \t\n\v\f\r]+")

_KINDS = {
    tag: kind
    for kind, tags in enumerate(
        (
            "div section body html center fieldset details summary hgroup address head hr noscript iframe object",
            "p blockquote pre",
            "h1 h2 h3 h4 h5 h6",
            "ul ol dl menu",
            "li dt dd",
            "table thead tbody tfoot tr td th caption",
            "figure figcaption",
            "article main",
            "nav",
            "header",
            "footer",
            "aside dialog",
            "form button label option legend",
        )
    )
    for tag in tags.split()
}
_MAIN_KIND, _FIRST_OTHER_KIND = 7, 8
_CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_OTHER_NAMES = re.compile(
    r"(?i)\b(nav|navigation|menu|breadcrumbs?|sidebar|side|footer|header|banner|masthead|ads?|advert\w*|sponsor\w*|promo\w*"
    r"|cookies?|consent|notices?|alert|popup|modal|subscribe|newsletter|comments?|repl(?:y|ies)|discuss\w*|disqus|share|sharing"
    r"|social|related|recommend\w*|pagination|pager|widget|login|search|toolbar|copyright|legal)\b"
)
_MAIN_NAMES = re.compile(r"(?i)\b(article|content|post|entry|main|story|text|body)\b")


class Page:
    """Block elements of a page in order, and its runs of text."""

    def __init__(self, html: str):
        self.parent, self.kind, self.other, self.main, self.marked = [-1], [0], [0], [0], [False]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        stack, tags, text, linked, link, at = [0], [""], [], 0, False, 0

        def end_block() -> None:
            nonlocal linked
            if text:
                joined = _SPACES.sub(" ", unescape("".join(text))).strip(" ")
                if joined:
                    self.blocks.append((stack[-1], joined, min(linked, len(joined))))
                text.clear()
            linked = 0

        # Behind the last > no tag can end, so none begins there.
        end = html.rfind(">") + 1
        html = html[:end] + _NO_TAG.sub("&lt;", html[end:])
        for token in _TOKEN.finditer(html):
            if token.start() > at:
                text.append(html[at : token.start()])
                linked += link * (token.start() - at)
            at = token.end()
            if not token[3]:
                continue
            tag = token[3].lower()
            if tag not in _KINDS:
                if tag == "a":
                    link = not token[2]
                elif tag in ("br", "img", "input"):
                    text.append(" ")
                continue
            end_block()
            if token[2]:
                if tag in tags:
                    while tags.pop() != tag:
                        stack.pop()
                    stack.pop()
                continue
            if tags[-1] == "p" or tags[-1] in _CLOSED_BY_NEXT.get(tag, ()):
                stack.pop()
                tags.pop()
            if tag == "hr":
                continue
            self.parent.append(stack[-1])
            self.kind.append(_KINDS[tag])
            names = token[4].replace("data-main", "")  # a training label, never a feature
            self.other.append(len(_OTHER_NAMES.findall(names.replace("_", " "))))
            self.main.append(len(_MAIN_NAMES.findall(names.replace("_", " "))))
            self.marked.append("data-main" in token[4])
            stack.append(len(self.parent) - 1)
            tags.append(tag)
        if at < len(html):
            text.append(html[at:])
        end_block()

    def features(self) -> np.ndarray:
        """One row for each element."""
        n, parent = len(self.parent), self.parent
        own, links, stops, runs = ([0] * n for _ in range(4))
        for element, text, linked in self.blocks:
            own[element] += len(text)
            links[element] += linked
            stops[element] += text.count(". ") + text.count(",") + text.endswith(".")
            runs[element] += 1
        chars, linked, elements, children = own[:], links[:], [1] * n, [0] * n
        for v in range(n - 1, 0, -1):
            p = parent[v]
            chars[p] += chars[v]
            linked[p] += linked[v]
            elements[p] += elements[v]
            children[p] += 1
        self.chars, self.own = chars, own
        depth, other, main, around, place, inside = ([0] * n for _ in range(6))
        count = [0] * n
        for v in range(1, n):
            p = parent[v]
            depth[v] = depth[p] + 1
            other[v] = other[p] + self.other[v]
            main[v] = main[p] + self.main[v]
            around[v] = max(around[p], self.kind[v] if self.kind[v] >= _FIRST_OTHER_KIND else 0)
            inside[v] = inside[p] or self.kind[v] == _MAIN_KIND
            place[v] = count[p]
            count[p] += 1
        up = np.maximum(np.array(parent), 0)
        chars_, linked_ = np.array(chars, float), np.array(linked, float)
        density = linked_ / np.maximum(chars_, 1)
        siblings = np.array(children)[up]
        before = np.cumsum(own) / max(1, sum(own))
        columns = [self.kind, self.other, self.main, np.array(other) - self.other, np.array(main) - self.main]
        columns += [around, inside, depth, siblings, place, children, own, chars_, density, stops]
        columns += [chars_ / np.array(elements), density[up], chars_[up], chars_ / np.maximum(chars_[up], 1), before, runs]
        return np.column_stack(columns).astype(np.float32)

    def main_text(self, odds: np.ndarray) -> str:
        """Blocks of the elements chosen as main text, one a line."""
        n, parent = len(self.parent), self.parent
        yes, no = (-np.logaddexp(0, -odds)).tolist(), (-np.logaddexp(0, odds)).tolist()
        wholly, none, free = [0.0] * n, [0.0] * n, [-MIXED_COST] * n
        state = [0] * n
        for v in range(n - 1, -1, -1):
            if self.chars[v]:
                wholly[v] += yes[v]
                none[v] += no[v]
                if self.own[v]:
                    free[v] += max(yes[v], no[v])
            best = max(wholly[v], none[v], free[v])
            state[v] = 2 if free[v] == best else int(wholly[v] == best)
            if v:
                wholly[parent[v]] += wholly[v]
                none[parent[v]] += none[v]
                free[parent[v]] += best
        for v in range(1, n):
            if state[parent[v]] < 2:
                state[v] = state[parent[v]]
        return "\n".join(t for v, t, _ in self.blocks if state[v] == 1 or state[v] == 2 and odds[v] > 0)


def train_extractor(sentences: list[str], pages: int = TRAINING_PAGES, seed: int = 0) -> BoostedTrees:
    """Fit on made pages that use ``sentences``."""
    rng, rows, labels = np.random.default_rng(seed), [], []
    for _ in range(pages):
        page = Page(training_page(rng, sentences or ["Text."]))
        found = page.features()
        n = len(page.parent)
        main = [page.own[v] if page.marked[v] else 0 for v in range(n)]
        for v in range(n - 1, 0, -1):
            main[page.parent[v]] += main[v]
        main, chars = np.array(main), np.array(page.chars)
        clear = (chars > 0) & ((main == 0) | (main == chars))  # mixed elements teach nothing
        rows.append(found[clear])
        labels.append(main[clear] > 0)
    return fit_trees(np.concatenate(rows), np.concatenate(labels).astype(float))


def sample_sentences(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> list[str]:
    """Sentences of up to ``sample_pages`` different pages, chosen by a hash of
    their text. Only hashes are compared; no more than the chosen pages reach the driver."""
    hashed = pages.where("html is not null").select(F.xxhash64("html").alias("place"), "html")
    chosen = [row.place for row in hashed.select("place").distinct().orderBy("place").limit(sample_pages).collect()]
    some = hashed.where(F.col("place").isin(chosen)).groupBy("place").agg(F.first("html").alias("html")).orderBy("place")
    texts = [text for row in some.collect() for _, text, _ in Page(row.html).blocks]
    return [s for text in texts for s in re.split(r"(?<=[.!?]) ", text)[:20]]


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): ``text``, the main text with
    one block a line, white space inside a block as one space.

    A null or empty page, or one without main text, gives an empty text. Rows
    with null or repeated ids are read like any other; other columns are
    ignored.
    """
    sent = pages.sparkSession.sparkContext.broadcast(model)

    def extract(batch: pa.RecordBatch) -> pa.RecordBatch:
        read = [Page(html or "") for html in batch.column("html").to_pylist()]
        rows = [page.features() for page in read]
        odds = np.split(sent.value.log_odds(np.concatenate(rows)), np.cumsum([len(x) for x in rows])[:-1])
        texts = [page.main_text(own) for page, own in zip(read, odds, strict=True)]
        columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
        return pa.record_batch(columns, ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    return map_texts(rows, extract, "page_id long, url string, text string", column="html")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{source_dir.rstrip('/')}/pages.parquet")
    model = train_extractor(sample_sentences(pages))
    return extract_main_text(pages, model).withColumn("n_chars", F.length("text").cast("long"))
