"""The main text of web pages: the article without menus, notices, adverts, forms and comments.

Pages that mark their article themselves teach how likely words after each tag belong to it.  Words
then score by that likelihood and tags cost a little; one scan finds the contiguous stretch with the
highest sum.  The stretch grows to the edges of the element that holds it, and parts that are known
not to be text of the article, such as forms or comments, are left out.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(?:[^<>"']|"[^"<>]*"|'[^'<>]*')++>|<[a-zA-Z/!?][^<>]*>""", re.S)
NAME = re.compile(r"</?([a-zA-Z][a-zA-Z0-9:-]*)")
HINT = re.compile(r"""\b(?:class|id|role|aria-label|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
ID = re.compile(r"""\bid\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements whose content is no text.
RAW = {"script", "style", "noscript", "template", "title", "textarea", "svg", "iframe", "object"}
#: Elements that hold no text of an article.
ASIDE = {"head", "nav", "footer", "aside", "button", "select", "dialog", "menu", "fieldset"}
#: Words in an element's class, id or role that mark it as no part of an article, unless it holds the article.
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments comentarios kommentare commentaires complementary consent contentinfo "
    "cookie cookies disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice outbrain paywall popup promo promoted promotion "
    "recommended related replies reply search share sharing sidebar signup social sponsor sponsored subscribe taboola toolbar widget".split())
#: Words that say nothing about what such an element holds; any other word beside them may be the article's subject.
PLAIN_WORDS = set(
    "area article articles bar block body bottom box button buttons card col column container content entry form global group header icon icons inline inner item items left link links list "
    "main message outer overlay page panel post posts primary right row section secondary site slot story text thread title top unit view wrap wrapper".split())
#: Elements that start and end a block of text.
BLOCKS = set("address article blockquote body caption center dd details div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that hold text rather than boxes; a word in their class is often the subject of the text.
TEXTS = set("p pre blockquote section figure table li dl h1 h2 h3 h4 h5 h6".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTAINERS = {"html", "body", "article", "main", "section", "div", "td", "header"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
TAG_COST = 0.05
#: Chance that words after a tag belong to the article before any page was seen, counted as WORTH words.
GUESS, OTHER, WORTH = {"p": 0.9, "h1": 0.8, "h2": 0.8, "h3": 0.8, "pre": 0.9, "blockquote": 0.9, "a": 0.2, "li": 0.5}, 0.55, 50


@dataclass
class Block:
    """A stretch of text between block elements: its text so far, words by the tag before them, tags, and place."""

    path: tuple[int, ...]
    dropped: bool
    in_article: bool
    parts: list[str] = field(default_factory=list)
    words: Counter = field(default_factory=Counter)
    tags: int = 0

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def _is_aside(name: str, in_article: bool) -> bool:
    return name in ASIDE or name == "header" and not in_article


def _is_hinted(tag: str, sure: bool = False) -> bool:
    """Whether a class, id or role names something beside the article; with `sure`, only if it names nothing else."""
    hints = " ".join(HINT.findall(tag)).lower()
    names = [set(re.findall(r"[a-z]+", name)) for name in (hints.split() if sure else [hints])]
    return any(not ASIDE_WORDS.isdisjoint(words) and (not sure or words <= ASIDE_WORDS | PLAIN_WORDS) for words in names)


def _title_id(tag: str) -> list[str]:
    """The words of an id of several words, if nothing else marks the element."""
    found = ID.search(tag)
    words = re.findall(r"[a-z0-9]+", found[1].lower()) if found else []
    return words if len(words) > 1 and not _is_hinted(ID.sub("", tag)) else []


def _drop(blocks: list[Block], asides: set[int], doubtful: dict[int, list[str]], articles: set[int], title: tuple[int, ...] | None) -> None:
    """Mark the blocks of asides, and of doubtful elements that do not hold the article.

    The article is the longest element marked as one, else where the first main title stands, else where
    most of the text is.  A section whose id repeats its title is no aside either.
    """
    words, first, paths = Counter(), {}, {}
    for b in blocks:
        b.dropped = not asides.isdisjoint(b.path)
        n = 0 if b.dropped else b.words.total()
        if n:
            words[0] += n
            for i, serial in enumerate(b.path):
                words[serial] += n
                first.setdefault(serial, b)
                paths[serial] = b.path[:i + 1]
    longest = max(articles & paths.keys(), key=lambda a: words[a], default=None)
    holds = title if longest is None else paths[longest]
    gone = {
        serial for serial, named in doubtful.items()
        if not (2 * words[serial] > words[0] if holds is None else serial in holds)
        and not (named and serial in first and re.findall(r"[a-z0-9]+", first[serial].text().lower()) == named)}
    for b in blocks:
        b.dropped = b.dropped or not gone.isdisjoint(b.path)


def blocks_of(page: str) -> list[Block]:
    """The page's blocks in order.  Unclosed elements end with the element around them."""
    stack: list[tuple[str, bool]] = []  # open elements that matter: containers and those that may be dropped
    path, serial, article, last, at = (), 0, 0, "", 0
    asides, doubtful, articles, title = set(), {}, set(), None
    out = [Block(path, False, False)]
    while at < len(page):
        m = TOKEN.search(page, at)
        text = page[at:m.start() if m else len(page)]
        if text:
            out[-1].parts.append(text)
            out[-1].words[last] += len(text.split())
        if not m:
            break
        at, tag = m.end(), m[0]
        named = NAME.match(tag)
        if not named:
            continue
        name, closes = named[1].lower(), tag[1] == "/"
        if name in RAW and not closes and not tag.endswith("/>"):
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name == "br":
            out[-1].parts.append(" ")
        out[-1].tags += 1
        last = name if not closes else "/" + name if name in BLOCKS else last
        opens = not closes and name not in VOID
        sure = opens and _is_aside(name, article > 0)
        hinted = opens and not sure and name in BLOCKS - {"body", "html"} and _is_hinted(ID.sub("", tag) if name in HEADINGS else tag, article > 0 or name in TEXTS)
        aside = sure or hinted and name not in ("article", "main") or opens and name == "form"
        if name in CONTAINERS or aside or closes and any(n == name for n, _ in stack):
            if not closes:
                serial += 1
                stack.append((name, aside))
                path, article = (*path, serial), article + (name == "article")
                if sure:
                    asides.add(serial)
                elif aside:
                    doubtful[serial] = _title_id(tag)
                elif name in ("article", "main") and not hinted:
                    articles.add(serial)
            elif any(n == name for n, _ in stack):
                while True:
                    n, was = stack.pop()
                    path, article, aside = path[:-1], article - (n == "article"), aside or was
                    if n == name:
                        break
        if name == "h1" and opens and title is None and asides.isdisjoint(path):
            title = path
        if name in BLOCKS or aside:
            out.append(Block(path, False, article > 0))
    _drop(out, asides, doubtful, articles, title)
    return out


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """First and last index (exclusive) of the contiguous stretch with the highest sum; (0, 0) if none is above zero."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, found = total, (start, i + 1)
    return found


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The article's blocks, one a line; white space within a block becomes one space."""
    blocks = blocks_of(page or "")
    scores = [sum(n * (-0.5 if b.dropped else weights.get(tag, weights[""])) for tag, n in b.words.items()) - TAG_COST * b.tags for b in blocks]
    start, end = best_stretch(scores)
    if start == end:
        return ""
    paths = [b.path for b in blocks[start:end] if b.words.total() and not b.dropped]
    if not paths:
        return ""
    holder = next(paths[0][:n] for n in range(len(paths[0]), -1, -1) if all(p[:n] == paths[0][:n] for p in paths))
    while start and blocks[start - 1].path[:len(holder)] == holder:
        start -= 1
    while end < len(blocks) and blocks[end].path[:len(holder)] == holder:
        end += 1
    return "\n".join(filter(None, (b.text() for b in blocks[start:end] if not b.dropped)))


def learn_weights(pages: DataFrame, most: int = 2000) -> dict[str, float]:
    """How much more likely than not a word after each tag belongs to the article, from -0.5 to 0.5.

    Learned from the `most` pages with the smallest hashes of those that mark their article; the key
    "" holds the weight of tags not seen.  Few or no such pages leave the built-in guesses.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, total = Counter(), Counter()
        for batch in batches:
            for page in batch.column("html").to_pylist():
                for b in blocks_of(page):
                    total.update(b.words)
                    inside.update(b.words if b.in_article else {})
        tags = [t for t in total if t.lstrip("/") in BLOCKS | {"a", "b", "i", "em", "strong", "span", "br", ""}]
        yield pa.RecordBatch.from_arrays([pa.array(tags, pa.string()), pa.array([inside[t] for t in tags], pa.int64()), pa.array([total[t] for t in tags], pa.int64())], names=["tag", "inside", "total"])

    marked = pages.where(F.col("html").rlike("(?i)<article[ >]")).select("html", F.xxhash64("html").alias("h"))
    chosen = marked.select("h").distinct().orderBy("h").limit(most)
    rows = marked.join(F.broadcast(chosen), "h").select("html").mapInArrow(count, "tag string, inside long, total long").groupBy("tag").agg(F.sum("inside").alias("inside"), F.sum("total").alias("total")).collect()
    weights = {tag: p - 0.5 for tag, p in GUESS.items()} | {"": OTHER - 0.5}
    return weights | {r.tag: (r.inside + WORTH * GUESS.get(r.tag, OTHER)) / (r.total + WORTH) - 0.5 for r in rows if r.tag}


def extract_main_text(pages: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """(page_id, url, text) of every row; null or empty pages, and pages without an article, have an empty text."""
    known = learn_weights(pages) if weights is None else weights

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(p.as_py(), known) for p in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(extract, "page_id long, url string, text string")
