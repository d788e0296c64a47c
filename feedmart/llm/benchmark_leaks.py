"""Benchmark passages inside documents, by a multi-pattern search over words.

The search looks at the last two words of a window and knows how far the next possible match is: a
pair that no passage holds moves it by nearly the whole window.  Only a pair that ends a passage leads
to a bucket of passages with the same last words, which are then compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.stored import stored
from feedmart.llm.words import plain_words

GROUP_WORDS = 2_000_000  # words of benchmark passages that one pass looks for
SUFFIX = 4  # words that choose a bucket


class PassageSearch:
    """Finds passages of `length` words; each stands for one or more items."""

    def __init__(self, length: int, passages: dict[tuple[bytes, ...], set]):
        self.length, self.rest = length, max(1, length - 1)
        self.shifts: dict[bytes, dict[bytes, int]] = defaultdict(dict)
        self.buckets: dict[tuple[bytes, ...], list[tuple[list[bytes], set]]] = defaultdict(list)
        for words, items in passages.items():
            for end in range(min(1, length - 1), length):
                known = self.shifts[words[end]]
                before = words[end - 1] if end else b""
                known[before] = min(known.get(before, length), length - 1 - end)
            self.buckets[words[-SUFFIX:]].append((list(words), items))

    def search(self, words: list[bytes], hit: bytearray, items: set) -> None:
        """Mark the words of every occurrence in `hit` and add its items."""
        length, rest, shifts, buckets, at, n = self.length, self.rest, self.shifts, self.buckets, self.length - 1, len(words)
        while at < n:
            known = shifts.get(words[at])
            shift = rest if known is None else known.get(words[at - 1] if length > 1 else b"", rest)
            if shift:
                at += shift
                continue
            start = at - length + 1
            for passage, own in buckets.get(tuple(words[max(start, at - SUFFIX + 1):at + 1]), ()):
                if words[start:at + 1] == passage:
                    hit[start:at + 1] = b"\x01" * length
                    items |= own
            at += 1


def searches(rows: Iterable[tuple[object, str | None]], window: int) -> list[PassageSearch]:
    """One search for each length of passage: `window` words, or a whole shorter item."""
    found: dict[int, dict[tuple[bytes, ...], set]] = defaultdict(lambda: defaultdict(set))
    for item, text in rows:
        words = plain_words(text)
        length = min(window, len(words))
        for i in range(len(words) - length + 1 if words else 0):
            found[length][tuple(words[i:i + length])] |= {item} - {None}
    return [PassageSearch(length, dict(passages)) for length, passages in found.items()]


def _groups(benchmark: DataFrame) -> Iterator[list[tuple[object, str]]]:
    """The items in groups of about GROUP_WORDS words; one group is in memory at a time."""
    group, size = [], 0
    for r in benchmark.where("text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator():
        group.append((r.item_id, r.text))
        size += len(r.text) // 2 + 1
        if size >= GROUP_WORDS:
            yield group
            group, size = [], 0
    yield group


def _mark(docs: DataFrame, group: list[tuple[object, str]], window: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(group)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = searches(shared.value, window)
        for batch in batches:
            hits, found, sizes, sums = [], [], [], []
            for text, hit, items in zip(*(batch.column(c) for c in ("text", "hit", "items")), strict=True):
                words = plain_words(text.as_py())
                marks, own = bytearray(hit.as_py() or bytes(len(words))), set(items.as_py())
                for finder in finders:
                    finder.search(words, marks, own)
                hits.append(bytes(marks) if any(marks) else None)
                found.append(sorted(own))
                sizes.append(len(words))
                sums.append(sum(marks))
            for name, values, kind in (("hit", hits, pa.binary()), ("items", found, pa.list_(pa.int64())), ("n_words", sizes, pa.int64()), ("n_hit", sums, pa.int64())):
                batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(values, kind))
            yield batch

    return docs.mapInArrow(mark, docs.schema)


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """(doc_id, n_words, n_hit, items) of every row: words, words inside benchmark passages, and the items found.

    A passage is any `window` consecutive words of an item, or the whole of a shorter one.  Null texts
    have no words; items without words are never found, and passages of items whose id is null count
    as hits but name no item.  A benchmark too large for one pass is searched in several.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.lit(None).cast("binary").alias("hit"), F.array().cast("array<long>").alias("items"), F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"))
    for i, group in enumerate(_groups(benchmark)):
        rows = _mark(stored(rows, "leaks") if i else rows, group, window)
    return rows.select("doc_id", "n_words", "n_hit", "items")


def keep_clean(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    for group in _groups(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(group)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            finders = searches(shared.value, window)
            for batch in batches:
                clean = []
                for text in batch.column(batch.schema.get_field_index("text")):
                    words, items = plain_words(text.as_py()), set()
                    marks = bytearray(len(words))
                    for finder in finders:
                        finder.search(words, marks, items)
                    clean.append(not any(marks))
                yield batch.filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
