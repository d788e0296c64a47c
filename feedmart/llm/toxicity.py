"""Toxicity of texts by their nearest labelled examples.

Terms are words and the starts of words, so that inflected and compounded insults are seen too.  Every
term of the labelled texts is weighted by how much likelier than not a text that holds it is toxic; the
others weigh nothing.  A text's neighbours are the examples with the highest TF-IDF cosine, found
exactly: an inverted index in blocks knows each term's largest weight in a block, and blocks whose
bound does not exceed the k-th best are skipped.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.stored import stored
from feedmart.llm.words import plain_words

STARTS = (3, 4, 5, 6)  # lengths of word starts, in bytes
LONGEST = 40  # longer words count by their starts only
PRIOR = 2  # least number of texts of average toxicity that each term's share starts from
ODDS = 4  # a term weighs something if it raises the odds of a toxic text so many times, and above one half
MOST_DOUBT = 0.25  # the share of toxic texts that votes start from, at most
UNSURE = 0.49  # the highest score of a text without a known term: nothing speaks for calling it toxic
BLOCK = 256  # examples
VOTES = 15  # neighbours
DOUBT = 1.0  # weight of the examples' average beside the neighbours' votes
HELD = 300_000  # distinct terms that a task counts before it passes them on, and words it remembers


def terms_of(words: list[bytes]) -> set[bytes]:
    """The distinct terms of a text: words followed by a space, and starts of longer words."""
    out = {w + b" " for w in words if len(w) <= LONGEST}
    return out.union(*({w[:n] for w in words if len(w) > n} for n in STARTS))


class WordTerms(dict):
    """The known terms of each word, remembered for HELD words."""

    def __init__(self, terms: dict[bytes, int]):
        self.terms = terms

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        own = tuple(self.terms[t] for t in (word + b" ", *(word[:n] for n in STARTS if len(word) > n)) if t in self.terms)
        if len(self) < HELD:
            self[word] = own
        return own


class Examples:
    """Labelled texts as sparse vectors in an inverted index.

    `strength` says how much likelier than not texts with a term are toxic, from 0 to 1.  `postings` are
    the rows (term, example, weight) sorted by term and example.
    """

    def __init__(self, terms: dict[bytes, int], strength: np.ndarray, idf: np.ndarray, postings: tuple[np.ndarray, np.ndarray, np.ndarray], labels: np.ndarray, ids: np.ndarray, average: float, unknown: float):
        self.terms, self.strength, self.idf, self.postings, self.labels, self.ids, self.average, self.unknown = terms, strength, idf, postings, labels, ids, average, unknown
        self.of_word = WordTerms(terms)
        term, example, weight = postings
        self.blocks = -(-len(labels) // BLOCK)
        # Where each term's postings in each block start, and the largest weight there.
        place = term * self.blocks + example // BLOCK
        self.places, self.starts = np.unique(place, return_index=True)
        self.most = np.maximum.reduceat(weight, self.starts) if len(place) else weight
        self.ends = np.append(self.starts[1:], len(place))
        self.edges = np.searchsorted(self.places, np.arange(len(terms) + 1) * self.blocks)
        self.known = functools.lru_cache(maxsize=1 << 16)(self._vote)

    def __reduce__(self):
        return Examples, (self.terms, self.strength, self.idf, self.postings, self.labels, self.ids, self.average, self.unknown)

    def counts(self, words: list[bytes]) -> tuple[tuple[int, int], ...]:
        """(term, times it occurs) of a text, known terms only."""
        found, of_word = Counter(), self.of_word
        for w in words:
            if own := of_word[w]:
                found.update(own)
        return tuple(sorted(found.items()))

    def vector(self, counts: tuple[tuple[int, int], ...]) -> tuple[np.ndarray, np.ndarray]:
        rows, times = np.array(counts, np.int64).reshape(-1, 2).T
        weights = (1 + np.log(times)) * self.idf[rows] * self.strength[rows]
        return rows, weights / (np.linalg.norm(weights) or 1)

    def nearest(self, rows: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The VOTES examples with the highest cosines above zero, and these."""
        parts = [np.arange(self.edges[r], self.edges[r + 1]) for r in rows]
        part, weight = np.concatenate(parts), np.repeat(weights, [len(p) for p in parts])
        block = self.places[part] % self.blocks
        bounds = np.bincount(block, weight * self.most[part], self.blocks)
        order = np.argsort(block, kind="stable")
        part, weight, edges = part[order], weight[order], np.searchsorted(block[order], np.arange(self.blocks + 1))
        near, scores = np.zeros(0, np.int64), np.zeros(0)
        for b in np.argsort(-bounds, kind="stable"):
            if bounds[b] <= 0 or len(near) == VOTES and bounds[b] <= scores[-1]:
                break
            own = np.zeros(BLOCK)
            for i in range(edges[b], edges[b + 1]):
                held = slice(self.starts[part[i]], self.ends[part[i]])
                own[self.postings[1][held] - b * BLOCK] += weight[i] * self.postings[2][held]
            found = np.flatnonzero(own)
            near, scores = np.concatenate([near, found + b * BLOCK]), np.concatenate([scores, own[found]])
            best = np.lexsort((near, -scores))[:VOTES]
            near, scores = near[best], scores[best]
        return near, scores

    def _vote(self, counts: tuple[tuple[int, int], ...]) -> tuple[float, list]:
        """The score and the neighbours' ids; texts without known terms get the share of toxic ones among such labelled texts.

        Votes count by cosine and by how strongly the text's own terms go with the label.
        """
        if not counts or not len(self.labels):
            return self.unknown, []
        rows, weights = self.vector(counts)
        near, scores = self.nearest(rows, weights)
        votes = scores * min(1.0, float(np.linalg.norm(self.strength[rows])))
        return float((votes @ self.labels[near] + DOUBT * min(self.average, MOST_DOUBT)) / (votes.sum() + DOUBT)), self.ids[near].tolist()

    def score(self, text: str | None) -> tuple[float, list]:
        return self.known(self.counts(plain_words(text)))


def least_share(average: float) -> tuple[float, float]:
    """(texts of average toxicity to start a term's share from, share above which the term weighs something).

    The more common toxic texts are, the more often a term stands in toxic ones by chance.
    """
    odds = min(average, 0.99) / (1 - min(average, 0.99))
    return max(PRIOR, 10 * odds), max(0.5, ODDS * odds / (1 + ODDS * odds))


def build_examples(terms: list[bytes], texts_with: np.ndarray, toxic_with: np.ndarray, texts: int, toxic: int) -> Examples:
    """Examples that know their terms but hold no texts yet."""
    average = toxic / texts if texts else 0.0
    prior, least = least_share(average)
    strength = np.maximum(0.0, ((toxic_with + prior * average) / (texts_with + prior) - least) / (1 - least))
    none = np.zeros(0, np.int64)
    return Examples({t: i for i, t in enumerate(terms)}, strength, np.log((texts + 1) / texts_with), (none, none, np.zeros(0)), np.zeros(0), none, average, min(average, UNSURE))


def add_texts(known: Examples, ids: list[int], labels: list[int], counts: list[tuple[tuple[int, int], ...]]) -> Examples:
    """The same terms with these texts as the examples."""
    vectors = [known.vector(c) for c in counts]
    if not vectors:
        return known
    term, weight = (np.concatenate(v) for v in zip(*vectors, strict=True))
    example = np.repeat(np.arange(len(vectors)), [len(r) for r, _ in vectors])
    order = np.lexsort((example, term))
    return Examples(known.terms, known.strength, known.idf, (term[order], example[order], weight[order]), np.array(labels, float), np.array(ids, np.int64), known.average, known.unknown)


def learn_examples(docs: DataFrame, labels: DataFrame) -> Examples:
    """Examples from all labelled documents.

    `labels` has doc_id and toxic (0 or 1; null rows are left out).  Repeated ids and texts count once,
    as toxic if any of their rows is.  Only texts with terms that weigh something can be neighbours, so
    only these, mostly toxic ones, are kept in memory.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
    texts = stored(texts.groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")), "examples")
    total = texts.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("t")).first()

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, toxic = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
                terms = terms_of(plain_words(text.as_py()))
                held.update(terms)
                if label:
                    toxic.update(terms)
                if len(held) > HELD:
                    yield _counted(held, toxic)
                    held, toxic = Counter(), Counter()
        yield _counted(held, toxic)

    stats = texts.select("text", "toxic").mapInArrow(count_terms, "term binary, n long, t long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("t").alias("t"))
    # All other terms weigh nothing.
    average = total.t / max(1, total.n)
    prior, least = least_share(average)
    stats = stats.where(F.col("t") + prior * average > least * (F.col("n") + prior)).orderBy("term").toArrow()
    empty = build_examples(stats["term"].to_pylist(), stats["n"].to_numpy(), stats["t"].to_numpy(), total.n, total.t)
    shared = docs.sparkSession.sparkContext.broadcast(empty)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            found = pa.array([[list(c) for c in known.counts(plain_words(text.as_py()))] for text in batch.column("text")], pa.list_(pa.list_(pa.int64())))
            out = pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), found], names=["doc_id", "toxic", "counts"])
            yield out.filter(pc.greater(pc.list_value_length(found), 0))

    rows = texts.mapInArrow(count, "doc_id long, toxic int, counts array<array<long>>").toArrow().sort_by("doc_id")
    others, toxic = total.n - len(rows), total.t - sum(rows["toxic"].to_pylist())
    empty.unknown = min((toxic + average) / (others + 1), UNSURE)
    return add_texts(empty, rows["doc_id"].to_pylist(), rows["toxic"].to_pylist(), rows["counts"].to_pylist())


def _counted(held: Counter, toxic: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(held, pa.binary()), pa.array(held.values(), pa.int64()), pa.array([toxic[t] for t in held], pa.int64())], names=["term", "n", "t"])


def score_toxicity(docs: DataFrame, examples: Examples) -> DataFrame:
    """(doc_id, score, neighbours) of every row: 0 to 1, and the doc_ids of the examples that voted.

    Null and empty texts, and texts without a known term, get the share of toxic ones among such labelled
    texts, but never one half.
    """
    shared = docs.sparkSession.sparkContext.broadcast(examples)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            scores, near = zip(*(known.score(t.as_py()) for t in batch.column("text")), strict=True) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(near, pa.list_(pa.int64()))], names=["doc_id", "score", "neighbours"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double, neighbours array<long>")


def keep_civil(docs: DataFrame, examples: Examples, limit: float = 0.5) -> DataFrame:
    """The documents whose score is below `limit`, with all their columns; so null and empty texts stay."""
    shared = docs.sparkSession.sparkContext.broadcast(examples)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            yield batch.filter(pa.array([known.score(t.as_py())[0] < limit for t in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
