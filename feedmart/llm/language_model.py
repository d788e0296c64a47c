"""Log-likelihood of texts under a probabilistic suffix tree, beside their likelihood by word frequency.

The tree predicts each token from the ones before it.  Frequent words are symbols of their own; all
other words share symbols by their first letters, and within a symbol go by their frequency.  The tree
keeps the contexts, of up to DEPTH symbols, that occur often enough to judge and after which the next
symbol is distributed otherwise than after the shorter context.  Each token is predicted by the longest
context kept, smoothed by the shorter ones, and finally by word frequency.

The least counts are fixed, so the tree grows with the texts.  Every task holds the part that serves most
tokens, up to a fixed size: the contexts of one symbol, and longer ones by their last two symbols.  The
other contexts stay in a table, where their tokens meet them, many packed into one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.encoding import byte_steps
from feedmart.llm.stored import stored

END = "\n"  # the token after a text's last word; no word contains white space
DEPTH = 3
NAMED, CLASSES = 1024, 1021  # symbols for single words, and for words by their first two bytes
BITS = 11  # of a symbol
LEAST, SEEN = 64, 4  # times that a context, and a symbol after it, must occur
DIVERGENCE = 0.01  # nats by which a context must change the next symbol's distribution
MARKS = 67_108_859  # a prime, so that contexts spread evenly over this many bits
SPREAD = 8  # parts of the tokens after the same two symbols
HELD = 1 << 21  # symbols after contexts of two or more that every task gets
BUCKETS, BUCKET = 127, 1 << 19  # least number of parts of the other contexts, and symbols in a part
FREQUENT = 1 << 18  # words whose counts every task gets; the counts of all others are joined
STEP = 3 << 19  # bytes of text taken apart at once
COMBINED = 2_000_000  # sequences that a task adds up at once
PASSED = 1 << 18  # rows passed to Spark at once


def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices that bound the memory for their words."""
    return (batch.slice(start, n) for batch in batches for start, n in byte_steps(batch.column("text"), STEP))


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(text index of each word, index of the word, distinct words) of lower-cased texts."""
    whole = pa.concat_arrays([texts])  # Arrow's string functions can misread slices
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(whole, "").cast(pa.large_string())))
    coded = lists.flatten().dictionary_encode()
    owner, codes, words = pc.list_parent_indices(lists).to_numpy(), coded.indices.to_numpy(), coded.dictionary
    empty = pc.index(words, pa.scalar("", words.type)).as_py()
    return owner[codes != empty], codes[codes != empty], words


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts, the end token included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            _, codes, words = split_words(batch.column("text"))
            n = np.bincount(codes, minlength=len(words))
            used = pa.array(n > 0)
            words = pa.concat_arrays([words.filter(used).cast(pa.string()), pa.array([END])])
            yield pa.RecordBatch.from_arrays([words, pa.array(np.append(n[n > 0], len(batch)))], names=["word", "n"])

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def symbols_of(words: pa.Array, named: pa.Array) -> np.ndarray:
    """The symbol of each word: its place in `named`, else one of the classes by its first two bytes."""
    place = pc.fill_null(pc.index_in(words, value_set=named), -1).to_numpy()
    data = b"".join(w[:2].ljust(2) for w in words.cast(pa.binary()).to_pylist())
    first = np.frombuffer(data, ">u2").astype(np.int64)
    return np.where(place >= 0, place, NAMED + first % CLASSES)


def sequences_of(symbols: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
    """A key of each token and the DEPTH before it, for tokens in text order; every text follows a row of ends."""
    age = np.arange(len(symbols)) - np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=size))])[owner]
    key = symbols.astype(np.int64)
    for back in range(1, DEPTH + 1):
        key |= np.where(age >= back, np.roll(symbols, back), 0).astype(np.int64) << BITS * back
    return key


def _cut(key, depth: int):
    """Keys, in an array or a column, of the last `depth` symbols and the next one."""
    mask = (1 << BITS * (depth + 1)) - 1
    return key.bitwiseAND(F.lit(mask)) if isinstance(key, Column) else key & mask


def tokens_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(text index, word index) of all tokens in text order, with an end after each text, and the distinct words."""
    owner, codes, words = split_words(batch.column("text"))
    words = pa.concat_arrays([words.cast(pa.string()), pa.array([END])])
    owner, codes = np.concatenate([owner, np.arange(len(batch))]), np.concatenate([codes, np.full(len(batch), len(words) - 1)])
    order = np.argsort(owner, kind="stable")
    return owner[order], codes[order], words


def marks_of(contexts: DataFrame) -> np.ndarray:
    """Bits that `marked` looks up: set for each key in `contexts`, and for those that share its remainder.

    Their size is fixed, however many contexts there are.
    """
    place = F.col("key") % MARKS
    rows = contexts.groupBy(F.floor(place / (1 << 15)).alias("part")).agg(F.bitmap_construct_agg(place % (1 << 15)).alias("bits")).toArrow()
    bits = np.zeros((MARKS >> 15) + 1 << 12, np.uint8)
    for part, own in zip(rows["part"].to_pylist(), rows["bits"].to_pylist(), strict=True):
        bits[part << 12:part + 1 << 12] = np.frombuffer(own, np.uint8)
    return bits


def marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys % MARKS
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def count_sequences(docs: DataFrame, named: pa.Array, depths: range, after: np.ndarray | None = None) -> DataFrame:
    """(depth, key, n): how often each symbol follows each context of `depth` symbols.

    `after`, given for a single depth, marks the contexts that matter; few others are counted.
    """
    marks = docs.sparkSession.sparkContext.broadcast(after)

    def sums(found: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys = np.concatenate(found or [np.zeros(0, np.int64)])
        found.clear()
        for depth in depths:
            cut, n = np.unique(_cut(keys, depth), return_counts=True)
            for start in range(0, len(cut), PASSED):
                part = cut[start:start + PASSED]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), depth, np.int32)), pa.array(part), pa.array(n[start:start + PASSED])], names=["depth", "key", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, after = [], marks.value
        for batch in steps(batches):
            owner, codes, words = tokens_of(batch)
            key = sequences_of(symbols_of(words, named)[codes], owner, len(batch))
            found.append(key if after is None else key[marked(after, _cut(key >> BITS, depths[0] - 1))])
            if sum(map(len, found)) > COMBINED:
                yield from sums(found)
        yield from sums(found)

    # Tasks have added up what they can, so rows are dealt out before Spark adds them up.
    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "depth int, key long, n long").repartition("depth", "key")
    return counted.groupBy("depth", "key").agg(F.sum("n").alias("n"))


def grow(pairs: DataFrame, totals: DataFrame, shorter: DataFrame, depth: int) -> DataFrame:
    """(context, whole, weight, key, p, q, base) for the contexts in `totals` and the symbols seen after them.

    p is the symbol's probability after the context, q the one after the shorter context.  All other
    symbols share what is left, `weight`, as after the shorter context.  base is the probability that
    tasks know without the table: q for contexts of one symbol, else p after the last symbol alone.
    """
    pairs = pairs.select("key", "n", F.shiftright("key", BITS).alias("context"))
    found = pairs.groupBy("context").agg(F.sum("n").alias("found"), (F.count("*") + 1).alias("kinds"))
    known = totals.select(F.col("key").alias("context"), F.col("n").alias("total")).join(found, "context")
    known = known.select("context", (F.col("total") + F.col("kinds")).alias("whole"), (F.col("total") - F.col("found") + F.col("kinds")).alias("spare"))
    below = shorter.select(F.col("key").alias("below"), F.col("p").alias("q"), (F.col("p") if depth < 3 else F.col("base")).alias("base"))
    return pairs.join(known, "context").join(below, _cut(F.col("key"), depth - 1) == F.col("below")).select(
        "context", "whole", F.log(F.col("spare") / F.col("whole")).alias("weight"), "key", ((F.col("n") + F.col("spare") * F.col("q")) / F.col("whole")).alias("p"), "q", "base")


def diverging(nodes: DataFrame) -> DataFrame:
    """The contexts that change the next symbol's distribution by DIVERGENCE or more."""
    rest, before = (F.greatest(1 - F.sum(c), F.lit(1e-12)) for c in ("p", "q"))
    change = F.sum(F.col("p") * F.log(F.col("p") / F.col("q"))) + rest * F.log(rest / before)
    return nodes.groupBy("context").agg(change.alias("change")).where(F.col("change") >= DIVERGENCE).select("context")


def learn_tree(docs: DataFrame, named: pa.Array, shares: np.ndarray, least: int, seen: int) -> dict[int, DataFrame]:
    """The tree's nodes by the length of their contexts, as `grow` gives them.

    A context is kept if it diverges from the shorter one, or if a longer one that ends in it is kept.
    """
    often = F.col("n") >= min(least, seen)
    short = stored(count_sequences(docs, named, range(2)).where(often), "pairs")
    counts = {d: short.where(F.col("depth") == d) for d in range(2)}
    for depth in range(2, DEPTH + 1):  # most long sequences are rare, and so are most of their contexts
        after = marks_of(counts[depth - 1].where(F.col("n") >= least))
        counts[depth] = stored(count_sequences(docs, named, range(depth, depth + 1), after).where(often), "sequences")
    nodes = {0: docs.sparkSession.createDataFrame([*enumerate(shares.tolist())], "key long, p double")}
    for depth in range(1, DEPTH + 1):
        totals = counts[depth - 1].where(F.col("n") >= least)
        if depth > 1:  # before a text's start there are only ends: a second one tells nothing
            totals = totals.where(F.shiftright("key", BITS * (depth - 2)) > 0)
        nodes[depth] = stored(grow(counts[depth].where(F.col("n") >= seen), totals, nodes[depth - 1], depth), "nodes")
    tree, kept = {}, None
    for depth in range(DEPTH, 0, -1):
        own = diverging(nodes[depth])
        kept = own if kept is None else own.union(kept.select(_cut(F.col("context"), depth - 1))).distinct()
        kept = stored(kept, "contexts")
        tree[depth] = stored(nodes[depth].join(kept, "context", "left_semi"), "tree")
    return tree


def entries(nodes: DataFrame, depth: int, parts: int = 1) -> DataFrame:
    """(place, id, value) of the symbols after contexts and of the contexts themselves, to be found by `gains`.

    Symbols after the same two are dealt to `parts` places, and each of these has the contexts.
    """
    last = _cut(F.col("context"), 1) * parts
    pairs = nodes.select((last + F.col("key") % (1 << BITS) % parts).alias("place"), (F.col("key") + F.lit(2 * depth << 56)).alias("id"), F.log(F.col("p") / F.col("base")).alias("value"))
    contexts = nodes.groupBy("context").agg(F.max("weight").alias("value")).select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    return pairs.union(contexts.select(last + F.col("part"), F.col("context") + F.lit(2 * depth + 1 << 56), "value"))


def ending_in(nodes: DataFrame, lasts: np.ndarray) -> DataFrame:
    """The nodes whose contexts end in two symbols that `lasts` marks."""
    marks = nodes.sparkSession.sparkContext.broadcast(lasts)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(marks.value[_cut(batch.column("context").to_numpy(), 1)]))

    return nodes.mapInArrow(keep, nodes.schema)


def divide_tree(tree: dict[int, DataFrame], held: int) -> tuple[pa.Table, np.ndarray, DataFrame, int]:
    """The tree's entries for every task, marks of the two last symbols whose contexts are not among them, the entries of those by bucket,
    and the number of buckets.

    Tasks get contexts of one symbol, and of the longer ones those that serve most tokens for their size.
    There are no more than 4 ** BITS last two symbols to choose from.
    """
    last = _cut(F.col("context"), 1).alias("last")
    longer = {d: tree[d].withColumn("last", last) for d in range(2, DEPTH + 1)}
    groups = longer[2].select("last", "whole")
    for d in range(3, DEPTH + 1):
        groups = groups.union(longer[d].select("last", F.lit(0)))
    groups = groups.groupBy("last").agg(F.max("whole").alias("n"), F.count("*").alias("size")).toArrow().sort_by("last")
    lasts, n, size = (c.to_numpy() for c in groups.columns)
    order = np.argsort(-n / size, kind="stable")
    chosen = lasts[order[np.cumsum(size[order]) <= held]]
    inside, outside = np.zeros((2, 1 << 2 * BITS), bool)
    inside[chosen] = True
    outside[lasts] = True
    outside[chosen] = False
    buckets = max(BUCKETS, int(size[outside[lasts]].sum()) // BUCKET | 1)  # odd, so that places spread evenly
    top, table = entries(tree[1], 1), None
    for d in range(2, DEPTH + 1):
        top = top.union(entries(ending_in(tree[d], inside), d))
        rest = entries(ending_in(tree[d], outside), d, SPREAD)
        table = rest if table is None else table.union(rest)
    return top.select("id", "value").toArrow().sort_by("id"), outside, table.select((F.col("place") % buckets).alias("bucket"), "id", "value"), buckets


def gains(ids: np.ndarray, values: np.ndarray, key: np.ndarray, depths: range) -> np.ndarray:
    """What contexts of these lengths, longest first, add to the log-probability of each key's last symbol."""

    def find(wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(ids, wanted), len(ids) - 1)
        return ids[at] == wanted, values[at]

    out, left = np.zeros(len(key)), np.ones(len(key), bool)
    for depth in depths if len(ids) else ():
        pair, gain = find(_cut(key, depth) + (2 * depth << 56))
        context, weight = find((_cut(key, depth) >> BITS) + (2 * depth + 1 << 56))
        out += left * np.where(pair, gain, context * weight)
        left &= ~pair
    return out


def packed(keys: np.ndarray, owner: np.ndarray) -> bytes:
    """Sorted keys and the text of each, in little room: by their differences, the bytes of equal weight together."""
    rows = np.stack([np.diff(keys, prepend=0), owner], axis=1)
    return pa.compress(rows.view(np.uint8).reshape(len(keys), -1).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The `size` keys and texts that `packed` got."""
    planes = np.frombuffer(pa.decompress(data, 16 * size, "zstd"), np.uint8).reshape(16, size)
    steps, owner = np.ascontiguousarray(planes.T).view(np.int64).T
    return np.cumsum(steps), owner


def pack_tokens(keys: np.ndarray, owner: np.ndarray, buckets: int) -> Iterator[tuple[int, int, bytes]]:
    """(bucket, number of tokens, packed tokens) for each bucket that has some."""
    order = np.argsort(keys)
    keys, owner = keys[order], owner[order]
    bucket = (_cut(keys >> BITS, 1) * SPREAD + keys % (1 << BITS) % SPREAD) % buckets
    order = np.argsort(bucket, kind="stable")
    keys, owner, bucket = keys[order], owner[order], bucket[order]
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    for start, stop in pairwise([*starts.tolist(), len(keys)]):
        yield int(bucket[start]), stop - start, packed(keys[start:stop], owner[start:stop])


def add_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, score) from entries and packed tokens in order of their bucket, in each bucket the entries first and in order.

    Memory holds a batch and the entries of one bucket.
    """
    current, ids, values = -1, np.zeros(0, np.int64), np.zeros(0)
    for batch in batches:
        bucket, row, key, value = (c.to_numpy() for c in batch.columns[:4])
        starts = np.flatnonzero(np.diff(bucket, prepend=-1))
        for start, stop in pairwise([*starts.tolist(), len(batch)]):
            first = start + int(np.searchsorted(row[start:stop], 0))
            if bucket[start] != current:
                current, ids, values = bucket[start], ids[:0], values[:0]
            if first > start:
                ids, values = np.concatenate([ids, key[start:first]]), np.concatenate([values, value[start:first]])
            for i in range(first, stop):
                keys, owner = unpacked(batch.column("tokens")[i].as_py(), key[i])
                sums = np.bincount(owner, gains(ids, values, keys, range(DEPTH, 1, -1)))
                rows = np.flatnonzero(np.bincount(owner))
                yield pa.RecordBatch.from_arrays([pa.array(row[i] + rows), pa.array(sums[rows] / np.log(10))], names=["row", "score"])


PARTS = pa.schema([
    *((name, pa.int64()) for name in ("row", "times", "doc_id", "n_tokens", "n_known", "bucket", "count")),
    ("base", pa.float64()), ("score", pa.float64()), ("word", pa.string()), ("tokens", pa.binary())])


def part_rows(**columns: pa.Array) -> pa.RecordBatch:
    """Rows of what is known of texts, rare words or packed tokens; columns not given are null."""
    return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(len(columns["row"]), f.type)) for f in PARTS], schema=PARTS)


def symbol_shares(counts: DataFrame, named: pa.Array, total: float) -> np.ndarray:
    """Each symbol's share of all tokens: that of its words, as `score_documents` smooths it.

    The half that stands for unseen words is spread over all symbols, so the shares sum to one.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.bincount(symbols_of(batch.column("word"), named), batch.column("n").to_numpy() + 0.5, 1 << BITS)
            yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(sums)), pa.array(sums[sums > 0])], names=["symbol", "n"])

    rows = counts.mapInArrow(add, "symbol long, n double").groupBy("symbol").agg(F.sum("n").alias("n")).toArrow()
    sums = np.full(1 << BITS, 0.5 / (1 << BITS))
    sums[rows["symbol"].to_numpy()] += rows["n"].to_numpy()
    return sums / total


def score_documents(docs: DataFrame, is_training: Column, least: int = LEAST, seen: int = SEEN, held: int = HELD) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every row, learned from the rows that `is_training` picks.

    Tokens are lower-cased words and one end.  n_known counts those seen in training, train_tokens all
    training tokens.  base_score adds up log10((c + 0.5) / (N + 0.5 (V + 1))) with each token's training
    count c, of N tokens and V distinct ones; score is the tree's log10-probability of the text.  Null
    texts count as empty; without training rows no token is known.  Contexts must occur `least` times in
    training, and symbols after them `seen` times, to have a place of their own in the tree.
    `held` bounds the part of the tree that every task gets; it changes no result.
    """
    counts = stored(count_words(docs.where(is_training)), "words")
    sizes = counts.groupBy(F.floor(4 * F.log2("n")).alias("size")).agg(F.count("*").alias("v"), F.sum("n").alias("n"), F.min("n").alias("least")).collect()
    n_all, v_all = sum(r.n for r in sizes), sum(r.v for r in sizes)
    often, room = float("inf"), FREQUENT
    for r in sorted(sizes, key=lambda r: -r.least):
        room -= r.v
        often = r.least if room >= 0 else often
    frequent = counts.where(F.col("n") >= F.lit(often)).toArrow()
    bottom = np.log10(n_all + 0.5 * (v_all + 1))
    # The end comes first, as symbol 0; the other symbols of their own are the most frequent words.
    by_count = frequent.sort_by([("n", "descending"), ("word", "ascending")])["word"].to_pylist()
    named = pa.array([END, *(w for w in by_count if w != END)][:NAMED])
    shares = symbol_shares(counts, named, n_all + 0.5 * (v_all + 1))
    top, outside, table, buckets = divide_tree(learn_tree(docs.where(is_training), named, shares, least, seen), held)
    shared = docs.sparkSession.sparkContext.broadcast((
        frequent["word"].combine_chunks(), np.log10(frequent["n"].to_numpy() + 0.5) - bottom, named, top["id"].to_numpy(), top["value"].to_numpy(), outside))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs, named, ids, values, outside = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in steps(batches):
            size = len(batch)
            owner, codes, words = tokens_of(batch)
            symbols = symbols_of(words, named)[codes]
            key = sequences_of(symbols, owner, size)
            distinct, where = np.unique(key, return_inverse=True)
            gain = sum(gains(ids, values, distinct, depths) for depths in (range(1, 0, -1), range(DEPTH, 1, -1)))[where] / np.log(10)
            deep = outside[_cut(key >> BITS, 1)]
            place = pc.fill_null(pc.index_in(words, value_set=known), -1).to_numpy()
            common = place[codes] >= 0
            sums = [np.bincount(owner, minlength=size), np.bincount(owner[common], minlength=size), np.bincount(owner[common], logs[place[codes[common]]], size), np.bincount(owner, gain, size)]
            # Rare words leave as rows of their own, to meet their counts.
            rare, times = np.unique(owner[~common] * len(words) + codes[~common], return_counts=True)
            n = len(rare)
            none = np.zeros(n)
            yield part_rows(
                row=pa.array(np.concatenate([row + np.arange(size), row + rare // len(words)])),
                word=pa.concat_arrays([pa.array([f" {row + i}" for i in range(size)], pa.string()), words.take(pa.array(rare % len(words)))]),
                times=pa.array(np.concatenate([np.zeros(size, np.int64), times])),
                doc_id=pa.concat_arrays([batch.column("doc_id"), pa.nulls(n, pa.int64())]),
                **{name: pa.array(np.concatenate([s, none.astype(s.dtype)])) for name, s in zip(("n_tokens", "n_known", "base", "score"), sums, strict=True)})
            if deep.any():
                bucket, count, tokens = zip(*pack_tokens(key[deep], owner[deep], buckets), strict=True)
                yield part_rows(row=pa.array(np.full(len(bucket), row)), bucket=pa.array(bucket, pa.int64()), count=pa.array(count, pa.int64()), tokens=pa.array(tokens, pa.binary()))
            row += size

    parts = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "row long, times long, doc_id long, n_tokens long, n_known long, bucket long, count long, base double, score double, word string, tokens binary"), "tokens")
    count = F.coalesce("n", F.lit(0))
    joined = parts.where(F.col("word").isNotNull()).join(counts, "word", "left").select(
        "row", "doc_id", "n_tokens", "score", (F.col("n_known") + F.when(count > 0, F.col("times")).otherwise(0)).alias("n_known"),
        (F.col("base") + F.when(F.col("times") > 0, F.col("times") * (F.log10(count + 0.5) - F.lit(float(bottom)))).otherwise(0.0)).alias("base"))
    # Tokens after contexts that tasks don't hold meet the table's entries for them.
    tokens = parts.where(F.col("tokens").isNotNull()).select("bucket", "row", F.col("count").alias("key"), F.lit(0.0).alias("value"), "tokens")
    met = tokens.union(table.select("bucket", F.lit(-1), "id", "value", F.lit(None)))
    deep = met.repartition("bucket").sortWithinPartitions("bucket", "row", "key").mapInArrow(add_gains, "row long, score double")
    whole = joined.unionByName(deep, allowMissingColumns=True).groupBy("row").agg(F.max("doc_id").alias("doc_id"), *(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "score")))
    return whole.select("doc_id", "n_tokens", "n_known", F.lit(n_all).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), (F.col("base") + F.col("score")).alias("score"))
