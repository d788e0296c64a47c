"""Likelihoods equal those of a plain suffix tree, and their probabilities sum to one."""

from __future__ import annotations

import random

import plain
import pytest
from pyspark.sql import functions as F

from feedmart.llm import language_model


@pytest.fixture(scope="module")
def texts() -> list[list[str]]:
    """Made-up texts in which the next word depends on up to three words before it."""
    draw, out = random.Random(5), []
    for _ in range(400):
        text = []
        for _ in range(draw.randrange(25)):
            known = sum(map(len, text[-3:])) if draw.random() < 0.7 else draw.randrange(9)
            text.append("abcdefghi"[known % 9] * (1 + (known + draw.randrange(2)) % 4))
        out.append(text)
    return out


@pytest.mark.parametrize("held", [0, 150, 1 << 20])  # none, some and all of the longer contexts
def test_scores_equal_a_plain_tree(spark, texts, held):
    tree = plain.SuffixTree(texts[:300], language_model.DEPTH, 20, 2, language_model.DIVERGENCE, 1 << language_model.BITS)
    assert {len(c) for c in tree.kept} == {1, 2, 3}
    known = [i for i, text in enumerate(texts) if set(text) <= set(tree.words)]
    assert max(known) > 300
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string").repartition(3, "doc_id")
    got = {r.doc_id: r.score for r in language_model.score_documents(docs, F.col("doc_id") < 300, least=20, seen=2, held=held).collect()}
    assert len(got) == len(texts)
    assert [got[i] for i in known] == pytest.approx([tree.score(texts[i]) for i in known])


def test_probabilities_after_every_context_sum_to_one(texts):
    tree = plain.SuffixTree(texts, language_model.DEPTH, 20, 2, language_model.DIVERGENCE, 1 << language_model.BITS)
    unused = 1 - sum(tree.shares.values())  # of symbols that no text holds
    tree.shares["unused"] = unused
    for context in [(), *tree.kept]:
        assert sum(tree.chance(context, w) for w in tree.shares) == pytest.approx(1)


def test_more_texts_give_more_contexts(spark, texts):
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    words = [language_model.END, *sorted({w for text in texts for w in text})]
    shares = language_model.np.full(1 << language_model.BITS, 1 / (1 << language_model.BITS))
    few, many = (language_model.learn_tree(docs.where(F.col("doc_id") < n), language_model.pa.array(words), shares, 20, 2)[3].select("context").distinct().count() for n in (40, 400))
    assert many > 2 * few


def test_long_sequences_are_counted_after_frequent_contexts_only(spark):
    docs = spark.createDataFrame([("a b c d",)] * 5 + [("e f g h",)], "text string")
    named = language_model.pa.array([language_model.END, *"abcdefgh"])
    pairs = language_model.count_sequences(docs, named, range(1, 2))
    marks = language_model.marks_of(pairs.where("n >= 5"))
    assert [r.n for r in language_model.count_sequences(docs, named, range(2, 3), marks).collect()] == [5] * 4


def test_tokens_come_back_from_little_room():
    np = language_model.np
    draw = np.random.default_rng(3)
    keys, owner = draw.zipf(1.3, 50_000) % (1 << 44), draw.integers(0, 900, 50_000)
    found, size = [], 0
    for _, count, data in language_model.pack_tokens(keys, owner, 7):
        found += zip(*(a.tolist() for a in language_model.unpacked(data, count)), strict=True)
        size += len(data)
    assert sorted(found) == sorted(zip(keys.tolist(), owner.tolist(), strict=True))
    assert size < 6 * len(keys)
