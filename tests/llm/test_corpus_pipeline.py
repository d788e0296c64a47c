"""The pipeline's stages and the operators that learn, over the sample tables and small ones made up here."""

from __future__ import annotations

import os

import corpus_pipeline
import numpy as np
import plain
import pytest
from pyspark.sql import functions as F

from feedmart.llm import components, jobs, simhash, toxicity


def test_toxicity_of_held_out_documents(spark, sf001):
    scored = jobs.document_toxicity(spark, sf001).where("held_out").join(jobs.table(spark, sf001, "labels"), "doc_id")
    right = scored.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0]
    assert right >= 0.9
    assert scored.where("toxic = 1").agg(F.avg("predicted")).first()[0] >= 0.6


def test_toxic_documents_are_found_in_every_language(spark, sf001):
    folder = f"{os.path.dirname(sf001)}/sf0.1"
    scored = jobs.document_toxicity(spark, folder).where("held_out").join(jobs.table(spark, folder, "labels"), "doc_id").join(jobs.table(spark, folder, "documents").select("doc_id", "lang"), "doc_id")
    shares = {(r.lang, r.toxic): r.share for r in scored.groupBy("lang", "toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert len(shares) == 8
    assert all(share >= 0.8 if toxic else share <= 0.02 for (_, toxic), share in shares.items()), shares


def test_suffix_tree_beats_word_frequencies_on_held_out_documents(spark, sf001):
    r = jobs.document_likelihoods(spark, sf001).where("held_out").agg(F.sum("score").alias("tree"), F.sum("base_score").alias("words")).first()
    assert r.tree > r.words


def test_page_texts_leave_out_the_rest(spark, sf001):
    r = jobs.page_texts(spark, sf001).join(jobs.table(spark, sf001, "pages"), "page_id")
    assert r.where("text = '' or text like '%<%' or text like '%©%'").count() == 0


def test_one_row_of_each_group_stays(spark):
    texts = [(3, plain.LINE), (2, plain.LINE.upper()), (2, plain.LINE.upper()), (None, plain.LINE), (None, "other words"), (5, None), (6, ""), (None, "other words")]
    docs = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in texts], "doc_id long, text string, fingerprint string, _copy string, _nth string")
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted([(2, plain.LINE.upper(), "x", "y", "z"), (None, "other words", "x", "y", "z"), (5, None, "x", "y", "z")], key=str)


def test_grouping_documents_sends_no_table_to_the_driver(spark, monkeypatch):
    plans, stored = [], components.stored

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, name)

    monkeypatch.setattr(components, "stored", noted)
    docs = spark.createDataFrame([(i, plain.LINE + " more" * (i % 3)) for i in range(9)], "doc_id long, text string")
    for found in (simhash.near_duplicates(docs), simhash.keep_first(docs)):
        noted(found, "found")
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = jobs.table(spark, sf001, "documents")
    first = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf001)
        assert after.columns == first.columns
        assert 0.7 * docs.count() < after.count() <= docs.count()
        docs = after
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == docs.count()
    assert packed.where("ids is null or length(ids) != 4 * length").count() == 0


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_empty_tables(spark, sf001, name):
    docs = jobs.table(spark, sf001, "documents").limit(0)
    assert dict(corpus_pipeline.STAGES)[name](spark, docs, sf001).count() == 0


@pytest.mark.parametrize("n", [10, 40, 400])
def test_half_of_the_labels_may_be_toxic(spark, n):
    rng = np.random.default_rng(n)
    words = [f"{a}{b}" for a in ("river", "stone", "cloud", "paper", "light") for b in ("s", "ed", "ing", "er", "ly", "ful", "")]
    # made-up insults in every second text
    texts = [" ".join([*rng.choice(words, 60), *(["zorkhead", "you", "blarg"] if i % 2 else [])]) for i in range(n + 40)]
    docs = spark.createDataFrame([*enumerate(texts), (-1, None), (-2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(n)], "doc_id long, toxic int")
    kept = {r.doc_id for r in toxicity.keep_civil(docs, toxicity.learn_examples(docs, labels)).collect()}
    assert kept >= {-1, -2, *range(0, n + 40, 2)}
    assert n < 40 or kept.isdisjoint(range(1, n + 40, 2))
