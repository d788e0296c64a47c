"""Every corpus job over small tables that the tests build, against plain versions of the operators."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import plain
import pytest
from tokenizers import Tokenizer

from feedmart.llm import jobs

DOCS = "doc_id long, text string, lang string, source string, n_chars long, words string, spans string, row string"


def made_up_texts() -> dict[int, str | None]:
    rng = np.random.default_rng(5)
    common = ["the", "of", "and", "river", "stone", "light", "seven", "paper", "cloud", "engine", "Winter", "garden."]
    texts = dict(enumerate(plain.ODD_TEXTS))
    for i in range(100, 260):
        texts[i] = " ".join(rng.choice(common, rng.integers(3, 400)))
    for i in range(260, 300):  # near copies
        words = texts[i - 160].split()
        texts[i] = " ".join([*words[:-1], "changed"])
    texts[300] = " ".join(rng.choice(common, 30_000))
    return texts


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path, texts = str(tmp_path_factory.mktemp("corpus")), made_up_texts()
    texts[120] += " " + plain.LINE
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    write("documents", [(i, t, "en", "made up", None, "clash", "clash", "clash") for i, t in texts.items()], DOCS)
    write("benchmark", [(7, plain.LINE), (11, "two words"), (12, None), (13, "..."), (None, "one")], "item_id long, text string")
    write("labels", [(i, 1, int(i % 4 == 0)) for i in range(100, 200)], "doc_id long, quality int, toxic int")
    rng = np.random.default_rng(6)
    vectors = [(i, rng.normal(size=8).tolist(), 1) for i in range(3000)] + [(3000, None, 1), (3100, [1.0, None] * 4, 1), (3200, [float("nan")] * 8, 1), (100, [0.5] * 8, 1), (3300, [1.0, 2.0], 1), (3301, [1.0, 2.0], 1), (3302, [1.0, 2.0], 1)]
    write("embeddings", vectors, "vec_id long, embedding array<float>, label int")
    return path, texts


def rows(df):
    return {r.doc_id: r for r in df.collect()}


def test_vectors_with_highest_products(spark, folder):
    got = jobs.nearest_vectors(spark, folder[0]).collect()
    valid = [(r.vec_id, r.embedding) for r in jobs.table(spark, folder[0], "embeddings").collect() if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all()]
    whole = [(i, np.floor(1024 * np.array(v)).astype(int)) for i, v in valid]
    want = []
    for place, (i, q) in enumerate(whole):
        if i % 100 == 0:
            best = sorted((-int(q @ v), j) for other, (j, v) in enumerate(whole) if other != place and len(v) == len(q))[:10]
            want += [(i, n + 1, j, -s) for n, (s, j) in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_personal_data(spark, folder):
    got = rows(jobs.document_personal_data(spark, folder[0]))
    for i, text in folder[1].items():
        spans = plain.base_spans(text)
        assert got[i].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), text
        assert [got[i].n_email, got[i].n_ip, got[i].n_card, got[i].n_phone] == [sum(s.startswith(k) for s in spans) for k in ("email", "ip", "card", "phone")]


@pytest.fixture(scope="module")
def byte_ids(folder):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return {i: whole.encode(t or "", add_special_tokens=False).ids for i, t in folder[1].items()}


def test_token_file_round_trip(spark, folder, byte_ids):
    got, start = rows(jobs.encoded_documents(spark, folder[0])), 0
    for i in sorted(byte_ids):
        ids = [*byte_ids[i], 2]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), plain.crc(ids))
        start += len(ids)


def test_token_counts(spark, folder, byte_ids):
    got = rows(jobs.document_token_counts(spark, folder[0]))
    for i, ids in byte_ids.items():
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (len(ids), len((folder[1][i] or "").encode()), len(ids) > 1024)


def test_near_duplicates(spark, folder):
    got = rows(jobs.document_groups(spark, folder[0]))
    prints = {i: plain.simhash(t) for i, t in folder[1].items()}
    roots = plain.groups(prints)
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{prints[i]:016x}", roots[i]) for i in prints}


def test_packing_places_every_token_once(spark, folder):
    got = jobs.packed_documents(spark, folder[0]).collect()
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = []
    for i, text in folder[1].items():
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        want += [(i, n, s, len(ids[s:s + 4096]), plain.crc(ids[s:s + 4096])) for n, s in enumerate(range(0, len(ids), 4096))]
    assert sorted(tuple(r)[:5] for r in got) == sorted(want)
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096
    assert len(ends) == -(-sum(ends.values()) // 4096)


def test_benchmark_leaks(spark, folder):
    got = rows(jobs.document_leaks(spark, folder[0]))
    items = [tuple(r) for r in jobs.table(spark, folder[0], "benchmark").collect() if r.item_id is not None]
    for i, text in folder[1].items():
        if i not in (4, 300):  # 4 holds only the passage of the item without an id
            assert (got[i].n_words, got[i].n_hit, got[i].n_items, got[i].items_sha256) == plain.leaks(text, items), text
    assert got[4].contaminated and got[4].n_items == 0


def test_likelihoods(spark, folder):
    got = rows(jobs.document_likelihoods(spark, folder[0]))
    for i, (n, known, total, base) in plain.unigrams(folder[1]).items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (plain.fold(i) == 1, n, known, total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_empty_tables_give_no_rows(spark, folder, tmp_path):
    for name in ("documents", "benchmark", "labels", "embeddings"):
        jobs.table(spark, folder[0], name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    for job in (jobs.nearest_vectors, jobs.document_personal_data, jobs.encoded_documents, jobs.document_groups, jobs.document_token_counts, jobs.page_texts, jobs.packed_documents, jobs.document_toxicity, jobs.document_leaks, jobs.document_likelihoods):
        assert job(spark, str(tmp_path)).count() == 0, job
