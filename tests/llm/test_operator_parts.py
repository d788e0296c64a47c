"""Parts of the corpus operators that need no tables."""

from __future__ import annotations

import os
import re

import numpy as np
import plain
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from feedmart.llm import encoding, language_model, main_text, packing, personal_data, token_counts, token_file


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batches_encode_like_whole_texts(name, monkeypatch):
    monkeypatch.setattr(encoding, "STEP_BYTES", 100)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = plain.ODD_TEXTS * 2 + ["İSTANBUL BELEDİYESİ, 2024", "क़, ख़! שׁ. ΐ?", "İx Éa ǅ क़ख Σας ΣΑΣ", "12,345.67 $$$ab### _a_b", "१२ ½x² 'll", "a  b"]
    ids, counts = encoding.BatchEncoder(path).encode(pa.array(texts, pa.string()).slice(1))
    whole = [Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids for t in texts[1:]]
    assert counts.tolist() == [len(w) for w in whole]
    assert ids.tolist() == [i for w in whole for i in w]


def test_pieces_with_equal_hashes_keep_their_ids(monkeypatch):
    monkeypatch.setattr(encoding, "hash", len, raising=False)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, texts = encoding.BatchEncoder(path), ["one two six", "six ten two one", "ten 123, 456"]
    for _ in range(2):
        ids = encoder.encode(pa.array(texts))[0].tolist()
        assert ids == [i for t in texts for i in Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids]


def test_ids_come_in_slices_of_bounded_size(monkeypatch):
    monkeypatch.setattr(encoding, "STEP_BYTES", 100)
    texts = ["some words here"] * 50 + [None, "long " * 50]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts})
    parts = list(encoding.encoded(iter([batch]), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    assert [i for part, _, _ in parts for i in part.column("doc_id").to_pylist()] == list(range(len(texts)))
    assert all(len(part) <= 8 and len(part) == len(counts) and len(ids) == sum(counts) for part, ids, counts in parts)


def test_words_of_slices():
    texts = pa.array(plain.ODD_TEXTS, pa.string())
    for start in range(0, len(texts), 3):
        owner, codes, words = language_model.split_words(texts.slice(start, 3))
        got = [[words[int(c)].as_py() for c in codes[owner == i]] for i in range(min(3, len(texts) - start))]
        assert got == [re.findall(plain.SPACES, plain.lower(t)) for t in plain.ODD_TEXTS[start:start + 3]]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_huge_texts_count_like_whole_ones(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    starts, space = token_counts.token_starts(path), int(name.endswith("model"))
    for text in (plain.LINE * 9, "unbroken" * 90, ("no-letters 12 " * 40 + "some words here ") * 3, "日本語 " * 200):
        assert token_counts.huge_count(text, starts, space, size=100, overlap=12) == len(starts(text))


@pytest.mark.parametrize("ids", [[3], [5] * 3000, list(range(5000)), [0, 1] * 150_000])
def test_blocks_decode_from_every_checkpoint(ids):
    ids = np.array(ids, np.uint32)
    frequencies = token_file.scaled_frequencies(ids)
    block = token_file.encode_block(ids, frequencies)
    decoder, size = token_file.ShardDecoder(frequencies), token_file.CHECKPOINT * token_file.LANES
    for k in reversed(range(len(block["points"]))):
        assert (decoder.part(block, k) == ids[k * size:(k + 1) * size]).all()
    block["points"][0]["crc"] ^= 1  # deliberately corrupted
    with pytest.raises(ValueError, match="checksum"):
        decoder.block(block)


def test_exact_fills():
    assert packing.plan_sequences({10: 1, 5: 1, 3: 1, 2: 1}, 10) == [([10], 1), ([5, 3, 2], 1)]
    assert packing.plan_sequences({6: 100, 4: 100}, 10) == [([6, 4], 100)]
    assert sum(n for _, n in packing.plan_sequences({7: 3, 2: 4, 1: 1}, 10)) == 4
    assert packing.plan_sequences({}, 10) == []


def test_more_personal_data():
    text = "iban DE89 3704 0044 0532 0130 00, not DE89 3704 0044 0532 0130 01; ssn 123-45-6789 "  # made up for the test
    assert [text[a:b] for _, a, b, _ in personal_data.find_spans(text)] == ["DE89 3704 0044 0532 0130 00", "123-45-6789"]
    assert personal_data.mask("mail a.b@c.org!", personal_data.find_spans("mail a.b@c.org!")) == "mail [EMAIL]!"


@pytest.mark.parametrize("account", ["ES9121000418450200051332", "AT61 1904 3002 3457 3201", "PL61109010140000071219812874", "DE89 3704 0044 0532 0130 00"])
@pytest.mark.parametrize("after", [" BIC CAIXESBB", " 2024", " EUR 100", " GB29 NWBK 6016 1331 9268 19", ", thanks"])
def test_accounts_end_before_capital_words_and_numbers(account, after):
    text = f"IBAN {account}{after}"  # published example numbers
    found = [text[a:b] for kind, a, b, _ in personal_data.find_spans(text) if kind == "iban"]
    assert found == [account, *([after[1:]] if after.startswith(" GB") else [])]


PAGE = """<html><head><title>t</title><script>var a = "<p>no</p>";</script></head><body><header><h1>Site</h1><p>Welcome to a site of many words</p></header>
<div class="cookie-notice"><p>We use cookies for a great many things you know</p></div><nav><a href="/">Home</a></nav>
<div class="content"><h2>Title</h2><p>A first paragraph with enough words to be the text of an article.</p><div class="ad">Buy this great thing now</div>
<p>Second &amp; last
 one</p><form><p>Sign up to our weekly letter</p></form><p>End.</p></div><section id="comments"><p>What a wonderful post, I have read it twice.</p></section><footer>x</footer></body></html>"""


def test_main_text_of_a_made_up_page():
    weights = {tag: p - 0.5 for tag, p in main_text.GUESS.items()} | {"": main_text.OTHER - 0.5}
    assert main_text.main_text(PAGE, weights) == "Title\nA first paragraph with enough words to be the text of an article.\nSecond & last one\nEnd."
    assert [main_text.main_text(p, weights) for p in (None, "", "<p>", "plain a < b", "<p>cut off <b")] == ["", "", "", "plain a < b", "cut off <b"]


TEXT = "<h2>Title</h2><p>A first paragraph with enough words to be the text of an article.</p><p>And a second one that ends it.</p>"


@pytest.mark.parametrize("page", [
    f'<div class="content has-sidebar">{TEXT}<div class="sidebar"><p>Other things to read</p></div></div><footer>x</footer>',
    f'<form action="/"><div>{TEXT}</div></form>',
    f'<div class="no-sidebar"><article>{TEXT}</article><div id="comments"><p>{"What a wonderful post. " * 30}</p></div></div>',
    f'<div class="social"><p>Follow us</p></div><article>{TEXT}</article>',
])
def test_wrappers_of_the_article_stay(page):
    weights = {tag: p - 0.5 for tag, p in main_text.GUESS.items()} | {"": main_text.OTHER - 0.5}
    assert main_text.main_text(f"<html><body>{page}</body></html>", weights) == "Title\nA first paragraph with enough words to be the text of an article.\nAnd a second one that ends it."


def test_sections_named_by_their_titles_stay():
    weights = {tag: p - 0.5 for tag, p in main_text.GUESS.items()} | {"": main_text.OTHER - 0.5}
    page = f'<article>{TEXT}<h2 id="how-to-share-files">How to share files</h2><p>Put them in a folder.</p><section id="related-work"><h2>Related work</h2><p>Others did this before.</p></section></article>'
    assert main_text.main_text(page, weights).split("\n")[3:] == ["How to share files", "Put them in a folder.", "Related work", "Others did this before."]


@pytest.mark.parametrize(("part", "text"), [
    ('<p>Open <span class="menu">File</span> and choose Save.</p>', "Open File and choose Save."),
    ('<p>Call <code class="search">find</code> first.</p>', "Call find first."),
    ('<section class="search-algorithms"><p>They find things.</p></section>', "They find things."),
    ('<p class="related-work">Others did this before.</p>', "Others did this before."),
    ("<p>Here <math><mi>x</mi></math> is a <label>name</label>.</p>", "Here x is a name."),
    ('<div class="ad-box"><p>Buy this great thing now</p></div><p class="ad">Buy</p><div class="share-buttons">Tell others</div>', ""),
])
@pytest.mark.parametrize("around", ["article", "div"])
def test_words_in_classes_cut_no_text(part, text, around):
    weights = {tag: p - 0.5 for tag, p in main_text.GUESS.items()} | {"": main_text.OTHER - 0.5}
    got = main_text.main_text(f"<html><body><{around}>{TEXT}{part}<p>The end of it.</p></{around}></body></html>", weights)
    assert got.split("\n")[3:-1] == ([text] if text else [])
