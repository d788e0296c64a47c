"""Exact token ids for many texts at once, through the `tokenizers` library.

Byte-pair tokenizers that first cut a text into words never merge across such a cut.  A text is
therefore cut where its words are certain to end, every distinct piece goes through the library
once, and the ids of a text are those of its pieces in order.  The result equals encoding each
text whole; it only saves encoding the same word again.  Texts or tokenizers for which the cuts
are not certain are encoded whole.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CUT = "\x01"
# Runs of white space may form one token, and a cut character in the text would be ambiguous.
UNCERTAIN = r"[\s\v\x{1c}-\x{1f}\x{85}\p{Z}][\s\v\x{1c}-\x{1f}\x{85}\p{Z}]|\x{01}"
WORD_END = r"([\p{L}\p{N}])([^\s\p{L}\p{N}\p{M}\x{01}])"
MAX_PIECES = 1_000_000
MAX_IDS = 8_000_000  # of all remembered pieces
STEP_BYTES = 2 << 20


class BatchEncoder:
    """Token ids of whole texts; remembers at most MAX_PIECES distinct pieces.

    Pieces are remembered in one Arrow array and found by their hashes, which are kept in order.  This takes
    a fraction of a dictionary's memory.  A piece found by its hash is compared, so equal hashes do no harm.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        self.special = "|".join(pc_quote(t["content"]) for t in spec.get("added_tokens", []))
        # A mark that a normaliser parts from its letter belongs to the punctuation after it.
        self.uncertain = f"{UNCERTAIN}|[{growing_letters()}]" if spec.get("normalizer") else UNCERTAIN
        # True for ids that open (byte-level) or close (word-end suffix) a word.
        self.edge = np.zeros(max([*vocab.values(), *(t["id"] for t in spec.get("added_tokens", []))]) + 1, bool)
        suffix = spec["model"].get("end_of_word_suffix")
        for token, i in vocab.items():
            self.edge[i] = token.endswith(suffix) if suffix else token.startswith("Ġ")
        self.closes = bool(suffix)
        self.cuts = cuts_are_certain(spec)
        self._forget()

    def _forget(self) -> None:
        self.pieces = pa.array([""], pa.large_string())  # the empty piece has no ids
        self.hashes, self.places = np.array([hash("")]), np.zeros(1, np.int32)
        self.starts = np.zeros(1 << 16, np.int64)
        self.lengths = np.zeros(1 << 16, np.int64)
        self.ids = np.zeros(1 << 18, np.uint32)
        self.used = 0

    def whole(self, texts: list[str]) -> list[np.ndarray]:
        """Each text through the library as it is."""
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts one after another, number of ids of each text); null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        # Arrow's string functions can misread slices, so each step gets an array of its own.
        parts = [self._step(pa.concat_arrays([texts.slice(a, n)])) for a, n in byte_steps(texts, STEP_BYTES)]
        if not parts:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _step(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        alone = pc.match_substring_regex(texts, f"{self.uncertain}|{self.special}" if self.special else self.uncertain) if self.cuts else pa.array([True] * len(texts))
        alone = np.asarray(alone.to_numpy(zero_copy_only=False), bool)
        marked = pc.if_else(pa.array(alone), "", texts)
        marked = pc.replace_substring_regex(marked, WORD_END, rf"\1{CUT}\2")
        marked = pc.replace_substring(pc.replace_substring(marked, "\n", f"{CUT}\n{CUT}"), " ", f"{CUT} ")
        split = pc.split_pattern(marked, CUT)
        bounds = split.offsets.to_numpy()
        coded = split.flatten().dictionary_encode()
        places = self._places(coded.dictionary)[coded.indices.to_numpy()]
        lengths = self.lengths[places]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[places] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]
        total = np.concatenate([[0], ends])[bounds - bounds[0]]
        counts = np.diff(total)
        if not alone.any():
            return ids, counts
        where = np.flatnonzero(alone)
        own = dict(zip(where, self.whole(texts.take(pa.array(where)).to_pylist()), strict=True))
        parts = [own.get(i, ids[total[i]:total[i + 1]]) for i in range(len(texts))]
        return np.concatenate(parts), np.array([len(p) for p in parts], np.int64)

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """Where the ids of each piece stand; encodes those not seen before."""
        if len(self.pieces) + len(pieces) > MAX_PIECES or self.used > MAX_IDS:
            self._forget()
        texts = pieces.to_numpy(zero_copy_only=False).tolist()  # faster than to_pylist
        hashes = np.fromiter(map(hash, texts), np.int64, len(texts))
        places = self.places[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)]
        new = np.flatnonzero(pc.not_equal(self.pieces.take(pa.array(places)), pieces).to_numpy(zero_copy_only=False))
        single = np.fromiter((texts[i][:1] == " " and texts[i][1:].isalpha() for i in new), bool, len(new))
        words, rest = new[single], new[~single]
        places[words] = self._learn(pieces, hashes, words, *self._joined([texts[i] for i in words]))
        ids = self.whole([texts[i] for i in rest])
        places[rest] = self._learn(pieces, hashes, rest, np.concatenate([*ids, np.zeros(0, np.uint32)]), np.array([len(x) for x in ids], np.int64))
        return places

    def _joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and lengths of words with a leading space, encoded as one text and cut at the word edges."""
        if not words:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        ids = np.array(self.tokenizer.encode_batch_fast(["".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        edges = np.flatnonzero(self.edge[ids])
        if len(edges) != len(words):  # a letter that the tokenizer cuts into several words
            each = self.whole(words)
            return np.concatenate(each), np.array([len(x) for x in each], np.int64)
        return ids, np.diff(edges, prepend=-1) if self.closes else np.diff(edges, append=len(ids))

    def _learn(self, pieces: pa.Array, hashes: np.ndarray, new: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Remember the ids of the pieces at `new`; returns their places."""
        n = len(self.pieces)
        places = np.arange(n, n + len(new), dtype=np.int32)
        self.starts, self.lengths = (grown(a, n + len(new)) for a in (self.starts, self.lengths))
        self.ids = grown(self.ids, self.used + len(ids))
        self.ids[self.used:self.used + len(ids)] = ids
        self.starts[places] = self.used + np.cumsum(lengths) - lengths
        self.lengths[places] = lengths
        self.used += len(ids)
        self.pieces = pa.concat_arrays([self.pieces, pieces.take(pa.array(new))])
        order = np.argsort(hashes[new])
        at = np.searchsorted(self.hashes, hashes[new][order])
        self.hashes, self.places = np.insert(self.hashes, at, hashes[new][order]), np.insert(self.places, at, places[order])
        return places


def encoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with the ids of their column `text` and each text's number of ids.

    The slices bound the memory for ids, as a batch may hold many long texts.
    """
    for batch in batches:
        for start, n in byte_steps(batch.column("text"), STEP_BYTES):
            part = batch.slice(start, n)
            yield part, *encoder(path).encode(part.column("text"))
        pa.default_memory_pool().release_unused()


def byte_steps(texts: pa.Array, size: int) -> list[tuple[int, int]]:
    """(start, length) of slices of about `size` bytes; a longer text is alone in its slice."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // size
    edges = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False) if b > a]


def grown(array: np.ndarray, size: int) -> np.ndarray:
    """The array, doubled until it holds `size` values."""
    if size <= len(array):
        return array
    out = np.zeros(max(size, 2 * len(array)), array.dtype)
    out[:len(array)] = array
    return out


def pc_quote(text: str) -> str:
    """The text as a literal of Arrow's regular expressions."""
    return "".join(c if c.isalnum() else rf"\x{{{ord(c):x}}}" for c in text)


def growing_letters() -> str:
    """All letters that become several characters when composed or lower-cased."""
    letters = (chr(c) for c in range(128, 0x30000) if chr(c).isalpha())
    return "".join(c for c in letters if len(unicodedata.normalize("NFC", c).lower()) > 1)


def cuts_are_certain(spec: dict) -> bool:
    """Whether the tokenizer cuts words between a letter or digit and punctuation, and before a single space."""
    pre = spec.get("pre_tokenizer") or {}
    steps = pre.get("pretokenizers", [pre])
    by_bytes = steps[0].get("type") == "ByteLevel" and steps[0].get("use_regex") and not steps[0].get("add_prefix_space")
    by_words = steps[0].get("type") == "Split" and "[^\\s\\p{L}\\p{N}]+" in steps[0]["pattern"].get("Regex", "") and steps[0].get("invert")
    return bool(spec["model"]["type"] == "BPE" and (by_words or by_bytes and not spec.get("normalizer")))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> BatchEncoder:
    """The encoder of this Python process for a tokenizer file."""
    return BatchEncoder(path)
