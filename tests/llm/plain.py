"""Plain versions of the operators, written from their definitions, to compare results with."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import xxhash

SPACES = r"[^\x20\x09-\x0D]+"
WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Made-up documents: ordinary ones, copies, and odd ones.
LINE = "the quick brown fox jumps over the lazy dog while seven grey wolves watch from a distant hill and wait for the night to fall"
ODD_TEXTS = [
    None, "", " ", "\n\t ", "one", "Two words", LINE, LINE, LINE.upper(), LINE + " again", "é ́ñ  ß 日本語 🙂", "a" * 5000, "1" * 5000 + " .", "don't 'tis  we'll\n\nx", "x y z \x1c \x85",
    "call +1 (017) 555-7713 or mail joe.bloggs@mail.example.com, ip 10.0.0.1 card 4111 1111 1111 1111 now", "@@ a@b a@b.c@d.e .@x.y 1.2.3.4.5 999.1.1.1 1.2.3 +1 2", "<|endoftext|> and x<|endoftext|>y",
]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def base_spans(text: str | None) -> list[str]:
    text, out = text or "", []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        out.append(("email", m))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append(("ip", m))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        double = [d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(digits[::-1])]
        if 13 <= len(digits) <= 19 and sum(double) % 10 == 0:
            out.append(("card", m))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append(("phone", m))
    return [f"{kind}:{m.start()}:{m.end()}" for kind, m in out]


def simhash(text: str | None, n: int = 4) -> int:
    words = re.findall(SPACES, lower(text))
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int], bits: int = 4) -> dict[int, int]:
    """The smallest id reachable from each id over pairs at most `bits` apart."""
    root = dict.fromkeys(prints)
    for start in sorted(prints):
        if root[start] is None:
            stack = [start]
            while stack:
                a = stack.pop()
                if root[a] is None:
                    root[a] = start
                    stack += [b for b in prints if root[b] is None and (prints[a] ^ prints[b]).bit_count() <= bits]
    return root


def leaks(text: str | None, items: list[tuple[int, str | None]], window: int = 10) -> tuple[int, int, int, str]:
    words, hit, found = re.findall(WORDS, lower(text)), set(), set()
    for item, passage in items:
        own = re.findall(WORDS, lower(passage))
        n = min(window, len(own))
        for i in range(len(own) - n + 1 if own else 0):
            for j in range(len(words) - n + 1):
                if words[j:j + n] == own[i:i + n]:
                    hit.update(range(j, j + n))
                    found.add(str(item))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


def fold(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % 5


def unigrams(texts: dict[int, str | None]) -> dict[int, tuple[int, int, int, float]]:
    tokens = {i: [*re.findall(SPACES, lower(t)), "\n"] for i, t in texts.items()}
    seen = Counter(w for i, ws in tokens.items() if fold(i) != 1 for w in ws)
    n, v = seen.total(), len(seen)
    return {i: (len(ws), sum(w in seen for w in ws), n, sum(math.log10((seen[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ws)) for i, ws in tokens.items()}


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


class SuffixTree:
    """A suffix tree over whole words, each its own symbol of `symbols`, held in dictionaries."""

    def __init__(self, texts: list[list[str]], depth: int, least: int, seen: int, divergence: float, symbols: int):
        self.depth, self.follow, words = depth, defaultdict(Counter), Counter()
        for text in texts:
            tokens = [""] * depth + text + [""]
            for i in range(depth, len(tokens)):
                words[tokens[i]] += 1
                for d in range(1, depth + 1):
                    self.follow[tuple(tokens[i - d:i])][tokens[i]] += 1
        self.bottom = sum(words.values()) + 0.5 * (len(words) + 1)
        self.words = {w: (n + 0.5) / self.bottom for w, n in words.items()}
        self.shares = {w: p + 0.5 / symbols / self.bottom for w, p in self.words.items()}
        self.seen, self.kept = seen, set()
        for context, after in self.follow.items():
            often = [w for w, n in after.items() if n >= seen]
            if sum(after.values()) >= least and often and context[:2] != ("", ""):
                p, q = ([self.chance(c, w) for w in often] for c in (context, context[1:]))
                rest, before = max(1 - sum(p), 1e-12), max(1 - sum(q), 1e-12)
                if sum(a * math.log(a / b) for a, b in zip(p, q, strict=True)) + rest * math.log(rest / before) >= divergence:
                    self.kept |= {context[i:] for i in range(len(context))}

    def chance(self, context: tuple[str, ...], word: str) -> float:
        """The word's probability after the context, kept or not."""
        if not context:
            return self.shares[word]
        after = self.follow[context]
        often = {w: n for w, n in after.items() if n >= self.seen}
        total, kinds = sum(after.values()), len(often) + 1
        return (often.get(word, 0) + (total - sum(often.values()) + kinds) * self.chance(context[1:], word)) / (total + kinds)

    def state(self, before: list[str]) -> tuple[str, ...]:
        """The longest context kept that ends the tokens before."""
        return next((c for d in range(self.depth, 0, -1) if (c := tuple(before[-d:])) in self.kept), ())

    def score(self, text: list[str]) -> float:
        tokens = [""] * self.depth + text + [""]
        return sum(math.log10(self.chance(self.state(tokens[:i]), tokens[i]) * self.words[tokens[i]] / self.shares[tokens[i]]) for i in range(self.depth, len(tokens)))
