"""Finding and masking personal data.

Patterns propose spans, checksums confirm those that carry one, and words nearby raise the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans are listed.
BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "iban", "national_id"]
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number starts where its digits start, and possessive repeats keep very long digit runs linear.
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
#: Characters of an account number by its country code.
IBAN_LENGTHS = {code[:2]: int(code[2:]) for code in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 "
    "HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 "
    "PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30").split()}
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
# Words near a span that make its kind more likely.
CONTEXT = {
    "email": ("mail", "contact", "@"), "ip": ("ip", "address", "host", "server"), "card": ("card", "visa", "credit", "payment"),
    "phone": ("phone", "tel", "call", "mobile"), "iban": ("iban", "account", "bank"), "national_id": ("ssn", "social security", "national id"),
}
# Score of a span by its pattern alone, and what a passed checksum and a word nearby add.
PATTERN_SCORE, CHECKSUM_SCORE, CONTEXT_SCORE, LEAST_SCORE, NEAR = 0.5, 0.4, 0.1, 0.55, 40
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international account number leaves 1 when divided by 97."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last, at = 0, text.find("@")
    while at >= 0:
        before = text[last:at]
        start = last + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at) if start < at else None
        last = domain.end() if domain else at + 1
        if domain:
            yield start, last
        at = text.find("@", last)


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers that their checksum confirms.

    Capital words and numbers after an account look like more groups of it, so every group's end may be
    the account's; the one that fits the country comes first, then the longest.
    """
    m = IBAN.search(text)
    while m:
        ends = [i for i, c in enumerate(m[0]) if c == " "] + [len(m[0])]
        accounts = {m[0][:end].replace(" ", ""): end for end in ends}
        usual = IBAN_LENGTHS.get(m[0][:2])
        found = next((end for a, end in sorted(accounts.items(), key=lambda x: (len(x[0]) != usual, -len(x[0]))) if 15 <= len(a) <= 34 and mod97(a)), 0)
        if found:
            yield m.start(), m.start() + found
        m = IBAN.search(text, m.start() + (found or 1))


def _proposed(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """(kind, start, end, whether a checksum confirmed it)."""
    for start, end in _emails(text):
        yield "email", start, end, False
    if not any(map(text.__contains__, "0123456789")):
        return
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in m.groups()):
            yield "ip", m.start(), m.end(), False
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
            yield "card", m.start(), m.end(), True
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            yield "phone", m.start(), m.end(), False
    for start, end in _accounts(text):
        yield "iban", start, end, True
    for m in NATIONAL_ID.finditer(text):
        yield "national_id", m.start(), m.end(), False


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) in code points, by kind and start.

    National ids carry no checksum and are kept only with a fitting word nearby.
    """
    out = []
    for kind, start, end, checked in _proposed(text or ""):
        near = (text[max(0, start - NEAR):start] + " " + text[end:end + NEAR]).lower()
        score = PATTERN_SCORE + CHECKSUM_SCORE * checked + CONTEXT_SCORE * any(w in near for w in CONTEXT[kind])
        if kind in BASE_KINDS or score >= LEAST_SCORE:
            out.append((kind, start, end, score))
    return out


def mask(text: str, spans: list[tuple[str, int, int, float]]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans become one mark."""
    out, last = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= last:
            out += [text[last:start], f"[{kind.upper()}]"]
        last = max(last, end)
    return "".join([*out, text[last:]])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and `spans`.  Null and empty texts have no spans; repeated rows stay."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in find_spans(t.as_py())] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, f"doc_id long, spans {SPANS}")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with all columns, personal data in `text` replaced by marks such as [EMAIL].

    A column `n_chars`, if there is one, follows the new text.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [t and mask(t, find_spans(t)) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, "text", pa.array(texts, batch.schema.field(at).type))

    masked = docs.mapInArrow(rewrite, docs.schema)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def span_list(spans: str, kinds: list[str] | None = None) -> F.Column:
    """kind:start:end of a spans column, comma-joined; only the given kinds, if any."""
    chosen = F.col(spans) if kinds is None else F.filter(spans, lambda s: s["kind"].isin(kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
