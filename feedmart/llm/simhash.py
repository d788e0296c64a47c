"""Near-duplicate documents by SimHash fingerprints a few bits apart.

The 64 bits lie in a ring of segments.  If two fingerprints differ in at most `max_bits` bits, then
some segment starts a chain in which the first k segments together differ in no more than k times
the average budget, for every k.  Fingerprints are therefore matched on an equal segment followed by
one that is equal or one bit off, and longer chains are checked before the whole distance.

Joins sort both sides: the driver never holds a table of fingerprints or documents to broadcast it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.llm.components import connected_components
from feedmart.llm.stored import stored
from feedmart.llm.words import spaced_words

SEED = 42
WIDTHS = [13, 13, 13, 13, 12]
STARTS = [sum(WIDTHS[:i]) for i in range(len(WIDTHS))]


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The bits set in over half of the shingles' hashes, as a signed 64-bit integer."""
    words = spaced_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts, ends = [0, *ends[:-1].tolist()], (ends - 1).tolist()
    n, ones, digest = max(1, len(words) - shingle_words + 1), np.zeros(64, np.int64), xxhash.xxh64_intdigest
    ends = ends[min(len(words), shingle_words) - 1:]
    for i in range(0, n, 1 << 16):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[i:min(n, i + (1 << 16))], ends[i:i + (1 << 16)], strict=False)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, copy, fingerprint) of every row; `copy` is equal for rows with equal doc_id and text.

    Texts without words, null ones too, have fingerprint zero.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("copy"), pa.array(prints, pa.int64())], names=["doc_id", "copy", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), _copy().alias("copy"), F.col("text").cast("string"))
    return rows.mapInArrow(each, "doc_id long, copy long, fingerprint long")


def _copy() -> Column:
    return F.xxhash64(F.col("doc_id").cast("string"), F.lit("/"), F.col("text").cast("string"))


def _segment(value: Column, i: int) -> Column:
    i %= len(WIDTHS)
    return F.shiftrightunsigned(value, STARTS[i]).bitwiseAND((1 << WIDTHS[i]) - 1)


def _key(i: int, first: Column, second: Column) -> Column:
    return F.lit(i << 26).cast("long") + first * (1 << 13) + second


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints in column `fingerprint` that differ in at most `max_bits` bits."""
    if not 0 <= max_bits < len(WIDTHS):
        raise ValueError(f"max_bits must be below {len(WIDTHS)}, else no segment needs to be equal")
    m, p = len(WIDTHS), F.col("fingerprint")
    keys = [_key(i, _segment(p, i), _segment(p, i + 1)) for i in range(m)]
    changes = [0, *(1 << k for k in range(max(WIDTHS)))] if 2 * max_bits >= m else [0]
    # The changed bits are the key's lowest, where the second segment stands.
    near = [keys[i].bitwiseXOR(F.lit(c).cast("long")) for i in range(m) for c in changes if c < 1 << WIDTHS[(i + 1) % m]]
    held = prints.select(F.col("fingerprint").alias("a"), F.explode(F.array(*keys)).alias("key"))
    asked = prints.select(F.col("fingerprint").alias("b"), F.explode(F.array(*near)).alias("key"))
    differ = F.col("a").bitwiseXOR(F.col("b"))
    start = F.shiftright("key", 26)
    chains = F.lit(False)
    for i in range(m):
        bits, kept = F.lit(0), start == i
        for k in range(1, m + 1):
            bits = bits + F.bit_count(_segment(differ, i + k - 1))
            kept = kept & (bits <= k * max_bits // m)
        chains = chains | kept
    return held.join(asked.hint("merge"), "key").where((F.col("a") < F.col("b")) & chains).select("a", "b").distinct()


def fingerprint_groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, root) of every distinct fingerprint; linked ones have the same root."""
    distinct = prints.select("fingerprint").distinct()
    linked = connected_components(close_pairs(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    return distinct.join(linked.hint("merge"), "fingerprint", "left").select("fingerprint", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row; component_id is the smallest doc_id of its group.

    Groups join all documents linked by chains of fingerprints at most `max_bits` bits apart.  Equal
    fingerprints are brought together first, so copies never meet each other in the search.  Rows
    whose doc_id is null belong to groups too, but name none: a group without any doc_id has null.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    groups = fingerprint_groups(prints, max_bits)
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).join(groups.hint("merge"), "fingerprint")
    named = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(groups.join(named.hint("merge"), "root").hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without near copies, with all their columns: one row stays of every group.

    That is a row with the group's smallest doc_id; null ids come last.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "copy")).alias("first"))
    firsts = firsts.join(fingerprint_groups(prints, max_bits).hint("merge"), "fingerprint").groupBy("root").agg(F.min("first").alias("first"))
    copy, nth = (name + "_" * max(map(len, docs.columns)) for name in ("_copy", "_nth"))  # longer than any column's name
    kept = docs.withColumn(copy, _copy()).join(firsts.select(F.col("first.copy").alias(copy)).hint("merge"), copy)
    place = F.row_number().over(Window.partitionBy(copy).orderBy(copy))
    return kept.withColumn(nth, place).where(F.col(nth) == 1).select(*[F.col(f"`{c}`") for c in docs.columns])
