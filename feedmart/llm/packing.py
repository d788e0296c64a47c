"""Packing documents into training sequences of a fixed number of tokens.

The plan is made on the number of pieces of each length, never on the pieces themselves: it looks
for one, two or three lengths that fill a gap exactly, repeats each such combination as often as
the counts allow, and puts the best fitting length into gaps that nothing fills exactly.  There are
at most `capacity` lengths, so the plan stays small for any corpus.  Spark then gives every piece
its rank among the pieces of its length, and the rank gives its sequence.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.llm.encoding import encoded
from feedmart.llm.stored import stored

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, task int, place long"


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, with_ids: bool) -> DataFrame:
    """Pieces of at most `capacity` tokens; `place` counts earlier pieces of that length in the same task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch, ids, counts in encoded(batches, tokenizer):
            out, end = [], 0
            for doc_id, n in zip(batch.column("doc_id").to_pylist(), counts, strict=True):
                own = np.append(ids[end:end + n], np.uint32(end_id)).astype("<u4")
                end += n
                for i, start in enumerate(range(0, len(own), capacity)):
                    part = own[start:start + capacity].tobytes()
                    length = len(part) // 4
                    out.append((doc_id, i, start, length, zlib.crc32(part), part if with_ids else None, task, seen[length]))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), TYPES, strict=True)], names=NAMES)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
NAMES = ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "task", "place"]


def exact_fill(left: np.ndarray, gap: int) -> list[int]:
    """One, two or three lengths still available whose sum is `gap`; the longest first.  Empty if none."""
    if left[gap]:
        return [gap]
    if pair := _pair(left, gap):
        return pair
    for a in np.flatnonzero(left[:gap])[::-1]:
        if 3 * a < gap:
            break
        left[a] -= 1
        pair = _pair(left, gap - a)
        left[a] += 1
        if pair:
            return [int(a), *pair]
    return []


def _pair(left: np.ndarray, total: int) -> list[int]:
    half = (total + 1) // 2
    found = np.flatnonzero((left[half:total] > 0) & (left[total - half:0:-1] > 0))
    for a in found[::-1]:
        a = int(a) + half
        if 2 * a != total or left[a] > 1:
            return [a, total - a]
    return []


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """(lengths of the pieces in a sequence, number of such sequences), using every piece once."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan, top = [], capacity
    while top:
        if not left[top]:
            top -= 1
            continue
        chosen, gap = [top], capacity - top
        left[top] -= 1
        while gap and left[1:gap + 1].any():
            more = exact_fill(left, gap) or [int(np.flatnonzero(left[:gap + 1])[-1])]
            for length in more:
                left[length] -= 1
            chosen += more
            gap -= sum(more)
        again = min(int(left[length]) // n for length, n in Counter(chosen).items())
        for length in chosen:
            left[length] -= again
        plan.append((chosen, 1 + again))
    return plan


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096, with_ids: bool = False) -> DataFrame:
    """Every document's pieces with the sequence and the offset where each one stands.

    A document is its token ids and `end_id`; only documents longer than `capacity` are cut.  A null
    text counts as empty and still takes one token.  Repeated rows are packed separately, a null
    doc_id stays null, and an empty table gives no rows.  With `with_ids` the column `ids` holds each
    piece's ids as little-endian unsigned 32-bit integers.
    """
    pieces = stored(cut_documents(docs, tokenizer, end_id, capacity, with_ids), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most `capacity` rows
    slots, sequence, used = [], 0, Counter()
    for lengths, times in plan_sequences(counts, capacity):
        offset = 0
        for length in lengths:
            slots.append((length << 44 | used[length], sequence - used[length], offset))
            used[length] += times
            offset += length
        sequence += times
    keys, shifts, offsets = np.array(sorted(slots), np.int64).reshape(-1, 3).T

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy(zero_copy_only=False)
            at = np.searchsorted(keys, batch.column("length").to_numpy(zero_copy_only=False) << 44 | rank, side="right") - 1
            kept = [batch.column(name) for name in NAMES[:6]]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(rank + shifts[at]), pa.array(offsets[at])], names=[*NAMES[:6], "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    ranked = pieces.join(bases, ["length", "task"]).select(*NAMES[:6], (F.col("base") + F.col("place")).alias("rank"))
    placed = ranked.mapInArrow(place, PIECES.split(", task")[0] + ", sequence_id long, offset long")
    return placed if with_ids else placed.drop("ids")
