"""Short codes for vectors: each part of a vector is replaced by the nearest entry of that part's codebook.

Vectors lie in chunks.  In a chunk, every part position has its own copy of the values, sorted along a
Hilbert curve and cut into small blocks that know their box (least and greatest values) and their sums.
In each round, the distances between the entries and a block's box rule most entries out for the whole
block.  A block with one entry left adds its stored sums; the others compare their vectors with the
few entries left.  All figures are whole numbers, so the result is that of comparing everything.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.stored import stored

CHUNK = 1 << 14  # vectors sorted together
BLOCK = 16  # vectors with a common box
BITS = 4  # steps of the curve's grid along each component, as a power of two
EXACT = 1 << 53  # doubles hold all whole numbers up to here
LAST = (1 << 63) - 1
PARTS = "array<struct<place:binary,flat:binary,low:binary,high:binary,sums:binary>>"
CHUNK_TYPE = pa.list_(pa.struct([(name, pa.binary()) for name in ("place", "flat", "low", "high", "sums")]))


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places of grid points (rows of whole numbers below 2 ** bits) on the Hilbert curve, as sortable bytes."""
    x = points.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in x:
            turned = axis >> bit & 1 == 1
            swapped = np.where(turned, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(turned, below, swapped)
            axis ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    flips = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    x ^= flips
    levels = np.stack([x >> bit & 1 for bit in range(bits - 1, -1, -1)])  # level, axis, point
    packed = np.packbits(levels.reshape(-1, x.shape[1]).T.astype(np.uint8), axis=1)
    return np.ascontiguousarray(packed).view(f"S{packed.shape[1]}").ravel()


def sorted_blocks(values: np.ndarray) -> dict[str, bytes]:
    """One part of a chunk's vectors along the curve, and each block's box and sums."""
    least, most = values.min(axis=0), values.max(axis=0)
    grid = (values - least) * (1 << BITS) // (most - least + 1)
    place = np.argsort(hilbert_keys(grid, BITS), kind="stable") if values.shape[1] else np.arange(len(values))
    flat, starts = values[place], np.arange(0, len(values), BLOCK)
    low, high, sums = (f.reduceat(flat, starts, axis=0) for f in (np.minimum, np.maximum, np.add))
    return {name: a.astype(np.int64).tobytes() for name, a in (("place", place), ("flat", flat), ("low", low), ("high", high), ("sums", sums))}


def possible_entries(low: np.ndarray, high: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Whether each entry (column) can be the nearest of any vector in each box (row), ties included.

    The entry whose farthest distance to the box is the least stands against all others: an entry that
    is farther away than it wherever in the box a vector may lie is out.
    """
    far, lead = np.zeros((2, len(low), len(book)), np.int64)
    for a, b, entry in zip(low.T[:, :, None], high.T[:, :, None], book.T[:, None, :], strict=True):
        far += np.maximum(entry - a, b - entry) ** 2
    best = book[far.argmin(axis=1)]
    for a, b, entry, own in zip(low.T[:, :, None], high.T[:, :, None], book.T[:, None, :], best.T[:, :, None], strict=True):
        lead += (entry - own) * (2 * np.where(entry > own, b, a) - entry - own)
    return lead >= 0


def nearest_entries(flat: np.ndarray, low: np.ndarray, high: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index of each vector's nearest entry, ties to the lower one; whether each block has only one possible entry)."""
    possible = possible_entries(low, high, book)
    found, one = np.repeat(possible.argmax(axis=1), BLOCK)[:len(flat)], possible.sum(axis=1) == 1
    largest = max(np.abs(flat).max(initial=0), np.abs(book).max(initial=0))
    kind = float if 4 * flat.shape[1] * int(largest) ** 2 < EXACT else np.int64
    values, entries = flat.astype(kind), book.astype(kind)
    lengths = (entries ** 2).sum(axis=1)
    many = 2 * possible.sum(axis=1) > len(book)  # such blocks gain nothing from a list of their own
    rows = np.flatnonzero(np.repeat(many & ~one, BLOCK)[:len(flat)])
    found[rows] = np.argmin(lengths - 2 * (values[rows] @ entries.T), axis=1)
    for b in np.flatnonzero(~one & ~many):
        left, own = np.flatnonzero(possible[b]), slice(b * BLOCK, (b + 1) * BLOCK)
        found[own] = left[np.argmin(lengths[left] - 2 * (values[own] @ entries[left].T), axis=1)]
    return found, one


def _whole(part: dict[str, bytes], width: int) -> tuple[np.ndarray, ...]:
    place, *rest = (np.frombuffer(part[name], np.int64) for name in ("place", "flat", "low", "high", "sums"))
    rows = len(place), *[-(-len(place) // BLOCK)] * 3
    return place, *(a.reshape(n, width) for a, n in zip(rest, rows, strict=True))


def entry_sums(part: dict[str, bytes], book: np.ndarray) -> np.ndarray:
    """For each entry, the number and the sums of the vectors nearest to it."""
    _, flat, low, high, sums = _whole(part, book.shape[1])
    found, one = nearest_entries(flat, low, high, book)
    out = np.zeros((len(book), 1 + book.shape[1]), np.int64)
    sizes = np.diff(np.append(np.arange(0, len(flat), BLOCK), len(flat)))
    np.add.at(out, found[::BLOCK][one], np.column_stack([sizes, sums])[one])
    rest = ~np.repeat(one, BLOCK)[:len(flat)]
    np.add.at(out, found[rest], np.column_stack([np.ones(rest.sum(), np.int64), flat[rest]]))
    return out


def whole_vectors(table: DataFrame, scale: int, label: str) -> DataFrame:
    """(vec_id, label, vector): floor(scale * x) of each component; vectors with missing or non-finite ones are left out."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return table.where(F.col("embedding").isNotNull() & finite).select(F.col("vec_id").cast("long").alias("vec_id"), F.col(label).alias("label"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))


def _matrix(vectors: pa.Array, width: int, bound: int) -> np.ndarray:
    """The vectors as rows of `width` whole numbers, none beyond `bound`, filled up with zeros."""
    lengths, values = np.asarray(vectors.value_lengths()), np.asarray(vectors.flatten())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = np.clip(values, -bound, bound)
    return out


def chunked(vectors: DataFrame, parts: int, width: int, bound: int) -> DataFrame:
    """Chunks of vectors in sorted blocks, one row each, written to the shared folder."""
    label = vectors.schema["label"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= CHUNK:
                yield from chunks(held)
                held = []
        yield from chunks(held)

    def chunks(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held).combine_chunks() if held else []
        for start in range(0, len(rows), CHUNK):
            own = rows.slice(start, CHUNK).combine_chunks()
            values = _matrix(own["vector"].combine_chunks(), width, bound)
            blocks = [sorted_blocks(part) for part in np.split(values, parts, axis=1)]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own[name].combine_chunks()) for name in ("vec_id", "label")]
            yield pa.RecordBatch.from_arrays([*lists, pa.array([blocks], CHUNK_TYPE)], names=["vec_ids", "labels", "parts"])

    return stored(vectors.mapInArrow(build, f"vec_ids array<long>, labels array<{label}>, parts {PARTS}"), "vector-blocks")


def learn_codebooks(chunks: DataFrame, books: np.ndarray, rounds: int) -> np.ndarray:
    """The codebooks (part, entry, component) after some rounds of moving each entry to the mean of its vectors.

    Tasks send one row for each figure of an entry, never vectors.
    """
    for _ in range(rounds):
        def add(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            total = np.zeros((*books.shape[:2], 1 + books.shape[2]), np.int64)
            for batch in batches:
                for chunk in batch.column("parts"):
                    total += np.stack([entry_sums(part, book) for part, book in zip(chunk.as_py(), books, strict=True)])
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], names=["at", "total"])

        sums = np.zeros((*books.shape[:2], 1 + books.shape[2]), np.int64)
        rows = chunks.select("parts").mapInArrow(add, "at long, total long").groupBy("at").agg(F.sum("total").alias("total")).toArrow()
        sums.ravel()[rows["at"].to_numpy()] = rows["total"].to_numpy()
        count = sums[:, :, :1]
        books = np.where(count > 0, sums[:, :, 1:] // np.maximum(count, 1), books)
    return books


def compress_vectors(table: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024, label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) of every vector, and the codebooks (part, entry, component).

    `code` has one byte for each part, the index of its entry, and `error` is the squared distance to the
    entries.  The codebooks start as the vectors with the smallest ids; equal ids go by their values, and
    missing ids come last.  Repeated rows each get a code.  Shorter vectors count as if zeros followed, up to the
    longest length or the next that `parts` divides.  Components so large that a squared distance would not fit a
    long are cut to the largest that do.  Without any vector there are no rows, and the codebooks are empty.
    """
    vectors, key = whole_vectors(table, scale, label), F.coalesce("vec_id", F.lit(LAST))
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-longest // parts) * parts
    bound = int((2 ** 62 / max(1, width)) ** 0.5) // 2
    last = vectors.select(key.alias("key")).orderBy("key").limit(entries).agg(F.max("key")).first()[0]
    first = vectors.where(key <= F.lit(last)).orderBy(key, "vector").limit(entries).select("vector").toArrow()
    start = _matrix(first["vector"].combine_chunks(), width, bound)
    chunks = chunked(vectors, parts, width, bound)
    books = np.stack(np.split(start, parts, axis=1))
    books = learn_codebooks(chunks, books, rounds) if len(start) else books

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, chunk in enumerate(batch.column("parts")):
                own = [batch.column(name).slice(i, 1).flatten() for name in ("vec_ids", "labels")]
                codes, error = np.zeros((len(own[0]), parts), np.uint8), np.zeros(len(own[0]), np.int64)
                for n, (part, book) in enumerate(zip(chunk.as_py(), books, strict=True)):
                    place, flat, low, high, _ = _whole(part, book.shape[1])
                    found, _ = nearest_entries(flat, low, high, book)
                    codes[place, n] = found
                    error[place] += ((flat - book[found]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([*own, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], names=["vec_id", "label", "code", "error"])

    kind = vectors.schema["label"].dataType.simpleString()
    return chunks.mapInArrow(assign, f"vec_id long, label {kind}, code binary, error long"), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers with commas between."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Adds `label_error`, the sum of `error` over the rows with the same label; rows without one belong together."""
    codes = stored(codes, "vector-codes")
    sums = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(sums, F.col("label").eqNullSafe(F.col("of"))).drop("of")
