"""A compressed table of token ids, written and read in parallel.

Documents lie in ascending doc_id order in shards of whole documents.  A shard counts its ids and
scales the counts to a frequency table which all its blocks share.  Each block is coded on its own
with an asymmetric numeral system: many coder states run side by side, one token each in turn, so
that every step is one vector operation.  Every few steps a block keeps its coder states and its
place in the words written; decoding can start at any such checkpoint, and a checksum covers the
ids up to the next one.  Shards are rows of a Parquet table, whose committer drops the output of
lost or repeated tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.llm.encoding import encoded

BITS = 20  # frequencies of a table sum to 1 << BITS
LOW = np.uint64(1 << 31)  # smallest coder state
LANES = 2048
CHECKPOINT = 128  # steps
BLOCK = 1 << 20  # ids
SHARD = 1 << 22  # ids, or one document if that is longer
POINTS = "array<struct<word:long,crc:long,states:binary>>"
SCHEMA = f"task int, shard int, n_tokens long, doc_ids array<long>, lengths array<long>, frequencies binary, blocks array<struct<n_tokens:long,words:binary,points:{POINTS}>>"
ARROW = pa.schema([
    ("task", pa.int32()), ("shard", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("frequencies", pa.binary()),
    ("blocks", pa.list_(pa.struct([("n_tokens", pa.int64()), ("words", pa.binary()), ("points", pa.list_(pa.struct([("word", pa.int64()), ("crc", pa.int64()), ("states", pa.binary())])))]))),
])


def scaled_frequencies(ids: np.ndarray) -> np.ndarray:
    """Counts of the ids scaled to sum to 1 << BITS; no id that occurs gets zero."""
    counts = np.bincount(ids).astype(np.int64)
    used = np.flatnonzero(counts)
    if len(used) > 1 << BITS:
        raise ValueError(f"more than {1 << BITS} distinct ids in a shard")
    room = (1 << BITS) - len(used)
    out = np.zeros(len(counts), np.int64)
    out[used] = 1 + counts[used] * room // max(1, len(ids))
    out[np.argmax(out)] += (1 << BITS) - out.sum()
    return out


def encode_block(ids: np.ndarray, frequencies: np.ndarray) -> dict:
    """The words and checkpoints of one block of ids."""
    f_all, c_all = frequencies.astype(np.uint64), (np.cumsum(frequencies) - frequencies).astype(np.uint64)
    states, written, points = np.full(LANES, LOW), [], []
    for step in reversed(range(-(-len(ids) // LANES))):
        own = ids[step * LANES:(step + 1) * LANES]
        f, x = f_all[own], states[:len(own)]
        full = x >> np.uint64(63 - BITS) >= f
        written.append((x[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
        x = np.where(full, x >> np.uint64(32), x)
        high, low = np.divmod(x, f)
        states[:len(own)] = (high << np.uint64(BITS)) + low + c_all[own]
        if step % CHECKPOINT == 0:
            covered = ids[step * LANES:(step + CHECKPOINT) * LANES]
            points.append({"word": sum(map(len, written)), "crc": zlib.crc32(covered.astype("<u4").tobytes()), "states": states.astype("<u8").tobytes()})
    words = np.concatenate([*written[::-1], np.zeros(0, "<u4")])
    for point in points:
        point["word"] = len(words) - point["word"]
    return {"n_tokens": len(ids), "words": words.tobytes(), "points": points[::-1]}


class ShardDecoder:
    """Decodes any checkpoint's part of the blocks that share a frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self.f, self.c = frequencies.astype(np.uint64), (np.cumsum(frequencies) - frequencies).astype(np.uint64)
        self.ids = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    def part(self, block: dict, k: int) -> np.ndarray:
        """The ids from checkpoint k to the next one; ValueError if they don't match their checksum."""
        point, words = block["points"][k], np.frombuffer(block["words"], "<u4")
        states, at = np.frombuffer(point["states"], "<u8").copy(), point["word"]
        out = np.zeros(min(CHECKPOINT * LANES, block["n_tokens"] - k * CHECKPOINT * LANES), np.uint32)
        for i in range(0, len(out), LANES):
            x = states[:min(LANES, len(out) - i)]
            slot = x & np.uint64((1 << BITS) - 1)
            own = self.ids[slot]
            x = self.f[own] * (x >> np.uint64(BITS)) + slot - self.c[own]
            low = np.flatnonzero(x < LOW)
            x[low] = x[low] << np.uint64(32) | words[at:at + len(low)]
            at += len(low)
            states[:len(x)] = x
            out[i:i + LANES] = own
        if zlib.crc32(out.astype("<u4").tobytes()) != point["crc"]:
            raise ValueError("a part of a token file does not match its checksum")
        return out

    def block(self, block: dict) -> np.ndarray:
        return np.concatenate([self.part(block, k) for k in range(len(block["points"]))])


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Write the ids of every document, each followed by `end_id`, to a new folder `path`.

    Null texts count as empty and repeated rows are all written.  Null doc_ids come first, and equal
    ones are ordered by their text.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, shard, names, parts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def close() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            frequencies = scaled_frequencies(ids)
            blocks = [encode_block(ids[i:i + BLOCK], frequencies) for i in range(0, len(ids), BLOCK)]
            row = {"task": task, "shard": shard, "n_tokens": len(ids), "doc_ids": names, "lengths": [len(p) for p in parts], "frequencies": zlib.compress(frequencies.astype("<u4").tobytes()), "blocks": blocks}
            return pa.RecordBatch.from_pylist([row], ARROW)

        for batch, ids, counts in encoded(batches, tokenizer):
            end = 0
            for doc_id, n in zip(batch.column("doc_id").to_pylist(), counts, strict=True):
                names.append(doc_id)
                parts.append(np.append(ids[end:end + n], np.uint32(end_id)))
                end, size = end + n, size + n + 1
                if size >= SHARD:
                    yield close()
                    shard, names, parts, size = shard + 1, [], [], 0
        if parts:
            yield close()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(write, SCHEMA).write.option("compression", "uncompressed").parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """(task, shard, place, doc_id, before, ids): each document's ids as little-endian unsigned 32-bit
    integers, its place in its shard, and the number of ids before it in the shard."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
            decoder = ShardDecoder(np.frombuffer(zlib.decompress(row["frequencies"]), "<u4").astype(np.int64))
            data = b"".join(decoder.block(b).astype("<u4").tobytes() for b in row["blocks"])
            ends = np.cumsum(row["lengths"])
            n, starts = len(ends), ends - row["lengths"]
            columns = [pa.array([row["task"]] * n, pa.int32()), pa.array([row["shard"]] * n, pa.int32()), pa.array(range(n), pa.int32()), pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()), pa.array([data[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["task", "shard", "place", "doc_id", "before", "ids"])

    return spark.read.schema(SCHEMA).parquet(path).mapInArrow(read, "task int, shard int, place int, doc_id long, before long, ids binary")


def token_offsets(spark: SparkSession, path: str) -> DataFrame:
    """(task, shard, base): the number of ids in the file before each shard."""
    sizes = spark.read.schema(SCHEMA).parquet(path).select("task", "shard", "n_tokens")
    tasks = sizes.groupBy("task").agg(F.sum("n_tokens").alias("n"))  # one row for each writing task
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("task").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.join(tasks, "task").select("task", "shard", (F.col("base") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).alias("base"))
