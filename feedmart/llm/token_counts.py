"""Token counts of whole texts by a tokenizer's own library.

A huge document is encoded in overlapping chunks.  In each overlap both encodings are compared: the
chunks are joined at a token edge that both have and that no context can move, a single space
between two letters.  Without such an edge the overlap is doubled and encoded again.
"""

from __future__ import annotations

import bisect
import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.encoding import encoder

HUGE = 1 << 16  # code points from which a text is encoded in chunks of this size
OVERLAP = 256


@functools.lru_cache(maxsize=2)
def piece_model(path: str):
    """The sentencepiece model of this Python process for a model file."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


def token_starts(path: str) -> Callable[[str], list[int]]:
    """A function that gives the code point at which each token of a text starts."""
    if path.endswith(".json"):
        return lambda text: [a for a, _ in encoder(path).tokenizer.encode(text, add_special_tokens=False).offsets]

    def starts(text: str) -> list[int]:  # the library counts bytes
        begins = np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        points = np.append(np.cumsum(begins) - 1, len(text))
        return points[[p.begin for p in piece_model(path).encode(text, return_type="proto").pieces]].tolist()

    return starts


def huge_count(text: str, starts_of: Callable[[str], list[int]], space: int, size: int = HUGE, overlap: int = OVERLAP) -> int:
    """The number of tokens of a text, encoded in chunks of `size` code points and an overlap.

    `space` is 0 if a chunk's first word needs its leading space, 1 if the library adds one itself.
    """
    total, begin, wider = 0, 0, overlap
    while True:
        end = begin + size + wider
        starts = [begin + s for s in starts_of(text[begin:end])]
        if end >= len(text):
            return total + len(starts)
        at = common_edge(text, begin + size, end, starts, starts_of, space)
        if at is None:
            wider *= 2
            continue
        total += bisect.bisect_left(starts, at)
        begin, wider = at + space, overlap


def common_edge(text: str, low: int, high: int, starts: list[int], starts_of: Callable[[str], list[int]], space: int) -> int | None:
    """The first single space between letters from `low` to `high` after which both encodings agree."""
    last = text.rfind(" ", low, high)  # the word after it may be cut
    for at in range(low, last):
        if text[at] == " " and text[at - 1].isalpha() and text[at + 1].isalpha():
            ahead = [at + space + s for s in starts_of(text[at + space:high])]
            if [s for s in starts if at + 1 < s < last] == [s for s in ahead if at + 1 < s < last]:
                return at
    return None


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row; the tokenizer is a .json or a sentencepiece .model file.

    Nothing is truncated and no begin or end tokens are added.  Null texts count as empty.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            huge = pc.greater_equal(pc.utf8_length(texts), HUGE)
            short = pc.if_else(huge, "", texts)
            if tokenizer.endswith(".json"):
                counts = encoder(tokenizer).encode(short)[1].tolist()
            else:
                counts = [len(x) for x in piece_model(tokenizer).encode(short.to_pylist(), num_threads=1)]
            for i in pc.indices_nonzero(huge).to_pylist():
                counts[i] = huge_count(texts[i].as_py(), token_starts(tokenizer), int(not tokenizer.endswith(".json")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pc.binary_length(texts).cast("int64"), pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
