"""Exact search for the vectors with the highest inner product.

Vectors stand in blocks of neighbouring rows.  For every query, a block's bound is the sum of the
best products that each component's extremes allow.  Blocks are scored in the order of their bounds,
and a query is done as soon as the next bound falls below its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.stored import stored

BLOCK = 1024  # vectors with common bounds
CELL = 1 << 16  # vectors that meet a group of queries in one task
ASKED = 1 << 12  # queries in such a group
EXACT = float(1 << 53)  # doubles hold all whole numbers up to here


def whole_vectors(table: DataFrame, scale: int) -> DataFrame:
    """(vec_id, vector): floor(scale * x) of each component; vectors with missing or non-finite ones are left out."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return table.where(F.col("embedding").isNotNull() & finite).select(F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))


def best_of_blocks(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query index, vector index, score) of each query's k best, ties to the smaller id; rows named in `own` are skipped."""
    if vectors.shape[1] * np.abs(queries).max(initial=0) * float(np.abs(vectors).max(initial=0)) < EXACT:
        queries, vectors = queries.astype(float), vectors.astype(float)
    starts = np.arange(0, len(vectors), BLOCK)
    highest, lowest = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    none = np.iinfo(np.int64).min
    scores, found = np.full((len(queries), k), none), np.full((len(queries), k), -1)
    open_, by_id = np.arange(len(queries)), np.argsort(np.argsort(ids, kind="stable"))
    for nth in range(len(starts)):
        blocks = order[open_, nth]
        left = (bounds[open_, blocks] >= scores[open_, -1]) | (found[open_, -1] < 0)
        open_, blocks = open_[left], blocks[left]
        if not len(open_):
            break
        for b in np.unique(blocks):
            asked = open_[blocks == b]
            part = slice(starts[b], starts[b] + BLOCK)
            new = (queries[asked] @ vectors[part].T).astype(np.int64)
            new[own[asked][:, None] == rows[part][None, :]] = none
            scored = np.concatenate([scores[asked], new], axis=1)
            places = np.concatenate([found[asked], np.broadcast_to(np.arange(len(vectors))[part], new.shape)], axis=1)
            places[scored == none] = -1
            ties = np.where(places < 0, len(ids), by_id[places])
            best = np.lexsort((ties, ~scored), axis=1)[:, :k]
            scores[asked], found[asked] = np.take_along_axis(scored, best, 1), np.take_along_axis(places, best, 1)
    which, nth = np.nonzero(found >= 0)
    return which, found[which, nth], scores[which, nth]


def top_products(table: DataFrame, is_query: str, k: int = 10, scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows with the highest inner product for every query row.

    `is_query` is an SQL condition on vec_id.  A query's own row is no candidate, but other rows with
    its vec_id are.  Only vectors of equal length are compared.  Repeated queries each get their
    ranks, and queries without candidates give no rows.
    """
    vectors = stored(whole_vectors(table, scale).withColumn("row", F.monotonically_increasing_id()), "vectors").withColumn("size", F.size("vector"))
    queries = vectors.where(is_query)
    counts = vectors.agg(F.count("*").alias("n"), F.count(F.when(F.expr(is_query), 1)).alias("q")).first()
    across, down = -(-counts.n // CELL) or 1, -(-counts.q // ASKED) or 1
    # Each group of queries meets each group of candidates once, in a task of bounded size.
    held = vectors.withColumn("column", F.pmod(F.xxhash64("row"), F.lit(across))).withColumn("line", F.explode(F.sequence(F.lit(0), F.lit(down - 1))))
    asked = queries.withColumn("line", F.pmod(F.xxhash64("row"), F.lit(down)).cast("int")).withColumn("column", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(across - 1).cast("long"))))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        size = (asked if len(asked) else held).column("size")[0].as_py()
        q, v = (t.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, size) if size else np.zeros((len(t), 0), np.int64) for t in (asked, held))
        ids, rows, own = held.column("vec_id").to_pandas().fillna(np.iinfo(np.int64).max).to_numpy(np.int64), held.column("row").to_numpy(), asked.column("row").to_numpy()
        which, place, score = best_of_blocks(q, own, v, rows, ids, k) if len(asked) and len(held) else (np.zeros(0, int),) * 3
        return pa.table({"query_id": asked.column("vec_id").take(pa.array(which)), "query_row": own[which], "vec_id": held.column("vec_id").take(pa.array(place)), "row": rows[place], "score": score.astype(np.int64)})

    cell = ["line", "column", "size"]
    best = asked.groupBy(*cell).cogroup(held.groupBy(*cell)).applyInArrow(search, "query_id long, query_row long, vec_id long, row long, score long")
    order = F.struct((-F.col("score")).alias("s"), F.col("vec_id").isNull().alias("n"), "vec_id", "row")
    ranked = best.groupBy("query_row").agg(F.first("query_id").alias("query_id"), F.slice(F.sort_array(F.collect_list(order)), 1, k).alias("best"))
    return ranked.select("query_id", F.posexplode("best").alias("rank", "hit")).select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.s")).alias("score"))
