"""Exact top-k search by inner product, pruned block by block.

Vectors are quantized to integers and read as weighted terms: each dimension is one term
for its positive and one for its negative values. The index keeps ranges of vectors with
the same strongest term together and cuts them into blocks. A block holds its vectors
(the forward index) and the greatest weight of every term in it. The sum of those maxima,
weighted by a query, bounds the query's score with any vector of the block. A query visits
blocks by descending bound and stops at the first one below its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.tables import read_table, staged
from courtside.llm.vectors import as_matrix, usable, widened

BLOCK_VECTORS = 256
#: Blocks and queries that meet in one task.
RANGE_BLOCKS = 32
QUERY_CHUNK = 1024
#: Quantization steps per unit.
STEPS = 256
#: Scores beyond these count as them.
MOST = 2**63 - 1


def quantized(vectors: pa.Array) -> np.ndarray:
    """floor(STEPS * x) of every component, as whole doubles."""
    with np.errstate(over="ignore"):
        return np.nan_to_num(np.floor(STEPS * as_matrix(vectors)))


def packed(weights: np.ndarray) -> bytes:
    """Whole doubles as 32-bit integers if all of them fit, else as they are."""
    return weights.astype(np.int32 if np.abs(weights).max(initial=0) < 2**31 else np.float64).tobytes()


def unpacked(data: bytes, rows: int, width: int) -> np.ndarray:
    """What ``packed`` made of a matrix of this shape."""
    return np.frombuffer(data, np.int32 if len(data) == 4 * rows * width else np.float64).reshape(rows, width)


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole doubles, as doubles where those hold them all, else as integers."""
    reach = np.abs(queries).max(axis=1, initial=0) * np.abs(vectors).max(initial=0) * vectors.shape[1]
    if (reach < 2**52).all():
        return queries @ vectors.T
    scores = np.empty((len(queries), len(vectors)), np.int64)
    small = reach < 2**62
    if small.any():
        # Where a query is all zeros, the vectors may hold more than an integer does.
        scores[small] = queries[small].astype(np.int64) @ np.clip(vectors, -(2.0**62), 2.0**62).astype(np.int64).T
    if not small.all():
        whole = np.frompyfunc(int, 1, 1)
        scores[~small] = np.clip(whole(queries[~small]) @ whole(vectors).T, -MOST, MOST).astype(np.int64)
    return scores


def build_index(vectors: DataFrame) -> DataFrame:
    """Blocks of ``vectors`` (vec_id, embedding), written to the shared folder."""
    terms = F.concat("embedding", F.transform("embedding", lambda x: -x))
    ordered = (
        vectors.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
        .select("vec_id", "embedding", F.array_position(terms, F.array_max(terms)).alias("strongest"))
        .repartitionByRange("strongest", "vec_id")
        .sortWithinPartitions("strongest", "vec_id")
        .select("vec_id", "embedding")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_VECTORS):
                part = batch.slice(at, BLOCK_VECTORS)
                weights = quantized(part.column(1))
                maxima = np.hstack([weights.max(axis=0), -weights.min(axis=0)])
                ids = part.column(0).to_numpy().astype(np.int64)
                cells = [ids.tobytes(), packed(weights), maxima.tobytes()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([len(ids)]), *(pa.array([c]) for c in cells)], ["n", "ids", "weights", "maxima"]
                )

    return staged(ordered.mapInArrow(cut, "n long, ids binary, weights binary, maxima binary"), "vector-index")


def _best(row: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k greatest scores of every row, ties to smaller ids, sorted by row."""
    order = np.lexsort((ids, -scores, row))
    row, ids, scores = row[order], ids[order], scores[order]
    first = np.searchsorted(row, row)
    top = np.arange(len(row)) - first < k
    return row[top], ids[top], scores[top]


def search_blocks(queries: np.ndarray, own: np.ndarray, blocks: list[tuple], k: int) -> tuple[np.ndarray, ...]:
    """The k best (query row, vector id, score) of each query in ``blocks`` (ids, weights, maxima).

    ``own`` has an id per query that isn't a candidate for it.
    """
    width = max(queries.shape[1], *(w.shape[1] for _, w, _ in blocks))
    queries = widened(queries, width)
    positive, negative = np.maximum(queries, 0), np.maximum(-queries, 0)
    maxima = np.array([np.hstack([widened(half[None], width)[0] for half in np.split(m, 2)]) for _, _, m in blocks])
    with np.errstate(over="ignore", invalid="ignore"):
        bounds = np.hstack([positive, negative]) @ maxima.T
        reach = np.abs(queries).max(axis=1) * np.abs(maxima).max() * width
        bounds += np.where(reach < 2**52, 0, reach * 1e-12)[:, None]  # what rounding may take away
        bounds = np.clip(np.nan_to_num(bounds, nan=np.inf), -(2.0**63), 2.0**63)
    order = np.argsort(-bounds, axis=1)
    kth = np.full(len(queries), -np.inf)
    found = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64))
    for turn in range(len(blocks)):
        at = order[:, turn]
        going = bounds[np.arange(len(queries)), at] >= kth
        if not going.any():
            break
        new = [found]
        for b in np.unique(at[going]):
            rows = np.flatnonzero(going & (at == b))
            ids, weights, _ = blocks[b]
            scores = inner_products(queries[rows], widened(weights, width).astype(float))
            other = ids != own[rows, None]
            seen = np.where(other, scores, -np.inf) if len(ids) > k else scores
            least = np.partition(seen, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(rows), -np.inf)
            r, c = np.nonzero(other & (scores >= np.maximum(kth[rows], least)[:, None]))
            new.append((rows[r], ids[c], scores[r, c].astype(np.int64)))
        found = _best(*map(np.concatenate, zip(*new)), k)
        full = np.flatnonzero(np.bincount(found[0], minlength=len(queries)) == k)
        kth[full] = found[2][np.searchsorted(found[0], full, "right") - 1]
    return found


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the greatest integer inner product for every query.

    Both tables have vec_id and embedding. Returns query_id, rank (from 1), vec_id and
    score; ties go to the smaller vec_id, and a query with fewer candidates gets all. A
    vector isn't a candidate for the query of its own vec_id. Null and empty vectors and
    those with null or non-finite components take no part. Dimensions that the shorter of
    two vectors lacks count as 0. Scores are exact; those that a long can't hold count as the
    greatest or least one. Each row of a repeated vec_id is a candidate, and the queries of
    one vec_id share their ranks.
    """
    index = build_index(vectors)
    asked = staged(
        queries.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(F.col("vec_id").alias("query_id"), "embedding"),
        "queries",
    )
    ranges = max(1, -(-index.count() // RANGE_BLOCKS))
    chunks = max(1, -(-asked.count() // QUERY_CHUNK))

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # Every chunk of queries meets every range of blocks in one task.
    left = asked.withColumn("chunk", F.pmod(F.xxhash64("query_id"), F.lit(chunks)).cast("int")).withColumn("range", numbers(ranges))
    right = index.withColumn("range", F.pmod(F.xxhash64("ids"), F.lit(ranges)).cast("int")).withColumn("chunk", numbers(chunks))

    def search(some: pa.Table, blocks: pa.Table) -> pa.Table:
        if not len(some) or not len(blocks):
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        read = [
            (np.frombuffer(r["ids"], np.int64), unpacked(r["weights"], r["n"], len(r["maxima"]) // 16), np.frombuffer(r["maxima"]))
            for r in blocks.select(["n", "ids", "weights", "maxima"]).to_pylist()
        ]
        query_ids = some.column("query_id").to_numpy()
        row, ids, scores = search_blocks(quantized(some.column("embedding").combine_chunks()), query_ids, read, k)
        return pa.table({"query_id": query_ids[row], "vec_id": ids, "score": scores})

    partial = (
        left.groupBy("range", "chunk").cogroup(right.groupBy("range", "chunk")).applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return partial.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)


def top_k_query(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read_table(spark, root, "embeddings")
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors)
