"""Exact top-k inner-product search with a uniform threshold, in three phases.

A vector's dimensions are cut into segments, and each segment ranks all vectors by
its share of the inner product. The first phase gathers the top of every ranking; the
k-th best complete score among these is a safe cutoff. A vector that can still enter the
result has at least one segment score of cutoff / segments, so the second phase collects
only such entries, and the third adds up their remaining segments exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strideline.llm.storage import saved

SEGMENTS = 2
# Queries are broadcast in blocks of this many; every block meets all vectors.
QUERY_BLOCK = 4_096
# Vectors scored at once against a block of queries.
ROWS = 512


def whole_numbers(vector: str, scale: int = 256) -> Column:
    """Each component as floor(scale * x); NULL if the vector or a component is missing or not finite."""
    value = F.transform(vector, lambda x: x.cast("double") * scale)
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(usable, F.transform(value, lambda x: F.floor(x).cast("long")))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows; missing components at the end are 0."""
    lengths = np.diff(vectors.offsets.to_numpy())
    found = np.zeros((len(vectors), max(width, lengths.max(initial=0))), np.int64)
    found[np.arange(found.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return found


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point where all sums are small enough for it."""
    width = min(queries.shape[1], rows.shape[1])
    queries, rows = queries[:, :width], rows[:, :width]
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(1, width)
    if largest < 2**53:
        return (queries.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64)
    return queries @ rows.T


def _scores(queries: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    cuts = np.linspace(0, queries.shape[1], SEGMENTS + 1).astype(int)
    cuts[-1] = max(queries.shape[1], rows.shape[1])
    return [_products(queries[:, a:b], rows[:, a:b]) for a, b in zip(cuts, cuts[1:])]


class _Best:
    """The k best entries of each query so far; ties go to the smaller vec_id."""

    def __init__(self, query_ids: np.ndarray, k: int) -> None:
        self.k, self.query_ids = k, query_ids
        self.query = self.vec = self.score = np.zeros(0, np.int64)

    def add(self, query: np.ndarray, vec: np.ndarray, score: np.ndarray) -> None:
        query, vec, score = (np.concatenate(x) for x in ((self.query, query), (self.vec, vec), (self.score, score)))
        order = np.lexsort((vec, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        order, query = order[place < self.k], query[place < self.k]
        self.query, self.vec, self.score = query, vec[order], score[order]

    def batch(self) -> pa.RecordBatch:
        columns = [self.query_ids[self.query], self.vec, self.score]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["query_id", "vec_id", "score"])


def _parts(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for first in range(0, len(batch), ROWS):
            part = batch.slice(first, ROWS)
            yield part.column("vec_id").to_numpy(), _matrix(part.column("vector"), width)


def _block_search(vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The k best of ``vectors`` for one block of queries."""
    spark = vectors.sparkSession
    block = spark.sparkContext.broadcast((query_ids, queries))
    schema = "query_id long, vec_id long, score long"

    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = block.value
        best = _Best(ids, k)
        for vec, rows in _parts(batches, queries.shape[1]):
            segments = _scores(queries, rows)
            total = reduce(np.add, segments)
            own = ids[:, None] == vec
            listed = np.zeros_like(own)
            for scores in segments:
                top = np.argpartition(-scores, min(k, len(vec) - 1), axis=1)[:, : k + 1]
                np.put_along_axis(listed, top, True, axis=1)
            query, at = np.nonzero(listed & ~own)
            best.add(query, vec[at], total[query, at])
        yield best.batch()

    def top_k(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    reached = top_k(vectors.mapInArrow(tops, schema)).where(F.col("rank") == k).select("query_id", "score").toArrow()
    # A query with fewer than k candidates so far has no cutoff.
    cutoff = np.full(len(query_ids), np.iinfo(np.int64).min)
    cutoff[np.searchsorted(query_ids, reached["query_id"].to_numpy())] = reached["score"].to_numpy()
    cutoffs = spark.sparkContext.broadcast(cutoff)

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (ids, queries), cutoff = block.value, cutoffs.value
        least = np.floor_divide(cutoff, SEGMENTS)[:, None]
        best = _Best(ids, k)
        for vec, rows in _parts(batches, queries.shape[1]):
            segments = _scores(queries, rows)
            enough = reduce(np.logical_or, (scores >= least for scores in segments)) & (ids[:, None] != vec)
            query, at = np.nonzero(enough)
            total = sum(scores[query, at] for scores in segments)
            reaches = total >= cutoff[query]
            best.add(query[reaches], vec[at[reaches]], total[reaches])
        yield best.batch()

    return top_k(vectors.mapInArrow(resolve, schema)).select("query_id", "rank", "vec_id", "score")


def top_k_search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the largest integer inner product for each query.

    Both tables have ``vec_id`` (long) and ``embedding`` (array of numbers), whose
    components count as floor(256 * x). A query never finds the vector of its own vec_id.
    Returns query_id, rank (from 1), vec_id and score, ties in order of vec_id; fewer
    than k rows if there are fewer candidates. Vectors that are NULL or hold a NULL or
    non-finite component, and rows without a vec_id, take no part. A shorter vector
    counts as filled up with zeros. Scores must fit into 64 bits. Query ids are expected to be unique; of repeated ones
    one row is used.
    """

    def usable(df: DataFrame) -> DataFrame:
        numbers = df.select(F.col("vec_id").cast("long").alias("vec_id"), whole_numbers("embedding").alias("vector"))
        return numbers.dropna()

    vectors = usable(vectors)
    asked = saved(usable(queries).dropDuplicates(["vec_id"]))
    bounds = asked.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    # Blocks of queries by hash: each is of a known size, whatever the number of queries.
    blocks = bounds["n"] // QUERY_BLOCK + 1
    found = []
    for i in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i).orderBy("vec_id").toArrow().combine_chunks()
        if part.num_rows:
            vector = part["vector"].combine_chunks()
            vector = vector.chunk(0) if isinstance(vector, pa.ChunkedArray) else vector
            found.append(_block_search(vectors, part["vec_id"].to_numpy(), _matrix(vector, bounds["width"]), k))
    nothing = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return reduce(DataFrame.unionByName, found, nothing)
