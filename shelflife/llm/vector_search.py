"""Exact top-k inner products by reading sorted lists only (no random access).

Every component of the candidate vectors is a list sorted by value. For a
query, each list is read from the end that raises its score. What has been read
of a candidate, plus the least and the most its unread components can still
add, bounds its score from below and above. Reading goes deeper until few
candidates can still be among the best k. Only of these the remaining
components are looked at, which gives their exact scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4096      # queries sent to the workers at a time
CANDIDATE_BLOCK = 4096  # candidates whose lists are sorted together
_DEPTHS = (0.6, 1.0)    # share of each list read after each round
_FEW = 0.05             # share of a block's candidates at which reading stops
_QUERIES_AT_ONCE = 256


class SortedLists:
    """The components of a block of integer vectors, as sorted lists."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self._lists = np.sort(self.vectors, axis=0)

    def best(self, queries: np.ndarray, allowed: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which allowed candidates can be among a query's best k and score at least its floor, and their scores."""
        n, self.depth = len(self.ids), 0.0
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        for self.depth in _DEPTHS:
            read = max(1, int(np.ceil(n * self.depth)))
            # a positive weight reads its list from the largest value, a negative one from the smallest
            seen_up, seen_down = self.vectors >= self._lists[n - read], self.vectors <= self._lists[read - 1]
            known = up @ (self.vectors * seen_up).T + down @ (self.vectors * seen_down).T
            lower = upper = known
            if read < n:
                unread_up, unread_down = (~seen_up).T.astype(float), (~seen_down).T.astype(float)
                upper = known + (up * self._lists[n - read]) @ unread_up + (down * self._lists[read - 1]) @ unread_down
                lower = known + (up * self._lists[0]) @ unread_up + (down * self._lists[-1]) @ unread_down
            if n > k:
                floor = np.maximum(floor, np.partition(np.where(allowed, lower, -np.inf), n - k, axis=1)[:, n - k])
            allowed = allowed & (upper >= floor[:, None])
            if allowed.mean() <= _FEW:
                break
        scores = np.full(allowed.shape, -np.inf)
        query, candidate = np.nonzero(allowed)
        scores[query, candidate] = np.einsum("ij,ij->i", queries[query], self.vectors[candidate])
        return allowed, scores


class _Best:
    """The best k so far of every query of a block."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries, self.k = query_ids, queries, k
        self.ids = [np.zeros(0, np.int64)] * len(queries)
        self.scores = [np.zeros(0)] * len(queries)

    def add(self, lists: SortedLists) -> None:
        for at in range(0, len(self.queries), _QUERIES_AT_ONCE):
            some = range(at, min(at + _QUERIES_AT_ONCE, len(self.queries)))
            floor = np.array([self.scores[i][-1] if len(self.scores[i]) == self.k else -np.inf for i in some])
            others = lists.ids[None] != self.query_ids[some.start: some.stop, None]
            left, scores = lists.best(self.queries[some.start: some.stop], others, self.k, floor)
            for row, i in enumerate(some):
                new = np.flatnonzero(left[row])
                ids = np.concatenate([self.ids[i], lists.ids[new]])
                found = np.concatenate([self.scores[i], scores[row, new]])
                order = np.lexsort((ids, -found))[: self.k]
                self.ids[i], self.scores[i] = ids[order], found[order]


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


def _partial_search(candidates: DataFrame, shared: Broadcast, width: int, k: int) -> DataFrame:
    """Each task's best k candidates for every query of one block."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(*shared.value, k)
        for batch in batches:
            for at in range(0, len(batch), CANDIDATE_BLOCK):
                part = batch.slice(at, CANDIDATE_BLOCK)
                best.add(SortedLists(part["id"].to_numpy(), _matrix(part["vector"], width)))
        counts = [len(ids) for ids in best.ids]
        if sum(counts):
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(best.query_ids, counts)), pa.array(np.concatenate(best.ids)),
                pa.array(np.concatenate(best.scores).astype(np.int64))], names=["query_id", "id", "score"])

    return candidates.mapInArrow(search, "query_id long, id long, score long")


def top_inner_products(vectors: DataFrame, is_query: str, k: int, scale: float, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """Each query's k best other rows by integer inner product: (query_id, rank, id_col, score).

    Components are turned into floor(scale * x). is_query is a SQL condition on
    id_col that picks the queries; all rows but the query's own id are
    candidates. Equal scores are ranked by the smaller id. Rows whose id or
    vector is null, or whose vector has a null or non-finite component, take no
    part; of vectors of unequal length the shorter counts as ending in zeros.
    Scores are exact below 2**53. A query with fewer than k candidates gets all.

    Queries go to the workers in blocks of about QUERY_BLOCK, and all
    candidates pass by each block. If there are several, a block's results are
    written before the next one is fetched, so memory does not grow with either side.
    """
    x = F.col("vector")
    whole = (vectors.select(F.col(id_col).cast("long").alias(id_col), F.col(vector_col).alias("vector"))
             .where(F.col(id_col).isNotNull() & x.isNotNull()
                    & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))))
             .withColumn("vector", F.transform(x, lambda v: F.floor(v.cast("double") * scale))))
    queries = whole.where(is_query)
    count, width = queries.count(), whole.agg(F.max(F.size("vector"))).first()[0] or 0
    candidates = whole.select(F.col(id_col).alias("id"), "vector")
    blocks, found = 1 + count // QUERY_BLOCK, None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64(id_col), F.lit(blocks)) == block).dropDuplicates([id_col]).toArrow()
        ids, matrix = rows[id_col].to_numpy(), _matrix(rows["vector"].combine_chunks(), width)
        shared = vectors.sparkSession.sparkContext.broadcast((ids, matrix))
        part = _partial_search(candidates, shared, width, k)
        if blocks > 1:
            part = part.checkpoint()
            shared.destroy()
        found = part if found is None else found.union(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
