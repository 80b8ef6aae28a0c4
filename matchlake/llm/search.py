"""Exact nearest vectors by inner product, by branch and bound over blocks of dimensions.

Candidates lie in blocks stored dimension by dimension. Scores grow one group
of dimensions at a time. What the remaining dimensions can still add is at most
the product of the remaining lengths of query and candidate; a candidate that
can't reach the lowest kept score of any query leaves the block. Every score
that is returned has been computed in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a block, queries scored together, and dimensions added at a time.
BLOCK, TOGETHER, DIMENSIONS = 2048, 128, 16
#: Candidates that each copy of the queries meets; results kept in a task before they are passed on.
GROUP, KEPT = 32 * BLOCK, 1 << 20


def _blocks(rows: DataFrame) -> DataFrame:
    """Rows of up to ``BLOCK`` vectors: ``ids`` and, dimension by dimension, ``parts`` (256 times each, rounded down)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                vectors = part.column(1).to_pylist()
                table = np.zeros((max(map(len, vectors)), len(vectors)))
                for place, vector in enumerate(vectors):
                    table[:len(vector), place] = vector
                yield pa.RecordBatch.from_pydict({
                    "ids": [part.column(0).to_numpy(zero_copy_only=False).astype(np.int64).tobytes()],
                    "parts": [np.floor(256 * table).tobytes()]})

    return rows.mapInArrow(run, "ids binary, parts binary")


class _Best:
    """The best candidates so far of one block of queries."""

    def __init__(self, ids: np.ndarray, k: int):
        self.ids, self.k = ids, k
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), -1, np.int64)

    def add(self, start: int, scores: np.ndarray, candidates: np.ndarray) -> None:
        """Take in scores (queries from ``start`` by candidates); minus infinity means none."""
        scores[self.ids[start:start + len(scores), None] == candidates] = -np.inf
        query, place = np.nonzero(scores >= np.maximum(self.scores[start:start + len(scores), -1:], -1e308))
        if not len(query):
            return
        touched = np.unique(query)
        old = start + touched
        queries = np.concatenate([query, np.repeat(touched, self.k)])
        values = np.concatenate([scores[query, place], self.scores[old].ravel()])
        ids = np.concatenate([candidates[place], self.found[old].ravel()])
        order = np.lexsort((ids, -values, queries))
        queries = queries[order]
        rank = np.arange(len(order)) - np.searchsorted(queries, queries)
        keep, rank = order[rank < self.k], rank[rank < self.k]
        at = start + np.concatenate([query, np.repeat(touched, self.k)])[keep]
        self.scores[at, rank], self.found[at, rank] = values[keep], ids[keep]


def _search(best: _Best, queries: np.ndarray, candidates: np.ndarray, ids: np.ndarray) -> None:
    """Score a block of queries against a block of candidates, both dimension by dimension."""
    size = max(len(queries), len(candidates))
    queries, candidates = (np.pad(x, ((0, size - len(x)), (0, 0))) for x in (queries, candidates))
    cuts = list(range(0, size, DIMENSIONS))
    # lengths of what lies beyond each group of dimensions
    beyond = [[np.sqrt((x[cut + DIMENSIONS:] ** 2).sum(axis=0)) for cut in cuts] for x in (queries, candidates)]
    for start in range(0, queries.shape[1], TOGETHER):
        some = queries[:, start:start + TOGETHER]
        needed = best.scores[start:start + TOGETHER, -1]
        alive = np.arange(candidates.shape[1])
        scores = np.zeros((some.shape[1], len(alive)))
        for place, cut in enumerate(cuts):
            scores += some[cut:cut + DIMENSIONS].T @ candidates[cut:cut + DIMENSIONS, alive]
            most = scores + np.outer(beyond[0][place][start:start + TOGETHER], beyond[1][place][alive]) * (1 + 1e-9)
            still = (most >= needed[:, None]).any(axis=0)
            if not still.all():
                alive, scores = alive[still], scores[:, still]
            if not len(alive):
                break
        else:
            best.add(start, scores, ids[alive])


def nearest(vectors: DataFrame, queries: DataFrame, *, key: str = "vec_id", vector: str = "embedding",
            k: int = 5) -> DataFrame:
    """The ``k`` candidates with the highest scores for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    A score is the inner product of the vectors' components times 256, rounded
    down. Ties go to the smaller key; a query does not find its own key. Fewer
    candidates than ``k`` are all returned. Vectors that are null or hold a null
    or non-finite component take no part, nor do null keys. Missing dimensions
    count as 0. A candidate that is repeated counts as often; a repeated query
    key is asked once, with its least vector.
    """
    limit = F.lit(float("inf"))
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit)

    def clean(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("x"))
        return rows.where(F.col("id").isNotNull() & F.col("x").isNotNull() & F.forall("x", usable))

    candidates = clean(vectors)
    groups = max(1, math.ceil(candidates.count() / GROUP))
    # every block of candidates meets every block of queries, in one of the groups
    candidates = _blocks(candidates).withColumn("group", F.abs(F.xxhash64("ids")) % groups)
    asked = _blocks(clean(queries).groupBy("id").agg(F.min("x").alias("x"))).select(
        F.col("ids").alias("query_ids"), F.col("parts").alias("query_parts"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"))
    pairs = candidates.join(asked, "group").select("ids", "parts", "query_ids", "query_parts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bytes, _Best] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for each in best.values():
                query, place = np.nonzero(each.scores > -np.inf)
                yield pa.RecordBatch.from_pydict({"query_id": each.ids[query], "vec_id": each.found[query, place],
                                                  "score": each.scores[query, place].astype(np.int64)})
            best.clear()

        for batch in batches:
            for ids, parts, query_ids, query_parts in zip(*(column.to_pylist() for column in batch.columns)):
                ids, query = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
                state = best.setdefault(query_ids, _Best(query, k))
                _search(state, np.frombuffer(query_parts).reshape(-1, len(query)),
                        np.frombuffer(parts).reshape(-1, len(ids)), ids)
                if len(best) * BLOCK * k > KEPT:
                    yield from passed_on()
        yield from passed_on()

    found = pairs.mapInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
