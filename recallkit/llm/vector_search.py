"""Exact top-k inner-product search with MaxScore over signed postings.

Every dimension is two search terms, one for positive and one for negative
components; a posting is a vector with its component.  For a query, the terms
of matching sign add to a score and the others only lower it.  Terms whose
largest possible contributions together stay below the k-th best known score
are non-essential: a vector found in none of the other, essential, postings
cannot be a result.  Candidates from the essential postings are probed in the
remaining dimensions as long as their upper bound still competes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors indexed, and queries answered, by one task at a time.
SHARD_VECTORS = 16_384
QUERY_BLOCK = 4_096
# Strongest postings, and vectors of each, that give the first threshold.
SEED_TERMS, SEED_VECTORS = 8, 64
PROBE_STEP = 8


class SignedPostings:
    """Postings of one shard: for each dimension and sign, vectors by falling weight."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.terms = {}
        for d in range(vectors.shape[1]):
            column = vectors[:, d]
            for sign in (1, -1):
                weights = column * sign
                found = np.flatnonzero(weights > 0)
                found = found[np.argsort(-weights[found], kind="stable")]
                self.terms[d, sign] = found, weights[found]

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors, without the query's own, best first."""
        dims = np.flatnonzero(query)
        if not len(dims):
            dims = np.arange(1)
        lists = [self.terms[d, 1 if query[d] > 0 else -1] for d in dims]
        weight = np.abs(query[dims])
        bound = np.array([w[0] if len(w) else 0 for _, w in lists], query.dtype) * weight
        by_bound = np.argsort(-bound, kind="stable")
        threshold = self._first_threshold(query_id, query, [lists[i][0] for i in by_bound[:SEED_TERMS]], k)

        # The weakest terms whose bounds sum to less than the threshold are non-essential.
        rest = np.cumsum(bound[by_bound[::-1]])
        spare = int(np.searchsorted(rest, threshold, side="left")) if threshold is not None else 0
        essential = by_bound[: len(dims) - spare]
        optional = int(rest[spare - 1]) if spare else 0
        upper = np.full(len(self.ids), optional, query.dtype)
        for i in essential:
            found, weights = lists[i]
            upper[found] += weights * weight[i]
        alive = np.flatnonzero(upper >= threshold) if threshold is not None else np.arange(len(self.ids))
        alive = alive[self.ids[alive] != query_id]
        upper = upper[alive]

        # Replace assumed contributions by true ones, a few dimensions at a time.
        assumed = bound.copy()
        assumed[essential] = 0
        counted = np.zeros(len(dims), bool)
        counted[essential] = True
        for at in range(0, len(dims), PROBE_STEP):
            some = by_bound[at:at + PROBE_STEP]
            true = self.vectors[np.ix_(alive, dims[some])] * query[dims[some]]
            upper += np.where(
                counted[some], np.minimum(true, 0), true - assumed[some]).sum(axis=1, dtype=upper.dtype)
            if threshold is not None:
                competitive = upper >= threshold
                alive, upper = alive[competitive], upper[competitive]
        best = np.lexsort((self.ids[alive], -upper))[:k]
        return self.ids[alive[best]], upper[best]

    def _first_threshold(self, query_id, query, lists, k) -> int | None:
        """A score that at least k vectors reach, or None where too few were tried."""
        tried = np.unique(np.concatenate([found[:SEED_VECTORS] for found in lists]))
        tried = tried[self.ids[tried] != query_id]
        if len(tried) < k:
            return None
        scores = self.vectors[tried] @ query
        return int(np.partition(scores, len(scores) - k)[len(scores) - k])


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def scaled_components(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component; null where the vector or a component is null or not finite."""
    usable = F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k best matches of every query among all other vectors.

    ``vectors`` has vec_id and ``components`` (array of long).  Returns
    query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id,
    and a query with fewer than k others gets them all.  Rows with a null id or
    vector take no part; a repeated vec_id is one vector, the smallest of its
    rows'; a shorter vector counts as zero in the dimensions it lacks.

    Queries in blocks meet vectors in shards; both are dealt by a hash, so
    copies of one vector spread over all tasks.  Each pair of block and shard
    returns k rows a query, and these are merged by rank.
    """
    one_each = vectors.where(F.col("vec_id").isNotNull() & F.col("components").isNotNull()).groupBy(
        "vec_id").agg(F.min("components").alias("components"))
    asked = one_each.where(is_query)
    size, queries = one_each.count(), asked.count()
    shards, blocks = -(-size // SHARD_VECTORS) or 1, -(-queries // QUERY_BLOCK) or 1
    part = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.withColumn("block", part(blocks, 1)).withColumn("shard", every(shards))
    right = one_each.withColumn("shard", part(shards, 2)).withColumn("block", every(blocks))

    def search(questions: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(questions) and len(shard):
            width = max(1, *map(len, questions["components"]), *map(len, shard["components"]))
            indexed, asked_for = _matrix(shard["components"], width), _matrix(questions["components"], width)
            # Half the memory traffic where no score can leave 32 bits.
            largest = width * int(np.abs(indexed).max()) * int(np.abs(asked_for).max())
            kind = np.int32 if largest < 2**31 else np.int64
            index = SignedPostings(shard["vec_id"].to_numpy(np.int64), indexed.astype(kind))
            asked_for = asked_for.astype(kind)
            for query_id, query in zip(questions["vec_id"], asked_for):
                ids, scores = index.top(query_id, query, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    partial = left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard")).applyInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
