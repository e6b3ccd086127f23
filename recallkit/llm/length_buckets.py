"""Pack token sequences of similar length into batches with little padding.

Bucket boundaries come from dynamic programming over the histogram of all
lengths: of all ways to choose at most ``buckets`` boundaries, the chosen one
pads least.  Inside a bucket every batch holds as many sequences as fit the
token budget at the bucket's boundary.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from recallkit.session import checkpointed

MAX_LENGTH = 4096
TOKEN_BUDGET = 65_536
BUCKETS = 16
# Sequences numbered by one task, about.
GROUP_ROWS = 50_000


def best_boundaries(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """The at most ``buckets`` boundaries that minimise padding.

    ``lengths`` ascend; each sequence is padded to the next boundary.  Padding
    is the boundary times its sequences, less their true tokens; the true
    tokens are the same for every choice, so the padded total is minimised.
    """
    if not lengths:
        return []
    size = np.asarray(lengths, np.float64)
    upto = np.concatenate([[0], np.cumsum(np.asarray(counts, np.float64))])
    n = len(size)
    # best[j]: least padded total of the first j lengths with the buckets used so far.
    best, cuts = np.concatenate([[0], size * upto[1:]]), []
    for _ in range(1, min(buckets, n)):
        new, cut = best.copy(), np.zeros(n + 1, np.int64)
        for j in range(1, n + 1):
            totals = best[:j] + size[j - 1] * (upto[j] - upto[:j])
            cut[j] = int(totals.argmin())
            new[j] = totals[cut[j]]
        best = new
        cuts.append(cut)
    chosen, j = [], n
    for cut in reversed(cuts):
        if j:
            chosen.append(lengths[j - 1])
            j = int(cut[j])
    if j:
        chosen.append(lengths[j - 1])
    return sorted(chosen)


def sequences(docs: DataFrame, tokens: Column, max_length: int = MAX_LENGTH) -> DataFrame:
    """(doc_id, piece, first_token, length): each text cut into pieces of at most ``max_length``.

    Pieces cover every token once.  A text without tokens has no piece.
    """
    sized = docs.select("doc_id", F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens")).where("tokens > 0")
    last = F.floor((F.col("tokens") - 1) / max_length).cast("int")
    pieces = sized.select("doc_id", "tokens", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
    first = F.col("piece").cast("long") * max_length
    return pieces.select("doc_id", "piece", first.alias("first_token"),
                         F.least(F.lit(max_length), F.col("tokens") - first).cast("int").alias("length"))


def pack(seqs: DataFrame, buckets: int = BUCKETS, token_budget: int = TOKEN_BUDGET) -> DataFrame:
    """``seqs`` (doc_id, piece, first_token, length) with bucket_length, batch_id and slot.

    bucket_length is what the sequence is padded to; a batch holds
    floor(token_budget / bucket_length) sequences, at least one, and only a
    bucket's last batch may hold fewer.  Batches are numbered by bucket.

    The histogram that reaches the driver has one row per length, so at most
    the longest length many.  Numbering runs in groups of about ``GROUP_ROWS``
    rows: each group's offset is the size of those before it, so a bucket that
    holds most rows is still shared by many tasks.  Repeated rows are packed
    each.  No rows give no batches.  The short rows are stored once, so texts
    are not counted again for each step.
    """
    seqs = checkpointed(seqs)
    histogram = seqs.groupBy("length").count().orderBy("length").collect()
    lengths, counts = [r["length"] for r in histogram], [r["count"] for r in histogram]
    bounds = best_boundaries(lengths, counts, buckets)
    groups = max(1, sum(counts) // GROUP_ROWS)
    bounded = F.lit(None).cast("int")
    for bound in reversed(bounds):
        bounded = F.when(F.col("length") <= bound, bound).otherwise(bounded)
    placed = seqs.withColumns({
        "bucket_length": bounded,
        "_group": F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int")})
    sizes = placed.groupBy("bucket_length", "_group").count()
    # One row per bucket and group of many thousand rows.
    before = Window.partitionBy("bucket_length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("bucket_length", "_group",
                           F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("bucket_length", "_group").orderBy("doc_id", "piece", "first_token", "length")
    numbered = placed.withColumn("_row", F.row_number().over(inside)).join(
        offsets, ["bucket_length", "_group"])
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.col("bucket_length"))).cast("long")
    number = F.col("_offset") + F.col("_row") - 1
    first_batch, ids = 0, F.lit(None).cast("long")
    total = dict.fromkeys(bounds, 0)
    for length, count in zip(lengths, counts):
        total[next(b for b in bounds if length <= b)] += count
    for bound in bounds:
        ids = F.when(F.col("bucket_length") == bound, first_batch).otherwise(ids)
        first_batch += -(-total[bound] // max(1, token_budget // bound))
    return numbered.select(
        "doc_id", "piece", "first_token", "length", "bucket_length",
        (ids + F.floor(number / per_batch)).cast("long").alias("batch_id"), (number % per_batch).cast("int").alias("slot"))
