"""Near-copy groups by SimHash fingerprints and covering locality-sensitive hashing.

Fingerprints of two texts link when at most ``RADIUS`` bits differ.  Each bit
gets a non-zero vector of RADIUS + 1 bits; for every non-zero vector v a table
keeps the fingerprint bits whose vector has an odd product with v.  For any
RADIUS differing bits some v is orthogonal to all their vectors, so in that
table the two fingerprints are equal: no pair within the radius is missed.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallkit.operators.entities import connected_components
from recallkit.session import checkpointed

SHINGLE_WORDS = 3
RADIUS = 3
BITS = 64
# Largest bucket that is compared directly; larger ones are hashed again.
DIRECT = 2_048
SLOT_ROWS = 100_000


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles, repeats included, as a signed 64-bit number.

    A text with fewer words than a shingle is one shingle; one without words,
    or a null, has fingerprint zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42)), ">u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        some = hashes[at:at + 65_536]
        counts += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every row of ``docs``."""
    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array((fingerprint(t.as_py(), shingle) for t in batch.column(1)), pa.int64())],
                names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def covering_masks(level: int = 0, radius: int = RADIUS) -> list[int]:
    """Bit masks of the tables, as signed 64-bit numbers.

    Higher levels deal the vectors to the bits in another fixed order.
    """
    vectors = [i % (2 ** (radius + 1) - 1) + 1 for i in range(BITS)]
    vectors = [vectors[i] for i in np.random.default_rng(level).permutation(BITS)]
    masks = [sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() & 1) for v in range(1, 2 ** (radius + 1))]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _local_groups(pairs: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """Least member of each item's group, for items linked by ``pairs``."""
    label = np.arange(size)
    if not pairs:
        return label
    a, b = (np.concatenate(side) for side in zip(*pairs))
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        new = new[new]
        new = np.minimum(new, new[label])
        if (new == label).all():
            return label
        label = new


def close_pairs(rows: pd.DataFrame, radius: int = RADIUS) -> pd.DataFrame:
    """Links (fingerprint, hub) that connect what is within the radius in a bucket.

    ``rows`` holds whole buckets (path, fingerprint).  A group of close
    fingerprints gives one link per member, not one per pair.
    """
    rows = rows.sort_values(["path", "fingerprint"])
    path, prints = rows["path"].to_numpy(), rows["fingerprint"].to_numpy(np.int64)
    pairs, shift, at = [], 1, np.arange(len(path))
    while len(at):
        at = at[at + shift < len(path)]
        at = at[path[at] == path[at + shift]]
        near = np.bitwise_count((prints[at] ^ prints[at + shift]).view(np.uint64)) <= radius
        if near.any():
            pairs.append((at[near], at[near] + shift))
        shift += 1
    label = _local_groups(pairs, len(path))
    linked = np.zeros(len(path), bool)
    for a, b in pairs:
        linked[a] = linked[b] = True
    return pd.DataFrame({"fingerprint": prints[linked], "hub": prints[label[linked]]}).drop_duplicates()


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (fingerprint, hub) that join all distinct ``prints`` within the radius.

    A bucket of more than ``DIRECT`` fingerprints is hashed again by another
    set of covering masks, whose kept bits come on top of those it shares, so
    no task ever compares a large bucket and still no pair is lost.
    """
    found = None
    rows = prints.select("fingerprint", F.lit(0).cast("long").alias("path"))
    level = 0
    while True:
        masks = F.array(*(F.lit(m) for m in covering_masks(level, radius)))
        keyed = rows.select("fingerprint", "path", F.posexplode(masks).alias("table", "mask")).select(
            "fingerprint", F.xxhash64("path", "table", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("path"))
        sizes = keyed.groupBy("path").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
        keyed = checkpointed(keyed.join(sizes, "path"))
        total, large = keyed.agg(F.count(F.lit(1)), F.count_if(F.col("members") > DIRECT)).first()
        slots = max(1, total // SLOT_ROWS)
        links = keyed.where(F.col("members") <= DIRECT).select("path", "fingerprint").withColumn(
            "slot", F.pmod("path", F.lit(slots))).groupBy("slot").applyInPandas(
            lambda group: close_pairs(group[["path", "fingerprint"]], radius), "fingerprint long, hub long")
        found = links if found is None else found.unionByName(links)
        if not large:
            return found.distinct()
        rows = keyed.where(F.col("members") > DIRECT).select("fingerprint", "path")
        level += 1


def near_copy_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that can be reached over links,
    itself included.  Texts without words link with each other.  Repeated rows
    come back each, in one group; a null doc_id names no group while the group
    has another.  Other columns are ignored; no rows give no rows.

    Copies collapse to one fingerprint before any comparison, so their number
    does not matter.
    """
    marked = checkpointed(with_fingerprints(docs, shingle))
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    links = checkpointed(fingerprint_links(prints, radius))
    if links.isEmpty():
        groups = prints.select("fingerprint", F.col("least").alias("component_id"))
    else:
        labels = connected_components(links.select("fingerprint"), links, "fingerprint", "hub")
        labelled = prints.join(labels, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint"))
        least = labelled.groupBy("label").agg(F.min("least").alias("component_id"))
        groups = labelled.join(least, "label").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
