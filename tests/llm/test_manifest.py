"""Hash-tree manifest, against trees built node by node."""

from __future__ import annotations

import hashlib
import itertools
import zlib

import pytest
from pyspark.sql import functions as F

from recallkit.llm import merkle_manifest
from recallkit.llm.queries import document_manifest


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(leaves):
    """Root and, for each leaf, its (before, after) siblings level by level."""
    paths, nodes, members = [[] for _ in leaves], list(leaves), [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        above, inside = [], []
        for at in range(0, len(nodes), 8):
            run = nodes[at:at + 8]
            for slot in range(len(run)):
                for leaf in members[at + slot]:
                    paths[leaf].append((run[:slot], run[slot + 1:]))
            above.append(sha(*run))
            inside.append(list(itertools.chain(*members[at:at + 8])))
        nodes, members = above, inside
    return nodes[0], paths


def leaf(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def expected(rows):
    """(doc_id, leaf, subroot, root, proof, folded root) of rows (doc_id, source, lang, n_chars, text)."""
    parts = {}
    for row in sorted(rows):
        parts.setdefault(row[2], []).append(row)
    order = sorted(parts, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = {lang: tree([leaf(*row) for row in parts[lang]]) for lang in order}
    root, upper = tree([built[lang][0] for lang in order])
    for at, lang in enumerate(order):
        for row, path in zip(parts[lang], built[lang][1]):
            path = path + upper[at]
            text = row[4]
            if text is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = leaf(*row[:4], text)
            for before, after in path:
                folded = sha(*before, folded, *after)
            yield (row[0], leaf(*row), built[lang][0], root, sha(*(h for b, a in path for h in b + a)), folded, folded == root)


@pytest.mark.parametrize("sizes", [
    {"en": 1}, {"en": 9, None: 1}, {"en": 4700, "de": 513, "": 64, "é": 65, "fr": 8, None: 512},
    {f"l{i}": 1 + i % 3 for i in range(75)}])
def test_every_proof_equals_one_built_node_by_node(spark, scratch, sizes):
    rows, ids = [], itertools.count()
    for lang, size in sizes.items():
        for _ in range(size):
            i = next(ids) * 7 % 100_003
            rows.append((i, None if i % 5 == 0 else "wéb", lang, None if i % 11 == 0 else i, (None, "", "Ab É C", "plain")[i % 4]))
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(
        3).write.parquet(f"{scratch}/documents.parquet")
    got = [tuple(r) for r in document_manifest(spark, scratch).collect()]
    assert sorted(got) == sorted(expected(rows))


def test_odd_rows_and_clashing_columns(spark):
    rows = [(None, "en", "a", 1), (3, "en", "b", 2), (3, "en", "b", 2), (3, None, "c", 3), (4, "en", None, 4)]
    df = spark.createDataFrame(rows, "id long, part string, root string, node int").withColumn(
        "leaf", merkle_manifest.leaf_digest(F.col("id"), F.col("root")))
    proven = merkle_manifest.with_proofs(df, "part", ["id"])
    assert sorted(proven.columns) == sorted(["id", "part", "node", "leaf", "path", "subroot", "root"])
    found = proven.withColumn("folded", merkle_manifest.folded_root(F.col("leaf"), F.col("path"))).collect()
    assert len(found) == 5 and all(r.folded == r.root for r in found) and len({r.root for r in found}) == 1
    assert merkle_manifest.with_proofs(df.limit(0), "part", ["id"]).count() == 0
