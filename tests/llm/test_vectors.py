"""Near-equal vectors and whitening, against computations over all rows at once."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from recallkit.llm import metric_links, whitening
from recallkit.llm.equal_rows import join_to_copies
from recallkit.llm.queries import whitened_vectors


def clustered(seed=1, size=900, width=6):
    """Made-up labelled vectors: clusters with chains of near ones, many copies, and rows that take no part."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(25, width))
    rows = []
    for i in range(size):
        v = centres[i % 25] + draw.normal(0, 0.12, width)
        rows.append((i, [float(x) for x in v.astype(np.float32)], "ab"[i % 2] if i % 3 else "a"))
    rows += [(size + i, rows[40][1], rows[40][2]) for i in range(150)]
    rows += [(2000, [0.0] * width, "a"), (2001, None, "a"), (2002, [1.0, None], "a"), (2003, [float("nan")] * width, "a"),
             (2004, rows[0][1], None), (2005, [], "b"), (2006, [1.0, 2.0], "b"), (2007, [2.0, 4.0], "b"),
             (2008, [1e30] * width, "b"), (2009, [1e-30] * width, "b"), (2010, [float("inf")] * width, "a")]
    return rows


def links_of_all_pairs(rows, least):
    usable = [r for r in rows if r[2] and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    near = {r[0]: set() for r in rows}
    for i, a in enumerate(usable):
        for b in usable[:i]:
            if a[2] == b[2] and len(a[1]) == len(b[1]):
                x, y = np.array(a[1], float), np.array(b[1], float)
                if x @ y / np.sqrt((x @ x) * (y @ y)) >= least:
                    near[a[0]].add(b[0])
                    near[b[0]].add(a[0])
    group = {}
    for start in sorted(near):
        todo = [start] if start not in group else []
        while todo:
            at = todo.pop()
            if at not in group:
                group[at] = start
                todo += near[at]
    return {(i, len(near[i]), group[i]) for i in near}


@pytest.mark.parametrize("cell, tile", [(4096, 1 << 19), (30, 1 << 19), (30, 6 * 16), (4096, 6 * 70)])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, cell, tile):
    monkeypatch.setattr(metric_links, "CELL_VECTORS", cell)
    monkeypatch.setattr(metric_links, "TILE_NUMBERS", tile)
    monkeypatch.setattr(metric_links, "STRIP", 16)
    rows = clustered()
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string").withColumn("key", F.lit("x"))
    got = metric_links.near_vector_groups(df, 0.98).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == links_of_all_pairs(rows, 0.98)


def test_cells_hold_all_partners_of_their_vectors(spark, monkeypatch):
    monkeypatch.setattr(metric_links, "CELL_VECTORS", 40)
    df = spark.createDataFrame(clustered()[:900], "key long, embedding array<float>, label string").withColumns({
        "unit": metric_links.unit_vector(F.col("embedding")), "width": F.lit(6)})
    placed = {r.key: r for r in metric_links.with_cells(df, 0.2).collect()}
    assert len({r.home for r in placed.values()}) > 3
    assert sum(len(r.visits) for r in placed.values()) < 4 * len(placed)
    for a in placed.values():
        for b in placed.values():
            if a.label == b.label and np.linalg.norm(np.subtract(a.unit, b.unit)) <= 0.2:
                assert a.home == b.home or a.home in b.visits


def test_vectors_without_partners_and_repeated_ids(spark):
    schema = "vec_id long, embedding array<double>, label int"
    rows = [(1, [1.0, 0.0], 1), (1, [0.0, 1.0], 1), (2, [0.0, 3.0], 1), (None, [2.0, 0.0], 1), (None, None, 1)]
    got = metric_links.near_vector_groups(spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        [(1, 1, 1), (1, 1, 1), (2, 1, 1), (None, 1, 1), (None, 0, None)], key=repr)
    assert metric_links.near_vector_groups(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("count_copies", [True, False])
def test_whitened_values_follow_from_the_full_covariance(spark, count_copies):
    draw = np.random.default_rng(4)
    x = np.floor(draw.normal(size=(300, 12)) @ draw.normal(size=(12, 12)) * 300).astype(int) + 100_000
    x = np.vstack([x, np.repeat(x[:1], 200, axis=0)])
    rows = [(i, v) for i, v in enumerate(x.tolist())] + [(900, None), (901, []), (902, [5]), (None, x[3].tolist())]
    got = whitening.whitened(spark.createDataFrame(rows, "vec_id int, x array<long>"), count_copies=count_copies).toPandas()
    x = np.vstack([x, x[3]])
    fitted = x if count_copies else np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = fitted - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 8 * len(x) and (got["n"] == n).all() and (got["identity_error"] < 1e-9).all()
    for component, rows_of in got.dropna(subset=["vec_id"]).sort_values("vec_id").groupby("component"):
        want = (x[:-1] - sums / n) @ axes[:, -component] / np.sqrt(values[-component])
        found = rows_of["whitened"].to_numpy()
        assert np.allclose(found, want, atol=1e-9) or np.allclose(found, -want, atol=1e-9)
        assert np.allclose(rows_of["explained"], values[-component] / values.sum())
        assert rows_of["deviation"].tolist() == ((n * x[:-1] - sums) ** 2).sum(axis=1).tolist()


def test_whitening_without_variance(spark):
    schema = "vec_id long, x array<long>"
    assert whitening.whitened(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whitened(spark.createDataFrame([(1, [7, 7]), (2, [7, 7])], schema)).count() == 0
    flat = whitening.whitened(spark.createDataFrame([(1, [7, 1]), (2, [7, 2])], schema)).collect()
    assert sorted((r.vec_id, r.component, r.deviation) for r in flat) == [(1, 1, 1), (2, 1, 1)]
    # n times the distance from the mean leaves 64 bits.
    far = whitening.whitened(spark.createDataFrame([(1, [0]), (2, [1 << 40])], schema)).collect()
    assert [r.deviation for r in far] == [None, None]


def test_query_scales_and_drops_unusable_vectors(spark, scratch):
    draw = np.random.default_rng(2)
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(draw.normal(0, 0.3, (60, 10)))]
    rows += [(70, None), (71, [float("nan")] * 10), (72, [None] * 10)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    got = whitened_vectors(spark, scratch).collect()
    x = np.array([np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) + 100_000 for _, v in rows[:60]])
    assert {(r.vec_id, r.deviation) for r in got} == set(enumerate(((60 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()))
    assert len(got) == 480


def test_rows_of_frequent_values_are_joined_too(spark):
    rows = spark.range(5000).select(F.when(F.col("id") < 3000, 1).otherwise(F.col("id")).alias("value"), "id")
    distinct = rows.groupBy("value").agg(F.count("*").alias("copies"))
    assert join_to_copies(rows, distinct, ["value"]).groupBy("value", "copies").count().where(
        "count = copies").agg(F.sum("count")).first()[0] == 5000
