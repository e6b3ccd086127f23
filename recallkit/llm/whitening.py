"""Whitening of vectors by a covariance over their distinct values.

Equal vectors are grouped first.  Each distinct one then counts as often as it
occurs (or once, if copies should not pull the fit), so sums, covariance and
the whitened values are computed once for each distinct vector.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallkit.llm.equal_rows import join_to_copies
from recallkit.session import checkpointed

# Components whose variance is below this share of the largest carry rounding errors only.
LEAST_VARIANCE = 1e-12
# Vectors or matrices that one task adds up.
ADDED = 64
# Largest deviation that surely fits 64 bits.
LARGEST = 2.0 ** 63 * (1 - 1e-9)


@dataclass
class Fit:
    """Size, sums and covariance of a list of vectors."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy())


def _centred(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Vectors minus their mean; whole numbers are subtracted exactly before the division."""
    return (vectors * n - sums) / n


def _added(parts: DataFrame) -> np.ndarray:
    """Sum of the arrays in ``parts`` (task, total), added ``ADDED`` at a time so that few reach the driver."""
    kind = parts.schema["total"].dataType.simpleString()

    def add(some: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"task": some["task"][:1], "total": [np.sum(np.stack(list(some["total"])), axis=0)]})

    for span in (ADDED, ADDED ** 2):
        parts = parts.groupBy(F.floor(F.col("task") / span)).applyInPandas(add, f"task int, total {kind}")
    return np.sum(np.stack([row["total"] for row in parts.select("total").collect()]), axis=0)


def weighted_fit(distinct: DataFrame, vector: str, weight: str) -> Fit:
    """Fit over ``distinct``, each row counted ``weight`` times.

    Every task adds up its own rows and returns one vector or matrix.
    """
    def summed(add, kind: str) -> np.ndarray:
        def run(batches):
            total, task = None, 0
            for batch in batches:
                if len(batch):
                    part = add(_matrix(batch["v"]), batch["w"].to_numpy())
                    total, task = part if total is None else total + part, batch["task"].iloc[0]
            if total is not None:
                yield pd.DataFrame({"task": [task], "total": [total.ravel()]})

        return _added(distinct.select(
            F.spark_partition_id().alias("task"), F.col(vector).alias("v"), F.col(weight).alias("w")).mapInPandas(
            run, f"task int, total array<{kind}>"))

    n = distinct.agg(F.sum(weight)).first()[0]
    sums = summed(lambda v, w: w @ v, "long" if "bigint" in dict(distinct.dtypes)[vector] else "double")

    def product(v, w):
        centred = _centred(v, n, sums)
        return (centred * w[:, None]).T @ centred

    return Fit(n, sums, summed(product, "double").reshape(len(sums), -1) / n)


def principal_axes(fit: Fit, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of the covariance; those without variance are left out.

    The largest entry of each eigenvector is positive.
    """
    values, axes = np.linalg.eigh(fit.covariance)
    values, axes = values[::-1][:most], axes[:, ::-1][:, :most]
    found = values > max(values[0], 0) * LEAST_VARIANCE
    values, axes = values[found], axes[:, found]
    return values, axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(values))])


def whitened(vectors: DataFrame, components: int = 8, count_copies: bool = True) -> DataFrame:
    """``vectors`` (vec_id, ``x`` as array of long) on the first principal axes, each with variance one.

    Returns a row for each vector and component: vec_id, component (from 1),
    n (size of the fit list), deviation (squared distance from the mean times
    n squared, exact; null beyond 64 bits), whitened, explained (share of the
    variance) and identity_error (how far the covariance of the whitened list is
    from the identity).  With ``count_copies=False`` equal vectors count once in
    the fit; all rows still get their values.

    Rows with a null or empty vector, or with another length than most distinct
    vectors, take no part.  Repeated rows come back each.  If all vectors are
    equal there is no variance and no row; no rows give no rows.
    """
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    rows = vectors.select(F.col("vec_id").cast("long"), "x").where("size(x) > 0")
    distinct = checkpointed(rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies")))
    widths = distinct.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    empty = vectors.sparkSession.createDataFrame([], schema)
    if widths is None:
        return empty
    distinct = distinct.where(F.size("x") == widths["width"]).withColumn(
        "weight", F.col("copies") if count_copies else F.lit(1).cast("long"))
    fit = weighted_fit(distinct, "x", "weight")
    values, axes = principal_axes(fit, components)
    if not len(values):
        return empty
    scaled_axes = axes / np.sqrt(values)

    def project(batches):
        for batch in batches:
            if len(batch):
                x = _matrix(batch["x"])
                apart = x * fit.n - fit.sums
                fits = (apart.astype(float) ** 2).sum(axis=1) < LARGEST
                batch["deviation"] = pd.Series((apart * apart).sum(axis=1), batch.index).astype("Int64").where(fits)
                batch["z"] = list(_centred(x, fit.n, fit.sums) @ scaled_axes)
                yield batch

    done = checkpointed(distinct.mapInPandas(
        project, "x array<long>, copies long, weight long, deviation long, z array<double>"))
    error = np.abs(weighted_fit(done, "z", "weight").covariance - np.eye(len(values))).max()
    share = F.array(*(F.lit(float(v)) for v in values / np.trace(fit.covariance)))
    return join_to_copies(rows, done, ["x"]).select(
        "vec_id", "deviation", F.posexplode("z").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(share, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"))
