"""Groups of near-equal vectors by an exact range join in metric space.

Vectors scaled to length one whose cosine is at least c lie at most
r = sqrt(2 - 2c) apart.  Pivots divide the vectors of each label into cells,
each vector being at home with its nearest pivot.  If a vector x at home with p
has a partner at home with another pivot q, the triangle inequality gives
d(x, q) - d(x, p) <= 2r, and the distance from x to the plane between p and q
gives (d(x, q)^2 - d(x, p)^2) / (2 d(p, q)) <= r, which excludes more.  x visits
exactly the cells that pass.  So every cell holds all partners of the vectors at
home in it, and cells are joined independently of each other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallkit.llm.equal_rows import join_to_copies
from recallkit.llm.words import bind
from recallkit.operators.entities import connected_components
from recallkit.session import checkpointed

# Vectors for each pivot, and most pivots of all labels together: they go to every task.
CELL_VECTORS = 4_096
MOST_PIVOTS = 4_096
# Numbers held by one side of a comparison in one task; larger cells are compared in tiles.
TILE_NUMBERS = 1 << 19
# Allowance for rounding of distances, far above it and far below any radius.
ROUNDING = 1e-9
# Vectors compared with a whole tile at a time.
STRIP = 512


def has_direction(vector: Column) -> Column:
    """Whether all entries are there and finite, and one is not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_vector(vector: Column) -> Column:
    """A vector that has a direction, in double precision and with length one."""
    # First divided by the largest entry, so that squares neither overflow nor vanish.
    largest = F.array_max(F.transform(vector, lambda x: F.abs(x.cast("double"))))
    fitted = bind(largest, lambda most: F.transform(vector, lambda x: x.cast("double") / most))
    length = lambda entries: F.sqrt(F.aggregate(entries, F.lit(0.0), lambda s, x: s + x * x))
    return bind(fitted, lambda entries: bind(length(entries), lambda size: F.transform(entries, lambda x: x / size)))


def choose_pivots(distinct: DataFrame) -> dict[tuple, np.ndarray]:
    """Pivots of every (label, width) with more vectors than fit one cell, drawn by a hash.

    About one vector in ``CELL_VECTORS`` is a pivot, fewer if there would be
    more than ``MOST_PIVOTS``.  Which vectors are drawn affects speed only.
    """
    share = min(1 / CELL_VECTORS, MOST_PIVOTS / max(1, distinct.count()))
    drawn = F.pmod(F.xxhash64("unit", F.lit(7)), F.lit(1 << 40)) < int(share * (1 << 40))
    found = distinct.where(drawn).select("label", "unit").limit(2 * MOST_PIVOTS).toPandas()
    groups = found.groupby([found["label"], found["unit"].map(len)])["unit"] if len(found) else []
    return {key: np.stack(list(units)) for key, units in groups if len(units) > 1}


def with_cells(distinct: DataFrame, radius: float) -> DataFrame:
    """``distinct`` with ``home``, its cell's number, and ``visits``, the other cells that may hold partners."""
    pivots = choose_pivots(distinct)

    @F.pandas_udf("struct<home:int,visits:array<int>>")
    def cells(label: pd.Series, unit: pd.Series) -> pd.DataFrame:
        home, visits = np.zeros(len(unit), np.int32), np.empty(len(unit), object)
        visits[:] = [[]] * len(unit)
        for key, rows in unit.groupby([label.to_numpy(), unit.map(len).to_numpy()]).indices.items():
            if key not in pivots:
                continue
            points = pivots[key]
            apart = np.sqrt(np.maximum(0, 2 - 2 * points @ points.T))
            far = np.maximum(0, 2 - 2 * np.stack(unit.iloc[rows].to_numpy()) @ points.T)
            nearest = far.argmin(axis=1)
            own = far[np.arange(len(rows)), nearest][:, None]
            may = (np.sqrt(far) - np.sqrt(own) <= 2 * radius + ROUNDING) & (
                far - own <= 2 * apart[nearest] * (radius + ROUNDING) + ROUNDING)
            may[np.arange(len(rows)), nearest] = False
            home[rows] = nearest
            for row, cells_of_row in zip(rows, may):
                visits[row] = np.flatnonzero(cells_of_row).tolist()
        return pd.DataFrame({"home": home, "visits": visits})

    if not pivots:
        return distinct.select("*", F.lit(0).alias("home"), F.array().cast("array<int>").alias("visits"))
    return distinct.withColumn("cells", cells("label", "unit")).select("*", "cells.*").drop("cells")


def tiles_of(placed: DataFrame, tile: int) -> DataFrame:
    """One row for each vector and tile it takes part in.

    A tile compares some vectors that are at home in a cell (``asks``) with
    some that are in it (``answers``).  A cell that fits ``tile`` vectors is one.
    """
    cell = ["label", "width", "cell"]
    inside = placed.select("*", F.explode(F.concat(F.array("home"), "visits")).alias("cell")).withColumn(
        "asks", F.col("cell") == F.col("home")).drop("home", "visits")
    sizes = inside.groupBy(*cell).agg(F.count(F.lit(1)).alias("members"), F.count_if("asks").alias("residents"))
    parts = lambda column: F.ceil(F.col(column) / tile).cast("int")
    large = sizes.where(F.col("members") > tile).select(*cell, parts("residents").alias("rows"), parts("members").alias("columns"))
    sized = inside.join(large, cell, "left")
    part = lambda seed, count: F.pmod(F.xxhash64("key", F.lit(seed)), F.col(count)).cast("int")
    role = lambda row, column, asks: F.struct(
        row.alias("row"), column.alias("column"), F.lit(asks).alias("asks"), F.lit(not asks).alias("answers"))
    every = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    asking = F.transform(every("columns"), lambda at: role(part(1, "rows"), at, True))
    answering = F.transform(every("rows"), lambda at: role(at, part(2, "columns"), False))
    whole = F.array(F.struct(F.lit(0).alias("row"), F.lit(0).alias("column"), F.col("asks"), F.lit(True).alias("answers")))
    places = F.when(F.col("rows").isNull(), whole).when(F.col("asks"), F.concat(asking, answering)).otherwise(answering)
    return sized.select(*cell, "key", "unit", "copies", F.explode(places).alias("at")).select(
        *cell, "key", "unit", "copies", "at.*")


def tile_links(rows: pd.DataFrame, least_cosine: float) -> pd.DataFrame:
    """Links within one tile: for each asking vector how many rows it links with, and one hub for each linked group."""
    units, keys = np.stack(rows["unit"].to_numpy()), rows["key"].to_numpy(np.int64)
    answers = rows["answers"].to_numpy(np.int64)
    asking, answering = np.flatnonzero(rows["asks"]), np.flatnonzero(answers)
    copies, others = rows["copies"].to_numpy(np.int64)[answering], units[answering]
    group, links = np.arange(len(rows)), np.zeros(len(rows), np.int64)
    for at in range(0, len(asking), STRIP):
        some = asking[at:at + STRIP]
        near = units[some] @ others.T >= least_cosine
        links[some] = near @ copies
        for row in np.flatnonzero(near.sum(axis=1) > answers[some]):
            joined = np.unique(group[np.append(answering[near[row]], some[row])])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
    found = rows["asks"].to_numpy(bool) | (np.bincount(group, minlength=len(rows))[group] > 1)
    return pd.DataFrame({"key": keys, "hub": keys[group], "links": links})[found]


def near_vector_groups(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """Links and group of every row of ``vectors`` (vec_id, label, ``embedding``).

    Two vectors link if their labels are equal and their cosine is at least
    ``least_cosine``.  Returns vec_id, n_links (other rows linked directly) and
    component_id (smallest vec_id that can be reached over links, itself
    included).

    Rows with a null label or a vector that is null, empty, zero or not finite
    throughout link with nothing, and vectors of different lengths don't link.
    Equal vectors are compared once and link with each other; a repeated row is
    one more copy.  A null vec_id names no group while the group has another.
    No rows give no rows; other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "label", "embedding")
    usable = F.col("label").isNotNull() & has_direction(F.col("embedding"))
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    rows = rows.where(usable)
    distinct = checkpointed(rows.groupBy("label", "embedding").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least")).withColumns({
            "key": F.monotonically_increasing_id(), "width": F.size("embedding"), "unit": unit_vector(F.col("embedding"))}))
    width = distinct.agg(F.max("width")).first()[0]
    if width is None:
        return alone
    tile = max(STRIP, TILE_NUMBERS // width)
    placed = with_cells(distinct.select("label", "width", "key", "unit", "copies"), (2 - 2 * least_cosine) ** 0.5)
    found = checkpointed(tiles_of(placed, tile).groupBy("label", "width", "cell", "row", "column").applyInPandas(
        lambda tile_rows: tile_links(tile_rows, least_cosine), "key long, hub long, links long"))

    direct = found.groupBy("key").agg((F.sum("links") - 1).alias("n_links"))
    edges = found.where("key != hub").select("key", "hub")
    edges = checkpointed(edges.unionByName(edges.select(F.col("hub").alias("key"), "hub")).distinct())
    counted = distinct.select("key", "label", "embedding", "copies", "least").join(direct, "key")
    if edges.isEmpty():
        grouped = counted.withColumn("component_id", F.col("least"))
    else:
        labels = connected_components(edges.select("key"), edges, "key", "hub").withColumnRenamed("label", "group")
        linked = distinct.select("key", "least").join(labels, "key")
        least = linked.groupBy("group").agg(F.min("least").alias("component_id"))
        grouped = counted.join(join_groups(labels, least), "key", "left").withColumn(
            "component_id", F.coalesce("component_id", "least"))
    return join_to_copies(rows, checkpointed(grouped.drop("key", "least")), ["label", "embedding"]).select(
        "vec_id", "n_links", "component_id").unionByName(alone)


def join_groups(labels: DataFrame, least: DataFrame) -> DataFrame:
    """(key, component_id) of every linked vector; a group of very many does not become one task's work."""
    sizes = labels.groupBy("group").agg(F.count(F.lit(1)).alias("copies"))
    return join_to_copies(labels, least.join(sizes, "group"), ["group"]).select("key", "component_id")
