"""A tamper-evident manifest of a dataset: hash trees over all its rows.

Every row is a leaf.  The leaves of one part of the data (for example one
language) form a tree whose nodes are the hashes of up to ``FAN_OUT``
consecutive children; the roots of the parts form one more tree.  A row's path
of sibling hashes then proves that it belongs to the dataset.

A node lives on the row of its first child.  On the ordered rows the next node
of level n therefore stands ``FAN_OUT ** n`` rows further, so lag and lead with
fixed offsets reach all siblings.  Each pass builds ``LEVELS`` levels inside
blocks of a few hundred rows, so that no task holds a whole part.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallkit.operators.paging import rank_within_groups
from recallkit.session import checkpointed

FAN_OUT = 8
LEVELS = 3
BLOCK = FAN_OUT ** LEVELS


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the concatenated texts."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(*values: Column) -> Column:
    """Hash of a row's values: each its UTF-8 byte count, ``:`` and the value, or ``-`` if null."""
    sized = lambda text: F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return digest(*(sized(value.cast("string")) for value in values))


def _block_levels(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, place, node) with ``steps`` up to the top of their block, and that ``top`` on its first row.

    A step is null where its level does not exist because one node is left.
    """
    nodes = nodes.withColumn("block", F.floor(F.col("place") / BLOCK))
    block = Window.partitionBy("tree", "block").orderBy("place")
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    level = nodes.withColumn("top", F.col("node"))
    for number in range(LEVELS):
        apart = FAN_OUT ** number
        slot = F.floor(F.col("place") / apart) % FAN_OUT
        earlier = [F.when(slot >= n, F.lag("top", n * apart).over(block)) for n in range(FAN_OUT - 1, 0, -1)]
        later = [F.when(slot + n < FAN_OUT, F.lead("top", n * apart).over(block)) for n in range(1, FAN_OUT)]
        only = (F.col("place") == 0) & (F.col("_after") == "")
        level = level.withColumns({"_before": F.concat_ws("", *earlier), "_after": F.concat_ws("", *later)}).withColumn(
            f"_step{number}", F.when(F.col("top").isNotNull() & ~only, F.struct(
                F.col("_before").alias("before"), F.col("_after").alias("after")))).withColumn(
            "top", F.when((F.col("place") % (apart * FAN_OUT) == 0), F.when(only, F.col("top")).otherwise(
                digest(F.col("top"), F.col("_after")))))
    # Rows below a node come after its own row and before the next node's.
    steps = [F.last(f"_step{number}", ignorenulls=True).over(so_far) for number in range(LEVELS)]
    return level.withColumn("steps", F.array(*steps)).drop(
        "_before", "_after", *(f"_step{number}" for number in range(LEVELS)))


def _with_paths(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` (tree, place, node, ...) with their path and what ``finish`` adds to the root of each tree.

    ``finish`` gets one row (tree, node) for each tree and returns it with
    ``path`` and further columns, which all nodes of the tree receive.
    """
    built = _block_levels(nodes)
    tops = checkpointed(built.where(F.col("top").isNotNull()).select(
        "tree", F.col("block").alias("place"), F.col("top").alias("node")))
    if tops.where("place > 0").isEmpty():
        above = finish(tops.select("tree", "node")).withColumn("place", F.lit(0).cast("long"))
    else:
        above = _with_paths(tops, finish)
    above = above.withColumnsRenamed({"path": "_above", "place": "block"}).drop("node")
    own = F.filter("steps", lambda step: step.isNotNull())
    return built.join(above, ["tree", "block"]).withColumn("path", F.concat(own, "_above")).drop(
        "_above", "block", "steps", "top")


def with_proofs(rows: DataFrame, part: str, order_by: Sequence[str]) -> DataFrame:
    """``rows`` (with their hash in ``leaf``) with ``path``, ``subroot`` and ``root``.

    The rows of each value of the text column ``part`` form a tree, in the
    order of ``order_by`` and then ``leaf``, nulls first; the trees are ordered
    by that value, null first.  ``path`` lists for each level the hashes
    ``before`` and ``after`` the row's own, as joined hex text.

    A part with one row has that leaf as its subroot.  Rows that repeat in
    full stand next to each other in any order.  No rows give no rows.  Columns
    of ``rows`` named path, subroot or root are replaced.
    """
    # Fields of a struct cannot clash with the names used here.
    named = rows.select(F.struct("*").alias("row"), *(F.col(name).alias(f"_by{n}") for n, name in enumerate(order_by)),
                        F.coalesce(F.concat(F.lit("="), F.col(part)), F.lit("")).alias("tree"),
                        F.col("leaf").alias("node"))
    keys = [f"_by{n}" for n in range(len(order_by))]
    placed = rank_within_groups(named, ["tree"], [*keys, "node"], output="place").drop(*keys)
    nothing = F.array().cast("array<struct<before:string,after:string>>")

    def join_trees(subroots: DataFrame) -> DataFrame:
        ordered = rank_within_groups(subroots, [], ["tree"], output="place").select(
            F.lit("").alias("tree"), "place", "node", F.col("tree").alias("part"), F.col("node").alias("subroot"))
        whole = _with_paths(ordered, lambda top: top.select("tree", "node", nothing.alias("path"), F.col("node").alias("root")))
        return checkpointed(whole.select(F.col("part").alias("tree"), "node", "path", "subroot", "root"))

    found = _with_paths(placed, join_trees)
    kept = [F.col("row")[name].alias(name) for name in rows.columns if name not in ("path", "subroot", "root")]
    return found.select(*kept, "path", "subroot", "root")


def proof_digest(path: Column) -> Column:
    """Hash of all sibling hashes of a path, from the leaf to the root, left to right."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""))


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path; it differs from the true root if the leaf was changed."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["before"], node, step["after"]))
