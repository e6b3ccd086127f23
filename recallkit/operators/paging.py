"""Offset/limit pages, page bookkeeping and ranks inside large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallkit.session import work_dir


# Values that cut a column into ranges.
RANGES = 32


def _order_cols(order_by: Sequence) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def page_slice(df: DataFrame, order_by: Sequence[str], skip: int = 0, limit: int = 100) -> DataFrame:
    """Rows ``skip+1 .. skip+limit`` of the order by these columns, with a 1-based ``position``.

    Rows are first counted by ranges of the first column, whose ends are drawn
    from the data.  Only the ranges that hold the page are read again and
    sorted, however deep the page is.
    """
    first = F.col(order_by[0])
    drawn = df.where(first.isNotNull()).select(first.alias("end")).orderBy(F.rand(7)).limit(RANGES)
    ends = drawn.agg(F.sort_array(F.collect_set("end"))).first()[0]
    # An end is a range of its own, so a value that very many rows share is one too; null comes first.
    below = F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end < first)) if ends else F.lit(0)
    number = F.when(first.isNull(), -1).otherwise(2 * below + first.isin(ends).cast("int"))
    counts = sorted(df.groupBy(number.alias("range")).count().collect())
    before, held = 0, []
    for at, rows in counts:
        if before + rows > skip and before < skip + limit:
            held.append((at, before))
        before += rows
    if not held:
        return df.limit(0).withColumn("position", F.lit(0).cast("long"))
    low, high = held[0][0], held[-1][0]
    # Comparisons with plain values reach the scan.
    inside = F.lit(True)
    if low > 0:
        inside = (first >= ends[low // 2]) if low % 2 else (first > ends[low // 2 - 1])
    if 0 <= high < 2 * len(ends):
        upper = (first <= ends[high // 2]) if high % 2 else (first < ends[high // 2])
        inside = (inside & upper) if low >= 0 else (upper | first.isNull())
    elif high < 0:
        inside = first.isNull()
    if low == 0:
        inside = inside & first.isNotNull()
    page = df.where(inside).orderBy(*_order_cols(order_by)).offset(skip - held[0][1]).limit(limit)
    return page.withColumn("position", F.row_number().over(Window.orderBy(*_order_cols(order_by))) + F.lit(skip).cast("long"))


def page_progress(df: DataFrame, page_size: int = 100, group: str = "batch_name") -> DataFrame:
    """Per group and page: records, start offset, running total and short-page flag.

    Page sizes follow from the group's row count alone, so only a count per
    group is shuffled; no group is gathered into one task.
    """
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    pages = counts.withColumn(
        "page", F.explode(F.sequence(F.lit(0), F.ceil(F.col("_n") / page_size).cast("int") - 1))
    )
    start = F.col("page").cast("long") * page_size
    records = F.least(F.lit(page_size).cast("long"), F.col("_n") - start)
    return pages.select(
        group,
        F.col("page").cast("int").alias("page"),
        records.cast("int").alias("records"),
        start.alias("start_offset"),
        (start + records).alias("running_total"),
        (records < page_size).alias("short_page"),
    )


def rank_within_groups(df: DataFrame, groups: Sequence[str], order_by: Sequence,
                       output: str = "rank", num_partitions: int | None = None,
                       spread_by: int | None = None) -> DataFrame:
    """Add a 0-based rank of each row inside its group, in ``order_by`` order.

    Rows are range-partitioned and sorted on (groups, order) so a large group
    spreads over many tasks; ``spread_by`` limits the range keys to the groups
    and that many order columns, which keeps long texts out of the boundaries.
    Each task reports how many rows of each group it holds; prefix sums over
    those small counts give each task's starting rank, and the rank is that
    offset plus the row's index inside the task.  Ties on every sort key take
    adjacent ranks in any order.

    The numbered rows are written once to the shared work folder, and both the
    counts and the ranks come from that copy: range boundaries are sampled, so
    a second shuffle could deal the rows differently.
    """
    spark = df.sparkSession
    keys = [F.col(g).asc_nulls_first() for g in groups] + _order_cols(order_by)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = keys if spread_by is None else keys[:len(groups) + spread_by]
    path = work_dir(spark, "ranks")
    (df.repartitionByRange(n, *ranges)
     .sortWithinPartitions(*keys)
     .withColumn("_pid", F.spark_partition_id())
     .withColumn("_seq", F.monotonically_increasing_id())
     .write.parquet(path, compression="zstd"))
    ordered = spark.read.parquet(path)
    renamed = {g: f"_g{i}" for i, g in enumerate(groups)}
    summary = ordered.groupBy("_pid", *groups).agg(
        F.min("_seq").alias("_first_seq"), F.count(F.lit(1)).alias("_cnt"))
    # One row per task and group it touches.
    w = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    summary = summary.withColumn("_offset", F.sum("_cnt").over(w) - F.col("_cnt")).select(
        F.col("_pid").alias("_spid"), *[F.col(g).alias(r) for g, r in renamed.items()],
        "_first_seq", "_offset")
    cond = [F.col("_pid") == F.col("_spid")] + [
        F.col(g).eqNullSafe(F.col(r)) for g, r in renamed.items()]
    return ordered.join(summary, on=cond, how="inner").select(
        *df.columns,
        (F.col("_offset") + F.col("_seq") - F.col("_first_seq")).alias(output),
    )
