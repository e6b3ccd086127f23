"""Record versions: latest rows per key, upserts, changes between versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, key: str | Sequence[str] = "recall_number",
                order: str = "landed_at", columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order``.

    Implemented as ``max(struct(order, *columns))`` per key, a partial
    aggregation: each task first keeps one row per key, so only one candidate
    per key and task is shuffled.  Ties on ``order`` are broken by the other
    columns, which makes the choice deterministic.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if columns is None:
        columns = [c for c in df.columns if c not in keys and c != order]
    columns = [c for c in columns if c not in keys and c != order]
    best = F.max(F.struct(F.col(order).alias(order), *[F.col(c) for c in columns]))
    return df.groupBy(*keys).agg(best.alias("_v")).select(*keys, "_v.*")


def current_recalls(records: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each recall number's row from its latest landed version."""
    return latest_rows(records, "recall_number", "landed_at", columns)


def upsert_latest(target: DataFrame | None, updates: DataFrame,
                  key: str = "recall_number", order: str = "landed_at") -> DataFrame:
    """Merge ``updates`` into ``target`` keyed by ``key``; the greatest ``order`` wins.

    Applying the same rows twice gives the same table, and the result does not
    depend on the order the batches arrive in.
    """
    rows = updates if target is None else target.unionByName(updates, allowMissingColumns=True)
    return latest_rows(rows, key, order)


def first_and_last_versions(df: DataFrame, key: str, order: str,
                            value: str) -> DataFrame:
    """Per key: ``value`` at the least and at the greatest ``order``."""
    first = F.min(F.struct(F.col(order).alias("o"), F.col(value).alias("v")))
    last = F.max(F.struct(F.col(order).alias("o"), F.col(value).alias("v")))
    return df.groupBy(key).agg(first.alias("_first"), last.alias("_last")).select(
        key,
        F.col("_first.v").alias(f"first_{value}"),
        F.col("_last.v").alias(f"last_{value}"),
        F.col("_first.o").alias(f"first_{order}"),
        F.col("_last.o").alias(f"last_{order}"),
    )


def status_changes(records: DataFrame) -> DataFrame:
    """Recalls whose status differs between their first and latest landed version."""
    fl = first_and_last_versions(records, "recall_number", "landed_at", "status")
    return fl.where(
        (F.col("first_landed_at") != F.col("last_landed_at"))
        & ~F.col("first_status").eqNullSafe(F.col("last_status"))
    ).select("recall_number", "first_status", "last_status", "first_landed_at", "last_landed_at")


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Keep one row of each set of rows equal in every column (NULL equals NULL)."""
    return df.dropDuplicates()


def duplicate_counts(df: DataFrame, version: Sequence[str] = ("batch_name", "landed_at")) -> DataFrame:
    """Per version: input rows, distinct rows and the difference.

    Distinct rows are counted by grouping on every column once; the version
    columns are part of the row, so each distinct row belongs to one version.
    """
    version = list(version)
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.groupBy(*version).agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).withColumn("duplicates", F.col("rows") - F.col("distinct_rows"))


def republished_changes(records: DataFrame) -> DataFrame:
    """How each republished batch's latest version differs from its first.

    Versions are rows sharing ``batch_name`` and ``landed_at``.  The landed
    rows are reduced once, to one count per (batch, version, recall); version
    sizes and recall sets both come from that table, so the raw rows are
    scanned and shuffled a single time and no pair of rows is ever formed.
    """
    members = records.groupBy("batch_name", "landed_at", "recall_number").agg(
        F.count(F.lit(1)).alias("_n"))
    versions = members.groupBy("batch_name", "landed_at").agg(F.sum("_n").alias("_rows"))
    bounds = versions.groupBy("batch_name").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.min(F.struct("landed_at", "_rows")).getField("_rows").alias("first_rows"),
        F.max(F.struct("landed_at", "_rows")).getField("_rows").alias("last_rows"),
    ).where(F.col("versions") >= 2)
    tagged = members.where(F.col("recall_number").isNotNull()).join(
        bounds.select("batch_name", "first_landed_at", "last_landed_at"), "batch_name").select(
        "batch_name", "recall_number",
        (F.col("landed_at") == F.col("first_landed_at")).cast("int").alias("_in_first"),
        (F.col("landed_at") == F.col("last_landed_at")).cast("int").alias("_in_last"),
    ).where((F.col("_in_first") == 1) | (F.col("_in_last") == 1))
    per_recall = tagged.groupBy("batch_name", "recall_number").agg(
        F.max("_in_first").alias("f"), F.max("_in_last").alias("l"))
    diff = per_recall.groupBy("batch_name").agg(
        F.count(F.when((F.col("l") == 1) & (F.col("f") == 0), 1)).alias("new_recalls"),
        F.count(F.when((F.col("f") == 1) & (F.col("l") == 0), 1)).alias("dropped_recalls"),
    )
    return bounds.join(diff, "batch_name", "left").select(
        "batch_name", F.col("versions").cast("int").alias("versions"),
        "first_landed_at", "last_landed_at", "first_rows", "last_rows",
        F.coalesce("new_recalls", F.lit(0)).cast("long").alias("new_recalls"),
        F.coalesce("dropped_recalls", F.lit(0)).cast("long").alias("dropped_recalls"),
    )


def merge_versions(stored: DataFrame | None, batch: DataFrame, key: str = "recall_number",
                   order: str = "landed_at") -> DataFrame:
    """Merge a batch of landed rows into a table keyed by ``key``.

    The stored table carries ``versions``, the number of distinct ``order``
    values seen for the key.  A batch row replaces the stored row when its
    ``order`` is not older; versions grow by the batch's values newer than the
    stored one, so re-applying a batch changes nothing.
    """
    value_cols = [c for c in batch.columns if c not in (key, order)]
    latest = latest_rows(batch, key, order, value_cols)
    seen = batch.groupBy(key).agg(F.collect_set(order).alias("_seen"))
    incoming = latest.join(seen, key)
    if stored is None:
        return incoming.select(key, *value_cols, order,
                               F.size("_seen").cast("int").alias("versions"))
    s = stored.alias("s")
    b = incoming.alias("b")
    joined = s.join(b, F.col(f"s.{key}") == F.col(f"b.{key}"), "full_outer")
    take_new = F.col(f"s.{key}").isNull() | (
        F.col(f"b.{key}").isNotNull() & (F.col(f"b.{order}") >= F.col(f"s.{order}")))
    newer = F.size(F.filter(F.col("b._seen"), lambda t: F.col(f"s.{order}").isNull()
                            | (t > F.col(f"s.{order}"))))
    pick = {c: F.when(take_new, F.col(f"b.{c}")).otherwise(F.col(f"s.{c}")) for c in
            (key, *value_cols, order)}
    versions = (F.coalesce(F.col("s.versions"), F.lit(0))
                + F.coalesce(newer, F.lit(0))).cast("int")
    return joined.select(*[pick[c].alias(c) for c in (key, *value_cols, order)],
                         versions.alias("versions"))
