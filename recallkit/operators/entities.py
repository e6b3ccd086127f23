"""Firm entities: firm names linked through shared events or identical addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallkit.functions import int32_text
from recallkit.operators.versions import current_recalls
from recallkit.session import checkpointed


LINK_COLUMNS = ["recalling_firm", "event_id", "address_1", "postal_code"]


def firm_links(cur: DataFrame) -> DataFrame:
    """Bipartite edges (firm, key) of current recalls.

    A key is an integer event id or an address with its postal code; two
    firms sharing a key are linked.  Keeping the graph bipartite means a key
    shared by many firms adds one edge per firm, never one per pair.
    """
    cur = cur.where(F.col("recalling_firm").isNotNull())
    event = int32_text("event_id")
    by_event = cur.where(event.isNotNull()).select(
        "recalling_firm", F.concat(F.lit("e:"), event.cast("string")).alias("key"))
    by_address = cur.where(F.col("address_1").isNotNull() & F.col("postal_code").isNotNull()).select(
        "recalling_firm",
        F.concat(F.lit("a:"), F.to_json(F.array("address_1", "postal_code"))).alias("key"))
    return by_event.unionByName(by_address).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, node: str, key: str,
                         checkpoint_every: int = 1) -> DataFrame:
    """Label every node with the least node of its component.

    ``edges`` links nodes to keys; nodes sharing a key are connected.  Each
    round sends every key the least label of its nodes and every node the
    least label of its keys; then each node also takes its label's own label
    (pointer jumping), which shortens long chains by about half per round.
    Rounds repeat until no label changes.  All steps are aggregations with
    map-side combining or joins on one row per node, so a key or node with
    very many edges does not become one task's burden.  Labels are
    checkpointed to the shared checkpoint folder to cut the lineage between
    rounds.
    """
    labels = nodes.select(F.col(node), F.col(node).alias("label")).distinct()
    edges = edges.select(node, key).cache()
    rounds = 0
    while True:
        rounds += 1
        key_labels = edges.join(labels, node).groupBy(key).agg(F.min("label").alias("klabel"))
        offered = edges.join(key_labels, key).groupBy(node).agg(F.min("klabel").alias("offer"))
        spread = labels.join(offered, node, "left").select(
            node, F.col("label").alias("old"),
            F.least("label", F.coalesce("offer", "label")).alias("label"))
        parents = spread.select(F.col(node).alias("label"), F.col("label").alias("grand"))
        updated = spread.join(parents, "label", "left").select(
            node, F.least("label", F.coalesce("grand", "label")).alias("label"), "old")
        updated = updated.withColumn("_changed", F.col("label") < F.col("old")).drop("old")
        if rounds % checkpoint_every == 0:
            updated = checkpointed(updated)
        changed = updated.where(F.col("_changed")).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    edges.unpersist()
    return labels


def firm_entity_clusters(records: DataFrame) -> DataFrame:
    """Per firm: its cluster (least firm name in its component) and the cluster's size."""
    cur = current_recalls(records, LINK_COLUMNS)
    firms = cur.where(F.col("recalling_firm").isNotNull()).select("recalling_firm").distinct()
    labels = connected_components(firms, firm_links(cur), "recalling_firm", "key")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "recalling_firm", F.col("label").alias("cluster"), "cluster_size")
