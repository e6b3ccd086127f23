"""Approximate reports and firm clusters checked against exact, brute-force answers."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from recallkit.jobs import analytics
from tests.compare import duckdb_result



def current(*cols: str) -> str:
    """Each recall's latest row, ties broken by the listed columns (largest first)."""
    order = ", ".join(["landed_at DESC"] + [f"{c} DESC NULLS LAST" for c in cols])
    return (f"SELECT * FROM recall_records QUALIFY row_number() OVER "
            f"(PARTITION BY recall_number ORDER BY {order}) = 1")

VALID = "CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') THEN try_strptime({x}, '%Y%m%d')::DATE END"


@pytest.fixture(params=["small", "odd"])
def tables(request, tables_small, tables_odd):
    return tables_small if request.param == "small" else tables_odd


def test_distinct_firms_within_five_percent(spark, tables):
    got = {r["report_month"]: r["firms_approx"]
           for r in analytics.approx_distinct_firms_by_month(spark, tables).collect()}
    d = VALID.format(x="report_date")
    _, exact = duckdb_result(
        f"SELECT CAST(date_trunc('month', {d}) AS DATE), count(DISTINCT recalling_firm) "
        f"FROM recall_records WHERE {d} IS NOT NULL GROUP BY 1", tables)
    assert set(got) == {m for m, _ in exact}
    for month, n in exact:
        assert abs(got[month] - n) <= 0.05 * n


def test_duration_quantiles_rank_bounds(spark, tables):
    rows = analytics.approx_duration_quantiles(spark, tables).collect()
    s, e = VALID.format(x="recall_initiation_date"), VALID.format(x="termination_date")
    _, exact = duckdb_result(
        f"SELECT classification, date_diff('day', {s}, {e}) FROM "
        f"({current('recall_initiation_date', 'termination_date', 'classification')}) c "
        f"WHERE {s} IS NOT NULL AND {e} IS NOT NULL", tables)
    groups = defaultdict(list)
    for cls, d in exact:
        groups[cls].append(d)
    assert {r["classification"] for r in rows} == set(groups)
    for r in rows:
        values = sorted(groups[r["classification"]])
        n = len(values)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, f"{got} does not occur"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_heavy_hitters_bounds(spark, tables):
    share = 0.01
    got = {r["recalling_firm"]: r["rows_approx"]
           for r in analytics.approx_heavy_hitter_firms(spark, tables, share).collect()}
    _, exact = duckdb_result(
        "SELECT recalling_firm, count(*) FROM recall_records WHERE recalling_firm IS NOT NULL GROUP BY 1",
        tables)
    _, total = duckdb_result("SELECT count(*) FROM recall_records", tables)
    n = total[0][0]
    counts = dict(exact)
    for firm, c in counts.items():
        if c >= share * n:
            assert firm in got
        if c < 0.9 * share * n:
            assert firm not in got
    for firm, est in got.items():
        assert abs(est - counts[firm]) <= 0.001 * n


def test_firm_clusters_match_union_find(spark, tables):
    got = {r["recalling_firm"]: (r["cluster"], r["cluster_size"])
           for r in analytics.firm_entity_clusters(spark, tables).collect()}
    ev = ("CASE WHEN regexp_full_match(trim(event_id, ' '), '[+-]?[0-9]+') "
          "THEN TRY_CAST(trim(event_id, ' ') AS INTEGER) END")
    _, rows = duckdb_result(
        f"SELECT recalling_firm, {ev}, address_1, postal_code FROM "
        f"({current('recalling_firm', 'event_id', 'address_1', 'postal_code')}) c "
        "WHERE recalling_firm IS NOT NULL", tables)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    for firm, event, addr, postal in rows:
        parent.setdefault(firm, firm)
        keys = []
        if event is not None:
            keys.append(("e", event))
        if addr is not None and postal is not None:
            keys.append(("a", addr, postal))
        for k in keys:
            if k in by_key:
                union(firm, by_key[k])
            else:
                by_key[k] = firm
    roots = {f: find(f) for f in parent}
    members = defaultdict(list)
    for f, r in roots.items():
        members[r].append(f)
    expected = {f: (min(members[r]), len(members[r])) for f, r in roots.items()}
    assert got == expected


def test_components_of_a_long_chain(spark):
    from recallkit.operators.entities import connected_components

    n = 40
    names = [f"n{i:02d}" for i in reversed(range(n))]
    nodes = spark.createDataFrame([(x,) for x in names], "node string")
    edges = spark.createDataFrame(
        [(names[i], f"k{i}") for i in range(n - 1)] + [(names[i + 1], f"k{i}") for i in range(n - 1)]
        + [("solo", "k-solo")], "node string, key string")
    nodes = nodes.unionByName(spark.createDataFrame([("solo",)], "node string"))
    got = {r.node: r.label for r in connected_components(nodes, edges, "node", "key").collect()}
    assert got == {**{x: "n00" for x in names}, "solo": "solo"}
