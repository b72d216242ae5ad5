"""Referral graph algorithms against brute force, and multi-date stores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from claimsight.operators.graph import connected_components, pagerank
from claimsight.sources.claims import read_table
from datafolders import data_dir


def test_components_on_a_made_up_graph(spark):
    edges = [("b", "a"), ("c", "b"), ("d", "c"), ("e", "e"), ("x", "y"), ("z", "y"), ("q", "p"), ("p", "q")]
    nodes = spark.createDataFrame([(n,) for n in "abcdexyzpqw"], "node string")
    e = spark.createDataFrame(edges, "a string, b string")
    got = {r["node"]: (r["component_id"], r["component_size"]) for r in connected_components(nodes, e).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "e": ("e", 1),
                   "x": ("x", 3), "y": ("x", 3), "z": ("x", 3), "p": ("p", 2), "q": ("p", 2), "w": ("w", 1)}


def test_long_chain_converges(spark):
    n = 200
    nodes = spark.createDataFrame([(f"n{i:04d}",) for i in range(n)], "node string")
    e = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(n - 1)], "a string, b string")
    got = connected_components(nodes, e)
    assert got.select("component_id").distinct().collect()[0][0] == "n0000"
    assert got.where(F.col("component_size") != n).count() == 0


def test_pagerank_matches_dense_power_iteration(spark):
    names = ["A", "B", "C", "D", "E"]
    w = {("A", "B"): 3.0, ("B", "C"): 1.0, ("C", "A"): 2.0, ("A", "C"): 1.0, ("D", "C"): 5.0}
    nodes = spark.createDataFrame([(n,) for n in names], "node string")
    edges = spark.createDataFrame([(a, b, x) for (a, b), x in w.items()], "src string, dst string, w double")
    got = {r["node"]: r["rank"] for r in pagerank(nodes, edges, tol=1e-14).collect()}
    idx = {n: i for i, n in enumerate(names)}
    m = np.zeros((5, 5))
    for (a, b), x in w.items():
        m[idx[a], idx[b]] = x
    out = m.sum(1)
    p = np.divide(m, out[:, None], out=np.zeros_like(m), where=out[:, None] > 0)
    r = np.full(5, 0.2)
    for _ in range(2000):
        r = 0.15 / 5 + 0.85 * (r @ p + r[out == 0].sum() / 5)
    assert abs(sum(got.values()) - 1) < 1e-12
    assert max(abs(got[k] - r[idx[k]]) for k in names) < 1e-12


def _brute_force_network(pdf):
    nodes = sorted(set(pdf.provider_id) | set(pdf.referring_provider_id.dropna()))
    idx = {n: i for i, n in enumerate(nodes)}
    parent = list(range(len(nodes)))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    refs = pdf.dropna(subset=["referring_provider_id"])
    refs = refs[refs.referring_provider_id != refs.provider_id]
    for a, b in zip(refs.referring_provider_id, refs.provider_id):
        ra, rb = find(idx[a]), find(idx[b])
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(idx[n]), []).append(n)
    comps = {x: (min(g), len(g)) for g in groups.values() for x in g}
    w = np.zeros((len(nodes), len(nodes)))
    for (a, b), c in refs.groupby(["referring_provider_id", "provider_id"]).size().items():
        w[idx[a], idx[b]] += c
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(3000):
        r = 0.15 / len(nodes) + 0.85 * (r @ p + r[out == 0].sum() / len(nodes))
    return comps, dict(zip(nodes, r))


def test_referral_network_matches_brute_force_on_the_tables(spark):
    from claimsight import jobs

    for folder in ("sf0.001", "odd"):
        path = data_dir(folder)
        pdf = read_table(spark, path, "claim_lines").select("provider_id", "referring_provider_id").toPandas()
        comps, ranks = _brute_force_network(pdf)
        got = {r["provider_id"]: (r["component_id"], r["component_size"])
               for r in jobs.referral_components(spark, path).collect()}
        assert got == comps
        got_rank = {r["provider_id"]: r["rank"] for r in jobs.provider_referral_rank(spark, path).collect()}
        assert set(got_rank) == set(ranks)
        assert max(abs(got_rank[k] - ranks[k]) for k in ranks) < 1e-9
