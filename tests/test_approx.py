"""Approximate aggregates against exact answers computed from the same rows."""

from __future__ import annotations

import collections

from salesmart import jobs
from tests.conftest import data_dir


def test_approx_distinct_orders_within_error(spark):
    src = data_dir("sf0.001")
    exact = collections.defaultdict(set)
    for r in jobs.silver_priced_lines(spark, src).select("year_month", "category", "order_id").collect():
        exact[(r[0], r[1])].add(r[2])
    got = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_orders(spark, src).collect()}
    assert set(got) == set(exact)
    for k, ids in exact.items():
        n = len(ids)
        if n <= 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_order_value_quantiles_rank_error(spark):
    src = data_dir("sf0.001")
    values = collections.defaultdict(lambda: collections.defaultdict(float))
    has = collections.defaultdict(set)
    for r in jobs.silver_priced_lines(spark, src).select("order_id", "year_month", "price", "quantity").collect():
        if r["price"] is not None and r["quantity"] is not None:
            values[r["year_month"]][r["order_id"]] += float(r["price"]) * r["quantity"]
            has[r["year_month"]].add(r["order_id"])
    for row in jobs.approx_order_value_quantiles(spark, src).collect():
        vals = sorted(values[row["year_month"]][o] for o in has[row["year_month"]])
        n = len(vals)
        assert row["orders"] == n
        for q, est in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            target = q * n
            ranks = [i + 1 for i, v in enumerate(vals) if abs(v - est) < 1e-6]
            assert ranks, f"{est} is not an order value"
            assert min(abs(rk - target) for rk in ranks) <= max(1.0, 0.01 * n)


def test_top_components_shares(spark):
    src = data_dir("sf0.001")
    units = collections.defaultdict(lambda: collections.defaultdict(int))
    for r in jobs.expand_components(spark, src).select("year_month", "component", "component_units").collect():
        if r[2] is not None:
            units[r[0]][r[1]] += r[2]
    got = collections.defaultdict(dict)
    for r in jobs.approx_top_components(spark, src).collect():
        got[r[0]][r[1]] = r[2]
    for month, comps in units.items():
        total = sum(comps.values())
        for c, u in comps.items():
            share = u / total
            if share >= 0.02:
                assert c in got[month]
            if share < 0.01:
                assert c not in got[month]
            if c in got[month]:
                assert abs(got[month][c] - u) <= 0.005 * total
