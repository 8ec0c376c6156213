"""Data-quality views against brute-force versions over the odd sample tables."""

from __future__ import annotations

import collections
import re

from salesmart import jobs
from tests.conftest import data_dir


def _int_like(s):
    return s is not None and re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", s.strip(" \t\n\r\f\v")) is not None


def _lenient(s):
    if not _int_like(s):
        return None
    t = s.strip(" \t\n\r\f\v").split(".")[0]
    if t in ("", "+", "-"):
        return 0
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def _date_ok(s):
    import datetime

    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return datetime.date.fromisoformat(s)
    except ValueError:
        return None


def _blank(v):
    return v is None or v == ""


def test_quarantine_matches_brute_force(spark):
    src = data_dir("odd")
    got = collections.Counter()
    for r in jobs.quarantine_bad_rows(spark, src).collect():
        got[(r["source"], r["run_at"], r["key_text"], r["reason"])] += r["rows"]

    want = collections.Counter()
    def nz(v):
        return None if v == "" else v
    heads = [r for r in spark.read.parquet(f"{src}/raw_orders.parquet").collect() if "orders" in r["file_name"]]
    groups = collections.defaultdict(list)
    for r in heads:
        oid, date, time = nz(r["order_id"]), nz(r["date"]), nz(r["time"])
        key = _lenient(oid)
        d = _date_ok(date)
        k = (r["landed_at"], oid)
        if oid is None:
            want[("raw_orders",) + k + ("null_key",)] += 1
        elif key is None:
            want[("raw_orders",) + k + ("bad_key",)] += 1
        if date is None:
            want[("raw_orders",) + k + ("null_date",)] += 1
        elif d is None:
            want[("raw_orders",) + k + ("bad_date",)] += 1
        if time is None:
            want[("raw_orders",) + k + ("null_time",)] += 1
        if key is not None:
            groups[(r["landed_at"], key)].append((d is None, d or "", time is None, time or "", oid))
    for (landed, _), rows in groups.items():
        rows.sort()
        for row in rows[1:]:
            want[("raw_orders", landed, row[4], "duplicate_key")] += 1

    lines = [r for r in spark.read.parquet(f"{src}/raw_order_details.parquet").collect() if "order_details" in r["file_name"]]
    lgroups = collections.defaultdict(list)
    fields = ["order_details_id", "order_id", "pizza_id", "quantity"]
    for r in lines:
        if any(_blank(r[f]) for f in fields):
            want[("raw_order_details", r["landed_at"], nz(r["order_details_id"]), "incomplete")] += 1
        else:
            lgroups[(r["landed_at"], r["order_details_id"])].append((r["order_id"], r["pizza_id"], r["quantity"]))
    for (landed, lid), rows in lgroups.items():
        rows.sort()
        if len(rows) > 1:
            want[("raw_order_details", landed, lid, "duplicate_line")] += len(rows) - 1
        if _lenient(rows[0][2]) is None:
            want[("raw_order_details", landed, lid, "bad_quantity")] += 1

    assert {k: v for k, v in got.items() if k[0] != "raw_pizzas"} == dict(want)


def test_orders_without_lines_counts(spark):
    src = data_dir("sf0.001")
    lines = jobs.silver_order_lines(spark, src).collect()
    want = collections.defaultdict(lambda: [0, False])
    for r in lines:
        if r["line_id"] is None:
            want[r["order_id"]][0] += 1
    for r in lines:
        if r["line_id"] is not None and r["order_id"] in want:
            want[r["order_id"]][1] = True
    got = {r["order_id"]: [r["rows"], r["has_lines"]] for r in jobs.orders_without_lines(spark, src).collect()}
    assert got == dict(want)


def test_revenue_by_store_matches_brute_force(spark):
    import decimal

    from salesmart.functions import normalize_key

    src = data_dir("sf0.001")
    heads = spark.read.parquet(f"{src}/raw_orders.parquet").filter("file_name LIKE '%orders%'")
    keyed = heads.select(normalize_key("order_id").alias("k"), "file_name").collect()
    shop = {}
    for r in keyed:
        m = re.match(r"orders_[0-9]{8}_([^_.]+)", r["file_name"])
        if r["k"] is not None and m:
            shop[r["k"]] = min(shop.get(r["k"], m.group(1)), m.group(1))
    want = collections.defaultdict(lambda: [decimal.Decimal(0), False, set()])
    for r in jobs.silver_priced_lines(spark, src).collect():
        g = want[(r["year_month"], shop.get(r["order_id"]))]
        if r["price"] is not None and r["quantity"] is not None:
            g[0] += r["price"] * r["quantity"]
            g[1] = True
        g[2].add(r["order_id"])
    got = {(r["year_month"], r["store"]): (r["sales_value"], r["orders"]) for r in jobs.revenue_by_store(spark, src).collect()}
    assert got == {k: (v[0] if v[1] else None, len(v[2])) for k, v in want.items()}
