"""Upserts and as-of joins against brute-force versions on small random tables."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from salesmart.operators.asof import asof_join, candidate_join, top1_with_ties, validity_intervals
from salesmart.operators.upsert import fold_latest, upsert
from tests.conftest import rows_of


def test_upsert_updates_inserts_and_never_matches_null_keys(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    source = spark.createDataFrame([("a", 10), ("c", 30), (None, 40)], "k string, v int")
    got = rows_of(upsert(target, source, ["k"]))
    assert got == rows_of(spark.createDataFrame([("a", 10), ("b", 2), ("c", 30), (None, 3), (None, 40)], "k string, v int"))


def test_upsert_updates_every_stored_duplicate(spark):
    target = spark.createDataFrame([("a", 1), ("a", 1)], "k string, v int")
    source = spark.createDataFrame([("a", 5)], "k string, v int")
    assert rows_of(upsert(target, source, ["k"])) == [("a", 5), ("a", 5)]


def test_upsert_fails_on_ambiguous_match(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    source = spark.createDataFrame([("a", 5), ("a", 6)], "k string, v int")
    with pytest.raises(PySparkException):
        upsert(target, source, ["k"]).collect()


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_fold_equals_sequential_upserts(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for run in range(5):
        keys = rnd.sample(["a", "b", "c", "d", "e", "f"], rnd.randint(0, 4))
        rows += [(run, k, rnd.randint(0, 9)) for k in keys]
        rows += [(run, None, rnd.randint(0, 9)) for _ in range(rnd.randint(0, 2))]
    rows = [(r, k, v, i) for i, (r, k, v) in enumerate(rows)]
    schema = "run int, k string, v int, id int"
    batches = spark.createDataFrame(rows, schema)
    folded = fold_latest(batches, ["k"], "run", row_id=["id"]).drop("run")
    target = spark.createDataFrame([], "k string, v int, id int")
    for run in range(5):
        src = batches.filter(F.col("run") == run).drop("run")
        target = upsert(target, src, ["k"])
    assert rows_of(folded) == rows_of(target)


def _history(spark, rnd):
    rows = []
    for sku in ["a", "b", "c"]:
        for _ in range(rnd.randint(0, 4)):
            d = datetime.date(2015, 1, 1) + datetime.timedelta(days=rnd.randint(0, 40))
            for _ in range(rnd.randint(1, 2)):
                rows.append((sku, d, rnd.randint(1, 99)))
    rows.append((None, datetime.date(2015, 1, 1), 5))
    return spark.createDataFrame(rows, "sku string, effective_date date, price int")


@pytest.mark.parametrize("seed", [4, 5, 6, 7])
def test_asof_equals_candidates_then_newest(spark, seed):
    rnd = random.Random(seed)
    hist = _history(spark, rnd)
    facts = spark.createDataFrame(
        [
            (f"l{i}", rnd.choice(["a", "b", "c", "z", None]),
             datetime.date(2014, 12, 20) + datetime.timedelta(days=rnd.randint(0, 70)))
            for i in range(40)
        ] + [("late", "a", datetime.date(9999, 12, 31))],
        "line_id string, sku string, order_date date",
    )
    got = asof_join(facts, hist)
    cand = candidate_join(facts, hist)
    brute = top1_with_ties(cand, ["line_id"], "effective_date")
    assert rows_of(got) == rows_of(brute)
    # brute force in Python
    h = [r.asDict() for r in hist.collect()]
    want = []
    for f in facts.collect():
        eligible = [r for r in h if r["sku"] is not None and r["sku"] == f["sku"] and r["effective_date"] <= f["order_date"]]
        if not eligible:
            want.append((f["line_id"], f["sku"], f["order_date"], None, None))
            continue
        top = max(r["effective_date"] for r in eligible)
        want += [(f["line_id"], f["sku"], f["order_date"], r["effective_date"], r["price"]) for r in eligible if r["effective_date"] == top]
    assert rows_of(got) == rows_of(spark.createDataFrame(want, "line_id string, sku string, order_date date, effective_date date, price int"))


def test_validity_intervals_have_no_gaps(spark):
    hist = _history(spark, random.Random(9))
    iv = validity_intervals(hist).collect()
    by = {}
    for r in iv:
        by.setdefault(r["sku"], []).append(r)
    for rows in by.values():
        rows.sort(key=lambda r: r["effective_date"])
        for a, b in zip(rows, rows[1:]):
            assert a["valid_to"] == b["effective_date"]
        assert rows[-1]["valid_to"] is None
