"""Column functions against their stated rules, on hand-made odd inputs."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.functions import (
    cast_price,
    lenient_int,
    normalize_key,
    parse_date_strict,
    size_from_sku,
    size_weight,
    split_components,
)


def _one(spark, fn, values, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_lenient_int(spark):
    vals = ["007", " 2 ", "1.9", "-1.9", ".5", "+1", "abc", "1e2", "", "3000000000", None, "0", "-0", "2147483647", "5.", "+", "."]
    want = [7, 2, 1, -1, 0, 1, None, None, None, None, None, 0, 0, 2147483647, 5, None, None]
    assert _one(spark, lenient_int, vals) == want


def test_normalize_key_is_idempotent(spark):
    vals = ["007", " 12 ", "x9", "#N/A", "1.5e9", "0", None, "-3.7"]
    once = _one(spark, normalize_key, vals)
    assert once == ["7", "12", None, None, None, "0", None, "-3"]
    assert _one(spark, normalize_key, once) == once


def test_parse_date_strict(spark):
    vals = ["2015-01-05", "2015-02-30", "2016-13-01", "20150704", "2015-1-5", "n/a", None, "2016-02-29"]
    want = [datetime.date(2015, 1, 5), None, None, None, None, None, None, datetime.date(2016, 2, 29)]
    assert _one(spark, parse_date_strict, vals) == want


def test_cast_price(spark):
    vals = ["12.50", " 16.7 ", "12.345", "99.995", "100", "1e1", "-3.00", "abc", "", None, "11"]
    want = [Decimal("12.50"), Decimal("16.70"), Decimal("12.35"), None, None, Decimal("10.00"),
            Decimal("-3.00"), None, None, None, Decimal("11.00")]
    assert _one(spark, cast_price, vals) == want


def test_size_from_sku(spark):
    vals = ["abc_def_xl", "house_special", "plain", "a_xs", "a_12", None]
    assert _one(spark, size_from_sku, vals) == ["XL", "SPECIAL", "PLAIN", "XS", "12", None]


def test_size_weight(spark):
    vals = ["S", "M", "L", "XL", "XXL", "XS", "12", "s", "SPECIAL", None]
    assert _one(spark, size_weight, vals) == [1, 2, 3, 4, 5, None, 12, None, None, None]


def test_split_components_round_trip(spark):
    vals = ["a, b,c, ", "Tomato, Cheese", "x", "", "a, a", "Crème Fraîche, Jalapeño"]
    got = _one(spark, split_components, vals)
    assert got[0] == ["a", "b,c", ""]
    assert got[4] == ["a", "a"]
    assert [", ".join(g) for g in got] == vals
