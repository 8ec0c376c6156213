"""A two-batch example worked out by hand, from raw feed rows to the marts.

Batch 1 lands every feed at once into empty tables, so its prices take effect
on 2015-01-01. Batch 2 lands only a SKU file on 2015-01-15, so the previous
product snapshot stays in force. The rows are made up for the test and carry
the dirt the cleaning rules handle: padded and junk keys, a missing date and
time, a junk quantity, a repeated line and a line without a SKU.
"""

from __future__ import annotations

import datetime
import os
import tempfile
from decimal import Decimal

import pytest

from salesmart import jobs
from tests.conftest import rows_of

T1 = datetime.datetime(2015, 1, 9, 23, 0, 0)
T2 = datetime.datetime(2015, 1, 15, 6, 0, 0)
D = datetime.date


def _write(spark, root, name, cols, rows):
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols) + ", file_name string, landed_at timestamp_ntz")
    df.write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))


@pytest.fixture(scope="module")
def golden(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    of, lf = "orders_20150109_1.csv", "order_details_20150109_1.csv"
    _write(spark, root, "raw_orders", ["order_id", "date", "time"], [
        ("1", "2015-01-10", "12:00:00", of, T1),
        ("1", "2015-01-10", "12:00:00", of, T1),
        ("002", "2015-01-15", None, of, T1),
        ("3", "2014-12-31", "09:00:00", of, T1),
        ("4", None, "10:00:00", of, T1),
        ("5", "2015-01-20", "11:00:00", of, T1),
        ("x", "2015-01-20", "11:00:00", of, T1),
    ])
    _write(spark, root, "raw_order_details", ["order_details_id", "order_id", "pizza_id", "quantity"], [
        ("1", "1", "marg_s", "2", lf, T1),
        ("1", "1", "marg_s", "2", lf, T1),
        ("2", "1", "bbq_ckn_l", "1", lf, T1),
        ("3", "2", "marg_s", "1", lf, T1),
        ("4", "3", "marg_s", "1", lf, T1),
        ("5", "4", "marg_s", "abc", lf, T1),
        ("6", "2", "ghost_m", "1", lf, T1),
        ("7", "002", "marg_s", "1", lf, T1),
        ("8", "1", None, "1", lf, T1),
    ])
    _write(spark, root, "raw_pizzas", ["pizza_id", "pizza_type_id", "size", "price"], [
        ("marg_s", "marg", "S", "10.00", "pizzas_20150109.csv", T1),
        ("bbq_ckn_l", "bbq_ckn", "M", "20.25", "pizzas_20150109.csv", T1),
        ("ghost_m", "ghost", "M", "12.00", "pizzas_20150109.csv", T1),
        ("marg_s", "marg", "S", "11.00", "pizzas_20150115.csv", T2),
    ])
    _write(spark, root, "raw_pizza_types", ["pizza_type_id", "name", "category", "ingredients"], [
        ("marg", "Margherita", "Classic", "Tomato, Cheese", "pizza_types_20150109.csv", T1),
        ("bbq_ckn", "Barbecue", "Meat", "Chicken, Onion, Cheese", "pizza_types_20150109.csv", T1),
    ])
    return root


def test_priced_lines(spark, golden):
    got = rows_of(
        jobs.silver_priced_lines(spark, golden),
        ["line_id", "order_id", "order_date", "order_time", "quantity", "size", "price", "effective_date"],
    )
    want = sorted(
        [
            ("1", "1", D(2015, 1, 10), "12:00:00", 2, "S", Decimal("10.0000"), D(2015, 1, 1)),
            ("2", "1", D(2015, 1, 10), "12:00:00", 1, "L", Decimal("20.2500"), D(2015, 1, 1)),
            ("3", "2", D(2015, 1, 15), "99:99:99", 1, "S", Decimal("11.0000"), D(2015, 1, 15)),
            ("4", "3", D(2014, 12, 31), "09:00:00", 1, None, None, None),
            ("5", "4", D(9999, 12, 31), "10:00:00", None, "S", Decimal("11.0000"), D(2015, 1, 15)),
            ("6", "2", D(2015, 1, 15), "99:99:99", 1, "M", Decimal("12.0000"), D(2015, 1, 1)),
            (None, "5", D(2015, 1, 20), "11:00:00", None, None, None, None),
        ],
        key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r),
    )
    assert got == want


def test_revenue_by_product(spark, golden):
    got = rows_of(jobs.revenue_by_product(spark, golden))
    want = rows_of(spark.createDataFrame([
        ("2014-12", None, 1, None, None),
        ("2015-01", "Margherita", 2, Decimal("21.00"), Decimal("10.50")),
        ("2015-01", "Barbecue", 1, Decimal("20.25"), Decimal("20.25")),
        ("2015-01", None, 2, Decimal("12.00"), Decimal("6.00")),
        ("9999-12", "Margherita", 1, Decimal("11.00"), Decimal("11.00")),
    ], "year_month string, name string, active_days bigint, monthly_total decimal(14,2), daily_avg decimal(15,2)"))
    assert got == want


def test_revenue_by_size(spark, golden):
    got = rows_of(jobs.revenue_by_size(spark, golden))
    want = rows_of(spark.createDataFrame([
        ("2014-12", None, 1, None, None),
        ("2015-01", "S", 2, Decimal("21.00"), Decimal("10.50")),
        ("2015-01", "M", 1, Decimal("12.00"), Decimal("12.00")),
        ("2015-01", "L", 1, Decimal("20.25"), Decimal("20.25")),
        ("2015-01", None, 1, None, None),
        ("9999-12", "S", 1, Decimal("11.00"), Decimal("11.00")),
    ], "year_month string, size string, active_days bigint, monthly_total decimal(14,2), daily_avg decimal(15,2)"))
    assert got == want


def test_volume_by_component(spark, golden):
    got = rows_of(jobs.volume_by_component(spark, golden))
    want = rows_of(spark.createDataFrame([
        ("2015-01", "Cheese", 2, 6, 3.0),
        ("2015-01", "Chicken", 1, 3, 3.0),
        ("2015-01", "Onion", 1, 3, 3.0),
        ("2015-01", "Tomato", 2, 3, 1.5),
        ("9999-12", "Cheese", 1, None, None),
        ("9999-12", "Tomato", 1, None, None),
    ], "year_month string, component string, active_days bigint, monthly_total bigint, daily_avg double"))
    assert got == want


def test_volume_by_product(spark, golden):
    got = rows_of(jobs.volume_by_product(spark, golden))
    want = rows_of(spark.createDataFrame([
        ("2015-01", "Margherita", 2, 4, 2.0),
        ("2015-01", "Barbecue", 1, 3, 3.0),
        ("9999-12", "Margherita", 1, 2, 2.0),
    ], "year_month string, name string, active_days bigint, monthly_total bigint, daily_avg double"))
    assert got == want


def test_usage_by_product(spark, golden):
    got = rows_of(jobs.usage_by_product(spark, golden))
    want = rows_of(spark.createDataFrame([
        ("2015-01", "Barbecue", "Cheese", 1, 3, 3.0),
        ("2015-01", "Barbecue", "Chicken", 1, 3, 3.0),
        ("2015-01", "Barbecue", "Onion", 1, 3, 3.0),
        ("2015-01", "Margherita", "Cheese", 2, 3, 1.5),
        ("2015-01", "Margherita", "Tomato", 2, 3, 1.5),
        ("9999-12", "Margherita", "Cheese", 1, None, None),
        ("9999-12", "Margherita", "Tomato", 1, None, None),
    ], "year_month string, name string, component string, active_days bigint, monthly_total bigint, daily_avg double"))
    assert got == want


def test_usage_marts_sorted(spark, golden):
    rows = jobs.usage_by_product(spark, golden).collect()
    keys = [(r["year_month"], -(r["daily_avg"] if r["daily_avg"] is not None else float("-inf"))) for r in rows]
    assert keys == sorted(keys)
