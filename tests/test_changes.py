"""Corrections, new files and large values in small sources worked out by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart import jobs
from salesmart.plans import reports
from salesmart.warehouse import Warehouse, warehouse_for

D = datetime.date
FIRST, SECOND = datetime.datetime(2015, 7, 1, 22), datetime.datetime(2015, 7, 8, 22)
COLUMNS = {
    "raw_orders": ["order_id", "date", "time"],
    "raw_order_details": ["order_details_id", "order_id", "pizza_id", "quantity"],
    "raw_pizzas": ["pizza_id", "pizza_type_id", "size", "price"],
    "raw_pizza_types": ["pizza_type_id", "name", "category", "ingredients"],
}


def _land(spark, root, table, rows):
    names = ", ".join(f"{c} string" for c in COLUMNS[table])
    df = spark.createDataFrame(rows, f"{names}, file_name string, landed_at timestamp_ntz")
    df.coalesce(1).write.mode("append").parquet(os.path.join(root, f"{table}.parquet"))


def _source(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(spark, root, "raw_orders", [("1", None, "10:00:00", "orders_1.csv", FIRST)])
    _land(spark, root, "raw_order_details", [("1", "1", "marg_s", "2", "order_details_1.csv", FIRST)])
    _land(spark, root, "raw_pizzas", [("marg_s", "marg", "S", "5.00", "pizzas_1.csv", FIRST)])
    _land(spark, root, "raw_pizza_types", [("marg", "Margherita", "Classic", "Cheese", "pizza_types_1.csv", FIRST)])
    return root


def _resend(spark, root):
    _land(spark, root, "raw_orders", [("1", "2015-07-01", "10:00:00", "orders_1_fix.csv", SECOND)])
    _land(spark, root, "raw_order_details", [("1", "1", "marg_s", "2", "order_details_1_fix.csv", SECOND)])


def test_new_landing_files_show_in_every_layer(spark):
    root = _source(spark)
    months = lambda: {r.year_month for r in jobs.revenue_by_category(spark, root).collect()}
    assert months() == {"9999-12"}
    assert jobs.bronze_order_feeds(spark, root).count() > 0
    _resend(spark, root)
    assert [r.order_date for r in jobs.silver_order_lines(spark, root).collect()] == [D(2015, 7, 1)]
    assert months() == {"2015-07"}


PRICED = (
    "line_id int, order_id int, order_date date, year_month string, sku string, name string, size string, "
    "category string, components string, quantity int, price decimal(4,2)"
)


def _priced(spark, rows):
    """Rows of (order, date, sku, name, quantity, price)."""
    return spark.createDataFrame(
        [(i, o, d, f"{d:%Y-%m}", s, n, "XL", "c", "Cheese", q, p and Decimal(p)) for i, (o, d, s, n, q, p) in enumerate(rows)],
        PRICED,
    )


def test_basket_sizes_add_up_to_the_orders(spark):
    jan, feb = D(2015, 1, 3), D(2015, 2, 3)
    rows = _priced(spark, [(1, jan, "a", "A", 1, "1"), (1, jan, "b", "B", 1, "1"), (1, jan, "a", "A", 1, "1"),
                           (2, jan, "x", None, 1, "1"), (2, feb, "a", "A", 1, "1"), (3, jan, "a", "A", 1, "1")])
    got = {(r.year_month, r.products): r.orders for r in reports.basket_size_distribution(rows).collect()}
    assert got == {("2015-01", 2): 1, ("2015-01", 0): 1, ("2015-01", 1): 1, ("2015-02", 1): 1}


def test_bridge_effects_explain_the_change(spark):
    jan, feb, apr = D(2015, 1, 3), D(2015, 2, 3), D(2015, 4, 3)
    rows = _priced(spark, [(1, jan, "a", "A", 2, "10"), (1, jan, "b", "B", 1, "7"), (2, feb, "a", "A", 3, "12"),
                           (2, feb, None, None, 1, "4"), (3, apr, "a", "A", 1, "5"), (3, apr, "a", "A", 1, None)])
    got = {r.year_month: r for r in reports.sales_change_bridge(rows).collect()}
    assert set(got) == {"2015-01", "2015-02", "2015-04"}
    feb = got["2015-02"]
    assert (feb.volume_effect, feb.price_effect, feb.assortment_effect) == (10.0, 6.0, -3.0)
    assert (feb.previous_value, feb.sales_value) == (Decimal(27), Decimal(40))
    assert got["2015-04"].previous_value is None and got["2015-04"].volume_effect is None


def test_units_before_and_after_a_price_change(spark):
    lines = spark.createDataFrame(
        [("a", D(2015, 1, 1), 4), ("a", D(2015, 1, 11), 6), ("a", D(2015, 1, 12), 4), ("b", D(2015, 1, 20), 9), ("a", D(9999, 12, 31), 99)],
        "sku string, order_date date, quantity int",
    )
    change = spark.createDataFrame(
        [("a", D(2015, 1, 11), Decimal("10"), Decimal("8"))],
        "sku string, effective_date date, old_price decimal(4,2), new_price decimal(4,2)",
    )
    row = reports.price_change_effect(change, lines, D(9999, 12, 31)).first()
    assert (row.units_before, row.units_after) == (0.4, 1.0)
    assert abs(row.elasticity - 1.5 / -0.2) < 1e-9


def test_a_declared_table_keeps_its_columns_and_row_order(spark):
    wh = Warehouse(spark, "/made/up", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    rows = spark.range(5).selectExpr("'x' AS extra", "CAST(id AS int) AS n", "CAST(id AS string) AS name").orderBy(F.desc("n"))
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.LongType())])
    stored = wh.materialize("declared", lambda: rows, schema=schema)
    assert [tuple(r) for r in stored.collect()] == [(str(n), n) for n in (4, 3, 2, 1, 0)]
    assert spark.table(f"{wh.database}.declared").schema == schema


def test_each_source_has_its_own_catalog_tables(spark):
    first, second = _source(spark), _source(spark)
    _resend(spark, second)
    for source in (first, second):
        jobs.usage_total(spark, source)
    months = [spark.table(f"{warehouse_for(spark, s).database}.gold_usage_total").first().year_month for s in (first, second)]
    assert months == ["9999-12", "2015-07"]


def test_product_snapshots_replace_or_keep_their_schema(spark):
    source = _source(spark)
    _land(spark, source, "raw_pizza_types", [("bbq", "Barbecue", None, "Beef", "pizza_types_2.csv", SECOND)] * 2)
    last = ("bbq", "Barbecue", None, "Beef", "pizza_types_2.csv", SECOND)
    assert [tuple(r) for r in jobs.sink_keep_schema(spark, source).collect()] == [last, last]
    assert [tuple(r) for r in jobs.sink_replace_schema(spark, source).collect()] == [(*last, 2)] * 2
