"""Catalog views obey the laws that tie them to the as-of join."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.operators.asof import asof_join
from tests.conftest import data_dir, rows_of


def test_compaction_keeps_prices(spark):
    src = data_dir("odd")
    lines = jobs.silver_order_lines(spark, src)
    full = asof_join(lines, jobs.silver_price_history(spark, src))
    compact = asof_join(lines, jobs.compact_price_versions(spark, src))
    cols = ["line_id", "order_id", "sku", "order_date", "product_id", "size", "price", "name", "category", "components"]
    assert rows_of(full, cols) == rows_of(compact, cols)


def test_catalog_as_of_is_what_an_order_on_that_day_takes(spark):
    src = data_dir("sf0.001")
    history = jobs.silver_price_history(spark, src)
    skus = history.filter(F.col("sku").isNotNull()).select("sku").distinct()
    probe = skus.select(
        F.col("sku").alias("line_id"), "sku", F.lit(datetime.date(2016, 1, 1)).alias("order_date")
    )
    taken = asof_join(probe, history).filter(F.col("effective_date").isNotNull()).drop("line_id", "order_date")
    cols = ["product_id", "sku", "size", "price", "name", "category", "components", "effective_date"]
    assert rows_of(taken, cols) == rows_of(jobs.catalog_as_of_date(spark, src), cols)


def test_price_intervals_cover_versions(spark):
    src = data_dir("sf0.001")
    iv = jobs.price_validity_intervals(spark, src)
    history = jobs.silver_price_history(spark, src).filter(F.col("sku").isNotNull())
    assert iv.agg(F.sum("versions")).first()[0] == history.count()


def test_segments_and_forecast_are_well_formed(spark):
    src = data_dir("sf0.001")
    clusters = jobs.product_sales_clusters(spark, src).collect()
    names = {r["name"] for r in jobs.revenue_by_product(spark, src).filter("name IS NOT NULL AND monthly_total IS NOT NULL AND year_month <> '9999-12'").collect()}
    assert {r["name"] for r in clusters} == names
    assert all(r["cluster"] is not None and r["cluster"] >= 0 for r in clusters)
    forecast = jobs.component_demand_forecast(spark, src).collect()
    assert forecast and all(r["forecast_units"] >= 0 for r in forecast)
    assert len({r["forecast_month"] for r in forecast}) == 1
