"""Runnable jobs: each takes a SparkSession and the folder of raw feed tables.

These are the entry points a scheduler or notebook calls. Each one builds (or
reuses) the layers it depends on through :class:`salesmart.warehouse.Warehouse`
and returns its result as a DataFrame.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import DATE_SENTINEL
from salesmart.plans import approx, catalog, cleaning, modeling, quality, reports, restatement
from salesmart.sources import bronze, landing
from salesmart.sources.raw import (
    CATALOG_FEEDS,
    FEED_COLUMNS,
    FEED_KEYWORDS,
    ORDER_FEEDS,
    RAW_TABLES,
    read_table,
    runs_of,
)
from salesmart.operators.asof import asof_join, candidate_join
from salesmart.operators.marts import sort_month_avg
from salesmart.plans import gold
from salesmart.warehouse import Warehouse, warehouse_for


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return warehouse_for(spark, source_dir)


# ---------------------------------------------------------------- silver


def silver_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative order-lines table after upserting every order run."""
    return _wh(spark, source_dir).order_lines()


def silver_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effective-dated price history after upserting every catalog run."""
    return _wh(spark, source_dir).price_history()


def silver_priced_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines priced as of their order date from the price history."""
    return _wh(spark, source_dir).priced_lines()


def daily_preaggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily pre-aggregate of priced lines from which every mart is derived."""
    return _wh(spark, source_dir).preaggregate()


# ---------------------------------------------------------------- marts


def _publish(wh: Warehouse, name: str, build) -> DataFrame:
    return wh.materialize(name, build, register=True)


def _revenue(spark, source_dir, dim: str, table: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return _publish(wh, table, lambda: gold.revenue_mart(wh.preaggregate(), dim))


def revenue_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue (sum of price) per product display name."""
    return _revenue(spark, source_dir, "name", "gold_revenue_by_product")


def revenue_by_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue (sum of price) per size."""
    return _revenue(spark, source_dir, "size", "gold_revenue_by_size")


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue (sum of price) per category: the flagship mart."""
    return _revenue(spark, source_dir, "category", "gold_revenue_by_category")


def _volume(spark, source_dir, dim: str, table: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return _publish(wh, table, lambda: gold.volume_mart(wh.expanded_preaggregate(), dim))


def volume_by_component(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly size-weighted units of each component."""
    return _volume(spark, source_dir, "component", "gold_volume_by_component")


def volume_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly count of line-component rows per product display name."""
    return _volume(spark, source_dir, "name", "gold_volume_by_product")


def volume_by_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly count of line-component rows per size."""
    return _volume(spark, source_dir, "size", "gold_volume_by_size")


def volume_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly count of line-component rows per category (null counts zero)."""
    return _volume(spark, source_dir, "category", "gold_volume_by_category")


def _usage(spark, source_dir, dim: str | None, table: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    df = wh.materialize(
        table, lambda: gold.usage_mart(wh.expanded_preaggregate(), dim), schema=gold.usage_schema(dim)
    )
    dims = ["component"] if dim is None else [dim, "component"]
    return sort_month_avg(df, tie_breakers=dims)


def usage_by_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly size-weighted component use per size, sorted by month then average."""
    return _usage(spark, source_dir, "size", "gold_usage_by_size")


def usage_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly size-weighted component use per product name, sorted."""
    return _usage(spark, source_dir, "name", "gold_usage_by_product")


def usage_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly size-weighted component use per category, sorted."""
    return _usage(spark, source_dir, "category", "gold_usage_by_category")


def usage_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly size-weighted use of each component across all products, sorted."""
    return _usage(spark, source_dir, None, "gold_usage_total")


def gold_revenue_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three revenue marts, published as tables and returned in one long result."""
    parts = [
        gold.labelled(_revenue(spark, source_dir, dim, f"gold_revenue_by_{label}"), label, dim)
        for label, dim in gold.REVENUE_MARTS.items()
    ]
    return _union(parts)


def gold_volume_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four volume marts, published as tables and returned in one long result."""
    parts = [
        gold.labelled(_volume(spark, source_dir, dim, f"gold_volume_by_{label}"), label, dim)
        for label, dim in gold.VOLUME_MARTS.items()
    ]
    return _union(parts)


def gold_usage_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four usage marts, published as tables and returned in one long result."""
    parts = []
    for label, dim in gold.USAGE_MARTS.items():
        mart = _usage(spark, source_dir, dim, f"gold_usage_{'total' if dim is None else 'by_' + label}")
        parts.append(gold.labelled(mart, label, dim, extra=["component"]))
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- cleaning views

def normalize_order_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order numbers beside their normalised keys."""
    return cleaning.order_keys(read_table(spark, source_dir, "raw_orders"))


def cast_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw line quantities beside their lenient integer values."""
    return cleaning.quantities(read_table(spark, source_dir, "raw_order_details"))


def cast_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw SKU prices beside their decimal(4,2) values."""
    return cleaning.prices(read_table(spark, source_dir, "raw_pizzas"))


def parse_order_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order dates beside their strict yyyy-MM-dd parse."""
    return cleaning.order_dates(read_table(spark, source_dir, "raw_orders"))


def size_from_sku(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each SKU's size derived from its code, and whether the feed disagreed."""
    return cleaning.sku_sizes(read_table(spark, source_dir, "raw_pizzas"))


def map_size_weight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each derived size code with its component weight."""
    return cleaning.size_weights(read_table(spark, source_dir, "raw_pizzas"))


def split_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct ingredient text split into its component list."""
    return cleaning.component_lists(read_table(spark, source_dir, "raw_pizza_types"))


def clean_order_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order run's cleaned headers."""
    wh = _wh(spark, source_dir)
    return cleaning.cleaned_headers_per_run(wh.feed("orders"), wh.order_runs())


def clean_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order run's cleaned lines."""
    wh = _wh(spark, source_dir)
    return cleaning.cleaned_lines_per_run(wh.feed("order_details"), wh.order_runs())


def expand_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Priced lines expanded to one row per component, with weighted units."""
    return cleaning.expand_lines(_wh(spark, source_dir).priced_lines())


# ---------------------------------------------------------------- joins and history views


def join_asof_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines joined to the price version in force on their order date."""
    wh = _wh(spark, source_dir)
    out = asof_join(wh.order_lines(), wh.price_history(), by="sku", at="order_date")
    return out.select("line_id", "order_id", "sku", "order_date", "effective_date", "price")


def join_price_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines paired with every price version in effect on or before their date."""
    wh = _wh(spark, source_dir)
    out = candidate_join(wh.order_lines(), wh.price_history(), by="sku", at="order_date")
    return out.select("line_id", "order_id", "sku", "order_date", "effective_date", "price")


def price_validity_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity interval of each SKU price version."""
    return catalog.price_validity_intervals(_wh(spark, source_dir).price_history())


def current_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each SKU's newest price version."""
    return catalog.current_catalog(_wh(spark, source_dir).price_history())


def catalog_as_of_date(spark: SparkSession, source_dir: str, as_of: str = "2016-01-01") -> DataFrame:
    """Each SKU's price version in force on ``as_of``."""
    return catalog.catalog_as_of(
        _wh(spark, source_dir).price_history(), datetime.date.fromisoformat(as_of)
    )


def price_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every actual price change per SKU."""
    return catalog.price_change_log(_wh(spark, source_dir).price_history())


def compact_price_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The price history without versions that repeat the previous one."""
    return catalog.compact_price_versions(_wh(spark, source_dir).price_history())


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per month by number of distinct products."""
    return reports.basket_size_distribution(_wh(spark, source_dir).priced_lines())


def price_change_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily units of each SKU before and after every price change."""
    lines = _wh(spark, source_dir).order_lines()
    return reports.price_change_effect(price_change_log(spark, source_dir), lines, DATE_SENTINEL)


def sales_change_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly change in sales value by volume, price and assortment."""
    return reports.sales_change_bridge(_wh(spark, source_dir).priced_lines())


def component_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every component with the products and SKUs using it."""
    return catalog.component_catalog(_wh(spark, source_dir).price_history())


# ---------------------------------------------------------------- reports


def revenue_with_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales value counting quantity, per category."""
    return reports.revenue_with_quantity(_wh(spark, source_dir).priced_lines())


def units_sold_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly units, lines and orders per product name."""
    return reports.units_sold_by_product(_wh(spark, source_dir).priced_lines())


def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily orders, lines, units and sales value."""
    return reports.daily_revenue(_wh(spark, source_dir).priced_lines())


def hourly_order_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders per weekday and hour of day."""
    return reports.hourly_order_profile(_wh(spark, source_dir).order_lines(), DATE_SENTINEL)


def average_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly average order value and lines per order."""
    return reports.average_order_value(_wh(spark, source_dir).priced_lines())


def month_over_month_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month change of revenue per category."""
    return reports.month_over_month_growth(revenue_by_category(spark, source_dir))


def running_total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-to-date revenue per category by month."""
    return reports.running_total_revenue(revenue_by_category(spark, source_dir))


def revenue_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales value, units, lines and orders per shop."""
    wh = _wh(spark, source_dir)
    return reports.revenue_by_store(wh.priced_lines(), wh.feed("orders"))


def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue at month/category/name, month/category, month and overall."""
    return reports.revenue_rollup(_wh(spark, source_dir).priced_lines())


def pivot_size_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue with one column per size."""
    return reports.pivot_size_by_month(_wh(spark, source_dir).priced_lines())


def size_mix_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each month's lines per size."""
    return reports.size_mix_share(_wh(spark, source_dir).priced_lines())


def top_products_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five best-selling product names per month by revenue, ties kept."""
    return reports.top_products_per_month(revenue_by_product(spark, source_dir))


def product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders containing each pair of product names."""
    return reports.product_pairs(_wh(spark, source_dir).priced_lines())


def daily_revenue_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days whose sales value departs from the previous four weeks."""
    return reports.daily_revenue_anomalies(daily_revenue(spark, source_dir), DATE_SENTINEL)


# ---------------------------------------------------------------- quality


def quarantine_bad_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows that cleaning drops or repairs, with reasons; written as a table."""
    wh = _wh(spark, source_dir)
    return wh.materialize(
        "silver_quarantine",
        lambda: quality.quarantine(wh.feed("orders"), wh.feed("order_details"), wh.feed("pizzas")),
        register=True,
    )


def data_quality_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing file of each raw feed table: rows, repeats, missing fields, routing."""
    parts = [
        quality.file_profile(
            read_table(spark, source_dir, RAW_TABLES[f]), RAW_TABLES[f], FEED_COLUMNS[f], FEED_KEYWORDS[f]
        )
        for f in RAW_TABLES
    ]
    return _union(parts)


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header rows per order month and days between order date and arrival."""
    return quality.late_arrivals(read_table(spark, source_dir, "raw_orders"))


def orphan_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned lines lost because their run held no matching header."""
    wh = _wh(spark, source_dir)
    return quality.orphan_lines(wh.feed("orders"), wh.feed("order_details"), wh.order_runs())


def orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders stored without lines and how often such rows were inserted."""
    return quality.orders_without_lines(_wh(spark, source_dir).order_lines())


def unpriced_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Priced-lines rows without a price, with the reason."""
    wh = _wh(spark, source_dir)
    return quality.unpriced_lines(wh.priced_lines(), wh.price_history())


# ---------------------------------------------------------------- approximate and modelling


def approx_distinct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct orders per month and category."""
    return approx.approx_distinct_orders(_wh(spark, source_dir).priced_lines())


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate order-value quantiles per month."""
    return approx.approx_order_value_quantiles(_wh(spark, source_dir).priced_lines())


def approx_top_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Heavy-hitter components by weighted units per month, from a sketch."""
    return approx.approx_top_components(_wh(spark, source_dir).expanded_preaggregate())


def product_sales_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product segments by monthly revenue profile (k-means)."""
    return modeling.product_sales_clusters(revenue_by_product(spark, source_dir))


def component_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next month's weighted units per component."""
    return modeling.component_demand_forecast(volume_by_component(spark, source_dir))


def month_close_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales value per month at its close and now, with the orders that came late."""
    wh = _wh(spark, source_dir)
    first = wh.catalog_runs().agg(F.min("pizzas_at")).first()[0]
    return restatement.month_close_restatement(wh.order_batches(), wh.price_history(), first)


# ---------------------------------------------------------------- landing files and bronze


def scan_by_keyword(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing files routed to feeds by case-sensitive name keyword."""
    return landing.route_files(read_table(spark, source_dir, "landing_csv")).select("feed", "file_name")


def scan_csv_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routed landing files parsed into one row per record field."""
    return landing.scan_fields(read_table(spark, source_dir, "landing_csv"))


def schema_drift_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routed landing files whose header differs from their feed's columns."""
    return landing.schema_drift(read_table(spark, source_dir, "landing_csv"))


def _bronze(spark, source_dir, feeds, log_name) -> DataFrame:
    wh = _wh(spark, source_dir)
    rows = {f: wh.feed(f) for f in feeds}
    log = wh.materialize(log_name, lambda: bronze.load_log(rows), register=True)
    runs = runs_of({f: df.select("landed_at") for f, df in rows.items()})
    for f in feeds:
        wh.materialize(f"bronze_{f}", lambda f=f: bronze.snapshot_in_force(log, runs, f).drop("feed"), register=True)
    return log


def bronze_order_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows loaded by every order run into the bronze snapshots."""
    return _bronze(spark, source_dir, ORDER_FEEDS, "bronze_order_loads")


def bronze_catalog_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows loaded by every catalog run into the bronze snapshots."""
    return _bronze(spark, source_dir, CATALOG_FEEDS, "bronze_catalog_loads")


def scan_optional_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every catalog run, the SKU and product snapshot files in force."""
    wh = _wh(spark, source_dir)
    runs = wh.catalog_runs()
    skus = bronze.snapshot_files(wh.feed("pizzas"), runs, "pizzas", "sku")
    prods = bronze.snapshot_files(wh.feed("pizza_types"), runs, "pizza_types", "product")
    return skus.join(prods, "run_at").select("run_at", "sku_file", "sku_rows", "product_file", "product_rows")


def _product_files(spark, source_dir):
    raw = read_table(spark, source_dir, "raw_pizza_types").filter(
        F.col("file_name").contains(FEED_KEYWORDS["pizza_types"])
    )
    files = raw.select("file_name", "landed_at").distinct().orderBy("landed_at", "file_name").collect()
    return raw, [r["file_name"] for r in files]


def sink_replace_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite one table per product file, replacing rows and schema each time."""
    wh = _wh(spark, source_dir)
    raw, files = _product_files(spark, source_dir)
    name, path = f"{wh.database}.product_snapshot", wh.path("product_snapshot")
    for i, f in enumerate(files, start=1):
        rows = raw.filter(F.col("file_name") == F.lit(f))
        if i > 1:
            rows = rows.withColumn("load_no", F.lit(i).cast("int"))
        bronze.overwrite_replacing_schema(rows, name, path)
    return spark.table(name)


def sink_keep_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite a declared product table per file, keeping its declared schema."""
    wh = _wh(spark, source_dir)
    raw, files = _product_files(spark, source_dir)
    name = f"{wh.database}.product_snapshot_declared"
    bronze.declare_table(spark, name, raw.schema, wh.path("product_snapshot_declared"))
    for i, f in enumerate(files, start=1):
        rows = raw.filter(F.col("file_name") == F.lit(f)).withColumn("load_no", F.lit(i).cast("int"))
        bronze.overwrite_keeping_schema(rows, name)
    return spark.table(name)
