"""Analytical reports over the priced lines and the marts.

All of them are declarative aggregations and windows. Windows are only used
over already-aggregated, small inputs (months x categories, days), never over
the line-level fact table.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import normalize_key

SIZE_COLUMNS = {"s": "S", "m": "M", "l": "L", "xl": "XL", "xxl": "XXL"}

# Time of day written exactly as HH:mm:ss on a 24-hour clock.
_CLOCK_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def _line_value() -> Column:
    """price x quantity where both are known, else null."""
    return F.col("price") * F.col("quantity")


def revenue_with_quantity(priced: DataFrame) -> DataFrame:
    """Monthly sales value (price x quantity), units and lines per category."""
    return priced.groupBy("year_month", "category").agg(
        F.sum(_line_value()).cast("decimal(25,2)").alias("sales_value"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count("line_id").alias("lines"),
    )


def units_sold_by_product(priced: DataFrame) -> DataFrame:
    """Monthly units, lines and distinct orders per product display name."""
    return priced.groupBy("year_month", "name").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.count("line_id").alias("lines"),
        F.countDistinct("order_id").alias("orders"),
    )


def daily_revenue(priced: DataFrame) -> DataFrame:
    """Daily distinct orders, lines, units and sales value."""
    return priced.groupBy("order_date").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count("line_id").alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(_line_value()).cast("decimal(25,2)").alias("sales_value"),
    )


def hourly_order_profile(order_lines: DataFrame, sentinel: datetime.date) -> DataFrame:
    """Distinct orders per ISO weekday (Monday 1) and hour; bad times give a null hour."""
    rows = order_lines.filter(F.col("order_date") != F.lit(sentinel)).select(
        "order_id",
        (((F.dayofweek("order_date") + 5) % 7) + 1).alias("weekday"),
        F.when(
            F.col("order_time").rlike(_CLOCK_TIME), F.substring("order_time", 1, 2).cast("int")
        ).alias("hour"),
    )
    return rows.groupBy("weekday", "hour").agg(F.countDistinct("order_id").alias("orders"))


def order_values(priced: DataFrame) -> DataFrame:
    """Per order and month: value of its priced rows and its line count.

    Orders whose rows in that month have no row with both price and quantity
    are left out.
    """
    valued = F.col("price").isNotNull() & F.col("quantity").isNotNull()
    return (
        priced.groupBy("order_id", "year_month")
        .agg(
            F.sum(F.when(valued, _line_value())).alias("value"),
            F.count(F.when(valued, F.lit(1))).alias("_valued_rows"),
            F.count("line_id").alias("lines"),
        )
        .filter(F.col("_valued_rows") > 0)
        .drop("_valued_rows")
    )


def average_order_value(priced: DataFrame) -> DataFrame:
    """Monthly order count, sales value, average order value and lines per order."""
    per_month = order_values(priced).groupBy("year_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("value").cast("decimal(25,2)").alias("sales_value"),
        F.sum("lines").alias("_lines"),
    )
    return per_month.select(
        "year_month",
        "orders",
        "sales_value",
        (F.col("sales_value").cast("double") / F.col("orders")).alias("avg_order_value"),
        (F.col("_lines").cast("double") / F.col("orders")).alias("avg_lines"),
    )


def _previous_month(ym: Column) -> Column:
    return F.date_format(F.add_months(F.to_date(F.concat(ym, F.lit("-01"))), -1), "yyyy-MM")


def month_over_month_growth(revenue_by_category: DataFrame) -> DataFrame:
    """Each category's monthly revenue beside the previous calendar month's."""
    cur = revenue_by_category.select("year_month", "category", "monthly_total")
    prev = revenue_by_category.select(
        F.col("year_month").alias("_pym"),
        F.col("category").alias("_pcat"),
        F.col("monthly_total").alias("prev_total"),
    )
    joined = cur.join(
        prev,
        (_previous_month(F.col("year_month")) == F.col("_pym"))
        & F.col("category").eqNullSafe(F.col("_pcat")),
        "left",
    )
    growth = F.when(
        F.col("prev_total") != 0,
        (F.col("monthly_total") - F.col("prev_total")).cast("double") / F.col("prev_total").cast("double"),
    )
    return joined.select("year_month", "category", "monthly_total", "prev_total", growth.alias("growth"))


def running_total_revenue(revenue_by_category: DataFrame) -> DataFrame:
    """Year-to-date cumulative revenue per category, by month."""
    w = (
        Window.partitionBy("category", F.substring("year_month", 1, 4))
        .orderBy("year_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return revenue_by_category.select(
        "year_month",
        "category",
        "monthly_total",
        F.sum("monthly_total").over(w).cast("decimal(24,2)").alias("ytd_total"),
    )


def revenue_rollup(priced: DataFrame) -> DataFrame:
    """Revenue and lines at month/category/name, month/category, month and overall."""
    out = priced.rollup("year_month", "category", "name").agg(
        F.grouping_id().alias("_gid"),
        F.sum("price").cast("decimal(24,2)").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )
    level = (
        F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    )
    return out.select(
        level.cast("int").alias("level"), "year_month", "category", "name", "revenue", "lines"
    )


def pivot_size_by_month(priced: DataFrame) -> DataFrame:
    """Monthly revenue with one column per standard size and one for the rest."""
    known = list(SIZE_COLUMNS.values())
    cols = [
        F.sum(F.when(F.col("size") == F.lit(code), F.col("price"))).cast("decimal(14,2)").alias(name)
        for name, code in SIZE_COLUMNS.items()
    ]
    other = F.sum(
        F.when(F.col("size").isNull() | ~F.col("size").isin(*known), F.col("price"))
    ).cast("decimal(14,2)")
    return priced.groupBy("year_month").agg(*cols, other.alias("other"))


def size_mix_share(priced: DataFrame) -> DataFrame:
    """Share of each month's order lines per size."""
    counts = (
        priced.filter(F.col("line_id").isNotNull())
        .groupBy("year_month", "size")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    month = Window.partitionBy("year_month")
    return counts.withColumn("share", F.col("lines") / F.sum("lines").over(month))


def top_products_per_month(revenue_by_product: DataFrame, k: int = 5) -> DataFrame:
    """The k best-selling names by monthly revenue, ties at the boundary kept."""
    ranked = revenue_by_product.filter(
        F.col("name").isNotNull() & F.col("monthly_total").isNotNull()
    ).withColumn(
        "rank",
        F.rank().over(Window.partitionBy("year_month").orderBy(F.col("monthly_total").desc())),
    )
    return ranked.filter(F.col("rank") <= k).select(
        "year_month", "name", "monthly_total", F.col("rank").cast("int")
    )


def product_pairs(priced: DataFrame) -> DataFrame:
    """Orders containing each unordered pair of different product names.

    Orders are first reduced to their basket (the sorted set of names) and
    counted per distinct basket; pairs are generated once per distinct
    basket, not once per order, and weighted by the basket's order count.
    A basket is bounded by the catalog size, so a huge order adds no work.
    """
    baskets = (
        priced.filter(F.col("name").isNotNull())
        .select("order_id", "name")
        .distinct()
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_list("name")).alias("basket"))
        .filter(F.size("basket") > 1)
        .groupBy("basket")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    firsts = baskets.select("orders", "basket", F.posexplode("basket").alias("i", "name_a"))
    pairs = firsts.select(
        "orders", "name_a", F.explode(F.expr("slice(basket, i + 2, size(basket))")).alias("name_b")
    )
    return pairs.groupBy("name_a", "name_b").agg(F.sum("orders").cast("bigint").alias("orders"))


def basket_size_distribution(priced: DataFrame) -> DataFrame:
    """Orders per month by number of distinct product names in the basket.

    An order without named products has size 0; one whose rows span months
    counts in each.
    """
    sizes = priced.groupBy("year_month", "order_id").agg(F.countDistinct("name").alias("products"))
    return sizes.filter(F.col("order_id").isNotNull()).groupBy("year_month", "products").agg(
        F.count(F.lit(1)).alias("orders")
    )


def price_change_effect(changes: DataFrame, lines: DataFrame, sentinel: datetime.date, days: int = 28) -> DataFrame:
    """Mean daily units of a SKU in the ``days`` before and after each price change.

    Only days within the span of all order dates count. The elasticity is the
    relative change in units over the relative change in price, null where it
    is undefined.
    """
    real = lines.filter(F.col("order_date") != F.lit(sentinel))
    span = real.agg(F.min("order_date").alias("_min"), F.max("order_date").alias("_max"))
    daily = real.groupBy(F.col("sku").alias("_sku"), "order_date").agg(F.sum("quantity").alias("units"))
    offset = F.datediff("order_date", "effective_date")
    sums = (
        changes.select("sku", "effective_date").distinct()
        .join(daily, (F.col("sku") == F.col("_sku")) & offset.between(-days, days - 1))
        .groupBy("sku", "effective_date")
        .agg(F.sum(F.when(offset < 0, F.col("units"))).alias("_b"), F.sum(F.when(offset >= 0, F.col("units"))).alias("_a"))
    )
    kept = lambda first, last: F.datediff(
        F.least(F.date_add("effective_date", last), "_max"), F.greatest(F.date_add("effective_date", first), "_min")
    ) + 1
    mean = lambda total, n: F.when(n > 0, F.coalesce(F.col(total), F.lit(0)) / n)
    out = changes.join(sums, ["sku", "effective_date"], "left").crossJoin(F.broadcast(span)).select(
        "sku", "effective_date", "old_price", "new_price",
        mean("_b", kept(-days, -1)).alias("units_before"), mean("_a", kept(0, days - 1)).alias("units_after"),
    )
    ratio = lambda new, old: F.try_divide(F.col(new).cast("double"), F.col(old).cast("double")) - 1
    return out.withColumn("elasticity", F.try_divide(ratio("units_after", "units_before"), ratio("new_price", "old_price")))


def sales_change_bridge(priced: DataFrame, sentinel_month: str = "9999-12") -> DataFrame:
    """Each month's change in sales value, split into volume, price and assortment.

    SKUs sold in both months explain volume at the old mean price and price at
    the new volume; SKUs sold in only one of them are assortment.
    """
    sales = (
        priced.filter("price IS NOT NULL AND quantity IS NOT NULL").filter(F.col("year_month") != sentinel_month)
        .groupBy("sku", "year_month")
        .agg(F.sum("quantity").alias("u"), F.sum(F.col("price") * F.col("quantity")).cast("decimal(25,2)").alias("v"))
    )
    following = F.date_format(F.add_months(F.to_date(F.concat("year_month", F.lit("-01"))), 1), "yyyy-MM")
    before = sales.select("sku", following.alias("year_month"), F.col("u").alias("u0"), F.col("v").alias("v0"))
    rows = sales.withColumn("k", F.coalesce("sku", F.lit(""))).withColumn("n", F.col("sku").isNull()).join(
        before.select(F.coalesce("sku", F.lit("")).alias("k"), F.col("sku").isNull().alias("n"), "year_month", "u0", "v0"),
        ["k", "n", "year_month"], "full",
    )
    both = F.coalesce((F.col("u") != 0) & (F.col("u0") != 0), F.lit(False))
    v, v0 = (F.coalesce(F.col(c), F.lit(0)).cast("double") for c in ("v", "v0"))
    scaled = F.when(both, v0 / F.col("u0"))
    months = rows.groupBy("year_month").agg(
        F.sum("v0").alias("previous_value"),
        F.sum(F.when(both, (F.col("u") - F.col("u0")) * scaled)).alias("volume_effect"),
        F.sum(F.when(both, v - F.col("u") * scaled)).alias("price_effect"),
        F.sum(F.when(~both, v - v0)).alias("assortment_effect"),
        F.sum("v").alias("sales_value"),
    )
    effect = lambda c: F.when(F.col("previous_value").isNotNull(), F.round(F.coalesce(F.col(c), F.lit(0.0)), 6)).alias(c)
    return months.filter(F.col("sales_value").isNotNull()).select(
        "year_month", F.col("previous_value").cast("decimal(25,2)").alias("previous_value"),
        effect("volume_effect"), effect("price_effect"), effect("assortment_effect"),
        F.col("sales_value").cast("decimal(25,2)").alias("sales_value"),
    )


def daily_revenue_anomalies(daily: DataFrame, sentinel: datetime.date, days: int = 28, z_limit: float = 3.0) -> DataFrame:
    """Flag days whose sales value departs from the previous ``days`` days.

    Missing calendar days between the first and last date count zero sales.
    The window runs over one row per calendar day.
    """
    real = daily.filter(F.col("order_date") != F.lit(sentinel)).select(
        "order_date", F.coalesce(F.col("sales_value").cast("double"), F.lit(0.0)).alias("v")
    )
    bounds = real.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("order_date"))
    filled = calendar.join(real, "order_date", "left").select(
        "order_date", F.coalesce("v", F.lit(0.0)).alias("sales_value")
    )
    w = Window.orderBy("order_date").rowsBetween(-days, -1)
    stats = filled.select(
        "order_date",
        "sales_value",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg("sales_value").over(w).alias("mean_28"),
        F.stddev_pop("sales_value").over(w).alias("std_28"),
    ).filter(F.col("_n") == days)
    z = F.when(F.col("std_28") != 0, (F.col("sales_value") - F.col("mean_28")) / F.col("std_28"))
    return stats.select(
        "order_date",
        "sales_value",
        "mean_28",
        "std_28",
        z.alias("z"),
        F.coalesce(F.abs(z) > F.lit(z_limit), F.lit(False)).alias("anomaly"),
    )


# Store code of a header landing file: orders_<yyyymmdd>_<store>[...].csv
_STORE_IN_FILE = r"orders_[0-9]{8}_([^_.]+)"


def revenue_by_store(priced: DataFrame, headers: DataFrame) -> DataFrame:
    """Monthly sales value, units, lines and orders per shop.

    ``headers`` are routed raw header rows; an order's shop is the store code
    in the name of the file that sent its header (the smallest code if files
    of several shops sent it). Orders without a known shop form a null group.
    """
    shops = (
        headers.select(
            normalize_key("order_id").alias("order_id"),
            F.regexp_extract("file_name", _STORE_IN_FILE, 1).alias("store"),
        )
        .filter(F.col("order_id").isNotNull() & (F.col("store") != F.lit("")))
        .groupBy("order_id")
        .agg(F.min("store").alias("store"))
    )
    return (
        priced.join(shops, "order_id", "left")
        .groupBy("year_month", "store")
        .agg(
            F.sum(_line_value()).cast("decimal(25,2)").alias("sales_value"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.count("line_id").alias("lines"),
            F.countDistinct("order_id").alias("orders"),
        )
    )
