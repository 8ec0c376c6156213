"""Gold layer: the eleven monthly marts, all derived from one daily pre-aggregate.

Priced lines are aggregated once per order date and catalog attributes
(name, size, category, component list), carrying the line count, priced
count, price sum and quantity sum. Every mart is then rolled up from that
small table: revenue marts sum prices; component expansion happens *after*
the pre-aggregate, so a line's components are never materialised line by line
for the marts. Distinct active days stay exact because the date is part of
the pre-aggregate's key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions import size_weight, split_components
from salesmart.operators.marts import monthly_metric, sort_month_avg

PREAGG_KEYS = ["order_date", "year_month", "name", "size", "category", "components"]

# Mart label -> dimension column of the priced lines.
REVENUE_MARTS = {"product": "name", "size": "size", "category": "category"}
VOLUME_MARTS = {"component": "component", "product": "name", "size": "size", "category": "category"}
USAGE_MARTS = {"size": "size", "product": "name", "category": "category", "total": None}


def daily_preaggregate(priced: DataFrame, history: DataFrame) -> DataFrame:
    """One row per order date and catalog attributes of the priced lines.

    ``lines`` counts rows, ``priced`` rows with a price, ``price_sum`` and
    ``quantity_sum`` sum price and quantity (null when all are null).

    ``history`` holds the prices that the lines were priced from. Lines are summed by
    day and price version, and only these sums meet the product texts. A day's lines
    share a task, so they are shuffled once, without texts.
    """
    version = ["sku", "effective_date"]
    sold = (
        priced.select("order_date", "year_month", *version, "quantity")
        .repartition("order_date")
        .groupBy("order_date", "year_month", *version)
        .agg(F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_quantity"))
    )
    # a line stands among the priced ones once for each history row of its version
    copies = history.groupBy(*version).agg(F.count(F.lit(1)).alias("_copies"))
    prices = history.select(*version, "name", "size", "category", "components", "price")
    once = sold.join(copies, version, "left").select(
        *sold.columns[:-2], *[F.expr(f"{c} div coalesce(_copies, 1)").alias(c) for c in ("_lines", "_quantity")]
    )
    return once.join(prices, version, "left").groupBy(*PREAGG_KEYS).agg(
        F.sum("_lines").alias("lines"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("_lines")).otherwise(0)).alias("priced"),
        F.sum(F.col("price") * F.col("_lines")).cast("decimal(14,2)").alias("price_sum"),
        F.sum("_quantity").cast("bigint").alias("quantity_sum"),
    )


def expand_preaggregate(pre: DataFrame) -> DataFrame:
    """One row per pre-aggregate row and element of its component list.

    ``units`` is the size weight times the quantity sum: the sum over the
    group's lines of quantity x weight, null when either side is null.
    """
    return (
        pre.filter(F.col("components").isNotNull())
        .select(
            *PREAGG_KEYS,
            "lines",
            "quantity_sum",
            F.explode(split_components("components")).alias("component"),
            size_weight("size").alias("weight"),
        )
        .withColumn("units", F.col("weight").cast("bigint") * F.col("quantity_sum"))
    )


def revenue_mart(pre: DataFrame, dim: str) -> DataFrame:
    """Monthly sum of price per ``dim``, ignoring quantity (decimal measures)."""
    return monthly_metric(pre, [dim], F.sum("price_sum"), "decimal(14,2)", decimal_avg=True)


def volume_mart(expanded: DataFrame, dim: str) -> DataFrame:
    """Monthly volume per ``dim`` from expanded pre-aggregate rows.

    'component' sums weighted units; name and size count expanded rows (one
    per line and component, whatever the quantity); category counts only
    rows with a category, so a null category totals zero.
    """
    if dim == "component":
        total = F.sum("units")
    elif dim == "category":
        total = F.sum(F.when(F.col("category").isNotNull(), F.col("lines")).otherwise(F.lit(0)))
    else:
        total = F.sum("lines")
    return monthly_metric(expanded, [dim], total, "bigint", decimal_avg=False)


def usage_mart(expanded: DataFrame, dim: str | None) -> DataFrame:
    """Monthly weighted component use per ``dim`` (or in total), sorted."""
    dims = ["component"] if dim is None else [dim, "component"]
    out = monthly_metric(expanded, dims, F.sum("units"), "bigint", decimal_avg=False)
    return sort_month_avg(out, tie_breakers=dims)


def usage_schema(dim: str | None) -> T.StructType:
    """The declared columns of a usage mart."""
    texts = ["year_month", *([dim] if dim else []), "component"]
    numbers = [("active_days", T.LongType()), ("monthly_total", T.LongType()), ("daily_avg", T.DoubleType())]
    return T.StructType([T.StructField(c, T.StringType()) for c in texts] + [T.StructField(*c) for c in numbers])


def labelled(mart: DataFrame, label: str, dim: str | None, extra: list[str] = ()) -> DataFrame:
    """A mart in the combined long layout: mart label and dim_value."""
    dim_value = F.lit(None).cast("string") if dim is None else F.col(dim)
    return mart.select(
        F.lit(label).alias("mart"),
        "year_month",
        dim_value.alias("dim_value"),
        *extra,
        "active_days",
        "monthly_total",
        "daily_avg",
    )
