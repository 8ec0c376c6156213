"""Silver layer: cleaned, typed and cumulative tables built from the feeds.

The batch job of the sales chain runs once per landing run. For order runs it
cleans the headers and lines in force, joins them and upserts the result into
the cumulative order-lines table; for catalog runs it types the SKUs, enriches
them with products, stamps an effective date and upserts them into the price
history. Here every run is computed at once: each run's inputs are laid side
by side (see :mod:`salesmart.sources.raw`), cleaned with grouped aggregates,
and the sequence of upserts is replayed as a single fold.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions import (
    DATE_SENTINEL,
    TIME_SENTINEL,
    cast_price,
    empty_to_null,
    lenient_int,
    month_bucket,
    normalize_key,
    parse_date_strict,
    size_from_sku,
)
from salesmart.operators.asof import asof_join
from salesmart.operators.upsert import AMBIGUOUS_MATCH, fail_when, fold_latest
from salesmart.sources.raw import rows_per_run

# Effective date stamped on the first catalog load into an empty history.
INITIAL_EFFECTIVE_DATE = datetime.date(2015, 1, 1)

ORDER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("order_time", T.StringType()),
        T.StructField("line_id", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("price", T.DecimalType(4, 2)),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("components", T.StringType()),
        T.StructField("effective_date", T.DateType()),
    ]
)
ORDER_LINE_COLUMNS = ORDER_LINES_SCHEMA.names
HISTORY_COLUMNS = HISTORY_SCHEMA.names
PRICED_COLUMNS = ORDER_LINE_COLUMNS + [
    "product_id", "size", "price", "name", "category", "components", "effective_date", "year_month",
]


# ---------------------------------------------------------------- headers


def type_headers(headers: DataFrame) -> DataFrame:
    """Normalise keys, parse dates and null empty times; other columns kept."""
    keep = [c for c in headers.columns if c not in ("order_id", "date", "time")]
    return headers.select(
        *keep,
        normalize_key("order_id").alias("order_id"),
        parse_date_strict("date").alias("order_date"),
        empty_to_null(F.col("time")).alias("order_time"),
    )


def clean_headers(headers: DataFrame, group: str = "landed_at") -> DataFrame:
    """Clean raw order headers, separately within each value of ``group``.

    Keys are normalised, dates parsed strictly; per key one row is kept, the
    one with the smallest date, then the smallest time, nulls last. A missing
    date becomes 9999-12-31, a missing time '99:99:99', and keyless rows go.
    """
    typed = type_headers(headers).filter(F.col("order_id").isNotNull())
    w = Window.partitionBy(group, "order_id").orderBy(
        F.col("order_date").asc_nulls_last(), F.col("order_time").asc_nulls_last()
    )
    best = typed.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    return best.select(
        group,
        "order_id",
        F.coalesce(F.col("order_date"), F.lit(DATE_SENTINEL)).alias("order_date"),
        F.coalesce(F.col("order_time"), F.lit(TIME_SENTINEL)).alias("order_time"),
    )


# ---------------------------------------------------------------- lines

LINE_FIELDS = ["order_details_id", "order_id", "pizza_id", "quantity"]


def complete_lines(lines: DataFrame) -> DataFrame:
    """Lines with every feed field present and non-empty."""
    cond = None
    for c in LINE_FIELDS:
        ok = F.col(c).isNotNull() & (F.col(c) != F.lit(""))
        cond = ok if cond is None else (cond & ok)
    return lines.filter(cond)


def clean_lines(lines: DataFrame, group: str = "landed_at") -> DataFrame:
    """Clean raw order lines, separately within each value of ``group``.

    Incomplete rows are dropped first; per line number the first row by
    order_id, pizza_id, quantity is kept; then the quantity is typed, so a
    junk quantity survives as null.
    """
    w = Window.partitionBy(group, "order_details_id").orderBy("order_id", "pizza_id", "quantity")
    best = complete_lines(lines).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    return best.select(
        group,
        F.col("order_details_id").alias("line_id"),
        "order_id",
        F.col("pizza_id").alias("sku"),
        lenient_int("quantity").alias("quantity"),
    )


def clean_lines_with_arrivals(lines: DataFrame) -> DataFrame:
    """As :func:`clean_lines` for each arrival, with the number of ``arrivals`` that brought the line number.

    Both are found in one shuffle on the line number.
    """
    w = Window.partitionBy("order_details_id", "landed_at").orderBy("order_id", "pizza_id", "quantity")
    rows = complete_lines(lines).repartition("order_details_id")
    best = rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    return best.select(
        "landed_at",
        F.col("order_details_id").alias("line_id"),
        "order_id",
        F.col("pizza_id").alias("sku"),
        lenient_int("quantity").alias("quantity"),
        F.count(F.lit(1)).over(Window.partitionBy("order_details_id")).alias("arrivals"),
    )


def order_batches(headers: DataFrame, lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Every order run's batch: its headers left-joined to its lines.

    ``headers`` and ``lines`` are raw feed rows with ``landed_at``; ``runs``
    is the runs table of the order feeds. Each run uses the header and line
    snapshots in force at that run. Output: ``run_at`` plus the order-line
    columns; headers without lines in a run give one row with null line_id.
    """
    return batches_from_clean(clean_headers(headers), clean_lines(lines), runs)


def batches_from_clean(headers: DataFrame, lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Every order run's batch from already cleaned header and line snapshots.

    ``headers`` and ``lines`` are the outputs of :func:`clean_headers` and
    :func:`clean_lines` (grouped by ``landed_at``). The lines are read twice,
    so callers working at scale pass materialised tables here. If they have
    ``arrivals``, the column ``once`` tells which rows no other run can replace.
    """
    # Cleaned keys are never null; saying so lets both joins share one shuffle of the headers.
    ch = rows_per_run(headers, runs, "orders").drop("landed_at").filter("run_at IS NOT NULL AND order_id IS NOT NULL")
    keys, once = ["run_at", "order_id"], []
    if "arrivals" in lines.columns:
        own = F.count(F.lit(1)).over(Window.partitionBy("order_details_at")) == 1
        lines = rows_per_run(lines, runs.withColumn("_own", own), "order_details", also=["_own"])
        cl, once = lines.withColumn("once", F.col("_own") & (F.col("arrivals") == 1)).drop("landed_at"), ["once"]
    else:
        cl = rows_per_run(lines, runs, "order_details").drop("landed_at")
    # Equal to ch LEFT JOIN cl, written as an inner join (adaptive execution
    # can split a skewed key on either side) plus the headers whose key has
    # no line, found against the distinct line keys (a hot order is one row).
    matched = cl.join(ch, keys).select("run_at", *ORDER_LINE_COLUMNS, *once)
    lineless = ch.join(cl.select(*keys).distinct(), keys, "left_anti").select(
        "run_at",
        "order_id",
        "order_date",
        "order_time",
        F.lit(None).cast("string").alias("line_id"),
        F.lit(None).cast("string").alias("sku"),
        F.lit(None).cast("int").alias("quantity"),
        *[F.lit(True).alias(c) for c in once],
    )
    return matched.unionByName(lineless)


def fold_order_lines(batches: DataFrame) -> DataFrame:
    """Replay order batches as upserts by line_id; returns the cumulative table.

    Rows marked ``once`` are stored as they are: only lines that several runs hold
    are shuffled to find the newest.
    """
    if "once" in batches.columns:
        kept = batches.filter("once").select(*ORDER_LINE_COLUMNS)
        return kept.unionByName(fold_order_lines(batches.filter("NOT once").drop("once")))
    # A header without lines is unique per run, so (run_at, order_id) spreads
    # those null-key rows over tasks.
    return fold_latest(batches, ["line_id"], "run_at", row_id=["order_id"]).select(
        *ORDER_LINE_COLUMNS
    )


# ---------------------------------------------------------------- catalog


def type_skus(pizzas: DataFrame) -> DataFrame:
    """Typed SKU rows: price as decimal(4,2), size derived from the SKU code."""
    return pizzas.select(
        "landed_at",
        F.col("pizza_type_id").alias("product_id"),
        F.col("pizza_id").alias("sku"),
        size_from_sku("pizza_id").alias("size"),
        cast_price("price").alias("price"),
    )


def product_rows(pizza_types: DataFrame) -> DataFrame:
    """Product rows with their component list text."""
    return pizza_types.select(
        "landed_at",
        F.col("pizza_type_id").alias("product_id"),
        "name",
        "category",
        F.col("ingredients").alias("components"),
    )


def catalog_batches(
    pizzas: DataFrame,
    pizza_types: DataFrame,
    runs: DataFrame,
    initial_date: datetime.date = INITIAL_EFFECTIVE_DATE,
    history_started: bool = False,
) -> DataFrame:
    """Every catalog run's batch of typed, enriched and dated SKU rows.

    Each run joins its SKU snapshot to the product snapshot in force; an
    unknown product leaves the product columns null, and duplicate product
    rows duplicate SKUs. The effective date is ``initial_date`` while the
    history is empty (up to the first run with SKUs, unless
    ``history_started``), else the run's calendar date.
    """
    skus = rows_per_run(type_skus(pizzas), runs, "pizzas").drop("landed_at")
    prods = rows_per_run(product_rows(pizza_types), runs, "pizza_types").drop("landed_at")
    first = runs.select(
        "run_at", F.min("pizzas_at").over(Window.partitionBy(F.lit(1))).alias("_first")
    )
    if history_started:
        eff = F.to_date("run_at")
    else:
        eff = F.when(F.col("run_at") <= F.col("_first"), F.lit(initial_date)).otherwise(
            F.to_date("run_at")
        )
    dated = first.select("run_at", eff.alias("effective_date"))
    return (
        skus.join(prods, ["run_at", "product_id"], "left")
        .join(dated, "run_at")
        .select("run_at", *HISTORY_COLUMNS)
    )


def fold_price_history(batches: DataFrame) -> DataFrame:
    """Replay catalog batches as upserts by (sku, effective_date).

    The first run writing a key inserts all its rows for that key. A later
    run with one row for the key updates every stored row of it; a later run
    with several rows for a stored key is ambiguous and fails the job. Rows
    with a null SKU never match and are all kept.
    """
    keys = ["sku", "effective_date"]
    keyed = batches.filter(F.col("sku").isNotNull())
    per_run = keyed.groupBy(*keys, "run_at").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys)
    stats = (
        per_run.withColumn("_first", F.min("run_at").over(w))
        .withColumn("_last", F.max("run_at").over(w))
        .withColumn("_first_n", F.max(F.when(F.col("run_at") == F.col("_first"), F.col("_n"))).over(w))
        .withColumn(
            "_bad",
            F.max(((F.col("run_at") > F.col("_first")) & (F.col("_n") > 1)).cast("int")).over(w),
        )
        .filter(F.col("run_at") == F.col("_last"))
        .filter(fail_when(F.col("_bad") == 1, AMBIGUOUS_MATCH))
    )
    reps = F.when(F.col("run_at") == F.col("_first"), F.lit(1)).otherwise(F.col("_first_n"))
    latest = (
        keyed.join(stats.select(*keys, "run_at", "_first", "_first_n"), [*keys, "run_at"])
        .withColumn("_rep", F.explode(F.array_repeat(F.lit(1), reps.cast("int"))))
        .select(*HISTORY_COLUMNS)
    )
    return latest.unionByName(batches.filter(F.col("sku").isNull()).select(*HISTORY_COLUMNS))


# ---------------------------------------------------------------- pricing


def price_lines(order_lines: DataFrame, history: DataFrame) -> DataFrame:
    """Price each order line as of its order date; add its year_month.

    Lines take every history row of their SKU with the greatest effective
    date on or before the order date (ties all survive); a line with none,
    or with no SKU, keeps one row with null catalog columns.
    """
    priced = asof_join(
        order_lines.select(*ORDER_LINE_COLUMNS),
        history.select(*HISTORY_COLUMNS),
        by="sku",
        at="order_date",
        start="effective_date",
    )
    return priced.withColumn("year_month", month_bucket("order_date")).select(*PRICED_COLUMNS)
