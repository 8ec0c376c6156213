"""Raw landing feeds and the runs they define.

Each raw table holds the rows of every landing file of one feed, with the
file's name and arrival time. A *run* is one arrival time: the batch job runs
once per distinct ``landed_at`` among the files routed to a family of feeds.
Within a run each feed's files replace that feed's bronze snapshot; a feed
with no file in the run keeps its previous snapshot.

Runs are described as a small table (one row per arrival time) that names,
for every feed, the arrival time of the snapshot in force. Joining feed rows
to it on that arrival time lays every run's input side by side, so all runs
are processed in one set-based Spark job instead of a driver loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Raw table holding each landing feed.
RAW_TABLES = {
    "orders": "raw_orders",
    "order_details": "raw_order_details",
    "pizzas": "raw_pizzas",
    "pizza_types": "raw_pizza_types",
}

# Case-sensitive file-name keyword that routes a landing file to each feed.
FEED_KEYWORDS = {
    "orders": "orders",
    "order_details": "order_details",
    "pizzas": "pizzas",
    "pizza_types": "pizza_types",
}

# Columns of each feed as sent in its CSV header.
FEED_COLUMNS = {
    "orders": ["order_id", "date", "time"],
    "order_details": ["order_details_id", "order_id", "pizza_id", "quantity"],
    "pizzas": ["pizza_id", "pizza_type_id", "size", "price"],
    "pizza_types": ["pizza_type_id", "name", "category", "ingredients"],
}

ORDER_FEEDS = ("orders", "order_details")
CATALOG_FEEDS = ("pizzas", "pizza_types")


def feed_schema(feed: str) -> str:
    """Columns of a feed's raw table."""
    return ", ".join([*(f"{c} string" for c in FEED_COLUMNS[feed]), "file_name string", "landed_at timestamp_ntz"])


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one Parquet table named ``table`` under ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def route(df: DataFrame, keyword: str, column: str = "file_name") -> DataFrame:
    """Keep rows whose file name contains ``keyword``, case-sensitively."""
    return df.filter(F.col(column).contains(keyword))


def feed_rows(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    """Rows of one feed: its raw table restricted to files routed to it.

    Empty text reads as null, as a CSV reader does for empty fields.
    """
    df = route(read_table(spark, source_dir, RAW_TABLES[feed]), FEED_KEYWORDS[feed])
    cols = FEED_COLUMNS[feed]
    return df.select(
        *[F.when(F.col(c) != F.lit(""), F.col(c)).alias(c) for c in cols],
        "file_name",
        "landed_at",
    )


def snapshot_col(feed: str) -> str:
    """Name of the runs-table column giving a feed's snapshot arrival time."""
    return f"{feed}_at"


def runs_of(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per run (distinct arrival time) of a family of feeds.

    Columns: ``run_at`` and, per feed, ``<feed>_at``: the latest arrival
    time at or before the run that brought files of that feed (null while the
    feed has had none), plus ``run_no`` counting runs from 1 in time order.

    The table has one row per arrival time, so it scales with the number of
    landing files, not with their rows; its window runs over that small table.
    """
    arrivals = None
    for name, df in feeds.items():
        part = (
            df.groupBy(F.col("landed_at").alias("run_at"))
            .agg(F.lit(True).alias(name))
        )
        arrivals = part if arrivals is None else arrivals.unionByName(part, allowMissingColumns=True)
    arrivals = arrivals.groupBy("run_at").agg(
        *[F.max(F.coalesce(F.col(n), F.lit(False))).alias(n) for n in feeds]
    )
    upto = Window.orderBy("run_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return arrivals.select(
        "run_at",
        F.row_number().over(Window.orderBy("run_at")).alias("run_no"),
        *[
            F.max(F.when(F.col(n), F.col("run_at"))).over(upto).alias(snapshot_col(n))
            for n in feeds
        ],
    )


def rows_per_run(rows: DataFrame, runs: DataFrame, feed: str, also: Sequence[str] = ()) -> DataFrame:
    """Attach every run that uses a feed row's snapshot, as ``run_at``.

    A snapshot serves its own run and every later run until the feed's next
    file arrives, so a row may appear under several runs. ``also`` names more
    columns of ``runs`` to attach.
    """
    at = snapshot_col(feed)
    r = runs.select("run_at", *also, F.col(at).alias("_snap")).filter(F.col("_snap").isNotNull())
    return rows.join(r, rows["landed_at"] == r["_snap"]).drop("_snap")
