"""Bronze loads: all-text snapshots of each feed, per run, and table sinks.

A run's files of a feed replace that feed's bronze snapshot; a feed without
files keeps its previous snapshot. The load log keeps every run's loaded rows
in one table (tagged by feed and run), from which any run's snapshot is the
latest load of the feed at or before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.sources.raw import FEED_COLUMNS, snapshot_col


def load_log(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every row loaded by any run: feed, run_at, file_name and the feed columns.

    Columns of the other feeds of the family are null.
    """
    all_cols: list[str] = []
    for f in feeds:
        all_cols += [c for c in FEED_COLUMNS[f] if c not in all_cols]
    out = None
    for f, rows in feeds.items():
        part = rows.select(
            F.lit(f).alias("feed"),
            F.col("landed_at").alias("run_at"),
            "file_name",
            *[
                (F.col(c) if c in FEED_COLUMNS[f] else F.lit(None).cast("string")).alias(c)
                for c in all_cols
            ],
        )
        out = part if out is None else out.unionByName(part)
    return out


def snapshot_in_force(log: DataFrame, runs: DataFrame, feed: str, run_at=None) -> DataFrame:
    """The rows of ``feed``'s snapshot in force after the last run (or ``run_at``)."""
    at = snapshot_col(feed)
    r = runs if run_at is None else runs.filter(F.col("run_at") <= F.lit(run_at))
    latest = r.agg(F.max(at).alias("_at"))
    rows = log.filter(F.col("feed") == F.lit(feed))
    return rows.join(latest, rows["run_at"] == latest["_at"], "left_semi")


def snapshot_files(rows: DataFrame, runs: DataFrame, feed: str, prefix: str) -> DataFrame:
    """Per run: the file names and row count of ``feed``'s snapshot in force."""
    at = snapshot_col(feed)
    per_load = rows.groupBy("landed_at").agg(
        F.concat_ws(";", F.array_sort(F.collect_set("file_name"))).alias(f"{prefix}_file"),
        F.count(F.lit(1)).alias(f"{prefix}_rows"),
    )
    joined = runs.select("run_at", at).join(per_load, runs[at] == per_load["landed_at"], "left")
    return joined.select(
        "run_at",
        f"{prefix}_file",
        F.coalesce(F.col(f"{prefix}_rows"), F.lit(0)).cast("bigint").alias(f"{prefix}_rows"),
    )


# ---------------------------------------------------------------- sinks


def declare_table(spark: SparkSession, name: str, schema: T.StructType, path: str) -> None:
    """Drop and declare a typed external Parquet table; its files are kept on drop."""
    db = name.split(".")[0] if "." in name else None
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{path}'")


def overwrite_replacing_schema(df: DataFrame, name: str, path: str) -> None:
    """Replace a table's rows *and* schema; the table stays registered by name."""
    db = name.split(".")[0] if "." in name else None
    if db:
        df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)


def overwrite_keeping_schema(df: DataFrame, name: str) -> None:
    """Replace a declared table's rows, keeping its declared columns and types.

    Columns the DataFrame adds are not stored; missing ones are null.
    """
    spark = df.sparkSession
    schema = spark.table(name).schema
    cols: Sequence = [
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    df.select(*cols).write.insertInto(name, overwrite=True)
