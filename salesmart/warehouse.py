"""The medallion tables of one landing source, rebuilt when its files change.

Gold jobs read silver tables, and silver jobs read the raw feeds. A
:class:`Warehouse` builds each layer on first use, writes it as Parquet under
the shared folder the cluster names in ``spark.checkpoint.dir``, and serves
later readers from those files. Writing cuts the lineage, so a lost executor
recomputes at most one stage of the table being built, and later jobs scan
compact columnar files with exact sizes (which also lets Spark choose
broadcast joins from real statistics).
"""

from __future__ import annotations

import hashlib
import re
import threading
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.plans import gold, silver
from salesmart.sources.bronze import declare_table, overwrite_keeping_schema
from salesmart.sources.raw import CATALOG_FEEDS, ORDER_FEEDS, RAW_TABLES, feed_rows, runs_of
from salesmart.storage import path_exists, shared_work_dir

def source_state(spark: SparkSession, source_dir: str) -> str:
    """A digest of the names, sizes and times of the raw feed files under ``source_dir``."""
    jvm = spark.sparkContext._jvm
    files = []
    for table in RAW_TABLES.values():
        p = jvm.org.apache.hadoop.fs.Path(f"{source_dir}/{table}.parquet")
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(p):
            files += [(table, f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(p)]
    return hashlib.sha1(repr(sorted(files)).encode()).hexdigest()[:12]


def register_table(spark: SparkSession, name: str, path: str, database: str) -> str:
    """Expose Parquet files as a catalog table, replacing any earlier definition."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    full = f"{database}.{name}"
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{path}'")
    return full


class Warehouse:
    """Bronze-to-gold tables of one landing source.

    ``source_dir`` holds the raw feed tables. Tables are written under
    ``root`` (by default a folder of the shared work directory named after
    the application and the source) and built at most once per instance.
    """

    def __init__(self, spark: SparkSession, source_dir: str, root: str | None = None):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        if root is None:
            digest = hashlib.sha1(self.source_dir.encode()).hexdigest()[:12]
            app = spark.sparkContext.applicationId
            root = f"{shared_work_dir(spark)}/salesmart-{app}/{digest}-{source_state(spark, self.source_dir)}"
        self.root = root
        folder = re.sub(r"\W+", "_", self.source_dir.rsplit("/", 1)[-1].lower())
        #: Catalog database of this source's tables.
        self.database = f"sales_{folder}_{hashlib.sha1(self.source_dir.encode()).hexdigest()[:6]}"
        self._lock = threading.RLock()

    # ------------------------------------------------------------ storage

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def materialize(
        self, name: str, build: Callable[[], DataFrame], register: bool = False, schema: T.StructType | None = None
    ) -> DataFrame:
        """Write ``build()`` to the table ``name`` unless already written; read it.

        With a ``schema`` the table is declared in the catalog first, and keeps
        those columns and types whatever ``build()`` returns.
        """
        p = self.path(name)
        with self._lock:
            if not path_exists(self.spark, f"{p}/_SUCCESS"):
                if schema is not None:
                    declare_table(self.spark, f"{self.database}.{name}", schema, p)
                    overwrite_keeping_schema(build(), f"{self.database}.{name}")
                else:
                    build().write.mode("overwrite").parquet(p)
                    if register:
                        register_table(self.spark, name, p, self.database)
        return self.spark.read.parquet(p)

    # ------------------------------------------------------------ bronze

    def feed(self, feed: str) -> DataFrame:
        """Raw rows of one feed, routed by file-name keyword."""
        return feed_rows(self.spark, self.source_dir, feed)

    def order_runs(self) -> DataFrame:
        """One row per order run (a small table: one row per arrival time)."""
        return self.materialize(
            "order_runs", lambda: runs_of({f: self.feed(f).select("landed_at") for f in ORDER_FEEDS})
        )

    def catalog_runs(self) -> DataFrame:
        """One row per catalog run."""
        return self.materialize(
            "catalog_runs", lambda: runs_of({f: self.feed(f).select("landed_at") for f in CATALOG_FEEDS})
        )

    # ------------------------------------------------------------ silver

    def clean_headers(self) -> DataFrame:
        """Cleaned header snapshots, one per header arrival (written once)."""
        return self.materialize("silver_clean_headers", lambda: silver.clean_headers(self.feed("orders")))

    def clean_lines(self) -> DataFrame:
        """Cleaned line snapshots, one per line arrival (written once)."""
        return self.materialize("silver_clean_lines", lambda: silver.clean_lines_with_arrivals(self.feed("order_details")))

    def order_batches(self) -> DataFrame:
        return silver.batches_from_clean(self.clean_headers(), self.clean_lines(), self.order_runs())

    def catalog_batches(self) -> DataFrame:
        return silver.catalog_batches(self.feed("pizzas"), self.feed("pizza_types"), self.catalog_runs())

    def order_lines(self) -> DataFrame:
        """The cumulative order-lines table after every order run; also records the files that it consumed."""
        rows = self.materialize(
            "silver_order_lines",
            lambda: silver.fold_order_lines(self.order_batches()),
            schema=silver.ORDER_LINES_SCHEMA,
        )
        self._consumed(ORDER_FEEDS)
        return rows

    def price_history(self) -> DataFrame:
        """The effective-dated price history after every catalog run; also records the files that it consumed."""
        rows = self.materialize(
            "silver_price_history",
            lambda: silver.fold_price_history(self.catalog_batches()),
            schema=silver.HISTORY_SCHEMA,
        )
        self._consumed(CATALOG_FEEDS)
        return rows

    def _consumed(self, feeds: tuple[str, ...]) -> DataFrame:
        files = [self.feed(f).select(F.lit(f).alias("feed"), "file_name", "landed_at") for f in feeds]
        return self.materialize(f"consumed_{feeds[0]}", lambda: reduce(DataFrame.unionByName, files).distinct(), register=True)

    def consumed_files(self) -> DataFrame:
        """(feed, file_name, landed_at) of every landing file that the silver tables hold; these may be archived."""
        self.order_lines(), self.price_history()
        return self._consumed(ORDER_FEEDS).unionByName(self._consumed(CATALOG_FEEDS))

    def priced_lines(self) -> DataFrame:
        """Every stored order line priced as of its order date."""
        return self.materialize(
            "silver_priced_lines",
            lambda: silver.price_lines(self.order_lines(), self.price_history()),
            register=True,
        )

    # ------------------------------------------------------------ gold

    def preaggregate(self) -> DataFrame:
        """Daily pre-aggregate of the priced lines shared by all marts."""
        return self.materialize(
            "gold_daily_preaggregate",
            lambda: gold.daily_preaggregate(self.priced_lines(), self.price_history()),
            register=True,
        )

    def expanded_preaggregate(self) -> DataFrame:
        return gold.expand_preaggregate(self.preaggregate())


_WAREHOUSES: dict[tuple[str, str, str], Warehouse] = {}
_WAREHOUSES_LOCK = threading.Lock()


def warehouse_for(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse of ``source_dir`` for this Spark application."""
    source = source_dir.rstrip("/")
    key = (spark.sparkContext.applicationId, source, source_state(spark, source))
    with _WAREHOUSES_LOCK:
        wh = _WAREHOUSES.get(key)
        if wh is None:
            wh = _WAREHOUSES[key] = Warehouse(spark, source_dir)
        return wh
