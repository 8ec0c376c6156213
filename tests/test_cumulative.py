"""Stored tables and month closes, compared with tables rebuilt from the files landed by then."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart import jobs
from salesmart.sources.raw import RAW_TABLES, read_table
from tests.conftest import data_dir


def _landed_before(spark, time):
    """A source folder with the rows that had landed before ``time``."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in RAW_TABLES.values():
        rows = read_table(spark, data_dir(), table).filter(F.col("landed_at") < F.lit(time).cast("timestamp_ntz"))
        rows.coalesce(1).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


@pytest.mark.parametrize("month, close", [("2015-03", datetime.datetime(2015, 4, 1)), ("2016-07", datetime.datetime(2016, 8, 1))])
def test_closed_value_is_that_of_the_tables_at_the_close(spark, month, close):
    def state(source):
        rows = jobs.silver_priced_lines(spark, source).filter(F.col("year_month") == month)
        return rows.agg(F.sum(F.col("price") * F.col("quantity"))).first()[0], {r[0] for r in rows.select("order_id").distinct().collect()}

    closed, orders_then = state(_landed_before(spark, close))
    final, orders_now = state(data_dir())
    got = jobs.month_close_restatement(spark, data_dir()).filter(F.col("year_month") == month).first()
    assert tuple(got) == (month, closed, final, final - closed, len(orders_now - orders_then))
    assert got.late_orders > 0


def _apply(spark, table, days, rows):
    at = lambda d: datetime.datetime(2015, 1, d)
    runs = spark.createDataFrame([(at(d),) for d in days], "run_at timestamp_ntz")
    table.upsert(runs, spark.createDataFrame([(at(d), k, v) for d, k, v in rows], "run_at timestamp_ntz, k int, v string"))
