"""The tables behind the marts against plain aggregates, and what they shuffle."""

from __future__ import annotations

import datetime
import re

from pyspark.sql import functions as F
from salesmart.operators.marts import monthly_metric
from salesmart.plans import gold, silver
from tests.conftest import rows_of

DAY = datetime.date


def _shuffles(df) -> list[str]:
    """Keys of every shuffle that the plan of a collected result holds."""
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return re.findall(r"(?<!Reused)Exchange hashpartitioning\((.*?), \d+\)", plan)


def test_active_days_count_the_ends_of_a_month_and_missing_dates_in_one_shuffle(spark):
    days = [*[DAY(2024, 1, d) for d in (1, 31, 31, 15)], None, DAY(2024, 2, 29)]
    rows = spark.createDataFrame([(f"2024-{d.month if d else 1:02}", "a", d, n) for n, d in enumerate(days)], "year_month string, kind string, order_date date, n int")
    out = monthly_metric(rows, ["kind"], F.sum("n"), "bigint", decimal_avg=False)
    assert rows_of(out) == [("2024-01", "a", 4, 10, 2.5), ("2024-02", "a", 1, 5, 5.0)]
    out.collect()
    assert len(_shuffles(out)) == 1


def test_preaggregate_equals_grouped_priced_lines_and_shuffles_no_texts(spark):
    product = lambda sku, name, price, day: ("p", sku, "s", price, name, "Classic", "Basil, Ham", day)
    history = spark.createDataFrame(
        [
            product("a_s", "A", None, DAY(2024, 1, 1)),
            # the same version twice, with other names and with equal ones
            product("b_s", "B", 2, DAY(2024, 1, 1)), product("b_s", "C", 2, DAY(2024, 1, 1)),
            product("b_s", "B", 3, DAY(2024, 1, 2)), product("b_s", "B", 3, DAY(2024, 1, 2)),
            product("c_s", "B", 3, DAY(2024, 1, 2)),
            product(None, "D", 3, DAY(2024, 1, 1)),
        ],
        "product_id string, sku string, size string, price int, name string, category string, components string, effective_date date",
    ).withColumn("price", F.col("price").cast("decimal(4,2)"))
    lines = [
        (str(i), DAY(2024, 1, 1 + i % 3), "12:00:00", None if sku is None else f"{sku}{i}", sku, None if i % 5 == 0 else i)
        for sku in ("a_s", "b_s", "c_s", "unknown", None)
        for i in range(12)
    ]
    priced = silver.price_lines(spark.createDataFrame(lines, silver.ORDER_LINES_SCHEMA), history)
    plain = priced.groupBy(*gold.PREAGG_KEYS).agg(
        F.count("*").alias("lines"), F.count("price").alias("priced"), F.sum("price").alias("price_sum"), F.sum("quantity").alias("quantity_sum")
    )
    pre = gold.daily_preaggregate(priced, history)
    assert rows_of(pre) == rows_of(plain)
    pre.collect()
    assert not [keys for keys in _shuffles(pre) if "components" in keys]


def test_headers_are_shuffled_once_for_both_of_their_joins(spark):
    at = datetime.datetime(2024, 1, 1, 23)
    headers = spark.createDataFrame([(at, str(i), at.date(), "12:00:00") for i in range(4)], "landed_at timestamp_ntz, order_id string, order_date date, order_time string")
    lines = spark.createDataFrame([(at, str(i), str(i % 2), "a_s", 1) for i in range(6)], "landed_at timestamp_ntz, line_id string, order_id string, sku string, quantity int")
    runs = spark.createDataFrame([(at, 1, at, at)], "run_at timestamp_ntz, run_no int, orders_at timestamp_ntz, order_details_at timestamp_ntz")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        batches = silver.batches_from_clean(headers, lines, runs)
        got = batches.collect()
        plan = batches._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted((r.order_id, r.line_id or "") for r in got) == [("0", "0"), ("0", "2"), ("0", "4"), ("1", "1"), ("1", "3"), ("1", "5"), ("2", ""), ("3", "")]
    reused = re.findall(r"ReusedExchange \[(.*?)\]", plan)
    assert [columns for columns in reused if "run_at" in columns and "order_time" in columns], reused


def test_only_lines_that_several_runs_hold_are_shuffled_to_find_the_newest(spark):
    at = [datetime.datetime(2024, 1, d, 23) for d in (1, 2, 3)]
    # the third run brings headers only, so it uses the second run's lines again
    runs = spark.createDataFrame([(at[0], 1, at[0], at[0]), (at[1], 2, at[1], at[1]), (at[2], 3, at[2], at[1])],
                                 "run_at timestamp_ntz, run_no int, orders_at timestamp_ntz, order_details_at timestamp_ntz")
    headers = spark.createDataFrame([(t, o, t.date(), "12:00:00") for t in at for o in "12"], "landed_at timestamp_ntz, order_id string, order_date date, order_time string")
    line = lambda t, line_id, order_id, sku: (line_id, order_id, sku, "1", t)
    sent = [line(at[0], "7", "1", "a_s"), line(at[0], "7", "1", "a_s"), line(at[0], "8", "1", "a_s"), line(at[0], "9", "3", "a_s"),
            line(at[1], "8", "1", "b_s"), line(at[1], "10", "1", "c_s")]
    raw = spark.createDataFrame(sent, "order_details_id string, order_id string, pizza_id string, quantity string, landed_at timestamp_ntz")
    batches = silver.batches_from_clean(headers, silver.clean_lines_with_arrivals(raw), runs)
    assert {r.line_id for r in batches.filter("once").collect()} == {"7", None}
    plain = silver.fold_order_lines(silver.batches_from_clean(headers, silver.clean_lines(raw), runs))
    assert rows_of(silver.fold_order_lines(batches)) == rows_of(plain)
    assert {(r.line_id, r.sku) for r in plain.collect()} == {("7", "a_s"), ("8", "b_s"), ("10", "c_s"), (None, None)}
