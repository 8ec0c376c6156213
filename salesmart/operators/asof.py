"""Effective-dated lookups: validity intervals, candidate and as-of joins.

A price history stores only the date each version takes effect. The as-of
join turns those start dates into ``[effective_date, valid_to)`` intervals
with ``lead`` over the (small) history, then joins facts on the key plus an
interval test. Every fact row meets only the version(s) in force on its date,
so there is no fan-out over older versions and no window over the fact side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(
    history: DataFrame,
    by: str = "sku",
    start: str = "effective_date",
    end: str = "valid_to",
) -> DataFrame:
    """One row per distinct (by, start) with the next start as ``end``.

    ``versions`` counts the history rows sharing that pair. Null keys are
    dropped. Intervals of one key never overlap and leave no gaps.
    """
    pairs = (
        history.filter(F.col(by).isNotNull() & F.col(start).isNotNull())
        .groupBy(by, start)
        .agg(F.count(F.lit(1)).alias("versions"))
    )
    w = Window.partitionBy(by).orderBy(start)
    return pairs.withColumn(end, F.lead(start).over(w))


def with_valid_to(
    history: DataFrame, by: str = "sku", start: str = "effective_date", end: str = "valid_to"
) -> DataFrame:
    """History rows with the end of their validity interval attached."""
    iv = validity_intervals(history, by, start, end).select(by, start, end)
    return history.join(iv, [by, start], "left")


def asof_join(
    facts: DataFrame,
    history: DataFrame,
    by: str = "sku",
    at: str = "order_date",
    start: str = "effective_date",
) -> DataFrame:
    """Backward, inclusive, left as-of join with no tolerance.

    Each fact row takes every history row of its key whose ``start`` is the
    greatest one on or before the fact's ``at``; tied history rows all
    survive. A fact with no such row keeps one row with null history columns.
    Output: the fact columns, then the history columns other than ``by``.
    """
    h = with_valid_to(history, by, start, "_valid_to")
    h = h.select(*[F.col(c).alias(f"_h_{c}") for c in h.columns])
    hk, hs, he = f"_h_{by}", f"_h_{start}", "_h__valid_to"
    cond = (
        (F.col(by) == F.col(hk))
        & (F.col(hs) <= F.col(at))
        & (F.col(he).isNull() | (F.col(at) < F.col(he)))
    )
    joined = facts.join(h, cond, "left")
    hist_cols = [c for c in history.columns if c != by]
    return joined.select(
        *[F.col(c) for c in facts.columns],
        *[F.col(f"_h_{c}").alias(c) for c in hist_cols],
    )


def candidate_join(
    facts: DataFrame,
    history: DataFrame,
    by: str = "sku",
    at: str = "order_date",
    start: str = "effective_date",
) -> DataFrame:
    """Pair each fact with every history row of its key started on or before ``at``.

    Facts with no such row keep one row with null history columns. Keeping per
    fact only the rows with the greatest ``start`` gives :func:`asof_join`.
    This is the unbounded range join; prefer :func:`asof_join` when only the
    version in force is needed.
    """
    h = history.select(*[F.col(c).alias(f"_h_{c}") for c in history.columns])
    cond = (F.col(by) == F.col(f"_h_{by}")) & (F.col(f"_h_{start}") <= F.col(at))
    joined = facts.join(h, cond, "left")
    hist_cols = [c for c in history.columns if c != by]
    return joined.select(
        *[F.col(c) for c in facts.columns],
        *[F.col(f"_h_{c}").alias(c) for c in hist_cols],
    )


def rank_newest(df: DataFrame, partition: list[str], order: str, name: str = "rank") -> DataFrame:
    """Rank rows of each partition newest first, nulls last; ties share a rank."""
    w = Window.partitionBy(*partition).orderBy(F.col(order).desc_nulls_last())
    return df.withColumn(name, F.rank().over(w))


def top1_with_ties(df: DataFrame, partition: list[str], order: str) -> DataFrame:
    """Keep every rank-1 row of each partition, newest first."""
    return rank_newest(df, partition, order, "_rank").filter(F.col("_rank") == 1).drop("_rank")
