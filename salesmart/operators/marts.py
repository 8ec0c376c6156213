"""The shape shared by every monthly mart.

A mart row is ``year_month``, its dimensions, ``active_days`` (distinct order
dates with rows in the group), ``monthly_total`` and ``daily_avg``
(total / active days, rounded half up to two places).

Every task marks the days of a month that it saw in one number per group, so it
sends a row for each month and group instead of one for each day and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.measures import daily_average


def monthly_metric(
    rows: DataFrame,
    dims: Sequence[str],
    total: Column,
    total_type: str,
    decimal_avg: bool,
    month: str = "year_month",
    day: str = "order_date",
    dim_alias: Sequence[str] | None = None,
) -> DataFrame:
    """Aggregate ``rows`` to one row per month and ``dims``.

    ``month`` is the calendar month of the date ``day``; a missing date counts as
    a day. ``total`` is a sum over the group's rows (for example ``F.sum("price")``).
    """
    dims = list(dims)
    days = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.coalesce(F.dayofmonth(day), F.lit(0))))
    out = rows.groupBy(month, *dims).agg(
        F.bit_count(days).cast("bigint").alias("active_days"),
        total.cast(total_type).alias("monthly_total"),
    )
    names = list(dim_alias) if dim_alias else dims
    return out.select(
        month,
        *[F.col(d).alias(n) for d, n in zip(dims, names)],
        "active_days",
        "monthly_total",
        daily_average("monthly_total", "active_days", as_decimal=decimal_avg).alias("daily_avg"),
    )


def sort_month_avg(df: DataFrame, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Order by month ascending, then daily average descending, nulls last."""
    return df.orderBy(
        F.col("year_month").asc(),
        F.col("daily_avg").desc_nulls_last(),
        *[F.col(c).asc() for c in tie_breakers],
    )
