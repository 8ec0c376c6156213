"""Date bucketing and averaging used by the monthly marts."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions._col import as_col

# Stand-ins for a missing order date and order time.
DATE_SENTINEL = datetime.date(9999, 12, 31)
TIME_SENTINEL = "99:99:99"


def month_bucket(c) -> Column:
    """Format a date as its yyyy-MM month."""
    return F.date_format(as_col(c), "yyyy-MM")


def daily_average(total, days, as_decimal: bool = True) -> Column:
    """Total divided by active days, rounded half up to two places.

    Decimal totals give decimal(15,2); integer totals give a double.
    A null total gives null.
    """
    total, days = as_col(total), as_col(days)
    if as_decimal:
        return F.round(total / days, 2).cast("decimal(15,2)")
    return F.round(total.cast("double") / days, 2)
