"""Column functions over SKUs, sizes and component lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions._col import as_col
from salesmart.functions.casts import lenient_int

# Weight of each size code when scaling component use: S, M, L, XL, XXL -> 1..5.
SIZE_WEIGHTS = {"S": 1, "M": 2, "L": 3, "XL": 4, "XXL": 5}

# Components of a product are separated by exactly a comma and a space.
COMPONENT_SEPARATOR = ", "


def size_from_sku(c) -> Column:
    """Upper-cased text after the last '_' of a SKU, or the whole SKU if none.

    'abc_def_xl' -> 'XL', 'house_special' -> 'SPECIAL'.
    """
    return F.upper(F.substring_index(as_col(c), "_", -1))


def size_weight(c, weights: dict[str, int] | None = None) -> Column:
    """Integer weight of a size code; unknown codes are read as integers.

    Known codes match exactly (upper case). Other text follows the lenient
    integer rule, so '12' weighs 12 while 'XS' or 'SPECIAL' weigh null.
    """
    c = as_col(c)
    weights = SIZE_WEIGHTS if weights is None else weights
    expr = None
    for code, weight in weights.items():
        cond = c == F.lit(code)
        expr = F.when(cond, F.lit(weight)) if expr is None else expr.when(cond, F.lit(weight))
    return expr.otherwise(lenient_int(c)) if expr is not None else lenient_int(c)


def split_components(c, separator: str = COMPONENT_SEPARATOR) -> Column:
    """Split a delimited component list on the exact separator, keeping order.

    Elements are not trimmed or deduplicated and trailing empty elements are
    kept: 'a, b,c, ' -> ['a', 'b,c', ''].
    """
    import re

    return F.split(as_col(c), re.escape(separator), -1)
