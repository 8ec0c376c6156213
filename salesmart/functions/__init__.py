"""Column-level functions: lenient casts, SKU and size helpers, measures."""

from salesmart.functions.casts import (
    cast_price,
    empty_to_null,
    lenient_int,
    normalize_key,
    parse_date_strict,
    trim_space,
)
from salesmart.functions.catalog import (
    COMPONENT_SEPARATOR,
    SIZE_WEIGHTS,
    size_from_sku,
    size_weight,
    split_components,
)
from salesmart.functions.measures import (
    DATE_SENTINEL,
    TIME_SENTINEL,
    daily_average,
    month_bucket,
)

__all__ = [
    "COMPONENT_SEPARATOR",
    "DATE_SENTINEL",
    "SIZE_WEIGHTS",
    "TIME_SENTINEL",
    "cast_price",
    "daily_average",
    "empty_to_null",
    "lenient_int",
    "month_bucket",
    "normalize_key",
    "parse_date_strict",
    "size_from_sku",
    "size_weight",
    "split_components",
    "trim_space",
]
